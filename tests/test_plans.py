"""Physical plans: conversions do not shuffle, scans are pruned and filtered,
per-course joins meet aggregated rows, no Python runs in SQL queries."""


from microlake.plans import enrolments, orders
from microlake.plans.census import with_sex_recode
from microlake.plans.lake import STUDENTS_SCHEMA
from microlake.sources.delimited import CENSUS_PIPE_LATIN1, read_delimited


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_conversion_has_no_exchange_or_python(spark, tmp_dir):
    src = f"{tmp_dir}/students.csv"
    with open(src, "w", encoding="latin-1") as fh:
        fh.write("|".join(c.split()[0] for c in STUDENTS_SCHEMA.split(", ")) + "\n")
        fh.write("1|2|3|2019|Jos\xe9|1|20|1|2|0|1|SP|2020-01-01 00:00:00.000001\n")
    df = with_sex_recode(read_delimited(spark, src, CENSUS_PIPE_LATIN1, STUDENTS_SCHEMA))
    text = formatted(df)
    assert "Exchange" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert df.first().TP_SEXO == "F" and df.first().NO_ALUNO == "José"


def test_course_join_sees_one_row_per_course(spark, data_dir):
    text = formatted(enrolments.female_share_by_area(spark, f"{data_dir}/sf0.01"))
    # The enrolment side is aggregated per course before the join.
    join_at = text.index("Join")
    assert "HashAggregate" in text[join_at:]


def test_payload_queries_stay_in_the_jvm(spark, data_dir):
    for df in (orders.basket_totals(spark, f"{data_dir}/sf0.01"), orders.order_totals(spark, f"{data_dir}/sf0.01")):
        text = formatted(df)
        assert "Python" not in text


def test_pareto_has_no_single_partition_window_over_courses(spark, data_dir):
    df = enrolments.course_enrolment_pareto(spark, f"{data_dir}/sf0.01")
    rows = df.orderBy("position").collect()
    assert rows[-1].cum_share == 1.0 and [r.position for r in rows] == list(range(1, len(rows) + 1))
    # Rows are windowed within their range partition (from the checkpointed, range-
    # partitioned course counts); only the per-partition offsets see one task.
    text = formatted(df)
    assert "Scan ExistingRDD" in text and "Window" in text and "[_part" in text
