"""Files whose headers, fields or line ends differ from the usual."""

import os

from pyspark.sql import functions as F

from microlake.functions.payloads import payload_reason, payload_total
from microlake.plans import census
from microlake.sources.delimited import CENSUS_PIPE_LATIN1, read_by_header
from microlake.sources.landed import parse_landed_lines


def test_columns_follow_each_files_header(spark, tmp_dir):
    landed = f"{tmp_dir}/landed"
    os.makedirs(landed)
    with open(f"{landed}/a.csv", "wb") as f:
        f.write("NU_ANO_CENSO|CO_IES|ID_ALUNO|TP_SEXO|NO_EXTRA\n2019|7|11|1|São\n".encode("latin-1"))
    with open(f"{landed}/b.csv", "wb") as f:
        f.write(b"ID_ALUNO|TP_SEXO|NU_ANO_CENSO\n12|2|2018\n")
    got = census.convert_students(spark, landed, f"{tmp_dir}/out", table_name=None)
    rows = {r["ID_ALUNO"]: (r["NU_ANO_CENSO"], r["CO_IES"], r["TP_SEXO"], r["NO_EXTRA"]) for r in got.collect()}
    assert rows == {11: (2019, 7, "F", "São"), 12: (2018, None, "M", None)}


def test_folders_with_odd_names_and_headers_in_any_case(spark, tmp_dir):
    landed = f"{tmp_dir}/microdados ção 100%/aluno 2019"
    os.makedirs(landed)
    with open(f"{landed}/a b%20.csv", "wb") as f:
        f.write(b"id_aluno|tp_sexo|Extra\n11|1|x\n")
    alone = census.convert_students(spark, landed, f"{tmp_dir}/alone ção", table_name=None).collect()
    assert [(r.ID_ALUNO, r.TP_SEXO, r.Extra) for r in alone] == [(11, "F", "x")]
    with open(f"{landed}/c.csv", "wb") as f:
        f.write(b'EXTRA|"ID_ALUNO"|Tp_Sexo\ny|12|2\n|13|\n')
    both = census.convert_students(spark, landed, f"{tmp_dir}/both ção", table_name=None).collect()
    assert sorted((r.ID_ALUNO, r.TP_SEXO, r[-1]) for r in both if r[-1]) == [(11, "F", "x"), (12, "M", "y")]
    assert len(both) == 3


def test_many_equal_files_take_one_scan(spark, tmp_dir):
    landed = f"{tmp_dir}/many"
    os.makedirs(landed)
    for i in range(1000):
        with open(f"{landed}/{i}.csv", "w") as f:
            f.write(f"CO_IES|ID_ALUNO\n7|{i}\n")
    jobs = lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup("many files"))
    spark.sparkContext.setJobGroup("many files", "conversion of many small files")
    rows = read_by_header(spark, landed, CENSUS_PIPE_LATIN1, "ID_ALUNO bigint, CO_IES int, NO_ALUNO string")
    assert rows.agg(F.sum("ID_ALUNO"), F.sum("CO_IES"), F.count("NO_ALUNO")).first() == (499500, 7000, 0)
    assert jobs() <= 8
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert rows._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 1


def test_no_files_give_an_empty_table(spark, tmp_dir):
    os.makedirs(f"{tmp_dir}/none")
    assert read_by_header(spark, f"{tmp_dir}/none", CENSUS_PIPE_LATIN1, "ID_ALUNO bigint").columns == ["ID_ALUNO"]


def test_wide_landed_file_and_two_carriage_returns(spark):
    header = "|".join([*(f"x{i}" for i in range(40)), "ID_ALUNO", "CO_CURSO", "NO_ALUNO", "TP_SEXO", "NU_IDADE"])
    line = "|".join([*("-" * 40), "5", "6", "Ana", "1", "20\r\r"])
    rows = [("f", 1, bytearray(header.encode())), ("f", 2, bytearray(line.encode()))]
    got = parse_landed_lines(spark.createDataFrame(rows, "file_uri string, line_no bigint, line binary")).first()
    assert (got["ID_ALUNO"], got["NO_ALUNO"]) == ("5", "Ana")
    assert got["NU_IDADE"].startswith("20")


def test_payloads_follow_the_strict_grammar(spark):
    cases = {
        '{"a":"NaN"}': "non_numeric_value", "{'a':1}": "malformed", '{"a":1}}': "malformed", '{"a":1}{"b":2}': "malformed", '{"a":NaN}': "malformed",
        "\n\t[1]": "not_object", '\n{"a":1.5}\t': None, '{"a":1},"b":2': "malformed", "{}": None, '{"a":null}': "null_value", "": "malformed", '"x"': "not_object",
        '{"a":1},"b":2}': "malformed", '{"a":1},"end":0}': "malformed", '{"a":1},0]': "malformed",
    }
    df = spark.createDataFrame([(c,) for c in cases], "p string")
    got = {r["p"]: (r["why"], r["total"]) for r in df.select("p", payload_reason("p").alias("why"), payload_total("p").alias("total")).collect()}
    assert {p: why for p, (why, _) in got.items()} == cases
    assert got['\n{"a":1.5}\t'][1] == 1.5 and got['{"a":"NaN"}'][1] is None
