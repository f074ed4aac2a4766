"""Census jobs: conversion of landed files, the lake refresh, current versions and
row checks.

Conversion keeps every row and column of the landed files, recodes
``TP_SEXO`` for students and faculty, replaces the processed Parquet folder and
registers it.  Two notions recur in the analytics built on these tables
(:mod:`microlake.plans.enrolments`, :mod:`microlake.plans.faculty`):

* *current enrolments*: per (``ID_ALUNO``, ``CO_CURSO``) the row with the
  latest ``DT_CARGA``, ties between different rows broken by the smallest
  ``TP_SITUACAO``;
* *current courses*: per ``CO_CURSO`` the row with the latest ``DT_CARGA``.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from microlake.functions.codes import recode_sex
from microlake.operators.latest import latest_per_key, total_order
from microlake.plans.lake import COURSES_SCHEMA, FACULTY_SCHEMA, STUDENTS_SCHEMA, lake_table
from microlake.session import workspace
from microlake.sinks.catalog import Lake, register_table, warehouse_lake
from microlake.sinks.parquet import write_parquet
from microlake.sinks.snapshots import SnapshotTable
from microlake.sources.archives import DATASETS, LANDED, archives_at, land_archives, landed_members, member_lines
from microlake.sources.delimited import CENSUS_PIPE_LATIN1, Dialect, read_by_header, read_delimited

log = logging.getLogger(__name__)

# ---------------------------------------------------------------------------
# Conversion jobs
# ---------------------------------------------------------------------------


def with_sex_recode(df: DataFrame) -> DataFrame:
    """Replace ``TP_SEXO`` in place: exactly ``'1'`` is ``'F'``, anything else ``'M'``."""
    return df.withColumns({"TP_SEXO": recode_sex("TP_SEXO")})


def convert_landed(
    spark: SparkSession,
    source: str,
    target: str,
    schema: str,
    transforms: Sequence[Callable[[DataFrame], DataFrame]] = (),
    table_name: str | None = None,
    dialect: Dialect = CENSUS_PIPE_LATIN1,
    strict_header: bool = False,
) -> DataFrame:
    """Read landed delimited text, apply ``transforms``, replace ``target`` with Parquet
    and register it as ``table_name`` once the write has succeeded.

    One scan, projection and write: no shuffle.  Returns a scan of what was written.
    """
    by_name = dialect.header and not strict_header
    df = read_by_header(spark, source, dialect, schema) if by_name else read_delimited(spark, source, dialect, schema, strict_header)
    for t in transforms:
        df = df.transform(t)
    write_parquet(df, target)
    if table_name:
        return register_table(spark, table_name, target)
    return spark.read.parquet(target)


def convert_students(spark, source, target, table_name="census_students", schema=STUDENTS_SCHEMA, **kw) -> DataFrame:
    """Landed student files to Parquet with the ``TP_SEXO`` recode."""
    return convert_landed(spark, source, target, schema, [with_sex_recode], table_name, **kw)


def convert_faculty(spark, source, target, table_name="census_faculty", schema=FACULTY_SCHEMA, **kw) -> DataFrame:
    """Landed faculty files to Parquet with the ``TP_SEXO`` recode."""
    return convert_landed(spark, source, target, schema, [with_sex_recode], table_name, **kw)


def convert_courses(spark, source, target, table_name="census_courses", schema=COURSES_SCHEMA, **kw) -> DataFrame:
    """Landed course files to Parquet, unchanged."""
    return convert_landed(spark, source, target, schema, [], table_name, **kw)


# Landing folder and table name of each census dataset.
CENSUS_DATASETS = {
    "students": ("students", "census_students", convert_students),
    "faculty": ("faculty", "census_faculty", convert_faculty),
    "courses": ("courses", "census_courses", convert_courses),
}

# Columns that each dataset's table always has; what else a file holds follows as text or by its known type.
_COLUMNS = {"students": STUDENTS_SCHEMA, "faculty": FACULTY_SCHEMA, "courses": COURSES_SCHEMA}
_KNOWN_EXTRAS = {"NU_ANO_INGRESSO": "int", "IN_APOIO_SOCIAL": "int"}


def members_table(landed: DataFrame, dataset: str) -> DataFrame:
    """Rows of the landed members of ``dataset`` (students, faculty or courses), ``TP_SEXO`` recoded, with their ``archive_id``."""
    declared = dict(c.split() for c in _COLUMNS[dataset].split(", "))
    lines = member_lines(landed, dataset, declared, _KNOWN_EXTRAS)
    return with_sex_recode(lines) if "TP_SEXO" in declared else lines


def convert_members(spark: SparkSession, source: str, target: str, dataset: str) -> DataFrame:
    """Convert one dataset alone, from the folder ``source`` that archives were landed in to Parquet at ``target``."""
    write_parquet(members_table(landed_members(spark, source), dataset), target)
    return spark.read.parquet(target)


def arrivals(landed: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Per archive and dataset its status, unpacked bytes, rows and women; the numbers are NULL unless it landed."""
    archives = landed.select("archive_id", "status").distinct()
    grid = archives.withColumn("dataset", F.explode(F.array(*map(F.lit, DATASETS))))
    sizes = landed.where("status = 'landed'").groupBy("archive_id", "dataset").agg(F.sum("n_bytes").alias("size_bytes"))
    counts = None
    for dataset, table in tables.items():
        women = F.count_if(F.col("TP_SEXO") == "F") if "TP_SEXO" in table.columns else F.lit(None).cast("bigint")
        part = table.groupBy("archive_id").agg(F.count("*").alias("n_rows"), women.alias("n_female")).withColumn("dataset", F.lit(dataset))
        counts = part if counts is None else counts.unionByName(part)
    arrived = F.col("status") == LANDED
    return grid.join(sizes, ["archive_id", "dataset"], "left").join(counts, ["archive_id", "dataset"], "left").select(
        "archive_id", "dataset", "status", "size_bytes",
        F.when(arrived, F.coalesce("n_rows", F.lit(0))).alias("n_rows"),
        F.when(arrived & F.col("dataset").isin(*(d for d, t in tables.items() if "TP_SEXO" in t.columns)), F.coalesce("n_female", F.lit(0))).alias("n_female"),
    )


def refresh_lake(archives: DataFrame, lake: Lake) -> DataFrame:
    """Full reload: land ``archives``, convert each dataset, publish it as ``census_<dataset>`` and report what arrived.

    ``archives`` is as :func:`land_archives` takes it.  Landed files of earlier runs are replaced.  A dataset whose
    conversion fails keeps its last published version, and the error is raised after the others were published.
    The report, as :func:`arrivals` gives it, is published as ``census_arrivals``.
    """
    landed = land_archives(archives, f"{lake.root}/landing/census")
    tables, errors = {}, {}
    for dataset in DATASETS:
        try:
            tables[dataset] = lake.publish(f"census_{dataset}", members_table(landed, dataset))
        except Exception as error:
            log.exception("conversion of %s failed", dataset)
            errors[dataset] = error
    if errors:
        raise RuntimeError(f"census refresh failed for {', '.join(errors)}") from next(iter(errors.values()))
    return lake.publish("census_arrivals", arrivals(landed, tables))


def rows_by_dataset(report: DataFrame) -> DataFrame:
    """``dataset, n_rows`` for every dataset of a refresh report, 0 where nothing landed."""
    datasets = report.sparkSession.createDataFrame([(d,) for d in DATASETS], "dataset string")
    counts = report.groupBy("dataset").agg(F.sum("n_rows").alias("n_rows"))
    return datasets.join(counts, "dataset", "left").select("dataset", F.coalesce("n_rows", F.lit(0)).alias("n_rows"))


def refresh_census_lake(spark: SparkSession, archive_glob: str, root: str) -> DataFrame:
    """Full refresh of the lake in ``root`` from the ZIP files matching ``archive_glob``; the rows of each dataset."""
    return rows_by_dataset(refresh_lake(archives_at(spark, archive_glob), Lake(spark, root)))


def refresh_lake_from_archives(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Refresh the lasting census tables from the lake's ZIP files and report what arrived from each."""
    return refresh_lake(lake_table(spark, lake_dir, "archive_files"), warehouse_lake(spark, "census"))


# ---------------------------------------------------------------------------
# Current versions
# ---------------------------------------------------------------------------

ENROLMENT_KEY = ("ID_ALUNO", "CO_CURSO")


# Wide text column used only as the last tie-break: a query that does not read it
# gets the same rows whichever of the tied copies is kept, so its scan and
# shuffle can leave the column out.
_LAST_TIE_BREAK = ("NO_ALUNO",)


def enrolment_order(df: DataFrame):
    """Latest load first, then the smallest status, then the other columns (names last)."""
    lead = [F.col("DT_CARGA").desc(), F.col("TP_SITUACAO").asc_nulls_last()]
    narrow = total_order(df, lead, exclude=("DT_CARGA", "TP_SITUACAO", *ENROLMENT_KEY, *_LAST_TIE_BREAK))
    return narrow + [F.col(c).asc_nulls_first() for c in _LAST_TIE_BREAK if c in df.columns]


def without_last_tie_break(students: DataFrame) -> DataFrame:
    """Drop the columns used only as the last tie-break; queries that do not read
    them get the same rows and a narrower scan and shuffle."""
    return students.drop(*_LAST_TIE_BREAK)


def current_enrolment_rows(students: DataFrame) -> DataFrame:
    """Per (``ID_ALUNO``, ``CO_CURSO``) the current row of a student table."""
    return latest_per_key(students, ENROLMENT_KEY, enrolment_order(students))


def current_course_rows(courses: DataFrame) -> DataFrame:
    """Per ``CO_CURSO`` the row with the latest ``DT_CARGA`` (rows equal on both are
    copies, so no further tie-break is needed and unused columns are pruned)."""
    return latest_per_key(courses, ["CO_CURSO"], [F.col("DT_CARGA").desc()])


def merge_enrolment_load(table: SnapshotTable, load: DataFrame, tag: str | None = None) -> int | None:
    """Upsert a student load into the current-enrolment table (recoded ``TP_SEXO``).

    A row older than the stored version never replaces it, and a load whose tag
    was already applied is skipped."""
    recoded = with_sex_recode(load)
    return table.merge(recoded, ENROLMENT_KEY, enrolment_order(recoded), tag)


def merge_course_load(table: SnapshotTable, load: DataFrame, tag: str | None = None) -> int | None:
    """Merge a course load into the course snapshot; the stored row stays when newer."""
    return table.merge(
        load, ["CO_CURSO"], total_order(load, [F.col("DT_CARGA").desc()], ("CO_CURSO", "DT_CARGA")), tag
    )


def current_enrolments(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Merge the student table as one load into a fresh current-enrolment table."""
    table = SnapshotTable(spark, workspace(spark, "current_enrolments"))
    students = lake_table(spark, lake_dir, "census_students")
    merge_enrolment_load(table, students, tag="census_students")
    current = table.read()
    return current if current is not None else with_sex_recode(students.limit(0))


def current_courses(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Merge the course table as one load into a fresh course snapshot."""
    table = SnapshotTable(spark, workspace(spark, "current_courses"))
    courses = lake_table(spark, lake_dir, "census_courses")
    merge_course_load(table, courses, tag="census_courses")
    current = table.read()
    return current if current is not None else courses.limit(0)


def publish_course_loads(courses: DataFrame, lake: Lake, name: str = "course_versions") -> SnapshotTable:
    """Publish each day's load of ``courses`` as a version of the lasting table ``name``; days already published are skipped.

    A version holds the current courses of all loads up to its day.  A day that arrives after a later one was
    published becomes a version after it, in which newer rows stay.
    """
    table = lake.table(name, compact_after=None)
    loads = courses.where("DT_CARGA is not null").withColumn("_load", F.to_date("DT_CARGA"))
    order = total_order(courses, [F.col("DT_CARGA").desc()], ("CO_CURSO", "DT_CARGA"))
    last = table.log().agg(F.max("tag")).first()[0]
    if last is not None:
        known = F.broadcast(table.log().select(F.col("tag").cast("date").alias("_load")))  # one row per published day
        late = loads.where(F.col("_load") < F.lit(last).cast("date")).join(known, "_load", "left_anti")
        for (day,) in late.select("_load").distinct().orderBy("_load").collect():
            table.merge(late.where(F.col("_load") == day).drop("_load"), ["CO_CURSO"], order, tag=str(day))
    if table.merge_loads(loads, "_load", ["CO_CURSO"], order) or last is not None:
        lake.register(name)
    return table


def course_versions(table: SnapshotTable) -> DataFrame:
    """Per version of a course table: its day, courses and seats, and how many courses were added or changed."""
    log = table.log().select("version", F.col("tag").cast("date").alias("version_day"))
    if log.isEmpty():
        return table.spark.createDataFrame([], "version_day date, n_courses bigint, n_seats bigint, n_added bigint, n_changed bigint")
    rows = table.changed_rows()
    in_time = Window.partitionBy("CO_CURSO").orderBy("_version")
    content = F.struct(*(c for c in rows.columns if c not in ("CO_CURSO", "DT_CARGA", "_version")))
    seats = F.coalesce("QT_VAGAS", F.lit(0)).cast("bigint")
    steps = rows.select(
        F.col("_version").alias("version"), (F.row_number().over(in_time) == 1).alias("added"),
        (~content.eqNullSafe(F.lag(content).over(in_time))).alias("differs"),
        (seats - F.coalesce(F.lag(seats).over(in_time), F.lit(0))).alias("more_seats"),
    )
    per_version = steps.groupBy("version").agg(
        F.count_if("added").alias("n_added"), F.count_if(~F.col("added") & F.col("differs")).alias("n_changed"), F.sum("more_seats").alias("more_seats"))
    so_far = Window.orderBy("version")  # one row per version
    return log.join(per_version, "version", "left").na.fill(0).select(
        "version_day", F.sum("n_added").over(so_far).alias("n_courses"), F.sum("more_seats").over(so_far).alias("n_seats"), "n_added", "n_changed")


def publish_course_versions(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Publish all course loads of the lake day by day to a new table and report its versions."""
    return course_versions(publish_course_loads(lake_table(spark, lake_dir, "census_courses"), Lake(spark, workspace(spark, "course_versions"))))


# Rules a landed student row must pass, in the order they are checked.  The
# first, unknown_course, needs the course table (a ``known_course`` flag).
STUDENT_RULES = (
    ("unknown_course", "NOT known_course"),
    ("bad_sex_code", "TP_SEXO IS NULL OR TP_SEXO NOT IN ('1', '2')"),
    ("bad_age", "NU_IDADE IS NULL OR NU_IDADE < 14 OR NU_IDADE > 100"),
    ("wrong_year", "NU_ANO_CENSO IS NULL OR NU_ANO_CENSO <> 2019"),
)


def first_broken_rule(rules=STUDENT_RULES) -> F.Column:
    expr = None
    for name, cond in rules:
        c = F.expr(cond)
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return expr


def with_student_checks(students: DataFrame, courses: DataFrame) -> DataFrame:
    """Add ``reason``: the first rule a student row breaks, NULL when it passes.

    Course codes are de-duplicated before the join, so the join meets one row per
    course; adaptive execution broadcasts that side when small and splits the
    partitions of hot courses otherwise."""
    known = courses.select("CO_CURSO").distinct().withColumn("known_course", F.lit(True))
    flagged = students.join(known, "CO_CURSO", "left").withColumn(
        "known_course", F.coalesce(F.col("known_course"), F.lit(False))
    )
    return flagged.withColumn("reason", first_broken_rule()).select(*students.columns, "reason")


def quarantine_students(spark: SparkSession, students: DataFrame, courses: DataFrame, root: str) -> DataFrame:
    """Check student rows in one pass and write them under ``root`` partitioned by
    outcome: passing rows to ``root/outcome=passed`` (the processed table) and
    failing rows, all columns plus ``reason``, to ``root/outcome=quarantined``.
    Returns ``passing, failing`` row counts, read from the written files' footers."""
    checked = with_student_checks(students, courses).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("passed")).otherwise(F.lit("quarantined"))
    )
    write_parquet(checked, root, partition_by="outcome")
    written = spark.read.parquet(root)
    counts = written.groupBy().agg(
        F.count_if(F.col("outcome") == "passed").alias("passing"),
        F.count_if(F.col("outcome") == "quarantined").alias("failing"),
    )
    return counts


def processed_students(spark: SparkSession, root: str) -> DataFrame:
    """Passing rows written by :func:`quarantine_students`."""
    return spark.read.parquet(root).where(F.col("outcome") == "passed").drop("outcome", "reason")


def quarantined_students(spark: SparkSession, root: str) -> DataFrame:
    """Failing rows, all columns plus ``reason``, written by :func:`quarantine_students`."""
    return spark.read.parquet(root).where(F.col("outcome") == "quarantined").drop("outcome")


def validate_students_quarantine(spark: SparkSession, lake_dir: str, root: str | None = None) -> DataFrame:
    """Run the student checks and return the quarantined rows' key columns and reason.

    Checked rows are written under ``root``, by default a new scratch folder that the log names."""
    root = root or workspace(spark, "student_checks")
    students = lake_table(spark, lake_dir, "census_students")
    counts = quarantine_students(spark, students, lake_table(spark, lake_dir, "census_courses"), root).first()
    log.info("student checks: %d rows passed, %d quarantined, written to %s", counts.passing, counts.failing, root)
    return quarantined_students(spark, root).select("ID_ALUNO", "CO_CURSO", "DT_CARGA", "reason")


def register_lake_tables(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Publish courses and institutions, then overwrite courses with one more column
    and publish again; report rows and columns seen through each name."""
    root = workspace(spark, "register_lake_tables")
    courses_path, inst_path = f"{root}/census_courses", f"{root}/institutions"
    courses = lake_table(spark, lake_dir, "census_courses")
    write_parquet(courses, courses_path)
    register_table(spark, "census_courses", courses_path)
    write_parquet(lake_table(spark, lake_dir, "institutions"), inst_path)
    register_table(spark, "institutions", inst_path)
    wider = courses.withColumn("course_name_len", F.char_length("NO_CURSO"))
    write_parquet(wider, courses_path)
    register_table(spark, "census_courses", courses_path)
    parts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(spark.table(name).columns)).alias("n_columns")
        )
        for name in ("census_courses", "institutions")
    ]
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------------------
# SQL stating the expected result (DuckDB dialect) over the same tables, used by the tests.
# ---------------------------------------------------------------------------

# Ties between different rows on (DT_CARGA, TP_SITUACAO) are broken by the
# remaining columns in table order, the name last, ascending with NULLs first,
# as the jobs do.
_TIE_BREAK = ", ".join(
    f"{c} ASC NULLS FIRST"
    for c in ["CO_IES", "NU_ANO_CENSO", "TP_SEXO", "NU_IDADE", "TP_COR_RACA", "IN_INGRESSANTE",
              "TP_MODALIDADE_ENSINO", "SG_UF_NASCIMENTO", "NO_ALUNO"]
)

CURRENT_VERSIONS_SQL = f"""
WITH cur AS (
  SELECT * FROM census_students
  QUALIFY row_number() OVER (PARTITION BY ID_ALUNO, CO_CURSO
                             ORDER BY DT_CARGA DESC, TP_SITUACAO, {_TIE_BREAK}) = 1),
cc AS (
  SELECT * FROM census_courses
  QUALIFY row_number() OVER (PARTITION BY CO_CURSO ORDER BY DT_CARGA DESC) = 1)
"""


VALIDATE_STUDENTS_QUARANTINE_SQL = """
SELECT ID_ALUNO, CO_CURSO, DT_CARGA,
       CASE WHEN CO_CURSO NOT IN (SELECT CO_CURSO FROM census_courses) THEN 'unknown_course'
            WHEN TP_SEXO IS NULL OR TP_SEXO NOT IN ('1', '2') THEN 'bad_sex_code'
            WHEN NU_IDADE IS NULL OR NU_IDADE NOT BETWEEN 14 AND 100 THEN 'bad_age'
            WHEN NU_ANO_CENSO IS NULL OR NU_ANO_CENSO <> 2019 THEN 'wrong_year' END AS reason
FROM census_students WHERE reason IS NOT NULL"""


CURRENT_ENROLMENTS_SQL = f"""
SELECT * FROM (
  SELECT * REPLACE (CASE WHEN TP_SEXO = '1' THEN 'F' ELSE 'M' END AS TP_SEXO) FROM census_students)
QUALIFY row_number() OVER (PARTITION BY ID_ALUNO, CO_CURSO
                           ORDER BY DT_CARGA DESC, TP_SITUACAO, {_TIE_BREAK}) = 1"""

CURRENT_COURSES_SQL = CURRENT_VERSIONS_SQL + "SELECT * FROM cc"


PUBLISH_COURSE_VERSIONS_SQL = """
WITH days AS (SELECT version_day, lag(version_day) OVER (ORDER BY version_day) AS day_before
              FROM (SELECT DISTINCT CAST(DT_CARGA AS DATE) AS version_day FROM census_courses)),
held AS (SELECT version_day, day_before, c.* FROM days JOIN census_courses c ON CAST(c.DT_CARGA AS DATE) <= version_day
         QUALIFY row_number() OVER (PARTITION BY version_day, CO_CURSO ORDER BY DT_CARGA DESC) = 1),
content AS (SELECT version_day, day_before, CO_CURSO, coalesce(QT_VAGAS, 0) AS seats,
                   row(CO_IES, NO_CURSO, CO_CINE_ROTULO, NO_CINE_AREA_GERAL, TP_GRAU_ACADEMICO, TP_MODALIDADE_ENSINO,
                       QT_VAGAS, CO_MUNICIPIO) AS content FROM held)
SELECT a.version_day, count(*) AS n_courses, CAST(sum(a.seats) AS BIGINT) AS n_seats,
       count(*) FILTER (b.CO_CURSO IS NULL) AS n_added,
       count(*) FILTER (b.CO_CURSO IS NOT NULL AND a.content IS DISTINCT FROM b.content) AS n_changed
FROM content a LEFT JOIN content b ON b.version_day = a.day_before AND b.CO_CURSO = a.CO_CURSO GROUP BY a.version_day"""

REGISTER_LAKE_TABLES_SQL = """
SELECT 'census_courses' AS table_name, count(*) AS n_rows, 11 AS n_columns FROM census_courses
UNION ALL SELECT 'institutions', count(*), 7 FROM institutions"""


USAGE = """usage: python -m microlake.plans.census refresh ARCHIVE_GLOB ROOT
       python -m microlake.plans.census students|faculty|courses SOURCE TARGET"""


def main(argv: list[str] | None = None) -> int:
    """One full refresh from archives, or one conversion of landed text files, to be started by any scheduler."""
    import sys

    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 3 or args[0] not in ("refresh", *CENSUS_DATASETS):
        print(USAGE, file=sys.stderr)
        return 2
    job, source, target = args
    spark = SparkSession.builder.appName(f"census-{job}").getOrCreate()
    if job == "refresh":
        for row in refresh_census_lake(spark, source, target).collect():
            print(f"{row.dataset}: {row.n_rows} rows")
    else:
        print(f"{job}: {CENSUS_DATASETS[job][2](spark, source, target).count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
