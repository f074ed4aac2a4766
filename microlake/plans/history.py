"""Census history: student files of several years as one table, cohorts followed through it, and
the periods for which each enrolment held a status.

Archives arrive as rows that hold a ZIP file's bytes; :mod:`microlake.sources.archives` lands and reads them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from microlake.plans.census import ENROLMENT_KEY, current_course_rows, with_sex_recode
from microlake.plans.lake import lake_table
from microlake.session import workspace
from microlake.sinks.catalog import Lake, warehouse_lake
from microlake.sinks.snapshots import SnapshotTable
from microlake.sources.archives import land_archives, member_lines

log = logging.getLogger(__name__)

#: Types of the known student columns; any other column of a file stays text.
HISTORY_TYPES = {
    "ID_ALUNO": "bigint", "CO_CURSO": "bigint", "CO_IES": "bigint", "NU_ANO_CENSO": "int", "NU_ANO_INGRESSO": "int",
    "NO_ALUNO": "string", "TP_SEXO": "string", "NU_IDADE": "int", "TP_COR_RACA": "int", "TP_SITUACAO": "int",
    "SG_UF_NASCIMENTO": "string", "IN_APOIO_SOCIAL": "int",
}


def load_history(archives: DataFrame, lake: Lake, table_name: str = "census_history") -> DataFrame:
    """Land `archives` in the lake's landing folder and publish their students as one table.

    Everything that an earlier run landed or published under these names is replaced."""
    landed = land_archives(archives, f"{lake.root}/landing/{table_name}")
    for row in landed.where("problem is not null").groupBy("status", "problem").count().orderBy(F.desc("count")).limit(20).collect():
        log.warning("%d archives %s: %s", row["count"], row["status"], row["problem"])
    return lake.publish(table_name, with_sex_recode(member_lines(landed, "students", HISTORY_TYPES)))


def load_census_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The student lines of all complete archives of the lake as one lasting table."""
    return load_history(lake_table(spark, lake_dir, "archive_files"), warehouse_lake(spark, "census"))


def follow_cohorts(students: DataFrame) -> DataFrame:
    """What became of those who entered a course in one year, census by census.

    An enrolment keeps its last known status in years without a row or with an empty status.
    """
    years = sorted(r[0] for r in students.select("NU_ANO_CENSO").where("NU_ANO_CENSO is not null").distinct().collect())
    entered = F.col("NU_ANO_INGRESSO") == F.col("NU_ANO_CENSO")
    yearly = students.groupBy(*ENROLMENT_KEY, "NU_ANO_CENSO").agg(F.min("TP_SITUACAO").alias("status"), F.max(entered).alias("entered"))
    known = F.when(F.col("status").isNotNull(), F.struct(F.col("NU_ANO_CENSO").alias("year"), "status"))
    each = yearly.groupBy(*ENROLMENT_KEY).agg(F.min(F.when(F.col("entered"), F.col("NU_ANO_CENSO"))).alias("entry_year"), F.collect_list(known).alias("known"))
    census_years = F.array(*map(F.lit, years)).cast("array<int>")
    followed = each.where("entry_year is not null").select(
        "CO_CURSO", "entry_year", "known", F.explode(F.filter(census_years, lambda y: y >= F.col("entry_year"))).alias("census_year"))
    status = F.array_max(F.filter("known", lambda k: k["year"] <= F.col("census_year")))["status"]
    counts = followed.select("CO_CURSO", "entry_year", "census_year", status.alias("status")).groupBy("CO_CURSO", "entry_year", "census_year").agg(
        F.count("*").alias("n_entrants"),
        F.count_if(F.col("status").isin(2, 3)).alias("n_enrolled"),
        F.count_if(F.col("status").isin(4, 5)).alias("n_dropped"),
        F.count_if(F.col("status") == 6).alias("n_graduated"),
        F.count_if(F.col("status") == 7).alias("n_deceased"),
    )
    return counts.withColumn("dropout_share", F.try_divide(F.col("n_dropped"), F.col("n_entrants") - F.col("n_deceased")))


def cohort_trajectories(spark: SparkSession, lake_dir: str) -> DataFrame:
    return follow_cohorts(load_census_history(spark, lake_dir))


#: Statuses of those who left a course, and of those who study in one or have finished it.
LEFT, STAYED = (4, 5), (2, 3, 6)


def leavers_by_area(students: DataFrame, courses: DataFrame) -> DataFrame:
    """Where those who leave a course go: ``from_area, to_area, n_leavings, mean_years``.

    ``students`` is a history as :func:`load_history` gives it, ``courses`` has one row per course.  Of several statuses
    in a year the smallest counts.  The next course is the first other one in which the student is, or has
    finished, in the year of leaving or later.  Pairs of courses are counted before they meet the course table.
    """
    known = students.where("ID_ALUNO is not null and CO_CURSO is not null and NU_ANO_CENSO is not null and TP_SITUACAO is not null")
    yearly = known.groupBy(*ENROLMENT_KEY, "NU_ANO_CENSO").agg(F.min("TP_SITUACAO").alias("status"))
    left = yearly.where(F.col("status").isin(*LEFT)).groupBy(*ENROLMENT_KEY).agg(F.min("NU_ANO_CENSO").alias("left_in"))
    there = yearly.where(F.col("status").isin(*STAYED)).select("ID_ALUNO", F.struct(F.col("NU_ANO_CENSO").alias("year"), F.col("CO_CURSO").alias("course")).alias("next"))
    later = (left["ID_ALUNO"] == there["ID_ALUNO"]) & (F.col("next.course") != F.col("CO_CURSO")) & (F.col("next.year") >= F.col("left_in"))
    moves = left.join(there, later, "left").groupBy(left["ID_ALUNO"], "CO_CURSO", "left_in").agg(F.min("next").alias("next"))
    pairs = moves.groupBy("CO_CURSO", F.col("next.course").alias("next_course")).agg(
        F.count("*").alias("n"), F.sum(F.col("next.year") - F.col("left_in")).alias("years"))
    area = courses.select(F.col("CO_CURSO").alias("_course"), F.substring("CO_CINE_ROTULO", 1, 2).alias("_area"))
    for course, name in (("CO_CURSO", "from_area"), ("next_course", "to_area")):
        pairs = pairs.join(area, F.col(course) == F.col("_course"), "left").withColumn(name, F.coalesce("_area", F.lit("unknown"))).drop("_course", "_area")
    to_area = F.when(F.col("next_course").isNull(), F.lit("none")).otherwise(F.col("to_area"))
    return pairs.groupBy("from_area", to_area.alias("to_area")).agg(F.sum("n").alias("n_leavings"), (F.sum("years") / F.sum("n")).alias("mean_years"))


def trace_course_leavers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Where all students of the lake's archives went who left a course."""
    return leavers_by_area(load_census_history(spark, lake_dir), current_course_rows(lake_table(spark, lake_dir, "census_courses")))


def merge_status_load(table: SnapshotTable, load: DataFrame, tag: str | None = None) -> int | None:
    """Add a load's statuses to the stored ones; of several at one load time the smallest counts.

    What is stored are statuses by load time, not periods, so a late load can split or join periods.
    """
    seen = load.select(*ENROLMENT_KEY, "DT_CARGA", "TP_SITUACAO")
    return table.merge(seen, [*ENROLMENT_KEY, "DT_CARGA"], [F.col("TP_SITUACAO").asc_nulls_last()], tag)


def status_periods(seen: DataFrame) -> DataFrame:
    """Periods of equal status from the statuses stored by `merge_status_load`."""
    in_time = Window.partitionBy(*ENROLMENT_KEY).orderBy("DT_CARGA")
    fresh = F.row_number().over(in_time) == 1
    changed = seen.withColumn("_starts", fresh | ~F.col("TP_SITUACAO").eqNullSafe(F.lag("TP_SITUACAO").over(in_time))).where("_starts")
    periods = changed.withColumn("valid_to", F.lead("DT_CARGA").over(in_time))
    return periods.select(*ENROLMENT_KEY, "TP_SITUACAO", F.col("DT_CARGA").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def enrolment_status_history(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Merge the student table as one load into a fresh status history and return its periods."""
    table = SnapshotTable(spark, workspace(spark, "status_history"))
    students = lake_table(spark, lake_dir, "census_students")
    merge_status_load(table, students, tag="census_students")
    seen = table.read()
    return status_periods(seen if seen is not None else students.limit(0))


# SQL stating the expected result (DuckDB dialect) over the same table, used by the tests.

ENROLMENT_STATUS_HISTORY_SQL = """
WITH seen AS (SELECT ID_ALUNO, CO_CURSO, DT_CARGA, min(TP_SITUACAO) AS TP_SITUACAO FROM census_students GROUP BY 1, 2, 3),
starts AS (SELECT * FROM seen
           QUALIFY lag(TP_SITUACAO) OVER (PARTITION BY ID_ALUNO, CO_CURSO ORDER BY DT_CARGA) IS DISTINCT FROM TP_SITUACAO)
SELECT ID_ALUNO, CO_CURSO, TP_SITUACAO, DT_CARGA AS valid_from, lead(DT_CARGA) OVER w AS valid_to,
       lead(DT_CARGA) OVER w IS NULL AS is_current
FROM starts WINDOW w AS (PARTITION BY ID_ALUNO, CO_CURSO ORDER BY DT_CARGA)"""
