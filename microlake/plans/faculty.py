"""Faculty analytics over the processed census tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.functions.codes import SEX_LABELS, recode
from microlake.plans.lake import lake_table


def faculty_by_institution_degree(spark: SparkSession, lake_dir: str) -> DataFrame:
    return (
        lake_table(spark, lake_dir, "census_faculty")
        .select("CO_IES", "TP_ESCOLARIDADE", "ID_DOCENTE")
        .distinct()
        .groupBy("CO_IES", "TP_ESCOLARIDADE")
        .agg(F.count(F.lit(1)).alias("n_faculty"))
    )

def faculty_sex_share_by_category(spark: SparkSession, lake_dir: str) -> DataFrame:
    sex = recode("TP_SEXO", SEX_LABELS)
    per_ies = (
        lake_table(spark, lake_dir, "census_faculty")
        .distinct()
        .groupBy("CO_IES")
        .agg(
            F.count_if(sex == "F").alias("n_f"),
            F.count_if(sex.isNotNull()).alias("n_known"),
            F.count_if(sex.isNull()).alias("n_unknown"),
        )
    )
    inst = lake_table(spark, lake_dir, "institutions").select(
        "CO_IES", F.col("TP_CATEGORIA_ADMINISTRATIVA").alias("category")
    )
    return (
        per_ies.join(inst, "CO_IES")
        .groupBy("category")
        .agg(F.sum("n_known").alias("n_known"), F.sum("n_unknown").alias("n_unknown"), F.sum("n_f").alias("n_f"))
        .select(
            "category",
            F.col("n_known").cast("bigint").alias("n_known"),
            F.col("n_unknown").cast("bigint").alias("n_unknown"),
            F.when(F.col("n_known") > 0, F.col("n_f") / F.col("n_known")).alias("female_share"),
        )
    )

def recode_sex_strict(spark: SparkSession, lake_dir: str) -> DataFrame:
    return lake_table(spark, lake_dir, "census_faculty").select(
        "ID_DOCENTE", "CO_IES", "TP_SEXO", recode("TP_SEXO", SEX_LABELS).alias("sex")
    )


# ---------------------------------------------------------------------------
# SQL stating the expected result (DuckDB dialect) over the same tables, used by the tests.
# ---------------------------------------------------------------------------

FACULTY_BY_INSTITUTION_DEGREE_SQL = """
SELECT CO_IES, TP_ESCOLARIDADE, count(DISTINCT ID_DOCENTE) AS n_faculty FROM census_faculty GROUP BY ALL"""

FACULTY_SEX_SHARE_BY_CATEGORY_SQL = """
WITH f AS (SELECT DISTINCT * FROM census_faculty)
SELECT i.TP_CATEGORIA_ADMINISTRATIVA AS category,
       count(*) FILTER (WHERE f.TP_SEXO IN ('1', '2')) AS n_known,
       count(*) FILTER (WHERE f.TP_SEXO IS NULL OR f.TP_SEXO NOT IN ('1', '2')) AS n_unknown,
       CASE WHEN count(*) FILTER (WHERE f.TP_SEXO IN ('1', '2')) > 0
            THEN (count(*) FILTER (WHERE f.TP_SEXO = '1'))::DOUBLE
                 / count(*) FILTER (WHERE f.TP_SEXO IN ('1', '2')) END AS female_share
FROM f JOIN institutions i ON f.CO_IES = i.CO_IES GROUP BY 1"""

RECODE_SEX_STRICT_SQL = """
SELECT ID_DOCENTE, CO_IES, TP_SEXO, CASE TP_SEXO WHEN '1' THEN 'F' WHEN '2' THEN 'M' END AS sex
FROM census_faculty"""
