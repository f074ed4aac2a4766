"""Passenger list: the generic semicolon-to-Parquet converter and its analyses.

The converter is the lake's generic job: source and target paths come as
arguments (``python -m microlake.plans.passengers SOURCE TARGET``), it reports
the schema it read and a preview, and replaces the target folder.
"""

from __future__ import annotations

import logging
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.functions.numbers import format_two_decimals
from microlake.operators.columns import preview
from microlake.operators.ordering import exact_medians
from microlake.operators.profile import describe_schema
from microlake.plans.lake import PASSENGERS_SCHEMA, lake_table
from microlake.session import workspace
from microlake.sinks.parquet import write_parquet
from microlake.sources.delimited import SEMICOLON_UTF8, Dialect, read_delimited

log = logging.getLogger(__name__)


def convert_to_parquet(
    spark: SparkSession,
    source: str,
    target: str,
    dialect: Dialect = SEMICOLON_UTF8,
    schema: str | None = None,
) -> DataFrame:
    """Convert delimited text to Parquet unchanged; log the schema and first rows."""
    df = read_delimited(spark, source, dialect, schema)
    for r in describe_schema(df).collect():
        log.info("column %d %s %s nullable=%s", r.ordinal, r.column_name, r.data_type, r.nullable)
    write_parquet(df, target)
    written = spark.read.parquet(target)
    for row in preview(written, 5).collect():
        log.info("row %s", row)
    return written


def convert_passengers(spark: SparkSession, source: str, target: str) -> DataFrame:
    """The generic converter applied to the passenger list with its declared schema."""
    return convert_to_parquet(spark, source, target, SEMICOLON_UTF8, PASSENGERS_SCHEMA)


def _passengers(spark, lake_dir) -> DataFrame:
    return lake_table(spark, lake_dir, "passengers")


def _distinct_passengers(spark, lake_dir) -> DataFrame:
    """Each passenger once; repeated rows of a passenger are exact copies."""
    return _passengers(spark, lake_dir).distinct()


def preview_passengers(spark: SparkSession, lake_dir: str) -> DataFrame:
    return preview(_passengers(spark, lake_dir), 20, "passenger_id")


def format_passenger_fare(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _passengers(spark, lake_dir).select("passenger_id", format_two_decimals("fare").alias("fare_text"))


def sex_norm(c: str = "sex") -> F.Column:
    s = F.lower(F.trim(F.col(c)))
    return (
        F.when(s.isin("female", "f"), F.lit("female"))
        .when(s.isin("male", "m"), F.lit("male"))
        .otherwise(F.lit("unknown"))
    )


def passenger_survival_by_class_sex(spark: SparkSession, lake_dir: str) -> DataFrame:
    return (
        _distinct_passengers(spark, lake_dir)
        .groupBy("pclass", sex_norm().alias("sex_norm"))
        .agg(F.count(F.lit(1)).alias("n_passengers"), F.count_if(F.col("survived") == 1).alias("n_survived"))
        .withColumn("survival_rate", F.col("n_survived") / F.col("n_passengers"))
    )


def passenger_fare_stats_by_class(spark: SparkSession, lake_dir: str) -> DataFrame:
    return _distinct_passengers(spark, lake_dir).groupBy("pclass").agg(
        F.count(F.lit(1)).alias("n_passengers"),
        F.count("fare").alias("n_fare"),
        F.avg("fare").alias("mean_fare"),
        F.min("fare").alias("min_fare"),
        F.max("fare").alias("max_fare"),
    )


def with_class_median_age(passengers: DataFrame) -> DataFrame:
    """Add ``age_filled`` (age, else the exact median age of the class) and ``imputed``.

    The class medians are one small aggregate joined back on ``pclass``."""
    medians = exact_medians(passengers, "pclass", "age").withColumnRenamed("median", "_median")
    return (
        passengers.join(medians, "pclass", "left")
        .withColumn("age_filled", F.coalesce(F.col("age"), F.col("_median")))
        .withColumn("imputed", F.col("age").isNull())
        .drop("_median")
    )


def impute_passenger_age_by_class(spark: SparkSession, lake_dir: str) -> DataFrame:
    return with_class_median_age(_distinct_passengers(spark, lake_dir)).select(
        "passenger_id", "pclass", "age", "age_filled", "imputed"
    )


def overwrite_processed_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write every passenger, then replace the folder with the female rows only."""
    target = workspace(spark, "passengers_processed")
    passengers = _passengers(spark, lake_dir)
    write_parquet(passengers, target)
    write_parquet(passengers.where(F.col("sex") == "female"), target)
    return spark.read.parquet(target)


def main(argv: list[str] | None = None) -> int:
    """``python -m microlake.plans.passengers SOURCE TARGET``: the generic converter."""
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) != 2:
        print("usage: python -m microlake.plans.passengers SOURCE TARGET", file=sys.stderr)
        return 2
    logging.basicConfig(level=logging.INFO)
    spark = SparkSession.builder.appName("convert-delimited").getOrCreate()
    convert_to_parquet(spark, args[0], args[1])
    return 0


if __name__ == "__main__":
    raise SystemExit(main())


# ---------------------------------------------------------------------------
# SQL stating the expected result (DuckDB dialect) over the same tables, used by the tests.
# ---------------------------------------------------------------------------

PREVIEW_PASSENGERS_SQL = "SELECT * FROM passengers ORDER BY passenger_id LIMIT 20"

FORMAT_PASSENGER_FARE_SQL = "SELECT passenger_id, printf('%.2f', fare) AS fare_text FROM passengers"

_SEX_NORM_SQL = """CASE WHEN lower(trim(sex)) IN ('female', 'f') THEN 'female'
                        WHEN lower(trim(sex)) IN ('male', 'm') THEN 'male' ELSE 'unknown' END"""

PASSENGER_SURVIVAL_BY_CLASS_SEX_SQL = f"""
SELECT pclass, {_SEX_NORM_SQL} AS sex_norm, count(*) AS n_passengers,
       count(*) FILTER (WHERE survived = 1) AS n_survived,
       (count(*) FILTER (WHERE survived = 1))::DOUBLE / count(*) AS survival_rate
FROM (SELECT DISTINCT * FROM passengers) GROUP BY 1, 2"""

PASSENGER_FARE_STATS_BY_CLASS_SQL = """
SELECT pclass, count(*) AS n_passengers, count(fare) AS n_fare, avg(fare) AS mean_fare,
       min(fare) AS min_fare, max(fare) AS max_fare
FROM (SELECT DISTINCT * FROM passengers) GROUP BY 1"""

IMPUTE_PASSENGER_AGE_BY_CLASS_SQL = """
WITH p AS (SELECT DISTINCT * FROM passengers),
m AS (SELECT pclass, median(age) AS med FROM p GROUP BY 1)
SELECT passenger_id, pclass, age, coalesce(age, med) AS age_filled, age IS NULL AS imputed
FROM p JOIN m USING (pclass)"""

OVERWRITE_PROCESSED_TABLE_SQL = "SELECT * FROM passengers WHERE sex = 'female'"
