"""Table profiles and summary statistics, computed by aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microlake.operators.ordering import exact_medians


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (every row counted) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def describe_schema(df: DataFrame) -> DataFrame:
    """``ordinal, column_name, data_type, nullable`` per column, in column order.

    This reads only the schema (metadata), never the data."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "ordinal int, column_name string, data_type string, nullable boolean"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """``column_name, n_rows, n_null, n_distinct`` per column.

    Null counts come from one aggregate over the table.  Distinct counts unpivot
    the table to ``(column, value)`` and de-duplicate, which partially
    aggregates before the shuffle, so a column with few values costs little.
    """
    spark = df.sparkSession
    cols = df.columns
    nulls = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"n_null_{i}") for i, c in enumerate(cols)],
    )
    stack_args = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in cols)
    long = df.selectExpr(f"stack({len(cols)}, {stack_args}) AS (column_name, value)").where(
        F.col("value").isNotNull()
    )
    distinct = long.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, ordinal int")
    null_long = nulls.selectExpr(
        "n_rows",
        "stack({}, {}) AS (column_name, n_null)".format(
            len(cols), ", ".join(f"'{c}', n_null_{i}" for i, c in enumerate(cols))
        ),
    )
    return (
        F.broadcast(names)
        .join(null_long, "column_name")
        .join(distinct, "column_name", "left")
        .select(
            "column_name",
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.col("n_null").cast("bigint").alias("n_null"),
            F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint").alias("n_distinct"),
            "ordinal",
        )
        .orderBy("ordinal")
        .drop("ordinal")
    )


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``column_name, n, mean, std, min, max, median`` per column (as doubles).

    ``std`` is the sample standard deviation (NULL when n < 2); ``median`` is
    exact, the mean of the two middle values for an even count.
    """
    cols = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', n{i}, mean{i}, CASE WHEN n{i} >= 2 THEN std{i} END, min{i}, max{i}"
        for i, c in enumerate(cols)
    )
    each = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in cols)
    medians = exact_medians(df.selectExpr(f"stack({len(cols)}, {each}) AS (column_name, value)"), "column_name", "value")
    stats = wide.selectExpr(f"stack({len(cols)}, {parts}) AS (column_name, n, mean, std, min, max)")
    # one median per column
    return stats.join(F.broadcast(medians), "column_name", "left").select(
        "column_name",
        F.col("n").cast("bigint").alias("n"),
        *[F.col(c).cast("double").alias(c) for c in ("mean", "std", "min", "max", "median")],
    )


def correlation_pairs(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation for every pair ``col_a`` before ``col_b``: ``col_a, col_b, n, r``.

    ``n`` counts rows where both are non-null; ``r`` is NULL when n < 2 or either
    column has zero variance over those rows.  Each row is expanded into its
    pairs in memory and aggregated per pair; partial aggregation leaves one row
    per pair and partition before the shuffle, so the shuffle stays tiny.
    """
    cols = list(columns or df.columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    args = ", ".join(
        f"'{a}', '{b}', CAST(`{a}` AS DOUBLE), CAST(`{b}` AS DOUBLE)" for a, b in pairs
    )
    long = df.selectExpr(f"stack({len(pairs)}, {args}) AS (col_a, col_b, x, y)").where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    stats = long.groupBy("col_a", "col_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("x", "y").alias("r"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    names = df.sparkSession.createDataFrame(
        [(a, b, k) for k, (a, b) in enumerate(pairs)], "col_a string, col_b string, k int"
    )
    ok = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return (
        F.broadcast(names)
        .join(stats, ["col_a", "col_b"], "left")
        .orderBy("k")
        .select(
            "col_a",
            "col_b",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            F.when(ok, F.col("r")).cast("double").alias("r"),
        )
    )
