"""Positions and running totals in one global order, without a single-partition window.

A window with no ``PARTITION BY`` moves every row to one task.  Instead the rows
are range-partitioned on the order, each partition is summed (one small row per
partition), the partition offsets are computed over those few rows, and the
running totals are finished inside each partition.  The range-partitioned data
is checkpointed first so that every branch of the plan sees the same partition
assignment, even if a stage is recomputed after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from microlake.session import ensure_checkpoint_dir


def exact_medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """``key, median``: the middle value of each key, or the mean of the two middle ones.

    Rows without a key or a value do not count.  Equal values are counted before they
    move, and the middle ranks are found in one global order, so no key's values
    have to fit in one task.
    """
    counts = values.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = global_running_totals(counts, [F.col(key), F.col(value)], "_n")
    ranked = ranked.select(key, value, (F.col("running_value") - F.col("_n")).alias("_before"), F.col("running_value").alias("_upto"))
    ends = ranked.groupBy(F.col(key).alias("_key")).agg(F.min("_before").alias("_first"), F.max("_upto").alias("_last"))
    # ranks from 1 in the global order; both are the same for an odd number of values
    low = F.floor((F.col("_first") + F.col("_last") + 1) / 2)
    high = F.ceil((F.col("_first") + F.col("_last") + 1) / 2)
    holds = lambda rank: (F.col("_before") < rank) & (rank <= F.col("_upto"))
    middle = ranked.join(ends, F.col(key) == F.col("_key")).where(holds(low) | holds(high))
    return middle.groupBy(key).agg(F.avg(value).alias("median"))


def global_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` (1-based) and ``running_value`` (sum of ``value`` up to and
    including the row) in the global ``order``, plus ``grand_total``.

    ``order`` must be a total order (unique per row) for positions to be unique.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    per_part = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_v"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
        F.coalesce(F.sum("_v").over(before), F.lit(0)).alias("_v_before"),
        F.sum("_v").over(Window.partitionBy(F.lit(1))).alias("grand_total"),
    )
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_part").orderBy(*order))).withColumn(
        "_run", F.sum(value).over(within)
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn("position", (F.col("_n_before") + F.col("_pos")).cast("bigint"))
        .withColumn("running_value", F.col("_v_before") + F.col("_run"))
        .drop("_part", "_pos", "_run", "_n_before", "_v_before")
    )
