"""Streaming order jobs over a folder of order-message files.

* :func:`run_basket_totals` keeps per-basket totals current.  Redeliveries are
  dropped with ``dropDuplicates("message_id")``, whose state remembers every
  id seen, so a copy arriving months later still counts once.  (Use the RocksDB
  state store provider for large id sets.)
* :func:`run_hourly_value` groups by hour of event time without a watermark:
  every window stays open and accepts late messages whenever they arrive.
* :func:`run_hourly_value_watermarked` sets a lateness limit: windows older
  than the watermark close, their state is dropped and later messages for them
  are ignored; de-duplication is bounded the same way.

Aggregates run in update mode; each micro-batch's changed rows are upserted
into a snapshot table tagged with the batch id, so a batch replayed after a
restart is skipped.

State is kept in ``state_partitions`` parts, by default two for each core of the
cluster (:func:`state_partitions_for`).  A stream keeps the number it first
started with for as long as its checkpoint lives.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.plans.orders import with_totals
from microlake.sinks.snapshots import SnapshotTable

ORDER_SCHEMA = (
    "message_id bigint, basket_id bigint, payload string, created_at timestamp_ntz, received_at timestamp_ntz"
)


def wall_clock_instant(c: str) -> Column:
    """A ``timestamp_ntz`` wall-clock value as the ``timestamp`` of the same reading in
    UTC, independent of the session time zone (watermarks need ``timestamp``)."""
    return F.expr(f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c}))")


def instant_wall_clock(c: Column) -> Column:
    """Inverse of :func:`wall_clock_instant`."""
    micros = F.unix_micros(c)
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), (micros / F.lit(1_000_000)).cast("decimal(18,6)")
    )


def hour_start(c: str) -> Column:
    """Start of the whole wall-clock hour of a ``timestamp_ntz``, as ``timestamp_ntz``
    (epoch-aligned tumbling window, so no session time zone is involved)."""
    return instant_wall_clock(F.window(wall_clock_instant(c), "1 hour").start)


def order_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ORDER_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def _totals(df: DataFrame, *keys) -> DataFrame:
    return (
        with_totals(df)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if("valid").alias("n_valid"),
            F.coalesce(F.sum("total"), F.lit(0.0)).alias("total_value"),
        )
    )


# Parts of the state on a small cluster, or while its executors are still starting.
_LEAST_STATE_PARTITIONS = 24


def state_partitions_for(spark: SparkSession) -> int:
    """In how many parts a new stream keeps its state: two for each core, never more than the session's shuffle partitions.

    Each part writes its files in every micro-batch, and each task reports on all parts, so that parts beyond what
    the cores can work on cost time and fill the driver with the square of their number."""
    useful = max(_LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    return min(int(spark.conf.get("spark.sql.shuffle.partitions")), useful)


@contextmanager
def _shuffle_partitions(spark: SparkSession, n: int):
    """The session's shuffle partitions are ``n`` inside; a stream started there keeps them."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, n)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _start(agg: DataFrame, apply, checkpoint: str, available_now: bool, state_partitions: int | None):
    """Start the stream of ``agg`` in update mode, each micro-batch going to ``apply``."""
    spark = agg.sparkSession
    writer = agg.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    with _shuffle_partitions(spark, state_partitions or state_partitions_for(spark)):
        return writer.start()


def _run_upsert(agg: DataFrame, sink: SnapshotTable, keys, checkpoint: str, select=None, available_now=True, state_partitions=None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        # The upsert reads the batch twice; keep it so the stateful plan runs once.
        out = (select(batch) if select else batch).persist()
        try:
            sink.upsert(out, keys, tag=f"batch-{batch_id}")
        finally:
            out.unpersist()

    return _start(agg, apply, checkpoint, available_now, state_partitions)


def run_basket_totals(spark, source, sink_root, checkpoint, files_per_trigger=None, available_now=True, state_partitions=None):
    """Start the per-basket totals stream; returns the ``StreamingQuery``."""
    stream = order_stream(spark, source, files_per_trigger).dropDuplicates(["message_id"])
    agg = _totals(stream, "basket_id")
    return _run_upsert(agg, SnapshotTable(spark, sink_root), ["basket_id"], checkpoint, available_now=available_now, state_partitions=state_partitions)


def run_hourly_value(spark, source, sink_root, checkpoint, files_per_trigger=None, available_now=True, state_partitions=None):
    """Start the hourly order value stream that accepts any lateness."""
    stream = order_stream(spark, source, files_per_trigger).dropDuplicates(["message_id"])
    agg = _totals(stream.withColumn("window_start", hour_start("created_at")), "window_start")
    return _run_upsert(agg, SnapshotTable(spark, sink_root), ["window_start"], checkpoint, available_now=available_now, state_partitions=state_partitions)


def run_hourly_value_watermarked(
    spark, source, sink_root, checkpoint, lateness: str = "6 hours", files_per_trigger=None, available_now=True, state_partitions=None
):
    """Start the hourly order value stream with a lateness limit on event time.

    Windows whose end is more than ``lateness`` behind the latest event time seen
    are closed: Spark drops their state, and the sink refuses further updates to
    them.  (With de-duplication ahead of the windowed aggregation, a late row can
    still reach the aggregation after its window's state was dropped; it would
    start a fresh partial count, so the sink, not the state, is the guard.)  The
    sink keeps ``last_event_time`` per window, the latest event seen in it."""
    stream = (
        order_stream(spark, source, files_per_trigger)
        .withColumn("event_time", wall_clock_instant("created_at"))
        .withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["message_id"])
    )
    agg = (
        with_totals(stream)
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if("valid").alias("n_valid"),
            F.coalesce(F.sum("total"), F.lit(0.0)).alias("total_value"),
            F.max("created_at").alias("last_event_time"),
        )
    )
    sink = SnapshotTable(spark, sink_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            instant_wall_clock(F.col("w.start")).alias("window_start"),
            "n_messages",
            "n_valid",
            "total_value",
            "last_event_time",
        )
        current = sink.read()
        if current is not None:
            latest = current.agg(F.max("last_event_time")).first()[0]
            if latest is not None:
                closed_before = F.lit(latest) - F.expr(f"INTERVAL {lateness}")
                window_end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
                out = out.where(window_end > closed_before)
        out = out.persist()
        try:
            sink.upsert(out, ["window_start"], tag=f"batch-{batch_id}")
        finally:
            out.unpersist()

    return _start(agg, apply, checkpoint, available_now, state_partitions)


def read_sink(spark: SparkSession, sink_root: str) -> DataFrame | None:
    """Current content of a streaming job's sink table."""
    return SnapshotTable(spark, sink_root).read()
