"""Order messages: per-message totals, per-basket and per-day value, lateness,
amount quantiles and a quarantine of bad payloads.

Messages may be redelivered as exact copies, so every aggregate first keeps one
row per ``message_id``; that de-duplication shuffles on a fine-grained key, so
the basket that receives a tenth of the messages is not a hot key there.  Its
later per-basket aggregate is partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from microlake.functions.numbers import format_two_decimals
from microlake.functions.payloads import with_payload_fields
from microlake.plans.lake import lake_table
from microlake.session import workspace
from microlake.sinks.parquet import write_parquet

MESSAGE_PREFIX = "Total order value is: "


def _payloads(spark, lake_dir) -> DataFrame:
    return lake_table(spark, lake_dir, "order_payloads")


def distinct_messages(messages: DataFrame, *columns: str) -> DataFrame:
    """One row per ``message_id``, keeping ``columns`` (all when none are named).

    Redeliveries are exact copies of the message, so a distinct over the message
    id and the columns a query needs is the de-duplication; it plans as a hash
    aggregate that drops copies before the shuffle."""
    if not columns:
        return messages.distinct()
    keep = ["message_id", *[c for c in columns if c != "message_id"]]
    return messages.select(*keep).distinct()


def with_totals(messages: DataFrame) -> DataFrame:
    """Add ``reason`` (NULL when valid), ``valid`` and ``total`` (NULL unless valid)."""
    return with_payload_fields(messages, reason="reason", total="total").withColumn(
        "valid", F.col("reason").isNull()
    )


def order_totals_of(messages: DataFrame) -> DataFrame:
    """Per message row: ``total_order_value`` and the rendered message."""
    totals = with_payload_fields(messages, reason=None, total="total_order_value")
    return totals.select(
        "message_id",
        "basket_id",
        "total_order_value",
        F.concat(F.lit(MESSAGE_PREFIX), format_two_decimals("total_order_value")).alias("message"),
    )


def order_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    return order_totals_of(_payloads(spark, lake_dir))


def parse_payload_map(spark: SparkSession, lake_dir: str) -> DataFrame:
    """One row per qualifying message and distinct key: ``message_id, order_id, amount``.

    Payloads are parsed where they are read and only the exploded rows are
    de-duplicated (redeliveries are identical, so they explode identically): the
    shuffle carries ids and amounts, not payload text."""
    msgs = _payloads(spark, lake_dir).select("message_id", "payload")
    parsed = with_payload_fields(msgs, reason=None, entries="entries")
    # inline_outer (then dropping the NULL key it emits for an empty or NULL array)
    # keeps the optimizer from inferring a size filter that would parse twice.
    exploded = parsed.select("message_id", F.inline_outer("entries")).where(F.col("key").isNotNull())
    return exploded.select(
        "message_id", F.col("key").alias("order_id"), F.col("value").alias("amount")
    ).distinct()


def totals_by(messages: DataFrame, *keys) -> DataFrame:
    """``n_messages, n_valid, total_value`` per key over distinct messages.

    Each payload is parsed where it is read; redeliveries are identical, so they
    parse identically and the de-duplication runs on ``message_id``, the keys and
    the message's (valid, total), a narrow shuffle without the payload text."""
    key_cols = [k for k in keys if isinstance(k, str)]
    per_message = (
        with_totals(messages.select("message_id", "payload", *key_cols))
        .select("message_id", *key_cols, "valid", "total")
        .distinct()
    )
    return per_message.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count_if("valid").alias("n_valid"),
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("total_value"),
    )


def basket_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    return totals_by(_payloads(spark, lake_dir), "basket_id")


def daily_order_value(spark: SparkSession, lake_dir: str) -> DataFrame:
    msgs = _payloads(spark, lake_dir).withColumn("day", F.to_date("created_at"))
    return totals_by(msgs, "day")


def late_order_report(spark: SparkSession, lake_dir: str, late_after_seconds: int = 3600) -> DataFrame:
    msgs = distinct_messages(_payloads(spark, lake_dir), "created_at", "received_at")
    # Microseconds between two wall-clock timestamps, independent of the session time zone.
    micros = F.expr("timestampdiff(MICROSECOND, created_at, received_at)")
    lag = F.floor(micros / 1_000_000).cast("bigint")
    return (
        msgs.select(F.to_date("created_at").alias("day"), lag.alias("lag"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count_if(F.col("lag") > late_after_seconds).alias("n_late"),
            F.max("lag").alias("max_lag_seconds"),
        )
    )


def order_amount_quantiles(spark: SparkSession, lake_dir: str, accuracy: int = 10000) -> DataFrame:
    qs = [0.5, 0.9, 0.99]
    amounts = parse_payload_map(spark, lake_dir).where(F.col("amount").isNotNull())
    return amounts.agg(F.percentile_approx("amount", qs, accuracy).alias("a")).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("a").alias("amount")))
    )


def quarantine_bad_payloads(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Write failing messages with their reason to a quarantine folder and return it.

    Payloads are checked where they are read, so only failing messages reach the
    de-duplication shuffle."""
    checked = with_payload_fields(_payloads(spark, lake_dir).select("message_id", "basket_id", "payload"))
    bad = checked.where(F.col("reason").isNotNull()).select("message_id", "basket_id", "reason").distinct()
    target = workspace(spark, "payload_quarantine")
    write_parquet(bad, target)
    return spark.read.parquet(target)


# ---------------------------------------------------------------------------
# SQL stating the expected result (DuckDB dialect) over the same tables, used by the tests.
# ---------------------------------------------------------------------------

LATE_ORDER_REPORT_SQL = """
SELECT created_at::DATE AS day, count(*) AS n_messages, count(*) FILTER (WHERE lag > 3600) AS n_late,
       max(lag) AS max_lag_seconds
FROM (SELECT *, floor(date_diff('microsecond', created_at, received_at) / 1000000)::BIGINT AS lag
      FROM (SELECT DISTINCT * FROM order_payloads))
GROUP BY 1"""
