"""Streaming jobs: final results equal the batch queries, across a restart."""

from pyspark.sql import functions as F

from microlake.plans import orders
from microlake.plans.census import current_enrolment_rows, with_sex_recode
from microlake.sources.landed import parse_landed_lines
from microlake.streaming import orders as order_streams
from microlake.streaming import students as student_streams
from tests.helpers import assert_same_rows, spark_rows


def _write_slices(df, folder, col, n):
    ordered = df.withColumn("_s", F.abs(F.hash(col)) % n)
    for i in range(n):
        ordered.where(F.col("_s") == i).drop("_s").write.mode("append").parquet(folder)


def test_basket_totals_survive_restart(spark, data_dir, tmp_dir):
    path = f"{data_dir}/odd"
    msgs = spark.read.parquet(f"{path}/order_payloads.parquet")
    src, sink, ck = f"{tmp_dir}/src", f"{tmp_dir}/sink", f"{tmp_dir}/ck"
    first = msgs.where(F.col("message_id") % 2 == 0)
    second = msgs.where(F.col("message_id") % 2 == 1)
    # Redeliveries of earlier messages arrive again in the second part.
    _write_slices(first, src, "message_id", 2)
    order_streams.run_basket_totals(spark, src, sink, ck, files_per_trigger=1).awaitTermination()
    _write_slices(second.unionByName(first.limit(50)), src, "message_id", 2)
    order_streams.run_basket_totals(spark, src, sink, ck, files_per_trigger=1).awaitTermination()
    assert_same_rows(spark_rows(order_streams.read_sink(spark, sink)), spark_rows(orders.basket_totals(spark, path)))


def test_hourly_value_matches_batch(spark, data_dir, tmp_dir):
    path = f"{data_dir}/sf0.01"
    msgs = spark.read.parquet(f"{path}/order_payloads.parquet")
    src, sink, ck = f"{tmp_dir}/src", f"{tmp_dir}/sink", f"{tmp_dir}/ck"
    _write_slices(msgs, src, "received_at", 3)
    order_streams.run_hourly_value(spark, src, sink, ck, files_per_trigger=1).awaitTermination()
    want = orders.totals_by(msgs.withColumn("window_start", order_streams.hour_start("created_at")), "window_start")
    got = order_streams.read_sink(spark, sink)
    assert_same_rows(spark_rows(got.select(*want.columns)), spark_rows(want))


def test_watermarked_hourly_value_drops_only_late_messages(spark, data_dir, tmp_dir):
    path = f"{data_dir}/sf0.01"
    msgs = spark.read.parquet(f"{path}/order_payloads.parquet")
    src, sink, ck = f"{tmp_dir}/src", f"{tmp_dir}/sink", f"{tmp_dir}/ck"
    _write_slices(msgs, src, "received_at", 3)
    order_streams.run_hourly_value_watermarked(spark, src, sink, ck, files_per_trigger=1).awaitTermination()
    got = order_streams.read_sink(spark, sink)
    batch = orders.totals_by(msgs.withColumn("window_start", order_streams.hour_start("created_at")), "window_start")
    joined = got.alias("g").join(batch.alias("b"), "window_start")
    assert joined.count() == got.count()
    assert joined.where(F.col("g.n_messages") > F.col("b.n_messages")).count() == 0


def test_landed_ingest_exactly_once(spark, data_dir, tmp_dir):
    lines = spark.read.parquet(f"{data_dir}/odd/landing_lines.parquet")
    landing, target, ck = f"{tmp_dir}/landing", f"{tmp_dir}/out", f"{tmp_dir}/ck"
    uris = lines.select("file_uri").distinct().withColumn("_half", F.abs(F.hash("file_uri")) % 2)
    staged = lines.join(uris, "file_uri")
    for half in (0, 1):
        part = staged.where(F.col("_half") == half).drop("_half")
        part.repartition(3, "file_uri").write.mode("append").parquet(landing)
        student_streams.run_landed_ingest(spark, landing, target, ck, files_per_trigger=2).awaitTermination()
    got = student_streams.read_landed(spark, target)
    assert_same_rows(spark_rows(got), spark_rows(parse_landed_lines(lines)))


def test_student_upserts_equal_current_enrolments(spark, data_dir, tmp_dir):
    students = spark.read.parquet(f"{data_dir}/odd/census_students.parquet")
    src, table, ck = f"{tmp_dir}/src", f"{tmp_dir}/table", f"{tmp_dir}/ck"
    _write_slices(students, src, "NU_IDADE", 3)
    student_streams.run_student_upserts(spark, src, table, ck, files_per_trigger=1).awaitTermination()
    from microlake.sinks.snapshots import SnapshotTable

    got = SnapshotTable(spark, table).read()
    assert_same_rows(spark_rows(got), spark_rows(current_enrolment_rows(with_sex_recode(students))))


def test_watermark_drops_only_messages_beyond_the_lateness_limit(spark, tmp_dir):
    import datetime as dt

    # Made-up order messages: event times and payloads are invented for the test.
    def msg(mid, hour, minute, payload='{"1": 10.0}'):
        t = dt.datetime(2021, 1, 1, hour, minute)
        return (mid, 1, payload, t, t)

    schema = order_streams.ORDER_SCHEMA
    src, sink, ck = f"{tmp_dir}/src", f"{tmp_dir}/sink", f"{tmp_dir}/ck"
    batches = [
        [msg(1, 10, 0), msg(2, 10, 15)],
        [msg(3, 20, 0)],  # moves the watermark to 14:00 with a 6 hour limit
        [msg(4, 10, 30), msg(5, 15, 30), msg(1, 10, 0)],  # too late, in time, a redelivery
        [msg(6, 10, 45), msg(7, 21, 0)],  # too late again, after the 10:00 state is gone
    ]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(src)
    order_streams.run_hourly_value_watermarked(
        spark, src, sink, ck, lateness="6 hours", files_per_trigger=1
    ).awaitTermination()
    got = {str(r.window_start): (r.n_messages, r.total_value) for r in order_streams.read_sink(spark, sink).collect()}
    assert got == {
        "2021-01-01 10:00:00": (2, 20.0),
        "2021-01-01 20:00:00": (1, 10.0),
        "2021-01-01 15:00:00": (1, 10.0),
        "2021-01-01 21:00:00": (1, 10.0),
    }


def test_more_shuffle_partitions_do_not_split_the_state_further(spark, tmp_dir):
    # Order messages made up for the test.
    rows = spark.range(100).selectExpr("id AS message_id", "id % 7 AS basket_id", """'{"1": 2.0}' AS payload""",
                                       "TIMESTAMP_NTZ'2021-01-01 00:00:00' AS created_at", "TIMESTAMP_NTZ'2021-01-01 00:00:00' AS received_at")
    rows.write.parquet(f"{tmp_dir}/src")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    try:
        for run in (order_streams.run_basket_totals, order_streams.run_hourly_value, order_streams.run_hourly_value_watermarked):
            query = run(spark, f"{tmp_dir}/src", f"{tmp_dir}/{run.__name__}", f"{tmp_dir}/{run.__name__}_ck")
            query.awaitTermination()
            parts = {state.numShufflePartitions for progress in query.recentProgress for state in progress.stateOperators}
            assert parts == {max(24, 2 * spark.sparkContext.defaultParallelism)}
            assert order_streams.read_sink(spark, f"{tmp_dir}/{run.__name__}").agg(F.sum("n_messages")).first()[0] == 100
        assert spark.conf.get("spark.sql.shuffle.partitions") == "150"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
