"""Streaming student jobs: landed-file ingest and current-enrolment upserts.

* :func:`run_landed_ingest` watches a landing folder of line files (one file
  per landed file: ``file_uri, line_no, line``).  A micro-batch takes whole
  files, so each file's header is in the batch with its lines; the batch is
  parsed by :func:`microlake.sources.landed.parse_landed_lines` and written to
  ``<target>/batch_id=<n>``.  A batch replayed after a restart overwrites its
  own folder, so every line lands exactly once.
* :func:`run_raw_landed_ingest` does the same from raw landed text files,
  reading each new file line by line on the executors.
* :func:`run_student_upserts` merges each micro-batch of student rows into the
  current-enrolment snapshot table, tagged with the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from microlake.plans.census import merge_enrolment_load
from microlake.plans.lake import STUDENTS_SCHEMA
from microlake.sinks.snapshots import SnapshotTable
from microlake.sources.landed import STUDENT_HEADER, parse_landed_lines, read_line_files

LINES_SCHEMA = "file_uri string, line_no bigint, line binary"


def run_landed_ingest(spark, landing, target, checkpoint, files_per_trigger=None, available_now=True):
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    lines = reader.parquet(landing)

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_landed_lines(batch, STUDENT_HEADER)
        parsed.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")

    writer = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_raw_landed_ingest(spark, landing, target, checkpoint, files_per_trigger=None, available_now=True):
    """Watch a folder of raw landed text files; each new file is read line by line on
    the executors (only its path travels), parsed by its own header and written to
    ``<target>/batch_id=<n>``, exactly once across restarts."""
    reader = spark.readStream.format("binaryFile").schema(
        "path string, modificationTime timestamp, length bigint, content binary"
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    paths = reader.load(landing).select("path")

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_landed_lines(read_line_files(batch), STUDENT_HEADER)
        parsed.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")

    writer = paths.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_landed(spark: SparkSession, target: str) -> DataFrame:
    """Rows ingested so far (the batch folder column dropped)."""
    return spark.read.parquet(target).drop("batch_id")


def run_student_upserts(spark, source, table_root, checkpoint, files_per_trigger=None, available_now=True):
    reader = spark.readStream.schema(STUDENTS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(source)
    table = SnapshotTable(spark, table_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_enrolment_load(table, batch, tag=f"batch-{batch_id}")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
