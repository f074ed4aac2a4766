"""Reports over landed raw lines (one row per line of a landed file)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from microlake.plans.lake import lake_table
from microlake.session import workspace
from microlake.sources.landed import (
    STUDENT_HEADER,
    header_mismatches,
    headers_differing_from_first,
    parse_landed_lines,
)

log = logging.getLogger(__name__)


def parse_landed_student_lines(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Parse every landed student line by its file's header.

    Files whose header differs from the first file's are written to a report table, and the log
    says how many there are and where the table is."""
    lines = lake_table(spark, lake_dir, "landing_lines")
    report = workspace(spark, "differing_headers")
    headers_differing_from_first(lines).write.parquet(report)
    if differing := spark.read.parquet(report).count():
        log.warning("headers of %d files differ from the first file's: see %s", differing, report)
    return parse_landed_lines(lines, STUDENT_HEADER)


def landed_header_mismatch(spark: SparkSession, lake_dir: str) -> DataFrame:
    return header_mismatches(lake_table(spark, lake_dir, "landing_lines"), STUDENT_HEADER)
