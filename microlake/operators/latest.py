"""Latest version per key and exact de-duplication.

``latest_per_key`` shuffles once on the key and keeps the first row of each key
under a given order; Spark plans the ``row_number() = 1`` filter as a window
group limit, which also trims rows before the shuffle.  Keys are fine-grained
(student and course, or course), so a hot course does not make a hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def total_order(df: DataFrame, leading: Sequence[Column], exclude: Sequence[str] = ()) -> list[Column]:
    """``leading`` followed by every other column ascending (NULLs first), so that the
    first row under the order is the same whatever the input order or split."""
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in exclude]
    return list(leading) + rest


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """First row of each key under ``order`` (pass descending columns for 'latest')."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank_in_key", F.row_number().over(w)).where(F.col("_rank_in_key") == 1).drop(
        "_rank_in_key"
    )


def distinct_rows(df: DataFrame, rows_each: int = 250_000) -> DataFrame:
    """Each distinct row once, NULLs equal to NULLs, text compared exactly.

    Equal rows are brought together before they are compared, about ``rows_each`` in a task, so a task's memory
    does not grow with the table.  This counts ``df`` first, which for a Parquet scan reads only the footers."""
    return df.repartition(df.count() // rows_each + 1, *df.columns).distinct()
