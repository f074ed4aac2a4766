"""Texts as arrays of code points, and the labelled samples that classifiers learn from."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@cache
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)])


def joined_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased code points of all texts, each followed by a space, and where each text ends."""
    lowered = [t.lower() for t in texts]
    data = np.frombuffer((" ".join(lowered) + " ").encode("utf-32-le", "surrogatepass"), "<u4")
    return data, np.cumsum([len(t) + 1 for t in lowered])


def text_slices(texts: pa.Array, most_bytes: int = 4 << 20) -> Iterator[pa.Array]:
    """The texts in slices of about `most_bytes` each; a longer text is a slice of its own."""
    before = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        used = before[start - 1] if start else 0
        end = max(int(np.searchsorted(before, used + most_bytes, "right")), start + 1)
        yield texts.slice(start, end - start)
        start = end


def held_out(id_col: str = "doc_id", parts: int = 4, part: int = 2) -> Column:
    """A fixed one of `parts` equal parts of the ids, kept from all learning.  A null id is not held out."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(parts)) == part, F.lit(False))


def bounded_sample(rows: DataFrame, label_col: str, per_label: int, id_col: str = "doc_id") -> DataFrame:
    """At most `per_label` rows of each label, those whose ids have the least hash.

    Hashes that cannot be among the least go before any rows are ranked, so no task meets all rows of a label.
    """
    counts = rows.groupBy(F.col(label_col).alias("_counted")).agg(F.count("*").alias("_all"))
    place = F.xxhash64(id_col).cast("double") / 2.0**64 + 0.5  # from 0 to 1, evenly spread
    enough = per_label + 6 * per_label**0.5 + 20  # that fewer than per_label pass is all but impossible
    near = rows.join(F.broadcast(counts), F.col(label_col).eqNullSafe(F.col("_counted"))).where(place * F.col("_all") <= enough)
    nth = F.row_number().over(Window.partitionBy(label_col).orderBy(F.xxhash64(id_col), id_col))
    return near.withColumn("_nth", nth).where(F.col("_nth") <= per_label).drop("_nth", "_counted", "_all")
