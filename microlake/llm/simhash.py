"""Near-duplicate documents by SimHash fingerprints, compared bit-sliced.

A document's fingerprint has one bit per bit position of its shingles' 64-bit hashes: set where
more than half of the hashes set it.  Documents whose fingerprints differ in few bits are linked.

Candidates share all but `max_bits` of eight bytes of the fingerprint, so each group of candidates
has at most 2^(8 * max_bits) different fingerprints whatever the number of copies.  Groups are
compared many at a time: the fingerprints' bits are stored as 64 vertical planes, a shifted copy
of the planes gives the differing bits of all neighbours at that distance, carry-save counters add
them up, and a shift is abandoned once every pair exceeds the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from microlake.llm.components import connected_components, local_components
from microlake.session import ensure_checkpoint_dir

_SEED = 42


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """Fingerprint of a whole text; 0 when it has no word.  Only A-Z are lower-cased."""
    words = (text or "").encode().lower().split()  # bytes split at ASCII white space alone
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, _SEED) for s in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for block in np.split(hashes, range(1 << 16, len(hashes), 1 << 16)):
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """`id_col` and `fingerprint` (the 64 bits as a bigint) of every row."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], [id_col, "fingerprint"])

    return docs.select(id_col, text_col).mapInArrow(hashed, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, fingerprint bigint")


def close_pairs(prints: np.ndarray, group: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within one group whose 64-bit `prints` differ in at most `max_bits` bits.

    Rows of a group must be neighbours.
    """
    _, where, sizes = np.unique(group, return_index=True, return_counts=True)
    order = np.argsort(-sizes, kind="stable")  # long groups first: later shifts need a prefix only
    where, sizes = where[order], sizes[order]
    rows = np.repeat(where - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    bits = np.unpackbits(prints[rows].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    pack = lambda column: int.from_bytes(np.packbits(column, bitorder="little").tobytes(), "little")
    planes = [pack(np.ascontiguousarray(column)) for column in bits.T]
    ends = np.cumsum(sizes)
    inner = np.ones(len(rows), np.uint8)
    inner[ends - 1] = 0
    has_next = pairs = pack(inner)  # lanes whose neighbour at the present shift is of the same group
    digits = (max_bits + 1).bit_length()  # a lane leaves as soon as it counts one bit too many
    left, right, shift = [], [], 1
    while pairs:
        width = int(ends[np.searchsorted(-sizes, -shift) - 1])  # lanes of groups longer than the shift
        if width < planes[0].bit_length() // 2:
            planes = [p & ((1 << width) - 1) for p in planes]
        near, counter = pairs, [0] * digits
        for plane in planes:
            carry = (plane ^ plane >> shift) & near
            for i in range(digits):
                counter[i], carry = counter[i] ^ carry, counter[i] & carry
            near &= ~_exceeds(counter, max_bits)
            if not near:
                break
        if near:
            found = np.unpackbits(np.frombuffer(near.to_bytes(near.bit_length() // 8 + 1, "little"), np.uint8), bitorder="little")
            at = np.flatnonzero(found)
            left.append(rows[at])
            right.append(rows[at + shift])
        pairs &= has_next >> shift
        shift += 1
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def _exceeds(counter: list[int], most: int) -> int:
    """Lanes whose vertical counter is above `most`."""
    above, equal = 0, -1
    for i in range(len(counter) - 1, -1, -1):
        if most >> i & 1:
            equal &= counter[i]
        else:
            above |= equal & counter[i]
            equal &= ~counter[i]
    return above


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links a, b between different values of `fingerprint` whose closure joins all within `max_bits` bits."""
    masks = [sum(0xFF << 8 * b for b in kept) for kept in combinations(range(8), 8 - max_bits)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    key = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("kept")) for i, m in enumerate(masks))))
    candidates = prints.select("fingerprint").distinct().select(key.alias("key"), "fingerprint").select("key.*", "fingerprint")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carried = None  # the last group may go on in the next batch
        for batch in batches:
            rows = batch if carried is None else pd.concat([carried, batch], ignore_index=True)
            mask, kept = rows["mask"].to_numpy(), rows["kept"].to_numpy()
            group = np.append(0, np.cumsum((mask[1:] != mask[:-1]) | (kept[1:] != kept[:-1])))
            last = np.searchsorted(group, group[-1]) if len(group) else 0
            carried = rows[last:]
            yield linked(rows["fingerprint"].to_numpy()[:last], group[:last])
        if carried is not None:
            yield linked(carried["fingerprint"].to_numpy(), np.zeros(len(carried), np.int64))

    def linked(prints: np.ndarray, group: np.ndarray) -> pd.DataFrame:
        shared = np.flatnonzero(np.bincount(group, minlength=1)[group] > 1)
        values = prints[shared]
        if not len(shared):
            return pd.DataFrame({"a": values, "b": values})
        left, right = close_pairs(values, group[shared], max_bits)
        root = local_components(len(values), left, right)
        moved = np.flatnonzero(root != np.arange(len(values)))
        return pd.DataFrame({"a": values[moved], "b": values[root[moved]]})

    dealt = candidates.repartition("mask", "kept").sortWithinPartitions("mask", "kept")
    return dealt.mapInPandas(link, "a bigint, b bigint")


def _fingerprint_components(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every different `fingerprint` with its `component`, a fingerprint that stands for all it is linked to."""
    member = connected_components(link_fingerprints(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    every = prints.select("fingerprint").distinct()
    return every.join(member, "fingerprint", "left").select("fingerprint", F.coalesce("component", "fingerprint").alias("component"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Every row's `id_col`, `fingerprint` (16 hex digits) and `component_id`, the smallest id it is linked to.

    Null and empty texts have fingerprint 0 and are linked like any other.  Repeated rows stay
    repeated.  Rows with a null id belong to a component but never name it.  Other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first"))
    member = _fingerprint_components(prints, max_bits)
    lowest = first.join(member, "fingerprint").groupBy("component").agg(F.min("first").alias("component_id"))
    named = member.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(id_col, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of `docs` without near-duplicates: one row of each component stays, that with the smallest id.

    Ids are told apart from others of the same value by their text, so repeated ids and rows are
    handled like any other; a null id stays only where its component has no other.  Columns may have any names.
    Whole rows are shuffled once; all else is done with ids and digests.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    row = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("digest"))
    prints = fingerprints(docs.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text", shingle_words).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min("row").alias("row"))
    kept = first.join(_fingerprint_components(prints, max_bits), "fingerprint").groupBy("component").agg(F.min("row").alias("row"))
    # neither part of the key is ever null, so the window and the join deal rows out alike
    key = lambda id_: F.coalesce(F.concat(F.lit("+"), id_.cast("string")), F.lit("-")).alias("_key")
    kept = kept.select(key(F.col("row.id")), F.col("row.digest").alias("_digest"))
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), key(F.col(id_col)), F.xxhash64(text_col).alias("_digest"))
    copy = F.row_number().over(Window.partitionBy("_key", "_digest").orderBy("_digest"))
    return rows.withColumn("_copy", copy).where("_copy = 1").join(kept, ["_key", "_digest"], "left_semi").select("_doc.*")
