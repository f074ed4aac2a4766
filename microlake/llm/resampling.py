"""Importance resampling: draw the documents whose words are those of a target text collection.

Runs of words are hashed to a fixed number of buckets.  A bucket's gain says how much more often the
target uses it than the documents do; a document's weight is the mean gain of its runs.  Noise of a
Gumbel distribution, fixed by the document's id, turns the highest scores into a random draw in
proportion to the weights.

Texts are split, lower-cased and numbered by Arrow, a slice at a time; only distinct runs are hashed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from microlake.llm.characters import text_slices
from microlake.operators.ordering import global_running_totals
from microlake.session import ensure_checkpoint_dir

#: What lies between words once A-Z are lower-cased: ASCII other than digits and letters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts as a dictionary, and where each text's words start, with the end of the last."""
    split = pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), _BETWEEN_WORDS)
    words = pc.list_flatten(split)
    real = pc.not_equal(words, "")  # a separator at either end of a text leaves an empty word
    kept = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))])
    return words.filter(real).dictionary_encode(), kept[ends]


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 word, 2 words and so on to `longest`: every run's bucket, and where each text's runs start."""
    words, starts = _words(texts)
    each = [w.encode() for w in words.dictionary.to_pylist()]
    number = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    run, crcs, at = number, [crc32(w) for w in each], np.arange(len(number))
    for size in range(1, longest + 1):
        if size > 1:
            inside = at + size - 1 < len(number)
            run, at = run[inside], at[inside]
            inside = text_of[at] == text_of[at + size - 1]
            run, at = run[inside], at[inside]
            # a run of words is a shorter run and one word more; its checksum goes on from that run's
            pairs, run = np.unique(run * max(len(each), 1) + number[at + size - 1], return_inverse=True)
            crcs = [crc32(b" " + each[p % len(each)], crcs[p // len(each)]) for p in pairs.tolist()]
        bucket = np.array(crcs, np.int64) % buckets
        yield bucket[run], np.searchsorted(text_of[at], np.arange(len(starts)))


def bucket_counts(texts: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many runs of words of all `texts` fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in text_slices(batch["text"]):
                for found, _ in feature_buckets(part, longest, buckets):
                    total += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    result = np.zeros(buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # a row for each bucket at most
        result[row["bucket"]] = row["n"]
    return result


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of how much likelier each bucket is in the target, in thousandths, rounded down."""
    n, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    ratio = ((t + 1) * (all_documents + n) / ((s + 1) * (all_target + n)) for s, t in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray, longest: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col`, `n_words`, `n_features` and `weight`, the rounded down mean gain, of every row of `docs`."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in text_slices(batch["text"]):
                runs = np.zeros((longest, len(part)), np.int64)
                total = np.zeros(len(part), np.int64)
                for i, (found, starts) in enumerate(feature_buckets(part, longest, len(gains))):
                    runs[i] = np.diff(starts)
                    total += np.diff(np.concatenate([[0], np.cumsum(gains[found])])[starts])
                n = runs.sum(0)
                columns = [batch["id"].slice(done, len(part)), pa.array(runs[0]), pa.array(n), pa.array(total // np.maximum(n, 1))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])
                done += len(part)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(weigh, f"id {kind}, n_words bigint, n_features bigint, weight bigint").withColumnRenamed("id", id_col)


def gumbel_noise(id_: Column, seed: int) -> Column:
    """Noise in thousandths that depends on the id and the seed alone."""
    hashed = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), id_.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((hashed + 0.5) / 4294967296)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10000, least_words: int = 20,
    seed: int = 2024, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
) -> DataFrame:
    """Draw `percent` of the documents of at least `least_words` words, likelier ones first.

    Returns `id_col`, `n_features`, `weight`, `score` and `rank` of every row of `docs`; `rank` counts the drawn
    ones from 1 and is null for the others.  A null text has no words and weight 0; equal scores go
    to the smaller id; repeated rows are drawn each on their own; a row without an id has no
    score and comes last.  An empty target weighs all words by how rare they are.  Other columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, longest, buckets, text_col), bucket_counts(target, longest, buckets, target_text_col))
    weighed = weigh_texts(docs, gains, longest, id_col, text_col)
    score = F.col("weight") + gumbel_noise(F.col(id_col), seed)
    long_enough = (F.col("n_words") >= least_words).cast("bigint")
    scored = weighed.select(id_col, "n_features", "weight", score.alias("score"), long_enough.alias("_counts")).checkpoint()
    order = [F.desc("_counts"), F.desc_nulls_last("score"), F.asc(id_col), F.asc("n_features"), F.asc("weight")]
    ranked = global_running_totals(scored, order, "_counts")
    drawn = F.col("position") <= F.floor(F.col("grand_total") * percent / 100)
    return ranked.select(id_col, "n_features", "weight", "score", F.when(drawn, F.col("position")).alias("rank"))
