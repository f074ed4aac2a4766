"""Quality of documents from the company their words keep.

Every word has a fixed random index vector of a few +1 and -1.  A word's context vector is the sum of
the index vectors of its neighbours in all documents, so words used alike get like vectors without
any table of word pairs.  Words and runs of signs both count as words.  A document is the mean and
the spread of its words' vectors and how alike neighbouring ones are; a small network with one hidden layer, fitted on labelled documents,
turns that into a probability, and a temperature fitted on others of them keeps it honest.

Context vectors are stored by a hash of the word in a table of fixed size: words that share a row share
a vector, and the table can be sent to every task however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microlake.llm.characters import bounded_sample, text_slices
from microlake.session import ensure_checkpoint_dir

ROWS = 1 << 15
SIZE = 32
POOLED = 2 * SIZE + 1
#: Entries of an index vector that are not 0.
_ENTRIES = 2
#: Neighbours on each side that count as context.
_WINDOW = 2


@cache
def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of every row's index vector."""
    random = np.random.default_rng(11)
    return random.integers(0, SIZE, (ROWS, _ENTRIES)), random.choice([-1.0, 1.0], (ROWS, _ENTRIES))


def _word_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all words of the texts, and the number of the text that each is in."""
    spaced = pc.replace_substring_regex(texts.fill_null(""), r"([\pP\pS]+)", r" \1 ")
    split = pc.utf8_split_whitespace(spaced)
    words = pc.list_flatten(split)
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy(zero_copy_only=False))
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    rows = np.array([crc32(w.encode()) % ROWS for w in coded.dictionary.to_pylist()], np.int64)
    return rows[coded.indices.to_numpy(zero_copy_only=False)], text_of[real.to_numpy(zero_copy_only=False)]


def _add_contexts(total: np.ndarray, rows: np.ndarray, text_of: np.ndarray) -> None:
    """Add to every word's row of `total` the index vectors of its neighbours."""
    place, sign = _index_vectors()
    used, at = np.unique(rows, return_inverse=True)
    found = np.zeros(len(used) * SIZE)
    for gap in range(1, _WINDOW + 1):
        near = np.flatnonzero(text_of[gap:] == text_of[:-gap])
        for word, neighbour in ((near, near + gap), (near + gap, near)):
            for entry in range(_ENTRIES):
                cell = at[word] * SIZE + place[rows[neighbour], entry]
                found += np.bincount(cell, sign[rows[neighbour], entry], len(found))
    total[used] += found.reshape(-1, SIZE).astype(np.int64)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Context vectors of length 1 from all texts of `docs`; rows of words never seen are 0."""

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((ROWS, SIZE), np.int64)
        for batch in batches:
            for part in text_slices(batch["text"]):
                _add_contexts(total, *_word_rows(part))
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].T)], ["row", *columns])

    columns = [f"v{i}" for i in range(SIZE)]
    partial = docs.select(F.col(text_col).alias("text")).mapInArrow(contexts, ", ".join(f"{n} bigint" for n in ["row", *columns]))
    summed = partial.groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()  # ROWS rows at most
    vectors = np.zeros((ROWS, SIZE), np.float32)
    vectors[summed["row"].to_numpy()] = np.column_stack([summed[c].to_numpy() for c in columns])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled_documents(docs: DataFrame, vectors: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id_col` and `pooled`: the mean and spread of a text's word vectors and the likeness of neighbours, or 0 without words."""
    table = docs.sparkSession.sparkContext.broadcast(vectors)  # of fixed size

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for part in text_slices(batch["text"]):
                rows, text_of = _word_rows(part)
                count = np.maximum(np.bincount(text_of, minlength=len(part)), 1)
                pooled = np.zeros((len(part), POOLED), np.float32)
                follows = np.flatnonzero(text_of[1:] == text_of[:-1])
                alike = np.zeros(len(follows), np.float32)
                for i in range(SIZE):
                    value = table.value[rows, i]
                    mean = np.bincount(text_of, value, len(part)) / count
                    pooled[:, i] = mean
                    pooled[:, SIZE + i] = np.sqrt(np.maximum(np.bincount(text_of, value * value, len(part)) / count - mean * mean, 0))
                    alike += value[follows] * value[follows + 1]
                pooled[:, -1] = np.bincount(text_of[follows], alike, len(part)) / count
                lists = pa.ListArray.from_arrays(np.arange(0, pooled.size + 1, POOLED, dtype=np.int32), pa.array(pooled.ravel()))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(done, len(part)), lists], ["id", "pooled"])
                done += len(part)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(pool, f"id {rows.schema['id'].dataType.simpleString()}, pooled array<float>").withColumnRenamed("id", id_col)


@dataclass(frozen=True)
class Network:
    """One hidden layer, then a probability; inputs are scaled by `centre` and `scale` first."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def _layer(self, x: np.ndarray) -> np.ndarray:
        scaled = (x - self.centre) / self.scale
        return np.maximum(np.column_stack([scaled, np.ones(len(x))]) @ self.hidden, 0)

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds before calibration."""
        return np.column_stack([self._layer(x), np.ones(len(x))]) @ self.output

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(x) / self.temperature, -30, 30)))


def train_network(x: np.ndarray, y: np.ndarray, weight: np.ndarray, units: int = 32, passes: int = 60, penalty: float = 1e-3) -> Network:
    """Fit a network to labels `y` of 0 and 1 by Adam; row i counts `weight[i]` times."""
    random = np.random.default_rng(7)
    centre, scale = x.mean(0), x.std(0) + 1e-3
    weight = weight / weight.mean()
    weights = [random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1] + 1, units)), np.zeros(units + 1)]
    mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(passes):
        for batch in np.array_split(random.permutation(len(x)), len(x) // 128 + 1):
            net = Network(centre, scale, *weights)
            layer = np.column_stack([net._layer(x[batch]), np.ones(len(batch))])
            error = (net.probability(x[batch]) - y[batch]) * weight[batch] / len(batch)
            back = np.outer(error, weights[1][:-1]) * (layer[:, :-1] > 0)
            inputs = np.column_stack([(x[batch] - centre) / scale, np.ones(len(batch))])
            step += 1
            for i, slope in enumerate((inputs.T @ back + penalty * weights[0], layer.T @ error + penalty * weights[1])):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope**2
                weights[i] = weights[i] - 0.003 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return Network(centre, scale, *weights)


def calibrated(net: Network, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> Network:
    """The network with the temperature under which the labels `y` are likeliest."""
    margin = net.margin(x) * np.where(y == 1, -1, 1)
    tried = np.geomspace(0.25, 16, 61)
    loss = [float((weight * np.logaddexp(0, margin / t)).sum()) for t in tried]
    return Network(net.centre, net.scale, net.hidden, net.output, float(tried[int(np.argmin(loss))]))


def fit_quality(pooled: DataFrame, labels: DataFrame, per_label: int = 5000, id_col: str = "doc_id", label_col: str = "quality") -> Network | None:
    """Fit a network to the pooled vectors of at most `per_label` ids of each label (1 good, 0 not).

    Labels other than 0 and 1 and null ids do not count; of an id with both labels the good one does.  Sampled
    rows weigh as much as the ids of their label that they stand for.  A fifth of them only calibrates.
    Returns None without any labelled document.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("_labelled_id")).agg(F.max(label_col).alias("_label"))
    counted = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    chosen = F.broadcast(bounded_sample(known, "_label", per_label, "_labelled_id"))  # at most 2 * per_label ids
    calibrates = F.pmod(F.xxhash64(F.lit("calibrates"), "_labelled_id"), F.lit(5)) == 0
    sample = pooled.join(chosen, pooled[id_col] == F.col("_labelled_id")).select("pooled", F.col("_label").alias("label"), calibrates.alias("calibrates"), "_labelled_id")
    found = sample.orderBy("_labelled_id", "pooled").toArrow()  # one order, so that every run fits the same network
    if not len(found):
        return None
    x = np.array(found["pooled"].combine_chunks().flatten(), np.float64).reshape(-1, POOLED)
    y, apart = found["label"].to_numpy().astype(np.float64), found["calibrates"].to_numpy()
    stands_for = np.array([max(counted[int(label)] / per_label, 1) for label in y])
    if apart.all():
        apart = ~apart
    net = train_network(x[~apart], y[~apart], stands_for[~apart])
    return calibrated(net, x[apart], y[apart], stands_for[apart]) if apart.any() else net


def score_quality(pooled: DataFrame, net: Network | None) -> DataFrame:
    """The rows of `pooled` with `quality` from 0 to 1 in place of the vectors; 0.5 where nothing could be learned."""
    if net is None:
        return pooled.withColumn("quality", F.lit(0.5)).drop("pooled")

    @F.pandas_udf("double")
    def score(vectors: pd.Series) -> pd.Series:
        return pd.Series(net.probability(np.stack(vectors.to_numpy())) if len(vectors) else np.zeros(0))

    return pooled.withColumn("quality", score("pooled")).drop("pooled")


def document_quality(
    docs: DataFrame, labels: DataFrame, per_label: int = 5000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> DataFrame:
    """`id_col` and `quality` from 0 to 1 of every row of `docs`, learned from `labels`.

    Word vectors come from all texts, the network from labelled ones alone.  Null and empty texts have no words
    and share one score; repeated rows are scored each.  Other columns are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pooled = pooled_documents(docs, word_vectors(docs, text_col), id_col, text_col).checkpoint()
    return score_quality(pooled, fit_quality(pooled, labels, per_label, id_col, label_col))
