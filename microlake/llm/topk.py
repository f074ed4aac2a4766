"""Exact top-k inner-product search over an impact-ordered index, score at a time.

Vectors are dealt into blocks.  In a block each component has an impact, its size in sixteenths of the
largest one of its dimension.  The components of the highest impacts are added to the scores first, for
all queries at once.  What is still unprocessed bounds how far any score can move, so a query stops as
soon as that bound proves that all but a few vectors are out; those few are rescored exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per block and queries per pack: what one task holds at a time.
BLOCK_VECTORS = 8192
PACK_QUERIES = 4096
LEVELS = 16
#: Lowest impact of each segment; the next segment starts below it.
_SEGMENTS = (8, 4, 2, 1, 0)
#: Queries scored together, and the share of a block worth rescoring.
_TOGETHER = 256
_FEW = 1 / 32


class ImpactIndex:
    """Integer vectors (rows of `values`) split into segments of components of like impact, highest first."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.step = np.maximum(np.abs(values).max(0, initial=0) / LEVELS, 1e-9)  # width of an impact level in each dimension
        level = np.minimum((np.abs(values) / self.step).astype(np.int64), LEVELS - 1)
        above = (LEVELS, *_SEGMENTS)
        self.segments = [(low, np.where((level >= low) & (level < high), values, 0).T.astype(np.float64)) for low, high in zip(_SEGMENTS, above)]

    def top(self, queries: np.ndarray, k: int, ids: np.ndarray, own: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query: rows and exact scores of the k best vectors whose id is not its `own`, ties to the smaller id."""
        found: list = [None] * len(queries)
        open_ = np.arange(len(queries))
        score = np.where(ids == own[:, None], -np.inf, 0.0)
        for low, part in self.segments:
            score += queries[open_] @ part
            # no unprocessed component reaches further than the upper end of its impact; the margin covers rounding
            bound = np.abs(queries[open_]) @ (self.step * low) * (1 + 1e-9)
            least = np.full(len(open_), -np.inf)
            if len(ids) > k:
                least = np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k] - 2 * bound
            members = (score >= least[:, None]) & (score > -np.inf)
            proven = (members.sum(1) <= max(k, _FEW * len(ids))) | (low == 0)
            for at in np.flatnonzero(proven):
                rows = np.flatnonzero(members[at])
                exact = self.values[rows] @ queries[open_[at]]
                best = np.lexsort((ids[rows], -exact))[:k]
                found[open_[at]] = rows[best], exact[best]
            open_, score = open_[~proven], score[~proven]
            if not len(open_):
                break
        return found


def integer_vector(vector: Column, scale: int) -> Column:
    """floor(scale * x) of every component as double; null where the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(F.coalesce(finite, F.lit(False)), F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row where `is_query`: its `k` best other rows by inner product of integer vectors.

    Returns `query_id`, `rank` (from 1), `vec_id` and `score`; ties go to the smaller id, and a query
    with fewer than k others gets them all.  Vectors that are null, empty, or hold null or non-finite
    components, rows without an id, and vectors of another length than most take no part.  Of several vectors with one id the least
    (component by component) counts.  Components are expected below 2^20 in size after scaling, so
    that scores are exact.

    Queries meet vectors in tiles of at most about PACK_QUERIES by BLOCK_VECTORS rows; only each
    tile's k best leave it.
    """
    chosen = vectors.select(F.col(id_col).cast("bigint").alias("id"), integer_vector(F.col(vector_col), scale).alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    lengths = chosen.where("id is not null and size(v) > 0").groupBy(F.size("v").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()  # one row for each length
    chosen = chosen.where(F.col("id").isNotNull() & (F.size("v") == (usual["length"] if usual else 0))).groupBy("id", "asks").agg(F.min("v").alias("v"))
    counts = chosen.agg(F.count("*"), F.count_if("asks")).first()
    blocks, packs = int(counts[0]) // BLOCK_VECTORS + 1, int(counts[1]) // PACK_QUERIES + 1
    every = lambda n: F.sequence(F.lit(0), F.lit(n - 1))
    block, pack = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), F.pmod(F.xxhash64("id", F.lit("query")), F.lit(packs)).cast("int")
    rows = chosen.select("id", "v", F.lit(False).alias("asks"), block.alias("block"), F.explode(every(packs)).alias("pack"))
    queries = chosen.where("asks").select("id", "v", "asks", F.explode(every(blocks)).alias("block"), pack.alias("pack"))

    def search(tile: pd.DataFrame) -> pd.DataFrame:
        asks = tile["asks"].to_numpy(bool)
        found = []
        if asks.any() and not asks.all():
            ids, values = tile["id"].to_numpy(), np.stack(tile["v"]).astype(np.int64)
            index, own = ImpactIndex(values[~asks]), ids[~asks]
            queries, names = values[asks], ids[asks]
            for i in range(0, len(names), _TOGETHER):
                together = slice(i, i + _TOGETHER)
                for name, (at, scores) in zip(names[together], index.top(queries[together], k, own, names[together])):
                    found.append(pd.DataFrame({"query_id": name, "vec_id": own[at], "score": scores}))
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    hits = rows.union(queries).groupBy("block", "pack").applyInPandas(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
