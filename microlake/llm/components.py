"""Connected components of a large link table, found by Spark joins alone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microlake.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node reachable, for every node of `links` (bigint a, b).

    Repeated links, links of a node to itself and links in either direction are allowed; a link
    with a null end is ignored.  Alternates two steps until nothing moves: each node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones are.  The links are
    checkpointed after each round, so a lost executor costs one round at most.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        links = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        smallest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(smallest, "a").select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
        links = moved.distinct().checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For links between positions 0 to size - 1: the smallest position reachable from each."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new
