"""Packing of token pieces into fixed-length sequences by cutting-stock column generation.

The lengths of all pieces are counted per length class.  A linear program over patterns (how
many pieces of each class share one sequence) is solved by column generation: a knapsack dynamic
program prices new patterns with the program's dual values until none improves it.  Rounded
patterns are then dealt to the pieces by their rank within their class, so only the histogram
and the pattern table, both bounded by the sequence length, ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from microlake.llm.bpe import text_encoder
from microlake.session import ensure_checkpoint_dir, workspace

#: Length classes per sequence: pieces are planned as if rounded up to 1/256 of the capacity.
CLASSES = 256
#: Pieces ranked together; more pieces make more such groups.
_RANK_GROUP = 50_000


def token_pieces(
    docs: DataFrame, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text", tokenizer_file: str | None = None
) -> DataFrame:
    """Each document's token ids and `end_id`, cut into pieces of `capacity` ids and one rest.

    Returns the document's id, `start` (its ids before the piece), `length`, `doc_tokens` (all its
    ids) and `ids` (little-endian 32-bit).  A null text is empty and so has `end_id` alone.
    """
    encoder = text_encoder(tokenizer_file)
    end = np.array([end_id], "<i4").tobytes()
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    names = [id_col, "start", "length", "doc_tokens", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder().encode_all
        for batch in batches:
            for part in (batch.slice(i, 400) for i in range(0, batch.num_rows, 400)):
                source, start, length, total, pieces = [], [], [], [], []
                for row, ids in enumerate(encode_all(part.column(1).to_pylist())):
                    ids += end
                    for at in range(0, len(ids), 4 * capacity):
                        pieces.append(ids[at : at + 4 * capacity])
                        source.append(row)
                        start.append(at // 4)
                        length.append(len(pieces[-1]) // 4)
                        total.append(len(ids) // 4)
                columns = [part.column(0).take(pa.array(source, pa.int64())), *(pa.array(x, pa.int64()) for x in (start, length, total))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces, pa.binary())], names)

    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{id_col}` {id_type}, start bigint, length bigint, doc_tokens bigint, ids binary")


def solve_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, covering `demand[c]` pieces of size c + 1 on rolls of len(demand).

    Column generation stops once the knapsack proves the program within 0.05 % of its optimum.
    Rounding down leaves a rest bounded by the number of classes, which is filled largest first.
    """
    roll = len(demand)
    sizes = np.flatnonzero(demand) + 1
    wanted = demand[sizes - 1].astype(float)
    basis = np.diag((roll // sizes).astype(float))  # a column per pattern
    used: list[tuple[np.ndarray, int]] = []
    if len(sizes):
        for _ in range(50 * roll):
            prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
            pattern, value = _best_pattern(sizes, prices, roll)
            if value <= 1.0005:
                break
            amounts, step = np.linalg.solve(basis, np.stack([wanted, pattern], 1)).T
            ratios = np.where(step > 1e-9, np.maximum(amounts, 0) / np.where(step > 1e-9, step, 1), np.inf)
            basis[:, ratios.argmin()] = pattern
        amounts = np.floor(np.linalg.solve(basis, wanted) + 1e-6).astype(int)
        used = [(column.astype(int), int(n)) for column, n in zip(basis.T, amounts) if n > 0]
    rest = demand[sizes - 1] - sum((p * n for p, n in used), np.zeros(len(sizes), int))
    rest = np.maximum(rest, 0)
    while rest.any():
        pattern, room = np.zeros(len(sizes), int), roll
        for c in range(len(sizes) - 1, -1, -1):
            pattern[c] = min(rest[c], room // sizes[c])
            room -= pattern[c] * sizes[c]
        times = int((rest[pattern > 0] // pattern[pattern > 0]).min())
        used.append((pattern, times))
        rest -= pattern * times
    full = np.zeros((len(used), roll), int)
    for row, (pattern, _) in zip(full, used):
        row[sizes - 1] = pattern
    return [(row, times) for row, (_, times) in zip(full, used)]


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, roll: int) -> tuple[np.ndarray, float]:
    """The most valuable set of pieces that fits one roll (unbounded knapsack)."""
    value, choice = np.zeros(roll + 1), np.full(roll + 1, -1)
    for room in range(1, roll + 1):
        n = np.searchsorted(sizes, room, "right")
        value[room] = value[room - 1]
        if n:
            worth = value[room - sizes[:n]] + prices[:n]
            if worth.max() > value[room] + 1e-12:
                value[room], choice[room] = worth.max(), worth.argmax()
    pattern, room = np.zeros(len(sizes)), roll
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return pattern, value[roll]


def pack_pieces(pieces: DataFrame, capacity: int, order_by: list[str], length_col: str = "length") -> DataFrame:
    """The rows of `pieces` with `sequence_id` and `offset`, their place in sequences of `capacity` tokens.

    Lengths lie between 1 and `capacity`, which is a multiple of 256.  `order_by` names the columns
    that tell pieces apart and rank them; rows equal in all of them are interchangeable.  Pass
    narrow rows: they are checkpointed, as the histogram and the placement both read them.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    unit = capacity // CLASSES
    counted = pieces.select("*", F.ceil(F.col(length_col) / unit).cast("int").alias("_class")).checkpoint()
    histogram = {r["_class"]: r["count"] for r in counted.groupBy("_class").count().collect()}
    demand = np.array([histogram.get(c, 0) for c in range(1, CLASSES + 1)], np.int64)

    # Where a run of ranks of one class goes: `each` neighbours share a sequence, from `first` on.
    keys, first, each, sequence = [], [], [], 0
    dealt = np.zeros(CLASSES, np.int64)
    for pattern, times in solve_patterns(demand):
        for c in np.flatnonzero(pattern):
            keys.append((c + 1) << 44 | int(dealt[c]))
            first.append(sequence)
            each.append(int(pattern[c]))
            dealt[c] += pattern[c] * times
        sequence += times
    order = np.argsort(np.array(keys, np.int64))
    keys, first, each = (np.array(x, np.int64)[order] for x in (keys, first, each))

    groups = int(sum(histogram.values())) // _RANK_GROUP + 1
    keyed = counted.withColumn("_group", F.pmod(F.xxhash64(*order_by), F.lit(groups)))
    before = Window.partitionBy("_class").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = keyed.groupBy("_class", "_group").count().select("_class", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_class", "_group").orderBy(*order_by))
    ranked = keyed.withColumn("_row", within).join(starts, ["_class", "_group"])
    place = F.shiftleft(F.col("_class").cast("bigint"), 44) + F.col("_before") + F.col("_row") - 1

    @F.pandas_udf("bigint")
    def sequence_of(places: pd.Series) -> pd.Series:
        run = np.searchsorted(keys, places.to_numpy(), "right") - 1
        return pd.Series(first[run] + (places.to_numpy() - keys[run]) // each[run])

    placed = ranked.withColumn("sequence_id", sequence_of(place)).drop("_class", "_group", "_row", "_before")
    earlier = Window.partitionBy("sequence_id").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum(length_col).over(earlier), F.lit(0)))


def packed_documents(docs: DataFrame, capacity: int = 4096, end_id: int = 2, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's pieces with their token `ids` and their places in packed sequences.

    A sequence is the `ids` (little-endian 32-bit) of all rows of one `sequence_id`, joined in order
    of `offset`.  The pieces are stored once, placed by their lengths alone, and then joined with
    their places, so the ids are shuffled a single time.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, capacity, end_id, tokenizer_file=tokenizer_file).withColumn("_piece", F.monotonically_increasing_id())
    path = workspace(spark, "token_pieces")
    pieces.withColumn("_digest", F.xxhash64("ids")).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    places = pack_pieces(stored.select("doc_id", "start", "length", "_digest", "_piece"), capacity, ["doc_id", "start", "length", "_digest"])
    rows = stored.join(places.select("_piece", "sequence_id", "offset"), "_piece")
    return rows.select("doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset")
