"""Removal of passages that an earlier document already holds, by distributed suffix sorting.

A byte goes if some `length`-byte string over it also starts in a document with a smaller id.
Moving every suffix of a corpus would multiply it, so neighbouring suffixes travel together: those
whose first `length` bytes share the same anchor (the `ANCHOR`-byte string of least hash) form one
stretch, and equal suffixes always share their anchor.

1. Sieve: digests of the stretches meet by anchor.  A stretch whose anchor no other text has is
   unique; one that equals a stretch of an earlier document is repeated as a whole; few are left.
2. The suffixes of those left are sorted: splitters sampled from them range-partition them by the
   bytes of their anchor, and each part is ordered by multikey quicksort, so that equal suffixes
   become neighbours and compare with the smallest id that holds them.  A splitter never comes
   between equal suffixes, so none has to be compared across a boundary.
3. The repeated spans meet their document again and are cut out.

An anchor with many different surroundings in one batch, such as a line that half the corpus
starts or ends with, is hot: its suffixes are dealt out by their own bytes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ANCHOR = 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text looked at together; longer texts are cut into overlapping pieces.
_BLOCK = 1 << 18
#: Blocks whose stretches share their rows.
_BLOCKS_PER_ROW = 4
#: Bytes of text per part of the sieve.
_PART_BYTES = 16 << 20
#: Different surroundings of one anchor in one batch that still meet in one place.
_WITNESSES = 8
_ASKED, _REPEATED, _MIXED, _HOT = range(4)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd hash base and of its inverse, modulo 2^64."""
    steps = np.full(count, _BASE, np.uint64)
    back = np.full(count, pow(int(_BASE), -1, 1 << 64), np.uint64)
    steps[0] = back[0] = 1
    return np.cumprod(steps), np.cumprod(back)


_POWERS = None
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Stretches:
    """Stretches of equal anchor in `data`, a run of texts that end at `ends`.

    `first` and `last` are the first bytes of a stretch's first and last suffix, `anchor` and
    `content` 64-bit digests of its anchor and of all bytes that its suffixes' heads cover, and
    `at` is where the anchor begins.
    """

    def __init__(self, data: np.ndarray, ends: np.ndarray, length: int):
        global _POWERS
        if _POWERS is None or len(_POWERS[0]) <= len(data):
            _POWERS = _powers(max(len(data) + 1, _BLOCK + length))
        self._up, self._down = _POWERS
        self._length = length
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * self._up[: len(data)], out=self._sums[1:])
        empty = np.zeros(0, np.int64)
        self.first = self.last = self.at = empty
        self.anchor = self.content = empty.astype(np.uint64)
        if len(data) < length:
            return
        grams = _mixed(self.digest(np.arange(len(data) - ANCHOR + 1), ANCHOR))
        # the hash's high bits, then the position: the leftmost of equal anchors is the least
        least = (grams & ~np.uint64(0xFFFFFF)) | np.arange(len(grams), dtype=np.uint64)
        span, width = length - ANCHOR + 1, 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < span:
            least = np.minimum(least[: len(least) - span + width], least[span - width :])
        inside = np.ones(len(least), bool)
        for end in ends[:-1]:
            inside[max(0, end - length + 1) : end] = False
        starts = inside.copy()
        starts[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
        stops = inside.copy()
        stops[:-1] &= (least[1:] != least[:-1]) | ~inside[1:]
        self.first, self.last = np.flatnonzero(starts), np.flatnonzero(stops)
        self.at = (least[self.first] & np.uint64(0xFFFFFF)).astype(np.int64)
        self.anchor = grams[self.at]
        self.content = _mixed(self.digest(self.first, self.last - self.first + length))

    def digest(self, at: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self._sums[at + size] - self._sums[at]) * self._down[at]


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted, parallel arrays."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return new


def _pack(*arrays: np.ndarray) -> list[bytes]:
    return [pa.compress(np.ascontiguousarray(a), codec="zstd", asbytes=True) for a in arrays]


def _unpack(blobs: pa.ChunkedArray, sizes: list[int], kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    parts = [np.frombuffer(pa.decompress(b.as_py(), n * width, codec="zstd", asbytes=True), kind) for b, n in zip(blobs, sizes)]
    return np.concatenate([np.zeros(0, kind), *parts])


def _sieve_records(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Digests of all stretches, one row for each part of the anchors and about `_BLOCKS_PER_ROW` blocks of text."""

    def pieces() -> Iterator[tuple[int, int, int, bytes]]:
        for batch in batches:
            for row, digest, text in zip(batch["id"], batch["digest"], batch["text"]):
                text = text.as_py().encode()
                for at in range(0, max(1, len(text) - length + 1), _BLOCK):
                    yield row.as_py(), digest.as_py(), at, text[at : at + _BLOCK + length - 1]

    def stretches(group: list[tuple[int, int, int, bytes]]) -> tuple[np.ndarray, ...]:
        """Per stretch of a block: its document's id and digest, its first byte there, further suffixes, where its anchor begins, and digests."""
        ids, digests, offsets, texts = zip(*group)
        ends = np.cumsum([len(t) for t in texts])
        found = Stretches(np.frombuffer(b"".join(texts), np.uint8), ends, length)
        doc = np.searchsorted(ends, found.first, "right")
        first = found.first - (ends - [len(t) for t in texts])[doc] + np.array(offsets)[doc]
        more, at = found.last - found.first, found.at - found.first
        return np.array(ids, np.int64)[doc], np.array(digests, np.int64)[doc], first, more, at, found.anchor, found.content

    def records(blocks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        ids, digests, first, more, at, anchors, contents = map(np.concatenate, zip(*blocks))
        order = np.lexsort((ids, contents, anchors))
        anchor, content, owner = anchors[order], contents[order], ids[order]
        new = _runs(anchor, content)
        kind = np.where(owner > owner[new][np.cumsum(new) - 1], _REPEATED, _ASKED) if len(owner) else owner
        asks = new.astype(np.int64)  # different surroundings of the anchor so far, and in all
        group_of = np.cumsum(_runs(anchor)) - 1
        total = np.bincount(group_of, asks, 1)
        nth = np.cumsum(asks) - np.append(0, np.cumsum(total))[group_of] if len(owner) else owner
        hot = (total[group_of] > _WITNESSES) & (kind == _ASKED) if len(owner) else owner.astype(bool)
        kind = np.where(hot, _HOT, kind)
        # what is settled here needs no meeting place and goes anywhere
        meets = (kind == _ASKED) | (hot & (nth <= _WITNESSES))
        part = np.where(meets, anchor, content) % np.uint64(parts)
        kind = kind + 4 * meets
        order = order[by := np.lexsort((order, part))]
        part, kind = part[by], kind[by]
        cuts = np.flatnonzero(np.append(_runs(part), True))
        rows = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            o = order[a:b]
            own = _runs(ids[o], digests[o])
            counts = np.diff(np.append(np.flatnonzero(own), b - a))
            columns = _pack(
                (anchors[o] >> np.uint64(32)).astype("u4"), (contents[o] >> np.uint64(32)).astype("u4"), first[o].astype("i4"),
                more[o].astype("u1"), at[o].astype("u1"), kind[a:b].astype("u1"),
                ids[o[own]], digests[o[own]], counts.astype("u4"),
            )
            rows.append((int(part[a]), int(b - a), len(counts), *columns))
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [()] * 12, _SIEVE_SCHEMA.types)], schema=_SIEVE_SCHEMA)

    blocks, group, size = [], [], 0
    for piece in pieces():
        group.append(piece)
        size += len(piece[3])
        if size >= _BLOCK:
            blocks.append(stretches(group))
            group, size = [], 0
            if len(blocks) == _BLOCKS_PER_ROW:
                yield records(blocks)
                blocks = []
    if group:
        blocks.append(stretches(group))
    if blocks:
        yield records(blocks)


_SIEVE_SCHEMA = pa.schema(
    [("part", pa.int64()), ("stretches", pa.int64()), ("owners", pa.int64())]
    + [(n, pa.binary()) for n in ("anchor", "content", "first", "more", "at", "kind", "id", "digest", "owned")]
)
_SIEVE_DDL = "part bigint, stretches bigint, owners bigint, " + ", ".join(f"`{f.name}` binary" for f in list(_SIEVE_SCHEMA)[3:])


def _sieve(table: pa.Table) -> pa.Table:
    """Marks of the stretches that are repeated as a whole, or whose suffixes must be compared."""
    sizes, owners = table["stretches"].to_pylist(), table["owners"].to_pylist()
    anchor, content, first, more, at, kind = (_unpack(table[n], sizes, k) for n, k in (("anchor", "u4"), ("content", "u4"), ("first", "i4"), ("more", "u1"), ("at", "u1"), ("kind", "u1")))
    owned = _unpack(table["owned"], owners, "u4")
    owner_ids, owner_digests = (_unpack(table[n], owners, "i8") for n in ("id", "digest"))
    # documents by number, ascending with their ids, as millions of stretches belong to few of them
    number = np.unique(owner_ids, return_inverse=True)[1]
    doc = np.repeat(number.astype("u4"), owned)
    meets, verdict = kind >= 4, kind & 3
    rows = np.flatnonzero(meets).astype("u4")
    rows = rows[np.lexsort((doc[rows], content[rows], anchor[rows]))]
    if len(rows):
        anchor, content, met = anchor[rows], content[rows], doc[rows]
        begins, new = _runs(anchor), _runs(anchor, content)
        group, starts = np.cumsum(begins, dtype="i4") - 1, np.flatnonzero(begins)
        repeated = met > met[new][np.cumsum(new, dtype="i4") - 1]
        several = (np.bincount(group, new) > 1) & (np.minimum.reduceat(met, starts) != np.maximum.reduceat(met, starts))
        hot = np.maximum.reduceat(verdict[rows], starts) == _HOT
        verdict[rows] = np.where(repeated, _REPEATED, np.where(hot[group], _HOT, np.where(several[group], _MIXED, _ASKED)))
    told = np.flatnonzero(verdict != _ASKED)
    mark = first[told].astype("i8") << 18 | at[told].astype("i8") << 10 | more[told].astype("i8") << 2 | verdict[told]
    owner = np.repeat(np.arange(len(owner_ids), dtype="u4"), owned)[told]
    return pa.table({"id": owner_ids[owner], "digest": owner_digests[owner], "mark": mark})


_SUFFIX_DDL = "head binary, body binary, id bigint, digest bigint, first bigint, stop bigint"


def _suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Stretches still to compare, headed by the bytes that order them, and spans already settled (no body)."""
    for batch in batches:
        for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
            rows, hot = [], {}
            for row, digest, text, marks in zip(*(part[n].to_pylist() for n in ("id", "digest", "text", "marks"))):
                if not marks:
                    continue
                text, marks = text.encode(), np.sort(np.array(marks, np.int64))
                first, kind = marks >> 18, marks & 3
                last = first + (marks >> 2 & 0xFF)
                done = kind == _REPEATED
                rows += [(b"%d" % digest, None, row, digest, a, b) for a, b in _merged(first[done], last[done] + length)]
                for a, z, anchor in zip(*(x[kind == _MIXED].tolist() for x in (first, last, first + (marks >> 10 & 0xFF)))):
                    rows.append((text[anchor : anchor + ANCHOR], text[a : z + length], row, digest, a, z + length))
                for a, z in zip(first[kind == _HOT].tolist(), last[kind == _HOT].tolist()):
                    for i in range(a, z + 1):
                        hot.setdefault(text[i : i + length], []).append((row, digest, i, i + length))
            for head, owners in hot.items():
                least = min(owners)[0]
                # one document asks for all of this batch
                rows += [(head, head, *o) if o[0] == least else (b"%d" % o[1], None, *o) for o in owners]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [()] * 6, (pa.binary(), pa.binary(), *[pa.int64()] * 4))], ["head", "body", "id", "digest", "first", "stop"])


def _merged(first: np.ndarray, stop: np.ndarray) -> list[tuple[int, int]]:
    """Union of spans sorted by their first byte."""
    if not len(first):
        return []
    reach = np.maximum.accumulate(stop)
    new = np.append(True, first[1:] > reach[:-1])
    return list(zip(first[new].tolist(), reach[np.append(np.flatnonzero(new)[1:], len(first)) - 1].tolist()))


def multikey_groups(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For the suffixes of `data` at `starts`: a number per class of equal first `length` bytes.

    Multikey quicksort with eight bytes as one character: suffixes are sorted by their next
    character within their group, and only groups of several go on to the following one.
    """
    padded = np.append(data, np.zeros(8, np.uint8))
    group, live = np.zeros(len(starts), np.int64), np.arange(len(starts))
    for depth in range(0, length, 8):
        depth = min(depth, length - 8)  # the last character may overlap the one before
        at = starts[live] + depth
        letter = np.zeros(len(live), np.uint64)
        for i in range(8):
            letter = letter << np.uint64(8) | padded[at + i]
        order = np.lexsort((letter, group[live]))
        live = live[order]
        new = _runs(group[live], letter[order])
        begins = np.flatnonzero(new)
        size = np.diff(np.append(begins, len(live)))
        # a group is named by one of its members, which keeps names apart from those settled before
        group[live] = np.repeat(live[begins], size)
        live = live[np.repeat(size, size) > 1]
    return group


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of suffixes whose first bytes an earlier document holds.  Rows come sorted by head."""
    names = ["id", "digest", "first", "stop"]

    def spans(rows: pa.Table) -> pa.RecordBatch:
        ids, digests, first = (rows[n].to_numpy() for n in names[:3])
        bodies = rows["body"].to_pylist()
        sizes = np.array([len(b) for b in bodies], np.int64)
        count = sizes - length + 1
        owner = np.repeat(np.arange(len(bodies)), count)
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        starts = np.repeat(np.cumsum(sizes) - sizes, count) + within
        group = multikey_groups(np.frombuffer(b"".join(bodies), np.uint8), starts, length)
        least = np.full(len(group), np.iinfo(np.int64).max)
        np.minimum.at(least, group, ids[owner])
        found = np.flatnonzero(ids[owner] > least[group])
        at, of = within[found], owner[found]
        new = _runs(of, at - np.arange(len(at)))  # neighbours become one span
        ends = np.append(np.flatnonzero(new)[1:], len(at)) - 1 if len(at) else at
        columns = [ids[of[new]], digests[of[new]], first[of[new]] + at[new], first[of[ends]] + at[ends] + length]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        yield batch.filter(batch["body"].is_null()).select(names)
        batch = batch.filter(batch["body"].is_valid())
        if not batch.num_rows:
            continue
        waiting.append(batch)
        rows = pa.Table.from_batches(waiting).combine_chunks()
        if rows.num_rows >= 50_000:  # the last head may go on in the next batch
            heads = rows["head"]
            cut = rows.num_rows - 1
            last = heads[cut].as_py()
            while cut and heads[cut - 1].as_py() == last:
                cut -= 1
            if cut:
                yield spans(rows.slice(0, cut))
                rows = rows.slice(cut)
            waiting = rows.to_batches()
    if waiting:
        yield spans(pa.Table.from_batches(waiting).combine_chunks())


def without_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", keep_columns: bool = False) -> DataFrame:
    """Every row's `id_col`, `n_bytes`, `n_removed`, `n_spans` (runs removed) and `kept`, its remaining UTF-8 bytes.

    With `keep_columns` it returns the columns of `docs` instead, with the rest of the text as text, without
    characters that lost a part.  A null text is empty.  Documents with equal ids do not remove from
    each other; a null id is neither smaller nor larger than another, so such rows stay whole.
    `length` lies between 28 and 200 bytes.
    """
    row = F.struct(*docs.columns) if keep_columns else F.struct(id_col)
    whole = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), row.alias("row"))
    whole = whole.select("id", F.xxhash64("text").alias("digest"), "text", *(F.col(f"row.`{c}`").alias(f"_{i}") for i, c in enumerate(docs.columns) if keep_columns and c != text_col))
    size = whole.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    parts = size // _PART_BYTES + 1

    asked = whole.select("id", "digest", "text").where(F.col("id").isNotNull() & (F.octet_length("text") >= length))
    records = asked.mapInArrow(lambda batches: _sieve_records(batches, length, parts), _SIEVE_DDL)
    marks = records.groupBy("part").applyInArrow(_sieve, "id bigint, digest bigint, mark bigint")
    # both joins read all columns of `whole`, so that its texts are shuffled once for the two
    marked = whole.join(marks.groupBy("id", "digest").agg(F.collect_list("mark").alias("marks")), ["id", "digest"], "left")
    suffixes = marked.mapInArrow(lambda batches: _suffixes(batches, length), _SUFFIX_DDL)
    ordered = suffixes.repartitionByRange("head").sortWithinPartitions("head")
    spans = ordered.mapInArrow(lambda batches: _compare(batches, length), "id bigint, digest bigint, first bigint, stop bigint")
    spans = spans.groupBy("id", "digest").agg(F.collect_list(F.struct("first", "stop")).alias("spans"))
    joined = whole.join(spans, ["id", "digest"], "left")
    others = [n for n in joined.columns if n.startswith("_")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                text, spans = text.as_py().encode(), sorted((s["first"], s["stop"]) for s in spans.as_py() or ())
                gone = _merged(*np.array(spans, np.int64).reshape(-1, 2).T)
                edges = [0, *(x for span in gone for x in span), len(text)]
                parts = [text[a:b] for a, b in zip(edges[::2], edges[1::2])]
                kept = b"".join(parts)
                readable = "".join(p.decode(errors="ignore") for p in parts) if keep_columns else None
                rows.append((len(text), len(text) - len(kept), len(gone), kept, readable))
            columns = [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [()] * 5, (*[pa.int64()] * 3, pa.binary(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch["id"], *(batch[n] for n in others), *columns], names)

    names = ["id", *others, "n_bytes", "n_removed", "n_spans", "kept", "kept_text"]
    types = dict(joined.dtypes)
    schema = ", ".join(["id bigint", *(f"{n} {types[n]}" for n in others), "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary, kept_text string"])
    result = joined.mapInArrow(cut, schema)
    measures = ["n_bytes", "n_removed", "n_spans", "kept"]
    if not keep_columns:
        return result.select(F.col("id").alias(id_col), *measures)
    own = (F.col("kept_text").alias(c) if c == text_col else F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns))
    return result.select(*own)
