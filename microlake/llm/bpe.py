"""Byte-pair encoding and decoding of whole texts, cut at forced boundaries.

Encodes as a word-level BPE tokenizer file does: text is normalized and lower-cased, white
space separates words and is dropped, and every word ends in a marked token.  Two bytes that
never stand side by side inside any vocabulary token can never be merged, so a word is certain
to be cut between them.  The fragments between such cuts are encoded independently, each once
per worker, and their ids are concatenated.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

#: Latin-1's letters and numbers, as the inside of a character class.
_LETTERS, _NUMBERS = ("".join(regex.findall(kind, bytes(range(256)).decode("latin-1"))) for kind in (r"\p{L}", r"\p{N}"))
#: The tokenizer's split of Latin-1 text into words (contractions, letters, single digits, the rest), and the space between chunks.
_WORDS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTERS}]+|[{_NUMBERS}]|[^\s{_LETTERS}{_NUMBERS}]+| ")
#: Control characters that str.split() takes for white space and the tokenizer does not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Chunks remembered per worker (about 70 MB).  Beyond them the newer half and those of the texts at hand stay.
_REMEMBERED_CHUNKS = 250_000
#: Longer fragments are merged one by one, with a queue, as their pairs no longer fit a short row.
_LONGEST_ROW = 128
_NEVER = np.int32(2**31 - 1)


def default_tokenizer_file() -> str:
    """word_bpe_49k.json in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _byte_characters() -> dict[int, str]:
    """Byte-level BPE's printable character for each byte: itself where printable, else from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts to ids as little-endian 32-bit integers, remembering white-space-free chunks."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, models

        spec = json.loads(tokenizer_json)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        tokenizer = Tokenizer.from_str(tokenizer_json)
        self._normalize, self._pre_tokenize = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {t["content"]: np.array([t["id"]], "<i4").tobytes() for t in spec["added_tokens"]}
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        self._queues = models.BPE(vocab, merges), models.BPE(vocab, merges, end_of_word_suffix=suffix)
        self._characters = characters = _byte_characters()
        # ids of single bytes, inside a word and at its end
        self._byte_ids = np.array([[vocab[c], vocab[c + suffix]] for _, c in sorted(characters.items())], np.int64)
        # pairs of bytes that stand side by side in some token; all other pairs are certain cuts
        self._joined = np.zeros((256, 256), bool)
        self._byte_of = byte_of = {c: b for b, c in characters.items()}
        for token in vocab:
            word = [byte_of[c] for c in token.removesuffix(suffix)]
            self._joined[word[:-1], word[1:]] = True
        # merges by the pair's two ids, sorted for lookup: the rank and the id of the merged token
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self._pairs, self._ranks = pairs[order], order.astype(np.int32)
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        # ranks of two neighbouring bytes, the second inside a word or (from 256 on) at its end
        self._byte_ranks = self._rank(self._byte_ids[:, :1], self._byte_ids.T.reshape(1, -1))
        self._chunks: dict[str, bytes] = {}

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts.  Special tokens written in a text become their own ids."""
        parts = [self._split(text) for text in texts]
        chunks, found = self._chunks, set().union(*(p for p in parts if p is not None))
        missing = found.difference(chunks)  # looks up what was found, not all that is remembered
        if len(chunks) + len(missing) > _REMEMBERED_CHUNKS:
            newer = islice(chunks, len(chunks) // 2, None)
            chunks = self._chunks = {c: chunks[c] for c in chain(found - missing, newer)}
        if missing:
            # one word a line, with a lone space between the words of two chunks
            lines = "\n".join(_WORDS.findall(" ".join(missing)))
            chunks.update(zip(missing, self._encode_lines(lines.encode())))
        get = chunks.__getitem__
        return [self._encode_any(t) if p is None else b"".join(map(get, p)) for t, p in zip(texts, parts)]

    def _split(self, text: str) -> list[str] | None:
        """White-space-free chunks, or None where the tokenizer's own normalizer and character classes must decide."""
        try:
            text.encode("latin-1")  # such text is composed already, and str.lower() folds it letter by letter
        except UnicodeEncodeError:
            return None
        return None if "<|" in text or _SEPARATORS.search(text) else text.lower().split()

    def _encode_any(self, text: str) -> bytes:
        ids = []
        for part in self._special_split.split(text):
            if part in self._special:
                ids.append(self._special[part])
            elif words := self._pre_tokenize(self._normalize(part)):
                word_bytes = (bytes(map(self._byte_of.__getitem__, word)) for word, _ in words)
                ids += self._encode_lines(b"\n".join(word_bytes))
        return b"".join(ids)

    def _encode_lines(self, lines: bytes) -> list[bytes]:
        data = np.frombuffer(b"\n" + lines + b"\n", np.uint8)
        inside = (data != 10) & (data != 32)
        ends_word = np.append(data[1:] == 10, False)
        start = inside.copy()
        start[1:] &= ~(inside[:-1] & self._joined[data[:-1], data[1:]])
        starts = np.flatnonzero(start)
        lengths = np.diff(np.append(np.cumsum(inside)[starts] - 1, inside.sum()))
        symbols = self._byte_ids[data, ends_word.astype(np.int8)]
        ranks = np.append(self._byte_ranks[data[:-1], data[1:] + ends_word[1:] * np.int16(256)], _NEVER)
        alive = inside.copy()
        for low, high in ((1, 4), (4, 8), (8, 16), (16, 32), (32, _LONGEST_ROW)):
            rows = starts[(lengths > low) & (lengths <= high)]
            sizes = lengths[(lengths > low) & (lengths <= high)]
            for i in range(0, len(rows), 1 << 16):
                self._merge(symbols, ranks, alive, rows[i : i + (1 << 16)], sizes[i : i + (1 << 16)], high)
        for at, size in zip(starts[lengths > _LONGEST_ROW], lengths[lengths > _LONGEST_ROW]):
            word = data[at : at + size].tobytes().decode("latin-1").translate(self._characters)
            ids = [t.id for t in self._queues[int(ends_word[at + size - 1])].tokenize(word)]
            symbols[at : at + len(ids)] = ids
            alive[at + len(ids) : at + size] = False
        ids = symbols[alive].astype("<i4").tobytes()
        ends = np.append(np.cumsum(alive)[data == 32], alive.sum()) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _merge(self, symbols: np.ndarray, first_ranks: np.ndarray, alive: np.ndarray, rows: np.ndarray, sizes: np.ndarray, width: int) -> None:
        """Merge the fragments that start at `rows`, all at once: in each round every fragment's best pair."""
        at = np.arange(width)
        valid = at < sizes[:, None]
        where = np.minimum(rows[:, None] + at, len(symbols) - 1)
        ids = np.where(valid, symbols[where], -1)
        ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1)  # the last column stands for "no neighbour"
        after = np.tile(np.arange(1, width + 2, dtype=np.int16), (len(rows), 1))
        before = np.tile(np.arange(-1, width, dtype=np.int16), (len(rows), 1))
        after[np.arange(len(rows)), sizes - 1] = width
        ranks = np.full(ids.shape, _NEVER, np.int32)
        ranks[:, :-1] = np.where(at < sizes[:, None] - 1, first_ranks[where], _NEVER)
        live = np.arange(len(rows))
        while len(live):
            best = ranks[live].argmin(1)
            rank = ranks[live, best]
            live, best, rank = live[rank < _NEVER], best[rank < _NEVER], rank[rank < _NEVER]
            gone = after[live, best]
            following, previous = after[live, gone], before[live, best]
            ids[live, best] = self._merged[rank]
            ids[live, gone], ranks[live, gone] = -1, _NEVER
            after[live, best] = following
            before[live, following] = best
            ranks[live, best] = self._rank(ids[live, best], ids[live, following])
            has = previous >= 0
            ranks[live[has], previous[has]] = self._rank(ids[live[has], previous[has]], ids[live[has], best[has]])
        where = where[valid]
        symbols[where] = ids[:, :-1][valid]
        alive[where] = ids[:, :-1][valid] >= 0

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        found = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where((self._pairs[found] == pairs) & (right >= 0), self._ranks[found], _NEVER)


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def text_encoder(tokenizer_file: str | None = None) -> Callable[[], WordEncoder]:
    """A function that gives each worker its encoder; the driver reads the file, so workers need no path."""
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(encoding="utf-8")
    return lambda: _encoder(tokenizer_json)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """One row per document: its id and `ids`, the token ids of its whole text.

    A null or empty text has no ids.  Repeated rows and null ids are kept as they are; other
    columns are ignored.
    """
    encoder = text_encoder(tokenizer_file)
    rows = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder().encode_all
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = encode_all(part.column(1).to_pylist())
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype="i4")
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(offsets, values)], [id_col, "ids"])

    return rows.mapInArrow(encode, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """The rows of `encoded` with `decoded`: the vocabulary's tokens of `ids`, joined by spaces.

    The tokenizer has no decoder of its own, so word-end marks and byte characters stay visible.
    Null or empty ids give an empty text.
    """
    spec = json.loads(Path(tokenizer_file or default_tokenizer_file()).read_text(encoding="utf-8"))
    tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    by_id = [tokens.get(i) for i in range(max(tokens) + 1)]
    names = encoded.columns
    at = names.index("ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.array(by_id, pa.string())
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                ids = pc.fill_null(part.column(at), pa.scalar([], part.column(at).type)) if part.column(at).null_count else part.column(at)
                lengths = pc.list_value_length(ids).to_numpy()
                lists = pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype("i4"), words.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(lists, " ")], [*names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("decoded", StringType())]))
