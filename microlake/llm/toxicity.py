"""Toxicity scores from a learned lexicon, matched in spite of misspellings.

The lexicon holds words and word beginnings that labelled toxic texts use and others do not.  Its
trie is intersected with Levenshtein automata: a state is the set of trie nodes reached with so
many errors, and the reachable states become one transition table, over which all words of a batch
of texts run at once.  The words around a match tell abuse from quotation, and a logistic model of
a text's plain, misspelled and quoted matches gives its score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microlake.llm.characters import bounded_sample, joined_code_points, letter_table
from microlake.llm.components import local_components
from microlake.llm.simhash import close_pairs, simhash
from microlake.session import ensure_checkpoint_dir

#: Word beginnings of these lengths compete with whole words for the lexicon.
STEM_LENGTHS = range(4, 9)
#: Shorter entries match exactly: one error would make them another word.
SHORTEST_WITH_ERROR = 5
#: About as many terms as e to this power are tried, so that chance brings hardly any into the lexicon.
LEAST_SURPRISE = 14
#: Characters on each side of a match in which quotation marks are looked for.
WINDOW = 80
#: Entries matched by one automaton; a longer lexicon is spread over several.
AUTOMATON_ENTRIES = 200
_WORD = regex.compile(r"\p{L}+")
_QUOTES = '"“”„«»'


@dataclass(frozen=True)
class Entry:
    """A word of the lexicon, or with `stem` the beginning of words; `errors` are the edits it forgives."""

    term: str
    stem: bool
    errors: int


class LexiconAutomaton:
    """The product of the lexicon's trie and Levenshtein automata as one transition table.

    `table[state, letter]` is the next state; state 0 accepts nothing any more.  `match[state]` is
    -1, or twice the entry matched by a word that ends there, plus 1 if it took an error.
    """

    def __init__(self, entries: list[Entry]):
        self.entries = entries
        letters = sorted({c for e in entries for c in e.term})
        self.letter_of = {c: i + 1 for i, c in enumerate(letters)}  # 0 is any other letter
        nodes: list[dict[str, int]] = [{}]
        ends: dict[int, list[int]] = {}
        for k, entry in enumerate(entries):
            at = 0
            for c in entry.term:
                if c not in nodes[at]:
                    nodes[at][c] = len(nodes)
                    nodes.append({})
                at = nodes[at][c]
            ends.setdefault(at, []).append(k)
        allowed = [0] * len(nodes)  # the most errors that an entry below a node forgives
        for entry in entries:
            at = 0
            allowed[0] = max(allowed[0], entry.errors)
            for c in entry.term:
                at = nodes[at][c]
                allowed[at] = max(allowed[at], entry.errors)

        def closed(states: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """With letters of the lexicon left out, one error each."""
            found, todo = set(states), list(states)
            while todo:
                node, errors = todo.pop()
                for child in nodes[node].values():
                    if (new := (child, errors + 1)) not in found and errors < allowed[child]:
                        found.add(new)
                        todo.append(new)
            return frozenset(found)

        def matched(states: frozenset[tuple[int, int]]) -> int:
            fits = [(errors, k) for node, errors in states for k in ends.get(node, ()) if errors <= entries[k].errors]
            return 2 * min(fits)[1] + min(min(fits)[0], 1) if fits else -1

        def stem(states: frozenset[tuple[int, int]]) -> int:
            fits = [(errors, k) for node, errors in states for k in ends.get(node, ()) if entries[k].stem and errors <= entries[k].errors]
            return 2 * min(fits)[1] + min(min(fits)[0], 1) if fits else -1

        start = closed({(0, 0)})
        numbers = {frozenset(): 0, start: 1}
        table, match, todo = {0: np.zeros(len(letters) + 1, np.int32)}, [-1, -1], [start]
        accepted: dict[int, int] = {}  # a stem once reached holds whatever follows
        while todo:
            states = todo.pop()
            row = np.zeros(len(letters) + 1, np.int32)
            for i, c in enumerate(["", *letters]):
                after = set()
                for node, errors in states:
                    if c in nodes[node]:
                        after.add((nodes[node][c], errors))
                    if errors < allowed[node]:
                        after.add((node, errors + 1))
                        after.update((child, errors + 1) for child in nodes[node].values() if errors < allowed[child])
                after = closed(after)
                if (held := stem(after)) >= 0:
                    if held not in accepted:
                        accepted[held] = len(match)
                        table[len(match)] = np.full(len(letters) + 1, len(match), np.int32)
                        match.append(held)
                    row[i] = accepted[held]
                    continue
                if after not in numbers:
                    numbers[after] = len(match)
                    match.append(matched(after))
                    todo.append(after)
                row[i] = numbers[after]
            table[numbers[states]] = row
        self.table = np.stack([table[i] for i in range(len(match))])
        self.match = np.array(match)

    def matches(self, data: np.ndarray, letter: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the matching ones of the words at `begins` begin, and the `match` of each."""
        kind = np.zeros(int(data.max(initial=0)) + 1, np.int32)
        for c, i in self.letter_of.items():
            if ord(c) < len(kind):
                kind[ord(c)] = i
        at, state, word = begins.copy(), np.ones(len(begins), np.int32), begins
        found_word, found_match = [], []
        while len(at):
            state = self.table[state, kind[data[at]]]
            at += 1
            over = ~letter[at]
            done = np.flatnonzero(over & (self.match[state] >= 0))
            found_word.append(word[done])
            found_match.append(self.match[state[done]])
            go = np.flatnonzero(~over & (state > 0))
            at, state, word = at[go], state[go], word[go]
        empty = np.zeros(0, np.int64)
        return np.concatenate([empty, *found_word]), np.concatenate([empty, *found_match])


class Lexicon:
    """All entries, in as many automata as keep each one's table small."""

    def __init__(self, entries: list[Entry]):
        self.entries = entries
        self.automata = [LexiconAutomaton(entries[i : i + AUTOMATON_ENTRIES]) for i in range(0, len(entries), AUTOMATON_ENTRIES)]

    def hits(self, texts: list[str]) -> np.ndarray:
        """Rows of text, entry, error and whether quoted, for every matching word."""
        data, ends = joined_code_points(texts)
        letter = letter_table()[data]
        begins = np.flatnonzero(letter & np.append(True, ~letter[:-1]))
        found = [automaton.matches(data, letter, begins) for automaton in self.automata]
        where = np.concatenate([np.zeros(0, np.int64), *(w for w, _ in found)])
        match = np.concatenate([np.zeros(0, np.int64), *(m + 2 * AUTOMATON_ENTRIES * i for i, (_, m) in enumerate(found))])
        order = np.lexsort((match >> 1, match & 1, where))  # of a word's matches that without an error comes first
        where, match = where[order], match[order]
        first = np.append(True, where[1:] != where[:-1])[: len(where)]
        where, match = where[first], match[first]
        text_of = np.searchsorted(ends, where, "right")
        begin = np.append(0, ends)
        quoted = [_quoted(texts[t], at) for t, at in zip(text_of, (where - begin[text_of]).tolist())]
        return np.stack([text_of, match >> 1, match & 1, np.array(quoted, np.int64)], 1)


def _features(hits: np.ndarray, texts: int) -> np.ndarray:
    """Per text, the logarithm of its matches plus one; misspelled ones count less, quoted ones little."""
    counts = np.zeros((texts, 1))
    np.add.at(counts[:, 0], hits[:, 0], np.where(hits[:, 3] == 1, 0.2, np.where(hits[:, 2] == 1, 0.7, 1.0)))
    return np.log1p(counts)


def _quoted(text: str, at: int) -> bool:
    """Whether a quotation opens shortly before `at` and closes shortly after."""
    before = sum(map(text[max(0, at - WINDOW) : at].count, _QUOTES))
    after = sum(map(text[at : at + WINDOW].count, _QUOTES))
    return before % 2 == 1 and after > 0


@dataclass
class ToxicityModel:
    """`weights` are those of the constant and of `_features`."""

    lexicon: Lexicon
    weights: np.ndarray

    def score(self, texts: list[str]) -> np.ndarray:
        x = _features(self.lexicon.hits(texts), len(texts))
        return 1 / (1 + np.exp(-(self.weights[0] + x @ self.weights[1:])))


def _terms(text: str) -> set[tuple[str, bool]]:
    """The whole words of a text and their beginnings."""
    words = {w for w in _WORD.findall(text.lower()) if len(w) >= STEM_LENGTHS[0]}
    return {(w, False) for w in words} | {(w[:n], True) for w in words for n in STEM_LENGTHS if len(w) >= n}


def _copy_groups(prints: np.ndarray) -> np.ndarray:
    """For each fingerprint of a text the position of one that stands for all its near copies."""
    return local_components(len(prints), *close_pairs(prints, np.zeros(len(prints), np.int64), max_bits=2)) if len(prints) else prints


def _least_use(toxic_texts: int, clean_texts: int) -> float:
    """Fewer toxic texts than this cannot make a term telling, even if no clean text has it."""
    expected = toxic_texts / max(toxic_texts + clean_texts, 1)
    return LEAST_SURPRISE / -np.log(expected) if 0 < expected < 1 else float("inf")


def _choose_entries(counts: pd.DataFrame, toxic_texts: int, clean_texts: int) -> list[Entry]:
    """Terms that toxic texts use and others hardly do, each as specific as it can be without losing texts."""
    toxic, clean = counts["toxic"], counts["clean"]
    expected = toxic_texts / max(toxic_texts + clean_texts, 1)
    # how unlikely it is, in nats, that a term without meaning falls on toxic texts so often
    surprise = toxic * np.log(toxic / (toxic + clean) / expected) + clean * np.log(np.maximum(clean, 1) / (toxic + clean) / (1 - expected + 1e-9))
    telling = counts[(surprise >= LEAST_SURPRISE) & (toxic / toxic_texts >= 9 * clean / max(clean_texts, 1))]
    telling = telling.assign(size=telling["term"].str.len()).sort_values(["toxic", "size", "stem", "term"], ascending=[False, False, True, True])
    chosen: dict[str, bool] = {}
    used: dict[str, int] = {}  # by each beginning of the chosen terms, the most texts that use one of them
    for row in telling.itertuples():
        beginnings = [row.term[:n] for n in range(1, len(row.term) + 1)]
        covered = any(chosen.get(b, False) for b in beginnings)
        general = used.get(row.term, 0) >= 0.95 * row.toxic
        if not covered and not general:
            chosen[row.term] = row.stem
            used.update((b, max(used.get(b, 0), row.toxic)) for b in beginnings)
    return [Entry(t, stem, int(len(t) >= SHORTEST_WITH_ERROR)) for t, stem in chosen.items()]


def _logistic(x: np.ndarray, y: np.ndarray, counts: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic model by Newton's method, where row i counts `counts[i]` times; the constant is not penalized."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge = np.diag([1e-6, *[penalty] * (x.shape[1] - 1)])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.clip(np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (counts * (y - p)) - ridge @ w), -5, 5)
    return w


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, per_label: int = 3000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> ToxicityModel:
    """Learn lexicon and weights from the whole texts of at most `per_label` ids of each label (1 toxic, 0 not).

    Labels other than 0 and 1, null ids and null texts do not count; of an id with both labels the
    toxic one does.  Sampled texts weigh as much as the ids of their label that they stand for, so scores
    follow the share of toxic ids among all labels.  Without a toxic text nothing is ever matched.  The driver holds the counts of
    terms that several toxic texts share and the matches of the sampled texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).alias("_label"))
    labelled = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    chosen = F.broadcast(bounded_sample(known, "_label", per_label, "_id"))  # at most 2 * per_label ids
    sample = docs.where(F.col(text_col).isNotNull()).join(chosen, docs[id_col] == F.col("_id"))
    sample = sample.select(F.col("_label").alias("label"), F.col(text_col).alias("text")).distinct()
    fingerprint = F.pandas_udf(lambda texts: pd.Series(np.array([simhash(t) for t in texts], np.uint64).view(np.int64)), "bigint")
    sample = sample.withColumn("print", fingerprint("text")).checkpoint()

    # near copies count as one text, so that their common words do not look like words of many
    prints = sample.select("label", "print").toPandas()
    prints["copies_of"] = _copy_groups(prints["print"].to_numpy())
    texts = prints.groupby("label")["copies_of"].nunique().to_dict()
    copied = prints[prints["copies_of"].duplicated(keep=False)]
    group_of = dict(zip(copied["print"].tolist(), copied["copies_of"].tolist()))

    def counted(label: int, within: frozenset | None) -> pd.DataFrame:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts: Counter = Counter()
            for batch in batches:
                for text, print_ in zip(batch["text"].to_pylist(), batch["print"].to_pylist()):
                    group, terms = group_of.get(print_, -1), _terms(text)
                    counts.update((group, *term) for term in (terms if within is None else terms & within))
            columns = [pa.array([key[i] for key in counts], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.values(), pa.int64())], ["group", "term", "stem", "n"])

        rows = sample.where(F.col("label") == label).mapInArrow(count, "group bigint, term string, stem boolean, n bigint")
        grouped = rows.groupBy("group", "term", "stem").agg(F.sum("n").alias("n")).withColumn("n", F.when(F.col("group") < 0, F.col("n")).otherwise(1))
        least = _least_use(texts.get(1, 0), texts.get(0, 0)) if label else 1
        return grouped.groupBy("term", "stem").agg(F.sum("n").cast("bigint").alias("n")).where(F.col("n") >= least).toPandas()

    toxic = counted(1, None).rename(columns={"n": "toxic"})
    clean = counted(0, frozenset(zip(toxic["term"], toxic["stem"]))).rename(columns={"n": "clean"})
    counts = toxic.merge(clean, "left", ["term", "stem"]).fillna({"clean": 0})
    lexicon = Lexicon(_choose_entries(counts, max(texts.get(1, 0), 1), texts.get(0, 0)))

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = lexicon.hits(batch["text"].tolist())
            yield pd.DataFrame({"label": batch["label"], "hits": [hits[hits[:, 0] == i, 1:].ravel().tolist() for i in range(len(batch))]})

    matched = sample.mapInPandas(match, "label int, hits array<bigint>").toPandas()
    hits = np.concatenate([np.zeros((0, 4), np.int64), *(np.insert(np.reshape(h, (-1, 3)), 0, i, 1).astype(np.int64) for i, h in enumerate(matched["hits"]))])
    label = matched["label"].to_numpy(np.float64)
    stands_for = matched["label"].map({k: max(n / per_label, 1) for k, n in labelled.items()}).to_numpy(np.float64)
    # an entry forgives no error if its misspellings are words of clean texts
    misspelled = hits[hits[:, 2] == 1]
    innocent = np.bincount(misspelled[:, 1], (stands_for * (1 - label))[misspelled[:, 0]], len(lexicon.entries))
    strict = innocent > 0.1 * np.bincount(misspelled[:, 1], stands_for[misspelled[:, 0]], len(lexicon.entries))
    entries = [replace(e, errors=0) if s else e for e, s in zip(lexicon.entries, strict)]
    hits = hits[~((hits[:, 2] == 1) & strict[hits[:, 1]])]
    return ToxicityModel(Lexicon(entries), _logistic(_features(hits, len(label)), label, stands_for))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of `docs` with `toxicity`, from 0 to 1.  A null text scores like an empty one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.score(texts[i : i + 500].fillna("").tolist()) for i in range(0, len(texts), 500)]
        return pd.Series(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn("toxicity", score(F.col(text_col)))
