"""Language identification with interpolated Kneser-Ney character models.

One model per language gives each character a probability after the two before it, smoothed with
the number of different contexts that shorter strings occur in.  All models share sorted arrays of
string hashes, one for each string length, with a column of log probabilities per language, so a
text is looked up once for all languages.  The language of the lowest cross-entropy per character
wins; a text whose cross-entropy is far above that of its language's own texts is rejected.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microlake.llm.characters import bounded_sample, joined_code_points, letter_table

_BASE = np.uint64(0x9E3779B97F4A7C15)


def letter_strings(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letters of all texts with single spaces for what lies between them, and how many each text has."""
    data, ends = joined_code_points(texts)
    letter = letter_table()[data]
    kept = letter.copy()
    kept[1:] |= letter[:-1]  # the first other character after a letter stands for the gap
    return np.where(letter, data, 32)[kept], np.diff(np.append(0, np.cumsum(kept)[ends - 1]))


def _hashes(letters: np.ndarray, order: int) -> np.ndarray:
    """Hash of the `order` characters up to each position; a text's start counts as spaces."""
    padded = np.append(np.full(order - 1, 32, np.uint64), letters.astype(np.uint64))
    out = np.zeros(len(letters), np.uint64)
    for i in range(order):
        out = out * _BASE + padded[i : i + len(letters)]
    return out


@dataclass
class LanguageModels:
    """Character models of all learned languages, and what calibrates their decisions."""

    languages: list[str]
    hashes: list[np.ndarray]  # by string length - 1, sorted
    log_probs: list[np.ndarray]  # strings x languages
    contexts: list[np.ndarray]  # by context length - 1, sorted
    backoffs: list[np.ndarray]  # log weight of the shorter string, contexts x languages
    unknown: float
    typical: np.ndarray | None = None  # cross-entropy of each language's own texts
    spread: float = 1.0
    effective_length: float = 16.0

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text under each language, and the texts' lengths in characters."""
        letters, sizes = letter_strings(texts)
        total = np.zeros((len(texts), len(self.languages)))
        if len(letters):
            keys = [_hashes(letters, n + 1) for n in range(len(self.hashes))]
            logs = self._log_prob(keys, np.arange(len(letters)), len(self.hashes) - 1)
            some = np.flatnonzero(sizes)
            total[some] = np.add.reduceat(logs, (np.cumsum(sizes) - sizes)[some], axis=0)
        return -total / np.maximum(sizes, 1)[:, None], sizes

    def _log_prob(self, keys: list[np.ndarray], at: np.ndarray, n: int) -> np.ndarray:
        found, hit = _lookup(self.hashes[n], keys[n][at])
        out = self.log_probs[n][found]
        missed = np.flatnonzero(~hit)
        if len(missed):
            shorter = self._log_prob(keys, at[missed], n - 1) if n else np.full((len(missed), len(self.languages)), self.unknown)
            if n:
                # the context ends one character earlier; before the first character it is spaces
                before = at[missed] - 1
                context = np.where(before >= 0, keys[n - 1][before], _hashes(np.array([32]), n)[0])
                known, hit = _lookup(self.contexts[n - 1], context)
                shorter = shorter + np.where(hit[:, None], self.backoffs[n - 1][known], 0)
            out[missed] = shorter
        return out

    def identify(self, texts: list[str]) -> pd.DataFrame:
        """`lang`, its `score` and whether it is `accepted`, for each text; `und` where no language was learned."""
        if not self.languages:
            return pd.DataFrame({"lang": ["und"] * len(texts), "score": np.zeros(len(texts)), "accepted": np.zeros(len(texts), bool)})
        entropy, sizes = self.cross_entropies(texts)
        best = entropy.argmin(1)
        lowest = entropy[np.arange(len(texts)), best]
        weight = np.minimum(sizes, self.effective_length)[:, None]
        score = 1 / np.exp((lowest[:, None] - entropy) * weight).sum(1)
        excess = (lowest - self.typical[best]) / np.sqrt(1 + 50 / np.maximum(sizes, 1))
        named = sizes > 0
        return pd.DataFrame({
            "lang": np.where(named, np.array(self.languages, object)[best], "und"), "score": np.where(named, score, 0.0),
            "accepted": named & (excess <= self.spread),
        })


def _lookup(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return found, table[found] == keys


def _kneser_ney(counts: dict[str, Counter], order: int) -> LanguageModels:
    """Models from each language's counts of strings of `order` characters."""
    languages = sorted(counts)
    levels = [counts]
    for _ in range(order - 1):  # below the top a string counts once for each character before it
        levels.insert(0, {lang: Counter(s[1:] for s in c) for lang, c in levels[0].items()})
    alphabet = {s for c in levels[0].values() for s in c}
    base = 1 / (len(alphabet) + 1)
    shorter = None
    models = LanguageModels(languages, [], [], [], [], float(np.log(base)))
    for n, level in enumerate(levels):
        strings = sorted({s for c in level.values() for s in c})
        heads = sorted({s[:-1] for s in strings})
        row = {s: i for i, s in enumerate(strings)}
        head_row = {h: i for i, h in enumerate(heads)}
        tails = np.array([shorter[0][s[1:]] for s in strings]) if n else None
        head_of = np.array([head_row[s[:-1]] for s in strings])
        probs, weights = np.zeros((len(strings), len(languages))), np.ones((len(heads), len(languages)))
        for j, lang in enumerate(languages):
            count = np.zeros(len(strings))
            for s, c in level[lang].items():
                count[row[s]] = c
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total, kinds = np.bincount(head_of, count), np.bincount(head_of, count > 0)
            weights[:, j] = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1)
            lower = shorter[1][tails, j] if n else base
            probs[:, j] = np.maximum(count - discount, 0) / np.maximum(total[head_of], 1) + weights[head_of, j] * lower
        shorter = row, probs
        for names, values, to, logs in ((strings, probs, models.hashes, models.log_probs), (heads, weights, models.contexts, models.backoffs)):
            if names and names[0]:
                keys = np.array([_hashes(np.array([ord(c) for c in s]), len(s))[-1] for s in names])
                order_ = np.argsort(keys)
                to.append(keys[order_])
                logs.append(np.log(values[order_]))
    return models


def fit_languages(docs: DataFrame, order: int = 3, per_language: int = 1000, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModels:
    """Learn every language of `docs` from the whole texts of at most `per_language` rows of each.

    Rows without a language, an id or a text do not count.  A fifth of the sample calibrates scores and
    rejection, except for languages that have no other text to learn from.  The driver holds counts of strings and one row per calibrating text, both bounded
    by the sample.
    """
    named = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = bounded_sample(named.select(F.col(id_col).alias("_id"), F.col(lang_col).alias("_lang")), "_lang", per_language, "_id")
    # at most `per_language` ids for each language
    sample = named.join(F.broadcast(chosen), (F.col(id_col) == F.col("_id")) & (F.col(lang_col) == F.col("_lang")))
    calibrates = F.pmod(F.xxhash64("_id", F.lit("calibration")), F.lit(5)) == 0
    sample = sample.select("_lang", F.col(text_col).alias("text"), calibrates.alias("calibrates"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, bool], Counter] = {}
        for batch in batches:
            for lang, text, calibrates in zip(*(batch[c].to_pylist() for c in ("_lang", "text", "calibrates"))):
                letters, _ = letter_strings([text])
                joined = " " * (order - 1) + "".join(map(chr, letters))
                counts.setdefault((lang, calibrates), Counter()).update(joined[i : i + order] for i in range(len(letters)))
        for (lang, calibrates), c in counts.items():
            columns = [pa.array([lang] * len(c), pa.string()), pa.array([calibrates] * len(c), pa.bool_()), pa.array(c, pa.string()), pa.array(c.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "calibrates", "string", "n"])

    counted = sample.mapInArrow(count, "lang string, calibrates boolean, string string, n bigint")
    counts: dict[str, Counter] = {}
    spare: dict[str, Counter] = {}
    for row in counted.groupBy("lang", "calibrates", "string").agg(F.sum("n").alias("n")).collect():
        (spare if row["calibrates"] else counts).setdefault(row["lang"], Counter())[row["string"]] = row["n"]
    calibrated = set(counts)
    counts = spare | counts
    if not counts:
        return LanguageModels([], [], [], [], [], 0.0)
    models = _kneser_ney(counts, order)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            entropy, sizes = models.cross_entropies(batch["text"].tolist())
            yield pd.DataFrame({"lang": batch["_lang"], "size": sizes, "entropy": list(entropy)})

    measured = sample.where("calibrates").mapInPandas(measure, "lang string, size bigint, entropy array<double>").where("size > 0").toPandas()
    _calibrate(models, measured[measured["lang"].isin(calibrated)])
    return models


def _calibrate(models: LanguageModels, measured: pd.DataFrame) -> None:
    """Typical cross-entropies, the widest excess to accept, and the text length that scores count."""
    models.typical = np.full(len(models.languages), -models.unknown)
    if measured.empty:
        return
    entropy, sizes = np.stack(measured["entropy"]), measured["size"].to_numpy()
    truth = np.array([models.languages.index(lang) for lang in measured["lang"]])
    own = entropy[np.arange(len(truth)), truth]
    for j in range(len(models.languages)):
        if (truth == j).any():
            models.typical[j] = np.median(own[truth == j])
    excess = (own - models.typical[truth]) / np.sqrt(1 + 50 / sizes)
    # twice as far as all but one in 200 of the texts seen: rejecting is for other languages and noise,
    # not for texts that quote another language or hold tables
    models.spread = max(0.8, 2 * float(np.quantile(excess, 0.995)))
    likelihood = []
    lengths = [2.0**i for i in range(9)]
    for length in lengths:
        scaled = (own[:, None] - entropy) * np.minimum(sizes, length)[:, None]
        likelihood.append(-np.log(np.exp(np.minimum(scaled, 500)).sum(1)).sum())
    models.effective_length = lengths[int(np.argmax(likelihood))]


def identify_languages(docs: DataFrame, models: LanguageModels, text_col: str = "text") -> DataFrame:
    """The rows of `docs` with `lang_pred`, `lang_score` (0 to 1) and `lang_accepted`.

    A null text or one without a letter is `und` with score 0 and not accepted.  Columns of these
    names in `docs` are replaced.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        parts = [models.identify(texts[i : i + 50].fillna("").tolist()) for i in range(0, len(texts), 50)]
        return pd.concat(parts, ignore_index=True) if parts else models.identify([])

    found = docs.withColumn("_identified", identify(F.col(text_col)))
    names = {"lang_pred": "lang", "lang_score": "score", "lang_accepted": "accepted"}
    return found.withColumns({new: F.col(f"_identified.{old}") for new, old in names.items()}).drop("_identified")
