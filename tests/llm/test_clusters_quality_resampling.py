"""Clusters, quality scores and resampling against plain versions, on rows made up for the tests."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from microlake.llm.clusters import LARGEST_COMPONENT, cluster_vectors, loosening
from microlake.llm.quality import document_quality
from microlake.llm.resampling import resample

SCHEMA = "vec_id bigint, vector array<bigint>, _cluster string, cluster string"


def plain_clusters(rows, k, rounds, seed):
    x = np.array([v for _, v in rows])
    first = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"{seed}:{rows[i][0]}".encode()).hexdigest(), rows[i]))[:k]
    centroids = x[first].copy()
    nearest = lambda: np.stack([((x - c) ** 2).sum(1) for c in centroids], 1)
    for _ in range(rounds):
        cluster = nearest().argmin(1)
        for j in set(cluster.tolist()):
            centroids[j] = x[cluster == j].sum(0) // (cluster == j).sum()
    return sorted((i, int(d.argmin()), int(d.min())) for (i, _), d in zip(rows, nearest()))


@pytest.mark.parametrize("scale", [6, LARGEST_COMPONENT])
def test_clusters_equal_plain_k_means(spark, scale):
    rng = np.random.default_rng(scale)
    vectors = [(i, rng.integers(-scale, scale + 1, 5).tolist()) for i in range(400)]
    vectors += [vectors[3], (400, vectors[3][1]), (401, [0] * 5)]
    odd = [(500, None), (501, []), (502, [1, 2, 3, 4]), (503, [1, None, 3, 4, 5]), (504, [LARGEST_COMPONENT + 1] * 5)]
    rows = [(i, v, "a", "b") for i, v in vectors + odd]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), size=5, k=4, rounds=6).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == plain_clusters(vectors, 4, 6, 3)
    sums = Counter()
    for r in got:
        sums[r.cluster] += r.distance
    assert all(r.cluster_inertia == sums[r.cluster] and r.inertia == sum(sums.values()) for r in got)


def test_few_vectors_and_none(spark):
    rows = [(1, [5, 5], "", ""), (1, [5, 5], "", ""), (2, [7, 9], "", "")]
    got = cluster_vectors(spark.createDataFrame(rows, SCHEMA), size=2, k=8, rounds=2).collect()
    assert [r.distance for r in got] == [0, 0, 0]
    assert cluster_vectors(spark.createDataFrame(rows, SCHEMA).limit(0), size=2).count() == 0


def test_bounds_hold_for_every_point_of_the_sphere():
    rng = np.random.default_rng(4)
    loss_below_drift = 0
    for _ in range(200):
        old, radius = rng.normal(0, 10, (4, 3)), rng.uniform(0, 8, 4)
        new = old + rng.normal(0, 2, (4, 3))
        move = loosening(old, new, radius)
        for i in range(4):
            points = rng.normal(0, 1, (200, 3))
            points = old[i] + points / np.linalg.norm(points, axis=1, keepdims=True) * radius[i] * rng.uniform(0, 1, (200, 1)) ** 0.3
            others = [j for j in range(4) if j != i]
            nearest = lambda c: np.linalg.norm(points[:, None] - c[others], axis=2).min(1)
            assert (nearest(new) >= nearest(old) - move.lower[i] - 1e-9).all()
            loss_below_drift += move.lower[i] < move.upper[others].max() - 1e-6
    assert loss_below_drift > 100


def plain_draw(docs, target, longest, buckets, percent, least, seed):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        return len(words), [crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    found = [(i, *runs(t)) for i, t in docs]
    s, t = Counter(b for *_, r in found for b in r), Counter(b for x in target for b in runs(x)[1])
    ratio = lambda b: (t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))
    gain = [math.floor(1000 * math.log(ratio(b))) for b in range(buckets)]
    scored = []
    for i, n_words, r in found:
        weight = sum(gain[b] for b in r) // len(r) if r else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, n_words, len(r), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in scored if r[1] >= least), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((i, n, w, s, rank.get(i, 0)) for i, _, n, w, s in scored)


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_a_plain_version(spark, longest):
    rng = np.random.default_rng(longest)
    words = np.array(["the", "THE", "été", "Ærø", "x1", "y-z", "a.b", "日本", "  ", "q"])
    docs = [(i, " ".join(words[rng.integers(0, 10, rng.integers(0, 12))])) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "!? ..."), (303, "long " * 300_000)]
    target = ["the été x1 the", None, "日本 q"]
    rows = spark.createDataFrame([(i, t, 1, 2) for i, t in docs], "doc_id bigint, text string, weight int, id int")
    got = resample(rows, spark.createDataFrame([(t,) for t in target], "text string"), 30, longest, 97, 3, 5).collect()
    assert sorted((r.doc_id, r.n_features, r.weight, r.score, r["rank"] or 0) for r in got) == plain_draw(docs, target, longest, 97, 30, 3, 5)


def test_draw_from_repeated_rows_and_nothing(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id bigint, text string")
    got = resample(rows, rows.limit(0), percent=100, least_words=1).collect()
    assert sorted((r.doc_id or 0, r["rank"]) for r in got) == [(0, 3), (1, 1), (1, 2)]
    assert resample(rows.limit(0), rows).count() == 0


def test_quality_is_learned_from_how_words_are_used(spark):
    rng = np.random.default_rng(8)
    good, bad = [f"w{i}" for i in range(40)], [f"w{i}" for i in range(30, 70)]
    text = lambda words: " ".join(np.array(words)[rng.integers(0, 40, 60)])
    docs = [(i, text(bad if i % 3 == 0 else good), "x", "y") for i in range(400)]
    docs += [(1000, None, "", ""), (1001, "", "", ""), (1, "a second text of this id", "", ""), (None, "no id", "", "")]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string, quality string, pooled string")
    labels = [(i, int(i % 3 != 0)) for i in range(200)] + [(5, 1), (6, None), (7, 9), (None, 1), (1000, 0)]
    labels = spark.createDataFrame(labels, "doc_id bigint, quality int")
    got = document_quality(docs, labels)
    assert got.columns == ["doc_id", "quality"]
    score = got.collect()
    unseen = [(r.quality >= 0.5) == (r.doc_id % 3 != 0) for r in score if 200 <= (r.doc_id or 0) < 400]
    assert len(score) == 404 and sum(unseen) >= 0.9 * len(unseen) and all(0 <= r.quality <= 1 for r in score)
    assert len({r.quality for r in score if r.doc_id in (1000, 1001)}) == 1
    assert {r.quality for r in document_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert document_quality(docs.limit(0), labels).count() == 0
