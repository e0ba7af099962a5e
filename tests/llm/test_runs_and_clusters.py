"""Periodic runs and vector clusters against plain brute-force versions. All texts and vectors are made up here."""

import hashlib
import random

import numpy as np
import pytest

from aerolake.llm import centroids, periodic_runs

RANDOM = random.Random(11)
SCHEMA = "doc_id long, text string, row long, runs string, period int"


def runs_of(words):
    """Every maximal stretch of the smallest period q with at least max(6, 4 q) words."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((s, size, q) for (s, size), q in found.items())


def collapsed(words, runs):
    gone = {i for s, size, q in runs for i in range(s + q, s + size)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def looping(length, letters="abc"):
    """Words that loop over phrases of many lengths, some phrases being loops themselves."""
    words = []
    while len(words) < length:
        phrase = RANDOM.choices(letters, k=RANDOM.choice([1, 1, 2, 3, 5, 8, 13, 30, 47]))
        if RANDOM.random() < 0.3:
            phrase = phrase * RANDOM.randint(2, 5) + [RANDOM.choice(letters)]
        words += (phrase * RANDOM.randint(1, 9))[:-RANDOM.randint(1, len(phrase) + 1)]
    return words


TEXTS = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "a b " * 4, "a b a b a b a", "x " * 700, "é ß é\n" * 9, "a a a a a a b " * 5,
         "a a a a a a b " * 5, *(" ".join(looping(RANDOM.choice([20, 200, 900]))) for _ in range(60)), " ".join(looping(5000, "abcdefgh"))]


@pytest.mark.parametrize("tile, long_text", [(1 << 16, 1 << 20), (64, 90), (8, 90)])
def test_runs_match_all_periods(spark, tile, long_text):
    """Once with every text in one piece, then with longer texts cut into tiles of 64 or 8 words."""
    docs = spark.createDataFrame([(i, t, i, "x", 1) for i, t in enumerate(TEXTS)] + [(None, "b " * 9, 0, "x", 1)] * 2, SCHEMA).repartition(3)
    rows = periodic_runs.collapse_runs(docs, tile, long_text).collect()
    assert sorted(r.doc_id for r in rows if r.doc_id is not None) == list(range(len(TEXTS)))
    assert [(r.text, [tuple(x) for x in r.runs]) for r in rows if r.doc_id is None] == [("b", [(0, 9, 1)])] * 2
    for r in rows:
        if r.doc_id is not None:
            words = [w.decode() for w in (TEXTS[r.doc_id] or "").encode().split()]
            assert [tuple(x) for x in r.runs] == runs_of(words), r.doc_id
            assert r.text == collapsed(words, runs_of(words))


def test_no_documents_have_no_runs(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def brute_force_clusters(vectors, k, rounds):
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [vectors[i] for i in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        own = [[v for v, n in members if n == c] for members in [[(v, nearest(v)[1]) for v in vectors.values()]] for c in range(len(centres))]
        centres = [[sum(x) // len(o) for x in zip(*o)] if o else c for o, c in zip(own, centres)]
    return {i: nearest(v) for i, v in vectors.items()}, centres


@pytest.mark.parametrize("spread", [0.05, 3.0])
def test_clusters_match_brute_force(spark, spread):
    """With little spread, many vectors are equally far from several centroids."""
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in np.float32(rng.normal(size=4) * spread)], 0) for i in range(500)]
    odd = [(900, None, 0), (901, [1.0] * 3, 0), (902, [1.0, None, 1.0, 1.0], 0), (903, [float("nan")] * 4, 0), (904, [float("-inf")] * 4, 0)]
    want, centres = brute_force_clusters({i: [int(np.floor(8 * x)) for x in v] for i, v, _ in rows}, 12, 3)
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, cluster int").repartition(5)
    assigned, found = centroids.cluster(table, k=12, rounds=3, size=4, scale=8)
    assert {r.vec_id: (r.distance, r.cluster) for r in assigned.collect()} == want
    assert {r.cluster: (r.centroid, r.inertia) for r in found.collect()} == {
        c: (centres[c], sum(d for d, n in want.values() if n == c)) for c in {n for _, n in want.values()}}


def test_few_repeated_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [5.0, 5.0])], "vec_id long, embedding array<float>")
    assigned, _ = centroids.cluster(table, size=2)
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in assigned.collect()) == [(0, 2, 0), (1, 0, 0), (1, 0, 0)]
    for found in centroids.cluster(table.limit(0), size=2):
        assert found.count() == 0
