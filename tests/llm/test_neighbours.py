"""Neighbour search against a comparison of all pairs. All vectors are made up."""

import numpy as np
import pytest

from revload.llm import neighbours

KIND = "vec_id long, embedding array<double>, label int"


def search(spark, rows, **settings):
    found = neighbours.nearest(spark.createDataFrame(rows, KIND).repartition(3), **settings).collect()
    result = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(result.setdefault(r.query_id, [])) + 1
        result[r.query_id].append((r.vec_id, r.score))
    return result


def every_pair(ids, vectors, every, k):
    result = {}
    for i in np.flatnonzero(ids % every == 0):
        scores = (vectors * vectors[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        result[int(ids[i])] = [(int(ids[j]), scores[j]) for j in order]
    return result


def rows_of(ids, vectors):
    return [(int(i), [float(x) for x in v], 0) for i, v in zip(ids, vectors)]


@pytest.mark.parametrize("unit", [True, False])
def test_recall_beyond_the_sample(spark, monkeypatch, unit):
    monkeypatch.setattr(neighbours, "SAMPLE", 200)
    monkeypatch.setattr(neighbours, "BUCKET", 60)
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(40, 24))[rng.integers(0, 40, 4000)] + 0.6 * rng.normal(size=(4000, 24))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None] if unit else 1
    ids = np.arange(4000)
    got, want = search(spark, rows_of(ids, vectors)), every_pair(ids, vectors, 20, 20)
    assert set(got) == set(want) and all(len(v) == 20 for v in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.9 * 20 * len(want)
    assert all(abs(score - vectors[q] @ vectors[i]) < 1e-12 for q, found in got.items() for i, score in found)


def test_crowded_buckets_lose_nothing(spark, monkeypatch):
    for name, value in {"SAMPLE": 30, "VECTORS_AT_ONCE": 50, "QUERIES_AT_ONCE": 7}.items():
        monkeypatch.setattr(neighbours, name, value)
    vectors = np.full((600, 4), 0.5)
    vectors[300:] += 1e-3 * np.random.default_rng(3).normal(size=(300, 4))
    got, want = search(spark, rows_of(np.arange(600), vectors), chance=0.9999), every_pair(np.arange(600), vectors, 20, 20)
    assert {q: [i for i, _ in v] for q, v in got.items()} == {q: [i for i, _ in v] for q, v in want.items()}


def test_small_and_odd_tables(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [2.0, 0.0], 1), (3, [2.0, 5.0], None), (4, [0.0, 0.0], 1), (5, None, 1), (6, [None, 1.0], 1),
            (7, [float("nan"), 1.0], 1), (8, [float("inf"), 1.0], 1), (None, [9.0, 9.0], 1), (9, [1.0], 1), (20, [-1.0, 0.5], 1)]
    assert search(spark, rows) == {0: [(1, 2.0), (3, 2.0), (20, -1.0)], 20: [(3, 0.5), (0, -1.0), (1, -2.0)]}
    assert search(spark, rows + rows[:3]) == search(spark, rows)
    assert search(spark, []) == {} and search(spark, rows[4:8]) == {} and search(spark, rows[:1]) == {}
