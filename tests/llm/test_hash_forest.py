"""Approximate neighbours: exact scores and ties, and the share of true neighbours found."""

from __future__ import annotations

import numpy as np
import pytest

from clickcvr.llm import hash_forest

SCHEMA = "vec_id long, embedding array<float>, score string"


def best(data: np.ndarray, own: int, k: int) -> list[int]:
    scores = (data * data[own]).sum(axis=1)
    return [int(i) for i in np.lexsort((np.arange(len(data)), -scores)) if i != own][:k]


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Random vectors of different lengths; a third of them are equal."""
    data = np.random.default_rng(3).normal(size=(3_000, 24)).astype(np.float32).astype(float)
    data[500:1_500] = data[20]
    return data


def test_most_neighbours_are_found(spark, vectors, monkeypatch):
    monkeypatch.setattr(hash_forest, "SHARD_ROWS", 1_200)
    monkeypatch.setattr(hash_forest, "QUERY_ROWS", 80)
    table = spark.createDataFrame([(i, v, "mine") for i, v in enumerate(vectors.tolist())], SCHEMA)
    rows = hash_forest.nearest(table, table.filter("vec_id % 20 = 0")).collect()
    found = {q: [] for q in range(0, 3_000, 20)}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        found[r.query_id].append(r.vec_id)
        assert r.score == pytest.approx(vectors[r.vec_id] @ vectors[r.query_id], rel=1e-12)
    assert all(len(set(ids)) == 20 and q not in ids for q, ids in found.items())
    assert np.mean([np.isin(best(vectors, q, 20), ids).mean() for q, ids in found.items()]) > 0.9
    # The equal vectors tie, so the smallest ids come first.
    assert found[600][:5] == best(vectors, 600, 5)


def test_odd_rows(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.5, 1.0]), (2, [0.5, 1.0]), (3, [0.0, 0.0]), (4, None),
            (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [1.0]), (None, [9.0, 9.0]), (8, []),
            (9, [-1.0, 0.0]), ((1 << 60) + 1, [2.0, 0.0])]
    table = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    got = hash_forest.nearest(table, table.filter("vec_id IN (1, 2, 3, 7)")).collect()
    assert sorted(map(tuple, got)) == [
        (1, 1, (1 << 60) + 1, 2.0), (1, 2, 2, 0.5), (1, 3, 9, -1.0),
        (2, 1, (1 << 60) + 1, 1.0), (2, 2, 1, 0.5), (2, 3, 9, -0.5)]


def test_empty_table(spark):
    table = spark.createDataFrame([], SCHEMA)
    assert hash_forest.nearest(table, table).count() == 0
