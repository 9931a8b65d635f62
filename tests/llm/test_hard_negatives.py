"""Hard negatives against scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import hard_negatives


def brute(rows: list[tuple], anchor) -> set[tuple]:
    width = max((len(v) for _, _, v, *_ in rows), default=0)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    vectors = np.array([[*np.floor(256 * np.asarray(v, np.float64)), *[0] * (width - len(v))] for _, _, v, *_ in rows]).astype(np.int64)
    out = set()
    for a in range(len(rows)):
        if not anchor(ids[a]):
            continue
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        for p in [k for k in order if labels[k] == labels[a] and k != a][:5]:
            near = [k for k in order if labels[k] != labels[a] and 50 * score[p] <= 100 * score[k] <= 95 * score[p]][:3]
            out |= {(int(ids[a]), int(ids[p]), rank, int(ids[k]), int(score[p]), int(score[k])) for rank, k in enumerate(near, 1)}
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 9))
    made = [(i, int(rng.integers(4)), (centres[rng.integers(6)] + rng.normal(size=9) / 2).astype(np.float32).tolist()) for i in range(700)]
    made += [(1000 + i, i % 3, made[0][2]) for i in range(90)]  # copies of one vector: nothing but ties
    return made + [(2000, 1, []), (2005, 1, [1.0, 2.0]), (2010, 2, [0.0] * 9), (-5, 7, [-1.0] * 9)]


def test_equals_scoring_every_pair(spark, rows, monkeypatch):
    odd = [(3000, None, [1.0] * 9), (3005, 1, None), (3010, 1, [1.0, None]), (3015, 1, [float("nan")] * 9), (3020, 1, [float("inf")] * 9), (None, 1, [1.0] * 9)]
    repeated = [rows[5], rows[5]]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + odd + repeated],
                                  "vec_id long, label int, embedding array<float>, rank string, shard string").repartition(3)
    expected = brute(rows, lambda i: i % 5 == 0)
    for most in (hard_negatives.MOST_SHARD_ROWS, 60):  # one shard, then many
        monkeypatch.setattr(hard_negatives, "MOST_SHARD_ROWS", most)
        found = hard_negatives.mine(table, F.col("vec_id") % 5 == 0).collect()
        assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert hard_negatives.mine(table.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(table.where("vec_id = 2000"), F.lit(True)).count() == 0  # one empty vector


def test_search_stops_early(rows):
    vectors = np.floor(256 * np.array([r[2] for r in rows[:700]]))
    books = hard_negatives.codebook(vectors[:, :4], 8), hard_negatives.codebook(vectors[:, 4:], 8)
    index = hard_negatives.MultiIndex(np.arange(700), np.zeros(700), vectors, books)
    steps = list(index.visit(vectors[3], rows_at_once=1))
    assert sum(len(ids) for ids, *_ in steps) == 700
    for k, (*_, bound) in enumerate(steps[:-1]):  # no later row is above the bound
        assert max(scores.max() for _, _, scores, _ in steps[k + 1:]) <= bound
