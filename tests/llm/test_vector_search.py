"""Top inner products against all products."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import vector_search
from tillroll.llm.vector_search import top_products


def all_products(rows, k, every):
    whole = {i: [math.floor(float(np.float32(x)) * 256) for x in v] for i, v in rows}
    out = []
    for q in sorted(whole):
        if q % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return out


@pytest.mark.parametrize("spread", [0.0, 1.5])
def test_matches_all_products(spark, monkeypatch, spread):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 8))
    vectors = (centres[rng.integers(0, 12, 600)] + rng.normal(0, 0.05, (600, 8))) * np.exp(rng.normal(0, spread, (600, 1)))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(600 + i, rows[7][1]) for i in range(30)] + [(700, [0.0] * 8), (710, (-vectors[0]).tolist()), (720, [1.0, 2.0]), (721, [0.5, -2.0])]
    odd = [(800, None), (810, []), (820, [1.0, None] * 4), (830, [float("nan")] * 8), (840, [float("inf")] * 8), (None, rows[0][1]), (0, rows[0][1])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, score int")
    monkeypatch.setattr(vector_search, "BUCKET", 64)
    got = [tuple(r) for r in top_products(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()]
    assert got == all_products(rows, 5, 10)
    assert top_products(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_pruning_keeps_all_results():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 6))
    vectors = np.floor((centres[rng.integers(0, 5, 2000)] + rng.normal(0, 0.02, (2000, 6))) * 256).astype(np.int64)
    lengths = np.sqrt((vectors**2.0).sum(axis=1))
    order = np.argsort(-lengths)
    best = vector_search.BestScores(np.arange(40), vectors[:40], 5)
    for at in range(0, 2000, 50):
        some = order[at : at + 50]
        best.add(some, vectors[some], lengths[some])
    scores = vectors[:40] @ vectors.T
    for query in range(40):
        expected = sorted((-s, i) for i, s in enumerate(scores[query]) if i != query)[:5]
        assert [(-s, i) for q, i, s in best.found.tolist() if q == query] == expected
