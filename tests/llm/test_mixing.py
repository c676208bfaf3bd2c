"""Budgets on a small tree by hand, and tokens of the documents chosen."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm.mixing import Mix, budgets


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10.0), ("a", "y", 100.0), ("b", "x", 30.0), ("b", "y", 1000.0), ("c", "x", 500.0)], "d string, l string, capacity double")
    shares = lambda total, weights: {(r.d, r.l): round(r.budget, 6) for r in budgets(leaves, ["d", "l"], weights, total).collect()}
    half = {"d": {"a": 0.5, "b": 0.5}}
    assert shares(160, half) == {("a", "x"): 10, ("a", "y"): 70, ("b", "x"): 30, ("b", "y"): 50}
    # The first node is full at 110, so the rest goes to its sibling.
    assert shares(400, half) == {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 30, ("b", "y"): 260}
    assert shares(10_000, half) == {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 30, ("b", "y"): 1000}
    assert shares(90, {"d": {"a": 2, "*": 1}, "l": {"y": 3, "x": 1}}) == {("a", "x"): 10, ("a", "y"): 35, ("b", "x"): 5.625, ("b", "y"): 16.875, ("c", "x"): 22.5}


def test_tokens_follow_weights(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.mixing.SLICE", 50)
    rows = [(i, " ".join(["w"] * (1 + i % 19)), "big" if i % 10 else "small", None) for i in range(3000)]
    rows += [(1, rows[1][1], "big", None), (9000, None, "big", None), (9001, " \n", "small", None), (None, "a b c", "small", None)]
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, source string, lang string, copies int").repartition(3)
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    weights = {"source": {"big": 0.6, "small": 0.4}}
    chosen = Mix(docs, levels, weights, share=0.5, most_epochs=3, seed=5).documents()
    assert chosen.columns == docs.columns
    result = chosen.collect()
    tokens, total = Counter(), sum(len((r[1] or "").split()) for r in rows)
    for r in result:
        tokens[r.source] += r.copies * len(r.text.split())
    have = sum(len((r[1] or "").split()) for r in rows if r[2] == "small")
    small = min(0.2 * total, 3 * have)
    assert tokens["small"] == pytest.approx(small, abs=20)
    assert tokens["big"] == pytest.approx(0.5 * total - small, abs=40)
    assert max(r.copies for r in result) <= 3
    again = Mix(docs.repartition(7), levels, weights, share=0.5, most_epochs=3, seed=5).documents().collect()
    counts = Mix(docs, levels, weights, share=0.5, most_epochs=3, seed=5).counts()
    assert counts.columns == ["doc_id", "lang", "source", "tokens", "copies"]
    assert counts.agg(F.sum(F.col("tokens") * F.col("copies"))).first()[0] == sum(tokens.values())
    key = lambda r: (r.doc_id or -1, r.copies)
    assert sorted(map(key, again)) == sorted(map(key, result))
    assert Mix(docs, levels, weights, share=1.0, most_epochs=1).documents().count() == len(rows) - 2
    assert Mix(docs.limit(0), levels, weights).documents().count() == 0
