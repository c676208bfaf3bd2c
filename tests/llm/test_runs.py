"""Periodic runs against a comparison of all words at all distances. All texts are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm.runs import collapse, collapse_runs, find_runs


def brute_force(words, least=6, exponent=4):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = period
        while at < len(words):
            end = at
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            start, length = at - period, end - at + period
            if length >= 2 * period and not any(s <= start and start + length <= s + n for s, n, q in found if period % q == 0):
                found[start, length, period] = length >= max(least, exponent * period)
            at = end + 1
    return sorted(run for run, long_enough in found.items() if long_enough)


def made_up_words(rng):
    words = rng.choices(["a", "b", "ab", "é"][: rng.randrange(1, 5)], k=rng.randrange(60))
    if words and rng.random() < 0.6:
        start, period = rng.randrange(len(words)), rng.randrange(1, 9)
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("exponent", [2, 4])
def test_all_runs_are_found(exponent):
    rng = random.Random(exponent)
    for _ in range(3000):
        words = made_up_words(rng)
        assert [tuple(r) for r in find_runs(words, 6, exponent).tolist()] == brute_force(words, 6, exponent)


def test_texts_are_screened_without_loss():
    rng = random.Random(9)
    texts = [made_up_words(rng) for _ in range(3000)]
    for words, (runs, collapsed) in zip(texts, collapse([" ".join(t).encode() for t in texts])):
        expected = brute_force(words)
        assert [tuple(r) for r in runs.tolist()] == expected
        repeats = {i for s, n, q in expected for i in range(s + q, s + n)}
        assert collapsed.decode() == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_documents(spark):
    chorus = "la le lo " * 50_000
    rows = [(1, "go go go go go go now", "x"), (1, "go go go go go go now", "x"), (2, None, "y"), (None, "", None), (3, " \t\n", "z"), (4, chorus, ""), (5, "so so so so so", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").withColumn("extra.name", F.lit(1))
    found = collapse_runs(docs)
    assert found.columns == ["doc_id", "text", "extra.name", "runs", "collapsed"]
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
    assert got == [(0, [], ""), (1, [(0, 6, 1)], "go now"), (1, [(0, 6, 1)], "go now"), (2, [], ""), (3, [], ""), (4, [(0, 150_000, 3)], "la le lo"), (5, [], "so so so so so")]
    assert collapse_runs(docs.limit(0)).count() == 0
