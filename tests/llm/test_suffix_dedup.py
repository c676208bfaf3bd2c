"""Repeated-string removal against a brute-force scan of every string."""

from __future__ import annotations

import random

import pytest

from tillroll.llm.suffix_dedup import remove_repeated_strings


def brute_force(rows, width):
    """Spans removed from each (doc_id, text), looking at every string of the corpus in order."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data, covered = text.encode(), set()
        for at in range(len(data) - width + 1):
            piece = data[at : at + width]
            if piece in seen:
                covered.update(range(at, at + width))
            seen.add(piece)
        out[doc_id] = bytes(b for i, b in enumerate(data) if i not in covered), len(covered)
    return out


def made_up_corpus(seed):
    rng = random.Random(seed)
    words = ["ab", "ba", "c", "é", "dd", "abba", "x y", "\n"]
    passage = " ".join(rng.choices(words, k=60))
    rows = []
    for i in range(60):
        text = " ".join(rng.choices(words, k=rng.randrange(80)))
        if i % 3 == 0:
            at = rng.randrange(len(passage) // 2)
            text += passage[at : at + rng.randrange(20, 150)] + text[: rng.randrange(60)]
        rows.append((i, text))
    return rows + [(100, "ab" * 200), (101, "z" * 90), (102, "ab" * 150 + "q"), (103, rows[0][1]), (104, "")]


@pytest.mark.parametrize(("width", "gram"), [(12, 5), (40, 16)])
def test_matches_every_string_compared(spark, width, gram):
    rows = made_up_corpus(width)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (bytes(r.kept), r.n_removed) for r in remove_repeated_strings(docs, width, gram).collect()}
    assert got == brute_force(rows, width)


def test_odd_rows(spark):
    rows = [(1, "a" * 30, "x"), (1, "a" * 30, "x"), (2, None, "y"), (None, "b" * 30, "z"), (3, "b" * 30, None), (4, "ü" * 10, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed, len(r.removed)) for r in remove_repeated_strings(docs, 20, 8).collect())
    # Twins share one result (their own inner repeats go), a row without id counts as earliest.
    assert got == [(0, 30, 29, 1), (1, 30, 29, 1), (1, 30, 29, 1), (2, 0, 0, 0), (3, 30, 30, 1), (4, 20, 0, 0)]
    assert remove_repeated_strings(docs.limit(0)).count() == 0
