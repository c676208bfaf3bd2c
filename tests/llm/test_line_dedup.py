"""Line removal against a plain dictionary of lines, and its index after insertions and deletions. All texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm import line_dedup
from tillroll.llm.cuckoo import CuckooFilter
from tillroll.llm.line_dedup import LineIndex

DOCS = "doc_id long, text string"


def brute_force(rows, characters=20, documents=3):
    users = defaultdict(set)
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\r\x0b\x0c"))
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            users[key(line)].add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < characters or len(users[key(x)]) < documents or max(users[key(x)]) == doc_id]
        out[doc_id] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def cleaned(index, docs):
    return {r.doc_id: (r.kept, r.n_lines, r.n_dropped) for r in index.clean(docs).collect()}


def made_up_documents(seed, size):
    rng = random.Random(seed)
    common = ["Subscribe to our newsletter", "  ALL rights reserved, 2020 ", "all rights reserved, 2020\t", "ü" * 19, "Ü" * 20, " twenty letters or more", "short"]
    rows = []
    for i in rng.sample(range(10 * size), size):
        lines = [rng.choice(common) if rng.random() < 0.3 else f"line {rng.randrange(3 * size)} of many lines" for _ in range(rng.randrange(12))]
        rows.append((i, "\n".join(["the same first line everywhere", *lines])))
    return rows


@pytest.mark.parametrize("shards", [1, 5])
def test_matches_a_dictionary_of_lines(spark, monkeypatch, shards):
    monkeypatch.setattr(line_dedup, "MOST_FILTER_BYTES", 100)  # several groups of filters
    rows = [*made_up_documents(1, 200), (9_000, None), (9_001, ""), (9_002, "\n\n"), (9_003, "the same first line everywhere\n" * 20_000)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    index = LineIndex(shards=shards).insert(docs)
    assert cleaned(index, docs) == brute_force(rows)


def test_deletion_undoes_insertion(spark):
    old, new = made_up_documents(2, 80), [(i + 1_000, t) for i, t in made_up_documents(3, 60)]
    docs = [spark.createDataFrame(rows, DOCS) for rows in (old, new)]
    first = LineIndex(shards=2).insert(docs[0])
    both = first.insert(docs[1])
    assert cleaned(both, docs[0].union(docs[1])) == brute_force(old + new)
    again = both.delete(docs[1])
    assert cleaned(again, docs[0]) == brute_force(old)
    count = lambda index: {r.shard: sum(np.count_nonzero(np.frombuffer(f, dtype=np.uint16)) for f in r.filters)
                           for r in index.filters.groupBy("shard").agg({"filter": "collect_list"}).toDF("shard", "filters").collect()}
    assert count(again) == count(first) != count(both)
    assert cleaned(both.delete(docs[0]), docs[1]) == brute_force(new)
    assert set(count(again.delete(docs[0])).values()) == {0}


def test_odd_rows(spark):
    line = "a line of more than twenty letters"
    rows = [(1, line, 1), (1, line, 1), (None, line, 2), (2, f"{line}\nx", 3), (2, f"{line}\ny", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_lines long")
    got = sorted((r.doc_id or 0, r.kept, r.n_lines, r.n_dropped) for r in LineIndex().insert(docs).clean(docs).collect())
    left = [r for r in got if r[0] == 2]  # texts that share an id are documents of their own
    assert got[:3] == [(0, "", 1, 1), (1, "", 1, 1), (1, "", 1, 1)]
    assert sorted(r[3] for r in left) == [0, 1]
    assert LineIndex().insert(docs.limit(0)).clean(docs.limit(0)).count() == 0
    assert cleaned(LineIndex().insert(docs.limit(0)), docs.where("n_lines = 2")) == {None: (line, 1, 0)}


def test_filter():
    rng = np.random.default_rng(5)
    keys = rng.integers(-(1 << 63), 1 << 63, 30_000, dtype=np.int64)
    known = CuckooFilter.sized_for(20_000)
    assert not len(known.add(keys[:20_000]))
    assert known.knows(keys[:20_000]).all() and known.knows(keys[20_000:]).mean() < 0.001
    assert not len(known.remove(keys[:10_000]))
    assert known.knows(keys[10_000:20_000]).all() and known.knows(keys[:10_000]).mean() < 0.001
    full = CuckooFilter(np.zeros(16, dtype=np.uint16))
    left = full.add(keys[:100])
    assert 84 <= len(left) < 100 and full.knows(np.setdiff1d(keys[:100], left)).all()
