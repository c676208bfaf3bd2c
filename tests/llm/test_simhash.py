"""Fingerprints against a plain restatement, and links against all pairs."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from tillroll.llm.components import components
from tillroll.llm.simhash import fingerprint, links, near_duplicates, without_near_duplicates


def plain_fingerprint(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + n]) for i in range(len(words) - n + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes, linked):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_fingerprint_matches_definition():
    for text in ["", " \t\n", "One", "one TWO", "a b c a b c a b c", "É x ÀB\x0bc\x1fd É y z", "the cat sat on the mat " * 9]:
        assert fingerprint(text.encode()) == plain_fingerprint(text), text


@pytest.mark.parametrize("max_bits", [0, 1, 2, 3])
def test_links_connect_what_all_pairs_connect(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, (1 << 64) - 1, 1 << 63}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(12):
            flipped = centre
            for bit in rng.sample(range(64), rng.randrange(5)):
                flipped ^= 1 << bit
            prints.add(flipped)
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    apart = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    pairs = [(a, b) for a in signed for b in signed if a < b and apart(a, b) <= max_bits]
    edges = links(spark.createDataFrame([(p,) for p in signed], "print long"), max_bits)
    assert all(apart(r.a, r.b) <= max_bits for r in edges.collect())
    found = {p: p for p in signed} | {r.a: r.b for r in components(edges).collect()}
    assert found == smallest_reachable(signed, pairs)


def test_components_of_a_long_chain(spark):
    order = random.Random(5).sample(range(60), 60)
    edges = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (7, 7)], "a long, b long")
    assert {r.a: r.b for r in components(edges).collect()} == {**{i: 0 for i in range(1, 60)}, 101: 100}


def test_groups_of_documents(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.replace("word7 ", "other ")), (9, text.upper()), (1, "quite another text"), (8, None), (4, " "), (None, "quite another text"), (1, "quite another text")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    result = near_duplicates(docs).collect()
    assert len(result) == len(rows)
    assert {r.doc_id: r.component_id for r in result} == {5: 3, 3: 3, 9: 3, 1: 1, 8: 4, 4: 4, None: 1}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_balls_are_spread(spark, capsys):
    """Fingerprints are dealt anew just before each grows to a ball."""
    links(spark.range(1000).selectExpr("xxhash64(id) as print"), 3).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_joins_pass_nothing_through_the_driver(spark):
    docs = spark.createDataFrame([(i, f"one two three {i % 5}") for i in range(20)], "doc_id long, text string")
    for found in (near_duplicates(docs), without_near_duplicates(docs), links(spark.range(9).withColumnRenamed("id", "print"), 3)):
        found.collect()
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
