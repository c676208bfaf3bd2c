"""Chunk boundaries, and what is removed from texts that share passages."""

from __future__ import annotations

import random
import time

import numpy as np

from tillroll.llm.chunk_dedup import GEAR, GREATEST, boundaries, gear_hashes, remove_repeated_chunks


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvwé", k=rng.randrange(2, 9))) for _ in range(words))


def test_gear_hash_rolls():
    data = np.frombuffer(prose(random.Random(1), 60).encode(), dtype=np.uint8)
    rolled, h = [], 0
    for byte in data:
        h = (2 * h + int(GEAR[byte])) % (1 << 32)
        rolled.append(h)
    assert gear_hashes(data).tolist() == rolled


def test_boundaries_cost_little_more_than_hashing():
    data = np.random.default_rng(4).integers(97, 123, 8_000_000, dtype=np.uint8)
    offsets = np.arange(0, len(data) + 1, 4_000)

    def seconds(run):
        begin = time.process_time()
        run()
        return time.process_time() - begin

    hashing = min(seconds(lambda: [gear_hashes(data[at : at + (1 << 17)]) for at in range(0, len(data), 1 << 17)]) for _ in range(3))
    assert min(seconds(lambda: boundaries(data, offsets, 24, 8)) for _ in range(3)) < 6 * hashing


def test_boundaries_resist_insertions():
    text = prose(random.Random(2), 3000).encode()
    cut = lambda t: set(boundaries(np.frombuffer(t, dtype=np.uint8), np.array([0, len(t)]), 32, 12).tolist())
    before, after = cut(text), cut(text[:5000] + b"inserted" + text[5000:])
    moved = {b if b <= 5000 else b + 8 for b in before}
    assert len(before) > 200
    assert len(moved ^ after) <= 6


def test_later_copies_of_a_passage_go(spark):
    rng = random.Random(3)
    passage = prose(rng, 60)
    clean = [prose(rng, 100) for _ in range(20)]
    rows = [(i, t) for i, t in enumerate(clean)]
    rows += [(100 + i, f"{prose(rng, 30)} {passage} {prose(rng, 30)}") for i in range(10)]
    rows += [(200, clean[3]), (201, None), (202, ""), (None, clean[5]), (203, "short"), (203, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("missing", "kept").repartition(4)
    result = remove_repeated_chunks(docs).collect()
    got = {}
    for r in result:
        got.setdefault(r.doc_id, []).append(r)
        assert bytes(r.kept).decode().encode() == bytes(r.kept)
        assert r.n_bytes - r.n_removed == len(r.kept)
        assert r.n_removed == sum(s.end - s.begin for s in r.removed)
    assert len(result) == len(rows)
    assert all(got[i][0].n_removed == 0 for i in [*range(5), *range(6, 20), 100, 201, 202, 203, None])
    assert got[5][0].kept == b"" and got[200][0].kept == b""  # the copy without an id counts as earlier
    size = len(passage.encode())
    assert all(size / 2 < got[100 + i][0].n_removed <= size + 2 for i in range(1, 10))
    assert remove_repeated_chunks(docs.limit(0)).count() == 0


def test_passages_are_cut_alike_wherever_they_stand():
    def chunks(text):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        edges = boundaries(data, np.array([0, len(data)]), 24, 8)
        assert np.diff(edges).max() <= GREATEST
        return [bytes(data[a:b]) for a, b in zip(edges[:-1], edges[1:])]

    for seed in range(100):
        rng = random.Random(seed)
        passage = prose(rng, 60)
        known = set(chunks(f"{prose(rng, 30)} {passage} {prose(rng, 30)}"))
        longest = run = 0
        for chunk in chunks(f"{prose(rng, 45)} {passage} {prose(rng, 10)}"):
            run = run + len(chunk) if chunk in known else 0
            longest = max(longest, run)
        assert longest > len(passage.encode()) / 2


def test_text_without_boundaries(spark):
    rows = [(1, "a" * 5_000), (2, "a" * 5_000), (3, "ab" * 150_000), (4, "x")]
    result = {r.doc_id: r.n_removed for r in remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert result[2] == 5_000 and result[1] > 4_700 and result[3] > 299_000 and result[4] == 0
