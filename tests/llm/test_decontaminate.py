"""Leaks of benchmark passages, exact and edited, against a plain edit distance."""

from __future__ import annotations

import random
import re

import numpy as np

from tillroll.llm.alignment import FOLD, Folded, PassageIndex, align, folded_blocks
from tillroll.llm.decontaminate import find_leaks, indexes, leaks_in, without_leaks


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvwé", k=rng.randrange(2, 9))) for _ in range(words))


def least_edits(pattern, text):
    """Edits between a pattern and the best part of a text, over the whole table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j - 1] + (p != t), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_alignment_is_exact():
    rng = random.Random(4)
    for _ in range(40):
        passage = prose(rng, 10).encode()
        edited = bytearray(passage)
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(edited))
            edited[at : at + rng.randrange(2)] = rng.choice([b"", b"q", b"zz"])
        texts = Folded([prose(rng, 5).encode(), prose(rng, 8).encode() + bytes(edited) + prose(rng, 8).encode()])
        index = PassageIndex([passage], 4, 1000, 0.1)
        start = texts.offsets[1] + int((FOLD[np.frombuffer(prose(rng, 0).encode(), dtype=np.uint8)] > 0).sum())
        own = texts.chars[texts.offsets[1] :].tobytes()
        edits, begin, end = align(texts, index, np.array([1]), np.array([0]), np.array([start]), len(own))
        pattern = Folded([passage]).chars.tobytes()
        assert edits[0] == least_edits(pattern, own)
        assert least_edits(pattern, texts.chars[begin[0] : end[0]].tobytes()) == edits[0]


def test_leaks(spark):
    rng = random.Random(5)
    items = [(i, prose(rng, 40)) for i in range(12)] + [(50, "short item here"), (51, None), (52, "ab")]
    noisy = items[3][1].replace(" ", "\n  ").upper().replace("É", "é")
    words = items[4][1].split()
    swapped = " ".join(w if i != 20 else "xyz" for i, w in enumerate(words))
    rows = [(i, prose(rng, 200)) for i in range(30)]
    rows += [(100, f"{prose(rng, 50)} {items[2][1]} {prose(rng, 50)}"), (101, f"{prose(rng, 9)} {noisy}"), (102, f"{swapped} {prose(rng, 99)}")]
    rows += [(103, " ".join(items[6][1].split()[:32])), (104, None), (105, ""), (None, items[7][1]), (106, "A short, item here!"), (106, "A short, item here!")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(*i, 1.0) for i in items], "item_id long, text string, begin double")
    found = find_leaks(docs, benchmark).collect()
    with_ab = {i for i, text in rows if "ab" in re.findall(r"\w+", (text or "").lower())}
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 2), (101, 3), (102, 4), (103, 6), (None, 7), (106, 50), *((i, 52) for i in with_ab)}
    whole = next(r for r in found if r.doc_id == 100)
    assert dict(rows)[100].encode()[whole.begin : whole.end].decode() == items[2][1]
    kept = without_leaks(docs, benchmark)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*range(30), 104, 105} - with_ab
    assert find_leaks(docs.limit(0), benchmark).count() == 0
    assert without_leaks(docs, benchmark.limit(0)).count() == len(rows)


def test_items_of_a_few_letters_are_whole_words(spark):
    rows = [(1, "The answer is 42."), (2, "Room 421, or 142"), (3, "New\n York, new-york"), (4, "newyork"), (5, None), (6, "renew York"), (7, "Été 42")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, "42"), (2, "new york"), (3, "Été"), (4, "..."), (5, "42!")], "item_id long, text string")
    found = find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.begin, r.end) for r in found) == [
        (1, 1, 14, 16), (1, 5, 14, 16), (3, 2, 0, 9), (3, 2, 11, 19), (7, 1, 6, 8), (7, 3, 0, 5), (7, 5, 6, 8)]
    assert {r.doc_id for r in without_leaks(docs, benchmark).collect()} == {2, 4, 5, 6}


def letters(rng, count):
    return "".join(rng.choices("abcdefghijklmnoprstuvw", k=count))


def test_excerpts_are_found_wherever_they_begin():
    rng = random.Random(8)
    item = letters(rng, 350)
    known = indexes((letters(rng, 90).encode(), item.encode()))
    for begin in range(0, 251):
        excerpt = item[begin : begin + 100]
        edited = list(excerpt)
        for at in rng.sample(range(100), 8):
            edited[at] = rng.choice(["", "z", f"{edited[at]}z"])
        before = letters(rng, 60)
        texts = [f"{before}{excerpt}{letters(rng, 70)}", f"{before}{''.join(edited)}{letters(rng, 70)}", letters(rng, 200)]
        found = leaks_in(Folded([t.encode() for t in texts]), known)
        assert {(text, passage) for text, passage, *_ in found} == {(0, 1), (1, 1)}
        whole = [f for f in found if f[0] == 0]
        assert min(b for _, _, b, _, _ in whole) <= 60 and max(e for _, _, _, e, _ in whole) >= 160 and min(f[4] for f in whole) == 0


def test_short_items_are_found_with_all_their_edits():
    rng = random.Random(9)
    for size in range(10, 101):
        item, edits = letters(rng, size), size * 8 // 100
        edited = list(item)
        for i in range(1, edits + 1):
            edited[i * size // (edits + 1)] = "z"
        text = f"{letters(rng, 40)}{''.join(edited)}{letters(rng, 40)}"
        assert {leak[1] for leak in leaks_in(Folded([text.encode()]), indexes((b"ab", item.encode())))} == {1}, size


def test_long_rows_of_one_character():
    """Rows of zeros are found in each other at once, and don't hide the passage around them."""
    item = "the answer is " + "0" * 400 + " and nothing else in this made-up benchmark"
    texts = [b"0" * 250_000, ("x " * 50 + item.replace("0" * 400, "0" * 380)).encode(), b"nothing else"]
    known = indexes((item.encode(), b"0" * 300))
    found = {(text, passage) for _, folded in folded_blocks(texts[:1]) for text, passage, *_ in leaks_in(folded, known)}
    assert found <= {(0, 1)}
    (_, folded), = folded_blocks(texts[1:])
    assert (0, 0) in {(text, passage) for text, passage, *_ in leaks_in(folded, known)}
