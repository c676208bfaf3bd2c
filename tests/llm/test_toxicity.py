"""Toxicity learned from made-up words: an insult counts only next to a group, which single weights can't tell."""

from __future__ import annotations

import random

import numpy as np

from tillroll.llm.toxicity import fit, learn_toxicity, terms_of, toxicity_column


def made_up_texts(n, seed):
    """Texts of neutral words; toxic ones have both an insult and a group, others at most one of them."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = rng.choices([f"w{j}" for j in range(300)], k=rng.randrange(5, 60))
        kind = rng.randrange(4)
        words += ["insult"] * (kind & 1) + ["Group,"] * (kind >> 1)
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(kind == 3)))
    return rows


def test_terms():
    text, term = terms_of([b"One two, ONE", b"", b"two"])
    assert text.tolist() == [0, 0, 2]
    assert term[2] in term[:2]


def test_pairs_are_learned():
    train, held_out = made_up_texts(3000, 1), made_up_texts(500, 2)
    machine = fit(*terms_of([t.encode() for _, t, _ in train]), np.array([y for *_, y in train]))
    found = machine.scores([t.encode() for _, t, _ in held_out]) >= 0.5
    assert (found == np.array([y for *_, y in held_out])).mean() > 0.99


def test_pairs_of_common_words_are_learned():
    """Toxic texts hold a slur, or an insult next to a group; in clean ones, either of the two is as common as in toxic ones."""
    def texts(n, seed):
        rng, rows = random.Random(seed), []
        for _ in range(n):
            words, kind = rng.choices([f"w{j}" for j in range(2000)], k=rng.randrange(30, 200)), rng.randrange(4)
            words += [["insult", "group"], ["slur"], ["insult"], ["group"]][kind]
            rng.shuffle(words)
            rows.append((" ".join(words).encode(), int(kind < 2)))
        return [t for t, _ in rows], np.array([y for _, y in rows])

    train, labels = texts(3000, 5)
    machine = fit(*terms_of(train), labels)
    held_out, expected = texts(1000, 6)
    assert ((machine.scores(held_out) >= 0.5) == expected).mean() > 0.95


def test_scores_of_a_table(spark):
    rows = [(i, f"{t} vile" if y else t, y) for i, t, y in made_up_texts(400, 3)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(1000, None, "x"), (None, "", "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5, None), (0, rows[0][2])], "doc_id long, toxic int")
    machine = learn_toxicity(docs, labels)
    scored = docs.withColumn("score", toxicity_column(docs.text, machine)).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert all((r.score >= 0.5) == (r.text is not None and "vile" in r.text) for r in scored)
    nothing = learn_toxicity(docs.limit(0), labels)
    assert docs.select(toxicity_column(docs.text, nothing).alias("s")).distinct().count() == 1
