"""Cross-parsing against a plain parser, and held-out accuracy on made-up languages."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tillroll.llm.language import ROW, LanguageModel, identify_languages, learn_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tan", "é"], "bb": ["ka", "stra", "ung", "lo", "ß"], "cc": ["qui", "ere", "mi", "on"]}


def sentence(rng, name, words):
    return " ".join("".join(rng.choices(SYLLABLES[name], k=rng.randrange(1, 4))) for _ in range(words))


def plain_phrases(sample, text):
    """Greedy parse into the longest parts that the sample holds."""
    count, at = 1, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        at, count = end, count + 1
    return count - (text[:1] != b"" and text[:1] in sample)


def test_phrases_match_a_plain_parser():
    rng = random.Random(1)
    samples = {name: sentence(rng, name, 60) for name in SYLLABLES}
    model = LanguageModel.of(samples)
    texts = [sentence(rng, rng.choice(list(SYLLABLES)), 12).encode()[:ROW] for _ in range(30)]
    counts = model.phrases(texts)
    for name, own in zip(model.languages, counts):
        assert own.tolist() == [plain_phrases(samples[name].encode(), t) for t in texts]


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, name, 40), name) for i, name in enumerate(list(SYLLABLES) * 40)]
    docs = spark.createDataFrame(rows + [(900, "unlabelled", None), (901, None, "aa")], "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id % 3 <> 1 or doc_id < 3"))
    odd = [(500, None, "x"), (501, "", "x"), (502, "12 34!?", "x"), (503, sentence(rng, "bb", 3000).upper(), "bb"), (None, sentence(rng, "cc", 9), "cc")]
    scored = identify_languages(docs.where("lang is not null and text is not null").union(spark.createDataFrame(odd, docs.schema)).withColumnRenamed("doc_id", "score"), model).drop("text")
    result = scored.collect()
    assert scored.columns == ["lang", "lang_pred", "score"]
    assert sorted(r.lang_pred for r in result if r.lang == "x") == ["und"] * 3
    assert all(r.lang_pred == r.lang and 0 < r.score <= 1 for r in result if r.lang != "x")
    none = learn_languages(docs.limit(0))
    assert {r.lang_pred for r in identify_languages(docs, none).collect()} == {"und"}


def test_copies_leave_a_language_its_sample(spark):
    rng = random.Random(3)
    texts = [(sentence(rng, name, 40), name) for name in list(SYLLABLES) * 50]
    docs = spark.createDataFrame(texts, "text string, lang string")
    copied = docs.join(spark.range(400), F.expr("lang = 'aa' or id = 0")).select("text", "lang")
    assert learn_languages(copied).moves.tolist() == learn_languages(docs).moves.tolist()


def test_a_language_with_little_text_is_found_as_well():
    rng = random.Random(4)
    samples = {name: sentence(rng, name, 12 if name == "aa" else 3000) for name in SYLLABLES}
    model = LanguageModel.of(samples)
    counts = model.phrases([sentence(rng, "aa", 12).encode() for _ in range(300)])
    plain, normalised = ((c.argmin(axis=0) == 0).mean() for c in (counts, counts * model.bits[:, None]))
    assert normalised > 0.97 and normalised >= plain
