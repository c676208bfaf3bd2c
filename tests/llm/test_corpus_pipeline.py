"""The whole pipeline over small made-up documents."""

from __future__ import annotations

import random
from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm.language import LanguageModel
from tillroll.session import shared_dir


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randrange(2, 9))) for _ in range(words))


def test_stages(spark, tmp_path):
    rng = random.Random(6)
    item, passage = prose(rng, 40), prose(rng, 80)
    rows = [(i, prose(rng, 120), "en", "web", 1) for i in range(30)]
    rows += [(40, rows[3][1], "en", "web", 1), (40, rows[3][1], "en", "web", 1), (41, "123 456", "en", "web", 1), (42, None, "en", "web", 1)]
    rows += [(43, f"{prose(rng, 30)} {item}", "en", "web", 1), (44, f"{prose(rng, 90)} {passage}", "en", None, 1), (45, f"{passage} {prose(rng, 90)}", "en", "web", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        seen[name] = {r.doc_id: r for r in docs.collect()}
        assert docs.count() == len(seen[name]) or name == "language"
    clean = set(range(30))
    assert set(seen["language"]) == clean | {40, 43, 44, 45}
    assert set(seen["near duplicates"]) == clean | {43, 44, 45}
    assert set(seen["repeated passages"]) == clean | {43, 44, 45}
    short = seen["repeated passages"][45]
    assert short.n_chars == len(short.text) < len(rows[-1][1]) - len(passage) / 2
    assert set(seen["benchmark leaks"]) == clean | {44, 45}
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "copies"]
    folder = Path(f"{shared_dir(spark)}/tillroll-llm".removeprefix("file:"))
    before = set(folder.iterdir())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(seen["source mix"]) > 0
    assert len(set(folder.iterdir()) - before) == 1


def test_languages_are_filled_in(spark):
    rng = random.Random(7)
    words = {"aa": ["kalo", "mitan", "lomi", "tanka"], "bb": ["stra", "ungel", "restu", "gelst"]}
    rows = [(i, " ".join(rng.choices(words[name], k=30)), name if i < 40 else None, name) for i, name in enumerate(["aa", "bb"] * 30)]
    rows += [(90, "12 34", None, None), (91, None, None, None), (92, rows[0][1], "bb", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    stage = dict(corpus_pipeline.STAGES)["language"]
    named = stage(spark, docs, "")
    assert named.columns == docs.columns
    assert {(r.doc_id, r.lang) for r in named.collect()} == {(i, name) for i, _, _, name in rows if name}
    unlabelled = stage(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    assert {(r.doc_id, r.lang) for r in unlabelled.collect()} == {(i, None) for i, _, _, name in rows if name}


def test_documents_with_a_language_are_identified_too(spark, monkeypatch):
    words = {"aa": "kalo mitan lomi tanka ", "bb": "stra ungel restu gelst "}
    monkeypatch.setattr(corpus_pipeline, "learn_languages", lambda docs: LanguageModel.of({name: text * 5 for name, text in words.items()}))
    rows = [(1, words["aa"] * 3, "aa"), (2, words["aa"] * 3, "bb")]  # made up for the test: the second has the wrong language
    named = dict(corpus_pipeline.STAGES)["language"](spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {(r.doc_id, r.lang) for r in named.collect()} == {(1, "aa"), (2, "aa")}
