"""From raw documents to a training corpus.

Each stage takes all documents that the one before kept (columns ``doc_id``, ``text``, ``lang``, ``source``,
``n_chars``) and returns those it keeps. Between stages they are written as Parquet to shared storage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.chunk_dedup import remove_repeated_chunks
from tillroll.llm.decontaminate import without_leaks
from tillroll.llm.language import UNKNOWN, language_column, learn_languages
from tillroll.llm.queries import read, wanted_mix
from tillroll.llm.simhash import without_near_duplicates
from tillroll.llm.storage import written_alone

CLEAR = 0.3  # a language that saves this share of phrases against the second best outweighs the given one


def with_a_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with letters, each with the language identified from its text; the others go.

    A given language is replaced only where the text is clearly in another one. If no document has a language, there is
    nothing to learn from and all stay without.
    """
    named = docs.where(F.col("text").rlike(r"\p{L}")).withColumn("found language", language_column(F.col("text"), learn_languages(docs)))
    found = F.nullif(F.col("found language.lang_pred"), F.lit(UNKNOWN))
    lang = F.when(F.col("found language.score") >= CLEAR, found)
    return named.withColumn("lang", F.coalesce(lang, "lang", found)).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs, words=3, max_bits=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without the passages that stand in an earlier one; those of which nothing is left go."""
    left = remove_repeated_chunks(docs).withColumn("text", F.col("kept").cast("string"))
    return left.where("n_removed = 0 or n_removed < n_bytes").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_leaks(docs, read(spark, source_dir, "benchmark"))


def in_the_wanted_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents of the training mix, with the number of ``copies`` of each."""
    return wanted_mix(docs).documents()


STAGES = [
    ("language", with_a_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark leaks", without_benchmark),
    ("source mix", in_the_wanted_mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder. Only the last stage's result stays in the shared folder."""
    docs = read(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = written_alone(partial(stage, spark, docs, source_dir), before=docs)
    return docs
