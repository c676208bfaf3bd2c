"""Jobs over whole tables of a source folder, one function of ``(spark, source_dir)`` each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.chunk_dedup import remove_repeated_chunks
from tillroll.llm.decontaminate import find_leaks
from tillroll.llm.language import identify_languages, learn_languages
from tillroll.llm.licenses import find_licenses
from tillroll.llm.line_dedup import LineIndex
from tillroll.llm.mixing import Mix
from tillroll.llm.prefix_trie import ConversationTrie, digest_of_ends
from tillroll.llm.runs import collapse_runs
from tillroll.llm.simhash import near_duplicates
from tillroll.llm.suffix_dedup import remove_repeated_strings
from tillroll.llm.toxicity import learn_toxicity, toxicity_column
from tillroll.llm.url_filter import judge_urls
from tillroll.llm.vector_search import top_products

URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# Shares of tokens wanted by kind of document and language; sources of one language count alike.
MIX_WEIGHTS = {
    "kind": {"snippet": 0.1, "article": 0.5, "long read": 0.4},
    "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, "*": 0.02},
}


def read(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digest of each document after every string of 100 bytes seen earlier is removed."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_strings(docs, width=100).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where benchmark passages stand in documents, exact or slightly edited."""
    return find_leaks(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))


def repeated_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document once passages seen earlier are removed."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs).select(
        "doc_id", F.col("kept").cast("string").alias("text"), "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "removed"
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    groups = near_duplicates(read(spark, source_dir, "documents"), words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document, learned from the labels of four fifths of them."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    held_out = in_fold(5, 0)
    machine = learn_toxicity(docs, read(spark, source_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_column(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document, learned from the labels of two thirds of them."""
    docs = read(spark, source_dir, "documents")
    held_out = in_fold(3, 1)
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document falls into a fold by the CRC-32 of its id as text (an absent id counts as empty text)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds == fold


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every 50th vector."""
    return top_products(read(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)


def document_kind() -> Column:
    length = F.length("text")
    return F.when(length < 1000, "snippet").when(length < 8000, "article").otherwise("long read")


def wanted_mix(docs: DataFrame) -> Mix:
    """Tokens that follow ``MIX_WEIGHTS``, as many as there are."""
    levels = {"kind": document_kind(), "lang": F.col("lang"), "source": F.col("source")}
    return Mix(docs, levels, MIX_WEIGHTS, share=1.0, most_epochs=4, seed=1)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each document is read for the wanted mix of kinds, languages and sources."""
    return wanted_mix(read(spark, source_dir, "documents")).counts()


def licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License texts that stand in documents."""
    return find_licenses(read(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page may be used, by its URL. Quality labels carry the numbers of the pages they were given to."""
    labels = read(spark, source_dir, "labels").select(F.col("doc_id").alias("page_id"), (1 - F.col("quality")).alias("bad"))
    return judge_urls(read(spark, source_dir, "pages"), URL_RULES, labels)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in each document: how many, the longest one, and digests of all runs and of the text without repeats."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_sort("runs", lambda a, b: F.coalesce(
        F.nullif(b["length"] - a["length"], F.lit(0)), F.nullif(a["start"] - b["start"], F.lit(0)), a["period"] - b["period"]).cast("int"))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    found = found.withColumn("longest", F.get(longest, F.lit(0)))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "longest.start", "longest.length", "longest.period",
        F.floor(1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def shared_prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of conversations, who shares it, and what that would save."""
    trie = ConversationTrie(turns, conversations)
    nobody = F.sha2(F.lit(""), 256)
    return trie.nodes().join(digest_of_ends(trie.ends()), ["key", "check"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("digest", nobody).alias("ends_sha256"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digest of each document after lines that three or more documents share are left to the last of them."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    cleaned = LineIndex(characters=20, documents=3).insert(docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
