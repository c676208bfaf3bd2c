"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most ``max_bits`` bits meet half way: some value lies within
half the distance of one and within the rest of the distance of the other. So every fingerprint
is sent to the values in the ball around it, and those that meet at a value are linked to the
smallest one near it. All these links hold by the triangle inequality, so a value needs no
comparison of all its pairs, and a group of thousands of near copies costs a few rows for each.

All joins are merge joins. Tables of fingerprints are small enough for Spark to broadcast them up to
millions of rows, and would take a multiple of their size in the driver's memory.
"""

from __future__ import annotations

from itertools import combinations, islice, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import spans
from tillroll.llm.components import components
from tillroll.llm.storage import stored

BITS = 64
SEED = 42
CHUNK = 1 << 16


def fingerprint(text: bytes, words: int = 3) -> int:
    """SimHash of the word shingles of a text; 0 if it has no word.

    Words are runs without ASCII white space, with A-Z in lower case. A bit is set if more than half
    of the shingle hashes (XXH64) have it set.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    words = min(words, len(tokens))
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*(tokens[i:] for i in range(words)))), repeat(SEED))
    ones = np.zeros(BITS, dtype=np.int64)
    total = len(tokens) - words + 1
    for _ in range(0, total, CHUNK):
        chunk = np.fromiter(islice(hashes, CHUNK), dtype=">u8")
        ones += np.unpackbits(chunk.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprint_column(text: Column, words: int) -> Column:
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(bytes(t), words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(found.view(np.int64))

    return prints(F.coalesce(text.cast("binary"), F.lit(b"")))


def _masks(sizes, width: int = BITS) -> list[int]:
    """Every value with as many of its bits set as one of ``sizes``, as signed 64-bit numbers."""
    masks = (sum(1 << b for b in bits) for n in sizes for bits in combinations(range(width), n))
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _with_company(prints: DataFrame, near: int) -> DataFrame:
    """The fingerprints that can have a link at all.

    One half of two linked fingerprints differs in at most half of the bits, so each half is looked up
    with up to ``near`` bits flipped among the halves that exist.
    """
    low = F.col("print").bitwiseAND(F.lit(0xFFFFFFFF))
    high = F.shiftrightunsigned("print", 32) + F.lit(1 << 32)
    halves = prints.select("print", F.explode(F.array(low, high)).alias("half"))
    present = halves.groupBy("half").agg(F.count("*").alias("n"))
    flips = F.array(*(F.lit(m) for m in _masks(range(near + 1), BITS // 2)))
    probes = halves.select("print", F.explode(flips).alias("flip"), "half")
    probes = probes.select("print", F.col("half").bitwiseXOR(F.col("flip")).alias("half"), (F.col("flip") == 0).cast("int").alias("own"))
    return probes.join(present.hint("merge"), "half").where("n > own").select("print").distinct()


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints (``print`` long) within ``max_bits`` bits of each other.

    Not every linked pair is an edge, but each edge is a link and linked pairs are always connected.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4: the balls grow too large beyond")
    near, far = max_bits // 2, max_bits - max_bits // 2
    close = _masks(range(near + 1))
    rest = _masks([far]) if far > near else []
    if (near, far) == (1, 2):  # of three differing bits, two lie in the same half
        rest = [m for m in rest if m & 0xFFFFFFFF == 0 or m & ~0xFFFFFFFF == 0]
    flips = F.explode(F.array(*(F.struct(F.lit(m).alias("mask"), F.lit(m in set(close)).alias("close")) for m in [*close, *rest])))
    # Few fingerprints have company, but each grows to a ball, so they are spread before that. They are dealt by another
    # value than the one they are grouped by, or Spark would leave them in the few partitions they are in.
    spread = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    balls = _with_company(prints, near).repartition(spread, F.xxhash64("print")).select("print", flips.alias("flip"))
    balls = balls.select("print", F.col("print").bitwiseXOR(F.col("flip.mask")).alias("value"), F.col("flip.close").alias("close"))
    # Fingerprints are distinct, so a value is met by no more of them than its ball holds.
    met = balls.groupBy("value").agg(F.min(F.when(F.col("close"), F.col("print"))).alias("a"), F.collect_list("print").alias("all"))
    return met.where("a is not null and size(all) > 1").select("a", F.explode("all").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are connected by steps of at most ``max_bits`` bits.

    Returns for each row of ``docs`` (``doc_id``, ``text``; other columns are not read): ``doc_id``,
    ``place`` and ``tag`` (the row's identity as in :mod:`tillroll.llm.spans`), ``fingerprint``
    (signed long), ``root`` (one fingerprint of its group) and ``component_id``, the smallest ``doc_id`` of its group. Texts that are null, empty or
    blank have fingerprint 0 and are linked like others. A group in which no row has an id gets null.
    """
    keyed = spans.keyed(docs.select("doc_id", "text"))
    prints = stored(keyed.select("doc.doc_id", "place", "tag", fingerprint_column(F.col("bytes"), words).alias("fingerprint")))
    classes = stored(prints.groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("least")))
    roots = components(links(classes.select("print"), max_bits)).select(F.col("a").alias("print"), F.col("b").alias("root"))
    rooted = classes.join(roots.hint("merge"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    member = rooted.join(groups.hint("merge"), "root").select(F.col("print").alias("fingerprint"), "root", "component_id")
    return prints.join(member.hint("merge"), "fingerprint").select("doc_id", "place", "tag", "fingerprint", "root", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each group of near-duplicate documents: that of the smallest ``doc_id``, with all its columns."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "place", "tag")).alias("first")
    kept = near_duplicates(docs, words, max_bits).groupBy("root").agg(first).select("first.place", "first.tag")
    return spans.keyed(docs).join(kept.hint("merge"), ["place", "tag"]).dropDuplicates(["place", "tag"]).select("doc.*")
