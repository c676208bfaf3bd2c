"""Exact search for the vectors with the highest inner products.

Vectors are grouped into buckets of similar length. Each block of queries meets the buckets from the
longest vectors on, and keeps its best scores so far. Within a bucket of greatest length ``l``, a
vector can only enter the result of a query if their cosine reaches ``lowest score / (|query| l)``:

* above 1, the bucket is skipped;
* if it is high, vectors are picked by the query's largest coordinate, which must be close to the query's own;
* else those long enough are taken.

What is left is verified by its inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import ready_for_python, stored

BUCKET = 4096
QUERIES = 1024
HIGH_COSINE = 0.8
EXACT = 2**52


def whole_numbers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null if the vector or a component is null or not finite."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


class BestScores:
    """The ``k`` best scores of each query of a block; of equal scores, the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.found = np.zeros((0, 3), dtype=np.int64)  # query, id, score
        self.lowest = np.full(len(ids), -np.inf)

    def add(self, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        """Take a bucket into account; its vectors come with the longest first."""
        longest = lengths[0]
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(self.lengths * longest > 0, self.lowest / (self.lengths * longest), np.where(self.lowest > 0, np.inf, -np.inf))
        cosine -= 1e-9
        picky = np.flatnonzero((cosine > HIGH_COSINE) & (cosine <= 1))
        for query in picky:
            own = self.vectors[query] / self.lengths[query]
            axis = int(np.abs(own).argmax())
            reach = np.sqrt((1 - own[axis] ** 2) * (1 - cosine[query] ** 2)) + 1e-9
            middle = own[axis] * cosine[query]
            share = vectors[:, axis] / np.maximum(lengths, 1e-9)
            # An axis close enough to the query itself leaves the coordinate free on that side.
            low = -1.01 if own[axis] <= -cosine[query] else middle - reach
            high = 1.01 if own[axis] >= cosine[query] else middle + reach
            near = (share >= low) & (share <= high)
            self._verify(np.array([query]), ids[near], vectors[near])
        rest = np.flatnonzero(cosine <= HIGH_COSINE)
        if len(rest):
            with np.errstate(divide="ignore", invalid="ignore"):
                needed = np.where(self.lowest[rest] > 0, self.lowest[rest] / self.lengths[rest], 0).min()
            long_enough = int(np.searchsorted(-lengths, -needed + 1e-6, side="right"))
            self._verify(rest, ids[:long_enough], vectors[:long_enough])

    def _verify(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        if not len(ids):
            return
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        bound = float(np.abs(vectors).max()) * float(np.abs(self.vectors).max()) * vectors.shape[1] * len(ids)
        kind = np.float64 if bound < EXACT else np.int64  # doubles hold these sums exactly
        scores = (self.vectors[queries].astype(kind) @ vectors.astype(kind).T).astype(np.int64)
        keys = scores * len(ids) + np.arange(len(ids))[::-1]  # of equal scores the smaller id is the larger key
        keys[self.ids[queries][:, None] == ids[None, :]] = np.iinfo(np.int64).min
        k = min(self.k, len(ids))
        best = np.argpartition(-(keys + 1), k - 1, axis=1)[:, :k] if k < len(ids) else np.tile(np.arange(len(ids)), (len(queries), 1))
        query, column = np.repeat(np.arange(len(queries)), k), best.ravel()
        real = keys[query, column] != np.iinfo(np.int64).min
        query, column = query[real], column[real]
        rows = np.stack([queries[query], ids[column], scores[query, column]], axis=1)
        rows = np.concatenate([self.found, rows])
        rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
        first = np.searchsorted(rows[:, 0], rows[:, 0])
        self.found = rows = rows[np.arange(len(rows)) - first < self.k]
        counts = np.bincount(rows[:, 0], minlength=len(self.ids))
        last = np.cumsum(counts) - 1
        full = counts == self.k
        self.lowest[full] = rows[last[full], 2]


def _packed(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = batch.column("size").to_numpy()
    for size in np.unique(sizes):
        same = batch.filter(pa.array(sizes == size))
        for at in range(0, len(same), BUCKET):
            some = same.slice(at, BUCKET)
            lists = [pa.array([some.column("vec_id").to_pylist()]), pa.array([some.column("vector").flatten().to_numpy()])]
            yield pa.RecordBatch.from_arrays([pa.array([size], type=pa.int32()), some.column("length")[:1], *lists], names=["size", "longest", "ids", "vectors"])


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack vectors that arrive in order of length."""
    for batch in batches:
        yield from _packed(batch)


def _search(k: int):
    """Follow a stream of groups, each a block of queries and then its buckets, the longest vectors first."""

    def results(best: BestScores) -> pa.RecordBatch:
        found = best.found
        return pa.RecordBatch.from_arrays([pa.array(best.ids[found[:, 0]]), pa.array(found[:, 1]), pa.array(found[:, 2])], names=["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            for row in range(len(batch)):
                ids = batch.column("ids")[row].values.to_numpy()
                vectors = batch.column("vectors")[row].values.to_numpy(zero_copy_only=False).reshape(len(ids), -1)
                if batch.column("longest")[row].as_py() is None:
                    if best is not None:
                        yield results(best)
                    best = BestScores(ids, vectors, k)
                else:
                    best.add(ids, vectors, np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1)))
        if best is not None:
            yield results(best)

    return run


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among its rows. Components count as
    ``floor(scale * x)``. All rows but the query's own are candidates, if they have as many components. Vectors that are
    null, empty or hold a null or non-finite component take no part, nor do rows without an id; an id that repeats has its
    smallest vector. Products times 4096 must fit a long.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; of equal scores the smaller ``vec_id`` ranks first.
    """
    spark = vectors.sparkSession
    ready_for_python(spark)
    whole = vectors.select(F.col("vec_id").cast("long"), is_query.alias("asks"), whole_numbers(F.col("embedding"), scale).alias("vector"))
    whole = whole.where("vec_id is not null and size(vector) > 0").groupBy("vec_id").agg(F.max("asks").alias("asks"), F.min("vector").alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    whole = stored(whole.select("*", F.size("vector").alias("size"), length.alias("length")))

    blocks = whole.where("asks").count() // QUERIES + 1
    shards = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // blocks)
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block")
    queries = whole.where("asks").groupBy("size", block).agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
    queries = queries.select("size", F.lit(None).cast("double").alias("longest"), F.col("rows.vec_id").alias("ids"), F.flatten("rows.vector").alias("vectors"), "block", each(shards).alias("shard"))
    buckets = whole.repartitionByRange(F.col("size"), F.desc("length"), "vec_id").sortWithinPartitions("size", F.desc("length"))
    buckets = buckets.select("size", "length", "vec_id", "vector").mapInArrow(_buckets, "size int, longest double, ids array<long>, vectors array<long>")
    shard = F.pmod(F.xxhash64("ids"), F.lit(shards)).cast("int").alias("shard")
    buckets = buckets.select("*", shard).join(queries.select("size", "block", "shard"), ["size", "shard"])
    group = ["size", "block", "shard"]
    # A block's queries have no longest vector, so they come before its buckets.
    stream = queries.unionByName(buckets).repartition(*group).sortWithinPartitions(*group, F.desc_nulls_first("longest"))
    found = stream.select("longest", "ids", "vectors").mapInArrow(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
