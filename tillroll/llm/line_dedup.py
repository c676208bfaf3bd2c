"""Removal of lines that many documents share, with an index that documents can enter and leave.

The index has an exact table of references: how often each document uses each line. Rows are only ever added;
a document that leaves adds its references once more with the opposite sign. Beside the table are cuckoo filters that
know the lines used by enough documents to be dropped, one or more for each shard of the lines. Nearly all lines are
used once, and the filters keep them out of the exact count. As cuckoo filters can forget, a deletion undoes exactly what the
insertion did.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import spans
from tillroll.llm.cuckoo import CuckooFilter
from tillroll.llm.storage import stored

LINE = ["key", "check"]
DOCUMENT = ["place", "tag"]
REFERENCES = "shard int, key long, check long, place long, tag int, n int"
FILTERS = "shard int, part int, filter binary"
MOST_FILTER_BYTES = 64 << 20
LARGEST_FILTER = 1 << 22


def line_keys(text: bytes, least: int) -> list[tuple[int, int] | None]:
    """A 128-bit key for each line of at least ``least`` characters, ignoring outer white space and the case of A-Z."""
    keys = []
    for line in text.split(b"\n"):
        line = line.strip().lower()
        long_enough = len(line) >= least and (len(line) >= 4 * least or len(line.decode("utf-8", "replace")) >= least)
        keys.append(divmod(xxhash.xxh3_128_intdigest(line), 1 << 64) if long_enough else None)
    return keys


def _references(shards: int, least: int, sign: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, lines, uses = [], [], []
            for number, text in enumerate(batch.column("bytes")):
                counts: dict = {}
                for key in line_keys(text.as_py(), least):
                    if key is not None:
                        counts[key] = counts.get(key, 0) + sign
                owner += [number] * len(counts)
                lines += counts
                uses += counts.values()
            keys = np.array(lines, dtype=np.uint64).reshape(-1, 2)
            owner = np.array(owner, dtype=np.int64)
            columns = {
                "shard": (keys[:, 0] % np.uint64(shards)).astype(np.int32), "key": keys[:, 0].view(np.int64), "check": keys[:, 1].view(np.int64),
                **{name: batch.column(name).to_numpy()[owner] for name in DOCUMENT}, "n": np.array(uses, dtype=np.int32)}
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns.values()], names=list(columns))

    return run


def _updated(key, changes: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    """The filters of one shard after some lines have become common and others have ceased to be."""
    parts = [CuckooFilter(np.frombuffer(f, dtype=np.uint16).copy()) for f in filters.sort_values("part")["filter"]]
    gone = changes["check"].to_numpy()[~changes["common"].to_numpy(dtype=bool)]
    for part in parts:
        gone = part.remove(gone)
    new = changes["check"].to_numpy()[changes["common"].to_numpy(dtype=bool)]
    if parts:
        new = parts[-1].add(new)
    while len(new):
        parts.append(CuckooFilter.sized_for(min(len(new), LARGEST_FILTER)))
        new = np.concatenate([parts[-1].add(new[:LARGEST_FILTER]), new[LARGEST_FILTER:]])
    return pd.DataFrame({"shard": np.int32(key[0]), "part": np.arange(len(parts), dtype=np.int32), "filter": [p.table.tobytes() for p in parts]})


@dataclass(frozen=True)
class LineIndex:
    """Lines of at least ``characters`` characters and the documents that use them.

    A line is common if at least ``documents`` documents use it. Take a shard for about every ten million common lines: its filters
    are updated in one task. ``references`` and ``filters`` are tables in the shared folder; to go on with an index
    in another session, write them elsewhere and read them back.
    """

    references: DataFrame | None = None
    filters: DataFrame | None = None
    characters: int = 20
    documents: int = 3
    shards: int = 16

    def insert(self, docs: DataFrame) -> LineIndex:
        """The index with the documents in ``docs`` (``doc_id``, ``text``). One that is inserted twice must be deleted twice."""
        return self._with(docs, 1)

    def delete(self, docs: DataFrame) -> LineIndex:
        """The index without the documents in ``docs``, which must be in it with the same text."""
        return self._with(docs, -1)

    def _with(self, docs: DataFrame, sign: int) -> LineIndex:
        found = spans.keyed(docs.select("doc_id", "text")).select(*DOCUMENT, "bytes")
        batch = stored(found.mapInArrow(_references(self.shards, self.characters, sign), REFERENCES), by="shard")
        rows = batch.withColumn("before", F.lit(0))
        if self.references is not None:
            lines = batch.select(*LINE).distinct()
            rows = rows.unionByName(self.references.join(lines, LINE, "left_semi").withColumn("before", F.col("n")))
        uses = rows.groupBy("shard", *LINE, *DOCUMENT).agg(F.sum("n").alias("after"), F.sum("before").alias("before"))
        counts = uses.groupBy("shard", *LINE).agg(*(F.count_if(F.col(c) > 0).alias(c) for c in ("before", "after")))
        common = F.col("after") >= self.documents
        changes = counts.where(common != (F.col("before") >= self.documents)).select("shard", "check", common.alias("common"))
        filters = self.filters if self.filters is not None else docs.sparkSession.createDataFrame([], FILTERS)
        filters = stored(changes.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(_updated, FILTERS))
        return replace(self, references=batch if self.references is None else self.references.unionByName(batch), filters=filters)

    def _screened(self) -> DataFrame:
        """References to lines that the filters know: all common lines, and a few others.

        Shards are taken in groups whose filters fit into ``MOST_FILTER_BYTES``; each group reads its own part of the table.
        """
        sizes = self.filters.groupBy("shard").agg(F.sum(F.length("filter")).alias("size")).orderBy("shard").collect()
        groups: list[list[int]] = []
        room = 0
        for shard, size in sizes:
            if not groups or size > room:
                groups.append([])
                room = MOST_FILTER_BYTES
            groups[-1].append(shard)
            room -= size
        screened = [stored(self._known(group)) for group in groups]
        return reduce(DataFrame.union, screened) if screened else self.references.drop("shard").limit(0)

    def _known(self, shards: list[int]) -> DataFrame:
        tables: dict[int, list[bytes]] = {}
        for shard, table in self.filters.where(F.col("shard").isin(shards)).select("shard", "filter").collect():
            tables.setdefault(shard, []).append(bytes(table))
        shared = self.references.sparkSession.sparkContext.broadcast(tables)

        @F.pandas_udf("boolean")
        def known(shard: pd.Series, check: pd.Series) -> pd.Series:
            found, checks = np.zeros(len(shard), dtype=bool), check.to_numpy()
            for own in shard.unique():
                here = np.flatnonzero(shard.to_numpy() == own)
                for table in shared.value[own]:
                    found[here] |= CuckooFilter(np.frombuffer(table, dtype=np.uint16)).knows(checks[here])
            return pd.Series(found)

        return self.references.where(F.col("shard").isin(shards)).where(known("shard", "check")).drop("shard")

    def repeats(self) -> DataFrame:
        """Uses of common lines, but for the last document that has each: ``key``, ``check``, ``place``, ``tag``."""
        uses = stored(self._screened().groupBy(*LINE, *DOCUMENT).agg(F.sum("n").alias("n")).where("n > 0").drop("n"))
        lines = uses.groupBy(*LINE).agg(F.count("*").alias("documents"), F.max(F.struct(*DOCUMENT)).alias("last"))
        lines = stored(lines.where(F.col("documents") >= self.documents))
        # No more than 1,000 lines can each have over a thousandth of all uses. They are sent to the uses, so none fills a task.
        many = F.col("documents") > uses.count() // 1000
        frequent = F.broadcast(lines.where(many))
        rest = uses.join(frequent, LINE, "left_anti").join(lines.where(~many), LINE)
        found = uses.join(frequent, LINE).unionByName(rest)
        return found.where(F.struct(*DOCUMENT) != F.col("last")).select(*LINE, *DOCUMENT)

    def clean(self, docs: DataFrame) -> DataFrame:
        """Take common lines out of documents of the index, but for the last document that uses each.

        The last document is the one with the largest ``doc_id``; it keeps the line as often as it has it. Rows without ``doc_id`` come
        first, and rows that repeat id and text are one document. Documents that aren't in the index stay whole.

        Returns all columns of ``docs``, ``kept`` (the remaining lines joined by line feeds), ``n_lines`` (before) and ``n_dropped``.
        Null and empty texts have one empty line. Input columns named like a result are replaced.
        """
        keyed = spans.keyed(docs)
        lines = self.repeats().groupBy(*DOCUMENT).agg(F.collect_list("check").alias("gone"))
        found = keyed.join(lines, DOCUMENT, "left").withColumn("cut", self._without(F.when(F.col("gone").isNotNull(), F.col("bytes")), F.col("gone")))
        text = F.col("bytes").cast("string")
        results = {
            "kept": F.coalesce(F.col("cut.kept").cast("string"), text),
            "n_lines": (F.length("bytes") - F.octet_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long"),
            "n_dropped": F.coalesce("cut.n_dropped", F.lit(0).cast("long")),
        }
        own = [F.col(f"doc.`{c}`") for c in docs.columns if c not in results]
        return found.select(*own, *(value.alias(name) for name, value in results.items()))

    def _without(self, text: Column, gone: Column) -> Column:
        least = self.characters

        @F.pandas_udf("kept binary, n_dropped long")
        def without(texts: pd.Series, lists: pd.Series) -> pd.DataFrame:
            kept, dropped = [], []
            for text, own in zip(texts, lists):
                if text is None:
                    kept.append(None)
                    dropped.append(None)
                    continue
                text, own = bytes(text), set(np.asarray(own).view(np.uint64).tolist())
                keys = line_keys(text, least)
                left = [line for line, key in zip(text.split(b"\n"), keys) if key is None or key[1] not in own]
                kept.append(b"\n".join(left))
                dropped.append(len(keys) - len(left))
            return pd.DataFrame({"kept": kept, "n_dropped": pd.array(dropped, dtype="Int64")})

        return without(text, gone)
