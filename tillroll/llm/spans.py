"""Removing repeated pieces of text: who came first, and cutting the rest out.

Both byte-level de-duplicators describe texts as keyed pieces ``[begin, end)``.
A piece is removed when the same key occurs at an earlier place: in a smaller
document, or earlier in the same one. Pieces that repeat within one batch of
documents are settled by the task that reads them, so a piece found in a third of
all documents reaches the shuffle once for each batch, not once for each copy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import ready_for_python

PIECES = "key long, check long, place long, tag int, at int, begin int, end int, state byte"
ASK, MANY, OPEN, SETTLED = range(4)


def text_bytes(column: str) -> Column:
    """UTF-8 bytes of a text; null is empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def keyed(docs: DataFrame) -> DataFrame:
    """Columns ``doc`` (the whole row), ``place`` and ``tag`` (its identity), ``at`` (0) and ``bytes`` (UTF-8; null is empty).

    ``place`` orders documents by ``doc_id``; rows without one come first, ordered by a hash of
    their text. ``tag`` tells apart different texts that share an id. Rows that repeat both
    are one document, and share its result.
    """
    ready_for_python(docs.sparkSession)
    text_hash = F.xxhash64("text")
    nameless = F.lit(-(1 << 63)) + F.shiftrightunsigned(text_hash, 2)
    return docs.select(
        F.struct("*").alias("doc"),
        F.coalesce(F.col("doc_id").cast("long"), nameless).alias("place"),
        text_hash.bitwiseAND(F.lit(0x7FFFFFFF)).cast("int").alias("tag"),
        F.lit(0).alias("at"),
        text_bytes("text").alias("bytes"),
    )


def batch_arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a batch, end to end, and where each one begins (one entry more than texts)."""
    texts = batch.column("bytes")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if offsets[-1] else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


class Pieces:
    """Pieces found in one batch of texts, in numpy columns.

    A text is a document, or the part of one that starts ``at`` some byte.
    """

    def __init__(self, batch: pa.RecordBatch, text: np.ndarray, begin: np.ndarray, end: np.ndarray, key: np.ndarray, check: np.ndarray):
        self.place, self.tag, self.at = (batch.column(name).to_numpy() for name in ("place", "tag", "at"))
        order = np.lexsort((self.at, self.tag, self.place))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (np.diff(self.place[order]) != 0) | (np.diff(self.tag[order]) != 0) | (np.diff(self.at[order]) != 0)
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.cumsum(new)
        once = np.zeros(len(order), dtype=bool)
        once[order[new]] = True
        keep = once[text] if len(text) else np.zeros(0, dtype=bool)
        order = np.flatnonzero(keep)
        order = order[np.lexsort((begin[order], rank[text[order]]))]
        self.order = order
        self.text, self.begin, self.end, self.key, self.check = (x[order] for x in (text, begin, end, key, check))

    def repeats(self) -> np.ndarray:
        """Whether the batch has the same piece at an earlier place."""
        order = np.argsort(self.check, kind="stable")
        same = np.zeros(len(order), dtype=bool)
        same[1:] = (self.check[order][1:] == self.check[order][:-1]) & (self.key[order][1:] == self.key[order][:-1])
        found = np.empty(len(order), dtype=bool)
        found[order] = same
        return found

    def rows(self, repeated: np.ndarray, state: np.ndarray) -> pa.RecordBatch:
        """One row for each piece still to be judged, and one for each run of pieces already known to repeat."""
        runs = np.flatnonzero(repeated)
        first = np.ones(len(runs), dtype=bool)
        first[1:] = (self.text[runs][1:] != self.text[runs][:-1]) | (self.begin[runs][1:] > self.end[runs][:-1])
        heads = runs[first]
        tails = runs[np.append(first[1:], True)] if len(runs) else runs
        alone = np.flatnonzero(~repeated)
        rows = np.concatenate([alone, heads])
        ends = np.concatenate([self.end[alone], self.end[tails]])
        states = np.concatenate([state[alone], np.full(len(heads), SETTLED)]).astype(np.int8)
        # Rows that need no comparison get a key of their own, so they spread evenly.
        key = np.where(states >= OPEN, self.check[rows] ^ (self.begin[rows] + self.place[self.text[rows]]).astype(np.uint64), self.key[rows])
        text, at = self.text[rows], self.at[self.text[rows]]
        columns = {
            "key": key.view(np.int64),
            "check": self.check[rows].view(np.int64),
            "place": self.place[text],
            "tag": self.tag[text],
            "at": at,
            "begin": (at + self.begin[rows]).astype(np.int32),
            "end": (at + ends).astype(np.int32),
            "state": states,
        }
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns.values()], names=list(columns))


def is_repeat() -> Column:
    """Whether a piece is not the first of its kind (rows of the same document at the same spot tie)."""
    earlier = Window.partitionBy("key", "check").orderBy("place", "tag", "begin")
    return (F.rank().over(earlier) > 1) | (F.col("state") == SETTLED)


def repeated(pieces: DataFrame) -> DataFrame:
    """The pieces that occur at an earlier place."""
    return pieces.withColumn("again", is_repeat()).where("again").select("place", "tag", "begin", "end")


def by_text(pieces: DataFrame, *identity: str) -> DataFrame:
    """The pieces of each text as one list."""
    return pieces.groupBy(*identity).agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def merged(spans, gap: int = 0) -> list[tuple[int, int]]:
    """Spans joined, in order, where the next one begins at most ``gap`` after the end of the one before."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if out and begin <= out[-1][1] + gap:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def cut(docs: DataFrame, pieces: DataFrame, least: int = 1, on_characters: bool = False) -> DataFrame:
    """Take the given pieces out of keyed documents.

    Adds ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``removed`` (maximal runs ``begin, end``).
    Runs shorter than ``least`` bytes stay. ``on_characters`` shrinks a run to whole UTF-8 characters.
    """

    @F.pandas_udf("kept binary, removed array<struct<begin:int,end:int>>")
    def without(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        kept, removed = [], []
        for text, own in zip(texts, spans):
            if own is None or text is None:
                kept.append(None)
                removed.append(None)
                continue
            text, runs, parts, at = bytes(text), [], [], 0
            for begin, end in merged(own):
                while on_characters and begin < end and text[begin] & 0xC0 == 0x80:
                    begin += 1
                while on_characters and end < len(text) and end > begin and text[end] & 0xC0 == 0x80:
                    end -= 1
                if end - begin >= least:
                    runs.append({"begin": begin, "end": end})
                    parts.append(text[at:begin])
                    at = end
            kept.append(b"".join([*parts, text[at:]]))
            removed.append(runs)
        return pd.DataFrame({"kept": kept, "removed": removed})

    # The row holds the text already, so its bytes are not shuffled beside it.
    found = docs.drop("bytes").join(by_text(pieces, "place", "tag"), ["place", "tag"], "left").withColumn("bytes", text_bytes("doc.text"))
    found = found.withColumn("cut", without(F.when(F.col("spans").isNotNull(), F.col("bytes")), F.col("spans")))
    n_bytes = F.length("bytes").cast("long")
    kept = F.coalesce("cut.kept", "bytes")
    results = {
        "kept": kept,
        "n_bytes": n_bytes,
        "n_removed": n_bytes - F.length(kept),
        "removed": F.coalesce("cut.removed", F.array().cast("array<struct<begin:int,end:int>>")),
    }
    own = [F.col(f"doc.`{c}`") for c in docs.schema["doc"].dataType.names if c not in results]
    return found.select(*own, *(value.alias(name) for name, value in results.items()))
