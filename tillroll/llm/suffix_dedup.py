"""Removal of every byte covered by a string that occurs earlier in the corpus.

Equal strings of ``width`` bytes are found by sorting suffixes only that deep, most
significant digit first. The digit of a pass is the smallest hash among the strings of some length
``depth`` within the first ``width`` bytes of a suffix; equal suffixes have equal digits at every depth.
Neighbouring suffixes mostly share a digit, so a run of them (a cell) is one row of the pass:

* Cells that span equal content repeat as a whole, and every later one is removed.
* A cell whose digit no other cell has holds no repeat and leaves the sort.
* Suffixes in the other cells, at the edges of repeated passages, go on to the next, longer depth.

The last pass compares what is left over all ``width`` bytes, one suffix a row; its equal groups are
exactly the repeated strings that no earlier pass has settled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm import spans
from tillroll.llm.rolling import SpanHash, sliding_min
from tillroll.llm.storage import stored

GRAM = 32
TEXTS = "place long, tag int, at int, bytes binary"
TEXT_TYPES = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
BLOCK = 1 << 17


def cells_of(data: np.ndarray, offsets: np.ndarray, width: int, gram: int, block: int = BLOCK):
    """First and second digit of all suffixes: text, begin, end, first digit, second digit, repeats-inside for each cell.

    Works through fixed blocks, so memory does not depend on the length of a text. A cell cut by
    the edge of a block only costs a closer look in the last pass.
    """
    found = []
    for at in range(0, len(data), block):
        piece = data[at : at + block + width - 1]
        starts = len(piece) - width + 1
        if starts <= 0:
            break
        hashes = SpanHash(piece).every(gram)
        digit = sliding_min(hashes, width - gram + 1)
        stops = offsets[1:][(offsets[1:] > at) & (offsets[:-1] < at + starts)] - at
        begins = offsets[:-1][(offsets[1:] > at) & (offsets[:-1] < at + starts)] - at
        edges = np.zeros(starts + 1, dtype=np.int32)  # starts too close to the end of their text
        np.add.at(edges, np.clip(np.maximum(stops - width + 1, begins), 0, starts), 1)
        np.add.at(edges, np.clip(stops, 0, starts), -1)
        valid = np.cumsum(edges[:-1]) == 0
        joined = valid[1:] & valid[:-1] & (digit[1:] == digit[:-1])
        first = np.flatnonzero(valid & ~np.append(False, joined))
        last = np.flatnonzero(valid & ~np.append(joined, False))
        again = np.append(0, np.cumsum(hashes[:starts] == digit))
        text = np.searchsorted(offsets, at + first, side="right") - 1
        content = SpanHash(piece, lane=1).spans(first, last + width)
        found.append((text, at + first - offsets[text], at + last + width - offsets[text], digit[first], content, again[last] > again[first]))
    kinds = (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool)
    return [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, dtype=k) for k in kinds]


def _cells(width: int, gram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = spans.batch_arrays(batch)
            text, begin, end, digit, content, inside = cells_of(data, offsets, width, gram)
            if not len(text):
                continue
            pieces = spans.Pieces(batch, text, begin, end, digit, content)
            repeated = pieces.repeats()
            fresh = np.flatnonzero(~repeated)
            order = fresh[np.argsort(pieces.key[fresh], kind="stable")]
            same = pieces.key[order][1:] == pieces.key[order][:-1]
            state = np.where(inside[pieces.order], spans.MANY, spans.ASK)
            state[order[:-1][same]] = spans.MANY
            state[order[1:][same]] = spans.OPEN
            yield pieces.rows(repeated, state)

    return run


def _strings(width: int):
    """All suffixes of the texts, keyed by 128 bits for their first ``width`` bytes, a block at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = spans.batch_arrays(batch)
            for first in range(0, len(data), BLOCK):
                piece = data[first : first + BLOCK + width - 1]
                keys, checks = SpanHash(piece).every(width), SpanHash(piece, lane=1).every(width)
                at = first + np.arange(len(keys))
                text = np.searchsorted(offsets, at, side="right") - 1
                inside = at + width <= offsets[text + 1]
                text, begin = text[inside], (at - offsets[text])[inside]
                pieces = spans.Pieces(batch, text, begin, begin + width, keys[inside], checks[inside])
                yield pieces.rows(pieces.repeats(), np.full(len(begin), spans.ASK))

    return run


def _fragments(width: int):
    """The listed cells as texts of their own. Only cells whose suffixes follow one another are joined."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*(batch.column(name).to_pylist() for name in ("place", "tag", "at", "bytes", "spans")))
            rows = [(place, tag, begin, text[begin - at : end - at]) for place, tag, at, text, own in columns for begin, end in spans.merged(own, 1 - width)]
            yield pa.RecordBatch.from_arrays([pa.array(x, type=t) for x, t in zip(zip(*rows) if rows else [[]] * 4, TEXT_TYPES)], names=["place", "tag", "at", "bytes"])

    return run


def remove_repeated_strings(docs: DataFrame, width: int = 100, gram: int = GRAM) -> DataFrame:
    """Remove each byte that lies in a ``width``-byte string which also starts earlier in the corpus.

    Texts are compared as UTF-8 bytes, within and across documents but never over the end of one.
    Earlier means a smaller ``doc_id``, or an earlier start in the same document; strings are judged
    on the input, not on what is left of it. ``gram`` is the depth of the first pass.

    Returns all columns of ``docs`` and ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed``
    and ``removed`` (maximal runs). Null and empty texts return empty bytes; texts shorter than
    ``width`` return whole. Rows without ``doc_id`` count as earliest. Rows that repeat id and text
    are one document and share its result. An input column named like a result is replaced.
    """
    identity = ["place", "tag", "at"]
    texts, found = spans.keyed(docs).select(*identity, "bytes"), []
    whole = Window.partitionBy("key")
    several = (F.min("check").over(whole) != F.max("check").over(whole)) | (F.max("state").over(whole) == spans.MANY)
    for depth in (gram, gram + (width - gram) // 2, gram + (width - gram) * 4 // 5):
        cells = texts.mapInArrow(_cells(width, depth), spans.PIECES)
        cells = cells.withColumn("several", several).withColumn("again", spans.is_repeat())
        cells = stored(cells.where(F.expr(f"again or several or state = {spans.OPEN}")).select(*identity, "begin", "end", "again"))
        found.append(cells.where("again"))
        edges = texts.join(spans.by_text(cells.where("not again"), *identity), identity)
        texts = stored(edges.mapInArrow(_fragments(width), TEXTS))
    found.append(spans.repeated(texts.mapInArrow(_strings(width), spans.PIECES)))
    pieces = reduce(DataFrame.union, (f.select("place", "tag", "begin", "end") for f in found))
    return spans.cut(spans.keyed(docs), pieces)
