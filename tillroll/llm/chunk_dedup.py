"""Removal of repeated passages by content-defined chunking.

A gear hash rolls over each text, and a chunk ends wherever the hash is small. The hash depends on
the last 32 bytes alone, so a text that is inserted or moved shifts no boundary beyond the chunks it
touches, and a passage is cut into the same chunks wherever it stands. A chunk that grows too long is cut where its
hash is smaller than elsewhere in it, which depends on the text alone as well. Chunks are de-duplicated
by digest across the whole corpus; runs of repeated chunks that are long enough are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import spans
from tillroll.llm.rolling import byte_values

REACH = 32
BLOCK = 1 << 17
GREATEST = 160
GEAR = byte_values(2).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash ``h = 2 h + gear[byte]`` (32 bits) after each byte, by doubling the bytes covered."""
    hashes = GEAR[data]
    covered = 1
    while covered < REACH:
        hashes[covered:] += hashes[:-covered] << np.uint32(covered)
        covered *= 2
    return hashes


def spread(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``sizes`` consecutive numbers from each of ``values`` on."""
    return np.repeat(values - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def in_order(*places: np.ndarray) -> np.ndarray:
    """All different places, in order. They come as a few sorted runs, which a stable sort merges; ``np.unique`` hashes them, which is many times slower."""
    places = np.sort(np.concatenate(places), kind="stable")
    return places[np.diff(places, prepend=-1) != 0]


def boundaries(data: np.ndarray, offsets: np.ndarray, average: int, smallest: int) -> np.ndarray:
    """Where chunks begin and end in texts laid end to end (``offsets`` has the ends of the texts)."""
    limit, cuts = np.uint32((1 << 32) // average), [offsets[:0]]
    for at in range(0, len(data), BLOCK):
        before = min(at, REACH)
        small = np.flatnonzero(gear_hashes(data[at - before : at + BLOCK])[before:] < limit)
        cuts.append(small + at + 1)
    cuts = np.concatenate(cuts)
    begins = offsets[np.searchsorted(offsets, cuts, side="left") - 1]
    cuts = cuts[cuts - begins >= REACH]  # before that, the hash still holds bytes of the text before
    cuts = cuts[np.diff(cuts, prepend=-smallest) >= smallest]
    return shortened(data, offsets, in_order(offsets, cuts), int(limit), smallest)


def shortened(data: np.ndarray, offsets: np.ndarray, edges: np.ndarray, limit: int, smallest: int) -> np.ndarray:
    """Cut chunks of more than ``GREATEST`` bytes where the hash is below twice the limit, then 4 times, then 8 times."""
    begins, sizes = edges[:-1], np.diff(edges)
    begins, sizes = begins[sizes > GREATEST], sizes[sizes > GREATEST]
    hashes = gear_hashes(data[np.maximum(spread(begins - REACH, sizes + REACH), 0)])
    inner = spread(np.cumsum(sizes + REACH) - sizes - 1, sizes)
    hashes, places = hashes[inner], spread(begins, sizes)
    valid = places - offsets[np.searchsorted(offsets, places, side="right") - 1] >= REACH
    hashes, places = hashes[valid], places[valid]
    for level in (2, 4, 8):
        more = places[hashes < np.uint32(min(level * limit, (1 << 32) - 1))]
        more = more[np.diff(more, prepend=-smallest) >= smallest]
        after = np.searchsorted(edges, more, side="right")
        room = edges[np.minimum(after, len(edges) - 1)] - edges[after - 1]
        edges = in_order(edges, more[room > GREATEST])
    # Only text that repeats a few bytes over and over has equal hashes throughout. It is cut at equal distances.
    pieces = -(-np.diff(edges) // GREATEST)
    return np.append(np.repeat(edges[:-1], pieces) + spread(np.zeros_like(pieces), pieces) * GREATEST, edges[-1:])


def _chunks(average: int, smallest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = spans.batch_arrays(batch)
            edges = boundaries(data, offsets, average, smallest)
            if len(edges) < 2:
                continue
            view = memoryview(data)
            digests = b"".join([xxhash.xxh3_128_digest(view[a:b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())])
            digests = np.frombuffer(digests, dtype=np.uint64).reshape(-1, 2)
            text = np.searchsorted(offsets, edges[:-1], side="right") - 1
            begin, end = edges[:-1] - offsets[text], edges[1:] - offsets[text]
            pieces = spans.Pieces(batch, text, begin, end, digests[:, 0], digests[:, 1])
            yield pieces.rows(pieces.repeats(), np.full(len(pieces.begin), spans.ASK))

    return run


def remove_repeated_chunks(docs: DataFrame, average: int = 24, smallest: int = 8, least: int = 96) -> DataFrame:
    """Remove runs of at least ``least`` bytes whose chunks all occur earlier in the corpus.

    Earlier means a smaller ``doc_id``, or an earlier place in the same document, so the first
    copy of a passage stays. The chunks at both ends of a passage usually hold some of the text around
    it and stay too, about 40 bytes at each end. ``average`` is the mean distance of possible boundaries, and those
    nearer than ``smallest`` bytes to the one before don't count. No chunk has more than ``GREATEST`` bytes.

    Returns all columns of ``docs`` and ``kept`` (the remaining text as UTF-8 bytes, cut between
    characters), ``n_bytes``, ``n_removed`` and ``removed`` (runs ``begin, end``). Null and empty texts
    return empty bytes. Rows without ``doc_id`` count as earliest. Rows that repeat id and text are one
    document and share its result. An input column named like a result is replaced.
    """
    chunks = spans.keyed(docs).select("place", "tag", "at", "bytes").mapInArrow(_chunks(average, smallest), spans.PIECES)
    return spans.cut(spans.keyed(docs), spans.repeated(chunks), least, on_characters=True)
