"""Finding passages of a benchmark in training documents, with small edits.

By the q-gram lemma, a text that holds an excerpt of ``n`` characters with at most ``k`` edits shares
at least ``n - q + 1 - k q`` q-grams with it, all within ``k + 1`` neighbouring diagonals. Shared q-grams
are counted in overlapping diagonal bands; excerpts that reach the bound are aligned, wherever in their
passage they begin, and those within the edit budget are leaks. Short passages have shorter q-grams, so the
bound is never below one. Passages of a few letters, such as one-word answers, are found only as whole words without edits.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.alignment import Folded, PassageIndex, find_excerpts, folded_blocks
from tillroll.llm.storage import ready_for_python, stored

Q = 10
LEAST = 10
WINDOW = 100
ERROR_RATE = 0.08
BENCHMARK_BLOCK = 4 << 20
LEAKS = "array<struct<item_id:long,begin:int,end:int,edits:int>>"


def gram_length(letters: int) -> int:
    """Length of the q-grams, ``Q`` at most, of which a passage keeps one at least however its edits fall."""
    letters = min(letters, WINDOW)
    return min(Q, letters // (int(letters * ERROR_RATE) + 1))


@lru_cache(maxsize=1)
def indexes(passages: tuple[bytes, ...]) -> list[PassageIndex]:
    """Passages of ``LEAST`` letters at least, in one index for each length of q-grams."""
    sizes = [len(Folded([p]).chars) for p in passages]
    lengths = [gram_length(n) if n >= LEAST else 0 for n in sizes]
    return [PassageIndex([p if own == q else b"" for p, own in zip(passages, lengths)], q, None, ERROR_RATE) for q in sorted({*lengths} - {0})]


def leaks_in(texts: Folded, known: list[PassageIndex]) -> list[tuple[int, int, int, int, int]]:
    """Excerpts found within their edit budget: text, passage, begin, end (bytes of the text), edits."""
    found = [(index, *leak) for index in known for leak in find_excerpts(texts, index, WINDOW, ERROR_RATE)]
    return [(text, int(index.owner[window]), begin, end, edits) for index, text, window, begin, end, edits in found]


WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


@lru_cache(maxsize=1)
def short_passages(passages: tuple[bytes, ...]) -> dict[bytes, dict[tuple[bytes, ...], list[int]]]:
    """Passages of fewer than ``LEAST`` letters as words in lower case, by their first word."""
    found: dict[bytes, dict[tuple[bytes, ...], list[int]]] = {}
    for number, passage in enumerate(passages):
        words = tuple(WORD.findall(passage.lower()))
        if words and sum(map(len, words)) < LEAST:
            found.setdefault(words[0], {}).setdefault(words, []).append(number)
    return found


def short_leaks(text: bytes, short: dict[bytes, dict[tuple[bytes, ...], list[int]]]) -> list[tuple[int, int, int, int, int]]:
    """Where short passages stand word for word, in the form of :func:`leaks_in`."""
    spans = [m.span() for m in WORD.finditer(text)] if short else []
    words = [text[begin:end].lower() for begin, end in spans]
    return [(0, number, spans[i][0], spans[i + len(passage) - 1][1], 0)
            for i, word in enumerate(words) if word in short
            for passage, numbers in short[word].items() if tuple(words[i : i + len(passage)]) == passage
            for number in numbers]


def _joined(found: list[tuple[int, int, int, int, int]], ids: list) -> list[dict]:
    """Overlapping excerpts of one passage as one leak, with the edits of its worst excerpt."""
    out: list[dict] = []
    for _, passage, begin, end, edits in sorted(found):
        if out and out[-1]["item_id"] == ids[passage] and begin <= out[-1]["end"]:
            out[-1]["end"] = max(end, out[-1]["end"])
            out[-1]["edits"] = max(edits, out[-1]["edits"])
        else:
            out.append({"item_id": ids[passage], "begin": begin, "end": end, "edits": edits})
    return out


def leaks_column(text: Column, items: list[tuple[int | None, str]]) -> Column:
    ids, passages = [i for i, _ in items], tuple(t.encode() for _, t in items)

    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series) -> pd.Series:
        known, short, found = indexes(passages), short_passages(passages), [[] for _ in range(len(texts))]
        texts = [bytes(t) for t in texts]
        for first, folded in folded_blocks(texts):
            by_text = {i: hits for i in range(len(folded.begins) - 1) if short and (hits := short_leaks(texts[first + i], short))}
            for leak in leaks_in(folded, known):
                by_text.setdefault(leak[0], []).append(leak)
            for own, hits in by_text.items():
                found[first + own] = _joined(hits, ids)
        return pd.Series(found)

    return leaks(F.coalesce(text.cast("binary"), F.lit(b"")))


def _blocks(benchmark: DataFrame):
    """The items of a benchmark in parts of about ``BENCHMARK_BLOCK`` bytes, so each part fits any worker."""
    ready_for_python(benchmark.sparkSession)
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = size // BENCHMARK_BLOCK + 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield sorted(((r[0], r[1]) for r in rows), key=lambda r: (r[0] is None, r))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each passage of ``benchmark`` (``item_id``, ``text``) found in ``docs`` (``doc_id``, ``text``).

    A leak is any run of 100 letters and digits of an item, or a whole shorter item, with at most 8 edits in 100.
    Items with fewer than 10 letters and digits must stand there as whole words. Leave out those that any text may hold. Returns ``doc_id``, ``item_id``, ``begin``, ``end`` (bytes of the text) and ``edits``, one
    row for each place. Null and empty texts have no leaks, repeated documents have the same ones.
    """
    found = None
    for items in _blocks(benchmark):
        part = docs.select("doc_id", F.inline(leaks_column(F.col("text"), items)))
        found = part if found is None else found.union(part)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no passage of ``benchmark`` is found, with all their columns."""
    for number, items in enumerate(_blocks(benchmark)):
        if number:
            docs = stored(docs, as_it_is=True)
        docs = docs.where(F.size(leaks_column(F.col("text"), items)) == 0)
    return docs
