"""Periodic runs: stretches of text that repeat the same words over and over.

Every run holds a Lyndon word (a word smaller than all its proper suffixes) of one period, for one of the two orders of
the alphabet, and that is the longest one where it begins. So one candidate for each word and order is enough. Suffix
trees of the text and of its reversal say at once how far a candidate's period goes on to the right and to the left.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rolling import blocks
from tillroll.llm.storage import ready_for_python
from tillroll.llm.suffix_tree import SuffixTree

BLOCK = 1 << 20
RUNS = "array<struct<start:long,length:long,period:long>>"


def lyndon_words(rank: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of the longest Lyndon word at each place, in both orders of the alphabet.

    It ends where the next smaller suffix begins; in the reversed order, that is the next greater one.
    """
    begins, ends = [], []
    smaller, greater = [], []
    for at, own in enumerate(rank):
        while smaller and rank[smaller[-1]] > own:
            begins.append(smaller.pop())
            ends.append(at)
        while greater and rank[greater[-1]] < own:
            begins.append(greater.pop())
            ends.append(at)
        smaller.append(at)
        greater.append(at)
    return np.array(begins, dtype=np.int64), np.array(ends, dtype=np.int64)


def find_runs(words: list, least: int = 6, exponent: int = 4) -> np.ndarray:
    """All maximal runs ``start, length, period`` of at least ``least`` words and ``exponent`` (2 or more) periods, in order."""
    if len(words) < max(least, exponent):
        return np.zeros((0, 3), dtype=np.int64)
    names: dict = {}
    symbols = [names.setdefault(w, len(names) + 1) for w in words]
    size = len(symbols)
    ahead = SuffixTree(symbols)
    begin, end = lyndon_words(ahead.rank.tolist())
    period = end - begin
    possible = period * exponent <= size
    begin, end, period = begin[possible], end[possible], period[possible]
    right = ahead.common(begin, end)
    del ahead
    left = np.zeros(len(begin), dtype=np.int64)
    inner = begin > 0
    if inner.any():
        # The word before a place is, in the reversed text, the first one of the suffix at size - place.
        left[inner] = SuffixTree(symbols[::-1]).common(size - begin[inner], size - end[inner])
    length = left + period + right
    kept = (length >= least) & (length >= exponent * period)
    return np.unique(np.column_stack([begin - left, length, period])[kept], axis=0)


def may_hold_runs(words: np.ndarray, sizes: np.ndarray, exponent: int = 4) -> np.ndarray:
    """Which texts can hold a run at all. ``words`` has the hashes of their words, end to end, longest text first.

    Of a run with period ``q``, every ``q``-th word is the same, wherever one begins to count. So ``exponent`` equal words
    at a distance of ``q`` are looked for among every ``q``-th word, and then the words between them are compared at a few places.
    """
    found = np.zeros(len(sizes), dtype=bool)
    ends = np.cumsum(sizes)
    for q in range(1, int(sizes[0]) // exponent + 1 if len(sizes) else 1):
        reach = ends[np.searchsorted(-sizes, -exponent * q, side="right") - 1]
        every = words[:reach:q]
        same = every[1:] == every[:-1]
        hit = same[: len(same) - exponent + 2].copy()
        for more in range(1, exponent - 1):
            hit &= same[more : len(same) - exponent + 2 + more]
        at = np.flatnonzero(hit) * q
        for part in range(1, 4 * (exponent - 2)):
            if not len(at):
                break
            between = at + part * q // 4
            at = at[words[between] == words[between + q]]
        found[np.searchsorted(ends, at, side="right")] = True
    return found


def collapse(texts: list[bytes], least: int = 6, exponent: int = 4) -> list[tuple[np.ndarray, bytes]]:
    """The runs of each text, and its words without the repeats, joined by spaces."""
    out: list = []
    for first, last in blocks(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)), BLOCK):
        words = [t.split() for t in texts[first:last]]
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        order = np.argsort(-sizes, kind="stable")
        hashes = np.fromiter((hash(w) for i in order.tolist() for w in words[i]), dtype=np.int64, count=int(sizes.sum()))
        hashes ^= np.repeat(order, sizes[order]) << 32  # words of different texts differ
        suspects = set(order[may_hold_runs(hashes, sizes[order], exponent)].tolist())
        for i, own in enumerate(words):
            runs = find_runs(own, least, exponent) if i in suspects else np.zeros((0, 3), dtype=np.int64)
            if len(runs):
                change = np.zeros(len(own) + 1, dtype=np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 0] + runs[:, 1], -1)
                own = [own[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
            out.append((runs, b" ".join(own)))
    return out


def runs_column(text: Column, least: int = 6, exponent: int = 4) -> Column:
    @F.pandas_udf(f"runs {RUNS}, collapsed binary")
    def runs(texts: pd.Series) -> pd.DataFrame:
        found = collapse([bytes(t) for t in texts], least, exponent)
        rows = [[{"start": s, "length": n, "period": q} for s, n, q in own.tolist()] for own, _ in found]
        return pd.DataFrame({"runs": rows, "collapsed": [text for _, text in found]})

    return runs(F.coalesce(text.cast("binary"), F.lit(b"")))


def collapse_runs(docs: DataFrame, least: int = 6, exponent: int = 4) -> DataFrame:
    """Find the periodic runs of each text and leave one period of each.

    Words are separated by ASCII white space and compared as they are. A run is a stretch of words with a smallest period
    ``q`` that no word next to it continues, of at least ``least`` words and ``exponent`` periods.

    Returns all columns of ``docs``, ``runs`` (``start``, ``length`` and ``period`` in words, in order) and
    ``collapsed``: the words that aren't in any run beyond its first period, joined by spaces. Null, empty and blank texts
    have no runs and return an empty text. Input columns named like a result are replaced. Each text is worked on by
    itself, in memory that grows with its length; texts without a chance of runs need no tree.
    """
    ready_for_python(docs.sparkSession)
    found = docs.select("*", runs_column(F.col("text"), least, exponent).alias("_found"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    return found.select(*kept, F.col("_found.runs").alias("runs"), F.col("_found.collapsed").cast("string").alias("collapsed"))
