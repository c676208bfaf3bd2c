"""Language identification by cross-parsing against labelled text.

For each language a suffix automaton holds all substrings of a sample of its text. A document is parsed
into phrases, each the longest match that the automaton has from there on. Text in the same language
falls into fewer, longer phrases. Phrases also grow with the logarithm of the sample's length, so their number is
multiplied by it; the language that needs the fewest normalised phrases wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.rolling import blocks
from tillroll.llm.storage import ready_for_python

UNKNOWN = "und"
ROW = 256
ROWS_AT_ONCE = 4096
BLOCK = 1 << 21
PHRASE_ENDS = np.uint32(1 << 31)
SPACE, PAD = 32, 0
# Letters in UTF-8 stay as they are, any other run of bytes reads as spaces.
LETTERS = np.full(256, SPACE, dtype=np.uint8)
LETTERS[128:] = np.arange(128, 256)
LETTERS[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts all substrings of a text; state 0 is its start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for byte in text:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = state
            at = link[at]
        if at >= 0:
            target = moves[at][byte]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                while at >= 0 and moves[at].get(byte) == target:
                    moves[at][byte] = copy
                    at = link[at]
                link[target] = link[state] = copy
        last = state
    return moves


@dataclass
class LanguageModel:
    """The automata of all languages in one table of moves.

    ``moves[state, code]`` is the next state; its top bit says that a phrase ends before the letter.
    """

    languages: list[str]
    starts: np.ndarray
    codes: np.ndarray
    moves: np.ndarray
    bits: np.ndarray   # logarithm of the length of each language's sample

    @classmethod
    def of(cls, samples: dict[str, str]) -> LanguageModel:
        languages = sorted(samples)
        texts = [LETTERS[np.frombuffer(samples[name].lower().encode(), dtype=np.uint8)].tobytes() for name in languages]
        used = sorted(set(b"".join(texts)) | {SPACE})
        codes = np.full(256, len(used) + 1, dtype=np.int64)  # the last code is for letters never seen
        codes[used] = np.arange(1, len(used) + 1)
        codes[PAD] = 0
        starts, tables, first = [], [], 0
        for text in texts:
            automaton = suffix_automaton(text)
            unseen = first + len(automaton)  # after a letter that the sample lacks, the next one starts a phrase
            root = np.full(len(used) + 2, unseen | PHRASE_ENDS, dtype=np.uint32)
            for byte, state in automaton[0].items():
                root[codes[byte]] = (first + state) | PHRASE_ENDS
            root[PAD] = first
            table = np.tile(root, (len(automaton) + 1, 1))
            for state, moves in enumerate(automaton):
                for byte, target in moves.items():
                    table[state, codes[byte]] = first + target
            starts.append(first)
            tables.append(table)
            first += len(table)
        moves = np.concatenate(tables) if tables else np.zeros((0, 0), dtype=np.uint32)
        return cls(languages, np.array(starts, dtype=np.uint32), codes, moves, np.log2([len(text) + 2 for text in texts]))

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Number of phrases of each text in each language. Parsing starts anew every ``ROW`` bytes."""
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        parts = [self._phrases(texts[first:last]) for first, last in blocks(lengths, BLOCK)]
        return np.concatenate([np.zeros((len(self.languages), 0)), *parts], axis=1)

    def _phrases(self, texts: list[bytes]) -> np.ndarray:
        data = LETTERS[np.frombuffer(b"".join(texts), dtype=np.uint8)]
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        rows = -(-lengths // ROW)
        owner = np.repeat(np.arange(len(texts)), rows)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
        begin = np.repeat(np.cumsum(lengths) - lengths, rows) + number * ROW
        length = np.minimum(np.repeat(lengths, rows) - number * ROW, ROW)
        counts = np.zeros((len(self.languages), len(texts)))
        flat, width = self.moves.ravel(), np.uint32(self.moves.shape[1])
        data = np.append(data, np.zeros(ROW, dtype=np.uint8))
        for at in range(0, len(owner), ROWS_AT_ONCE):
            some = slice(at, at + ROWS_AT_ONCE)
            places = begin[some, None] + np.arange(ROW)
            letters = np.where(np.arange(ROW) < length[some, None], self.codes[data[places]], 0)
            letters = np.ascontiguousarray(letters.T.astype(np.uint32))
            state = np.repeat(self.starts[:, None], letters.shape[1], axis=1)
            ended = np.zeros(state.shape, dtype=np.uint32)
            for column in letters:
                state = flat[state * width + column]
                ended += state >> np.uint32(31)
                state &= ~PHRASE_ENDS
            for own, total in zip(ended, counts):
                total += np.bincount(owner[some], own, minlength=len(texts))
        return counts + 1


def learn_languages(docs: DataFrame, texts: int = 60, characters: int = 250) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of labelled documents (rows with a null in either are left out).

    The model holds about ``texts`` pieces of up to ``characters`` characters for each language, taken from
    documents chosen by hash, so its size depends on the number of languages alone. Copies of a text count once.
    """
    docs = docs.select("lang", "text").where("lang is not null and text is not null")
    sizes = {r.lang: r.texts for r in docs.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("texts")).collect()}
    if not sizes:
        return LanguageModel.of({})
    order = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    shares = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(1 << 30, (2 * texts << 30) // n))))
    begin = F.pmod(order, F.greatest(F.length("text") - characters, F.lit(1))) + 1
    piece = F.col("text").substr(begin.cast("int"), F.lit(characters))
    rows = docs.where(order <= shares[F.col("lang")]).select("lang", order.alias("order"), piece.alias("piece")).distinct().collect()
    samples: dict[str, list[str]] = {name: [] for name in sizes}
    for row in sorted(rows):
        if len(samples[row.lang]) < texts:
            samples[row.lang].append(row.piece)
    return LanguageModel.of({name: "\n".join(pieces) for name, pieces in samples.items()})


def language_column(text: Column, model: LanguageModel) -> Column:
    """Struct ``lang_pred``, ``score`` of a text.

    Null texts and texts without a letter are ``und`` with score 0. The score is the share of normalised phrases that the
    best language saves against the second best. Of equal languages the first by name wins, with score 0.
    """
    shared = None

    @F.pandas_udf("lang_pred string, score double")
    def languages(texts: pd.Series) -> pd.DataFrame:
        counts = shared.value.phrases([bytes(t) for t in texts]) * shared.value.bits[:, None]
        ranked = np.sort(counts, axis=0)
        score = 1 - ranked[0] / ranked[1] if len(ranked) > 1 else np.ones(len(texts))
        return pd.DataFrame({"lang_pred": np.array(shared.value.languages, dtype=object)[counts.argmin(axis=0)], "score": score})

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    ready_for_python(SparkSession.active())
    shared = SparkSession.active().sparkContext.broadcast(model)
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    found = languages(F.coalesce(F.lower(text).cast("binary"), F.lit(b"")))
    return F.when(has_letter, found).otherwise(unknown)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` and ``lang_pred``, ``score`` (see :func:`language_column`); columns of those names are replaced."""
    own = [c for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.select(*(F.col(f"`{c}`") for c in own), language_column(F.col("text"), model).alias("found language"))
    return found.select(*(F.col(f"`{c}`") for c in own), "`found language`.*")
