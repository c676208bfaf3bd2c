"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its words, hashed to a fixed number of terms. Beside a weight for each term
the machine learns a short vector, and each pair of terms adds the product of their vectors: an
insult next to the name of a group can weigh more than both alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.alignment import FOLD
from tillroll.llm.rolling import SpanHash, blocks
from tillroll.llm.storage import ready_for_python

TERM_BITS = 18
BLOCK = 1 << 18
PAIRS = 512


def terms_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text: text and term, in order. Words are runs of letters and digits, A-Z in lower case."""
    owners, terms = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for first, last in blocks(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)), BLOCK):
        data = FOLD[np.frombuffer(b" ".join([*texts[first:last], b""]), dtype=np.uint8)]
        inside = np.concatenate([[False], data > 0]).astype(np.int8)
        edges = np.diff(inside)
        begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        offsets = np.cumsum([len(t) + 1 for t in texts[first:last]])
        text = np.searchsorted(offsets, begins, side="right")
        term = SpanHash(data).spans(begins, ends) >> np.uint64(64 - TERM_BITS)
        pairs = np.unique((text << TERM_BITS) | term.astype(np.int64))
        owners.append(first + (pairs >> TERM_BITS))
        terms.append(pairs & ((1 << TERM_BITS) - 1))
    return np.concatenate(owners), np.concatenate(terms)


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum of products of vectors over pairs``, over the terms in use."""

    slots: np.ndarray  # for each hashed term its row in weights and vectors, or -1
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        text, term = terms_of(texts)
        row = self.slots[term]
        text, row = text[row >= 0], row[row >= 0]
        total = lambda values: np.bincount(text, values, minlength=len(texts))
        logit = self.bias + total(self.weights[row])
        for factor in self.vectors.T:
            logit += (total(factor[row]) ** 2 - total(factor[row] ** 2)) / 2
        return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def telling_terms(text: np.ndarray, term: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """The terms that say something about toxicity, alone or next to another one.

    Alone: the share of texts with the term differs between the classes. In pairs: how often two terms come together, beyond
    how common each of them is, differs between the classes; both may be equally common in the two. Pairs are sought
    among terms in at least 10 toxic texts and one in 50 of them, as rarer ones show nothing in a sample. What counts as a difference grows
    with the sample, as the slightest ones can be told from chance in a large one; pairs have to differ more, as there are so many.
    """
    size, toxic = 1 << TERM_BITS, labels == 1
    texts = np.array([toxic.sum(), (~toxic).sum()])
    shares = np.array([np.bincount(term[toxic[text] == kind], minlength=size) for kind in (True, False)]) / texts[:, None]
    pooled = texts @ shares / len(labels)
    alone = significance(shares[0] - shares[1], pooled * (1 - pooled) * (1 / texts).sum()) > 24 + len(labels) / 200
    common = np.flatnonzero(shares[0] >= max(0.02, 10 / texts[0]))
    column = np.full(size, -1)
    column[common] = np.arange(len(common))
    used = column[term] >= 0
    text, column = text[used], column[term[used]]
    least = 200 + len(labels) / 200
    for first in range(0, len(common), PAIRS):
        bound, variance = zip(*(covariance(text, column, np.flatnonzero(toxic == kind), first, len(common)) for kind in (True, False)))
        pairs = significance(bound[0] - bound[1], variance[0] + variance[1])
        pairs[np.arange(len(pairs)), first + np.arange(len(pairs))] = 0
        alone[common[first : first + PAIRS][pairs.max(axis=1) > least]] = True
    return np.flatnonzero(alone)


def significance(difference: np.ndarray, variance: np.ndarray) -> np.ndarray:
    return np.divide(difference**2, variance, out=np.zeros_like(difference), where=variance > 1e-9)


def covariance(text: np.ndarray, column: np.ndarray, chosen: np.ndarray, first: int, columns: int) -> tuple[np.ndarray, np.ndarray]:
    """How ``PAIRS`` terms from ``first`` on come together with all terms in the ``chosen`` texts, and the variance of that."""
    both = np.zeros((min(PAIRS, columns - first), columns), dtype=np.float32)
    share = np.zeros(columns, dtype=np.float32)
    row = np.full(max(int(text.max(initial=0)), int(chosen.max(initial=0))) + 1, -1)
    for at in range(0, len(chosen), 1024):
        own = chosen[at : at + 1024]
        row[:] = -1
        row[own] = np.arange(len(own))
        used = row[text] >= 0
        rows = np.zeros((len(own), columns), dtype=np.float32)
        rows[row[text[used]], column[used]] = 1
        both += rows[:, first : first + PAIRS].T @ rows
        share += rows.sum(axis=0)
    both /= len(chosen)
    a, b = share[first : first + PAIRS, None] / len(chosen), share[None, :] / len(chosen)
    bound = both - a * b
    squares = both * ((1 - a) * (1 - b)) ** 2 + (a - both) * ((1 - a) * b) ** 2 + (b - both) * (a * (1 - b)) ** 2 + (1 - a - b + both) * (a * b) ** 2
    return bound, (squares - bound**2) / len(chosen)


def fit(text: np.ndarray, term: np.ndarray, labels: np.ndarray, factors: int = 4, epochs: int = 30, seed: int = 7) -> FactorizationMachine:
    """Fit a machine to the terms of labelled texts by Adam on the logistic loss.

    Every fifth text is held back, and the bias is set where the scores of these divide best at 0.5.
    With one class only, every score is the smoothed share of toxic texts.
    """
    n, positives = len(labels), int(labels.sum())
    prior = (positives + 0.5) / (n + 1) if n else 0.0
    bias = float(np.log(max(prior, 1e-6) / (1 - prior))) if prior < 1 else 30.0
    slots = np.full(1 << TERM_BITS, -1, dtype=np.int64)
    chosen = telling_terms(text, term, labels) if 0 < positives < n else np.zeros(0, dtype=np.int64)
    slots[chosen] = np.arange(len(chosen))
    x = np.zeros((n, len(chosen)), dtype=np.float32)
    used = slots[term] >= 0
    x[text[used], slots[term][used]] = 1
    rng = np.random.default_rng(seed)
    held = np.arange(n) % 5 == 4
    values = [np.array([bias]), np.zeros(len(chosen)), rng.normal(0, 0.05, (len(chosen), factors))]
    if not len(chosen):
        return FactorizationMachine(slots, bias, values[1], values[2])
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(np.flatnonzero(~held))
        for at in range(0, len(order), 256):
            rows = x[order[at : at + 256]]
            b, w, v = values
            mixed = rows @ v
            logit = b[0] + logits(rows, w, v)
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[order[at : at + 256]]) / len(rows)
            slopes = [np.array([error.sum()]), rows.T @ error + 1e-5 * w, rows.T @ (error[:, None] * mixed) - v * (rows.T @ error)[:, None] + 1e-4 * v]
            step += 1
            for value, slope, (mean, square) in zip(values, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                value -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine(slots, -best_cut(logits(x[held], *values[1:]), labels[held], -values[0][0]), values[1], values[2])


def logits(x: np.ndarray, weights: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return x @ weights + ((x @ vectors) ** 2).sum(axis=1) / 2 - x @ (vectors**2).sum(axis=1) / 2


def best_cut(values: np.ndarray, labels: np.ndarray, otherwise: float) -> float:
    """The cut between values that gives the best F1 for label 1 above it; ``otherwise`` if either label is rare."""
    if min(labels.sum(), (1 - labels).sum()) < 10:
        return otherwise
    order = np.argsort(-values, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + labels.sum())
    f1[:-1][values[order][1:] == values[order][:-1]] = 0
    last = int(f1.argmax())
    return float(values[order][last : last + 2].mean())


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> FactorizationMachine:
    """Learn from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``, 0 or 1).

    Of the labelled documents, at most ``most`` are used, chosen by a hash of their id; rows with a null in either
    column are left out, and an id with several labels has the largest.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    @F.pandas_udf("array<int>")
    def terms(texts: pd.Series) -> pd.Series:
        text, term = terms_of([bytes(t) for t in texts])
        return pd.Series(np.split(term.astype(np.int32), np.searchsorted(text, np.arange(1, len(texts)))))

    ready_for_python(docs.sparkSession)
    # The chosen ids are few enough to be sent to the texts.
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = rows.select("doc_id", F.xxhash64("text").alias("text_hash"), "toxic", terms("text").alias("terms")).toArrow()
    rows = rows.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")])
    labels = rows.column("toxic").to_numpy().astype(np.int64)
    lists = rows.column("terms").combine_chunks()
    ids = rows.column("doc_id").to_numpy()
    first = np.append(True, ids[1:] != ids[:-1])[: len(ids)]  # of texts that share an id, one counts
    owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
    term = lists.flatten().to_numpy().astype(np.int64)
    kept = first[owner]
    return fit((np.cumsum(first) - 1)[owner[kept]], term[kept], labels[first])


def toxicity_column(text: Column, machine: FactorizationMachine) -> Column:
    """Score of a text from 0 to 1. Null, empty and wordless texts get the score of a text without known terms."""
    ready_for_python(SparkSession.active())
    shared = SparkSession.active().sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores([bytes(t) for t in texts]))

    return score(F.coalesce(text.cast("binary"), F.lit(b"")))
