"""Finding known passages in texts: folding, an index of character q-grams, and banded alignment.

Texts are folded to their letters and digits (A-Z in lower case, other bytes of UTF-8 as they are), so
line breaks, spacing and punctuation never hide a passage. Of a character that is repeated very often, such as a row of
zeros, only the first ``MOST_EQUAL`` count, or each of its places would match each one of another row. Known passages are either cut into
overlapping windows of at most ``window`` characters, each found as a whole (:func:`find_windows`), or kept
in one piece, of which every excerpt of a given length is found (:func:`find_excerpts`).
"""

from __future__ import annotations

import numpy as np

from tillroll.llm.rolling import SpanHash, blocks

BLOCK = 1 << 18
FILTER_BITS = 22
CANDIDATES = 4096
MOST_EQUAL = 16
FOLD = np.zeros(256, dtype=np.uint8)
for _byte in range(256):
    if _byte >= 128 or chr(_byte).isalnum():
        FOLD[_byte] = ord(chr(_byte).lower()) if _byte < 128 else _byte


class Folded:
    """The letters and digits of texts laid end to end, and where each stood."""

    def __init__(self, texts: list[bytes]):
        data = FOLD[np.frombuffer(b"".join(texts), dtype=np.uint8)]
        self.begins = np.cumsum([0, *map(len, texts)])
        at = np.flatnonzero(data)
        new = np.diff(data[at], prepend=0) != 0
        firsts = np.searchsorted(at, self.begins)
        new[firsts[firsts < len(at)]] = True
        row = np.flatnonzero(new)
        self.at = at[np.arange(len(at)) - np.repeat(row, np.diff(row, append=len(at))) < MOST_EQUAL]
        self.chars = data[self.at]
        self.offsets = np.searchsorted(self.at, self.begins)

    def original(self, text: int, begin: int, end: int) -> tuple[int, int]:
        """The byte span of a text behind a span of folded characters."""
        return int(self.at[begin] - self.begins[text]), int(self.at[end - 1] + 1 - self.begins[text])


def folded_blocks(texts: list[bytes]):
    """The texts in runs of bounded size: the number of the first text, and the run."""
    for first, last in blocks(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)), BLOCK):
        yield first, Folded(texts[first:last])


class PassageIndex:
    """Windows of known passages and where each of their q-grams occurs. Without ``window`` a passage is one window."""

    def __init__(self, passages: list[bytes], q: int, window: int | None, error_rate: float):
        self.q = q
        self.patterns: list[np.ndarray] = []
        owner, offset = [], []
        for i, passage in enumerate(passages):
            chars = Folded([passage]).chars
            if len(chars) < q:
                continue
            starts = {*range(0, len(chars) - window, window // 2), max(0, len(chars) - window)} if window else {0}
            for start in sorted(starts):
                self.patterns.append(chars[start : start + window] if window else chars)
                owner.append(i)
                offset.append(start)
        self.owner = np.array(owner, dtype=np.int64)
        self.offset = np.array(offset, dtype=np.int64)
        self.length = np.array([len(p) for p in self.patterns], dtype=np.int64)
        self.budget = (self.length * error_rate).astype(np.int64)
        self.begins = np.cumsum(self.length) - self.length
        self.chars = np.concatenate([*self.patterns, np.zeros(1, dtype=np.uint8)])
        grams = [SpanHash(p).every(q) for p in self.patterns]
        self.set_grams(
            np.concatenate(grams) if grams else np.zeros(0, dtype=np.uint64),
            np.repeat(np.arange(len(grams)), [len(g) for g in grams]),
            np.concatenate([np.arange(len(g)) for g in grams]) if grams else np.zeros(0, dtype=np.int64),
        )

    def set_grams(self, grams: np.ndarray, window: np.ndarray, position: np.ndarray) -> None:
        order = np.argsort(grams, kind="stable")
        self.grams, self.gram_window, self.gram_position = grams[order], window[order], position[order]
        self._maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        self._maybe[self.grams >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, texts: Folded) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every q-gram that a text shares with a window: text, window, where the window would begin, and place in the window."""
        hashes = SpanHash(texts.chars).every(self.q)
        at = np.flatnonzero(self._maybe[hashes >> np.uint64(64 - FILTER_BITS)])
        left, right = (np.searchsorted(self.grams, hashes[at], side=s) for s in ("left", "right"))
        text = np.searchsorted(texts.offsets, at, side="right") - 1
        inside = (right > left) & (at + self.q <= texts.offsets[text + 1])
        at, left, text, count = at[inside], left[inside], text[inside], (right - left)[inside]
        gram = np.repeat(left, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        position = self.gram_position[gram]
        return np.repeat(text, count), self.gram_window[gram], np.repeat(at, count) - position, position


def align(texts: Folded, index: PassageIndex, text: np.ndarray, window: np.ndarray, start: np.ndarray, slack: int, part: tuple[np.ndarray, np.ndarray] | None = None):
    """Align windows to texts near the given starts: edits, begin and end (folded characters) of the best place.

    The alignment may leave the diagonal through ``start`` by up to ``slack`` characters. With ``part``, offsets and
    lengths, only these parts of the windows are aligned. All candidates go through the rows of their tables together.
    """
    edit = np.int64(1) << 20  # costs count edits in the high bits and carry the begin in the low ones
    shifts = np.arange(-slack, slack + 1)
    low, high = texts.offsets[text][:, None], texts.offsets[text + 1][:, None]
    costs = np.broadcast_to(shifts + slack, (len(text), len(shifts))).astype(np.int64)
    steps = edit * np.arange(len(shifts))
    best, ends = np.full(len(text), edit * (1 << 30)), np.zeros(len(text), dtype=np.int64)
    offsets, lengths = part or (0, index.length[window])
    first = index.begins[window] + offsets
    for i in range(int(lengths.max(initial=0))):
        place = start[:, None] + shifts + i
        within = (place >= low) & (place < high)
        same = within & (texts.chars[np.where(within, place, 0)] == index.chars[np.minimum(first + i, len(index.chars) - 1)][:, None])
        moved = costs + np.where(same, 0, edit)
        moved[:, :-1] = np.minimum(moved[:, :-1], costs[:, 1:] + edit)
        costs = np.minimum.accumulate(moved - steps, axis=1) + steps
        done = np.flatnonzero(lengths == i + 1)
        if len(done):
            shift = costs[done].argmin(axis=1)
            best[done] = costs[done, shift]
            ends[done] = start[done] + i + 1 + shift - slack
    begins = np.maximum(start + best % edit - slack, low[:, 0])
    return best // edit, begins, np.minimum(ends, high[:, 0])


def find_windows(texts: Folded, index: PassageIndex, least: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """Windows aligned within their edit budgets: text, window, begin, end (bytes of the text), edits.

    A window is aligned where a band of diagonals has at least ``least`` (by window) of its q-grams. Bands are
    twice as wide as an alignment within budget can spread, and overlap by half, so one holds all of it.
    """
    text, window, start, _ = index.hits(texts)
    if not len(text):
        return []
    stride = int(index.budget.max()) + 1
    first = start.min()
    band = (start - first) // stride + 1
    bands, windows = int(band.max()) + 1, len(index.patterns)
    keys = (text * bands + band) * windows + window
    keys, counts = np.unique(np.concatenate([keys, keys - windows]), return_counts=True)
    keys = keys[counts >= least[keys % windows]]
    window, band, text = keys % windows, keys // windows % bands, keys // windows // bands
    found = []
    for some in np.split(np.arange(len(keys)), range(CANDIDATES, len(keys), CANDIDATES)):
        edits, begins, ends = align(texts, index, text[some], window[some], first + band[some] * stride, 2 * stride)
        for i in np.flatnonzero((edits <= index.budget[window[some]]) & (ends > begins)):
            found.append((int(text[some][i]), int(window[some][i]), *texts.original(text[some][i], begins[i], ends[i]), int(edits[i])))
    return found


def find_excerpts(texts: Folded, index: PassageIndex, size: int, error_rate: float) -> list[tuple[int, int, int, int, int]]:
    """Excerpts of ``size`` characters, from anywhere in a passage, with few edits: text, window, begin, end (bytes of the text), edits.

    ``index`` has passages in one piece; shorter ones are found as a whole. Each excerpt that shares enough q-grams
    with a band of diagonals (see :func:`find_windows`) is aligned. Of excerpts that begin side by side, those
    that no neighbour beats are returned, so letters beyond the end of a copy aren't taken for edits.
    """
    text, window, start, position = index.hits(texts)
    if not len(text):
        return []
    sizes = np.minimum(index.length, size)
    budget = (sizes * error_rate).astype(np.int64)
    grams = sizes - index.q + 1
    least = np.maximum(grams - budget * index.q, 1)
    stride = int(budget.max()) + 1
    first = start.min()
    band = (start - first) // stride + 1
    bands, windows = int(band.max()) + 1, len(index.length)
    keys = (text * bands + band) * windows + window
    keys, own, counts = np.unique(np.concatenate([keys, keys - windows]), return_inverse=True, return_counts=True)
    enough = counts >= least[keys % windows]
    own, position = own[enough[own]], np.tile(position, 2)[enough[own]]
    own, keys = (np.cumsum(enough) - 1)[own], keys[enough]
    window, band, text = keys % windows, keys // windows % bands, keys // windows // bands
    # Excerpts of a candidate begin from where they end in its first q-gram to where they begin with its last one.
    width = int(index.length.max()) + 1
    places = np.sort(own * width + position)
    edges = np.searchsorted(places, np.arange(len(keys) + 1) * width)
    last = index.length[window] - sizes[window]
    low = np.clip(places[edges[:-1]] % width - grams[window] + 1, 0, last)
    count = np.minimum(places[edges[1:] - 1] % width, last) - low + 1
    own = np.repeat(np.arange(len(keys)), count)
    offset = np.arange(len(own)) - np.repeat(np.cumsum(count) - count - low, count)
    shared = np.searchsorted(places, own * width + offset + grams[window[own]]) - np.searchsorted(places, own * width + offset)
    own, offset = own[shared >= least[window[own]]], offset[shared >= least[window[own]]]
    parts = [np.zeros((3, 0), dtype=np.int64)]
    for some in np.split(np.arange(len(own)), range(CANDIDATES, len(own), CANDIDATES)):
        at, begin = own[some], offset[some]
        parts.append(np.array(align(texts, index, text[at], window[at], first + band[at] * stride + begin, 2 * stride, (begin, sizes[window[at]]))))
    edits, begins, ends = np.concatenate(parts, axis=1)
    beside = (np.diff(own) == 0) & (np.diff(offset) == 1)
    beaten = np.append(beside & (edits[1:] < edits[:-1]), False) | np.append(False, beside & (edits[:-1] < edits[1:]))
    found = np.flatnonzero((edits <= budget[window[own]]) & (ends > begins) & ~beaten[: len(own)])
    return [(int(text[own[i]]), int(window[own[i]]), *texts.original(text[own[i]], begins[i], ends[i]), int(edits[i])) for i in found]
