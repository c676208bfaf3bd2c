"""Finding license texts in documents.

Of the character q-grams of each template, winnowing keeps the smallest of every few neighbours. These
fingerprints form an inverted index. A document that shares one is aligned with the template around it, and
the parts that align within a few edits say how much of the license stands where. Of licenses that
share much of their text, the one that fits a place best is reported.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.alignment import PassageIndex, find_windows, folded_blocks
from tillroll.llm.license_templates import TEMPLATES
from tillroll.llm.rolling import sliding_min
from tillroll.llm.storage import ready_for_python

Q = 8
WINNOW = 6
WINDOW = 100
ERROR_RATE = 0.06
FOUND = "array<struct<license:string,coverage:double,begin:int,end:int,edits:int>>"


def winnowed(index: PassageIndex) -> PassageIndex:
    """Keep only the q-grams that are the smallest of ``WINNOW`` neighbours (of all, in a window with fewer)."""
    order = np.lexsort((index.gram_position, index.gram_window))
    grams, window, position = index.grams[order], index.gram_window[order], index.gram_position[order]
    kept = np.zeros(len(grams), dtype=bool)
    for own in np.split(np.arange(len(grams)), np.flatnonzero(np.diff(window)) + 1):
        least = sliding_min(grams[own], min(WINNOW, len(own)))
        kept[own] = np.isin(grams[own], least)
    index.set_grams(grams[kept], window[kept], position[kept])
    return index


@lru_cache(maxsize=1)
def _index(templates: tuple[bytes, ...]) -> PassageIndex:
    return winnowed(PassageIndex(list(templates), Q, WINDOW, ERROR_RATE))


def covered(pieces: list[tuple[int, int]]) -> int:
    """Length of the union of spans."""
    total, at = 0, 0
    for begin, end in sorted(pieces):
        total += max(0, end - max(begin, at))
        at = max(at, end)
    return total


def places(parts: list[tuple[int, int, int, int]], letters: int):
    """The found parts (window, begin, end, edits) of one template, apart for each place where it stands.

    A new place begins where the windows start over, or after a gap of more than twice the template's length.
    """
    own: list[tuple[int, int, int, int]] = []
    reach = 0
    for part in sorted(parts, key=lambda p: (p[1], p[0])):
        window, begin, end, _ = part
        if own and begin >= reach and (window <= own[-1][0] or begin - reach > 2 * letters):
            yield own
            own = []
        own.append(part)
        reach = max(reach, end)
    yield own


def has_numbers(text: bytes, pattern: bytes) -> bool:
    """Whether all digits of a pattern stand in a text, in their order. They tell the versions of a license apart."""
    digits = iter(re.findall(rb"\d", text))
    return all(digit in digits for digit in re.findall(rb"\d", pattern))


def best_of_each_place(matches: list[dict]) -> list[dict]:
    """Of matches that mostly share their place, the one that fits best: most letters found, fewest missing or edited."""
    kept: list[dict] = []
    for match in sorted(matches, key=lambda m: (m["edits"] + m["missing"] - m["letters"], m["begin"], m["license"])):
        size = match["end"] - match["begin"]
        if all(2 * (min(match["end"], k["end"]) - max(match["begin"], k["begin"])) <= min(size, k["end"] - k["begin"]) for k in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: m["begin"])


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.5) -> DataFrame:
    """License texts in ``docs`` (``doc_id``, ``text``).

    ``templates`` has the texts of each license. Letters and digits are compared, with up to 6 edits in 100, but
    the numbers of a template must be the same, so a version without a template is not taken for another one.
    Returns ``doc_id``, ``license``, ``coverage`` (the share of the template that is found, ``least`` at least), ``begin``
    and ``end`` (bytes of the text, from the first to the last part found) and ``edits``, one row for each
    place, for the template that fits it best. Null and empty texts have none; repeated documents have the same.
    """
    names = [name for name, texts in templates.items() for _ in texts]
    passages = tuple(text.encode() for texts in templates.values() for text in texts)

    @F.pandas_udf(FOUND)
    def licenses(texts: pd.Series) -> pd.Series:
        index, found = _index(passages), [[] for _ in range(len(texts))]
        sizes = np.zeros(len(passages), dtype=np.int64)
        np.maximum.at(sizes, index.owner, index.offset + index.length)
        patterns = [p.tobytes() for p in index.patterns]
        numbered = np.array([re.search(rb"\d", p) is not None for p in patterns], dtype=bool)
        owners_numbered = set(index.owner[numbered].tolist())
        for first, folded in folded_blocks([bytes(t) for t in texts]):
            parts: dict[tuple[int, int], list] = {}
            for text, window, begin, end, edits in find_windows(folded, index, np.ones(len(index.patterns))):
                if not numbered[window] or has_numbers(bytes(texts.iloc[first + text][begin:end]), patterns[window]):
                    parts.setdefault((text, int(index.owner[window])), []).append((window, begin, end, edits))
            matches: dict[int, list[dict]] = {}
            for (text, owner), all_parts in parts.items():
                for own in places(all_parts, int(sizes[owner])):
                    windows = {w for w, *_ in own}
                    letters = covered([(int(index.offset[w]), int(index.offset[w] + index.length[w])) for w in windows])
                    if letters < least * sizes[owner] or (owner in owners_numbered and not any(numbered[w] for w in windows)):
                        continue
                    matches.setdefault(text, []).append({
                        "license": names[owner],
                        "coverage": letters / int(sizes[owner]),
                        "begin": min(b for _, b, _, _ in own),
                        "end": max(e for _, _, e, _ in own),
                        "edits": sum(min(e for v, _, _, e in own if v == w) for w in windows),
                        "letters": letters,
                        "missing": int(sizes[owner]) - letters,
                    })
            for text, own in matches.items():
                found[first + text] = best_of_each_place(own)
        return pd.Series(found)

    ready_for_python(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return docs.select("doc_id", F.inline(licenses(text)))
