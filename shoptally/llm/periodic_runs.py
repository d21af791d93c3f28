"""Stretches of a text that repeat a piece over and over, found word by word.

A run is a stretch of words with smallest period ``q``: words ``q`` apart are
the same, no neighbouring word goes on so, and the stretch holds two periods
and ``SHORTEST`` words at least.

Each word is compared with its earlier occurrences.  Those at distance ``q``
from it lie on the diagonal of lag ``q``: as long as word after word matches,
the diagonal's length grows, and where it ends, a long one is a run.  A run
has at least ``CONTEXT`` matches in a row, so an occurrence counts only with
the ``CONTEXT - 1`` words before it; in ordinary prose hardly any is left.

A text made of few words, such as a table's rules, has far more occurrences
than words.  Such texts take another exact way, whose time depends on their
length alone (``runs_by_extension``).
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shoptally.llm.shipping import ship_package
from shoptally.llm.texts import SPACE, Part, parts, runs as spans, shingles, span_hashes

SHORTEST = 12
CONTEXT = SHORTEST // 2  # a run of period q has max(q, SHORTEST - q) matches at least
_BYTES = np.arange(1, 257, dtype=np.uint64)
_PAIRS = 1 << 20
RUNS = "array<struct<start: long, length: long, period: long>>"


def _smallest(found: np.ndarray) -> np.ndarray:
    """Runs (start, length, period) by start and period; of those on the same words only the smallest period."""
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    first = np.ones(len(found), bool)
    first[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[first]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def runs_by_diagonals(places: list[int], contexts: list[int]) -> np.ndarray:
    """Runs of one text, from the words whose context (they and the words before) occurs more than once.

    ``places`` are the words' ascending numbers, ``contexts`` the same value for the same context.
    """
    seen: dict[int, list[int]] = defaultdict(list)
    active: dict[int, int] = {}  # matches in a row on the diagonal of each lag
    found = []

    def ended(last: int) -> None:
        for lag, matches in active.items():
            if matches >= max(lag, SHORTEST - lag):
                found.append((last + 1 - matches - lag, matches + lag, lag))

    last = -2
    for place, context in zip(places, contexts):
        if place != last + 1:
            ended(last)
            active = {}
        grown = {place - before: active.pop(place - before, CONTEXT - 1) + 1 for before in seen[context]}
        ended(last)
        active, last = grown, place
        seen[context].append(place)
    ended(last)
    return _smallest(np.array(found, np.int64).reshape(-1, 3))


def _matches(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, back: bool) -> np.ndarray:
    """How many words match in a row from ``left`` and ``right`` on, or before them."""
    length = np.zeros(len(left), np.int64)
    for k in reversed(range(len(names))):
        size = 1 << k
        a, b = (left - length - size, right - length - size) if back else (left + length, right + length)
        inside = (a >= 0) & (b < len(names[k]))
        length[inside] += size * (names[k][a[inside]] == names[k][b[inside]])
    return length


def runs_by_extension(words: np.ndarray) -> np.ndarray:
    """Runs of one text in time that depends on its number ``n`` of words alone, about ``n log(n)**2``.

    A run of period ``q`` covers two neighbouring multiples of ``q``: for every ``q``, matches are extended from
    all of them to both sides.  Stretches of 1, 2, 4 ... words have names, equal for equal stretches.
    """
    names = [np.unique(words, return_inverse=True)[1].astype(np.int64)]
    while 2 << len(names) - 1 <= len(words):
        size = 1 << len(names) - 1
        both = names[-1][:-size] * len(words) + names[-1][size:]
        names.append(np.unique(both, return_inverse=True)[1].astype(np.int64))

    found, first = [np.zeros((0, 3), np.int64)], 1
    while 2 * first <= len(words):
        last = first + max(1, _PAIRS * first // len(words))  # so many periods at once that memory stays bounded
        periods = np.arange(first, min(last, len(words) // 2 + 1))
        counts = (len(words) - 1) // periods
        period = np.repeat(periods, counts)
        left = (np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)) * period
        same = names[0][left] == names[0][left + period]
        left, period = left[same], period[same]
        before = _matches(names, left, left + period, back=True)
        length = before + _matches(names, left, left + period, back=False) + period
        some = length >= np.maximum(SHORTEST, 2 * period)
        found.append(np.unique(np.stack([left - before, length, period], axis=1)[some], axis=0))
        first = last
    return _smallest(np.concatenate(found))


def part_runs(words: np.ndarray, firsts: np.ndarray, most_matches: int) -> list[np.ndarray]:
    """Runs of each row of a part, whose words are ``firsts[i]`` to ``firsts[i + 1]``."""
    rows = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    found = [np.zeros((0, 3), np.int64)] * (len(firsts) - 1)
    if len(words) < SHORTEST:
        return found
    places = np.flatnonzero(rows[CONTEXT - 1:] == rows[:len(rows) - CONTEXT + 1])  # contexts within one row
    contexts = shingles(words, CONTEXT)[places] + rows[places].astype(np.uint64)
    _, inverse, counts = np.unique(contexts, return_inverse=True, return_counts=True)
    again = counts[inverse] > 1
    places, contexts, earlier = places[again] + CONTEXT - 1, inverse[again], (counts[inverse[again]] - 1) / 2
    for row in np.unique(rows[places]).tolist():
        a, b = np.searchsorted(places, firsts[row:row + 2])
        if earlier[a:b].sum() > most_matches * (firsts[row + 1] - firsts[row]):
            found[row] = runs_by_extension(words[firsts[row]:firsts[row + 1]])
        else:
            found[row] = runs_by_diagonals((places[a:b] - firsts[row]).tolist(), contexts[a:b].tolist())
    return found


def _joined(part: Part, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray, n_rows: int) -> pa.Array:
    """The given words of each row, joined by single spaces."""
    lengths = ends - starts
    lengths[:-1] += rows[1:] == rows[:-1]  # the space after each word but a row's last
    begins = np.cumsum(lengths) - lengths
    source = np.arange(int(lengths.sum())) + np.repeat(starts - begins, lengths)
    text = np.where(source < np.repeat(ends, lengths), part.data[np.minimum(source, len(part.data) - 1)], 32)
    offsets = np.append(begins, len(text))[np.searchsorted(rows, np.arange(n_rows + 1))]
    return pa.LargeStringArray.from_buffers(n_rows, pa.py_buffer(offsets.astype(np.int64)),
                                            pa.py_buffer(text.astype(np.uint8))).cast(pa.string())


def _found(batches, most_matches: int):
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        for part in parts(batch.column(1)):
            starts, ends, firsts = spans(~SPACE[part.data], part.bounds)
            found = part_runs(span_hashes(part.data, starts, ends, _BYTES), firsts, most_matches)
            change = np.zeros(len(starts) + 1, np.int64)
            for first, some in zip(firsts.tolist(), found):
                np.add.at(change, first + some[:, 0] + some[:, 2], 1)
                np.add.at(change, first + some[:, 0] + some[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            rows = np.repeat(np.arange(len(found)), np.diff(firsts))
            flat = np.concatenate(found)
            lists = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(x) for x in flat.T.copy()], fields=list(kind)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(part.first, part.last - part.first), lists,
                 _joined(part, starts[kept], ends[kept], rows[kept], len(found))],
                [batch.schema.names[0], "runs", "collapsed"])


def periodic_runs(docs: DataFrame, most_matches: int = 16) -> DataFrame:
    """The runs of every whole text, and the text with each run cut to its first period.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, repeated
    rows and null ids stay as they are.  Words are divided by ASCII white space
    and compare by every character.  Null, empty and short texts have no runs.

    Returns ``doc_id``; ``runs``, an array of (``start``, ``length``,
    ``period``) in words, numbered from 0, by start and then period; and
    ``collapsed``, the words that no run holds after its first period, joined
    by single spaces.

    Texts with more than ``most_matches`` earlier occurrences per word are
    searched by extension, with the same result.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        lambda x: _found(x, most_matches), f"doc_id {kind}, runs {RUNS}, collapsed string")
