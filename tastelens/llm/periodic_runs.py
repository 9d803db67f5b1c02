"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words in which each word equals the one a period later, repeated often
enough, that no neighbouring word extends. For every period, the words at its multiples form a
grid: a run of four periods covers four grid points in a row, so only places where four of them
agree are looked at closely. Grids thin out as periods grow, which keeps the work near the length
of the text times its logarithm.

From such a place, the run reaches as far as the suffixes that begin there and one period later
have a common beginning, forwards and backwards. These lengths come from an index of sampled
suffixes: positions whose remainders form a difference cover. Any two positions meet the sample
together within a few words, which are compared directly; between sampled suffixes, the common
length is the least one among their neighbours in sorted order, from a table of minima.

Null and empty texts have no runs. Texts may be of any length. Rows with equal ids are treated
each on their own, and a table without rows gives none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .words import blocks, map_arrow

#: A run has at least so many words, and so many periods.
RUN_WORDS, RUN_PERIODS = 6, 4
#: Remainders modulo 13 whose differences are all numbers below 13.
COVER, MODULUS = np.array([0, 1, 3, 9]), 13
GRID_POINTS = 1 << 20

_in_cover = np.isin(np.arange(2 * MODULUS) % MODULUS, COVER)
#: Words from positions with two given remainders until both are sampled.
_TO_SAMPLE = np.array([[next(d for d in range(MODULUS) if _in_cover[a + d] and _in_cover[b + d])
                        for b in range(MODULUS)] for a in range(MODULUS)])
_RANK_IN_COVER = np.searchsorted(COVER, np.arange(MODULUS))


class CommonBeginnings:
    """Lengths of the common beginnings of suffixes of a list of numbers.

    The last number must occur nowhere else, so that no two suffixes are equal.
    """

    def __init__(self, values: np.ndarray):
        self.values = values
        size = len(values)
        places = (np.arange(0, size, MODULUS)[:, None] + COVER).ravel()
        self.places = places = places[places < size]
        padded = np.append(values, np.full(MODULUS, -1))
        order = np.lexsort([padded[places + i] for i in reversed(range(MODULUS))])
        new = np.zeros(len(places), bool)
        for i in range(MODULUS):
            column = padded[places[order] + i]
            new[1:] |= column[1:] != column[:-1]
        # Ranks by the first 13, 26, 52, ... numbers, until all suffixes differ; 0 is the end.
        levels, step = [], len(COVER)
        while True:
            ranks = np.zeros(len(places) + 1, np.int64)
            ranks[order] = np.cumsum(new) + 1
            levels.append(ranks)
            if new[1:].all():
                break
            after = ranks[np.minimum(np.arange(len(places)) + step, len(places))]
            order = np.lexsort([after, ranks[:-1]])
            new[1:] = (np.diff(ranks[order]) != 0) | (np.diff(after[order]) != 0)
            step *= 2
        self.ranks = levels[-1][:-1] - 1
        self.minima = [self._neighbours(order, levels)]
        while 2 ** len(self.minima) < len(places):
            half, least = 2 ** (len(self.minima) - 1), self.minima[-1]
            self.minima.append(np.minimum(least[:-half], least[half:]))

    def _neighbours(self, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common lengths of sampled suffixes that are next to each other in sorted order."""
        a, b = order[:-1], order[1:]
        common = np.zeros(len(a), np.int64)
        end = len(self.places)
        for i in reversed(range(len(levels))):
            same = (levels[i][a] == levels[i][b]) & (a < end) & (b < end)
            step = len(COVER) << i
            a, b = (np.where(same, np.minimum(x + step, end), x) for x in (a, b))
            common += same * (MODULUS << i)
        return common + self._compared(self.places[order[:-1]] + common,
                                       self.places[order[1:]] + common, MODULUS)

    def _compared(self, a: np.ndarray, b: np.ndarray, most: int | np.ndarray) -> np.ndarray:
        """Common lengths up to ``most``, by comparing the numbers."""
        common, last = np.zeros(len(a), np.int64), len(self.values) - 1
        for i in range(np.max(most, initial=0)):
            same = self.values[np.minimum(a + i, last)] == self.values[np.minimum(b + i, last)]
            common += same & (common == i) & (i < most)
        return common

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common lengths of the suffixes at positions ``a`` and ``b``, which differ."""
        near = _TO_SAMPLE[a % MODULUS, b % MODULUS]
        common = self._compared(a, b, near)
        far = np.flatnonzero(common == near)
        ranks = [self.ranks[(x := p[far] + near[far]) // MODULUS * len(COVER)
                            + _RANK_IN_COVER[x % MODULUS]] for p in (a, b)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        for i in np.unique(level).tolist():
            at = level == i
            least = np.minimum(self.minima[i][low[at]], self.minima[i][high[at] - 2 ** i])
            common[far[at]] += least
        return common


def repeated_places(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods at which four words, each one period after the last, are equal."""
    size = len(words)
    longest = size // RUN_PERIODS
    if not longest:
        return
    sizes = (size - 1) // np.arange(1, longest + 1) - (RUN_PERIODS - 2)
    ends = np.cumsum(sizes)
    low = 0
    while low < longest:  # all periods at once, unless the text is long
        done = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, done + GRID_POINTS, "right")))
        part = sizes[low:high]
        periods = np.repeat(np.arange(low + 1, high + 1), part)
        places = (np.arange(len(periods)) - np.repeat(ends[low:high] - part - done, part)) * periods
        for i in range(RUN_PERIODS - 1):
            same = words[places + i * periods] == words[places + (i + 1) * periods]
            places, periods = places[same], periods[same]
        if len(places):
            yield places, periods
        low = high


def find_runs(texts: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The runs of each text as rows of start, length and period, in that order.

    A text is an array of numbers from 0 that stand for its words.
    """
    found = [list(repeated_places(words)) for words in texts]
    runs = [np.zeros((0, 3), np.int64)] * len(texts)
    some = [i for i, places in enumerate(found) if places]
    if not some:
        return runs
    # All texts with such places share an index, each between numbers of its own.
    marks = iter(range(max(int(texts[i].max()) for i in some) + 1, 1 << 62))
    parts = [np.array([next(marks)])]
    for i in some:
        parts += [texts[i], np.array([next(marks)])]
    begins = np.cumsum([1] + [len(texts[i]) + 1 for i in some])
    places = np.concatenate([p + begin for i, begin in zip(some, begins) for p, _ in found[i]])
    periods = np.concatenate([q for i in some for _, q in found[i]])
    own = _stretches(np.concatenate(parts), places, periods)
    own = own[own[:, 1] >= np.maximum(RUN_WORDS, RUN_PERIODS * own[:, 2])]
    # A run also repeats with the multiples of its period; the smallest one comes first.
    own = np.unique(own, axis=0)
    new = np.ones(len(own), bool)
    new[1:] = (own[1:, :2] != own[:-1, :2]).any(axis=1)
    own = own[new]
    own = own[np.lexsort([own[:, 2], own[:, 0]])]
    ends = np.searchsorted(own[:, 0], begins)
    for i, begin, low, high in zip(some, begins, ends, ends[1:]):
        runs[i] = own[low:high] - [begin, 0, 0]
    return runs


def _stretches(words: np.ndarray, places: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Rows of start, length and period of the stretches that repeat at the given places."""
    forwards, backwards = CommonBeginnings(words), CommonBeginnings(words[::-1])
    found, last = [], len(words) - 1
    for turn in range(4):
        # Of places one period apart, the first one often lies in the same run as the others.
        # Where that has failed several times, all are looked at.
        first = np.ones(len(places), bool)
        if turn < 3:
            first[1:] = places[1:] != places[:-1] + periods[1:]
        a, period = places[first], periods[first]
        after = forwards.lengths(a, a + period)
        start = a - backwards.lengths(last - a + 1, last - a - period + 1)
        found.append(np.stack([start, a + period + after - start, period], axis=1))
        covered = (a + after)[np.cumsum(first) - 1]
        rest = ~first & (places >= covered)
        places, periods = places[rest], periods[rest]
        if not len(places):
            break
    return np.concatenate(found)


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that a run holds after its first period."""
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()]


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``runs``, ``strongest`` and ``collapsed``.

    ``runs`` lists (start, length, period), counted in words, by start and period. ``strongest``
    is the run with the most periods, of equal ones the first with the smallest period, or null.
    ``collapsed`` is the text with each run cut down to its first period, its words joined by
    single spaces. Words are separated by ASCII white space.
    """
    run_type = "struct<start:long,length:long,period:long>"
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), *T.StructType.fromDDL(
        f"runs array<{run_type}>, strongest {run_type}, collapsed string")])
    fields = ("start", "length", "period")

    def run(batch: pa.RecordBatch) -> Iterator[dict]:
        texts = batch.column(1).to_pylist()
        for a, b in blocks(texts):
            words = [(t or "").encode().split() for t in texts[a:b]]
            known: dict[bytes, int] = {}
            numbers = [np.array([known.setdefault(w, len(known)) for w in own], np.int64)
                       for own in words]
            found = find_runs(numbers)
            runs = [own.tolist() for own in found]
            best = [max(own, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
                    for own in runs]
            kept = [without_repeats(w, r) if len(r) else w
                    for w, r in zip(words, found, strict=True)]
            yield {"id": batch.column(0).slice(a, b - a),
                   "runs": [[dict(zip(fields, r)) for r in own] for own in runs],
                   "strongest": [r and dict(zip(fields, r)) for r in best],
                   "collapsed": [b" ".join(w).decode() for w in kept]}

    return map_arrow(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")),
                     schema, run).withColumnRenamed("id", id_col)
