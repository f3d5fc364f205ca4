"""Periodic stretches of words, found at the points of a harmonic grid.

A run repeats a block of `period` words at least twice.  Comparing each multiple of a period with the word one period
later meets every run of that period, and all periods together take n log n comparisons.  Where two such words agree,
the common stretch is measured forwards and backwards:

* Only suffixes at positions of a difference cover are sorted: of any two positions, some equal shift below 31 leads to
  two sampled ones.
* A query compares words up to that shift, and then takes the least common prefix between the two sampled suffixes in
  sorted order from a sparse table.

Documents of similar length are searched together, parted by words that equal no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import chain, compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from reelgraph.llm.repeated_text import portions

#: Every difference modulo 31 occurs once between two of these numbers.
COVER = np.array([1, 5, 11, 24, 25, 27])
CYCLE = 31
#: The number of the cover from which each difference starts.
STARTS = np.zeros(CYCLE, np.int64)
STARTS[(COVER[None, :] - COVER[:, None]) % CYCLE] = COVER[:, None]
#: Place of each remainder in the cover.
PLACES = np.zeros(CYCLE, np.int64)
PLACES[COVER] = np.arange(len(COVER))

RESULT = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _sample_index(at: np.ndarray) -> np.ndarray:
    return at // CYCLE * len(COVER) + PLACES[at % CYCLE]


def _split(rank: np.ndarray, key: np.ndarray, tied: np.ndarray) -> np.ndarray:
    """Order suffixes of equal rank by `key`, in place; a rank is the place of the first suffix that has it."""
    order = tied[np.lexsort((key[tied], rank[tied]))]
    old, key = rank[order], key[order]
    group = np.append(True, old[1:] != old[:-1])
    part = group | np.append(True, key[1:] != key[:-1])
    place = np.arange(len(order))
    rank[order] = old + np.maximum.accumulate(np.where(part, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
    return order[~(part & np.append(part[1:], True))]


class CommonPrefixes:
    """Lengths of common prefixes of suffixes of `ids`, whose last number must occur only once."""

    def __init__(self, ids: np.ndarray) -> None:
        self.ids = ids
        at = np.arange(0, len(ids), CYCLE)[:, None] + COVER
        at = at.ravel()[:np.searchsorted(at.ravel(), len(ids))]
        padded = np.append(ids, np.full(CYCLE, -1, ids.dtype))
        rank, tied = np.zeros(len(at), np.int64), np.arange(len(at))
        for k in range(CYCLE):
            if not len(tied):
                break
            tied = _split(rank, padded[at + k], tied)
        levels, step = [rank.copy()], len(COVER)
        while len(tied):
            tied = _split(rank, np.append(rank[step:], np.full(min(step, len(rank)), -1)), tied)
            levels.append(rank.copy())
            step *= 2
        self.rank = rank
        self.least = [self._neighbours(at, padded, levels)]
        while 2 << len(self.least) <= 2 * len(at):
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _neighbours(self, at: np.ndarray, padded: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common prefix of each sampled suffix and the one before it in sorted order."""
        order = np.argsort(self.rank)
        one, two = order[:-1].copy(), order[1:].copy()
        length = np.zeros(len(one), np.int64)
        for k in reversed(range(len(levels))):
            rank = np.append(levels[k], [-1, -2])
            same = np.flatnonzero(rank[np.minimum(one, len(at))] == rank[np.minimum(two, len(at) + 1)])
            one[same] += len(COVER) << k
            two[same] += len(COVER) << k
            length[same] += CYCLE << k
        open_ = np.arange(len(length))
        first, second = at[order[:-1]], at[order[1:]]
        while len(open_):
            open_ = open_[padded[first[open_] + length[open_]] == padded[second[open_] + length[open_]]]
            length[open_] += 1
        return np.append(0, length)

    def of(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """How many words agree from positions `one` and `two` on; the positions of a pair differ."""
        shift = (STARTS[(two - one) % CYCLE] - one) % CYCLE
        length = np.zeros(len(one), np.int64)
        open_, synchronised = np.arange(len(one)), []
        for k in range(CYCLE):
            here = shift[open_] == k
            synchronised.append(open_[here])
            open_ = open_[~here]
            open_ = open_[self.ids[one[open_] + k] == self.ids[two[open_] + k]]
            length[open_] += 1
            if not len(open_):
                break
        there = np.concatenate(synchronised)
        a = self.rank[_sample_index(one[there] + shift[there])]
        b = self.rank[_sample_index(two[there] + shift[there])]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            table = self.least[k]
            length[there[at]] += np.minimum(table[low[at]], table[high[at] - (1 << k)])
        return length


class Runs:
    """Collects the runs of a sequence that starts and ends with numbers which occur only once."""

    def __init__(self, ids: np.ndarray, least: int) -> None:
        self.ids, self.least = ids, least
        self.found = [np.zeros((3, 0), np.int64)]

    @cached_property
    def forwards(self) -> CommonPrefixes:
        return CommonPrefixes(self.ids)

    @cached_property
    def backwards(self) -> CommonPrefixes:
        return CommonPrefixes(self.ids[::-1].copy())

    def measure(self, at: np.ndarray, period: np.ndarray) -> None:
        """Keep the runs around grid points whose word returns one period later."""
        if self.least > 2:  # then every run agrees in two neighbouring words at least
            ids = self.ids
            more = (ids[at - 1] == ids[at - 1 + period]) | (ids[at + 1] == ids[at + 1 + period])
            at, period = at[more], period[more]
        if len(at):
            start = at - self.backwards.of(len(self.ids) - at - period, len(self.ids) - at)
            length = at + self.forwards.of(at, at + period) - start + period
            good = length >= np.maximum(self.least, 2 * period)
            self.found.append(np.unique(np.stack([start[good], length[good], period[good]]), axis=1))

    def search(self, longest: int, at_once: int = 1 << 18) -> np.ndarray:
        """(start, length, period) of all runs in texts of at most `longest` words, sorted by start and period."""
        ids, hits, periods, waiting = self.ids, [], [], 0
        for period in range(1, longest // 2 + 1):
            hit = np.flatnonzero(ids[:-period:period] == ids[period::period])
            if len(hit):
                hits.append(hit * period)
                periods.append(np.full(len(hit), period))
                waiting += len(hit)
            if waiting > at_once:
                self.measure(np.concatenate(hits), np.concatenate(periods))
                hits, periods, waiting = [], [], 0
        if hits:
            self.measure(np.concatenate(hits), np.concatenate(periods))
        start, length, period = np.concatenate(self.found, axis=1)
        # Multiples of a run's period give the same stretch of words.
        order = np.lexsort((period, length, start))
        start, length, period = start[order], length[order], period[order]
        new = np.append(True, (start[1:] != start[:-1]) | (length[1:] != length[:-1]))[:len(start)]
        found = np.stack([start[new], length[new], period[new]])
        return found[:, np.lexsort((found[2], found[0]))]


class Numbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def runs_of(texts: list[list[bytes]], least: int) -> list[tuple[list[dict[str, int]], bytes]]:
    """Runs and remaining words of each text."""
    sizes = np.array([len(words) for words in texts], np.int64)
    numbers = Numbers()
    ids = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
    begin = np.cumsum(sizes) - sizes + 1 + np.arange(len(texts))
    parted = np.empty(len(ids) + len(texts) + 1, np.int64)
    marks = np.append(0, begin + sizes)
    parted[marks] = len(numbers) + np.arange(len(marks))
    inside = np.ones(len(parted), bool)
    inside[marks] = False
    parted[inside] = ids
    start, length, period = Runs(parted, least).search(int(sizes.max(initial=0)))
    dropped = np.cumsum(np.bincount(start + period, minlength=len(parted) + 1) - np.bincount(start + length, minlength=len(parted) + 1)) > 0
    edges = np.searchsorted(start, np.append(begin, len(parted)))
    out = []
    for k, words in enumerate(texts):
        own = range(edges[k], edges[k + 1])
        if own:
            words = compress(words, (~dropped[begin[k]:begin[k] + sizes[k]]).tolist())
        out.append(([{"start": int(start[r] - begin[k]), "length": int(length[r]), "period": int(period[r])} for r in own], b" ".join(words)))
    return out


def find_runs(docs: DataFrame, least: int = 12, words_at_once: int = 200_000) -> DataFrame:
    """One row, by the columns of `RESULT`, for every row of `docs` (doc_id, text; other columns are ignored).

    `runs` holds every stretch of at least `least` words that repeats a block of `period` words twice or more and can't
    be extended, by its first word's number from 0, its number of words and its smallest period.  `collapsed` joins the
    words by spaces without those that repeat the first block of a run.  Words are parted by ASCII white space.  Null
    and blank texts have no runs and an empty `collapsed`; ids may be null or repeated.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            texts = [(text or "").encode("utf-8", "surrogatepass").split() for text in batch["text"]]
            order = sorted(range(len(texts)), key=lambda k: len(texts[k]))
            part = np.cumsum([len(texts[k]) for k in order]) // words_at_once
            found: list = [None] * len(texts)
            for p in np.unique(part):
                chosen = [order[k] for k in np.flatnonzero(part == p)]
                for k, result in zip(chosen, runs_of([texts[k] for k in chosen], least)):
                    found[k] = result
            yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": [runs for runs, _ in found],
                                "collapsed": [left.decode("utf-8", "surrogatepass") for _, left in found]})

    return docs.select("doc_id", "text").mapInPandas(run, RESULT)
