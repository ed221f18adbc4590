"""Stretches of text in which a few words repeat over and over.

A run is a stretch of words with period ``q`` (words ``q`` apart are the same)
that holds at least four periods and can't be extended.  Runs are found by
asking where pieces of the text occur again nearby:

- Suffixes are sorted by prefix doubling.  After each doubling the places where
  a block of ``L`` words occurs are one interval of the suffix array.
- For each ``L`` that is a power of two, blocks that start at multiples of
  ``L / 2`` look for their next occurrence within ``L`` words, a range successor
  query on a wavelet tree over the suffix array.  A block and its next place
  start a progression, whose step is a candidate period.  A run of period ``q``
  has a block with ``q <= L < 2 q`` whose step is ``q``, so none is missed.
- Progressions that continue each other are joined and extended word by word.

Texts are handled many at a time, with words numbered apart for each text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rulefleet.session import ship_package

SHORTEST = 6
REPEATS = 4
_FIRST_BLOCK = 4
_WORDS_AT_ONCE = 1 << 16

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


class WaveletTree:
    """Answers which value of a range of an array follows a given one."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
            ones = values >> bit & 1 == 1
            zeros_before = np.concatenate(([0], np.cumsum(~ones)))
            self.levels.append((bit, zeros_before))
            values = np.concatenate((values[~ones], values[ones]))

    def _below(self, low: np.ndarray, high: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values of each range ``[low, high)`` are smaller than the bound."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = bound >> bit & 1 == 1
            count += np.where(one, b - a, 0)
            low = np.where(one, zeros[-1] + low - a, a)
            high = np.where(one, zeros[-1] + high - b, b)
        return count

    def successor(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """The smallest value above ``value`` in each range; -1 if there is none.

        Every ``value`` must be in its range, and ranges must hold no value twice.
        """
        nth = self._below(low, high, value) + 1
        missing = nth >= high - low
        nth, found = np.where(missing, 0, nth), np.zeros(len(low), np.int64)
        for bit, zeros in self.levels:
            a, b = zeros[low], zeros[high]
            one = nth >= b - a
            found |= one.astype(np.int64) << bit
            nth = np.where(one, nth - (b - a), nth)
            low = np.where(one, zeros[-1] + low - a, a)
            high = np.where(one, zeros[-1] + high - b, b)
        return np.where(missing, -1, found)


def repeated_blocks(ids: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that occur more than once, and the suffix array that tells where.

    Gives one column per block of at most ``longest`` words: its place, its
    length, and the interval of the array that holds all its places.
    """
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    rank, slots, keys = np.empty(n, np.int64), np.arange(n), ids[order]
    width, blocks = 1, []
    while True:
        new = np.ones(len(slots), bool)
        new[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(new)
        sizes = np.diff(starts, append=len(slots))
        rank[order[slots]] = np.repeat(slots[starts], sizes)
        sizes = np.repeat(sizes, sizes)
        # Only blocks that occur again can hold a repeat, at this length or at a greater one.
        slots = slots[sizes > 1]
        sizes = sizes[sizes > 1]
        places = order[slots]
        if width >= _FIRST_BLOCK:
            asked = places % (width // 2) == 0
            low = rank[places[asked]]
            blocks.append(np.stack([places[asked], np.full(len(low), width), low, low + sizes[asked]]))
        if not len(slots) or width >= longest:
            return np.concatenate(blocks, axis=1) if blocks else np.empty((4, 0), np.int64), order
        after = places + width
        keys = rank[places] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        turn = np.argsort(keys, kind="stable")
        keys, order[slots] = keys[turn], places[turn]
        width *= 2


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning of two arrays."""
    n, at, step = min(len(a), len(b)), 0, 64
    while at < n:
        differ = np.flatnonzero(a[at:min(at + step, n)] != b[at:min(at + step, n)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, step * 2
    return n


def find_runs(ids: np.ndarray, longest_text: int) -> np.ndarray:
    """All runs of numbered words as sorted rows ``(start, period, length)``."""
    (place, width, low, high), order = repeated_blocks(ids, -(-longest_text // REPEATS))
    if not len(place):
        return np.empty((0, 3), np.int64)
    # The tree holds the intervals that are asked about and leaves the rest out.
    used = np.zeros(len(ids) + 1, np.int64)
    np.add.at(used, low, 1)
    np.add.at(used, high, -1)
    used = np.cumsum(used[:-1]) > 0
    slot = np.concatenate(([0], np.cumsum(used)))
    step = WaveletTree(order[used]).successor(slot[low], slot[high], place) - place
    near = (step > np.where(width == _FIRST_BLOCK, 0, width // 2)) & (step <= width)
    place, width, step = place[near], width[near], step[near]
    turn = np.lexsort((place, step))
    place, width, step = place[turn], width[turn], step[turn]
    first = np.ones(len(place), bool)
    first[1:] = (step[1:] != step[:-1]) | (place[1:] > place[:-1] + width[:-1])
    last = np.concatenate((first[1:], [True])) if len(first) else first
    runs = set()
    for start, period, block, final in zip(place[first].tolist(), step[first].tolist(),
                                           width[first].tolist(), place[last].tolist()):
        end, least = final + period + block, max(SHORTEST, REPEATS * period)
        # A run goes on for less than half a block to either side, or more blocks would be in it.
        if end - start + block >= least:
            start -= _agreeing(ids[:start][::-1], ids[:start + period][::-1])
            end += _agreeing(ids[end:], ids[end - period:])
            if end - start >= least:
                runs.add((start, period, end - start))
    return np.array(sorted(runs), np.int64).reshape(-1, 3)


def _scan(texts: list[list[bytes]]) -> tuple[list[list[dict]], list[bytes]]:
    """Runs of each text and its words without the repeats."""
    numbers, starts = [], [0]
    for words in texts:
        known, base = {}, starts[-1]
        numbers += [known.setdefault(w, base + len(known)) for w in words]
        starts.append(len(numbers))
    found = find_runs(np.array(numbers, np.int64), max(map(len, texts), default=0))
    runs: list[list[dict]] = [[] for _ in texts]
    kept = [b" ".join(words) for words in texts]
    owner = np.searchsorted(starts, found[:, 0], side="right") - 1
    for text, (start, period, length) in zip(owner.tolist(), found.tolist()):
        runs[text].append({"start": start - starts[text], "length": length, "period": period})
    for text in set(owner.tolist()):
        keep = np.ones(len(texts[text]), bool)
        for run in runs[text]:
            keep[run["start"] + run["period"]:run["start"] + run["length"]] = False
        kept[text] = b" ".join([texts[text][i] for i in np.flatnonzero(keep).tolist()])
    return runs, kept


def periodic_runs(text: Column) -> Column:
    """Runs of a text's words: ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and the smallest
    ``period`` in words, by start and period.  ``collapsed`` is the text with
    only the first period of each run, its words joined by one space.  Words
    are what ASCII white space separates.  Null, empty and blank texts have no
    words and no runs.
    """
    kind = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])

    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, runs, kept, group, size = [], [], [], [], 0
            for n, t in enumerate(texts, 1):
                group.append((t.as_py() or "").encode("utf-8", "replace").split())
                size += len(group[-1])
                counts.append(len(group[-1]))
                if size >= _WORDS_AT_ONCE or n == len(texts):
                    more = _scan(group)
                    runs += more[0]
                    kept += more[1]
                    group, size = [], 0
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(runs, pa.list_(_RUN)),
                 pa.array(kept, pa.binary()).cast(pa.string())], fields=list(kind))

    ship_package(SparkSession.active())
    return F.arrow_udf(scan, "struct<n_words: long, runs: array<struct<start: long, length: long, "
                             "period: long>>, collapsed: string>")(text)
