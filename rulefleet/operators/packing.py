"""Size-bounded packing of ordered items into shards (next-fit), exact and distributed.

Next-fit is sequential within a scope: an item joins the current shard if the
shard's size plus its own stays within the limit, otherwise it opens a new
shard; an item above the limit sits alone (``oversize``) and the next item
opens a new shard.  Grouping a whole scope into one task would not survive a
scope that holds a large share of all items, so the work is split instead:

1. Items are range-partitioned on ``(scope, position, key)`` and sorted within
   partitions; a partition holds consecutive runs ("segments") of one or more
   scopes.  The sorted table is checkpointed, so both passes below read it.
2. Only a partition's first and last segment can go on in another partition.
   For the first, the fill it starts from isn't known yet, but all that fill
   decides is which item opens the first new shard.  One backward pass over the
   sizes tells, for every such item, how many shards follow and how full the
   last one gets.  One task reads these tables, two per partition however many
   scopes there are, in order and one at a time; only where each partition
   starts from, a few numbers, reaches the driver.
3. A second pass emits every item with its shard number, rank and running
   size, each first segment starting from its now known fill and offsets.

Python only loops over integer sizes inside ``mapInPandas``; payload columns
should be dropped before packing and joined back afterwards if needed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulefleet.session import checkpoint_root, ship_package

# Fill value meaning "the next item must open a new shard": before the first
# item of a scope and after an oversize item.
MUST_OPEN = -1

_SUMMARY_SCHEMA = T.StructType([
    T.StructField("pid", T.IntegerType()), T.StructField("seg", T.IntegerType()),
    T.StructField("scope_repr", T.StringType()),
    T.StructField("n_items", T.LongType()), T.StructField("n_bytes", T.LongType()),
    T.StructField("reach", T.ArrayType(T.LongType())),
    T.StructField("opens", T.ArrayType(T.LongType())),
    T.StructField("fills", T.ArrayType(T.LongType())),
])


def next_fit(sizes: np.ndarray, limit: int, fill: int = MUST_OPEN):
    """Pack ``sizes`` in order starting from ``fill``.

    Returns ``(opened, oversize, final_fill)``: per item whether it opened a
    new shard and whether it is oversize, and the fill after the last item.
    """
    n = len(sizes)
    opened = np.zeros(n, dtype=bool)
    over = np.zeros(n, dtype=bool)
    f = int(fill)
    for i in range(n):
        s = int(sizes[i])
        if s > limit:
            opened[i] = True
            over[i] = True
            f = MUST_OPEN
        elif f < 0 or f + s > limit:
            opened[i] = True
            f = s
        else:
            f += s
    return opened, over, f


def fill_table(sizes: np.ndarray, limit: int):
    """What packing ``sizes`` gives for each item that could open the first new shard.

    Returns ``(reach, opens, fills)`` over the leading items that one shard
    can hold, and the one after them: the bytes up to and including the item,
    and the shards opened and final fill if the first new shard opens at it.
    """
    ends = np.cumsum(sizes)
    starts = ends - sizes
    n = len(sizes)
    # An item above the limit always opens a shard, and so does the one after it.
    following = np.where(sizes > limit, np.arange(1, n + 1),
                         np.searchsorted(ends, starts + limit, side="right")).tolist()
    opens = [0] * (n + 1)
    fills = [MUST_OPEN] * (n + 1)
    last = np.where(sizes > limit, MUST_OPEN, ends[-1:].sum() - starts).tolist()
    for i in range(n - 1, -1, -1):
        j = following[i]
        opens[i] = opens[j] + 1
        fills[i] = last[i] if j == n else fills[j]
    leading = min(n, int(np.searchsorted(ends, limit, side="right")) + 1)
    return _shortened(ends[:leading].tolist(), opens, fills, limit)


def _shortened(reach: list, opens: list, fills: list, limit: int) -> tuple[list, list, list]:
    """A fill table with one entry for each run of equal results, and none that no fill leads to."""
    out: tuple[list, list, list] = ([], [], [])
    before = None
    for at, o, f in zip(reach, opens, fills):
        at = min(at, limit + 1)  # no fill leaves room for more than the limit
        if at == before:
            continue  # an empty item opens a shard only as the first of all
        if before is not None and out[1][-1] == o and out[2][-1] == f:
            out[0][-1] = at
        else:
            out[0].append(at)
            out[1].append(o)
            out[2].append(f)
        before = at
    return out


@dataclass
class FillTables:
    """Bytes and fill tables of many segments, the tables one after another.

    The last segment always is one of no items.
    """

    limit: int
    n_bytes: np.ndarray
    offsets: np.ndarray
    reach: np.ndarray
    opens: np.ndarray
    fills: np.ndarray

    @classmethod
    def of_items(cls, sizes: np.ndarray, present: np.ndarray, limit: int) -> FillTables:
        """A segment for each single item, without it where it isn't present."""
        there = sizes[present]
        return cls(limit, np.append(np.where(present, sizes, 0), 0),
                   np.concatenate([[0], np.cumsum(present), [len(there)]]),
                   np.minimum(there, limit + 1), np.ones_like(there), np.where(there > limit, MUST_OPEN, there))

    def _entries(self, which: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of some tables stand, and for each which of these tables it is from."""
        owner = np.repeat(np.arange(len(which)), counts)
        return np.arange(len(owner)) + (self.offsets[which] - np.cumsum(counts) + counts)[owner], owner

    @cached_property
    def _keys(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.n_bytes)), np.diff(self.offsets)) * (self.limit + 2) + self.reach

    def packed_from(self, which: np.ndarray, fill: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shards opened and final fill of each segment ``which[i]`` that starts from ``fill[i]``."""
        if not len(self.reach):
            return np.zeros_like(fill), fill
        room = np.searchsorted(self._keys, which * (self.limit + 2) + self.limit - fill, side="right")
        opener = np.where(fill == MUST_OPEN, self.offsets[which], room)
        taken_in = opener == self.offsets[which + 1]
        opener = np.minimum(opener, len(self.reach) - 1)
        return (np.where(taken_in, 0, self.opens[opener]),
                np.where(taken_in, fill + self.n_bytes[which], self.fills[opener]))

    def joined(self, first: np.ndarray, second: np.ndarray) -> FillTables:
        """Each segment ``first[i]`` with ``second[i]`` behind it, and one of no items.

        Packing both takes no look at their items, so a tree of segments that
        are joined two by two is kept up to date by joining along one path.
        """
        none = len(self.n_bytes) - 1
        first, second = np.append(first, none), np.append(second, none)
        lengths = np.diff(self.offsets)
        at, owner = self._entries(first, lengths[first])
        more_opens, fills = self.packed_from(second[owner], self.fills[at])
        # A fill that takes in the whole first segment goes on into the second.
        goes_on = lengths[first] == 0
        filled = np.flatnonzero(~goes_on)
        goes_on[filled] = self.reach[self.offsets[first[filled] + 1] - 1] <= self.limit
        more, more_owner = self._entries(second, np.where(goes_on, lengths[second], 0))
        order = np.argsort(np.concatenate([owner, more_owner]), kind="stable")
        columns = [np.concatenate(pair)[order] for pair in (
            (owner, more_owner),
            (self.reach[at], np.minimum(self.n_bytes[first[more_owner]] + self.reach[more], self.limit + 1)),
            (self.opens[at] + more_opens, self.opens[more]), (fills, self.fills[more]))]
        # As in ``_shortened``: of equal reaches the first counts, of equal results the last.
        differs = lambda *of: np.any([c[1:] != c[:-1] for c in of], axis=0)
        if len(order):
            keep = np.append(True, differs(columns[0], columns[1]))
            columns = [c[keep] for c in columns]
            keep = np.append(differs(columns[0], columns[2], columns[3]), True)
            columns = [c[keep] for c in columns]
        ends = np.cumsum(np.bincount(columns[0], minlength=len(first)))
        return FillTables(self.limit, self.n_bytes[first] + self.n_bytes[second], np.append(0, ends), *columns[1:])


def joined(first: tuple, second: tuple, limit: int) -> tuple:
    """Bytes and fill table of two consecutive segments, each given as bytes and fill table."""
    both = FillTables(limit, np.array([first[0], second[0], 0]),
                      np.cumsum([0, len(first[1]), len(second[1]), 0]),
                      *[np.array([*a, *b], dtype=np.int64) for a, b in zip(first[1:], second[1:])])
    whole = both.joined(np.array([0]), np.array([1]))
    return int(whole.n_bytes[0]), whole.reach.tolist(), whole.opens.tolist(), whole.fills.tolist()


def packed_from(fill: int, limit: int, n_bytes: int, reach, opens, fills) -> tuple[int, int]:
    """Shards opened and final fill of a segment that starts from ``fill``."""
    first = 0 if fill == MUST_OPEN else bisect_right(reach, limit - fill)
    return (0, fill + n_bytes) if first == len(reach) else (opens[first], fills[first])


def _scope_repr(v) -> str:
    return "\x00null" if v is None or (isinstance(v, float) and np.isnan(v)) else repr(v)


def _segments(batches: Iterator[pd.DataFrame], scope: str):
    """Yield ``(seg_index, scope_repr, frame)`` pieces of a sorted partition."""
    seg = -1
    last = object()
    for pdf in batches:
        if pdf.empty:
            continue
        reprs = pdf[scope].map(_scope_repr)
        change = reprs.ne(reprs.shift())
        starts = list(np.flatnonzero(change.to_numpy())) + [len(pdf)]
        for a, b in zip(starts[:-1], starts[1:]):
            r = reprs.iat[a]
            if r != last:
                seg += 1
                last = r
            yield seg, r, pdf.iloc[a:b]


def pack_next_fit(items: DataFrame, limit: int, scope: str = "scope",
                  position: str = "position", key: str = "key", size: str = "size",
                  num_partitions: int | None = None) -> DataFrame:
    """Pack ``items`` next-fit per ``scope`` in ``(position, key)`` order.

    Adds ``shard`` (from 0 per scope), ``oversize``, ``opened`` (the item
    opened its shard), ``item_rank`` (1-based order in the scope) and
    ``cum_size`` (sizes of the scope's items so far, this one included).  A
    null size counts as 0.
    """
    spark = items.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    prepared = items.withColumn(size, F.coalesce(F.col(size), F.lit(0)).cast("bigint"))
    ordered = (prepared.repartitionByRange(n_parts, F.col(scope).asc_nulls_first(),
                                           F.col(position).asc_nulls_first(),
                                           F.col(key).asc_nulls_first())
               .sortWithinPartitions(F.col(scope).asc_nulls_first(),
                                     F.col(position).asc_nulls_first(),
                                     F.col(key).asc_nulls_first())
               .withColumn("_pid", F.spark_partition_id()))
    ordered = ordered.checkpoint(eager=True)
    in_fields = list(ordered.schema.fields)

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def row():
            all_sizes = np.concatenate(sizes)
            return (pid, seg, scope_repr, len(all_sizes), int(all_sizes.sum()),
                    *fill_table(all_sizes, limit))

        seg, rows, sizes = None, [], []
        for number, r, pdf in _segments(batches, scope):
            if seg is not None and number != seg:
                if seg == 0:
                    rows.append(row())
                sizes = []
            pid, seg, scope_repr = int(pdf["_pid"].iat[0]), number, r
            sizes.append(pdf[size].to_numpy(dtype=np.int64))
        if sizes:
            rows.append(row())
        yield pd.DataFrame(rows, columns=[f.name for f in _SUMMARY_SCHEMA.fields])

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Where each partition's first segment starts: fill, and the scope's items, bytes and shards."""
        current, state = None, None
        for pdf in batches:
            starts = []
            for row in pdf.itertuples():
                if row.scope_repr != current:
                    current, state = row.scope_repr, (MUST_OPEN, 0, 0, 0)
                if row.seg == 0:
                    starts.append((row.pid, *state))
                fill, items_before, bytes_before, opens_before = state
                opened, fill = packed_from(fill, limit, row.n_bytes, row.reach, row.opens, row.fills)
                state = (fill, items_before + row.n_items, bytes_before + row.n_bytes, opens_before + opened)
            yield pd.DataFrame(starts, columns=["pid", "fill", "items", "bytes", "opened"])

    # Partitions are numbered in the order of their items.
    first_state = {row[0]: row[1:] for row in ordered.mapInPandas(summarize, _SUMMARY_SCHEMA)
                   .repartition(1).sortWithinPartitions("pid", "seg")
                   .mapInPandas(chain, "pid int, fill long, items long, bytes long, opened long").collect()}

    out_schema = T.StructType([f for f in in_fields if f.name != "_pid"] + [
        T.StructField("shard", T.LongType()), T.StructField("oversize", T.BooleanType()),
        T.StructField("opened", T.BooleanType()), T.StructField("item_rank", T.LongType()),
        T.StructField("cum_size", T.LongType())])
    names = [f.name for f in in_fields if f.name != "_pid"]

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = {}
        for seg, _, pdf in _segments(batches, scope):
            pid = int(pdf["_pid"].iat[0])
            st = state.get(seg)
            if st is None:
                st = list(first_state[pid]) if seg == 0 else [MUST_OPEN, 0, 0, 0]
                state = {seg: st}
            sizes = pdf[size].to_numpy(dtype=np.int64)
            opened, over, f = next_fit(sizes, limit, st[0])
            shard = st[3] + np.cumsum(opened) - 1
            rank = st[1] + np.arange(1, len(sizes) + 1)
            cum = st[2] + np.cumsum(sizes)
            out = pdf[names].copy()
            out["shard"] = shard.astype(np.int64)
            out["oversize"] = over
            out["opened"] = opened
            out["item_rank"] = rank.astype(np.int64)
            out["cum_size"] = cum.astype(np.int64)
            st[0] = f
            st[1] += len(sizes)
            st[2] += int(sizes.sum())
            st[3] += int(opened.sum())
            yield out

    return ordered.mapInPandas(emit, out_schema)
