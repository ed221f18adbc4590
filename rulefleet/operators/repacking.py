"""The packing of an ordered catalog after each change of a log, updates and removals included.

A full next-fit repack after every change costs changes times items.  Here
neighbouring items form blocks, and a table tells what any fill before a block
leads to (``packing.fill_table``).  The items of a block lie at the leaves of a
tree of such tables, so that a change makes new ones along one path only.  Each
block replays its own changes and gives its table after each.

Then the log is cut into slices, which replay at the same time.  Each takes every
block's last table before it and those that changed since, and goes through the
blocks in order with the fill that each starts from.  A change alters that fill
for the blocks behind it only until the new packing meets the old one again, so
just the revisions at which a block's table or fill changes are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulefleet.operators.packing import MUST_OPEN, FillTables
from rulefleet.operators.ranking import row_positions
from rulefleet.session import ship_package

# Items per block, a power of two.
BLOCK = 64
SLICE = 20_000

# The revision of all that was there before the first one that is replayed.
_BEFORE = -1

_TABLE = "n_items long, n_bytes long, reach array<long>, opens array<long>, fills array<long>"


def _replay(node: np.ndarray, revision: np.ndarray, n_items: np.ndarray, tables: FillTables,
            levels: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, FillTables]:
    """The tables of nodes some levels up the tree, after every revision that changes them.

    Takes and gives tables by node and revision; each is in use until its node's next one.
    """
    for _ in range(levels):
        parent = node >> 1
        order = np.lexsort((revision, parent))
        above, at = parent[order], revision[order]
        # Changes of both children in one revision make one new table.
        last = np.append((above[1:] != above[:-1]) | (at[1:] != at[:-1]), True)[:len(order)]
        above, at = above[last], at[last]
        children = []
        for side in (0, 1):
            # Tables are numbered by node and revision, so the latest has the highest number.
            latest = np.maximum.accumulate(np.where(node[order] & 1 == side, order, -1))[last]
            own = (latest >= 0) & (node[latest] == 2 * above + side)
            children.append(np.where(own, latest, len(node)))
        counts = np.append(n_items, 0)
        node, revision, n_items = above, at, counts[children[0]] + counts[children[1]]
        tables = tables.joined(*children)
    return node, revision, n_items, tables


def _replay_blocks(limit: int, block: int):
    """Each block's table after every revision that changes it, from rows sorted by both."""

    def replayed(known: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        rows = np.concatenate([known, rows])
        number, revision, place, size, entries = rows[np.lexsort((rows[:, 1], rows[:, 2], rows[:, 0]))].T
        there = entries > 0
        number, revision, n_items, tables = _replay(
            number * block + place, revision, there.astype(np.int64), FillTables.of_items(size, there, limit),
            block.bit_length() - 1)
        lists = [pa.ListArray.from_arrays(pa.array(tables.offsets[:-1], pa.int32()), pa.array(c, pa.int64()))
                 for c in (tables.reach, tables.opens, tables.fills)]
        columns = [*map(pa.array, (number, revision, n_items, tables.n_bytes[:-1])), *lists]
        found = pa.RecordBatch.from_arrays(
            columns, ["block", "revision", "n_items", "n_bytes", "reach", "opens", "fills"])
        return found.filter(pa.array(revision != _BEFORE))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last block's items as they are so far, and rows of a revision that may go on.
        known = rest = np.zeros((0, 5), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.column_stack([c.to_numpy() for c in batch.columns])])
            if not len(rows):
                continue
            goes_on = (rows[:, :2] == rows[-1, :2]).all(axis=1)
            rest, rows = rows[goes_on], rows[~goes_on]
            if len(rows):
                yield replayed(known, rows)
            rows = np.concatenate([known, rows])
            rows = rows[rows[:, 0] == rest[0, 0]][::-1]
            known = rows[np.unique(rows[:, 2], return_index=True)[1]]
            known[:, 1] = _BEFORE
        if len(rest):
            yield replayed(known, rest)

    return run


def _replay_slice(limit: int):
    """Items, bytes and shards after each revision of a slice."""

    def run(rows: pa.Table) -> pa.Table:
        start = rows["slice_start"][0].as_py()
        rows = rows.sort_by([("block", "ascending"), ("revision", "ascending")])
        block, revision, n_items, n_bytes = (
            rows[c].to_numpy() for c in ("block", "revision", "n_items", "n_bytes"))
        lengths = pc.list_value_length(rows["reach"]).to_numpy()
        tables = FillTables(limit, np.append(n_bytes, 0), np.concatenate([[0], np.cumsum(lengths), [lengths.sum()]]),
                            *[pc.list_flatten(rows[c]).to_numpy() for c in ("reach", "opens", "fills")])
        revisions, at = np.unique(np.where(revision < start, _BEFORE, revision), return_inverse=True)
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        totals = np.zeros((3, len(revisions)), dtype=np.int64)
        for total, column in zip(totals, (n_items, n_bytes)):
            change = np.diff(column, prepend=0)
            change[starts] = column[starts]
            np.add.at(total, at, change)
        # The fill that a block starts from, and the revisions from which it does.
        since, fill = np.array([0]), np.array([MUST_OPEN])
        for first, end in zip(starts, np.append(starts[1:], len(block))):
            steps = np.union1d(since, at[first:end])
            table = first + np.searchsorted(at[first:end], steps, side="right") - 1
            opened, after = tables.packed_from(np.where(table < first, len(block), table),
                                               fill[np.searchsorted(since, steps, side="right") - 1])
            totals[2, steps] += np.diff(opened, prepend=0)
            changed = np.append(True, after[1:] != after[:-1])
            since, fill = steps[changed], after[changed]
        items, size, shards = totals.cumsum(axis=1)
        found = pa.table({"revision": revisions, "n_items": items, "total_bytes": size,
                          "shard_count": shards, "before": np.append(0, shards[:-1])})
        return found.filter(pa.array(revisions != _BEFORE))

    return run


def packing_history(changes: DataFrame, limit: int, block: int = BLOCK, slice_size: int = SLICE) -> DataFrame:
    """Number of items, bytes and shards after each revision of a catalog.

    ``changes`` has ``revision`` (from 1), ``item`` (its value gives the order),
    ``bytes`` and ``entries``, both by how much they change.  An item is in the
    catalog while it has entries.  Every revision needs a row, if only with
    zeros.  Adds ``before``, the shard count before the revision.
    The result is what packing the whole catalog anew after each revision gives.
    """
    spark = changes.sparkSession
    ship_package(spark)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = row_positions(changes.select("item").distinct(), [F.col("item").asc()], "number") \
        .select("item", (F.col("number") - 1).alias("number"))
    placed = changes.join(places, "item").groupBy("revision", "number").agg(
        F.sum("bytes").alias("bytes"), F.sum("entries").alias("entries")) \
        .withColumn("block", F.expr(f"number div {block}")).withColumn("place", F.col("number") % block)
    so_far = Window.partitionBy("block", "place").orderBy("revision")
    tables = placed.repartition(tasks, "block").select(
        "block", "revision", "place", F.sum("bytes").over(so_far).alias("bytes"),
        F.sum("entries").over(so_far).alias("entries")).sortWithinPartitions("block", "revision") \
        .mapInArrow(_replay_blocks(limit, block), f"block long, revision long, {_TABLE}") \
        .checkpoint()
    last = tables.agg(F.max("revision")).first()[0] or 0
    length = min(slice_size, -(-(last + 1) // tasks))
    # A table goes to every slice in which it is in use, if only before the slice's first revision.
    until = F.coalesce(F.lead("revision").over(Window.partitionBy("block").orderBy("revision")), F.lit(last))
    sliced = tables.withColumn("until", until).withColumn("slice", F.explode(F.sequence(
        F.expr(f"revision div {length}"), F.expr(f"until div {length}")))) \
        .withColumn("slice_start", F.col("slice") * length).drop("until")
    return sliced.groupBy("slice").applyInArrow(
        _replay_slice(limit), "revision long, n_items long, total_bytes long, shard_count long, before long")
