"""Packing after each change of a log equals a full repack, updates and removals included."""

import os
import random

import numpy as np
import pytest

from rulefleet.operators.packing import MUST_OPEN, FillTables, next_fit
from rulefleet.operators.repacking import packing_history


def _shards(sizes, limit):
    return int(next_fit(np.array(sizes, dtype=np.int64), limit)[0].sum()) if sizes else 0


def test_every_revision_equals_a_full_repack(spark):
    rnd, entries, log, want, before = random.Random(3), {}, [], [], 0
    for revision in range(1, 700):
        item = f"m{rnd.randrange(60):02d}"
        known = entries.setdefault(item, [])
        if known and rnd.random() < 0.45:
            size, sign = known.pop(rnd.randrange(len(known))), -1
        else:
            # Made-up sizes: empty, small, and one that fills more than a shard.
            size, sign = rnd.choice([0, 7, 30, 45, 130]), 1
            known.append(size)
        log.append((revision, item, sign * size, sign))
        live = [sum(entries[name]) for name in sorted(entries) if entries[name]]
        shards = _shards(live, 100)
        want.append((revision, len(live), sum(live), shards, before))
        before = shards
    changes = spark.createDataFrame(log, "revision long, item string, bytes long, entries long")
    for block, size in ((8, 50), (256, 20_000), (1, 7)):
        assert sorted(map(tuple, packing_history(changes, 100, block, size).collect())) == want
    assert packing_history(changes.limit(0), 100).count() == 0


def _bytes(row):
    texts = [row.alert, row.expr, *(row.labels or {}), *(row.labels or {}).values(),
             *(row.annotations or {}), *(row.annotations or {}).values()]
    return sum(len((t or "").encode()) for t in texts)


def test_many_segments_are_packed_at_once():
    rnd = random.Random(8)
    parts = [np.array([rnd.choice([0, rnd.randint(1, 9), rnd.randint(1, 24)]) for _ in range(2)], dtype=np.int64)
             for _ in range(400)]
    # The second item of every fifth segment is missing.
    there = np.array([[True, n % 5 > 0] for n in range(400)])
    items = FillTables.of_items(np.concatenate(parts), there.ravel(), 20)
    pairs = items.joined(np.arange(0, 800, 2), np.arange(1, 800, 2))
    for fill in range(MUST_OPEN, 21):
        opened, final = pairs.packed_from(np.arange(400), np.full(400, fill))
        for n, sizes in enumerate(parts):
            alone = next_fit(sizes[there[n]], 20, fill)
            assert (opened[n], final[n]) == (alone[0].sum(), alone[2])
