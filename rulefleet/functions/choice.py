"""Repeatable uniform draws keyed by row keys.

``rand()`` depends on partitioning and task order, so it cannot give the same
draw on every run.  A draw here is a hash of the seed, the draw's name and the
key: the first 8 hex digits of ``md5('<seed>:<name>:<k1>:<k2>...')`` taken
modulo the number of choices.  It is the same on any partitioning and easy to
reproduce outside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw_index(name: str, keys: Sequence[Column | str], k: int, seed: int = 42) -> Column:
    """Index in ``[0, k)`` drawn uniformly from (seed, name, keys)."""
    cols = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in keys]
    parts = [F.lit(f"{seed}:{name}")] + cols
    digest = F.md5(F.concat_ws(":", *parts))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    known = F.lit(True)
    for c in cols:
        known = known & c.isNotNull()
    # A row with a missing key gets no draw.
    return F.when(known, F.pmod(h, F.lit(k)))


def uniform_choice(name: str, choices: Sequence, keys: Sequence[Column | str],
                   seed: int = 42) -> Column:
    """One of ``choices``, drawn uniformly and repeatably per key."""
    arr = F.array(*[F.lit(v) for v in choices])
    idx = draw_index(name, keys, len(choices), seed)
    return F.when(idx.isNotNull(), F.element_at(arr, (idx + 1).cast("int")))
