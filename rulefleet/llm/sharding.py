"""Balanced contiguous shards from global prefix sums of byte sizes.

Documents are put in one order, by a hash of their text, so that equal texts
stand together.  Each partition of that order gives its total size; prefix sums
over these totals, one row per partition, tell every task where its rows start,
and each task adds up its own rows from there.  The whole range is cut at equal
targets.  A cut inside a group of equal texts moves to the group's nearer end,
unless that would put the shards out of balance.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefleet.session import checkpoint_root, ship_package

# Share of a shard's target size by which a cut may move to keep equal texts together.
SLACK = 0.005


def prefix_sums(placed: DataFrame, size: str) -> DataFrame:
    """Add ``_before`` and ``_index``: the bytes and rows before each row over all partitions.

    ``placed`` must be checkpointed, with its partition number in ``_part``:
    totals and sums read the same partitions, whose rows keep their order.
    """
    totals = {r[0]: (r[1], r[2]) for r in
              placed.groupBy("_part").agg(F.sum(size), F.count("*")).collect()}
    starts = dict(zip(sorted(totals), accumulate(
        (totals[p] for p in sorted(totals)), lambda a, b: (a[0] + b[0], a[1] + b[1]),
        initial=(0, 0))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = None
        for batch in batches:
            if not batch.num_rows:
                continue
            before, index = place or starts[batch.column("_part")[0].as_py()]
            sizes = batch.column(size).to_numpy()
            ends = before + np.cumsum(sizes)
            place = int(ends[-1]), index + len(sizes)
            yield batch.append_column("_before", pa.array(ends - sizes)) \
                .append_column("_index", pa.array(np.arange(index, place[1])))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.schema)
    return placed.mapInArrow(run, f"{fields}, _before long, _index long")


def _cuts(rows: DataFrame, size: str, group: str, total: int, shards: int,
          slack: float) -> list[int]:
    """The byte position at which each shard but the first starts."""
    target = total / shards
    goals = [target * n for n in range(1, shards)]
    end = F.col("_before") + F.col(size)
    at_goal = [(F.col("_before") < g) & (end >= g) for g in goals]
    split = rows.filter(F.greatest(*at_goal) if len(goals) > 1 else at_goal[0]) \
        .select(group, "_before", end.alias("_end")).collect()
    extents = {r[0]: (r[1], r[2]) for r in
               rows.filter(F.col(group).isin([r[0] for r in split])).groupBy(group)
               .agg(F.min("_before"), F.max(end)).collect()}
    cuts = []
    for goal in goals:
        row = next(r for r in split if r[1] < goal <= r[2])
        nearest = min(extents[row[0]], key=lambda edge: abs(edge - goal))
        cuts.append(nearest if abs(nearest - goal) <= slack * target
                    else min(row[1:], key=lambda edge: abs(edge - goal)))
    return cuts


def shard_by_bytes(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text",
                   slack: float = SLACK) -> DataFrame:
    """Assign every document to one of ``shards`` contiguous shards of near-equal byte size.

    Gives the key, ``size`` (UTF-8 bytes of the text plus one for its end),
    ``text_crc32``, ``shard`` and ``slot``, the row's place in its shard from 0.
    Null texts count as empty; repeated rows each take a slot; an empty table
    gives no rows.  Texts don't travel: only these narrow rows are sorted.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ship_package(spark)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("_key"),
                       (F.octet_length(body) + 1).cast("long").alias("size"),
                       F.crc32(body.cast("binary")).alias("text_crc32"),
                       F.xxhash64(body).alias("_text"))
    order = ["_text", "_key"]
    placed = (rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint())
    rows = prefix_sums(placed, "size")
    total = placed.agg(F.sum("size")).first()[0]
    cuts = _cuts(rows, "size", "_text", total, shards, slack) if total and shards > 1 else []
    shard = sum(((F.col("_before") >= c).cast("int") for c in cuts), F.lit(0))
    rows = rows.withColumn("shard", shard)
    first = dict(rows.groupBy("shard").agg(F.min("_index")).collect())
    starts = F.array(*[F.lit(first.get(n, 0)).cast("long") for n in range(shards)])
    return rows.select(F.col("_key").alias(key), "size", "text_crc32", "shard",
                       (F.col("_index") - starts[F.col("shard")]).alias("slot"))
