"""Exact row positions in a total order, computed without a single-task window.

A window ordered over a whole table (``Window.orderBy`` with no partition, or
a partition that holds a large share of the rows) runs in one task.  Here the
rows are range-partitioned and sorted instead, so every task numbers its own
slice; a partition's offset is the number of rows in the partitions before it,
from a table of one row per partition.  Positions within groups subtract each
group's first position, an aggregation that folds map-side, so a group with
any share of the rows costs no more than the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulefleet.session import checkpoint_root

# monotonically_increasing_id puts the partition index above bit 33.
_PARTITION_SHIFT = 1 << 33


def row_positions(df: DataFrame, order: list[Column], name: str = "position",
                  by: list[str] | None = None) -> DataFrame:
    """Add ``name``: the 1-based row number in ``order`` within each ``by`` group.

    ``order`` must be a total order on the rows (add a unique column to break
    ties), or equal rows get positions in an arbitrary but fixed order.  The
    sorted slices are checkpointed, so partition boundaries and local numbers
    are fixed before offsets are taken from them.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    by = by or []
    keys = [F.col(c).asc_nulls_first() for c in by] + list(order)
    local = F.monotonically_increasing_id() - F.col("_pid").cast("bigint") * F.lit(_PARTITION_SHIFT)
    s = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_local", local)
         .checkpoint(eager=True))
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: a bounded table, safe to broadcast.
    s = s.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_off") + F.col("_local") + F.lit(1))
    if by:
        g = [f"_g{i}" for i in range(len(by))]
        first = s.groupBy(*by).agg(F.min(name).alias("_first")) \
            .select(*[F.col(c).alias(a) for c, a in zip(by, g)], "_first")
        same = [F.col(c).eqNullSafe(F.col(a)) for c, a in zip(by, g)]
        s = s.join(first, same).withColumn(name, F.col(name) - F.col("_first") + F.lit(1)) \
            .drop("_first", *g)
    return s.drop("_pid", "_local", "_off")


def with_neighbour(df: DataFrame, order: list[Column], cols: list[str], names: list[str],
                   offset: int = -1) -> DataFrame:
    """Add ``names``: values of ``cols`` from the row ``offset`` places away in ``order``.

    ``offset=-1`` is the previous row (as ``lag``), ``1`` the next (as
    ``lead``); null where there is none.  Rows are numbered with
    ``row_positions`` and matched by an equi-join on the position, so no task
    sees more than its share of the table.
    """
    pos = row_positions(df, order, "_pos")
    nb = pos.select((F.col("_pos") - F.lit(offset)).alias("_npos"),
                    *[F.col(c).alias(n) for c, n in zip(cols, names)])
    return pos.join(nb, F.col("_pos") == F.col("_npos"), "left").drop("_pos", "_npos")
