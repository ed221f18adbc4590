"""Rule shards: assembling ConfigMaps, sizing them, and shard history over changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefleet.functions.sizes import map_value_bytes, map_value_chars
from rulefleet.operators.packing import pack_next_fit


def build_configmaps(payloads: DataFrame, by: list[str], name: str = "name",
                     key: str = "key", text: str = "text") -> DataFrame:
    """One ConfigMap per group: a data map of key to text, with entry count and sizes.

    Sizes are values only: code points (``size_chars``) and UTF-8 bytes
    (``size_bytes``).  A null text is stored as an empty string.  Group by a
    packed shard to keep each map within the size limit.
    """
    entries = payloads.select(*by, name, F.col(key).cast("string").alias("k"),
                              F.coalesce(F.col(text), F.lit("")).alias("v"))
    cms = entries.groupBy(*by, name).agg(
        F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("data"),
        F.count(F.lit(1)).cast("bigint").alias("n_entries"))
    return cms.withColumn("size_chars", map_value_chars("data")) \
        .withColumn("size_bytes", map_value_bytes("data"))


def shard_history(items: DataFrame, limit: int, scope: str = "scope",
                  position: str = "position", size: str = "size") -> DataFrame:
    """Shard count and total size after each change of an append-only item log.

    Each change appends one item that sorts last in its scope.  Next-fit never
    moves earlier items, so a full repack after revision r equals the packing
    of the first r items: one packing pass gives every revision.  The
    evaluator restarts when the change opened a new shard (the list of volumes
    changed), else it reloads.
    """
    packed = pack_next_fit(items, limit, scope=scope, position=position, key=position,
                           size=size)
    action = (F.when(F.col("item_rank") == 1, "start")
              .when(F.col("opened"), "restart").otherwise("reload"))
    return packed.select(scope, F.col("item_rank").alias("revision"), position,
                         (F.col("shard") + 1).alias("shard_count"),
                         F.col("cum_size").alias("total_bytes"), action.alias("action"))
