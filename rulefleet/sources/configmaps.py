"""ConfigMap list dumps (``kubectl get configmaps -o json``) as tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_LIST = ("struct<items: array<struct<metadata: struct<name: string, namespace: string>, "
         "data: map<string, string>>>, end: string>")
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_configmap_dumps(dumps: DataFrame, body_col: str = "body") -> DataFrame:
    """Decode each dump body with a fixed schema; adds ``parsed`` and ``bad``.

    A body that is not a valid JSON object as a whole gets ``bad`` true and
    ``reason`` set; it is never an error for the job.  In a valid one, ``data``
    that is no map counts as missing, for that item alone.  JSON escapes of
    non-ASCII text decode to the same strings as raw UTF-8.
    """
    # The parser stops after the first value.  The body is put into an array, before an end mark
    # that it can't contain itself, so text after it can't go unseen.
    mark = F.md5(body_col)
    both = F.from_json(F.concat(F.lit("["), F.col(body_col), F.lit(',{"end":"'), mark, F.lit('"}]')),
                       f"array<{_LIST}>", _STRICT)
    whole = (F.size("_both") == 2) & (F.get("_both", F.lit(1))["end"] == mark) & F.get("_both", F.lit(0)).isNotNull()
    out = dumps.withColumn("_both", both).withColumn("bad", ~F.coalesce(whole, F.lit(False)))
    return out.withColumn("parsed", F.when(~F.col("bad"), F.get("_both", F.lit(0)).dropFields("end"))) \
        .withColumn("reason", F.when(F.col("bad"), F.lit("body is not valid JSON"))).drop("_both")


def read_dump_files(spark: SparkSession, path: str) -> DataFrame:
    """Dumps from a folder of files, one JSON document each, as rows of a dump table.

    The namespace is that of the dump's first item, the time when it was fetched
    that of the file's last change, and the id a hash of the file's path.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return files.select(
        F.xxhash64("_metadata.file_path").alias("dump_id"),
        F.get_json_object("value", "$.items[0].metadata.namespace").alias("namespace"),
        F.col("_metadata.file_modification_time").alias("fetched_ts"), F.col("value").alias("body"))


def shard_items(items: Column, needle: str) -> Column:
    """The items of a parsed dump whose name contains ``needle``, case-sensitively."""
    return F.filter(F.coalesce(items, F.array()), lambda i: F.coalesce(
        i["metadata"]["name"].contains(needle), F.lit(False)))


def configmap_items(dumps: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per dump and element of ``items``, for parsable dumps only.

    Columns: the ``keep`` columns, ``item_pos``, ``name``, ``item_namespace``
    and ``data`` (null when missing or null in the dump).
    """
    keep = keep or ["dump_id", "namespace", "fetched_ts"]
    parsed = parse_configmap_dumps(dumps).filter(~F.col("bad"))
    items = parsed.select(*keep, F.posexplode("parsed.items").alias("item_pos", "item"))
    return items.select(*keep, "item_pos",
                        F.col("item.metadata.name").alias("name"),
                        F.col("item.metadata.namespace").alias("item_namespace"),
                        F.col("item.data").alias("data"))
