"""Streams equal their batch form across micro-batches, restarts and late arrivals."""

import os
import tempfile

from pyspark.sql import functions as F

from rulefleet.operators.catalog import current_catalog
from rulefleet.plans.shard_jobs import shard_size_report
from rulefleet.streaming.catalog_stream import (
    OUTPUT_COLUMNS, read_catalog, start_catalog_upsert,
)


def _split(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files, newest rows first, to exercise out-of-order arrival."""
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(F.desc(order_col))))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p:03d}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_catalog_upsert_stream_equals_batch_after_restart(spark, data_dir):
    src = spark.read.parquet(f"{data_dir}/odd/rule_changes.parquet")
    staging = tempfile.mkdtemp(prefix="rulefleet-stream-src-")
    parts = _split(src, staging, 3, "ts")
    inbox = tempfile.mkdtemp(prefix="rulefleet-stream-in-")
    out = tempfile.mkdtemp(prefix="rulefleet-stream-out-")

    def run():
        stream = (spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1)
                  .parquet(inbox))
        start_catalog_upsert(stream, f"{out}/catalog", f"{out}/ckpt").awaitTermination()

    for i, p in enumerate(parts):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(inbox, f"{i}-{f}"))
        if i >= 1:
            run()
    got = read_catalog(spark, f"{out}/catalog")
    want = current_catalog(src).select(
        "alert_id", F.lit(None).cast("bigint").alias("change_id"), "updated_ts", "manifest_name",
        "group_name", "alert", "for_s", "severity")
    cols = [c for c in OUTPUT_COLUMNS if c != "change_id"]
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
