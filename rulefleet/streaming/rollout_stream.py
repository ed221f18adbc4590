"""Keep the manifest catalog, deploy annotations and shards current as files arrive.

Each micro-batch parses the new files, appends one annotation per file that
applies cleanly (written under the batch id, so a replayed batch rewrites the
same output), upserts the catalog by manifest name, and repacks the catalog
into size-bounded shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulefleet.functions.natural import natural_key
from rulefleet.functions.sizes import utf8_bytes
from rulefleet.operators import rollout as ro
from rulefleet.plans.manifest_jobs import SHARD_LIMIT, pack_catalog
from rulefleet.session import fresh_dir
from rulefleet.sources.manifests import manifest_files_only, parse_manifest_files
from rulefleet.streaming.tables import (
    read_latest, read_version_before, stream_table, version_path, write_version,
)

CATALOG_SCHEMA = ("manifest_name string, path string, written_ts timestamp, "
                  "nk array<string>, n_groups bigint, n_rules bigint, bytes bigint")


def _documents(parsed: DataFrame) -> DataFrame:
    ok = parsed.filter("ok")
    return ok.select("path", "written_ts", natural_key("path").alias("nk"),
                     utf8_bytes("text").alias("bytes"), F.explode("docs").alias("d")) \
        .select(F.col("d.name").alias("manifest_name"), "path", "written_ts", "nk",
                F.size("d.groups").cast("bigint").alias("n_groups"),
                F.aggregate(F.col("d.groups"), F.lit(0).cast("bigint"),
                            lambda acc, g: acc + F.size(g["rules"]).cast("bigint"))
                .alias("n_rules"), "bytes")


def merge_catalog(stored: DataFrame, docs: DataFrame) -> DataFrame:
    """Per manifest name, the document of the latest written ok file (ties: later path)."""
    both = stored.unionByName(docs)
    cols = [c for c in both.columns if c != "manifest_name"]
    packed = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("written_ts", "nk", "path"))
    return both.groupBy("manifest_name").agg(packed.alias("v")) \
        .select("manifest_name", *[F.col(f"v.{c}").alias(c) for c in cols])


def start_rollout_stream(files: DataFrame, out_dir: str, checkpoint_dir: str,
                         release: str = "rules-stack", limit: int = SHARD_LIMIT,
                         available_now: bool = True) -> StreamingQuery:
    """Start the rollout stream; ``files`` streams ``path``, ``text``, ``written_ts``."""

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_manifest_files(manifest_files_only(batch)).checkpoint(eager=True)
        ann = ro.deploy_annotations(parsed, "written_ts").drop("path")
        ann.write.mode("overwrite").json(version_path(f"{out_dir}/annotations", batch_id))
        stored = read_version_before(spark, f"{out_dir}/catalog", batch_id, CATALOG_SCHEMA)
        catalog = merge_catalog(stored, _documents(parsed)).checkpoint(eager=True)
        write_version(catalog, f"{out_dir}/catalog", batch_id)
        shards = pack_catalog(catalog, release, limit)
        write_version(shards, f"{out_dir}/shards", batch_id)

    w = files.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_rollout_catalog(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, f"{out_dir}/catalog", CATALOG_SCHEMA).select(
        "manifest_name", "path", "written_ts", "n_groups", "n_rules")


def stream_rollout(spark: SparkSession, root: str) -> DataFrame:
    """Run the rollout stream over the manifest files until caught up; return the catalog."""
    stream = stream_table(spark, root, "manifest_files")
    out = fresh_dir(spark, "rollout-stream")
    q = start_rollout_stream(stream, out, f"{out}/_checkpoint")
    q.awaitTermination()
    return read_rollout_catalog(spark, out)
