"""The current rule catalog maintained from the change log read as a stream.

Each micro-batch is merged into a versioned catalog table.  The table keeps
tombstones for deleted rules, so a change that arrives late with an older
``(ts, change_id)`` than the stored winner is ignored whatever the arrival
order; repeated changes are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulefleet.operators import catalog as cat
from rulefleet.session import fresh_dir
from rulefleet.streaming.tables import read_latest, read_version_before, stream_table, write_version

CATALOG_SCHEMA = ("alert_id string, change_id bigint, updated_ts timestamp, manifest_name string, "
                  "group_name string, alert string, for_s bigint, severity string, deleted boolean")
OUTPUT_COLUMNS = ["alert_id", "change_id", "updated_ts", "manifest_name", "group_name", "alert",
                  "for_s", "severity"]


def merge_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored catalog (with tombstones) merged with a batch of changes."""
    incoming = cat.with_settings(cat.latest_versions(changes)).select(
        F.col("rule_id").alias("alert_id"), "change_id", F.col("ts").alias("updated_ts"),
        "manifest_name", "group_name", "alert", "for_s", "severity",
        F.coalesce("deleted", F.lit(False)).alias("deleted"))
    both = stored.unionByName(incoming)
    packed = F.max_by(F.struct(*[F.col(c) for c in both.columns]),
                      F.struct("updated_ts", "change_id"))
    return (both.groupBy("alert_id").agg(packed.alias("v"))
            .select(*[F.col(f"v.{c}").alias(c) for c in both.columns]))


def start_catalog_upsert(changes: DataFrame, table_dir: str, checkpoint_dir: str,
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Start the upsert stream; ``changes`` is a streaming DataFrame of the log."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_version_before(spark, table_dir, batch_id, CATALOG_SCHEMA)
        write_version(merge_changes(stored, batch), table_dir, batch_id)

    w = changes.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(
        processingTime=processing_time or "30 seconds")
    return w.start()


def read_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Live rules of the latest catalog version."""
    return read_latest(spark, table_dir, CATALOG_SCHEMA).filter(~F.col("deleted")) \
        .select(*OUTPUT_COLUMNS)


def stream_rule_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Run the upsert stream over the change log until caught up; return the catalog."""
    stream = stream_table(spark, root, "rule_changes")
    out = fresh_dir(spark, "catalog-stream")
    q = start_catalog_upsert(stream, f"{out}/catalog", f"{out}/_checkpoint")
    q.awaitTermination()
    return read_catalog(spark, f"{out}/catalog")
