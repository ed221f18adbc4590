"""A live size report of every rule shard, fed by ConfigMap dumps as a stream.

Per namespace the state store keeps only the shard names and sizes of the
latest parsable dump (by fetch time, then dump id), via a streaming
``max_by`` aggregation; an older dump that arrives late does not replace it.
Each micro-batch rewrites the report rows of the namespaces it touched into a
versioned table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulefleet.functions.sizes import readable_size
from rulefleet.session import fresh_dir
from rulefleet.sources.configmaps import parse_configmap_dumps
from rulefleet.streaming.tables import read_latest, read_version_before, stream_table, write_version

NEEDLE = "rulefiles"
REPORT_SCHEMA = "namespace string, name string, dump_id bigint, size bigint, shown string"


def latest_shards_per_namespace(dumps: DataFrame) -> DataFrame:
    """Streaming aggregation: per namespace, the latest parsable dump's shard sizes."""
    parsed = parse_configmap_dumps(dumps).filter(~F.col("bad"))
    shards = F.transform(
        F.filter("parsed.items", lambda i: F.coalesce(i["metadata"]["name"].contains(NEEDLE),
                                                      F.lit(False))),
        lambda i: F.struct(i["metadata"]["name"].alias("name"), F.coalesce(F.aggregate(
            F.map_values(i["data"]), F.lit(0).cast("bigint"),
            lambda acc, v: acc + F.coalesce(F.length(v), F.lit(0)).cast("bigint")),
            F.lit(0).cast("bigint")).alias("size")))
    slim = parsed.select("namespace", "dump_id", "fetched_ts", shards.alias("shards"))
    return slim.groupBy("namespace").agg(F.max_by(
        F.struct("dump_id", "shards"), F.struct("fetched_ts", "dump_id")).alias("latest"))


def start_shard_report(dumps: DataFrame, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the report stream; ``dumps`` is a streaming DataFrame of dumps."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_version_before(spark, table_dir, batch_id, REPORT_SCHEMA)
        fresh = batch.select("namespace", F.col("latest.dump_id").alias("dump_id"),
                             F.explode("latest.shards").alias("s")) \
            .select("namespace", F.col("s.name").alias("name"), "dump_id",
                    F.col("s.size").alias("size")).withColumn("shown", readable_size("size"))
        kept = stored.join(batch.select("namespace"), "namespace", "left_anti")
        write_version(kept.unionByName(fresh), table_dir, batch_id)

    w = (latest_shards_per_namespace(dumps).writeStream.outputMode("update")
         .foreachBatch(merge).option("checkpointLocation", checkpoint_dir))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def stream_shard_size_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the report stream over the dumps until caught up; return the report."""
    stream = stream_table(spark, root, "configmap_dumps")
    out = fresh_dir(spark, "shard-report-stream")
    q = start_shard_report(stream, f"{out}/report", f"{out}/_checkpoint")
    q.awaitTermination()
    return read_latest(spark, f"{out}/report", REPORT_SCHEMA)
