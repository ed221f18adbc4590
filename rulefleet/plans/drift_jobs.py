"""What evaluators run, as their ConfigMap dumps show it, against what they should run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefleet.functions.durations import duration_seconds
from rulefleet.functions.ids import catalog_id
from rulefleet.functions.sizes import utf8_bytes
from rulefleet.plans.manifest_jobs import SHARD_LIMIT, current_manifest_items, pack_catalog, parsed_files
from rulefleet.plans.shard_jobs import NEEDLE
from rulefleet.sources.configmaps import parse_configmap_dumps, shard_items
from rulefleet.sources.manifests import with_rule_documents
from rulefleet.sources.tables import read_table


def latest_shard_files(dumps: DataFrame, needle: str = NEEDLE) -> DataFrame:
    """The rule files in each namespace's latest valid dump: ``shard_name``, ``file`` and ``text``.

    A namespace without files has one row without them.  Each task sends on at
    most one dump per namespace.
    """
    shards = F.transform(shard_items(F.col("parsed.items"), needle), lambda i: F.struct(
        i["metadata"]["name"].alias("shard_name"), i["data"].alias("data")))
    latest = parse_configmap_dumps(dumps).filter(~F.col("bad")) \
        .select("namespace", "dump_id", "fetched_ts", shards.alias("shards")).groupBy("namespace") \
        .agg(F.max_by(F.struct("dump_id", "fetched_ts", "shards"), F.struct("fetched_ts", "dump_id")).alias("d"))
    return latest.select("namespace", "d.dump_id", "d.fetched_ts", F.explode_outer("d.shards").alias("s")) \
        .select("namespace", "dump_id", "fetched_ts", "s.shard_name", F.explode_outer("s.data").alias("file", "text"))


def deployed_rules(dumps: DataFrame) -> DataFrame:
    """One row per copy of a rule that a namespace's latest dump deploys, with its settings."""
    files = latest_shard_files(dumps).filter("text is not null").select("namespace", "dump_id", "fetched_ts", "text")
    rules = with_rule_documents(files).select("namespace", "dump_id", "fetched_ts", F.explode("docs.groups").alias("g")) \
        .select("namespace", "dump_id", "fetched_ts", F.explode(F.flatten("g.rules")).alias("r"))
    return rules.select(
        "namespace", "dump_id", "fetched_ts", catalog_id(F.col("r.labels")["alert_id"]).alias("alert_id"),
        F.col("r.expr").alias("expr"), duration_seconds(F.col("r.for")).alias("for_s"),
        F.col("r.labels")["severity"].alias("severity")).filter("alert_id is not null")


def deployed_rule_drift(spark: SparkSession, root: str) -> DataFrame:
    """Rules that evaluators run, compared with the change log at the time of the dump.

    ``status`` is ``unknown`` if the log has no version yet, ``removed`` if it
    has deleted the rule, ``outdated`` if a copy has another expression, hold or
    severity, else ``current``.
    """
    # Few rules are deployed compared with what was parsed to find them.
    deployed = deployed_rules(read_table(spark, root, "configmap_dumps")).checkpoint()
    changes = read_table(spark, root, "rule_changes").select(
        catalog_id("alert_id").alias("alert_id"), "ts", "change_id", F.struct(
            F.coalesce("deleted", F.lit(False)).alias("deleted"), "expr", duration_seconds("for_text").alias("for_s"),
            F.col("labels")["severity"].alias("severity")).alias("v"))
    ids = deployed.select("namespace", "alert_id", "fetched_ts").distinct()
    versions = ids.join(changes, "alert_id").filter("ts <= fetched_ts").groupBy("namespace", "alert_id") \
        .agg(F.max_by("v", F.struct("ts", "change_id")).alias("v"))
    same = F.lit(True)
    for c in ("expr", "for_s", "severity"):
        same &= F.col(c).eqNullSafe(F.col(f"v.{c}"))
    status = F.when(F.col("v").isNull(), "unknown").when(F.col("v.deleted"), "removed") \
        .when(~same, "outdated").otherwise("current")
    # Copies of a rule differ in status only between these two, of which the greater counts.
    return deployed.join(versions, ["namespace", "alert_id"], "left").groupBy("namespace", "alert_id", "dump_id") \
        .agg(F.count("*").alias("n_copies"), F.max(status).alias("status")) \
        .select("namespace", "alert_id", "dump_id", "n_copies", "status")


def shard_packing_drift(spark: SparkSession, root: str, limit: int = SHARD_LIMIT) -> DataFrame:
    """Shards that a full repack of the valid manifests gives, against each namespace's latest dump.

    Shards are matched by number, and manifests by name: how many a shard should
    hold, holds, and holds rightly, with the bytes of both.
    """
    planned = pack_catalog(current_manifest_items(parsed_files(spark, root)), limit=limit) \
        .select("shard", "manifest_name", "bytes").checkpoint()
    files = latest_shard_files(read_table(spark, root, "configmap_dumps")).select(
        "namespace", F.regexp_extract("shard_name", "^vm-.*-rulefiles-([0-9]+)$", 1).try_cast("bigint").alias("shard"),
        "file", utf8_bytes("text").alias("bytes")).checkpoint()
    named = F.substring("file", F.length("namespace") + 2, F.length("file") - F.length("namespace") - 6)
    fits = F.col("file").startswith(F.concat("namespace", F.lit("-"))) & F.col("file").endswith(".yaml")
    found = files.filter("shard is not null").withColumn("manifest_name", F.when(fits, named))
    right = found.select("namespace", "shard", "manifest_name").distinct().join(
        planned.select("shard", "manifest_name"), ["shard", "manifest_name"]) \
        .groupBy("namespace", "shard").agg(F.count("*").alias("common"))
    held = found.groupBy("namespace", "shard").agg(
        F.count_distinct("manifest_name").alias("found"), F.sum("bytes").alias("found_bytes"))
    plan = planned.groupBy("shard").agg(F.count("*").alias("planned"), F.sum("bytes").alias("planned_bytes"))
    # Planned shards are numbered without gaps, so each namespace gets them from their count.
    last = planned.agg(F.max("shard")).first()[0]
    numbers = F.sequence(F.lit(0).cast("bigint"), F.lit(last).cast("bigint")) if last is not None else F.array().cast("array<bigint>")
    shards = files.select("namespace").distinct().select("namespace", F.explode(numbers).alias("shard")) \
        .union(held.select("namespace", "shard")).distinct()
    return shards.join(plan, "shard", "left").join(held, ["namespace", "shard"], "left") \
        .join(right, ["namespace", "shard"], "left").select("namespace", "shard", *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("planned", "found", "common", "planned_bytes", "found_bytes")])
