"""Rule catalogs: current rules from a change log, versions, and catalog reports.

The change log holds one row per rule version written.  The current catalog
keeps, per rule id, the version with the greatest ``(ts, change_id)``; it is
computed with ``max_by`` in an aggregation, so repeated rows and a rule with a
very long history are folded map-side before the shuffle on the id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulefleet.functions.choice import uniform_choice
from rulefleet.functions.durations import duration_seconds, interval_seconds
from rulefleet.functions.ids import catalog_id

CHANGE_COLS = ["change_id", "ts", "manifest_name", "group_name", "group_interval", "alert",
               "alert_id", "expr", "for_text", "labels", "annotations", "deleted"]

# The manifest envelope: API group and version, and kind, of a rule manifest.
MANIFEST_API_VERSION = "operator.victoriametrics.com/v1beta1"
MANIFEST_KIND = "VMRule"

# Choices of the load-test generator: alert severities and holds in seconds.
SEVERITIES = ["info", "warning", "critical"]
HOLDS_S = [0, 5, 10, 15, 30]


def latest_versions(changes: DataFrame,
                    id_fn: Callable[[Column], Column] = catalog_id,
                    as_of: Column | None = None) -> DataFrame:
    """Latest row per normalized id by ``(ts, change_id)``.

    ``rule_id`` holds the normalized id; the winning row's columns keep their
    names (``alert_id`` stays raw).  With ``as_of``, only rows with ``ts`` at
    or before it take part.
    """
    src = changes if as_of is None else changes.filter(F.col("ts") <= as_of)
    cols = [c for c in CHANGE_COLS if c in src.columns]
    packed = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct("ts", "change_id"))
    return (src.withColumn("rule_id", id_fn(F.col("alert_id")))
            .groupBy("rule_id").agg(packed.alias("v"))
            .select("rule_id", *[F.col(f"v.{c}").alias(c) for c in cols]))


def live_rules(changes: DataFrame, id_fn: Callable[[Column], Column] = catalog_id) -> DataFrame:
    """Current rules: the latest version per id, unless it deletes the rule."""
    return latest_versions(changes, id_fn).filter(~F.coalesce(F.col("deleted"), F.lit(False)))


def with_settings(rules: DataFrame) -> DataFrame:
    """Add ``for_s`` (0 by default), ``interval_s`` (30 by default), ``severity``."""
    return (rules
            .withColumn("for_s", duration_seconds("for_text", default=0))
            .withColumn("interval_s", interval_seconds("group_interval"))
            .withColumn("severity", F.col("labels").getItem("severity")))


def current_catalog(changes: DataFrame) -> DataFrame:
    """One row per live rule with its latest settings."""
    return configured_rules(latest_versions(changes))


def configured_rules(latest: DataFrame) -> DataFrame:
    """The rules in force among latest versions, with their settings."""
    r = with_settings(latest.filter(~F.coalesce(F.col("deleted"), F.lit(False))))
    return r.select(F.col("rule_id").alias("alert_id"), "manifest_name", "group_name", "alert",
                    "expr", "interval_s", "for_s", "severity", "labels", "annotations",
                    F.col("ts").alias("updated_ts"))


def upsert_catalog(catalog: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge a batch of changes into a catalog table keyed by ``rule_id``.

    The table keeps the latest version of every rule, deletions included, so
    that older slices of the log can be applied later, in any order, and the
    same slice again, without bringing a deleted rule back.
    ``configured_rules`` gives the rules that are in force.
    """
    incoming = latest_versions(changes)
    if catalog is None:
        return incoming
    both = catalog.unionByName(incoming.select(*catalog.columns))
    columns = [c for c in both.columns if c != "rule_id"]
    packed = F.max_by(F.struct(*columns), F.struct("ts", "change_id"))
    return both.groupBy("rule_id").agg(packed.alias("v")).select("rule_id", "v.*")


def version_intervals(changes: DataFrame) -> DataFrame:
    """Validity interval ``[valid_from, valid_to)`` of every non-deleting version.

    The window is per rule id, whose length is that rule's number of versions.
    """
    d = changes.dropDuplicates(["change_id"]).withColumn("rule_id", catalog_id("alert_id"))
    w = Window.partitionBy("rule_id").orderBy("ts", "change_id")
    v = d.withColumn("valid_to", F.lead("ts").over(w))
    return (v.filter(~F.coalesce(F.col("deleted"), F.lit(False)))
            .select(F.col("rule_id").alias("alert_id"), "change_id",
                    F.col("ts").alias("valid_from"), "valid_to",
                    duration_seconds("for_text", default=0).alias("for_s"),
                    F.col("labels").getItem("severity").alias("severity"), "expr"))


def expand_rules(keys: DataFrame) -> DataFrame:
    """Derive whole rules of the load-test generator from manifest and rule indexes.

    ``keys`` has ``manifest_index`` (v), ``rule_index`` (n), ``severity`` and
    ``for_s``.  Names follow the generator: ``LoadTestAlert_<v>_<n>``, id
    ``loadtest_<v>_<n padded to 4>``, expression ``vector(1)``.
    """
    v, n = F.col("manifest_index"), F.col("rule_index")
    known = v.isNotNull() & n.isNotNull()

    def fmt(pattern: str):
        # Text derived from a missing index is missing, as in SQL.
        return F.when(known, F.format_string(pattern, v, n))

    alert_id = fmt("loadtest_%d_%04d")
    labels = F.create_map(
        F.lit("severity"), F.col("severity"),
        F.lit("test"), F.lit("loadtest"),
        F.lit("alert_type"), F.lit("always_firing"),
        F.lit("alert_id"), alert_id,
        F.lit("vmrule_group"), F.concat(F.lit("group-"), v.cast("string")))
    annotations = F.create_map(
        F.lit("summary"), fmt("Load Test Alert %d-%d"),
        F.lit("description"), F.concat(F.lit("Test alert "), alert_id),
        F.lit("test_iteration"), fmt("%d-%d"))
    return keys.select(
        v.cast("bigint").alias("manifest_index"), n.cast("bigint").alias("rule_index"),
        fmt("LoadTestAlert_%d_%d").alias("alert"),
        alert_id.alias("alert_id"), F.lit("vector(1)").alias("expr"),
        F.concat(F.lit("loadtest-alerts-"), v.cast("string")).alias("manifest_name"),
        F.concat(F.lit("loadtest-generated-"), v.cast("string")).alias("group_name"),
        F.lit(30).cast("bigint").alias("interval_s"),
        F.col("for_s").cast("bigint").alias("for_s"), F.col("severity"),
        labels.alias("labels"), annotations.alias("annotations"))


def assign_choice(df: DataFrame, name: str, choices, keys, seed: int = 42) -> DataFrame:
    """Add column ``name`` with a repeatable uniform draw from ``choices``."""
    return df.withColumn(name, uniform_choice(name, choices, keys, seed))


def generate_keys(spark, n_manifests: int = 1000, per_manifest: int = 200,
                  seed: int = 42) -> DataFrame:
    """Index table of a generated catalog: every manifest and rule index, with draws."""
    total = n_manifests * per_manifest
    base = spark.range(0, total).select(
        (F.floor(F.col("id") / per_manifest) + 1).cast("bigint").alias("manifest_index"),
        (F.col("id") % per_manifest + 1).cast("bigint").alias("rule_index"))
    keys = ["manifest_index", "rule_index"]
    base = assign_choice(base, "severity", SEVERITIES, keys, seed)
    return assign_choice(base, "for_s", HOLDS_S, keys, seed)


def build_manifest_docs(rules: DataFrame) -> DataFrame:
    """Nest flat rules into one manifest document per manifest name.

    ``rules`` needs ``manifest_name``, ``group_name``, ``group_interval`` (text),
    ``alert_id``, ``alert``, ``expr``, ``for_text``, ``labels``, ``annotations``.
    Groups are ordered by name and rules by ``alert_id`` (``array_sort`` with a
    comparator, since maps inside the structs cannot be sorted directly).  The
    group interval is the given text.  The result has ``manifest_name``,
    ``n_groups``, ``n_rules`` and ``doc_json``, the manifest as JSON with keys
    in manifest order.  A column ``manifest_labels``, if there is one, gives the
    manifest's own labels.  Nesting shuffles once on the manifest name; a
    manifest's rules are bounded by the shard size limit.
    """
    rule = F.struct(F.col("alert_id").alias("_id"), F.col("alert").alias("alert"),
                    F.col("expr").alias("expr"), F.col("for_text").alias("for"),
                    F.col("labels").alias("labels"), F.col("annotations").alias("annotations"))
    first_labels = [F.first("manifest_labels").alias("manifest_labels")] \
        if "manifest_labels" in rules.columns else []
    groups = (rules.groupBy("manifest_name", "group_name")
              .agg(*first_labels, F.first("group_interval", ignorenulls=True).alias("interval"),
                   F.collect_list(rule).alias("rules")))
    groups = groups.withColumn("rules", F.array_sort(
        "rules", lambda a, b: F.when(a["_id"] < b["_id"], -1)
        .when(a["_id"] > b["_id"], 1).otherwise(0)))
    groups = groups.withColumn("rules", F.transform("rules", lambda r: F.struct(
        r["alert"].alias("alert"), r["expr"].alias("expr"), r["for"].alias("for"),
        r["labels"].alias("labels"), r["annotations"].alias("annotations"))))
    group = F.struct(F.col("group_name").alias("name"), F.col("interval").alias("interval"),
                     F.col("rules").alias("rules"))
    m = (groups.groupBy("manifest_name")
         .agg(*first_labels, F.collect_list(group).alias("groups"),
              F.count(F.lit(1)).alias("n_groups"),
              F.sum(F.size("rules")).alias("n_rules")))
    m = m.withColumn("groups", F.array_sort(
        "groups", lambda a, b: F.when(a["name"] < b["name"], -1)
        .when(a["name"] > b["name"], 1).otherwise(0)))
    doc = F.struct(
        F.lit(MANIFEST_API_VERSION).alias("apiVersion"),
        F.lit(MANIFEST_KIND).alias("kind"),
        F.struct(F.col("manifest_name").alias("name"),
                 *[F.col("manifest_labels").alias("labels") for _ in first_labels]).alias("metadata"),
        F.struct(F.col("groups").alias("groups")).alias("spec"))
    return m.select("manifest_name", F.col("n_groups").cast("bigint"),
                    F.col("n_rules").cast("bigint"), F.to_json(doc).alias("doc_json"))


def load_test_labels(index: Column) -> Column:
    """The labels that the load-test generator gives the manifest of this index."""
    return F.create_map(F.lit("app"), F.lit("alertmanager-loadtest"),
                        F.lit("test-type"), F.lit("always-firing"),
                        F.lit("vmrule-index"), index.cast("string"))


def load_test_manifests(keys: DataFrame) -> DataFrame:
    """Manifest documents of the load-test generator, with the labels it gives each manifest.

    ``keys`` is as for ``expand_rules``.  Adds ``path``, the file each document belongs in.
    """
    rules = expand_rules(keys).withColumns({
        "group_interval": F.lit("30s"),
        "for_text": F.concat(F.col("for_s").cast("string"), F.lit("s")),
        "manifest_labels": load_test_labels(F.col("manifest_index"))})
    number = F.regexp_extract("manifest_name", "([0-9]+)$", 1)
    return build_manifest_docs(rules).withColumn(
        "path", F.concat(F.lit("vmrules/vmrule-"), F.format_string("%05d", number.cast("long")), F.lit(".yaml")))


def generate_rules(spark, n_manifests: int = 1000, per_manifest: int = 200,
                   seed: int = 42) -> DataFrame:
    """A load-test catalog of ``n_manifests`` times ``per_manifest`` always-firing rules.

    Rows come from ``spark.range``, so the catalog is built on executors at any
    size; draws of severity and hold are repeatable for a given ``seed``.
    """
    return expand_rules(generate_keys(spark, n_manifests, per_manifest, seed))


def catalog_summary(rules: DataFrame) -> DataFrame:
    """Manifests, groups, rule counts per manifest and total rules, in one row.

    Rules per manifest are counted in one aggregation and summarized in a
    second, global one over a row per manifest.
    """
    per_manifest = rules.groupBy("manifest_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("group_name").alias("g"))
    return per_manifest.agg(
        F.count(F.lit(1)).cast("bigint").alias("manifests"),
        F.coalesce(F.sum("g"), F.lit(0)).cast("bigint").alias("groups"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rules"),
        F.coalesce(F.min("n"), F.lit(0)).cast("bigint").alias("min_rules"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_rules"),
        F.avg("n").cast("double").alias("avg_rules"))


def expr_template(col: Column | str) -> Column:
    """Expression with double-quoted strings as ``"?"`` and numbers as ``?``."""
    c = F.col(col) if isinstance(col, str) else col
    no_strings = F.regexp_replace(c, r'"[^"]*"', '"?"')
    return F.regexp_replace(no_strings, r"[0-9]+(\.[0-9]+)?", "?")


def evaluation_versions(changes: DataFrame,
                        id_fn: Callable[[Column], Column] = catalog_id) -> DataFrame:
    """Every rule version that configures a rule, with its evaluation settings.

    One row per non-deleting version: ``alert_id`` (normalized by ``id_fn``),
    ``change_id``, validity ``[valid_from, valid_to)`` (``valid_to`` is null for
    the latest version), ``interval_s`` (30 by default) and ``for_s`` (0 by
    default).  A deletion ends the version before it and configures nothing.
    Exact repeats of a change count once.  The window is per rule id and holds
    that rule's versions only.
    """
    d = changes.dropDuplicates(["change_id"]).withColumn("rule_id", id_fn(F.col("alert_id")))
    w = Window.partitionBy("rule_id").orderBy("ts", "change_id")
    v = d.withColumn("valid_to", F.lead("ts").over(w))
    return (v.filter(~F.coalesce(F.col("deleted"), F.lit(False)))
            .select(F.col("rule_id").alias("alert_id"), "change_id",
                    F.col("ts").alias("valid_from"), "valid_to",
                    interval_seconds("group_interval").alias("interval_s"),
                    duration_seconds("for_text", default=0).alias("for_s")))
