"""Jobs over evaluator starts and reloads: uptime, state restore and carry-over.

Starts are a small table (one row per process start or reload), but the
rule log and the saved series are large.  Saved rows meet the starts of their
instance by hour, and the few that remain look up their rule's versions by id,
so every join has keys to spread on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefleet.functions.ids import catalog_id, normalize_id, sample_id_key
from rulefleet.functions.times import from_epoch_seconds
from rulefleet.operators import catalog as cat
from rulefleet.operators import state as st
from rulefleet.sources.history import FOR_STATE
from rulefleet.sources.samples import dedup_samples
from rulefleet.sources.tables import read_table


def _starts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "evaluator_starts")


def evaluator_uptime(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime of each evaluator process between starts, with hot reloads counted."""
    s = _starts(spark, root)
    w = Window.partitionBy("instance").orderBy("start_ts", "start_id")
    starts = s.filter(F.col("kind") == "start").withColumn("to_ts", F.lead("start_ts").over(w))
    reloads = s.filter(F.col("kind") == "reload").select(
        F.col("instance").alias("r_instance"), F.col("start_ts").alias("r_ts"))
    cond = [starts["instance"] == reloads["r_instance"], reloads["r_ts"] >= starts["start_ts"],
            starts["to_ts"].isNull() | (reloads["r_ts"] < starts["to_ts"])]
    n = starts.join(reloads, cond, "left").groupBy("start_id").agg(
        F.count("r_ts").cast("bigint").alias("n_reloads"))
    uptime = ((F.unix_micros("to_ts") - F.unix_micros("start_ts")) / 1_000_000).cast("bigint")
    return starts.join(n, "start_id").select(
        "start_id", "instance", F.col("start_ts").alias("from_ts"), "to_ts",
        uptime.alias("uptime_s"), "n_reloads",
        (F.col("write_enabled") & F.col("read_enabled")).alias("can_restore"))


EVALUATOR_UPTIME_SQL = """WITH s AS (SELECT *, lead(start_ts) OVER (PARTITION BY instance ORDER BY start_ts, start_id) AS to_ts
  FROM evaluator_starts WHERE kind = 'start')
SELECT start_id, instance, start_ts AS from_ts, to_ts,
  CAST(trunc((epoch_us(to_ts) - epoch_us(start_ts)) / 1000000) AS BIGINT) AS uptime_s,
  (SELECT count(*) FROM evaluator_starts r WHERE r.kind = 'reload' AND r.instance = s.instance
     AND r.start_ts >= s.start_ts AND (s.to_ts IS NULL OR r.start_ts < s.to_ts))::BIGINT AS n_reloads,
  write_enabled AND read_enabled AS can_restore
FROM s"""


def _versions(changes: DataFrame, id_fn) -> DataFrame:
    """Versions that configure a rule: ``alert_id``, ``ts`` and ``valid_to``, the next version's."""
    d = changes.select("change_id", "ts", "alert_id", "deleted") \
        .dropDuplicates(["change_id"]).withColumn("alert_id", id_fn(F.col("alert_id")))
    w = Window.partitionBy("alert_id").orderBy("ts", "change_id")
    return d.withColumn("valid_to", F.lead("ts").over(w)) \
        .filter(~F.coalesce("deleted", F.lit(False))).select("alert_id", "ts", "valid_to")


def configured_only(rows: DataFrame, changes: DataFrame, id_fn=catalog_id,
                    point_col: str = "start_ts") -> DataFrame:
    """Those of ``rows`` whose ``alert_id`` was configured at their time ``point_col``.

    That is, the rule's latest version by then is not a deletion.
    """
    v = _versions(changes, id_fn)
    cond = [rows["alert_id"] == v["alert_id"], v["ts"] <= rows[point_col],
            v["valid_to"].isNull() | (rows[point_col] < v["valid_to"])]
    return rows.join(v, cond, "left_semi")


def configured_counts(changes: DataFrame, points: DataFrame, id_fn=catalog_id) -> DataFrame:
    """How many rules are configured at each ``start_ts`` of ``points``, by ``start_id``.

    Every version adds one when it takes effect and takes one away when the
    next one does.  These steps are summed by day, and within its day up to
    each point, so rules are counted without being listed.
    """
    v = _versions(changes, id_fn)
    steps = v.select(F.col("ts").alias("t"), F.lit(1).alias("step")) \
        .union(v.filter("valid_to is not null").select("valid_to", F.lit(-1))) \
        .groupBy("t").agg(F.sum("step").alias("step")).withColumn("day", F.to_date("t"))
    days = steps.groupBy("day").agg(F.sum("step").alias("total"))
    days = days.union(points.select(F.to_date("start_ts"), F.lit(0))) \
        .groupBy("day").agg(F.sum("total").alias("total"))
    # One row per day: small enough for one ordered pass.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    line = steps.withColumn("start_id", F.lit(None).cast("bigint")).unionByName(points.select(
        F.col("start_ts").alias("t"), F.lit(0).alias("step"), F.to_date("start_ts").alias("day"),
        "start_id"))
    # Rows of the same time belong to the frame, whatever their order.
    so_far = F.sum("step").over(Window.partitionBy("day").orderBy("t"))
    return line.withColumn("so_far", so_far).filter("start_id is not null").join(days, "day") \
        .select("start_id", (F.col("so_far") + F.col("before")).alias("configured"))


def saved_state_before(history: DataFrame, points: DataFrame, lookback_s: int,
                       id_col: Column, point_col: str = "start_ts") -> DataFrame:
    """``ALERTS_FOR_STATE`` rows of the same instance in ``[point - lookback, point)``.

    Saved rows and points are joined on instance and hour; a point stands in
    every hour that its lookback touches.
    """
    hour = lambda seconds: F.floor(seconds / 3600)
    f = history.filter(F.col("metric") == FOR_STATE).select(
        id_col.alias("alert_id"), "instance", "ts", "value", "series_id") \
        .withColumn("hour", hour(F.unix_seconds("ts")))
    end = F.unix_seconds(point_col)
    p = points.select("start_id", "instance", point_col, F.explode(
        F.sequence(hour(end - lookback_s), hour(end))).alias("hour"))
    cond = [f["instance"] == p["instance"], f["hour"] == p["hour"],
            f["ts"] >= p[point_col] - F.make_interval(secs=F.lit(lookback_s)),
            f["ts"] < p[point_col]]
    return f.join(p, cond).select("start_id", p[point_col], f["alert_id"], f["ts"], f["value"],
                                  f["series_id"])


def restore_seeds(history: DataFrame, changes: DataFrame, starts: DataFrame,
                  lookback_s: int = 3600, conf_id=catalog_id,
                  saved_id: Column | None = None) -> DataFrame:
    """Per start with restore enabled, the latest saved active_at of each configured rule.

    Only starts (not reloads) with writing and reading both enabled restore;
    unknown counts as disabled.  ``conf_id`` normalizes rule ids of the change
    log and ``saved_id`` those of the saved series, which must agree.
    """
    s = starts.filter(
        (F.col("kind") == "start") & F.coalesce("write_enabled", F.lit(False))
        & F.coalesce("read_enabled", F.lit(False)))
    saved_id = saved_id if saved_id is not None else F.translate(F.trim("alert_id"), "-", "_")
    saved = saved_state_before(history, s, lookback_s, saved_id)
    latest = saved.groupBy("start_id", "start_ts", "alert_id").agg(
        F.max_by(F.struct("ts", "value"), F.struct("ts", "series_id")).alias("r"))
    return configured_only(latest, changes, conf_id).select("start_id", "alert_id", "start_ts", F.col("r.ts").alias("saved_ts"),
                    from_epoch_seconds("r.value").alias("active_at"))


def restore_after_restart(spark: SparkSession, root: str, lookback_s: int = 3600) -> DataFrame:
    """At each start with restore enabled, the latest saved active_at of each configured rule."""
    return restore_seeds(_starts_join_history(spark, root), read_table(spark, root, "rule_changes"),
                         _starts(spark, root), lookback_s)


def _starts_join_history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_history")


CONFIGURED_CTE = """
v AS (SELECT *, {idf} AS rid,
        lead(ts) OVER (PARTITION BY {idf} ORDER BY ts, change_id) AS valid_to
      FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY change_id ORDER BY ts) AS k
                           FROM rule_changes) WHERE k = 1)),
conf AS (SELECT s.start_id, v.rid AS alert_id FROM s JOIN v
         ON v.ts <= s.start_ts AND (v.valid_to IS NULL OR s.start_ts < v.valid_to)
         WHERE NOT coalesce(v.deleted, false))"""

RESTORE_AFTER_RESTART_SQL = """WITH s AS (SELECT * FROM evaluator_starts WHERE kind = 'start'
    AND coalesce(write_enabled, false) AND coalesce(read_enabled, false)),
""" + CONFIGURED_CTE.format(idf="trim(alert_id)") + """,
sv AS (SELECT s.start_id, s.start_ts, replace(trim(h.alert_id), '-', '_') AS alert_id, h.ts, h.value,
         h.series_id FROM alert_history h JOIN s ON h.instance = s.instance
       WHERE h.metric = 'ALERTS_FOR_STATE' AND h.ts >= s.start_ts - INTERVAL 3600 SECOND
         AND h.ts < s.start_ts),
l AS (SELECT start_id, start_ts, alert_id, arg_max(ts, (ts, series_id)) AS saved_ts,
        arg_max(value, (ts, series_id)) AS value FROM sv GROUP BY ALL)
SELECT l.start_id, l.alert_id, l.start_ts, l.saved_ts,
  make_timestamptz(CAST(l.value * 1000000 AS BIGINT)) AS active_at
FROM l JOIN conf USING (start_id, alert_id)"""


def restore_coverage(spark: SparkSession, root: str, lookback_s: int = 3600) -> DataFrame:
    """Per start: configured rules, those active before it, restored and lost."""
    s = _starts(spark, root).filter(F.col("kind") == "start")
    changes = read_table(spark, root, "rule_changes")
    saved = saved_state_before(read_table(spark, root, "alert_history"), s, lookback_s,
                               normalize_id("alert_id")).select("start_id", "start_ts", "alert_id").distinct()
    active = configured_only(saved, changes, sample_id_key)
    n_conf = configured_counts(changes, s, sample_id_key)
    n_act = active.groupBy("start_id").agg(F.count(F.lit(1)).alias("active"))
    restore = F.coalesce("write_enabled", F.lit(False)) & F.coalesce("read_enabled", F.lit(False))
    out = s.join(n_conf, "start_id", "left").join(n_act, "start_id", "left")
    c = F.coalesce("configured", F.lit(0)).cast("bigint")
    a = F.coalesce("active", F.lit(0)).cast("bigint")
    r = F.when(restore, a).otherwise(F.lit(0)).cast("bigint")
    return out.select("start_id", "instance", c.alias("configured"), a.alias("active"),
                      r.alias("restored"), (a - r).alias("lost"))


RESTORE_COVERAGE_SQL = """WITH s AS (SELECT * FROM evaluator_starts WHERE kind = 'start'),
""" + CONFIGURED_CTE.format(idf="lower(trim(alert_id))") + """,
sv AS (SELECT DISTINCT s.start_id, replace(lower(trim(h.alert_id)), '-', '_') AS alert_id
       FROM alert_history h JOIN s ON h.instance = s.instance
       WHERE h.metric = 'ALERTS_FOR_STATE' AND h.ts >= s.start_ts - INTERVAL 3600 SECOND
         AND h.ts < s.start_ts),
c AS (SELECT start_id, count(*) AS configured FROM conf GROUP BY 1),
a AS (SELECT start_id, count(*) AS active FROM conf SEMI JOIN sv USING (start_id, alert_id) GROUP BY 1)
SELECT s.start_id, s.instance, coalesce(c.configured, 0)::BIGINT AS configured,
  coalesce(a.active, 0)::BIGINT AS active,
  (CASE WHEN coalesce(write_enabled, false) AND coalesce(read_enabled, false)
        THEN coalesce(a.active, 0) ELSE 0 END)::BIGINT AS restored,
  (coalesce(a.active, 0) - CASE WHEN coalesce(write_enabled, false) AND coalesce(read_enabled, false)
        THEN coalesce(a.active, 0) ELSE 0 END)::BIGINT AS lost
FROM s LEFT JOIN c USING (start_id) LEFT JOIN a USING (start_id)"""


def reload_state(history: DataFrame, changes: DataFrame, reloads: DataFrame,
                 lookback_s: int = 600) -> DataFrame:
    """Live state carried over at each hot reload to the rules that survive it.

    Live state is the latest ``ALERTS_FOR_STATE`` row of the instance in the
    ``lookback_s`` before the reload.  A rule survives if its latest version
    at the reload is not a deletion and no deletion falls between the state's
    tick and the reload.
    """
    saved = saved_state_before(history, reloads, lookback_s, normalize_id("alert_id"))
    live = saved.groupBy("start_id", "start_ts", "alert_id").agg(
        F.max_by(F.struct("ts", "value"), F.struct("ts", "series_id")).alias("r")) \
        .select("start_id", "start_ts", "alert_id", F.col("r.ts").alias("state_ts"),
                F.col("r.value").alias("value"))
    live = configured_only(live, changes, sample_id_key)
    dels = changes.filter(F.col("deleted")).select(
        sample_id_key("alert_id").alias("alert_id"), F.col("ts").alias("del_ts"))
    cond = [live["alert_id"] == dels["alert_id"], dels["del_ts"] > live["state_ts"],
            dels["del_ts"] <= live["start_ts"]]
    survivors = live.join(dels, cond, "left_anti")
    return survivors.select("start_id", "alert_id", "start_ts",
                            from_epoch_seconds("value").alias("active_at"))


def reload_state_on_change(spark: SparkSession, root: str, lookback_s: int = 600) -> DataFrame:
    """At each hot reload, live alert state carried over to the surviving rules."""
    reloads = _starts(spark, root).filter(F.col("kind") == "reload")
    return reload_state(read_table(spark, root, "alert_history"),
                        read_table(spark, root, "rule_changes"), reloads, lookback_s)


RELOAD_STATE_ON_CHANGE_SQL = """WITH s AS (SELECT * FROM evaluator_starts WHERE kind = 'reload'),
""" + CONFIGURED_CTE.format(idf="lower(trim(alert_id))") + """,
sv AS (SELECT s.start_id, s.start_ts, replace(lower(trim(h.alert_id)), '-', '_') AS alert_id, h.ts,
         h.value, h.series_id FROM alert_history h JOIN s ON h.instance = s.instance
       WHERE h.metric = 'ALERTS_FOR_STATE' AND h.ts >= s.start_ts - INTERVAL 600 SECOND
         AND h.ts < s.start_ts),
l AS (SELECT start_id, start_ts, alert_id, arg_max(ts, (ts, series_id)) AS state_ts,
        arg_max(value, (ts, series_id)) AS value FROM sv GROUP BY ALL)
SELECT l.start_id, l.alert_id, l.start_ts, make_timestamptz(CAST(l.value * 1000000 AS BIGINT)) AS active_at
FROM l SEMI JOIN conf USING (start_id, alert_id)
WHERE NOT EXISTS (SELECT 1 FROM rule_changes c WHERE c.deleted
   AND lower(trim(c.alert_id)) = l.alert_id AND c.ts > l.state_ts AND c.ts <= l.start_ts)"""


def rule_owners(history: DataFrame) -> DataFrame:
    """The evaluator instance that evaluates each rule: the one that saved most of its rows.

    Ties go to the instance whose name sorts first.  Ids are normalized as in
    the saved series (trimmed, lower-cased, hyphens read as underscores).
    """
    n = history.groupBy(normalize_id("alert_id").alias("alert_id"), "instance").agg(
        F.count(F.lit(1)).alias("n"))
    return n.groupBy("alert_id").agg(
        F.min_by("instance", F.struct(-F.col("n"), F.col("instance"))).alias("instance"))


def states_across_starts(samples: DataFrame, changes: DataFrame, starts: DataFrame,
                         history: DataFrame, restore_lookback_s: int = 3600,
                         reload_lookback_s: int = 600) -> DataFrame:
    """Alert state per rule and active tick across evaluator starts and reloads.

    A rule is evaluated by its owning instance (``rule_owners``), on the grid
    and with the hold of the rule version valid at each tick; a tick is active
    when a sample above the threshold falls in it.  Every start and reload of
    the owner ends the rule's runs.  A run that begins on the first tick at or
    after a start takes ``active_at`` from the state restored there
    (``restore_seeds``), and after a reload from the state carried over
    (``reload_state``); any other run begins at its first tick.  Rules never
    seen in the saved series have no known owner, so no start ends their runs.

    Returns ``instance``, ``alert_id``, ``eval_ts``, ``active_at``, ``state``,
    ``seeded_by`` (``restore``, ``reload`` or null) and ``seed_start_id``.
    The tick table is shuffled once on the rule for the run windows.
    """
    versions = cat.evaluation_versions(changes, sample_id_key)
    s = dedup_samples(samples).select(sample_id_key("alert_id").alias("alert_id"), "ts", "ingest_ts", "value")
    active = st.active_candidates(s, versions).drop("first_seen")
    active = active.join(rule_owners(history), "alert_id", "left")
    breaks = starts.select("instance", F.col("start_ts").alias("break_ts"))
    keys = ["instance", "alert_id"]
    runs = st.runs(active, keys, breaks=breaks)

    restored = restore_seeds(history, changes, starts, restore_lookback_s,
                             conf_id=sample_id_key, saved_id=normalize_id("alert_id")) \
        .select("start_id", "alert_id", "active_at", F.lit("restore").alias("seeded_by"))
    reloads = starts.filter(F.col("kind") == "reload")
    carried = reload_state(history, changes, reloads, reload_lookback_s) \
        .select("start_id", "alert_id", "active_at", F.lit("reload").alias("seeded_by"))
    seeds = restored.unionByName(carried) \
        .join(starts.select("start_id", "instance", "start_ts"), "start_id") \
        .withColumnRenamed("active_at", "seed_active_at")

    # Runs that begin on the first tick of their grid at or after a start.
    firsts = runs.filter(F.col("eval_ts") == F.col("active_at")).select(
        *keys, F.col("eval_ts").alias("run_start"), "interval_s")
    step = F.make_interval(secs=firsts["interval_s"])
    cond = [firsts["instance"] == seeds["instance"], firsts["alert_id"] == seeds["alert_id"],
            firsts["run_start"] >= seeds["start_ts"],
            firsts["run_start"] < seeds["start_ts"] + step]
    seeded = firsts.join(seeds, cond).select(
        firsts["instance"].alias("s_instance"), firsts["alert_id"].alias("s_alert_id"),
        "run_start", F.least("seed_active_at", "run_start").alias("seed_active_at"),
        "seeded_by", F.col("start_id").alias("seed_start_id"))
    hit = (F.col("instance").eqNullSafe(F.col("s_instance"))
           & (F.col("alert_id") == F.col("s_alert_id")) & (F.col("active_at") == F.col("run_start")))
    out = runs.join(seeded, hit, "left").select(
        "instance", "alert_id", "eval_ts",
        F.coalesce("seed_active_at", "active_at").alias("active_at"),
        "for_s", "seeded_by", "seed_start_id")
    return st.apply_hold(out).select("instance", "alert_id", "eval_ts", "active_at", "state",
                                     "seeded_by", "seed_start_id")


def alert_states_with_restarts(spark: SparkSession, root: str) -> DataFrame:
    """Alert state over the samples, with runs ended by restarts and seeded from saved state."""
    return states_across_starts(read_table(spark, root, "rule_samples"),
                                read_table(spark, root, "rule_changes"), _starts(spark, root),
                                read_table(spark, root, "alert_history"))
