"""Jobs over the saved alert series (``ALERTS`` and ``ALERTS_FOR_STATE``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefleet.functions.durations import duration_seconds
from rulefleet.functions.ids import normalize_id
from rulefleet.functions.times import from_epoch_seconds
from rulefleet.operators.ranking import with_neighbour
from rulefleet.sources.history import ALERTS, FOR_STATE, dedup_history, normalized_history
from rulefleet.sources.notes import DEPLOY_PREFIX, deploys
from rulefleet.sources.tables import read_table

NORM_SQL = "replace(lower(trim({c})), '-', '_')"


def _history(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "alert_history")


def ingest_history(history: DataFrame) -> DataFrame:
    """Clean long table: one row per (metric, normalized id, instance, ts)."""
    return dedup_history(history).select(
        "metric", "alert_id", "instance", "ts", "series_id", "alert", "state", "value",
        "labels", "date")


def ingest_alert_history(spark: SparkSession, root: str) -> DataFrame:
    """Load the saved series into a clean long table with repeated ticks removed."""
    return ingest_history(_history(spark, root))


def ingest_alert_history_job(history: DataFrame, table_dir: str, exists: bool) -> DataFrame:
    """Append new ticks to a table partitioned by metric and date.

    Rows whose key is already stored are left out (an anti-join on the key,
    pruned to the affected dates), so appending the same input again changes
    nothing.
    """
    rows = ingest_history(history)
    if exists:
        stored = history.sparkSession.read.parquet(table_dir).select(
            "metric", "alert_id", "instance", "ts", "date")
        rows = rows.join(stored, ["metric", "alert_id", "instance", "ts", "date"], "left_anti")
    rows.write.mode("append").partitionBy("metric", "date").parquet(table_dir)
    return rows


INGEST_ALERT_HISTORY_SQL = f"""SELECT metric, alert_id, instance, ts, series_id, alert,
  CASE WHEN metric = 'ALERTS' THEN state END AS state, value, labels,
  CAST(timezone('UTC', ts) AS DATE) AS date FROM (
  SELECT * EXCLUDE (alert_id), {NORM_SQL.format(c='alert_id')} AS alert_id,
    row_number() OVER (PARTITION BY metric, {NORM_SQL.format(c='alert_id')}, instance, ts
                       ORDER BY series_id) AS k FROM alert_history) WHERE k = 1"""


def for_state_runs(history: DataFrame) -> DataFrame:
    """Runs from ``ALERTS_FOR_STATE``: rows with equal (id, instance, value)."""
    f = normalized_history(history).filter(F.col("metric") == FOR_STATE)
    return f.groupBy("alert_id", "instance", "value").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.countDistinct("ts").cast("bigint").alias("n_ticks"))


def alert_run_durations(spark: SparkSession, root: str) -> DataFrame:
    """Each alert run rebuilt from the saved series: start, last tick, length, fired.

    Whether a run fired is an as-of lookup: the first firing tick at or after
    the run's first tick, found by a forward-looking window over the alert's
    runs and firing ticks together (no pairing of runs with ticks).
    """
    h = _history(spark, root)
    runs = for_state_runs(h)
    fires = (normalized_history(h)
             .filter((F.col("metric") == ALERTS) & (F.col("state") == "firing"))
             .select("alert_id", "instance", "ts").distinct())
    both = (runs.select("alert_id", "instance", F.col("first_ts").alias("t"), F.lit(0).alias("kind"),
                        "value", "first_ts", "last_ts", "n_ticks")
            .unionByName(fires.select("alert_id", "instance", F.col("ts").alias("t"),
                                      F.lit(1).alias("kind")), allowMissingColumns=True))
    # Backwards in time, so that the frame grows by a row at each step.
    w = (Window.partitionBy("alert_id", "instance").orderBy(F.desc("t"), F.desc("kind"))
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    nxt = both.withColumn("next_fire", F.min(F.when(F.col("kind") == 1, F.col("t"))).over(w))
    r = nxt.filter(F.col("kind") == 0)
    active_at = from_epoch_seconds("value")
    return r.select(
        "alert_id", "instance", active_at.alias("active_at"), "first_ts", "last_ts", "n_ticks",
        ((F.unix_micros("last_ts") - (F.col("value") * 1_000_000).cast("bigint")) / 1_000_000)
        .cast("bigint").alias("duration_s"),
        F.coalesce(F.col("next_fire") <= F.col("last_ts"), F.lit(False)).alias("fired"))


ALERT_RUN_DURATIONS_SQL = f"""WITH h AS (SELECT * EXCLUDE (alert_id), {NORM_SQL.format(c='alert_id')} AS alert_id
  FROM alert_history),
r AS (SELECT alert_id, instance, value, min(ts) AS first_ts, max(ts) AS last_ts,
        count(DISTINCT ts) AS n_ticks FROM h WHERE metric = 'ALERTS_FOR_STATE' GROUP BY ALL)
SELECT alert_id, instance, make_timestamptz(CAST(value * 1000000 AS BIGINT)) AS active_at, first_ts,
  last_ts, n_ticks::BIGINT AS n_ticks,
  CAST(trunc((epoch_us(last_ts) - CAST(value * 1000000 AS BIGINT)) / 1000000) AS BIGINT) AS duration_s,
  EXISTS (SELECT 1 FROM h a WHERE a.metric = 'ALERTS' AND a.state = 'firing'
          AND a.alert_id = r.alert_id AND a.instance = r.instance
          AND a.ts BETWEEN r.first_ts AND r.last_ts) AS fired
FROM r"""


def flapping_alerts(spark: SparkSession, root: str, min_runs: int = 3) -> DataFrame:
    """Alerts with many separate runs on one day, ranked per day."""
    f = normalized_history(_history(spark, root)).filter(F.col("metric") == FOR_STATE)
    runs = f.select("alert_id", "instance", "value").distinct() \
        .withColumn("day", F.to_date(from_epoch_seconds("value")))
    g = runs.groupBy("alert_id", "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        F.countDistinct("instance").cast("bigint").alias("n_instances")) \
        .filter(F.col("n_runs") >= min_runs)
    w = Window.partitionBy("day").orderBy(F.desc("n_runs"), "alert_id")
    return g.withColumn("rank", F.row_number().over(w).cast("bigint"))


FLAPPING_ALERTS_SQL = f"""WITH r AS (SELECT DISTINCT {NORM_SQL.format(c='alert_id')} AS alert_id, instance, value
  FROM alert_history WHERE metric = 'ALERTS_FOR_STATE'),
g AS (SELECT alert_id, CAST(timezone('UTC', make_timestamptz(CAST(value * 1000000 AS BIGINT))) AS DATE) AS day,
        count(*) AS n_runs, count(DISTINCT instance) AS n_instances FROM r GROUP BY 1, 2
      HAVING count(*) >= 3)
SELECT alert_id, day, n_runs::BIGINT AS n_runs, n_instances::BIGINT AS n_instances,
  row_number() OVER (PARTITION BY day ORDER BY n_runs DESC, alert_id)::BIGINT AS rank FROM g"""


def _for_state_at_tick(history: DataFrame) -> DataFrame:
    """One ``ALERTS_FOR_STATE`` value per (id, instance, ts): the smallest series_id's."""
    f = normalized_history(history).filter(F.col("metric") == FOR_STATE)
    return f.groupBy("alert_id", "instance", "ts").agg(
        F.min_by("value", "series_id").alias("active_s"))


def time_to_fire(spark: SparkSession, root: str) -> DataFrame:
    """Per team and severity, how long alert runs stay pending before they fire."""
    h = _history(spark, root)
    a = normalized_history(h).filter(F.col("metric") == ALERTS)
    j = a.join(_for_state_at_tick(h), ["alert_id", "instance", "ts"])
    firing = j.filter(F.col("state") == "firing")
    first = firing.groupBy("alert_id", "instance", "active_s").agg(
        F.min_by(F.struct("ts", F.col("labels").getItem("team").alias("team"),
                          F.col("labels").getItem("severity").alias("severity")),
                 F.struct("ts", "series_id")).alias("f"))
    wait = ((F.unix_micros("f.ts") - (F.col("active_s") * 1_000_000).cast("bigint"))
            / 1_000_000).cast("bigint")
    runs = first.select(F.col("f.team").alias("team"), F.col("f.severity").alias("severity"),
                        wait.alias("wait_s"))
    return runs.groupBy("team", "severity").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_runs"),
        F.min("wait_s").alias("min_wait_s"), F.max("wait_s").alias("max_wait_s"),
        F.avg("wait_s").cast("double").alias("avg_wait_s"))


TIME_TO_FIRE_SQL = f"""WITH h AS (SELECT * EXCLUDE (alert_id), {NORM_SQL.format(c='alert_id')} AS alert_id
  FROM alert_history),
f AS (SELECT alert_id, instance, ts, arg_min(value, series_id) AS active_s FROM h
      WHERE metric = 'ALERTS_FOR_STATE' GROUP BY ALL),
j AS (SELECT a.*, f.active_s FROM h a JOIN f USING (alert_id, instance, ts)
      WHERE a.metric = 'ALERTS' AND a.state = 'firing'),
r AS (SELECT alert_id, instance, active_s, min(ts) AS ts,
        arg_min(labels['team'], (ts, series_id)) AS team,
        arg_min(labels['severity'], (ts, series_id)) AS severity FROM j GROUP BY ALL)
SELECT team, severity, count(*)::BIGINT AS n_runs,
  min(CAST(trunc((epoch_us(ts) - CAST(active_s * 1000000 AS BIGINT)) / 1000000) AS BIGINT)) AS min_wait_s,
  max(CAST(trunc((epoch_us(ts) - CAST(active_s * 1000000 AS BIGINT)) / 1000000) AS BIGINT)) AS max_wait_s,
  avg(CAST(trunc((epoch_us(ts) - CAST(active_s * 1000000 AS BIGINT)) / 1000000) AS BIGINT))::DOUBLE AS avg_wait_s
FROM r GROUP BY ALL"""


def history_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Ticks where one series is missing or a tick was written twice."""
    h = normalized_history(_history(spark, root))
    g = h.groupBy("alert_id", "instance", "ts").agg(
        F.count(F.when(F.col("metric") == ALERTS, 1)).cast("bigint").alias("n_alerts"),
        F.count(F.when(F.col("metric") == FOR_STATE, 1)).cast("bigint").alias("n_for_state"))
    problems = F.filter(F.array(
        F.when(F.col("n_alerts") == 0, F.lit("missing_alerts")),
        F.when(F.col("n_for_state") == 0, F.lit("missing_for_state")),
        F.when((F.col("n_alerts") > 1) | (F.col("n_for_state") > 1), F.lit("repeated"))),
        lambda x: x.isNotNull())
    return g.select("alert_id", "instance", "ts", F.explode(problems).alias("problem"),
                    "n_alerts", "n_for_state")


HISTORY_CONSISTENCY_CHECK_SQL = f"""WITH g AS (SELECT {NORM_SQL.format(c='alert_id')} AS alert_id, instance, ts,
  count(*) FILTER (WHERE metric = 'ALERTS') AS n_alerts,
  count(*) FILTER (WHERE metric = 'ALERTS_FOR_STATE') AS n_for_state FROM alert_history GROUP BY ALL)
SELECT alert_id, instance, ts, problem, n_alerts::BIGINT AS n_alerts, n_for_state::BIGINT AS n_for_state
FROM (SELECT *, 'missing_alerts' AS problem FROM g WHERE n_alerts = 0
      UNION ALL SELECT *, 'missing_for_state' FROM g WHERE n_for_state = 0
      UNION ALL SELECT *, 'repeated' FROM g WHERE n_alerts > 1 OR n_for_state > 1)"""


def alert_trends(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pending and firing alerts per hour and team, from ``ALERTS``."""
    a = normalized_history(_history(spark, root)).filter(F.col("metric") == ALERTS)
    a = a.select(F.date_trunc("hour", "ts").alias("hour"),
                 F.col("labels").getItem("team").alias("team"), "alert_id", "state")
    return a.groupBy("hour", "team").agg(
        F.countDistinct(F.when(F.col("state") == "pending", F.col("alert_id"))).cast("bigint")
        .alias("pending"),
        F.countDistinct(F.when(F.col("state") == "firing", F.col("alert_id"))).cast("bigint")
        .alias("firing"))


ALERT_TRENDS_SQL = f"""SELECT date_trunc('hour', ts) AS hour, labels['team'] AS team,
  count(DISTINCT CASE WHEN state = 'pending' THEN {NORM_SQL.format(c='alert_id')} END)::BIGINT AS pending,
  count(DISTINCT CASE WHEN state = 'firing' THEN {NORM_SQL.format(c='alert_id')} END)::BIGINT AS firing
FROM alert_history WHERE metric = 'ALERTS' GROUP BY 1, 2"""


def approx_distinct_firing_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct firing alerts per hour, counted exactly.

    Hours with few alerts leave no room for a sketch's error, and each alert
    reaches an hour's count once, however many rows it has.
    """
    a = normalized_history(_history(spark, root)).filter(
        (F.col("metric") == ALERTS) & (F.col("state") == "firing"))
    return a.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.countDistinct("alert_id").cast("bigint").alias("firing_est"))


def alert_series(spark: SparkSession, root: str) -> DataFrame:
    """States rebuilt from the saved series, written back out as both series."""
    h = _history(spark, root)
    f = _for_state_at_tick(h)
    firing = (normalized_history(h)
              .filter((F.col("metric") == ALERTS) & (F.col("state") == "firing"))
              .select("alert_id", "instance", "ts").distinct().withColumn("is_firing", F.lit(True)))
    s = f.join(firing, ["alert_id", "instance", "ts"], "left")
    state = F.when(F.col("is_firing"), "firing").otherwise("pending")
    a = F.struct(F.lit(ALERTS).alias("metric"), state.alias("state"), F.lit(1.0).alias("value"))
    b = F.struct(F.lit(FOR_STATE).alias("metric"), F.lit(None).cast("string").alias("state"),
                 F.col("active_s").alias("value"))
    out = s.select("alert_id", "instance", "ts", F.inline(F.array(a, b)))
    return out.select("metric", "alert_id", "instance", "ts", "state", "value")


ALERT_SERIES_SQL = f"""WITH h AS (SELECT * EXCLUDE (alert_id), {NORM_SQL.format(c='alert_id')} AS alert_id
  FROM alert_history),
f AS (SELECT alert_id, instance, ts, arg_min(value, series_id) AS active_s FROM h
      WHERE metric = 'ALERTS_FOR_STATE' GROUP BY ALL),
fi AS (SELECT DISTINCT alert_id, instance, ts FROM h WHERE metric = 'ALERTS' AND state = 'firing'),
s AS (SELECT f.*, fi.ts IS NOT NULL AS firing FROM f LEFT JOIN fi USING (alert_id, instance, ts))
SELECT 'ALERTS' AS metric, alert_id, instance, ts,
       CASE WHEN firing THEN 'firing' ELSE 'pending' END AS state, 1.0::DOUBLE AS value FROM s
UNION ALL
SELECT 'ALERTS_FOR_STATE', alert_id, instance, ts, NULL, active_s FROM s"""


def deploy_intervals(notes: DataFrame) -> DataFrame:
    """Deploys as intervals ``[from_ms, to_ms)`` up to the next deploy.

    At equal times the smaller note id stands.  The next deploy comes from
    exact distributed row positions, not a single-task window.
    """
    d = deploys(notes)
    d = d.groupBy("time_ms").agg(F.min_by(F.struct("note_id", "text"), "note_id").alias("d")) \
        .select("time_ms", "d.note_id", "d.text")
    return with_neighbour(d, [F.col("time_ms").asc()], ["time_ms"], ["to_ms"], 1)


def overlay_deploys(spark: SparkSession, root: str) -> DataFrame:
    """Each saved ``ALERTS`` sample tagged with the latest deploy at or before it.

    A range join done as an equi-join: each deploy is carried forward into the
    five-minute spans that it is the latest in, joined to samples on the span,
    then filtered by time.  Deploys are usually that far apart, so a sample
    meets one or two of them, and samples spread over many spans.
    """
    h = _history(spark, root).filter(F.col("metric") == ALERTS).select("series_id", "ts")
    iv = deploy_intervals(read_table(spark, root, "deploy_notes"))
    last_ts = h.agg(F.max("ts")).first()[0]
    span = lambda ms: F.floor(ms / 300_000)
    last_ms = F.unix_millis(F.lit(last_ts).cast("timestamp"))
    # The last deploy stands until the last sample; none reaches further than that.
    until = F.greatest(F.least(F.coalesce("to_ms", last_ms), last_ms), F.col("time_ms"))
    spans = iv.withColumn("span", F.explode(F.sequence(
        span(F.col("time_ms")), span(F.coalesce(until, F.col("time_ms"))))))
    hd = h.withColumn("ts_ms", F.unix_millis("ts")).withColumn("span", span(F.col("ts_ms")))
    cond = [hd["span"] == spans["span"], spans["time_ms"] <= hd["ts_ms"],
            spans["to_ms"].isNull() | (hd["ts_ms"] < spans["to_ms"])]
    j = hd.join(spans, cond, "left")
    return j.select(hd["series_id"], hd["ts"], spans["note_id"].alias("deploy_note_id"),
                    F.timestamp_millis(spans["time_ms"]).alias("deploy_ts"),
                    F.when(spans["text"].startswith(DEPLOY_PREFIX),
                           F.substring(spans["text"], len(DEPLOY_PREFIX) + 1, 1 << 30))
                    .alias("deploy_path"))


DEPLOYS_CTE = """
dep AS (SELECT min(note_id) AS note_id, time_ms, text FROM (
  SELECT note_id, CASE WHEN time < 100000000000 THEN time * 1000 ELSE time END AS time_ms, text
  FROM deploy_notes WHERE list_contains(tags, 'vmrule-deploy')) GROUP BY time_ms, text)"""

OVERLAY_DEPLOYS_SQL = f"""WITH {DEPLOYS_CTE},
a AS (SELECT series_id, ts FROM alert_history WHERE metric = 'ALERTS'),
m AS (SELECT a.series_id, a.ts, d.note_id, d.time_ms, d.text,
        row_number() OVER (PARTITION BY a.series_id ORDER BY d.time_ms DESC, d.note_id) AS k
      FROM a LEFT JOIN dep d ON d.time_ms <= epoch_ms(a.ts))
SELECT series_id, ts, note_id AS deploy_note_id, make_timestamptz(time_ms * 1000) AS deploy_ts,
  CASE WHEN starts_with(text, 'Deploy VMRULE: ') THEN substr(text, 16) END AS deploy_path
FROM m WHERE k = 1"""


def firing_after_deploy(spark: SparkSession, root: str, window_s: int = 900) -> DataFrame:
    """Alerts activated in the window after each deploy against the window before.

    Activations are counted per second first, then joined to each deploy on
    the window-sized buckets its two windows touch (at most three), so no
    deploy is paired with every activation.
    """
    h = normalized_history(_history(spark, root)).filter(F.col("metric") == FOR_STATE)
    act = h.select("alert_id", "value").distinct() \
        .select(F.floor("value").cast("bigint").alias("sec"),
                (F.col("value") - F.floor("value")).alias("frac"))
    per_sec = act.groupBy("sec", "frac").agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("bucket", F.floor(F.col("sec") / window_s))
    d = deploys(read_table(spark, root, "deploy_notes")).select(
        "note_id", F.floor(F.col("time_ms") / 1000).cast("bigint").alias("t"))
    d = d.withColumn("bucket", F.explode(F.sequence(
        F.floor((F.col("t") - window_s) / window_s), F.floor((F.col("t") + window_s - 1) / window_s))))
    j = d.join(per_sec, "bucket")
    v = F.col("sec") + F.col("frac")
    before = F.sum(F.when((v >= F.col("t") - window_s) & (v < F.col("t")), F.col("n")))
    after = F.sum(F.when((v >= F.col("t")) & (v < F.col("t") + window_s), F.col("n")))
    counts = j.groupBy("note_id").agg(before.alias("before"), after.alias("after"))
    out = d.select("note_id", "t").distinct().join(counts, "note_id", "left")
    b = F.coalesce("before", F.lit(0)).cast("bigint")
    a = F.coalesce("after", F.lit(0)).cast("bigint")
    return out.select("note_id", F.timestamp_seconds("t").alias("deploy_ts"), b.alias("before"),
                      a.alias("after"), F.when(b > 0, a / b).alias("ratio"))


FIRING_AFTER_DEPLOY_SQL = f"""WITH {DEPLOYS_CTE},
act AS (SELECT DISTINCT {NORM_SQL.format(c='alert_id')} AS alert_id, value FROM alert_history
        WHERE metric = 'ALERTS_FOR_STATE'),
d AS (SELECT note_id, time_ms // 1000 AS t FROM dep),
c AS (SELECT note_id, t,
        (SELECT count(*) FROM act WHERE value >= t - 900 AND value < t) AS before,
        (SELECT count(*) FROM act WHERE value >= t AND value < t + 900) AS after FROM d)
SELECT note_id, make_timestamptz(t * 1000000) AS deploy_ts, before::BIGINT AS before,
  after::BIGINT AS after, CASE WHEN before > 0 THEN after / before END AS ratio FROM c"""


def rule_owner_history(spark: SparkSession, root: str) -> DataFrame:
    """Which evaluator instance evaluated each rule over time, with every handover.

    One row per period of successive evaluations by the same instance.  The
    window is per rule over its distinct evaluations, which a fold before the
    shuffle leaves once per tick.
    """
    evals = normalized_history(_history(spark, root)).select("alert_id", "ts", "instance").distinct()
    w = Window.partitionBy("alert_id").orderBy("ts", "instance")
    before = F.lag("instance").over(w)
    marked = evals.withColumn("prev_instance", before).withColumn(
        "starts", before.isNull() | (before != F.col("instance")))
    periods = marked.withColumn("period", F.count(F.when(F.col("starts"), 1)).over(w))
    return periods.groupBy("alert_id", "instance", "period").agg(
        F.min("ts").alias("from_ts"), F.max("ts").alias("to_ts"),
        F.count(F.lit(1)).cast("bigint").alias("n_evals"),
        F.max(F.when(F.col("starts"), F.col("prev_instance"))).alias("prev_instance")).drop("period")


RULE_OWNER_HISTORY_SQL = f"""WITH e AS (
  SELECT DISTINCT {NORM_SQL.format(c='alert_id')} AS alert_id, ts, instance FROM alert_history),
p AS (SELECT *, lag(instance) OVER (PARTITION BY alert_id ORDER BY ts, instance) AS prev FROM e),
g AS (SELECT *, count(*) FILTER (WHERE prev IS NULL OR prev <> instance)
        OVER (PARTITION BY alert_id ORDER BY ts, instance) AS period FROM p)
SELECT alert_id, instance, min(ts) AS from_ts, max(ts) AS to_ts, count(*)::BIGINT AS n_evals,
  arg_min(prev, ts) FILTER (WHERE prev IS NULL OR prev <> instance) AS prev_instance
FROM g GROUP BY alert_id, instance, period"""


def _saved_runs(history: DataFrame) -> DataFrame:
    """Runs of the saved state series: rule, instance and start (``value``), with first and last tick."""
    return normalized_history(history).filter(F.col("metric") == FOR_STATE) \
        .groupBy("alert_id", "instance", "value").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def hold_changes(changes: DataFrame) -> DataFrame:
    """Changes that give a rule in force another hold: ``old_for_s`` and ``new_for_s``."""
    versions = changes.select("change_id", "ts", normalize_id("alert_id").alias("alert_id"), F.struct(
        F.coalesce("deleted", F.lit(False)).alias("deleted"), duration_seconds("for_text").alias("for_s")).alias("v")) \
        .dropDuplicates(["change_id"])
    before = F.lag("v").over(Window.partitionBy("alert_id").orderBy("ts", "change_id"))
    return versions.withColumn("b", before).filter("not v.deleted and not b.deleted and v.for_s != b.for_s") \
        .select("change_id", "alert_id", "ts", F.col("b.for_s").alias("old_for_s"), F.col("v.for_s").alias("new_for_s"))


def runs_before(runs: DataFrame, asked: DataFrame, days: int) -> DataFrame:
    """How many runs of a rule ended in the ``days`` before a time and lasted long enough.

    ``runs`` has ``alert_id``, ``ended`` and ``lasted`` (microseconds), ``asked``
    distinct rows of ``alert_id``, ``ts`` and ``least``.  Adds ``n`` to those.
    No run is paired with each time that is asked about: runs are counted by
    day, and only the two days at the ends of a span are counted up in order.
    """
    day = F.lit(86_400_000_000)
    holds = asked.select("alert_id", "least").distinct()
    ended = runs.join(holds, "alert_id").filter("lasted >= least").select(
        "alert_id", "least", F.unix_micros("ended").alias("t"), F.lit(1).alias("run"))
    ends = asked.withColumn("until", F.unix_micros("ts")).withColumn("since", F.col("until") - day * days)
    edges = ends.select("alert_id", "least", F.explode(F.array("since", "until")).alias("t"), F.lit(0).alias("run"))
    by_day = lambda df: df.withColumn("day", F.floor(F.col("t") / day))
    # At equal times the place that is asked about comes first, as a run must end before it.
    order = Window.partitionBy("alert_id", "least", "day").orderBy("t", "run").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counted = by_day(ended.union(edges.distinct())).withColumn("n", F.sum("run").over(order)) \
        .filter("run = 0").select("alert_id", "least", "t", "n")
    at = lambda name: counted.select("alert_id", "least", F.col("t").alias(name), F.col("n").alias(f"n_{name}"))
    totals = by_day(ended).groupBy("alert_id", "least", "day").agg(F.count("*").alias("n"))
    first, last = F.floor(F.col("since") / day), F.floor(F.col("until") / day)
    whole = ends.withColumn("day", F.explode(F.sequence(first, last - 1))) \
        .join(totals, ["alert_id", "least", "day"]).groupBy("alert_id", "least", "ts").agg(F.sum("n").alias("n_days"))
    return ends.join(at("since"), ["alert_id", "least", "since"]).join(at("until"), ["alert_id", "least", "until"]) \
        .join(whole, ["alert_id", "least", "ts"], "left").select(
            "alert_id", "ts", "least",
            (F.coalesce("n_days", F.lit(0)) + F.col("n_until") - F.col("n_since")).cast("bigint").alias("n"))


def hold_change_backtest(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """For each change of a rule's hold, how many of the past runs fire under the old and the new one."""
    changed = hold_changes(read_table(spark, root, "rule_changes")).checkpoint()
    lasted = F.unix_micros("last_ts") - F.round(F.col("value") * 1_000_000).cast("bigint")
    runs = _saved_runs(read_table(spark, root, "alert_history")).select(
        "alert_id", F.col("last_ts").alias("ended"), lasted.alias("lasted"))
    any_length = F.lit(-(1 << 62))
    asked = changed.select("change_id", "alert_id", "ts", "old_for_s", "new_for_s", F.inline(F.array(
        *[F.struct(F.lit(name).alias("name"), least.cast("bigint").alias("least")) for name, least in (
            ("n_runs", any_length), ("fired_old", F.col("old_for_s") * 1_000_000),
            ("fired_new", F.col("new_for_s") * 1_000_000))])))
    counts = runs_before(runs, asked.select("alert_id", "ts", "least").distinct(), days)
    return asked.join(counts, ["alert_id", "ts", "least"]) \
        .groupBy("change_id", "alert_id", "ts", "old_for_s", "new_for_s").agg(*[
            F.max(F.when(F.col("name") == name, F.col("n"))).alias(name)
            for name in ("n_runs", "fired_old", "fired_new")])


NORMAL_ID_SQL = NORM_SQL.format(c="alert_id")


def _seconds_sql(column: str) -> str:
    return f"""CASE WHEN regexp_full_match(trim({column}), '[0-9]+[sm]')
      THEN CAST(regexp_extract(trim({column}), '^([0-9]+)', 1) AS BIGINT)
        * CASE WHEN right(trim({column}), 1) = 'm' THEN 60 ELSE 1 END ELSE 0 END"""


HOLD_CHANGE_BACKTEST_SQL = f"""WITH v AS (
  SELECT change_id, ts, {NORMAL_ID_SQL} AS rid, coalesce(deleted, false) AS gone, {_seconds_sql('for_text')} AS f
  FROM rule_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ts) = 1),
w AS (SELECT *, lag(gone) OVER o AS was_gone, lag(f) OVER o AS old_f FROM v
      WINDOW o AS (PARTITION BY rid ORDER BY ts, change_id)),
r AS (SELECT {NORMAL_ID_SQL} AS rid, max(ts) AS ended, epoch_us(max(ts)) - CAST(round(value * 1e6) AS BIGINT) AS lasted
      FROM alert_history WHERE metric = 'ALERTS_FOR_STATE' GROUP BY rid, instance, value)
SELECT change_id, w.rid AS alert_id, ts, old_f AS old_for_s, f AS new_for_s, count(ended)::BIGINT AS n_runs,
  count(*) FILTER (WHERE lasted >= old_f * 1000000)::BIGINT AS fired_old,
  count(*) FILTER (WHERE lasted >= f * 1000000)::BIGINT AS fired_new
FROM w LEFT JOIN r ON r.rid = w.rid AND ended < ts AND ended >= ts - INTERVAL 7 DAY
WHERE NOT gone AND NOT was_gone AND f <> old_f GROUP BY ALL"""


def missed_ticks(history: DataFrame, intervals: DataFrame) -> DataFrame:
    """Evaluations skipped inside saved runs, per ``hour``.

    ``intervals`` has ``alert_id`` and ``interval_s``.  Per run and hour the
    ticks that should be there follow from the run's first and last one; those
    that are there are counted.  No grid of ticks is made.
    """
    saved = normalized_history(history).filter(F.col("metric") == FOR_STATE) \
        .select("alert_id", "instance", "value", F.unix_micros("ts").alias("t")).distinct() \
        .join(intervals.select("alert_id", (F.col("interval_s") * 1_000_000).alias("step")), "alert_id")
    hour = F.lit(3_600_000_000)
    on_grid = lambda t: F.when(F.col(t) % F.col("step") == 0, 1).otherwise(0)
    there = saved.groupBy(F.floor(F.col("t") / hour).alias("h")).agg((-F.sum(on_grid("t"))).alias("n"))
    runs = saved.groupBy("alert_id", "instance", "value", "step").agg(F.min("t").alias("a"), F.max("t").alias("b"))
    # Of a run's ticks, the first and the last are there by definition.
    due = runs.withColumn("h", F.explode(F.sequence(F.floor(F.col("a") / hour), F.floor(F.col("b") / hour)))) \
        .withColumn("low", F.greatest("a", F.col("h") * hour)) \
        .withColumn("high", F.least("b", (F.col("h") + 1) * hour - 1))
    ticks = F.floor(F.col("high") / F.col("step")) - F.floor((F.col("low") - 1) / F.col("step"))
    return due.groupBy("h").agg(F.sum(ticks).alias("n")).union(there).groupBy("h").agg(F.sum("n").alias("missed")) \
        .select(F.timestamp_micros(F.col("h") * hour).alias("hour"), "missed")


def load_test_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Hour by hour, whether evaluation keeps up: live rules, deploys, restarts, saved and missed evaluations."""
    history, changes = read_table(spark, root, "alert_history"), read_table(spark, root, "rule_changes")
    log = changes.select("change_id", "ts", normalize_id("alert_id").alias("alert_id"), "group_interval",
                         F.when(F.coalesce("deleted", F.lit(False)), 0).otherwise(1).alias("live")) \
        .dropDuplicates(["change_id"])
    before = F.lag("live", 1, 0).over(Window.partitionBy("alert_id").orderBy("ts", "change_id"))
    intervals = log.filter("group_interval is not null").groupBy("alert_id").agg(
        F.max_by("group_interval", F.struct("ts", "change_id")).alias("g")) \
        .select("alert_id", duration_seconds("g").alias("interval_s")).filter("interval_s > 0")
    per_hour = lambda df, name, value=F.lit(1): df.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(
        F.sum(value).alias(name))
    saved = normalized_history(history).select("alert_id", "instance", "ts").distinct()
    parts = [
        per_hour(log.withColumn("turn", F.col("live") - before), "turned", F.col("turn")),
        per_hour(deploys(read_table(spark, root, "deploy_notes")).select(F.timestamp_millis("time_ms").alias("ts")), "deploys"),
        per_hour(read_table(spark, root, "evaluator_starts").filter("kind = 'start'").select(F.col("start_ts").alias("ts")), "restarts"),
        per_hour(saved, "saved"), missed_ticks(history, intervals)]
    span = history.agg(F.date_trunc("hour", F.min("ts")).alias("a"), F.date_trunc("hour", F.max("ts")).alias("b"))
    hours = span.filter("a is not null").select(F.explode(F.expr("sequence(a, b, interval 1 hour)")).alias("hour"), F.lit(True).alias("shown"))
    for part in parts:
        hours = hours.join(part, "hour", "full")
    # One row per hour from here on, so a single window over all of them stays small.
    live = F.sum("turned").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return hours.withColumn("live_rules", live).filter("shown").select("hour", *[
        F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
        for c in ("live_rules", "deploys", "restarts", "saved", "missed")])


LOAD_TEST_TIMELINE_SQL = f"""WITH h AS (SELECT unnest(generate_series(date_trunc('hour', min(ts)),
    date_trunc('hour', max(ts)), INTERVAL 1 HOUR)) AS hour FROM alert_history),
c AS (SELECT change_id, ts, {NORMAL_ID_SQL} AS rid, group_interval, coalesce(deleted, false) AS gone
      FROM rule_changes QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY ts) = 1),
v AS (SELECT *, lead(ts) OVER (PARTITION BY rid ORDER BY ts, change_id) AS until FROM c),
i AS (SELECT rid, {_seconds_sql('arg_max(group_interval, (ts, change_id))')} * 1000000 AS step
      FROM c WHERE group_interval IS NOT NULL GROUP BY rid),
s AS (SELECT DISTINCT {NORMAL_ID_SQL} AS rid, instance, value, epoch_us(ts) AS t FROM alert_history
      WHERE metric = 'ALERTS_FOR_STATE'),
r AS (SELECT rid, instance, value, step, min(t) AS a, max(t) AS b FROM s JOIN i USING (rid) WHERE step > 0 GROUP BY ALL),
k AS (SELECT rid, instance, value, a, b, unnest(range((a // step + 1) * step, b, step)) AS t FROM r),
m AS (SELECT date_trunc('hour', make_timestamptz(t)) AS hour, count(*) AS n
      FROM k ANTI JOIN s USING (rid, instance, value, t) GROUP BY 1),
d AS (SELECT date_trunc('hour', make_timestamptz(ms * 1000)) AS hour, count(*) AS n FROM (
        SELECT DISTINCT CASE WHEN time < 100000000000 THEN time * 1000 ELSE time END AS ms, text
        FROM deploy_notes WHERE list_contains(tags, 'vmrule-deploy')) GROUP BY 1),
e AS (SELECT date_trunc('hour', start_ts) AS hour, count(*) AS n FROM evaluator_starts WHERE kind = 'start' GROUP BY 1),
w AS (SELECT date_trunc('hour', ts) AS hour, count(DISTINCT ({NORMAL_ID_SQL}, instance, ts)) AS n
      FROM alert_history GROUP BY 1),
l AS (SELECT hour, count(rid) AS n FROM h LEFT JOIN v ON ts < hour + INTERVAL 1 HOUR
        AND (until IS NULL OR until >= hour + INTERVAL 1 HOUR) AND NOT gone GROUP BY hour)
SELECT hour, l.n::BIGINT AS live_rules, coalesce(d.n, 0)::BIGINT AS deploys, coalesce(e.n, 0)::BIGINT AS restarts,
  coalesce(w.n, 0)::BIGINT AS saved, coalesce(m.n, 0)::BIGINT AS missed
FROM l LEFT JOIN d USING (hour) LEFT JOIN e USING (hour) LEFT JOIN w USING (hour) LEFT JOIN m USING (hour)"""
