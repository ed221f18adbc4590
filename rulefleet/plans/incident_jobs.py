"""What the saved alert series mean to those who are on call: incidents, and holds that began anew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulefleet.functions.times import from_epoch_seconds
from rulefleet.sources.history import ALERTS, FOR_STATE, normalized_history
from rulefleet.sources.tables import read_table

FIRES_S = 300
NEAR_S = 600


def firing_spans(history: DataFrame, fires_s: int = FIRES_S) -> DataFrame:
    """Times during which an alert fires for a team without a break: ``from_ts`` to ``to_ts``.

    Each saved row with state ``firing`` counts for ``fires_s`` seconds.
    """
    rows = normalized_history(history).filter(
        (F.col("metric") == ALERTS) & (F.col("state") == "firing") & F.col("ts").isNotNull()) \
        .select(F.col("labels")["team"].alias("team"), "alert_id", "ts").distinct()
    spans = rows.groupBy("team", "alert_id", F.session_window("ts", f"{fires_s} seconds").alias("w")) \
        .agg(F.min("ts").alias("from_ts"), F.max("ts").alias("last_ts"))
    return spans.select("team", "alert_id", "from_ts",
                        (F.col("last_ts") + F.make_interval(secs=F.lit(fires_s))).alias("to_ts"))


def incidents(spans: DataFrame) -> DataFrame:
    """Longest stretches of time in which some alert of a team fires.

    Spans become steps up and down, added up per team and instant before they are
    put in order.  So the running count takes one row per instant, however many
    alerts a team has.  An alert that stops when another starts doesn't overlap it.
    """
    steps = spans.select("team", F.explode(F.array(
        F.struct(F.col("from_ts").alias("t"), F.lit(1).alias("step")),
        F.struct(F.col("to_ts").alias("t"), F.lit(-1).alias("step")))).alias("s")) \
        .groupBy("team", "s.t").agg(F.sum("s.step").alias("step"))
    w = Window.partitionBy("team").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    firing = steps.withColumn("n", F.sum("step").over(w))
    opens = F.when(F.col("n") == F.col("step"), F.col("t"))  # nothing fired before
    firing = firing.withColumn("opens", F.when(F.col("n") > 0, opens)) \
        .withColumn("start_ts", F.max("opens").over(w))
    size = firing.groupBy("team", "start_ts").agg(F.max("t").alias("end_ts"), F.max("n").alias("peak"))
    places = firing.select(F.col("team").alias("_team"), "t", "start_ts")
    members = spans.join(places, F.col("team").eqNullSafe(F.col("_team")) & (F.col("from_ts") == F.col("t"))) \
        .groupBy("team", "start_ts", "alert_id").agg(F.min("from_ts").alias("from_ts")) \
        .groupBy("team", "start_ts").agg(
            F.count(F.lit(1)).alias("n_alerts"),
            F.min_by("alert_id", F.struct("from_ts", "alert_id")).alias("first_alert_id")) \
        .select(F.col("team").alias("_team"), F.col("start_ts").alias("_start"), "n_alerts", "first_alert_id")
    return size.join(members, F.col("team").eqNullSafe(F.col("_team")) & (F.col("start_ts") == F.col("_start"))) \
        .select("team", "start_ts", "end_ts", "n_alerts", "peak", "first_alert_id")


def incident_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each team's incidents: length, number of alerts, most at once, and the first alert."""
    return incidents(firing_spans(read_table(spark, root, "alert_history")))


INCIDENT_TIMELINE_SQL = """WITH f AS (
  SELECT DISTINCT labels['team'] AS team, replace(lower(trim(alert_id)), '-', '_') AS id, ts
  FROM alert_history WHERE metric = 'ALERTS' AND state = 'firing'),
i AS (SELECT *, ts > max(ts) OVER (PARTITION BY team ORDER BY ts
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) + INTERVAL 300 SECOND AS gap FROM f),
g AS (SELECT *, max(CASE WHEN coalesce(gap, true) THEN ts END) OVER (PARTITION BY team ORDER BY ts) AS start_ts
  FROM i),
p AS (SELECT a.team, a.ts, count(DISTINCT b.id) AS n FROM (SELECT DISTINCT team, ts FROM f) a
  JOIN f b ON a.team IS NOT DISTINCT FROM b.team AND b.ts <= a.ts AND b.ts > a.ts - INTERVAL 300 SECOND
  GROUP BY ALL)
SELECT g.team, start_ts, max(g.ts) + INTERVAL 300 SECOND AS end_ts, count(DISTINCT id) AS n_alerts,
  max(n) AS peak, min(id) FILTER (WHERE g.ts = start_ts) AS first_alert_id
FROM g JOIN p ON g.team IS NOT DISTINCT FROM p.team AND g.ts = p.ts GROUP BY g.team, start_ts"""


def kept_states(history: DataFrame, starts: DataFrame, near_s: int = NEAR_S) -> DataFrame:
    """The state of each live alert before and after every start or reload of its evaluator.

    Rows meet the starts near them by instance and slice of time, so that a busy
    instance is spread over tasks; only the nearest row on each side is kept.
    """
    at = F.unix_micros("start_ts")
    span = near_s * 1_000_000
    near = F.floor(at / span)
    s = starts.filter(F.col("kind").isin("start", "reload")).select(
        "start_id", "start_ts", "instance",
        ((F.col("kind") == "reload") | (F.coalesce("write_enabled", F.lit(False))
                                        & F.coalesce("read_enabled", F.lit(False)))).alias("can_keep"),
        F.explode(F.array(near - 1, near, near + 1)).alias("slice"))
    rows = normalized_history(history).filter(F.col("metric") == FOR_STATE).select(
        "alert_id", "instance", "ts", "series_id", "value", F.floor(F.unix_micros("ts") / span).alias("slice"))
    away = F.unix_micros("ts") - at
    before, after = away.between(-span, -1), away.between(0, span - 1)
    order = F.struct("ts", "series_id")
    found = rows.join(s, ["instance", "slice"]).filter(before | after) \
        .groupBy("start_id", "start_ts", "instance", "can_keep", "alert_id").agg(
            F.max_by("value", F.when(before, order)).alias("old"),
            F.min_by("value", F.when(after, order)).alias("new"),
            F.max(before).alias("live"))
    outcome = F.when(F.col("new").isNull(), "gone").when(F.col("old") == F.col("new"), "kept").otherwise("reset")
    return found.filter("live").select(
        "start_id", "alert_id", from_epoch_seconds("old").alias("active_before"),
        from_epoch_seconds("new").alias("active_after"), outcome.alias("outcome"), "can_keep")


def restart_state_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether live alerts kept their state over each start or reload, or began their hold anew."""
    return kept_states(read_table(spark, root, "alert_history"), read_table(spark, root, "evaluator_starts"))


RESTART_STATE_AUDIT_SQL = """WITH h AS (
  SELECT replace(lower(trim(alert_id)), '-', '_') AS alert_id, instance, ts, series_id, value
  FROM alert_history WHERE metric = 'ALERTS_FOR_STATE'),
b AS (SELECT s.*, h.alert_id, h.value AS old FROM evaluator_starts s JOIN h ON h.instance = s.instance
    AND h.ts >= s.start_ts - INTERVAL 600 SECOND AND h.ts < s.start_ts
  QUALIFY row_number() OVER (PARTITION BY s.start_id, h.alert_id ORDER BY h.ts DESC, h.series_id DESC) = 1),
a AS (SELECT s.start_id, h.alert_id, h.value AS new FROM evaluator_starts s JOIN h ON h.instance = s.instance
    AND h.ts >= s.start_ts AND h.ts < s.start_ts + INTERVAL 600 SECOND
  QUALIFY row_number() OVER (PARTITION BY s.start_id, h.alert_id ORDER BY h.ts, h.series_id) = 1)
SELECT start_id, alert_id, make_timestamptz(CAST(old * 1000000 AS BIGINT)) AS active_before,
  make_timestamptz(CAST(new * 1000000 AS BIGINT)) AS active_after,
  CASE WHEN new IS NULL THEN 'gone' WHEN new = old THEN 'kept' ELSE 'reset' END AS outcome,
  kind = 'reload' OR (coalesce(write_enabled, false) AND coalesce(read_enabled, false)) AS can_keep
FROM b LEFT JOIN a USING (start_id, alert_id)"""
