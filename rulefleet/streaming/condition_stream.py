"""Each rule's own condition, evaluated at every tick over the sample stream.

A micro-batch gives each of its samples the tick at which it counts, if it
arrived in time, and writes these rows under its own batch id.  Reading them
takes each sample as it first arrived and each tick's latest sample.  So a tick
is complete once all its samples are in, in whatever order they and their repeats
came, and a batch replayed after a failure overwrites its own rows only.  No
other state is kept, and no batch reads what earlier ones have written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulefleet.functions.durations import interval_seconds
from rulefleet.functions.ids import sample_id_key
from rulefleet.functions.times import tick_after
from rulefleet.operators import catalog as cat
from rulefleet.operators.joins import join_in_slices
from rulefleet.session import fresh_dir
from rulefleet.sources.samples import dedup_samples
from rulefleet.sources.tables import read_table
from rulefleet.streaming.tables import stream_table

# A comparison with a number at the end of a rule expression: operator and number.
COMPARISON = r"(==|!=|>=|<=|>|<)\s*([+-]?[0-9]+\.?[0-9]*(?:[eE][+-]?[0-9]+)?)\s*$"
SAMPLE_SCHEMA = ("sample_id bigint, ingest_ts timestamp, alert_id string, eval_ts timestamp, expr string, "
                 "ts timestamp, value double, batch_id bigint")


def own_condition(expr: str = "expr", value: str = "value") -> Column:
    """Whether ``value`` meets the comparison that the rule expression ends in; true without one."""
    sign = F.regexp_extract(expr, COMPARISON, 1)
    bound = F.regexp_extract(expr, COMPARISON, 2).try_cast("double")
    v = F.col(value)
    return (F.when(sign == "==", v == bound).when(sign == "!=", v != bound)
            .when(sign == ">=", v >= bound).when(sign == "<=", v <= bound)
            .when(sign == ">", v > bound).when(sign == "<", v < bound).otherwise(F.lit(True)))


def condition_rules(changes: DataFrame) -> DataFrame:
    """Live rules with their interval and expression, by trimmed, lower-cased id."""
    slim = changes.select("change_id", "ts", "alert_id", "group_interval", "expr", "deleted")
    return cat.live_rules(slim, sample_id_key).select(
        F.col("rule_id").alias("alert_id"), interval_seconds("group_interval").alias("interval_s"),
        "expr")


def at_ticks(samples: DataFrame, rules: DataFrame, delay_s: int) -> DataFrame:
    """Samples, once each, with the tick ``eval_ts`` of their rule at which they count.

    Samples that count nowhere (late ones, those without a value or a rule) have
    no tick.  They stay, since a repeat of theirs doesn't count either.
    """
    s = dedup_samples(samples).withColumn("alert_id", sample_id_key("alert_id"))
    ruled = join_in_slices(s, rules, how="left").withColumn("tick", tick_after("ts", "interval_s"))
    counts = F.col("value").isNotNull() & ~F.isnan("value") \
        & (F.col("ingest_ts") <= F.col("tick") + F.make_interval(secs=F.lit(delay_s)))
    return ruled.select("sample_id", "ingest_ts", "alert_id", F.when(counts, F.col("tick")).alias("eval_ts"),
                        "expr", "ts", "value")


def start_condition_stream(samples: DataFrame, rules_fn, out_dir: str, checkpoint_dir: str,
                           delay_s: int = 60, available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``rules_fn`` gives the rules (``condition_rules``) for each micro-batch."""

    def step(batch: DataFrame, batch_id: int) -> None:
        at_ticks(batch, rules_fn(), delay_s) \
            .withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("batch_id").parquet(f"{out_dir}/samples")

    w = samples.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint_dir)
    return (w.trigger(availableNow=True) if available_now
            else w.trigger(processingTime="30 seconds")).start()


def ticks_that_hold(spark: SparkSession, out_dir: str, condition: Column | None = None) -> DataFrame:
    """Rules and ticks where the condition holds: ``alert_id``, ``eval_ts`` and ``value``.

    ``condition`` may use ``value`` and ``expr``; without it, each rule's own applies.

    A batch has stored each sample once, so rows have next to no repeats to fold
    before the shuffle.  They go as they lie in the files, where those of a rule are
    together and pack well, and are sorted by sample only once they have arrived.
    """
    columns = ["alert_id", "eval_ts", "expr", "ts", "value", "batch_id"]
    rows = spark.read.schema(SAMPLE_SCHEMA).parquet(f"{out_dir}/samples")
    first = dedup_samples(rows.repartition("sample_id"), columns)
    ticks = first.filter("eval_ts is not null").groupBy("alert_id", "eval_ts").agg(
        F.max_by("expr", "batch_id").alias("expr"), F.max(F.struct("ts", "sample_id", "value")).value.alias("value"))
    return ticks.filter(own_condition() if condition is None else condition) \
        .select("alert_id", "eval_ts", "value")


def stream_rule_conditions(spark: SparkSession, root: str, delay_s: int = 60,
                           condition: Column | None = None) -> DataFrame:
    """Run the stream over the sample table until caught up; a row per rule and tick that holds."""
    stream = stream_table(spark, root, "rule_samples")
    out = fresh_dir(spark, "rule-conditions")
    start_condition_stream(stream, lambda: condition_rules(read_table(spark, root, "rule_changes")),
                           out, f"{out}/_checkpoint", delay_s).awaitTermination()
    return ticks_that_hold(spark, out, condition)


# The same rows over the whole sample table, in DuckDB SQL.
STREAM_RULE_CONDITIONS_SQL = r"""WITH ds AS (
  SELECT * FROM rule_samples QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY ingest_ts) = 1),
r AS (
  SELECT lower(trim(alert_id)) AS rid, expr, deleted,
    CASE WHEN regexp_full_match(trim(group_interval), '0*[1-9][0-9]*[sm]')
      THEN CAST(regexp_extract(trim(group_interval), '^([0-9]+)', 1) AS BIGINT)
        * CASE WHEN right(trim(group_interval), 1) = 'm' THEN 60 ELSE 1 END ELSE 30 END AS iv
  FROM rule_changes QUALIFY row_number() OVER (
    PARTITION BY lower(trim(alert_id)) ORDER BY ts DESC, change_id DESC) = 1),
s AS (SELECT r.rid, r.expr, (epoch_us(s.ts) // (iv * 1000000) + 1) * iv * 1000000 AS t,
        epoch_us(s.ingest_ts) AS ing, s.ts, s.sample_id, s.value
      FROM ds s JOIN r ON lower(trim(s.alert_id)) = r.rid
      WHERE NOT coalesce(r.deleted, false) AND s.value IS NOT NULL AND NOT isnan(s.value)),
k AS (SELECT rid, t, any_value(expr) AS expr, arg_max(value, (ts, sample_id)) AS value
      FROM s WHERE ing <= t + 60 * 1000000 GROUP BY rid, t),
c AS (SELECT *, regexp_extract(expr, '(==|!=|>=|<=|>|<)\s*[+-]?[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?\s*$', 1) AS sign,
        TRY_CAST(regexp_extract(expr, '([+-]?[0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) AS bound FROM k)
SELECT rid AS alert_id, make_timestamptz(t) AS eval_ts, value FROM c
WHERE CASE sign WHEN '==' THEN value = bound WHEN '!=' THEN value <> bound WHEN '>=' THEN value >= bound
  WHEN '<=' THEN value <= bound WHEN '>' THEN value > bound WHEN '<' THEN value < bound ELSE true END"""
