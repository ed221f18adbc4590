"""The saved alert series: ``ALERTS`` (state) and ``ALERTS_FOR_STATE`` (active_at)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulefleet.functions.ids import normalize_id

ALERTS = "ALERTS"
FOR_STATE = "ALERTS_FOR_STATE"


def normalized_history(history: DataFrame) -> DataFrame:
    """Saved series with ``alert_id`` normalized (trim, lower, ``-`` as ``_``)."""
    return history.withColumn("alert_id", normalize_id("alert_id"))


def dedup_history(history: DataFrame) -> DataFrame:
    """One row per (metric, normalized id, instance, ts): the smallest series_id.

    Values of the kept row come along in one ``min_by`` over a struct, an
    aggregation with map-side combine rather than a window over a hot id.
    """
    h = normalized_history(history)
    cols = ["series_id", "alert", "state", "value", "labels"]
    packed = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("series_id"))
    return (h.groupBy("metric", "alert_id", "instance", "ts").agg(packed.alias("r"))
            .select("metric", "alert_id", "instance", "ts",
                    *[F.col(f"r.{c}").alias(c) for c in cols])
            .withColumn("state", F.when(F.col("metric") == ALERTS, F.col("state")))
            .withColumn("date", F.to_date("ts")))
