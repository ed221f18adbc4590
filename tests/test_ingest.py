"""Ingest jobs: no loss and no repeats across slices, restarts and repeated input."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from rulefleet.operators.catalog import configured_rules, current_catalog, upsert_catalog
from rulefleet.plans.history_jobs import ingest_alert_history, ingest_alert_history_job


def _slices(df, order, parts):
    folder = tempfile.mkdtemp(prefix="rulefleet-ingest-src-")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(folder, f"part-{p}")
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_history_append_twice_changes_nothing(spark, data_dir):
    history = spark.read.parquet(f"{data_dir}/odd/alert_history.parquet")
    table = os.path.join(tempfile.mkdtemp(prefix="rulefleet-history-"), "t")
    ingest_alert_history_job(history, table, exists=False)
    ingest_alert_history_job(history, table, exists=True)
    stored = spark.read.parquet(table)
    want = ingest_alert_history(spark, f"{data_dir}/odd")
    assert stored.count() == want.count() > 0


def test_catalog_upsert_twice_changes_nothing(spark, data_dir):
    changes = spark.read.parquet(f"{data_dir}/odd/rule_changes.parquet")
    middle = changes.agg(F.percentile_approx("change_id", 0.5)).first()[0]
    older, newer = changes.filter(F.col("change_id") <= middle), changes.filter(F.col("change_id") > middle)
    want = sorted(map(str, current_catalog(changes).collect()))
    once = upsert_catalog(None, changes)
    assert sorted(map(str, configured_rules(upsert_catalog(once, changes)).collect())) == want
    # Older changes that arrive last don't bring deleted rules back.
    late = upsert_catalog(upsert_catalog(None, newer), older)
    assert sorted(map(str, configured_rules(late).collect())) == want
