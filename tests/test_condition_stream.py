"""Rule conditions over the sample stream: own and given conditions, restarts."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rulefleet.streaming.condition_stream import (
    STREAM_RULE_CONDITIONS_SQL, condition_rules, own_condition, start_condition_stream,
    stream_rule_conditions, ticks_that_hold,
)
from tests.oracle import compare, duck


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_matches_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    problems = compare(stream_rule_conditions(spark, root), duck(root), STREAM_RULE_CONDITIONS_SQL)
    assert not problems, problems


def test_own_condition(spark):
    cases = [("up == 0", 0.0, True), ("up == 0", 1.0, False), ("rate(x[5m]) > 0.5", 0.6, True),
             ("a <= 1e3 ", 1000.0, True), ("b != -2.5", -2.5, False), ("vector(1)", 7.0, True),
             ("a > b", 1.0, True)]
    df = spark.createDataFrame(cases, "expr string, value double, want boolean")
    assert df.filter(own_condition() != F.col("want")).count() == 0


def test_slices_in_any_order_with_restarts_and_a_given_condition(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    samples = spark.read.parquet(f"{root}/rule_samples.parquet")
    rules = condition_rules(spark.read.parquet(f"{root}/rule_changes.parquet"))
    inbox, out = (tempfile.mkdtemp(prefix="rulefleet-conditions-") for _ in range(2))
    for part in (2, 0, 1):
        samples.filter(F.pmod(F.hash("ingest_ts"), F.lit(3)) == part).coalesce(1) \
            .write.mode("append").parquet(inbox)
        start_condition_stream(spark.readStream.schema(samples.schema).parquet(inbox),
                               lambda: rules, out, f"{out}/ckpt").awaitTermination()
    low = F.col("value") < 10
    got = ticks_that_hold(spark, out, low)
    want = stream_rule_conditions(spark, root, condition=low)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


_ts = lambda s: None if s is None else dt.datetime.fromtimestamp(s, tz=dt.timezone.utc)
