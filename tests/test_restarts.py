"""Alert state across evaluator starts and reloads, seeded from restored or carried-over state."""

import datetime as dt
import os

from rulefleet.plans.evaluator_jobs import alert_states_with_restarts, states_across_starts

CHANGES = ("change_id bigint, ts timestamp, manifest_name string, group_name string, "
           "group_interval string, alert string, alert_id string, expr string, for_text string, "
           "labels map<string,string>, annotations map<string,string>, deleted boolean")
HISTORY = ("series_id bigint, metric string, alert_id string, alert string, "
           "labels map<string,string>, state string, ts timestamp, value double, instance string")
STARTS = ("start_id bigint, instance string, start_ts timestamp, kind string, "
          "write_enabled boolean, read_enabled boolean")
SAMPLES = "sample_id bigint, alert_id string, ts timestamp, ingest_ts timestamp, value double"


def _ts(s):
    return dt.datetime.fromtimestamp(s, tz=dt.timezone.utc)


def test_golden_restart_restore_and_reload(spark):
    # made-up fleet: two rules, 30 s interval, hold 60 s; r1 is saved by vmalert-0
    changes = spark.createDataFrame([
        (1, _ts(0), "m", "g", "30s", "R1", "r1", "x", "1m", {}, {}, False),
        (2, _ts(0), "m", "g", "30s", "R2", "r2", "x", "1m", {}, {}, False),
    ], CHANGES)
    history = spark.createDataFrame([
        (1, "ALERTS_FOR_STATE", "r1", "R1", {}, None, _ts(90), 30.0, "vmalert-0"),
        (2, "ALERTS_FOR_STATE", "R1 ", "R1", {}, None, _ts(180), 30.0, "vmalert-0"),
    ], HISTORY)
    starts = spark.createDataFrame([
        (1, "vmalert-0", _ts(95), "start", True, True),     # restores r1 for tick 120
        (2, "vmalert-0", _ts(185), "reload", True, True),   # carries r1 over to tick 210
        (3, "vmalert-0", _ts(275), "start", True, None),    # unknown read: no restore
    ], STARTS)
    ticks = {"r1": [30, 60, 90, 120, 150, 180, 210, 240, 300, 330], "r2": [30, 60, 90, 120]}
    samples = spark.createDataFrame(
        [(i, a, _ts(t - 10), _ts(t - 8), 70.0)
         for i, (a, t) in enumerate((a, t) for a, ts in ticks.items() for t in ts)], SAMPLES)
    got = {(r.alert_id, int(r.eval_ts.timestamp())):
           (r.instance, int(r.active_at.timestamp()), r.state, r.seeded_by, r.seed_start_id)
           for r in states_across_starts(samples, changes, starts, history).collect()}
    v0 = "vmalert-0"
    assert got == {
        ("r1", 30): (v0, 30, "pending", None, None),
        ("r1", 60): (v0, 30, "pending", None, None),
        ("r1", 90): (v0, 30, "firing", None, None),
        ("r1", 120): (v0, 30, "firing", "restore", 1),
        ("r1", 150): (v0, 30, "firing", "restore", 1),
        ("r1", 180): (v0, 30, "firing", "restore", 1),
        ("r1", 210): (v0, 30, "firing", "reload", 2),
        ("r1", 240): (v0, 30, "firing", "reload", 2),
        ("r1", 300): (v0, 300, "pending", None, None),
        ("r1", 330): (v0, 300, "pending", None, None),
        ("r2", 30): (None, 30, "pending", None, None),
        ("r2", 60): (None, 30, "pending", None, None),
        ("r2", 90): (None, 30, "firing", None, None),
        ("r2", 120): (None, 30, "firing", None, None),
    }


def test_whole_tables_one_row_per_rule_and_tick(spark, data_dir):
    for scale in ("odd", "sf0.001"):
        df = alert_states_with_restarts(spark, os.path.join(data_dir, scale))
        n = df.count()
        assert n > 0
        assert df.select("alert_id", "eval_ts").distinct().count() == n
        assert df.filter("active_at > eval_ts").count() == 0
