"""Dumps judged by their whole text, read from files, and compared with log and plan."""

import json
import os
import re

import pytest
import yaml
from pyspark.sql import functions as F
from rulefleet.plans import drift_jobs, shard_jobs
from rulefleet.sources.configmaps import configmap_items, parse_configmap_dumps, read_dump_files

GOOD = '{"items": [{"metadata": {"name": "a-rulefiles-0", "namespace": "n"}, "data": {"é": "\\u00e9"}}%s]}'


def test_validity_is_that_of_the_whole_body(spark):
    # Made-up bodies; those that aren't valid JSON objects are marked with None.
    bodies = {GOOD % "": 1, (GOOD % "") + " x": None, (GOOD % "") + "]": None, (GOOD % "") + "}": None,
              (GOOD % "") + ', "items": []': None, (GOOD % "") + ", {}": None, (GOOD % "")[:-1]: None, "": None,
              "{'items': []}": None, '{"items": []}': 0, "{}": 0,
              GOOD % ', {"metadata": {"name": "b"}, "data": "text"}': 2,
              GOOD % ', {"metadata": {"name": "b"}, "data": [1]}, {"metadata": {"name": "c"}, "data": null}': 3}
    dumps = spark.createDataFrame([(n, b) for n, b in enumerate(bodies)] + [(99, None)], "dump_id long, body string")
    bad = {r.dump_id for r in parse_configmap_dumps(dumps).filter("bad").collect()}
    assert bad == {n for n, items in enumerate(bodies.values()) if items is None} | {99}
    items = configmap_items(dumps, ["dump_id"]).collect()
    for n, size in enumerate(bodies.values()):
        mine = sorted((r for r in items if r.dump_id == n), key=lambda r: r.item_pos)
        assert len(mine) == (size or 0) and all(r.data is None for r in mine[1:])
        assert not mine or mine[0].data == {"é": "é"}


def test_dump_files_are_read_like_the_table(spark, tmp_path):
    for n, text in enumerate([GOOD % "", json.dumps(json.loads(GOOD % ""), indent=2), "{"]):
        (tmp_path / f"{n}.json").write_text(text, encoding="utf-8")
    dumps = read_dump_files(spark, str(tmp_path))
    assert dumps.select("dump_id").distinct().count() == 3 and dumps.filter("fetched_ts is null").count() == 0
    shards = shard_jobs.rule_shards(dumps).collect()
    assert [(r.namespace, r.name, r.data) for r in shards] == [("n", "a-rulefiles-0", {"é": "é"})] * 2


def _tables(spark, data_dir, scale):
    read = lambda name: spark.read.parquet(f"{data_dir}/{scale}/{name}.parquet").collect()
    latest = {}
    for r in read("configmap_dumps"):
        try:
            items = json.loads(r.body)["items"]
        except ValueError:
            continue
        latest[r.namespace] = max(latest.get(r.namespace, (r.fetched_ts, r.dump_id, items)),
                                  (r.fetched_ts, r.dump_id, items), key=lambda d: d[:2])
    return latest, read


def _seconds(text):
    found = re.fullmatch("([0-9]+)([sm])", str(text or "").strip())
    return int(found[1]) * (60 if found[2] == "m" else 1) if found else 0


@pytest.mark.parametrize("scale", ["odd", "sf0.01", "sf0.1"])
def test_deployed_rules_against_the_log(spark, data_dir, scale):
    latest, read = _tables(spark, data_dir, scale)
    log, want = {}, {}
    for r in read("rule_changes"):
        log.setdefault(r.alert_id.strip(), []).append(r)
    for namespace, (fetched, dump, items) in latest.items():
        for text in (t for i in items if "rulefiles" in i["metadata"]["name"] for t in (i.get("data") or {}).values()):
            try:
                docs = list(yaml.load_all(text, Loader=yaml.CSafeLoader))
            except yaml.YAMLError:
                continue
            for rule in (r for d in docs if isinstance(d, dict) and d.get("kind") == "VMRule"
                         for g in d["spec"]["groups"] for r in g.get("rules") or []):
                labels = rule.get("labels") or {}
                if "alert_id" not in labels:
                    continue
                key = str(labels["alert_id"]).strip()
                known = [r for r in log.get(key, ()) if r.ts <= fetched]
                v = max(known, key=lambda r: (r.ts, r.change_id), default=None)
                status = "unknown" if v is None else "removed" if v.deleted else "current" if (
                    rule.get("expr"), _seconds(rule.get("for")), labels.get("severity")) == (
                    v.expr, _seconds(v.for_text), v.labels.get("severity")) else "outdated"
                n, old = want.get((namespace, key, dump), (0, ""))
                want[namespace, key, dump] = n + 1, max(old, status)
    got = drift_jobs.deployed_rule_drift(spark, os.path.join(data_dir, scale)).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == want and len(got) == len(want) > 0
