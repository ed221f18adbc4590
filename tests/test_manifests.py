"""Manifest files: parsing and validation, flattening, export and import round trip."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rulefleet.operators.catalog import (
    expand_rules, generate_keys, load_test_manifests,
)
from rulefleet.sources.manifests import (
    parse_manifest_files, scan_manifest_folder, with_rule_documents,
    write_manifest_files,
)

GOOD = """apiVersion: operator.victoriametrics.com/v1beta1
kind: VMRule
metadata:
  name: m-1
spec:
  groups:
  - name: g
    interval: 1m
    rules:
    - alert: A
      expr: up == 0
      for: 5m
      labels: {severity: info, alert_id: a_1}
      annotations: {summary: "Сервис: ⚠ \\"quoted\\""}
    - alert: B
      expr: vector(1)
"""


def _files(spark, rows):
    return spark.createDataFrame(rows, "path string, text string")


def _generated_rules(spark):
    keys = generate_keys(spark, 3, 4)
    r = expand_rules(keys)
    return r.select("manifest_name", "group_name", F.lit("30s").alias("group_interval"),
                    "alert_id", "alert", "expr",
                    F.concat(F.col("for_s").cast("string"), F.lit("s")).alias("for_text"),
                    "labels", "annotations")


def test_manifests_go_to_a_target_with_a_scheme(spark):
    out = "file://" + tempfile.mkdtemp(prefix="rulefleet-scheme-")
    docs = load_test_manifests(generate_keys(spark, 2, 3))
    written = write_manifest_files(docs.withColumnRenamed("path", "file_name"), out, with_text=True)
    rows = written.collect()
    assert {r.file_name for r in rows} == {"vmrules/vmrule-00001.yaml", "vmrules/vmrule-00002.yaml"}
    parsed = parse_manifest_files(scan_manifest_folder(spark, out)).collect()
    assert {p.text for p in parsed} == {r.text for r in rows}
    assert {p.docs[0].labels["vmrule-index"] for p in parsed} == {"1", "2"}
    assert {p.docs[0].labels["app"] for p in parsed} == {"alertmanager-loadtest"}
    with pytest.raises(Exception):
        write_manifest_files(docs.withColumnRenamed("path", "file_name"), "nowhere://x/y")


def test_few_files_are_parsed_at_a_time(spark, capsys):
    files = spark.createDataFrame([("a.yaml", "kind: VMRule")], "path string, text string")
    for parsed in (parse_manifest_files(files), with_rule_documents(files)):
        parsed.filter("size(docs) > 0").explain()
        plan = capsys.readouterr().out
        assert plan.count("BatchEvalPython") == 1 and "InPandas" not in plan
