"""Rollouts onto catalogs that exist: later files win, repeats change nothing, commits are safe."""

import os
import re

import pytest
import yaml
from pyspark.sql import functions as F
from rulefleet.sources.tables import VersionedTable


def _files(spark, texts):
    rows = [(path, f"kind: VMRule\nmetadata: {{name: {name}}}\nspec: {{groups: [{{name: g, rules: [{{alert: {alert}}}]}}]}}\n")
            for path, name, alert in texts]
    return spark.createDataFrame(rows, "path string, text string").withColumn(
        "written_ts", F.lit("2024-03-04").cast("timestamp"))


def test_a_failed_commit_leaves_the_last_version(spark, tmp_path):
    table = VersionedTable(spark, f"{tmp_path}/t")
    assert table.read() is None
    for n in range(1, 6):
        table.commit(spark.range(n))
    assert table.read().count() == 5 and len(os.listdir(f"{tmp_path}/t")) == 2
    with pytest.raises(Exception, match="stopped"):
        table.commit(spark.range(9).withColumn("id", F.when(F.col("id") < 7, F.col("id")).otherwise(
            F.raise_error(F.lit("stopped")).cast("long"))))
    os.makedirs(f"{tmp_path}/t/version=000000000009")  # as left by a job that was killed while writing
    assert VersionedTable(spark, f"{tmp_path}/t").read().count() == 5


def _valid_documents(text):
    try:
        docs = list(yaml.load_all(text, Loader=yaml.CSafeLoader))
    except yaml.YAMLError:
        return []
    good = all(isinstance(d, dict) and d.get("kind") == "VMRule" and (d.get("metadata") or {}).get("name")
               and isinstance((d.get("spec") or {}).get("groups"), list) for d in docs)
    return docs if good else []
