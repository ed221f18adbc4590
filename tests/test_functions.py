"""Column functions: sizes, durations, natural order, deterministic draws."""

from pyspark.sql import functions as F

from rulefleet.functions import (
    duration_seconds, map_value_bytes, map_value_chars, natural_key, readable_size,
    uniform_choice,
)
from rulefleet.operators.catalog import generate_keys


def test_readable_size_boundaries(spark):
    cases = [(1048576, "1.00 MB"), (1048575, "1024.00 KB"), (1003981, "980.45 KB"),
             (870502, "850.10 KB"), (123392, "120.50 KB"), (1152, "1.12 KB"),
             (1024, "1.00 KB"), (1023, "1023 bytes"), (0, "0 bytes")]
    df = spark.createDataFrame([(s,) for s, _ in cases], "size bigint")
    got = dict(df.select("size", readable_size("size").alias("s")).collect())
    assert got == dict(cases)


def test_map_sizes_count_values_only(spark):
    df = spark.createDataFrame([({"x": "abc", "y": "привет"},), ({},), (None,)],
                               "data map<string,string>")
    rows = df.select(map_value_chars("data").alias("c"), map_value_bytes("data").alias("b")).collect()
    assert [(r.c, r.b) for r in rows] == [(9, 15), (0, 0), (0, 0)]


def test_durations(spark):
    df = spark.createDataFrame([("30s",), ("5m",), (" 5m",), ("5 m",), (None,), ("1h",)], "t string")
    got = [r[0] for r in df.select(duration_seconds("t", default=7)).collect()]
    assert got == [30, 300, 300, 7, 7, 7]


def test_natural_order(spark):
    paths = ["r-10.yaml", "r-2.yml", "r-1.yaml", "a01", "a1", "a", "a-1", "vmrule-10-v2.yaml",
             "vmrule-10.yaml", "x99999999999999999999", "x100000000000000000000"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = [r[0] for r in df.orderBy(natural_key("p"), "p").collect()]
    assert got.index("r-1.yaml") < got.index("r-2.yml") < got.index("r-10.yaml")
    assert got.index("a") < got.index("a01") < got.index("a1")
    assert got.index("a1") < got.index("a-1")
    assert got.index("vmrule-10-v2.yaml") < got.index("vmrule-10.yaml")
    assert got.index("x99999999999999999999") < got.index("x100000000000000000000")


def test_draws_are_uniform_and_repeatable(spark):
    keys = generate_keys(spark, 1000, 200, seed=42)
    counts = dict(keys.groupBy("severity").count().collect())
    assert counts == {"info": 66534, "warning": 66685, "critical": 66781}
    again = generate_keys(spark, 1000, 200, seed=42).repartition(7)
    assert keys.exceptAll(again).count() == 0
    a = generate_keys(spark, 10, 200, seed=43).withColumnRenamed("severity", "s43")
    b = generate_keys(spark, 10, 200, seed=42).withColumnRenamed("severity", "s42")
    j = a.join(b, ["manifest_index", "rule_index"])
    assert j.filter(F.col("s43") != F.col("s42")).count() > 0


def test_missing_key_gets_no_draw(spark):
    df = spark.createDataFrame([(None,), (5,)], "k bigint")
    got = [r[0] for r in df.select(uniform_choice("x", ["a", "b"], ["k"])).collect()]
    assert got[0] is None and got[1] in ("a", "b")
