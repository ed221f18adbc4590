"""Exact row positions without a single-task window."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from rulefleet.operators.ranking import row_positions


def test_positions_equal_row_number_with_a_hot_group(spark):
    # made-up rows: group "hot" holds a third of them, one group key is null
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 7 == 0, F.lit(None)).otherwise(
            F.concat(F.lit("g"), (F.col("id") % 11).cast("string"))).alias("grp"),
        ((F.col("id") * 7919) % 1000).alias("k"), "id")
    got = row_positions(df, [F.col("k").asc(), F.col("id").asc()], "pos", ["grp"])
    w = Window.partitionBy("grp").orderBy("k", "id")
    want = df.withColumn("pos", F.row_number().over(w).cast("bigint"))
    assert got.count() == 3000
    assert got.select("grp", "k", "id", "pos").exceptAll(want).count() == 0


def test_global_positions_are_one_to_n(spark):
    df = spark.range(1000).select(((F.col("id") * 37) % 1000).alias("k"))
    got = row_positions(df, [F.col("k").desc()], "pos").collect()
    assert sorted(r.pos for r in got) == list(range(1, 1001))
    assert all(r.pos == 1000 - r.k for r in got)


def test_neighbours_equal_lag_and_lead(spark):
    from rulefleet.operators.ranking import with_neighbour

    # made-up events with repeated times; ties broken by id
    df = spark.range(500).select("id", ((F.col("id") * 13) % 97).alias("t"))
    order = [F.col("t").asc(), F.col("id").asc()]
    got = with_neighbour(with_neighbour(df, order, ["id"], ["prev_id"], -1),
                         order, ["id"], ["next_id"], 1)
    w = Window.orderBy("t", "id")
    want = df.withColumn("prev_id", F.lag("id").over(w)).withColumn("next_id", F.lead("id").over(w))
    assert got.count() == 500
    assert got.select("id", "t", "prev_id", "next_id").exceptAll(want).count() == 0
