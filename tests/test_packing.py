"""Next-fit packing: golden sequence, brute force on skewed scopes, shard history."""

import random

import numpy as np

from rulefleet.operators.packing import (
    MUST_OPEN, fill_table, joined, next_fit, pack_next_fit, packed_from,
)
from rulefleet.operators.shards import shard_history


def brute_force(rows, limit):
    by = {}
    for r in rows:
        by.setdefault(r[0], []).append(r)
    out = {}
    for lst in by.values():
        lst.sort(key=lambda r: (r[1], r[2]))
        shard, fill, cum = -1, -1, 0
        for rank, (_, _, key, size) in enumerate(lst, 1):
            cum += size
            if size > limit:
                shard, fill, over = shard + 1, -1, True
            elif fill < 0 or fill + size > limit:
                shard, fill, over = shard + 1, size, False
            else:
                fill, over = fill + size, False
            out[key] = (shard, over, rank, cum)
    return out


def test_golden_sequence(spark):
    sizes = [60, 40, 1, 99, 150, 10]
    df = spark.createDataFrame([("s", i + 1, str(i + 1), s) for i, s in enumerate(sizes)],
                               "scope string, position long, key string, size long")
    rows = pack_next_fit(df, 100).orderBy("position").collect()
    assert [r.shard for r in rows] == [0, 0, 1, 1, 2, 3]
    assert [r.oversize for r in rows] == [False, False, False, False, True, False]
    hist = shard_history(df.drop("key"), 100).orderBy("revision").collect()
    assert [r.shard_count for r in hist] == [1, 1, 2, 2, 3, 4]
    assert [r.action for r in hist] == ["start", "reload", "restart", "reload", "restart",
                                        "restart"]
    assert [r.total_bytes for r in hist] == [60, 100, 101, 200, 350, 360]


def test_matches_brute_force_on_hot_scope(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(6000):
        # made-up items: most belong to one hot scope; some have no scope
        scope = "hot" if rnd.random() < 0.7 else rnd.choice(["a", "b", None])
        size = rnd.choice([0, rnd.randint(1, 120), rnd.randint(1, 40), 101])
        rows.append((scope, rnd.randint(0, 3000), f"k{i}", size))
    df = spark.createDataFrame(rows, "scope string, position long, key string, size long")
    expected = brute_force(rows, 100)
    for parts in (1, 5, 17):
        got = pack_next_fit(df, 100, num_partitions=parts).collect()
        assert len(got) == len(rows)
        bad = [r.key for r in got if expected[r.key] != (r.shard, r.oversize, r.item_rank, r.cum_size)]
        assert not bad, (parts, bad[:5])


def test_equal_sizes_settle_at_any_partition_count(spark):
    rows = [("s", i, f"{i:05d}", 30 + (i == 0)) for i in range(1400)]
    df = spark.createDataFrame(rows, "scope string, position long, key string, size long")
    expected = brute_force(rows, 100)
    for parts in (8, 70, 200):
        got = pack_next_fit(df, 100, num_partitions=parts).collect()
        assert {r.key: (r.shard, r.oversize, r.item_rank, r.cum_size) for r in got} == expected


def test_fill_table_agrees_with_packing_from_every_fill():
    rnd = random.Random(2)
    for _ in range(300):
        sizes = np.array([rnd.choice([0, rnd.randint(1, 9), rnd.randint(1, 24)])
                          for _ in range(rnd.randint(1, 25))], dtype=np.int64)
        table = fill_table(sizes, 20)
        for fill in range(MUST_OPEN, 21):
            opened, _, final = next_fit(sizes, 20, fill)
            assert packed_from(fill, 20, int(sizes.sum()), *table) == (opened.sum(), final)


def test_joined_tables_equal_the_table_of_all_items():
    rnd = random.Random(4)
    for _ in range(500):
        parts = [np.array([rnd.choice([0, 0, rnd.randint(1, 9), rnd.randint(1, 24)])
                           for _ in range(rnd.randint(0, 9))], dtype=np.int64) for _ in range(3)]
        tables = [(int(p.sum()), *fill_table(p, 20)) for p in parts]
        whole = joined(joined(tables[0], tables[1], 20), tables[2], 20)
        assert whole == joined(tables[0], joined(tables[1], tables[2], 20), 20)
        for fill in range(MUST_OPEN, 21):
            opened, _, final = next_fit(np.concatenate(parts), 20, fill)
            assert packed_from(fill, 20, *whole) == (opened.sum(), final)


def test_small_and_empty_items_leave_short_tables():
    assert [len(t) for t in fill_table(np.zeros(5000, dtype=np.int64), 100)] == [1, 1, 1]
    sizes = np.array([10, 0, 0, 0, 95] * 1000, dtype=np.int64)
    assert len(fill_table(sizes, 100)[0]) <= 2


def test_no_shard_over_limit_except_oversize(spark, data_dir):
    from pyspark.sql import functions as F

    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select(
        "doc_id", "lang", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("size"))
    packed = pack_next_fit(docs, 65536, scope="lang", position="doc_id", key="doc_id")
    shards = packed.groupBy("lang", "shard").agg(F.sum("size").alias("b"),
                                                F.max(F.col("oversize").cast("int")).alias("o"))
    assert shards.filter((F.col("b") > 65536) & (F.col("o") == 0)).count() == 0
    assert shards.count() == 42
    assert packed.count() == docs.count()
