"""Bottom-k fingerprints against exact sets of shingles."""

import random

import pytest
from pyspark.sql import functions as F

from rulefleet.llm.fingerprints import (
    containment, distinct_shingles, fingerprint, merge_fingerprints, merged, resemblance,
)
from tests.llm.tables import documents, odd_documents


def _shingles(text):
    w = (text or "").split()
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


def _pairs(n_words):
    """Made-up texts that share from none to all of their first words."""
    rnd = random.Random(4)
    word = lambda: f"w{rnd.randrange(10 ** 6)}"
    for share in (0, 0.25, 0.5, 0.8, 1):
        common = [word() for _ in range(int(n_words * share))]
        yield tuple(" ".join(common + [word() for _ in range(n_words - len(common))]) for _ in "ab")


def _measures(spark, pairs):
    df = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fingerprint(F.col("a")).alias("p"), fingerprint(F.col("b")).alias("q"))
    p, q = F.col("p"), F.col("q")
    return df.select("a", "b", resemblance(p, q).alias("r"), containment(p, q).alias("c"),
                     distinct_shingles(p).alias("n"), distinct_shingles(merged(p, q)).alias("u")).collect()


def test_exact_while_fingerprints_hold_all_shingles(spark):
    for row in _measures(spark, list(_pairs(60)) + [("one two", "one two"), ("", "x"), ("", None)]):
        a, b = _shingles(row.a), _shingles(row.b)
        assert row.r == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert row.c == (pytest.approx(len(a & b) / len(a)) if a else None)
        assert row.n == len(a)


def test_estimates_of_long_texts_are_near(spark):
    for row in _measures(spark, list(_pairs(5000))):
        a, b = _shingles(row.a), _shingles(row.b)
        assert row.r == pytest.approx(len(a & b) / len(a | b), abs=0.15)
        assert row.c == pytest.approx(len(a & b) / len(a), abs=0.2)
        assert row.n == pytest.approx(len(a), rel=0.3) and row.u == pytest.approx(len(a | b), rel=0.3)


def test_merged_groups_equal_the_fingerprint_of_all_their_shingles(spark):
    texts = [t for pair in _pairs(300) for t in pair] + [None, ""]
    docs = documents(spark, texts).withColumn(
        "part", F.when(F.col("text").isNotNull() & (F.col("text") != ""), F.col("doc_id") % 3)) \
        .withColumn("print", fingerprint(F.col("text")))
    got = {r.part: r.print for r in merge_fingerprints(docs, ["part"], "print").collect()}
    hashes = {r.doc_id: r.h for r in docs.select(
        "doc_id", fingerprint(F.col("text"), size=10 ** 6).alias("h")).collect()}
    for part in range(3):
        whole = set().union(*[set(hashes[n]) for n in range(len(texts) - 2) if n % 3 == part])
        assert got[part] == sorted(whole)[:128]
    assert got[None] == []


def test_odd_documents(spark):
    docs = odd_documents(spark)
    rows = docs.select("text", fingerprint(F.col("text")).alias("print")).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert len(row.print) == min(128, len(_shingles(row.text)))
    empty = docs.limit(0).withColumn("print", fingerprint(F.col("text")))
    assert empty.count() == merge_fingerprints(empty, ["doc_id"], "print").count() == 0
