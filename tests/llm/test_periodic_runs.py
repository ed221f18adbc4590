"""Runs of repeated words against a search over all periods."""

import random

import numpy as np
from pyspark.sql import functions as F

from rulefleet.llm.periodic_runs import WaveletTree, periodic_runs
from tests.llm.tables import documents, odd_documents


def _runs(w):
    """All maximal stretches of four or more periods, period by period."""
    found = set()
    for q in range(1, len(w) // 4 + 1):
        same = [a == b for a, b in zip(w, w[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                s, e = start, i + q
                smaller = any(w[s:e - r] == w[s + r:e] for r in range(1, q))
                if e - s >= max(6, 4 * q) and not smaller:
                    found.add((s, e - s, q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _collapsed(w, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(x for i, x in enumerate(w) if i not in gone)


def _check(docs):
    rows = docs.select("text", periodic_runs(F.col("text")).alias("f")).collect()
    for row in rows:
        w = (row.text or "").replace("\x1c", "?").replace("\x1f", "?").split()
        runs = [(r.start, r.length, r.period) for r in row.f.runs]
        assert row.f.n_words == len(w) and runs == _runs(w)
    return rows


def test_matches_a_search_over_all_periods(spark):
    rnd, texts = random.Random(3), []
    for _ in range(600):
        w = []
        for _ in range(rnd.randint(0, 9)):
            unit = [rnd.choice("abc"[:rnd.randint(1, 3)]) for _ in range(rnd.choice([1, 2, 3, 5, 8, 16, 19]))]
            w += (unit * rnd.choice([1, 2, 4, 6]))[rnd.randint(0, 2):]
        texts.append(" ".join(w))
    rows = _check(documents(spark, texts))
    assert any(len(row.f.runs) > 2 for row in rows)
    for row in rows:
        w = row.text.split()
        assert row.f.collapsed == _collapsed(w, _runs(w))


def test_a_long_text_and_nested_runs(spark):
    inner = ["x"] * 7 + ["y"]
    w = [f"w{n}" for n in range(3000)] + (inner * 5) + [f"v{n}" for n in range(400)] * 4
    row = documents(spark, [" ".join(w)]).select(periodic_runs(F.col("text")).alias("f")).first()
    got = [(r.start, r.length, r.period) for r in row.f.runs]
    assert got == sorted([(3000 + 8 * n, 7, 1) for n in range(5)] + [(3000, 40, 8), (3040, 1600, 400)],
                         key=lambda r: (r[0], r[2]))
    assert row.f.collapsed == _collapsed(w, got)


def test_successors_in_ranges_of_a_wavelet_tree():
    rnd = np.random.default_rng(8)
    values = rnd.permutation(300)
    low = rnd.integers(0, 299, 500)
    high = low + 1 + rnd.integers(0, 300, 500) % (300 - low)
    asked = values[low + rnd.integers(0, 300, 500) % (high - low)]
    want = [min((v for v in values[a:b] if v > x), default=-1) for a, b, x in zip(low, high, asked)]
    assert WaveletTree(values).successor(low, high, asked).tolist() == want


def test_odd_documents(spark):
    docs = odd_documents(spark)
    assert len(_check(docs.filter("length(text) < 1000 or text is null"))) > 0
    rows = docs.select("text", periodic_runs(F.col("text")).alias("f")).collect()
    assert len(rows) == docs.count()
    long = [[tuple(r) for r in row.f.runs] for row in rows if len(row.text or "") > 1000]
    assert long and all(runs == [(0, 30000, 5)] for runs in long)
    assert docs.limit(0).select(periodic_runs(F.col("text"))).count() == 0
