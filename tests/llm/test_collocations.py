"""Phrase counts and collocations against plain counting."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rulefleet.llm import collocations as co
from tests.llm.tables import documents, odd_documents


def _pieces(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall("[^\x20\x09]+", p) for p in re.split("[.,;:!?\x0a-\x0d]", lower)]


def _brute_force(rows, least, top):
    """The best phrases of (language, text) rows, by counting every phrase in a table."""
    counts, sizes = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for w in _pieces(text):
            sizes[lang] += len(w)
            for i in range(len(w)):
                for m in range(1, min(5, len(w) - i) + 1):
                    counts.setdefault(lang, Counter())[tuple(w[i:i + m])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        longer = Counter()
        for p, a in found.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    longer[p[i:i + m]] = max(longer[p[i:i + m]], a)
        scored = []
        for p, a in found.items():
            if longer[p] < a:
                score, k = min((1000 * a * sizes[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, rank, p.decode(), -a, l, r, sizes[lang], -score)
                for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def _texts(n, words, seed=5):
    """Made-up sentences in which some words follow each other often."""
    rnd = random.Random(seed)
    vocabulary = [f"{c}{n}" for n in range(words) for c in ("É", "b", "Zu")]
    for _ in range(n):
        out = []
        for _ in range(rnd.randint(0, 40)):
            out += rnd.choice([vocabulary[:1 + rnd.randrange(6)], [rnd.choice(vocabulary)]])
            out[-1] += rnd.choice(["", "", "", "", ",", ". ", "\n", " !", "\t"])
        yield rnd.choice(["en", "en", "fr", None]), " ".join(out)


@pytest.mark.parametrize("most_words", [4_000_000, 3])
def test_matches_plain_counting(spark, monkeypatch, most_words):
    monkeypatch.setattr(co, "MOST_WORDS", most_words)  # 3: too many frequent words to list
    rows = list(_texts(400, 30)) + [("en", None), ("en", ""), ("xx", "one two " * 30)]
    df = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for top in (2000, 7):
        got = sorted(map(tuple, co.collocations(df, min_count=12, top=top).collect()))
        assert got == _brute_force(rows, 12, top) and got


def test_ranges_within_a_frequent_phrase(spark, monkeypatch):
    # Most windows start with the same two words, so that bounds fall between their continuations.
    monkeypatch.setattr(co, "_RANGE_WINDOWS", 100)
    rnd = random.Random(2)
    rows = [("en", " ".join(f"of the {rnd.choice('abcdefgh')} {rnd.choice('xyz')}," for _ in range(30)))
            for _ in range(100)]
    df = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, co.collocations(df, min_count=20).collect())) == _brute_force(rows, 20, 2000)


@pytest.mark.parametrize("frequent", [None, np.arange(-3, 9)])
def test_automata_unite_and_survive_packing(frequent):
    rnd = np.random.default_rng(3)
    paths = rnd.integers(1, 4, (500, 5))
    for n in range(1, 5):
        paths[(paths[:, n - 1] == 0) | (rnd.random(500) < 0.2), n] = 0
    halves = [co.CountAutomaton(p, np.ones(len(p), np.int64)) for p in (paths[:200], paths[200:])]
    back = [co._unpacked(co._packed(a.paths, a.weights, a.fresh, frequent), frequent) for a in halves]
    whole = co.CountAutomaton(np.concatenate([p for p, _ in back]), np.concatenate([w for _, w in back]))
    for length in range(1, 6):
        found, counts = whole.states(length)
        want = Counter(tuple(p[:length]) for p in paths.tolist() if p[length - 1])
        assert dict(zip(map(tuple, found.tolist()), counts.tolist())) == want


def test_listed_words_are_numbered_by_frequency():
    frequent = co.FrequentWords(np.array([7, -5, 90, 3]), np.array([10, 40, 20, 10]))
    assert frequent.codes.tolist() == [0, -5, 90, 7, 3]
    assert [frequent.number(c) for c in (-5, 90, 7, 3, 0, 91, -6)] == [1, 2, 3, 4, 0, 0, 0]
    none = co.FrequentWords(np.array([], np.int64), np.array([], np.int64))
    assert none.codes.tolist() == [0] and none.number(5) == 0


def test_packed_automata_do_not_grow_with_the_list_of_words():
    # Made-up texts of 200 words, beside which the longer list has words that occur less.
    texts = [" ".join(random.Random(n).choices([f"w{i}" for i in range(200)], k=500)) for n in range(20)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    used = np.unique(np.concatenate([p[:, 0] for p in co._windows([batch], None)]))
    others = np.random.default_rng(1).integers(-1 << 63, 1 << 63, 50_000, np.int64)

    def size(extra):
        frequent = co.FrequentWords(np.append(others[:extra], used), np.repeat([100, 500], [extra, len(used)]))
        automata = [co.CountAutomaton(p, np.ones(len(p), np.int64)) for p in co._windows([batch], frequent)]
        return sum(len(co._packed(a.paths, a.weights, a.fresh, frequent)) for a in automata)

    assert len(used) == 200 and size(50_000) == size(0)


def test_odd_documents(spark):
    rows = [(r.source, r.text) for r in odd_documents(spark).selectExpr("nullif(string(row), '2') source", "text").collect()]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, f int, phrase string")
    assert sorted(map(tuple, co.collocations(docs, min_count=2).collect())) == _brute_force(rows, 2, 2000)
    assert co.collocations(docs.limit(0)).count() == 0
    assert co.collocations(documents(spark, [None, "..."]).selectExpr("'en' lang", "text")).count() == 0
