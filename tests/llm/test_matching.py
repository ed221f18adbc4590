"""Near duplicates, decontamination and quotation links against brute force."""

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import functions as F

from rulefleet.llm import golay, near_duplicates
from rulefleet.llm.components import connected_components
from rulefleet.llm.decontamination import benchmark_matches
from rulefleet.llm.near_duplicates import (
    fingerprint, near_duplicate_groups, print_links, simhash, without_near_duplicates,
)
from rulefleet.llm.quote_links import unquoted_conversations
from rulefleet.llm.text import term_bytes
from tests.llm.tables import documents, odd_documents


def test_golay_keys_meet_within_two_bits():
    rnd = np.random.default_rng(1)
    words = rnd.integers(0, 1 << 23, 3000)
    for flips in ((), (3,), (0, 22), (7, 11)):
        other = words.copy()
        for bit in flips:
            other ^= 1 << bit
        a, b = golay.codeword_keys(words), golay.codeword_keys(other)
        assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).all()


def _groups(prints, most=4):
    """The smallest reachable position for each print, by comparing all pairs."""
    label = list(range(len(prints)))
    find = lambda n: n if label[n] == n else find(label[n])
    for i, a in enumerate(prints):
        for j in range(i):
            if ((a ^ prints[j]) & (1 << 64) - 1).bit_count() <= most:
                low, high = sorted((find(i), find(j)))
                label[high] = low
    return [find(n) for n in range(len(prints))]


def _chained_prints():
    rnd, prints = random.Random(9), []
    for _ in range(60):
        value = rnd.getrandbits(64)
        for _ in range(rnd.choice([1, 2, 9])):
            for _ in range(rnd.choice([0, 2, 4, 4, 5])):
                value ^= 1 << rnd.randrange(64)
            prints.append(value - (1 << 64) if value >> 63 else value)
    return prints


def test_groups_match_brute_force(spark):
    prints = _chained_prints()
    df = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(df).collect()}
    assert [got[n] for n in range(len(prints))] == _groups(prints)


def test_groups_keep_to_the_given_distance(spark):
    prints = [0, 0b11, 0b11111]  # 2, 3 and 5 bits apart
    df = spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long")
    for most in (1, 2, 3):
        got = {r.doc_id: r.component_id for r in near_duplicate_groups(df, most).collect()}
        assert [got[n] for n in range(len(prints))] == _groups(prints, most)


def test_blocks_of_a_large_group_lose_no_link(spark):
    prints = [int(n) for n in range(0, 1 << 9)]  # all within one key's group
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    roots = connected_components(print_links(df, block=20)).collect()
    assert {r.node for r in roots} == set(prints) and {r.root for r in roots} == {0}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "The quick brown fox jumps over the lazy dog".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(6)]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 3)
    assert simhash(" ".join(words)) & (1 << 64) - 1 == want
    assert simhash(" \n") == 0


def test_one_copy_of_each_group_stays(spark):
    rnd = random.Random(3)
    text = [" ".join(f"w{rnd.randrange(999)}" for _ in range(300)) for _ in range(20)]
    docs = documents(spark, text + text[:5] + [text[7].upper()])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))


def test_near_duplicates_take_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    kept = without_near_duplicates(docs).collect()
    assert 0 < len(kept) < docs.count()
    assert len({r.text for r in kept if r.text and r.text.strip()}) == len(
        {r.text for r in docs.collect() if r.text and r.text.strip()})
    assert without_near_duplicates(docs.limit(0)).count() == 0
    assert docs.select(fingerprint(F.col("text")).alias("f")).filter("f is null").count() == 0


def _hits(text, items, width=10):
    words, hit, found = term_bytes(text or ""), set(), set()
    for key, item in items:
        w = term_bytes(item or "")
        for s in range(max(1, len(w) - width + 1)) if w else ():
            part = w[s:s + width]
            for i in range(len(words) - len(part) + 1):
                if words[i:i + len(part)] == part:
                    hit |= set(range(i, i + len(part)))
                    found.add(str(key))
    return len(words), sorted(hit), sorted(found)


def test_benchmark_matches_equal_brute_force(spark):
    rnd = random.Random(8)
    pool = [f"w{n}" for n in range(12)]
    items = [(n, " ".join(rnd.choices(pool, k=rnd.choice([3, 10, 16])))) for n in range(12)]
    items += [(12, None), (13, ""), (0, items[1][1])]
    texts = [" ".join(rnd.choices(pool, k=40)) for _ in range(150)]
    texts += [f"Été, {t} {i[1]}; END" for t, i in zip(texts, items)] + [None, ""]
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = benchmark_matches(documents(spark, texts), table).select("doc_id", "matches.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.hit_words, r["items"]) == _hits(texts[r.doc_id], items), texts[r.doc_id]


def test_passages_with_a_word_put_in_are_near_matches(spark):
    item = "one two three four five six seven eight nine ten".split()
    table = spark.createDataFrame([(5, " ".join(item))], "item_id long, text string")
    changed = " ".join([*item[:1], "extra", *item[1:]])
    row = benchmark_matches(documents(spark, [changed, "one two and nothing else"]), table) \
        .orderBy("doc_id").select("matches.*").collect()
    assert row[0]["items"] == [] and row[0].near_items == ["5"] and row[1].near_items == []


def test_decontamination_takes_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    table = spark.createDataFrame([(1, "same text twice over")], "item_id long, text string")
    rows = benchmark_matches(docs, table)
    assert rows.count() == docs.count()
    assert {r.text for r in rows.filter(F.size("matches.hit_words") > 0).collect()} == {
        "Same text twice over."}
    assert rows.filter("matches.n_words is null").count() == 0
    assert benchmark_matches(docs, table.limit(0)).count() == docs.count()
    assert benchmark_matches(docs.limit(0), table).count() == 0


# Made-up chat turns for the tests below.
CHAT = [
    (1, 0, "user", "How do I sort a list?\nIt is long."),
    (1, 1, "assistant", "> How do I  SORT a list?\nUse sorted."),
    (1, 2, "user", "Something else: what is a set?"),
    (1, 3, "user", "> > How do I sort a list?\n> Use sorted.\nThanks."),
    (1, 4, "assistant", "> Something else: what is a set?\nNo order, no repeats."),
    (2, 0, "user", "> Use sorted.\nA quote from elsewhere."),
    (2, 0, "user", "> Use sorted.\nA quote from elsewhere."),
    (None, None, None, None),
]


def test_quotes_become_links_and_order(spark):
    df = spark.createDataFrame(CHAT, "conv_id long, turn int, role string, text string")
    rows = unquoted_conversations(df).orderBy("conv_id", "position").collect()
    assert [(r.turn, r.reply_to, r.thread, r.depth) for r in rows if r.conv_id == 1] == [
        (0, None, 0, 0), (1, 0, 0, 1), (3, 1, 0, 2), (2, None, 2, 0), (4, 2, 2, 1)]
    assert [r.text for r in rows if r.conv_id == 2] == ["A quote from elsewhere."] * 2
    assert len(rows) == len(CHAT) and not any(">" in r.text for r in rows)
    assert unquoted_conversations(df.limit(0)).count() == 0


def test_quotes_lead_to_the_message_that_wrote_them_last_and_whole(spark):
    # Made-up chat turns for the test; lines recur in several messages.
    chat = [
        (0, "Good day.\nHow are you?"),
        (1, "Good day.\nHow are you?\nThe tests fail."),
        (2, "> Good day.\n> How are you?\n> The tests fail.\nWhich ones?"),
        (3, "Good day.\nHow are you?\nI fixed one. The other needs a new\ndisk and more time. Wait."),
        (4, "> Good day. How\n> are you? The tests\n> fail.\nStill?"),
        (5, "> The other needs\n> a new disk and\n> more time.\nFine."),
        (6, "I fixed one.\nGood day."),
        (7, "> How are you?\n> I fixed one. The other needs a new\nThanks."),
        (8, "> Good day.\nBye."),
    ]
    df = spark.createDataFrame([(1, turn, "user", text) for turn, text in chat],
                               "conv_id long, turn int, role string, text string")
    found = {r.turn: r.reply_to for r in unquoted_conversations(df).collect()}
    assert found == {0: None, 1: None, 2: 1, 3: None, 4: 1, 5: 3, 6: None, 7: 3, 8: 6}


def test_long_threads_lead_to_their_first_message(spark):
    chat = [(1, n, "user", (f"> line {n - 1}\n" if n else "") + f"line {n}") for n in range(300)]
    df = spark.createDataFrame(chat, "conv_id long, turn int, role string, text string")
    rows = unquoted_conversations(df).collect()
    assert {(r.turn, r.thread, r.depth) for r in rows} == {(n, 0, n) for n in range(300)}


def test_prints_that_differ_in_four_bits_share_a_key():
    rnd = np.random.default_rng(4)
    prints = rnd.integers(-1 << 63, 1 << 63, 4000, dtype=np.int64)
    others = prints.copy()
    for row in range(len(others)):
        for bit in rnd.choice(64, 4, replace=False):
            others[row] ^= np.int64(1) << np.int64(bit) if bit < 63 else np.int64(-1 << 63)

    def keys(values):
        found = {}
        for batch in near_duplicates._keys([pa.RecordBatch.from_arrays([pa.array(values)], ["print"])]):
            for key, value in zip(*(c.to_pylist() for c in batch.columns)):
                found.setdefault(value, set()).add(key)
        return found

    a, b = keys(prints), keys(others)
    assert all(a[x] & b[y] for x, y in zip(prints.tolist(), others.tolist()))
