"""Packing and sharding lose no document and keep their laws."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rulefleet.llm.packing import SumOfSquaresPacker, pack_documents
from rulefleet.llm.sharding import shard_by_bytes
from rulefleet.llm.token_counts import default_tokenizer
from tests.llm.tables import ODD_TEXTS, documents, odd_documents


@pytest.mark.parametrize("max_open", [3, 512])
def test_packer_keeps_every_id_and_fills_windows(max_open):
    rnd = np.random.default_rng(3)
    docs = [np.arange(n) for n in rnd.integers(1, 300, 2000)]
    packer, windows = SumOfSquaresPacker(64, max_open), []
    for number, ids in enumerate(docs):
        windows += packer.add(number, ids)
    windows += packer.finish()
    sizes = [sum(len(p[3]) for p in w) for w in windows]
    assert max(sizes) == 64 and sum(s < 64 for s in sizes) <= 1
    pieces = defaultdict(dict)
    for doc, start, total, ids in (p for w in windows for p in w):
        assert total == len(docs[doc])
        pieces[doc][start] = ids
    for number, ids in enumerate(docs):
        got = pieces[number]
        assert np.array_equal(np.concatenate([got[s] for s in sorted(got)]), ids)


def test_pouring_closes_only_the_windows_beyond_the_limit():
    packer, cut = SumOfSquaresPacker(1000, 8), set()
    for number in range(40):
        # Made-up sizes of which no two fit together.
        for window in packer.add(number, np.arange(501 + number)):
            cut |= {doc for doc, _, total, ids in window if len(ids) < total}
    assert packer.levels.sum() == 8 and sum(map(len, packer.open.values())) == 8
    assert len(cut) < 40


def test_packed_documents_round_trip(spark):
    path = default_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "end <|endoftext|> start", "a" + " " * 2_000_000 + "b", "\n" * 1_000_000]
    rows = pack_documents(documents(spark, texts), path).collect()
    sequences, docs = defaultdict(list), defaultdict(dict)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        docs[r.doc_id][r.start] = ids
    for number, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.concatenate([docs[number][s] for s in sorted(docs[number])]).tolist() == want
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048


def test_packing_takes_odd_and_empty_tables(spark):
    path, docs = default_tokenizer("byte_bpe_50k.json"), odd_documents(spark)
    assert pack_documents(docs, path).filter("start = 0").count() == docs.count()
    assert pack_documents(docs.limit(0), path).count() == 0


def test_shards_are_contiguous_balanced_and_gapless(spark):
    texts = [f"text {n} " * (n % 37) for n in range(4000)] + ["the same text"] * 9000
    rows = shard_by_bytes(documents(spark, texts), 8).toPandas()
    assert sorted(rows.doc_id) == list(range(len(texts)))
    sizes = rows.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() < 0.03 * sizes.mean()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))


def test_small_groups_of_equal_texts_stay_together(spark):
    texts = [f"text number {n // 3} with some more words" for n in range(6000)]
    rows = shard_by_bytes(documents(spark, texts), 8)
    assert rows.groupBy("text_crc32").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0


def test_sharding_takes_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    rows = shard_by_bytes(docs, 8).collect()
    assert len(rows) == docs.count()
    assert min(r["size"] for r in rows) == 1
    assert shard_by_bytes(docs.limit(0), 8).count() == 0
    assert {r.shard for r in shard_by_bytes(docs, 1).collect()} == {0}
