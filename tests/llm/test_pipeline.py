"""The corpus pipeline on a small table and on the odd one."""

import os

import corpus_pipeline
from rulefleet.llm.text import stored


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stored(stage(spark, docs, folder), "test")
        assert kept.columns == docs.columns, name
        docs = kept
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.6 * counts[0]
    assert docs.filter("text rlike 'AKIA[A-Z0-9]{12}'").count() == 0
    assert docs.filter("n_chars != length(text)").count() == 0
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert packed.filter("start = 0").count() == docs.count()


def test_every_stage_takes_an_empty_table(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
