"""A corpus made ready for training: filter, deduplicate, decontaminate, redact, pack.

Every stage takes the documents that the stage before it kept and returns them
with the same columns; the last returns packed token sequences.  Stages read
their input from Parquet, so a failed stage can be run again on its own.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefleet.llm.decontamination import benchmark_matches
from rulefleet.llm.near_duplicates import without_near_duplicates
from rulefleet.llm.packing import pack_documents
from rulefleet.llm.quality import with_quality
from rulefleet.llm.secret_scan import without_secrets
from rulefleet.llm.text import stored, table
from rulefleet.llm.token_counts import default_tokenizer


def _beside(docs: DataFrame) -> DataFrame:
    """Whole rows as one column beside those that operators read, so that no names clash."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return with_quality(_beside(docs)).filter("quality.kept").select("row.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    items = table(spark, folder, "benchmark", "item_id", "text")
    return benchmark_matches(_beside(docs), items).filter(F.size("matches.hit_words") == 0) \
        .select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with marks in place of secrets; null texts stay null."""
    clean = docs.withColumn("text", F.when(F.col("text").isNotNull(), without_secrets(F.col("text"))))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens, with their token ids."""
    return pack_documents(docs, default_tokenizer("byte_bpe_50k.json"))


STAGES = (
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_texts),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
)


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``; each result but the last is written and read back."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
