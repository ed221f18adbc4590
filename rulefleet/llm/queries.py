"""Whole-table jobs over ``documents`` and its companions, one row per document or piece."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulefleet.llm.collocations import collocations
from rulefleet.llm.decontamination import benchmark_matches
from rulefleet.llm.license_scan import MIN_COVERED, license_scan
from rulefleet.llm.near_duplicates import fingerprint, near_duplicate_groups
from rulefleet.llm.packing import pack_documents
from rulefleet.llm.quality import with_quality
from rulefleet.llm.secret_scan import secret_spans
from rulefleet.llm.sharding import shard_by_bytes
from rulefleet.llm.text import stored, table
from rulefleet.llm.token_counts import default_tokenizer, token_count
from rulefleet.llm.toxicity import toxicity, train

CONTEXT_TOKENS = 2048
BASE_SECRETS = ("assign", "access", "hex")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds one context."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), default_tokenizer("word_bpe_49k.json")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and texts found in every document."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    found = docs.select("doc_id", license_scan(F.col("text")).alias("f"))
    starts = F.col("f.places.start")
    named = F.array_sort(F.array_distinct("f.places.label"))
    covered = F.filter("f.spans", lambda s: s.covered >= MIN_COVERED).label
    score = F.when(F.size(starts) > 0, F.lit(1.0)).otherwise(
        F.coalesce(F.array_max("f.spans.covered"), F.lit(0.0)))
    return found.select(
        "doc_id", "f.n_words", F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, covered)), ",").alias("labels"),
        F.least(score, F.lit(1.0)).alias("score"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces in training sequences of at most 2048 tokens."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    pieces = pack_documents(docs, default_tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of eight shards of near-equal byte size."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    return shard_by_bytes(docs, 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Length, symbol and repetition counts of every document, and whether it is kept."""
    q = with_quality(table(spark, folder, "documents", "doc_id", "text")).select(
        "doc_id", "quality.*")
    return q.select("doc_id", "words.n_words", "words.word_chars", "n_symbols",
                    "lines.n_dup_lines", "words.n_repeat_words", "base_failed", "kept")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document, as counts, places and a digest of the plain finds."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("s"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    base = F.filter("s", lambda s: s.kind.isin(*BASE_SECRETS))
    count = lambda kind: F.size(F.filter("s", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_SECRETS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat ten or more words of a benchmark item in a row."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    found = benchmark_matches(docs, table(spark, folder, "benchmark", "item_id", "text"))
    m = found.select("doc_id", "matches.*")
    return m.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                    F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.size("hit_words") > 0).alias("contaminated"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the first document of its group of near copies."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    prints = stored(docs.select("doc_id", fingerprint(F.col("text")).alias("fingerprint")), "prints")
    return near_duplicate_groups(prints).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents", "doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    labels = table(spark, folder, "labels", "doc_id", "toxic").filter(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"),
                         toxicity(F.col("text"), train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's phrases whose words occur together most beyond chance."""
    return collocations(table(spark, folder, "documents", "lang", "text"))
