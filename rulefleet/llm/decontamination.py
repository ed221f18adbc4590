"""Benchmark decontamination with a positional inverted index of the corpus.

The index holds a posting (document, position, term) for every corpus word that
also occurs in a benchmark item; it is written once and read for all searches.
Every run of ``WINDOW`` words of an item is a phrase to look for.  A phrase is
searched from its two terms that are rarest in the corpus: their postings, each
moved back by the term's offset in the phrase, meet where the phrase may start.
Equal starts are compared with the document's own words, which gives exact
matches; starts at most ``SLOP`` words apart are matches by proximity, such as
passages with words put in or left out.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulefleet.llm.text import let, stored, terms

WINDOW = 10
SLOP = 3
# Tables of benchmark terms are broadcast up to this many rows and joined by shuffle beyond.
BROADCAST_ROWS = 1_000_000


def _bounded(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def phrases(items: DataFrame, key: str = "item_id", text: str = "text",
            width: int = WINDOW) -> DataFrame:
    """Each distinct ``phrase`` of ``width`` words with the items that have it.

    Shorter items are one phrase; items without words have none.
    """
    starts = lambda w: F.sequence(F.lit(0), F.greatest(F.size(w) - width, F.lit(0)))
    cut = items.select(F.col(key).cast("string").alias("item"), terms(F.col(text)).alias("w")) \
        .filter(F.size("w") > 0) \
        .select("item", F.explode(F.transform(starts(F.col("w")),
                                              lambda s: F.slice("w", s + 1, width))).alias("phrase"))
    return cut.groupBy("phrase").agg(F.collect_set("item").alias("items")) \
        .withColumn("phrase_id", F.xxhash64("phrase"))


def postings(docs: DataFrame, vocabulary: DataFrame, text: str = "text") -> DataFrame:
    """The index: a row for each place of a vocabulary ``term`` in a document.

    A document is named by ``doc``, which must tell rows with different texts apart.
    """
    return docs.select("doc", F.posexplode(terms(F.col(text))).alias("position", "term")) \
        .join(_bounded(vocabulary), "term")


def _anchors(wanted: DataFrame, index: DataFrame) -> DataFrame:
    """The two rarest terms of each phrase; phrases with a term that the corpus lacks drop out."""
    counts = stored(index.groupBy("term").agg(F.count("*").alias("n")), "counts")
    places = wanted.select("phrase_id", F.size("phrase").alias("width"),
                           F.posexplode("phrase").alias("offset", "term")).join(_bounded(counts), "term")
    by_phrase = Window.partitionBy("phrase_id")
    return places.withColumn("found", F.count("*").over(by_phrase)) \
        .withColumn("rank", F.row_number().over(by_phrase.orderBy("n", "offset"))) \
        .filter("found = width and rank <= 2") \
        .select("phrase_id", "term", "offset", F.least("width", F.lit(2)).alias("anchors"))


def candidates(index: DataFrame, wanted: DataFrame, slop: int = SLOP) -> DataFrame:
    """Where phrases may start: ``doc``, ``phrase_id``, ``start`` and ``aligned``.

    ``aligned`` is true where both anchors point to the same start, and false
    where they miss each other by up to ``slop`` words.
    """
    starts = index.join(_bounded(stored(_anchors(wanted, index), "anchors")), "term") \
        .select("doc", "phrase_id", "anchors", "offset",
                (F.col("position") - F.col("offset")).alias("start"))
    # Of two anchors' sorted starts, the closest pair stands side by side.
    last = Window.partitionBy("doc", "phrase_id").orderBy("start", "offset")
    apart = F.when(F.col("anchors") == 1, F.lit(0)).when(
        F.lag("offset").over(last) != F.col("offset"), F.col("start") - F.lag("start").over(last))
    return starts.withColumn("apart", apart).filter(F.col("apart") <= slop) \
        .select("doc", "phrase_id", "start", (F.col("apart") == 0).alias("aligned"))


def _compared(words: Column, found: Column) -> Column:
    """Exact matches among a document's candidates, as hit words and items, and near items."""
    exact = F.filter(found, lambda c: c.aligned & (c.start >= 0)
                     & (F.slice(words, F.greatest(c.start, F.lit(0)) + 1, F.size(c.phrase)) == c.phrase))
    return let(exact, lambda hits: F.struct(
        F.array_sort(F.array_distinct(F.flatten(F.transform(
            hits, lambda c: F.sequence(c.start, c.start + F.size(c.phrase) - 1))))).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(hits.items))).alias("items"),
        F.array_sort(F.array_distinct(F.flatten(F.coalesce(found.items, F.array())))).alias("near_items")))


def benchmark_matches(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                      width: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Add ``matches`` to every document: where it repeats benchmark items.

    The struct has ``n_words``, ``hit_words`` (positions inside exact matches),
    ``items`` (ids with an exact match, as strings) and ``near_items`` (ids with
    an exact or a proximity match).  Documents that are null, empty or clean have
    empty lists; repeated documents are matched alike, and so are repeated items.
    Items with null ids mark words but aren't listed.  A ``matches`` column of the
    input is replaced.
    """
    # Rows with equal texts may share a name: they have the same matches.  Two hashes with
    # different inputs spread copies of one text over the documents that have it.
    names = [c for c, kind in docs.dtypes if c != text and kind in ("bigint", "int", "string")]
    name = F.struct(F.xxhash64(F.col(text)).alias("t"), F.xxhash64(F.lit(0), *names).alias("r"))
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), name.alias("doc"))
    wanted = stored(phrases(items, item_key, width=width), "phrases")
    vocabulary = wanted.select(F.explode("phrase").alias("term")).distinct()
    index = stored(postings(rows, vocabulary), "postings")
    found = candidates(index, wanted, slop).join(_bounded(wanted), "phrase_id") \
        .groupBy("doc").agg(F.collect_set(F.struct("start", "aligned", "phrase", "items")).alias("found"))
    none = F.expr("cast(array() as array<struct<start: int, aligned: boolean, "
                  "phrase: array<string>, items: array<string>>>)")
    joined = rows.join(found, "doc", "left")
    matches = let(terms(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        _compared(w, F.coalesce("found", none)).alias("m")))
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != "matches"]
    return joined.select("row", matches.alias("x")) \
        .select(*columns, F.struct("x.n_words", "x.m.*").alias("matches"))
