"""Fingerprints of documents that tell how much two texts share: bottom-k sketches.

A fingerprint is the ``k`` smallest hashes of a text's word shingles, ascending.
The smallest hashes of two texts together are a fair sample of all their
shingles, so two fingerprints tell how many shingles the texts share, how much
of one lies in the other, and how many distinct ones a text has.  Fingerprints
merge: that of several texts together follows from theirs alone.  All of it is
built-in column work without a shuffle, but for merging groups of rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulefleet.llm.text import let, words

SHINGLE = 5
SIZE = 128
_NO_HASHES = "array<bigint>"


def fingerprint(text: Column, size: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The ``size`` smallest hashes of the text's runs of ``shingle`` words.

    A text with fewer words is one shingle; a null, empty or blank text has
    none and gets an empty fingerprint.  Repeated shingles count once, and
    equal texts have equal fingerprints.
    """
    def hashes(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(w) - shingle, F.lit(0)))
        # Places after the last word give null, which changes no hash.
        found = F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + n) for n in range(shingle)]))
        return F.when(F.size(w) > 0, found).otherwise(F.array().cast(_NO_HASHES))

    return F.slice(F.sort_array(F.array_distinct(let(words(text), hashes))), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The fingerprint of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_fingerprints(prints: DataFrame, by: list[str], column: str = "fingerprint",
                       size: int = SIZE) -> DataFrame:
    """One fingerprint for each group of rows, such as all documents of a source.

    Every task sends at most ``size`` hashes of a group on, however many rows
    the group has.  Groups whose fingerprints are all null or empty get an
    empty one; null keys form a group.  An empty table gives no rows.
    """
    hashes = prints.select(*by, F.explode_outer(column).alias("_hash")).distinct()
    smallest = Window.partitionBy(*by).orderBy(F.col("_hash").asc_nulls_last())
    return hashes.withColumn("_rank", F.row_number().over(smallest)).filter(F.col("_rank") <= size) \
        .groupBy(*by).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the two texts' shingles that both have, from 0 to 1.

    Exact if both fingerprints hold all shingles of their texts.  Two empty
    fingerprints are alike (1), an empty and a filled one aren't (0).
    """
    whole = (F.size(a) < size) & (F.size(b) < size)
    both = F.array_union(a, b)
    sample = F.when(whole, both).otherwise(F.slice(F.sort_array(both), 1, size))
    shared = let(sample, lambda s: F.size(F.array_intersect(F.array_intersect(s, a), b)) / F.size(s))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too.

    Only hashes within reach of both fingerprints count.  Null if there are
    none, as for an empty first text.
    """
    reach = F.when(F.size(b) < size, F.lit((1 << 63) - 1)).otherwise(F.array_max(b))
    known = F.filter(a, lambda h: h <= reach)
    return let(known, lambda s: F.when(F.size(s) > 0, F.size(F.array_intersect(s, b)) / F.size(s)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = F.array_max(a) / F.lit(2.0 ** 64) + 0.5
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def printed(a: Column) -> Column:
    """A fingerprint as text: its hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(a, F.hex), ",")
