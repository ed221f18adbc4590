"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

A fingerprint has 64 bits, each the majority of that bit over the hashes of all
word shingles.  Fingerprints that differ in few bits are linked.  To find them
without comparing all pairs, a fingerprint is cut into three segments.  Of four
differing bits at most two fall on the two least changed segments, and segments
that differ in two bits share a Golay codeword (see ``golay``).  So every pair
to link meets under at least one key made of two segments' codewords, where all
64 bits are compared.

Copies of a text share a fingerprint and take part once.  Under one key, a group
gives links from each member to its component's first member only, never all
pairs.  A key with very many fingerprints is handled in blocks: each pair of
blocks is compared by a task of its own, so no task holds the whole group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulefleet.llm.components import connected_components
from rulefleet.llm.golay import KEYS, codeword_keys
from rulefleet.llm.text import per_text, stored
from rulefleet.session import ship_package

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK = 4096
_SEED = 42
_SEGMENTS = ((0, 21), (21, 21), (42, 22))
_SMALL = 32

# Pairs of codewords that make a key: one of the two is always the segment's own, in column 0.
# If one segment is equal in two prints, so is its codeword, and the other's keys meet.  If both
# differ in one bit, each print has the other's own codewords among its keys: the first segment's
# own codeword of one print and the second's of the other are a key of both.
_FIRST = [0] * KEYS + list(range(1, KEYS))
_SECOND = list(range(KEYS)) + [0] * (KEYS - 1)


def simhash(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text, as a signed 64-bit number; 0 for a text without words."""
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = np.array([xxhash.xxh64_intdigest(s, _SEED) for s in joined], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of each whole text as a long; null and empty texts have 0."""
    return per_text(lambda: lambda t: simhash(t, shingle), pa.int64(), "long")(text)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each fingerprint with its keys: the codewords of two segments and which two."""
    for batch in batches:
        prints = batch.column(0).to_numpy()
        for at in range(0, len(prints), 4096):
            part = prints[at:at + 4096]
            words = [codeword_keys(part >> low & (1 << bits) - 1) for low, bits in _SEGMENTS]
            keys = [n << 24 | words[i][:, _FIRST] << 12 | words[j][:, _SECOND]
                    for n, (i, j) in enumerate(((0, 1), (0, 2), (1, 2)))]
            keys = np.sort(np.concatenate(keys, axis=1), axis=1)
            new = np.ones(keys.shape, bool)
            new[:, 1:] = keys[:, 1:] != keys[:, :-1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[new].astype(np.int32)),
                 pa.array(np.broadcast_to(part[:, None], keys.shape)[new])], ["key", "print"])


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Number of bits in which signed 64-bit prints differ, the sign bit included."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def group_links(prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all prints connected by differences of ``most`` bits: (first, member)."""
    prints = np.unique(prints)
    firsts, members = [], []
    while len(prints) > 1:
        first, prints = prints[0], prints[1:]
        edge = np.array([first])
        while len(edge) and len(prints):
            near = np.zeros(len(prints), bool)
            for at in range(0, len(edge), 64):
                near |= (differing_bits(prints, edge[at:at + 64, None]) <= most).any(axis=0)
            edge, prints = prints[near], prints[~near]
            firsts.append(np.full(len(edge), first))
            members.append(edge)
    none = np.array([], np.int64)
    return np.concatenate([none, *firsts]), np.concatenate([none, *members])


def _link_batch(a, b, key=None, block=None, held=None) -> pa.RecordBatch:
    """A row for each link, or one for a held-back block of a very large group."""
    n = len(a)
    return pa.RecordBatch.from_arrays(
        [pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array([key] * n, pa.int32()),
         pa.array([block] * n, pa.int32()), pa.array([held] * n, pa.list_(pa.int64()))],
        ["a", "b", "key", "block", "held"])


def _linker(most: int, block_size: int):
    """Reads rows sorted by key and gives the links within each key's group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rest, blocks = None, np.array([], np.int64), 0

        def closed() -> Iterator[pa.RecordBatch]:
            if blocks:
                yield _link_batch([None], [None], key, blocks, rest)
            elif len(rest) > 1:
                yield _link_batch(*group_links(rest, most))

        for batch in batches:
            keys, prints = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if not len(keys):
                continue
            bounds = np.flatnonzero(np.diff(keys)) + 1
            starts, ends = np.append(0, bounds), np.append(bounds, len(keys))
            # The first group may go on from the last batch, and the last into the next.
            if keys[0] != key:
                yield from closed()
                key, rest, blocks = int(keys[0]), rest[:0], 0
            rest = np.append(rest, prints[:ends[0]])
            while len(rest) > block_size:
                yield _link_batch([None], [None], key, blocks, rest[:block_size])
                rest, blocks = rest[block_size:], blocks + 1
            if len(starts) == 1:
                continue
            yield from closed()
            sizes = (ends - starts)[1:-1]
            # Small groups: compare each row with the next ones, all groups at a time.
            small = np.repeat(np.append(np.append(False, sizes <= _SMALL), False), ends - starts)
            at = np.flatnonzero(small)
            found = [np.array([], np.int64)]
            for step in range(1, _SMALL):
                at = at[at + step < len(keys)]
                at = at[keys[at] == keys[at + step]]
                if not len(at):
                    break
                near = differing_bits(prints[at], prints[at + step]) <= most
                found.append(keys[at[near]])
            linked = np.unique(np.concatenate(found))
            large = np.flatnonzero(sizes > _SMALL) + 1
            for g in [*np.searchsorted(keys[starts], linked), *large]:
                if len((links := group_links(prints[starts[g]:ends[g]], most))[0]):
                    yield _link_batch(*links)
            key, rest, blocks = int(keys[-1]), prints[starts[-1]:], 0
            while len(rest) > block_size:
                yield _link_batch([None], [None], key, blocks, rest[:block_size])
                rest, blocks = rest[block_size:], blocks + 1
        yield from closed()

    return run


def _pair_linker(most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                both = np.concatenate([left.values.to_numpy(), right.values.to_numpy()])
                a, b = group_links(both, most)
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def print_links(prints: DataFrame, most: int = MAX_DISTANCE, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``most`` differing bits.

    ``prints`` has one column of distinct longs.  Segments tolerate two bits
    each, so ``most`` can be 4 at the most.
    """
    if most > 4:
        raise ValueError("keys of two segments find up to 4 differing bits")
    ship_package(prints.sparkSession)
    # A print has dozens of keys: spread the prints first, however small their partitions are.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = prints.repartition(tasks).mapInArrow(_keys, "key int, print long") \
        .repartition(F.col("key")).sortWithinPartitions("key")
    found = stored(keyed.mapInArrow(
        _linker(most, block), "a long, b long, key int, block int, held array<long>"), "near")
    held = found.filter("held is not null").select("key", "block", "held")
    others = held.select("key", F.col("block").alias("other"), F.col("held").alias("right"))
    # One key may have many blocks: their pairs are dealt out before they are compared.
    pairs = held.join(others, "key").filter("block < other").repartition(tasks, "key", "block", "other")
    crossed = pairs.select("held", "right") \
        .mapInArrow(_pair_linker(most), "a long, b long")
    return found.filter("held is null").select("a", "b").union(crossed)


def near_duplicate_groups(prints: DataFrame, most: int = MAX_DISTANCE) -> DataFrame:
    """Give each row of ``doc_id`` and ``fingerprint`` its ``component_id`` and ``component``.

    The first is the smallest document id that can be reached over links between
    fingerprints of ``most`` differing bits or fewer, the row's own included; the
    second is the component's smallest fingerprint.  Rows with null ids are
    linked like others; a component of such rows alone has a null id.  Other
    columns stay; an empty table gives no rows.
    ``prints`` should be stored, as it is read more than once.
    """
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(print_links(firsts.select("fingerprint"), most))
    groups = stored(groups.withColumnRenamed("node", "fingerprint").join(firsts, "fingerprint"),
                    "groups")
    named = groups.join(groups.groupBy("root").agg(F.min("first").alias("group_first")), "root") \
        .select("fingerprint", "root", "group_first")
    # Written out, so that the join below has two plain sides, of which a hot print can be split.
    named = stored(firsts.join(named, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_first", "first").alias("component_id"),
        F.coalesce("root", "fingerprint").alias("component")), "named")
    return prints.join(named, "fingerprint")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                            most: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Columns stay as they are.  Of rows that repeat an id one stays; rows without
    an id stay only where no copy has one.  Texts without words are copies of
    each other.
    """
    rows = stored(docs.select(F.struct("*").alias("row"), F.col(key).alias("doc_id"),
                              fingerprint(F.col(text)).alias("fingerprint"))
                  .withColumn("number", F.monotonically_increasing_id()), "rows")
    grouped = near_duplicate_groups(rows.select("number", "doc_id", "fingerprint"), most)
    kept = grouped.groupBy("component").agg(F.min(
        F.struct(F.col("doc_id").isNull(), "doc_id", "number")).number.alias("number"))
    return rows.join(kept, "number", "left_semi").select("row.*")
