"""Phrases whose words belong together, from exact counts of all phrases of up to five words.

Counts are kept in weighted acyclic automata: paths spell phrases from a common
start state, and the weight of a state is how often its phrase occurs.

1. Every task reads documents and sorts the five-word window at each place, by
   batches.  Sorted windows are added one after the other: each shares the
   states of the longest beginning that it has in common with the one before.
2. The automata are cut into ranges of windows and sent on, range by range.  The
   ranges' bounds come from a sample of windows and may lie within a frequent
   phrase, so no phrase can fill a range.  They only decide where work is done.
3. A range's automata are united, weights of equal paths summed.  A state whose
   phrase reaches beyond its range gives its weight as a part, to be added up.
4. Parts of a phrase are looked up among the frequent phrases, which include
   them all, for each way to cut it in two.

Words that are too rare to be in a frequent phrase end the windows around them.
Their list is a filter of bounded size: if there are more frequent words than
``MOST_WORDS``, windows are simply longer.  Words are told apart by 64-bit
hashes of language and word.  Listed words go by their number in the list, where
the most frequent come first: automata of small numbers are quick to sort and
pack well, however long the list grows with the texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulefleet.llm.text import ascii_lower, stored
from rulefleet.session import ship_package

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
MOST_WORDS = 4_000_000
NO_LANGUAGE = "und"

_WINDOWS_AT_ONCE = 1 << 20
_RANGE_WINDOWS = 1 << 20
_SAMPLE = 2000
_SEED = 42
_CACHED_WORDS = 300_000
_CACHED_LENGTH = 40
# Bits of each word's hash in the number that orders windows; together they fit a positive long.
_BITS = (13, 13, 13, 12, 12)

# The same words as the SQL side makes, for UTF-8 bytes: upper case to lower, breaks to line ends.
_BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
_FOLD = bytes(0x0A if b in _BREAKS else 0x20 if b == 0x09 else b + 32 if 0x41 <= b <= 0x5A else b
              for b in range(256))


class CountAutomaton:
    """Counts of phrases as an acyclic automaton, built from sorted windows.

    ``paths`` holds the distinct windows in order, one row each, with zeros
    after the end of a shorter one; ``fresh`` tells at which word a window
    leaves the states of the one before; ``weights`` counts its occurrences.
    """

    def __init__(self, paths: np.ndarray, weights: np.ndarray):
        order = np.lexsort(paths.T[::-1])
        paths, weights = paths[order], weights[order]
        fresh = self._first_difference(paths)
        distinct = np.flatnonzero(fresh < LONGEST)
        self.paths, self.fresh = paths[distinct], fresh[distinct]
        self.weights = np.add.reduceat(weights, distinct) if len(distinct) else weights[:0]

    @staticmethod
    def _first_difference(paths: np.ndarray) -> np.ndarray:
        """At which word each window differs from the one before; 0 for the first."""
        fresh = np.zeros(len(paths), np.int8)
        differs = paths[1:] != paths[:-1]
        fresh[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), LONGEST)
        return fresh

    def states(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """All phrases of this length, and how often each occurs."""
        first = np.flatnonzero(self.fresh < length)
        if not len(first):
            return self.paths[:0, :length], self.weights[:0]
        counts = np.add.reduceat(self.weights, first)
        whole = self.paths[first, length - 1] != 0
        return self.paths[first, :length][whole], counts[whole]


class FrequentWords:
    """The frequent words' hashes, ``codes``, by number from 1; 0 stands for all other words."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.codes = np.append(0, codes[np.argsort(-counts, kind="stable")])
        self.numbers = (np.argsort(self.codes[1:]) + 1).astype(np.int32)
        self.sorted = self.codes[self.numbers]

    def number(self, code: int) -> int:
        at = int(np.searchsorted(self.sorted, code))
        return int(self.numbers[at]) if at < len(self.sorted) and self.sorted[at] == code else 0


def _order(paths: np.ndarray, frequent: FrequentWords | None) -> np.ndarray:
    """Numbers that order windows word by word, by the first bits of each word's hash."""
    number = np.zeros(len(paths), np.int64)
    for n, bits in enumerate(_BITS):
        codes = paths[:, n] if frequent is None else frequent.codes[paths[:, n]]
        number = number << bits | (codes.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int64)
    return number


class _Words(dict):
    """Word to number, or to hash without a list, in one language; 0 for words that are too rare."""

    def __init__(self, language: str, frequent: FrequentWords | None):
        # An end of line stands for a break between pieces.
        super().__init__({b"\n": 0})
        self.seed = xxhash.xxh64_intdigest(language.encode("utf-8", "replace"), _SEED)
        self.frequent = frequent

    def __missing__(self, word: bytes) -> int:
        code = xxhash.xxh64_intdigest(word, self.seed)
        code -= (code >> 63) << 64
        if self.frequent is not None:
            code = self.frequent.number(code)
        if len(self) < _CACHED_WORDS and len(word) <= _CACHED_LENGTH:
            self[word] = code
        return code


def _windows(batches: Iterator[pa.RecordBatch], frequent: FrequentWords | None) -> Iterator[np.ndarray]:
    """The windows at all places of texts, as rows of numbers or hashes, by batches."""
    kind = np.int64 if frequent is None else np.int32
    languages: dict[str, _Words] = {}
    codes: list[np.ndarray] = []
    size = 0

    def cut() -> np.ndarray:
        line = np.concatenate([*codes, np.zeros(LONGEST, kind)])
        paths = np.lib.stride_tricks.sliding_window_view(line, LONGEST)
        paths = paths[paths[:, 0] != 0]
        for n in range(1, LONGEST):
            paths[paths[:, n - 1] == 0, n] = 0
        return paths

    for batch in batches:
        for lang, text in zip(*batch.columns):
            lang, body = lang.as_py(), text.as_py()
            if not body:
                continue
            if lang not in languages:
                languages[lang] = _Words(lang, frequent)
            words = languages[lang]
            tokens = body.encode("utf-8", "replace").translate(_FOLD).replace(b"\n", b" \n ").split(b" ")
            codes.append(np.array([words[t] for t in tokens if t] + [0], kind))
            size += len(codes[-1])
            if size >= _WINDOWS_AT_ONCE:
                yield cut()
                codes, size = [], 0
    if codes:
        yield cut()


def _packed(paths: np.ndarray, weights: np.ndarray, fresh: np.ndarray,
            frequent: FrequentWords | None) -> bytes:
    """An automaton's new states in order, with each window's length and count."""
    new = (np.arange(LONGEST) >= fresh[:, None]) & (paths != 0)
    ends = (paths != 0).sum(axis=1).astype(np.int8)
    words = paths[new].astype(np.int64 if frequent is None else np.int32, copy=False)
    # Bytes of equal weight lie together, which packs better.
    words = np.ascontiguousarray(words.view(np.uint8).reshape(-1, words.itemsize).T)
    raw = b"".join([np.int64(len(paths)).tobytes(), fresh.tobytes(), ends.tobytes(),
                    weights.astype(np.int32).tobytes(), words.tobytes()])
    return np.int64(len(raw)).tobytes() + pa.compress(raw, codec="zstd", asbytes=True)


def _unpacked(blob: bytes, frequent: FrequentWords | None) -> tuple[np.ndarray, np.ndarray]:
    """Paths and weights of a packed automaton."""
    raw = pa.decompress(blob[8:], int(np.frombuffer(blob[:8], np.int64)[0]), codec="zstd", asbytes=True)
    n = int(np.frombuffer(raw[:8], np.int64)[0])
    fresh, ends = np.frombuffer(raw, np.int8, n, 8), np.frombuffer(raw, np.int8, n, 8 + n)
    weights = np.frombuffer(raw, np.int32, n, 8 + 2 * n).astype(np.int64)
    kind = np.dtype(np.int64 if frequent is None else np.int32)
    words = np.frombuffer(raw, np.uint8, -1, 8 + 6 * n).reshape(kind.itemsize, -1)
    words = np.ascontiguousarray(words.T).view(kind).ravel()
    columns = np.arange(LONGEST)
    new = (columns >= fresh[:, None]) & (columns < ends[:, None])
    paths = np.zeros((n, LONGEST), kind)
    paths[new] = words
    for c in range(LONGEST):
        # A word that isn't new is that of the last window which brought one at its place.
        source = np.maximum.accumulate(np.where(c >= fresh, np.arange(n), 0))
        paths[:, c] = np.where(c < ends, paths[source, c], 0)
    return paths, weights


def word_counts(docs: DataFrame, lang: str = "lang", text: str = "text") -> DataFrame:
    """How often each language has each word: ``lang``, ``word``, ``n`` and the word's ``code``."""
    folded = F.translate(ascii_lower(F.col(text)), ".,;:!?\n\x0b\x0c\r\t", " " * 11)
    found = docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"),
                        F.explode(F.split(folded, " +")).alias("word")).filter("word != ''")
    return found.groupBy("lang", "word").agg(F.count("*").alias("n")) \
        .withColumn("code", F.xxhash64("lang", "word"))


def frequent_phrases(docs: DataFrame, words: DataFrame, min_count: int, lang: str = "lang",
                     text: str = "text") -> DataFrame:
    """All phrases of up to five words that occur ``min_count`` times: ``phrase`` (codes) and ``f``."""
    spark = docs.sparkSession
    ship_package(spark)
    rare_left_out = words.filter(F.col("n") >= min_count).select("code", "n").limit(MOST_WORDS + 1).toArrow()
    frequent = None if len(rare_left_out) > MOST_WORDS else spark.sparkContext.broadcast(
        FrequentWords(rare_left_out["code"].to_numpy(), rare_left_out["n"].to_numpy()))
    known = lambda: None if frequent is None else frequent.value
    texts = docs.select(F.coalesce(F.col(lang), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text).alias("text"))

    total = words.agg(F.sum("n")).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // _RANGE_WINDOWS)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in _windows(batches, known()):
            yield pa.record_batch([pa.array(_order(paths, known()))], ["place"])

    share = min(1.0, ranges * _SAMPLE / max(total, 1))
    cuts = texts.sample(share, seed=_SEED).mapInArrow(places, "place long").agg(F.percentile_approx(
        "place", [n / ranges for n in range(1, ranges)] or [0.5], 10 * ranges)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))

    def automata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for paths in _windows(batches, known()):
            whole = CountAutomaton(paths, np.ones(len(paths), np.int64))
            at = np.searchsorted(bounds, _order(whole.paths, known()), side="right")
            turn = np.argsort(at, kind="stable")
            at, paths, weights = at[turn], whole.paths[turn], whole.weights[turn]
            fresh = CountAutomaton._first_difference(paths)
            starts = np.flatnonzero(np.diff(at, prepend=-1))
            fresh[starts] = 0
            ends = np.append(starts[1:], len(at))
            blobs = [_packed(paths[a:b], weights[a:b], fresh[a:b], known()) for a, b in zip(starts, ends)]
            yield pa.record_batch([pa.array(at[starts].astype(np.int32)), pa.array(blobs, pa.binary())],
                                  ["range", "automaton"])

    kind = pa.schema([("phrase", pa.list_(pa.int64())), ("f", pa.int64())])

    def united(group: pa.Table) -> pa.Table:
        number = group["range"][0].as_py()
        parts = [_unpacked(b.as_py(), known()) for b in group["automaton"]]
        whole = CountAutomaton(np.concatenate([p for p, _ in parts]), np.concatenate([w for _, w in parts]))
        edges = bounds[max(number - 1, 0):number + 1]
        phrases, counts, used = [], [], 0
        for length in range(1, LONGEST + 1):
            found, f = whole.states(length)
            used += _BITS[length - 1]
            # States whose beginnings share a bound's bits may go on in a range beside this one.
            padded = np.zeros((len(found), LONGEST), found.dtype)
            padded[:, :length] = found
            keep = (f >= min_count) | np.isin(_order(padded, known()) >> (63 - used), edges >> (63 - used))
            phrases += (found[keep] if known() is None else known().codes[found[keep]]).tolist()
            counts.append(f[keep])
        return pa.table([pa.array(phrases, kind[0].type), pa.array(np.concatenate(counts))], schema=kind)

    shards = texts.mapInArrow(automata, "range int, automaton binary")
    return shards.groupBy("range").applyInArrow(united, "phrase array<bigint>, f long") \
        .groupBy("phrase").agg(F.sum("f").alias("f")).filter(F.col("f") >= min_count)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, lang: str = "lang",
                 text: str = "text") -> DataFrame:
    """Each language's phrases of two to five words that occur together more than by chance.

    Texts are cut into pieces at punctuation and line ends; A to Z count as
    small letters.  A phrase that occurs ``a`` times, with parts that occur
    ``l`` and ``r`` times among ``n`` words, scores ``1000 a n / (l r)``, rounded
    down, for the cut that scores least.  A phrase inside a longer one that
    occurs as often is left out.  Gives the best ``top`` of each language with
    their ``rank``.  Null texts have no words, a null language is ``und``;
    repeated rows count each time, and a table without words gives no rows.
    """
    words = stored(word_counts(docs, lang, text), "words")
    counted = stored(frequent_phrases(docs, words, min_count, lang, text), "phrases")
    phrases = counted.filter(F.size("phrase") > 1)

    # The best cover of each phrase: the count of the longer phrase around it that occurs most.
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("phrase") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("phrase") - size + 1), lambda at: F.slice("phrase", at, size))))
    covers = phrases.filter(F.size("phrase") > 2).select(F.explode(inner).alias("phrase"), "f") \
        .groupBy("phrase").agg(F.max("f").alias("longer"))
    open_phrases = phrases.join(covers, "phrase", "left").filter("longer is null or longer < f")

    cuts = open_phrases.select("phrase", F.col("f").alias("a"), F.explode(
        F.sequence(F.lit(1), F.size("phrase") - 1)).alias("k"))
    part = lambda name, f: counted.select(F.col("phrase").alias(name), F.col("f").alias(f))
    parts = cuts.withColumn("left", F.slice("phrase", F.lit(1), F.col("k"))) \
        .withColumn("right", F.slice("phrase", F.col("k") + 1, F.size("phrase") - F.col("k"))) \
        .join(part("left", "l"), "left").join(part("right", "r"), "right")
    # Every phrase has words of one language; its first word tells which, and how many words that has.
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    known = words.filter(F.col("n") >= min_count)
    language = known.select(F.col("code").alias("first"), "lang").join(sizes, "lang")
    scored = parts.withColumn("first", F.col("phrase")[0]).join(language, "first").withColumn("score", F.expr(
        "(cast(1000 * a as decimal(18, 0)) * cast(n as decimal(18, 0))) "
        "div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))"))
    least = scored.groupBy("lang", "n", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Phrases that tie with the last place stay until their words are known.
    by_score = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"))
    best = stored(least.withColumn("place", F.rank().over(by_score)).filter(F.col("place") <= top), "best")
    spelled = best.select("phrase", F.posexplode("phrase").alias("at", "code")) \
        .join(known.select("code", "word"), "code").groupBy("phrase").agg(
            F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w.word), " ")
            .alias("words"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return best.join(spelled, "phrase").select(
        "lang", F.col("words").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score") \
        .withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top) \
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
