"""The columns of the whole-table jobs, against a plain reading of the same small tables."""

import random
import re
import zlib
from hashlib import sha256

import pytest
import xxhash
from tokenizers import Tokenizer

from rulefleet.llm import queries
from rulefleet.llm.license_texts import PHRASES
from rulefleet.llm.token_counts import default_tokenizer
from tests.llm.tables import ODD_TEXTS

BENCHMARK = [("q2", "The quick brown fox jumps over the lazy dog near a quiet river bank today"),
             ("q10", "fox jumps over the lazy dog near a quiet river bank"), ("q3", "Zyzzyva, alone"),
             ("q4", None), ("q5", "--")]


def _texts():
    """Texts with passages, licence phrases and secrets; the secrets are made up for this test."""
    rnd = random.Random(3)
    vocabulary = "the of and to a in that river été λόγος MIT License, # | don't 42 stone\n".split(" ")
    extras = [BENCHMARK[0][1], "over the lazy dog NEAR a quiet river bank", "zyzzyva alone", "MIT License",
              "GNU General Public License", "under the Apache-License", 'api_key = "abcd1234EFGH"',
              "password: short", "AKIA" + "Q7" * 8, "0123456789abcdef" * 2, "a line\na line\n a line", " wide "]
    for n in range(60):
        words = [rnd.choice(vocabulary) for _ in range(rnd.choice([3, 30, 120]))]
        for _ in range(rnd.randint(0, 3)):
            words.insert(rnd.randint(0, len(words)), rnd.choice(extras))
        yield " ".join(words)


TEXTS = [*ODD_TEXTS, *_texts()]
TEXTS += TEXTS[-4:] + [TEXTS[-9] + " stone"]


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))


def _places(words, phrase):
    return [i for i in range(len(words) - len(phrase) + 1) if words[i:i + len(phrase)] == phrase]


def _digest(parts):
    return sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(TEXTS)],
                          "doc_id long, text string, lang string, source string, n_chars long") \
        .repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(BENCHMARK, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(0, len(TEXTS), 3)], "doc_id long, toxic int") \
        .write.parquet(f"{root}/labels.parquet")
    return root


def _check(df, columns, want):
    """``df`` has exactly the rows that ``want`` gives for each text, in the named columns."""
    got = {r.doc_id: tuple(r[c] for c in columns.split()) for r in df.collect()}
    assert df.count() == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert got[i] == want(i, text), (i, (text or "")[:100])


def test_token_counts(spark, folder):
    library = Tokenizer.from_file(default_tokenizer("word_bpe_49k.json"))

    def want(i, text):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        return len((text or "").encode()), n, n > 2048
    _check(queries.document_token_counts(spark, folder), "n_bytes n_tokens over_limit", want)


def test_licenses(spark, folder):
    def want(i, text):
        words = _terms(text)
        found = [(at, label) for phrase, label in PHRASES.items() for at in _places(words, phrase.split())]
        starts = [at for at, _ in found]
        return (len(words), len(found), min(starts, default=None), max(starts, default=None),
                ",".join(sorted({label for _, label in found})))
    df = queries.document_licenses(spark, folder)
    _check(df, "n_words n_base first_word last_word base_labels", want)
    for r in df.collect():
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_quality(spark, folder):
    def want(i, text):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [l for l in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", l)]
        threes = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = {}
        for t in threes:
            counts[t] = counts.get(t, 0) + 1
        repeated = {k + j for k, t in enumerate(threes) if counts[t] > 1 for j in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(repeated),
                len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    df = queries.document_quality(spark, folder)
    _check(df, "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed", want)
    assert df.filter("base_failed and kept").count() == 0


def test_secrets(spark, folder):
    plain = {"assign": (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]"""
                        r"""|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?"""
                        r"""([A-Za-z0-9+/_.=-]+)""", 8),
             "access": ("(AKIA[A-Z0-9]+)", 16), "hex": ("([0-9a-f]+)", 32)}

    def want(i, text):
        found = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}")
                 for order, (kind, (pattern, least)) in enumerate(plain.items())
                 for m in re.finditer(pattern, text or "") if len(m[1]) >= least]
        return (*[sum(f[1] == k for f in found) for k in range(3)], _digest(f[2] for f in sorted(found)))
    _check(queries.document_secrets(spark, folder), "n_assign n_access n_hex base_sha256", want)


def test_benchmark_contamination(spark, folder):
    def want(i, text):
        words, hit, items = _terms(text), set(), set()
        for item, item_text in BENCHMARK:
            w = _terms(item_text)
            for k in range(max(len(w) - 9, min(len(w), 1))):
                window = w[k:k + 10]
                for at in _places(words, window):
                    hit.update(range(at, at + len(window)))
                    items.add(item)
        return len(words), len(hit), len(items), _digest(sorted(items)), bool(hit)
    _check(queries.benchmark_contamination(spark, folder),
           "n_words n_hit n_items items_sha256 contaminated", want)


def test_near_duplicates(spark, folder):
    prints = []
    for text in TEXTS:
        words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 4]).encode(), 42)
                  for k in range(max(len(words) - 3, min(len(words), 1)))]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    first = list(range(len(TEXTS)))
    while True:
        new = [min(first[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
        if new == first:
            break
        first = new
    assert len(set(first)) < len(TEXTS)
    _check(queries.document_near_duplicates(spark, folder), "fingerprint component_id",
           lambda i, text: (f"{prints[i]:016x}", first[i]))


def test_packed_documents(spark, folder):
    library = Tokenizer.from_file(default_tokenizer("byte_bpe_50k.json"))
    pieces, windows = {}, {}
    for r in queries.packed_documents(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            part = b"".join(t.to_bytes(4, "little") for t in ids[r.start:r.start + r.length])
            assert (r.start, r.ids_crc32, r.doc_tokens) == (at, zlib.crc32(part), len(ids))
            at += r.length
        assert at == len(ids)
    for parts in windows.values():
        ends = [0, *(o + n for o, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 2048


def test_shards(spark, folder):
    df = queries.document_shards(spark, folder)
    size = lambda text: len((text or "").encode()) + 1
    _check(df, "size text_crc32 law grown_shard", lambda i, text: (
        size(text), zlib.crc32((text or "").encode()), "bytes", None))
    slots = {}
    for r in df.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) <= set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_toxicity(spark, folder):
    df = queries.document_toxicity(spark, folder)
    _check(df, "held_out", lambda i, text: (zlib.crc32(str(i).encode()) % 5 == 0,))
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in df.collect())
