"""Token counts from a tokenizer compiled into a deterministic transducer.

A word-level byte-pair encoding is a finite-state process: the last token of a
word's encoding, at every position a longer token may still reach back to,
decides how the encoding goes on.  ``CountingTransducer`` uses those last
tokens as states.  Each transition reads one symbol and carries the change in
the number of tokens, so the sum along a word's path is its token count.  Only
states that texts reach are compiled, each once per worker.

Texts are read in chunks.  White space takes every state back to the start, so
a chunk's map from entry state to exit state and count is fixed by the letters
before its first and after its last white space and by one number for all that
lies between.  Such maps compose associatively (``compose``), so chunks are
scanned on their own and joined pairwise.
"""

import json
import os
import unicodedata
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column

from rulefleet.llm.text import per_text

CHUNK_CHARS = 1 << 16
MAX_STATES = 300_000
MAX_WORDS = 400_000
# Marks the last symbol of a word, which the vocabulary spells with an end-of-word suffix.
_LAST = 0x10000


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class CountingTransducer(dict):
    """Token counts by word; a word that is missing is run through the transducer.

    A state is the longest suffix of the input that begins some token, with the
    last token and the relative count at each position of that suffix.
    """

    def __init__(self, vocabulary: list[str], merges: list[tuple[str, str]], suffix: str):
        super().__init__()
        self._suffix = suffix
        self._bytes = dict(enumerate(byte_symbols()))
        spell = self._spell
        self._tokens = {spell(t) for t in vocabulary}
        self._begins = {t[:n] for t in self._tokens for n in range(len(t) + 1)}
        self._ranks = {(spell(a), spell(b)): n for n, (a, b) in enumerate(merges)}
        self._follows: dict[tuple[str, str], bool] = {}
        self._restart()

    def _spell(self, token: str) -> str:
        if not token.endswith(self._suffix) or token == self._suffix:
            return token
        body = token[: -len(self._suffix)]
        return body[:-1] + chr(ord(body[-1]) + _LAST)

    def _restart(self) -> None:
        start = ("", ((None, 0),))
        self._states, self._ids, self._arcs = [start], {start: 0}, [{}]

    def _merged(self, left: str, right: str) -> bool:
        """Whether the two tokens, side by side, are the encoding of their joined text."""
        known = self._follows.get((left, right))
        if known is None:
            parts = list(left + right)
            while len(parts) > 1:
                rank, at = min((self._ranks.get(p, 1 << 30), i)
                               for i, p in enumerate(zip(parts, parts[1:])))
                if rank == 1 << 30:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = self._follows[left, right] = parts == [left, right]
        return known

    def _compile(self, state: int, symbol: str) -> tuple[int, int]:
        """The transition from ``state`` on ``symbol``: next state and change in tokens."""
        suffix, ends = self._states[state]
        suffix += symbol
        for n in range(len(suffix)):
            token = suffix[n:]
            if token in self._tokens:
                last, count = ends[n]
                if last is None or self._merged(last, token):
                    break
        else:
            raise ValueError(f"no token ends in {symbol!r}")
        change = count + 1
        kept = next(n for n in range(len(suffix) + 1) if suffix[n:] in self._begins)
        ends = tuple((t, c - change) for t, c in ends[kept:]) + ((token, 0),)
        key = (suffix[kept:], ends)
        if key not in self._ids:
            self._ids[key] = len(self._states)
            self._states.append(key)
            self._arcs.append({})
        arc = self._arcs[state][symbol] = self._ids[key], change
        return arc

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        if len(self._states) >= MAX_STATES:
            self._restart()
            self._follows.clear()
        state = total = 0
        symbols = word.encode("utf-8", "replace").decode("latin-1").translate(self._bytes)
        for symbol in symbols[:-1] + chr(ord(symbols[-1]) + _LAST):
            arc = self._arcs[state].get(symbol)
            state, change = arc or self._compile(state, symbol)
            total += change
        self[word] = total
        return total


class ChunkMap(NamedTuple):
    """What a chunk does to the scan: open text at its ends, tokens between, and if it has a gap."""

    head: str
    tokens: int
    tail: str
    gap: bool


class TokenCounter:
    """Counts tokens as the library does for a lower-casing word-level byte-pair vocabulary."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        special = [t["content"] for t in spec["added_tokens"]]
        self._words = CountingTransducer([t for t in model["vocab"] if t not in special], merges,
                                         model["end_of_word_suffix"])
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._pattern = regex.compile(split["pattern"]["Regex"])
        self._special = regex.compile("|".join(map(regex.escape, special)))

    def _closed(self, text: str) -> int:
        """Tokens of a text that no word crosses the ends of."""
        parts = self._special.split(text)
        return len(parts) - 1 + sum(map(self._ordinary, parts))

    def _ordinary(self, text: str) -> int:
        if not text.isascii():
            # Letter by letter, as the library does: a final sigma has no form of its own.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return sum(map(self._words.__getitem__, self._pattern.findall(text)))

    def chunk_map(self, chunk: str) -> ChunkMap:
        first = min((i for i in (chunk.find(" "), chunk.find("\n")) if i >= 0), default=-1)
        if first < 0:
            return ChunkMap(chunk, 0, "", False)
        last = max(chunk.rfind(" "), chunk.rfind("\n"))
        return ChunkMap(chunk[:first], self._closed(chunk[first:last]), chunk[last + 1:], True)

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of ``a`` followed by ``b``."""
        if not a.gap:
            return b._replace(head=a.head + b.head)
        if not b.gap:
            return a._replace(tail=a.tail + b.head)
        return ChunkMap(a.head, a.tokens + self._closed(a.tail + b.head) + b.tokens, b.tail, True)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of the whole text."""
        if len(text) <= chunk_chars:
            return self._closed(text)
        maps = [self.chunk_map(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i]
                    for i in range(0, len(maps), 2)]
        return self._closed(maps[0].head) + maps[0].tokens + self._closed(maps[0].tail)


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def default_tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens (long) of each whole text; 0 for null and empty texts.

    ``tokenizer`` is the path, on every executor, of a lower-casing word-level
    byte-pair vocabulary in the JSON form of the ``tokenizers`` library.
    Strings of special tokens inside a text count as one token each, which is
    the library's default.  Repeated texts and texts of any length are counted
    alike.
    """
    return per_text(lambda: _counter(tokenizer).count, pa.int64(), "long")(text)
