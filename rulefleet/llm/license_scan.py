"""Licence scans with a generalised suffix automaton of licence texts.

The automaton holds every run of words of every template.  A document is read
once, word by word; at each word the automaton knows the longest run ending
there that occurs in some template (the matching statistics).  Runs that can't
grow further are chained per template, in order and with small gaps, so an
edited or wrapped notice is still found as one span with the share of the
template that it covers.  Licences of one family share most of their words, so
of spans that overlap only the one that explains most words stays.
"""

from bisect import bisect_right
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column

from rulefleet.llm.license_texts import PHRASES, TEMPLATES
from rulefleet.llm.text import per_text, term_bytes

MIN_RUN = 3
MAX_GAP = 12
MIN_COVERED = 0.7


class LicenseAutomaton:
    """Finds licence phrases and template spans in a list of words."""

    def __init__(self, templates=TEMPLATES, phrases=PHRASES):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        self.vocabulary: dict[bytes, int] = {}
        self.labels = [label for label, _ in templates]
        texts = [term_bytes(text) for _, text in templates]
        self.sizes = [len(t) for t in texts]
        for number, text in enumerate([*texts, *map(term_bytes, phrases)]):
            self._add(number, [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in text])
        # A run's places are also places of every run that ends it.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        # At each state, the phrases that end any run reaching it, with their lengths.
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for number, (phrase, label) in enumerate(phrases.items(), len(texts)):
            size = len(term_bytes(phrase))
            for state in range(1, len(self.next)):
                if (number, size) in self.ends[self._suffix(state, size)]:
                    self.phrases[state].append((size, label))

    def _suffix(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of the longest run at ``state``; 0 if shorter."""
        if self.length[state] < size:
            return 0
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _new(self, length: int, arcs: dict[int, int], link: int) -> int:
        self.next.append(arcs)
        self.length.append(length)
        self.link.append(link)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for ``state`` plus ``word`` alone, cut out of ``target`` if that holds more."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, number: int, text: list[int]) -> None:
        last = 0
        for place, word in enumerate(text, 1):
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
            else:
                new, state = self._new(self.length[last] + 1, {}, 0), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word, self.next[state][word])
                last = new
            self.ends[last].add((number, place))

    def scan(self, text: str) -> tuple:
        """Word count, phrase places (label, start) and template spans of a text."""
        words = term_bytes(text)
        places, runs = [], []
        state = size = 0
        for at, word in enumerate(map(self.vocabulary.get, words)):
            if word is None and not state:
                continue
            if word not in self.next[state]:
                if size >= MIN_RUN:
                    runs.append((at - size, size, state))
                while state and word not in self.next[state]:
                    state = self.link[state]
                size = self.length[state]
                if word not in self.next[state]:
                    continue
            state, size = self.next[state][word], size + 1
            places += [(label, at + 1 - n) for n, label in self.phrases[state] if n <= size]
        if size >= MIN_RUN:
            runs.append((len(words) - size, size, state))
        return len(words), places, self._chained(runs)

    def _chained(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        """Spans (label, first word, word after the last, covered share), one per chain of runs."""
        open_chains: dict[int, list[list[int]]] = {}
        chains: list[tuple[int, list[int]]] = []
        for start, size, state in runs:
            for number, end in self.ends[state]:
                if number >= len(self.sizes):
                    continue
                begin = end - size
                # Chains out of reach of this run can't grow any more.
                near = [c for c in open_chains.get(number, ()) if start - c[1] <= MAX_GAP]
                fits = [c for c in near if c[1] <= start + MIN_RUN and c[2] <= begin + MIN_RUN
                        and c[1] < start + size and c[2] < end]
                if fits:
                    chain = max(fits, key=lambda c: c[3])
                    grown = min(size, start + size - chain[1], end - chain[2])
                    chain[1:] = [start + size, end, chain[3] + grown]
                else:
                    chain = [start, start + size, end, size]
                    near.append(chain)
                    chains.append((number, chain))
                open_chains[number] = near
        return self._best([(self.labels[n], c[0], c[1], c[3] / self.sizes[n], c[3]) for n, c in chains])

    @staticmethod
    def _best(spans: list[tuple]) -> list[tuple[str, int, int, float]]:
        """The spans that overlap no better one: a find before a hint, then by words and share matched."""
        starts, kept = [], []
        for label, start, end, covered, _ in sorted(
                spans, key=lambda s: (s[3] < MIN_COVERED, -s[4], -s[3], s[1])):
            at = bisect_right(starts, start)
            if (at == 0 or kept[at - 1][2] <= start) and (at == len(kept) or end <= starts[at]):
                starts.insert(at, start)
                kept.insert(at, (label, start, end, covered))
        return kept


@lru_cache(maxsize=1)
def _automaton() -> LicenseAutomaton:
    return LicenseAutomaton()


_SPAN = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                   ("covered", pa.float64())])
_PLACE = pa.struct([("label", pa.string()), ("start", pa.int64())])


def license_scan(text: Column) -> Column:
    """Licence matches of each whole text: ``n_words``, ``places`` and ``spans``.

    ``places`` are the words at which a phrase naming a licence starts.
    ``spans`` are chained template matches with the covered share of the
    template; spans under ``MIN_COVERED`` are hints, not finds.  Null and empty
    texts have no words and no matches; repeated notices are all reported.
    """
    return per_text(
        lambda: _automaton().scan,
        pa.struct([("n_words", pa.int64()), ("places", pa.list_(_PLACE)),
                   ("spans", pa.list_(_SPAN))]),
        "struct<n_words: bigint, places: array<struct<label: string, start: bigint>>, "
        "spans: array<struct<label: string, start: bigint, end: bigint, covered: double>>>")(text)
