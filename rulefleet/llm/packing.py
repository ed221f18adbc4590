"""Packing of tokenised documents into windows of fixed length by the sum-of-squares rule.

Each task packs the documents it reads, one after the other, so nothing is
shuffled.  A level array counts the open windows by fill.  A document goes to
the fill level, or to a new window, for which the sum of the squared counts
grows least; this keeps windows of all fills at hand, and most close exactly.
Documents longer than a window fill whole windows first.  Windows beyond a limit
of open ones, and all at the end of a task, are closed by pouring the emptiest
into the gaps of the fullest, so that a task leaves one partly filled window at most.
"""

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from rulefleet.llm.token_counts import byte_symbols
from rulefleet.session import ship_package

WINDOW = 2048
END_ID = 1
MAX_OPEN = 4096
_BATCH_WINDOWS = 1000

# How byte-level vocabularies of this family split text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level vocabulary in the ``tokenizers`` JSON form."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    to_byte = {c: b for b, c in enumerate(byte_symbols())}
    ranks = {bytes(to_byte[c] for c in token): rank
             for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def token_ids(text: str, path: str) -> np.ndarray:
    """The ids of a text, however long its runs of white space are."""
    try:
        return load_tokenizer(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:
        # The pattern above gives up on some hundred thousand spaces in a row; the library's own doesn't.
        return np.array(_library(path).encode(text, add_special_tokens=False).ids, np.uint32)


class SumOfSquaresPacker:
    """Packs pieces ``(document, start, document tokens, ids)`` into windows of ``size`` ids."""

    def __init__(self, size: int = WINDOW, max_open: int = MAX_OPEN):
        self.size, self.max_open = size, max_open
        self.levels = np.zeros(size + 1, np.int64)
        self.open: dict[int, list[list[tuple]]] = {}

    def add(self, doc, ids: np.ndarray) -> Iterator[list[tuple]]:
        """Place a document; gives the windows that are now full."""
        whole = len(ids) // self.size * self.size
        for start in range(0, whole, self.size):
            yield [(doc, start, len(ids), ids[start:start + self.size])]
        if whole < len(ids):
            yield from self._place((doc, whole, len(ids), ids[whole:].copy()))

    def _place(self, piece: tuple) -> Iterator[list[tuple]]:
        need = len(piece[3])
        levels = self.levels
        before, after = levels[:self.size - need + 1], levels[need:].copy()
        after[-1] = -1  # full windows aren't counted any more
        growth = after - before + 1
        growth[before == 0] = np.iinfo(np.int64).max
        growth[0] = after[0] + (need < self.size)
        # Of equally good levels, the fullest.
        level = len(growth) - 1 - int(np.argmin(growth[::-1]))
        window = self._take(level) if level else []
        window.append(piece)
        if level + need == self.size:
            yield window
        else:
            self._keep(level + need, window)
            if int(levels.sum()) > self.max_open:
                yield from self._pour(self.max_open)

    def _take(self, level: int) -> list[tuple]:
        self.levels[level] -= 1
        return self.open[level].pop()

    def _keep(self, level: int, window: list[tuple]) -> None:
        self.levels[level] += 1
        self.open.setdefault(level, []).append(window)

    def _pour(self, most: int) -> Iterator[list[tuple]]:
        """Fill the fullest windows with pieces of the emptiest until no more than ``most`` are open."""
        while (left := int(self.levels.sum())) > most:
            filled = np.flatnonzero(self.levels)
            low, high = int(filled[0]), int(filled[-1])
            if left == 1:
                break
            loose, window = self._take(low), self._take(high)
            while loose and high < self.size:
                doc, start, total, ids = loose.pop()
                cut = min(len(ids), self.size - high)
                window.append((doc, start, total, ids[:cut]))
                high += cut
                if cut < len(ids):
                    loose.append((doc, start + cut, total, ids[cut:]))
            if high == self.size:
                yield window
            else:
                self._keep(high, window)
            if loose:
                self._keep(sum(len(p[3]) for p in loose), loose)

    def finish(self) -> Iterator[list[tuple]]:
        """Close all windows; the last may be partly filled."""
        yield from self._pour(0)
        for windows in self.open.values():
            yield from windows
        self.open.clear()
        self.levels[:] = 0


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pack every document into windows of ``window`` token ids.

    ``tokenizer`` is the path, on every executor, of a byte-level vocabulary.
    A document is the ids of its text, then ``end_id``; null and empty texts
    are that id alone.  Gives one row per piece: the key, ``start`` (ids of the
    document before the piece), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence, and ``ids`` as little-endian unsigned 32-bit
    numbers.  Repeated rows are packed like any others; null keys stay null.
    An empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[key].dataType
    arrow = pa.schema([(key, to_arrow_type(kind)), ("start", pa.int64()), ("length", pa.int64()),
                       ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                       ("offset", pa.int64()), ("ids", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(window)
        # Sequence ids: the task's number above the number of the window in the task.
        number = TaskContext.get().partitionId() << 33
        columns: list[list] = [[] for _ in arrow]

        def windows():
            for batch in batches:
                for doc, body in zip(*batch.columns):
                    ids = token_ids(body.as_py() or "", tokenizer)
                    yield from packer.add(doc.as_py(), np.append(ids, end_id).astype("<u4"))
            yield from packer.finish()

        for pieces in windows():
            at = 0
            for doc, start, total, ids in pieces:
                for column, value in zip(columns, (doc, start, len(ids), total, number, at,
                                                   ids.tobytes())):
                    column.append(value)
                at += len(ids)
            number += 1
            if number % _BATCH_WINDOWS == 0:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)
                columns = [[] for _ in arrow]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    fields = f"`{key}` {kind.simpleString()}, start long, length long, doc_tokens long, " \
             "sequence_id long, offset long, ids binary"
    return docs.select(F.col(key), F.col(text)).mapInArrow(rows, fields)
