"""Words of many texts at once, as numpy arrays over an Arrow batch's own bytes.

A batch of texts is one run of UTF-8 bytes.  It is worked through in slices of
half a megabyte, so memory stays bounded by the slice or by one long text, and
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19
ROW = "__row"
# So many tasks can share the rows of one key.
SHARES = 128

# Bytes that separate words: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` under a number for each row, which tells repeated rows apart.

    The number depends on a row's place in its partition, so ``docs`` must
    return its rows in the same order when it is read again, as tables do.
    """
    return docs.select(F.monotonically_increasing_id().alias(ROW), *(docs[c] for c in columns))


def with_text_number(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``docs`` under a number made from ``doc_id`` and ``text``.

    Every read gives a row the same number, however its table is split.  Rows
    that are equal in both share it.
    """
    return docs.select(F.xxhash64("doc_id", "text").alias(ROW), *(docs[c] for c in columns))


def keeps_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """For an operator that adds columns starting with ``__`` on its way: those of the table itself stay as they are."""
    @wraps(operator)
    def run(table: DataFrame, *args, **kwargs) -> DataFrame:
        own = {name: f"own {name[2:]}" for name in table.columns if name.startswith("__")}
        found = operator(table.withColumnsRenamed(own), *args, **kwargs)
        return found.withColumnsRenamed({given: name for name, given in own.items()})
    return run


def share(column: str) -> Column:
    """One of ``SHARES`` numbers, by which the rows of a frequent key are dealt to several tasks."""
    return F.pmod(F.xxhash64(column), F.lit(SHARES)).cast("int")


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


@lru_cache(1)
def _power_tables(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, 1 << log_size), _powers(_UNBASE, 1 << log_size)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for each span, whatever its place."""
    up, down = _power_tables(max(19, int(len(values) - 1).bit_length()) if len(values) else 19)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@cache
def byte_values(lower: bool) -> np.ndarray:
    """A random number for each byte; ``lower`` gives A-Z those of a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[65:91] = values[97:123]
    return values


@cache
def _is_word_byte(letters_only: bool) -> np.ndarray:
    if letters_only:
        inside = np.zeros(256, bool)
        inside[65:91] = inside[97:123] = inside[128:] = True
        return inside
    inside = np.ones(256, bool)
    inside[list(SPACES)] = False
    return inside


@dataclass
class Words:
    """Words of some texts: text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, lower: bool = False) -> np.ndarray:
        return run_hashes(byte_values(lower)[self.data], self.starts, self.ends)

    def window_starts(self, length: int) -> np.ndarray:
        """Every word that has ``length - 1`` more words after it in its text."""
        last = np.repeat(self.first[1:], self.counts)
        return np.flatnonzero(np.arange(len(self.starts)) + length <= last)


def slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, bounds of the texts) of each slice; a null counts as empty."""
    texts = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + SLICE_BYTES, "right")) - 1)
        yield at, data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at]
        at = to


def words(data: np.ndarray, bounds: np.ndarray, letters_only: bool = False) -> Words:
    """Runs of bytes other than white space, or of letters, that lie in one text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _is_word_byte(letters_only)[data]
    starts, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    joints = bounds[1:-1]
    joints = joints[inside[joints] & inside[joints + 1]]
    starts[joints] = ends[joints] = True
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(data, starts, ends, np.searchsorted(starts, bounds))


def word_counts(column: pa.Array) -> np.ndarray:
    """The number of words of each text."""
    return np.concatenate([np.zeros(0, np.int64), *(words(data, bounds).counts for _, data, bounds in slices(column))])


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold a slice's worth of text each."""
    for batch in batches:
        for at, _, bounds in slices(batch.column(column)):
            yield batch.slice(at, len(bounds) - 1)
