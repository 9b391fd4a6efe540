"""Remove passages that occur more than once in a corpus, copies in one text included.

Windows of words are found by doubling.  Windows of half the length go first;
only where one of them is repeated is it extended to the whole length.  Of the
half-length windows inside a full one, only the one with the smallest hash
counts.  Equal full windows agree on it, so nothing is lost, and about one
word in ten sends a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.text_arrays import ROW, Words, keeps_names, run_hashes, slices, with_text_number, words

WINDOW_WORDS = 50
NONE = np.iinfo(np.uint64).max


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, filler: int) -> np.ndarray:
    """``pick`` over ``width`` values from each place on, by doubling."""
    values, span = np.concatenate([values, np.full(width, filler, values.dtype)]), 1
    while span < width:
        step = min(span, width - span)
        values = np.concatenate([pick(values[:-step], values[step:]), values[-step:]])
        span += step
    return values[:-width]


class Windows:
    """Hashes of the full windows of some texts, and of the half windows that stand for them."""

    def __init__(self, found: Words, length: int) -> None:
        half = (length + 1) // 2
        hashes = found.hashes()
        self.halves = np.full(len(hashes), NONE)
        starts = found.window_starts(half)
        self.halves[starts] = run_hashes(hashes, starts, starts + half)
        self.starts = found.window_starts(length)
        self.chosen = _sliding(self.halves, length - half + 1, np.minimum, NONE)[self.starts]
        self.hashes, self.length, self.half = hashes, length, half

    def selected_halves(self) -> np.ndarray:
        """Words where a half window starts that is the smallest in some full window."""
        chosen = np.zeros(len(self.halves), np.uint64)
        chosen[self.starts] = self.chosen
        largest = _sliding(chosen[::-1], self.length - self.half + 1, np.maximum, 0)[::-1]
        return np.flatnonzero((largest == self.halves) & (largest > 0) & (largest < NONE))

    def full_hashes(self, starts: np.ndarray) -> np.ndarray:
        return run_hashes(self.hashes, starts, starts + self.length)


def _counted(batch: pa.RecordBatch, at: int, texts: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """(row, hash, times) of each text's distinct hashes."""
    order = np.lexsort((hashes, texts))
    texts, hashes = texts[order], hashes[order]
    new = np.flatnonzero(np.concatenate([[True], (texts[1:] != texts[:-1]) | (hashes[1:] != hashes[:-1])])[:len(texts)])
    times = np.diff(np.append(new, len(texts)))
    return pa.RecordBatch.from_arrays([batch.column(ROW).take(pa.array(at + texts[new])),
                                       pa.array(hashes[new].view(np.int64)), pa.array(times)], [ROW, "hash", "times"])


def _repeated(found: DataFrame, name: str) -> DataFrame:
    """For each row, those of its hashes that occur more than once in all."""
    repeated = found.groupBy("hash").agg(F.sum("times").alias("times")).where("times > 1").select("hash")
    return found.join(repeated, "hash", "left_semi").groupBy(ROW).agg(F.collect_list("hash").alias(name))


def _hash_set(column: pa.Array) -> np.ndarray:
    return np.unique(column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)).view(np.uint64)


@keeps_names
def remove_repeated_passages(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the words of any window that also starts somewhere else.

    Every occurrence goes, the first too.  ``text`` becomes the kept words with
    one space between them; ``n_words`` (before) and ``n_removed`` are added.  A
    text shorter than a window keeps all its words; a null text has none and
    becomes empty.  Repeated rows are copies of each other.  Other columns pass
    through.  Windows are compared by 64-bit hashes.
    """
    docs = docs.drop("n_words", "n_removed")
    rows = with_text_number(docs, *docs.columns)

    def half_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in slices(batch.column("text")):
                found = words(data, bounds)
                windows = Windows(found, window_words)
                places = windows.selected_halves()
                yield _counted(batch, at, found.text_of[places], windows.halves[places])

    def full_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in slices(batch.column("text")):
                found = words(data, bounds)
                windows = Windows(found, window_words)
                starts = windows.starts[np.isin(windows.chosen, _hash_set(
                    batch.column("halves").slice(at, len(bounds) - 1)))]
                yield _counted(batch, at, found.text_of[starts], windows.full_hashes(starts))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in slices(batch.column("text")):
                found, own = words(data, bounds), batch.slice(at, len(bounds) - 1)
                starts = found.window_starts(window_words)
                hit = starts[np.isin(run_hashes(found.hashes(), starts, starts + window_words),
                                     _hash_set(own.column("full")))]
                cover = np.zeros(len(found.starts) + 1, np.int64)
                cover[hit] += 1
                cover[hit + window_words] -= 1
                kept = np.cumsum(cover[:-1]) == 0
                texts, n_kept = _joined(found, kept)
                columns = dict(zip(own.schema.names, own.columns, strict=True)) | {
                    "text": texts, "n_words": pa.array(found.counts), "n_removed": pa.array(found.counts - n_kept)}
                yield pa.RecordBatch.from_pydict({name: columns[name] for name in names})

    names = [*docs.columns, "n_words", "n_removed"]
    counted = f"{ROW} long, hash long, times long"
    halves = _repeated(rows.select(ROW, "text").mapInArrow(half_windows, counted), "halves")
    candidates = rows.join(halves, ROW, "left")
    full = _repeated(candidates.where("halves is not null").mapInArrow(full_windows, counted), "full")
    return candidates.join(full, ROW, "left").mapInArrow(
        remove, docs.withColumns({name: F.lit(0).cast("long") for name in names[-2:]}).schema)


def _joined(found: Words, kept: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Each text's kept words with single spaces between, and their number."""
    starts, lengths = found.starts[kept], (found.ends - found.starts)[kept] + 1
    n_kept = np.diff(np.concatenate([[0], np.cumsum(kept)])[found.first])
    ends = np.concatenate([[0], np.cumsum(lengths)])
    places = np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])
    joined = np.append(found.data, np.uint8(32))[places]
    joined[ends[1:] - 1] = 32
    joined, cuts = joined.tobytes(), ends[np.concatenate([[0], np.cumsum(n_kept)])]
    return pa.array([joined[a:max(a, b - 1)].decode() for a, b in zip(cuts[:-1], cuts[1:], strict=True)],
                    pa.string()), n_kept


def documents_without_repeated_passages(spark: SparkSession, base_dir: str, window_words: int = 35) -> DataFrame:
    """What is left of each document without passages that occur elsewhere too: word counts and a digest."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs, window_words).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
