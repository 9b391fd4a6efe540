"""Fingerprints that survive edits: random walks turn edit distance into Hamming distance.

Every text is cut where its own bytes say so.  A walk goes over each piece: at
every step it writes down the byte it stands on, and a random function of step
and byte, shared by all texts, says whether it moves on.  After an insertion
or deletion two walks soon fall into step again, so their outputs differ in few
places.  A fingerprint samples all outputs: each run of steps falls into one of
64 bins, and a bin keeps its smallest hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.llm.text_arrays import mix, slices
from stocktake.session import cut_lineage

BINS, BIN_DIGITS = 64, 4
PIECE_BYTES, LONGEST_PIECE = 32, 96
RUN_STEPS = 16
WALK_STEPS = 3 * LONGEST_PIECE
EMPTY = "0" * BIN_DIGITS

_RANDOM = mix(np.arange(WALK_STEPS * 256, dtype=np.uint64) + np.uint64(1 << 32)).reshape(WALK_STEPS, 256)
MOVES = (_RANDOM >> np.uint64(63)).astype(np.int64)
MARKS = _RANDOM | np.uint64(1)


def pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the pieces of all texts, and the text of each."""
    around = np.zeros(len(data), np.uint32)
    for back, factor in enumerate((2654435761, 2246822519, 3266489917, 668265263)):
        reached = data[:len(data) - back].astype(np.uint32) * np.uint32(factor)
        for early in range(back):  # a text's first bytes have none of their own so far back
            at = bounds[:-1] + early
            at = at[(at < bounds[1:]) & (at >= back)]
            reached[at - back] = 0
        around[back:] += reached
    cuts = np.flatnonzero((around ^ (around >> np.uint32(15))) % np.uint32(PIECE_BYTES) == 0)
    starts = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], cuts]))
    lengths = np.diff(np.append(starts, len(data)))
    parts = -(-lengths // LONGEST_PIECE)
    within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + within * LONGEST_PIECE
    return starts, np.searchsorted(bounds, starts, "right") - 1


def fingerprints(data: np.ndarray, bounds: np.ndarray) -> list[str]:
    """The fingerprint of each text; bins that nothing fell into are zeros."""
    at, texts = pieces(data, bounds)
    ends = np.append(at[1:], len(data))
    bins = np.full(BINS * (len(bounds) - 1), 0xFFFF, np.uint64)
    for first_step in range(0, WALK_STEPS, RUN_STEPS):
        run = np.full(len(at), first_step, np.uint64)
        for step in range(first_step, first_step + RUN_STEPS):
            inside = at < ends
            seen = data[np.minimum(at, len(data) - 1)]
            run = run * np.uint64(0x9E3779B97F4A7C15) + MARKS[step][seen] * inside
            at = at + MOVES[step][seen] * inside
        run = mix(run)
        np.minimum.at(bins, texts * BINS + (run % np.uint64(BINS)).astype(np.int64),
                      (run >> np.uint64(48)) % np.uint64(0xFFFE) + np.uint64(1))
        going = at < ends
        at, ends, texts = at[going], ends[going], texts[going]
        if not len(at):
            break
    digits = np.where(bins == 0xFFFF, 0, bins).astype(">u2").tobytes().hex()
    width = BINS * BIN_DIGITS
    return [digits[i:i + width] for i in range(0, len(digits), width)]


def column_fingerprints(texts: pa.Array) -> list[str]:
    """The fingerprint of each text of an Arrow column."""
    return [own for _, data, bounds in slices(texts) for own in fingerprints(data, bounds)]


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint column for each text column, as ``{text column: new column}``.

    Whole texts count.  Equal texts have equal fingerprints; a null or empty
    text has one of zeros.  Rows are independent and other columns pass through;
    a column that has a new column's name is replaced.
    """
    docs = docs.drop(*columns.values())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(column_fingerprints(batch.column(text)), pa.string()) for text in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *columns.values()])

    return docs.mapInArrow(add, docs.withColumns({name: F.lit("") for name in columns.values()}).schema)


def _bins(fingerprint: str | Column) -> Column:
    return F.regexp_extract_all(fingerprint, F.lit(f"(.{{{BIN_DIGITS}}})"), F.lit(1))


def likeness(one: str, other: str) -> Column:
    """The share of equal bins among those filled in either fingerprint; 1 if none is."""
    pairs = F.arrays_zip(_bins(one).alias("a"), _bins(other).alias("b"))
    filled = F.size(F.filter(pairs, lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY)))
    same = F.size(F.filter(pairs, lambda p: (p["a"] != EMPTY) & (p["a"] == p["b"])))
    return F.when(filled == 0, 1.0).otherwise(same / F.greatest(filled, F.lit(1)))


def bins_per_band(least: float) -> int:
    """The longest bands of which two full fingerprints of this likeness share one, but for a chance of 1 in 1,000."""
    return next((length for length in (4, 2) if (1 - least ** length) ** (BINS // length) < 0.001), 1)


def similar_texts(prints: DataFrame, least: float = 0.5) -> DataFrame:
    """(doc_id, like, likeness): documents whose fingerprint is at least so like that of an earlier one.

    Candidates agree on all bins of a band.  Each is compared with the smallest
    ``doc_id`` of its band, so a large group of copies gives one row for each
    copy and leading text, not for each pair.  Those that are unlike it are
    compared with all others of the band.
    """
    length = bins_per_band(least)
    width = length * BIN_DIGITS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BINS // length - 1)), lambda i: F.struct(
        i.alias("band"), F.substring("fingerprint", i * width + 1, F.lit(width)).alias("bins")))
    banded = (cut_lineage(prints.select("doc_id", "fingerprint")).select("doc_id", "fingerprint", F.inline(bands))
              .where(F.col("bins") != "0" * width))
    leaders = banded.groupBy("band", "bins").agg(
        F.min(F.struct(F.col("doc_id").alias("like"), F.col("fingerprint").alias("led"))).alias("first")).select(
        "band", "bins", "first.*")
    led = cut_lineage(banded.join(leaders, ["band", "bins"]).where("doc_id != like")
                      .withColumn("likeness", likeness("fingerprint", "led")))
    apart = led.where(F.col("likeness") < least).select(
        "band", "bins", F.col("doc_id").alias("other"), F.col("fingerprint").alias("led"))
    others = (led.select("band", "bins", "doc_id", "fingerprint").join(apart, ["band", "bins"]).where("doc_id != other")
              .select(F.greatest("doc_id", "other").alias("doc_id"), F.least("doc_id", "other").alias("like"),
                      likeness("fingerprint", "led").alias("likeness")))
    return led.select("doc_id", "like", "likeness").unionAll(others).where(F.col("likeness") >= least).distinct()
