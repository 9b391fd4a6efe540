"""Mix text sources to target weights by apportioning equal blocks of words.

Every source is laid out as blocks of equally many words.  The blocks of the
mix are seats: they go to the sources, then to the shards of each source, by
highest quotients (Sainte-Laguë).  Which blocks of a shard are taken follows
from a seed.  Only word counts are shuffled, never texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocktake.llm.text_arrays import ROW, keeps_names, with_row, word_counts
from stocktake.session import cut_lineage

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 16
SHARD_WORDS = 1 << 20


def apportion(votes: np.ndarray, seats: int) -> np.ndarray:
    """Seats for each party by the highest quotients votes / (2 * seats + 1); ties go to the earlier party."""
    votes = np.asarray(votes, float)
    given = np.zeros(len(votes), np.int64)
    if not votes.sum() or seats <= 0:
        return given
    if seats > len(votes):  # a divisor that surely gives no seat too many
        given = np.floor(votes * (seats - len(votes)) / votes.sum() + 0.5).astype(np.int64)
    waiting = [(-v / (2 * s + 1), i) for i, (v, s) in enumerate(zip(votes, given, strict=True)) if v]
    heapq.heapify(waiting)
    for _ in range(seats - int(given.sum())):
        i = waiting[0][1]
        given[i] += 1
        heapq.heapreplace(waiting, (-votes[i] / (2 * given[i] + 1), i))
    return given


def document_sizes(rows: DataFrame) -> DataFrame:
    """The words of each numbered row's text, with its source."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in (ROW, "doc_id", "source")), pa.array(word_counts(batch.column("text")))],
                [ROW, "doc_id", "source", "size"])

    kinds = dict(rows.dtypes)
    return rows.select(ROW, "doc_id", "source", "text").mapInArrow(count, f"{ROW} long, doc_id {kinds['doc_id']}, source string, size long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """One row per source: its words and the words that the mix should take from it.

    Sources in code point order, null last, weigh ``weights`` over and over.
    They share the words of all sources by weight, but none gets more than
    ``MOST_REPEATS`` times its own; the rest is shared again.  This sorts one
    row per source in one task.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    everything = Window.orderBy("full_at", F.asc_nulls_last("source"))
    before = everything.rowsBetween(Window.unboundedPreceding, -1)
    onwards = everything.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    most = MOST_REPEATS * F.col("source_size")
    # Sources fill up in the order of most / weight.  The words for each unit of
    # weight, given that all earlier sources are full, peak where filling ends.
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(most).over(before), F.lit(0))
    return (sources.withColumn("weight", weight)
            .withColumn("full_at", most / F.col("weight"))
            .withColumn("level", left / F.sum("weight").over(onwards))
            .withColumn("target", F.least(F.col("weight") * F.max("level").over(whole), most.cast("double")))
            .select("source", "source_size", "weight", "target"))


def _with_quota(votes: str, seats: str | None = None):
    def give(parties: pd.DataFrame) -> pd.DataFrame:
        total = parties[seats].iloc[0] if seats else round(parties[votes].sum() / BLOCK_WORDS)
        return parties.assign(quota=apportion(parties[votes].to_numpy(), int(total)))
    return give


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """How many words the mix takes from each document, repeats counted.

    Returns a row per row of ``docs``: ``__row``, ``doc_id``, ``size`` (words;
    a null or empty text has none and gives none), ``source``, ``source_size``,
    ``target`` (its source's) and ``taken`` (0 to 3 times ``size``).  A null
    source is a source of its own.  Repeated rows are documents of their own.
    An empty table gives no rows.  Other columns of ``docs`` are ignored.
    """
    return _mixed(with_row(docs, "doc_id", "source", "text"), weights, seed).drop("shard")


def _mixed(rows: DataFrame, weights: tuple[int, ...], seed: int) -> DataFrame:
    """``mix_sources`` of numbered rows, with the shard of its source that each is in."""
    sizes = document_sizes(rows)
    sources = source_targets(sizes, weights).groupBy().applyInPandas(
        _with_quota("target"), "source string, source_size long, weight int, target double, quota long")
    placed = (sizes.withColumnRenamed("source", "of")
              .join(sources, F.col("of").eqNullSafe(F.col("source"))).drop("of")
              .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)),
                                          F.ceil(F.greatest("source_size", F.lit(1)) / SHARD_WORDS))))
    shards = (placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("quota").alias("seats"))
              .groupBy("source").applyInPandas(
                  _with_quota("shard_size", "seats"),
                  "source string, shard long, shard_size long, seats long, quota long")
              .select(F.col("source").alias("of"), F.col("shard").alias("part"), "shard_size",
                      F.col("quota").alias("blocks_to_take")))
    dealt = placed.join(shards, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("part")))

    blocks = F.greatest(F.ceil(F.col("shard_size") / BLOCK_WORDS), F.lit(1))
    quota = F.least("blocks_to_take", MOST_REPEATS * blocks)
    dealt = (dealt.withColumn("blocks", blocks)
             .withColumn("rounds", F.floor(quota / F.col("blocks")))
             .withColumn("picked", quota % F.col("blocks"))
             .withColumn("offset", F.pmod(F.xxhash64("source", "shard", F.lit(seed)), F.col("blocks")))
             .withColumn("end", F.sum("size").over(
                 Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(~seed)), "doc_id", "size", ROW)
                 .rowsBetween(Window.unboundedPreceding, 0))))

    def picked_before(word):
        """Words of picked blocks before a word: the picked blocks lie evenly, from a seeded offset."""
        picked = [F.floor(((F.floor(word / BLOCK_WORDS) + k) * F.col("picked") + F.col("offset")) / F.col("blocks"))
                  for k in (0, 1)]
        return picked[0] * BLOCK_WORDS + (picked[1] - picked[0]) * (word % BLOCK_WORDS)

    taken = F.col("rounds") * F.col("size") + picked_before(F.col("end")) - picked_before(F.col("end") - F.col("size"))
    return dealt.select(ROW, "doc_id", "size", "source", "source_size", "target", taken.cast("long").alias("taken"), "shard")


def whole_copies(sizes: np.ndarray, taken: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """How often each document is taken whole, so that all copies have about as many words as ``taken`` in sum.

    Each share is rounded up or down.  Words missing so far make rounding up
    likelier for the next document, words too many make it less likely.  With the
    longest documents first, the sum is right to within one document.
    """
    copies, over = taken // sizes, taken % sizes
    up = np.zeros(len(sizes), bool)
    missing = 0
    for i, (size, part, chance) in enumerate(zip(sizes.tolist(), over.tolist(), chances.tolist(), strict=True)):
        missing += part
        if part and missing > chance * size:
            up[i] = True
            missing -= size
    return copies + up


@keeps_names
def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """``docs`` as the mix has them, in whole copies.

    The copies of each shard of a source have as many words as the mix takes
    from it, to within one document.
    """
    def round_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["size", "place", ROW], ascending=[False, True, True])
        copies = whole_copies(*(shard[c].to_numpy() for c in ("size", "taken", "chance")))
        return pd.DataFrame({ROW: shard[ROW], "__copies": copies})

    rows = cut_lineage(with_row(docs, *docs.columns))
    place = F.xxhash64("doc_id", "size", F.lit(seed))
    copies = (_mixed(rows, weights, seed).where("taken > 0")
              .select("source", "shard", ROW, "size", "taken", place.alias("place"),
                      (F.pmod(place, F.lit(1 << 20)) / (1 << 20)).alias("chance"))
              .groupBy("source", "shard").applyInPandas(round_shard, f"{ROW} long, __copies int").where("__copies > 0"))
    return (rows.join(copies, ROW)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(*docs.columns))


def mix_document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which share of every document a balanced training mix takes."""
    return mix_sources(spark.read.parquet(f"{base_dir}/documents.parquet")).drop(ROW)
