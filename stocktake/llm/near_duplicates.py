"""Near-duplicate documents by MinHash: fast similarity sketches, banding, exact checks.

A sketch throws all shingles of a text into its bins, round after round, until
every bin is filled; the smallest hash of the first round that reaches a bin
stays.  Later rounds aim at one bin each, so even a single shingle fills all.
Texts that agree on all bins of a band meet in a bucket and are compared by
their whole shingle sets.  Texts with equal sets are one node from the start.
Each text is compared with its buckets' first texts; only those that this
leaves in different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.components import components
from stocktake.llm.text_arrays import ROW, keeps_names, mix, slices, with_row, words
from stocktake.session import cut_lineage

BANDS, BINS_PER_BAND = 24, 4
BINS = BANDS * BINS_PER_BAND
SHINGLE_WORDS = 5
PERCENT = 80
BLOCK_TEXTS = 512
MATRIX_COLUMNS = 1024


def shingle_sets(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of lower-cased words, text after text in ascending order, and where each text's begin.

    A text with fewer words than ``length`` has its whole word sequence as one shingle.
    """
    found = words(data, bounds)
    hashes, text_of = found.hashes(lower=True), found.text_of
    short = found.counts[text_of] < length if len(text_of) else np.zeros(0, bool)
    starts = found.window_starts(length)
    shingles = np.zeros(len(starts), np.uint64)
    for i in range(length):
        shingles = mix(shingles + hashes[starts + i])
    firsts = found.first[:-1][(found.counts > 0) & (found.counts < length)]
    whole = np.zeros(len(firsts), np.uint64)
    left = found.counts[text_of[firsts]]
    for i in range(length - 1):
        more = left > i
        whole[more] = mix(whole[more] + hashes[firsts[more] + i])
    texts = np.concatenate([text_of[starts], text_of[firsts]])
    shingles = np.concatenate([shingles, mix(whole + np.uint64(1))])
    order = np.argsort(texts, kind="stable") if short.any() else slice(None)
    ends = np.concatenate([[0], np.cumsum(np.bincount(texts, minlength=len(bounds) - 1))])
    shingles = shingles[order]
    sets = [np.unique(shingles[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return np.concatenate(sets), np.concatenate([[0], np.cumsum([len(own) for own in sets])])


def sketches(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The bins of each text's set, one row per text; texts without shingles keep empty bins."""
    counts = np.diff(first)
    bins = np.full((len(counts), BINS), np.iinfo(np.uint64).max)
    texts = np.repeat(np.arange(len(counts)), counts)
    for turn in range(2 * BINS):
        thrown = mix(shingles ^ mix(np.array([turn + 1], np.uint64)))
        into = thrown % np.uint64(BINS) if turn < BINS else np.full(len(thrown), turn - BINS)
        value = np.uint64(turn << 54) | (thrown >> np.uint64(10))
        np.minimum.at(bins.reshape(-1), texts * BINS + into.astype(np.int64), value)
        open_texts = (bins == np.iinfo(np.uint64).max).any(axis=1)[texts]
        shingles, texts = shingles[open_texts], texts[open_texts]
        if not len(texts):
            break
    return bins


def band_hashes(bins: np.ndarray) -> np.ndarray:
    """One hash for each band of each sketch, different for equal bins in different bands."""
    bands = bins.reshape(len(bins), BANDS, BINS_PER_BAND)
    hashes = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for i in range(BINS_PER_BAND):
        hashes = mix(hashes * np.uint64(3) + bands[:, :, i])
    return hashes


def _binary_sets(shingles: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.array([shingles[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())


def sketch_documents(rows: DataFrame, length: int) -> DataFrame:
    """The number of shingles of each row's text, two hashes of its whole set, and its band hashes."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in slices(batch.column("text")):
                shingles, first = shingle_sets(data, bounds, length)
                bands = band_hashes(sketches(shingles, first)).view(np.int64)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(salt)))])
                        for salt in (1, 2)]
                own = batch.slice(at, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays(
                    [own.column(ROW), own.column("doc_id"), pa.array(np.diff(first)),
                     *(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)) for total in sums),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS),
                                              pa.array(bands.reshape(-1)))],
                    [ROW, "doc_id", "n_shingles", "set_hash", "set_hash_2", "bands"])

    kind = dict(rows.dtypes)["doc_id"]
    return rows.select(ROW, "doc_id", "text").mapInArrow(
        sketch, f"{ROW} long, doc_id {kind}, n_shingles long, set_hash long, set_hash_2 long, bands array<long>")


def document_sets(rows: DataFrame, length: int) -> DataFrame:
    """(node, shingles) for each row's text; the set is sorted 64-bit hashes."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, bounds in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node").slice(at, len(bounds) - 1), _binary_sets(*shingle_sets(data, bounds, length))],
                    ["node", "shingles"])

    return rows.select("node", "text").mapInArrow(collect, "node long, shingles binary")


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets share at least ``percent`` of their union."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch.column("left"), batch.column("right"), strict=True):
                left, right = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                both = np.concatenate([left, right])
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                kept.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    both = (pairs.join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a"))
    return both.select("a", "b", "left", "right").mapInArrow(check, "a long, b long")


def links_apart(led: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts of different components (``root``) that are led by the same text (``first``).

    The texts outside a group's largest component are compared with all of the
    group, block by block, by counting shared shingles with matrix products.
    Only links become rows, never the pairs compared.
    """
    sizes = led.groupBy("first", "root").agg(F.count("*").alias("size"))
    groups = (sizes.groupBy("first").agg(F.sum("size").alias("members"), F.max("size").alias("most"),
                                         F.max_by("root", F.struct("size", "root")).alias("largest"))
              .where("members > most and members > 2")
              .select("first", "largest", F.ceil(F.col("members") / BLOCK_TEXTS).cast("int").alias("blocks"),
                      F.ceil((F.col("members") - F.col("most")) / BLOCK_TEXTS).cast("int").alias("other_blocks")))
    placed = cut_lineage(led.join(groups, "first"))

    def dealt(texts: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        return (texts.select("first", "node", "root", F.pmod(F.xxhash64("node"), F.col(own_blocks)).cast("int").alias(own),
                             F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1)).alias(other))
                .join(sets, "node")
                .select(*(F.col(c).alias(c) for c in ("first", "block", "other_block", "node", "root", "shingles")))
                .groupBy("first", "block", "other_block"))

    def compare(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if not len(some) or not len(others):
            return pd.DataFrame({"a": [], "b": []})
        shared, sizes = shared_shingles(*([np.frombuffer(own, np.uint64) for own in side["shingles"]]
                                          for side in (some, others)))
        close = 100 * shared >= percent * (sizes - shared)
        a, b = np.nonzero(close & (some["root"].to_numpy()[:, None] != others["root"].to_numpy()))
        return pd.DataFrame({"a": some["node"].to_numpy()[a], "b": others["node"].to_numpy()[b]})

    return (dealt(placed.where("root != largest"), "other_block", "other_blocks", "block", "blocks")
            .cogroup(dealt(placed, "block", "blocks", "other_block", "other_blocks"))
            .applyInPandas(compare, "a long, b long"))


def shared_shingles(some: list[np.ndarray], others: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of sets from two lists: how many shingles both have, and the sum of their sizes."""
    sizes = [np.array([len(own) for own in side]) for side in (some, others)]
    known, place, times = np.unique(np.concatenate([*some, *others]), return_inverse=True, return_counts=True)
    rank = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[place]  # shingles of one text alone don't matter
    columns = np.split(rank, [sizes[0].sum()])
    rows = [np.repeat(np.arange(len(size)), size) for size in sizes]
    shared = np.zeros((len(some), len(others)))
    for first in range(0, int((times > 1).sum()), MATRIX_COLUMNS):
        parts = []
        for side in (0, 1):
            here = (columns[side] >= first) & (columns[side] < first + MATRIX_COLUMNS)
            part = np.zeros((len(sizes[side]), MATRIX_COLUMNS), np.float32)
            part[rows[side][here], columns[side][here] - first] = 1
            parts.append(part)
        shared += parts[0] @ parts[1].T
    return shared, sizes[0][:, None] + sizes[1]


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The group of near-duplicates that each document is in.

    Documents are linked if their sets of word shingles share at least
    ``percent`` of their union.  Returns a row per row of ``docs``: ``__row``,
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that
    links reach, itself included), ``kept`` (it is that document) and ``first``
    (it is that document's first row).  A null, empty or blank
    text has no shingles and no links.  Repeated rows link like other copies.
    A null ``doc_id`` is larger than any other.  An empty table gives no rows;
    further columns are ignored.

    Two texts of exactly the least similarity share no band, and so may be
    missed, with a chance of 3 in a million.
    """
    return _grouped(cut_lineage(with_row(docs, "doc_id", "text")), shingle_words, percent)


def _grouped(rows: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``near_duplicates`` of rows whose numbers are stored with their texts, so that each read finds the same ones."""
    sketched = cut_lineage(sketch_documents(rows, shingle_words))
    same_set = ["n_shingles", "set_hash", "set_hash_2"]
    nodes = cut_lineage(sketched.where("n_shingles > 0").groupBy(*same_set)
                        .agg(F.min_by("bands", ROW).alias("bands"), F.min(ROW).alias("node")))
    banded = nodes.select("node", "n_shingles", F.explode("bands").alias("band"))
    shared = banded.join(banded.groupBy("band").agg(F.count("*").alias("members")).where("members > 1"), "band")
    # A bucket's first text is the one that shares most buckets with most others: the original rather than an edit of it.
    company = shared.groupBy("node").agg(F.sum("members").alias("company"))
    shared = cut_lineage(shared.drop("members").join(company, "node"))
    members = cut_lineage(shared.drop("company").join(
        shared.groupBy("band").agg(F.max_by("node", F.struct("company", -F.col("node"))).alias("first")), "band"))
    sets = cut_lineage(document_sets(
        rows.join(members.select(F.col("node")).distinct(), F.col(ROW) == F.col("node")), shingle_words))

    # One comparison per text first: with the text that leads most of its buckets.
    leaders = members.where("node != first").groupBy("node", "first").count()
    top = leaders.groupBy("node").agg(F.max_by("first", F.struct("count", -F.col("first"))).alias("b"))
    links = cut_lineage(linked(top.select(F.col("node").alias("a"), "b"), sets, percent))
    roots = cut_lineage(components(links))

    def rooted(frame: DataFrame, node: str, root: str) -> DataFrame:
        named = roots.select(F.col("node").alias(node), F.col("root").alias(root))
        return frame.join(named, node, "left").withColumn(root, F.coalesce(root, node))

    apart = rooted(rooted(leaders.select(F.col("node").alias("a"), F.col("first").alias("b")), "a", "root_a"),
                   "b", "root_b").where("root_a != root_b").join(top.select(F.col("node").alias("a"), "b"),
                                                                 ["a", "b"], "left_anti")
    links = cut_lineage(links.unionAll(linked(apart.select("a", "b"), sets, percent)))
    roots = cut_lineage(components(links))

    # What is left: texts that share a bucket's first text, but neither is it, and that no links join yet.
    led = rooted(leaders.select("node", "first").unionAll(leaders.select(F.col("first").alias("node"), "first").distinct()),
                 "node", "root")
    roots = components(links.unionAll(links_apart(led, sets, percent)))

    placed = rooted(sketched.join(nodes.select(*same_set, "node"), same_set, "left")
                    .withColumn("node", F.coalesce("node", ROW)), "node", "root")
    least = placed.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("least"))
    return placed.join(least, "root").select(
        ROW, "doc_id", "n_shingles", F.col("least.doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("least.doc_id")).alias("kept"), (F.col(ROW) == F.col(f"least.{ROW}")).alias("first"))


@keeps_names
def distinct_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, that of the smallest ``doc_id``."""
    rows = cut_lineage(with_row(docs, *docs.columns))
    return rows.join(_grouped(rows, shingle_words, percent).where("first").select(ROW), ROW).select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles, with the one to keep of each."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"), shingle_words=4).select(
        "doc_id", "n_shingles", "component_id", "kept")
