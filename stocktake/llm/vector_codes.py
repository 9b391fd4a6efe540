"""Compress vectors to short codes: each part of a vector becomes the number of a codebook entry near it.

The codebooks are learned by Lloyd's rounds over all vectors.  Every part of a
vector is a member of the entry nearest to it and lies in a partition of that
entry's members.  An entry's new value comes from the members where they lie,
and only members that a round gives to another entry are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.text_arrays import share
from stocktake.session import cut_lineage

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
# Larger components would let squared distances pass 64 bits.
MOST_COMPONENT = 1 << 27
# So many members of one entry share a partition.
MEMBER_ROWS = 1 << 16

SOUND = ("size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x)"
         " and abs(x) < double('infinity'))")


@dataclass
class VectorCodes:
    """``codes``: the vectors' other columns with ``code`` and ``error``; ``codebooks``: (part, entry, component)."""

    codes: DataFrame
    codebooks: np.ndarray


def nearest_entries(codebooks: np.ndarray, places: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry to each part in the codebook of its place, the first of equals, and the squared distance."""
    entries, errors = np.zeros(len(parts), np.int32), np.zeros(len(parts), np.int64)
    for place in np.unique(places):
        own = np.flatnonzero(places == place)
        far = ((parts[own, None] - codebooks[place]) ** 2).sum(axis=2)
        entries[own], errors[own] = far.argmin(axis=1), far.min(axis=1)
    return entries, errors


def _assigned(members: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``members`` (row, place, part) with their ``entry``, the one ``before`` it and the ``error``."""
    width = codebooks.shape[2]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").flatten().to_numpy().reshape(-1, width).astype(np.int64)
            entries, errors = nearest_entries(codebooks, batch.column("place").to_numpy(), parts)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in ("row", "place", "part")), pa.array(entries), batch.column("entry"),
                 pa.array(errors)], ["row", "place", "part", "entry", "before", "error"])

    return members.select("row", "place", "part", "entry").mapInArrow(
        assign, "row long, place int, part array<int>, entry int, before int, error long")


def _moved(codebooks: np.ndarray, members: DataFrame) -> np.ndarray:
    """Codebooks whose entries are the rounded down means of their members; entries without any stay."""
    sums = members.groupBy("place", "entry").agg(
        F.count("*").alias("count"), F.array(*(F.sum(F.col("part")[i]) for i in range(codebooks.shape[2]))).alias("sums"))
    moved = codebooks.copy()
    for row in sums.collect():  # one row for each entry
        moved[row["place"], row["entry"]] = [total // row["count"] for total in row["sums"]]
    return moved


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> VectorCodes:
    """Codes of ``vectors`` (``vec_id``, ``embedding``, others) and the codebooks they refer to.

    Components are multiplied by 4096 and rounded down.  Vectors are cut into
    ``parts`` equal parts.  Each part's codebook starts from the vectors with
    the smallest ids.  ``code`` has two hexadecimal digits for each part;
    ``error`` is the squared distance to the entries, over all parts.

    Left out are vectors that are null or empty, hold null or non-finite
    components, or have another length than most.  Repeated rows each count.
    Raises an error if the length isn't a multiple of ``parts`` or a component
    is 32,768 or more in size.
    """
    others = [name for name in vectors.columns if name != "embedding"]
    sound = vectors.where(SOUND)
    common = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, rows = (common["size"], common["count"]) if common else (parts, 0)
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    width = size // parts
    numbered = cut_lineage(sound.where(F.size("embedding") == size).select(
        F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("others"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("whole")))
    if not numbered.where(F.exists("whole", lambda x: F.abs(x) >= MOST_COMPONENT)).isEmpty():
        raise ValueError("a component is too large")

    first = numbered.orderBy(F.col("others.vec_id").asc_nulls_last(), "whole").limit(entries).select("whole").collect()
    codebooks = np.array([row["whole"] for row in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)

    # A single entry can hold every row, so its members are dealt to as many partitions as all rows need.
    owner = ["place", "entry", F.pmod(F.xxhash64("row"), F.lit(1 + rows // MEMBER_ROWS))]
    members = numbered.select("row", F.posexplode(F.array(*(
        F.slice("whole", 1 + i * width, width).cast("array<int>") for i in range(parts)))).alias("place", "part"))
    members = cut_lineage(_assigned(members.withColumn("entry", F.lit(-1)), codebooks).repartition(*owner))
    partitions = max(1, members.rdd.getNumPartitions())
    for _ in range(rounds if rows else 0):
        codebooks = _moved(codebooks, members)
        assigned = cut_lineage(_assigned(members, codebooks))
        members = (assigned.where("entry = before").unionAll(assigned.where("entry != before").repartition(*owner))
                   .coalesce(partitions))

    codes = members.groupBy("row").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "entry"))),
                                 lambda m: F.lower(F.lpad(F.hex(m["entry"]), 2, "0"))), "").alias("code"),
        F.sum("error").alias("error"))
    kept = [name for name in others if name not in ("code", "error")]
    coded = (numbered.join(codes, "row").select(*(F.col("others")[name].alias(name) for name in kept), "code", "error"))
    return VectorCodes(coded, codebooks)


def codebook_digest(codebooks: np.ndarray) -> str:
    """A digest of all components, in order, as decimal numbers."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_group_error(codes: DataFrame, group: str) -> DataFrame:
    """``codes`` with ``group_error``, the error of all vectors with an equal ``group``; nulls are equal.

    A group may hold most vectors, so it is summed and looked up in shares.
    """
    shared = cut_lineage(codes.withColumn("part_of_group", share("vec_id")))
    sums = (shared.groupBy(group, "part_of_group").agg(F.sum("error").alias("error"))
            .groupBy(F.col(group).alias("of")).agg(F.sum("error").alias("group_error"), F.collect_list("part_of_group").alias("parts"))
            .select("of", "group_error", F.explode("parts").alias("part")))
    return (shared.join(sums, F.col(group).eqNullSafe(F.col("of")) & (F.col("part_of_group") == F.col("part")))
            .select(*codes.columns, "group_error"))


def compressed_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The code of every embedding, how far it is off, also for all with its label, and a digest of the codebooks."""
    found = compress_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "label", "embedding"))
    return with_group_error(found.codes, "label").select(
        "vec_id", "code", "error", F.col("group_error").alias("label_error"),
        F.lit(codebook_digest(found.codebooks)).alias("codebooks_sha256"))
