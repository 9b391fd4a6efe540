"""Drop lines that an earlier document already has, and take it back when that document goes.

An exact table counts which documents hold which line.  Sharded cuckoo filters
hold the lines of two documents or more.  They follow as documents come and go,
and tell at once which lines need no look into the exact table, so most texts
are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm import cuckoo
from stocktake.llm.text_arrays import ROW, SPACES, keeps_names, share, small_batches, with_text_number
from stocktake.session import cut_lineage

LEAST_CHARACTERS = 10
MOST_FILTER_BYTES = 32 << 20
LAST_DOCUMENT = (1 << 63) - 1


@dataclass
class LineIndex:
    """``references``: (key, doc_id, n_rows) of every long line; ``filters``: (shard, table) of the shared ones."""

    references: DataFrame
    filters: DataFrame
    shards: int


def line_keys(text: bytes) -> list[bytes | None]:
    """A key for each line, from the line without outer white space in lower case; None for short lines."""
    lines = [line.strip(SPACES).lower() for line in text.split(b"\n")]
    return [xxhash.xxh3_128_digest(line) if len(line) >= LEAST_CHARACTERS and (
        line.isascii() or len(line.decode()) >= LEAST_CHARACTERS) else None for line in lines]


def texts_of(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def line_references(docs: DataFrame) -> DataFrame:
    """(key, doc_id, n_rows): the rows of each document that hold each long line; a null id comes last."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            own = [set(line_keys(text)) - {None} for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([key for keys in own for key in keys], pa.binary()),
                 batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(own)), [len(keys) for keys in own])))],
                ["key", "doc_id"])

    known = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_DOCUMENT)).alias("doc_id"), "text")
    return known.mapInArrow(collect, "key binary, doc_id long").groupBy("key", "doc_id").agg(F.count("*").alias("n_rows"))


def shared_lines(references: DataFrame) -> DataFrame:
    """(key, first_doc, n_docs) of the lines that two documents or more hold."""
    return (references.groupBy("key").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n_docs"))
            .where("n_docs > 1"))


def first_documents(references: DataFrame) -> DataFrame:
    """(key, share, first_doc) of the shared lines, for each share of documents that holds the line.

    A line may be in most documents; looking it up by share as well spreads them over many tasks.
    """
    held = references.groupBy("key", share("doc_id").alias("share")).agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("n_docs"))
    return (held.groupBy("key").agg(F.min("first_doc").alias("first_doc"), F.sum("n_docs").alias("n_docs"),
                                    F.collect_list("share").alias("shares"))
            .where("n_docs > 1").select("key", F.explode("shares").alias("share"), "first_doc"))


def _shard(shards: int) -> Column:
    return F.crc32("key") % shards


def _hashes(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64)[::2]


def build_filters(references: DataFrame) -> LineIndex:
    """An index with new filters, in as many shards as the shared lines fill by half."""
    shared = shared_lines(references).select("key")
    shards = 1 + 2 * shared.count() // cuckoo.CAPACITY

    def build(group: pd.DataFrame) -> pd.DataFrame:
        table = cuckoo.empty_filter()
        cuckoo.insert(table, _hashes(group["key"].tolist()))
        return pd.DataFrame({"shard": group["shard"].iloc[:1], "table": [table.tobytes()]})

    filters = shared.withColumn("shard", _shard(shards)).groupBy("shard").applyInPandas(build, "shard long, table binary")
    return LineIndex(references, cut_lineage(filters), shards)


def index_lines(docs: DataFrame) -> LineIndex:
    """The index of a first set of documents."""
    return build_filters(cut_lineage(line_references(docs)))


def _changed(index: LineIndex, references: DataFrame) -> LineIndex:
    """The index with other references: lines that became shared enter the filters, those no longer shared leave."""
    old, new = (shared_lines(frame).select("key") for frame in (index.references, references))
    if 1 + new.count() // cuckoo.CAPACITY > index.shards:
        return build_filters(references)
    changes = new.join(old, "key", "left_anti").withColumn("added", F.lit(True)).unionAll(
        old.join(new, "key", "left_anti").withColumn("added", F.lit(False))).withColumn("shard", _shard(index.shards))

    def update(held: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
        table = (np.frombuffer(held["table"].iloc[0], np.uint16).reshape(-1, cuckoo.SLOTS).copy()
                 if len(held) else cuckoo.empty_filter())
        added = changed["added"].astype(bool)
        cuckoo.delete(table, _hashes(changed["key"][~added].tolist()))
        cuckoo.insert(table, _hashes(changed["key"][added].tolist()))
        return pd.DataFrame({"shard": pd.concat([held["shard"], changed["shard"]]).iloc[:1], "table": [table.tobytes()]})

    filters = index.filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(
        update, "shard long, table binary")
    return LineIndex(references, cut_lineage(filters), index.shards)


def add_documents(index: LineIndex, docs: DataFrame) -> LineIndex:
    """The index after more documents have come."""
    return _changed(index, cut_lineage(index.references.unionAll(line_references(docs))
                                       .groupBy("key", "doc_id").agg(F.sum("n_rows").alias("n_rows"))))


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index after the documents of ``doc_ids`` have gone; their lines count for others again."""
    return _changed(index, cut_lineage(index.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_anti")
                                       .select("key", "doc_id", "n_rows")))


def _broadcast_filters(index: LineIndex) -> dict[int, bytes] | None:
    """The filters by shard if they are small enough for every task to hold."""
    if index.shards * cuckoo.empty_filter().nbytes > MOST_FILTER_BYTES:
        return None
    return {row.shard: bytes(row.table) for row in index.filters.collect()}


@keeps_names
def dedup_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """``docs`` without the long lines that a document with a smaller id has too.

    A line's key is the line without white space at its ends, A-Z lower-cased;
    keys of fewer than 10 characters always stay.  ``n_lines`` (before) and
    ``n_dropped`` are added.  A null or empty text is one empty line and stays
    as it is.  Rows that repeat a ``doc_id`` are one document and keep their
    lines alike; a null id is larger than any other.  Other columns pass
    through.  ``index`` must hold ``docs``.
    """
    docs = docs.drop("n_lines", "n_dropped")
    rows = with_text_number(docs, *docs.columns)
    tables, shards = _broadcast_filters(index), index.shards

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds the keys that the exact table has to decide on."""
        empty = cuckoo.empty_filter()
        held = None if tables is None else np.stack([
            np.frombuffer(tables.get(i, empty.tobytes()), np.uint16).reshape(empty.shape) for i in range(shards)])
        for batch in small_batches(batches):
            keys = [line_keys(text) for text in texts_of(batch)]
            asked = [list(set(own) - {None}) for own in keys]
            if held is not None:
                every = [key for own in asked for key in own]
                found = iter(cuckoo.contains(held, np.array([crc32(key) % shards for key in every], np.int64),
                                             _hashes(every)).tolist())
                asked = [[key for key in own if next(found)] for own in asked]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([len(own) for own in keys], pa.int64()),
                 pa.array(asked, pa.list_(pa.binary()))], [*batch.schema.names, "n_lines", "__keys"])

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leaves out the lines whose keys are in ``__keys``."""
        for batch in small_batches(batches):
            texts, dropped = [], []
            for text, keys in zip(texts_of(batch), batch.column("__keys").to_pylist(), strict=True):
                gone = set(keys)
                kept = [line for line, key in zip(text.split(b"\n"), line_keys(text), strict=True) if key not in gone]
                texts.append(b"\n".join(kept).decode())
                dropped.append(text.count(b"\n") + 1 - len(kept))
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns |= {"text": pa.array(texts, pa.string()), "n_dropped": pa.array(dropped, pa.int64())}
            yield pa.RecordBatch.from_pydict({name: columns[name] for name in names})

    counted = rows.withColumns({"n_lines": F.lit(0).cast("long"), "__keys": F.array(F.lit(b""))})
    probed = rows.mapInArrow(probe, counted.schema)
    doubtful = probed.where(F.size("__keys") > 0)
    # The number of a row may be that of another document too, if rarely.
    own = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_DOCUMENT))
    repeats = (doubtful.select(ROW, own.alias("own"), F.explode("__keys").alias("key")).withColumn("share", share("own"))
               .join(first_documents(index.references), ["key", "share"]).where("own != first_doc")
               .groupBy(ROW, F.col("own").alias("__own")).agg(F.collect_set("key").alias("__keys")))
    names = [*docs.columns, "n_lines", "n_dropped"]
    unchanged = probed.where(F.size("__keys") == 0).withColumn("n_dropped", F.lit(0).cast("long")).select(*names)
    changed = (doubtful.drop("__keys").withColumn("__own", own).join(repeats, [ROW, "__own"], "left").drop("__own")
               .withColumn("__keys", F.coalesce("__keys", F.array().cast("array<binary>"))))
    return unchanged.unionAll(changed.mapInArrow(drop, unchanged.schema))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document when lines that an earlier one has are gone: line counts and a digest."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs, index_lines(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))
