"""Toxicity scores from logistic regression over hashed words, word pairs and skip-grams.

FTRL-proximal learns online, with its own rate for every coordinate and L1
sparsity.  The weights that are left are few, so every task can hold them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.text_arrays import byte_values, mix, run_hashes, slices, words

LOG_FEATURES = 20
MOST_SAMPLES = 20_000
FOLDS = 5
STEM_BYTES = (5, 6, 7)


@dataclass
class FtrlModel:
    """FTRL-proximal logistic regression on sets of present features; feature 0 is the bias."""

    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 5.0
    l2: float = 0.0
    gradients: np.ndarray = field(default_factory=lambda: np.zeros(1 << LOG_FEATURES))
    squares: np.ndarray = field(default_factory=lambda: np.zeros(1 << LOG_FEATURES))

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, roots = self.gradients[features], np.sqrt(self.squares[features])
        strength = np.maximum(np.abs(z) - self.l1, 0)
        return -np.sign(z) * strength / ((self.smoothing + roots) / self.rate + self.l2)

    def learn(self, features: np.ndarray, label: int) -> None:
        weights = self.weights(features)
        error = 1 / (1 + np.exp(-weights.sum())) - label
        squares = self.squares[features]
        change = (np.sqrt(squares + error * error) - np.sqrt(squares)) / self.rate
        self.gradients[features] += error - change * weights
        self.squares[features] = squares + error * error


def text_features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for each word, each pair, each pair around one word and each stem, lower-cased.

    Stems are the first bytes of longer words, which inflected forms share.
    """
    found = words(data, bounds, letters_only=True)
    text_of, lengths = found.text_of, found.ends - found.starts
    inflected = [np.flatnonzero(lengths > length) for length in STEM_BYTES]
    hashes = run_hashes(byte_values(lower=True)[data],
                        np.concatenate([found.starts, *(found.starts[i] for i in inflected)]),
                        np.concatenate([found.ends, *(found.starts[i] + n for i, n in zip(inflected, STEM_BYTES))]))
    texts = [text_of, *(text_of[i] for i in inflected)]
    hashes, stems = np.split(hashes, [len(text_of)])
    features = [hashes, mix(stems + np.uint64(1))]
    for gap in (1, 2):
        starts = found.window_starts(gap + 1)
        texts.append(text_of[starts])
        features.append(mix(hashes[starts] * np.uint64(2 * gap + 1) + hashes[starts + gap]))
    return np.concatenate(texts), np.concatenate(features) >> np.uint64(64 - LOG_FEATURES)


def held_out(doc_id: Column) -> Column:
    """One document in five, by its id, from which no label is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, most_samples: int = MOST_SAMPLES) -> dict[int, float]:
    """Weights by feature, learned from up to ``most_samples`` labelled documents.

    The sample is the documents with the lowest hashed ids among those labelled
    0 or 1 and not held out.  Its size bounds what is broadcast and what the
    one training task reads.  Without such documents there are no weights.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id"), F.col("toxic")
    sample = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
              .distinct().orderBy(*order).limit(most_samples))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .repartition(1).sortWithinPartitions(*order, "text"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FtrlModel()
        for toxic, features in islice(samples(batches), most_samples):
            model.learn(features, toxic)
        weights = model.weights()
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(kept), pa.array(weights[kept])], ["feature", "weight"])

    return {row.feature: row.weight for row in rows.mapInArrow(learn, "feature long, weight double").collect()}


def samples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """The label of each row and the features that its text has, bias first."""
    for batch in batches:
        toxic = batch.column("toxic").to_pylist()
        for at, data, bounds in slices(batch.column("text")):
            texts, features = text_features(data, bounds)
            features = features[np.argsort(texts, kind="stable")]
            ends = np.cumsum(np.bincount(texts, minlength=len(bounds) - 1))
            for i, own in enumerate(np.split(features, ends[:-1])):
                yield toxic[at + i], np.union1d(own, np.zeros(1, np.uint64)).astype(np.int64)


def score_documents(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from a score of a half on.

    Only ``text`` counts, all of it.  A null or empty text gets the score of
    the bias alone.  Other columns pass through, but for ``score`` and
    ``predicted``, which are replaced.
    """
    docs = docs.drop("score", "predicted")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << LOG_FEATURES)
        table[list(weights)] = list(weights.values())
        for batch in batches:
            sums = [np.zeros(0)]
            for _, data, bounds in slices(batch.column("text")):
                texts, features = text_features(data, bounds)
                weighty = (table[features] != 0) & (features != 0)
                present = np.unique((texts[weighty] << LOG_FEATURES) | features[weighty].astype(np.int64))
                sums.append(table[0] + np.bincount(present >> LOG_FEATURES, minlength=len(bounds) - 1,
                                                   weights=table[present & ((1 << LOG_FEATURES) - 1)]))
            scores = 1 / (1 + np.exp(-np.concatenate(sums)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                [*batch.schema.names, "score", "predicted"])

    return docs.mapInArrow(score, docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic each document is, with a fold that no label was learned from to judge the scores by."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    weights = train(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return score_documents(docs.select("doc_id", "text"), weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
