"""Nearest vectors through learned partitions.

The neighbour graph of a bounded sample is cut into balanced parts, half by
half.  A linear classifier learns in which parts a vector's neighbours lie.  It
puts every vector into its most probable part, and sends a query to as many
parts as the sample shows to be needed.  There all vectors are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 8192
PART_ROWS = 1024
LEAST_PART_ROWS = 128  # in small tables, which are cut in four at most
MOST_PARTS = 64
GRAPH_NEIGHBOURS = 16
LEAST_RECALL = 0.96
TASK_ROWS = 1 << 16  # vectors that a task holds, more or less
QUERY_BLOCKS = 4


@dataclass
class Router:
    """Weights of the classifier, the bias last, and how many parts a query goes to."""

    weights: np.ndarray
    probes: int

    def parts(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each vector, the most probable first."""
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")[:, :count]


def neighbour_graph(vectors: np.ndarray, count: int) -> np.ndarray:
    """The other vectors with the largest inner products, for each vector."""
    found = []
    for at in range(0, len(vectors), 256):
        scores = vectors[at:at + 256] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, count - 1, axis=1)[:, :count])
    return np.concatenate(found)


def balanced_parts(graph: np.ndarray, levels: int, random: np.random.Generator) -> np.ndarray:
    """Each node's part: every part is halved at the median of a value that neighbours were made to share."""
    nodes, count = graph.shape
    ends = np.concatenate([np.repeat(np.arange(nodes), count), graph.ravel()])
    others = np.roll(ends, nodes * count)
    part = np.zeros(nodes, int)
    for _ in range(levels):
        inside = part[ends] == part[others]
        own, near = ends[inside], others[inside]
        degree, size = np.maximum(np.bincount(own, minlength=nodes), 1), np.bincount(part)
        value = random.standard_normal(nodes)
        for _ in range(40):
            value -= (np.bincount(part, value) / size)[part]
            value /= np.sqrt(np.bincount(part, value * value) / size + 1e-12)[part]
            value = (value + np.bincount(own, value[near], nodes) / degree) / 2
        order = np.lexsort((value, part))
        place = np.empty(nodes, int)
        place[order] = np.arange(nodes) - (np.cumsum(size) - size)[part[order]]
        part = 2 * part + (2 * place >= size[part])
    return part


def train_router(sample: np.ndarray, rows: int, seed: int = 7) -> Router:
    """Learn parts for ``rows`` vectors in all from a sample of them."""
    rows = min(rows, 8 * len(sample))
    levels = int(np.log2(np.clip(max(rows / PART_ROWS, min(4, rows / LEAST_PART_ROWS)), 1, MOST_PARTS)))
    if not levels or len(sample) <= 2 * GRAPH_NEIGHBOURS:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    random, parts = np.random.default_rng(seed), 1 << levels
    graph = neighbour_graph(sample, GRAPH_NEIGHBOURS)
    part = balanced_parts(graph, levels, random)
    wanted = np.stack([(part[graph] == p).mean(axis=1) for p in range(parts)], axis=1)
    inputs = np.column_stack([sample, np.ones(len(sample))])
    weights, speed, power = (np.zeros((inputs.shape[1], parts)) for _ in range(3))
    for step in range(1, 801):  # Adam on random batches
        batch = random.integers(0, len(sample), 512)
        scores = inputs[batch] @ weights
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = inputs[batch].T @ (chances / chances.sum(axis=1, keepdims=True) - wanted[batch]) / len(batch)
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope * slope
        weights -= 0.05 * speed / (1 - 0.9**step) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    order = Router(weights, parts).parts(sample, parts)
    place = np.argsort(order, axis=1)  # of each part in a vector's order
    needed = place[np.arange(len(sample))[:, None], order[:, 0][graph]]
    return Router(weights, 1 + int(np.quantile(needed, LEAST_RECALL, method="higher")))


def learn_router(sample: DataFrame, rows: int) -> Router:
    """``train_router`` in one task over a bounded sample; only the weights come back."""
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [_vectors(batch["embedding"]).astype(np.float32) for batch in batches if len(batch)]
        if parts:
            router = train_router(np.concatenate(parts), rows)
            yield pd.DataFrame({"weights": [router.weights.astype(np.float64).tobytes()], "probes": [router.probes],
                                "parts": [router.weights.shape[1]]})

    found = sample.select("embedding").coalesce(1).mapInPandas(train, "weights binary, probes int, parts int").first()
    if found is None:
        return Router(np.zeros((1, 1)), 1)
    return Router(np.frombuffer(found["weights"]).reshape(-1, found["parts"]), found["probes"])


def _vectors(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """The ``count`` vectors with the largest inner products for each query, nearest first.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` has the
    ``vec_id``s of those to search for.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, in double precision; ties go to the smaller
    ``vec_id``.  A query doesn't find itself.  Fewer candidates give fewer rows.
    Vectors that are null, zero, of another length than most or have null or
    non-finite parts take no part, nor do null ids.  Repeated rows count once.

    Equal vectors are searched as one.  Only the smallest ``count + 1`` ids of
    such a group can be among the nearest, so the others aren't looked at.
    """
    sound = vectors.where(
        "vec_id is not null and size(embedding) > 0"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x != 0)").select("vec_id", "embedding").distinct()
    common = sound.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size, rows = (common["size"], common["count"]) if common else (1, 0)
    sound = sound.where(F.size("embedding") == size)
    router = learn_router(sound.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS), rows)

    smallest = Window.partitionBy("embedding").orderBy("vec_id")
    groups = (sound.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= count + 1)
              .groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
              .select(F.element_at("ids", 1).alias("id"), "ids", "embedding"))
    asked = sound.join(queries.select("vec_id").distinct(), "vec_id", "left_semi")
    asked_groups = asked.groupBy("embedding").agg(F.min("vec_id").alias("id"))

    parts = router.weights.shape[1]
    # Neighbouring parts share a task as long as they are small, so that it returns one answer for all of them.
    areas = max(1, min(parts, rows // TASK_ROWS))

    def routed(frame: DataFrame, probes: int) -> DataFrame:
        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield batch.assign(parts=list(router.parts(_vectors(batch["embedding"]), probes).astype(np.int32)))
        return (frame.select("id", "embedding").mapInPandas(route, "id long, embedding array<float>, parts array<int>")
                .select("*", F.explode(F.array_distinct(F.transform(
                    "parts", lambda part: F.floor(part * areas / parts).cast("int")))).alias("area")))

    # Vectors and queries meet block by block, so that a task holds a bounded number at any size.
    blocks = 1 + 2 * rows // (areas * TASK_ROWS)
    query_blocks = QUERY_BLOCKS * blocks

    def dealt(frame: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return frame.select("*", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def score(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asking) and len(held):
            held = held.sort_values("id", ignore_index=True)
            vectors, wanted = _vectors(held["embedding"]), min(count + 1, len(held))
            part_of = np.concatenate(held["parts"].to_numpy())
            for at in range(0, len(asking), 64):
                some = _vectors(asking["embedding"].iloc[at:at + 64])
                sent = np.zeros((len(some), parts), bool)
                for i, own in enumerate(asking["parts"].iloc[at:at + 64]):
                    sent[i, own] = True
                scores = np.where(sent[:, part_of], some @ vectors.T, -np.inf)
                least = np.partition(scores, -wanted, axis=1)[:, -wanted]
                query, near = np.nonzero((scores >= least[:, None] - 1e-12) & (scores > -np.inf))
                found.append(pd.DataFrame({"query": asking["id"].to_numpy()[at + query], "id": held["id"].to_numpy()[near],
                                           "score": (some[query] * vectors[near]).sum(axis=1)}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "id": [], "score": []})

    place = ["area", "block", "query_block"]
    scored = (dealt(routed(asked_groups, router.probes), "query_block", query_blocks, "block", blocks).groupBy(*place)
              .cogroup(dealt(routed(groups, 1), "block", blocks, "query_block", query_blocks).groupBy(*place))
              .applyInPandas(score, "query long, id long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    nearest = (scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count + 1)
               .join(groups.select("id", "ids"), "id")
               .groupBy("query").agg(F.sort_array(F.flatten(F.collect_list(F.transform(
                   "ids", lambda i: F.struct((-F.col("score")).alias("far"), i.alias("vec_id")))))).alias("found")))
    return (asked.join(asked_groups.select("embedding", F.col("id").alias("query")), "embedding")
            .select("query", F.col("vec_id").alias("query_id")).join(nearest, "query")
            .select("query_id", F.posexplode(F.slice(F.filter(
                "found", lambda f: f["vec_id"] != F.col("query_id")), 1, count)).alias("place", "near"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", (-F.col("near.far")).alias("score")))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
