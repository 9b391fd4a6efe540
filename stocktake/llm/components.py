"""Connected components of links that stay distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.session import cut_lineage


def _pulled(links: DataFrame, keep_smaller: bool) -> DataFrame:
    """Every node's neighbours on one side, linked to the smallest node around it."""
    around = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if keep_smaller:
        around = around.where("b < a")
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    if keep_smaller:
        moved = around.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select("a", F.col("least").alias("b")))
    else:
        moved = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of ``links`` (a, b); the root is the smallest node that links reach.

    Alternates two steps until nothing changes: larger neighbours move to the
    smallest node around, then smaller ones do.  The number of rounds grows
    with the logarithm of the longest chain.  Only sums of links reach the
    Spark driver.
    """
    stars = cut_lineage(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
        stars = cut_lineage(_pulled(_pulled(stars, keep_smaller=False), keep_smaller=True))
