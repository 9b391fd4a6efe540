"""Ordered picks and running values that stay distributed.

"Latest row per key" is a ``max`` over a struct, so Spark combines it on the
map side and a key holding a third of the rows never lands in one task.
Running values over an ordered key are computed in blocks: a window inside
each block of the order key, then a much smaller window over block summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest(*order_then_payload: str) -> Column:
    """``max(struct(...))``: fields compare left to right, NULL lowest."""
    return F.max(F.struct(*order_then_payload))


def join_in_blocks(rows: DataFrame, per_key: DataFrame, key: str, order_col: str, block_size: int = 4096) -> DataFrame:
    """``rows`` joined by ``key`` with ``per_key``, which has one row for each key.

    A frequent key has its rows dealt to many tasks by blocks of ``order_col``,
    and only its list of blocks meets in one.  Rows without a key or an order
    value are left out.
    """
    dealt = rows.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)))
    return dealt.join(dealt.select(key, "_blk").distinct().join(per_key, key), [key, "_blk"]).drop("_blk")


def prefix_max_before(df: DataFrame, order_col: str, value_col: str, out_col: str,
                      group_cols: tuple = (), block_size: int = 4096) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows of the same group with a smaller ``order_col``.

    ``order_col`` must be unique within a group and integral.  Rows are cut
    into blocks of ``block_size`` consecutive order values; the window inside a
    block and the window over per-block maxima are both short.
    """
    g = list(group_cols)
    blk = F.floor(F.col(order_col) / F.lit(block_size))
    d = df.withColumn("_blk", blk)
    inner = Window.partitionBy(*g, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in_block", F.max(value_col).over(inner))
    blocks = d.groupBy(*g, "_blk").agg(F.max(value_col).alias("_blk_max"))
    over_blocks = Window.partitionBy(*g).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before_blk", F.max("_blk_max").over(over_blocks)).drop("_blk_max")
    out = d.join(blocks, [*g, "_blk"], "left")
    greatest = F.greatest("_in_block", "_before_blk")
    return out.withColumn(out_col, greatest).drop("_blk", "_in_block", "_before_blk")


def previous_in_group(df: DataFrame, group_cols: list, order_col: str, value_col: str,
                      out_col: str, block_size: int = 4096) -> DataFrame:
    """Add ``out_col`` = ``value_col`` of the row just before, by ``order_col``, in the same group.

    ``order_col`` must be unique within a group and integral.  The first row
    of a block takes the last value of the nearest earlier block, found over
    the per-block summaries, so no group is sorted whole in one task.
    """
    blk = F.floor(F.col(order_col) / F.lit(block_size))
    d = df.withColumn("_blk", blk)
    inner = Window.partitionBy(*group_cols, "_blk").orderBy(order_col)
    d = d.withColumn("_prev_in", F.lag(value_col).over(inner)).withColumn("_rn", F.row_number().over(inner))
    blocks = d.groupBy(*group_cols, "_blk").agg(F.max(F.struct(order_col, value_col)).alias("_last"))
    over_blocks = Window.partitionBy(*group_cols).orderBy("_blk")
    blocks = blocks.withColumn("_prev_blk", F.lag(F.col("_last").getField(value_col)).over(over_blocks)).drop("_last")
    out = d.join(blocks, [*group_cols, "_blk"], "left")
    prev = F.when(F.col("_rn") == 1, F.col("_prev_blk")).otherwise(F.col("_prev_in"))
    has_prev = (F.col("_rn") > 1) | F.col("_prev_blk").isNotNull()
    return (out.withColumn(out_col, prev).withColumn(out_col + "_exists", has_prev)
            .drop("_blk", "_prev_in", "_rn", "_prev_blk"))
