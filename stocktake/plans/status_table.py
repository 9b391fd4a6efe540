"""A status table keyed by source table, maintained by merging later log batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stocktake.operators.audit import latest_status
from stocktake.operators.tables import ensure_table, properties, set_property
from stocktake.session import cut_lineage

STATUS = T.StructType([
    T.StructField("source_table", T.StringType()), T.StructField("target_table", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("description", T.StringType()),
    T.StructField("batch_id", T.LongType()), T.StructField("execution_time", T.TimestampNTZType()),
])
STATUS_COLUMNS = [f.name for f in STATUS.fields]
WATERMARK = "stocktake.merged_through_batch"


REWRITING = "stocktake.rewriting"


def merged_through(spark: SparkSession, table: str) -> int | None:
    """The last merged batch; None for a new table, or one whose last rewrite didn't finish."""
    known = properties(spark, table)
    if known.get(REWRITING) == "true" or WATERMARK not in known:
        return None
    return int(known[WATERMARK])


def newest(rows: DataFrame) -> DataFrame:
    """Keep one row per source table: greatest batch, then time, status, description."""
    pick = F.max(F.struct("batch_id", "execution_time", "status", "description", "target_table")).alias("l")
    return (rows.groupBy("source_table").agg(pick)
            .select("source_table", "l.target_table", "l.status", "l.description", "l.batch_id", "l.execution_time"))


def status_merge(spark: SparkSession, log: DataFrame, table: str, through_batch: int) -> DataFrame:
    """Merge real attempts of batches after the table's watermark up to ``through_batch``.

    ``log`` is the whole log.  Each batch is merged at most once: the last one
    is kept as a table property.  The table is marked while it is rewritten; if
    a run stops there, the next one builds the table from the log again.
    """
    ensure_table(spark, table, STATUS)
    done = merged_through(spark, table)
    if done is not None and through_batch <= done:
        return spark.table(table)
    merged = latest_status(log.where(F.col("batch_id") <= F.lit(through_batch))).select(*STATUS_COLUMNS)
    if done is not None:
        later = latest_status(log.where((F.col("batch_id") <= F.lit(through_batch)) & (F.col("batch_id") > F.lit(done))))
        merged = newest(spark.table(table).unionByName(later.select(*STATUS_COLUMNS)))
    merged = cut_lineage(merged)
    set_property(spark, table, REWRITING, "true")
    merged.write.mode("overwrite").insertInto(table)
    set_property(spark, table, WATERMARK, str(through_batch))
    set_property(spark, table, REWRITING, "false")
    spark.catalog.refreshTable(table)
    return spark.table(table)
