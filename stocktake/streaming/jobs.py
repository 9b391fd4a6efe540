"""Streaming jobs over an appended migration log, sync replies and scan output.

A job whose rows have a key keeps its state as an upserted table
(``run_upserts``): rows lie in buckets of their key, and a micro-batch writes a
new version of those buckets that it touches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators.audit import MIGRATED, latest_status
from stocktake.operators.describe import KEYS, MARKER
from stocktake.plans.status_table import STATUS_COLUMNS, newest
from stocktake.session import cut_lineage
from stocktake.sources.schemas import TABLES


def read_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None,
                max_bytes_per_trigger: int = 1 << 30) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder or a file pattern) with the table's schema.

    Each micro-batch rewrites state, so it takes files up to a size, however
    many they are; ``max_files_per_trigger`` sets their number instead.
    """
    limit = (("maxBytesPerTrigger", max_bytes_per_trigger) if max_files_per_trigger is None
             else ("maxFilesPerTrigger", max_files_per_trigger))
    return spark.readStream.schema(TABLES[table]).option(*limit).parquet(path)


def overwrite_sink(target: str, is_path: bool):
    """A ``foreachBatch`` writer that replaces the target with the batch (complete-mode state).

    Re-running a batch after a stop writes the same state again, so the sink
    stays exact.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        w = batch.write.mode("overwrite").format("parquet")
        if is_path:
            w.save(target)
        else:
            w.saveAsTable(target)
    return write


def run_to_sink(result: DataFrame, target: str, checkpoint: str, is_path: bool = False, once: bool = True):
    """Run a streaming aggregation into a table (or a folder with ``is_path``) and read it back.

    With ``once`` the query processes everything available and stops
    (``availableNow``); otherwise it keeps running and the query handle is
    returned.
    """
    writer = (result.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(overwrite_sink(target, is_path)))
    if not once:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    spark = result.sparkSession
    return spark.read.parquet(target) if is_path else spark.table(target)


BUCKETS = 64


@dataclass(frozen=True)
class Upsert:
    """A state with one row per key: ``summarise`` makes it from input rows, ``combine`` from the rows of two states."""

    keys: tuple[str, ...]
    summarise: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]


def current_state(spark: SparkSession, target: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame | None:
    """The latest version of each bucket of ``target``, or of some ``buckets`` ``before`` a micro-batch; None if there is none."""
    versions = spark.read.option("basePath", target).option("ignoreMissingFiles", "true")
    try:
        stored = versions.parquet(f"{target}/version=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    known = stored
    if before is not None:
        known = known.where(F.col("version") < before)
    if buckets is not None:
        known = known.where(F.col("bucket").isin(buckets))
    latest = known.groupBy("bucket").agg(F.max("version").alias("version")).collect()  # one row for each bucket
    if not latest:
        return None
    chosen = F.lit(False)
    for version in sorted({row.version for row in latest}):
        own = [row.bucket for row in latest if row.version == version]
        chosen = chosen | ((F.col("version") == version) & F.col("bucket").isin(own))
    return stored.where(chosen).drop("version", "bucket")


def run_upserts(rows: DataFrame, job: Upsert, target: str, checkpoint: str, once: bool = True):
    """Keep the state of ``job`` in the folder ``target`` while ``rows`` stream in; returns it, or the running query.

    ``target`` and ``checkpoint`` belong together.  After a stop, the next run
    goes on with files it hasn't seen.  A micro-batch that was cut off is done
    again from the versions before it, so no row counts twice.  Older versions
    stay for readers; storage rules may expire them once newer ones exist.
    """
    def write(batch: DataFrame, number: int) -> None:
        bucket = F.pmod(F.xxhash64(*job.keys), F.lit(BUCKETS)).cast("int")
        new = cut_lineage(job.summarise(batch))
        touched = [row[0] for row in new.select(bucket).distinct().collect()]
        if touched:
            held = current_state(batch.sparkSession, target, number, touched)
            state = new if held is None else job.combine(held.unionByName(new))
            (state.withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite")
             .partitionBy("bucket").parquet(f"{target}/version={number}"))

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if not once:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    found = current_state(rows.sparkSession, target)
    return found if found is not None else job.summarise(rows.sparkSession.createDataFrame([], rows.schema))


def batch_status_counts(log: DataFrame) -> DataFrame:
    """Rows per (batch_id, status), NULL status as its own group."""
    return log.groupBy("batch_id", "status").agg(F.count(F.lit(1)).alias("rows"))


def latest_status_state(log: DataFrame) -> DataFrame:
    """Latest real attempt per source table; a late row with a smaller batch never wins."""
    return latest_status(log)


def latest_sync_reply(replies: DataFrame) -> DataFrame:
    """Latest reply per sync statement, with the number of replies, retries included."""
    pick = F.max(F.struct("responded_at", "status_code", "description")).alias("r")
    return (replies.groupBy("source_table", "target_table").agg(pick, F.count(F.lit(1)).alias("replies"))
            .select("source_table", "target_table", "r.status_code", "r.description", "r.responded_at", "replies"))


def daily_throughput(log: DataFrame) -> DataFrame:
    """Real attempts, successes and errors per day of each row's own time; late rows still count."""
    st = F.col("status")
    return (log.where(F.col("dry_run") == F.lit(False))
            .groupBy(F.to_date("execution_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.sum(F.when(st.isin(*MIGRATED), 1).otherwise(0)).cast("bigint").alias("successes"),
                 F.sum(F.when(st == "ERROR", 1).otherwise(0)).cast("bigint").alias("errors")))


def _summed(keys: tuple[str, ...], *sums: str) -> Callable[[DataFrame], DataFrame]:
    return lambda states: states.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sums))


def _newest_replies(states: DataFrame) -> DataFrame:
    newest_reply = F.max(F.struct("responded_at", "status_code", "description")).alias("r")
    return (states.groupBy("source_table", "target_table").agg(newest_reply, F.sum("replies").alias("replies"))
            .select("source_table", "target_table", "r.status_code", "r.description", "r.responded_at", "replies"))


LATEST_STATUS = Upsert(("source_table",), lambda log: latest_status(log).select(*STATUS_COLUMNS), newest)
BATCH_STATUS_COUNTS = Upsert(("batch_id", "status"), batch_status_counts, _summed(("batch_id", "status"), "rows"))
DAILY_COUNTS = Upsert(("day",), daily_throughput, _summed(("day",), "attempts", "successes", "errors"))
LATEST_SYNC_REPLY = Upsert(("source_table", "target_table"), latest_sync_reply, _newest_replies)


SCAN_KEYS = ("scan_id", "full_name")


def scan_lines(describe_rows: DataFrame, describe_errors: DataFrame) -> DataFrame:
    """Describe lines and describe errors in one shape, to be aggregated together."""
    null_s, null_i, null_t = F.lit(None).cast("string"), F.lit(None).cast("int"), F.lit(None).cast("timestamp_ntz")
    lines = describe_rows.select(*SCAN_KEYS, "pos", "col_name", "data_type",
                                 null_t.alias("failed_at"), null_s.alias("error"))
    errors = describe_errors.select(*SCAN_KEYS, null_i.alias("pos"), null_s.alias("col_name"),
                                    null_s.alias("data_type"), "failed_at", "error")
    return lines.unionByName(errors)


def scan_state(lines: DataFrame) -> DataFrame:
    """What is known of each object of a scan: its marker line, the last line of each key and its last error."""
    aggs = [F.min(F.when(F.col("col_name") == MARKER, F.col("pos"))).alias("marker"),
            F.max(F.col("pos").isNotNull()).alias("described"),
            F.max(F.when(F.col("error").isNotNull(), F.struct("failed_at", "error"))).alias("failure")]
    for key, out in KEYS:
        aggs.append(F.max(F.when(F.col("col_name") == key, F.struct("pos", "data_type"))).alias(out))
    return lines.groupBy(*SCAN_KEYS).agg(*aggs)


def _joined_scan_states(states: DataFrame) -> DataFrame:
    greatest = ("described", "failure", *(out for _, out in KEYS))
    return states.groupBy(*SCAN_KEYS).agg(F.min("marker").alias("marker"), *(F.max(name).alias(name) for name in greatest))


def described_objects(state: DataFrame) -> DataFrame:
    """The scan inventory that a ``scan_state`` amounts to."""
    described = F.coalesce(F.col("described"), F.lit(False))
    blank = F.lit("")
    cols = []
    for _, out in KEYS:
        k = F.col(out)
        ok = F.col("marker").isNotNull() & (k.getField("pos") > F.col("marker"))
        value = F.when(ok, F.coalesce(k.getField("data_type"), blank)).otherwise(blank)
        cols.append(F.when(described, value).otherwise(F.col("full_name") if out == "table_name" else blank).alias(out))
    error = F.when(described, blank).otherwise(F.col("failure").getField("error"))
    return state.select(*SCAN_KEYS, *cols, error.alias("error"))


def scan_inventory(describe_rows: DataFrame, describe_errors: DataFrame) -> DataFrame:
    """Scan inventory per (scan_id, full_name) from describe lines and describe errors.

    Both inputs are brought to one shape and aggregated together, so an
    object's describe lines win over its errors whatever arrives first.
    """
    return described_objects(scan_state(scan_lines(describe_rows, describe_errors)))


SCAN_STATE = Upsert(SCAN_KEYS, scan_state, _joined_scan_states)


def run_scan_inventory(describe_rows: DataFrame, describe_errors: DataFrame, target: str, checkpoint: str) -> DataFrame:
    """Take in what has arrived of both streams and write the scan inventory to the folder ``target``.

    The state of unfinished objects is kept below ``checkpoint``; a micro-batch
    rewrites those of its buckets that it touches, and the inventory is written
    once, at the end.
    """
    state = run_upserts(scan_lines(describe_rows, describe_errors), SCAN_STATE, checkpoint + "/objects", checkpoint + "/stream")
    described_objects(state).write.mode("overwrite").parquet(target)
    return describe_rows.sparkSession.read.parquet(target)


BATCH_STATUS_COUNTS_SQL = "SELECT batch_id, status, count(*) AS rows FROM migration_log GROUP BY 1, 2"

LATEST_SYNC_REPLY_SQL = """
SELECT source_table, target_table, status_code, description, responded_at, replies FROM (
  SELECT *, count(*) OVER (PARTITION BY source_table, target_table) AS replies,
         row_number() OVER (PARTITION BY source_table, target_table
                            ORDER BY responded_at DESC, status_code DESC NULLS LAST, description DESC NULLS LAST) AS rn
  FROM sync_results) WHERE rn = 1
"""

DAILY_THROUGHPUT_SQL = """
SELECT CAST(execution_time AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status IN ('SUCCESS', 'ALREADY_SYNCED')) AS successes,
       count(*) FILTER (WHERE status = 'ERROR') AS errors
FROM migration_log WHERE dry_run = false GROUP BY 1
"""

SCAN_INVENTORY_SQL = f"""
WITH o AS (SELECT scan_id, full_name FROM describe_rows UNION SELECT scan_id, full_name FROM describe_errors),
m AS (SELECT scan_id, full_name, min(CASE WHEN col_name = '{MARKER}' THEN pos END) AS marker FROM describe_rows GROUP BY 1, 2),
v AS (SELECT m.scan_id, m.full_name,
  {", ".join(f"coalesce((SELECT arg_max(d.data_type, d.pos) FROM describe_rows d WHERE d.scan_id = m.scan_id AND d.full_name = m.full_name AND d.col_name = '{k}' AND d.pos > m.marker), '') AS {c}" for k, c in KEYS)}
  FROM m),
e AS (SELECT scan_id, full_name, arg_max(error, (failed_at, error)) AS error FROM describe_errors GROUP BY 1, 2)
SELECT o.scan_id, o.full_name,
       CASE WHEN v.full_name IS NULL THEN '' ELSE v.db_name END AS db_name,
       CASE WHEN v.full_name IS NULL THEN o.full_name ELSE v.table_name END AS table_name,
       CASE WHEN v.full_name IS NULL THEN '' ELSE v.table_type END AS table_type,
       CASE WHEN v.full_name IS NULL THEN '' ELSE v.table_location END AS table_location,
       CASE WHEN v.full_name IS NULL THEN '' ELSE v.table_provider END AS table_provider,
       CASE WHEN v.full_name IS NULL THEN e.error ELSE '' END AS error
FROM o LEFT JOIN v USING (scan_id, full_name) LEFT JOIN e USING (scan_id, full_name)
"""
