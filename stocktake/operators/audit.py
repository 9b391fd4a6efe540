"""Questions about the migration log: batches, statuses, errors and cadence.

The log is append-only with one row per attempt and a ``batch_id`` per run.
Batch ids, not clocks, order attempts: a few batches carry an earlier clock.
Every "latest attempt" here is ``max(struct(batch_id, execution_time, status,
description, ...))`` per table, which Spark combines map-side, so a table
re-synced in thousands of tiny batches does not skew a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.ordering import join_in_blocks, latest, prefix_max_before, previous_in_group
from stocktake.sources.schemas import LOG_COLUMNS

SUCCEEDED = ("SUCCESS", "DRY_RUN_SUCCESS", "ALREADY_SYNCED")
MIGRATED = ("SUCCESS", "ALREADY_SYNCED")


def real_runs(log: DataFrame) -> DataFrame:
    return log.where(F.col("dry_run") == F.lit(False))


def next_batch_id(log: DataFrame) -> DataFrame:
    """One more than the greatest batch id, or 1 for an empty log; dry runs use up ids."""
    nxt = F.coalesce(F.nullif(F.max("batch_id") + F.lit(1), F.lit(0)), F.lit(1)).cast("bigint")
    return log.agg(nxt.alias("next_batch_id"))


NEXT_BATCH_ID_SQL = """
SELECT CAST(coalesce(nullif(max(batch_id) + 1, 0), 1) AS BIGINT) AS next_batch_id FROM migration_log
"""


def batch_report(log: DataFrame, batch_id: int) -> DataFrame:
    """Every log row of one batch, as stored; the run's closing report."""
    return log.where(F.col("batch_id") == F.lit(batch_id).cast("bigint")).select(*LOG_COLUMNS)


BATCH_REPORT_SQL = """
SELECT * FROM migration_log WHERE batch_id = (SELECT max(batch_id) FROM migration_log)
"""


def ownership_worklist(log: DataFrame, batch_id: int, owner: str) -> DataFrame:
    """Target tables of a real batch to hand to ``owner``, failed attempts included."""
    if owner is None or not owner.strip():
        raise ValueError("a table owner must be given")
    return (log.where((F.col("batch_id") == F.lit(batch_id).cast("bigint")) & (F.col("dry_run") == F.lit(False)))
            .select("target_table", "status", F.lit(owner).alias("owner")))


OWNERSHIP_WORKLIST_SQL = """
SELECT target_table, status, 'data_platform_admins' AS owner FROM migration_log
WHERE dry_run = false AND batch_id = (SELECT max(batch_id) FROM migration_log WHERE dry_run = false)
"""


def latest_status(log: DataFrame) -> DataFrame:
    """Latest real attempt per source table, by batch id, then time, status, description."""
    pick = latest("batch_id", "execution_time", "status", "description", "target_table").alias("l")
    return (real_runs(log).groupBy("source_table").agg(pick)
            .select("source_table", "l.target_table", "l.status", "l.description", "l.batch_id", "l.execution_time"))


LATEST_ATTEMPT_ORDER = ("batch_id DESC, execution_time DESC, status DESC NULLS LAST, "
                        "description DESC NULLS LAST, target_table DESC NULLS LAST")

LATEST_STATUS_SQL = f"""
SELECT source_table, target_table, status, description, batch_id, execution_time FROM (
  SELECT *, row_number() OVER (PARTITION BY source_table ORDER BY {LATEST_ATTEMPT_ORDER}) AS rn
  FROM migration_log WHERE dry_run = false) WHERE rn = 1
"""


def batch_summary(log: DataFrame) -> DataFrame:
    """Per batch: dry or not, start, rows, tables, and rows succeeded, failed, empty or other."""
    st = F.col("status")
    n = lambda cond: F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")
    agg = log.groupBy("batch_id").agg(
        F.bool_or("dry_run").alias("dry_run"),
        F.min("execution_time").alias("started"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("source_table").alias("tables"),
        n(st.isin(*SUCCEEDED)).alias("succeeded"),
        n(st == "ERROR").alias("failed"),
        n(st == "").alias("empty"),
    )
    return agg.withColumn("other", F.col("rows") - F.col("succeeded") - F.col("failed") - F.col("empty"))


BATCH_SUMMARY_SQL = """
SELECT batch_id, bool_or(dry_run) AS dry_run, min(execution_time) AS started, count(*) AS rows,
       count(DISTINCT source_table) AS tables,
       count(*) FILTER (WHERE status IN ('SUCCESS', 'DRY_RUN_SUCCESS', 'ALREADY_SYNCED')) AS succeeded,
       count(*) FILTER (WHERE status = 'ERROR') AS failed,
       count(*) FILTER (WHERE status = '') AS empty,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('SUCCESS', 'DRY_RUN_SUCCESS', 'ALREADY_SYNCED', 'ERROR', '')) AS other
FROM migration_log GROUP BY batch_id
"""


def daily_throughput(log: DataFrame) -> DataFrame:
    """Real attempts, successes, errors and tables succeeded per calendar day of the row's own time."""
    st = F.col("status")
    ok = st.isin(*MIGRATED)
    return (real_runs(log).groupBy(F.to_date("execution_time").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("successes"),
        F.sum(F.when(st == "ERROR", 1).otherwise(0)).cast("bigint").alias("errors"),
        F.countDistinct(F.when(ok, F.col("source_table"))).alias("tables_succeeded")))


DAILY_THROUGHPUT_SQL = """
SELECT CAST(execution_time AS DATE) AS day, count(*) AS attempts,
       count(*) FILTER (WHERE status IN ('SUCCESS', 'ALREADY_SYNCED')) AS successes,
       count(*) FILTER (WHERE status = 'ERROR') AS errors,
       count(DISTINCT CASE WHEN status IN ('SUCCESS', 'ALREADY_SYNCED') THEN source_table END) AS tables_succeeded
FROM migration_log WHERE dry_run = false GROUP BY 1
"""


def _per_table_batch(log: DataFrame) -> DataFrame:
    """Pre-aggregate real attempts to one row per (source_table, batch_id)."""
    st = F.col("status")
    return real_runs(log).groupBy("source_table", "batch_id").agg(
        F.bool_or(st == "SUCCESS").alias("has_success"),
        F.min(F.when(st == "SUCCESS", F.col("execution_time"))).alias("success_time"),
        F.sum(F.when(st == "ERROR", 1).otherwise(0)).cast("bigint").alias("errors"),
        F.min("execution_time").alias("batch_time"))


def attempts_until_success(log: DataFrame) -> DataFrame:
    """Failed attempts and batches before each table's first real success, and when it came."""
    tb = _per_table_batch(log)
    first = (tb.where("has_success").groupBy("source_table")
             .agg(F.min(F.struct("batch_id", "success_time")).alias("f"))
             .select("source_table", F.col("f.batch_id").alias("first_success_batch"),
                     F.col("f.success_time").alias("first_success_time")))
    before = (join_in_blocks(tb, first, "source_table", "batch_id")
              .where(F.col("batch_id") < F.col("first_success_batch"))
              .groupBy("source_table")
              .agg(F.sum("errors").alias("failures_before"), F.count(F.lit(1)).alias("batches_before")))
    return (first.join(before, "source_table", "left")
            .select("source_table", "first_success_batch", "first_success_time",
                    F.coalesce("failures_before", F.lit(0)).cast("bigint").alias("failures_before"),
                    F.coalesce("batches_before", F.lit(0)).cast("bigint").alias("batches_before")))


ATTEMPTS_UNTIL_SUCCESS_SQL = """
WITH r AS (SELECT * FROM migration_log WHERE dry_run = false),
f AS (SELECT source_table, min(batch_id) AS first_success_batch FROM r WHERE status = 'SUCCESS' GROUP BY 1)
SELECT f.source_table, f.first_success_batch,
       (SELECT min(execution_time) FROM r WHERE r.source_table = f.source_table
          AND r.batch_id = f.first_success_batch AND r.status = 'SUCCESS') AS first_success_time,
       (SELECT count(*) FROM r WHERE r.source_table = f.source_table AND r.status = 'ERROR'
          AND r.batch_id < f.first_success_batch) AS failures_before,
       (SELECT count(DISTINCT batch_id) FROM r WHERE r.source_table = f.source_table
          AND r.batch_id < f.first_success_batch) AS batches_before
FROM f
"""


def dry_run_then_failed(log: DataFrame) -> DataFrame:
    """Tables whose latest dry run passed but a later real run failed."""
    st = F.col("status")
    tb = log.groupBy("source_table", "batch_id").agg(
        F.bool_or("dry_run").alias("any_dry"),
        F.bool_or(st == "DRY_RUN_SUCCESS").alias("dry_ok"),
        F.bool_or((F.col("dry_run") == F.lit(False)) & (st == "ERROR")).alias("real_error"),
        F.min(F.when(st == "ERROR", F.col("description"))).alias("error_description"))
    last_dry = (tb.where("any_dry").groupBy("source_table")
                .agg(F.max("batch_id").alias("dry_batch_id")))
    j = join_in_blocks(tb, last_dry, "source_table", "batch_id")
    later_fail = F.when((F.col("batch_id") > F.col("dry_batch_id")) & F.col("real_error"),
                        F.struct("batch_id", "error_description"))
    agg = j.groupBy("source_table", "dry_batch_id").agg(
        F.bool_or((F.col("batch_id") == F.col("dry_batch_id")) & F.col("dry_ok")).alias("passed"),
        F.min(later_fail).alias("fail"))
    return (agg.where(F.col("passed") & F.col("fail").isNotNull())
            .select("source_table", "dry_batch_id", F.col("fail.batch_id").alias("failed_batch_id"),
                    F.col("fail.error_description").alias("failed_description")))


DRY_RUN_THEN_FAILED_SQL = """
WITH d AS (SELECT source_table, max(batch_id) AS dry_batch_id FROM migration_log WHERE dry_run GROUP BY 1),
p AS (SELECT d.* FROM d WHERE EXISTS (SELECT 1 FROM migration_log m WHERE m.source_table = d.source_table
        AND m.batch_id = d.dry_batch_id AND m.status = 'DRY_RUN_SUCCESS')),
f AS (SELECT p.source_table, p.dry_batch_id, min(m.batch_id) AS failed_batch_id FROM p JOIN migration_log m
        ON m.source_table = p.source_table AND m.batch_id > p.dry_batch_id AND m.dry_run = false AND m.status = 'ERROR'
      GROUP BY 1, 2)
SELECT f.*, (SELECT min(description) FROM migration_log m WHERE m.source_table = f.source_table
              AND m.batch_id = f.failed_batch_id AND m.status = 'ERROR') AS failed_description
FROM f
"""


def error_digest_column():
    """First line of the message with the row's names and location masked, digit runs as '#'."""
    first_line = F.substring_index(F.coalesce(F.col("description"), F.lit("")), "\n", 1)
    d = F.replace(first_line, F.col("source_table"), F.lit("<source>"))
    d = F.replace(d, F.col("target_table"), F.lit("<target>"))
    loc = F.col("table_location")
    d = F.when(loc.isNotNull() & (loc != ""), F.replace(d, loc, F.lit("<location>"))).otherwise(d)
    return F.regexp_replace(d, r"[0-9]+", "#")


DIGEST_SQL = """regexp_replace(
  CASE WHEN table_location IS NOT NULL AND table_location <> ''
       THEN replace(replace(replace(split_part(coalesce(description, ''), chr(10), 1), source_table, '<source>'), target_table, '<target>'), table_location, '<location>')
       ELSE replace(replace(split_part(coalesce(description, ''), chr(10), 1), source_table, '<source>'), target_table, '<target>') END,
  '[0-9]+', '#', 'g')"""


def error_digest(log: DataFrame) -> DataFrame:
    """Errors grouped by masked message pattern, with counts and first and last sighting."""
    return (log.where(F.col("status") == "ERROR").withColumn("digest", error_digest_column())
            .groupBy("digest").agg(F.count(F.lit(1)).alias("rows"),
                                   F.countDistinct("source_table").alias("tables"),
                                   F.min("execution_time").alias("first_seen"),
                                   F.max("execution_time").alias("last_seen")))


ERROR_DIGEST_SQL = f"""
SELECT {DIGEST_SQL} AS digest, count(*) AS rows, count(DISTINCT source_table) AS tables,
       min(execution_time) AS first_seen, max(execution_time) AS last_seen
FROM migration_log WHERE status = 'ERROR' GROUP BY 1
"""


def approx_top_errors(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent error patterns over the whole log.

    One aggregation pass with map-side combining; the distinct patterns are
    far fewer than the rows, and the top ``k`` is taken without a global sort.
    """
    counted = (log.where(F.col("status") == "ERROR").select(error_digest_column().alias("digest"))
               .groupBy("digest").agg(F.count(F.lit(1)).alias("approx_rows")))
    return counted.orderBy(F.desc("approx_rows"), F.asc("digest")).limit(k)


def status_regressions(log: DataFrame) -> DataFrame:
    """Tables whose latest real attempt failed although an earlier real attempt succeeded."""
    last = latest_status(log)
    successes = (real_runs(log).where(F.col("status") == "SUCCESS")
                 .select("source_table", F.col("batch_id").alias("ok_batch")).distinct())
    failed = last.where(F.col("status") == "ERROR")
    prior = (join_in_blocks(successes, failed.select("source_table", "batch_id"), "source_table", "ok_batch")
             .where(F.col("ok_batch") < F.col("batch_id"))
             .groupBy("source_table").agg(F.max("ok_batch").alias("last_success_batch")))
    return (failed.join(prior, "source_table")
            .select("source_table", "last_success_batch", F.col("batch_id").alias("failed_batch"), "description"))


STATUS_REGRESSIONS_SQL = f"""
WITH l AS ({LATEST_STATUS_SQL})
SELECT l.source_table, max(m.batch_id) AS last_success_batch, l.batch_id AS failed_batch, l.description
FROM l JOIN migration_log m ON m.source_table = l.source_table AND m.dry_run = false
  AND m.status = 'SUCCESS' AND m.batch_id < l.batch_id
WHERE l.status = 'ERROR' GROUP BY l.source_table, l.batch_id, l.description
"""

PROVIDERS = ("delta", "parquet", "hive", "csv", "json", "orc", "")
TYPES = ("MANAGED", "EXTERNAL", "VIEW")


def log_anomalies(log: DataFrame) -> DataFrame:
    """Per batch: repeated rows, swapped type and provider, stray timestamps, missing locations."""
    repeated = (log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
                .groupBy("batch_id").agg(F.sum(F.col("n") - 1).cast("bigint").alias("repeated")))
    per_time = log.groupBy("batch_id", "execution_time").agg(F.count(F.lit(1)).alias("n"))
    mode = (per_time.groupBy("batch_id")
            .agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("execution_time"))).alias("m"))
            .select("batch_id", (-F.col("m.neg")).alias("mode_rows")))
    swapped = (F.lower("table_type").isin(*PROVIDERS) & F.col("table_provider").isin(*TYPES))
    base = log.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(swapped, 1).otherwise(0)).cast("bigint").alias("swapped"),
        F.sum(F.when(F.col("table_location").isNull(), 1).otherwise(0)).cast("bigint").alias("null_location"))
    out = (base.join(repeated, "batch_id").join(mode, "batch_id")
           .select("batch_id", "repeated", "swapped",
                   (F.col("rows") - F.col("mode_rows")).cast("bigint").alias("off_time"), "null_location"))
    return out.where((F.col("repeated") > 0) | (F.col("swapped") > 0) | (F.col("off_time") > 0) | (F.col("null_location") > 0))


LOG_ANOMALIES_SQL = """
WITH rep AS (SELECT batch_id, sum(n - 1) AS repeated FROM (
    SELECT batch_id, count(*) AS n FROM migration_log
    GROUP BY source_table, target_table, table_location, table_type, table_provider, command, status,
             description, dry_run, batch_id, execution_time) GROUP BY 1),
pt AS (SELECT batch_id, execution_time, count(*) AS n FROM migration_log GROUP BY 1, 2),
mode AS (SELECT batch_id, n AS mode_rows FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, execution_time) AS rn FROM pt) WHERE rn = 1),
base AS (SELECT batch_id, count(*) AS rows,
    count(*) FILTER (WHERE lower(table_type) IN ('delta', 'parquet', 'hive', 'csv', 'json', 'orc', '')
                       AND table_provider IN ('MANAGED', 'EXTERNAL', 'VIEW')) AS swapped,
    count(*) FILTER (WHERE table_location IS NULL) AS null_location
  FROM migration_log GROUP BY 1)
SELECT b.batch_id, CAST(r.repeated AS BIGINT) AS repeated, b.swapped, b.rows - m.mode_rows AS off_time, b.null_location
FROM base b JOIN rep r USING (batch_id) JOIN mode m USING (batch_id)
WHERE r.repeated > 0 OR b.swapped > 0 OR b.rows - m.mode_rows > 0 OR b.null_location > 0
"""


def batch_clock_skew(log: DataFrame, block_size: int = 4096) -> DataFrame:
    """Batches that started earlier than some batch with a smaller id."""
    times = log.groupBy("batch_id").agg(F.min("execution_time").alias("batch_time"))
    with_prior = prefix_max_before(times, "batch_id", "batch_time", "prior_max_time", block_size=block_size)
    return (with_prior.where(F.col("batch_time") < F.col("prior_max_time"))
            .select("batch_id", "batch_time", "prior_max_time"))


BATCH_CLOCK_SKEW_SQL = """
WITH b AS (SELECT batch_id, min(execution_time) AS batch_time FROM migration_log GROUP BY 1),
p AS (SELECT batch_id, batch_time, max(batch_time) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_time FROM b)
SELECT * FROM p WHERE batch_time < prior_max_time
"""


def sync_intervals(log: DataFrame, block_size: int = 4096) -> DataFrame:
    """Gaps in seconds between consecutive real batches of each table re-synced more than once."""
    tb = real_runs(log).groupBy("source_table", "batch_id").agg(F.min("execution_time").alias("t"))
    # Microseconds since a fixed instant, on the stored wall-clock values: no
    # session time zone (and so no daylight-saving shift) enters the gaps.
    tb = tb.withColumn("micros", F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', t)"))
    prev = previous_in_group(tb, ["source_table"], "batch_id", "micros", "prev_micros", block_size=block_size)
    gaps = prev.withColumn("gap", F.when(F.col("prev_micros_exists"), F.col("micros") - F.col("prev_micros")) / 1e6)
    agg = gaps.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("batches"), F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"), F.avg("gap").alias("avg_gap"))
    return agg.where(F.col("batches") >= 2)


SYNC_INTERVALS_SQL = """
WITH tb AS (SELECT source_table, batch_id, min(execution_time) AS t FROM migration_log WHERE dry_run = false GROUP BY 1, 2),
g AS (SELECT source_table, (epoch_us(t) - epoch_us(lag(t) OVER (PARTITION BY source_table ORDER BY batch_id))) / 1e6 AS gap FROM tb)
SELECT source_table, count(*) AS batches, min(gap) AS min_gap, max(gap) AS max_gap, avg(gap) AS avg_gap
FROM g GROUP BY 1 HAVING count(*) >= 2
"""


def approx_distinct_tables_per_day(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct source tables per calendar day, from mergeable HLL++ sketches."""
    return (log.groupBy(F.to_date("execution_time").alias("day"))
            .agg(F.approx_count_distinct("source_table", rsd).cast("double").alias("approx_tables")))


def hot_tables(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` source tables with the most log rows: rows, batches, real rows and share of the log.

    Tables re-synced on a schedule can dominate the log; this top-k report
    finds them.  Counting is one map-side-combined aggregation, and the top
    ``k`` is taken without a global sort.
    """
    total = log.agg(F.count(F.lit(1))).scalar()
    per = log.groupBy("source_table").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("batch_id").alias("batches"),
        F.sum(F.when(F.col("dry_run") == F.lit(False), 1).otherwise(0)).cast("bigint").alias("real_rows"))
    top = per.orderBy(F.desc("rows"), F.asc("source_table")).limit(k)
    return top.select("source_table", "rows", "batches", "real_rows", (F.col("rows") / total).alias("share"))


HOT_TABLES_SQL = """
SELECT source_table, count(*) AS rows, count(DISTINCT batch_id) AS batches,
       count(*) FILTER (WHERE dry_run = false) AS real_rows,
       count(*) / (SELECT count(*) FROM migration_log) AS share
FROM migration_log GROUP BY 1 ORDER BY rows DESC, source_table LIMIT 20
"""


APPROX_TOP_ERRORS_SQL = f"""
SELECT {DIGEST_SQL} AS digest, count(*) AS approx_rows FROM migration_log WHERE status = 'ERROR'
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20
"""
