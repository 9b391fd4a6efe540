"""Where a migration stands: what is left to run, retry, or resume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions import routes
from stocktake.functions.names import join_normalised, join_parts, trim_lower
from stocktake.operators.audit import MIGRATED, real_runs


def routed_rows(inventory: DataFrame) -> DataFrame:
    """Distinct (source_table, target_table, route) of rows that take a route."""
    return (inventory.withColumn("route", routes.route()).where(F.col("route").isNotNull())
            .select(join_parts("source_catalog", "source_database", "source_table").alias("source_table"),
                    join_parts("target_catalog", "target_database", "target_table").alias("target_table"),
                    "route").distinct())


def resume_interrupted_batch(inventory: DataFrame, log: DataFrame, batch_id: int) -> DataFrame:
    """Routed rows that ``batch_id`` has not logged yet, whatever the status of what it did log."""
    done = (log.where(F.col("batch_id") == F.lit(batch_id).cast("bigint"))
            .select("source_table", "target_table").distinct())
    return routed_rows(inventory).join(done, ["source_table", "target_table"], "left_anti")


def latest_real_attempts(log: DataFrame, key=None) -> DataFrame:
    """Latest real attempt per source table (or per ``key`` expression), by batch, time, status."""
    k = F.col("source_table") if key is None else key
    pick = F.max(F.struct("batch_id", "execution_time", "status")).alias("l")
    return (real_runs(log).groupBy(k.alias("source_table")).agg(pick)
            .select("source_table", F.col("l.status").alias("last_status"), F.lit(True).alias("attempted")))


def retry_worklist(inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Routed rows never attempted for real, or whose latest real attempt failed."""
    j = routed_rows(inventory).join(latest_real_attempts(log), "source_table", "left")
    keep = F.col("attempted").isNull() | (F.col("last_status") == "ERROR")
    return j.where(keep).select("source_table", "target_table", "route", "last_status")


def progress_by_database(inventory: DataFrame, log: DataFrame) -> DataFrame:
    """Per source database: objects migrated, failing, in another state, or untouched."""
    objects = (inventory.select(F.coalesce(trim_lower("source_database"), F.lit("")).alias("source_database"),
                                join_normalised("source_catalog", "source_database", "source_table").alias("source_table"))
               .distinct())
    latest = latest_real_attempts(log, F.lower("source_table"))
    j = objects.join(latest, "source_table", "left")
    st = F.col("last_status")
    touched = F.col("attempted").isNotNull()
    n = lambda c: F.sum(F.when(c, 1).otherwise(0)).cast("bigint")
    return j.groupBy("source_database").agg(
        F.count(F.lit(1)).alias("objects"),
        n(touched & st.isin(*MIGRATED)).alias("migrated"),
        n(touched & (st == "ERROR")).alias("failed"),
        n(touched & ~F.coalesce(st.isin(*MIGRATED, "ERROR"), F.lit(False))).alias("other"),
        n(~touched).alias("untouched"))


_SRC = "concat_ws('.', coalesce(source_catalog, ''), coalesce(source_database, ''), coalesce(source_table, ''))"
_TGT = "concat_ws('.', coalesce(target_catalog, ''), coalesce(target_database, ''), coalesce(target_table, ''))"
_ROUTE = """CASE WHEN table_type = 'VIEW' THEN 'VIEW'
     WHEN table_type = 'EXTERNAL' OR starts_with(table_location, 'dbfs:/mnt')
          OR starts_with(table_location, 'abfss://') THEN 'EXTERNAL'
     WHEN table_type = 'MANAGED' AND table_location IS NOT NULL THEN 'MANAGED' END"""
_ROUTED = f"SELECT DISTINCT * FROM (SELECT {_SRC} AS source_table, {_TGT} AS target_table, {_ROUTE} AS route FROM table_mappings) WHERE route IS NOT NULL"

RESUME_INTERRUPTED_BATCH_SQL = f"""
WITH m AS ({_ROUTED}),
b AS (SELECT DISTINCT source_table, target_table FROM migration_log
      WHERE batch_id = (SELECT max(batch_id) FROM migration_log WHERE dry_run = false))
SELECT m.* FROM m WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.source_table = m.source_table AND b.target_table = m.target_table)
"""

_LATEST = """SELECT k, status FROM (
  SELECT {key} AS k, status, row_number() OVER (PARTITION BY {key} ORDER BY batch_id DESC, execution_time DESC,
                                                status DESC NULLS LAST) AS rn
  FROM migration_log WHERE dry_run = false) WHERE rn = 1"""

RETRY_WORKLIST_SQL = f"""
WITH m AS ({_ROUTED}), l AS ({_LATEST.format(key='source_table')})
SELECT m.source_table, m.target_table, m.route, l.status AS last_status
FROM m LEFT JOIN l ON l.k = m.source_table WHERE l.k IS NULL OR l.status = 'ERROR'
"""

PROGRESS_BY_DATABASE_SQL = f"""
WITH o AS (SELECT DISTINCT coalesce(lower(trim(source_database)), '') AS db,
                  concat_ws('.', coalesce(lower(trim(source_catalog)), ''), coalesce(lower(trim(source_database)), ''),
                            coalesce(lower(trim(source_table)), '')) AS name FROM table_mappings),
l AS ({_LATEST.format(key='lower(source_table)')})
SELECT db AS source_database, count(*) AS objects,
       count(*) FILTER (WHERE l.k IS NOT NULL AND l.status IN ('SUCCESS', 'ALREADY_SYNCED')) AS migrated,
       count(*) FILTER (WHERE l.k IS NOT NULL AND l.status = 'ERROR') AS failed,
       count(*) FILTER (WHERE l.k IS NOT NULL AND (l.status IS NULL OR l.status NOT IN ('SUCCESS', 'ALREADY_SYNCED', 'ERROR'))) AS other,
       count(*) FILTER (WHERE l.k IS NULL) AS untouched
FROM o LEFT JOIN l ON l.k = o.name GROUP BY 1
"""
