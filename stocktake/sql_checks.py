"""SQL statements that state, independently of the DataFrame code, what jobs return.

Each statement reads the catalog tables registered as views under their own
names and uses the same default parameters as the job.  They are written for
DuckDB so that the check runs on a second engine.
"""

from stocktake.operators import audit, ddl, describe
from stocktake.plans import progress
from stocktake.streaming import jobs as streams

ORACLES = {
    "next_batch_id": audit.NEXT_BATCH_ID_SQL,
    "batch_report": audit.BATCH_REPORT_SQL,
    "ownership_worklist": audit.OWNERSHIP_WORKLIST_SQL,
    "latest_status": audit.LATEST_STATUS_SQL,
    "batch_summary": audit.BATCH_SUMMARY_SQL,
    "daily_throughput": audit.DAILY_THROUGHPUT_SQL,
    "attempts_until_success": audit.ATTEMPTS_UNTIL_SUCCESS_SQL,
    "dry_run_then_failed": audit.DRY_RUN_THEN_FAILED_SQL,
    "error_digest": audit.ERROR_DIGEST_SQL,
    "status_regressions": audit.STATUS_REGRESSIONS_SQL,
    "log_anomalies": audit.LOG_ANOMALIES_SQL,
    "batch_clock_skew": audit.BATCH_CLOCK_SKEW_SQL,
    "sync_intervals": audit.SYNC_INTERVALS_SQL,
    "pivot_describe": describe.PIVOT_DESCRIBE_SQL,
    "scan_catalog_inventory": describe.SCAN_CATALOG_INVENTORY_SQL,
    "latest_scan_inventory": describe.LATEST_SCAN_INVENTORY_SQL,
    "scan_changes": describe.SCAN_CHANGES_SQL,
    "inventory_from_scan": describe.INVENTORY_FROM_SCAN_SQL,
    "schema_drift": describe.SCHEMA_DRIFT_SQL,
    "approx_top_errors": audit.APPROX_TOP_ERRORS_SQL,
    "persistent_scan_failures": describe.PERSISTENT_SCAN_FAILURES_SQL,
    "schema_snapshot": describe.SCHEMA_SNAPSHOT_SQL,
    "resume_scan": describe.RESUME_SCAN_SQL,
    "hot_tables": audit.HOT_TABLES_SQL,
    "retarget_table_ddl": ddl.RETARGET_TABLE_DDL_SQL,
    "resume_interrupted_batch": progress.RESUME_INTERRUPTED_BATCH_SQL,
    "retry_worklist": progress.RETRY_WORKLIST_SQL,
    "progress_by_database": progress.PROGRESS_BY_DATABASE_SQL,
    "status_merge": audit.LATEST_STATUS_SQL,
    "stream_batch_status_counts": streams.BATCH_STATUS_COUNTS_SQL,
    "stream_latest_status": audit.LATEST_STATUS_SQL,
    "stream_latest_sync_reply": streams.LATEST_SYNC_REPLY_SQL,
    "stream_daily_throughput": streams.DAILY_THROUGHPUT_SQL,
    "stream_scan_inventory": streams.SCAN_INVENTORY_SQL,
}
