"""Runnable jobs: each reads the catalog tables under ``base`` and returns a DataFrame.

Every job takes ``(spark, base)`` plus optional parameters.  A parameter left
as ``None`` is derived from the tables themselves (for example the latest
batch or scan), so each job runs over whole tables and grows with them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators import audit, describe, inventory_checks, routing, storage
from stocktake.operators import ddl as _ddl
from stocktake.operators import lineage as _lineage
from stocktake.session import cut_lineage as _cut
from stocktake.plans import actions as _actions
from stocktake.plans import adoption as _adoption
from stocktake.plans import progress as _progress
from stocktake.plans import targets as _targets
from stocktake import pipeline as _pipeline
from stocktake.sources import inventory as _inventory
from stocktake.plans import status_table as _status
from stocktake.session import scratch_path as _scratch
from stocktake.streaming import jobs as _streams
from stocktake.sources.tables import table_path as _path
from stocktake.sources.tables import read_table

DEFAULT_OWNER = "data_platform_admins"
DEFAULT_TARGET_CATALOG = "main"
DEFAULT_EXECUTION_TIME = _dt.datetime(2025, 1, 1, 0, 0, 0)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


def _scalar(df: DataFrame, expr):
    return df.agg(expr).first()[0]


def _latest_batch(spark, base, real_only: bool = False) -> int:
    log = _t(spark, base, "migration_log")
    if real_only:
        log = log.where(F.col("dry_run") == F.lit(False))
    return _scalar(log, F.max("batch_id"))


def _latest_scans(spark, base, table: str = "listed_objects") -> tuple:
    """(previous, latest) scan ids present in ``table``."""
    ids = _t(spark, base, table).select("scan_id").distinct().orderBy(F.desc("scan_id")).limit(2).collect()
    new = ids[0][0]
    old = ids[1][0] if len(ids) > 1 else new
    return old, new


# ---- routing -------------------------------------------------------------

def invalid_targets(spark, base):
    return routing.invalid_targets(_t(spark, base, "table_mappings"))


def route_external(spark, base):
    return routing.route_external(_t(spark, base, "table_mappings"))


def route_managed(spark, base):
    return routing.route_managed(_t(spark, base, "table_mappings"))


def route_views(spark, base):
    return routing.route_views(_t(spark, base, "table_mappings"))


def route_counts(spark, base):
    return routing.route_counts(_t(spark, base, "table_mappings"))


def unrouted_rows(spark, base):
    return routing.unrouted_rows(_t(spark, base, "table_mappings"))


def managed_tables_adopted_in_place(spark, base):
    return routing.managed_tables_adopted_in_place(_t(spark, base, "table_mappings"))


def inventory_profile(spark, base):
    return routing.inventory_profile(_t(spark, base, "table_mappings"))


# ---- migration log -------------------------------------------------------

def next_batch_id(spark, base):
    return audit.next_batch_id(_t(spark, base, "migration_log"))


def batch_report(spark, base, batch_id: int | None = None):
    if batch_id is None:
        batch_id = _latest_batch(spark, base)
    return audit.batch_report(_t(spark, base, "migration_log"), batch_id)


def ownership_worklist(spark, base, batch_id: int | None = None, owner: str = DEFAULT_OWNER):
    if batch_id is None:
        batch_id = _latest_batch(spark, base, real_only=True)
    return audit.ownership_worklist(_t(spark, base, "migration_log"), batch_id, owner)


def latest_status(spark, base):
    return audit.latest_status(_t(spark, base, "migration_log"))


def batch_summary(spark, base):
    return audit.batch_summary(_t(spark, base, "migration_log"))


def daily_throughput(spark, base):
    return audit.daily_throughput(_t(spark, base, "migration_log"))


def attempts_until_success(spark, base):
    return audit.attempts_until_success(_t(spark, base, "migration_log"))


def dry_run_then_failed(spark, base):
    return audit.dry_run_then_failed(_t(spark, base, "migration_log"))


def error_digest(spark, base):
    return audit.error_digest(_t(spark, base, "migration_log"))


def approx_top_errors(spark, base, k: int = 20):
    return audit.approx_top_errors(_t(spark, base, "migration_log"), k)


def status_regressions(spark, base):
    return audit.status_regressions(_t(spark, base, "migration_log"))


def log_anomalies(spark, base):
    return audit.log_anomalies(_t(spark, base, "migration_log"))


def batch_clock_skew(spark, base):
    return audit.batch_clock_skew(_t(spark, base, "migration_log"))


def sync_intervals(spark, base):
    return audit.sync_intervals(_t(spark, base, "migration_log"))


def hot_tables(spark, base, k: int = 20):
    return audit.hot_tables(_t(spark, base, "migration_log"), k)


def approx_distinct_tables_per_day(spark, base):
    return audit.approx_distinct_tables_per_day(_t(spark, base, "migration_log"))


# ---- catalog scans -------------------------------------------------------

def pivot_describe(spark, base):
    return describe.pivot_describe(_t(spark, base, "describe_rows"))


def scan_catalog_inventory(spark, base, scan_id: int | None = None):
    if scan_id is None:
        scan_id = _latest_scans(spark, base)[1]
    return describe.scan_catalog_inventory(_t(spark, base, "listed_objects"), _t(spark, base, "describe_rows"),
                                           _t(spark, base, "describe_errors"), scan_id)


def latest_scan_inventory(spark, base):
    return describe.latest_scan_inventory(_t(spark, base, "describe_rows"))


def scan_changes(spark, base, old_scan: int | None = None, new_scan: int | None = None):
    if old_scan is None or new_scan is None:
        old_scan, new_scan = _latest_scans(spark, base)
    return describe.scan_changes(_t(spark, base, "listed_objects"), _t(spark, base, "describe_rows"),
                                 old_scan, new_scan)


def persistent_scan_failures(spark, base):
    return describe.persistent_scan_failures(_t(spark, base, "describe_rows"), _t(spark, base, "describe_errors"))


def inventory_from_scan(spark, base, scan_id: int | None = None, target_catalog: str = DEFAULT_TARGET_CATALOG):
    if scan_id is None:
        scan_id = _latest_scans(spark, base, "describe_rows")[1]
    return describe.inventory_from_scan(_t(spark, base, "describe_rows"), scan_id, target_catalog)


def schema_snapshot(spark, base):
    return describe.schema_snapshot(_t(spark, base, "describe_rows"))


def schema_drift(spark, base, old_scan: int | None = None, new_scan: int | None = None):
    if old_scan is None or new_scan is None:
        old_scan, new_scan = _latest_scans(spark, base, "describe_rows")
    return describe.schema_drift(_t(spark, base, "describe_rows"), old_scan, new_scan)


def resume_scan(spark, base, scan_id: int | None = None):
    if scan_id is None:
        scan_id = _latest_scans(spark, base)[1]
    return describe.resume_scan(_t(spark, base, "listed_objects"), _t(spark, base, "describe_rows"),
                                _t(spark, base, "describe_errors"), scan_id)


# ---- inventory checks ----------------------------------------------------

def duplicate_mappings(spark, base):
    return inventory_checks.duplicate_mappings(_t(spark, base, "table_mappings"))


def target_collisions(spark, base):
    return inventory_checks.target_collisions(_t(spark, base, "table_mappings"))


def missing_sources(spark, base):
    return inventory_checks.missing_sources(_t(spark, base, "table_mappings"), _t(spark, base, "listed_objects"))


def unmapped_objects(spark, base):
    return inventory_checks.unmapped_objects(_t(spark, base, "listed_objects"), _t(spark, base, "table_mappings"))


def inventory_scan_mismatches(spark, base):
    return inventory_checks.inventory_scan_mismatches(_t(spark, base, "table_mappings"),
                                                      describe.latest_scan_inventory(_t(spark, base, "describe_rows")))


def shared_locations(spark, base):
    return inventory_checks.shared_locations(_t(spark, base, "table_mappings"))


def nested_locations(spark, base):
    return inventory_checks.nested_locations(_t(spark, base, "table_mappings"))


# ---- storage -------------------------------------------------------------

def discover_partitions(spark, base):
    return storage.discover_partitions(_t(spark, base, "location_files"))


def table_storage_stats(spark, base):
    return storage.table_storage_stats(_t(spark, base, "location_files"))


def compaction_candidates(spark, base, min_files: int = 64, small_bytes: int = 33554432):
    return storage.compaction_candidates(_t(spark, base, "location_files"), min_files, small_bytes)


def storage_summary(spark, base):
    return storage.storage_summary(_t(spark, base, "table_mappings"), _t(spark, base, "location_files"))


def clone_volume_by_catalog(spark, base):
    return storage.clone_volume_by_catalog(_t(spark, base, "table_mappings"), _t(spark, base, "location_files"))


def empty_external_locations(spark, base):
    return storage.empty_external_locations(_t(spark, base, "table_mappings"), _t(spark, base, "location_files"))


def approx_file_size_quantiles(spark, base):
    return storage.approx_file_size_quantiles(_t(spark, base, "location_files"))


# ---- definitions ---------------------------------------------------------



def normalize_view_ddl(spark, base):
    return _ddl.normalize_view_ddl(_t(spark, base, "object_ddl"))


def view_dependencies(spark, base):
    return _ddl.view_dependencies(_t(spark, base, "object_ddl"))


def rewrite_view_refs(spark, base):
    return _ddl.rewrite_view_refs(_t(spark, base, "object_ddl"), _t(spark, base, "table_mappings"))


def plan_views(spark, base):
    return _ddl.plan_views(_t(spark, base, "object_ddl"), _t(spark, base, "table_mappings"))


def view_column_lists(spark, base):
    return _ddl.view_column_lists(_t(spark, base, "object_ddl"))


def retarget_table_ddl(spark, base):
    return _ddl.retarget_table_ddl(_t(spark, base, "object_ddl"), _t(spark, base, "table_mappings"))


# ---- view graph ----------------------------------------------------------

def view_edges(spark, base):
    """View dependency edges, materialised once for the graph rounds."""
    return _cut(_ddl.view_dependencies(_t(spark, base, "object_ddl")))


def _views(spark, base):
    return _lineage.inventory_views(_t(spark, base, "table_mappings"))


def view_levels(spark, base):
    return _lineage.view_levels(_views(spark, base), view_edges(spark, base))


def view_cycles(spark, base):
    return _lineage.view_cycles(_views(spark, base), view_edges(spark, base))


def blocked_views(spark, base):
    return _lineage.blocked_views(_views(spark, base), view_edges(spark, base))


def views_in_scope(spark, base):
    return _lineage.views_in_scope(_views(spark, base), view_edges(spark, base))


def view_targets(spark, base):
    return _lineage.view_targets(_t(spark, base, "table_mappings"))


def view_lineage_closure(spark, base):
    return _lineage.view_lineage_closure(view_edges(spark, base))


def downstream_impact(spark, base):
    return _lineage.downstream_impact(view_edges(spark, base))


def views_blocked_by_failures(spark, base, batch_id: int | None = None):
    log = _t(spark, base, "migration_log")
    if batch_id is None:
        batch_id = _scalar(log.where(F.col("status") == "ERROR"), F.max("batch_id"))
    return _lineage.views_blocked_by_failures(log, view_edges(spark, base), batch_id)


def dangling_view_refs(spark, base):
    return _lineage.dangling_view_refs(view_edges(spark, base), _t(spark, base, "listed_objects"),
                                       _t(spark, base, "table_mappings"))


def cross_catalog_view_refs(spark, base):
    return _lineage.cross_catalog_view_refs(view_edges(spark, base), _t(spark, base, "table_mappings"))


# ---- plans and progress ---------------------------------------------------



def load_inventory(spark, base, query: str = "SELECT * FROM table_mappings"):
    _t(spark, base, "table_mappings").createOrReplaceTempView("table_mappings")
    return _inventory.load_inventory(spark, query)


def create_target_databases(spark, base):
    return _targets.create_target_databases(spark, _t(spark, base, "table_mappings"))


def plan_external(spark, base, dry_run: bool = True):
    return _actions.plan_external(_t(spark, base, "table_mappings"), dry_run)


def plan_managed(spark, base, cloneable=("delta",)):
    return _actions.plan_managed(_t(spark, base, "table_mappings"), cloneable)


def log_rows(spark, base, batch_id: int | None = None, execution_time=DEFAULT_EXECUTION_TIME):
    if batch_id is None:
        batch_id = audit.next_batch_id(_t(spark, base, "migration_log")).first()[0]
    return _actions.log_rows(_t(spark, base, "table_mappings"), _t(spark, base, "sync_results"),
                             batch_id, execution_time)


def migration_plan(spark, base, cloneable=("delta",)):
    return _pipeline.migration_plan(_t(spark, base, "table_mappings"), _t(spark, base, "object_ddl"), cloneable)


def adopt_external_table(spark, base, dry_run: bool = True):
    return _adoption.adoption_plan(_t(spark, base, "table_mappings"), _t(spark, base, "location_files"), dry_run)


def resume_interrupted_batch(spark, base, batch_id: int | None = None):
    if batch_id is None:
        batch_id = _latest_batch(spark, base, real_only=True)
    return _progress.resume_interrupted_batch(_t(spark, base, "table_mappings"), _t(spark, base, "migration_log"),
                                              batch_id)


def retry_worklist(spark, base):
    return _progress.retry_worklist(_t(spark, base, "table_mappings"), _t(spark, base, "migration_log"))


def progress_by_database(spark, base):
    return _progress.progress_by_database(_t(spark, base, "table_mappings"), _t(spark, base, "migration_log"))


# ---- status table and streams --------------------------------------------



def status_merge(spark, base, table: str | None = None, b1: int | None = None, b2: int | None = None):
    """Build the status table up to ``b1``, then merge batches up to ``b2`` into it."""
    log = _t(spark, base, "migration_log")
    if b2 is None:
        b2 = _scalar(log, F.max("batch_id"))
    if b1 is None:
        b1 = b2 // 2
    if table is None:
        loc = _scratch(spark, "status")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS stocktake_status LOCATION '{loc}'")
        table = f"stocktake_status.migration_status_{abs(hash(loc)) % 10**8}"
    _status.status_merge(spark, log, table, b1)
    return _status.status_merge(spark, log, table, b2)


def _stream_source(base: str, name: str) -> str:
    """The table's files as a pattern a file stream can list (a single file is not a folder)."""
    p = _path(base, name)
    return p[:-1] + "[" + p[-1] + "]"


def _run_upserts(spark, base, table, job, target, checkpoint):
    """Without a target and a checkpoint of its own, a run starts anew in a scratch folder."""
    if (target is None) != (checkpoint is None):
        raise ValueError("a stream's target and checkpoint go together")
    if target is None:
        out = _scratch(spark, "stream-" + table)
        target, checkpoint = out + "/state", out + "/checkpoint"
    rows = _streams.read_stream(spark, _stream_source(base, table), table)
    return _streams.run_upserts(rows, job, target, checkpoint)


def stream_batch_status_counts(spark, base, target: str | None = None, checkpoint: str | None = None):
    return _run_upserts(spark, base, "migration_log", _streams.BATCH_STATUS_COUNTS, target, checkpoint)


def stream_latest_status(spark, base, target: str | None = None, checkpoint: str | None = None):
    return _run_upserts(spark, base, "migration_log", _streams.LATEST_STATUS, target, checkpoint)


def stream_latest_sync_reply(spark, base, target: str | None = None, checkpoint: str | None = None):
    return _run_upserts(spark, base, "sync_results", _streams.LATEST_SYNC_REPLY, target, checkpoint)


def stream_daily_throughput(spark, base, target: str | None = None, checkpoint: str | None = None):
    return _run_upserts(spark, base, "migration_log", _streams.DAILY_COUNTS, target, checkpoint)


def stream_scan_inventory(spark, base, target: str | None = None, checkpoint: str | None = None):
    rows = _streams.read_stream(spark, _stream_source(base, "describe_rows"), "describe_rows")
    errors = _streams.read_stream(spark, _stream_source(base, "describe_errors"), "describe_errors")
    out = _scratch(spark, "scan-inventory")
    return _streams.run_scan_inventory(rows, errors, target or out + "/result", checkpoint or out + "/checkpoint")
