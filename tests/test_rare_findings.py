"""Jobs whose findings are rare, on rows made up so that each has some, against their SQL."""

import pytest

from stocktake import jobs
from stocktake.operators import audit, describe
from tests import helpers as h
from tests.oracle import assert_same, duck


@pytest.fixture
def rare(spark, scratch_dir):
    meta = [("", ""), ("# Detailed Table Information", ""), ("Type", "EXTERNAL")]
    errors = spark.createDataFrame([(scan, "hive_metastore.db.lost", f"denied {scan}", h.T0) for scan in (1, 2)],
                                   "scan_id long, full_name string, error string, failed_at timestamp_ntz")
    files = spark.createDataFrame([("s3://b/t", f"s3://b/t/part-{i}", 10 + i, h.T0) for i in range(70)],
                                  "location string, file_path string, size_bytes long, modified_at timestamp_ntz")
    tables = {
        "migration_log": h.log(spark, [{"dry_run": True, "status": "DRY_RUN_SUCCESS"}, {"batch_id": 2, "status": "ERROR"}]),
        "describe_rows": h.describe(spark, "hive_metastore.db.t", [("a", "int"), ("b", "int"), *meta], 1).unionAll(
            h.describe(spark, "hive_metastore.db.t", [("a", "bigint"), ("c", "int"), *meta], 2)),
        "describe_errors": errors, "location_files": files,
        "table_mappings": h.inventory(spark, [{"source_table": "one"}, {"source_table": "two"}]),
    }
    for name, table in tables.items():
        table.toPandas().to_parquet(f"{scratch_dir}/{name}.parquet", coerce_timestamps="us")
    return scratch_dir


@pytest.mark.parametrize(("job", "sql"), [
    (jobs.dry_run_then_failed, audit.DRY_RUN_THEN_FAILED_SQL), (jobs.schema_drift, describe.SCHEMA_DRIFT_SQL),
    (jobs.persistent_scan_failures, describe.PERSISTENT_SCAN_FAILURES_SQL)
    ])
def test_findings(spark, rare, job, sql):
    found = job(spark, rare)
    assert not found.isEmpty()
    assert_same(found, duck(rare), sql)
