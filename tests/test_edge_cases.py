"""Edge cases of routing, planning, logging and scans, on rows built here."""

import pytest

from stocktake.operators import audit, describe
from tests import helpers as h


def test_ownership_worklist(spark):
    lg = h.log(spark, [{"batch_id": 1, "dry_run": True}, {"batch_id": 2, "status": "ERROR"},
                       {"batch_id": 2, "status": "ERROR"}])
    assert audit.ownership_worklist(lg, 1, "ops").count() == 0
    assert audit.ownership_worklist(lg, 2, "ops").count() == 2
    with pytest.raises(ValueError):
        audit.ownership_worklist(lg, 2, "   ")


def test_next_batch_id(spark):
    assert audit.next_batch_id(h.log(spark, [])).first()[0] == 1
    assert audit.next_batch_id(h.log(spark, [{"batch_id": 1}, {"batch_id": 4}])).first()[0] == 5
    assert audit.next_batch_id(h.log(spark, [{"batch_id": -1}])).first()[0] == 1


def test_pivot_reads_only_metadata_section(spark):
    rows = h.describe(spark, "hive_metastore.db.v", [
        ("Location", "string"), ("Type", "int"), ("", ""), ("# Detailed Table Information", ""),
        ("Database", "db"), ("Table", "v"), ("Type", "VIEW"), ("Provider", "hive"), ("Provider", "HIVE")])
    r = describe.pivot_describe(rows).first()
    assert (r.db_name, r.table_name, r.table_type, r.table_location, r.table_provider) == ("db", "v", "VIEW", "", "HIVE")
    no_marker = h.describe(spark, "hive_metastore.db.w", [("Location", "x"), ("Type", "y")])
    r = describe.pivot_describe(no_marker).first()
    assert (r.table_type, r.table_location) == ("", "")


def test_latest_status_orders_by_batch_not_clock(spark):
    lg = h.log(spark, [{"batch_id": 5, "status": "ERROR", "execution_time": h.T0},
                       {"batch_id": 4, "status": "SUCCESS", "execution_time": h.T0.replace(month=6)},
                       {"batch_id": 5, "status": "SUCCESS", "execution_time": h.T0, "description": None},
                       {"batch_id": 9, "dry_run": True}])
    r = audit.latest_status(lg).first()
    assert (r.batch_id, r.status) == (5, "SUCCESS")


def test_error_digest_masks_names_and_digits(spark):
    lg = h.log(spark, [{"status": "ERROR", "description": "Table main.db.t at s3://b/t failed 3 times\nstack 42"},
                       {"status": "ERROR", "description": None, "table_location": ""}])
    got = {r.digest: r.rows for r in audit.error_digest(lg).collect()}
    assert got == {"Table <target> at <location> failed # times": 1, "": 1}
