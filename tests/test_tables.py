"""Copies, compaction, adoption, the status table and migration runs on a scratch catalog."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from stocktake.operators import audit
from stocktake.pipeline import migrate
from stocktake.plans.status_table import status_merge
from stocktake.sources.tables import read_table
from tests import helpers as h


def _rows(df):
    return sorted(r[0] for r in df.select(F.to_json(F.struct(*df.columns))).collect())


@pytest.fixture()
def db(spark, scratch_dir):
    name = "t_" + uuid.uuid4().hex[:8]
    spark.sql(f"CREATE DATABASE {name} LOCATION '{os.path.join(scratch_dir, name)}'")
    return name


def _odd_source(spark, db):
    df = spark.sql("""SELECT * FROM VALUES
        (1, array('a', NULL), map('k', 1.5D), CAST('12.30' AS DECIMAL(10,2)), TIMESTAMP_NTZ'2024-01-01 00:00:00', 'x'),
        (1, array('a', NULL), map('k', 1.5D), CAST('12.30' AS DECIMAL(10,2)), TIMESTAMP_NTZ'2024-01-01 00:00:00', 'x'),
        (2, NULL, NULL, NULL, NULL, 'y'),
        (3, array(), map(), CAST('0.01' AS DECIMAL(10,2)), TIMESTAMP_NTZ'2024-02-01 00:00:00', NULL)
        AS t(id, tags, props, amount, seen, part)""")
    df.write.format("parquet").partitionBy("part").saveAsTable(f"{db}.src")
    spark.sql(f"ALTER TABLE {db}.src SET TBLPROPERTIES ('team' = 'ops')")
    spark.sql(f"COMMENT ON TABLE {db}.src IS 'made-up source'")
    return f"{db}.src"


def test_status_merge_in_steps_equals_one_pass(spark, db, base):
    log = read_table(spark, base, "migration_log")
    top = log.agg(F.max("batch_id")).first()[0]
    status_merge(spark, log, f"{db}.steps", top // 3)
    status_merge(spark, log, f"{db}.steps", top // 2)
    steps = status_merge(spark, log, f"{db}.steps", top)
    once = status_merge(spark, log, f"{db}.once", top)
    assert _rows(steps) == _rows(once) == _rows(audit.latest_status(log))
    assert _rows(status_merge(spark, log, f"{db}.steps", top)) == _rows(once)


def test_real_run_reads_definitions_from_the_catalog_and_can_be_repeated(spark, db):
    spark.range(5).selectExpr("id", "id * 2 AS v").write.format("parquet").saveAsTable(f"{db}.t")
    spark.sql(f"CREATE VIEW {db}.v1 (id, doubled COMMENT 'it''s made up') AS SELECT id, v FROM {db}.t")
    spark.sql(f"CREATE VIEW {db}.v2 AS SELECT doubled FROM {db}.v1")
    dst = db + "_dst"
    h.inventory(spark, [
        {"source_database": db, "source_table": v, "target_catalog": "spark_catalog", "target_database": dst,
         "target_table": v, "table_type": "VIEW", "table_provider": "", "table_location": ""}
        for v in ("v1", "v2")]).createOrReplaceTempView("captured_inventory")
    for _ in range(2):
        out = migrate(spark, "SELECT * FROM captured_inventory", "owners", f"{db}.log", dry_run=False)
        assert [(r.status, r.description) for r in out.collect() if r.status != "SUCCESS"] == []
        assert sorted(r.doubled for r in spark.table(f"{dst}.v2").collect()) == [0, 2, 4, 6, 8]


def _scratch_catalog(spark, db, scratch_dir):
    spark.range(5).selectExpr("id", "id * 2 AS v").write.format("parquet").saveAsTable(f"{db}.managed_t")
    ext = os.path.join(scratch_dir, "ext")
    spark.range(4).selectExpr("id", "CAST(id % 2 AS INT) AS p").write.partitionBy("p").parquet(ext)
    spark.sql(f"CREATE TABLE {db}.ext_t USING parquet LOCATION '{ext}'")
    spark.sql(f"ALTER TABLE {db}.ext_t RECOVER PARTITIONS")
    return ext


def test_migrate_real_and_dry_runs(spark, db, scratch_dir):
    ext = _scratch_catalog(spark, db, scratch_dir)
    dst = db + "_dst"
    inv = h.inventory(spark, [
        {"source_database": db, "source_table": "managed_t", "target_catalog": "spark_catalog",
         "target_database": dst, "target_table": "managed_t", "table_type": "MANAGED", "table_provider": "parquet",
         "table_location": "file:/warehouse/managed_t"},
        {"source_database": db, "source_table": "ext_t", "target_catalog": "spark_catalog",
         "target_database": dst, "target_table": "ext_t", "table_type": "EXTERNAL", "table_provider": "parquet",
         "table_location": ext},
        {"source_database": db, "source_table": "v1", "target_catalog": "spark_catalog", "target_database": dst,
         "target_table": "v1", "table_type": "VIEW", "table_provider": "", "table_location": ""},
        {"source_database": db, "source_table": "v2", "target_catalog": "spark_catalog", "target_database": dst,
         "target_table": "v2", "table_type": "VIEW", "table_provider": "", "table_location": ""},
        {"source_database": db, "source_table": "gone", "target_catalog": "spark_catalog", "target_database": dst,
         "target_table": "gone", "table_type": "MATERIALIZED_VIEW", "table_location": None},
    ])
    inv.createOrReplaceTempView("test_inventory")
    ddl = h.views(spark, [
        (f"hive_metastore.{db}.v1", db, f"CREATE VIEW `{db}`.`v1` (id, doubled COMMENT 'made up')\n"
                                        f"AS SELECT id, v FROM {db}.managed_t WHERE CAST(v AS STRING) <> 'as select'"),
        (f"hive_metastore.{db}.v2", db, f"CREATE VIEW {db}.v2 AS SELECT id FROM v1 UNION ALL SELECT id FROM {db}.ext_t")])
    log_table = f"{db}.migration_log"
    dry = migrate(spark, "SELECT * FROM test_inventory", "owners", log_table, dry_run=True,
                  execution_time=dt.datetime(2024, 5, 1))
    assert {(r.source_table.split(".")[-1], r.status) for r in dry.collect()} == {("ext_t", "DRY_RUN_SUCCESS")}
    assert not spark.catalog.databaseExists(dst)
    real, owners = migrate(spark, "SELECT * FROM test_inventory", "owners", log_table, dry_run=False,
                           object_ddl=ddl, cloneable=("parquet",), execution_time=dt.datetime(2024, 5, 2),
                           with_owners=True)
    assert owners.count() == 5 and {r.owner for r in owners.collect()} == {"owners"}
    got = {r.source_table.split(".")[-1]: (r.status, r.batch_id) for r in real.collect()}
    assert got == {"managed_t": ("SUCCESS", 2), "ext_t": ("SUCCESS", 2), "v1": ("SUCCESS", 2),
                   "v2": ("SUCCESS", 2), "gone": ("SKIPPED", 2)}
    assert _rows(spark.table(f"{dst}.managed_t")) == _rows(spark.table(f"{db}.managed_t"))
    assert spark.table(f"{dst}.ext_t").count() == 4
    assert sorted(r.id for r in spark.table(f"spark_catalog.{dst}.v2").collect()) == \
        sorted(r.id for r in spark.sql(f"SELECT id FROM {db}.managed_t UNION ALL SELECT id FROM {db}.ext_t").collect())
    assert spark.table(f"{dst}.v1").columns == ["id", "doubled"]
    assert spark.table(f"{dst}.v1").schema["doubled"].metadata["comment"] == "made up"


def test_migrate_aborts_before_writing(spark, db):
    h.inventory(spark, [{"target_catalog": " HIVE_metastore "}]).createOrReplaceTempView("bad_inventory")
    with pytest.raises(ValueError):
        migrate(spark, "SELECT * FROM bad_inventory", "owners", f"{db}.log")
    with pytest.raises(ValueError):
        migrate(spark, "SELECT * FROM bad_inventory", "  ", f"{db}.log")
    assert not spark.catalog.tableExists(f"{db}.log")
    spark.sql("SELECT 1 AS source_catalog").createOrReplaceTempView("thin_inventory")
    with pytest.raises(ValueError, match="target_catalog"):
        migrate(spark, "SELECT * FROM thin_inventory", "owners", f"{db}.log")


def test_targets_of_unknown_catalogs_lie_in_databases_of_their_own(spark, db):
    """One run over a copied table, an adopted one and views on both; a second run gives the same."""
    spark.range(5).selectExpr("id", "id * 2 AS v").write.format("parquet").saveAsTable(f"{db}.m")
    spark.range(3).write.parquet(spark.conf.get("spark.sql.warehouse.dir") + f"/{db}_mount/s3://b/e/dt=2024-01-01")
    target = {"target_catalog": " Lake ", "target_database": db, "source_database": db}
    h.inventory(spark, [
        {**target, "source_table": "m", "target_table": "m", "table_type": "MANAGED", "table_provider": "delta"},
        {**target, "source_table": "e", "target_table": "e_new", "table_location": "s3://b/e"},
        {**target, "source_table": "top", "target_table": "top", "table_type": "VIEW", "table_provider": "", "table_location": ""},
        {**target, "source_table": "low", "target_table": "low", "table_type": "VIEW", "table_provider": "", "table_location": ""},
    ]).createOrReplaceTempView("lake_inventory")
    ddl = h.views(spark, [(f"hive_metastore.{db}.top", db, f"CREATE VIEW {db}.top AS SELECT * FROM low JOIN m USING (id)"),
                          (f"hive_metastore.{db}.low", db, f"CREATE VIEW {db}.low AS SELECT id, dt FROM {db}.e")])
    mount = spark.conf.get("spark.sql.warehouse.dir") + f"/{db}_mount"
    for _ in range(2):
        rows = migrate(spark, "SELECT * FROM lake_inventory", "owners", f"{db}.log", dry_run=False, object_ddl=ddl, mount=mount)
        assert {r.source_table.split(".")[-1]: r.status for r in rows.collect()} == dict.fromkeys(("m", "e", "top", "low"), "SUCCESS")
        assert [r.id for r in spark.table(f"lake__{db}.top").orderBy("id").collect()] == [0, 1, 2]
        assert spark.table(f"lake__{db}.e_new").columns == ["id", "dt"]


def test_independent_copies_overlap_and_levels_wait(spark):
    import threading
    import time

    from stocktake.pipeline import _run_commands

    plan = spark.createDataFrame([(f"t{i}", "x", None, None, None, "VIEW", "", i // 4) for i in range(8)],
                                 "source_table string, target_table string, table_location string, table_type string, "
                                 "table_provider string, action string, command string, level int")
    running, most, ended, lock = set(), [0], [], threading.Lock()

    def run(row):
        with lock:
            assert all(level >= row.level - 1 for level in ended) and (row.level == 0 or ended.count(0) == 4)
            running.add(row.source_table)
            most[0] = max(most[0], len(running))
        time.sleep(0.3)
        with lock:
            running.discard(row.source_table)
            ended.append(row.level)
        return "SUCCESS", ""

    assert {r.status for r in _run_commands(spark, plan, "VIEW", run, 3).collect()} == {"SUCCESS"}
    assert most[0] == 3
