"""Small DataFrames built by the tests; every value here is made up for the test."""

import datetime as dt

from stocktake.sources.schemas import (DESCRIBE_ROWS, INVENTORY, INVENTORY_COLUMNS, LISTED_OBJECTS, MIGRATION_LOG,
                                       OBJECT_DDL, SYNC_RESULTS)

T0 = dt.datetime(2024, 1, 1)


def inventory(spark, rows):
    """Rows as dicts over the nine inventory columns; missing keys are NULL."""
    defaults = {"source_catalog": "hive_metastore", "source_database": "db", "source_table": "t",
                "target_catalog": "main", "target_database": "db", "target_table": "t",
                "table_type": "EXTERNAL", "table_provider": "parquet", "table_location": "s3://b/t"}
    data = [tuple({**defaults, **r}[c] for c in INVENTORY_COLUMNS) for r in rows]
    return spark.createDataFrame(data, INVENTORY)


def log(spark, rows):
    defaults = {"source_table": "hive_metastore.db.t", "target_table": "main.db.t", "table_location": "s3://b/t",
                "table_type": "EXTERNAL", "table_provider": "parquet", "command": "", "status": "SUCCESS",
                "description": "", "dry_run": False, "batch_id": 1, "execution_time": T0}
    cols = [f.name for f in MIGRATION_LOG.fields]
    return spark.createDataFrame([tuple({**defaults, **r}[c] for c in cols) for r in rows], MIGRATION_LOG)


def views(spark, rows):
    """(full_name, namespace, ddl) view definitions captured at T0."""
    return spark.createDataFrame([(f, n, "VIEW", d, T0) for f, n, d in rows], OBJECT_DDL)


def tables_ddl(spark, rows):
    return spark.createDataFrame([(f, n, "TABLE", d, T0) for f, n, d in rows], OBJECT_DDL)


def describe(spark, full_name, lines, scan_id=1):
    return spark.createDataFrame([(scan_id, full_name, i, c, d, None) for i, (c, d) in enumerate(lines)],
                                 DESCRIBE_ROWS)


def listed(spark, rows):
    return spark.createDataFrame([(s, c, d, t, tmp, T0) for s, c, d, t, tmp in rows], LISTED_OBJECTS)


def replies(spark, rows):
    return spark.createDataFrame(rows, SYNC_RESULTS)


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "view_name string, dependency string")
