"""Take stock of catalog scans from raw listing and describe output.

A scan lists every object of every database, then describes each one.  The
describe output is kept raw, one row per line: user columns first, then an
optional partition section, then ``# Detailed Table Information`` and
``key``/value lines.  Only lines after that marker are metadata, so a user
column named ``Location`` never leaks into the inventory.

Every pivot here is one aggregation per (scan, object): for each key the line
with the greatest position is kept, and it counts only when it lies after the
marker.  No window and no join back onto the raw lines is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.names import join_parts, trim_lower

MARKER = "# Detailed Table Information"
# Metadata keys read from describe output, and the inventory column each fills.
KEYS = (("Database", "db_name"), ("Table", "table_name"), ("Type", "table_type"),
        ("Location", "table_location"), ("Provider", "table_provider"))
OLD_CATALOG = "hive_metastore"


def pivot_describe(describe_rows: DataFrame, keys=KEYS) -> DataFrame:
    """One row per (scan_id, full_name) with the metadata keys pivoted to columns; missing as ''."""
    aggs = [F.min(F.when(F.col("col_name") == MARKER, F.col("pos"))).alias("_marker")]
    for key, out in keys:
        aggs.append(F.max(F.when(F.col("col_name") == key, F.struct("pos", "data_type"))).alias("_" + out))
    g = describe_rows.groupBy("scan_id", "full_name").agg(*aggs)
    cols = []
    for _, out in keys:
        k = F.col("_" + out)
        ok = F.col("_marker").isNotNull() & (k.getField("pos") > F.col("_marker"))
        cols.append(F.when(ok, F.coalesce(k.getField("data_type"), F.lit(""))).otherwise(F.lit("")).alias(out))
    return g.select("scan_id", "full_name", *cols)


def _pivot_sql(where: str = "") -> str:
    parts = []
    for key, out in KEYS:
        parts.append(
            f"coalesce((SELECT arg_max(d.data_type, d.pos) FROM describe_rows d WHERE d.scan_id = o.scan_id "
            f"AND d.full_name = o.full_name AND d.col_name = '{key}' AND d.pos > o.marker), '') AS {out}")
    cols = ",\n  ".join(parts)
    return f"""
WITH o AS (SELECT scan_id, full_name, min(CASE WHEN col_name = '{MARKER}' THEN pos END) AS marker
           FROM describe_rows {where} GROUP BY 1, 2)
SELECT o.scan_id, o.full_name,
  {cols}
FROM o"""


PIVOT_DESCRIBE_SQL = _pivot_sql()


def listed_names(listed_objects: DataFrame) -> DataFrame:
    """Non-temporary listed objects as (scan_id, full_name), once each."""
    return (listed_objects.where(F.col("is_temporary") == F.lit(False))
            .select("scan_id", join_parts("catalog_name", "database_name", "table_name").alias("full_name"))
            .distinct())


def latest_errors(describe_errors: DataFrame) -> DataFrame:
    """The latest describe error per (scan_id, full_name); ties go to the greatest message."""
    return (describe_errors.groupBy("scan_id", "full_name")
            .agg(F.max(F.struct("failed_at", "error")).getField("error").alias("error")))


def scan_catalog_inventory(listed_objects: DataFrame, describe_rows: DataFrame,
                           describe_errors: DataFrame, scan_id: int) -> DataFrame:
    """Inventory rows of one scan: described objects with their metadata, failed ones with the error."""
    sid = F.lit(scan_id).cast("bigint")
    listed = listed_names(listed_objects.where(F.col("scan_id") == sid)).select("full_name")
    described = pivot_describe(describe_rows.where(F.col("scan_id") == sid)).drop("scan_id")
    errors = latest_errors(describe_errors.where(F.col("scan_id") == sid)).drop("scan_id")
    j = listed.join(described, "full_name", "left").join(errors, "full_name", "left")
    has_rows = F.col("db_name").isNotNull()
    blank = F.lit("")
    return (j.where(has_rows | F.col("error").isNotNull())
            .select(F.when(has_rows, F.col("db_name")).otherwise(blank).alias("db_name"),
                    F.when(has_rows, F.col("table_name")).otherwise(F.col("full_name")).alias("table_name"),
                    *[F.when(has_rows, F.col(c)).otherwise(blank).alias(c)
                      for c in ("table_type", "table_location", "table_provider")],
                    F.when(has_rows, blank).otherwise(F.col("error")).alias("error")))


def latest_scan_inventory(describe_rows: DataFrame) -> DataFrame:
    """Per object, its metadata from the latest scan that described it."""
    p = pivot_describe(describe_rows)
    pick = F.max(F.struct("scan_id", "table_type", "table_location", "table_provider")).alias("l")
    return (p.groupBy("full_name").agg(pick)
            .select("full_name", "l.scan_id", "l.table_type", "l.table_location", "l.table_provider"))


def scan_changes(listed_objects: DataFrame, describe_rows: DataFrame, old_scan: int, new_scan: int) -> DataFrame:
    """Objects added, dropped, or changed in type, location or provider between two scans."""
    names = listed_names(listed_objects.where(F.col("scan_id").isin(old_scan, new_scan)))
    presence = names.groupBy("full_name").agg(
        F.bool_or(F.col("scan_id") == old_scan).alias("in_old"),
        F.bool_or(F.col("scan_id") == new_scan).alias("in_new"))
    p = pivot_describe(describe_rows.where(F.col("scan_id").isin(old_scan, new_scan)))
    meta = F.struct("table_type", "table_location", "table_provider")
    desc = p.groupBy("full_name").agg(
        F.max(F.when(F.col("scan_id") == old_scan, meta)).alias("old"),
        F.max(F.when(F.col("scan_id") == new_scan, meta)).alias("new"))
    j = presence.join(desc, "full_name", "left")
    change = (F.when(F.col("in_new") & ~F.col("in_old"), "ADDED")
              .when(F.col("in_old") & ~F.col("in_new"), "DROPPED")
              .when(F.col("old").isNotNull() & F.col("new").isNotNull() & (F.col("old") != F.col("new")), "CHANGED"))
    return j.select("full_name", change.alias("change")).where(F.col("change").isNotNull())


def persistent_scan_failures(describe_rows: DataFrame, describe_errors: DataFrame) -> DataFrame:
    """Objects that no scan could ever describe: how often they failed and the last error."""
    described = describe_rows.select("full_name").distinct()
    return (describe_errors.join(described, "full_name", "left_anti").groupBy("full_name")
            .agg(F.countDistinct("scan_id").alias("failed_scans"),
                 F.max(F.struct("failed_at", "error")).alias("l"))
            .select("full_name", "failed_scans", F.col("l.failed_at").alias("last_failed_at"),
                    F.col("l.error").alias("last_error")))


PERSISTENT_SCAN_FAILURES_SQL = """
SELECT full_name, count(DISTINCT scan_id) AS failed_scans, max(failed_at) AS last_failed_at,
       arg_max(error, (failed_at, error)) AS last_error
FROM describe_errors WHERE full_name NOT IN (SELECT full_name FROM describe_rows)
GROUP BY 1
"""


def inventory_from_scan(describe_rows: DataFrame, scan_id: int, target_catalog: str) -> DataFrame:
    """A nine-column migration inventory mapping every object of one scan to the same names."""
    p = pivot_describe(describe_rows.where(F.col("scan_id") == F.lit(scan_id).cast("bigint")))
    return p.select(F.lit(OLD_CATALOG).alias("source_catalog"),
                    F.col("db_name").alias("source_database"), F.col("table_name").alias("source_table"),
                    F.lit(target_catalog).alias("target_catalog"),
                    F.col("db_name").alias("target_database"), F.col("table_name").alias("target_table"),
                    "table_type", "table_provider", "table_location")


def _user_columns(describe_rows: DataFrame) -> DataFrame:
    """Lines above the first blank or '#' line of each describe, once each."""
    name = F.col("col_name")
    bounds = describe_rows.groupBy("scan_id", "full_name").agg(
        F.min(F.when((name == "") | name.startswith("#"), F.col("pos"))).alias("_end"))
    rows = describe_rows.select("scan_id", "full_name", "pos", "col_name", "data_type").distinct()
    return (rows.join(bounds, ["scan_id", "full_name"])
            .where(F.col("_end").isNull() | (F.col("pos") < F.col("_end"))).drop("_end"))


def schema_snapshot(describe_rows: DataFrame) -> DataFrame:
    """Column list of every described object per scan, read from raw describe output."""
    return _user_columns(describe_rows).select("scan_id", "full_name", F.col("pos").alias("col_pos"),
                                               "col_name", "data_type")


SCHEMA_SNAPSHOT_SQL = """
WITH b AS (SELECT scan_id, full_name, min(CASE WHEN col_name = '' OR starts_with(col_name, '#') THEN pos END) AS e
           FROM describe_rows GROUP BY 1, 2)
SELECT DISTINCT d.scan_id, d.full_name, d.pos AS col_pos, d.col_name, d.data_type
FROM describe_rows d JOIN b USING (scan_id, full_name) WHERE b.e IS NULL OR d.pos < b.e
"""


def schema_drift(describe_rows: DataFrame, old_scan: int, new_scan: int) -> DataFrame:
    """Columns added, removed or retyped between two scans, for objects described in both."""
    cols = _user_columns(describe_rows.where(F.col("scan_id").isin(old_scan, new_scan)))
    first = (cols.groupBy("scan_id", "full_name", "col_name")
             .agg(F.min(F.struct("pos", "data_type")).getField("data_type").alias("data_type")))
    both = (describe_rows.where(F.col("scan_id").isin(old_scan, new_scan))
            .groupBy("full_name").agg(F.countDistinct("scan_id").alias("n")).where(F.col("n") == 2)
            .select("full_name"))
    old = first.where(F.col("scan_id") == old_scan).select("full_name", "col_name", F.col("data_type").alias("old_type"))
    new = first.where(F.col("scan_id") == new_scan).select("full_name", "col_name", F.col("data_type").alias("new_type"))
    j = old.join(new, ["full_name", "col_name"], "full").join(both, "full_name", "left_semi")
    present_old = F.col("old_type").isNotNull()
    present_new = F.col("new_type").isNotNull()
    change = (F.when(~present_old, "ADDED").when(~present_new, "REMOVED")
              .when(F.col("old_type") != F.col("new_type"), "TYPE_CHANGED"))
    return j.select("full_name", "col_name", change.alias("change"), "old_type", "new_type").where(F.col("change").isNotNull())


def resume_scan(listed_objects: DataFrame, describe_rows: DataFrame, describe_errors: DataFrame,
                scan_id: int) -> DataFrame:
    """Objects a stopped scan listed but neither described nor recorded as failed."""
    sid = F.lit(scan_id).cast("bigint")
    listed = listed_names(listed_objects.where(F.col("scan_id") == sid)).select("full_name")
    done = (describe_rows.where(F.col("scan_id") == sid).select("full_name")
            .unionByName(describe_errors.where(F.col("scan_id") == sid).select("full_name")))
    return listed.join(done, "full_name", "left_anti")


RESUME_SCAN_SQL = """
SELECT DISTINCT concat_ws('.', catalog_name, database_name, table_name) AS full_name FROM listed_objects l
WHERE NOT is_temporary AND scan_id = (SELECT max(scan_id) FROM listed_objects)
  AND concat_ws('.', catalog_name, database_name, table_name) NOT IN
      (SELECT full_name FROM describe_rows WHERE scan_id = l.scan_id
       UNION ALL SELECT full_name FROM describe_errors WHERE scan_id = l.scan_id)
"""


def _keys_sql(src: str = "m") -> str:
    return ",\n  ".join(
        f"coalesce((SELECT arg_max(d.data_type, d.pos) FROM describe_rows d WHERE d.scan_id = {src}.scan_id "
        f"AND d.full_name = {src}.full_name AND d.col_name = '{key}' AND d.pos > {src}.marker), '') AS {out}"
        for key, out in KEYS)


SCAN_CATALOG_INVENTORY_SQL = f"""
WITH sid AS (SELECT max(scan_id) AS s FROM listed_objects),
o AS (SELECT DISTINCT concat_ws('.', catalog_name, database_name, table_name) AS full_name FROM listed_objects
      WHERE NOT is_temporary AND scan_id = (SELECT s FROM sid)),
m AS (SELECT scan_id, full_name, min(CASE WHEN col_name = '{MARKER}' THEN pos END) AS marker FROM describe_rows
      WHERE scan_id = (SELECT s FROM sid) GROUP BY 1, 2),
v AS (SELECT m.full_name, {_keys_sql()} FROM m),
e AS (SELECT full_name, arg_max(error, (failed_at, error)) AS error FROM describe_errors
      WHERE scan_id = (SELECT s FROM sid) GROUP BY 1)
SELECT CASE WHEN v.full_name IS NULL THEN '' ELSE v.db_name END AS db_name,
       CASE WHEN v.full_name IS NULL THEN o.full_name ELSE v.table_name END AS table_name,
       CASE WHEN v.full_name IS NULL THEN '' ELSE v.table_type END AS table_type,
       CASE WHEN v.full_name IS NULL THEN '' ELSE v.table_location END AS table_location,
       CASE WHEN v.full_name IS NULL THEN '' ELSE v.table_provider END AS table_provider,
       CASE WHEN v.full_name IS NULL THEN e.error ELSE '' END AS error
FROM o LEFT JOIN v USING (full_name) LEFT JOIN e USING (full_name)
WHERE v.full_name IS NOT NULL OR e.full_name IS NOT NULL
"""

LATEST_SCAN_INVENTORY_SQL = f"""
WITH p AS ({PIVOT_DESCRIBE_SQL}), l AS (SELECT full_name, max(scan_id) AS s FROM p GROUP BY 1)
SELECT p.full_name, p.scan_id, p.table_type, p.table_location, p.table_provider
FROM p JOIN l ON p.full_name = l.full_name AND p.scan_id = l.s
"""

_TWO_SCANS = """ids AS (SELECT DISTINCT scan_id FROM {table}),
n AS (SELECT max(scan_id) AS s FROM ids),
o AS (SELECT coalesce(max(scan_id), (SELECT s FROM n)) AS s FROM ids WHERE scan_id < (SELECT s FROM n))"""

SCAN_CHANGES_SQL = f"""
WITH {_TWO_SCANS.format(table='listed_objects')},
l AS (SELECT DISTINCT scan_id, concat_ws('.', catalog_name, database_name, table_name) AS full_name
      FROM listed_objects WHERE NOT is_temporary),
pres AS (SELECT full_name, bool_or(scan_id = (SELECT s FROM o)) AS in_old, bool_or(scan_id = (SELECT s FROM n)) AS in_new
         FROM l WHERE scan_id = (SELECT s FROM o) OR scan_id = (SELECT s FROM n) GROUP BY 1),
p AS ({PIVOT_DESCRIBE_SQL}),
po AS (SELECT * FROM p WHERE scan_id = (SELECT s FROM o)),
pn AS (SELECT * FROM p WHERE scan_id = (SELECT s FROM n)),
c AS (SELECT pres.full_name,
        CASE WHEN in_new AND NOT in_old THEN 'ADDED' WHEN in_old AND NOT in_new THEN 'DROPPED'
             WHEN po.full_name IS NOT NULL AND pn.full_name IS NOT NULL
                  AND (po.table_type <> pn.table_type OR po.table_location <> pn.table_location
                       OR po.table_provider <> pn.table_provider) THEN 'CHANGED' END AS change
      FROM pres LEFT JOIN po ON po.full_name = pres.full_name LEFT JOIN pn ON pn.full_name = pres.full_name)
SELECT full_name, change FROM c WHERE change IS NOT NULL
"""

INVENTORY_FROM_SCAN_SQL = f"""
WITH p AS ({PIVOT_DESCRIBE_SQL})
SELECT 'hive_metastore' AS source_catalog, db_name AS source_database, table_name AS source_table,
       'main' AS target_catalog, db_name AS target_database, table_name AS target_table,
       table_type, table_provider, table_location
FROM p WHERE scan_id = (SELECT max(scan_id) FROM describe_rows)
"""

SCHEMA_DRIFT_SQL = f"""
WITH {_TWO_SCANS.format(table='describe_rows')},
b AS (SELECT scan_id, full_name, min(CASE WHEN col_name = '' OR starts_with(col_name, '#') THEN pos END) AS e
      FROM describe_rows GROUP BY 1, 2),
u AS (SELECT DISTINCT d.scan_id, d.full_name, d.pos, d.col_name, d.data_type FROM describe_rows d
      JOIN b USING (scan_id, full_name) WHERE b.e IS NULL OR d.pos < b.e),
f AS (SELECT scan_id, full_name, col_name, arg_min(data_type, pos) AS data_type FROM u GROUP BY 1, 2, 3),
bothscans AS (SELECT full_name FROM describe_rows WHERE scan_id = (SELECT s FROM o) OR scan_id = (SELECT s FROM n)
              GROUP BY 1 HAVING count(DISTINCT scan_id) = 2),
fo AS (SELECT * FROM f WHERE scan_id = (SELECT s FROM o)),
fn AS (SELECT * FROM f WHERE scan_id = (SELECT s FROM n)),
j AS (SELECT coalesce(fo.full_name, fn.full_name) AS full_name, coalesce(fo.col_name, fn.col_name) AS col_name,
        CASE WHEN fo.col_name IS NULL THEN 'ADDED' WHEN fn.col_name IS NULL THEN 'REMOVED'
             WHEN fo.data_type <> fn.data_type THEN 'TYPE_CHANGED' END AS change,
        fo.data_type AS old_type, fn.data_type AS new_type
      FROM fo FULL JOIN fn ON fo.full_name = fn.full_name AND fo.col_name = fn.col_name)
SELECT * FROM j WHERE change IS NOT NULL AND full_name IN (SELECT full_name FROM bothscans)
"""
