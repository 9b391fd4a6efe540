"""Declared schemas of every table the jobs read or write."""

from pyspark.sql import types as T

S = T.StringType()
INVENTORY_COLUMNS = [
    "source_catalog", "source_database", "source_table",
    "target_catalog", "target_database", "target_table",
    "table_type", "table_provider", "table_location",
]
LOG_COLUMNS = [
    "source_table", "target_table", "table_location", "table_type",
    "table_provider", "command", "status", "description",
    "dry_run", "batch_id", "execution_time",
]
SCAN_INVENTORY_COLUMNS = [
    "db_name", "table_name", "table_type", "table_location", "table_provider", "error",
]


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


INVENTORY = _struct([(c, S) for c in INVENTORY_COLUMNS])

MIGRATION_LOG = _struct([
    ("source_table", S), ("target_table", S), ("table_location", S),
    ("table_type", S), ("table_provider", S), ("command", S), ("status", S),
    ("description", S), ("dry_run", T.BooleanType()), ("batch_id", T.LongType()),
    ("execution_time", T.TimestampNTZType()),
])

SCAN_INVENTORY = _struct([(c, S) for c in SCAN_INVENTORY_COLUMNS])

LISTED_OBJECTS = _struct([
    ("scan_id", T.LongType()), ("catalog_name", S), ("database_name", S),
    ("table_name", S), ("is_temporary", T.BooleanType()),
    ("listed_at", T.TimestampNTZType()),
])

DESCRIBE_ROWS = _struct([
    ("scan_id", T.LongType()), ("full_name", S), ("pos", T.IntegerType()),
    ("col_name", S), ("data_type", S), ("comment", S),
])

DESCRIBE_ERRORS = _struct([
    ("scan_id", T.LongType()), ("full_name", S), ("error", S),
    ("failed_at", T.TimestampNTZType()),
])

OBJECT_DDL = _struct([
    ("full_name", S), ("namespace", S), ("kind", S), ("ddl", S),
    ("captured_at", T.TimestampNTZType()),
])

SYNC_RESULTS = _struct([
    ("source_table", S), ("target_table", S), ("status_code", S),
    ("description", S), ("responded_at", T.TimestampNTZType()),
])

LOCATION_FILES = _struct([
    ("location", S), ("file_path", S), ("size_bytes", T.LongType()),
    ("modified_at", T.TimestampNTZType()),
])

TABLES = {
    "table_mappings": INVENTORY,
    "migration_log": MIGRATION_LOG,
    "listed_objects": LISTED_OBJECTS,
    "describe_rows": DESCRIBE_ROWS,
    "describe_errors": DESCRIBE_ERRORS,
    "object_ddl": OBJECT_DDL,
    "sync_results": SYNC_RESULTS,
    "location_files": LOCATION_FILES,
}
