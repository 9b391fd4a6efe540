"""Read the catalog tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocktake.sources.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with its declared schema.

    Declaring the schema skips footer inference and pins the column types,
    so a job sees the same columns whatever wrote the files.
    """
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def register_views(spark: SparkSession, base: str, names=None) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names or TABLES:
        read_table(spark, base, name).createOrReplaceTempView(name)
