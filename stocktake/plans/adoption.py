"""What adopting external tables in place would do, from the inventory and file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.names import trim
from stocktake.functions.paths import directory_part, is_data_file
from stocktake.operators.storage import PARTITION_DIRS, data_files, discover_partitions
from stocktake.plans.actions import plan_external
from stocktake.session import cut_lineage
from stocktake.sources.files import READERS, list_files, open_files


def adoption_plan(inventory: DataFrame, files: DataFrame, dry_run: bool = True) -> DataFrame:
    """Per external table registered in place: the statement, its partition count and data files.

    The partitions themselves are ``discover_partitions`` rows; they are not
    gathered into one value per location, which a hot location could make
    arbitrarily large.

    ``status`` is what a dry run reports: ``READY`` when the location holds
    data files, ``EMPTY`` when adopting it would give an empty table.
    """
    plan = plan_external(inventory, dry_run=dry_run).where(F.col("action").isin("ADOPT", "CHECK"))
    parts = (discover_partitions(files).groupBy(F.col("location").alias("table_location"))
             .agg(F.count(F.lit(1)).alias("partitions")))
    counts = (data_files(files).groupBy(F.col("location").alias("table_location"))
              .agg(F.count(F.lit(1)).alias("data_files"), F.sum("size_bytes").alias("data_bytes")))
    fmt = F.lower(F.coalesce(F.nullif(trim("table_provider"), F.lit("")), F.lit("parquet")))
    command = F.concat(F.lit("CREATE TABLE "), F.col("target_table"), F.lit(" USING "), fmt,
                       F.lit(" LOCATION '"), F.replace(F.col("table_location"), F.lit("'"), F.lit("\\'")), F.lit("'"))
    j = plan.join(counts, "table_location", "left").join(parts, "table_location", "left")
    files_n = F.coalesce("data_files", F.lit(0)).cast("bigint")
    return j.select("source_table", "target_table", "table_location", "table_provider", "action",
                    command.alias("command"), files_n.alias("data_files"),
                    F.coalesce("data_bytes", F.lit(0)).cast("bigint").alias("data_bytes"),
                    F.coalesce("partitions", F.lit(0)).cast("bigint").alias("partitions"),
                    F.when(files_n > 0, "READY").otherwise("EMPTY").alias("status"))


def location_readiness(locations: DataFrame, mount: str | None = None) -> DataFrame:
    """What adopting each ``location`` as its ``provider`` would meet: ``status`` and ``partitions``.

    Every data file is opened.  ``status`` is the first that applies:
    ``NO_FILES``; ``UNREADABLE`` if a file isn't of the provider's format, or no
    format is known for it; ``CONFLICT`` if the folders below the location aren't
    ``key=value`` with the same keys in the same order everywhere; else ``READY``.
    """
    provider = F.lower("provider")
    reader = F.coalesce(*(F.when(provider == name, reader) for name, reader in READERS.items()), F.lit("none"))
    asked = locations.select("location", reader.alias("reader")).distinct()
    files = cut_lineage(list_files(asked, mount).where((F.col("bytes") > 0) & is_data_file(F.col("relative_path"))))
    opened = open_files(files.join(asked.where("reader != 'none'"), "location").select("location", "relative_path", "reader"), mount)
    folder = directory_part(F.col("relative_path"))
    keys = F.when((folder == "") | folder.rlike(PARTITION_DIRS), F.regexp_replace(folder, "=[^/]*", ""))
    found = opened.groupBy("location", "reader").agg(
        F.bool_and("opens").alias("opens"), F.count(F.when(keys.isNull(), 1)).alias("strange"),
        (F.min(keys) == F.max(keys)).alias("alike"), F.array_sort(F.collect_set(F.nullif(folder, F.lit("")))).alias("folders"))
    present = files.select("location").distinct().withColumn("has_files", F.lit(True))
    status = (F.when(F.col("has_files").isNull(), "NO_FILES").when(~F.coalesce("opens", F.lit(False)), "UNREADABLE")
              .when((F.col("strange") > 0) | ~F.col("alike"), "CONFLICT").otherwise("READY"))
    none = F.array().cast("array<string>")
    return (locations.select("location", "provider", reader.alias("reader")).distinct()
            .join(present, "location", "left").join(found, ["location", "reader"], "left")
            .select("location", "provider", status.alias("status"), F.when(status == "READY", F.col("folders")).otherwise(none).alias("partitions")))


def adoption_readiness(inventory: DataFrame, mount: str | None = None) -> DataFrame:
    """``location_readiness`` of each external inventory row, from the files themselves; nothing is registered."""
    rows = plan_external(inventory)
    ready = location_readiness(rows.select(F.col("table_location").alias("location"), F.col("table_provider").alias("provider")), mount)
    return (rows.join(ready, rows["table_location"].eqNullSafe(ready["location"]) & rows["table_provider"].eqNullSafe(ready["provider"]))
            .select("source_table", "target_table", "table_location", "table_provider", "status", "partitions"))
