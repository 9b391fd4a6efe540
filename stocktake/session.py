"""Session helpers shared by jobs, command-line use and tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# By default Spark lists a table's folders with up to 10,000 tasks, which take longer to start than to list.
LISTING_TASKS = ("spark.sql.sources.parallelPartitionDiscovery.parallelism", "200")
# Spark counts 4 MB for opening a file, so a task would get only some of many small ones.
OPENING_BYTES = ("spark.sql.files.openCostInBytes", "65536")

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    LISTING_TASKS[0]: LISTING_TASKS[1],
    OPENING_BYTES[0]: OPENING_BYTES[1],
}


def build_session(master: str | None = None, app: str = "stocktake",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    ``master`` and ``shuffle_partitions`` are left to the environment (for
    example ``spark-submit``) unless given; local test runs pass both.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    merged = dict(DEFAULT_CONF)
    if shuffle_partitions:
        merged["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    merged.update(conf or {})
    for key, value in merged.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def list_with_fewer_tasks(spark: SparkSession) -> None:
    """Give a session that ``build_session`` didn't make its settings for tables of very many partitions."""
    spark.conf.set(*LISTING_TASKS)
    spark.conf.set(*OPENING_BYTES)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered with the SparkContext.

    ``spark.checkpoint.dir`` names it.  Without that setting it lies in the
    warehouse folder, which all executors share as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    Iterative jobs (graph rounds) call this every round so that plans stay
    small and a lost executor only recomputes the latest round.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder, for job state and results."""
    import uuid
    folder = ensure_checkpoint_dir(spark)
    return f"{folder.rstrip('/')}/stocktake-{name}-{uuid.uuid4().hex}"
