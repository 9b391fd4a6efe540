"""Run a migration: check, plan, carry out, log, compact.

Planning is DataFrame work over the whole inventory.  Carrying out a plan
issues one catalog command per object from the Spark driver (re-register a
location, copy a table, create a view); the data a copy moves is a
distributed ``INSERT ... SELECT``.  Every attempt becomes one log row, and
each phase appends its rows to the log in a single write.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.functions.names import join_normalised, join_parts, quoted_name
from stocktake.functions.routes import is_external, is_view
from stocktake.operators import audit, ddl, lineage, routing
from stocktake.operators.tables import (adopt_external_table, append_log, clone_table, compact_table,
                                        drop_registration, ensure_log_table, literal, restore_compaction)
from stocktake.plans.actions import (dry_run_log_rows, log_rows, plan_external, plan_managed,
                                     with_log_columns)
from stocktake.plans.targets import SessionNames, create_target_databases, session_definition
from stocktake.session import cut_lineage
from stocktake.sources.catalog_scan import RowSink
from stocktake.sources.inventory import load_inventory
from stocktake.sources.schemas import LOG_COLUMNS, MIGRATION_LOG

def _error_text(exc: Exception) -> str:
    return str(exc).strip() or type(exc).__name__


def check_run(inventory: DataFrame, owner: str) -> None:
    """Abort before any write on a blank owner or any invalid target catalog."""
    if owner is None or not owner.strip():
        raise ValueError("a table owner must be given")
    bad = routing.invalid_targets(inventory)
    if not bad.isEmpty():
        raise ValueError("inventory has invalid target catalogs, for example "
                         + ", ".join(f"{r.source_database}.{r.source_table} -> {r.target_catalog!r}" for r in bad.take(3)))


def migration_plan(inventory: DataFrame, object_ddl: DataFrame, cloneable=("delta",), name=quoted_name) -> DataFrame:
    """Every inventory row of a real run with its route, action, command, target and view level.

    ``name`` spells the names in view commands from catalog, database and table.
    """
    null = F.lit(None).cast("string")
    tables = inventory.where(~F.coalesce(is_view(), F.lit(False)))  # a view is created, wherever its row says it lies
    ext = plan_external(tables, dry_run=False)
    hive_ddl = ddl.retarget_table_ddl(object_ddl, inventory).select(
        "source_table", "target_table", F.col("ddl").alias("recreate_ddl"))
    ext = (ext.join(hive_ddl, ["source_table", "target_table"], "left")
           .withColumn("command", F.when(F.col("action") == "RECREATE", F.col("recreate_ddl"))
                       .otherwise(F.concat(F.lit("SYNC TABLE "), F.col("target_table"), F.lit(" FROM "),
                                           F.col("source_table"))))
           .select("source_table", "target_table", "table_location", "table_type", "table_provider",
                   F.lit("EXTERNAL").alias("route"), "action", "command", null.alias("status"),
                   null.alias("description"), F.lit(None).cast("int").alias("level")))
    man = plan_managed(tables, cloneable)
    man = man.select("source_table", "target_table", "table_location", "table_type", "table_provider",
                     F.lit("MANAGED").alias("route"), "action",
                     F.when(F.col("action") == "CLONE",
                            F.concat(F.lit("CREATE TABLE "), F.col("target_table"), F.lit(" LIKE "),
                                     F.col("source_table"), F.lit("; INSERT INTO "), F.col("target_table"),
                                     F.lit(" SELECT * FROM "), F.col("source_table"))).otherwise(F.lit("")).alias("command"),
                     "status", "description", F.lit(None).cast("int").alias("level"))
    views = lineage.inventory_views(inventory)
    text = ddl.ViewText(object_ddl)
    edges = cut_lineage(ddl.view_dependencies(object_ddl, text))
    levels = lineage.view_levels(views, edges)
    pv = ddl.keep_column_lists(ddl.plan_views(object_ddl, inventory, text, name), object_ddl, text)
    pv = pv.withColumn("key", F.lower(drop_catalog("source_table")))
    view_rows = (inventory.where(is_view())
                 .select(join_parts("source_catalog", "source_database", "source_table").alias("source_table"),
                         join_parts("target_catalog", "target_database", "target_table").alias("target_table"),
                         "table_location", "table_type", "table_provider",
                         join_normalised("source_database", "source_table").alias("key")))
    vj = (view_rows.join(pv.select("key", F.col("action").alias("pv_action"), F.col("command").alias("pv_command"),
                                   F.col("status").alias("pv_status"), F.col("description").alias("pv_description")),
                         "key", "left")
          .join(levels.withColumnRenamed("view_name", "key"), "key", "left"))
    v_action = (F.when(F.col("pv_action").isNull(), "ERROR")
                .when(F.col("level").isNull() & (F.col("pv_action") == "VIEW"), "BLOCKED")
                .otherwise(F.col("pv_action")))
    v_desc = (F.when(F.col("pv_action").isNull(), F.lit("No definition captured"))
              .when(F.col("level").isNull() & (F.col("pv_action") == "VIEW"), F.lit("Circular dependency"))
              .otherwise(F.col("pv_description")))
    vw = vj.select("source_table", "target_table", "table_location", "table_type", "table_provider",
                   F.lit("VIEW").alias("route"), v_action.alias("action"), F.coalesce("pv_command", F.lit("")).alias("command"),
                   F.when(v_action.isin("ERROR", "BLOCKED", "REJECT"), F.lit("ERROR")).alias("status"),
                   v_desc.alias("description"), F.col("level").cast("int"))
    skipped = routing.unrouted_rows(inventory).select(
        join_parts("source_catalog", "source_database", "source_table").alias("source_table"),
        join_parts("target_catalog", "target_database", "target_table").alias("target_table"),
        "table_location", "table_type", "table_provider", F.lit("UNROUTED").alias("route"),
        F.lit("SKIPPED").alias("action"), F.lit("").alias("command"), F.lit("SKIPPED").alias("status"),
        F.concat(F.lit("No route: "), F.col("reason")).alias("description"), F.lit(None).cast("int").alias("level"))
    return ext.unionByName(man).unionByName(vw).unionByName(skipped)


def skip_logged(inventory: DataFrame, log: DataFrame, batch_id: int) -> DataFrame:
    """Inventory rows whose (source, target) pair ``batch_id`` has not logged yet."""
    done = (log.where(F.col("batch_id") == F.lit(batch_id).cast("bigint"))
            .select(F.col("source_table").alias("_s"), F.col("target_table").alias("_t")).distinct())
    named = inventory.withColumn("_s", join_parts("source_catalog", "source_database", "source_table")) \
                     .withColumn("_t", join_parts("target_catalog", "target_database", "target_table"))
    return named.join(done, ["_s", "_t"], "left_anti").drop("_s", "_t")


def drop_catalog(c: str):
    return F.regexp_replace(F.col(c), r"^[^.]*\.", "")


OUTCOME_SCHEMA = ("source_table string, target_table string, table_location string, table_type string, "
                  "table_provider string, command string, status string, description string")


def _run_commands(spark: SparkSession, plan: DataFrame, action: str, run, parallel: int = 1) -> DataFrame:
    """Carry out the plan rows of one action in plan order; returns one outcome row per attempt.

    Up to ``parallel`` commands run at once, each with its own Spark jobs; a
    view level starts when the one below it is done.  Outcomes are written out
    in bounded chunks, so a run over a very large inventory never holds all of
    them on the driver.
    """
    out = RowSink(spark, OUTCOME_SCHEMA, "outcomes-" + action.lower())

    def attempt(r) -> tuple:
        command = r.command
        try:
            *own, status, description = run(r)
            command = own[0] if own else command
        except Exception as exc:
            status, description = "ERROR", _error_text(exc)
        return (r.source_table, r.target_table, r.table_location, r.table_type, r.table_provider,
                command, status, description)

    running, level = set(), None

    def finish(most_left: int) -> None:
        nonlocal running
        while len(running) > most_left:
            done, running = wait(running, return_when=FIRST_COMPLETED)
            for future in done:
                out.add(future.result())

    ordered = plan.where(F.col("action") == action).orderBy(F.col("level").asc_nulls_last(), "source_table")
    with ThreadPoolExecutor(parallel) as pool:
        for r in ordered.toLocalIterator():
            finish(0 if r.level != level else parallel - 1)
            level = r.level
            running.add(pool.submit(attempt, r))
        finish(0)
    return out.frame()


def _outcome_rows(spark, outcomes: DataFrame, dry_run, batch_id, execution_time) -> DataFrame:
    return with_log_columns(outcomes, dry_run, batch_id, execution_time)


DEFINITIONS = "full_name string, namespace string, kind string, ddl string, captured_at timestamp_ntz"


def capture_definitions(spark: SparkSession, inventory: DataFrame, captured_at) -> DataFrame:
    """The catalog's own definition of every view and Hive-format external table of ``inventory``.

    An object that the catalog cannot describe has no row, so that its plan row
    says that no definition was captured.
    """
    view = F.coalesce(is_view(), F.lit(False))
    name = F.when(view, join_normalised("source_catalog", "source_database", "source_table")).otherwise(
        join_parts("source_catalog", "source_database", "source_table"))
    wanted = (inventory.where(view | (is_external() & (F.col("table_provider") == "hive")))
              .select(name.alias("full_name"), F.trim("source_database").alias("namespace"),
                      F.when(view, "VIEW").otherwise("TABLE").alias("kind")).distinct())
    found, names = RowSink(spark, DEFINITIONS, "definitions"), SessionNames(spark)
    for r in wanted.toLocalIterator():
        form = "" if r.kind == "VIEW" else " AS SERDE"
        try:
            text = spark.sql(f"SHOW CREATE TABLE {names.of(r.full_name)}{form}").first()[0]
        except AnalysisException:
            continue
        found.add((r.full_name, r.namespace, r.kind, text, captured_at))
    return found.frame()


def migrate(spark: SparkSession, inventory_query: str, owner: str, log_table: str, dry_run: bool = True, *,
            replies: DataFrame | None = None, object_ddl: DataFrame | None = None, execution_time=None,
            cloneable=("delta",), batch_id: int | None = None, resume: bool = False,
            compact: bool = True, with_owners: bool = False, mount: str | None = None, parallel: int = 8):
    """Migrate the inventory returned by ``inventory_query``; returns the batch's log rows.

    A dry run covers external tables only and changes no table but the log.
    ``replies`` are the target catalog's answers to adopt statements, keyed by
    source and target name; without them each location is checked or
    registered directly.  ``object_ddl`` holds captured definitions for
    re-creating Hive tables and views; without it they are read from the catalog.
    Locations lie below ``mount``, if given.  Up to ``parallel`` objects are
    moved at once.  Target catalogs that the session doesn't know are stood for
    by databases of its own one (``plans.targets``).
    """
    inventory = cut_lineage(load_inventory(spark, inventory_query))
    check_run(inventory, owner)
    ensure_log_table(spark, log_table)
    restore_compaction(spark, log_table)
    if batch_id is None:
        if resume:
            raise ValueError("resuming a run needs its batch_id")
        batch_id = audit.next_batch_id(spark.table(log_table)).first()[0]
    elif resume:
        inventory = cut_lineage(skip_logged(inventory, spark.table(log_table), batch_id))
    execution_time = execution_time or _dt.datetime.now()
    names = SessionNames(spark)

    def location(r) -> str:
        return f"{mount}/{r.table_location}" if mount else r.table_location


    if dry_run:
        if replies is not None:
            rows = dry_run_log_rows(inventory, replies, batch_id, execution_time)
        else:
            plan = plan_external(inventory, dry_run=True).withColumn("level", F.lit(None).cast("int"))
            plan = plan.withColumn("command", F.lit(""))
            checked = _run_commands(spark, plan, "CHECK", lambda r: adopt_external_table(
                spark, None, names.of(r.target_table), location(r), r.table_provider, dry_run=True), parallel)
            noted = with_log_columns(plan.where(F.col("action") == "NONE")
                                     .withColumn("status", F.lit("")).withColumn("description", F.lit("")),
                                     True, batch_id, execution_time)
            rows = _outcome_rows(spark, checked, True, batch_id, execution_time).unionByName(noted)
        append_log(rows, log_table)
    else:
        ddl_rows = object_ddl if object_ddl is not None else capture_definitions(spark, inventory, execution_time)
        plan = cut_lineage(migration_plan(inventory, ddl_rows, cloneable, names.column))
        create_target_databases(spark, inventory)
        hive = spark.conf.get("spark.sql.catalogImplementation") == "hive"
        # External phase.
        external = None
        if replies is not None:
            adopted = log_rows(inventory, replies, batch_id, execution_time)
        else:
            def adopt(r):
                status, _ = adopt_external_table(spark, names.of(r.source_table), names.of(r.target_table), location(r),
                                                 r.table_provider, dry_run=False)
                return (f"CREATE TABLE {r.target_table} LIKE {r.source_table} LOCATION {literal(r.table_location)}",
                        status, f"Table {r.target_table} created")

            external = _run_commands(spark, plan, "ADOPT", adopt, parallel)
            adopted = None

        def recreate(r):
            if r.command is None:
                raise ValueError("No definition captured for " + r.source_table)
            target = names.of(r.target_table)
            command = session_definition(r.command, target, hive, mount)
            drop_registration(spark, target)
            spark.sql(command)
            return command, "SUCCESS", f"Table {r.target_table} created"

        recreated = _run_commands(spark, plan, "RECREATE", recreate, parallel)
        external = recreated if external is None else external.unionByName(recreated)
        ext_rows = _outcome_rows(spark, external, False, batch_id, execution_time)
        if adopted is not None:
            ext_rows = ext_rows.unionByName(adopted)
        append_log(ext_rows, log_table)
        # Managed phase.

        def clone(r):
            clone_table(spark, names.of(r.source_table), names.of(r.target_table))
            return "SUCCESS", f"Table {r.target_table} created"

        managed = _run_commands(spark, plan, "CLONE", clone, parallel)
        rejected = with_log_columns(plan.where((F.col("route") == "MANAGED") & (F.col("action") == "REJECT")),
                                    False, batch_id, execution_time)
        append_log(_outcome_rows(spark, managed, False, batch_id, execution_time).unionByName(rejected), log_table)
        # View phase, in level order; views that cannot be ordered or planned are logged as errors.

        def create_view(r):
            spark.sql(r.command)
            return "SUCCESS", f"View {r.target_table} created"

        created = _run_commands(spark, plan, "VIEW", create_view, parallel)
        failed_views = with_log_columns(plan.where((F.col("route") == "VIEW") & (F.col("action") != "VIEW")),
                                        False, batch_id, execution_time)
        skipped = with_log_columns(plan.where(F.col("route") == "UNROUTED"), False, batch_id, execution_time)
        append_log(_outcome_rows(spark, created, False, batch_id, execution_time)
                   .unionByName(failed_views).unionByName(skipped), log_table)
    if compact:
        compact_table(spark, log_table)
    report = audit.batch_report(spark.table(log_table), batch_id).select(*LOG_COLUMNS)
    if with_owners:
        return report, audit.ownership_worklist(spark.table(log_table), batch_id, owner)
    return report
