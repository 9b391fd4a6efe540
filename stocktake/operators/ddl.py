"""Jobs over captured definition text of views and Hive-format tables.

Definitions are read as token tables (see ``stocktake.functions.sql_text``):
the body of a view starts at its first top-level AS; relations it reads are
the names after FROM, JOIN or a FROM-clause comma, outside literals and
comments, with bare names resolved in the view's namespace unless a CTE of
that name is in scope.  Rewriting a view replaces exactly those name tokens
and leaves every other character alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.functions import routes
from stocktake.functions.names import drop_first_part, join_parts, quoted_name, trim, trim_lower
from pyspark import StorageLevel
from stocktake.functions.sql_text import (annotate, cte_definitions, name_parts, reference_tokens,
                                          shadowed_by_cte, significant, tokenize)

KEYS = ["full_name"]


def current_definitions(object_ddl: DataFrame, kind: str = "VIEW") -> DataFrame:
    """The latest captured text per object of one kind (ties: greatest text)."""
    pick = F.max(F.struct("captured_at", "ddl", "namespace")).alias("c")
    return (object_ddl.where(F.col("kind") == kind).groupBy("full_name").agg(pick)
            .select("full_name", F.col("c.namespace").alias("namespace"), F.col("c.ddl").alias("ddl")))


class ViewText:
    """Token tables of the current view definitions, built once and shared by the jobs.

    ``tokens`` has every token with depth and body position; ``sig`` the
    significant ones with scope and clause context; ``refs`` the relation
    references of each body as ``key`` = 'db.name'.  The token tables are
    cached: several jobs read them, and a lost block is rebuilt from one
    read of the definitions.
    """

    def __init__(self, object_ddl: DataFrame):
        self.views = current_definitions(object_ddl)
        self.tokens = annotate(tokenize(self.views, "ddl", KEYS), KEYS).persist(StorageLevel.MEMORY_AND_DISK)
        self.sig = significant(self.tokens, KEYS).persist(StorageLevel.MEMORY_AND_DISK)
        self.refs = _references(self.views, self.sig)


def view_text(object_ddl: DataFrame, text: ViewText | None = None) -> ViewText:
    return text if text is not None else ViewText(object_ddl)


def normalize_view_ddl(object_ddl: DataFrame, text: ViewText | None = None) -> DataFrame:
    """``CREATE VIEW db.view`` followed by the body, whatever header the catalog wrote."""
    text = view_text(object_ddl, text)
    offs = text.tokens.groupBy(*KEYS).agg(F.min("body_off").alias("body_off"))
    j = text.views.join(offs, KEYS, "left")
    view_name = drop_first_part("full_name")
    body = F.substr(F.col("ddl"), F.col("body_off") + 1)
    ddl = F.when(F.col("body_off").isNotNull(), F.concat(F.lit("CREATE VIEW "), view_name, F.lit(" "), body))
    return j.select("full_name", view_name.alias("view_name"), ddl.alias("ddl"))


def _references(views: DataFrame, s: DataFrame) -> DataFrame:
    """Relation references of each body: (full_name, pos, tok, trail, ref_db, ref_name, key)."""
    parts = name_parts(F.col("tok"))
    refs = (reference_tokens(s).withColumn("parts", parts)
            .withColumn("nparts", F.size("parts"))
            .withColumn("ref_key", F.lower(F.element_at("parts", -1))))
    shadow = shadowed_by_cte(refs.where(F.col("nparts") == 1), cte_definitions(s, KEYS), KEYS)
    live = refs.join(shadow, [*KEYS, "pos"], "left_anti").join(views.select(*KEYS, "namespace"), KEYS)
    db = F.when(F.col("nparts") >= 2, F.lower(F.element_at("parts", -2))).otherwise(F.lower("namespace"))
    return live.select(*KEYS, "pos", "tok", "trail", db.alias("ref_db"), F.col("ref_key").alias("ref_name"),
                       F.concat_ws(".", db, F.col("ref_key")).alias("key"))


def view_dependencies(object_ddl: DataFrame, text: ViewText | None = None) -> DataFrame:
    """Edges of the view graph: each view and the database-qualified relations it reads."""
    text = view_text(object_ddl, text)
    view_name = F.lower(drop_first_part("full_name"))
    return (text.refs.select(view_name.alias("view_name"), F.col("key").alias("dependency"))
            .where(F.col("dependency") != F.col("view_name")).distinct())


def target_lookup(inventory: DataFrame, view_only: bool = False, with_catalog: bool = False) -> DataFrame:
    """Inventory targets by normalised source name, the least trimmed target triple per name.

    The key is 'db.name' (or 'catalog.db.name' with ``with_catalog``), each part
    trimmed and lower-cased.
    """
    inv = inventory.where(routes.is_view()) if view_only else inventory
    parts = ["source_catalog", "source_database", "source_table"] if with_catalog else ["source_database", "source_table"]
    key = F.concat_ws(".", *[F.coalesce(trim_lower(p), F.lit("")) for p in parts])
    triple = F.struct(trim("target_catalog").alias("tc"), trim("target_database").alias("td"),
                      trim("target_table").alias("tt"))
    return inv.groupBy(key.alias("key")).agg(F.min(triple).alias("target"))


def _target_name(name=quoted_name):
    return name(*(F.coalesce(F.col("target").getField(part), F.lit("")) for part in ("tc", "td", "tt")))


def rewrite_view_refs(object_ddl: DataFrame, inventory: DataFrame, text: ViewText | None = None) -> DataFrame:
    """Point every relation a view names, itself included, at its target in the new catalog.

    The result is the normalised definition (``CREATE VIEW`` name, then the
    body) with name tokens replaced: a relation with an inventory row goes to
    that row's target, any other to the view's own target catalog under its
    database and name.  Every other character is kept.
    """
    return _rewritten(object_ddl, inventory, text, quoted_name).select("full_name", "ddl")


def _rewritten(object_ddl: DataFrame, inventory: DataFrame, text: ViewText | None, name) -> DataFrame:
    """``rewrite_view_refs`` with names spelled by ``name``, and the catalog each view moves to."""
    text = view_text(object_ddl, text)
    lookup = target_lookup(inventory)
    own = (text.views.select("full_name", F.lower(drop_first_part("full_name")).alias("key"))
           .join(lookup, "key")
           .select("full_name", F.col("target.tc").alias("view_catalog"), _target_name(name).alias("own_name")))
    mapped = _target_name(name)
    fallback = name(F.coalesce(F.col("view_catalog"), F.lit("")), F.col("ref_db"), F.col("ref_name"))
    repl = (text.refs.join(lookup, "key", "left").join(own.select("full_name", "view_catalog"), KEYS)
            .select(*KEYS, "pos", F.concat(F.when(F.col("target").isNotNull(), mapped).otherwise(fallback),
                                           F.col("trail")).alias("new_full")))
    body = (text.tokens.where(F.col("body_pos").isNotNull() & (F.col("pos") >= F.col("body_pos")))
            .select(*KEYS, "pos", "full").join(own.select("full_name"), KEYS, "left_semi")
            .join(repl, [*KEYS, "pos"], "left"))
    rebuilt = (body.groupBy(*KEYS)
               .agg(F.array_sort(F.collect_list(F.struct("pos", F.coalesce("new_full", "full").alias("t")))).alias("ts"))
               .select(*KEYS, F.array_join(F.transform("ts", lambda x: x.getField("t")), "").alias("body")))
    return (rebuilt.join(own, KEYS)
            .select(*KEYS, F.concat(F.lit("CREATE VIEW "), F.col("own_name"), F.lit(" "), F.col("body")).alias("ddl"), "view_catalog"))


def plan_views(object_ddl: DataFrame, inventory: DataFrame, text: ViewText | None = None, name=quoted_name) -> DataFrame:
    """A create-or-replace command per view, rejected unless it lands in the view's target catalog.

    ``name`` spells the names in commands from catalog, database and table.
    """
    rewritten = _rewritten(object_ddl, inventory, text, name)
    rows = target_lookup(inventory, view_only=True, with_catalog=True)
    j = rewritten.join(rows, F.lower(rewritten["full_name"]) == rows["key"])
    command = F.regexp_replace("ddl", r"^CREATE VIEW", "CREATE OR REPLACE VIEW")
    tc = F.col("target.tc")
    ok = F.coalesce(F.col("view_catalog") == tc, F.lit(False)) & command.isNotNull()
    target = F.concat_ws(".", F.coalesce(tc, F.lit("")), F.coalesce(F.col("target.td"), F.lit("")),
                         F.coalesce(F.col("target.tt"), F.lit("")))
    null = F.lit(None).cast("string")
    return j.select(F.col("full_name").alias("source_table"), target.alias("target_table"),
                    F.when(ok, "VIEW").otherwise("REJECT").alias("action"),
                    F.when(ok, command).otherwise(F.lit("")).alias("command"),
                    F.when(ok, null).otherwise(F.lit("ERROR")).alias("status"),
                    F.when(ok, null).otherwise(F.lit("DDL malformatted.")).alias("description"))


def view_column_lists(object_ddl: DataFrame, text: ViewText | None = None) -> DataFrame:
    """Column names and comments from each view header's column list, so aliases survive."""
    s = view_text(object_ddl, text).sig
    head = s.where(F.col("body_pos").isNull() | (F.col("pos") < F.col("body_pos")))
    named = ((F.col("prev_sig") == "VIEW") & ~((F.col("up") == "IF") & (F.col("next_sig") == "NOT"))) | (
        (F.col("prev_sig") == "EXISTS") & (F.col("prev_sig_2") == "NOT"))
    name_tok = (head.where((F.col("kind") == "name") & named)
                .groupBy(*KEYS).agg(F.min("sidx").alias("name_sidx")))
    # The list must follow the view name directly (only whitespace between them).
    lists = (head.join(name_tok, KEYS)
             .where((F.col("sidx") == F.col("name_sidx") + 1) & (F.col("tok") == "(") & (F.col("depth") == 0))
             .select(*KEYS, F.col("pos").alias("list_open")))
    items = head.join(lists, KEYS).where((F.col("scope_open") == F.col("list_open")) & (F.col("inner_depth") == 1)
                                         & (F.col("pos") > F.col("list_open")) & (F.col("tok") != ")"))
    w = Window.partitionBy(*KEYS).orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    items = items.withColumn("col_pos", F.coalesce(F.sum(F.when(F.col("tok") == ",", 1).otherwise(0)).over(w), F.lit(0)))
    comment = F.when((F.col("kind") == "str") & (F.col("prev_sig") == "COMMENT"),
                     F.expr("substring(tok, 2, length(tok) - 2)"))
    word = F.when(F.col("kind") == "name", F.struct("pos", F.element_at(name_parts(F.col("tok")), 1).alias("n")))
    return (items.where(F.col("tok") != ",").groupBy(*KEYS, "col_pos")
            .agg(F.min(word).getField("n").alias("col_name"), F.min(F.when(comment.isNotNull(), F.struct("pos", comment.alias("c")))).getField("c").alias("col_comment"))
            .where(F.col("col_name").isNotNull())
            .select(*KEYS, F.col("col_pos").cast("int").alias("col_pos"), "col_name", "col_comment"))


def keep_column_lists(commands: DataFrame, object_ddl: DataFrame, text: ViewText | None = None) -> DataFrame:
    """``plan_views`` rows whose commands name the view's columns, with their comments, as its header did."""
    item = F.concat(F.lit("`"), F.replace("col_name", F.lit("`"), F.lit("``")), F.lit("`"),
                    F.coalesce(F.concat(F.lit(" COMMENT '"), F.regexp_replace("col_comment", r"(?<!\\)'", r"\\'"),
                                        F.lit("'")), F.lit("")))
    lists = (view_column_lists(object_ddl, text).groupBy(F.col("full_name").alias("source_table"))
             .agg(F.array_sort(F.collect_list(F.struct("col_pos", item.alias("item")))).alias("items"))
             .select("source_table", F.array_join("items.item", ", ").alias("columns")))
    header = F.regexp_extract("command", r"^CREATE OR REPLACE VIEW (?:`(?:[^`]|``)*`|[^`\s])+ ", 0)
    named = F.concat(header, F.lit("("), F.col("columns"), F.lit(") "), F.substr("command", F.length(header) + 1))
    return (commands.join(lists, "source_table", "left")
            .withColumn("command", F.when(F.col("columns").isNotNull() & (header != ""), named).otherwise(F.col("command")))
            .drop("columns"))


def retarget_table_ddl(object_ddl: DataFrame, inventory: DataFrame) -> DataFrame:
    """Point each Hive-format external table's definition at its target name, keeping the rest."""
    tables = current_definitions(object_ddl, "TABLE")
    hive = (inventory.where(routes.is_external() & (F.col("table_provider") == "hive"))
            .select(join_parts("source_catalog", "source_database", "source_table").alias("full_name"),
                    join_parts("target_catalog", "target_database", "target_table").alias("target_table"))
            .distinct())
    j = hive.join(tables, KEYS)
    ddl = F.col("ddl")
    ok = (ddl.startswith("CREATE TABLE ") | ddl.startswith("CREATE EXTERNAL TABLE ")) & (F.instr(ddl, "(") > 0)
    rest = F.substr(ddl, F.instr(ddl, "(") + 1)
    new = F.concat(F.lit("CREATE TABLE "), F.col("target_table"), F.lit(" ("), rest)
    return j.select(F.col("full_name").alias("source_table"), "target_table",
                    F.when(ok, "RECREATE").otherwise("ERROR").alias("action"),
                    F.when(ok, new).alias("ddl"))


RETARGET_TABLE_DDL_SQL = """
WITH t AS (SELECT full_name, arg_max(ddl, (captured_at, ddl)) AS ddl FROM object_ddl WHERE kind = 'TABLE' GROUP BY 1),
m AS (SELECT DISTINCT concat_ws('.', coalesce(source_catalog, ''), coalesce(source_database, ''), coalesce(source_table, '')) AS full_name,
             concat_ws('.', coalesce(target_catalog, ''), coalesce(target_database, ''), coalesce(target_table, '')) AS target_table
      FROM table_mappings WHERE (table_type = 'EXTERNAL' OR starts_with(table_location, 'dbfs:/mnt')
            OR starts_with(table_location, 'abfss://')) AND table_provider = 'hive')
SELECT m.full_name AS source_table, m.target_table,
       CASE WHEN (starts_with(ddl, 'CREATE TABLE ') OR starts_with(ddl, 'CREATE EXTERNAL TABLE ')) AND strpos(ddl, '(') > 0
            THEN 'RECREATE' ELSE 'ERROR' END AS action,
       CASE WHEN (starts_with(ddl, 'CREATE TABLE ') OR starts_with(ddl, 'CREATE EXTERNAL TABLE ')) AND strpos(ddl, '(') > 0
            THEN 'CREATE TABLE ' || m.target_table || ' (' || substr(ddl, strpos(ddl, '(') + 1) END AS ddl
FROM m JOIN t USING (full_name)
"""
