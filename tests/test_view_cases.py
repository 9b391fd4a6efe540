"""View text cases with expected results written out by hand; all definitions are made up for the test."""

import pytest

from stocktake.operators import ddl
from tests import helpers as h


def _deps(spark, rows):
    return {(r.view_name, r.dependency) for r in ddl.view_dependencies(h.views(spark, rows)).collect()}


def test_bare_names_resolve_in_namespace_unless_a_cte_is_in_scope(spark):
    rows = [("hive_metastore.a.v1", "a", "CREATE VIEW a.v1 AS SELECT * FROM t"),
            ("hive_metastore.a.v2", "a", "CREATE VIEW a.v2 AS WITH t AS (SELECT * FROM b.src) SELECT * FROM t"),
            ("hive_metastore.a.v3", "a", "CREATE VIEW a.v3 AS WITH t AS (SELECT * FROM t) SELECT * FROM t JOIN u ON 1=1"),
            ("hive_metastore.a.v4", "a", "CREATE VIEW a.v4 AS SELECT * FROM (WITH c AS (SELECT 1 id) SELECT * FROM c) x, c")]
    assert _deps(spark, rows) == {("a.v1", "a.t"), ("a.v2", "b.src"), ("a.v3", "a.t"), ("a.v3", "a.u"),
                                  ("a.v4", "a.c")}


def test_comma_joins_subqueries_comments_and_literals(spark):
    rows = [("hive_metastore.a.v", "a",
             "CREATE VIEW `hive_metastore`.`a`.`v` (x COMMENT 'from a.fake')\n"
             "as\nselect x.id, 'FROM a.lit' AS s /* FROM a.hidden */ from A.One x, `b`.`Two` y, "
             "(SELECT id FROM hive_metastore.c.three WHERE id IN (SELECT id FROM c.four)) z -- join a.gone\n"
             "LEFT JOIN d.five ON x.id = d.five.id WHERE x.id > 0")]
    assert _deps(spark, rows) == {("a.v", "a.one"), ("a.v", "b.two"), ("a.v", "c.three"), ("a.v", "c.four"),
                                  ("a.v", "d.five")}


def test_no_body_gives_no_text_and_own_name_is_not_a_dependency(spark):
    rows = [("hive_metastore.a.v", "a", "CREATE VIEW a.v AS SELECT * FROM a.v JOIN a.w USING (id)"),
            ("hive_metastore.a.n", "a", "CREATE VIEW a.n")]
    assert _deps(spark, rows) == {("a.v", "a.w")}
    norm = {r.full_name: r.ddl for r in ddl.normalize_view_ddl(h.views(spark, rows)).collect()}
    assert norm["hive_metastore.a.n"] is None


def test_normalize_keeps_the_body_verbatim(spark):
    text = ("CREATE VIEW `hive_metastore`.`a`.`v` (\n  `id` COMMENT 'areas with sales',\n  `n`)\n"
            "TBLPROPERTIES ('k' = 'as select')\nAS\n  SELECT id, n FROM a.t  -- as select\n")
    r = ddl.normalize_view_ddl(h.views(spark, [("hive_metastore.a.v", "a", text)])).first()
    assert r.ddl == "CREATE VIEW a.v AS\n  SELECT id, n FROM a.t  -- as select\n"
    cols = [(c.col_pos, c.col_name, c.col_comment)
            for c in ddl.view_column_lists(h.views(spark, [("hive_metastore.a.v", "a", text)])).orderBy("col_pos").collect()]
    assert cols == [(0, "id", "areas with sales"), (1, "n", None)]


def test_rewrite_changes_each_name_once_and_leaves_the_rest(spark):
    text = "CREATE VIEW a.v AS SELECT 'a.t' AS s FROM a.t JOIN a.t2 ON a.t.id = a.t2.id, other.a.t"
    views = h.views(spark, [("hive_metastore.a.v", "a", text)])
    inv = h.inventory(spark, [
        {"source_database": "a", "source_table": "v", "target_catalog": "main", "target_database": "a", "target_table": "v",
         "table_type": "VIEW"},
        {"source_database": "a", "source_table": "t", "target_catalog": "Main", "target_database": "a", "target_table": "t_new"},
    ])
    r = ddl.rewrite_view_refs(views, inv).first()
    assert r.ddl == ("CREATE VIEW main.a.v AS SELECT 'a.t' AS s FROM `Main`.a.t_new JOIN main.a.t2 "
                     "ON a.t.id = a.t2.id, `Main`.a.t_new")
    plan = ddl.plan_views(views, inv.where("source_table = 'v'")).first()
    assert (plan.action, plan.command.startswith("CREATE OR REPLACE VIEW main.a.v AS")) == ("VIEW", True)


def test_view_outside_its_target_catalog_is_rejected(spark):
    views = h.views(spark, [("hive_metastore.a.v", "a", "CREATE VIEW a.v AS SELECT 1")])
    inv = h.inventory(spark, [
        {"source_database": "a", "source_table": "v", "target_catalog": "main", "table_type": "EXTERNAL",
         "target_table": "v"},
        {"source_database": "a", "source_table": "v", "target_catalog": "prod", "table_type": "VIEW",
         "target_table": "v"}])
    r = ddl.plan_views(views, inv).first()
    assert (r.action, r.status, r.description, r.command) == ("REJECT", "ERROR", "DDL malformatted.", "")


@pytest.mark.parametrize(("body", "reads"), [
    ("SELECT extract(YEAR FROM t.ts) AS y FROM b.one t", ["b.one"]),
    ("SELECT x.id IS DISTINCT FROM x.k, x.v FROM b.one x", ["b.one"]),
    ("SELECT k, v FROM b.one LATERAL VIEW explode(m) q AS k, v", ["b.one"]),
    ("WITH `c1` AS (SELECT * FROM b.one) SELECT * FROM c1", ["b.one"]),
    ("WITH RECURSIVE rr AS (SELECT * FROM b.one) SELECT * FROM rr", ["b.one"]),
    ("SELECT * FROM (b.one JOIN b.two ON true)", ["b.one", "b.two"]),
    ("SELECT * FROM ((b.one JOIN b.two ON true) JOIN b.three ON (true))", ["b.one", "b.three", "b.two"]),
    ("SELECT f(b.no, (b.no)) FROM b.one x, ((b.two)), (((b.three)))", ["b.one", "b.three", "b.two"]),
    ("SELECT extract(YEAR FROM (x.ts)) AS y FROM ((SELECT * FROM (b.one))) x", ["b.one"]),
])
def test_what_counts_as_a_reference(spark, body, reads):
    views = spark.createDataFrame(
        [("hive_metastore.a.v", "a", "VIEW", f"CREATE VIEW a.v AS {body}", None)],
        "full_name string, namespace string, kind string, ddl string, captured_at timestamp_ntz")
    assert sorted(row.dependency for row in ddl.view_dependencies(views).collect()) == reads


def test_column_list_after_if_not_exists(spark):
    views = spark.createDataFrame(
        [("hive_metastore.a.i", "a", "VIEW", "CREATE VIEW IF NOT EXISTS a.i (x, y) AS SELECT 1, 2", None)],
        "full_name string, namespace string, kind string, ddl string, captured_at timestamp_ntz")
    assert [row.col_name for row in ddl.view_column_lists(views).orderBy("col_pos").collect()] == ["x", "y"]
