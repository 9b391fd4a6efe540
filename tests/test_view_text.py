"""View text jobs against the plain scanner, on every current view definition."""

import pytest

from stocktake.operators import ddl
from stocktake.sources.tables import read_table
from tests import brute_sql


def _current(object_ddl_pdf):
    views = object_ddl_pdf[object_ddl_pdf["kind"] == "VIEW"].sort_values(["captured_at", "ddl"])
    return views.groupby("full_name").tail(1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, base, odd):
    return base if request.param == "sf0.01" else odd


def test_tokens_join_back():
    # Made-up view text with every token kind, including an unclosed literal.
    text = "CREATE VIEW `a`.b (x COMMENT 'it\\'s') AS SELECT /* c */ 1 -- tail\n FROM t WHERE s = 'open"
    assert "".join(t for _, t, _ in brute_sql.tokens(text)) == text


def test_dependencies_match_scanner(spark, folder):
    od = read_table(spark, folder, "object_ddl")
    got = {(r.view_name, r.dependency) for r in ddl.view_dependencies(od).collect()}
    want = set()
    for r in _current(od.toPandas()).itertuples():
        own = r.full_name.split(".", 1)[1].lower()
        want |= {(own, d) for d in brute_sql.dependencies(r.full_name, r.namespace, r.ddl)}
    assert got == want


def test_normalized_text_matches_scanner(spark, folder):
    od = read_table(spark, folder, "object_ddl")
    got = {r.full_name: r.ddl for r in ddl.normalize_view_ddl(od).collect()}
    want = {r.full_name: brute_sql.normalized(r.full_name, r.ddl) for r in _current(od.toPandas()).itertuples()}
    assert got == want


def test_rewrite_keeps_everything_but_names(spark, base):
    od = read_table(spark, base, "object_ddl")
    inv = read_table(spark, base, "table_mappings")
    rewritten = {r.full_name: r.ddl for r in ddl.rewrite_view_refs(od, inv).collect()}
    normal = {r.full_name: r.ddl for r in ddl.normalize_view_ddl(od).collect()}
    assert rewritten
    for name, text in rewritten.items():
        before = [(k, t) for k, t, _ in brute_sql.tokens(normal[name]) if k != "name"]
        after = [(k, t) for k, t, _ in brute_sql.tokens(text) if k != "name"]
        # Names may gain backticks, never other characters.
        assert [t for t in before if t[0] != "punct" or t[1] != "."] == \
               [t for t in after if t[0] != "punct" or t[1] != "."]


def test_column_lists_match_scanner(spark, folder):
    od = read_table(spark, folder, "object_ddl")
    got = {(r.full_name, r.col_pos, r.col_name, r.col_comment) for r in ddl.view_column_lists(od).collect()}
    want = {(r.full_name, p, n, c) for r in _current(od.toPandas()).itertuples()
            for p, n, c in brute_sql.column_list(r.ddl)}
    assert got == want


def _quote(p):
    import re
    return "`" + p.replace("`", "``") + "`" if re.search(r"[^a-z0-9_]", p) or re.match(r"^[0-9]", p) else p


def _lookup(inv_pdf):
    best = {}
    for r in inv_pdf.itertuples():
        key = ".".join((x.strip().lower() if x is not None else "") for x in (r.source_database, r.source_table))
        triple = tuple(x.strip() if x is not None else None for x in (r.target_catalog, r.target_database, r.target_table))
        rank = tuple((x is not None, x or "") for x in triple)
        if key not in best or rank < best[key][0]:
            best[key] = (rank, triple)
    return {k: v[1] for k, v in best.items()}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_rewrite_matches_scanner(spark, base, odd, which):
    folder = base if which == "sf0.01" else odd
    od = read_table(spark, folder, "object_ddl")
    inv = read_table(spark, folder, "table_mappings")
    got = {r.full_name: r.ddl for r in ddl.rewrite_view_refs(od, inv).collect()}
    lookup = _lookup(inv.toPandas())
    want = {}
    for r in _current(od.toPandas()).itertuples():
        own = r.full_name.split(".", 1)[1].lower()
        norm = brute_sql.normalized(r.full_name, r.ddl)
        if own not in lookup or norm is None:
            continue
        view_catalog = lookup[own][0] or ""
        toks = brute_sql.tokens(norm)
        repl = dict(brute_sql.references(norm, r.namespace))
        sig = [k for k, (kind, _, _) in enumerate(toks) if kind not in ("ws", "comment")]
        repl[sig[2]] = own
        out = []
        for k, (_, t, _) in enumerate(toks):
            if k in repl:
                key = repl[k]
                if key in lookup:
                    t = ".".join(_quote(x or "") for x in lookup[key])
                else:
                    db, name = key.split(".", 1)
                    t = ".".join(_quote(x) for x in (view_catalog, db, name))
            out.append(t)
        want[r.full_name] = "".join(out)
    assert got == want
