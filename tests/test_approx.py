"""Approximate jobs stay within their stated error of the exact answers."""

import math
import os

import pytest

from stocktake import jobs
from tests.conftest import data_root
from tests.oracle import duck

DATA_SQL = ("NOT regexp_matches(CASE WHEN starts_with(file_path, location || '/') "
            "THEN substr(file_path, length(location) + 2) ELSE file_path END, '(^|/)[_.]')")
ROOT_SQL = ("CASE WHEN regexp_extract(location, '^([^/]*/[^/]*/[^/]*/)', 1) = '' THEN location "
            "ELSE regexp_extract(location, '^([^/]*/[^/]*/[^/]*/)', 1) END")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_file_size_quantiles_rank_within_one_percent(spark, folder):
    base = os.path.join(data_root(), folder)
    con = duck(base)
    sizes = {}
    for root, size in con.execute(f"SELECT {ROOT_SQL}, size_bytes FROM location_files WHERE {DATA_SQL}").fetchall():
        sizes.setdefault(root, []).append(size)
    got = {r.root: r for r in jobs.approx_file_size_quantiles(spark, base).collect()}
    assert set(got) == set(sizes)
    for root, values in sizes.items():
        values.sort()
        n = len(values)
        r = got[root]
        assert r.files == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_tables_per_day_within_five_percent(spark, folder):
    base = os.path.join(data_root(), folder)
    exact = dict(duck(base).execute(
        "SELECT CAST(execution_time AS DATE), count(DISTINCT source_table) FROM migration_log GROUP BY 1").fetchall())
    got = {r.day: r.approx_tables for r in jobs.approx_distinct_tables_per_day(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
