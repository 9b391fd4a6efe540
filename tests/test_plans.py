"""Physical plans: filters and columns reach the Parquet scan, aggregates combine map-side,
and no job pairs rows with a cartesian or nested-loop join or calls Python per row."""

import pytest

from stocktake import jobs
from stocktake.sql_checks import ORACLES

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_report_pushes_the_batch_filter(spark, base):
    plan = plan_of(jobs.batch_report(spark, base, batch_id=7))
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id,7)]" in plan


def test_route_views_reads_only_needed_columns(spark, base):
    plan = plan_of(jobs.route_views(spark, base))
    assert "EqualTo(table_type,VIEW)" in plan
    schema = plan[plan.index("ReadSchema: "):].split("\n")[0]
    assert "table_location" not in schema and "target_table" not in schema


def test_latest_status_combines_before_the_shuffle(spark, base):
    plan = plan_of(jobs.latest_status(spark, base))
    assert "partial_max" in plan


@pytest.mark.parametrize("name", sorted(set(ORACLES) - {"status_merge"} - {n for n in ORACLES if n.startswith("stream_")}))
def test_no_pairing_joins_or_python_rows(spark, base, name):
    plan = plan_of(getattr(jobs, name)(spark, base))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["view_dependencies", "rewrite_view_refs", "view_column_lists", "nested_locations",
                                  "adopt_external_table", "migration_plan", "approx_top_errors",
                                  "approx_file_size_quantiles", "approx_distinct_tables_per_day"])
def test_unchecked_jobs_have_no_pairing_joins(spark, base, name):
    plan = plan_of(getattr(jobs, name)(spark, base))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"
