"""Test that each job with a reference SQL file matches the result of that query in DuckDB."""

from pathlib import Path

import pytest

from tablewright import plans
from tablewright.plans.catalog import find_queries
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    recorded_plans,
    settings,
)

REFERENCE_QUERIES = {
    file.stem: file.read_text(encoding="utf-8")
    for file in sorted(Path(plans.__file__).parent.glob("*/*.sql"))
}
# Physical operators for Cartesian joins, nested loop joins and row-at-a-time Python UDFs.
SLOW_OPERATORS = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_sql(spark, any_data, name):
    with recorded_plans(spark) as query_plans:
        assert_matches_sql(
            find_queries()[name](spark, any_data), any_data, REFERENCE_QUERIES[name]
        )
    assert query_plans and not [
        op for op in SLOW_OPERATORS if op in "".join(query_plans)
    ]


@pytest.mark.parametrize(
    ("name", "source"),
    [
        ("customer_purchase_analysis", "purchase_log"),
        ("monthly_contribution", "purchases"),
        ("customer_totals", "purchases"),
        ("customer_cohort_activity", "purchases"),
        ("tip_pivot_margins", "bills"),
        ("matrix_peak_patches", "matrix_cells"),
    ],
)
def test_source_is_scanned_once(spark, data_dir, name, source):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
        with recorded_plans(spark) as query_plans:
            find_queries()[name](spark, data_dir).collect()
    assert "".join(query_plans).count(f"/{source}.parquet") == 1


@pytest.mark.parametrize("name", ["venue_tip_quantiles", "readings_running_windows"])
def test_checkpointed_jobs_do_not_require_adaptive_execution(spark, data_dir, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_matches_sql(
            find_queries()[name](spark, data_dir), data_dir, REFERENCE_QUERIES[name]
        )


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("monthly_top_customers", "customer_id:bigint,ymd:int,qty:bigint"),
        ("credit_cutoff_metrics", "status:int,bureau_score:double"),
        ("passenger_age_dummies", "passenger_id:bigint,age:double"),
        ("html_table_cells", "file_id:bigint,feed:string,body:string"),
    ],
)
def test_scans_prune_unused_columns(spark, data_dir, name, columns):
    plan = get_physical_plan(find_queries()[name](spark, data_dir))
    assert plan.count(f"ReadSchema: struct<{columns}>") == plan.count("ReadSchema") > 0
