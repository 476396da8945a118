"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest

from servstar import jobs
from tests.conftest import tables_dir

CORE_JOBS = ["kpi_summary", "kpi_by_customer_zone", "kpi_by_dimension", "kpi_cube", "star_join",
             "fact_requests", "time_dimension", "data_quality_report", "foreign_key_violations",
             "customer_request_gaps", "customer_value", "top_customers_by_revenue",
             "requests_with_operator_as_of", "revenue_by_month_running", "rolling_7day_revenue",
             "sample_requests_by_status", "approx_distinct_customers_by_month"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_scans_requests_once(spark):
    plan = plan_text(jobs.kpi_summary(spark, tables_dir("sf0.001")))
    assert len(re.findall(r"FileScan parquet", plan)) == 1


@pytest.mark.parametrize("name", CORE_JOBS)
def test_no_python_in_core_jobs(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["customer_request_gaps", "top_customers_by_revenue",
                                  "requests_with_operator_as_of", "sample_requests_by_status"])
def test_windows_over_requests_are_partitioned(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "windowspecdefinition(" in line
            spec = line.split("windowspecdefinition(", 1)[1]
            # the first argument of every window spec is a partition key, not an ordering
            assert not spec.lstrip().startswith(("_rev", "istante ASC", "richiesta_id ASC"))


@pytest.mark.parametrize("name", ["top_customers_by_revenue", "sample_requests_by_status"])
def test_rank_filters_limit_before_shuffle(spark, name):
    plan = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_columns_are_pruned_at_the_scan(spark):
    # key checks read only the dimension keys
    plan = plan_text(jobs.foreign_key_violations(spark, tables_dir("sf0.001")))
    scans = [l for l in plan.splitlines() if "FileScan parquet" in l and "clienti" in l]
    assert scans and all("zona" not in l and "data_iscrizione" not in l for l in scans)
