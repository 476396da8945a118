"""Zoneless results do not change with the session time zone."""

from __future__ import annotations

import pytest

from servstar import jobs
from servstar.operators import customers, revenue, versions
from tests.compare import assert_same
from tests.conftest import tables_dir

TIME_JOBS = {
    "late_arrivals": (jobs.late_arrivals, versions.LATE_ARRIVALS_SQL),
    "request_closing_times": (jobs.request_closing_times, versions.REQUEST_CLOSING_TIMES_SQL),
    "customer_request_gaps": (jobs.customer_request_gaps, customers.CUSTOMER_REQUEST_GAPS_SQL),
    "customer_activity_span": (jobs.customer_activity_span, customers.CUSTOMER_ACTIVITY_SPAN_SQL),
    "repeat_within_30_days": (jobs.repeat_within_30_days, customers.REPEAT_WITHIN_30_DAYS_SQL),
    "rolling_7day_revenue": (jobs.rolling_7day_revenue, revenue.ROLLING_7DAY_REVENUE_SQL),
}


@pytest.mark.parametrize("zone", ["Europe/Rome", "America/New_York"])
@pytest.mark.parametrize("name", sorted(TIME_JOBS))
def test_same_result_in_any_session_zone(spark, name, zone):
    job, sql = TIME_JOBS[name]
    base = tables_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert_same(job(spark, base), base, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
