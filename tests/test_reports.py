"""Reports equal their SQL statements on the extracts, including the file with odd rows."""

from __future__ import annotations

import pytest

from carepulse.operators.reference_sql import reference_sql
from carepulse.plans import jobs
from tests.conftest import assert_same_rows, data_root

REPORTS = [
    "revenue_by_clinic_month",
    "top_doctors_by_completed",
    "treatment_cost_by_specialty",
    "revenue_source_share",
    "top_treatments_by_billing",
    "completed_by_clinic_month",
    "revenue_by_clinic",
    "insurance_coverage_by_clinic",
    "bill_stats_by_specialty",
    "top_doctors_by_revenue",
    "top_treatments_by_frequency",
    "revenue_by_month_of_year",
    "revenue_by_payment_method",
    "revenue_by_month_start",
    "revenue_by_clinic_day",
    "completed_by_doctor_id",
    "avg_cost_by_treatment",
    "top_treatment_codes",
    "monthly_revenue_breakdown",
    "completed_by_specialty",
    "completion_rate_by_type",
    "revenue_by_clinic_city_month",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, medium_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, medium_dir), medium_dir, reference_sql(name))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql_on_odd_rows(spark, name):
    odd = str(data_root() / "odd")
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, reference_sql(name))
