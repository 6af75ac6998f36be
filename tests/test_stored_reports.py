"""Reports over a stored warehouse equal the same reports computed from the extracts."""

from __future__ import annotations

import tempfile

import pytest

from carepulse.operators import profiling, quality, reports, scorecards
from carepulse.plans.warehouse import Warehouse, build_warehouse
from carepulse.sources.extracts import read_extracts
from tests.conftest import normalised

AS_OF = "2025-01-01"
RUN_TS = "2025-01-01 00:00:00"

REPORTS = {
    "revenue_by_clinic_month": lambda w: reports.revenue_by_clinic_month(w["gold_financial_analytics"]),
    "top_doctors_by_completed": lambda w: reports.top_doctors_by_completed(w["gold_medical_performance"]),
    "treatment_cost_by_specialty": lambda w: reports.treatment_cost_by_specialty(w["fact_appointment_treatments"], w["gold_medical_performance"]),
    "revenue_source_share": lambda w: reports.revenue_source_share(w["gold_financial_analytics"]),
    "top_treatments_by_billing": lambda w: reports.top_treatments_by_billing(w["fact_appointment_treatments"], w["dim_treatment"]),
    "completed_by_clinic_month": lambda w: reports.completed_by_clinic_month(w["gold_medical_performance"]),
    "insurance_coverage_by_clinic": lambda w: reports.insurance_coverage_by_clinic(w["gold_financial_analytics"]),
    "bill_stats_by_specialty": lambda w: reports.bill_stats_by_specialty(w["gold_financial_analytics"], w["gold_medical_performance"]),
    "top_doctors_by_revenue": lambda w: reports.top_doctors_by_revenue(w["gold_financial_analytics"]),
    "revenue_by_month_start": lambda w: reports.revenue_by_month_start(w["fact_billing"]),
    "completed_by_doctor_id": lambda w: reports.completed_by_doctor_id(w["int_appointments"]),
    "avg_cost_by_treatment": lambda w: reports.avg_cost_by_treatment(w["fact_appointment_treatments"]),
    "clinic_month_scorecard": lambda w: scorecards.clinic_month_scorecard(w["gold_financial_analytics"], w["gold_medical_performance"]),
    "quality_report": lambda w: quality.quality_report(w),
    "reconcile_layers": lambda w: profiling.reconcile_layers(w),
}


@pytest.fixture(scope="module")
def both(spark, small_dir):
    raw = read_extracts(spark, small_dir)
    root = tempfile.mkdtemp(prefix="carepulse-stored-")
    build_warehouse(spark, raw, root, AS_OF, RUN_TS)
    return Warehouse(raw, as_of=AS_OF, run_ts=RUN_TS), Warehouse.from_stored(spark, root, raw)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_stored_equals_lazy(both, name):
    lazy, stored = both
    from_extracts = REPORTS[name](lazy)
    from_tables = REPORTS[name](stored)
    assert from_tables.columns == from_extracts.columns
    assert from_tables.dtypes == from_extracts.dtypes
    assert normalised([tuple(r) for r in from_tables.collect()]) == normalised([tuple(r) for r in from_extracts.collect()])
