"""Quality checks catch injected defects, and job plans have the expected shape."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from carepulse.operators import quality
from carepulse.plans import jobs
from tests.test_worked_example import example  # the hand-worked delivery

__all__ = ["example"]


def test_generic_checks_find_defects(spark):
    # Made-up rows with a repeated key, a NULL key, an unknown status and a negative total.
    df = spark.createDataFrame(
        [("K1", "paid", 10.0), ("K1", "paid", 5.0), (None, "lost", -1.0), ("K2", None, 0.0)],
        "key string, status string, amount double",
    )
    assert [tuple(r) for r in quality.check_unique(df, "key").collect()] == [("K1", 2)]
    assert {tuple(r) for r in quality.check_not_null(df, ["key", "status"]).collect()} == {("key", 1), ("status", 1)}
    assert [tuple(r) for r in quality.check_accepted_values(df, "status", ["paid"]).collect()] == [("lost", 1)]
    assert quality.check_accepted_range(df, "amount", low=0).count() == 1
    assert quality.check_accepted_range(df, "amount", low=0, high=6).count() == 2


def test_quality_report_counts_injected_defects(example):
    models = {name: example[name] for name in quality.PRIMARY_KEYS}
    appointments = models["int_appointments"]
    models["int_appointments"] = appointments.unionByName(appointments.where(F.col("appointment_id") == "A1")).unionByName(
        appointments.where(F.col("appointment_id") == "A2").withColumn("appointment_id", F.lit(None).cast("string"))
    )
    fin = models["gold_financial_analytics"]
    models["gold_financial_analytics"] = fin.withColumn(
        "revenue_source", F.when(F.col("billing_id") == "I2", F.lit("Other")).otherwise(F.col("revenue_source"))
    )
    report = {(r.table_name, r.column_name, r.rule): r.failures for r in quality.quality_report(models).collect()}
    assert report[("int_appointments", "appointment_id", "unique")] == 1
    assert report[("int_appointments", "appointment_id", "not_null")] == 1
    assert report[("gold_financial_analytics", "revenue_source", "accepted_values")] == 1
    assert report[("stg_appointments", "appointment_id", "unique")] == 0


PLANNED = [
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
    "top_treatment_codes",
    "quality_report",
    "relationship_orphans",
    "case_variants",
    "clinic_month_scorecard",
    "doctor_activity_summary",
    "approx_distinct_patients_by_clinic_month",
    "approx_invoice_amount_quantiles",
]
TOP_K = {"top_doctors_by_completed", "top_treatments_by_billing", "top_doctors_by_revenue", "top_treatments_by_frequency", "top_treatment_codes"}


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_plan_has_no_pairs_and_no_python(spark, small_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, small_dir))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan, forbidden
    if name in TOP_K:
        assert "TakeOrderedAndProject" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_text(jobs.revenue_by_payment_method(spark, small_dir))
    assert "ReadSchema: struct<appointment_id:string,total_amount:string,payment_method:string>" in plan


def test_advisory_rule_warns_instead_of_failing(example):
    models = {name: example[name] for name in quality.PRIMARY_KEYS}
    models["dim_clinic"] = example["dim_clinic"].withColumn("clinic_name", F.lit(None).cast("string"))
    report = quality.quality_report(models, quality.ADVISORY_RULES).collect()
    assert len(report) == 54
    advisory = [r for r in report if r.column_name == "clinic_name"]
    assert [(r.rule, r.failures, r.status) for r in advisory] == [("not_null", 2, "warn")]
