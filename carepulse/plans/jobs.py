"""Runnable jobs: each takes a session and the folder holding the seven extracts.

A job reads the extracts, resolves the models it needs through ``Warehouse`` (one lazy
plan from raw text to the report) and returns the result DataFrame without collecting it.
Reports meant for a stored warehouse take the same operators over
``Warehouse.from_stored`` instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carepulse.operators import demand, identity, no_show, profiling, quality, receivables, reports, scorecards, sketches, workload
from carepulse.plans import loading, quarantine, warehouse
from carepulse.plans.warehouse import PARTITIONING, Warehouse, model_view, storage_frame
from carepulse.session import configure, scratch_path
from carepulse.sources.extracts import read_extracts
from carepulse.sources.tables import read_table
from carepulse.streaming import jobs as streams


def open_warehouse(
    spark: SparkSession,
    source: str,
    fmt: str = "parquet",
    as_of: dt.date | str | None = None,
    run_ts: dt.datetime | str | None = None,
) -> Warehouse:
    """Models over the extracts in ``source``, on a session with the required settings.

    Without explicit values, ages are counted at today's date and gold rows are stamped
    with the start of today (UTC), so every run of one day produces the same tables.
    """
    configure(spark)
    as_of = as_of if as_of is not None else run_day()
    run_ts = run_ts if run_ts is not None else dt.datetime.combine(run_day(), dt.time())
    return Warehouse.from_extracts(spark, source, fmt, as_of=as_of, run_ts=run_ts)


def run_day() -> dt.date:
    """Today's date in UTC, the day a daily batch belongs to."""
    return dt.datetime.now(dt.timezone.utc).date()


# --- models ------------------------------------------------------------------------------


def model(spark: SparkSession, source: str, name: str, **kwargs) -> DataFrame:
    return open_warehouse(spark, source, **kwargs).model(name)


def stg_clinics(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "stg_clinics")


def stg_doctors(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "stg_doctors")


def stg_patients(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "stg_patients")


def stg_treatments_catalog(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "stg_treatments_catalog")


def stg_appointments(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "stg_appointments")


def stg_appointment_treatments(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "stg_appointment_treatments")


def stg_billing(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "stg_billing")


def int_clinics(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "int_clinics")

def int_doctors(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "int_doctors")

def int_patients(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "int_patients")

def int_treatments_catalog(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "int_treatments_catalog")

def int_appointments(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "int_appointments")

def int_appointment_treatments(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "int_appointment_treatments")

def int_billing(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "int_billing")

def dim_clinic(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "dim_clinic")

def dim_doctor(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "dim_doctor")

def dim_patient(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    return model(spark, source, "dim_patient", as_of=as_of)


def dim_treatment(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "dim_treatment")


def dim_date(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "dim_date")


def dim_appointments(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "dim_appointments")


def fact_billing(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "fact_billing")


def fact_appointment_treatments(spark: SparkSession, source: str) -> DataFrame:
    return model(spark, source, "fact_appointment_treatments")


def _stored_by_period(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """A gold table stored by year and month, so that readers of a period skip the others."""
    path = scratch_path(spark, name)
    storage_frame(name, df).write.partitionBy(*PARTITIONING[name]).parquet(path)
    return model_view(name, read_table(spark, path))


def gold_financial_analytics(
    spark: SparkSession, source: str, run_ts: dt.datetime | str | None = None
) -> DataFrame:
    return _stored_by_period(spark, "gold_financial_analytics", model(spark, source, "gold_financial_analytics", run_ts=run_ts))


def gold_medical_performance(
    spark: SparkSession, source: str, run_ts: dt.datetime | str | None = None
) -> DataFrame:
    return _stored_by_period(spark, "gold_medical_performance", model(spark, source, "gold_medical_performance", run_ts=run_ts))


def gold_appointment_treatments(
    spark: SparkSession, source: str, run_ts: dt.datetime | str | None = None
) -> DataFrame:
    return _stored_by_period(spark, "gold_appointment_treatments", model(spark, source, "gold_appointment_treatments", run_ts=run_ts))


# --- indicators and business questions ---------------------------------------------------


def revenue_by_clinic_month(spark: SparkSession, source: str) -> DataFrame:
    return reports.revenue_by_clinic_month(model(spark, source, "gold_financial_analytics"))


def top_doctors_by_completed(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_doctors_by_completed(model(spark, source, "gold_medical_performance"))


def treatment_cost_by_specialty(spark: SparkSession, source: str) -> DataFrame:
    w = open_warehouse(spark, source)
    return reports.treatment_cost_by_specialty(w["fact_appointment_treatments"], w["gold_medical_performance"])


def revenue_source_share(spark: SparkSession, source: str) -> DataFrame:
    return reports.revenue_source_share(model(spark, source, "gold_financial_analytics"))


def top_treatments_by_billing(spark: SparkSession, source: str) -> DataFrame:
    w = open_warehouse(spark, source)
    return reports.top_treatments_by_billing(w["fact_appointment_treatments"], w["dim_treatment"])


def completed_by_clinic_month(spark: SparkSession, source: str) -> DataFrame:
    return reports.completed_by_clinic_month(model(spark, source, "gold_medical_performance"))


def revenue_by_clinic(spark: SparkSession, source: str) -> DataFrame:
    return reports.revenue_by_clinic(model(spark, source, "gold_financial_analytics"))


def insurance_coverage_by_clinic(spark: SparkSession, source: str) -> DataFrame:
    return reports.insurance_coverage_by_clinic(model(spark, source, "gold_financial_analytics"))


def bill_stats_by_specialty(spark: SparkSession, source: str) -> DataFrame:
    w = open_warehouse(spark, source)
    return reports.bill_stats_by_specialty(w["gold_financial_analytics"], w["gold_medical_performance"])


def top_doctors_by_revenue(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_doctors_by_revenue(model(spark, source, "gold_financial_analytics"))


def top_treatments_by_frequency(spark: SparkSession, source: str) -> DataFrame:
    w = open_warehouse(spark, source)
    return reports.top_treatments_by_frequency(w["fact_appointment_treatments"], w["dim_treatment"])


def revenue_by_month_of_year(spark: SparkSession, source: str) -> DataFrame:
    return reports.revenue_by_month_of_year(model(spark, source, "fact_billing"))


def revenue_by_payment_method(spark: SparkSession, source: str) -> DataFrame:
    return reports.revenue_by_payment_method(model(spark, source, "fact_billing"))


def revenue_by_month_start(spark: SparkSession, source: str) -> DataFrame:
    return reports.revenue_by_month_start(model(spark, source, "fact_billing"))


def revenue_by_clinic_day(spark: SparkSession, source: str) -> DataFrame:
    return reports.revenue_by_clinic_day(model(spark, source, "fact_billing"))


def completed_by_doctor_id(spark: SparkSession, source: str) -> DataFrame:
    return reports.completed_by_doctor_id(model(spark, source, "int_appointments"))


def avg_cost_by_treatment(spark: SparkSession, source: str) -> DataFrame:
    return reports.avg_cost_by_treatment(model(spark, source, "fact_appointment_treatments"))


def top_treatment_codes(spark: SparkSession, source: str) -> DataFrame:
    return reports.top_treatment_codes(model(spark, source, "fact_appointment_treatments"))


def monthly_revenue_breakdown(spark: SparkSession, source: str) -> DataFrame:
    return reports.monthly_revenue_breakdown(model(spark, source, "gold_financial_analytics"))


def completed_by_specialty(spark: SparkSession, source: str) -> DataFrame:
    return reports.completed_by_specialty(model(spark, source, "gold_medical_performance"))


def completion_rate_by_type(spark: SparkSession, source: str) -> DataFrame:
    return reports.completion_rate_by_type(model(spark, source, "gold_medical_performance"))


# --- data quality ------------------------------------------------------------------------


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    return quality.staged_duplicate_keys(open_warehouse(spark, source))


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    return quality.asserted_not_null(open_warehouse(spark, source))


def check_accepted_values(spark: SparkSession, source: str) -> DataFrame:
    return quality.values_outside_domains(open_warehouse(spark, source))


def check_accepted_range(spark: SparkSession, source: str) -> DataFrame:
    return quality.negative_invoices(model(spark, source, "stg_billing"))


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    return quality.quality_report(open_warehouse(spark, source))


def orphan_billings(spark: SparkSession, source: str) -> DataFrame:
    return quality.orphan_billings(model(spark, source, "gold_financial_analytics"))


def orphan_appointments(spark: SparkSession, source: str) -> DataFrame:
    return quality.orphan_appointments(model(spark, source, "gold_medical_performance"))


def revenue_source_counts(spark: SparkSession, source: str) -> DataFrame:
    return quality.revenue_source_counts(model(spark, source, "gold_financial_analytics"))


def year_range(spark: SparkSession, source: str) -> DataFrame:
    return quality.year_range(model(spark, source, "gold_financial_analytics"))


def doctors_missing_from_medical(spark: SparkSession, source: str) -> DataFrame:
    w = open_warehouse(spark, source)
    return quality.doctors_missing_from_medical(w["gold_financial_analytics"], w["gold_medical_performance"])


# --- profiling ---------------------------------------------------------------------------


def profile_columns(spark: SparkSession, source: str) -> DataFrame:
    return profiling.profile_columns(open_warehouse(spark, source).raw)


def case_variants(spark: SparkSession, source: str) -> DataFrame:
    return profiling.case_variants(open_warehouse(spark, source).raw)


def format_census(spark: SparkSession, source: str) -> DataFrame:
    return profiling.format_census(open_warehouse(spark, source).raw)


def relationship_orphans(spark: SparkSession, source: str) -> DataFrame:
    return profiling.relationship_orphans(open_warehouse(spark, source))


def dependency_violations(spark: SparkSession, source: str) -> DataFrame:
    raw = open_warehouse(spark, source).raw
    return profiling.dependency_violations(raw["appointments"], raw["billing"])


def billing_coverage(spark: SparkSession, source: str) -> DataFrame:
    w = open_warehouse(spark, source)
    return profiling.billing_coverage(w["stg_appointments"], w["stg_billing"])


def reconcile_layers(spark: SparkSession, source: str) -> DataFrame:
    return profiling.reconcile_layers(open_warehouse(spark, source))


# --- combined views and sketches ---------------------------------------------------------


def clinic_month_scorecard(spark: SparkSession, source: str) -> DataFrame:
    w = open_warehouse(spark, source)
    return scorecards.clinic_month_scorecard(w["gold_financial_analytics"], w["gold_medical_performance"])


def clinic_month_scorecard_by_city(spark: SparkSession, source: str) -> DataFrame:
    w = open_warehouse(spark, source)
    return scorecards.clinic_month_scorecard(w["gold_financial_analytics"], w["gold_medical_performance"], "clinic_city")


def doctor_day_workload(spark: SparkSession, source: str) -> DataFrame:
    w = open_warehouse(spark, source)
    return workload.doctor_day_workload(w["stg_appointments"], w["stg_appointment_treatments"], w["stg_treatments_catalog"])


def invoice_line_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    w = open_warehouse(spark, source)
    return workload.invoice_line_reconciliation(w["stg_billing"], w["stg_appointment_treatments"])


def receivables_aging(spark: SparkSession, source: str, as_of: dt.date | str = receivables.DEFAULT_AS_OF) -> DataFrame:
    w = open_warehouse(spark, source)
    return receivables.receivables_aging(w["stg_billing"], w["stg_appointments"], as_of)


def insurer_exposure_by_clinic(spark: SparkSession, source: str) -> DataFrame:
    w = open_warehouse(spark, source)
    return receivables.insurer_exposure_by_clinic(w["fact_billing"], w["stg_patients"], w["stg_clinics"])


def clinic_demand_forecast(spark: SparkSession, source: str, as_of: dt.date | str = demand.DEFAULT_AS_OF) -> DataFrame:
    w = open_warehouse(spark, source)
    return demand.clinic_demand_forecast(w["stg_appointments"], w["stg_clinics"], as_of)


def doctor_activity_summary(spark: SparkSession, source: str) -> DataFrame:
    w = open_warehouse(spark, source)
    return scorecards.doctor_activity_summary(
        w["stg_doctors"], w["stg_appointments"], w["fact_billing"], w["fact_appointment_treatments"]
    )


def completed_without_invoice(spark: SparkSession, source: str) -> DataFrame:
    w = open_warehouse(spark, source)
    return scorecards.completed_without_invoice(w["stg_appointments"], w["stg_billing"])


def uninsured_patients_share(spark: SparkSession, source: str) -> DataFrame:
    return scorecards.uninsured_patients_share(model(spark, source, "stg_patients"))


def approx_distinct_patients_by_clinic_month(spark: SparkSession, source: str) -> DataFrame:
    return sketches.approx_distinct_patients_by_clinic_month(model(spark, source, "stg_appointments"))


def approx_invoice_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return sketches.approx_invoice_amount_quantiles(model(spark, source, "gold_financial_analytics"))


# --- loading and building ----------------------------------------------------------------


def load_raw_extracts(spark: SparkSession, source: str) -> DataFrame:
    """Load the extracts into a new raw folder under the session's checkpoint root."""
    configure(spark)
    return loading.load_raw_extracts(spark, source, scratch_path(spark, "raw-extracts"))


def quarantine_extract_rows(spark: SparkSession, source: str) -> DataFrame:
    """Sort the extracts' rows into a new folder under the checkpoint root; return what was set aside."""
    configure(spark)
    return quarantine.quarantine_extracts(spark, read_extracts(spark, source), scratch_path(spark, "quarantine"))


def build_warehouse(spark: SparkSession, source: str) -> DataFrame:
    """Build all 24 models into a new warehouse folder under the checkpoint root."""
    configure(spark)
    day = run_day()
    return warehouse.build_warehouse(
        spark,
        read_extracts(spark, source),
        scratch_path(spark, "warehouse"),
        as_of=day,
        run_ts=dt.datetime.combine(day, dt.time()),
    )


# --- streams -----------------------------------------------------------------------------


def streaming_appointment_staging(spark: SparkSession, source: str) -> DataFrame:
    """Stage the appointments extract as a stream until it is consumed; return the table."""
    base = scratch_path(spark, "appointment-staging")
    streams.stage_appointments_continuously(spark, source, f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table")


def streaming_completed_by_clinic_month(spark: SparkSession, source: str) -> DataFrame:
    base = scratch_path(spark, "completed-by-clinic-month")
    streams.count_completed_continuously(spark, source, f"{base}/table", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/table").select("year", "month", "clinic_name", "completed_appointments")


def streaming_revenue_by_clinic_month(spark: SparkSession, source: str) -> DataFrame:
    base = scratch_path(spark, "revenue-by-clinic-month")
    streams.sum_revenue_continuously(spark, source, f"{base}/table", f"{base}/checkpoint")
    return streams.read_running_revenue(spark, f"{base}/table")


# --- patients and attendance -------------------------------------------------------------


def patient_identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    return identity.patient_identity_clusters(model(spark, source, "stg_patients"))


def no_show_model(spark: SparkSession, source: str, as_of: dt.date | str = no_show.DEFAULT_AS_OF) -> DataFrame:
    w = open_warehouse(spark, source)
    return no_show.no_show_model(w["stg_appointments"], w["stg_patients"], w["stg_doctors"], as_of)


def revenue_by_clinic_city_month(spark: SparkSession, source: str) -> DataFrame:
    return reports.revenue_by_clinic_city_month(model(spark, source, "gold_financial_analytics"))


def patient_duplicates_report(spark: SparkSession, source: str) -> DataFrame:
    w = open_warehouse(spark, source)
    return identity.patient_duplicates_report(w["stg_patients"], w["stg_appointments"])
