"""Combined views across facts: clinic scorecards, doctor activity, unbilled work and the
insurance mix of patients.

Where several tables feed one row per key, their rows are projected to a common shape,
unioned and aggregated once, instead of aggregating each and joining the results: one
shuffle, with map-side partial aggregation absorbing hot keys such as the triage doctor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.measures import MONEY_TOTAL, money_sum, rounded_percentage
from carepulse.operators.reports import COMPLETED, is_completed


def clinic_month_scorecard(fin: DataFrame, med: DataFrame, clinic: str = "clinic_name") -> DataFrame:
    """One row per clinic name (or ``clinic_city``) and month present in either gold table: revenue and
    invoices from the financial side, appointments, completions and completion rate from
    the medical side.  NULL keys form one group shared by both sides."""
    keys = [clinic, "year", "month"]
    money_rows = fin.select(
        *keys,
        F.col("total_amount").alias("amount"),
        F.lit(1).alias("invoice"),
        F.lit(0).alias("appointment"),
        F.lit(0).alias("done"),
    )
    visit_rows = med.select(
        *keys,
        F.lit(None).cast("decimal(10,2)").alias("amount"),
        F.lit(0).alias("invoice"),
        F.lit(1).alias("appointment"),
        is_completed().cast("int").alias("done"),
    )
    sums = (
        money_rows.unionByName(visit_rows)
        .groupBy(*keys)
        .agg(
            money_sum("amount").alias("revenue"),
            F.sum("invoice").cast("long").alias("invoices"),
            F.sum("appointment").cast("long").alias("appointments"),
            F.sum(F.coalesce(F.col("done"), F.lit(0))).cast("long").alias("completed"),
        )
    )
    return sums.select(
        *keys,
        "revenue",
        "invoices",
        "appointments",
        "completed",
        rounded_percentage(F.col("completed"), F.col("appointments")).alias("completion_rate_pct"),
    )


def doctor_activity_summary(
    stg_doctors: DataFrame,
    stg_appointments: DataFrame,
    fact_billing: DataFrame,
    fact_appointment_treatments: DataFrame,
) -> DataFrame:
    """Per doctor id: appointments, completed appointments, invoices, invoiced revenue and
    treatment lines; doctors without activity get zero counts and NULL revenue.

    Counts follow the facts' fan-out, and ids match exactly, so namesakes stay apart.
    """
    activity = (
        stg_appointments.select(
            "doctor_id",
            F.lit(1).alias("appointment"),
            (F.col("status") == COMPLETED).cast("int").alias("done"),
            F.lit(0).alias("invoice"),
            F.lit(None).cast("decimal(10,2)").alias("amount"),
            F.lit(0).alias("line"),
        )
        .unionByName(
            fact_billing.select(
                "doctor_id",
                F.lit(0).alias("appointment"),
                F.lit(0).alias("done"),
                F.lit(1).alias("invoice"),
                F.col("total_amount").alias("amount"),
                F.lit(0).alias("line"),
            )
        )
        .unionByName(
            fact_appointment_treatments.select(
                "doctor_id",
                F.lit(0).alias("appointment"),
                F.lit(0).alias("done"),
                F.lit(0).alias("invoice"),
                F.lit(None).cast("decimal(10,2)").alias("amount"),
                F.lit(1).alias("line"),
            )
        )
        .where(F.col("doctor_id").isNotNull())
        .groupBy("doctor_id")
        .agg(
            F.sum("appointment").cast("long").alias("appointments"),
            F.sum(F.coalesce(F.col("done"), F.lit(0))).cast("long").alias("completed"),
            F.sum("invoice").cast("long").alias("invoices"),
            money_sum("amount").alias("revenue"),
            F.sum("line").cast("long").alias("treatment_lines"),
        )
    )
    doctors = stg_doctors.select("doctor_id")
    zero = F.lit(0).cast("long")
    return doctors.join(activity, "doctor_id", "left").select(
        "doctor_id",
        F.coalesce("appointments", zero).alias("appointments"),
        F.coalesce("completed", zero).alias("completed"),
        F.coalesce("invoices", zero).alias("invoices"),
        F.col("revenue").cast(MONEY_TOTAL).alias("revenue"),
        F.coalesce("treatment_lines", zero).alias("treatment_lines"),
    )


def completed_without_invoice(stg_appointments: DataFrame, stg_billing: DataFrame) -> DataFrame:
    """Distinct completed appointments that no invoice refers to."""
    completed = (
        stg_appointments.where((F.col("status") == COMPLETED) & F.col("appointment_id").isNotNull())
        .select("appointment_id")
        .distinct()
    )
    # De-duplicated map-side first, so an appointment with many invoices is one row.
    invoiced = stg_billing.select("appointment_id").where(F.col("appointment_id").isNotNull()).distinct()
    return completed.join(invoiced, "appointment_id", "left_anti")


def uninsured_patients_share(stg_patients: DataFrame) -> DataFrame:
    """Patient rows by insurance state: insured, or uninsured recorded as NULL, empty or N/A.

    The share is a window over the aggregated states, of which there are at most four.
    """
    company = F.col("insurance_company")
    state = (
        F.when(company.isNull(), "null")
        .when(company == "", "empty")
        .when(company == "N/A", "na")
        .otherwise("insured")
    )
    by_state = stg_patients.groupBy(state.alias("state")).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return by_state.select("state", "rows", rounded_percentage(F.col("rows"), total).alias("pct"))
