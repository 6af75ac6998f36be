"""Money that is still owed, and whose money a clinic lives on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.measures import MONEY_TOTAL, money_sum, rounded_percentage
from carepulse.operators.joins import bounded_broadcast

DEFAULT_AS_OF = "2024-10-01"

OPEN_STATES = ("pending", "overdue")
SETTLED_STATES = ("paid", "cancelled")


def receivables_aging(stg_billing: DataFrame, stg_appointments: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Open invoices per clinic and age at ``as_of``: how many, and how much they are owed.

    An invoice is open when one of its rows is unpaid and none is paid or cancelled, so re-sent rows
    settle it.  It counts once, at the first clinic of its appointments, its highest amount and its
    earliest date.
    """
    status = F.col("payment_status")
    unpaid = (
        stg_billing.groupBy("billing_id")
        .agg(
            F.bool_or(status.isin(*OPEN_STATES)).alias("open"),
            F.bool_or(status.isin(*SETTLED_STATES)).alias("settled"),
            F.max("total_amount").alias("amount"),
            F.min("billing_date").alias("date"),
        )
        .where(F.col("open") & ~F.coalesce("settled", F.lit(False)))
    )
    clinics = stg_appointments.groupBy("appointment_id").agg(F.min("clinic_id").alias("clinic_id"))
    visits = stg_billing.select("billing_id", "appointment_id").distinct()
    placed = (
        unpaid.join(visits, "billing_id")
        .join(clinics, "appointment_id", "left")
        .groupBy("billing_id", "amount", "date")
        .agg(F.min("clinic_id").alias("clinic_id"))
    )
    days = F.date_diff(F.lit(str(as_of)).cast("date"), "date")
    bucket = F.when(days < 0, "future").when(days <= 30, "0-30").when(days <= 60, "31-60").when(days <= 90, "61-90").otherwise("90+")
    return placed.groupBy("clinic_id", bucket.alias("bucket")).agg(
        F.count("*").alias("invoices"), money_sum("amount").alias("outstanding")
    )


def insurer_exposure_by_clinic(fact_billing: DataFrame, stg_patients: DataFrame, stg_clinics: DataFrame) -> DataFrame:
    """Per clinic name and insurer: invoices, the amount covered and its share of the clinic's revenue.

    Invoices are summed per clinic and patient first.  A patient's repeated rows give one insurer,
    the smallest, so they never multiply invoices.
    """
    amounts = fact_billing.groupBy("clinic_id", "patient_id").agg(
        F.count("*").alias("invoices"),
        F.sum(F.coalesce("insurance_amount", F.lit(0))).alias("covered"),
        F.sum("total_amount").alias("revenue"),
    )
    insurers = stg_patients.groupBy("patient_id").agg(F.min("insurance_company").alias("insurance_company"))
    clinics = bounded_broadcast(stg_clinics.select("clinic_id", "clinic_name"))
    sums = (
        amounts.join(insurers, "patient_id", "left")
        .join(clinics, "clinic_id", "left")
        .groupBy("clinic_name", "insurance_company")
        .agg(F.sum("invoices").alias("invoices"), F.sum("covered").cast(MONEY_TOTAL).alias("covered"), F.sum("revenue").alias("revenue"))
    )
    whole = F.sum("revenue").over(Window.partitionBy("clinic_name"))
    return sums.select("clinic_name", "insurance_company", "invoices", "covered", rounded_percentage(F.col("covered"), whole).alias("revenue_pct"))
