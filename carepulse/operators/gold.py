"""Gold: three wide, record-level tables for reporting.

The financial table has one row per invoice fact, the medical table one row per appointment of
every status and the treatment table one row per performed treatment, each labelled with period,
clinic and doctor and stamped with the run time.  They are stored partitioned by year and month, so reports on a period read
only its folders.

Period columns come from the date dimension.  Every fact date is an appointment date and
so a key of that dimension, which makes the lookup equal to computing the same calendar
parts from the date itself; the library does the latter and saves a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.cleaning import full_name
from carepulse.operators.joins import bounded_broadcast
from carepulse.operators.star import calendar_parts

GOLD_PARTITION_COLUMNS = ("year", "month")

# Column order of the gold tables.
GOLD_COLUMNS = {
    "gold_financial_analytics": [
        "year",
        "month",
        "clinic_name",
        "clinic_city",
        "doctor_id",
        "doctor_name",
        "billing_id",
        "total_amount",
        "insurance_amount",
        "copay_amount",
        "payment_method",
        "revenue_source",
        "_updated_at",
    ],
    "gold_medical_performance": [
        "date_id",
        "year",
        "month",
        "clinic_name",
        "clinic_city",
        "doctor_name",
        "doctor_specialty",
        "appointment_id",
        "status",
        "appointment_type",
        "_updated_at",
    ],
    "gold_appointment_treatments": [
        "year",
        "month",
        "clinic_name",
        "clinic_city",
        "doctor_id",
        "doctor_name",
        "doctor_specialty",
        "appointment_treatment_id",
        "appointment_id",
        "treatment_code",
        "treatment_name",
        "treatment_specialty",
        "base_price",
        "duration_minutes",
        "actual_price",
        "_updated_at",
    ],
}


def run_timestamp(run_ts: dt.datetime | str | None) -> Column:
    """A fixed run time, or the query's current timestamp when none is given."""
    if run_ts is None:
        return F.current_timestamp()
    return F.lit(str(run_ts)).cast("timestamp")


def revenue_source(insurance_amount: Column) -> Column:
    """Insurance when any amount is covered, otherwise Direct (also for a NULL cover)."""
    return F.when(insurance_amount > 0, F.lit("Insurance")).otherwise(F.lit("Direct"))


def gold_financial_analytics(
    fact_billing: DataFrame,
    dim_clinic: DataFrame,
    dim_doctor: DataFrame,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Each invoice fact with period, clinic, doctor and revenue source.

    doctor_id comes from the matched doctor, so it is NULL for unknown doctors.
    """
    clinics = bounded_broadcast(
        dim_clinic.select("clinic_id", "clinic_name", F.col("city").alias("clinic_city"))
    )
    doctors = bounded_broadcast(
        dim_doctor.select(
            F.col("doctor_id").alias("matched_doctor_id"),
            full_name("first_name", "last_name").alias("doctor_name"),
        )
    )
    parts = calendar_parts("date_id")
    return (
        fact_billing.join(clinics, "clinic_id", "left")
        .join(doctors, F.col("doctor_id") == F.col("matched_doctor_id"), "left")
        .select(
            parts["year"].alias("year"),
            parts["month"].alias("month"),
            "clinic_name",
            "clinic_city",
            F.col("matched_doctor_id").alias("doctor_id"),
            "doctor_name",
            "billing_id",
            "total_amount",
            "insurance_amount",
            "copay_amount",
            "payment_method",
            revenue_source(F.col("insurance_amount")).alias("revenue_source"),
            run_timestamp(run_ts).alias("_updated_at"),
        )
    )


def gold_medical_performance(
    dim_appointments: DataFrame,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Every labelled appointment, all statuses, with period; the time of day is dropped."""
    parts = calendar_parts("date_id")
    return dim_appointments.select(
        "date_id",
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        "clinic_name",
        "clinic_city",
        "doctor_name",
        "doctor_specialty",
        "appointment_id",
        "status",
        "appointment_type",
        run_timestamp(run_ts).alias("_updated_at"),
    )


def gold_appointment_treatments(
    fact_appointment_treatments: DataFrame,
    dim_clinic: DataFrame,
    dim_doctor: DataFrame,
    dim_treatment: DataFrame,
    run_ts: dt.datetime | str | None = None,
) -> DataFrame:
    """Each performed treatment with period, clinic, doctor and catalogue entry.

    Lines of inactive or unknown treatments stay, without a catalogue entry.
    """
    clinics = dim_clinic.select("clinic_id", "clinic_name", F.col("city").alias("clinic_city"))
    doctors = dim_doctor.select(
        F.col("doctor_id").alias("matched_doctor_id"),
        full_name("first_name", "last_name").alias("doctor_name"),
        F.col("specialty").alias("doctor_specialty"),
    )
    treatments = dim_treatment.withColumnRenamed("specialty", "treatment_specialty")
    parts = calendar_parts("date_id")
    labelled = (
        fact_appointment_treatments.withColumns({c: parts[c] for c in GOLD_PARTITION_COLUMNS})
        .join(bounded_broadcast(clinics), "clinic_id", "left")
        .join(bounded_broadcast(doctors), F.col("doctor_id") == F.col("matched_doctor_id"), "left")
        .drop("doctor_id")
        .withColumnRenamed("matched_doctor_id", "doctor_id")
        .join(bounded_broadcast(treatments), "treatment_code", "left")
        .withColumn("_updated_at", run_timestamp(run_ts))
    )
    return labelled.select(*GOLD_COLUMNS["gold_appointment_treatments"])
