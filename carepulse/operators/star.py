"""Star schema: six dimensions and two facts at invoice and treatment-line grain.

Facts take the patient, doctor, clinic and date from their appointment, never from the
invoice itself, so revenue is dated by the visit.  All joins are left joins that keep
orphan facts; NULL keys never match, and a repeated appointment id repeats its facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepulse.functions.cleaning import full_name
from carepulse.operators.joins import bounded_broadcast


def calendar_parts(date_col: str | Column) -> dict[str, Column]:
    """Calendar attributes of a date, as in the date dimension.

    day_of_week counts Sunday as 0 through Saturday as 6; is_weekend is false for a NULL
    date, whose other parts are NULL.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    dow = (F.dayofweek(d) - 1).cast("long")
    return {
        "year": F.year(d).cast("long"),
        "month": F.month(d).cast("long"),
        "day": F.dayofmonth(d).cast("long"),
        "day_of_week": dow,
        "is_weekend": F.coalesce(dow.isin(0, 6), F.lit(False)),
    }


def as_of_date(as_of: dt.date | str | None) -> Column:
    """A fixed date, or today's date when none is given."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def dim_clinic(int_clinics: DataFrame) -> DataFrame:
    """Every clinic, inactive ones included."""
    return int_clinics.select("*")


def dim_doctor(int_doctors: DataFrame) -> DataFrame:
    """Every doctor, inactive ones included."""
    return int_doctors.select("*")


def dim_patient(int_patients: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Patients with full name and age in calendar years at ``as_of`` (default today).

    Age is the difference of the years, so someone born on 2000-12-31 is 1 on 2001-01-01.
    Contact details, policy number and home clinic are left out.
    """
    return int_patients.select(
        "patient_id",
        full_name("first_name", "last_name").alias("full_name"),
        "gender",
        "birth_date",
        (F.year(as_of_date(as_of)) - F.year("birth_date")).cast("long").alias("age"),
        "city",
        "insurance_company",
        "registration_date",
    )


def dim_treatment(int_treatments_catalog: DataFrame) -> DataFrame:
    """Active treatments only; a missing flag counts as inactive."""
    return int_treatments_catalog.where(F.col("is_active")).select(
        "treatment_code", "treatment_name", "specialty", "base_price", "duration_minutes"
    )


def dim_date(int_appointments: DataFrame) -> DataFrame:
    """One row per distinct appointment date (NULL included), with calendar parts.

    Dates without appointments are absent.  The distinct is aggregated map-side first,
    so the shuffle carries at most one row per date and partition.
    """
    dates = int_appointments.select(F.col("scheduled_date").alias("date_id")).distinct()
    parts = calendar_parts("date_id")
    return dates.select("date_id", *[c.alias(n) for n, c in parts.items()]).orderBy(
        F.col("date_id").asc_nulls_last()
    )


def _clinic_labels(int_clinics: DataFrame) -> DataFrame:
    return int_clinics.select("clinic_id", "clinic_name", F.col("city").alias("clinic_city"))


def _doctor_labels(int_doctors: DataFrame) -> DataFrame:
    return int_doctors.select(
        "doctor_id",
        full_name("first_name", "last_name").alias("doctor_name"),
        F.col("specialty").alias("doctor_specialty"),
    )


def dim_appointments(int_appointments: DataFrame, int_clinics: DataFrame, int_doctors: DataFrame) -> DataFrame:
    """Each appointment labelled with its clinic's name and city and its doctor's name and
    specialty.  No clinic, doctor or patient id is kept."""
    clinics = bounded_broadcast(_clinic_labels(int_clinics))
    doctors = bounded_broadcast(_doctor_labels(int_doctors))
    return (
        int_appointments.select(
            "appointment_id",
            "clinic_id",
            "doctor_id",
            F.col("scheduled_date").alias("date_id"),
            "scheduled_time",
            "status",
            "appointment_type",
        )
        .join(clinics, "clinic_id", "left")
        .join(doctors, "doctor_id", "left")
        .select(
            "appointment_id",
            "date_id",
            "scheduled_time",
            "status",
            "appointment_type",
            "clinic_name",
            "clinic_city",
            "doctor_name",
            "doctor_specialty",
        )
    )


def _appointment_keys(int_appointments: DataFrame) -> DataFrame:
    return int_appointments.select(
        "appointment_id",
        "patient_id",
        "doctor_id",
        "clinic_id",
        F.col("scheduled_date").alias("date_id"),
    )


def fact_billing(int_billing: DataFrame, int_appointments: DataFrame) -> DataFrame:
    """One row per invoice and matching appointment row, with the appointment's keys and date.

    Both sides grow with the data, so this is a shuffle join on appointment_id; adaptive
    execution splits a skewed appointment id across tasks.
    """
    return int_billing.join(_appointment_keys(int_appointments), "appointment_id", "left").select(
        "billing_id",
        "appointment_id",
        "patient_id",
        "doctor_id",
        "clinic_id",
        "date_id",
        "total_amount",
        F.col("insurance_covered").alias("insurance_amount"),
        F.col("patient_copay").alias("copay_amount"),
        "payment_method",
    )


def fact_appointment_treatments(int_appointment_treatments: DataFrame, int_appointments: DataFrame) -> DataFrame:
    """One row per treatment line and matching appointment row, with the appointment's keys.

    Lines of inactive or unknown treatments are kept.
    """
    return int_appointment_treatments.join(_appointment_keys(int_appointments), "appointment_id", "left").select(
        "appointment_treatment_id",
        "appointment_id",
        "treatment_code",
        "patient_id",
        "doctor_id",
        "clinic_id",
        "date_id",
        "actual_price",
    )
