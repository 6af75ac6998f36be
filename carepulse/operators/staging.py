"""Staging: clean and type each raw extract.

Each job is a projection over one raw table: it keeps every row (no filtering,
de-duplication or imputation), trims padding, folds enumerations to one case, repairs
appointment clinic keys and casts text to dates, decimals, integers and booleans.  Casts are
strict, so a value that cannot be read fails the job rather than becoming NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.functions.cleaning import (
    clean_trim,
    iso_date,
    mixed_date,
    money,
    repaired_clinic_key,
    time_of_day,
    trim_lower,
    trim_upper,
)


def stg_clinics(raw: DataFrame) -> DataFrame:
    """Clinics: trade name kept exactly as given (padding too), city folded to upper case."""
    return raw.select(
        F.col("clinic_id"),
        F.col("name").alias("clinic_name"),
        trim_upper("city").alias("city"),
        clean_trim("director_name").alias("director_name"),
        iso_date("opened_date").alias("opened_date"),
        F.col("is_active").cast("boolean").alias("is_active"),
    )


def stg_doctors(raw: DataFrame) -> DataFrame:
    """Doctors: names trimmed, specialty upper case, contract type lower case."""
    return raw.select(
        F.col("doctor_id"),
        clean_trim("first_name").alias("first_name"),
        clean_trim("last_name").alias("last_name"),
        trim_upper("specialty").alias("specialty"),
        F.col("primary_clinic_id"),
        trim_lower("contract_type").alias("contract_type"),
        iso_date("hire_date").alias("hire_date"),
        F.col("is_active").cast("boolean").alias("is_active"),
    )


def stg_patients(raw: DataFrame) -> DataFrame:
    """Patients: birth dates in either format; NULL, empty and N/A insurers kept apart."""
    return raw.select(
        F.col("patient_id"),
        clean_trim("first_name").alias("first_name"),
        clean_trim("last_name").alias("last_name"),
        mixed_date("birth_date").alias("birth_date"),
        clean_trim("gender").alias("gender"),
        trim_upper("city").alias("city"),
        clean_trim("phone").alias("phone"),
        trim_lower("email").alias("email"),
        clean_trim("insurance_company").alias("insurance_company"),
        clean_trim("insurance_number").alias("insurance_number"),
        iso_date("registration_date").alias("registration_date"),
        F.col("primary_clinic_id"),
    )


def stg_treatments_catalog(raw: DataFrame) -> DataFrame:
    """Treatment catalogue, inactive treatments included; a missing flag stays NULL."""
    return raw.select(
        F.col("treatment_code"),
        clean_trim("treatment_name").alias("treatment_name"),
        trim_upper("specialty").alias("specialty"),
        money("base_price").alias("base_price"),
        F.col("duration_minutes").cast("int").alias("duration_minutes"),
        F.col("is_active").cast("boolean").alias("is_active"),
    )


def stg_appointments(raw: DataFrame) -> DataFrame:
    """Appointments: clinic keys repaired, mixed dates and times read, enums lower case.

    The copies of the doctor's specialty and the clinic's city taken at booking time are
    dropped; the masters are the source of truth for both.
    """
    return raw.select(
        F.col("appointment_id"),
        F.col("patient_id"),
        F.col("doctor_id"),
        repaired_clinic_key("clinic_id").alias("clinic_id"),
        mixed_date("scheduled_date").alias("scheduled_date"),
        time_of_day("scheduled_time").alias("scheduled_time"),
        trim_lower("status").alias("status"),
        trim_lower("appointment_type").alias("appointment_type"),
    )


def stg_appointment_treatments(raw: DataFrame) -> DataFrame:
    """Treatment lines: integer line id and decimal price; the always-empty notes dropped."""
    return raw.select(
        F.col("id").cast("int").alias("appointment_treatment_id"),
        F.col("appointment_id"),
        F.col("treatment_code"),
        money("actual_price").alias("actual_price"),
    )


def stg_billing(raw: DataFrame) -> DataFrame:
    """Invoices: decimal amounts, ISO billing date, status and method lower case.

    Nothing is filtered: cancelled, unpaid and re-sent invoices all remain.
    """
    return raw.select(
        F.col("billing_id"),
        F.col("appointment_id"),
        F.col("patient_id"),
        money("total_amount").alias("total_amount"),
        money("insurance_covered").alias("insurance_covered"),
        money("patient_copay").alias("patient_copay"),
        iso_date("billing_date").alias("billing_date"),
        trim_lower("payment_status").alias("payment_status"),
        trim_lower("payment_method").alias("payment_method"),
    )


STAGING_JOBS = {
    "clinics": stg_clinics,
    "doctors": stg_doctors,
    "patients": stg_patients,
    "treatments_catalog": stg_treatments_catalog,
    "appointments": stg_appointments,
    "appointment_treatments": stg_appointment_treatments,
    "billing": stg_billing,
}
