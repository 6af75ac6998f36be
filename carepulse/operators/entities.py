"""Third normal form: one stored table per entity, plus the appointment-treatment bridge.

The staged tables are already one entity each, so these are projections.  Two change
shape: the doctor's clinic key moves next to the doctor key, and the invoice drops its
patient, which its appointment already determines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

INTERMEDIATE_COLUMNS = {
    "int_clinics": ["clinic_id", "clinic_name", "city", "director_name", "opened_date", "is_active"],
    "int_doctors": [
        "doctor_id",
        "primary_clinic_id",
        "first_name",
        "last_name",
        "specialty",
        "contract_type",
        "hire_date",
        "is_active",
    ],
    "int_patients": [
        "patient_id",
        "first_name",
        "last_name",
        "birth_date",
        "gender",
        "city",
        "phone",
        "email",
        "insurance_company",
        "insurance_number",
        "registration_date",
        "primary_clinic_id",
    ],
    "int_treatments_catalog": [
        "treatment_code",
        "treatment_name",
        "specialty",
        "base_price",
        "duration_minutes",
        "is_active",
    ],
    "int_appointments": [
        "appointment_id",
        "patient_id",
        "doctor_id",
        "clinic_id",
        "scheduled_date",
        "scheduled_time",
        "status",
        "appointment_type",
    ],
    "int_appointment_treatments": ["appointment_treatment_id", "appointment_id", "treatment_code", "actual_price"],
    "int_billing": [
        "billing_id",
        "appointment_id",
        "total_amount",
        "insurance_covered",
        "patient_copay",
        "billing_date",
        "payment_status",
        "payment_method",
    ],
}


def normalise(name: str, staged: DataFrame) -> DataFrame:
    """The 3NF projection ``name`` (``int_<entity>``) of its staged table."""
    return staged.select(*INTERMEDIATE_COLUMNS[name])
