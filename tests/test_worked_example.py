"""A small delivery with answers worked out by hand.

The rows are made up for the test.  They cover namesake doctors (D1 and D3 are both Ana
Ruiz), an inactive clinic and an inactive treatment, a cancelled invoice, an invoice of an
appointment that does not exist (A9), mixed date and clinic-key formats, and the fan-out of
matching invoices to every completed appointment of the same doctor, clinic and month.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from carepulse.operators import quality, reports
from carepulse.plans.warehouse import Warehouse

D = Decimal


def text_frame(spark, columns: str, rows: list[tuple]):
    schema = ", ".join(f"{c} string" for c in columns.split(","))
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def example(spark):
    raw = {
        "clinics": text_frame(
            spark,
            "clinic_id,name,city,address,phone,director_name,opened_date,is_active",
            [
                ("CLIN-001", "North", "madrid", "Street 1", None, "Dr A", "2010-01-01", "True"),
                ("CLIN-002", "South", " Madrid ", "Street 2", None, "Dr B", "2011-01-01", "False"),
            ],
        ),
        "doctors": text_frame(
            spark,
            "doctor_id,first_name,last_name,specialty,primary_clinic_id,contract_type,hire_date,is_active",
            [
                ("D1", "Ana", "Ruiz", "cardiologia", "CLIN-001", "employee", "2015-01-01", "True"),
                ("D2", "Luis", "Gil", "Pediatria", "CLIN-002", "Contractor", "2016-01-01", "True"),
                ("D3", "Ana", "Ruiz", "CARDIOLOGIA", "CLIN-002", "employee", "2017-01-01", "True"),
            ],
        ),
        "patients": text_frame(
            spark,
            "patient_id,first_name,last_name,birth_date,gender,city,phone,email,insurance_company,"
            "insurance_number,registration_date,primary_clinic_id",
            [
                ("P1", "Eva", "Sol", "1980-05-01", "F", "madrid", "+99 1", "eva@x.test", "Alba", "N1", "2020-01-01", "CLIN-001"),
                ("P2", "Leo", "Mar", "5/3/1990", "M", "madrid", "+99 2", "leo@x.test", "", "", "2020-01-01", "CLIN-001"),
                ("P3", "Ona", "Rio", "1975-12-31", "O", "madrid", "+99 3", "ona@x.test", "N/A", "N/A", "2020-01-01", "CLIN-002"),
            ],
        ),
        "treatments_catalog": text_frame(
            spark,
            "treatment_code,treatment_name,specialty,base_price,duration_minutes,is_active",
            [
                ("T1", "ECG", "cardiologia", "100", "15", "True"),
                ("T2", "Vaccine", "pediatria", "50", "10", "True"),
                ("T3", "Holter", "cardiologia", "190.5", "30", "False"),
            ],
        ),
        "appointments": text_frame(
            spark,
            "appointment_id,patient_id,doctor_id,clinic_id,scheduled_date,scheduled_time,status,"
            "appointment_type,doctor_specialty,clinic_city",
            [
                ("A1", "P1", "D1", "CLIN-001", "2024-03-03", "9:30", "Completed", "review", "x", "x"),
                ("A2", "P2", "D1", "C001", "04/03/2024", "10:00", "COMPLETED", "review", "x", "x"),
                ("A3", "P3", "D2", "C2", "2024-04-06", "11:15:00", "completed", "first_visit", "x", "x"),
                ("A4", "P1", "D3", "CLIN-002", "8/4/2024", "12:00", "completed", "review", "x", "x"),
                ("A5", "P2", "D2", "CLIN-002", "2024-04-08", "08:00", "no_show", "first_visit", "x", "x"),
            ],
        ),
        "appointment_treatments": text_frame(
            spark,
            "id,appointment_id,treatment_code,actual_price,notes",
            [
                ("1", "A1", "T1", "100", None),
                ("2", "A2", "T1", "110", None),
                ("3", "A2", "T3", "190", None),
                ("4", "A3", "T2", "50", None),
                ("5", "A4", "T1", "120", None),
                ("6", "A9", "T2", "30", None),
            ],
        ),
        "billing": text_frame(
            spark,
            "billing_id,appointment_id,patient_id,total_amount,insurance_covered,patient_copay,"
            "billing_date,payment_status,payment_method",
            [
                ("I1", "A1", "P1", "100", "80", "20", "2024-05-01", "paid", "insurance"),
                ("I2", "A2", "P2", "300", "0", "300", "2024-05-01", "pending", "direct"),
                ("I3", "A3", "P3", "50", "0", "50", "2024-05-01", "cancelled", "insurance"),
                ("I4", "A4", "P1", "120", "60", "40", "2024-05-01", "paid", "insurance"),
                ("I5", "A9", "P2", "30", None, "30", "2024-05-01", "paid", "direct"),
            ],
        ),
    }
    return Warehouse(raw, as_of="2025-01-01", run_ts="2025-01-01 00:00:00")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_revenue_by_clinic_month(example):
    got = rows(reports.revenue_by_clinic_month(example["gold_financial_analytics"]))
    assert got == sorted([(None, None, None, D("30.00")), ("North", 2024, 3, D("400.00")), ("South", 2024, 4, D("170.00"))], key=repr)


def test_top_doctors_by_completed_merges_namesakes(example):
    got = [tuple(r) for r in reports.top_doctors_by_completed(example["gold_medical_performance"]).collect()]
    assert got == [("Ana Ruiz", 3), ("Luis Gil", 1)]


def test_treatment_cost_uses_the_doctors_specialty(example):
    got = rows(reports.treatment_cost_by_specialty(example["fact_appointment_treatments"], example["gold_medical_performance"]))
    assert got == sorted([("CARDIOLOGIA", 130.0, D("520.00")), ("PEDIATRIA", 50.0, D("50.00"))], key=repr)


def test_revenue_source_share(example):
    got = rows(reports.revenue_source_share(example["gold_financial_analytics"]))
    assert got == sorted([("Insurance", D("220.00"), 2, 36.67), ("Direct", D("380.00"), 3, 63.33)], key=repr)


def test_top_treatments_by_billing_skips_inactive(example):
    got = [tuple(r) for r in reports.top_treatments_by_billing(example["fact_appointment_treatments"], example["dim_treatment"]).collect()]
    assert got == [("ECG", D("330.00")), ("Vaccine", D("80.00"))]


def test_completed_by_clinic_month(example):
    got = rows(reports.completed_by_clinic_month(example["gold_medical_performance"]))
    assert got == sorted([(2024, 3, "North", 2), (2024, 4, "South", 2)], key=repr)


def test_revenue_by_clinic(example):
    got = rows(reports.revenue_by_clinic(example["gold_financial_analytics"]))
    expected = [
        ("North", D("400.00"), D("80.00"), D("320.00"), 2),
        ("South", D("170.00"), D("60.00"), D("90.00"), 2),
        (None, D("30.00"), None, D("30.00"), 1),
    ]
    assert got == sorted(expected, key=repr)


def test_insurance_coverage_by_clinic(example):
    got = rows(reports.insurance_coverage_by_clinic(example["gold_financial_analytics"]))
    expected = [
        ("South", D("170.00"), D("60.00"), D("20.00"), 35.29, 1, 1),
        ("North", D("400.00"), D("80.00"), D("0.00"), 20.0, 1, 1),
        (None, D("30.00"), None, None, None, 0, 1),
    ]
    assert got == sorted(expected, key=repr)


def test_bill_stats_by_specialty_is_inflated_by_the_pairing(example):
    got = rows(reports.bill_stats_by_specialty(example["gold_financial_analytics"], example["gold_medical_performance"]))
    expected = [
        ("CARDIOLOGIA", 3, 184.0, D("100.00"), D("300.00"), D("920.00")),
        ("PEDIATRIA", 1, 50.0, D("50.00"), D("50.00"), D("50.00")),
    ]
    assert got == sorted(expected, key=repr)


def test_top_doctors_by_revenue(example):
    got = rows(reports.top_doctors_by_revenue(example["gold_financial_analytics"]))
    expected = [
        ("Ana Ruiz", "North", 2, D("400.00"), 200.0, D("80.00")),
        ("Ana Ruiz", "South", 1, D("120.00"), 120.0, D("60.00")),
        ("Luis Gil", "South", 1, D("50.00"), 50.0, D("0.00")),
        (None, None, 1, D("30.00"), 30.0, None),
    ]
    assert got == sorted(expected, key=repr)


def test_top_treatments_by_frequency(example):
    got = [tuple(r) for r in reports.top_treatments_by_frequency(example["fact_appointment_treatments"], example["dim_treatment"]).collect()]
    assert got == [("ECG", 3, D("330.00"), 110.0), ("Vaccine", 2, D("80.00"), 40.0)]


def test_revenue_by_payment_method(example):
    got = rows(reports.revenue_by_payment_method(example["fact_billing"]))
    assert got == sorted([("insurance", D("270.00")), ("direct", D("330.00"))], key=repr)


def test_audits(example):
    fin, med = example["gold_financial_analytics"], example["gold_medical_performance"]
    assert [tuple(r) for r in quality.orphan_billings(fin).collect()] == [(1, 5)]
    assert [tuple(r) for r in quality.orphan_appointments(med).collect()] == [(0,)]
    assert [tuple(r) for r in quality.doctors_missing_from_medical(fin, med).collect()] == [(None,)]


def test_quality_report_flags_only_the_unknown_doctor(example):
    report = {(r.table_name, r.column_name, r.rule): (r.failures, r.status) for r in quality.quality_report(example).collect()}
    assert len(report) == 53
    failing = {k: v for k, v in report.items() if v[1] == "fail"}
    assert failing == {("gold_financial_analytics", "doctor_id", "not_null"): (1, "fail")}


def test_staging_rules(example):
    appointments = {r.appointment_id: r for r in example["stg_appointments"].collect()}
    assert appointments["A2"].clinic_id == "CLIN-001" and str(appointments["A2"].scheduled_date) == "2024-03-04"
    assert appointments["A3"].clinic_id == "CLIN-002" and appointments["A1"].scheduled_time == "09:30:00"
    dates = {str(r.date_id): (r.day_of_week, r.is_weekend) for r in example["dim_date"].collect()}
    assert dates["2024-03-03"] == (0, True) and dates["2024-03-04"] == (1, False) and dates["2024-04-06"] == (6, True)
    patients = {r.patient_id: r for r in example["dim_patient"].collect()}
    assert patients["P3"].age == 50 and str(patients["P2"].birth_date) == "1990-03-05"
    assert {r.treatment_code for r in example["dim_treatment"].collect()} == {"T1", "T2"}
