"""Rows set aside and accepted: reasons, completeness, and a build from what was accepted."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from carepulse.operators.staging import STAGING_JOBS
from carepulse.plans import quarantine, warehouse
from carepulse.plans.loading import read_raw_tables
from carepulse.sources.extracts import read_extracts
from tests.conftest import data_root

# Values made up for the test that staging cannot read, with some that it can.
BILLING = [
    ("BIL-1", "10.00", "2024-01-01"),
    ("BIL-1", "10.00", "2024-01-01"),
    ("BIL-1", "10.00", "2024-01-01"),
    ("BIL-2", "ten", "2024-01-01"),
    ("BIL-2", "ten", "2024-01-01"),
    ("BIL-3", "1.005", "01/02/2024"),
    (None, "1", "2024-01-01"),
    (None, "x", None),
    ("BIL-4", "1", None),
    ("BIL-4", "2", None),
    ("BIL-4", "2", None),
    ("BIL-5", None, None),
    ("BIL-6", "123456789.00", "2024-01-01"),
    ("BIL-7", "", "2024-01-01"),
    ("BIL-2", "3", "2024-01-01"),
]


def test_first_reason_counts(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "COPIES", 1)
    columns = "billing_id string, total_amount string, billing_date string, reason string, copies string"
    raw = spark.createDataFrame([(*r, "own", None) for r in BILLING], columns)
    for c in ("insurance_covered", "patient_copay"):
        raw = raw.selectExpr("*", f"'0' {c}")
    out = tempfile.mkdtemp(prefix="carepulse-quarantine-")
    report = quarantine.quarantine_extracts(spark, {"billing": raw}, out).collect()
    assert {(r.row_key, r.reason): r.rows for r in report} == {
        ("BIL-1", "repeat"): 2,
        ("BIL-2", "malformed"): 2,
        ("BIL-3", "malformed"): 1,
        (None, "no_key"): 1,
        (None, "malformed"): 1,
        ("BIL-4", "repeat"): 1,
        ("BIL-4", "conflict"): 2,
        ("BIL-6", "malformed"): 1,
        ("BIL-7", "malformed"): 1,
    }
    accepted = spark.read.parquet(f"{out}/accepted/billing")
    aside = spark.read.parquet(f"{out}/set_aside/billing")
    assert sorted(r.billing_id for r in accepted.collect()) == ["BIL-1", "BIL-2", "BIL-5"]
    assert aside.columns == [*raw.columns, "reason_"]
    assert Counter(accepted.union(aside.select(raw.columns)).collect()) == Counter(raw.collect())


def test_only_rows_in_doubt_are_compared(spark, monkeypatch):
    """Lines made up for the test; ids are compared as numbers."""
    lines = [("1", "A", "5"), ("2", "A", "5"), ("02", "A", "5"), ("3", None, None), ("3", None, None), ("4", "A", "five"), (None, "A", "5"), (None, "A", "5"), ("5", None, None), ("x", "A", "5")]
    raw = spark.createDataFrame(lines, "id string, appointment_id string, actual_price string").selectExpr("*", "'T' key", "'T' shared")
    compared, sort = [], quarantine.sorted_rows
    monkeypatch.setattr(quarantine, "sorted_rows", lambda df, name: compared.extend(df.collect()) or sort(df, name))
    out = tempfile.mkdtemp(prefix="carepulse-quarantine-")
    report = quarantine.quarantine_extracts(spark, {"appointment_treatments": raw}, out).collect()
    assert Counter(r.id for r in compared) == Counter(["2", "02", "3", "3", "4", None, None, "x"])
    assert {(r.row_key, r.reason): r.rows for r in report} == {
        ("2", "conflict"): 1,
        ("02", "conflict"): 1,
        ("3", "repeat"): 1,
        ("4", "malformed"): 1,
        (None, "no_key"): 2,
        ("x", "malformed"): 1,
    }
    accepted = spark.read.parquet(f"{out}/accepted/appointment_treatments")
    assert accepted.columns == raw.columns and sorted(r.id for r in accepted.collect()) == ["1", "3", "5"]


def test_only_rows_with_equal_hashes_are_gathered_and_they_are_compared_whole(spark, monkeypatch):
    gathered = []
    monkeypatch.setattr(quarantine, "stored", lambda df, purpose: gathered.append(df.columns) or df.localCheckpoint())
    raw = spark.createDataFrame([(f"C{i % 50}", f"{i % 60}") for i in range(300)], "clinic_id string, city string").selectExpr("*", "'2024-01-01' opened_date", "'true' is_active")
    expected = Counter(r.reason for r in quarantine.sorted_rows(raw, "clinics").collect())
    assert gathered[0] == ["hash"] and expected == {"conflict": 300}
    monkeypatch.setattr(quarantine.F, "xxhash64", lambda *columns: quarantine.F.lit(1).cast("long"))
    assert Counter(r.reason for r in quarantine.sorted_rows(raw, "clinics").collect()) == expected


@pytest.mark.parametrize("value, column", [("5/13/2024", "scheduled_date"), ("2024-13-01", "scheduled_date"), ("31/4/2024", "scheduled_date"), ("", "scheduled_date"), ("25:00", "scheduled_time"), ("9h", "scheduled_time"), (" 9:30", "scheduled_time"), (" 2024-01-01", "scheduled_date"), ("5/3/2024 ", "scheduled_date"), ("9:30", "scheduled_time")])
def test_malformed_is_what_staging_fails_on(spark, value, column):
    given = {"appointment_id": "A", "patient_id": None, "doctor_id": None, "clinic_id": "C1", "scheduled_date": "2024-01-01", "scheduled_time": "09:30", "status": "x", "appointment_type": "y"}
    raw = spark.createDataFrame([tuple((given | {column: value}).values())], ", ".join(f"{c} string" for c in given))
    try:
        STAGING_JOBS["appointments"](raw).collect()
        fails = False
    except PySparkException:
        fails = True
    assert [r.reason for r in quarantine.sorted_rows(raw, "appointments").collect()] == ["malformed" if fails else None]


def test_accepted_rows_build_with_unique_keys(spark):
    raw = read_extracts(spark, str(data_root() / "odd"))
    out = tempfile.mkdtemp(prefix="carepulse-quarantine-")
    report = quarantine.quarantine_extracts(spark, raw, out)
    aside = {r.table_name: r.n for r in report.groupBy("table_name").agg({"rows": "sum"}).toDF("table_name", "n").collect()}
    accepted = read_raw_tables(spark, f"{out}/accepted")
    staged = warehouse.Warehouse(accepted)
    for name, df in raw.items():
        kept = accepted[name].count()
        assert kept + aside.get(name, 0) == df.count()
        rows = staged[f"stg_{name}"].collect()
        keys = [r[0] for r in rows]
        assert len(set(keys)) == len(keys) == kept and None not in keys
