"""A refresh with a second delivery equals a full build over both deliveries."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carepulse.plans import incremental, warehouse
from carepulse.sources.extracts import EXTRACT_NAMES, read_extract, read_extracts
from tests.conftest import data_root, normalised

AS_OF = "2025-01-01"
RUN_TS = "2025-01-01 00:00:00"


def split_delivery(source: Path, first: Path, second: Path, share: float) -> None:
    """Cut each growing extract in file order: the first ``share`` of rows arrive first."""
    first.mkdir(parents=True)
    second.mkdir(parents=True)
    for name in EXTRACT_NAMES:
        table = pq.read_table(source / f"{name}.parquet")
        if name in incremental.GROWING_EXTRACTS:
            cut = int(table.num_rows * share)
            pq.write_table(table.slice(0, cut), first / f"{name}.parquet")
            pq.write_table(table.slice(cut), second / f"{name}.parquet")
        else:
            pq.write_table(table, first / f"{name}.parquet")


def stored_rows(spark, root):
    stored = warehouse.Warehouse.from_stored(spark, root)
    names = [n for n, layer in warehouse.STORED_LAYERS.items() if layer != "staging"]
    return {n: normalised([tuple(r) for r in stored.model(n).collect()]) for n in names}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_equals_full_rebuild_and_is_idempotent(spark, folder):
    scratch = Path(tempfile.mkdtemp(prefix="carepulse-refresh-"))
    split_delivery(data_root() / folder, scratch / "first", scratch / "second", 0.8)
    root = str(scratch / "warehouse")
    warehouse.build_warehouse(spark, read_extracts(spark, str(scratch / "first")), root, AS_OF, RUN_TS)
    second = {n: read_extract(spark, str(scratch / "second"), n) for n in incremental.GROWING_EXTRACTS}
    report = incremental.refresh_warehouse(spark, root, second, "second", AS_OF, RUN_TS).collect()
    assert any(r.action == "rewrote periods" for r in report)

    full_root = str(scratch / "full")
    warehouse.build_warehouse(spark, read_extracts(spark, str(data_root() / folder)), full_root, AS_OF, RUN_TS)
    expected = stored_rows(spark, full_root)
    refreshed = stored_rows(spark, root)
    for name, rows in expected.items():
        assert refreshed[name] == rows, name

    incremental.refresh_warehouse(spark, root, second, "second", AS_OF, RUN_TS).collect()
    again = stored_rows(spark, root)
    for name, rows in expected.items():
        assert again[name] == rows, name


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_masters_reach_every_model_and_merging_twice_changes_nothing(spark, folder):
    """The earlier clinics, doctors and treatments are made up from the later ones."""
    raw = read_extracts(spark, str(data_root() / folder))
    labels = {"clinics": ("clinic_id", "name"), "doctors": ("doctor_id", "specialty"), "treatments_catalog": ("treatment_code", "base_price")}
    earlier = dict(raw)
    for name, (key, label) in labels.items():
        changed = F.when(F.col(key).endswith("4"), "12").otherwise(F.col(label))
        earlier[name] = raw[name].where(~F.col(key).endswith("1")).withColumn(label, changed)
    base = tempfile.mkdtemp(prefix="carepulse-masters-")
    warehouse.build_warehouse(spark, earlier, f"{base}/merged", AS_OF, RUN_TS)
    warehouse.build_warehouse(spark, raw, f"{base}/full", AS_OF, RUN_TS)
    expected = stored_rows(spark, f"{base}/full")
    assert stored_rows(spark, f"{base}/merged") != expected

    delivery = {name: raw[name] for name in labels}
    report = {r.table_name for r in incremental.refresh_warehouse(spark, f"{base}/merged", delivery, "masters", AS_OF, RUN_TS).collect()}
    assert not report & {"fact_billing", "fact_appointment_treatments", "int_appointments", "dim_patient", "dim_date"}
    for name, rows in stored_rows(spark, f"{base}/merged").items():
        assert rows == expected[name], name
    again = incremental.refresh_warehouse(spark, f"{base}/merged", delivery, "masters", AS_OF, "2025-02-02 00:00:00")
    assert again.collect() == []
    assert stored_rows(spark, f"{base}/merged") == expected


def test_a_merge_searches_each_table_once_for_what_shows_changed_masters(spark, monkeypatch):
    """Appointments of the test are sent twice or have no clinic, doctor, date or id."""
    raw = read_extracts(spark, str(data_root() / "sf0.001"))
    visits = raw["appointments"]
    for i, empty in enumerate((["clinic_id"], ["doctor_id", "scheduled_date"], ["appointment_id"], [])):
        some = raw["appointments"].where(F.col("appointment_id").endswith(f"{i}"))
        visits = visits.unionByName(some.withColumns({c: F.lit(None).cast("string") for c in empty}))
    raw["appointments"] = visits
    earlier = dict(raw)
    for name, key, label in (("clinics", "clinic_id", "city"), ("doctors", "doctor_id", "specialty")):
        earlier[name] = raw[name].where(~F.col(key).endswith("1")).withColumn(label, F.when(~F.col(key).endswith("4"), F.col(label)).otherwise("12"))
    base = tempfile.mkdtemp(prefix="carepulse-masters-")
    warehouse.build_warehouse(spark, earlier, f"{base}/merged", AS_OF, RUN_TS)
    warehouse.build_warehouse(spark, raw, f"{base}/full", AS_OF, RUN_TS)

    searched, find = [], incremental._periods

    def periods(rows):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        searched.append(sum(line.endswith("parquet") for line in plan.splitlines()))
        return find(rows)

    monkeypatch.setattr(incremental, "_periods", periods)
    incremental.refresh_warehouse(spark, f"{base}/merged", {n: raw[n] for n in ("clinics", "doctors")}, "masters", AS_OF, RUN_TS)
    assert searched == [1, 1, 1]
    expected = stored_rows(spark, f"{base}/full")
    for name, rows in stored_rows(spark, f"{base}/merged").items():
        assert rows == expected[name], name


def test_gold_rows_are_not_shuffled_again_on_their_way_from_a_mart(spark):
    df = spark.range(9).selectExpr("id year", "id month")
    plans = [warehouse.storage_frame("gold_medical_performance", df, by_period=x)._jdf.queryExecution().toString() for x in (False, True)]
    assert ["Exchange" in x for x in plans] == [True, False]


def test_new_rows_are_added_beside_the_stored_ones(spark):
    """Made-up rows: an invoice that waits for its appointment, an appointment sent twice, keys that are NULL."""

    def extract(columns, *rows):
        return spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"{c} string" for c in columns.split()))

    def appointments(*rows):
        columns = "appointment_id patient_id doctor_id clinic_id scheduled_date scheduled_time status appointment_type"
        return extract(columns, *[(key, "P1", "D1", "CLIN-001", day, "09:00", "completed", "review") for key, day in rows])

    def billing(*rows):
        columns = "billing_id appointment_id patient_id total_amount insurance_covered patient_copay billing_date payment_status payment_method"
        return extract(columns, *[(key, visit, "P1", "9.50", "0", "9.50", "2024-03-01", "paid", "direct") for key, visit in rows])

    def lines(*rows):
        return extract("id appointment_id treatment_code actual_price", *[(key, visit, "T1", "9.50") for key, visit in rows])

    masters = {
        "clinics": extract("clinic_id name city director_name opened_date is_active", ("CLIN-001", "North", "A", "B", "2001-01-01", "true")),
        "doctors": extract(
            "doctor_id first_name last_name specialty primary_clinic_id contract_type hire_date is_active",
            ("D1", "Ann", "Lee", "X", "CLIN-001", "full", "2001-01-01", "true"),
        ),
        "patients": extract(
            "patient_id first_name last_name birth_date gender city phone email insurance_company insurance_number registration_date primary_clinic_id",
            ("P1", "Bo", "Ray", "1990-01-01", "F", "A", "1", "b@example.org", "", "", "2020-01-01", "CLIN-001"),
        ),
        "treatments_catalog": extract(
            "treatment_code treatment_name specialty base_price duration_minutes is_active", ("T1", "Check", "X", "9.50", "10", "true")
        ),
    }
    first = {
        "appointments": appointments(("A1", "2024-01-05"), ("A2", "2024-02-05"), ("A3", None), (None, "2024-02-06")),
        "billing": billing(("B1", "A1"), ("B2", "A4"), ("B3", "A9"), ("B4", None), ("B5", "A3")),
        "appointment_treatments": lines(("1", "A1"), ("2", "A2"), ("3", None)),
    }
    second = {
        "appointments": appointments(("A4", "2024-02-07"), ("A1", "2024-01-05"), ("A3", None), (None, "2024-03-06")),
        "billing": billing(("B6", "A2"), ("B7", "A4"), ("B8", None), ("B9", "A8")),
        "appointment_treatments": lines(("4", "A4"), ("5", "A1")),
    }
    base = tempfile.mkdtemp(prefix="carepulse-added-")
    warehouse.build_warehouse(spark, masters | first, f"{base}/merged", AS_OF, RUN_TS)
    marts = [*incremental.PERIOD_MARTS, *incremental.PERIOD_MARTS.values()]
    stored = {p for name in marts for p in Path(warehouse.table_path(f"{base}/merged", name)).glob("year=2024/*/*.parquet")}
    incremental.refresh_warehouse(spark, f"{base}/merged", second, "second", AS_OF, RUN_TS)
    assert stored and all(p.exists() for p in stored)

    both = {name: first[name].unionByName(second[name]) for name in first}
    warehouse.build_warehouse(spark, masters | both, f"{base}/full", AS_OF, RUN_TS)
    expected = stored_rows(spark, f"{base}/full")
    for name, rows in stored_rows(spark, f"{base}/merged").items():
        assert rows == expected[name], name
