"""Jobs stay exact when one key holds a third of the rows.

The skewed copies are made up for the test from the small extracts: a third of the
appointments move to one doctor and one clinic, a third of the invoices and treatment lines
point at one appointment, which itself is repeated many times, and a third of the patients
share one phone number.
"""

from __future__ import annotations

import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carepulse.operators.reference_sql import reference_sql
from carepulse.plans import jobs
from carepulse.sources.extracts import EXTRACT_NAMES
from tests.conftest import assert_same_rows, data_root
from tests.test_identity_and_no_show import brute_force_clusters


def _replace_every_third(table: pa.Table, column: str, value: str) -> pa.Table:
    values = table.column(column).to_pylist()
    values = [value if i % 3 == 0 else v for i, v in enumerate(values)]
    return table.set_column(table.schema.get_field_index(column), column, pa.array(values, pa.string()))


@pytest.fixture(scope="module")
def skewed_dir() -> str:
    source = data_root() / "sf0.001"
    target = Path(tempfile.mkdtemp(prefix="carepulse-skew-"))
    for name in EXTRACT_NAMES:
        table = pq.read_table(source / f"{name}.parquet")
        if name == "appointments":
            table = _replace_every_third(table, "doctor_id", "DOC-0000001")
            table = _replace_every_third(table, "clinic_id", "C1")
            hot = table.slice(0, 1)
            table = pa.concat_tables([table] + [hot] * 40)
        if name in ("billing", "appointment_treatments"):
            first = pq.read_table(source / "appointments.parquet").column("appointment_id")[0].as_py()
            table = _replace_every_third(table, "appointment_id", first)
        if name == "patients":
            table = _replace_every_third(table, "phone", "+99 000 000")
        pq.write_table(table, target / f"{name}.parquet")
    return str(target)


SKEWED = [
    "fact_billing",
    "gold_financial_analytics",
    "revenue_by_clinic_month",
    "treatment_cost_by_specialty",
    "bill_stats_by_specialty",
    "top_doctors_by_revenue",
    "clinic_month_scorecard",
    "doctor_activity_summary",
    "completed_without_invoice",
    "dependency_violations",
    "relationship_orphans",
    "quality_report",
]


@pytest.mark.parametrize("name", SKEWED)
def test_hot_keys_give_exact_results(spark, skewed_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, skewed_dir), skewed_dir, reference_sql(name))


def test_hot_contact_forms_one_cluster(spark, skewed_dir):
    staged = jobs.stg_patients(spark, skewed_dir)
    expected = brute_force_clusters([tuple(r) for r in staged.select("patient_id", "email", "phone").collect()])
    got = {tuple(r) for r in jobs.patient_identity_clusters(spark, skewed_dir).collect()}
    assert got == expected
    assert max(size for _, _, size in got) >= staged.count() // 3 - 5
