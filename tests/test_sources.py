"""Extract readers and SQL views."""

from __future__ import annotations

import tempfile
from pathlib import Path

from carepulse.plans import jobs
from carepulse.sources.extracts import read_csv_null_marker, read_text_csv
from carepulse.sources.tables import register_views


def test_views_answer_sql(spark, small_dir):
    w = jobs.open_warehouse(spark, small_dir)
    names = register_views(spark, {"gold_financial_analytics": w["gold_financial_analytics"]})
    assert names == ["gold_financial_analytics"]
    total = spark.sql("SELECT count(*) AS n FROM gold_financial_analytics").collect()[0].n
    assert total == w["gold_financial_analytics"].count()


def test_csv_readers_keep_quotes_padding_and_markers(spark):
    folder = Path(tempfile.mkdtemp(prefix="carepulse-csv-"))
    # Made-up rows: a quoted comma, a doubled quote, padding, an empty field and markers.
    (folder / "clinics.csv").write_text(
        'clinic_id,name,address\n'
        'CLIN-001," North ","Street 1, floor ""B"""\n'
        'CLIN-002,,\\N\n'
    )
    rows = read_text_csv(spark, str(folder / "clinics.csv")).orderBy("clinic_id").collect()
    assert rows[0].name == " North " and rows[0].address == 'Street 1, floor "B"'
    assert rows[1].name is None and rows[1].address == "\\N"
    (folder / "patients.csv").write_text("patient_id,insurance_company\nP1,\\N\nP2,\nP3,N/A\nP4,\"\"\n")
    marked = {r.patient_id: r.insurance_company for r in read_csv_null_marker(spark, str(folder / "patients.csv")).collect()}
    assert marked == {"P1": None, "P2": "", "P3": "N/A", "P4": ""}
