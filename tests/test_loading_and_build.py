"""Loading extracts, building the warehouse and reading it back."""

from __future__ import annotations

import contextlib
import io
import shutil
import tempfile
import warnings
from pathlib import Path

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from carepulse.operators import reports
from carepulse.operators.reference_sql import reference_sql
from carepulse.plans import jobs, loading, warehouse
from carepulse.sources.extracts import EXTRACT_NAMES, read_extract, read_extracts
from tests.conftest import assert_same_rows


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="carepulse-test-")


def test_load_reports_rows_and_keeps_text(spark, small_dir, workdir):
    report = loading.load_raw_extracts(spark, small_dir, f"{workdir}/raw")
    assert_same_rows(report, small_dir, reference_sql("load_raw_extracts"))
    raw = loading.read_raw_tables(spark, f"{workdir}/raw")
    for name in EXTRACT_NAMES:
        assert all(t == "string" for _, t in raw[name].dtypes)
    # Only the exact text \N is NULL in patients.
    marker = raw["patients"].where(F.col("insurance_company") == "\\N").count()
    assert marker == 0


def test_rows_are_counted_by_the_write_and_ml_jobs_still_run(spark, small_dir, workdir):
    before = set(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    loading.load_raw_extracts(spark, small_dir, f"{workdir}/raw")
    jobs_run = set(spark.sparkContext.statusTracker().getJobIdsForGroup(None)) - before
    # One job per extract for its write and at most one for its schema, none to count.
    assert len(jobs_run) <= 2 * len(EXTRACT_NAMES)
    data = spark.createDataFrame([("a",), ("b",), ("a",)], "label string")
    assert StringIndexer(inputCol="label", outputCol="i").fit(data).labels == ["a", "b"]


def test_load_twice_gives_identical_tables(spark, small_dir, workdir):
    loading.load_raw_extracts(spark, small_dir, f"{workdir}/raw")
    first = {n: sorted(map(tuple, df.collect()), key=repr) for n, df in loading.read_raw_tables(spark, f"{workdir}/raw").items()}
    loading.load_raw_extracts(spark, small_dir, f"{workdir}/raw")
    second = {n: sorted(map(tuple, df.collect()), key=repr) for n, df in loading.read_raw_tables(spark, f"{workdir}/raw").items()}
    assert first == second


def test_missing_extract_is_skipped_and_earlier_table_kept(spark, small_dir, workdir):
    partial = Path(workdir) / "partial"
    partial.mkdir()
    for name in EXTRACT_NAMES:
        if name != "billing":
            shutil.copy(Path(small_dir) / f"{name}.parquet", partial / f"{name}.parquet")
    loading.load_raw_extracts(spark, small_dir, f"{workdir}/raw")
    with warnings.catch_warnings(record=True) as caught:
        warnings.simplefilter("always")
        report = {r.table_name: r for r in loading.load_raw_extracts(spark, str(partial), f"{workdir}/raw").collect()}
    assert report["billing"].loaded is False and report["billing"].row_count is None
    assert any("billing" in str(w.message) for w in caught)
    assert spark.read.parquet(f"{workdir}/raw/billing").count() == read_extract(spark, small_dir, "billing").count()


def test_csv_round_trip_keeps_null_empty_and_na_apart(spark, small_dir, workdir):
    csv_dir = Path(workdir) / "csv"
    for name in EXTRACT_NAMES:
        df = read_extract(spark, small_dir, name)
        if name == "patients":
            # The patients extract writes its NULLs as the marker text.
            df = df.select([F.coalesce(F.col(c), F.lit("\\N")).alias(c) for c in df.columns])
        (
            df.coalesce(1)
            .write.option("header", True)
            .option("escape", '"')
            .option("quoteAll", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", "")
            .csv(str(csv_dir / f"{name}.csv"))
        )
    from_csv = read_extracts(spark, str(csv_dir), fmt="csv")
    from_parquet = read_extracts(spark, small_dir)
    def states(df):
        state = (
            F.when(F.col("insurance_company").isNull(), "null")
            .when(F.col("insurance_company") == "", "empty")
            .when(F.col("insurance_company") == "N/A", "na")
            .otherwise("insured")
        )
        return sorted(tuple(r) for r in df.groupBy(state.alias("s")).count().collect())

    assert states(from_csv["patients"]) == states(from_parquet["patients"])
    assert from_csv["clinics"].orderBy("clinic_id").collect() == from_parquet["clinics"].orderBy("clinic_id").collect()
    csv_models = warehouse.Warehouse(from_csv, as_of="2025-01-01", run_ts="2025-01-01 00:00:00")
    parquet_models = warehouse.Warehouse(from_parquet, as_of="2025-01-01", run_ts="2025-01-01 00:00:00")
    for name in ("stg_clinics", "stg_doctors", "stg_patients", "stg_treatments_catalog", "stg_appointments",
                 "stg_appointment_treatments", "stg_billing", "gold_financial_analytics"):
        got = sorted(map(tuple, csv_models.model(name).collect()), key=repr)
        assert got == sorted(map(tuple, parquet_models.model(name).collect()), key=repr), name


def test_build_counts_rereads_and_rebuilds_identically(spark, small_dir, workdir):
    raw = read_extracts(spark, small_dir)
    out = f"{workdir}/warehouse"
    counts = warehouse.build_warehouse(spark, raw, out, as_of="2025-01-01", run_ts="2025-01-01 00:00:00")
    expected = {r.table_name: r.row_count for r in counts.collect()}
    stored = warehouse.Warehouse.from_stored(spark, out, raw)
    for name, n in expected.items():
        assert stored.model(name).count() == n, name
    fin = stored.model("gold_financial_analytics")
    assert fin.columns[:2] == ["year", "month"] and dict(fin.dtypes)["year"] == "bigint"
    first = sorted(map(tuple, reports.revenue_by_clinic_month(fin).collect()), key=repr)
    warehouse.build_warehouse(spark, raw, out, as_of="2025-01-01", run_ts="2025-01-01 00:00:00")
    again = warehouse.Warehouse.from_stored(spark, out, raw)
    second = sorted(map(tuple, reports.revenue_by_clinic_month(again.model("gold_financial_analytics")).collect()), key=repr)
    assert first == second
    lazily = sorted(map(tuple, jobs.revenue_by_clinic_month(spark, small_dir).collect()), key=repr)
    assert first == lazily


def test_build_job_matches_sql(spark, small_dir):
    assert_same_rows(jobs.build_warehouse(spark, small_dir), small_dir, reference_sql("build_warehouse"))


def test_gold_reads_prune_partitions(spark, small_dir, workdir):
    raw = read_extracts(spark, small_dir)
    out = f"{workdir}/warehouse"
    warehouse.build_warehouse(spark, raw, out, as_of="2025-01-01", run_ts="2025-01-01 00:00:00")
    fin = warehouse.Warehouse.from_stored(spark, out, raw).model("gold_financial_analytics")
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        fin.where((F.col("year") == 2023) & (F.col("month") == 3)).explain("formatted")
    plan = buffer.getvalue()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_malformed_value_fails_the_build(spark, small_dir, workdir):
    raw = read_extracts(spark, small_dir)
    # A made-up invoice amount written with a decimal comma, which cannot be read as money.
    bad = raw["billing"].limit(3).withColumn("total_amount", F.lit("12,5"))
    raw["billing"] = raw["billing"].unionByName(bad)
    with pytest.raises(Exception) as failure:
        warehouse.build_warehouse(spark, raw, f"{workdir}/warehouse", as_of="2025-01-01", run_ts="2025-01-01 00:00:00")
    assert "12,5" in str(failure.value) or "CAST_INVALID_INPUT" in str(failure.value)
