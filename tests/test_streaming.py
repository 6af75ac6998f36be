"""Streams deliver the batch answers once every row has arrived, across restarts."""

from __future__ import annotations

import os
import tempfile
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from carepulse.operators.reference_sql import reference_sql
from carepulse.plans import jobs
from carepulse.streaming import jobs as streams
from carepulse.streaming.sources import stream_location
from tests.conftest import assert_same_rows

STATIC = ("clinics", "doctors", "patients", "treatments_catalog", "appointment_treatments")


def deliver(source: str, landing: Path, name: str, parts: range, pieces: int = 4) -> None:
    """Write slices ``parts`` of extract ``name`` (cut into ``pieces``) as arriving files."""
    table = pq.read_table(Path(source) / f"{name}.parquet")
    folder = landing / name
    folder.mkdir(parents=True, exist_ok=True)
    size = -(-table.num_rows // pieces)
    for i in parts:
        path = folder / f"part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        stamp = time.time() - 100 + i
        os.utime(path, (stamp, stamp))


@pytest.fixture()
def landing(small_dir):
    root = Path(tempfile.mkdtemp(prefix="carepulse-landing-"))
    for name in STATIC:
        os.symlink(Path(small_dir) / f"{name}.parquet", root / f"{name}.parquet")
    return root


def test_staging_stream_restarts_without_loss_or_repeats(spark, small_dir, landing):
    out = tempfile.mkdtemp(prefix="carepulse-stream-")
    deliver(small_dir, landing, "appointments", range(0, 2))
    streams.stage_appointments_continuously(spark, str(landing), f"{out}/t", f"{out}/c", max_files_per_trigger=1)
    half = spark.read.parquet(f"{out}/t").count()
    deliver(small_dir, landing, "appointments", range(2, 4))
    streams.stage_appointments_continuously(spark, str(landing), f"{out}/t", f"{out}/c", max_files_per_trigger=1)
    result = spark.read.parquet(f"{out}/t")
    assert 0 < half < result.count()
    assert_same_rows(result, small_dir, reference_sql("stg_appointments"))


def test_completed_counts_stream_restarts(spark, small_dir, landing):
    out = tempfile.mkdtemp(prefix="carepulse-stream-")
    deliver(small_dir, landing, "appointments", range(0, 3))
    streams.count_completed_continuously(spark, str(landing), f"{out}/t", f"{out}/c", max_files_per_trigger=2)
    deliver(small_dir, landing, "appointments", range(3, 4))
    streams.count_completed_continuously(spark, str(landing), f"{out}/t", f"{out}/c", max_files_per_trigger=2)
    result = spark.read.parquet(f"{out}/t").select("year", "month", "clinic_name", "completed_appointments")
    assert_same_rows(result, small_dir, reference_sql("streaming_completed_by_clinic_month"))


@pytest.mark.parametrize(
    "runs",
    [
        [{"appointments": range(0, 4), "billing": range(0, 1)}, {"billing": range(1, 4)}],
        [{"appointments": range(0, 1), "billing": range(0, 4)}, {"appointments": range(1, 4)}],
        [{"appointments": range(3, 4), "billing": range(2, 4)}, {"appointments": range(0, 3), "billing": range(0, 2)}],
    ],
    ids=["appointments first", "invoices first", "both mixed"],
)
def test_revenue_stream_in_any_order_across_restarts(spark, small_dir, landing, runs):
    out = tempfile.mkdtemp(prefix="carepulse-stream-")
    for arrivals in runs:
        for name, parts in arrivals.items():
            deliver(small_dir, landing, name, parts)
        streams.sum_revenue_continuously(spark, str(landing), f"{out}/t", f"{out}/c", max_files_per_trigger=1)
    result = streams.read_running_revenue(spark, f"{out}/t")
    assert_same_rows(result, small_dir, reference_sql("streaming_revenue_by_clinic_month"))


def test_no_revenue_before_the_first_batch(spark, tmp_path):
    assert streams.read_running_revenue(spark, str(tmp_path / "none")).count() == 0


def test_malformed_row_stops_the_stream(spark, small_dir, landing):
    import pyarrow as pa

    out = tempfile.mkdtemp(prefix="carepulse-stream-")
    table = pq.read_table(Path(small_dir) / "appointments.parquet").slice(0, 5)
    dates = table.column("scheduled_date").to_pylist()
    dates[2] = "31/02/2024"  # an impossible date, made up for the test
    table = table.set_column(table.schema.get_field_index("scheduled_date"), "scheduled_date", pa.array(dates))
    (landing / "appointments").mkdir()
    pq.write_table(table, landing / "appointments" / "part-000.parquet")
    with pytest.raises(StreamingQueryException):
        streams.stage_appointments_continuously(spark, str(landing), f"{out}/t", f"{out}/c")


@pytest.mark.parametrize(
    "name",
    ["streaming_appointment_staging", "streaming_completed_by_clinic_month", "streaming_revenue_by_clinic_month"],
)
def test_stream_jobs_match_sql(spark, small_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, small_dir), small_dir, reference_sql(name))


def test_stream_location_as_uri(spark, tmp_path):
    (tmp_path / "billing").mkdir()
    uri = tmp_path.as_uri()
    assert stream_location(spark, uri, "billing") == f"{uri}/billing"
    with pytest.raises(FileNotFoundError):
        stream_location(spark, uri, "appointments")
