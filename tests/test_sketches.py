"""Approximate aggregates stay within their error bounds against exact answers."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carepulse.plans import jobs
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_patients_within_ten_percent(spark, folder):
    source = str(data_root() / folder)
    staged = jobs.stg_appointments(spark, source)
    exact = {
        (r.clinic_id, r.year, r.month): r.n
        for r in staged.groupBy(
            "clinic_id",
            F.year("scheduled_date").cast("long").alias("year"),
            F.month("scheduled_date").cast("long").alias("month"),
        )
        .agg(F.countDistinct("patient_id").alias("n"))
        .collect()
    }
    estimates = {(r.clinic_id, r.year, r.month): r.patients_est for r in jobs.approx_distinct_patients_by_clinic_month(spark, source).collect()}
    assert set(estimates) == set(exact)
    for key, n in exact.items():
        assert abs(estimates[key] - n) <= 0.1 * n, (key, estimates[key], n)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_tolerance(spark, folder):
    source = str(data_root() / folder)
    fin = jobs.gold_financial_analytics(spark, source)
    amounts = defaultdict(list)
    for r in fin.where(F.col("total_amount").isNotNull()).select("clinic_name", F.col("total_amount").cast("double").alias("a")).collect():
        amounts[r.clinic_name].append(r.a)
    result = {r.clinic_name: r for r in jobs.approx_invoice_amount_quantiles(spark, source).collect()}
    assert set(result) == set(amounts)
    for clinic, values in amounts.items():
        n = len(values)
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(result[clinic], column)
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n, (clinic, q, v)
