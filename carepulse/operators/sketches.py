"""Approximate aggregates for large groups.

Distinct patients use HyperLogLog++ sketches and amount quantiles use Greenwald-Khanna
summaries.  Both are built map-side and merged in the shuffle, so a group's rows are never
gathered in one place, and their memory per group is fixed however large the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard error of the distinct-patient sketch; 1% keeps every group well
# within a 10% error.
DISTINCT_RELATIVE_ERROR = 0.01

# Rank accuracy of the quantile summaries: a rank error of at most 1/10000 of the group.
QUANTILE_ACCURACY = 10_000

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_patients_by_clinic_month(stg_appointments: DataFrame) -> DataFrame:
    """Estimated distinct patients per repaired clinic id, year and month, all statuses."""
    date = F.col("scheduled_date")
    return stg_appointments.groupBy(
        "clinic_id",
        F.year(date).cast("long").alias("year"),
        F.month(date).cast("long").alias("month"),
    ).agg(F.approx_count_distinct("patient_id", DISTINCT_RELATIVE_ERROR).cast("double").alias("patients_est"))


def approx_invoice_amount_quantiles(fin: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of invoice amounts per clinic name."""
    q = F.percentile_approx(F.col("total_amount").cast("double"), list(QUANTILES), QUANTILE_ACCURACY)
    return (
        fin.where(F.col("total_amount").isNotNull())
        .groupBy("clinic_name")
        .agg(q.alias("q"))
        .select(
            "clinic_name",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )
