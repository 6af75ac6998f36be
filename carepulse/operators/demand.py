"""Forecast of appointments per clinic and month.

The whole network's demand has a clear season and trend, a single clinic's is mostly chance.  So the
network is forecast from the same month a year before, scaled by how much the last twelve months grew
on the twelve before, and each clinic gets its share of the last twelve months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepulse.operators.joins import bounded_broadcast

DEFAULT_AS_OF = "2024-10-01"
HELD_OUT_MONTHS = 6
FORECAST_MONTHS = 3


def _months(first: str, n: int) -> str:
    return f"explode(sequence(add_months({first}, 0), add_months({first}, {n - 1}), interval 1 month))"


def _forecast(demand: DataFrame, clinics: DataFrame, start: str, months: int) -> DataFrame:
    """``months`` months from ``start`` on, from demand before ``start`` only.

    With under two years of demand the network is taken not to grow."""
    known = demand.where(f"month < {start}")
    recent = f"month >= add_months({start}, -12)"
    totals = known.agg(
        F.expr(f"sum(demand) filter (where {recent})").alias("last_year"),
        F.expr(f"sum(demand) filter (where month >= add_months({start}, -24) and not {recent})").alias("year_before"),
    )
    season = known.where(recent).groupBy(F.expr("month(month)").alias("season")).agg(F.sum("demand").alias("same_month"))
    shares = known.where(recent).groupBy("clinic_id").agg(F.sum("demand").alias("own"))
    network = (
        totals.select("last_year", F.expr("coalesce(last_year / nullif(year_before, 0), 1)").alias("growth"), F.expr(_months(start, months)).alias("month"))
        .join(season, F.expr("month(month) = season"), "left")
        .select("month", F.expr("growth * coalesce(same_month, 0) / nullif(last_year, 0)").alias("factor"))
    )
    rows = clinics.select("clinic_id", F.expr(_months(start, months)).alias("month"))
    return (
        rows.join(bounded_broadcast(network), "month")
        .join(shares, "clinic_id", "left")
        .select("clinic_id", "month", F.expr("coalesce(own * factor, 0d)").cast("double").alias("forecast"))
    )


def clinic_demand_forecast(stg_appointments: DataFrame, stg_clinics: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Appointments per clinic and month: forecasts for the six months before ``as_of``, the first day
    of a month, beside what came, and for the three months from it on."""
    start = f"date'{as_of}'"
    held_out = f"add_months({start}, -{HELD_OUT_MONTHS})"
    demand = (
        stg_appointments.where(f"scheduled_date < {start}")
        .groupBy("clinic_id", F.expr("trunc(scheduled_date, 'month')").alias("month"))
        .agg(F.count("*").alias("demand"))
    )
    clinics = stg_clinics.select("clinic_id")
    checked = (
        _forecast(demand, clinics, held_out, HELD_OUT_MONTHS)
        .join(demand, ["clinic_id", "month"], "left")
        .select("clinic_id", "month", F.lit(True).alias("holdout"), F.expr("coalesce(demand, 0)").alias("actual"), "forecast")
    )
    ahead = _forecast(demand, clinics, start, FORECAST_MONTHS)
    return checked.unionByName(ahead.select("clinic_id", "month", F.lit(False).alias("holdout"), F.lit(None).cast("long").alias("actual"), "forecast"))
