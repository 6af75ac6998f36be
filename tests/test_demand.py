"""The demand forecast beats last year's month on held-out months, without looking ahead."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from carepulse.operators.demand import clinic_demand_forecast
from carepulse.plans import jobs
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_same_month_a_year_earlier(spark, folder):
    source = str(data_root() / folder)
    visits = jobs.stg_appointments(spark, source).select("clinic_id", "scheduled_date").where("scheduled_date is not null").collect()
    demand = Counter((clinic, day.replace(day=1)) for clinic, day in visits)
    rows = jobs.clinic_demand_forecast(spark, source).collect()
    clinics = {r.clinic_id for r in jobs.stg_clinics(spark, source).collect()}
    assert {(r.clinic_id, r.month) for r in rows} == {(c, dt.date(2024, m, 1)) for c in clinics for m in range(4, 13)}
    ours = yearly = 0.0
    for r in rows:
        assert r.forecast >= 0 and r.holdout == (r.month < dt.date(2024, 10, 1))
        if r.holdout:
            assert r.actual == demand[r.clinic_id, r.month]
            ours += (r.forecast - r.actual) ** 2
            yearly += (demand[r.clinic_id, r.month.replace(year=2023)] - r.actual) ** 2
        else:
            assert r.actual is None
    assert ours <= 0.9 * yearly, ours / yearly


def test_forecasts_use_no_later_rows_and_need_no_history(spark):
    """Appointments made up for the test: two a month in one clinic, none in the other."""
    months = [dt.date(y, m, 5) for y in (2022, 2023, 2024) for m in range(1, 13)]
    rows = [("A", day) for day in months for _ in range(2)]
    clinics = spark.createDataFrame([("A",), ("B",)], "clinic_id string")

    def forecasts(appointments):
        df = spark.createDataFrame(appointments, "clinic_id string, scheduled_date date")
        return {(r.clinic_id, r.month): (r.holdout, r.forecast) for r in clinic_demand_forecast(df, clinics).collect()}

    plain = forecasts(rows)
    assert {round(f, 6) for (c, _), (_, f) in plain.items() if c == "A"} == {2.0}
    assert {f for (c, _), (_, f) in plain.items() if c == "B"} == {0.0}
    late = forecasts(rows + [("B", dt.date(2024, 4, 1))] * 50 + [("A", dt.date(2024, 10, 1))] * 50)
    assert {k: v for k, v in late.items() if v[0]} == {k: v for k, v in plain.items() if v[0]}
    assert late["B", dt.date(2024, 11, 1)][1] > 0
    assert all(f == 0 for _, f in forecasts([]).values())
