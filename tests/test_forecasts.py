"""Forecasts and customer segments checked against brute-force versions computed here."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tidewater.plans import covid, retail


def test_covid_forecast_matches_least_squares_per_location(spark, tables):
    typed = covid.type_covid_lines(spark.read.parquet(f"{tables}/covid_daily.parquet"))
    daily = defaultdict(lambda: defaultdict(int))
    for r in typed.where("date is not null and new_cases is not null").select("location", "date", "new_cases").collect():
        daily[r.location][r.date] += r.new_cases
    got = defaultdict(dict)
    for r in covid.forecast_new_cases(typed).collect():
        got[r.location][r.days_ahead] = (r.day, r.forecast_new_cases)
    assert set(got) == set(daily)
    for location, series in daily.items():
        last = max(series)
        t = np.array([(d - last).days for d in series], dtype=float)
        y = np.array(list(series.values()), dtype=float)
        if len(t) > 1 and np.ptp(t) > 0:
            slope, intercept = np.polyfit(t, y, 1, w=np.exp(t / covid.FORECAST_MEMORY_DAYS / 2))
        else:
            slope, intercept = 0.0, float(y.mean())
        assert sorted(got[location]) == list(range(1, 15))
        for step, (day, value) in got[location].items():
            assert day == last + dt.timedelta(days=step)
            assert math.isclose(value, max(intercept + slope * step, 0.0), rel_tol=1e-6, abs_tol=1e-4)


def test_covid_forecast_beats_naive_on_held_back_days(spark, tables):
    rows = covid.covid_forecast_backtest(spark, tables).collect()
    assert rows and all(r.days >= 1 for r in rows)
    model = sum(r.forecast_mae for r in rows)
    naive = sum(r.naive_mae for r in rows)
    assert model <= naive


def test_demand_forecast_is_typical_period_of_every_code(spark, tables):
    clean = retail.retail_clean(spark, tables)
    units = defaultdict(dict)
    for r in retail.stock_daily_units(clean).collect():
        units[r.stockcode][r.day] = r.units
    first, last = (f(day for days in units.values() for day in days) for f in (min, max))
    weights = [math.exp(-4 * age / retail.DEMAND_MEMORY_WEEKS) for age in range((last - first).days // 28 + 1)]
    weekdays = [max(sum(n for days in units.values() for d, n in days.items() if d.weekday() == k), 0) for k in range(7)]
    got = {(r.stockcode, r.day): r.forecast_units for r in retail.demand_forecast(clean).collect()}
    assert len(got) == 28 * len(units)
    for code, days in units.items():
        periods = [max(sum(n for d, n in days.items() if (last - d).days // 28 == age), 0) for age in range(len(weights))]
        level = math.expm1(sum(w * math.log1p(n) for w, n in zip(weights, periods, strict=True)) / sum(weights))
        for step in range(1, 29):
            day = last + dt.timedelta(days=step)
            assert math.isclose(got[(code, day)], level / 4 * weekdays[day.weekday()] / sum(weekdays), abs_tol=1e-9)


def test_backtests_cover_all_with_history(spark, tables):
    clean = retail.retail_clean(spark, tables)
    days = retail.stock_daily_units(clean)
    cutoff = days.agg(F.date_sub(F.max("day"), 28)).first()[0]
    assert retail.demand_backtest(clean).count() == days.where(F.col("day") <= F.lit(cutoff)).select("stockcode").distinct().count()


def test_demand_forecast_beats_naive_on_held_back_weeks(spark, tables):
    rows = retail.retail_demand_backtest(spark, tables).collect()
    assert rows
    model = sum(abs(r.forecast_units - r.actual_units) for r in rows)
    naive = sum(abs(r.naive_units - r.actual_units) for r in rows)
    assert model <= naive


def test_customer_segments_cover_every_known_customer(spark, tables):
    clean = retail.retail_clean(spark, tables)
    rfm = {r.customerid: r for r in retail.customer_rfm(clean).collect()}
    rows = retail.customer_segments(clean).collect()
    assert {r.customerid for r in rows} == set(rfm)
    assert {r.segment for r in rows} <= set(range(4)) and len({r.segment for r in rows}) > 1
    for r in rows:
        assert r.frequency == rfm[r.customerid].invoices
        assert math.isclose(r.monetary, rfm[r.customerid].monetary, rel_tol=1e-9, abs_tol=1e-9)


def test_segment_profile_sums_to_all_customers(spark, tables):
    clean = retail.retail_clean(spark, tables)
    segments = retail.customer_segments(clean)
    profile = retail.segment_profile(segments).collect()
    assert sum(r.customers for r in profile) == segments.count()
    assert sorted(r.segment for r in profile) == sorted({r.segment for r in segments.collect()})
