"""Queries for planners against their equivalent SQL and the laws they promise."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from farelens.queries import models as mq
from farelens.queries import planning as q
from tests.conftest import assert_same_rows

CASES = [("monthly_delivery_update", q.MONTHLY_DELIVERY_UPDATE_SQL), ("delivery_yield_report", q.DELIVERY_YIELD_REPORT_SQL),
         ("shareable_trips", q.SHAREABLE_TRIPS_SQL), ("zone_taxi_balance", q.ZONE_TAXI_BALANCE_SQL),
         ("daily_temperature_gaps", q.DAILY_TEMPERATURE_GAPS_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, sql):
    assert_same_rows(getattr(q, name)(spark, sf_dir), duck, sql, rel=1e-7, abs_tol=1e-7)


def test_hourly_demand_beats_the_mean(spark, sf_dir):
    trips = mq.weather_queries.trips_with_weather(spark, sf_dir)
    result = q.hourly_demand_model(spark, sf_dir)
    rows = result.collect()
    assert len({(r["pu_borough"], r["obs_date"], r["hour"]) for r in rows}) == len(rows)
    assert sum(r["trips"] for r in rows) == trips.where("pickup_date >= '2023-10-01'").count()
    assert all(math.isfinite(r["predicted_trips"]) and r["predicted_trips"] >= 0 for r in rows)
    days, boroughs = mq.weather_queries.daily(spark, sf_dir), len({r["pu_borough"] for r in rows})
    assert len(rows) == 24 * boroughs * days.where("obs_date >= '2023-10-01'").count()
    mean = trips.where("pickup_date < '2023-10-01'").count() / (24 * boroughs * days.where("obs_date < '2023-10-01'").count())
    assert sum((r["trips"] - r["predicted_trips"]) ** 2 for r in rows) < 0.9 * sum((r["trips"] - mean) ** 2 for r in rows)


def test_backtest_counts_and_baseline(spark, small_dir):
    rows = mq.features.route_rows(mq.weather_queries.trips_with_weather(spark, small_dir), keep=("pickup_date",)).collect()
    months = {}
    for r in rows:
        months.setdefault(r["pickup_date"].strftime("%Y-%m"), []).append(r["total_amount"])
    got = {r["pickup_month"]: r for r in q.monthly_fare_backtest(spark, small_dir).collect()}
    assert sorted(got) == sorted(months)[1:]
    earlier, model, baseline = [], 0.0, 0.0
    for month in sorted(months):
        if earlier:
            r, own = got[month], months[month]
            mean = sum(earlier) / len(earlier)
            assert (r["n_fit"], r["n_scored"]) == (len(earlier), len(own))
            assert r["baseline_rmse"] == pytest.approx(math.sqrt(sum((y - mean) ** 2 for y in own) / len(own)))
            assert r["rmse"] >= abs(r["bias"])
            model, baseline = model + r["rmse"] ** 2 * len(own), baseline + r["baseline_rmse"] ** 2 * len(own)
        earlier += months[month]
    assert model < baseline


def test_exact_half_keeps_half_of_the_keys(spark, sf_dir):
    every = mq.route_training_rows(spark, sf_dir)
    kept = q.exact_half_sample(spark, sf_dir)
    ids, copies = every.select("trip_id").distinct().count(), every.groupBy("trip_id").count()
    assert kept.select("trip_id").distinct().count() == (ids + 1) // 2
    assert kept.groupBy("trip_id").count().exceptAll(copies).isEmpty()
    again = mq.sampling.exact_half(every.repartition(7, "total_amount"))
    assert again.exceptAll(kept).isEmpty() and kept.exceptAll(again).isEmpty()
    zones = every.select("trip_id", "pu_location_id").distinct().join(kept.select("trip_id", F.lit(1).alias("kept")).distinct(), "trip_id", "left")
    for r in zones.groupBy("pu_location_id").agg(F.count("*").alias("n"), F.count("kept").alias("kept")).where("n >= 400").collect():
        assert abs(r["kept"] / r["n"] - 0.5) <= 2 / math.sqrt(r["n"])


def test_fare_ranges_hold_nine_in_ten(spark, sf_dir):
    rows = q.quote_fare_ranges(spark, sf_dir).collect()
    test = mq.sampling.with_split(mq.route_training_rows(spark, sf_dir)).where("split = 'test'").count()
    held = sum(r["fare_low"] <= r["total_amount"] <= r["fare_high"] for r in rows)
    assert len(rows) == test and abs(held / test - 0.9) <= 0.02 + 1 / math.sqrt(test)
    assert all(r["fare_low"] <= r["fare_high"] for r in rows)
