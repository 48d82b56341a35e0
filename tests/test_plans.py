"""Physical plans: zone joins are broadcast, filters and column pruning
reach the Parquet scan, and no plan calls back into Python."""

from __future__ import annotations

import tempfile

import pytest

from farelens.queries import places as pq
from farelens.queries import trips as tq
from farelens.queries import weather as wq


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [tq.borough_summary, tq.fare_deviation, tq.zone_enrichment,
                                   wq.integrated_trips, pq.resolve_request_distance])
def test_lookups_are_broadcast_and_no_python(spark, sf_dir, query):
    plan = _plan(query(spark, sf_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf_dir):
    # Scan details are abbreviated past this length in plan text.
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(tq.borough_summary(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)
    assert "PushedFilters: [IsNotNull(fare_amount), IsNotNull(trip_distance), " \
           "GreaterThan(fare_amount,0.0), GreaterThan(trip_distance,0.0)]" in plan
    scan = [line for line in plan.splitlines() if "trip_records" in line][0]
    assert "ReadSchema: struct<pu_location_id:int,trip_distance:double,fare_amount:double," \
           "total_amount:double>" in scan


@pytest.mark.parametrize("report", [wq.rain_impact, wq.temperature_demand, wq.snow_impact,
                                    wq.rush_hour_rain_fares, pq.route_distances])
def test_weather_reports_do_not_read_zones(spark, sf_dir, report):
    plan = _plan(report(spark, sf_dir))
    assert "trip_records" in plan and "taxi_zones" not in plan


def test_borough_mean_is_not_a_window(spark, sf_dir):
    plan = _plan(tq.fare_deviation(spark, sf_dir))
    assert "Window" not in plan
