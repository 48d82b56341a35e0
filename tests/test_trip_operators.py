"""Trip operators and reports on a few hand-written rows with their expected results."""

from __future__ import annotations

import pytest

from farelens.operators import reports, trips

# Trips made up for these tests: id, pickup, pickup zone, distance, fare, total, file month.
TRIPS = [
    (1, "01/15/2024 04:00:00 PM", 1, 2.0, 10.0, 12.0, "2024-01"),
    (2, "01/15/2024 07:59:59 PM", 1, 4.0, 20.0, 24.0, "2024-04"),
    (3, "01/31/2024 11:59:59 PM", 2, 1.0, 6.0, 7.0, "2024-02"),
    (4, "02/01/2024 05:00:00 PM", 99, 1.0, 5.0, 9.0, "2024-02"),
    (5, "02/02/2024 08:00:00 PM", None, 3.0, 8.0, None, "2024-02"),
    (6, "not a time", 2, 1.0, 4.0, 5.0, "2024-02"),
    (7, "02/02/2024 12:00:00 PM", 2, 0.0, 9.0, 100.0, "2024-02"),
    (8, "02/02/2024 12:00:00 PM", 2, 1.0, float("nan"), 50.0, "2024-02"),
    (9, None, 1, 1.0, -3.0, -3.0, "2024-01"),
]
ZONES = [(1, "East Mill", "North"), (2, "Old Port", "South")]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(
        [(i, at, at, zone, 1, *rest) for i, at, zone, *rest in TRIPS],
        "trip_id long, lpep_pickup_datetime string, lpep_dropoff_datetime string, pu_location_id int, "
        "do_location_id int, trip_distance double, fare_amount double, total_amount double, file_month string")


@pytest.fixture(scope="module")
def enriched(spark, raw):
    zones = spark.createDataFrame(ZONES, "location_id int, zone string, borough string")
    timed = trips.with_time_bin(trips.with_calendar(trips.with_pickup_times(trips.valid_trips(raw))))
    return trips.enrich_zones(timed, zones)


def _rows(df, *columns):
    return {tuple(row) for row in df.select(*columns).collect()}


def test_valid_trips_need_positive_fare_and_distance(raw):
    assert _rows(trips.valid_trips(raw), "trip_id") == {(1,), (2,), (3,), (4,), (5,), (6,)}


def test_rush_hour_and_pickup_zone(enriched):
    assert _rows(enriched, "trip_id", "hour", "time_bin", "pu_zone", "pu_borough") == {
        (1, 16, "Rush_Hour", "East Mill", "North"), (2, 19, "Rush_Hour", "East Mill", "North"),
        (3, 23, "Off_Peak", "Old Port", "South"), (4, 17, "Rush_Hour", None, None),
        (5, 20, "Off_Peak", None, None), (6, None, "Off_Peak", "Old Port", "South")}


def test_mean_fare_by_location_covers_invalid_trips(raw):
    assert _rows(reports.location_avg_fare(raw), "pu_location_id", "avg_fare") == {
        (1, 11.0), (2, 40.5), (99, 9.0)}


def test_rush_hour_summary_leaves_out_unnamed_zones(enriched):
    assert _rows(reports.rush_hour_zone_summary(enriched), "pu_zone", "trip_count", "avg_fare") == {
        ("East Mill", 2, 18.0)}


def test_late_trips_are_counted_by_file(raw):
    late = reports.late_trip_report(trips.with_pickup_times(raw))
    assert _rows(late, "file_month", "rows", "unparsed_rows", "late_rows", "max_months_late") == {
        ("2024-01", 2, 1, 0, None), ("2024-02", 6, 1, 1, 1), ("2024-04", 1, 0, 1, 3)}
