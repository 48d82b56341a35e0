"""Weather queries against their equivalent SQL at sf0.01."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelens.operators import reports, weather
from farelens.queries import weather as q
from tests.conftest import assert_same_rows

CASES = [
    ("daily_weather", q.DAILY_WEATHER_SQL, False),
    ("integrated_trips", q.INTEGRATED_TRIPS_SQL, False),
    ("rain_impact", q.RAIN_IMPACT_SQL, False),
    ("temperature_demand", q.TEMPERATURE_DEMAND_SQL, True),
    ("snow_impact", q.SNOW_IMPACT_SQL, False),
    ("weather_headline", q.WEATHER_HEADLINE_SQL, False),
    ("daily_demand_weather", q.DAILY_DEMAND_WEATHER_SQL, False),
    ("temperature_demand_per_day", q.TEMPERATURE_DEMAND_PER_DAY_SQL, False),
    ("rush_hour_rain_fares", q.RUSH_HOUR_RAIN_FARES_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, sql, ordered):
    df = getattr(q, name)(spark, sf_dir)
    # Rounded means may differ by one cent on an exact half-cent tie.
    tol = 0.0100001 if name in ("rain_impact", "temperature_demand") else 1e-7
    assert_same_rows(df, duck, sql, rel=1e-7, abs_tol=tol, ordered=ordered)


def test_integration_never_multiplies_trips(spark, sf_dir):
    integrated = q.integrated_trips(spark, sf_dir)
    from farelens.queries import trips as tq
    valid_ids = tq.valid_trips(spark, sf_dir).groupBy("trip_id").count()
    int_ids = integrated.groupBy("trip_id").count()
    over = (int_ids.join(valid_ids.withColumnRenamed("count", "v"), "trip_id")
            .where(F.col("count") > F.col("v")).count())
    assert over == 0


def _weather_rows(spark, rows):
    schema = "station string, name string, date string, awnd double, prcp double, snow double, " \
             "snwd double, tavg double, tmax double, tmin double"
    return spark.createDataFrame(rows, schema)


def test_daily_weather_edge_cases(spark):
    # Station rows made up for this test.
    rows = [
        ("A", "a", "2023-01-01", None, 0.2, None, None, 40.0, None, None),
        ("A", "a", "2023-01-01", None, 0.2, None, None, 40.0, None, None),  # exact repeat
        ("B", "b", "2023-01-01", None, 0.0, None, None, 20.0, None, None),
        ("C", "c", "2023-01-01", None, None, 1.0, None, None, None, None),
        ("A", "a", "2023-02-30", None, 1.0, 1.0, None, 1.0, None, None),   # impossible date
        ("A", "a", "2023-1-05", None, 1.0, 1.0, None, 1.0, None, None),    # unpadded
        ("A", "a", "2023-01-02", None, None, None, None, None, None, None),
    ]
    out = {r["obs_date"].isoformat(): r for r in
           weather.daily_weather(_weather_rows(spark, rows)).collect()}
    assert set(out) == {"2023-01-01", "2023-01-02"}
    assert out["2023-01-01"]["tavg"] == pytest.approx(30.0)
    assert out["2023-01-01"]["prcp"] == pytest.approx(0.1)
    assert out["2023-01-01"]["snow"] == pytest.approx(1.0)
    assert (out["2023-01-02"]["tavg"], out["2023-01-02"]["prcp"], out["2023-01-02"]["snow"]) == (0.0, 0.0, 0.0)


def test_bins_and_labels(spark):
    # Daily weather values made up for this test.
    df = spark.createDataFrame(
        [(1, 39.0, 0.1, 0.0), (2, -5.0, 0.11, 0.0), (3, -15.0, 0.0, 0.0), (4, 39.5, 0.0, 0.0)],
        "trip_id long, tavg double, prcp double, snow double")
    from farelens.functions import columns as C
    got = {r[0]: (r[1], r[2]) for r in df.select(
        "trip_id", C.temp_bin(F.col("tavg")), C.rain_condition(F.col("prcp"))).collect()}
    assert got == {1: (30, "Clear"), 2: (0, "Rainy"), 3: (-10, "Clear"), 4: (30, "Clear")}


def test_snow_impact_without_snow(spark):
    df = spark.createDataFrame([(1, 10.0, 0.0)], "trip_id long, total_amount double, snow double")
    row = reports.snow_impact(df).collect()
    assert [tuple(r) for r in row] == [(None, 0)]


def test_station_mean_at_the_rain_threshold_is_exact(spark):
    # Station rows made up for this test: three stations each at exactly 0.1.
    rows = [(s, s, "2023-03-01", None, 0.1, 0.0, None, 10.1 if s == "A" else 9.95, None, None)
            for s in ("A", "B", "C")]
    day = weather.daily_weather(_weather_rows(spark, rows).repartition(3)).collect()[0]
    assert day["prcp"] == 0.1
    from farelens.functions import columns as C
    label = spark.createDataFrame([(day["prcp"],)], "prcp double").select(
        C.rain_condition(F.col("prcp"))).collect()[0][0]
    assert label == "Clear"
    assert day["tavg"] == 10.0


def test_headline_without_trips(spark):
    empty = spark.createDataFrame([], "trip_id long, trip_distance double, prcp double, tavg double")
    assert [tuple(r) for r in reports.weather_headline(empty).collect()] == [(None, None)]


def test_headline_lowest_band_wins_a_tie(spark):
    # Trips made up for this test: two bands with two trips each.
    df = spark.createDataFrame(
        [(1, 2.0, 0.5, 15.0), (2, 4.0, 0.0, 12.0), (3, 1.0, 0.0, -12.0), (4, 3.0, 0.0, -15.0)],
        "trip_id long, trip_distance double, prcp double, tavg double")
    row = reports.weather_headline(df).collect()[0]
    assert row["peak_temp_bin"] == -10
    assert row["rain_distance_change_pct"] == pytest.approx(100 * (2.0 - 8.0 / 3) / (8.0 / 3))


def test_missing_measures_can_stay_missing(spark):
    # Station rows made up for this test: no station reports a temperature.
    rows = [("A", "a", "2023-04-01", None, 0.3, None, None, None, None, None)]
    day = weather.daily_weather(_weather_rows(spark, rows), fill_missing=False).collect()[0]
    assert (day["tavg"], day["prcp"], day["snow"]) == (None, 0.3, None)
