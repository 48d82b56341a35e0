"""Quote queries: fixed columns against the resolution SQL, fares against
the laws they must satisfy."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import SQLTransformer

from farelens.queries import places as pq
from farelens.queries import quotes as q
from tests.conftest import duck_for


@pytest.fixture(scope="module")
def resolved_sql(small_dir):
    con = duck_for(small_dir)
    rows = con.sql(pq.RESOLVE_REQUEST_DISTANCE_SQL).fetchall()
    return {r[0]: r for r in rows}


@pytest.fixture(scope="module")
def tool_of(small_dir):
    con = duck_for(small_dir)
    return dict(con.sql("SELECT request_id, tool FROM tool_requests").fetchall())


def _check_fixed(rows, resolved_sql, tool_of, tool):
    ids = {rid for rid, t in tool_of.items() if t == tool}
    assert {r["request_id"] for r in rows} == ids
    for r in rows:
        want = resolved_sql[r["request_id"]]
        assert (r["pu_location_id"], r["do_location_id"]) == (want[2], want[3])
        assert r["trip_distance"] == pytest.approx(want[4], rel=1e-12)


def test_quote_basic(spark, small_dir, resolved_sql, tool_of):
    rows = q.quote_basic(spark, small_dir).collect()
    _check_fixed(rows, resolved_sql, tool_of, "predict_fare_basic")
    by_input = {}
    for r in rows:
        assert math.isfinite(r["fare"])
        assert r["distance_source"] == resolved_sql[r["request_id"]][5]
        key = (r["trip_distance"], r["pu_location_id"], r["do_location_id"])
        by_input.setdefault(key, set()).add(r["fare"])
    assert all(len(v) == 1 for v in by_input.values())


def test_quote_weather(spark, small_dir, resolved_sql, tool_of):
    rows = q.quote_weather(spark, small_dir).collect()
    _check_fixed(rows, resolved_sql, tool_of, "predict_fare_weather")
    for r in rows:
        if r["status"] == "ok":
            assert 0 <= r["hour"] <= 23 and math.isfinite(r["fare"])
        else:
            assert r["status"] == "bad_hour" and r["fare"] is None
        assert r["prcp"] in (0.0, 0.5)


def test_rain_premium(spark, small_dir, resolved_sql, tool_of):
    rows = q.rain_premium(spark, small_dir).collect()
    _check_fixed(rows, resolved_sql, tool_of, "compare_models")
    for r in rows:
        assert math.isfinite(r["clear_fare"]) and math.isfinite(r["rain_fare"])
        assert r["impact"] == pytest.approx(r["rain_fare"] - r["clear_fare"], abs=1e-12)
        assert math.isfinite(r["same_model_impact"])


def test_departure_hour_sweep(spark, small_dir, resolved_sql, tool_of):
    rows = q.departure_hour_sweep(spark, small_dir).collect()
    by_request = {}
    for r in rows:
        by_request.setdefault(r["request_id"], []).append(r)
    _check_fixed([v[0] for v in by_request.values()], resolved_sql, tool_of, "optimize_travel_time")
    for rid, group in by_request.items():
        assert sorted(r["hour"] for r in group) == [9, 14, 19]
        assert sum(r["is_cheapest"] for r in group) == 1
        best = min(group, key=lambda r: (r["fare"], r["hour"]))
        assert best["is_cheapest"]


def test_cheapest_departure_by_route(spark, small_dir):
    routes = {(r[0], r[1]): r[2] for r in pq.route_distances(spark, small_dir).collect()}
    rows = q.cheapest_departure_by_route(spark, small_dir).collect()
    assert {(r["pu_location_id"], r["do_location_id"]) for r in rows} == set(routes)
    for r in rows:
        assert r["trip_distance"] == routes[(r["pu_location_id"], r["do_location_id"])]
        fares = {9: r["fare_9"], 14: r["fare_14"], 19: r["fare_19"]}
        best = min(fares, key=lambda h: (fares[h], h))
        assert (r["cheapest_hour"], r["cheapest_fare"]) == (best, fares[best])


@pytest.fixture
def telling_models(monkeypatch):
    """Route models whose fare spells out the scenario: rain, weekday and hour.

    A fare of 5317 means half an inch of rain on day 3 (Tuesday) at 17:00; the
    model without weather adds 100,000.
    """
    rainy = SQLTransformer(statement="SELECT *, 0 AS features, prcp * 10000 + day_of_week * 100 + hour "
                                     "AS prediction FROM __THIS__")
    plain = SQLTransformer(statement="SELECT *, 0 AS features, 100000D + day_of_week * 100 + hour "
                                     "AS prediction FROM __THIS__")
    monkeypatch.setattr(q.model_queries, "route_forest_model", lambda *_: rainy)
    monkeypatch.setattr(q.model_queries, "route_boosted_model", lambda *_: plain)
    monkeypatch.setattr(q.model_queries, "route_models", lambda *_: (rainy, plain))


def test_basic_quote_is_for_tuesday_afternoon(spark, small_dir, telling_models):
    assert {r["fare"] for r in q.quote_basic(spark, small_dir).collect()} == {100314.0}


def test_weather_quote_is_for_tuesday_at_the_requested_hour(spark, small_dir, telling_models):
    asked = duck_for(small_dir).sql(
        "SELECT request_id, hour, weather FROM tool_requests WHERE tool = 'predict_fare_weather'").fetchall()
    fares = {r["request_id"]: r["fare"] for r in q.quote_weather(spark, small_dir).collect()}
    assert len(fares) == len(asked)
    for request, hour, weather in asked:
        hour = 14 if hour is None else hour
        rain = 5000.0 if "rain" in (weather or "").lower() else 0.0
        want = rain + 300 + hour if 0 <= hour <= 23 else None
        assert fares[request] == want, (request, hour, weather)


def test_rain_premium_is_for_tuesday_at_five(spark, small_dir, telling_models):
    rows = q.rain_premium(spark, small_dir).collect()
    assert {(r["clear_fare"], r["rain_fare"], r["same_model_impact"]) for r in rows} == {(100317.0, 5317.0, 5000.0)}


def test_departures_are_dry_tuesdays(spark, small_dir, telling_models):
    rows = q.departure_hour_sweep(spark, small_dir).collect()
    assert {(r["hour"], r["fare"], r["is_cheapest"]) for r in rows} == {
        (9, 309.0, True), (14, 314.0, False), (19, 319.0, False)}


def test_equal_fares_pick_earliest_hour(spark):
    from farelens.operators import quotes
    # Fares made up for this test.
    df = spark.createDataFrame([(1, 5.0, 5.0, 5.0), (2, 6.0, 4.0, 4.0)],
                               "request_id long, fare_9 double, fare_14 double, fare_19 double")
    hour, fare = quotes.cheapest_of()
    got = {r[0]: (r[1], r[2]) for r in df.select("request_id", hour, fare).collect()}
    assert got == {1: (9, 5.0), 2: (14, 4.0)}


def test_no_python_udf_in_quote_plan(spark, small_dir):
    plan = q.quote_basic(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
