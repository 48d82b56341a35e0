"""Place resolution and request queries against equivalent SQL, plus
edge cases on small literal tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from farelens.functions import columns as C
from farelens.operators import places, quotes
from farelens.queries import places as q
from tests.conftest import assert_same_rows

CASES = [
    ("alias_substitution", q.ALIAS_SUBSTITUTION_SQL),
    ("resolve_zone_names", q.RESOLVE_ZONE_NAMES_SQL),
    ("route_distances", q.ROUTE_DISTANCES_SQL),
    ("resolve_request_distance", q.RESOLVE_REQUEST_DISTANCE_SQL),
    ("zone_metrics", q.ZONE_METRICS_SQL),
    ("rain_text_to_precip", q.RAIN_TEXT_TO_PRECIP_SQL),
    ("quote_request_validation", q.QUOTE_REQUEST_VALIDATION_SQL),
    ("request_status_summary", q.REQUEST_STATUS_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, sql):
    df = getattr(q, name)(spark, sf_dir)
    assert_same_rows(df, duck, sql, rel=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def zones(spark):
    # Zone names made up for this test.
    return spark.createDataFrame(
        [(1, "Halvik", "Airfield", "Airports"),
         (2, "Carrow", "Red Widget Square", "Core Zone"),
         (3, "Carrow", "Widget", "Core Zone"),
         (4, "Pellan", "Pier 7/Lock 9 (100% Dock)", "Outer Zone"),
         (5, "Pellan", "St. Anselm's Row", "Outer Zone"),
         (6, "Pellan", None, None),
         (7, "Pellan", "Lake Crossing ", "Outer Zone")],
        "location_id int, borough string, zone string, service_zone string")


@pytest.fixture(scope="module")
def aliases(spark):
    # Nicknames made up for this test.
    return spark.createDataFrame(
        [("hub", "WIDGET"), ("pier", "Pier 7/Lock 9 (100% Dock)"), ("dt", "hub")],
        "alias string, target string")


def _resolve(spark, zones, aliases, texts):
    df = spark.createDataFrame([(t,) for t in texts], "place_text string")
    lookups = places.PlaceLookups.build(zones, aliases)
    out = places.resolve_places(df, "place_text", lookups).collect()
    return {r["place_text"]: (r["location_id"], r["match_kind"]) for r in out}


def test_resolution_rules(spark, zones, aliases):
    got = _resolve(spark, zones, aliases, [
        "widget",            # exact beats the lower ID whose name contains it
        "  WIDGET\t\n",      # case and surrounding white space do not matter
        "HUB",               # nickname with an upper-case target
        "dt",                # one substitution only: 'hub' is not looked up again
        "square",            # substring
        "100% dock",         # '%' is literal
        "st.",               # '.' is literal
        "s_",                # '_' is literal, so no match
        "   ",               # blank falls back
        "nowhere",           # unknown falls back
        "lake crossing",     # the stored name ends in a space: substring only
    ])
    assert got["widget"] == (3, "exact")
    assert got["  WIDGET\t\n"] == (3, "exact")
    assert got["HUB"] == (3, "exact")
    assert got["dt"] == (1, "fallback")
    assert got["square"] == (2, "contains")
    assert got["100% dock"] == (4, "contains")
    assert got["st."] == (5, "contains")
    assert got["s_"] == (1, "fallback")
    assert got["   "] == (1, "fallback")
    assert got["nowhere"] == (1, "fallback")
    assert got["lake crossing"] == (7, "contains")


def test_zone_names_unknown_id(spark, zones):
    ids = spark.createDataFrame([(2,), (6,), (999,)], "location_id int")
    got = {r[0]: r[1] for r in places.zone_names(ids, zones).select("location_id", "zone").collect()}
    assert got == {2: "Red Widget Square", 6: None, 999: "999"}


def test_distance_rules(spark):
    # Requests made up for this test, with typed distances in odd forms.
    reqs = spark.createDataFrame(
        [(1, 5, 7, "0"), (2, 5, 7, "far"), (3, 7, 5, None), (4, 5, 7, " -2.5 "),
         (5, 5, 7, "5mi"), (6, 5, 7, "NaN"), (7, 5, 7, "1,234.5"), (8, 5, 7, ""),
         (9, 5, 7, "1e999"), (10, 5, 7, "5d")],
        "request_id long, pu_location_id int, do_location_id int, distance string")
    routes = spark.createDataFrame([(5, 7, 2.0)], "pu_location_id int, do_location_id int, avg_distance double")
    out = places.settle_distance(reqs, routes, C.finite_decimal(F.col("distance")))
    got = {r["request_id"]: (r["trip_distance"], r["distance_source"]) for r in out.collect()}
    assert got[1] == (0.0, "given")
    assert got[2] == (2.0, "route")
    assert got[3] == (5.0, "default")     # history only in the other direction
    assert got[4] == (-2.5, "given")
    for rid in (5, 6, 7, 8, 9, 10):
        assert got[rid] == (2.0, "route"), rid


def test_rain_text(spark):
    df = spark.createDataFrame([("Light RAIN",), ("no rain",), ("Rainy",), ("snow",), ("drizzle",),
                                ("",), (None,)], "weather string")
    got = [r[0] for r in df.select(C.rain_text_to_precip(F.col("weather"))).collect()]
    assert got == [0.5, 0.5, 0.5, 0.0, 0.0, 0.0, 0.0]


def test_request_status(spark):
    # Logged requests made up for this test.
    df = spark.createDataFrame(
        [(1, "predict_fare_weather", 24), (2, "predict_fare_weather", None),
         (3, "Predict_Fare_Basic", 5), (4, "predict_fare_basic", 99), (5, None, None),
         (6, "predict_fare_weather", -1), (7, "predict_fare_weather", 0)],
        "request_id long, tool string, hour int")
    got = {r[0]: r[1] for r in quotes.request_status(df).select("request_id", "status").collect()}
    assert got == {1: "bad_hour", 2: "ok", 3: "unknown_tool", 4: "ok", 5: "unknown_tool",
                   6: "bad_hour", 7: "ok"}


def test_substring_lookup_is_bounded_by_zone_names(spark, sf_dir):
    from farelens.queries import inputs
    zones = inputs.taxi_zones(spark, sf_dir)
    n = places.substring_lookup(zones).count()
    longest = zones.agg(F.max(F.length("zone"))).collect()[0][0]
    assert n <= zones.count() * longest * (longest + 1) // 2


def _brute_force_resolve(text, zones, aliases):
    """Plain-Python resolution: exact name, then substring, then zone 1."""
    if text is None:
        return 1, "fallback"
    key = text.strip(" \t\n\r\f\v").lower()
    alias_map = {}
    for alias, target in aliases:
        alias_map.setdefault(alias.strip(" \t\n\r\f\v").lower(), []).append(target.lower())
    if key in alias_map:
        key = min(alias_map[key])
    if key == "":
        return 1, "fallback"
    named = [(zid, name.lower()) for zid, name in zones if name is not None]
    exact = [zid for zid, name in named if name == key]
    if exact:
        return min(exact), "exact"
    contains = [zid for zid, name in named if key in name]
    if contains:
        return min(contains), "contains"
    return 1, "fallback"


def test_resolution_matches_brute_force(spark, sf_dir):
    from hypothesis import given, settings
    from hypothesis import strategies as st
    from farelens.queries import inputs

    zones_df = inputs.taxi_zones(spark, sf_dir)
    aliases_df = inputs.zone_aliases(spark, sf_dir)
    zones = [(r["location_id"], r["zone"]) for r in zones_df.collect()]
    aliases = [(r["alias"], r["target"]) for r in aliases_df.collect()]
    names = [n for _, n in zones if n]
    lookups = places.PlaceLookups.build(zones_df, aliases_df)

    # Place texts made up for this test from zone-name fragments, nicknames
    # and junk, in random case and with random padding.
    fragment = st.builds(lambda n, i, j: n[min(i, j):max(i, j) + 1],
                         st.sampled_from(names), st.integers(0, 30), st.integers(0, 30))
    base = st.one_of(st.sampled_from(names), fragment, st.sampled_from([a for a, _ in aliases]),
                     st.text(max_size=6), st.just(""))
    texts = st.builds(lambda t, up, pad: (pad + (t.upper() if up else t) + pad),
                      base, st.booleans(), st.sampled_from(["", " ", "\t", "\n "]))

    @settings(max_examples=6, deadline=None)
    @given(st.lists(texts, min_size=40, max_size=120))
    def check(sample):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(sample)], "i int, place_text string")
        got = {r["i"]: (r["location_id"], r["match_kind"])
               for r in places.resolve_places(df, "place_text", lookups).collect()}
        for i, text in enumerate(sample):
            assert got[i] == _brute_force_resolve(text, zones, aliases), text

    check()


def test_strict_resolution_rejects_unknown_places(spark, zones, aliases):
    # Requests made up for this test.
    df = spark.createDataFrame([(1, "predict_fare_basic", None, "widget"),
                                (2, "predict_fare_basic", None, "nowhere"),
                                (3, "predict_fare_basic", None, "  ")],
                               "request_id long, tool string, hour int, origin string")
    lookups = places.PlaceLookups.build(zones, aliases)
    resolved = places.resolve_places(df, "origin", lookups, prefix="pu_", fallback_id=None)
    checked = quotes.request_status(resolved, unresolved_cols=("pu_location_id",))
    got = {r["request_id"]: (r["pu_location_id"], r["pu_match_kind"], r["status"])
           for r in checked.collect()}
    assert got == {1: (3, "exact", "ok"), 2: (None, "unresolved", "unknown_place"),
                   3: (None, "unresolved", "unknown_place")}
