"""Deliveries, places, paths, temperatures and samples on small hand-made inputs."""

from __future__ import annotations

import random
import time

import pytest

from farelens.operators import places, reports, sampling, spelling, weather
from farelens.plans import deliveries
from farelens.schemas import TRIP_RECORDS
from farelens.sources import parts


def trip(trip_id, pickup, total, file_month, **other):
    row = dict(trip_id=trip_id, lpep_pickup_datetime=pickup, total_amount=total, file_month=file_month, fare_amount=5.0, trip_distance=1.0)
    return tuple((row | other).get(f.name) for f in TRIP_RECORDS.fields)


def figures(spark, store):
    return {(r["file_month"], r["pickup_month"]): (r["new_trips"], r["trips"], r["avg_fare"])
            for r in deliveries.current_figures(spark, store).collect()}


def test_deliveries_replace_resume_and_revise(spark, tmp_path):
    store = str(tmp_path / "store")
    january = [trip(1, "01/05/2023 10:00:00 AM", 10.0, "2023-01"), trip(2, "01/06/2023 10:00:00 AM", None, "2023-01"),
               trip(9, "not a time", 99.0, "2023-01"), trip(8, "01/06/2023 10:00:00 AM", 99.0, "2023-01", fare_amount=-1.0)]
    february = [trip(3, "01/31/2023 10:00:00 PM", 20.0, "2023-02"), trip(4, "02/01/2023 10:00:00 AM", 7.0, "2023-02")]
    first = spark.createDataFrame(january, TRIP_RECORDS)
    both = spark.createDataFrame(january + february, TRIP_RECORDS)
    want = {("2023-01", "2023-01"): (2, 2, 10.0), ("2023-02", "2023-01"): (1, 3, 15.0), ("2023-02", "2023-02"): (1, 1, 7.0)}
    assert deliveries.take_in_new(spark, first, store) == ["2023-01"]
    # A stop right after a file's totals were stored leaves old figures behind.
    parts.write_part(deliveries.month_totals(both.where("file_month = '2023-02'"), "2023-02"), f"{store}/totals", "2023-02")
    assert deliveries.take_in_new(spark, both, store) == []
    assert figures(spark, store) == want
    deliveries.take_in(spark, first, "2023-01", store)
    assert figures(spark, store) == want
    corrected = spark.createDataFrame([trip(1, "01/05/2023 10:00:00 AM", 30.0, "2023-01")], TRIP_RECORDS)
    deliveries.take_in(spark, corrected, "2023-01", store)
    assert figures(spark, store)["2023-02", "2023-01"] == (1, 2, 25.0)


def brute_errors(name, text):
    """The fewest edits that turn ``name`` into any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(name, 1):
        after = [i]
        for j, b in enumerate(text, 1):
            after.append(min(row[j] + 1, after[-1] + 1, row[j - 1] + (a != b)))
        row = after
    return min(row)


def test_misspelt_names_match_brute_force(spark):
    draw = random.Random(6)
    names = ["".join(draw.choice("abcdé 𝒳") for _ in range(draw.randint(1, 24))) for _ in range(60)] + ["Dunmere Heights North", None, "  ", "twin", "twin "]
    zones = [(i + 1, name) for i, name in enumerate(names)]
    keys = {"dunmere hieghts north", "", "x" * 3000 + "twim" + "y" * 100, "zzz"}
    for _, name in draw.choices(zones[:61], k=80):
        spoilt = list((name or "").lower())
        for _ in range(draw.randint(1, 5)):
            at = draw.randrange(len(spoilt) + 1)
            spoilt[at:at + draw.randint(0, 1)] = draw.choice(["", "a", "é"])
        keys.add(draw.choice(["", "to "]) + "".join(spoilt) + draw.choice(["", " please"]))
    resolved = spark.createDataFrame([(k, k, 1, places.FALLBACK) for k in keys] + [("twin", "twin", 64, "exact")],
                                     "place_text string, resolved_key string, location_id int, match_kind string")
    got = {r["place_text"]: tuple(r)[2:] for r in spelling.match_misspelt(resolved, spark.createDataFrame(zones, "location_id int, zone string")).collect()}
    assert got.pop("twin") == (64, "exact", None)
    for key in keys:
        choices = []
        for location, name in zones:
            name = (name or "").strip().lower()
            errors = brute_errors(name, key)
            if name and key and errors * 4 <= len(name):
                choices.append((errors - len(name), errors, location))
        want = (min(choices)[2], "near", min(choices)[1]) if choices else (1, "fallback", None)
        assert got[key] == want, key[:80]
    assert got["dunmere hieghts north"][2] == 2


def test_long_names_and_many_long_texts_are_compared_in_full():
    """The texts are made up; 40 texts of 8000 characters against 250 names have to take seconds."""
    draw = random.Random(8)
    long_name = "".join(draw.choice("abcd") for _ in range(90))
    texts = ["xx" + long_name[:40] + "z" + long_name[41:] + "yy", long_name[5:], "", "é𝒳"]
    names = [long_name, "ab", "é𝒳!"]
    assert spelling.fewest_errors(names, texts).tolist() == [[brute_errors(n, t) for n in names] for t in texts]
    names = ["".join(draw.choice("abcdefgh") for _ in range(16)) for _ in range(250)]
    texts = ["".join(draw.choice("abcdefgh") for _ in range(8000)) for _ in range(40)]
    start = time.process_time()
    errors = spelling.fewest_errors(names, texts)
    assert time.process_time() - start < 10
    assert errors[3, 7] == brute_errors(names[7], texts[3])


def test_shortest_paths_match_brute_force(spark):
    draw = random.Random(7)
    routes = {(draw.randrange(30), draw.randrange(30)): round(draw.uniform(0.5, 9), 2) for _ in range(70)}
    best = dict(routes)
    for _ in range(30):
        for (a, b), one in list(best.items()):
            for (c, d), two in routes.items():
                if b == c:
                    best[a, d] = min(best.get((a, d), 1e9), one + two)
    table = spark.createDataFrame([(a, b, d) for (a, b), d in routes.items()], "pu_location_id int, do_location_id int, avg_distance double")
    pairs = [(a, b) for a in range(31) for b in range(31)]
    asked = spark.createDataFrame([(a, b, "route" if (a, b) in routes else "default") for a, b in pairs for _ in range(2)],
                                  "pu_location_id int, do_location_id int, distance_source string")
    got = {(r[0], r[1]): (r[2], r[3]) for r in places.unseen_distances(asked, table).collect()}
    assert set(got) == set(pairs) - set(routes)
    for pair, (distance, source) in got.items():
        assert source == ("path" if pair in best else "default") and distance == pytest.approx(best.get(pair, 5.0))


def test_temperature_gaps(spark):
    rows = [("A", "2023-01-02", 40.0), ("A", "2023-01-02", 40.0), ("B", "2023-01-02", 42.0), ("A", "2023-01-01", None), ("A", "2023-01-05", 47.0),
            ("A", "2023-01-04", float("nan")), ("A", "2023-01-06", 0.0), ("A", "2023-01-08", None), ("A", "bad", 99.0)]
    table = spark.createDataFrame([(s, d, t, 1.0, None) for s, d, t in rows], "station string, date string, tavg double, prcp double, snow double")
    got = [(r["obs_date"].day, r["tavg"], r["measured"]) for r in weather.daily_temperatures(table).orderBy("obs_date").collect()]
    assert got == [(1, 41.0, False), (2, 41.0, True), (3, 43.0, False), (4, 45.0, False), (5, 47.0, True), (6, 0.0, True), (7, 0.0, False), (8, 0.0, False)]
    filled = {r["obs_date"].day: tuple(r)[1:] for r in weather.daily_weather_without_gaps(table).collect()}
    assert filled[3] == (43.0, 0.0, 0.0) and filled[4] == (45.0, 1.0, 0.0)
    empty = table.limit(0)
    assert weather.daily_temperatures(empty).count() == 0
    unknown = weather.daily_temperatures(table.where("tavg is null")).collect()
    assert len(unknown) == 8 and all(r["tavg"] is None and not r["measured"] for r in unknown)


@pytest.mark.parametrize("count", [0, 1, 2, 1001])
def test_exact_half(spark, count):
    draw = random.Random(count)
    ids = list({draw.getrandbits(63) - (1 << 62) for _ in range(count)})
    rows = spark.createDataFrame([(i, n) for i in ids for n in range(i % 3 + 1)], "trip_id bigint, n int")
    kept = {(r[0], r[1]) for r in sampling.exact_half(rows).collect()}
    assert len({i for i, _ in kept}) == (count + 1) // 2
    assert kept == {(i, n) for i in {i for i, _ in kept} for n in range(i % 3 + 1)}


def test_shared_trips_across_slots_and_midnight(spark):
    def ride(i, text, do=2):
        return trip(i, text, 1.0, "2023-01", pu_location_id=1, do_location_id=do)

    rows = [ride(1, "01/01/2023 11:55:00 PM"), ride(2, "01/02/2023 12:05:00 AM"), ride(3, "01/02/2023 12:15:01 AM"),
            ride(4, "01/02/2023 09:00:00 AM"), ride(4, "01/02/2023 09:00:00 AM"), ride(5, "01/02/2023 09:00:00 AM", do=3)]
    got = {(r[0], r[1]): (r[2], r[3]) for r in reports.shareable_trips(spark.createDataFrame(rows, TRIP_RECORDS)).collect()}
    assert got == {(1, 2): (4, 2), (1, 3): (1, 0)}
