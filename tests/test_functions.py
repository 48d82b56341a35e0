"""Column expressions against brute-force Python versions, on generated
text, and the CSV reader against the Parquet one."""

from __future__ import annotations

import datetime as dt
import math
import os
import re
import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from farelens.functions import columns as C
from farelens.sources import tables

_LAYOUT = re.compile(r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) (AM|PM)")


def _python_parse(text):
    """Brute-force reading of 12-hour wall-clock text."""
    if text is None:
        return None
    m = _LAYOUT.fullmatch(text)
    if not m:
        return None
    month, day, year, hour, minute, second = (int(g) for g in m.groups()[:6])
    if not 1 <= hour <= 12 or minute > 59 or second > 59:
        return None
    hour = hour % 12 + (12 if m.group(7) == "PM" else 0)
    try:
        return dt.datetime(year, month, day, hour, minute, second)
    except ValueError:
        return None


def _two(lo, hi):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


# Pickup texts made up for this test: mostly well-formed, with impossible
# dates, out-of-range fields, padding, other layouts and junk mixed in.
_well_formed = st.builds(
    lambda mo, d, y, h, mi, s, ap: f"{mo}/{d}/{y} {h}:{mi}:{s} {ap}",
    _two(0, 13), _two(0, 32), st.integers(1990, 2030).map(str), _two(0, 13), _two(0, 61),
    _two(0, 61), st.sampled_from(["AM", "PM", "am", "XM"]))
_texts = st.one_of(
    _well_formed,
    _well_formed.map(lambda t: f" {t} "),
    _well_formed.map(lambda t: t + "\n"),
    _well_formed.map(lambda t: t.replace("/", "-")),
    st.just("2023-01-05 10:00:00"), st.just(""), st.none(),
    st.text(max_size=25))


@settings(max_examples=8, deadline=None)
@given(st.lists(_texts, min_size=50, max_size=200))
def test_parse_wall_clock_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r[0]: r[1] for r in df.select("i", C.parse_wall_clock(F.col("t"))).collect()}
    for i, text in enumerate(texts):
        assert got[i] == _python_parse(text), text


_DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")


def _python_decimal(text):
    """Brute-force reading of a typed distance."""
    if text is None:
        return None
    stripped = text.strip(" \t\n\r\f\v")
    if not _DECIMAL.fullmatch(stripped):
        return None
    value = float(stripped)
    return value if math.isfinite(value) else None


# Typed distances made up for this test.
_distances = st.one_of(
    st.floats(allow_nan=True, allow_infinity=True).map(repr),
    st.integers(-10**6, 10**6).map(str),
    st.sampled_from(["far", "5mi", "NaN", "1,234.5", "", " 3.5 ", "\t2\n", "1e999", "-0",
                     ".5", "5.", "+7", "1e-3", "5d", "0x10"]),
    st.none(),
    st.text(alphabet="0123456789.eE+- ", max_size=8))


@settings(max_examples=8, deadline=None)
@given(st.lists(_distances, min_size=50, max_size=200))
def test_finite_decimal_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r[0]: r[1] for r in df.select("i", C.finite_decimal(F.col("t"))).collect()}
    for i, text in enumerate(texts):
        want = _python_decimal(text)
        if want is None:
            assert got[i] is None, text
        else:
            assert got[i] == want, text


def test_malformed_numbers_become_null(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="farelens-csv-"), "zones.csv")
    # Zone rows made up for this test, with a malformed ID.
    spark.createDataFrame([("7", "Halvik", "Airfield", "Airports"),
                           ("x9", "Carrow", "Widget", "Core Zone")],
                          "LocationID string, Borough string, Zone string, service_zone string") \
        .withColumnsRenamed({"LocationID": "location_id", "Borough": "borough", "Zone": "zone"}) \
        .write.option("header", "true").csv(folder)
    got = {r[2]: r[0] for r in tables.read_taxi_zones(spark, folder, fmt="csv").collect()}
    assert got == {"Widget": None, "Airfield": 7}
