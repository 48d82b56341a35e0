"""Column expressions shared by the operators.

All of them are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickup and drop-off times arrive as 12-hour wall-clock text such as
# "01/15/2023 04:30:00 PM": two-digit month, day, hour (01-12), minute and
# second, a four-digit year, a space and AM or PM. Anything else is NULL.
WALL_CLOCK_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (0[1-9]|1[0-2]):([0-5]\d):([0-5]\d) (AM|PM)\z"

# A caller-typed distance counts when, once surrounding white space is
# removed, it is a plain decimal number: optional sign, digits, optional
# fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

# Leading or trailing white space, tabs and line breaks included. Patterns
# end in \z rather than $, which in Java also matches before a final line
# break and would let "text\n" through.
EDGE_SPACE_PATTERN = r"^\s+|\s+\z"

RUSH_HOUR = "Rush_Hour"
OFF_PEAK = "Off_Peak"
RAINY = "Rainy"
CLEAR = "Clear"

# Rush hour covers pickups from 16:00 up to, not including, 20:00.
RUSH_HOUR_START = 16
RUSH_HOUR_END = 20

# A day is rainy when its precipitation exceeds this many inches.
RAIN_THRESHOLD = 0.1

# Width of a temperature band in degrees Fahrenheit.
TEMP_BAND_WIDTH = 10

# Precipitation given to the weather-aware quote model when the caller's
# weather text mentions rain.
RAIN_TEXT_PRECIP = 0.5


def parse_wall_clock(text: Column) -> Column:
    """Parse 12-hour wall-clock text into a TIMESTAMP_NTZ, or NULL.

    One anchored regular expression checks the layout; once it matches,
    every field sits at a fixed offset and is read with ``substring``. The
    fields are assembled with ``try_make_timestamp_ntz``, which neither
    consults the session time zone nor fails on an impossible date such as
    30 February, so the result never shifts around daylight-saving changes.
    """
    def field(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    well_formed = text.rlike(WALL_CLOCK_PATTERN)
    is_pm = F.substring(text, 21, 2) == F.lit("PM")
    hour24 = (field(12, 2) % 12) + F.when(is_pm, 12).otherwise(0)
    ts = F.try_make_timestamp_ntz(field(7, 4), field(1, 2), field(4, 2), hour24,
                                  field(15, 2), field(18, 2))
    return F.when(well_formed, ts)


def wall_clock_seconds(ts: Column) -> Column:
    """Seconds of a TIMESTAMP_NTZ since 1970, as if every day had 24 hours.

    They come from its date and time fields, so no time zone or
    daylight-saving change moves them.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01")).cast("bigint")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts).cast("int")


def year_month(ts: Column) -> Column:
    """'yyyy-MM' of a TIMESTAMP_NTZ, from its fields (no time zone involved)."""
    return F.concat(F.lpad(F.year(ts).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(F.month(ts).cast("string"), 2, "0"))


def day_of_week(ts: Column) -> Column:
    """Weekday numbered 1 = Sunday through 7 = Saturday."""
    return F.dayofweek(ts)


def time_bin(hour: Column) -> Column:
    """'Rush_Hour' for 16 <= hour < 20 on any day, else 'Off_Peak'."""
    return (F.when((hour >= RUSH_HOUR_START) & (hour < RUSH_HOUR_END), F.lit(RUSH_HOUR))
            .otherwise(F.lit(OFF_PEAK)))


def rain_condition(prcp: Column) -> Column:
    """'Rainy' when precipitation exceeds 0.1, else 'Clear' (NULL included)."""
    return F.when(prcp > RAIN_THRESHOLD, F.lit(RAINY)).otherwise(F.lit(CLEAR))


def temp_bin(tavg: Column) -> Column:
    """Ten-degree band, truncated toward zero: 39 -> 30, -5 -> 0, -15 -> -10."""
    return (tavg / TEMP_BAND_WIDTH).try_cast("int") * TEMP_BAND_WIDTH


def strip_edges(text: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(text, EDGE_SPACE_PATTERN, "")


def search_key(text: Column) -> Column:
    """Lower-cased text without surrounding white space; inner space stays."""
    return F.lower(strip_edges(text))


def finite_decimal(text: Column) -> Column:
    """The number written in ``text``, or NULL when it is not a finite decimal.

    Text such as 'far', '5mi', 'NaN', '1,234.5' or '' gives NULL, as does a
    number too large for a double.
    """
    trimmed = strip_edges(text)
    value = trimmed.try_cast("double")
    finite = value.between(F.lit(-1.7976931348623157e308), F.lit(1.7976931348623157e308))
    return F.when(trimmed.rlike(DECIMAL_PATTERN) & finite, value)


def rain_text_to_precip(weather: Column) -> Column:
    """0.5 when the weather text contains 'rain' in any case, else 0.0."""
    return (F.when(F.coalesce(F.lower(weather).contains("rain"), F.lit(False)),
                   F.lit(RAIN_TEXT_PRECIP))
            .otherwise(F.lit(0.0)))


def hash_bucket(key: Column, salt: str, buckets: int = 100) -> Column:
    """Stable bucket of ``key``: the first eight hex digits of
    md5('<salt>:<key>') read as an unsigned number, modulo ``buckets``.

    It depends only on the key, never on partitioning, row order or the run,
    so copies of a row always land in the same bucket.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets


def not_nan(column: Column) -> Column:
    """True when a floating-point column is non-null and not NaN."""
    return column.isNotNull() & ~F.isnan(column)


def rounded_half_away(value: Column, digits: int = 2) -> Column:
    """Round half away from zero, as SQL ``round`` does for doubles."""
    return F.round(value, digits)
