"""Weather: reduce station observations to one row per day and join trips
to the weather of their pickup day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.session import bounded_broadcast

DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
MEASURES = ("tavg", "prcp", "snow")

# Daily weather has one row per calendar day: a decade is under 4,000 rows.
DAILY_WEATHER_BROADCAST_ROWS = 100_000


def exact_mean(column: str) -> F.Column:
    """Mean of a double column computed in exact decimal arithmetic.

    A floating-point mean depends on summation order, so the same day could
    average three stations' 0.1 to 0.1 on one run and 0.10000000000000002
    on another, flipping it across the 0.1 rain threshold. Summing as
    DECIMAL(38, 18) is exact for measured values, independent of
    partitioning, and the result is rounded to the nearest double once.
    """
    return F.avg(F.col(column).try_cast("decimal(38,18)")).cast("double")


def daily_weather(weather: DataFrame, fill_missing: bool = True) -> DataFrame:
    """One row per valid date: the mean of each measure over its stations.

    Repeated rows for the same station and day count once: rows are first
    reduced per (date, station), where copies are equal, then averaged per
    date, so a day reported by three stations does not triple its trips
    when joined. A measure no station reports becomes 0.0 when
    ``fill_missing`` is set (so a missing temperature reads as 0 degrees);
    NaN counts as not reported. Dates that are not valid ``yyyy-MM-dd``
    text are dropped.
    """
    parsed = (weather
              .where(F.col("date").rlike(DATE_PATTERN))
              .withColumn("obs_date", F.try_to_date(F.col("date"), "yyyy-MM-dd"))
              .where(F.col("obs_date").isNotNull()))
    cleaned = parsed.select(
        "obs_date", "station",
        *[F.when(~F.isnan(m), F.col(m)).alias(m) for m in MEASURES])
    per_station = cleaned.groupBy("obs_date", "station").agg(
        *[F.max(m).alias(m) for m in MEASURES])
    per_day = per_station.groupBy("obs_date").agg(*[exact_mean(m).alias(m) for m in MEASURES])
    if fill_missing:
        per_day = per_day.na.fill(0.0, list(MEASURES))
    return per_day.select("obs_date", *MEASURES)


def daily_temperatures(weather: DataFrame) -> DataFrame:
    """Every calendar day's temperature, gaps filled from the nearest measured days.

    Between two measured days the temperature lies on the straight line; before the
    first and after the last it stays level. Days without a row from any station
    are filled too. ``measured`` tells real means from filled ones. The calendar is small
    enough to be ordered in one task.
    """
    days = daily_weather(weather, fill_missing=False).select("obs_date", "tavg")
    span = days.agg(F.min("obs_date").alias("first"), F.max("obs_date").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("obs_date"))
    known = F.when(F.col("tavg").isNotNull(), F.struct("obs_date", "tavg"))
    order = Window.orderBy("obs_date")
    near = calendar.join(days, "obs_date", "left").select(
        "obs_date", "tavg", F.last(known, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("before"),
        F.first(known, ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing)).alias("after"))
    share = F.datediff("obs_date", "before.obs_date") / F.datediff("after.obs_date", "before.obs_date")
    between = F.col("before.tavg") + (F.col("after.tavg") - F.col("before.tavg")) * share
    return near.select("obs_date", F.coalesce("tavg", between, "before.tavg", "after.tavg").alias("tavg"),
                       F.col("tavg").isNotNull().alias("measured"))


def daily_weather_without_gaps(weather: DataFrame) -> DataFrame:
    """:func:`daily_weather` with filled temperatures instead of zeros, for every calendar day."""
    rest = daily_weather(weather).drop("tavg")
    return (daily_temperatures(weather).drop("measured").join(rest, "obs_date", "left")
            .na.fill(0.0, ["prcp", "snow"]).select("obs_date", *MEASURES))


def join_daily_weather(trips: DataFrame, daily: DataFrame) -> DataFrame:
    """Inner join on pickup date; trips on days without weather drop out.

    ``daily`` holds one row per date, so no trip is multiplied. It is
    broadcast after a size check, so the trip table is never shuffled.
    """
    lookup = bounded_broadcast(daily, DAILY_WEATHER_BROADCAST_ROWS)
    return trips.join(lookup, F.col("pickup_date") == F.col("obs_date"), "inner").drop("obs_date")


INTEGRATED_COLUMNS = (
    "trip_id", "trip_distance", "passenger_count", "hour", "day_of_week",
    "tavg", "prcp", "snow", "total_amount", "pu_location_id", "do_location_id",
    "pu_zone",
)


def integrated_trips(enriched: DataFrame, daily: DataFrame) -> DataFrame:
    """Valid enriched trips with their day's weather, projected to the
    columns the fare models use."""
    return join_daily_weather(enriched, daily).select(*INTEGRATED_COLUMNS)
