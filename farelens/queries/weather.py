"""Weather queries: daily weather, integrated trips and weather reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import reports, trips, weather
from farelens.queries import inputs
from farelens.queries.trips import VALID_TRIPS_CTE


def daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather.daily_weather(inputs.weather_daily(spark, data_dir))


def valid_timed_trips(spark: SparkSession, data_dir: str, zones: bool = True) -> DataFrame:
    """Valid trips with calendar features, and pickup zone when ``zones``."""
    valid = trips.valid_trips(inputs.trip_records(spark, data_dir))
    timed = trips.with_calendar(trips.with_pickup_times(valid))
    if zones:
        timed = trips.enrich_zones(timed, inputs.taxi_zones(spark, data_dir), ("pu",))
    return timed


def integrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips joined to their day's weather, in modelling columns."""
    return weather.integrated_trips(valid_timed_trips(spark, data_dir), daily(spark, data_dir))


def trips_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips joined to their day's weather, for reports that name no zones."""
    return weather.join_daily_weather(valid_timed_trips(spark, data_dir, zones=False),
                                      daily(spark, data_dir))


def daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station weather reduced to one row per day."""
    return daily(spark, data_dir)


def integrated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips with their pickup day's weather."""
    return integrated(spark, data_dir)


def rain_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean distance and mean fare on rainy and clear days."""
    return reports.rain_impact(trips_with_weather(spark, data_dir))


def temperature_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per ten-degree temperature band."""
    return reports.temperature_demand(trips_with_weather(spark, data_dir))


def snow_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare and trip count on snowy days."""
    return reports.snow_impact(trips_with_weather(spark, data_dir))


def weather_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rain's effect on trip distance and the busiest temperature band."""
    return reports.weather_headline(trips_with_weather(spark, data_dir))


def zone_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast trips from each zone run, by rush hour and rain."""
    return reports.zone_congestion(trips_with_weather(spark, data_dir))


def daily_demand_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per day beside the day's weather."""
    return reports.daily_demand_weather(valid_timed_trips(spark, data_dir, zones=False),
                                        daily(spark, data_dir))


def temperature_demand_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day in each temperature band."""
    return reports.temperature_demand_per_day(valid_timed_trips(spark, data_dir, zones=False),
                                              daily(spark, data_dir))


def rush_hour_rain_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per rush-hour bin and rain condition."""
    return reports.rush_hour_rain_fares(trips_with_weather(spark, data_dir))


# ---------------------------------------------------------- equivalent SQL

# Station copies are equal, so max() keeps the value. The daily mean is
# rounded to 12 decimals, which for measured values equals the exact mean
# and keeps summation order from moving a day across the 0.1 threshold.
DAILY_WEATHER_CTE = r"""
station_days AS (
  SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS obs_date, station,
         max(CASE WHEN CAST(tavg AS VARCHAR) = 'nan' THEN NULL ELSE tavg END) AS tavg,
         max(CASE WHEN CAST(prcp AS VARCHAR) = 'nan' THEN NULL ELSE prcp END) AS prcp,
         max(CASE WHEN CAST(snow AS VARCHAR) = 'nan' THEN NULL ELSE snow END) AS snow
  FROM weather_daily
  WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
  GROUP BY 1, 2
),
daily AS (
  SELECT obs_date, coalesce(round(avg(tavg), 12), 0.0) AS tavg,
         coalesce(round(avg(prcp), 12), 0.0) AS prcp,
         coalesce(round(avg(snow), 12), 0.0) AS snow
  FROM station_days WHERE obs_date IS NOT NULL GROUP BY obs_date
)"""

INTEGRATED_CTE = VALID_TRIPS_CTE + ",\n" + DAILY_WEATHER_CTE + r""",
integrated AS (
  SELECT e.trip_id, e.trip_distance, e.passenger_count, e.hour, e.day_of_week,
         d.tavg, d.prcp, d.snow, e.total_amount, e.pu_location_id, e.do_location_id,
         e.pu_zone, e.time_bin, d.obs_date,
         CASE WHEN d.prcp > 0.1 THEN 'Rainy' ELSE 'Clear' END AS condition,
         CAST(trunc(d.tavg / 10) AS INTEGER) * 10 AS temp_bin
  FROM enriched e JOIN daily d ON d.obs_date = e.pickup_date
)"""

DAILY_WEATHER_SQL = "WITH " + DAILY_WEATHER_CTE + """
SELECT obs_date, tavg, prcp, snow FROM daily"""

INTEGRATED_TRIPS_SQL = "WITH " + INTEGRATED_CTE + """
SELECT trip_id, trip_distance, passenger_count, hour, day_of_week, tavg, prcp, snow,
       total_amount, pu_location_id, do_location_id, pu_zone
FROM integrated"""

RAIN_IMPACT_SQL = "WITH " + INTEGRATED_CTE + """
SELECT condition, count(*) AS total_trips, round(avg(trip_distance), 2) AS avg_distance,
       round(avg(total_amount), 2) AS avg_fare
FROM integrated GROUP BY condition"""

TEMPERATURE_DEMAND_SQL = "WITH " + INTEGRATED_CTE + """
SELECT temp_bin, count(*) AS trip_count, round(avg(total_amount), 2) AS avg_fare
FROM integrated GROUP BY temp_bin ORDER BY temp_bin"""

SNOW_IMPACT_SQL = "WITH " + INTEGRATED_CTE + """
SELECT avg(total_amount) AS avg_fare_snowy_day, count(*) AS snow_trips
FROM integrated WHERE snow > 0"""

WEATHER_HEADLINE_SQL = "WITH " + INTEGRATED_CTE + """,
means AS (
  SELECT avg(trip_distance) FILTER (WHERE condition = 'Rainy') AS r,
         avg(trip_distance) FILTER (WHERE condition = 'Clear') AS c
  FROM integrated
),
bands AS (SELECT temp_bin, count(*) AS n FROM integrated GROUP BY temp_bin),
peak AS (SELECT temp_bin FROM bands ORDER BY n DESC, temp_bin ASC LIMIT 1)
SELECT CASE WHEN c <> 0 THEN 100 * (r - c) / c END AS rain_distance_change_pct,
       (SELECT temp_bin FROM peak) AS peak_temp_bin
FROM means"""

DAILY_DEMAND_WEATHER_SQL = "WITH " + INTEGRATED_CTE + """,
per_day AS (
  SELECT obs_date, count(*) AS trips, avg(total_amount) AS avg_fare
  FROM integrated GROUP BY obs_date
)
SELECT d.obs_date, coalesce(p.trips, 0) AS trips, p.avg_fare, d.tavg, d.prcp, d.snow,
       CASE WHEN d.prcp > 0.1 THEN 'Rainy' ELSE 'Clear' END AS condition
FROM daily d LEFT JOIN per_day p ON p.obs_date = d.obs_date"""

TEMPERATURE_DEMAND_PER_DAY_SQL = "WITH " + INTEGRATED_CTE + """,
per_day AS (SELECT obs_date, count(*) AS trips FROM integrated GROUP BY obs_date),
banded AS (
  SELECT CAST(trunc(d.tavg / 10) AS INTEGER) * 10 AS temp_bin, coalesce(p.trips, 0) AS trips
  FROM daily d LEFT JOIN per_day p ON p.obs_date = d.obs_date
)
SELECT temp_bin, count(*) AS days, CAST(sum(trips) AS BIGINT) AS trips,
       sum(trips) / count(*) AS trips_per_day
FROM banded GROUP BY temp_bin"""

RUSH_HOUR_RAIN_FARES_SQL = "WITH " + INTEGRATED_CTE + """
SELECT time_bin, condition, count(*) AS trips, avg(total_amount) AS avg_fare
FROM integrated GROUP BY time_bin, condition"""
