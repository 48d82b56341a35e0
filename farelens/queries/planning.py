"""Queries for those who run the taxi service: deliveries, demand, shared trips,
unknown places and routes, and how far quotes can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions import columns as C
from farelens.operators import features, models, places, reports, sampling, spelling, weather
from farelens.plans import deliveries, jobs
from farelens.queries import inputs
from farelens.queries import models as model_queries
from farelens.queries import places as place_queries
from farelens.queries import quotes as quote_queries
from farelens.queries import weather as weather_queries
from farelens.queries.trips import VALID_TRIPS_CTE
from farelens.session import new_run_path

DEMAND_TEST_START = "2023-10-01"


def monthly_delivery_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each delivered file revised the stored monthly figures."""
    store = new_run_path(spark, "monthly_delivery_update")
    deliveries.take_in_new(spark, inputs.trip_records(spark, data_dir), store)
    return deliveries.current_figures(spark, store)


def delivery_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per monthly file that survive each step up to a scored trip."""
    return reports.delivery_yield(inputs.trip_records(spark, data_dir), inputs.taxi_zones(spark, data_dir),
                                  weather_queries.daily(spark, data_dir))


def hourly_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual pickups per borough, day and hour of the last quarter."""
    return jobs.demand_training(weather_queries.valid_timed_trips(spark, data_dir), weather_queries.daily(spark, data_dir),
                                DEMAND_TEST_START, jobs.OutputPaths(new_run_path(spark, "hourly_demand_model")))


def monthly_fare_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the weather-aware quote model on each month when fitted on earlier months only."""
    rows = features.route_rows(weather_queries.trips_with_weather(spark, data_dir), keep=("pickup_date",))
    month = C.year_month(F.col("pickup_date"))
    return models.backtest_by_month(rows.withColumn("pickup_month", month).drop("pickup_date"), features.ROUTE_RAIN_NUMERIC)


def misspelt_place_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place text with the zone it means, misspelt and buried names included."""
    return spelling.match_misspelt(place_queries.resolve_zone_names(spark, data_dir), inputs.taxi_zones(spark, data_dir))


def unseen_route_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances of requested routes without history, over the known routes that connect their ends."""
    return places.unseen_distances(place_queries.resolve_request_distance(spark, data_dir), place_queries.routes(spark, data_dir))


def daily_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day's temperature, gaps filled from the nearest measured days."""
    return weather.daily_temperatures(inputs.weather_daily(spark, data_dir))


def exact_half_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly half of the route training trips, drawn by a hash of their keys."""
    return sampling.exact_half(model_queries.route_training_rows(spark, data_dir))


def quote_fare_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranges meant to hold nine in ten fares, for trips the model never saw."""
    return jobs.fare_range_training(model_queries.route_training_rows(spark, data_dir), quote_queries.weather_scenarios(spark, data_dir),
                                    jobs.OutputPaths(new_run_path(spark, "quote_fare_ranges")))


def shareable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per route, and those that start within ten minutes of another."""
    return reports.shareable_trips(inputs.trip_records(spark, data_dir))


def zone_taxi_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxis leaving and reaching each zone per hour, and the day's balance so far."""
    return reports.zone_taxi_balance(inputs.trip_records(spark, data_dir))


# ---------------------------------------------------------- equivalent SQL

MONTHLY_DELIVERY_UPDATE_SQL = "WITH " + VALID_TRIPS_CTE + """,
brought AS (
  SELECT file_month, strftime(pickup_ts, '%Y-%m') AS pickup_month, count(*) AS new_trips
  FROM valid WHERE pickup_ts IS NOT NULL GROUP BY ALL
)
SELECT b.file_month, b.pickup_month, b.new_trips, count(*) AS trips, avg(v.total_amount) AS avg_fare
FROM brought b JOIN valid v ON strftime(v.pickup_ts, '%Y-%m') = b.pickup_month AND v.file_month <= b.file_month
GROUP BY ALL"""

DELIVERY_YIELD_REPORT_SQL = """
WITH valid_trips AS (SELECT DISTINCT trip_id, pickup_ts FROM (WITH """ + VALID_TRIPS_CTE + """ SELECT * FROM valid)),
integrated_trips AS (SELECT DISTINCT trip_id FROM (""" + weather_queries.INTEGRATED_TRIPS_SQL + """)),
complete AS (SELECT DISTINCT trip_id, pu_zone FROM (""" + model_queries.TRAINING_ROWS_WEATHER_SQL + """)),
trained AS (
  SELECT DISTINCT pu_zone FROM complete
  WHERE CAST(('0x' || substr(md5('42:' || CAST(trip_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 < 80
),
steps AS (
  SELECT t.file_month, i.trip_id IS NOT NULL AS weather, c.trip_id IS NOT NULL AS complete,
         c.pu_zone IN (SELECT pu_zone FROM trained) AS scored, v.trip_id IS NOT NULL AS valid, v.pickup_ts IS NOT NULL AS dated
  FROM trip_records t
  LEFT JOIN valid_trips v USING (trip_id) LEFT JOIN integrated_trips i USING (trip_id) LEFT JOIN complete c USING (trip_id)
)
SELECT file_month, count(*) AS raw_rows, count(*) FILTER (valid) AS valid_rows, count(*) FILTER (dated) AS dated_rows,
       count(*) FILTER (weather) AS weather_rows, count(*) FILTER (complete) AS complete_rows,
       count(*) FILTER (scored) AS scored_rows
FROM steps GROUP BY file_month"""

SHAREABLE_TRIPS_SQL = "WITH " + VALID_TRIPS_CTE + """,
counted AS (
  SELECT DISTINCT trip_id, pu_location_id, do_location_id, pickup_ts FROM valid
  WHERE pickup_ts IS NOT NULL AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
)
SELECT pu_location_id, do_location_id, count(*) AS trips, count(*) FILTER (EXISTS (
  SELECT 1 FROM counted o
  WHERE o.pu_location_id = c.pu_location_id AND o.do_location_id = c.do_location_id AND o.trip_id <> c.trip_id
    AND o.pickup_ts BETWEEN c.pickup_ts - INTERVAL 10 MINUTE AND c.pickup_ts + INTERVAL 10 MINUTE)) AS shareable_trips
FROM counted c GROUP BY ALL"""

ZONE_TAXI_BALANCE_SQL = "WITH " + VALID_TRIPS_CTE + """,
ends AS (
  SELECT pu_location_id AS location_id, pickup_ts AS ts, 1 AS leaving FROM valid
  UNION ALL SELECT do_location_id, dropoff_ts, 0 FROM valid
),
hourly AS (
  SELECT location_id, CAST(ts AS DATE) AS event_date, CAST(hour(ts) AS INTEGER) AS hour,
         count(*) FILTER (leaving = 1) AS departures, count(*) FILTER (leaving = 0) AS arrivals
  FROM ends WHERE location_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
)
SELECT location_id, event_date, hour, departures, arrivals,
       CAST(sum(arrivals - departures) OVER (PARTITION BY location_id, event_date ORDER BY hour) AS BIGINT) AS balance
FROM hourly"""

DAILY_TEMPERATURE_GAPS_SQL = r"""
WITH measured AS (
  SELECT day, avg(tavg) AS tavg FROM (
    SELECT DISTINCT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS day, station, tavg FROM weather_daily
    WHERE regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND CAST(tavg AS VARCHAR) <> 'nan')
  GROUP BY day
),
span AS (
  SELECT min(d) AS first, max(d) AS last FROM (SELECT CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS d FROM weather_daily)
),
calendar AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS obs_date FROM span),
near AS (
  SELECT obs_date, (SELECT max(day) FROM measured WHERE day <= obs_date) AS before,
         (SELECT min(day) FROM measured WHERE day >= obs_date) AS after
  FROM calendar
)
SELECT obs_date, CASE WHEN b.tavg IS NULL THEN a.tavg WHEN a.tavg IS NULL OR after = before THEN b.tavg
         ELSE b.tavg + (a.tavg - b.tavg) * (obs_date - before) / (after - before) END AS tavg,
       coalesce(obs_date = before, false) AS measured
FROM near LEFT JOIN measured b ON b.day = before LEFT JOIN measured a ON a.day = after"""
