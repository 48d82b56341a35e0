"""Trip queries: cleaning, enrichment and the trip reports.

Each function takes a session and a folder with one Parquet file per input
table and returns a lazy DataFrame. The ``*_SQL`` constants state the same
results in plain SQL over the input tables (DuckDB dialect); the tests run
both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import places, reports, trips
from farelens.queries import inputs


# ------------------------------------------------------------- shared plans


def timed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip records with parsed times and calendar features."""
    return trips.with_calendar(trips.with_pickup_times(inputs.trip_records(spark, data_dir)))


def prepared_trips(spark: SparkSession, data_dir: str,
                   roles: tuple[str, ...] = ("pu", "do")) -> DataFrame:
    """Valid trips with calendar features, time bin and zones of ``roles``."""
    valid = trips.valid_trips(inputs.trip_records(spark, data_dir))
    timed = trips.with_time_bin(trips.with_calendar(trips.with_pickup_times(valid)))
    return trips.enrich_zones(timed, inputs.taxi_zones(spark, data_dir), roles)


# ------------------------------------------------------------------ queries


def parse_pickup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and drop-off text of every raw trip as wall-clock timestamps."""
    return (trips.with_pickup_times(inputs.trip_records(spark, data_dir))
            .select("trip_id", "pickup_ts", "dropoff_ts"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup date, hour and weekday of every raw trip."""
    return timed_trips(spark, data_dir).select(
        "trip_id", "pickup_ts", "pickup_date", "hour", "day_of_week")


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a positive fare and a positive distance."""
    return trips.valid_trips(inputs.trip_records(spark, data_dir)).select(
        "trip_id", "lpep_pickup_datetime", "pu_location_id", "do_location_id",
        "passenger_count", "trip_distance", "fare_amount", "total_amount", "file_month")


def rush_hour_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rush-hour or off-peak label of every valid trip."""
    valid = trips.valid_trips(inputs.trip_records(spark, data_dir))
    return (trips.with_time_bin(trips.with_calendar(trips.with_pickup_times(valid)))
            .select("trip_id", "hour", "time_bin"))


def zone_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup and drop-off zone names and boroughs of every valid trip."""
    valid = trips.valid_trips(inputs.trip_records(spark, data_dir))
    return trips.enrich_zones(valid, inputs.taxi_zones(spark, data_dir)).select(
        "trip_id", "pu_location_id", "do_location_id", "pu_zone", "pu_borough",
        "do_zone", "do_borough")


def _valid_with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    valid = trips.valid_trips(inputs.trip_records(spark, data_dir))
    return trips.enrich_zones(valid, inputs.taxi_zones(spark, data_dir), ("pu",))


def fare_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid trip's borough mean fare and its signed difference."""
    return (trips.with_fare_deviation(_valid_with_pickup_zone(spark, data_dir))
            .select("trip_id", "pu_borough", "total_amount", "borough_avg_fare",
                    "fare_deviation"))


def borough_avg_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare of valid trips by pickup borough."""
    return reports.borough_avg_fare(_valid_with_pickup_zone(spark, data_dir))


def borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips and their mean fare by pickup borough."""
    return reports.borough_summary(_valid_with_pickup_zone(spark, data_dir))


def location_avg_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fare by pickup zone ID over all raw trips."""
    return reports.location_avg_fare(inputs.trip_records(spark, data_dir))


def rush_hour_zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rush-hour trip count and mean fare per pickup zone name."""
    return reports.rush_hour_zone_summary(prepared_trips(spark, data_dir, ("pu",)))


def fare_volatility_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of fares within each pickup borough."""
    return reports.fare_volatility_by_borough(_valid_with_pickup_zone(spark, data_dir))


def borough_fare_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile fare per pickup borough."""
    return reports.borough_fare_percentiles(_valid_with_pickup_zone(spark, data_dir))


def route_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean distance and mean fare per directed zone pair."""
    return reports.route_fare_summary(trips.valid_trips(inputs.trip_records(spark, data_dir)))


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty directed routes with the most valid trips."""
    return reports.busiest_routes(trips.valid_trips(inputs.trip_records(spark, data_dir)))


def fare_per_mile_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean charge per metered mile of every directed route."""
    return reports.fare_per_mile(trips.valid_trips(inputs.trip_records(spark, data_dir)))


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip flows between pickup and drop-off boroughs."""
    valid = trips.valid_trips(inputs.trip_records(spark, data_dir))
    return reports.borough_flow_matrix(trips.enrich_zones(valid, inputs.taxi_zones(spark, data_dir)))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand and mean fare per weekday and hour of pickup."""
    valid = trips.valid_trips(inputs.trip_records(spark, data_dir))
    return reports.hourly_demand_profile(trips.with_calendar(trips.with_pickup_times(valid)))


def late_trip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, unparsed pickups and late rows per monthly input file."""
    return reports.late_trip_report(trips.with_pickup_times(inputs.trip_records(spark, data_dir)))


def monthly_borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean fare per pickup month and borough."""
    enriched = trips.with_pickup_times(_valid_with_pickup_zone(spark, data_dir))
    return reports.monthly_borough_summary(enriched)


def trip_duration_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip durations per pickup borough, with drop-offs before pickup counted."""
    timed = trips.with_pickup_times(_valid_with_pickup_zone(spark, data_dir))
    return reports.trip_duration_by_borough(timed)


def zone_id_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of every zone ID used by trips."""
    ids = places.trip_zone_ids(inputs.trip_records(spark, data_dir))
    return places.zone_names(ids, inputs.taxi_zones(spark, data_dir)).select("location_id", "zone")


def trip_ingest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw trip typed, with its first problem flagged."""
    return trips.ingest_problems(inputs.trip_records(spark, data_dir))


# ---------------------------------------------------------- equivalent SQL

# Building blocks of the equivalent SQL, in DuckDB's dialect over the input
# tables. Pickup text is read only in the exact 12-hour layout. NaN is
# tested through its text form: DuckDB can fold isnan() away in a filter
# over a Parquet scan whose statistics omit NaN.
PARSED_TRIPS_CTE = r"""
parsed AS (
  SELECT t.*,
    CASE WHEN regexp_full_match(lpep_pickup_datetime,
              '\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (AM|PM)')
         THEN try_strptime(lpep_pickup_datetime, '%m/%d/%Y %I:%M:%S %p') END AS pickup_ts,
    CASE WHEN regexp_full_match(lpep_dropoff_datetime,
              '\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (AM|PM)')
         THEN try_strptime(lpep_dropoff_datetime, '%m/%d/%Y %I:%M:%S %p') END AS dropoff_ts
  FROM trip_records t
),
timed AS (
  SELECT p.*, CAST(pickup_ts AS DATE) AS pickup_date,
         CAST(hour(pickup_ts) AS INTEGER) AS hour,
         CAST(dayofweek(pickup_ts) + 1 AS INTEGER) AS day_of_week,
         CASE WHEN hour(pickup_ts) >= 16 AND hour(pickup_ts) < 20
              THEN 'Rush_Hour' ELSE 'Off_Peak' END AS time_bin
  FROM parsed p
)"""

VALID_TRIPS_CTE = PARSED_TRIPS_CTE + r""",
valid AS (
  SELECT * FROM timed
  WHERE fare_amount > 0 AND CAST(fare_amount AS VARCHAR) <> 'nan'
    AND trip_distance > 0 AND CAST(trip_distance AS VARCHAR) <> 'nan'
),
enriched AS (
  SELECT v.*, pz.zone AS pu_zone, pz.borough AS pu_borough,
         dz.zone AS do_zone, dz.borough AS do_borough
  FROM valid v
  LEFT JOIN taxi_zones pz ON pz.location_id = v.pu_location_id
  LEFT JOIN taxi_zones dz ON dz.location_id = v.do_location_id
)"""

PARSE_PICKUP_TIME_SQL = "WITH " + PARSED_TRIPS_CTE + """
SELECT trip_id, pickup_ts, dropoff_ts FROM timed"""

CALENDAR_FEATURES_SQL = "WITH " + PARSED_TRIPS_CTE + """
SELECT trip_id, pickup_ts, pickup_date, hour, day_of_week FROM timed"""

VALID_TRIPS_SQL = "WITH " + VALID_TRIPS_CTE + """
SELECT trip_id, lpep_pickup_datetime, pu_location_id, do_location_id, passenger_count,
       trip_distance, fare_amount, total_amount, file_month
FROM valid"""

RUSH_HOUR_BIN_SQL = "WITH " + VALID_TRIPS_CTE + """
SELECT trip_id, hour, time_bin FROM valid"""

ZONE_ENRICHMENT_SQL = "WITH " + VALID_TRIPS_CTE + """
SELECT trip_id, pu_location_id, do_location_id, pu_zone, pu_borough, do_zone, do_borough
FROM enriched"""

FARE_DEVIATION_SQL = "WITH " + VALID_TRIPS_CTE + """
SELECT trip_id, pu_borough, total_amount,
       avg(total_amount) OVER (PARTITION BY pu_borough) AS borough_avg_fare,
       total_amount - avg(total_amount) OVER (PARTITION BY pu_borough) AS fare_deviation
FROM enriched"""

BOROUGH_AVG_FARE_SQL = "WITH " + VALID_TRIPS_CTE + """
SELECT pu_borough, avg(total_amount) AS avg_fare FROM enriched GROUP BY pu_borough"""

BOROUGH_SUMMARY_SQL = "WITH " + VALID_TRIPS_CTE + """
SELECT pu_borough, count(*) AS trips, avg(total_amount) AS avg_fare
FROM enriched GROUP BY pu_borough"""

LOCATION_AVG_FARE_SQL = """
SELECT pu_location_id, avg(total_amount) AS avg_fare
FROM trip_records WHERE pu_location_id IS NOT NULL GROUP BY pu_location_id"""

RUSH_HOUR_ZONE_SUMMARY_SQL = "WITH " + VALID_TRIPS_CTE + """
SELECT pu_zone, count(*) AS trip_count, avg(total_amount) AS avg_fare
FROM enriched WHERE time_bin = 'Rush_Hour' AND pu_zone IS NOT NULL GROUP BY pu_zone"""

FARE_VOLATILITY_BY_BOROUGH_SQL = "WITH " + VALID_TRIPS_CTE + """
SELECT pu_borough, count(*) AS trips, avg(total_amount) AS avg_fare,
       stddev_samp(total_amount) AS fare_stddev
FROM enriched GROUP BY pu_borough"""

ROUTE_FARE_SUMMARY_SQL = "WITH " + VALID_TRIPS_CTE + """
SELECT pu_location_id, do_location_id, count(*) AS trips,
       avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_fare
FROM valid WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pu_location_id, do_location_id"""

BUSIEST_ROUTES_SQL = "WITH " + VALID_TRIPS_CTE + """
SELECT pu_location_id, do_location_id, count(*) AS trips,
       avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_fare
FROM valid WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY pu_location_id, do_location_id
ORDER BY trips DESC, pu_location_id, do_location_id
LIMIT 20"""

BOROUGH_FLOW_MATRIX_SQL = "WITH " + VALID_TRIPS_CTE + """
SELECT pu_borough, do_borough, count(*) AS trips, avg(total_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance
FROM enriched GROUP BY pu_borough, do_borough"""

HOURLY_DEMAND_PROFILE_SQL = "WITH " + VALID_TRIPS_CTE + """
SELECT day_of_week, hour, count(*) AS trips, avg(total_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance
FROM valid WHERE pickup_ts IS NOT NULL GROUP BY day_of_week, hour"""

LATE_TRIP_REPORT_SQL = "WITH " + PARSED_TRIPS_CTE + """,
flagged AS (
  SELECT file_month, pickup_ts,
         pickup_ts IS NOT NULL AND strftime(pickup_ts, '%Y-%m') < file_month AS is_late,
         (CAST(substr(file_month, 1, 4) AS INTEGER) * 12 + CAST(substr(file_month, 6, 2) AS INTEGER))
         - (year(pickup_ts) * 12 + month(pickup_ts)) AS months_late
  FROM parsed
)
SELECT file_month, count(*) AS rows,
       count(*) FILTER (WHERE pickup_ts IS NULL) AS unparsed_rows,
       count(*) FILTER (WHERE is_late) AS late_rows,
       CAST(max(CASE WHEN is_late THEN months_late END) AS INTEGER) AS max_months_late
FROM flagged GROUP BY file_month"""

MONTHLY_BOROUGH_SUMMARY_SQL = "WITH " + VALID_TRIPS_CTE + """
SELECT strftime(pickup_ts, '%Y-%m') AS pickup_month, pu_borough, count(*) AS trips,
       avg(total_amount) AS avg_fare
FROM enriched WHERE pickup_ts IS NOT NULL GROUP BY 1, 2"""

TRIP_DURATION_BY_BOROUGH_SQL = "WITH " + VALID_TRIPS_CTE + """,
durations AS (
  SELECT pu_borough, date_diff('second', pickup_ts, dropoff_ts) AS secs
  FROM enriched WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL
)
SELECT pu_borough, count(*) AS trips, count(*) FILTER (WHERE secs < 0) AS negative_duration_trips,
       avg(CASE WHEN secs >= 0 THEN secs / 60.0 END) AS avg_duration_min,
       max(CASE WHEN secs >= 0 THEN secs / 60.0 END) AS max_duration_min
FROM durations GROUP BY pu_borough"""

ZONE_ID_NAMES_SQL = """
WITH ids AS (
  SELECT pu_location_id AS location_id FROM trip_records WHERE pu_location_id IS NOT NULL
  UNION
  SELECT do_location_id FROM trip_records WHERE do_location_id IS NOT NULL
)
SELECT i.location_id,
       CASE WHEN z.location_id IS NOT NULL THEN z.zone ELSE CAST(i.location_id AS VARCHAR) END AS zone
FROM ids i LEFT JOIN taxi_zones z ON z.location_id = i.location_id"""

TRIP_INGEST_VALIDATION_SQL = "WITH " + PARSED_TRIPS_CTE + """
SELECT trip_id, pickup_ts, dropoff_ts, pu_location_id, do_location_id, passenger_count,
       CASE WHEN CAST(trip_distance AS VARCHAR) = 'nan' THEN NULL ELSE trip_distance END
         AS trip_distance,
       fare_amount, total_amount, file_month,
       CASE WHEN pickup_ts IS NULL THEN 'bad_pickup_time'
            WHEN trip_distance IS NULL OR CAST(trip_distance AS VARCHAR) = 'nan'
                 OR trip_distance <= 0 THEN 'bad_distance'
            WHEN fare_amount IS NULL OR CAST(fare_amount AS VARCHAR) = 'nan'
                 OR fare_amount <= 0 THEN 'bad_fare'
       END AS problem
FROM parsed"""
