"""Declared schemas of the input tables.

Tables are always read by column name and cast to these types, never
inferred, so a stray value can neither change a column's type between jobs
nor fail a job: a value that does not fit becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRIP_RECORDS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("lpep_pickup_datetime", T.StringType()),
        T.StructField("lpep_dropoff_datetime", T.StringType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("ratecode_id", T.IntegerType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("ehail_fee", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("trip_type", T.IntegerType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("file_month", T.StringType()),
    ]
)

TAXI_ZONES = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

WEATHER_DAILY = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("awnd", T.DoubleType()),
        T.StructField("prcp", T.DoubleType()),
        T.StructField("snow", T.DoubleType()),
        T.StructField("snwd", T.DoubleType()),
        T.StructField("tavg", T.DoubleType()),
        T.StructField("tmax", T.DoubleType()),
        T.StructField("tmin", T.DoubleType()),
    ]
)

ZONE_ALIASES = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("target", T.StringType()),
    ]
)

TOOL_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("tool", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("distance", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("weather", T.StringType()),
        T.StructField("zone_name", T.StringType()),
    ]
)

# Enriched trips as stored by the trip preparation job.
ENRICHED_TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("pickup_ts", T.TimestampNTZType()),
        T.StructField("pickup_date", T.DateType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("time_bin", T.StringType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("pu_zone", T.StringType()),
        T.StructField("pu_borough", T.StringType()),
        T.StructField("do_zone", T.StringType()),
        T.StructField("do_borough", T.StringType()),
        T.StructField("borough_avg_fare", T.DoubleType()),
        T.StructField("fare_deviation", T.DoubleType()),
    ]
)

# Trips joined to their day's weather: the modelling table.
INTEGRATED_TRIPS = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("tavg", T.DoubleType()),
        T.StructField("prcp", T.DoubleType()),
        T.StructField("snow", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("pu_location_id", T.IntegerType()),
        T.StructField("do_location_id", T.IntegerType()),
        T.StructField("pu_zone", T.StringType()),
    ]
)

INPUT_TABLES = {
    "trip_records": TRIP_RECORDS,
    "taxi_zones": TAXI_ZONES,
    "weather_daily": WEATHER_DAILY,
    "zone_aliases": ZONE_ALIASES,
    "tool_requests": TOOL_REQUESTS,
}
