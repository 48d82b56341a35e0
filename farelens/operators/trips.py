"""Trip preparation: parse times, add calendar features, keep valid trips,
attach zones and compare each fare with its borough's mean."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions import columns as C
from farelens.session import bounded_broadcast

# The zone lookup is a dimension of a few hundred rows. Broadcasting it
# avoids shuffling the trip table; beyond this bound the join falls back to
# a shuffle join.
ZONE_BROADCAST_ROWS = 200_000


def with_pickup_times(trips: DataFrame) -> DataFrame:
    """Add ``pickup_ts`` and ``dropoff_ts`` parsed from the raw text."""
    return trips.withColumns({
        "pickup_ts": C.parse_wall_clock(F.col("lpep_pickup_datetime")),
        "dropoff_ts": C.parse_wall_clock(F.col("lpep_dropoff_datetime")),
    })


def with_calendar(df: DataFrame, ts_col: str = "pickup_ts") -> DataFrame:
    """Add ``pickup_date``, ``hour`` (0-23) and ``day_of_week`` (1 = Sunday)."""
    ts = F.col(ts_col)
    return df.withColumns({
        "pickup_date": F.to_date(ts),
        "hour": F.hour(ts),
        "day_of_week": C.day_of_week(ts),
    })


def with_time_bin(df: DataFrame) -> DataFrame:
    """Add ``time_bin``: rush hour or off peak by pickup hour."""
    return df.withColumn("time_bin", C.time_bin(F.col("hour")))


def is_valid() -> Column:
    """True for a positive fare and a positive distance, neither of them NaN."""
    return ((F.col("fare_amount") > 0) & ~F.isnan("fare_amount")
            & (F.col("trip_distance") > 0) & ~F.isnan("trip_distance"))


def valid_trips(trips: DataFrame) -> DataFrame:
    """Trips with a positive fare and a positive distance.

    NULL or NaN in either column fails; the total is not tested. The two
    comparisons are pushed into the Parquet scan.
    """
    return trips.where(is_valid())


def zone_role(zones: DataFrame, prefix: str) -> DataFrame:
    """The zone lookup renamed for one trip end, e.g. ``pu_zone``."""
    return zones.select(
        F.col("location_id").alias(f"{prefix}_location_id"),
        F.col("zone").alias(f"{prefix}_zone"),
        F.col("borough").alias(f"{prefix}_borough"),
    )


def enrich_zones(trips: DataFrame, zones: DataFrame,
                 roles: tuple[str, ...] = ("pu", "do")) -> DataFrame:
    """Attach zone name and borough for each trip end in ``roles``.

    Left joins keep trips whose ID is NULL or unknown, with NULL names.
    The zone lookup must hold one row per location_id.
    """
    lookup = bounded_broadcast(zones.select("location_id", "zone", "borough"),
                               ZONE_BROADCAST_ROWS)
    out = trips
    for prefix in roles:
        out = out.join(zone_role(lookup, prefix), f"{prefix}_location_id", "left")
    return out


def borough_means(trips: DataFrame) -> DataFrame:
    """Mean total per pickup borough; NULL boroughs form one group."""
    return trips.groupBy("pu_borough").agg(F.avg("total_amount").alias("borough_avg_fare"))


def with_fare_deviation(enriched: DataFrame) -> DataFrame:
    """Add ``borough_avg_fare`` and ``fare_deviation`` to every trip.

    Rather than a window partitioned by borough, which would send every trip
    of a borough through one task, the means are computed with a partial
    aggregation and joined back. There are at most as many groups as
    boroughs in the zone lookup plus one for NULL; the means are stored
    once and broadcast after a size check. The join is null-safe so trips
    without a borough get the NULL group's mean.
    """
    means = bounded_broadcast(borough_means(enriched).withColumnRenamed("pu_borough", "_b"),
                              ZONE_BROADCAST_ROWS, materialize=True)
    joined = enriched.join(means, F.col("pu_borough").eqNullSafe(F.col("_b")), "left")
    return (joined.drop("_b")
            .withColumn("fare_deviation", F.col("total_amount") - F.col("borough_avg_fare")))


def enriched_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Valid trips with calendar features, time bin, zones and deviation.

    The validity filter runs before parsing and joining so both work only
    on the rows that survive.
    """
    prepared = with_time_bin(with_calendar(with_pickup_times(valid_trips(trips))))
    enriched = enrich_zones(prepared, zones)
    return with_fare_deviation(enriched).select(
        "trip_id", "pickup_ts", "pickup_date", "hour", "day_of_week", "time_bin",
        "pu_location_id", "do_location_id", "passenger_count", "trip_distance",
        "fare_amount", "total_amount", "pu_zone", "pu_borough", "do_zone",
        "do_borough", "borough_avg_fare", "fare_deviation")


def ingest_problems(trips: DataFrame) -> DataFrame:
    """Type every raw row and flag its first problem, dropping none.

    ``problem`` is NULL for a row with a parsed pickup time that passes the
    validity test, else the first of 'bad_pickup_time', 'bad_distance' and
    'bad_fare' that applies. NaN distances become NULL.
    """
    timed = with_pickup_times(trips)
    distance = F.col("trip_distance")
    fare = F.col("fare_amount")
    problem = (
        F.when(F.col("pickup_ts").isNull(), F.lit("bad_pickup_time"))
        .when(distance.isNull() | F.isnan(distance) | (distance <= 0), F.lit("bad_distance"))
        .when(fare.isNull() | F.isnan(fare) | (fare <= 0), F.lit("bad_fare")))
    return timed.select(
        "trip_id", "pickup_ts", "dropoff_ts", "pu_location_id", "do_location_id",
        "passenger_count", F.when(~F.isnan(distance), distance).alias("trip_distance"),
        "fare_amount", "total_amount", "file_month", problem.alias("problem"))
