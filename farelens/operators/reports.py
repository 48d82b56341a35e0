"""Aggregate reports over trips and integrated trips.

Every report is a hash aggregation with a partial (map-side) phase, so a
hot group such as a zone holding a third of all trips is pre-reduced in
every task before the shuffle and never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions import columns as C
from farelens.operators import features, sampling, trips, weather
from farelens.session import bounded_broadcast


def _fare_stats(*extra):
    return [F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_fare"), *extra]


def borough_avg_fare(enriched: DataFrame) -> DataFrame:
    """Mean fare by pickup borough; NULL borough is a group of its own."""
    return enriched.groupBy("pu_borough").agg(F.avg("total_amount").alias("avg_fare"))


def borough_summary(enriched: DataFrame) -> DataFrame:
    """Trips and mean fare by pickup borough."""
    return enriched.groupBy("pu_borough").agg(*_fare_stats())


def location_avg_fare(trips: DataFrame) -> DataFrame:
    """Mean fare by pickup zone ID over raw, unfiltered trips."""
    return (trips.where(F.col("pu_location_id").isNotNull())
            .groupBy("pu_location_id").agg(F.avg("total_amount").alias("avg_fare")))


def rush_hour_zone_summary(enriched: DataFrame) -> DataFrame:
    """Rush-hour trip count and mean fare per pickup zone name.

    Grouping is by the name text, so IDs sharing a name share a row.
    """
    return (enriched.where((F.col("time_bin") == C.RUSH_HOUR) & F.col("pu_zone").isNotNull())
            .groupBy("pu_zone")
            .agg(F.count(F.lit(1)).alias("trip_count"), F.avg("total_amount").alias("avg_fare")))


def fare_volatility_by_borough(enriched: DataFrame) -> DataFrame:
    """Trips, mean fare and sample standard deviation of fares per borough."""
    return enriched.groupBy("pu_borough").agg(
        *_fare_stats(F.stddev_samp("total_amount").alias("fare_stddev")))


def borough_fare_percentiles(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trip count and approximate median and 90th-percentile fare.

    ``percentile_approx`` keeps a bounded quantile summary per group and
    merges summaries across tasks, so its memory does not grow with the
    group; the rank error is at most 1 / ``accuracy``.
    """
    pct = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return (enriched.groupBy("pu_borough")
            .agg(F.count(F.lit(1)).alias("trips"), pct.alias("_p"))
            .select("pu_borough", "trips",
                    F.col("_p")[0].alias("p50_fare"), F.col("_p")[1].alias("p90_fare")))


def route_fare_summary(valid: DataFrame) -> DataFrame:
    """Trips, mean distance and mean fare per directed zone pair."""
    return (valid.where(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
            .groupBy("pu_location_id", "do_location_id")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.avg("total_amount").alias("avg_fare")))


def borough_flow_matrix(enriched: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance per (pickup, drop-off) borough pair."""
    return enriched.groupBy("pu_borough", "do_borough").agg(
        *_fare_stats(F.avg("trip_distance").alias("avg_distance")))


def hourly_demand_profile(timed: DataFrame) -> DataFrame:
    """Trips, mean fare and distance per weekday and hour of pickup."""
    return (timed.where(F.col("pickup_ts").isNotNull())
            .groupBy("day_of_week", "hour")
            .agg(*_fare_stats(F.avg("trip_distance").alias("avg_distance"))))


def late_trip_report(timed: DataFrame) -> DataFrame:
    """Per monthly file: rows, unparsed pickup times, rows of earlier months.

    ``timed`` holds raw trip records with ``pickup_ts``.
    """
    pickup_month = C.year_month(F.col("pickup_ts"))
    is_late = F.col("pickup_ts").isNotNull() & (pickup_month < F.col("file_month"))
    file_start = F.try_to_date(F.concat(F.col("file_month"), F.lit("-01")), "yyyy-MM-dd")
    months_late = F.months_between(file_start, F.trunc(F.col("pickup_ts").cast("date"), "month"))
    return timed.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("pickup_ts").isNull()).alias("unparsed_rows"),
        F.count_if(is_late).alias("late_rows"),
        F.max(F.when(is_late, F.round(months_late).cast("int"))).alias("max_months_late"),
    )


def fare_per_mile(valid: DataFrame, most_miles: float = 1000.0) -> DataFrame:
    """Trips and summed total per summed mile of each directed route.

    Longer distances than ``most_miles`` are meter faults and left out.
    """
    usable = valid.where((F.col("trip_distance") <= most_miles) & C.not_nan(F.col("total_amount"))
                         & F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
    return usable.groupBy("pu_location_id", "do_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.sum("total_amount") / F.sum("trip_distance")).alias("fare_per_mile"))


def zone_congestion(timed: DataFrame, most_mph: float = 100.0) -> DataFrame:
    """Speed per pickup zone, time bin and rain, and relative to dry off-peak trips.

    ``timed`` has one row per trip with both wall-clock times, hour and prcp. Trips
    without a positive duration or faster than ``most_mph`` are left out.
    """
    hours = F.timestamp_diff("SECOND", "pickup_ts", "dropoff_ts") / 3600.0
    moving = (timed.withColumn("_hours", hours)
              .where((F.col("_hours") > 0) & F.col("pu_location_id").isNotNull()
                     & (F.col("trip_distance") <= most_mph * F.col("_hours"))))
    speeds = (moving.withColumns({"time_bin": C.time_bin(F.col("hour")), "condition": C.rain_condition(F.col("prcp"))})
              .groupBy("pu_location_id", "time_bin", "condition")
              .agg(F.count(F.lit(1)).alias("trips"), (F.sum("trip_distance") / F.sum("_hours")).alias("speed_mph")))
    free = F.when((F.col("time_bin") == "Off_Peak") & (F.col("condition") == "Clear"), F.col("speed_mph"))
    zone = Window.partitionBy("pu_location_id")
    return speeds.withColumn("relative_speed", F.col("speed_mph") / F.max(free).over(zone))


def monthly_borough_summary(enriched: DataFrame) -> DataFrame:
    """Trips and mean fare per pickup month (from the pickup time) and borough."""
    return (enriched.where(F.col("pickup_ts").isNotNull())
            .withColumn("pickup_month", C.year_month(F.col("pickup_ts")))
            .groupBy("pickup_month", "pu_borough")
            .agg(*_fare_stats()))


# ---------------------------------------------------------------- weather


def rain_impact(integrated: DataFrame) -> DataFrame:
    """Trips, mean distance and mean fare on rainy and clear days, rounded."""
    return (integrated.withColumn("condition", C.rain_condition(F.col("prcp")))
            .groupBy("condition")
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 C.rounded_half_away(F.avg("trip_distance")).alias("avg_distance"),
                 C.rounded_half_away(F.avg("total_amount")).alias("avg_fare")))


def temperature_demand(integrated: DataFrame) -> DataFrame:
    """Raw trip count and rounded mean fare per ten-degree band, by band."""
    return (integrated.withColumn("temp_bin", C.temp_bin(F.col("tavg")))
            .groupBy("temp_bin")
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 C.rounded_half_away(F.avg("total_amount")).alias("avg_fare"))
            .orderBy("temp_bin"))


def snow_impact(integrated: DataFrame) -> DataFrame:
    """One row: mean fare and trip count on snowy days; (NULL, 0) if none."""
    return (integrated.where(F.col("snow") > 0)
            .agg(F.avg("total_amount").alias("avg_fare_snowy_day"),
                 F.count(F.lit(1)).alias("snow_trips")))


def weather_headline(integrated: DataFrame) -> DataFrame:
    """Rain's percentage effect on mean distance and the busiest band.

    Trips are first reduced per temperature band, carrying the distance
    sums and counts of rainy and clear trips; one global aggregation over
    the bands then gives both figures, the peak by ``max_by`` (the lowest
    band on a tie).
    """
    rainy = C.rain_condition(F.col("prcp")) == C.RAINY
    distance = F.col("trip_distance")
    bands = (integrated.withColumn("temp_bin", C.temp_bin(F.col("tavg")))
             .groupBy("temp_bin")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.sum(F.when(rainy, distance)).alias("r_sum"),
                  F.count(F.when(rainy, distance)).alias("r_n"),
                  F.sum(F.when(~rainy, distance)).alias("c_sum"),
                  F.count(F.when(~rainy, distance)).alias("c_n")))
    totals = bands.agg(
        F.try_divide(F.sum("r_sum"), F.sum("r_n")).alias("r"),
        F.try_divide(F.sum("c_sum"), F.sum("c_n")).alias("c"),
        F.max_by("temp_bin", F.struct(F.col("n"), -F.col("temp_bin"))).alias("peak_temp_bin"))
    change = F.try_divide(F.lit(100.0) * (F.col("r") - F.col("c")), F.col("c"))
    return totals.select(
        F.when(F.col("c") != 0, change).alias("rain_distance_change_pct"),
        F.col("peak_temp_bin").cast("int").alias("peak_temp_bin"))


def trips_per_day(valid: DataFrame) -> DataFrame:
    """Trips and mean fare per pickup date of valid trips.

    Joined into daily weather, this equals aggregating integrated trips per
    day: integration keeps exactly the valid trips whose date has weather.
    The per-day table is bounded by the number of days.
    """
    return (valid.where(F.col("pickup_date").isNotNull())
            .groupBy(F.col("pickup_date").alias("obs_date"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("total_amount").alias("avg_fare")))


def daily_demand_weather(valid: DataFrame, daily: DataFrame) -> DataFrame:
    """Every weather day with its trips and mean fare beside its weather."""
    counts = trips_per_day(valid)
    return (daily.join(counts, "obs_date", "left")
            .select("obs_date", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
                    "avg_fare", "tavg", "prcp", "snow",
                    C.rain_condition(F.col("prcp")).alias("condition")))


def temperature_demand_per_day(valid: DataFrame, daily: DataFrame) -> DataFrame:
    """Trips per day in each temperature band, counting days without trips."""
    counts = trips_per_day(valid).select("obs_date", "trips")
    days = daily.select("obs_date", C.temp_bin(F.col("tavg")).alias("temp_bin"))
    return (days.join(counts, "obs_date", "left")
            .groupBy("temp_bin")
            .agg(F.count(F.lit(1)).alias("days"),
                 F.coalesce(F.sum("trips"), F.lit(0)).cast("bigint").alias("trips"))
            .withColumn("trips_per_day", F.col("trips") / F.col("days")))


def rush_hour_rain_fares(integrated: DataFrame) -> DataFrame:
    """Trips and mean fare per (time bin, rain condition)."""
    return (integrated
            .withColumn("time_bin", C.time_bin(F.col("hour")))
            .withColumn("condition", C.rain_condition(F.col("prcp")))
            .groupBy("time_bin", "condition").agg(*_fare_stats()))


def trip_duration_by_borough(timed: DataFrame) -> DataFrame:
    """Trip durations per pickup borough, over valid trips with both times.

    ``negative_duration_trips`` counts drop-offs recorded before their
    pickup, a known recording fault; the mean and maximum duration in
    minutes are taken over the other trips.
    """
    seconds = F.timestamp_diff("SECOND", "pickup_ts", "dropoff_ts")
    minutes = F.when(seconds >= 0, seconds / 60.0)
    return (timed.where(F.col("pickup_ts").isNotNull() & F.col("dropoff_ts").isNotNull())
            .groupBy("pu_borough")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(seconds < 0).alias("negative_duration_trips"),
                 F.avg(minutes).alias("avg_duration_min"),
                 F.max(minutes).alias("max_duration_min")))


def busiest_routes(valid: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` directed zone pairs with the most valid trips, with their
    mean fare and distance; ties go to the lower pickup, then drop-off ID.

    The route counts come from a partial aggregation, and the ordered limit
    keeps only ``top`` rows per task before merging, so no task or the
    driver ever holds more than ``top`` rows per partition.
    """
    routes = route_fare_summary(valid)
    return routes.orderBy(F.col("trips").desc(), F.col("pu_location_id"),
                          F.col("do_location_id")).limit(top)


# -------------------------------------------------------------- deliveries


def delivery_yield(records: DataFrame, zones: DataFrame, daily: DataFrame) -> DataFrame:
    """Rows per monthly file that reach each step from raw record to scored trip.

    All steps are conditions on one pass over the records. Only the zones that the
    weather-aware model was trained on are found beforehand; they are
    bounded by the zone lookup.
    """
    timed = trips.with_calendar(trips.with_pickup_times(records))
    days = bounded_broadcast(daily, weather.DAILY_WEATHER_BROADCAST_ROWS)
    rows = trips.enrich_zones(timed, zones, ("pu",)).join(days, F.col("pickup_date") == F.col("obs_date"), "left")
    valid = F.coalesce(trips.is_valid(), F.lit(False))
    complete = valid & F.col("obs_date").isNotNull() & features.is_complete(
        rows, features.WEATHER_NUMERIC + (features.LABEL,), ("pu_zone",))
    trained = (rows.where(complete & (sampling.split_of(F.col("trip_id")) == sampling.TRAIN))
               .select(F.col("pu_zone").alias("trained_zone")).distinct())
    rows = rows.join(bounded_broadcast(trained, trips.ZONE_BROADCAST_ROWS, materialize=True),
                     F.col("pu_zone") == F.col("trained_zone"), "left")
    steps = {
        "valid_rows": valid, "dated_rows": valid & F.col("pickup_ts").isNotNull(),
        "weather_rows": valid & F.col("obs_date").isNotNull(), "complete_rows": complete,
        "scored_rows": complete & F.col("trained_zone").isNotNull()}
    return rows.groupBy("file_month").agg(
        F.count(F.lit(1)).alias("raw_rows"), *(F.count_if(reached).alias(name) for name, reached in steps.items()))


# ---------------------------------------------------------- taxis on the road

SHARE_SECONDS = 600


def shareable_trips(records: DataFrame) -> DataFrame:
    """Trips per directed route and how many of them another one could have joined.

    A trip can be shared if another on the same route starts at most ten minutes before or
    after it. Trips are first reduced to slots of ten minutes. Those in a slot with
    company can all be shared; a lone one is compared with the last start in the slot before
    and the first in the slot after. Only slots are ordered by route, so a busy
    route never gathers its trips in one task. Resent records count once.
    """
    route = ["pu_location_id", "do_location_id"]
    dated = trips.with_pickup_times(trips.valid_trips(records)).where(
        F.col("pickup_ts").isNotNull() & F.col(route[0]).isNotNull() & F.col(route[1]).isNotNull())
    start = C.wall_clock_seconds(F.col("pickup_ts"))
    single = (dated.select("trip_id", *route, start.alias("start")).groupBy("trip_id")
              .agg(*(F.min(c).alias(c) for c in (*route, "start"))))
    slots = single.groupBy(*route, F.floor(F.col("start") / SHARE_SECONDS).alias("slot")).agg(
        F.count(F.lit(1)).alias("trips"), F.min("start").alias("first"), F.max("start").alias("last"))
    order = Window.partitionBy(*route).orderBy("slot")
    near = F.coalesce((F.col("first") - F.lag("last").over(order) <= SHARE_SECONDS)
                      | (F.lead("first").over(order) - F.col("last") <= SHARE_SECONDS), F.lit(False))
    return (slots.withColumn("near", near).groupBy(*route)
            .agg(F.sum("trips").alias("trips"),
                 F.sum(F.when((F.col("trips") > 1) | F.col("near"), F.col("trips")).otherwise(0)).alias("shareable_trips")))


def zone_taxi_balance(records: DataFrame) -> DataFrame:
    """Taxis leaving and reaching each zone per hour, and the day's balance so far.

    Both ends of a trip come from one pass and are counted before hours are ordered.
    """
    timed = trips.with_pickup_times(trips.valid_trips(records))
    ends = timed.select(F.explode(F.array(
        F.struct(F.col("pu_location_id").alias("location_id"), F.col("pickup_ts").alias("ts"), F.lit(1).alias("out")),
        F.struct(F.col("do_location_id").alias("location_id"), F.col("dropoff_ts").alias("ts"), F.lit(0).alias("out"))))
        .alias("e")).select("e.*").where("location_id is not null and ts is not null")
    hourly = ends.groupBy("location_id", F.to_date("ts").alias("event_date"), F.hour("ts").alias("hour")).agg(
        F.sum("out").alias("departures"), F.sum(1 - F.col("out")).alias("arrivals"))
    day = Window.partitionBy("location_id", "event_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(day))
