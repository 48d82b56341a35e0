"""Quote queries: price every logged request with the route models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import quotes, trips
from farelens.queries import inputs
from farelens.queries import models as model_queries
from farelens.queries import places as place_queries


def _route_requests(spark: SparkSession, data_dir: str, tool: str) -> DataFrame:
    requests = inputs.tool_requests(spark, data_dir).where(F.col("tool") == tool)
    return quotes.resolve_route_requests(
        requests, place_queries.lookups(spark, data_dir), place_queries.routes(spark, data_dir))


def quote_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-only fare at 14:00 on a Tuesday for every basic fare request."""
    boosted = model_queries.route_boosted_model(spark, data_dir)
    resolved = _route_requests(spark, data_dir, quotes.PREDICT_FARE_BASIC)
    scenario = quotes.route_features(resolved, quotes.BASIC_HOUR)
    return quotes.predict(boosted, scenario, "fare").select(
        "request_id", "pu_location_id", "do_location_id", "trip_distance", "distance_source",
        "fare")


def weather_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather fare request with its status and the features it is priced by."""
    resolved = quotes.request_status(_route_requests(spark, data_dir, quotes.PREDICT_FARE_WEATHER))
    return quotes.route_features(
        quotes.with_rain_precip(resolved),
        F.coalesce(F.col("hour"), F.lit(quotes.DEFAULT_HOUR)).cast("int"))


def quote_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-adjusted fare at the requested hour; impossible hours rejected."""
    forest = model_queries.route_forest_model(spark, data_dir)
    scored = quotes.predict(forest, weather_scenarios(spark, data_dir), "_fare")
    return scored.select(
        "request_id", "pu_location_id", "do_location_id", "trip_distance", "hour", "prcp",
        "status", F.when(F.col("status") == quotes.STATUS_OK, F.col("_fare")).alias("fare"))


def rain_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clear and rainy fares at 17:00 and the rain premium per request."""
    forest, boosted = model_queries.route_models(spark, data_dir)
    resolved = _route_requests(spark, data_dir, quotes.COMPARE_MODELS)
    clear = quotes.predict(boosted, quotes.route_features(resolved, quotes.PREMIUM_HOUR),
                           "clear_fare")
    rain = quotes.predict(
        forest, quotes.route_features(clear, quotes.PREMIUM_HOUR, quotes.RAIN_PRECIP_SCENARIO),
        "rain_fare")
    dry = quotes.predict(
        forest, quotes.route_features(rain, quotes.PREMIUM_HOUR, quotes.DRY_PRECIP_SCENARIO),
        "dry_fare")
    return dry.select(
        "request_id", "pu_location_id", "do_location_id", "trip_distance", "clear_fare",
        "rain_fare", (F.col("rain_fare") - F.col("clear_fare")).alias("impact"),
        (F.col("rain_fare") - F.col("dry_fare")).alias("same_model_impact"))


def rainy_route_premium_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean same-model rain premium of all routes with history, per pickup borough."""
    forest = model_queries.route_forest_model(spark, data_dir)
    routes = place_queries.routes(spark, data_dir).withColumnRenamed("avg_distance", "trip_distance")
    fares = routes
    for name, prcp in (("_rain", quotes.RAIN_PRECIP_SCENARIO), ("_dry", quotes.DRY_PRECIP_SCENARIO)):
        fares = quotes.predict(forest, quotes.route_features(fares, quotes.PREMIUM_HOUR, prcp), name)
    zoned = trips.enrich_zones(fares, inputs.taxi_zones(spark, data_dir), ("pu",))
    return zoned.groupBy("pu_borough").agg(F.count(F.lit(1)).alias("routes"),
                                           F.avg(F.col("_rain") - F.col("_dry")).alias("mean_premium"))


def departure_hour_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry fares at 9, 14 and 19 o'clock per request, cheapest flagged."""
    forest = model_queries.route_forest_model(spark, data_dir)
    resolved = _route_requests(spark, data_dir, quotes.OPTIMIZE_TRAVEL_TIME)
    swept = quotes.sweep_fares(resolved, forest)
    best_hour, _ = quotes.cheapest_of()
    rows = F.array(*[F.struct(F.lit(h).alias("hour"), F.col(f"fare_{h}").alias("fare"))
                     for h in quotes.SWEEP_HOURS])
    exploded = swept.withColumn("_best", best_hour).select(
        "request_id", "pu_location_id", "do_location_id", "trip_distance", "_best",
        F.inline(rows))
    return exploded.select(
        "request_id", F.col("hour").cast("int").alias("hour"), "pu_location_id",
        "do_location_id", "trip_distance", "fare",
        (F.col("hour") == F.col("_best")).alias("is_cheapest"))


def cheapest_departure_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every route with history, dry fares at 9, 14 and 19 o'clock and
    the cheapest hour."""
    forest = model_queries.route_forest_model(spark, data_dir)
    routes = place_queries.routes(spark, data_dir).withColumnRenamed("avg_distance", "trip_distance")
    swept = quotes.sweep_fares(routes, forest)
    best_hour, best_fare = quotes.cheapest_of()
    return swept.select("pu_location_id", "do_location_id", "trip_distance",
                        *[f"fare_{h}" for h in quotes.SWEEP_HOURS],
                        best_hour.alias("cheapest_hour"), best_fare.alias("cheapest_fare"))
