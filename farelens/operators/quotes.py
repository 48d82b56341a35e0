"""Quotes: validate logged requests and price them with fitted route models.

A request table flows through one lazy plan: resolve both ends to zones,
settle the distance, build the scenario columns, validate, and score with
``model.transform``. Nothing is collected; a rejected request keeps its row
with a NULL fare, so a bad request never stops the others.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import columns as C
from farelens.operators import places
from farelens.session import bounded_broadcast

PREDICT_FARE_BASIC = "predict_fare_basic"
PREDICT_FARE_WEATHER = "predict_fare_weather"
COMPARE_MODELS = "compare_models"
OPTIMIZE_TRAVEL_TIME = "optimize_travel_time"
GET_ZONE_METRICS = "get_zone_metrics"
GET_WEATHER_IMPACT_STATS = "get_weather_impact_stats"

# The service's tools; names are matched exactly, case included.
TOOLS = (PREDICT_FARE_BASIC, PREDICT_FARE_WEATHER, GET_ZONE_METRICS,
         GET_WEATHER_IMPACT_STATS, COMPARE_MODELS, OPTIMIZE_TRAVEL_TIME)
ROUTE_TOOLS = (PREDICT_FARE_BASIC, PREDICT_FARE_WEATHER, COMPARE_MODELS, OPTIMIZE_TRAVEL_TIME)
# Tools that accept a caller-typed distance.
DISTANCE_TOOLS = (PREDICT_FARE_BASIC, PREDICT_FARE_WEATHER)

STATUS_OK = "ok"
STATUS_UNKNOWN_TOOL = "unknown_tool"
STATUS_BAD_HOUR = "bad_hour"
STATUS_UNKNOWN_PLACE = "unknown_place"

# Scenario constants of the quote service: every quote is priced for a
# Tuesday (day_of_week 3); basic quotes at 14:00, the rain premium at 17:00,
# and the departure sweep at 9:00, 14:00 and 19:00.
QUOTE_DAY_OF_WEEK = 3
DEFAULT_HOUR = 14
BASIC_HOUR = 14
PREMIUM_HOUR = 17
SWEEP_HOURS = (9, 14, 19)
# Precipitation of the rainy and the dry scenario of the rain premium.
RAIN_PRECIP_SCENARIO = 0.5
DRY_PRECIP_SCENARIO = 0.0


def request_status(requests: DataFrame, unresolved_cols: tuple[str, ...] = ()) -> DataFrame:
    """Add ``status``: unknown tool, out-of-range hour, or ok.

    A missing hour defaults to 14 and, by default, an unresolvable place
    falls back to zone 1, so neither is an error. When places were resolved
    without a fallback, pass their ID columns as ``unresolved_cols``: a
    request with a NULL among them gets 'unknown_place'.
    """
    tool = F.col("tool")
    hour = F.col("hour")
    status = (F.when(~F.coalesce(tool.isin(*TOOLS), F.lit(False)), F.lit(STATUS_UNKNOWN_TOOL))
              .when((tool == PREDICT_FARE_WEATHER) & hour.isNotNull()
                    & ((hour < 0) | (hour > 23)), F.lit(STATUS_BAD_HOUR)))
    for name in unresolved_cols:
        status = status.when(F.col(name).isNull(), F.lit(STATUS_UNKNOWN_PLACE))
    return requests.withColumn("status", status.otherwise(F.lit(STATUS_OK)))


def status_summary(requests: DataFrame) -> DataFrame:
    """Requests per tool text with counts by status."""
    with_status = request_status(requests)
    return with_status.groupBy("tool").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == STATUS_OK).alias("ok_requests"),
        F.count_if(F.col("status") == STATUS_UNKNOWN_TOOL).alias("unknown_tool"),
        F.count_if(F.col("status") == STATUS_BAD_HOUR).alias("bad_hour"))


def with_rain_precip(requests: DataFrame) -> DataFrame:
    """Add ``prcp``: 0.5 when the weather text mentions rain, else 0.0."""
    return requests.withColumn("prcp", C.rain_text_to_precip(F.col("weather")))


def resolve_route_requests(requests: DataFrame, lookups: places.PlaceLookups,
                           routes: DataFrame) -> DataFrame:
    """Route requests with both ends resolved and the distance settled.

    Keeps the rows whose tool is one of the four route tools and adds
    ``pu_location_id``, ``do_location_id``, ``trip_distance`` and
    ``distance_source``. A typed distance counts only for the two fare
    tools; the other two always use route history or the default.
    """
    routed = requests.where(F.col("tool").isin(*ROUTE_TOOLS))
    routed = places.resolve_places(routed, "origin", lookups, prefix="pu_")
    routed = places.resolve_places(routed, "destination", lookups, prefix="do_")
    given = F.when(F.col("tool").isin(*DISTANCE_TOOLS), C.finite_decimal(F.col("distance")))
    return places.settle_distance(routed, routes, given)


def zone_questions(requests: DataFrame, lookups: places.PlaceLookups, zones: DataFrame,
                   rush_summary: DataFrame) -> DataFrame:
    """Answer every zone-metrics request from the rush-hour zone summary.

    The place resolves to an ID, the ID to its display name, and the name
    to the summary row with that exact name. Requests about zones without
    rush-hour trips keep their row with NULL metrics. The summary has one
    row per zone name; it is stored once and broadcast after a size check.
    """
    asked = requests.where(F.col("tool") == GET_ZONE_METRICS)
    resolved = places.resolve_places(asked, "zone_name", lookups)
    named = places.zone_names(resolved, zones)
    summary = bounded_broadcast(
        rush_summary.select(F.col("pu_zone").alias("_pu_zone"), "trip_count", "avg_fare"),
        places.NAME_LOOKUP_BROADCAST_ROWS, materialize=True)
    return (named.join(summary, F.col("zone") == F.col("_pu_zone"), "left")
            .select("request_id", "location_id", "zone", "trip_count", "avg_fare"))


def route_features(df: DataFrame, hour, prcp=None) -> DataFrame:
    """Set the scenario columns a route model reads: hour, Tuesday, rain."""
    out = df.withColumn("hour", hour if not isinstance(hour, int) else F.lit(hour))
    out = out.withColumn("day_of_week", F.lit(QUOTE_DAY_OF_WEEK))
    if prcp is not None:
        out = out.withColumn("prcp", prcp if not isinstance(prcp, float) else F.lit(prcp))
    return out


def predict(model: PipelineModel, df: DataFrame, output: str) -> DataFrame:
    """Score ``df`` with a fitted route model into column ``output``.

    The model's working columns are dropped so several models can score
    the same rows one after another.
    """
    return model.transform(df).select(*df.columns, F.col("prediction").alias(output))


def sweep_fares(df: DataFrame, forest: PipelineModel, hours=SWEEP_HOURS,
                prcp: float = 0.0) -> DataFrame:
    """Add ``fare_<h>`` for each hour: the forest's dry-weather fare on a
    Tuesday at that hour. Each hour is a column, so choosing the cheapest
    needs no shuffle by request or route."""
    out = df
    for hour in hours:
        scenario = route_features(out, hour, prcp)
        out = predict(forest, scenario, f"fare_{hour}").drop("hour", "day_of_week", "prcp")
    return out


def cheapest_of(hours=SWEEP_HOURS) -> tuple[F.Column, F.Column]:
    """(cheapest hour, its fare) over ``fare_<h>`` columns; the earliest
    hour wins a tie."""
    best_hour = F.lit(hours[0])
    best_fare = F.col(f"fare_{hours[0]}")
    for hour in hours[1:]:
        fare = F.col(f"fare_{hour}")
        cheaper = fare < best_fare
        best_hour = F.when(cheaper, F.lit(hour)).otherwise(best_hour)
        best_fare = F.when(cheaper, fare).otherwise(best_fare)
    return best_hour.cast("int"), best_fare


def answer_requests(requests: DataFrame, lookups: places.PlaceLookups, routes: DataFrame,
                    zones: DataFrame, rush_summary: DataFrame, headline: DataFrame,
                    forest: PipelineModel, boosted: PipelineModel) -> DataFrame:
    """Answer every logged request with its tool, in one lazy plan.

    Returns one row per request with ``request_id``, ``tool``, ``status``
    and the columns of its answer (NULL where a tool has none) plus a short
    ``reply`` text. Unknown tools and impossible hours get an error status;
    every other request is answered.
    """
    checked = request_status(requests)
    # Four tools branch off the resolved route requests; storing them once
    # in the shared checkpoint folder keeps each branch from redoing the
    # resolution joins and cuts the lineage before scoring.
    route_rows = resolve_route_requests(checked, lookups, routes).checkpoint(eager=True)

    def of_tool(df: DataFrame, tool: str) -> DataFrame:
        return df.where(F.col("tool") == tool)

    basic = predict(boosted, route_features(of_tool(route_rows, PREDICT_FARE_BASIC), BASIC_HOUR),
                    "fare")
    weather_in = with_rain_precip(of_tool(route_rows, PREDICT_FARE_WEATHER))
    weather_in = route_features(weather_in, F.coalesce(F.col("hour"), F.lit(DEFAULT_HOUR)).cast("int"))
    weather = predict(forest, weather_in, "_fare").withColumn(
        "fare", F.when(F.col("status") == STATUS_OK, F.col("_fare"))).drop("_fare")
    premium_in = of_tool(route_rows, COMPARE_MODELS)
    clear = predict(boosted, route_features(premium_in, PREMIUM_HOUR), "clear_fare")
    rain = predict(forest, route_features(clear, PREMIUM_HOUR, RAIN_PRECIP_SCENARIO), "rain_fare")
    premium = rain.withColumn("impact", F.col("rain_fare") - F.col("clear_fare"))
    swept = sweep_fares(of_tool(route_rows, OPTIMIZE_TRAVEL_TIME), forest)
    best_hour, best_fare = cheapest_of()
    sweep = swept.withColumn("cheapest_hour", best_hour).withColumn("cheapest_fare", best_fare)
    zone_rows = zone_questions(of_tool(checked, GET_ZONE_METRICS), lookups, zones, rush_summary)
    zone_rows = zone_rows.withColumn("tool", F.lit(GET_ZONE_METRICS)).withColumn(
        "status", F.lit(STATUS_OK))
    # The headline is a global aggregate: exactly one row.
    stats = F.broadcast(headline.withColumn("_tool", F.lit(GET_WEATHER_IMPACT_STATS)))
    stats_rows = of_tool(checked, GET_WEATHER_IMPACT_STATS).join(
        stats, F.col("tool") == F.col("_tool"), "left").drop("_tool")
    unknown = checked.where(F.col("status") == STATUS_UNKNOWN_TOOL)

    answer_cols = ["request_id", "tool", "status", "pu_location_id", "do_location_id",
                   "trip_distance", "distance_source", "hour", "prcp", "fare", "clear_fare",
                   "rain_fare", "impact", "fare_9", "fare_14", "fare_19", "cheapest_hour",
                   "cheapest_fare", "location_id", "zone", "trip_count", "avg_fare",
                   "rain_distance_change_pct", "peak_temp_bin"]
    parts = [basic, weather, premium, sweep, zone_rows, stats_rows, unknown]
    combined = None
    for part in parts:
        keep = part.select(*[c for c in answer_cols if c in part.columns])
        combined = keep if combined is None else combined.unionByName(keep, allowMissingColumns=True)
    combined = combined.select(*answer_cols)
    return combined.withColumn("reply", reply_text())


# The dollar amounts that an answer states, with what each is called.
REPLY_AMOUNTS = {
    PREDICT_FARE_BASIC: {"fare": "expected fare"},
    PREDICT_FARE_WEATHER: {"fare": "expected fare in this weather"},
    COMPARE_MODELS: {"clear_fare": "dry day", "rain_fare": "rainy day", "impact": "difference"},
    OPTIMIZE_TRAVEL_TIME: {f"fare_{hour}": f"leave at {hour} h" for hour in SWEEP_HOURS},
    GET_ZONE_METRICS: {"avg_fare": "mean rush-hour fare"},
}


def reply_amounts() -> F.Column:
    """The dollar amounts of an accepted request's answer, without NULLs."""
    amounts = F.array().cast("array<double>")
    for tool, names in REPLY_AMOUNTS.items():
        amounts = F.when((F.col("tool") == tool) & (F.col("status") == STATUS_OK),
                         F.array(*names)).otherwise(amounts)
    return F.array_compact(amounts)


def reply_text() -> F.Column:
    """One line per request: what it asked for, then each amount by name."""

    def priced(name: str, label: str) -> F.Column:
        sign = F.when(F.col(name) < 0, "-").otherwise("")
        amount = F.concat(F.lit(f"{label} "), sign, F.lit("$"), F.format_string("%.2f", F.abs(name)))
        return F.when(F.col(name).isNotNull(), amount)

    tool = F.col("tool")
    zone = F.coalesce(F.col("zone"), F.concat(F.lit("zone "), F.col("location_id").cast("string")))
    text = F.lit("no answer")
    for name, amounts in REPLY_AMOUNTS.items():
        text = F.when(tool == name, F.concat_ws("; ", *(priced(c, label) for c, label in amounts.items()))).otherwise(text)
    text = F.when(tool == GET_ZONE_METRICS, F.when(F.col("trip_count").isNull(), F.concat(zone, F.lit(" has no data"))).otherwise(
        F.concat_ws("; ", zone, F.concat(F.lit("rush-hour trips "), F.col("trip_count").cast("string")), text))).otherwise(text)
    stats = [F.concat(F.lit(label), F.coalesce(F.col(name).cast("string"), F.lit("unknown"))) for label, name in (
        ("percent change of trip length in rain: ", "rain_distance_change_pct"), ("busiest temperature band: ", "peak_temp_bin"))]
    text = F.when(tool == GET_WEATHER_IMPACT_STATS, F.concat_ws("; ", *stats)).otherwise(text)
    rejected = F.concat(F.lit("rejected, "), F.replace("status", F.lit("_"), F.lit(" ")))
    return F.regexp_replace(F.when(F.col("status") != STATUS_OK, rejected).otherwise(text), r"\s+", " ")
