"""Place and request queries: nickname substitution, zone resolution,
route distances, zone questions and request validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.operators import places, quotes, reports
from farelens.queries import inputs
from farelens.queries import trips as trip_queries
from farelens.queries import weather as weather_queries


def lookups(spark: SparkSession, data_dir: str) -> places.PlaceLookups:
    return places.PlaceLookups.build(inputs.taxi_zones(spark, data_dir),
                                     inputs.zone_aliases(spark, data_dir))


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.route_distances(weather_queries.trips_with_weather(spark, data_dir))


def alias_substitution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct place text, normalised, with nicknames replaced."""
    texts = places.place_texts(inputs.tool_requests(spark, data_dir))
    return places.substitute_aliases(texts, "place_text", inputs.zone_aliases(spark, data_dir)).select(
        "place_text", "search_key", "resolved_key", "alias_used")


def resolve_zone_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct place text resolved to one zone ID."""
    texts = places.place_texts(inputs.tool_requests(spark, data_dir))
    return places.resolve_places(texts, "place_text", lookups(spark, data_dir)).select(
        "place_text", "resolved_key", "location_id", "match_kind")


def route_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean historical distance per directed route."""
    return routes(spark, data_dir)


def resolve_request_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route requests with zone IDs and a settled trip distance."""
    resolved = quotes.resolve_route_requests(
        inputs.tool_requests(spark, data_dir), lookups(spark, data_dir), routes(spark, data_dir))
    return resolved.select("request_id", "tool", "pu_location_id", "do_location_id",
                           "trip_distance", "distance_source")


def zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rush-hour count and mean fare for every zone question."""
    rush = reports.rush_hour_zone_summary(trip_queries.prepared_trips(spark, data_dir, ("pu",)))
    return quotes.zone_questions(inputs.tool_requests(spark, data_dir), lookups(spark, data_dir),
                                 inputs.taxi_zones(spark, data_dir), rush)


def rain_text_to_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precipitation the weather-aware quote model receives per request."""
    return quotes.with_rain_precip(inputs.tool_requests(spark, data_dir)).select(
        "request_id", "weather", "prcp")


def quote_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every logged request."""
    return quotes.request_status(inputs.tool_requests(spark, data_dir)).select(
        "request_id", "tool", "status")


def request_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by tool and outcome."""
    return quotes.status_summary(inputs.tool_requests(spark, data_dir))


# ---------------------------------------------------------- equivalent SQL

# Search keys: lower-cased text without surrounding white space.
SEARCH_KEYS_CTE = r"""
texts AS (
  SELECT origin AS place_text FROM tool_requests WHERE origin IS NOT NULL
  UNION SELECT destination FROM tool_requests WHERE destination IS NOT NULL
  UNION SELECT zone_name FROM tool_requests WHERE zone_name IS NOT NULL
),
alias_keys AS (
  SELECT lower(regexp_replace(alias, '^\s+|\s+$', '', 'g')) AS alias_key,
         min(lower(target)) AS alias_target
  FROM zone_aliases WHERE alias IS NOT NULL AND target IS NOT NULL GROUP BY 1
),
keyed AS (
  SELECT place_text, lower(regexp_replace(place_text, '^\s+|\s+$', '', 'g')) AS search_key
  FROM texts
),
substituted AS (
  SELECT k.place_text, k.search_key, coalesce(a.alias_target, k.search_key) AS resolved_key,
         a.alias_key IS NOT NULL AS alias_used
  FROM keyed k LEFT JOIN alias_keys a ON a.alias_key = k.search_key
)"""

RESOLVED_CTE = SEARCH_KEYS_CTE + r""",
resolved AS (
  SELECT s.place_text, s.resolved_key,
    CASE WHEN length(s.resolved_key) = 0 THEN NULL ELSE
      (SELECT min(z.location_id) FROM taxi_zones z
        WHERE z.zone IS NOT NULL AND lower(z.zone) = s.resolved_key) END AS exact_id,
    CASE WHEN length(s.resolved_key) = 0 THEN NULL ELSE
      (SELECT min(z.location_id) FROM taxi_zones z
        WHERE z.zone IS NOT NULL AND contains(lower(z.zone), s.resolved_key)) END AS contains_id
  FROM substituted s
),
resolution AS (
  SELECT place_text, resolved_key,
         CAST(coalesce(exact_id, contains_id, 1) AS INTEGER) AS location_id,
         CASE WHEN exact_id IS NOT NULL THEN 'exact'
              WHEN contains_id IS NOT NULL THEN 'contains' ELSE 'fallback' END AS match_kind
  FROM resolved
)"""

ALIAS_SUBSTITUTION_SQL = "WITH " + SEARCH_KEYS_CTE + """
SELECT place_text, search_key, resolved_key, alias_used FROM substituted"""

RESOLVE_ZONE_NAMES_SQL = "WITH " + RESOLVED_CTE + """
SELECT place_text, resolved_key, location_id, match_kind FROM resolution"""

ROUTE_DISTANCES_CTE = weather_queries.INTEGRATED_CTE + """,
routes AS (
  SELECT pu_location_id, do_location_id, avg(trip_distance) AS avg_distance
  FROM integrated
  WHERE trip_distance IS NOT NULL AND total_amount IS NOT NULL
    AND CAST(total_amount AS VARCHAR) <> 'nan'
    AND pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
  GROUP BY pu_location_id, do_location_id
)"""

ROUTE_DISTANCES_SQL = "WITH " + ROUTE_DISTANCES_CTE + """
SELECT pu_location_id, do_location_id, avg_distance FROM routes"""

RESOLVE_REQUEST_DISTANCE_SQL = "WITH " + ROUTE_DISTANCES_CTE + ",\n" + RESOLVED_CTE + r""",
req AS (
  SELECT r.request_id, r.tool,
         coalesce(o.location_id, 1) AS pu_location_id,
         coalesce(d.location_id, 1) AS do_location_id,
         CASE WHEN r.tool IN ('predict_fare_basic', 'predict_fare_weather')
               AND regexp_full_match(regexp_replace(r.distance, '^\s+|\s+$', '', 'g'),
                                     '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
              THEN TRY_CAST(regexp_replace(r.distance, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS given
  FROM tool_requests r
  LEFT JOIN resolution o ON o.place_text = r.origin
  LEFT JOIN resolution d ON d.place_text = r.destination
  WHERE r.tool IN ('predict_fare_basic', 'predict_fare_weather', 'compare_models',
                   'optimize_travel_time')
),
settled AS (
  SELECT q.*, CASE WHEN isinf(q.given) THEN NULL ELSE q.given END AS given_ok, rt.avg_distance
  FROM req q LEFT JOIN routes rt
    ON rt.pu_location_id = q.pu_location_id AND rt.do_location_id = q.do_location_id
)
SELECT request_id, tool, pu_location_id, do_location_id,
       coalesce(given_ok, avg_distance, 5.0) AS trip_distance,
       CASE WHEN given_ok IS NOT NULL THEN 'given'
            WHEN avg_distance IS NOT NULL THEN 'route' ELSE 'default' END AS distance_source
FROM settled"""

ZONE_METRICS_SQL = ("WITH " + trip_queries.VALID_TRIPS_CTE + ",\n" + RESOLVED_CTE + """,
rush AS (
  SELECT pu_zone, count(*) AS trip_count, avg(total_amount) AS avg_fare
  FROM enriched WHERE time_bin = 'Rush_Hour' AND pu_zone IS NOT NULL GROUP BY pu_zone
),
asked AS (
  SELECT r.request_id, coalesce(res.location_id, 1) AS location_id
  FROM tool_requests r LEFT JOIN resolution res ON res.place_text = r.zone_name
  WHERE r.tool = 'get_zone_metrics'
),
named AS (
  SELECT a.request_id, a.location_id,
         CASE WHEN z.location_id IS NOT NULL THEN z.zone
              ELSE CAST(a.location_id AS VARCHAR) END AS zone
  FROM asked a LEFT JOIN taxi_zones z ON z.location_id = a.location_id
)
SELECT n.request_id, n.location_id, n.zone, r.trip_count, r.avg_fare
FROM named n LEFT JOIN rush r ON r.pu_zone = n.zone""")

RAIN_TEXT_TO_PRECIP_SQL = """
SELECT request_id, weather,
       CASE WHEN coalesce(contains(lower(weather), 'rain'), false) THEN 0.5 ELSE 0.0 END AS prcp
FROM tool_requests"""

REQUEST_STATUS_CTE = """
statuses AS (
  SELECT request_id, tool,
         CASE WHEN tool IS NULL OR tool NOT IN ('predict_fare_basic', 'predict_fare_weather',
                   'get_zone_metrics', 'get_weather_impact_stats', 'compare_models',
                   'optimize_travel_time') THEN 'unknown_tool'
              WHEN tool = 'predict_fare_weather' AND hour IS NOT NULL
                   AND (hour < 0 OR hour > 23) THEN 'bad_hour'
              ELSE 'ok' END AS status
  FROM tool_requests
)"""

QUOTE_REQUEST_VALIDATION_SQL = "WITH " + REQUEST_STATUS_CTE + """
SELECT request_id, tool, status FROM statuses"""

REQUEST_STATUS_SUMMARY_SQL = "WITH " + REQUEST_STATUS_CTE + """
SELECT tool, count(*) AS requests,
       count(*) FILTER (WHERE status = 'ok') AS ok_requests,
       count(*) FILTER (WHERE status = 'unknown_tool') AS unknown_tool,
       count(*) FILTER (WHERE status = 'bad_hour') AS bad_hour
FROM statuses GROUP BY tool"""
