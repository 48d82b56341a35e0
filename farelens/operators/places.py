"""Places: turn free-text place names into zone IDs, name zone IDs, and
settle trip distances from route history.

Resolution is a pair of equi-joins against two lookups derived from the
zone table: exact search names, and every substring of every search name
mapped to the lowest zone ID containing it. Both lookups are bounded by the
zone table (a few hundred names of at most a few dozen characters give tens
of thousands of substrings), never by the number of requests, so they are
broadcast and each request costs two hash probes. No nested-loop join on
``contains`` is needed, and a zone that a third of all requests name adds
no skew because nothing is shuffled by place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import columns as C
from farelens.session import bounded_broadcast, stored

EXACT = "exact"
CONTAINS = "contains"
FALLBACK = "fallback"
UNRESOLVED = "unresolved"

DEFAULT_FALLBACK_ID = 1
DEFAULT_DISTANCE = 5.0

# Upper bounds for broadcasting lookups derived from the zone table.
ALIAS_BROADCAST_ROWS = 1_000_000
NAME_LOOKUP_BROADCAST_ROWS = 5_000_000
ROUTE_BROADCAST_ROWS = 2_000_000


def alias_lookup(aliases: DataFrame) -> DataFrame:
    """``alias_key`` -> lower-cased target, one row per key.

    Keys are compared lower-cased and trimmed; the target is lower-cased but
    not trimmed. Should two aliases collide after normalising, the smallest
    target wins so the result stays deterministic.
    """
    return (aliases.where(F.col("alias").isNotNull() & F.col("target").isNotNull())
            .select(C.search_key(F.col("alias")).alias("alias_key"),
                    F.lower(F.col("target")).alias("alias_target"))
            .groupBy("alias_key").agg(F.min("alias_target").alias("alias_target")))


def substitute_aliases(df: DataFrame, text_col: str, aliases: DataFrame) -> DataFrame:
    """Add ``search_key``, ``resolved_key`` and ``alias_used`` for ``text_col``.

    ``aliases`` is the raw alias table or an :func:`alias_lookup`. One
    substitution only: a target that is itself an alias stays as is.
    """
    if "alias_key" not in aliases.columns:
        aliases = bounded_broadcast(alias_lookup(aliases), ALIAS_BROADCAST_ROWS)
    keyed = df.withColumn("search_key", C.search_key(F.col(text_col)))
    joined = keyed.join(aliases, F.col("search_key") == F.col("alias_key"), "left")
    return (joined
            .withColumn("alias_used", F.col("alias_key").isNotNull())
            .withColumn("resolved_key", F.coalesce(F.col("alias_target"), F.col("search_key")))
            .drop("alias_key", "alias_target"))


def exact_name_lookup(zones: DataFrame) -> DataFrame:
    """Lower-cased zone name -> lowest location_id with that name."""
    return (zones.where(F.col("zone").isNotNull())
            .groupBy(F.lower(F.col("zone")).alias("name_key"))
            .agg(F.min("location_id").alias("exact_id")))


def substring_lookup(zones: DataFrame) -> DataFrame:
    """Every non-empty substring of every lower-cased zone name -> the
    lowest location_id whose name contains it.

    Substrings are taken by code point, so characters such as '.', '%' or
    '_' are literal and composed and decomposed accents differ.
    """
    names = (zones.where(F.col("zone").isNotNull())
             .select("location_id", F.lower(F.col("zone")).alias("name"))
             .where(F.length("name") > 0))
    starts = names.select(
        "location_id", "name",
        F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start"))
    pieces = starts.select(
        "location_id",
        F.explode(F.expr("transform(sequence(start, length(name)),"
                         " e -> substring(name, start, e - start + 1))")).alias("piece"))
    return pieces.groupBy("piece").agg(F.min("location_id").alias("contains_id"))


@dataclass(frozen=True)
class PlaceLookups:
    """The three lookups place resolution joins against, size-checked once."""

    aliases: DataFrame
    exact: DataFrame
    contains: DataFrame

    @classmethod
    def build(cls, zones: DataFrame, aliases: DataFrame) -> "PlaceLookups":
        return cls(
            aliases=bounded_broadcast(alias_lookup(aliases), ALIAS_BROADCAST_ROWS),
            exact=bounded_broadcast(exact_name_lookup(zones), NAME_LOOKUP_BROADCAST_ROWS),
            contains=bounded_broadcast(substring_lookup(zones), NAME_LOOKUP_BROADCAST_ROWS),
        )


def resolve_places(df: DataFrame, text_col: str, lookups: PlaceLookups,
                   prefix: str = "", fallback_id: int | None = DEFAULT_FALLBACK_ID) -> DataFrame:
    """Resolve ``text_col`` to a zone ID by exact name, then substring.

    Adds ``{prefix}resolved_key``, ``{prefix}location_id`` and
    ``{prefix}match_kind``. The exact match is the lowest ID whose
    lower-cased name equals the key; failing that, the lowest ID whose name
    contains it; failing that, or for an empty or NULL key,
    ``fallback_id`` with match kind 'fallback'. With ``fallback_id=None``
    such places get a NULL ID and match kind 'unresolved', so callers can
    reject them instead of quoting zone 1. There is no edit-distance
    matching.
    """
    keyed = substitute_aliases(df, text_col, lookups.aliases).drop("search_key", "alias_used")
    exact, contains = lookups.exact, lookups.contains
    key = F.col("resolved_key")
    joined = (keyed
              .join(exact, key == F.col("name_key"), "left")
              .join(contains, key == F.col("piece"), "left"))
    usable = key.isNotNull() & (F.length(key) > 0)
    location_id = (F.when(usable & F.col("exact_id").isNotNull(), F.col("exact_id"))
                   .when(usable & F.col("contains_id").isNotNull(), F.col("contains_id"))
                   .otherwise(F.lit(fallback_id)))
    match_kind = (F.when(usable & F.col("exact_id").isNotNull(), F.lit(EXACT))
                  .when(usable & F.col("contains_id").isNotNull(), F.lit(CONTAINS))
                  .otherwise(F.lit(FALLBACK if fallback_id is not None else UNRESOLVED)))
    return (joined
            .withColumn(f"{prefix}location_id", location_id.cast("int"))
            .withColumn(f"{prefix}match_kind", match_kind)
            .withColumnRenamed("resolved_key", f"{prefix}resolved_key")
            .drop("name_key", "exact_id", "piece", "contains_id"))


def place_texts(requests: DataFrame, columns=("origin", "destination", "zone_name")) -> DataFrame:
    """Distinct non-null place texts found in ``columns`` of the requests."""
    texts = None
    for name in columns:
        part = requests.select(F.col(name).alias("place_text")).where(F.col("place_text").isNotNull())
        texts = part if texts is None else texts.unionByName(part)
    return texts.distinct()


def zone_names(ids: DataFrame, zones: DataFrame, id_col: str = "location_id") -> DataFrame:
    """Add ``zone``: the zone's name, or the ID as text when the lookup has
    no row for it. A row whose name is NULL keeps NULL."""
    lookup = bounded_broadcast(
        zones.select(F.col("location_id").alias("_zid"), F.col("zone").alias("_zname"),
                     F.lit(True).alias("_known")),
        NAME_LOOKUP_BROADCAST_ROWS)
    joined = ids.join(lookup, F.col(id_col) == F.col("_zid"), "left")
    return (joined
            .withColumn("zone", F.when(F.col("_known"), F.col("_zname"))
                        .otherwise(F.col(id_col).cast("string")))
            .drop("_zid", "_zname", "_known"))


def trip_zone_ids(trips: DataFrame) -> DataFrame:
    """Distinct non-null zone IDs used by trips at either end."""
    ids = (trips.select(F.col("pu_location_id").alias("location_id"))
           .unionByName(trips.select(F.col("do_location_id").alias("location_id"))))
    return ids.where(F.col("location_id").isNotNull()).distinct()


def route_distances(integrated: DataFrame) -> DataFrame:
    """Mean historical distance per directed (pickup, drop-off) route."""
    return (integrated
            .where(C.not_nan(F.col("trip_distance")) & C.not_nan(F.col("total_amount"))
                   & F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull())
            .groupBy("pu_location_id", "do_location_id")
            .agg(F.avg("trip_distance").alias("avg_distance")))


def shortest_paths(routes: DataFrame, starts: DataFrame) -> DataFrame:
    """The shortest way over known routes from each zone in ``starts`` to every zone it reaches.

    Ways grow by one route a round, and only those that got shorter in the last round
    are continued. Returns ``pu_location_id``, ``do_location_id`` and ``path_distance``; a way
    back to its own start leads through other zones unless such a route is
    known. Distances must not be negative. There are at most as many ways as
    pairs of zones.
    """
    known = stored(routes.select(F.col("pu_location_id").alias("via"), F.col("do_location_id").alias("next"), "avg_distance"))
    legs = bounded_broadcast(known, ROUTE_BROADCAST_ROWS)
    ends = ["pu_location_id", "do_location_id"]
    best = stored(starts.select("pu_location_id").distinct().join(known, F.col("pu_location_id") == F.col("via"))
                  .select("pu_location_id", F.col("next").alias("do_location_id"), F.col("avg_distance").alias("path_distance")))
    fresh = best
    while not fresh.isEmpty():
        longer = (fresh.join(legs, F.col("do_location_id") == F.col("via"))
                  .groupBy("pu_location_id", F.col("next").alias("do_location_id"))
                  .agg(F.min(F.col("path_distance") + F.col("avg_distance")).alias("longer")))
        joined = stored(longer.join(best, ends, "full"))
        fresh = joined.where("longer < path_distance or path_distance is null").select(*ends, F.col("longer").alias("path_distance"))
        best = joined.select(*ends, F.least("path_distance", "longer").alias("path_distance"))
    return best


def unseen_distances(requests: DataFrame, routes: DataFrame) -> DataFrame:
    """Distances over known routes for all requested pairs of zones that have no history.

    ``requests`` is the result of :func:`settle_distance`. Pairs that no path connects keep
    the default distance.
    """
    ends = ["pu_location_id", "do_location_id"]
    unseen = stored(requests.where("distance_source = 'default'").select(*ends).distinct())
    found = unseen.join(shortest_paths(routes, unseen), ends, "left")
    return found.select(*ends, F.coalesce("path_distance", F.lit(DEFAULT_DISTANCE)).alias("trip_distance"),
                        F.when(F.col("path_distance").isNotNull(), "path").otherwise("default").alias("distance_source"))


def settle_distance(requests: DataFrame, routes: DataFrame, given: F.Column) -> DataFrame:
    """Add ``trip_distance`` and ``distance_source`` to resolved requests.

    ``given`` is the caller's number (NULL when absent or unusable). It wins
    even when zero or negative; otherwise the route's mean distance in that
    direction; otherwise 5 miles. The route table holds one row per zone
    pair seen in history: it is checkpointed once and broadcast after a
    size check, else joined with a shuffle.
    """
    lookup = bounded_broadcast(
        routes.select(F.col("pu_location_id").alias("_rpu"), F.col("do_location_id").alias("_rdo"),
                      F.col("avg_distance").alias("_route_distance")),
        ROUTE_BROADCAST_ROWS, materialize=True)
    with_given = requests.withColumn("_given", given)
    joined = with_given.join(
        lookup,
        (F.col("pu_location_id") == F.col("_rpu")) & (F.col("do_location_id") == F.col("_rdo")),
        "left")
    distance = F.coalesce(F.col("_given"), F.col("_route_distance"), F.lit(DEFAULT_DISTANCE))
    source = (F.when(F.col("_given").isNotNull(), F.lit("given"))
              .when(F.col("_route_distance").isNotNull(), F.lit("route"))
              .otherwise(F.lit("default")))
    return (joined.withColumn("trip_distance", distance)
            .withColumn("distance_source", source)
            .drop("_given", "_rpu", "_rdo", "_route_distance"))
