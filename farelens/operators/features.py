"""Training rows, zone numbering, one-hot vectors and feature assembly."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions import columns as C

BASELINE_NUMERIC = ("trip_distance", "passenger_count", "hour", "day_of_week")
WEATHER_NUMERIC = ("trip_distance", "passenger_count", "hour", "day_of_week", "tavg", "prcp", "snow")
ROUTE_NUMERIC = ("trip_distance", "pu_location_id", "do_location_id", "hour", "day_of_week")
ROUTE_RAIN_NUMERIC = ROUTE_NUMERIC + ("prcp",)
LABEL = "total_amount"


def is_complete(df: DataFrame, numeric: tuple[str, ...], text: tuple[str, ...] = ()) -> Column:
    """True where no ``numeric`` column is NULL or NaN and no ``text`` column is NULL."""
    condition = F.lit(True)
    for name in numeric:
        column = F.col(name)
        if dict(df.dtypes)[name] in ("double", "float"):
            condition = condition & C.not_nan(column)
        else:
            condition = condition & column.isNotNull()
    for name in text:
        condition = condition & F.col(name).isNotNull()
    return condition


def _complete(df: DataFrame, numeric: tuple[str, ...], text: tuple[str, ...] = ()) -> DataFrame:
    return df.where(is_complete(df, numeric, text))


def baseline_rows(timed_trips: DataFrame) -> DataFrame:
    """Complete, positively priced valid trips for the trip-only models.

    ``timed_trips`` holds valid trips with calendar features and pu_zone.
    """
    rows = _complete(timed_trips, BASELINE_NUMERIC + (LABEL,), ("pu_zone",))
    return rows.where(F.col(LABEL) > 0).select(
        "trip_id", *BASELINE_NUMERIC, "pu_zone", LABEL)


def weather_rows(integrated: DataFrame) -> DataFrame:
    """Complete integrated trips for the weather-aware model; any sign of
    total is kept."""
    return _complete(integrated, WEATHER_NUMERIC + (LABEL,), ("pu_zone",)).select(
        "trip_id", "trip_distance", "passenger_count", "hour", "day_of_week",
        "tavg", "prcp", "snow", "pu_zone", LABEL)


def route_rows(integrated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Integrated trips for the route models: total and distance present,
    NULL IDs, hour, weekday and precipitation set to 0. Columns in ``keep``
    are carried along."""
    kept = _complete(integrated, ("trip_distance", LABEL))
    filled = kept.na.fill(0, ["pu_location_id", "do_location_id", "hour", "day_of_week"])
    filled = filled.na.fill(0.0, ["prcp"])
    return filled.select("trip_id", "trip_distance", "pu_location_id", "do_location_id",
                         "hour", "day_of_week", "prcp", LABEL, *keep)


def zone_index(train_rows: DataFrame, zone_col: str = "pu_zone") -> DataFrame:
    """Number zones 0, 1, ... by descending trips, ties by name.

    The per-zone counts come from a partial aggregation; only the distinct
    zone names, bounded by the zone lookup, are then ordered in one task.
    """
    counts = train_rows.groupBy(zone_col).agg(F.count(F.lit(1)).alias("trips"))
    order = Window.orderBy(F.col("trips").desc(), F.col(zone_col).asc())
    return counts.withColumn("zone_index", (F.row_number().over(order) - 1).cast("int"))


def zone_one_hot(index: DataFrame, zone_col: str = "pu_zone") -> DataFrame:
    """One-hot list of K - 1 doubles per zone; the last zone is all zeros."""
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    k = F.count(F.lit(1)).over(everything)
    one_hot = F.transform(
        F.array_repeat(F.lit(0.0), (k - 1).cast("int")),
        lambda _, i: F.when(i == F.col("zone_index"), F.lit(1.0)).otherwise(F.lit(0.0)))
    return index.select(zone_col, "zone_index", one_hot.alias("one_hot"))


def vector_columns_to_arrays(df: DataFrame, *names: str) -> DataFrame:
    """Replace MLlib vector columns by arrays of doubles."""
    return df.withColumns({name: vector_to_array(F.col(name)) for name in names})
