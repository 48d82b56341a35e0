"""Hourly demand per borough: a zero-filled count of pickups and a model that predicts it.

Trips are counted per borough, day and hour first; everything after works on that
calendar, whose size does not depend on the number of trips.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.session import bounded_broadcast, stored

HOURS = 24
CALENDAR_ROWS = 2_000_000
WEATHER = ("tavg", "prcp", "snow")


def hourly_demand(timed_trips: DataFrame, daily: DataFrame) -> DataFrame:
    """Pickups per borough, day of ``daily`` and hour, 0 where there were none.

    ``timed_trips`` has ``pu_borough``, ``pickup_date`` and ``hour``; only trips on days of ``daily``
    count, and only boroughs with such a trip appear (NULL is one). Adds weekday and weather.
    """
    counts = stored(timed_trips.join(bounded_broadcast(daily.select("obs_date"), CALENDAR_ROWS), F.col("pickup_date") == F.col("obs_date"))
                    .groupBy(F.col("pu_borough").alias("of"), F.col("obs_date").alias("on"), F.col("hour").alias("at"))
                    .agg(F.count(F.lit(1)).alias("counted")))
    # The zone lookup bounds the number of boroughs.
    boroughs = [F.lit(row[0]).cast("string") for row in counts.select("of").distinct().collect()]
    calendar = (daily.withColumn("pu_borough", F.explode(F.array(*boroughs) if boroughs else F.array().cast("array<string>")))
                .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1)))))
    same = F.col("pu_borough").eqNullSafe(F.col("of")) & (F.col("obs_date") == F.col("on")) & (F.col("hour") == F.col("at"))
    return calendar.join(bounded_broadcast(counts, CALENDAR_ROWS), same, "left").select(
        "pu_borough", "obs_date", "hour", F.coalesce("counted", F.lit(0)).cast("bigint").alias("trips"),
        F.dayofweek("obs_date").alias("day_of_week"), *WEATHER, F.concat_ws(" ", F.coalesce("pu_borough", F.lit("none")), "hour").alias("place_and_hour"))


def demand_model() -> Pipeline:
    """Poisson regression: a level per borough and hour, factors for the weekday and for weather.

    The small penalty keeps the levels of hours without any pickup finite.
    """
    indexed = StringIndexer(inputCols=["place_and_hour", "day_of_week"], outputCols=["place_index", "day_index"], handleInvalid="keep")
    return Pipeline(stages=[
        indexed, OneHotEncoder(inputCols=["place_index", "day_index"], outputCols=["place_vector", "day_vector"]),
        VectorAssembler(inputCols=["place_vector", "day_vector", *WEATHER], outputCol="features"),
        GeneralizedLinearRegression(family="poisson", link="log", labelCol="trips", predictionCol="predicted_trips", regParam=1e-3, maxIter=50)])
