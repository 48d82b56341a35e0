"""Fits on merged trips: fewer rows, the same models."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from farelens.operators import models, zone_trees

NUMERIC = ("trip_distance", "hour")


@pytest.fixture(scope="module")
def trips(spark):
    """Made-up trips: 50 distances and 4 hours, each 10 times with another key and fare."""
    distance, hour = F.col("id") % 50 / 4.0, (F.col("id") / 50).cast("int") % 4
    return spark.range(2000).select(
        F.col("id").alias("trip_id"), distance.alias("trip_distance"), hour.alias("hour"),
        F.when(F.col("id") % 3 == 0, "North").otherwise("South").alias("pu_zone"),
        (3 + distance * 2 + hour + F.col("id") % 7).cast("double").alias("total_amount")).cache()


def test_trips_that_differ_in_key_and_fare_are_fitted_as_one_row(trips):
    merged = models.merge_alike(trips.select("trip_id", *NUMERIC, "total_amount").drop("trip_id"))
    assert merged.count() == 200
    assert merged.agg(F.sum("copies")).first()[0] == 2000


def test_boosted_trees_equal_those_of_single_trips(trips):
    pipeline = models.numeric_pipeline(NUMERIC, models.boosted_trees(max_iter=3))
    single = pipeline.fit(trips).transform(trips).select("trip_id", F.col("prediction").alias("single"))
    both = models.fit(pipeline, trips).transform(trips).join(single, "trip_id")
    assert both.where(F.abs(F.col("prediction") - F.col("single")) > 1e-6).count() == 0


def test_distances_with_more_values_than_bins_are_binned(trips):
    many = trips.withColumn("trip_distance", F.col("trip_id") / 100.0)
    model = models.fit(models.zone_feature_pipeline(NUMERIC, models.boosted_trees(max_iter=3)), many)
    (edges,) = model.stages[0].getSplitsArray()
    assert 60 <= len(edges) - 1 <= 64
    assert model.transform(many).count() == 2000
    # Bins are split in their order, as distances are, not as categories.
    tree = model.stages[-1].trees[0].toDebugString
    assert "feature 0 <=" in tree and "feature 0 in" not in tree


def test_zones_are_numbered_by_all_their_trips(trips):
    stages = models.zone_feature_pipeline(NUMERIC).getStages()
    merged = models.merge_alike(trips.drop("trip_id"))
    assert models.fit_features(stages, merged).stages[0].labels == Pipeline(stages=stages).fit(trips).stages[0].labels


def test_more_rows_are_fitted_in_no_more_tasks_while_they_fit_in_memory():
    assert models.fit_partitions(9_000, 6, 600) == 1
    assert models.fit_partitions(1_000_000, 6, 600) == models.fit_partitions(60_000_000, 6, 600) == 24
    wide = models.fit_partitions(30_000_000, 267, 600)
    assert 30_000_000 * 267 / wide < 51_000_000


def test_merged_trips_give_the_model_of_single_trips(trips):
    pipeline = models.numeric_pipeline(NUMERIC, models.random_forest(num_trees=3))
    merged = models.merged_trips(trips, (*NUMERIC, "pu_zone"))
    single = models.fit(pipeline, trips).transform(trips).select("trip_id", F.col("prediction").alias("single"))
    both = models.fit(pipeline, merged).transform(trips).join(single, "trip_id")
    assert both.where(F.abs(F.col("prediction") - F.col("single")) > 1e-5).count() == 0


@pytest.fixture(scope="module")
def zone_trips(trips):
    """The made-up trips in 40 zones, three of which have fares of their own."""
    zone = F.col("trip_id") * 7 % 40
    extra = F.when(zone == 3, 30.0).when(zone == 8, 17.0).when(zone == 39, 11.0).otherwise(0.0)
    return trips.withColumn("pu_zone", F.format_string("zone %02d", zone)).withColumn("total_amount", F.col("total_amount") + extra).cache()


def test_a_tree_over_zones_counts_each_trip_once_and_equals_that_over_one_hot_columns(zone_trips):
    pipeline = models.zone_feature_pipeline(NUMERIC, models.random_forest(num_trees=1, max_depth=6).setBootstrap(False))
    model = models.fit(pipeline, zone_trips)
    assert isinstance(model.stages[-1], zone_trees.ZoneForestModel)
    plain = pipeline.fit(zone_trips).transform(zone_trips).select("trip_id", F.col("prediction").alias("plain"))
    both = model.transform(zone_trips).join(plain, "trip_id")
    assert both.count() == 2000
    assert both.where(F.abs(F.col("prediction") - F.col("plain")) > 1e-6).count() == 0
