"""Model queries: exact ones against equivalent SQL at sf0.01, fitted ones
against the laws they must satisfy at sf0.001."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from farelens.operators import features, sampling
from farelens.queries import models as q
from tests.conftest import assert_same_rows, duck_for

CASES = [
    ("training_rows_baseline", q.TRAINING_ROWS_BASELINE_SQL),
    ("training_rows_weather", q.TRAINING_ROWS_WEATHER_SQL),
    ("route_training_rows", q.ROUTE_TRAINING_ROWS_SQL),
    ("train_test_split", q.TRAIN_TEST_SPLIT_SQL),
    ("zone_index", q.ZONE_INDEX_SQL),
    ("zone_one_hot", q.ZONE_ONE_HOT_SQL),
    ("feature_vectors", q.FEATURE_VECTORS_SQL),
    ("linear_fit_one_feature", q.LINEAR_FIT_ONE_FEATURE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf_dir, duck, name, sql):
    df = getattr(q, name)(spark, sf_dir)
    assert_same_rows(df, duck, sql, rel=1e-9, abs_tol=1e-9)


def test_split_is_stable_under_repartitioning(spark, sf_dir):
    rows = q.training_rows_baseline(spark, sf_dir)
    a = sampling.with_split(rows).select("trip_id", "split")
    b = sampling.with_split(rows.repartition(7).orderBy(F.rand(3))).select("trip_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    counts = {r[0]: r[1] for r in a.groupBy("split").count().collect()}
    share = counts["train"] / (counts["train"] + counts["test"])
    assert 0.77 < share < 0.83
    copies = a.groupBy("trip_id").agg(F.countDistinct("split").alias("n")).where("n > 1").count()
    assert copies == 0


def test_sample_within_tolerance(spark, sf_dir):
    rows = q.route_training_rows(spark, sf_dir)
    n = rows.count()
    kept = q.trip_sample(spark, sf_dir)
    k = kept.count()
    assert abs(k - n / 2) <= 2 * math.sqrt(n)
    per_zone = (rows.groupBy("pu_location_id").count().withColumnRenamed("count", "n")
                .join(kept.groupBy("pu_location_id").count().withColumnRenamed("count", "k"),
                      "pu_location_id", "left").fillna(0, ["k"]).where("n >= 400").collect())
    for r in per_zone:
        assert abs(r["k"] / r["n"] - 0.5) <= 4 / (2 * math.sqrt(r["n"]))
    # every copy of a kept trip stays
    split_copies = (rows.join(kept.select("trip_id").distinct(), "trip_id", "left_semi").count())
    assert split_copies == k


def test_one_hot_example(spark):
    # Zone names made up for this test.
    rows = spark.createDataFrame([("b",), ("b",), ("a",), ("a",), ("c",)], "pu_zone string")
    idx = features.zone_index(rows)
    got = {r["pu_zone"]: (r["zone_index"], list(r["one_hot"]))
           for r in features.zone_one_hot(idx).collect()}
    assert got == {"a": (0, [1.0, 0.0]), "b": (1, [0.0, 1.0]), "c": (2, [0.0, 0.0])}


def test_baseline_models_beat_the_mean(spark, small_dir):
    for fn, name in ((q.linear_fare_model, "LinearRegression"), (q.forest_fare_model, "RandomForest"),
                     (q.boosted_fare_model, "GBTRegressor")):
        row = fn(spark, small_dir).collect()[0]
        assert row["model"] == name
        assert row["n_scored"] > 0
        assert math.isfinite(row["rmse"]) and row["rmse"] > 0
        assert 0 < row["r2"] <= 1, (name, row["r2"])


def test_test_rows_counted_exactly(spark, small_dir):
    row = q.linear_fare_model(spark, small_dir).collect()[0]
    fv = q.feature_vectors(spark, small_dir)
    assert row["n_scored"] == fv.where("split = 'test'").count()


def test_linear_model_reaches_least_squares(spark, small_dir):
    import numpy as np
    fv = q.feature_vectors(spark, small_dir)
    train = fv.where("split = 'train'").collect()
    test = fv.where("split = 'test'").collect()
    x = np.array([[1.0, *r["features"]] for r in train])
    y = np.array([r["label"] for r in train])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    xt = np.array([[1.0, *r["features"]] for r in test])
    yt = np.array([r["label"] for r in test])
    resid = yt - xt @ beta
    rmse = float(np.sqrt(np.mean(resid ** 2)))
    row = q.linear_fare_model(spark, small_dir).collect()[0]
    assert row["rmse"] == pytest.approx(rmse, rel=1e-4)


def test_cross_validation_folds(spark, small_dir):
    rows = q.cross_validated_fit(spark, small_dir).collect()
    assert len(rows) == 6
    n_train = q.feature_vectors(spark, small_dir).where("split = 'train'").count()
    for model in ("LinearRegression", "RandomForest", "GBTRegressor"):
        mine = [r for r in rows if r["model"] == model]
        assert sorted(r["fold"] for r in mine) == [0, 1]
        assert sum(r["n_fit"] for r in mine) == n_train
        assert all(math.isfinite(r["rmse"]) and r["rmse"] > 0 for r in mine)


def test_route_models_score_held_back_rows(spark, small_dir):
    rows = q.route_training_rows(spark, small_dir)
    sample = q.trip_sample(spark, small_dir)
    held = rows.count() - sample.count()
    labels = sample.agg(F.min("total_amount"), F.max("total_amount"), F.avg("total_amount")).collect()[0]
    truth = rows.select("trip_id", "total_amount").distinct()
    for fn in (q.route_forest, q.route_boosted):
        pred = fn(spark, small_dir)
        assert pred.count() == held
        scored = pred.join(truth, "trip_id").collect()
        assert all(math.isfinite(r["prediction"]) for r in scored)
        if fn is q.route_forest:
            assert all(labels[0] - 1e-9 <= r["prediction"] <= labels[1] + 1e-9 for r in scored)
        mse = sum((r["prediction"] - r["total_amount"]) ** 2 for r in scored) / len(scored)
        base = sum((labels[2] - r["total_amount"]) ** 2 for r in scored) / len(scored)
        assert mse < base


def test_weather_uplift_and_batch_scoring(spark, small_dir):
    uplift = {r["feature_set"]: r for r in q.weather_uplift(spark, small_dir).collect()}
    assert set(uplift) == {"trip", "trip_weather"}
    assert uplift["trip"]["n_scored"] == uplift["trip_weather"]["n_scored"]
    for r in uplift.values():
        assert math.isfinite(r["rmse"]) and 0 < r["r2"] <= 1
    scored = q.batch_fare_scoring(spark, small_dir)
    rows = q.training_rows_weather(spark, small_dir).select("trip_id", "total_amount").distinct()
    test = scored.where("split = 'test'").join(rows, "trip_id").collect()
    rmse = math.sqrt(sum((r["prediction"] - r["total_amount"]) ** 2 for r in test) / len(test))
    assert rmse == pytest.approx(uplift["trip_weather"]["rmse"], abs=1e-9)
    copies = scored.groupBy("trip_id").agg(F.countDistinct("prediction").alias("n")).where("n > 1")
    assert copies.count() == 0


def test_model_reload_is_bit_identical(spark, small_dir):
    out = q.model_reload_scoring(spark, small_dir).collect()
    assert out
    assert all(r["prediction"] == r["reloaded_prediction"] and math.isfinite(r["prediction"])
               for r in out)
    test_ids = {r[0] for r in sampling.with_split(q.training_rows_weather(spark, small_dir))
                .where("split = 'test'").select("trip_id").collect()}
    assert {r["trip_id"] for r in out} <= test_ids


def test_small_scale_sql_too(spark, small_dir):
    con = duck_for(small_dir)
    assert_same_rows(q.zone_index(spark, small_dir), con, q.ZONE_INDEX_SQL)


def test_split_without_key_covers_every_row_once(spark, small_dir):
    rows = q.training_rows_baseline(spark, small_dir).drop("trip_id")
    # Row ids only tell rows apart inside this test; caching keeps them fixed.
    tagged = rows.withColumn("row", F.monotonically_increasing_id()).cache()
    train, test = sampling.split_without_key(tagged)
    train_ids = {r[0] for r in train.select("row").collect()}
    test_ids = {r[0] for r in test.select("row").collect()}
    assert not train_ids & test_ids
    assert train_ids | test_ids == {r[0] for r in tagged.select("row").collect()}
    tagged.unpersist()
