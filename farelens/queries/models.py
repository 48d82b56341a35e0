"""Model queries: training rows, split, features, fits and scoring.

Fitted models are kept per session and data folder, so queries that share
a model (the route models behind every quote, the weather-aware forest
behind batch scoring) fit it once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import features, models, sampling
from farelens.queries import weather as weather_queries
from farelens.session import new_run_path, stored
from farelens.sources import sinks

_FITTED: dict[tuple[str, str, str], PipelineModel] = {}


def fitted(spark: SparkSession, data_dir: str, name: str,
           build: Callable[[], PipelineModel]) -> PipelineModel:
    """The model ``name`` for ``data_dir``, fitted at most once per session."""
    key = (spark.sparkContext.applicationId, data_dir, name)
    if key not in _FITTED:
        _FITTED[key] = build()
    return _FITTED[key]


# ------------------------------------------------------------ training rows


def training_rows_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete, positively priced valid trips for the trip-only models."""
    return features.baseline_rows(weather_queries.valid_timed_trips(spark, data_dir))


def training_rows_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete integrated trips for the weather-aware model."""
    return features.weather_rows(weather_queries.integrated(spark, data_dir))


def route_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrated trips prepared for the two route models."""
    return features.route_rows(weather_queries.trips_with_weather(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test side of every trip-only training row."""
    return sampling.with_split(training_rows_baseline(spark, data_dir)).select("trip_id", "split")


def trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The half sample of route training rows the quote models fit on."""
    return sampling.sample_by_key(route_training_rows(spark, data_dir))


def _baseline_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.with_split(training_rows_baseline(spark, data_dir))


def _train(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == sampling.TRAIN)


def _test(df: DataFrame) -> DataFrame:
    return df.where(F.col("split") == sampling.TEST)


def zone_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones of the train rows numbered by descending frequency."""
    return features.zone_index(_train(_baseline_split(spark, data_dir)))


def zone_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot list of every indexed pickup zone."""
    return features.zone_one_hot(zone_index(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip-only feature list and label of every training row."""
    rows = _baseline_split(spark, data_dir)
    encoder = features_model(spark, data_dir)
    assembled = encoder.transform(rows)
    return (features.vector_columns_to_arrays(assembled, "features")
            .select("trip_id", "split", "features", F.col(features.LABEL).alias("label")))


def features_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Zone indexer, encoder and assembler fitted on the train rows."""
    def build():
        pipeline = models.zone_feature_pipeline(features.BASELINE_NUMERIC)
        return pipeline.fit(_train(_baseline_split(spark, data_dir)))
    return fitted(spark, data_dir, "baseline_features", build)


# -------------------------------------------------------------------- fits


def linear_fit_one_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fare on distance, fitted on train rows, scored on test."""
    rows = _baseline_split(spark, data_dir)
    train, test = _train(rows), _test(rows)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["trip_distance"], outputCol="features"),
        models.linear_regression(solver="normal")])
    model = models.fit(pipeline, train)
    lr = model.stages[-1]
    metrics = models.regression_metrics(model.transform(test)).collect()[0]
    n_train = train.count()
    return spark.createDataFrame(
        [(float(lr.coefficients[0]), float(lr.intercept), n_train, metrics["n_scored"],
          metrics["rmse"], metrics["r2"])],
        "slope double, intercept double, n_train bigint, n_test bigint, rmse double, r2 double")


_METRICS_SCHEMA = "model string, n_scored bigint, rmse double, r2 double"


def _baseline_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    rows = _baseline_split(spark, data_dir)
    estimator = models.baseline_estimators()[name]

    def build():
        return models.fit(models.zone_feature_pipeline(features.BASELINE_NUMERIC, estimator),
                          _train(rows))
    model = fitted(spark, data_dir, f"baseline_{name}", build)
    ev = models.evaluate(name, model, _test(rows))
    return spark.createDataFrame([(ev.model, ev.n_scored, ev.rmse, ev.r2)], _METRICS_SCHEMA)


def linear_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the trip-only linear fare model."""
    return _baseline_model(spark, data_dir, models.LINEAR)


def forest_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the trip-only random-forest fare model."""
    return _baseline_model(spark, data_dir, models.FOREST)


def boosted_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out error of the trip-only gradient-boosted fare model."""
    return _baseline_model(spark, data_dir, models.BOOSTED)


def cross_validated_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-fold cross-validated error of each trip-only model on train rows."""
    train = stored(sampling.with_fold(_train(_baseline_split(spark, data_dir))))
    folds = models.validation_folds(models.zone_feature_pipeline(features.BASELINE_NUMERIC), train)
    out = []
    for name, estimator in models.baseline_estimators().items():
        out.extend(models.cross_validate(name, estimator, folds))
    return spark.createDataFrame(
        out, "model string, fold int, n_fit bigint, n_eval bigint, rmse double")


# --------------------------------------------------------------- route models


_SAMPLES: dict[tuple[str, str], DataFrame] = {}


def _route_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The half sample as merged trips, read once per session and data folder for both route models."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _SAMPLES:
        _SAMPLES[key] = models.merged_trips(trip_sample(spark, data_dir), features.ROUTE_RAIN_NUMERIC)
    return _SAMPLES[key]


def route_forest_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The route forest with rain, fitted on the half sample."""
    def build():
        sample = _route_sample(spark, data_dir)
        return models.fit(models.numeric_pipeline(
            features.ROUTE_RAIN_NUMERIC, models.route_forest(models.distinct_id_bins(sample))), sample)
    return fitted(spark, data_dir, "route_forest", build)


def route_boosted_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The route boosted trees without weather, fitted on the half sample."""
    def build():
        sample = _route_sample(spark, data_dir)
        return models.fit(models.numeric_pipeline(
            features.ROUTE_NUMERIC, models.route_boosted(models.distinct_id_bins(sample))), sample)
    return fitted(spark, data_dir, "route_boosted", build)


def route_models(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, PipelineModel]:
    """(forest with rain, boosted trees without), fitted on the half sample."""
    return route_forest_model(spark, data_dir), route_boosted_model(spark, data_dir)


def route_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route forest predictions for the route rows held back from the sample."""
    forest = route_forest_model(spark, data_dir)
    held = sampling.held_back(route_training_rows(spark, data_dir))
    return forest.transform(held).select("trip_id", "prediction")


def route_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route boosted-tree predictions for the held-back route rows."""
    boosted = route_boosted_model(spark, data_dir)
    held = sampling.held_back(route_training_rows(spark, data_dir))
    return boosted.transform(held).select("trip_id", "prediction")


# ------------------------------------------------------- weather-aware model


def _weather_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.with_split(training_rows_weather(spark, data_dir))


def weather_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The weather-aware forest fitted on the train rows."""
    def build():
        pipeline = models.zone_feature_pipeline(features.WEATHER_NUMERIC, models.weather_forest())
        return models.fit(pipeline, _train(_weather_split(spark, data_dir)))
    return fitted(spark, data_dir, "weather_forest", build)


def weather_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the same forest with and without weather features."""
    rows = _weather_split(spark, data_dir)
    train, test = _train(rows), _test(rows)
    out = []
    for feature_set, numeric in (("trip", features.BASELINE_NUMERIC),
                                 ("trip_weather", features.WEATHER_NUMERIC)):
        if feature_set == "trip_weather":
            model = weather_model(spark, data_dir)
        else:
            model = models.fit(models.zone_feature_pipeline(numeric, models.weather_forest()), train)
        ev = models.evaluate(feature_set, model, test)
        out.append((feature_set, ev.n_scored, ev.rmse, ev.r2))
    return spark.createDataFrame(out, "feature_set string, n_scored bigint, rmse double, r2 double")


def batch_fare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather-aware fare for every complete integrated trip."""
    model = weather_model(spark, data_dir)
    return model.transform(_weather_split(spark, data_dir)).select("trip_id", "split", "prediction")


def model_reload_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the weather-aware model, load it in a fresh session, and score
    the test rows with both."""
    model = weather_model(spark, data_dir)
    path = new_run_path(spark, "models") + "/" + models.WEATHER_FOREST
    sinks.save_model(model, path)
    fresh = spark.newSession()
    reloaded = sinks.load_model(path, fresh)
    test = _test(_weather_split(fresh, data_dir))
    first = model.transform(test).select(*test.columns, F.col("prediction").alias("_first"))
    both = reloaded.transform(first)
    return both.select("trip_id", F.col("_first").alias("prediction"),
                       F.col("prediction").alias("reloaded_prediction"))


# ---------------------------------------------------------- equivalent SQL

# The split bucket: the first eight hex digits of md5('42:' || trip_id) as an
# unsigned number, modulo 100; buckets below 80 train.
BASELINE_ROWS_CTE = weather_queries.INTEGRATED_CTE + r""",
baseline AS (
  SELECT trip_id, trip_distance, passenger_count, hour, day_of_week, pu_zone, total_amount,
         CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(trip_id AS VARCHAR)), 1, 8)) AS BIGINT)
                   % 100 < 80 THEN 'train' ELSE 'test' END AS split
  FROM enriched
  WHERE trip_distance IS NOT NULL AND CAST(trip_distance AS VARCHAR) <> 'nan'
    AND passenger_count IS NOT NULL AND hour IS NOT NULL AND day_of_week IS NOT NULL
    AND pu_zone IS NOT NULL AND total_amount IS NOT NULL
    AND CAST(total_amount AS VARCHAR) <> 'nan' AND total_amount > 0
),
zone_idx AS (
  SELECT pu_zone, count(*) AS trips,
         CAST(row_number() OVER (ORDER BY count(*) DESC, pu_zone ASC) - 1 AS INTEGER) AS zone_index
  FROM baseline WHERE split = 'train' GROUP BY pu_zone
),
one_hot AS (
  SELECT pu_zone, zone_index,
         CASE WHEN (SELECT count(*) FROM zone_idx) <= 1 THEN CAST([] AS DOUBLE[])
              ELSE list_transform(range(0, (SELECT count(*) FROM zone_idx) - 1),
                                  lambda i: CASE WHEN i = zone_index THEN 1.0 ELSE 0.0 END) END AS one_hot
  FROM zone_idx
)"""

TRAINING_ROWS_BASELINE_SQL = "WITH " + BASELINE_ROWS_CTE + """
SELECT trip_id, trip_distance, passenger_count, hour, day_of_week, pu_zone, total_amount
FROM baseline"""

TRAINING_ROWS_WEATHER_SQL = "WITH " + weather_queries.INTEGRATED_CTE + """
SELECT trip_id, trip_distance, passenger_count, hour, day_of_week, tavg, prcp, snow, pu_zone,
       total_amount
FROM integrated
WHERE trip_distance IS NOT NULL AND CAST(trip_distance AS VARCHAR) <> 'nan'
  AND passenger_count IS NOT NULL AND hour IS NOT NULL AND day_of_week IS NOT NULL
  AND tavg IS NOT NULL AND CAST(tavg AS VARCHAR) <> 'nan'
  AND prcp IS NOT NULL AND CAST(prcp AS VARCHAR) <> 'nan'
  AND snow IS NOT NULL AND CAST(snow AS VARCHAR) <> 'nan'
  AND pu_zone IS NOT NULL AND total_amount IS NOT NULL
  AND CAST(total_amount AS VARCHAR) <> 'nan'"""

ROUTE_TRAINING_ROWS_SQL = "WITH " + weather_queries.INTEGRATED_CTE + """
SELECT trip_id, trip_distance, coalesce(pu_location_id, 0) AS pu_location_id,
       coalesce(do_location_id, 0) AS do_location_id, coalesce(hour, 0) AS hour,
       coalesce(day_of_week, 0) AS day_of_week, coalesce(prcp, 0.0) AS prcp, total_amount
FROM integrated
WHERE trip_distance IS NOT NULL AND CAST(trip_distance AS VARCHAR) <> 'nan'
  AND total_amount IS NOT NULL AND CAST(total_amount AS VARCHAR) <> 'nan'"""

TRAIN_TEST_SPLIT_SQL = "WITH " + BASELINE_ROWS_CTE + """
SELECT trip_id, split FROM baseline"""

ZONE_INDEX_SQL = "WITH " + BASELINE_ROWS_CTE + """
SELECT pu_zone, trips, zone_index FROM zone_idx"""

ZONE_ONE_HOT_SQL = "WITH " + BASELINE_ROWS_CTE + """
SELECT pu_zone, zone_index, one_hot FROM one_hot"""

FEATURE_VECTORS_SQL = "WITH " + BASELINE_ROWS_CTE + """
SELECT b.trip_id, b.split,
       list_concat([CAST(b.trip_distance AS DOUBLE), CAST(b.passenger_count AS DOUBLE),
                    CAST(b.hour AS DOUBLE), CAST(b.day_of_week AS DOUBLE)], o.one_hot) AS features,
       b.total_amount AS label
FROM baseline b JOIN one_hot o ON o.pu_zone = b.pu_zone"""

LINEAR_FIT_ONE_FEATURE_SQL = "WITH " + BASELINE_ROWS_CTE + """,
fit AS (
  SELECT regr_slope(total_amount, trip_distance) AS slope,
         regr_intercept(total_amount, trip_distance) AS intercept, count(*) AS n_train
  FROM baseline WHERE split = 'train'
),
scored AS (
  SELECT b.total_amount AS y, f.intercept + f.slope * b.trip_distance AS p
  FROM baseline b, fit f WHERE b.split = 'test'
)
SELECT f.slope, f.intercept, f.n_train, count(*) AS n_test,
       sqrt(avg((y - p) * (y - p))) AS rmse,
       1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) AS r2
FROM scored, fit f GROUP BY f.slope, f.intercept, f.n_train"""
