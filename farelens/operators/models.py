"""Fare models with MLlib: pipelines, fitting, scoring and evaluation.

Fits run distributed: linear regression aggregates the normal equations on
the executors, and tree ensembles aggregate split statistics per node.
Before an estimator fits, trips that it cannot tell apart are merged into one
row with a weight, and the rows are laid out by a hash of their features and
sorted within each partition, so seeded bagging and split sampling see the
same rows in the same order on every run, whatever the input's file layout.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import Bucketizer, OneHotEncoder, OneHotEncoderModel, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.operators import zone_trees
from farelens.operators.features import LABEL
from farelens.session import stored

SEED = 42

KEY = "trip_id"
COPIES = "copies"
# Decimals to which the values of a fractional feature are told apart when it is binned.
STEP_DECIMALS = 2
# Partitions of the rows to fit on: by rows up to the first limit, beyond it only to keep each small enough to cache.
ROWS_PER_PARTITION = 10_000
FIT_PARTITIONS = 24
VALUES_PER_PARTITION = 50_000_000

LINEAR = "LinearRegression"
FOREST = "RandomForest"
BOOSTED = "GBTRegressor"
WEATHER_FOREST = "Weather_Enhanced_RF"


# ------------------------------------------------------------- estimators


def linear_regression(solver: str = "auto") -> LinearRegression:
    """Ordinary least squares with an intercept and no regularisation."""
    return LinearRegression(featuresCol="features", labelCol=LABEL, regParam=0.0,
                            elasticNetParam=0.0, fitIntercept=True, solver=solver)


def random_forest(num_trees: int = 20, max_depth: int = 5, max_bins: int = 64,
                  seed: int = SEED, feature_subset: str = "auto") -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=num_trees,
                                 maxDepth=max_depth, maxBins=max_bins, seed=seed,
                                 featureSubsetStrategy=feature_subset)


def boosted_trees(max_iter: int = 20, max_depth: int = 5, step_size: float = 0.1,
                  max_bins: int = 64, seed: int = SEED) -> GBTRegressor:
    """Gradient-boosted regression trees on squared error."""
    return GBTRegressor(featuresCol="features", labelCol=LABEL, maxIter=max_iter,
                        maxDepth=max_depth, stepSize=step_size, maxBins=max_bins, seed=seed,
                        lossType="squared")


def baseline_estimators() -> dict[str, Estimator]:
    """The three trip-only fare models with their settings."""
    return {LINEAR: linear_regression(), FOREST: random_forest(), BOOSTED: boosted_trees()}


def weather_forest() -> RandomForestRegressor:
    """The weather-aware forest: 50 trees, depth 8, 64 bins, seed 42."""
    return random_forest(num_trees=50, max_depth=8, max_bins=64)


def route_forest(max_bins: int) -> RandomForestRegressor:
    """Route model with rain: 10 trees of depth 8, every split seeing all
    features. ``max_bins`` must reach the number of distinct zone IDs so
    that adjacent IDs can be told apart."""
    return random_forest(num_trees=10, max_depth=8, max_bins=max_bins, feature_subset="all")


def route_boosted(max_bins: int) -> GBTRegressor:
    """Route model without weather: 10 rounds of depth-4 trees."""
    return boosted_trees(max_iter=10, max_depth=4, max_bins=max_bins)


# --------------------------------------------------------------- pipelines


def zone_feature_pipeline(numeric: tuple[str, ...], estimator: Estimator | None = None,
                          zone_col: str = "pu_zone") -> Pipeline:
    """Index zones by frequency, one-hot encode them (last zone all zeros),
    append the vector after the numeric features, then the estimator.

    Rows whose zone was not seen in training are skipped when scoring.
    """
    stages = [
        StringIndexer(inputCol=zone_col, outputCol="zone_idx", handleInvalid="skip",
                      stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=["zone_idx"], outputCols=["zone_vec"], dropLast=True),
        VectorAssembler(inputCols=[*numeric, "zone_vec"], outputCol="features",
                        handleInvalid="skip"),
    ]
    if estimator is not None:
        stages.append(estimator)
    return Pipeline(stages=stages)


def numeric_pipeline(numeric: tuple[str, ...], estimator: Estimator) -> Pipeline:
    """Assemble plain numeric features, then the estimator."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(numeric), outputCol="features", handleInvalid="keep"),
        estimator])


def stable_layout(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition by every column but the fare and sort within partitions,
    so a seeded fit sees the same rows in the same order on every run."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *_alike_by(df)).sortWithinPartitions(*_alike_by(df))


def fit_partitions(rows: int, width: int, most: int) -> int:
    """Partitions for a fit on ``rows`` rows of ``width`` features, ``most`` of them unless the rows need more room.

    In every pass of a tree fit each task sends its statistics of all nodes and bins,
    so the number of tasks, not that of rows, decides how much is shuffled.
    """
    return max(min(most, FIT_PARTITIONS, rows // ROWS_PER_PARTITION + 1), rows * width // VALUES_PER_PARTITION)


def _alike_by(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (KEY, LABEL, COPIES)]


def merge_alike(df: DataFrame, *more: Column) -> DataFrame:
    """One row for all trips that differ only in key and fare.

    It has their mean fare and their number in ``copies``. Least squares and the
    splits and leaves of regression trees come out the same as on the single
    trips, as these cannot be told apart by any feature. Merged
    rows can be merged again. ``more`` aggregates are added. The grouping has a map-side phase, so a record
    resent a huge number of times never piles up in one partition.
    """
    copies = F.col(COPIES) if COPIES in df.columns else F.lit(1.0)
    fares = F.col(LABEL) * copies
    # Whole millionths add up to the same sum in any order; fares too large for them are added as they are.
    millionths = F.round(fares * 1e6).try_cast("bigint")
    exact = F.when(F.count(millionths) == F.count(LABEL), F.try_sum(millionths) / 1e6)
    return df.groupBy(*_alike_by(df)).agg(
        (F.coalesce(exact, F.sum(fares)) / F.sum(copies)).alias(LABEL), F.sum(copies).alias(COPIES), *more)


def merged_trips(trips: DataFrame, numeric: tuple[str, ...]) -> DataFrame:
    """``trips`` read once and stored as merged rows, for several fits on ``numeric`` features."""
    return stored(merge_alike(trips.select(*numeric, LABEL)))


def feature_bins(merged: DataFrame, columns: list[str], bins: int) -> Bucketizer | None:
    """Bins with about equally many trips for each of ``columns`` with more than ``bins`` values.

    Values are told apart by their second decimal, which bounds the table of
    their counts. A value that fills several bins gets one of its own.
    """
    if not columns:
        return None
    shares = [i / bins for i in range(1, bins)]
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.round(F.col(c).cast("double"), STEP_DECIMALS).alias("value"))
                                 for c in columns)))
    counts = merged.select(COPIES, values.alias("of")).groupBy("of.name", "of.value").agg(F.sum(COPIES).cast("bigint").alias("trips"))
    edges_of = F.percentile("value", shares, F.col("trips"))
    found = {r["name"]: r["edges"] for r in counts.groupBy("name").agg(F.count("value").alias("values"), edges_of.alias("edges"))
             .where(F.col("values") > bins).collect()}
    wide = [c for c in columns if c in found]
    if not wide:
        return None
    half_step = 0.5 * 10 ** -STEP_DECIMALS
    edges = [sorted({v + half_step for v in found[c] if math.isfinite(v)} or {0.0}) for c in wide]
    return Bucketizer(inputCols=wide, outputCols=[f"{c}_bin" for c in wide], handleInvalid="keep",
                      splitsArray=[[-math.inf, *inner, math.inf] for inner in edges])


def _columns_read(stages: list, df: DataFrame) -> list[str]:
    """Columns of ``df`` that ``stages`` take as input."""
    read = set()
    for stage in stages:
        for name in ("inputCol", "inputCols"):
            if stage.hasParam(name) and stage.isSet(name):
                value = stage.getOrDefault(name)
                read.update([value] if isinstance(value, str) else value)
    return [c for c in df.columns if c in read]


def _index_by_trips(indexer: StringIndexer, merged: DataFrame) -> StringIndexerModel:
    """``indexer`` fitted on merged rows, most trips first, ties by name: it takes no weights itself."""
    name = indexer.getInputCol()
    counts = merged.where(F.col(name).isNotNull()).groupBy(name).agg(F.sum(COPIES).alias("trips"))
    labels = [row[name] for row in counts.orderBy(F.desc("trips"), name).collect()]
    return StringIndexerModel.from_labels(labels, name, indexer.getOutputCol(), indexer.getHandleInvalid())


def fit_features(stages: list, merged: DataFrame) -> PipelineModel:
    """Fit feature stages on merged rows; zones are still numbered by all their trips."""
    return Pipeline(stages=[_index_by_trips(stage, merged) if isinstance(stage, StringIndexer) else stage
                            for stage in stages]).fit(merged)


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit ``pipeline`` on ``train``, which is read once and merged for all passes of the fit.

    ``train`` may hold single trips or rows of :func:`merge_alike`.
    """
    *stages, estimator = pipeline.getStages()
    weight = [COPIES] if COPIES in train.columns else []
    merged = stored(merge_alike(train.select(*_columns_read(stages, train), LABEL, *weight)))
    return fit_merged(fit_features(stages, merged), estimator, merged)


def fit_merged(features: PipelineModel, estimator: Estimator, merged: DataFrame) -> PipelineModel:
    """Fit ``estimator`` on rows of :func:`merge_alike`, with fitted feature stages that end in an assembler.

    Trees only learn in which bin of a feature a trip lies. Fractional features are
    therefore binned first and the trips that are then alike merged, so the
    rows that a tree passes over again and again grow much slower than the
    trips. The bins become a stage of the model. Forests with one-hot encoded zones are fitted by :mod:`zone_trees`.
    """
    *stages, assembler = features.stages
    encoder = next((s for s in stages if isinstance(s, OneHotEncoderModel)), None)
    by_zone = encoder is not None and zone_trees.fits(estimator)
    binning = []
    if estimator.hasParam("maxBins"):
        types = dict(merged.dtypes)
        fractional = [c for c in assembler.getInputCols() if types.get(c) == "double" or by_zone and c in types]
        bucketizer = feature_bins(merged, fractional, estimator.getOrDefault("maxBins"))
        if bucketizer is not None:
            binned = dict(zip(bucketizer.getInputCols(), bucketizer.getOutputCols()))
            assembler = assembler.copy().setInputCols([binned.get(c, c) for c in assembler.getInputCols()])
            coarse = bucketizer.transform(merged).drop(*binned)
            for column in binned.values():
                # Bins are marked as categories, which trees would split without regard to their order.
                coarse = coarse.withMetadata(column, {})
            merged = stored(merge_alike(coarse))
            binning = [bucketizer]
    if by_zone:
        numeric = [c for c in assembler.getInputCols() if c not in encoder.getOutputCols()]
        (zone,), (zones,) = encoder.getInputCols(), encoder.categorySizes
        most = int(merged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        laid_out = stable_layout(merged, fit_partitions(merged.count(), len(numeric) + 4, most))
        fitted = zone_trees.fit_forest(PipelineModel(stages=stages).transform(laid_out), numeric, zone, zones, LABEL, COPIES, estimator)
        return PipelineModel(stages=[*binning, *stages, assembler, fitted])
    assemble = PipelineModel(stages=[*stages, assembler]).transform
    width = assemble(merged).schema["features"].metadata["ml_attr"]["num_attrs"]
    most = int(merged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = stable_layout(merged, fit_partitions(merged.count(), width, most))
    rows = assemble(laid_out).select("features", LABEL, COPIES)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = estimator.copy().setWeightCol(COPIES).fit(rows)
    finally:
        rows.unpersist()
    return PipelineModel(stages=[*binning, *stages, assembler, fitted])


# --------------------------------------------------------------- metrics


def regression_metrics(scored: DataFrame, label: str = LABEL,
                       prediction: str = "prediction") -> DataFrame:
    """One row: ``n_scored``, ``rmse`` and ``r2`` = 1 - SSE / SST, with SST
    taken about the scored rows' mean label. One pass over the rows."""
    err = F.col(label) - F.col(prediction)
    return (scored.agg(F.count(F.lit(1)).alias("n_scored"),
                       F.sum(err * err).alias("_sse"),
                       F.var_pop(label).alias("_var"))
            .select(F.col("n_scored"),
                    F.sqrt(F.try_divide(F.col("_sse"), F.col("n_scored"))).alias("rmse"),
                    (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("n_scored")))
                    .alias("r2")))


@dataclass
class Evaluation:
    model: str
    n_scored: int | None
    rmse: float | None
    r2: float | None
    error: str | None = None


def evaluate(name: str, model: PipelineModel, test: DataFrame) -> Evaluation:
    row = regression_metrics(model.transform(test)).collect()[0]
    return Evaluation(name, row["n_scored"], row["rmse"], row["r2"])


def fit_and_evaluate(name: str, pipeline: Pipeline, train: DataFrame,
                     test: DataFrame) -> tuple[PipelineModel | None, Evaluation]:
    """Fit and score one model; a failure is reported, not raised, so the
    caller can go on with other models."""
    try:
        model = fit(pipeline, train)
        return model, evaluate(name, model, test)
    except Exception as exc:  # report the reason and keep comparing
        return None, Evaluation(name, None, None, None, f"{type(exc).__name__}: {exc}")


@dataclass
class Fold:
    """One fold of a cross-validation, prepared once for every estimator."""

    number: int
    n_fit: int
    features: PipelineModel
    merged: DataFrame
    eval_rows: DataFrame


def validation_folds(features: Pipeline, train: DataFrame, folds: int = 2) -> list[Fold]:
    """Fit the feature stages on all folds but one, for each fold.

    ``train`` carries a ``fold`` column and should be stored, as every estimator scores
    it. The rows to fit on are merged once for all folds and estimators.
    """
    merged = stored(merge_alike(train.select(*_columns_read(features.getStages(), train), "fold", LABEL)))
    prepared = []
    for number in range(folds):
        rest = merged.where(F.col("fold") != number).drop("fold")
        n_fit = int(rest.agg(F.sum(COPIES)).first()[0] or 0)
        prepared.append(Fold(number, n_fit, fit_features(features.getStages(), rest), rest,
                             train.where(F.col("fold") == number)))
    return prepared


def cross_validate(name: str, estimator: Estimator,
                   folds: list[Fold]) -> list[tuple[str, int, int, int, float]]:
    """Fit ``estimator`` for each fold and score the held-out rows.

    Returns (model, fold, n_fit, n_eval, rmse) per fold, where n_eval counts
    held-out rows whose zone was seen in the fitting rows.
    """
    results = []
    for fold in folds:
        model = fit_merged(fold.features, estimator, fold.merged)
        metrics = regression_metrics(model.transform(fold.eval_rows)).collect()[0]
        results.append((name, fold.number, fold.n_fit, metrics["n_scored"], metrics["rmse"]))
    return results


def backtest_by_month(rows: DataFrame, numeric: tuple[str, ...], month: str = "pickup_month") -> DataFrame:
    """Fit the route forest on all earlier months, then price each month's trips.

    ``rows`` has ``trip_id``, the features, the fare and ``month``. The first month is never priced.
    Trips of a month that differ only in their fare are merged once for all months; as they get
    the same price, its squared error is that of their mean fare plus the ``spread`` of
    fares around it. ``baseline_rmse`` is the error of always quoting the earlier months' mean fare.
    """
    spread = (F.var_pop(LABEL) * F.count(LABEL)).alias("spread")
    merged = stored(merge_alike(rows.select(*numeric, month, LABEL), spread))
    mean = F.sum(F.col(COPIES) * F.col(LABEL)) / F.sum(COPIES)
    stats = {r[month]: r for r in merged.groupBy(month).agg(F.sum(COPIES).alias("n"), mean.alias("mean")).collect()}
    results, n_fit, fares = [], 0.0, 0.0
    for current in sorted(stats):
        n, own_mean = stats[current]["n"], stats[current]["mean"]
        if n_fit:
            earlier = merged.where(F.col(month) < current).drop(month, "spread")
            assembler, forest = numeric_pipeline(numeric, route_forest(distinct_id_bins(earlier))).getStages()
            model = fit_merged(PipelineModel(stages=[assembler]), forest, merge_alike(earlier))
            error = F.col("prediction") - F.col(LABEL)
            plain = F.col(LABEL) - F.lit(fares / n_fit)
            squares, bias, baseline = model.transform(merged.where(F.col(month) == current)).agg(
                *(F.sum(value) / n for value in (F.col(COPIES) * error * error + F.col("spread"), F.col(COPIES) * error,
                                                 F.col(COPIES) * plain * plain + F.col("spread")))).first()
            results.append((current, int(n_fit), int(n), squares ** 0.5, bias, baseline ** 0.5))
        n_fit, fares = n_fit + n, fares + n * own_mean
    return rows.sparkSession.createDataFrame(
        results, f"{month} string, n_fit bigint, n_scored bigint, rmse double, bias double, baseline_rmse double")


def distinct_id_bins(rows: DataFrame, id_cols=("pu_location_id", "do_location_id"),
                     floor: int = 32) -> int:
    """Bins enough for every distinct zone ID to get its own split point."""
    row = rows.agg(*[F.countDistinct(c).alias(c) for c in id_cols]).collect()[0]
    most = max(int(row[c] or 0) for c in id_cols)
    return max(floor, most + 1)
