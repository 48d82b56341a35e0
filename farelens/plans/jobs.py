"""End-to-end batch jobs.

Each job reads its inputs with declared schemas, writes each output as a new
version of a Parquet table (readers see the newest committed version, so a
rerun replaces earlier output), and returns the stored table read back.
Later stages start from stored tables, which cuts the lineage: a lost
executor costs a re-read of the stored table, never a recomputation of the
whole chain, and the enriched table is computed once rather than once per
report.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import demand, features, models, places, quotes, ranges, reports, sampling, trips, weather
from farelens.session import stored
from farelens.sources import sinks, tables


@dataclass(frozen=True)
class InputPaths:
    """Where the five input tables live (Parquet or CSV, by extension)."""

    trip_records: str
    taxi_zones: str
    weather_daily: str
    zone_aliases: str
    tool_requests: str

    @classmethod
    def from_folder(cls, folder: str, fmt: str = "parquet") -> "InputPaths":
        """One ``<table>.parquet`` (or ``<table>.csv``) per table in ``folder``."""
        names = ("trip_records", "taxi_zones", "weather_daily", "zone_aliases", "tool_requests")
        if fmt == "csv":
            return cls(*[f"{folder.rstrip('/')}/{name}.csv" for name in names])
        return cls(*[tables.table_path(folder, name) for name in names])


@dataclass(frozen=True)
class OutputPaths:
    """Where the jobs store their tables and models under one folder."""

    root: str

    def table(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/tables/{name}"

    def model(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/models/{name}"


# ------------------------------------------------------------------- ingest


def ingest_trips(spark: SparkSession, trips_path: str, out: OutputPaths) -> DataFrame:
    """Type every raw trip record, flag its first problem, store the table."""
    typed = trips.ingest_problems(tables.read_trip_records(spark, trips_path))
    path = out.table("typed_trips")
    sinks.write_table(typed, path)
    return sinks.read_current(spark, path)


# ------------------------------------------------------------- preparation


def prepare_trips(spark: SparkSession, trips_path: str, zones_path: str,
                  out: OutputPaths) -> DataFrame:
    """Clean and enrich trips; store them and the borough summary.

    The borough summary is computed from the stored enriched table, so the
    enrichment runs once.
    """
    raw = tables.read_trip_records(spark, trips_path)
    return _store_prepared(raw, tables.read_taxi_zones(spark, zones_path), out)


def _store_prepared(raw: DataFrame, zones: DataFrame, out: OutputPaths) -> DataFrame:
    sinks.write_table(trips.enriched_trips(raw, zones), out.table("enriched_trips"))
    stored = tables.read_enriched_trips(raw.sparkSession, out.table("enriched_trips"))
    sinks.write_table(reports.borough_summary(stored), out.table("borough_summary"))
    return stored


def prepare_city_files(spark: SparkSession, trips_path: str, zones_path: str,
                       out: OutputPaths) -> DataFrame:
    """:func:`prepare_trips` for the files as the city publishes them."""
    raw = tables.read_city_trips(spark, trips_path)
    return _store_prepared(raw, tables.read_city_zones(spark, zones_path), out)


# --------------------------------------------------------------- weather


def integrate_weather(spark: SparkSession, enriched_path: str, weather_path: str,
                      out: OutputPaths) -> DataFrame:
    """Join stored enriched trips to daily weather; store the integrated
    table and the rain, temperature and snow reports built from it."""
    enriched = tables.read_enriched_trips(spark, enriched_path)
    daily = weather.daily_weather(tables.read_weather_daily(spark, weather_path))
    sinks.write_table(weather.integrated_trips(enriched, daily), out.table("integrated_trips"))
    stored = tables.read_integrated_trips(spark, out.table("integrated_trips"))
    sinks.write_table(reports.rain_impact(stored), out.table("rain_impact"))
    sinks.write_table(reports.temperature_demand(stored), out.table("temperature_demand"))
    sinks.write_table(reports.snow_impact(stored), out.table("snow_impact"))
    return stored


# ---------------------------------------------------------------- models


def baseline_model_comparison(spark: SparkSession, enriched_path: str,
                              out: OutputPaths) -> DataFrame:
    """Cross-validate, refit, score and store the three trip-only models.

    A model that fails to fit reports its error and the others carry on;
    a model that fails to store raises.
    """
    enriched = tables.read_enriched_trips(spark, enriched_path)
    rows = stored(sampling.with_split(features.baseline_rows(enriched)))
    train = rows.where(F.col("split") == sampling.TRAIN)
    test = rows.where(F.col("split") == sampling.TEST)

    @cache
    def folds() -> list[models.Fold]:
        """Built once for all models, within the reach of their error report."""
        return models.validation_folds(models.zone_feature_pipeline(features.BASELINE_NUMERIC),
                                       sampling.with_fold(train))

    results, fold_rows = [], []
    for name, estimator in models.baseline_estimators().items():
        pipeline = models.zone_feature_pipeline(features.BASELINE_NUMERIC, estimator)
        try:
            fold_rows.extend(models.cross_validate(name, estimator, folds()))
        except Exception as exc:  # reported in the result; the other models go on
            results.append(models.Evaluation(name, None, None, None,
                                             f"{type(exc).__name__}: {exc}"))
            continue
        model, evaluation = models.fit_and_evaluate(name, pipeline, train, test)
        if model is not None:
            sinks.save_model(model, out.model(name))
        results.append(evaluation)
    metrics = spark.createDataFrame(
        [(r.model, r.n_scored, r.rmse, r.r2, r.error) for r in results],
        "model string, n_scored bigint, rmse double, r2 double, error string")
    sinks.write_table(metrics, out.table("model_comparison"))
    if fold_rows:
        sinks.write_table(
            spark.createDataFrame(fold_rows,
                                  "model string, fold int, n_fit bigint, n_eval bigint, rmse double"),
            out.table("cross_validation"))
    return sinks.read_current(spark, out.table("model_comparison"))


def weather_forest_training(spark: SparkSession, integrated_path: str,
                            out: OutputPaths) -> DataFrame:
    """Fit the weather-aware forest on stored integrated trips, report its
    held-out error and store it."""
    integrated = tables.read_integrated_trips(spark, integrated_path)
    rows = sampling.with_split(features.weather_rows(integrated))
    pipeline = models.zone_feature_pipeline(features.WEATHER_NUMERIC, models.weather_forest())
    model = models.fit(pipeline, rows.where(F.col("split") == sampling.TRAIN))
    evaluation = models.evaluate(models.WEATHER_FOREST, model,
                                 rows.where(F.col("split") == sampling.TEST))
    sinks.save_model(model, out.model(models.WEATHER_FOREST))
    metrics = spark.createDataFrame(
        [(evaluation.model, evaluation.n_scored, evaluation.rmse, evaluation.r2)],
        "model string, n_scored bigint, rmse double, r2 double")
    sinks.write_table(metrics, out.table("weather_model_metrics"))
    return sinks.read_current(spark, out.table("weather_model_metrics"))


def route_model_training(spark: SparkSession, integrated_path: str,
                         out: OutputPaths) -> DataFrame:
    """Fit and store the two route models on the half sample, and store the
    route distance table the quotes use."""
    integrated = tables.read_integrated_trips(spark, integrated_path)
    sample = models.merged_trips(sampling.sample_by_key(features.route_rows(integrated)), features.ROUTE_RAIN_NUMERIC)
    bins = models.distinct_id_bins(sample)
    forest = models.fit(models.numeric_pipeline(features.ROUTE_RAIN_NUMERIC,
                                                models.route_forest(bins)), sample)
    boosted = models.fit(models.numeric_pipeline(features.ROUTE_NUMERIC,
                                                 models.route_boosted(bins)), sample)
    sinks.save_model(forest, out.model("route_forest"))
    sinks.save_model(boosted, out.model("route_boosted"))
    sinks.write_table(places.route_distances(integrated), out.table("route_distances"))
    return sinks.read_current(spark, out.table("route_distances"))


def demand_training(timed_trips: DataFrame, daily: DataFrame, until: str, out: OutputPaths) -> DataFrame:
    """Fit hourly demand on all days before ``until``, store the model and predict the days from then on.

    ``timed_trips`` holds valid trips with calendar features and ``pu_borough``.
    """
    rows = stored(demand.hourly_demand(timed_trips, daily))
    sinks.save_model(demand.demand_model().fit(rows.where(F.col("obs_date") < until)), out.model("hourly_demand"))
    later = sinks.load_model(out.model("hourly_demand")).transform(rows.where(F.col("obs_date") >= until))
    return later.select("pu_borough", "obs_date", "hour", "trips", "predicted_trips")


def fare_range_training(route_rows: DataFrame, requests: DataFrame, out: OutputPaths) -> DataFrame:
    """Fit and store fare ranges, write those of all accepted requests, and return those of the test trips.

    ``route_rows`` are the route models' training rows; ``requests`` have the same features and a status.
    """
    spark = route_rows.sparkSession
    split = stored(sampling.with_split(route_rows))
    train = split.where(F.col("split") == sampling.TRAIN).drop("split")
    pipeline = models.numeric_pipeline(features.ROUTE_RAIN_NUMERIC, models.route_forest(models.distinct_id_bins(train)))
    ranges.fit_ranges(train, pipeline).save(spark, out.model("fare_ranges"))
    fitted = ranges.FareRanges.load(spark, out.model("fare_ranges"))
    accepted = requests.where(F.col("status") == quotes.STATUS_OK).select("request_id", *features.ROUTE_RAIN_NUMERIC)
    sinks.write_table(fitted.apply(accepted).select("request_id", "fare_low", "fare_high"), out.table("quote_ranges"))
    return fitted.apply(split.where(F.col("split") == sampling.TEST)).select("trip_id", features.LABEL, "fare_low", "fare_high")


# ----------------------------------------------------------------- quotes


def quote_service_batch(spark: SparkSession, inputs: InputPaths, enriched_path: str,
                        integrated_path: str, route_forest_path: str,
                        route_boosted_path: str, routes_path: str,
                        out: OutputPaths) -> DataFrame:
    """Answer every logged request with its tool and store the replies.

    Lookups, route distances and route models are built beforehand and
    shared by all requests; the whole log is answered in one plan.
    """
    zones = tables.read_taxi_zones(spark, inputs.taxi_zones)
    lookups = places.PlaceLookups.build(zones, tables.read_zone_aliases(spark, inputs.zone_aliases))
    enriched = tables.read_enriched_trips(spark, enriched_path)
    integrated = tables.read_integrated_trips(spark, integrated_path)
    replies = quotes.answer_requests(
        tables.read_tool_requests(spark, inputs.tool_requests), lookups,
        sinks.read_current(spark, routes_path), zones, reports.rush_hour_zone_summary(enriched),
        reports.weather_headline(integrated), sinks.load_model(route_forest_path),
        sinks.load_model(route_boosted_path))
    sinks.write_table(replies, out.table("quote_replies"))
    return sinks.read_current(spark, out.table("quote_replies"))
