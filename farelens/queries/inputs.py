"""Input tables of a data folder holding one Parquet file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelens.sources import tables


def trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_trip_records(spark, tables.table_path(data_dir, "trip_records"))


def taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_taxi_zones(spark, tables.table_path(data_dir, "taxi_zones"))


def weather_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_weather_daily(spark, tables.table_path(data_dir, "weather_daily"))


def zone_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_zone_aliases(spark, tables.table_path(data_dir, "zone_aliases"))


def tool_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_tool_requests(spark, tables.table_path(data_dir, "tool_requests"))
