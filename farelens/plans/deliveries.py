"""Monthly figures kept current as trip files are delivered.

A file mostly brings trips of its own month and a few of earlier ones, which revise figures
already published. For every file only its totals per pickup month are stored, so
the figures after any file follow from a handful of small rows: no trip is read
twice, and delivering a file again replaces its share instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelens.functions import columns as C
from farelens.operators import trips
from farelens.sources import parts, sinks

TOTALS_SCHEMA = "file_month string, pickup_month string, new_trips bigint, fares bigint, fare_total double"


def month_totals(records: DataFrame, file_month: str) -> DataFrame:
    """Valid, dated trips of one file per pickup month, with the number and sum of their totals."""
    dated = trips.with_pickup_times(trips.valid_trips(records)).where("pickup_ts is not null")
    return (dated.groupBy(C.year_month(F.col("pickup_ts")).alias("pickup_month"))
            .agg(F.count(F.lit(1)).alias("new_trips"), F.count("total_amount").alias("fares"),
                 F.sum("total_amount").alias("fare_total"))
            .select(F.lit(file_month).alias("file_month"), "pickup_month", "new_trips", "fares", "fare_total"))


def revisions(totals: DataFrame) -> DataFrame:
    """Each pickup month's figures after every file that brought trips of it.

    ``totals`` has one row per file and pickup month, however many trips there are.
    """
    so_far = Window.partitionBy("pickup_month").orderBy("file_month").rowsBetween(Window.unboundedPreceding, 0)
    return totals.select(
        "file_month", "pickup_month", "new_trips", F.sum("new_trips").over(so_far).alias("trips"),
        F.try_divide(F.sum("fare_total").over(so_far), F.sum("fares").over(so_far)).alias("avg_fare"))


def take_in(spark: SparkSession, records: DataFrame, file_month: str, store: str) -> None:
    """Take in one delivered file and bring the stored figures up to date.

    Figures published after later files are revised too when an earlier file comes again.
    """
    parts.write_part(month_totals(records, file_month), f"{store}/totals", file_month)
    publish(spark, store)


def publish(spark: SparkSession, store: str) -> None:
    """Store the figures that follow from the files taken in so far."""
    sinks.write_table(revisions(parts.read_parts(spark, f"{store}/totals", TOTALS_SCHEMA)).coalesce(1), f"{store}/figures")


def take_in_new(spark: SparkSession, records: DataFrame, store: str) -> list[str]:
    """Take in, by ascending ``file_month``, every file of ``records`` that the store lacks.

    After a stop this goes on with the first file not fully taken in. Returns the files.
    """
    known = set(parts.part_names(spark, f"{store}/totals"))
    months = sorted(r[0] for r in records.select("file_month").distinct().collect())
    new = [month for month in months if month not in known]
    for month in new:
        take_in(spark, records.where(F.col("file_month") == month), month, store)
    if not new:
        publish(spark, store)
    return new


def current_figures(spark: SparkSession, store: str) -> DataFrame:
    """The stored figures: ``file_month``, ``pickup_month``, ``new_trips``, ``trips``, ``avg_fare``."""
    return sinks.read_current(spark, f"{store}/figures")
