"""Trip queries against their equivalent SQL at sf0.01."""

from __future__ import annotations

import pytest

from farelens.queries import trips as q


def test_borough_trips_sum_to_valid_rows(spark, sf_dir):
    summary = q.borough_summary(spark, sf_dir)
    total = summary.groupBy().sum("trips").collect()[0][0]
    assert total == q.valid_trips(spark, sf_dir).count()


def test_fare_deviation_sums_to_zero_per_borough(spark, sf_dir):
    from pyspark.sql import functions as F
    dev = q.fare_deviation(spark, sf_dir)
    for row in dev.groupBy("pu_borough").agg(F.sum("fare_deviation").alias("s")).collect():
        assert abs(row["s"]) < 1e-6


def test_percentiles_within_rank_error(spark, sf_dir):
    from pyspark.sql import functions as F
    pct = {r["pu_borough"]: r for r in q.borough_fare_percentiles(spark, sf_dir).collect()}
    fares = q.fare_deviation(spark, sf_dir).where(F.col("total_amount").isNotNull())
    by_borough = {}
    for r in fares.select("pu_borough", "total_amount").collect():
        by_borough.setdefault(r[0], []).append(r[1])
    assert set(by_borough) <= set(pct)
    for borough, values in by_borough.items():
        values.sort()
        n = len(values)
        for col, q_target in (("p50_fare", 0.5), ("p90_fare", 0.9)):
            v = pct[borough][col]
            below = sum(1 for x in values if x < v) / n
            at_or_below = sum(1 for x in values if x <= v) / n
            assert below - 0.01 <= q_target <= at_or_below + 0.01, (borough, col)
