"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.session import checkpoint_root


def _stored(df: DataFrame) -> DataFrame:
    """Cut the plan at a copy in the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node id it can reach.

    ``links`` has the columns ``a`` and ``b`` (ids of the same integer type;
    direction, repeats and self-links do not matter). The result has ``node`` and
    ``component`` for every node that is linked to another and is not itself
    the smallest of its component. Each round links the neighbours of every node
    to their smallest one, first the larger, then the smaller neighbours, which
    ends with one star per component after about the logarithm of the longest
    path in rounds. Links stay in Spark tables; the driver sees only counts.
    """
    stars = (links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
             .where("high <> low").distinct())
    stars = _stored(stars)
    seen = None
    while True:
        both = stars.select(F.col("high").alias("at"), F.col("low").alias("near")).union(
            stars.select(F.col("low").alias("at"), F.col("high").alias("near")))
        least = both.groupBy("at").agg(F.least("at", F.min("near")).alias("least"))
        larger = (both.join(least, "at").where("near > at")
                  .select(F.col("near").alias("high"), F.col("least").alias("low"))).distinct()
        lowest = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(lowest, "high").select(
            F.explode(F.array(F.struct(F.col("high").alias("high"), F.col("least").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
        stars = _stored(smaller.select("e.high", "e.low").where("high <> low").distinct())
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
        seen = state
