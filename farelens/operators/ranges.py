"""Fare ranges: a fitted fare model with the errors it makes on trips it has not seen.

One half of the training trips fits the model, the other measures its errors. These
are kept per band of predicted fares, as long trips are priced less exactly than short
ones, and their outer quantiles turn a prediction into a range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import models, sampling
from farelens.operators.features import LABEL
from farelens.session import stored
from farelens.sources import sinks

BANDS = 10
BANDS_SCHEMA = "starts double, below double, above double"


@dataclass
class FareRanges:
    """A fitted model and, per band of predictions, where it starts and how far fares lie around them."""

    model: PipelineModel
    bands: list[tuple[float, float, float]]

    def apply(self, rows: DataFrame) -> DataFrame:
        """Add ``fare_low`` and ``fare_high`` to rows with the model's features."""
        starts, below, above = (F.array(*(F.lit(float(v)) for v in column)) for column in zip(*self.bands))
        band = F.greatest(F.lit(1), F.size(F.filter(starts, lambda start: start <= F.col("prediction"))))
        scored = self.model.transform(rows).withColumn("band", band)
        return scored.select(*rows.columns, (F.col("prediction") + F.element_at(below, F.col("band"))).alias("fare_low"),
                             (F.col("prediction") + F.element_at(above, F.col("band"))).alias("fare_high"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Store as a new version, replacing an earlier one."""
        sinks.save_model(self.model, f"{path}/model")
        sinks.write_table(spark.createDataFrame(self.bands, BANDS_SCHEMA).coalesce(1), f"{path}/bands")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FareRanges:
        bands = sorted(tuple(r) for r in sinks.read_current(spark, f"{path}/bands").collect())
        return cls(sinks.load_model(f"{path}/model", spark), bands)


def fit_ranges(train: DataFrame, pipeline: Pipeline, share: float = 0.9) -> FareRanges:
    """Ranges meant to hold ``share`` of all fares, cut equally at both ends.

    ``train`` has ``trip_id``, the features and the fare; all copies of a trip are on one side.
    """
    folded = stored(sampling.with_fold(train))
    model = models.fit(pipeline, folded.where("fold = 0").drop("fold"))
    errors = stored(model.transform(folded.where("fold = 1")).select("prediction", (F.col(LABEL) - F.col("prediction")).alias("error")))
    starts = sorted(set(errors.approxQuantile("prediction", [i / BANDS for i in range(BANDS)], 0.001)))
    band = F.greatest(F.lit(1), F.size(F.filter(F.array(*map(F.lit, starts)), lambda start: start <= F.col("prediction"))))
    outer = F.percentile_approx("error", [(1 - share) / 2, (1 + share) / 2], 100_000)
    found = {row["band"]: row["outer"] for row in errors.groupBy(band.alias("band")).agg(outer.alias("outer")).collect()}
    return FareRanges(model, [(start, *found[i]) for i, start in enumerate(starts, 1) if i in found])
