"""The trees that judge loosely written personal data learn from all texts."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from farelens.llm import pii


def test_all_spans_fit_the_trees(spark, monkeypatch):
    # The addresses and numbers are made up for this test.
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("Write to user"), "id", F.lit("@example.org, not to card 1234/5678/9012/3456 or 999[.]1[.]1[.]1")).alias("text"))
    learned = []
    fit = GBTClassifier.fit

    def counted(self, rows):
        learned.append(rows.where("label = 1").select("row").distinct().count())
        return fit(self, rows)

    monkeypatch.setattr(GBTClassifier, "fit", counted)
    rows = pii.personal_data(docs).select("row")
    tuned = F.pmod(F.xxhash64("row"), F.lit(4)) == 0
    assert learned == [rows.where(~tuned).count()]
