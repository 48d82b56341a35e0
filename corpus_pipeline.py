"""Corpus preparation: drop toxic documents and near copies, redact personal data, pack.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
kept. ``run`` stores every stage's result as Parquet in the shared work folder
and reads it back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import minhash, packing, pii, toxicity
from farelens.session import new_run_path


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are not predicted to be toxic.

    Null and empty texts and rows without an id stay; repeated rows share their fate.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    toxic = toxicity.score_toxicity(docs, labels).where("predicted = 1").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies.

    Null and empty texts are in no group and stay, as do rows without an id and rows that repeat a kept one's id.
    """
    copies = minhash.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind and bring the character counts up to date.

    Every row stays; a null text stays null, with a null count.
    """
    clean = pii.redact(docs, pii.personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack the documents; one row per piece with its sequence and offset.

    Null and empty texts give one piece that holds the end mark alone.
    """
    return packing.packed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
