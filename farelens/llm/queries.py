"""Each operator on text corpora applied to a whole table in a folder of Parquet tables."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.llm import audit, codes, html, language, minhash, packing, pieces, pii, sharding, toxicity, vectors
from farelens.session import bounded_broadcast, stored


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts, a digest of the strict spans, all spans."""
    return pii.span_digests(pii.personal_data(_table(spark, data_dir, "documents")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score per document, learnt from the rows that are not held out."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html.extract_pages(_table(spark, data_dir, "pages"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return minhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=4)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048 tokens."""
    return packing.packed_documents(_table(spark, data_dir, "documents"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings whose cosine is at least 0.9."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two best segmentations of every document into vocabulary pieces."""
    return pieces.segment_documents(_table(spark, data_dir, "documents"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model of the training rows."""
    return language.score_texts(_table(spark, data_dir, "documents"))


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of near equal bytes."""
    docs = _table(spark, data_dir, "documents").withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    return sharding.shard_documents(docs, keep=("text_crc32",)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of eight bytes for every embedding, with its error and that of its label."""
    coded, books = codes.compress(_table(spark, data_dir, "embeddings"), keep=("label",))
    coded = stored(coded)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return coded.join(bounded_broadcast(by_label, 1_000_000, materialize=True), F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def filter_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from each language in every order of applying them."""
    return audit.filter_audit(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


# The same figures as :func:`filter_overlaps`, counted document by document.
FILTER_OVERLAPS_SQL = r"""
WITH split AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words
  FROM documents
),
failures AS (
  SELECT s.doc_id, s.part, l.quality, l.toxic, map {
    'A': len(words) < 100,
    'B': 100 * len(list_distinct(words)) < 80 * len(words),
    'C': 100 * length(regexp_replace(body, '[^A-Z]', '', 'g')) > 10 * length(body),
    'D': regexp_matches(body, '[#$%&*|]'),
    'E': s.doc_id > min(s.doc_id) OVER (PARTITION BY body)} AS fails
  FROM split s LEFT JOIN labels l ON l.doc_id = s.doc_id
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
  SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5
),
applied AS (
  SELECT part, filter_order, step, filter_order[step] AS filter, quality, toxic, fails[filter_order[step]] AS own,
         len(list_filter(range(1, step), lambda i: fails[filter_order[i]])) > 0 AS earlier,
         len(list_filter(map_values(fails), lambda x: x)) AS failed
  FROM failures, orders, range(1, 6) AS steps(step)
),
counted AS (
  SELECT part, filter_order, step, filter, count(*) FILTER (NOT own AND NOT earlier) AS kept,
         count(*) FILTER (own AND NOT earlier) AS removed, count(*) FILTER (own AND earlier) AS redundant,
         count(*) FILTER (own AND failed = 1) AS unique_fails,
         count(*) FILTER (own AND NOT earlier AND quality = 1) AS good_lost,
         count(*) FILTER (own AND NOT earlier AND toxic = 1) AS toxic_lost
  FROM applied GROUP BY ALL
)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, filter, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, filter) AS BIGINT) AS shapley
FROM counted"""
