"""How quality filters overlap, and what each adds in every order of applying them.

Four filters look at one text alone. The fifth removes repeats: a left-semi join on
hash and exact text finds the documents that have an equal one with a smaller id.
Its rows are united with the other failures and reduced to one set of failed filters per
document. All figures follow from the number of documents per such set. Only
DataFrame expressions are used.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Filters by letter, each with its bit: too short, repetitive, shouting, symbols, repeated text.
FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, SYMBOLS, REPEATED = (1 << i for i in range(5))
HOT_SHARE = 1000
SALTS = 64


def text_failures(text: Column) -> Column:
    """The bits of the filters that a text alone fails."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    failed = {SHORT: F.size(words) < 100,
              REPETITIVE: 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
              SHOUTING: 100 * capitals > 10 * F.length(text),
              SYMBOLS: text.rlike("[#$%&*|]")}
    return sum((F.when(fails, bit).otherwise(0) for bit, fails in failed.items()), F.lit(0))


def repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (``id``, ``text``, any others) whose text a row with a smaller id has too.

    Each repeated text is represented by its smallest id. Texts that more than one in ``HOT_SHARE``
    rows hold, which can only be so many, are spread over ``SALTS`` keys.
    """
    hashed = docs.withColumn("hash", F.xxhash64("text"))
    counts = hashed.groupBy("hash").count()
    hot = F.broadcast(counts.where(F.col("count") > F.greatest(F.lit(10_000), F.lit(docs.count() // HOT_SHARE))).select("hash", F.lit(SALTS).alias("salts")))
    firsts = hashed.groupBy("hash", "text").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    salts = F.coalesce("salts", F.lit(1))
    firsts = firsts.join(hot, "hash", "left").withColumn("salt", F.explode(F.sequence(F.lit(0), salts - 1))).drop("salts", "last")
    salted = hashed.join(hot, "hash", "left").withColumn("salt", F.pmod(F.xxhash64("id"), salts).cast("int")).drop("salts")
    same = (salted.hash == firsts.hash) & (salted.text == firsts.text) & (salted.salt == firsts.salt)
    return salted.join(firsts, same & (firsts["first"] < salted.id), "left_semi").select(docs.columns)


def failed_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Documents per ``part``, set of failed filters (``failed``, bits), ``good`` and ``toxic``.

    A null part counts as empty text, as does a null text. ``labels`` has the id,
    ``quality`` and ``toxic``; documents without labels are neither good nor toxic, and of
    several labels the highest count. Repeated rows count as often as they occur
    and don't repeat each other.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    columns = "id", "part", F.xxhash64("text").alias("hash")
    failures = rows.select(*columns, F.lit(1).alias("rows"), text_failures(F.col("text")).alias("failed")).union(
        repeats(rows).select(*columns, F.lit(0), F.lit(REPEATED)))
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                                          F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    per_document = failures.groupBy("id", "part", "hash").agg(F.sum("rows").alias("rows"), F.bit_or("failed").alias("failed"))
    return (per_document.join(marks, "id", "left")
            .groupBy("part", "failed", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
            .agg(F.sum("rows").alias("rows")))


def filter_audit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """What each filter removes from every part, at every step of every order of the five.

    One row per ``part``, ``filter_order`` and ``step`` (from 1), with these numbers of documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but were removed before),
    ``unique_fails`` (fail this filter only), ``good_lost`` and ``toxic_lost`` (removed here and labelled so),
    ``shapley`` (removed by this filter, summed over all orders). See :func:`failed_filters`
    for nulls and repeats. An empty table gives an empty result.
    """
    sets = failed_filters(docs, labels, id_col, text_col, part_col)
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    each = (sets.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
            .withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1))))

    def any_failed(letters: Column) -> Column:
        return F.col("failed").bitwiseAND(sum((F.when(letters.contains(f), 1 << i).otherwise(0) for i, f in enumerate(FILTERS)), F.lit(0))) > 0

    alone = any_failed(F.col("filter")) & (F.bit_count("failed") == 1)
    fails, earlier = any_failed(F.col("filter")), any_failed(F.left("filter_order", F.col("step") - 1))

    def count(condition: Column, times: Column = F.lit(1)) -> Column:
        return F.sum(F.when(condition, F.col("rows") * times).otherwise(0)).cast("long")

    # Each failed filter comes first among those failed in an equal share of all orders.
    share = (factorial(len(FILTERS)) / F.greatest(F.bit_count("failed"), F.lit(1))).cast("long")
    return each.groupBy("part", "filter_order", "step", "filter").agg(
        count(~fails & ~earlier).alias("kept"), count(fails & ~earlier).alias("removed"), count(fails & earlier).alias("redundant"),
        count(alone).alias("unique_fails"), count(fails & ~earlier & (F.col("good") == 1)).alias("good_lost"),
        count(fails & ~earlier & (F.col("toxic") == 1)).alias("toxic_lost"), count(fails, share).alias("shapley"))
