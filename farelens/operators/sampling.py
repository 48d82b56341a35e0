"""Deterministic train/test split, half sample and cross-validation folds.

All three hash the trip key, each with its own salt, so the assignment
depends only on the key: it survives repartitioning, row reordering and
reruns, and every copy of a trip lands on the same side. ``randomSplit``
would instead depend on how rows happen to be partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import columns as C
from farelens.session import stored

SEED = 42
SPLIT_SALT = str(SEED)
SAMPLE_SALT = f"{SEED}:sample"
FOLD_SALT = f"{SEED}:fold"

TRAIN = "train"
TEST = "test"
TRAIN_PERCENT = 80


def split_of(key: F.Column, train_percent: int = TRAIN_PERCENT) -> F.Column:
    """'train' when md5('42:' || key) falls in the first ``train_percent``
    of 100 buckets, else 'test'."""
    return (F.when(C.hash_bucket(key, SPLIT_SALT) < train_percent, F.lit(TRAIN))
            .otherwise(F.lit(TEST)))


def with_split(df: DataFrame, key: str = "trip_id") -> DataFrame:
    """Add ``split``: about 80% 'train' and 20% 'test'."""
    return df.withColumn("split", split_of(F.col(key)))


def in_sample(key: F.Column, fraction: float = 0.5) -> F.Column:
    """True for keys drawn into the sample, each with probability ``fraction``."""
    return C.hash_bucket(key, SAMPLE_SALT, 10_000) < int(round(fraction * 10_000))


def sample_by_key(df: DataFrame, fraction: float = 0.5, key: str = "trip_id") -> DataFrame:
    """Rows whose key is drawn into the sample; all copies of a key stay."""
    return df.where(in_sample(F.col(key), fraction))


def held_back(df: DataFrame, fraction: float = 0.5, key: str = "trip_id") -> DataFrame:
    """The complement of :func:`sample_by_key`."""
    return df.where(~in_sample(F.col(key), fraction))


def kth_smallest(values: DataFrame, column: str, k: int) -> int:
    """The ``k``-th smallest (from 1) of the bigints in ``column``.

    Four passes settle 16 bits each: values are counted by their leading bits, and
    only those that share the leading bits of the wanted one go on. The
    counts, at most 65,536 a pass, are all that reaches the driver.
    """
    prefix = None
    for shift in (48, 32, 16, 0):
        inside = values if prefix is None else values.where(F.shiftright(column, shift + 16) == prefix)
        for prefix, count in sorted(inside.groupBy(F.shiftright(column, shift).alias("prefix")).count().collect()):
            if k <= count:
                break
            k -= count
    return prefix


def exact_half(df: DataFrame, key: str = "trip_id", seed: int = SEED) -> DataFrame:
    """The rows of exactly half of all different keys, one more if their number is odd.

    Keys are ranked by a hash of one bigint, which maps no two keys to the same value,
    so the half below the middle rank is exact and depends on nothing but
    keys and seed. All copies of a kept key stay. ``key`` must not be NULL.
    """
    rank = F.xxhash64(F.col(key).cast("bigint").bitwiseXOR(F.lit(seed).cast("bigint")))
    ranks = stored(df.select(key).distinct().select(rank.alias("rank")))
    count = ranks.count()
    return df.where(rank <= kth_smallest(ranks, "rank", (count + 1) // 2)) if count else df


def with_fold(df: DataFrame, folds: int = 2, key: str = "trip_id") -> DataFrame:
    """Add ``fold`` in 0 .. folds-1; copies of a key share a fold."""
    return df.withColumn("fold", C.hash_bucket(F.col(key), FOLD_SALT, folds).cast("int"))


def split_without_key(df: DataFrame, train_fraction: float = TRAIN_PERCENT / 100,
                      seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test) for a table with no key to hash.

    ``randomSplit`` draws per row within each partition, so unlike
    :func:`with_split` the result depends on how the rows are partitioned;
    use it only when the rows carry no key.
    """
    train, test = df.randomSplit([train_fraction, 1 - train_fraction], seed=seed)
    return train, test
