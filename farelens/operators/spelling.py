"""Zones meant by misspelt places and by names buried in longer text.

Every text is compared with all zone names at once. The comparison counts the fewest
single-character edits that turn a name into some part of the text. A name's
column of edit costs changes by at most one from character to character, so it is
kept as two machine words of bits, and a step along the text costs a few
operations on words however long the name is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions import columns as C
from farelens.operators import places

NEAR = "near"

# A name may have one error per so many characters.
CHARACTERS_PER_ERROR = 4
WORD_BITS = 64
# Pairs of text and name that are compared in one go.
PAIRS = 8192


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def fewest_errors(names: list[str], texts: list[str]) -> np.ndarray:
    """For each text (row) and name (column), the fewest edits that turn the name into any part of the text."""
    bits = max(WORD_BITS, *map(len, names))
    kind = np.uint64 if bits == WORD_BITS else object
    every = (1 << bits) - 1
    # A name fills the highest bits; those below it match anything and stand for the text before the part.
    below = np.array([every >> len(name) for name in names], dtype=kind)
    signs = np.unique(_codes("".join(names)))
    matches = np.array([[every >> len(name) | sum(1 << bits - len(name) + i for i, c in enumerate(name) if ord(c) == sign)
                         for name in names] for sign in [-1, *signs.tolist()]], dtype=kind)
    lengths = np.array([len(name) for name in names], dtype=kind)
    result = np.zeros((len(texts), len(names)), dtype=np.int64)
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    size = max(1, PAIRS // len(names))
    for group in (order[i:i + size] for i in range(0, len(order), size)):
        steps = np.zeros((len(texts[group[-1]]), len(group)), dtype=np.intp)
        for column, i in enumerate(group):
            codes = _codes(texts[i])
            at = np.minimum(np.searchsorted(signs, codes), len(signs) - 1)
            steps[:len(codes), column] = np.where(signs[at] == codes, at + 1, 0)
        # Bits where the cost rises or falls by one from a character of the name to the next.
        more = np.tile(below ^ every, (len(group), 1))
        less = np.zeros_like(more)
        errors = np.tile(lengths, (len(group), 1))
        fewest = errors.copy()
        for row in steps:
            same = matches[row]
            level = same | less
            kept = ((((same & more) + more) & every) ^ more) | same
            rise = less | ((kept | more) ^ every)
            fall = more & kept
            errors += rise >> (bits - 1)
            errors -= fall >> (bits - 1)
            np.minimum(fewest, errors, out=fewest)
            rise = (rise << 1) & every
            more = ((fall << 1) & every) | ((level | rise) ^ every)
            less = rise & level
        result[group] = fewest.astype(np.int64)
    return result


def match_misspelt(resolved: DataFrame, zones: DataFrame) -> DataFrame:
    """Look again for the zone of every place that fell back to the default one.

    ``resolved`` has ``place_text``, ``resolved_key``, ``location_id`` and ``match_kind``. A zone qualifies
    with at most one error per four characters of its name. The longest name less its errors
    wins, then the fewest errors, then the lowest ID. Adds ``errors``; exact and
    partial matches and places without a qualifying zone stay as they are. Each task
    holds all zone names, a few hundred.
    """
    named = (zones.select(C.search_key(F.col("zone")).alias("name"), "location_id").where(F.length("name") > 0)
             .groupBy("name").agg(F.min("location_id").alias("near_id")).orderBy("near_id", "name").collect())
    names, ids = [r["name"] for r in named], np.array([r["near_id"] for r in named])
    lengths = np.array([len(name) for name in names])

    @F.pandas_udf("near_id int, errors int")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        if not names or texts.empty:
            return pd.DataFrame({"near_id": [None] * len(texts), "errors": [None] * len(texts)}, dtype="Int32")
        errors = fewest_errors(names, texts.tolist())
        # Names are in the order of their IDs, so the first of equal ones has the lowest.
        rank = np.where(errors * CHARACTERS_PER_ERROR <= lengths, (errors - lengths) * (lengths.max() + 1) + errors, 1)
        best = rank.argmin(axis=1)
        every = np.arange(len(texts))
        found = rank[every, best] <= 0
        return pd.DataFrame({"near_id": pd.Series(ids[best], dtype="Int32").where(found),
                             "errors": pd.Series(errors[every, best], dtype="Int32").where(found)})

    lost = F.col("match_kind") == places.FALLBACK
    keys = resolved.where(lost & (F.length("resolved_key") > 0)).select(F.col("resolved_key").alias("text")).distinct()
    # The texts are few bytes but much work, so they keep all partitions.
    tasks = int(resolved.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The texts are already dealt by themselves, which would make a second exchange by them void. A filter on the
    # result would be pushed below the exchange, so there is none.
    best = keys.repartition(tasks, F.xxhash64("text")).withColumn("best", nearest("text"))
    found = lost & F.col("best.near_id").isNotNull()
    return resolved.join(best, F.col("resolved_key") == F.col("text"), "left").select(
        "place_text", "resolved_key", F.when(found, F.col("best.near_id")).otherwise(F.col("location_id")).alias("location_id"),
        F.when(found, F.lit(NEAR)).otherwise(F.col("match_kind")).alias("match_kind"), F.when(found, F.col("best.errors")).alias("errors"))
