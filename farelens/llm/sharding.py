"""Shards of near equal size by a histogram sort.

Documents are ordered by a key that begins with a hash of the text and ends with one
of the id, so copies of a text are neighbours. The boundaries between shards are found
before anything moves: every partition counts the bytes below a set of candidate
keys, the counts are summed, and new candidates are placed between the two that
enclose each wanted boundary, until one is near enough. Then the rows are exchanged
once. A shard consists of several ranges of the key, each sorted by its own task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.session import stored

SHARDS = 16
TOLERANCE = 0.01
PROBES = 64
RANGE_BYTES = 1 << 26
# Keys and sizes take a few bytes a row, so one task counts very many of them.
COUNTED_ROWS = 1_000_000

# A key has 40 bits of the text's hash, then 23 bits of the id's.
ID_BITS = 23
END = 1 << 63


@dataclass(frozen=True)
class Boundaries:
    """The first key of each range, and how many rows and bytes lie below it."""

    keys: np.ndarray
    rows: np.ndarray
    bytes: np.ndarray


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, none for null, and one more for its end."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def _key(id_col: str, text_col: str) -> Column:
    text = F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))), 24), ID_BITS)
    return text.bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - ID_BITS))


def _counted(sizes: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and bytes from each probe up to the next, the first entry being those below all."""

    def count(batches):
        sums = np.zeros((2, len(probes) + 1), dtype=np.int64)
        for batch in batches:
            place = np.searchsorted(probes, batch.column(0).to_numpy().astype(np.uint64), side="right")
            sums[0] += np.bincount(place, minlength=sums.shape[1])
            np.add.at(sums[1], place, batch.column(1).to_numpy())
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[0][used]), pa.array(sums[1][used])], names=["place", "n", "bytes"])

    counts = sizes.select("key", "size").mapInArrow(count, "place long, n long, bytes long")
    result = np.zeros((2, len(probes) + 1), dtype=np.int64)
    for place, rows, total in counts.groupBy("place").agg(F.sum("n"), F.sum("bytes")).collect():
        result[:, place] = rows, total
    return result[0], result[1]


def find_boundaries(sizes: DataFrame, ranges: int, allowed: np.ndarray, probes: int = PROBES) -> Boundaries:
    """Cut the keys of ``sizes`` (``key``, ``size``) into ranges of near equal bytes.

    The i-th boundary misses its place by at most ``allowed[i]`` bytes, or by less than
    the rows of one key. It separates copies of one text only if all of
    them together are larger than that. The driver holds ``probes`` counts for every open boundary.
    """
    rows, total = (int(n or 0) for n in sizes.agg(F.count("*"), F.sum("size")).first())
    known = Boundaries(np.array([0, END], np.uint64), np.array([0, rows]), np.array([0, total]))
    wanted = np.array([i * total // ranges for i in range(ranges)])
    while True:
        above = np.clip(np.searchsorted(known.bytes, wanted), 1, len(known.keys) - 1)
        under = wanted - known.bytes[above - 1]
        over = known.bytes[above] - wanted
        new: set[int] = set()
        for i in np.flatnonzero(np.minimum(np.abs(under), np.abs(over)) > allowed):
            low, high = int(known.keys[above[i] - 1]), int(known.keys[above[i]])
            unit = 1 << ID_BITS if high - low > 1 << ID_BITS else 1
            span = (high - low) // unit
            steps = min(probes, span)
            new.update(low + unit * (span * step // steps) for step in range(1, steps))
        if not new:
            best = np.where(np.abs(under) <= np.abs(over), above - 1, above)
            return Boundaries(known.keys[best], known.rows[best], known.bytes[best])
        # Of the keys counted before, only those next to a wanted place are needed again.
        near = np.union1d(known.keys[above - 1], known.keys[above])
        keys = np.union1d(np.append(near[near < END], np.uint64(0)), np.array(sorted(new), np.uint64))
        counts = [np.append(0, np.cumsum(c)[1:]) for c in _counted(sizes, keys)]
        known = Boundaries(np.append(keys, np.uint64(END)), *counts)


def shard_documents(docs: DataFrame, shards: int = SHARDS, keep: tuple[str, ...] = ("text",), id_col: str = "doc_id",
                    text_col: str = "text", tolerance: float = TOLERANCE, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Deal documents to shards 0 to ``shards`` - 1 of near equal bytes.

    Returns the id, the columns ``keep``, ``size`` (UTF-8 bytes and one), ``shard`` and ``slot``, the
    row's place in its shard, without gaps from 0. Both ends of a shard are within
    ``tolerance`` of a shard of their exact places, or within one document. Copies of a text
    stay in one shard, in neighbouring slots, except where a boundary falls into a
    group of copies that is larger than this. Null and empty texts count as copies.
    Repeated rows get a slot each. An empty table gives an empty result.
    """
    rows = docs.select(F.struct(id_col, *keep).alias("row"), text_bytes(F.col(text_col)).alias("size"), _key(id_col, text_col).alias("key"))
    sizes = stored(rows.select("key", "size"))
    count, total = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    # Every task sends one count for each probe, so there are as few tasks and ranges as the table needs.
    sizes = sizes.coalesce(count // COUNTED_ROWS + 1)
    pieces = max(1, -(-total // (range_bytes * shards)))
    allowed = np.full(shards * pieces, total / (4 * shards * pieces))
    allowed[::pieces] = tolerance * total / shards
    found = find_boundaries(sizes, shards * pieces, allowed)
    keys = found.keys
    before = found.rows - np.repeat(found.rows[::pieces], pieces)

    @F.pandas_udf("part int, before long")
    def place(key: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(keys, key.to_numpy().astype(np.uint64), side="right") - 1
        return pd.DataFrame({"part": part.astype(np.int32), "before": before[part]})

    order = Window.partitionBy("place.part").orderBy("key", f"row.{id_col}")
    placed = rows.withColumn("place", place("key")).withColumn("order", F.row_number().over(order))
    return placed.select("row.*", "size", F.floor(F.col("place.part") / pieces).cast("int").alias("shard"),
                         (F.col("place.before") + F.col("order") - 1).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=N`` under ``path``, as one or more Parquet files."""
    sharded.write.partitionBy("shard").parquet(path)
