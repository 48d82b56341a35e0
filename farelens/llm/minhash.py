"""Near-duplicate documents by fast similarity sketching.

Documents are sets of word shingles. A sketch has a fixed number of coordinates
and is filled in rounds: in each of the first rounds every shingle falls into
one hashed coordinate, in each later round all shingles compete for one given
coordinate, and a coordinate keeps the smallest (round, value) it has seen. All
coordinates therefore fill, and the share of equal coordinates of two sketches
concentrates around their similarity as it does for independent hashes.

Runs of coordinates (bands) bring together documents that may be similar. Every
group that bands connect is then compared on full shingle sets, so a reported
link is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.components import _stored, components
from farelens.llm.text import mix, shingle_sets, words
from farelens.session import bounded_broadcast

COORDINATES = 150
BAND_ROWS = 5
TILE_SHINGLES = 2_000_000
BROADCAST_ROWS = 200_000

_ROUND_BITS = np.uint64(48)


def sketch(shingles: np.ndarray, bounds: np.ndarray, coordinates: int = COORDINATES) -> np.ndarray:
    """Sketches of sets given as one array of distinct hashes with row bounds.

    Returns one row of ``coordinates`` values per set; empty sets give zeros.
    """
    sizes = np.diff(bounds)
    filled = np.full((len(sizes), coordinates), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = filled.reshape(-1)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    values = shingles
    for turn in range(2 * coordinates):
        if len(values) == 0:
            break
        hashed = mix(values, salt=1000 + turn)
        if turn < coordinates:
            place = ((hashed >> np.uint64(40)) * np.uint64(coordinates) >> np.uint64(24)).astype(np.int64)
        else:
            place = turn - coordinates
        ranked = (np.uint64(turn) << _ROUND_BITS) | (mix(hashed) >> np.uint64(16))
        np.minimum.at(flat, owner * coordinates + place, ranked)
        open_rows = (filled == np.iinfo(np.uint64).max).any(axis=1)
        keep = open_rows[owner]
        if not keep.all():
            owner, values = owner[keep], values[keep]
    filled[sizes == 0] = 0
    return filled


def _bands(sketches: np.ndarray, band_rows: int) -> np.ndarray:
    """One hash per band of ``band_rows`` coordinates; equal bands hash equally."""
    count = sketches.shape[1] // band_rows
    grouped = sketches[:, :count * band_rows].reshape(len(sketches), count, band_rows)
    total = np.zeros(grouped.shape[:2], dtype=np.uint64)
    for step in range(band_rows):
        total = mix(total ^ grouped[:, :, step], salt=step)
    return total ^ mix(np.arange(count, dtype=np.uint64), salt=77)[None, :]


def sketch_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 5, coordinates: int = COORDINATES,
                     band_rows: int = BAND_ROWS) -> DataFrame:
    """``id``, ``n_shingles``, a digest of the shingle set and the band hashes."""

    def run(batches):
        for batch in batches:
            ids = batch.column(0)
            for part in words(batch.column(1)):
                shingles, bounds = shingle_sets(part, shingle_words)
                sums = np.zeros((2, len(shingles) + 1), dtype=np.uint64)
                for i in range(2):
                    np.cumsum(mix(shingles, salt=50 + i), out=sums[i, 1:])
                digest = (sums[:, bounds[1:]] - sums[:, bounds[:-1]]).view(np.int64)
                bands = _bands(sketch(shingles, bounds, coordinates), band_rows)
                width = bands.shape[1]
                yield pa.RecordBatch.from_arrays([
                    ids.slice(part.first_row, part.rows),
                    pa.array(np.diff(bounds)), pa.array(digest[0]), pa.array(digest[1]),
                    pa.ListArray.from_arrays(pa.array(np.arange(part.rows + 1, dtype=np.int32) * width),
                                             pa.array(bands.reshape(-1).view(np.int64))),
                ], names=["id", "n_shingles", "digest_a", "digest_b", "bands"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, "id long, n_shingles long, digest_a long, digest_b long, bands array<long>")


def _links_within(percent: int, shingle_words: int):
    """Exact components of the documents of one tile, as links to their smallest id."""

    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        order = np.argsort(ids)
        ids = ids[order]
        sets = []
        for part in words(table.column("text").take(pa.array(order))):
            shingles, bounds = shingle_sets(part, shingle_words)
            sets += [shingles[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        edges = np.concatenate(([0], np.cumsum(sizes)))
        member = np.zeros(codes.max() + 1, dtype=bool)
        waiting, out = np.arange(len(ids)), []
        while len(waiting):
            root, waiting = waiting[0], waiting[1:]
            frontier = [root]
            while frontier and len(waiting):
                hub = frontier.pop()
                own = codes[edges[hub]:edges[hub + 1]]
                near = waiting[(np.minimum(sizes[waiting], len(own)) * 100
                                >= np.maximum(sizes[waiting], len(own)) * percent)]
                if not len(near):
                    continue
                member[own] = True
                lengths = sizes[near]
                starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
                index = np.arange(lengths.sum()) + np.repeat(edges[near] - starts, lengths)
                shared = np.add.reduceat(member[codes[index]].astype(np.int64), starts)
                member[own] = False
                linked = near[shared * 100 >= percent * (lengths + len(own) - shared)]
                out += [(ids[root], ids[i]) for i in linked]
                frontier += linked.tolist()
                waiting = np.setdiff1d(waiting, linked, assume_unique=True)
        pairs = np.array(out, dtype=np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80, coordinates: int = COORDINATES,
                    band_rows: int = BAND_ROWS, tile_shingles: int = TILE_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets have at least ``percent`` % in common.

    Returns one row per document: the id column, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id reachable by links, its own included) and
    ``kept`` (whether it has that smallest id).

    Two documents link when 100 * intersection >= ``percent`` * union. With the
    default sketch a pair at 0.8 misses all 30 bands once in 150,000 times; every
    other pair that qualifies is more similar and missed less. Documents with
    equal sets collapse to one before bands are compared. What bands connect is
    cut into tiles of at most about ``tile_shingles`` shingles; every two parts of a
    large group meet in one tile, so none is left out and no task takes a whole
    group. Null, empty and white-space texts have no shingles and link with
    nothing. Repeated ids give repeated rows; rows without an id are in no group
    and get a null ``component_id`` and ``kept``.
    """
    sketches = _stored(sketch_documents(docs, id_col, text_col, shingle_words, coordinates, band_rows))
    filled = sketches.where("n_shingles > 0 and id is not null")
    classes = filled.groupBy("digest_a", "digest_b").agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies"), F.min("n_shingles").alias("n_shingles"))
    copies = (filled.select("id", "digest_a", "digest_b")
              .join(classes.where("copies > 1"), ["digest_a", "digest_b"])
              .select(F.col("id").alias("a"), F.col("first_id").alias("b")))
    firsts = filled.join(copies.where("a <> b").select(F.col("a").alias("id")), "id", "left_anti").select(
        "id", F.explode("bands").alias("band"))
    hubs = firsts.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("top")).where("hub <> top")
    near = firsts.join(hubs.select("band", "hub"), "band").where("id <> hub").select(
        F.col("id").alias("a"), F.col("hub").alias("b"))
    joined = components(near)
    members = joined.union(joined.select("component", "component").distinct())
    members = members.join(filled.select(F.col("id").alias("node"), "n_shingles").distinct(), "node")
    parts = members.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") * 2 / tile_shingles).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    tiles = (members.join(parts, "component").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("node", "component", F.least("part", "other").alias("row"), F.greatest("part", "other").alias("col")))
    texts = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))
    exact = (texts.join(bounded_broadcast(tiles, BROADCAST_ROWS, materialize=True), "node").select(F.col("node").alias("id"), "text", "component", "row", "col")
             .groupBy("component", "row", "col")
             .applyInArrow(_links_within(percent, shingle_words), "a long, b long"))
    groups = components(exact.union(copies))
    return (sketches.select("id", "n_shingles").join(groups, F.col("id") == F.col("node"), "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
