"""Near-duplicate embeddings by counting collisions on one-dimensional projections.

Vectors are projected on many random directions. Close vectors lie close together
on every projection, so each projection is sorted and a pair is checked only if
enough windows centred on one vector hold the other. To keep vectors that are far
apart from meeting at all, they are first spread over cells, named after the
directions on which they reach furthest; several independent tables of cells
bring close vectors together. The number of tables follows from the recall that the
cells must reach, the count a pair needs from the recall of the windows; the
cosine of a pair that passes is computed in double precision.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.components import _stored, components

CELL_ROWS = 256
CHOICES = 128
MISSED = 1e-5
COUNTERS = 24
TILE_ROWS = 1024
PAIRS_AT_ONCE = 1 << 15


def same_choice(choices: int, cosine: float) -> float:
    """How often two unit vectors at this cosine reach furthest on the same of ``choices`` directions."""
    draw, same, drawn = np.random.default_rng(1), 0, 0
    for _ in range(20):
        one = draw.standard_normal((4000, choices))
        other = cosine * one + math.sqrt(max(0.0, 1 - cosine ** 2)) * draw.standard_normal(one.shape)
        same += int((_furthest(one) == _furthest(other)).sum())
        drawn += len(one)
    return min(same / drawn, 0.999)


def _furthest(projected: np.ndarray) -> np.ndarray:
    """Per row the number of the projection that is furthest from zero, twice, plus one if it is negative."""
    place = np.abs(projected).argmax(axis=-1)
    return 2 * place + (np.take_along_axis(projected, place[..., None], axis=-1)[..., 0] < 0)


def cell_tables(count: int, cosine: float, cell_rows: int = CELL_ROWS) -> tuple[int, int, int]:
    """Tables of cells for ``count`` vectors, choices that name a cell, and directions per choice.

    All but MISSED of the pairs at ``cosine`` share a cell in at least one table.
    """
    cells = max(2.0, count / cell_rows)
    depth = math.ceil(math.log(cells) / math.log(2 * CHOICES))
    choices = math.ceil(cells ** (1 / depth) / 2)
    return math.ceil(math.log(MISSED) / math.log(1 - same_choice(choices, cosine) ** depth)), depth, choices


def windows(cosine: float, missed: float = MISSED) -> tuple[float, int]:
    """Half-width of a window and the collisions out of COUNTERS that all but ``missed`` close pairs reach."""
    spread = math.sqrt(2 - 2 * cosine)
    width = 1.5 * spread
    chance = 2 * NormalDist().cdf(1.5) - 1
    below, needed = 0.0, 0
    while below < missed:
        below += math.comb(COUNTERS, needed) * chance ** needed * (1 - chance) ** (COUNTERS - needed)
        needed += 1
    return width, needed - 1


def _directions(count: int, size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((size, count))


def _unit(vectors) -> np.ndarray:
    unit = np.stack(vectors.to_numpy()).astype(np.float64)
    unit /= np.abs(unit).max(axis=1, keepdims=True)
    return unit / np.linalg.norm(unit, axis=1, keepdims=True)


class Windows:
    """Rows sorted along each projection, to count the windows around a query that hold a row."""

    def __init__(self, projected: np.ndarray, width: float):
        self.width, self.sorted = width, np.sort(projected, axis=0)
        self.ranks = np.argsort(np.argsort(projected, axis=0), axis=0).astype(np.uint16).T.copy()

    def collisions(self, queries: np.ndarray) -> np.ndarray:
        hits = np.zeros((len(queries), self.ranks.shape[1]), dtype=np.uint8)
        for ranks, along, query in zip(self.ranks, self.sorted.T, queries.T):
            low = np.searchsorted(along, query - self.width).astype(np.uint16)
            high = np.searchsorted(along, query + self.width, side="right").astype(np.uint16)
            # Ranks before the window wrap round to large numbers.
            hits += (ranks[None, :] - low[:, None]) < (high - low)[:, None]
        return hits


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches, after adding links from ``a`` to ``b``."""
    # A row may get a smaller root from a new link, so what it was joined to before stays a link.
    moved = np.flatnonzero(root != np.arange(len(root)))
    a, b = np.concatenate((a, moved)), np.concatenate((b, root[moved]))
    while len(a):
        least = np.minimum(root[a], root[b])
        after = root.copy()
        for end in (a, b, root[a], root[b]):
            np.minimum.at(after, end, least)
        after = after[after]
        if (after == root).all():
            break
        root = after
    return root


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.9,
                 cell_rows: int = CELL_ROWS) -> DataFrame:
    """Group vectors whose cosine is at least ``cosine``.

    Returns per row the id column, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable, its own included) and ``kept`` (whether it
    has that id). Null, empty and zero vectors, those with null or non-finite
    components, and rows without an id link with nothing; vectors of different
    length do not link. Equal vectors are compared once and counted as often as
    they occur. One close pair in about 50,000 may share no cell or too few windows.
    """
    single = vectors.schema[vector_col].dataType.simpleString() == "array<float>"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"),
                          F.col(vector_col).cast("array<float>" if single else "array<double>").alias("v"))
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = F.coalesce(~odd & F.exists("v", lambda x: x != 0), F.lit(False)) & F.col("id").isNotNull()
    usable = rows.where(valid)
    classes = _stored(usable.groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("copies")))
    tables, depth, choices = cell_tables(classes.count(), cosine, cell_rows)
    width, needed = windows(cosine)

    def cells_of(batches):
        made: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, part in batch.groupby(batch["v"].str.len()):
                if size not in made:
                    made[size] = _directions(tables * depth * choices, int(size), 0)
                unit, cells = _unit(part["v"]), []
                for begin in range(0, len(unit), 64):
                    chosen = _furthest((unit[begin:begin + 64] @ made[size]).reshape(-1, tables, depth, choices))
                    names = np.full(chosen.shape[:2], int(size)) * tables + np.arange(tables)
                    for step in range(depth):
                        names = names * (2 * choices) + chosen[:, :, step]
                    cells += list(names)
                yield part.assign(cells=cells)

    placed = _stored(classes.select("first", "copies", "v").mapInPandas(
        cells_of, f"first long, copies long, v {classes.schema['v'].dataType.simpleString()}, cells array<long>"))
    sizes = placed.select(F.explode("cells").alias("cell")).groupBy("cell").count().where("count > 1").select(
        "cell", F.ceil(F.col("count") / TILE_ROWS).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("first"), F.col("parts")).cast("int")
    tiles = (placed.select("*", F.posexplode("cells").alias("table", "cell")).join(sizes, "cell").withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .withColumn("row", F.least("part", "other")).withColumn("col", F.greatest("part", "other")))

    def links_of(key, tile):
        _, row, col = key
        unit, table = _unit(tile["v"]), int(tile["table"].iloc[0])
        projected = unit @ _directions(COUNTERS, unit.shape[1], 99)
        first, copies, parts = (tile[c].to_numpy() for c in ("first", "copies", "part"))
        earlier = np.stack(tile["cells"].to_numpy())[:, :table]
        degrees, root = np.zeros(len(unit), dtype=np.int64), np.arange(len(unit))
        asking, asked = np.flatnonzero(parts == row), np.flatnonzero(parts == col)
        sorted_rows = Windows(projected[asked], width)
        for begin in range(0, len(asking), 128):
            queries = asking[begin:begin + 128]
            a, b = np.nonzero(sorted_rows.collisions(projected[queries]) >= needed)
            a, b = queries[a], asked[b]
            if row == col:
                a, b = a[a < b], b[a < b]
            linked = []
            for i, j in ((a[k:k + PAIRS_AT_ONCE], b[k:k + PAIRS_AT_ONCE]) for k in range(0, len(a), PAIRS_AT_ONCE)):
                # A pair counts in the first table in which both are in one cell.
                new = ~(earlier[i] == earlier[j]).any(axis=1)
                i, j = i[new], j[new]
                close = np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine
                linked.append((i[close], j[close]))
            if linked:
                a, b = (np.concatenate(ends) for ends in zip(*linked))
                np.add.at(degrees, a, copies[b])
                np.add.at(degrees, b, copies[a])
                root = _joined(root, a, b)
        linked, moved = np.flatnonzero(degrees), np.flatnonzero(root != np.arange(len(unit)))
        return pd.DataFrame({"a": np.concatenate((first[linked], first[moved])),
                             "b": np.concatenate((first[linked], first[root[moved]])),
                             "links": np.concatenate((degrees[linked], np.zeros(len(moved), np.int64)))})

    found = _stored(tiles.groupBy("cell", "row", "col").applyInPandas(links_of, "a long, b long, links long"))
    groups = components(found.where("a <> b"))
    degrees = found.groupBy("a").agg(F.sum("links").alias("links"))
    by_class = (classes.join(groups, F.col("first") == F.col("node"), "left").join(degrees, F.col("first") == F.col("a"), "left")
                .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "first").alias("component_id")))
    linked = usable.join(by_class, "v").select("id", "n_links", "component_id")
    alone = rows.where(~valid).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked.union(alone).select(F.col("id").alias(id_col), "n_links", "component_id",
                                      (F.col("id") == F.col("component_id")).alias("kept"))
