"""Short codes for vectors: one codebook per part, fitted by dual-tree Lloyd rounds.

Components become integers, so all sums and distances are exact. The parts of a block of
vectors are kept in balanced trees whose nodes know the range and the sum of what they hold;
the entries of a codebook form a small tree too. A round walks both trees
together: pairs of nodes that are farther apart than some entry can be are dropped, a
node left with one entry is assigned as a whole by its stored sum, and only
vectors in leaves that several entries may be nearest to are compared one by one. Trees
are built once and stored; the rounds exchange nothing but sums per entry.
"""

from __future__ import annotations

from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from farelens.session import stored

SCALE = 4096
LEAF_ROWS = 16
# Squared distances of longer integers would not fit into 64 bits.
LARGEST = 1 << 27


@dataclass
class Entries:
    """A codebook as a tree: per level the range of every group and its children one level down."""

    points: np.ndarray
    low: list[np.ndarray]
    high: list[np.ndarray]
    children: list[np.ndarray]
    leaves: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> Entries:
        groups, low, high, children = [np.arange(len(points))], [], [], []
        while True:
            low.append(np.array([points[g].min(axis=0) for g in groups]))
            high.append(np.array([points[g].max(axis=0) for g in groups]))
            if max(map(len, groups)) == 1:
                return cls(points, low, high, children, np.concatenate(groups))
            split, places = [], []
            for group, widest in zip(groups, np.argmax(high[-1] - low[-1], axis=1)):
                order = group[np.argsort(points[group, widest], kind="stable")]
                halves = [half for half in (order[:len(order) // 2], order[len(order) // 2:]) if len(half)]
                places.append((len(split), len(split) + len(halves)))
                split += halves
            groups = split
            children.append(np.array(places))


def _cuts(rows: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin and end in a tree's order; children halve their node."""
    return (np.arange((1 << level) + 1) * rows) >> level


def _levels(rows: int) -> int:
    return max(0, (rows // LEAF_ROWS).bit_length() - 1)


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The order of the points in a balanced tree, and the lows, highs and sums of all nodes, level by level."""
    order = np.arange(len(points))
    low, high, sums = [], [], []
    for level in range(_levels(len(points)) + 1):
        cuts = _cuts(len(points), level)
        held = points[order]
        low.append(np.minimum.reduceat(held, cuts[:-1]))
        high.append(np.maximum.reduceat(held, cuts[:-1]))
        sums.append(np.add.reduceat(held, cuts[:-1]))
        node = np.repeat(np.arange(1 << level), np.diff(cuts))
        widest = np.argmax(high[-1] - low[-1], axis=1)
        order = order[np.lexsort((held[np.arange(len(held)), widest[node]], node))]
    return order, np.concatenate(low), np.concatenate(high), np.concatenate(sums)


def nearest(held: np.ndarray, low: np.ndarray, high: np.ndarray, entries: Entries) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """Assign all points of a tree to their nearest entries, ties to the lower index.

    Returns nodes assigned as a whole (their level, the nodes, their entries) and,
    for the other leaves, the places of their points and these points' entries.
    """
    last, deepest = _levels(len(held)), len(entries.children)
    whole = []
    node, group = np.zeros(1, np.int64), np.zeros(1, np.int64)
    level = depth = 0
    while True:
        first = (1 << level) - 1
        a, b = low[first + node].astype(np.int64), high[first + node].astype(np.int64)
        c, d = entries.low[depth][group], entries.high[depth][group]
        least = (np.maximum(0, np.maximum(c - b, a - d)) ** 2).sum(axis=1)
        most = (np.maximum(np.abs(d - a), np.abs(b - c)) ** 2).sum(axis=1)
        begins = np.flatnonzero(np.diff(node, prepend=-1))
        counts = np.diff(np.append(begins, len(node)))
        keep = least <= np.repeat(np.minimum.reduceat(most, begins), counts)
        node, group = node[keep], group[keep]
        if depth == deepest:
            alone = np.repeat(np.add.reduceat(keep, begins, dtype=np.int64) == 1, np.add.reduceat(keep, begins, dtype=np.int64))
            whole.append((level, node[alone], entries.leaves[group[alone]]))
            node, group = node[~alone], group[~alone]
            if level == last or not len(node):
                break
        if depth < deepest:
            start, stop = entries.children[depth][group].T
            node, group = np.repeat(node, stop - start), np.repeat(start, stop - start) + _within(stop - start)
            depth += 1
        if level < last:
            order = np.lexsort((np.tile(group, 2), np.concatenate((2 * node, 2 * node + 1))))
            node, group = np.concatenate((2 * node, 2 * node + 1))[order], np.tile(group, 2)[order]
            level += 1
    # One by one: the points of each open leaf against each of its entries.
    cuts = _cuts(len(held), last)
    sizes = cuts[node + 1] - cuts[node]
    point, entry = np.repeat(cuts[node], sizes) + _within(sizes), np.repeat(entries.leaves[group], sizes)
    distance = ((held[point].astype(np.int64) - entries.points[entry]) ** 2).sum(axis=1)
    order = np.lexsort((entry, distance, point))
    best = order[np.flatnonzero(np.diff(point[order], prepend=-1))]
    return whole, point[best], entry[best]


def _within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, ... for each size in turn."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def entry_sums(held: np.ndarray, low: np.ndarray, high: np.ndarray, sums: np.ndarray, entries: Entries) -> tuple[np.ndarray, np.ndarray]:
    """How many points each entry is nearest to, and their sums."""
    whole, points, chosen = nearest(held, low, high, entries)
    count, total = np.zeros(len(entries.points), np.int64), np.zeros(entries.points.shape, np.int64)
    for level, nodes, entry in whole:
        np.add.at(count, entry, np.diff(_cuts(len(held), level))[nodes])
        np.add.at(total, entry, sums[(1 << level) - 1 + nodes])
    np.add.at(count, chosen, 1)
    np.add.at(total, chosen, held[points])
    return count, total


def entry_codes(order: np.ndarray, held: np.ndarray, low: np.ndarray, high: np.ndarray, entries: Entries) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point, in the points' first order, and its squared distance."""
    whole, points, chosen = nearest(held, low, high, entries)
    codes = np.zeros(len(held), np.int64)
    codes[points] = chosen
    for level, nodes, entry in whole:
        cuts = _cuts(len(held), level)
        sizes = cuts[nodes + 1] - cuts[nodes]
        codes[np.repeat(cuts[nodes], sizes) + _within(sizes)] = np.repeat(entry, sizes)
    distance = ((held.astype(np.int64) - entries.points[codes]) ** 2).sum(axis=1)
    result = np.empty((2, len(held)), np.int64)
    result[:, order] = codes, distance
    return result[0], result[1]


def _as_integers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Scaled integers as (part, vector, component)."""
    table = np.floor(SCALE * vectors.flatten().to_numpy().astype(np.float64)).reshape(len(vectors), parts, -1)
    if np.abs(table).max(initial=0) >= LARGEST:
        raise ValueError(f"vector components must be smaller than {LARGEST // SCALE}")
    return np.ascontiguousarray(table.astype(np.int64).transpose(1, 0, 2))


def compress(vectors: DataFrame, keep: tuple[str, ...] = (), parts: int = 8, entries: int = 16, rounds: int = 6,
             id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """Code every vector by the nearest entries of ``parts`` codebooks.

    A codebook starts as the parts of the ``entries`` vectors with the smallest ids (of fewer
    vectors, all) and is moved to the means, rounded down, of what it is nearest to in
    each round; unused entries stay. Returns a table with the id, the columns ``keep``,
    ``code`` (two hexadecimal digits per part) and ``error`` (squared distance in units of
    1 / 4096), and the codebooks as (part, entry, component). Left out are vectors that are
    null or empty, hold null or non-finite components, or differ in length from that
    with the smallest id. Repeated rows are coded each. Without vectors, both results are empty.
    """
    column = F.col(vector_col).cast("array<double>")
    odd = F.exists(column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = vectors.select(F.struct(id_col, *keep).alias("row"), column.alias("v")).where(~odd & (F.size("v") > 0))
    start = [r["v"] for r in usable.orderBy(f"row.{id_col}", "v").limit(entries).collect()]
    width = len(start[0]) if start else parts
    if width % parts:
        raise ValueError(f"vectors of length {width} cannot be cut into {parts} equal parts")
    usable = usable.where(F.size("v") == width)
    start = [r["v"] for r in usable.orderBy(f"row.{id_col}", "v").limit(entries).collect()]
    books = _as_integers(pa.array(start, pa.list_(pa.float64())), parts) if start else np.zeros((parts, 0, width // parts), np.int64)

    row_type = usable.schema["row"].dataType
    blocks_type = StructType([StructField("rows", usable.select(F.array("row")).schema[0].dataType), StructField("trees", BinaryType())])

    def build(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _as_integers(batch.column(1), parts)
            order, low, high, sums = (np.stack(values) for values in zip(*(build_tree(p) for p in points)))
            held = np.take_along_axis(points, order[:, :, None], axis=1)
            data = BytesIO()
            np.savez(data, order=order.astype(np.int32), held=held.astype(np.int32), low=low.astype(np.int32), high=high.astype(np.int32), sums=sums)
            rows = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column(0))
            yield pa.RecordBatch.from_arrays([rows, pa.array([data.getvalue()], pa.binary())], names=["rows", "trees"])

    blocks = stored(usable.mapInArrow(build, blocks_type))

    def loaded(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                yield batch.column(0)[i].values, np.load(BytesIO(batch.column(1)[i].as_py()))

    for _ in range(rounds if start else 0):
        trees = [Entries.build(book) for book in books]

        def sums_of(batches, trees=trees):
            count, total = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for _, block in loaded(batches):
                held, low, high, sums = (block[name] for name in ("held", "low", "high", "sums"))
                for part, tree in enumerate(trees):
                    own = entry_sums(held[part], low[part], high[part], sums[part], tree)
                    count[part] += own[0]
                    total[part] += own[1]
            # The count of an entry is one more component after its sums.
            values = np.concatenate((total, count[:, :, None]), axis=2).reshape(-1)
            used = np.flatnonzero(values)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(values[used])], names=["place", "value"])

        found = blocks.mapInArrow(sums_of, "place long, value long").groupBy("place").agg(F.sum("value")).collect()
        values = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for place, value in found:
            values.reshape(-1)[place] = value
        count = values[:, :, -1:]
        books = np.where(count > 0, values[:, :, :-1] // np.maximum(count, 1), books)

    trees = [Entries.build(book) for book in books] if start else []
    coded_type = StructType([*row_type.fields, StructField("code", StringType()), StructField("error", LongType())])

    def codes_of(batches):
        for rows, block in loaded(batches):
            order, held, low, high = (block[name] for name in ("order", "held", "low", "high"))
            codes, errors = zip(*(entry_codes(order[part], held[part], low[part], high[part], tree) for part, tree in enumerate(trees)))
            text = [row.tobytes().hex() for row in np.stack(codes, axis=1).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([*rows.flatten(), pa.array(text), pa.array(sum(errors))], names=coded_type.names)

    return blocks.mapInArrow(codes_of, coded_type), books
