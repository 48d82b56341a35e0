"""Vector codes against plain Lloyd rounds over all vectors and entries."""

from __future__ import annotations

import math

import numpy as np
import pytest

from farelens.llm import codes


def plain_rounds(points: np.ndarray, entries: int, rounds: int):
    """Codes, squared distances and codebooks of integer points given as (vector, part, component)."""
    books = points[:entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        distance = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        chosen = distance.argmin(axis=2)
        if step < rounds:
            for part, entry in np.ndindex(books.shape[:2]):
                own = points[chosen[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(axis=0) // len(own)
    return chosen, distance.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("count", [5, 16, 700])
def test_codes_equal_plain_rounds(spark, count):
    draw = np.random.default_rng(count)
    # Coarse values give ties; a third of the rows are one vector.
    table = draw.integers(-4, 5, (count, 16)) / 8 + draw.choice([0, 1 / 4096], (count, 1))
    table[::3] = table[0]
    rows = [(i * 3, v.tolist(), i % 2, "x") for i, v in enumerate(table)]
    odd = [(-1, None, 1, "x"), (-2, [math.nan] * 16, 1, "x"), (-3, [None] * 16, 1, "x"), (-4, [math.inf] * 16, None, "x"), (-5, [], 1, "x")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, code int, rows string").repartition(4)
    coded, books = codes.compress(vectors.withColumnRenamed("code", "label"), keep=("label",))
    points = np.floor(table * 4096).astype(np.int64).reshape(count, 8, 2)
    chosen, error, want = plain_rounds(points, 16, 6)
    got = {r["vec_id"]: r for r in coded.collect()}
    assert (books == want).all() and len(got) == count
    assert [got[3 * i]["code"] for i in range(count)] == [bytes(row.astype(np.uint8)).hex() for row in chosen]
    assert [got[3 * i]["error"] for i in range(count)] == error.tolist()
    assert [got[3 * i]["label"] for i in range(count)] == [i % 2 for i in range(count)]


def test_whole_nodes_are_assigned_by_their_sums():
    draw = np.random.default_rng(1)
    points = (draw.choice([-1000, 0, 1000], (4000, 2)) + draw.integers(-20, 20, (4000, 2))).astype(np.int64)
    entries = codes.Entries.build(np.array([[-1000, -1000], [0, 0], [1000, 1000], [0, 1000], [5000, 0]]))
    order, low, high, sums = codes.build_tree(points)
    whole, open_points, _ = codes.nearest(points[order], low, high, entries)
    assert len(open_points) < 2000 and sum(len(nodes) for _, nodes, _ in whole) > 10
    nearest = ((points[:, None] - entries.points) ** 2).sum(axis=2).argmin(axis=1)
    count, total = codes.entry_sums(points[order], low, high, sums, entries)
    assert count.tolist() == np.bincount(nearest, minlength=5).tolist()
    assert total.tolist() == [points[nearest == entry].sum(axis=0).tolist() for entry in range(5)]


def test_no_vectors(spark):
    coded, books = codes.compress(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    assert coded.count() == 0 and books.size == 0
