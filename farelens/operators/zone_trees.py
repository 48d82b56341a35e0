"""Regression forests over a few numbers and one one-hot encoded zone.

Every trip has a one in at most one of the hundreds of zone columns. A split on such a
column parts one zone from all others, so the sums of fares per zone are enough to
judge the splits on all of them: each trip is counted once by its zone, not
once per column. The trips stay distributed; per level of the trees, tasks
sum their own trips and one group per tree adds up these sums and picks the splits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasPredictionCol
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Trips that a task handles at once, and bytes of sums that it keeps at most.
CHUNK = 50_000
SUMS_BYTES = 128_000_000
SPLITS = "tree int, node int, value double, feature int, cut int, below double, above double"


class ZoneForestModel(Model, HasInputCols, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable):
    """Mean of regression trees over ``inputCols``, the last of which is the zone's index.

    Nodes are numbered from 1 at the root, and the children of node n are 2n and 2n + 1. A node without
    a split has feature -1. Numbers up to the threshold go to the first child, as do all zones but the one named.
    """

    trees = Param(Params._dummy(), "trees", "per tree the lists feature, threshold and value, by node")

    def __init__(self, inputs: list[str] | None = None, trees: list | None = None) -> None:
        super().__init__()
        self._setDefault(predictionCol="prediction")
        if trees is not None:
            self._set(inputCols=inputs, trees=trees)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [(np.array(f, "int32"), np.array(t), np.array(v)) for f, t, v in self.getOrDefault(self.trees)]

        def fares(*columns: pd.Series) -> pd.Series:
            values = np.stack([c.to_numpy("float64") for c in columns])
            total = np.zeros(values.shape[1])
            for feature, threshold, value in trees:
                total += value[_descend(feature, threshold, values, _depth(feature))]
            return pd.Series(total / len(trees))

        predict = F.pandas_udf(fares, "double")
        return dataset.withColumn(self.getPredictionCol(), predict(*(F.col(c).cast("double") for c in self.getInputCols())))


def _depth(feature: np.ndarray) -> int:
    return len(feature).bit_length() - 2


def _descend(feature: np.ndarray, cut: np.ndarray, values: np.ndarray, steps: int) -> np.ndarray:
    """Node that each column of ``values`` reaches after ``steps`` splits, or earlier where there is none."""
    zone, trips = len(values) - 1, np.arange(values.shape[1])
    node = np.ones(len(trips), "int64")
    for _ in range(steps):
        by, at = feature[node], cut[node]
        value = values[by, trips]
        second = np.where(by == zone, value == at, value > at)
        node = np.where(by < 0, node, 2 * node + second)
    return node


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CHUNK:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if held:
        yield pa.Table.from_batches(held)


def _coded(rows: DataFrame, inputs: list[str], label: str, weight: str, values: list[np.ndarray]) -> DataFrame:
    """``rows`` with each number replaced by its place among ``values``, and a hash that decides which trees draw the row."""
    names = [f"f{i}" for i in range(len(inputs))]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(batch.num_columns)]
            codes = [np.searchsorted(known, column) for known, column in zip(values, columns)]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c.astype("int32")) for c in (*codes, columns[-3])), batch.column(len(inputs)), batch.column(len(inputs) + 1)],
                [*names, "fare", "trips"])

    plain = rows.select(*(F.col(c).cast("double") for c in (*inputs, label, weight)))
    coded = plain.mapInArrow(encode, ", ".join([*(f"{n} int" for n in names), "fare double", "trips double"]))
    return coded.withColumn("draw", F.xxhash64(*names))


def _draws(rate: float) -> np.ndarray:
    """How often a row is drawn, Poisson distributed with mean ``rate``, for each of 65,536 equally likely hashes."""
    shares = np.cumsum([math.exp(-rate) * rate ** k / math.factorial(k) for k in range(20)])
    return np.searchsorted(shares, (np.arange(65_536) + 0.5) / 65_536).astype("float64")


def _level_sums(coded: DataFrame, level: int, trees: range, feature: np.ndarray, cut: np.ndarray, bins: list[int],
                salts: np.ndarray, draws: np.ndarray | None) -> DataFrame:
    """Per task and tree: trips and fares by node of ``level``, feature and code."""
    starts, width = np.cumsum([0, *bins[:-1]])[:, None], sum(bins)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, size = 2 ** level, 2 ** level * width
        total = np.zeros((len(trees), 2, size))
        for chunk in _chunks(batches):
            columns = [c.to_numpy() for c in chunk.columns]
            codes, (fare, trips, draw) = np.stack(columns[:-3]), columns[-3:]
            for at, tree in enumerate(trees):
                weight, mine, fares = trips, codes, fare
                if draws is not None:
                    mixed = (draw.view("uint64") ^ salts[tree]) * np.uint64(0x9E3779B97F4A7C15)
                    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
                    times = draws[mixed >> np.uint64(48)]
                    drawn = np.flatnonzero(times)
                    weight, mine, fares = (trips * times)[drawn], codes[:, drawn], fare[drawn]
                node = _descend(feature[tree], cut[tree], mine, level)
                open_ = np.flatnonzero(node >= first)
                if len(open_) < len(node):
                    node, weight, mine, fares = node[open_], weight[open_], mine[:, open_], fares[open_]
                place = ((node - first) * width + starts + mine).ravel()
                for k, value in enumerate((weight, weight * fares)):
                    total[at, k] += np.bincount(place, np.tile(value, len(bins)), size)
        part = TaskContext.get().partitionId()
        for at, tree in enumerate(trees):
            yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], "int32"), "part": pa.array([part], "int32"),
                                              "sums": pa.array([total[at].tobytes()], "binary")})

    return coded.mapInArrow(add, "tree int, part int, sums binary")


def _best_splits(level: int, bins: list[int], per_node: int, seed: int):
    """Function that picks the split of each node of one tree that lowers the squared error most."""
    numbers, zones = bins[:-1], bins[-1]
    # The last zone has no column of its own: its trips are those with zeros only.
    columns = len(numbers) + zones - 1
    column = np.concatenate([*(np.full(b - 1, i) for i, b in enumerate(numbers)), np.arange(len(numbers), columns)]).astype(int)
    cuts = np.concatenate([*(np.arange(b - 1) for b in numbers), np.arange(zones - 1)]).astype(int)

    def choose(parts: pd.DataFrame) -> pd.DataFrame:
        tree, first = int(parts["tree"].iloc[0]), 2 ** level
        total = np.zeros(2 * first * sum(bins))
        for sums in parts.sort_values("part")["sums"]:
            total += np.frombuffer(sums)
        total = total.reshape(2, first, -1)
        chosen = []
        for place in np.flatnonzero(total[0].any(axis=1)):
            node, starts = total[:, place], np.cumsum([0, *bins])
            whole = node[:, starts[-2]:].sum(axis=1)
            below = np.concatenate([*(np.cumsum(node[:, a:b], axis=1)[:, :-1] for a, b in zip(starts, starts[1:-1])),
                                    whole[:, None] - node[:, starts[-2]:-1]], axis=1)
            above = whole[:, None] - below
            value, found = whole[1] / whole[0], (-1, 0, 0.0, 0.0)
            seen = np.zeros(columns, bool)
            seen[np.random.default_rng([seed, tree, first + place]).choice(columns, per_node, replace=False)] = True
            fit = np.flatnonzero(seen[column] & (below[0] > 0) & (above[0] > 0))
            if len(fit):
                gain = below[1, fit] ** 2 / below[0, fit] + above[1, fit] ** 2 / above[0, fit] - whole[1] * value
                best = fit[np.argmax(gain)]
                if gain.max() > 1e-12 * whole[1] * value:
                    found = (min(column[best], len(numbers)), cuts[best], below[1, best] / below[0, best], above[1, best] / above[0, best])
            chosen.append((tree, first + place, value, *found))
        return pd.DataFrame(chosen, columns=["tree", "node", "value", "feature", "cut", "below", "above"])

    return choose


def columns_per_node(strategy: str, trees: int, columns: int) -> int:
    """Columns that a node may split on: a third in a forest, unless the strategy is 'all'."""
    return columns if strategy == "all" or strategy == "auto" and trees == 1 else math.ceil(columns / 3)


def fits(estimator) -> bool:
    """Whether :func:`fit_forest` knows all settings of ``estimator``."""
    return isinstance(estimator, RandomForestRegressor) and estimator.getFeatureSubsetStrategy() in ("auto", "all", "onethird") \
        and (estimator.getBootstrap() or estimator.getSubsamplingRate() == 1) and estimator.getMinInstancesPerNode() == 1 \
        and not estimator.getMinInfoGain() and not estimator.getMinWeightFractionPerNode()


def fit_forest(rows: DataFrame, inputs: list[str], zone: str, zones: int, label: str, weight: str,
               estimator: RandomForestRegressor) -> ZoneForestModel:
    """Fit the forest that ``estimator`` describes on ``inputs``, each with few values, and the one-hot columns of ``zone``.

    ``zone`` holds whole numbers below ``zones``. Rows are drawn for each tree by a hash of
    their features, so equal rows give an equal forest on every run.
    """
    found = rows.agg(*(F.sort_array(F.collect_set(F.col(c).cast("double"))).alias(c) for c in inputs)).first()
    values = [np.array(found[c]) for c in inputs]
    bins = [*map(len, values), zones]
    count, depth, seed = estimator.getNumTrees(), estimator.getMaxDepth(), estimator.getSeed()
    per_node = columns_per_node(estimator.getFeatureSubsetStrategy(), count, len(inputs) + zones - 1)
    salts = np.random.default_rng(seed).integers(0, 2 ** 63, count).astype("uint64")
    draws = _draws(estimator.getSubsamplingRate()) if estimator.getBootstrap() else None
    feature, cut = np.full((count, 2 ** (depth + 1)), -1, "int32"), np.zeros((count, 2 ** (depth + 1)), "int32")
    value = np.zeros(feature.shape)
    coded = _coded(rows, [*inputs, zone], label, weight, values).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for level in range(depth):
            together = max(1, SUMS_BYTES // (2 ** level * sum(bins) * 16))
            splits = []
            for start in range(0, count, together):
                sums = _level_sums(coded, level, range(start, min(start + together, count)), feature, cut, bins, salts, draws)
                splits += sums.groupBy("tree").applyInPandas(_best_splits(level, bins, per_node, seed), SPLITS).collect()
            for s in splits:
                value[s.tree, s.node] = s.value
                if s.feature >= 0:
                    feature[s.tree, s.node], cut[s.tree, s.node] = s.feature, s.cut
                    value[s.tree, 2 * s.node], value[s.tree, 2 * s.node + 1] = s.below, s.above
            if all(s.feature < 0 for s in splits):
                break
    finally:
        coded.unpersist()
    return ZoneForestModel([*inputs, zone], [_readable(*tree, values) for tree in zip(feature, cut, value)])


def _readable(feature: np.ndarray, cut: np.ndarray, value: np.ndarray, values: list[np.ndarray]) -> list[list]:
    """A tree with thresholds halfway between neighbouring values instead of their places."""
    threshold = cut.astype(float)
    for node in np.flatnonzero((feature >= 0) & (feature < len(values))):
        low, high = values[feature[node]][cut[node]:cut[node] + 2]
        middle = low + (high - low) / 2
        threshold[node] = middle if low < middle < high else low
    return [feature.tolist(), threshold.tolist(), value.tolist()]
