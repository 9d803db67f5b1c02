"""Many forests grown at once over one training sample, to compare their settings.

A search fits hundreds of forests on the same few thousand rows. The sample is cut into bins once
and sent to all tasks, and Spark spreads blocks of trees over them. A task grows its trees level by
level, all nodes together. Rows held out of the training part pass through the trees without
weight, so their predictions come with the growth and no fitted forest has to be kept.

The sample must be small: as bytes, its rows times the features that vary in it are held by every
task. ``MOST_BYTES`` guards that.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .sparse import SparseRows, entries

BINS = 32
TREES_A_BLOCK = 100
#: Trees that try every feature take long, so fewer of them go to one task.
FULL_TREES_A_BLOCK = 10
MOST_BYTES = 1 << 30


@dataclass(frozen=True)
class ForestSettings:
    """How trees grow. ``subset`` is the share of features tried at a split: 'sqrt' or 'all'."""
    trees: int
    max_depth: int = 30
    min_leaf: int = 1
    min_split: int = 2
    bootstrap: bool = True
    impurity: str = "gini"  # or 'entropy'; for 0/1 labels, 'gini' is also the variance
    subset: str = "sqrt"

    @property
    def distinct_trees(self) -> int:
        """Trees that see all rows and all features are all the same; one of them is enough."""
        return self.trees if self.bootstrap or self.subset != "all" else 1


@dataclass
class BinnedSample:
    """Training rows with every varying feature as the number of its bin."""
    bins: np.ndarray            # rows × features
    features: np.ndarray        # the features' indices
    bounds: list[np.ndarray]    # upper bounds of all bins but the last
    size: int                   # all features, with those that do not vary
    labels: np.ndarray
    folds: np.ndarray

    @cached_property
    def usual(self) -> np.ndarray:
        """The bin that most rows share, for each feature."""
        return np.array([np.bincount(column).argmax() for column in self.bins.T], np.int64)

    @cached_property
    def unusual_rows(self) -> list[np.ndarray]:
        """The rows outside the usual bin, for each feature; few if the feature is sparse."""
        return [np.flatnonzero(column != usual) for column, usual in zip(self.bins.T, self.usual)]


def binned_sample(rows: DataFrame) -> BinnedSample:
    """Collect and bin a bounded sample of (label, fold, features)."""
    table = rows.select(F.col("label").cast("double"), F.col("fold").cast("int"),
                        entries("features").alias("x"),
                        F.unwrap_udt("features")["size"].alias("size")).toArrow().combine_chunks()
    x = table["x"].combine_chunks() if isinstance(table["x"], pa.ChunkedArray) else table["x"]
    matrix = SparseRows.from_arrow(x)
    n, row_of = len(matrix), matrix.row_of
    order = np.argsort(matrix.indices, kind="stable")
    features, begins = np.unique(matrix.indices[order], return_index=True)
    if n * len(features) > MOST_BYTES:
        raise ValueError(f"{n} rows with {len(features)} features are too many for one task; "
                         "take a smaller sample or fewer features")
    bins, bounds = np.zeros((n, len(features)), np.uint8), []
    for i, at in enumerate(np.split(order, begins[1:]) if len(features) else []):
        column = np.zeros(n)
        column[row_of[at]] = matrix.values[at]
        values = np.unique(column)
        if len(values) > BINS:
            values = np.unique(np.quantile(column, np.arange(1, BINS) / BINS, method="lower"))
            bounds.append(values[values < column.max()])
        else:
            bounds.append((values[1:] + values[:-1]) / 2)
        bins[:, i] = np.searchsorted(bounds[-1], column)
    sizes = [s for s in table["size"].to_pylist() if s is not None]
    return BinnedSample(bins, features, bounds, max(sizes, default=len(features)),
                        table["label"].to_numpy(), table["fold"].to_numpy())


def _purity(weight: np.ndarray, total: np.ndarray, impurity: str) -> np.ndarray:
    """How pure a side of a split is, times its weight; only differences matter."""
    if impurity == "entropy":
        def part(x):
            return x * np.log(np.maximum(x, 1e-300))
        return part(total) + part(np.maximum(weight - total, 0)) - part(weight)
    return total * total / np.maximum(weight, 1e-300)


def _try_all_features(sample: BinnedSample, tree: np.ndarray, row: np.ndarray, node: np.ndarray,
                      weight: np.ndarray, count: np.ndarray, total: np.ndarray,
                      settings: ForestSettings) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best gain of each node over all features, with the feature and its last bin on the left.

    Only rows outside a feature's usual bin are counted; the usual bin gets the rest of the node.
    """
    k, trees = len(count), int(tree.max(initial=0)) + 1
    nodes = np.full((len(sample.bins), trees), k)  # k: not in any of these nodes
    nodes[row, tree] = node
    weights = np.zeros(nodes.shape)
    weights[row, tree] = weight
    weighted_labels = weights * sample.labels[:, None]
    whole = _purity(count, total, settings.impurity)
    best, feature, bound = np.full(k, 1e-9), np.full(k, -1), np.zeros(k, np.int64)
    for column, (usual, rows) in enumerate(zip(sample.usual, sample.unusual_rows)):
        bins = len(sample.bounds[column]) + 1
        if bins == 1:
            continue
        key = (nodes[rows] * bins + sample.bins[rows, column, None]).ravel()
        sides = []
        for values, every in ((weights, count), (weighted_labels, total)):
            sums = np.bincount(key, values[rows].ravel(), (k + 1) * bins).reshape(-1, bins)[:k]
            sums[:, usual] = every - sums.sum(axis=1)
            left = sums.cumsum(axis=1)[:, :-1]
            sides.append((left, every[:, None] - left))
        (left, right), (left_y, right_y) = sides
        gain = (_purity(left, left_y, settings.impurity)
                + _purity(right, right_y, settings.impurity) - whole[:, None])
        gain[np.minimum(left, right) < settings.min_leaf] = -np.inf
        cut = gain.argmax(axis=1)
        gain = gain[np.arange(k), cut]
        better = gain > best
        best[better], feature[better], bound[better] = gain[better], column, cut[better]
    return best, feature, bound


def grow(sample: BinnedSample, weights: np.ndarray, settings: ForestSettings,
         rng: np.random.Generator) -> tuple[np.ndarray, pd.DataFrame]:
    """Grow one tree for each row of ``weights``, which weighs the sample's rows.

    Returns the trees' predictions for all rows, and a table of their nodes: a row goes to the
    node ``right`` if its ``feature`` exceeds ``bound``, else to ``left``; leaves have neither.
    """
    trees, n = weights.shape
    width = sample.bins.shape[1]
    tried = max(1, int(sample.size ** 0.5))
    predicted = np.zeros(trees * n)
    entry = np.arange(trees * n)
    node, row, weight = np.repeat(np.arange(trees), n), np.tile(np.arange(n), trees), weights.ravel()
    ids, made, tables = np.arange(trees), trees, []
    for depth in range(settings.max_depth + 1):
        k = len(ids)
        y = sample.labels[row]
        count, total = np.bincount(node, weight, k), np.bincount(node, weight * y, k)
        squares = np.bincount(node, weight * y * y, k)
        mean = total / np.maximum(count, 1e-300)
        predicted[entry] = mean[node]
        best, feature, bound = np.full(k, 1e-9), np.full(k, -1), np.zeros(k, np.int64)
        open_ = ((count >= max(settings.min_split, 2 * settings.min_leaf))
                 & (squares - total * mean > 1e-9 * count))
        if depth < settings.max_depth and width and open_.any():
            # Only rows in nodes that may split go on; those nodes get numbers without gaps.
            going = open_[node]
            entry, row, weight, y = entry[going], row[going], weight[going], y[going]
            at = np.flatnonzero(open_)
            node = (np.cumsum(open_) - 1)[node[going]]
            seen = np.flatnonzero(weight)  # rows without weight only go along
            seen_row, seen_node, seen_weight = row[seen], node[seen], weight[seen]
            if settings.subset == "all":
                best[at], feature[at], bound[at] = _try_all_features(
                    sample, entry[seen] // n, seen_row, seen_node, seen_weight, count[at], total[at],
                    settings)
                drawn = np.empty((len(at), 0), np.int64)
            else:  # features without variation are drawn as well, but cannot split
                drawn = rng.integers(sample.size, size=(len(at), tried))
            whole = _purity(count[at], total[at], settings.impurity)
            for column in drawn.T:
                useful = column < width
                chosen = np.where(useful, column, 0)
                key = seen_node * BINS + sample.bins[seen_row, chosen[seen_node]]
                left, left_y = (np.bincount(key, w, len(at) * BINS).reshape(-1, BINS)
                                .cumsum(axis=1)[:, :-1] for w in (seen_weight, seen_weight * y[seen]))
                right, right_y = count[at][:, None] - left, total[at][:, None] - left_y
                gain = (_purity(left, left_y, settings.impurity)
                        + _purity(right, right_y, settings.impurity) - whole[:, None])
                gain[(np.minimum(left, right) < settings.min_leaf) | ~useful[:, None]] = -np.inf
                cut = gain.argmax(axis=1)
                gain = gain[np.arange(len(at)), cut]
                better = gain > best[at]
                best[at[better]], feature[at[better]] = gain[better], chosen[better]
                bound[at[better]] = cut[better]
            node = at[node]
        split = np.flatnonzero(feature >= 0)
        children = np.full((k, 2), -1)
        children[split] = made + np.arange(2 * len(split)).reshape(-1, 2)
        made += 2 * len(split)
        tables.append(pd.DataFrame({
            "node": ids, "feature": np.where(feature >= 0, sample.features[feature] if width else -1, -1),
            "bound": [sample.bounds[f][b] if f >= 0 else 0.0 for f, b in zip(feature, bound)],
            "left": children[:, 0], "right": children[:, 1], "value": mean}))
        if not len(split):
            break
        going = feature[node] >= 0
        entry, row, weight, node = entry[going], row[going], weight[going], node[going]
        place = np.zeros(k, np.int64)
        place[split] = np.arange(len(split))
        node = 2 * place[node] + (sample.bins[row, feature[node]] > bound[node])
        ids = children[split].ravel()
    return predicted.reshape(trees, n), pd.concat(tables, ignore_index=True)


def _weights(sample: BinnedSample, train: np.ndarray, trees: int, settings: ForestSettings,
             rng: np.random.Generator) -> np.ndarray:
    """How often each tree sees each row; rows outside the training part are never seen."""
    weights = np.tile(train.astype(float), (trees, 1))
    if settings.bootstrap:
        size = int(train.sum())
        weights[:, train] = rng.multinomial(size, np.full(size, 1 / max(size, 1)), size=trees)
    return weights


def held_out_predictions(sample: BinnedSample, candidates: list[ForestSettings], spark,
                         seed: int) -> DataFrame:
    """(candidate, fold, place, label, prediction): each row by forests that did not see its fold."""
    blocks = [(c, int(fold), first, min(TREES_A_BLOCK, s.distinct_trees - first))
              for c, s in enumerate(candidates) for fold in np.unique(sample.folds)
              for first in range(0, s.distinct_trees, TREES_A_BLOCK)]
    shared = spark.sparkContext.broadcast(sample)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data = shared.value
        for candidate, fold, first, trees in (r for b in batches for r in b.itertuples(index=False)):
            settings = candidates[candidate]
            rng = np.random.default_rng([seed, candidate, fold, first])
            out = data.folds == fold
            found, _ = grow(data, _weights(data, ~out, trees, settings, rng), settings, rng)
            yield pd.DataFrame({"candidate": candidate, "fold": fold, "place": np.flatnonzero(out),
                                "label": data.labels[out], "total": found[:, out].sum(axis=0),
                                "trees": trees})

    work = spark.createDataFrame(blocks, "candidate int, fold int, first int, trees int")
    parts = work.repartition(max(1, len(blocks) // 2)).mapInPandas(
        run, "candidate int, fold int, place int, label double, total double, trees int")
    return (parts.groupBy("candidate", "fold", "place")
            .agg(F.first("label").alias("label"), (F.sum("total") / F.sum("trees")).alias("prediction")))


def fit_forest(sample: BinnedSample, settings: ForestSettings, spark, seed: int) -> DataFrame:
    """The nodes of a forest grown on the whole sample, one row each; ``block`` tells apart the
    parts in which nodes were numbered, and each block's first ``trees`` nodes are roots."""
    size = FULL_TREES_A_BLOCK if settings.subset == "all" else TREES_A_BLOCK
    blocks = [(first, min(size, settings.distinct_trees - first))
              for first in range(0, settings.distinct_trees, size)]
    shared = spark.sparkContext.broadcast(sample)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        data = shared.value
        for first, trees in (r for b in batches for r in b.itertuples(index=False)):
            rng = np.random.default_rng([seed, first])
            everything = np.ones(len(data.labels), bool)
            _, nodes = grow(data, _weights(data, everything, trees, settings, rng), settings, rng)
            yield nodes.assign(block=first, trees=trees)

    return (spark.createDataFrame(blocks, "first int, trees int").repartition(len(blocks))
            .mapInPandas(run, "block int, trees int, node int, feature int, bound double, "
                              "left int, right int, value double"))


def score_forest(df: DataFrame, nodes: DataFrame, name: str = "prediction") -> DataFrame:
    """Add the mean prediction of all trees of a fitted forest to rows with ``features``.

    The forest is as large as its settings and its sample allow, and is sent to every task.
    """
    forest = [part.sort_values("node") for _, part in nodes.toPandas().groupby("block")]
    used = np.unique(np.concatenate([p["feature"].to_numpy() for p in forest]))
    used = used[used >= 0]
    blocks = [(int(p["trees"].iloc[0]), np.searchsorted(used, p["feature"]), p["bound"].to_numpy(),
               p[["left", "right"]].to_numpy(), p["value"].to_numpy()) for p in forest]
    shared = df.sparkSession.sparkContext.broadcast((used, blocks))

    @F.pandas_udf("double")
    def predict(x: pd.DataFrame) -> pd.Series:
        used, blocks = shared.value
        out = []
        for indices, values in zip(x["indices"], x["values"]):
            row = SparseRows(np.array([0, len(values)]), np.asarray(indices), np.asarray(values))
            dense, total, count = np.append(row.columns(used)[0], 0.0), 0.0, 0
            for trees, feature, bound, children, value in blocks:
                at = np.arange(trees)
                while (inner := children[at, 0] >= 0).any():
                    right = dense[np.minimum(feature[at], len(used))] > bound[at]
                    at = np.where(inner, children[at, right.astype(int)], at)
                total, count = total + value[at].sum(), count + trees
            out.append(total / count)
        return pd.Series(out, dtype=float)

    return df.withColumn(name, predict(entries("features")))
