"""Gradient-boosted trees for binary classification, trained and scored with DataFrame operations.

Features are small integers. For each tree level, one aggregation sums the gradients and Hessians
of the logistic loss by node, feature and value. Only that histogram is collected to the driver,
and its size is independent of the row count. The trained model compiles to one SQL expression.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, expr, posexplode

from ordermill.llm.frames import store
from ordermill.storage.scratch import scratch_scope

MAX_FEATURE_VALUE = 127


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters. A split must reduce the loss by ``min_gain``; ``l2`` regularises leaves."""

    trees: int = 8
    depth: int = 3
    learning_rate: float = 0.6
    l2: float = 1.0
    min_gain: float = 0.5


class _GradientStats(NamedTuple):
    gradient: float
    curvature: float

    def plus(self, other: _GradientStats) -> _GradientStats:
        return _GradientStats(
            self.gradient + other.gradient, self.curvature + other.curvature
        )

    def minus(self, other: _GradientStats) -> _GradientStats:
        return _GradientStats(
            self.gradient - other.gradient, self.curvature - other.curvature
        )

    def step(self, l2: float) -> float:
        return -self.gradient / (self.curvature + l2)

    def gain(self, l2: float) -> float:
        return -self.gradient * self.step(l2) / 2


class _Split(NamedTuple):
    gain: float
    feature: str
    at_most: int
    sides: tuple[_GradientStats, _GradientStats]


@dataclass
class Tree:
    """A binary decision tree. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``."""

    splits: dict[int, tuple[str, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def value_sql(self) -> str:
        """Return a SQL expression for this tree's contribution to a row's log odds."""
        return self._sql({node: f"{value!r}D" for node, value in self.values.items()})

    def leaf_sql(self) -> str:
        """Return a SQL expression for a row's leaf node id."""
        return self._sql({})

    def _sql(self, leaf_exprs: dict[int, str], node: int = 1) -> str:
        if node not in self.splits:
            return leaf_exprs.get(node, str(node))
        feature, threshold = self.splits[node]
        left = self._sql(leaf_exprs, 2 * node)
        right = self._sql(leaf_exprs, 2 * node + 1)
        return f"IF(`{feature}` <= {threshold}, {left}, {right})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose outputs sum to the log odds of the positive class."""

    trees: tuple[Tree, ...] = ()

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        label: Column,
        settings: BoostSettings = BoostSettings(),
    ) -> BoostedTrees:
        """Train on all ``examples``, pre-aggregating rows with identical features.

        Args:
            features: Non-null integer columns from 0 to ``MAX_FEATURE_VALUE``.
        """
        model = cls()
        with scratch_scope(examples.sparkSession):
            count_exprs = count("*").alias("_rows"), count_if(label).alias("_positive")
            label_counts = store(examples.groupBy(*features).agg(*count_exprs))
            for _ in range(settings.trees):
                tree = _grow_tree(label_counts, features, model.probability(), settings)
                model = cls((*model.trees, tree))
                if not tree.splits:
                    break
        return model

    def probability(self) -> Column:
        """Return the positive class probability, which is 0.5 if the training set was empty."""
        log_odds = " + ".join(["0D", *(tree.value_sql() for tree in self.trees)])
        return expr(f"1 / (1 + exp(-({log_odds})))")


def _grow_tree(
    label_counts: DataFrame,
    features: Sequence[str],
    probability: Column,
    settings: BoostSettings,
) -> Tree:
    tree, frontier = Tree(values={1: 0.0}), [1]
    for _ in range(settings.depth):
        histograms = _build_histograms(
            label_counts, features, probability, tree, frontier
        )
        frontier = []
        for node, histogram in histograms.items():
            total, split = _find_best_split(histogram, settings.l2)
            tree.values[node] = settings.learning_rate * total.step(settings.l2)
            if split is not None and split.gain >= settings.min_gain:
                tree.splits[node] = split.feature, split.at_most
                for child, stats in enumerate(split.sides, start=2 * node):
                    tree.values[child] = settings.learning_rate * stats.step(
                        settings.l2
                    )
                    frontier.append(child)
        if not frontier:
            break
    return tree


def _build_histograms(
    label_counts: DataFrame,
    features: Sequence[str],
    probability: Column,
    tree: Tree,
    nodes: list[int],
) -> dict[int, dict[str, dict[int, _GradientStats]]]:
    """Sum gradient stats by node, feature and ascending value, using decimals for determinism."""
    scored = label_counts.withColumns(
        {"_node": expr(tree.leaf_sql()), "_chance": probability}
    )
    expected_positives = col("_rows") * col("_chance")
    derivatives = scored.filter(col("_node").isin(nodes)).select(
        "_node",
        (expected_positives - col("_positive")).cast("decimal(28,9)").alias("gradient"),
        (expected_positives * (1 - col("_chance")))
        .cast("decimal(28,9)")
        .alias("curvature"),
        array(*features).alias("values"),
    )
    derivatives = derivatives.select(
        "*", posexplode("values").alias("feature", "value")
    )
    sums = derivatives.groupBy("_node", "feature", "value").sum("gradient", "curvature")
    histograms = defaultdict(lambda: defaultdict(dict))
    for node, feature, value, gradient, hessian in sorted(sums.collect()):
        histograms[node][features[feature]][value] = _GradientStats(
            float(gradient), float(hessian)
        )
    return histograms


def _find_best_split(
    histogram: dict[str, dict[int, _GradientStats]], l2: float
) -> tuple[_GradientStats, _Split | None]:
    """Return a node's total gradient stats and its highest-gain split.

    The split is None if every feature is constant in the node. Ties go to the first candidate.
    """
    splits = []
    for feature, stats_by_value in histogram.items():
        *prefix_sums, total = accumulate(stats_by_value.values(), _GradientStats.plus)
        for threshold, left in zip(stats_by_value, prefix_sums):
            right = total.minus(left)
            gain = left.gain(l2) + right.gain(l2) - total.gain(l2)
            splits.append(_Split(gain, feature, threshold, (left, right)))
    return total, max(splits, key=lambda split: split.gain, default=None)
