"""Sparse multinomial logistic regression trained with follow-the-regularised-leader (FTRL).

The update is FTRL-Proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013).
In each epoch, every shard of examples is trained in a separate task starting from the shared state,
and the per-shard state deltas are averaged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from ordermill.llm.arrays import SparseRows, parent_indices
from ordermill.llm.calibration import softmax


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer and its hyperparameters.

    Attributes:
        alpha, beta: A weight's learning rate is ``alpha / (beta + norm of its past gradients)``.
        l1, l2: Elastic-net penalties. ``l1`` keeps weights with insufficient evidence at zero.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3
    batch_size: int = 8
    shard_size: int = 1000

    def fit(self, examples: DataFrame, classes: int, width: int) -> np.ndarray:
        """Train the model and return a weight matrix of shape ``(classes, width)``.

        Args:
            examples: A materialized DataFrame with a sparse ``vector``, per-class ``target``
                probabilities, and a ``draw`` hash that sets the shard and the order within it.
        """
        n_shards = math.ceil(examples.count() / self.shard_size)
        state = np.zeros((2, classes, width))
        for _ in range(self.epochs if n_shards else 0):
            state = state + self._summed_changes(examples, n_shards, state) / n_shards
        return self._weights(*state)

    def _summed_changes(
        self, examples: DataFrame, n_shards: int, state: np.ndarray
    ) -> np.ndarray:
        def train_shard(shard: pa.Table) -> pa.Table:
            delta = (self._learn(state, shard.sort_by("draw")) - state).ravel()
            indices = np.flatnonzero(delta)
            return pa.table({"cell": indices, "change": delta[indices]})

        by_shard = examples.withColumn("shard", pmod("draw", lit(n_shards))).groupBy(
            "shard"
        )
        deltas = by_shard.applyInArrow(train_shard, "cell long, change double")
        indices, sums = deltas.groupBy("cell").sum("change").toArrow().columns
        return np.bincount(indices.to_numpy(), sums.to_numpy(), state.size).reshape(
            state.shape
        )

    def _learn(self, state: np.ndarray, shard: pa.Table) -> np.ndarray:
        vectors = SparseRows.from_arrow(shard["vector"])
        targets = shard["target"].to_pylist()
        state = state.copy()
        linear_acc, squared_acc = state
        for start in range(0, len(vectors), self.batch_size):
            rows = slice(start, start + self.batch_size)
            batch = vectors[rows]
            active_features, columns = np.unique(batch.columns, return_inverse=True)
            inputs = np.zeros((len(batch), len(active_features)))
            np.add.at(inputs, (parent_indices(batch.lengths), columns), batch.values)

            old_squared = squared_acc[:, active_features]
            weights = self._weights(linear_acc[:, active_features], old_squared)
            gradient = (softmax(inputs @ weights.T) - targets[rows]).T @ inputs
            squared_acc[:, active_features] = new_squared = old_squared + gradient**2
            linear_acc[:, active_features] += (
                gradient
                - (np.sqrt(new_squared) - np.sqrt(old_squared)) / self.alpha * weights
            )
        return state

    def _weights(self, linear_acc: np.ndarray, squared_acc: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(linear_acc) * np.maximum(
            np.abs(linear_acc) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_acc)) / self.alpha + self.l2
        )
