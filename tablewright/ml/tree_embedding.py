"""Sparse embedding of numeric rows, using the leaf indices of totally random trees.

Nearby rows share many leaves, so a linear model on the embedding can learn non-linear decision
boundaries. Fitting is unsupervised (Geurts, Ernst and Wehenkel, "Extremely Randomized Trees", 2006).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import literal_array, evaluate_once, quoted
from tablewright.ml.preparation import SEED
from tablewright.workspace import materialize


@dataclass(frozen=True)
class TreeEmbedding:
    """An ensemble of complete binary trees.

    ``inputs`` (split feature indices) and ``thresholds`` have one row per tree. The root is node 1,
    and the children of node ``n`` are ``2n`` and ``2n + 1``.
    """

    columns: Sequence[str]
    depth: int
    inputs: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        num_trees: int = 10,
        depth: int = 5,
        seed: int = SEED,
    ) -> TreeEmbedding:
        """Split each node on a random column, at a uniform random point of its range in that node.

        The columns must have no missing values. Runs one aggregation per level, across all trees.
        """
        rng = np.random.default_rng(seed)
        shape = (num_trees, 2**depth)
        split_features = rng.integers(len(columns), size=shape)
        fractions = rng.random(shape)
        model = cls(list(columns), depth, split_features, np.zeros(shape))
        vectors = materialize(df.select(model._vector().alias("vector")))
        assignments = vectors.withColumn("tree", F.explode(model._trees())).withColumn(
            "node", F.lit(1)
        )
        node_cols = F.col("vector"), F.col("tree"), F.col("node")
        for _ in range(depth):
            value = model._split_value(*node_cols)
            node_ranges = assignments.groupBy("tree", "node").agg(
                F.min(value), F.max(value)
            )
            for tree, node, low, high in node_ranges.collect():
                model.thresholds[tree, node] = low + fractions[tree, node] * (
                    high - low
                )
            assignments = assignments.withColumn("node", model._child(*node_cols))
        return model

    @property
    def dimensions(self) -> int:
        """The embedding size, which is the total number of leaves across all trees."""
        return self.inputs.size

    def transform(self, df: DataFrame, name: str = "leaves") -> DataFrame:
        """Add the ascending indices, one per tree, at which the row's embedding is 1."""
        num_leaves = 2**self.depth

        def leaf_index(tree: Column) -> Column:
            levels = F.array_repeat(F.lit(0), self.depth)
            vector = F.col("_vector")
            leaf = F.aggregate(
                levels, F.lit(1), lambda node, _: self._child(vector, tree, node)
            )
            return tree * num_leaves + (leaf - num_leaves)

        vectors = df.withColumn("_vector", evaluate_once(self._vector()))
        return vectors.withColumn(name, F.transform(self._trees(), leaf_index)).drop(
            "_vector"
        )

    def _vector(self) -> Column:
        return F.array(*map(quoted, self.columns)).cast("array<double>")

    def _trees(self) -> Column:
        return literal_array(range(len(self.inputs)), "int")

    def _split_value(self, vector: Column, tree: Column, node: Column) -> Column:
        return vector[literal_array(self.inputs.tolist(), "array<int>")[tree][node]]

    def _child(self, vector: Column, tree: Column, node: Column) -> Column:
        threshold = literal_array(self.thresholds.tolist(), "array<double>")[tree][node]
        return 2 * node + (self._split_value(vector, tree, node) > threshold).cast(
            "int"
        )
