"""Gradient-boosted trees, fitted with Spark ML and scored where the data is.

The fitted trees are a few kilobytes.  They are scored either as a plain Spark
expression, so that a scan needs no model transform, or with NumPy in a task
that already holds the features as an array.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: A leaf is a number, a split is (feature, threshold, tree at most the threshold, tree above it).
Tree = float | tuple


@dataclass(frozen=True)
class BoostedTrees:
    """Weighted regression trees whose sum is half the log-odds of the positive class."""

    trees: list[tuple[float, Tree]]

    def sql(self, feature: Callable[[int], str]) -> str:
        """The probability as a Spark SQL expression; ``feature`` names a feature by its number."""
        def walk(node: Tree) -> str:
            if not isinstance(node, tuple):
                return f"{node!r}D"
            at, limit, low, high = node
            return f"IF({feature(at)} <= {limit!r}D, {walk(low)}, {walk(high)})"
        total = " + ".join(f"{weight!r}D * {walk(tree)}" for weight, tree in self.trees)
        return f"1D / (1D + exp(-2D * ({total})))"

    def probability(self, features: np.ndarray) -> np.ndarray:
        """The probability for each row of ``features``."""
        def walk(node: Tree, rows: np.ndarray, out: np.ndarray, weight: float) -> None:
            if not isinstance(node, tuple):
                out[rows] += weight * node
            elif len(rows):
                at, limit, low, high = node
                under = features[rows, at] <= limit
                walk(low, rows[under], out, weight)
                walk(high, rows[~under], out, weight)
        total = np.zeros(len(features))
        for weight, tree in self.trees:
            walk(tree, np.arange(len(features)), total, weight)
        return 1 / (1 + np.exp(-2 * total))


def _tree(lines: Iterator[str]) -> Tree:
    """Read one tree of a model's printed form."""
    line = next(lines)
    if line.startswith("Predict:"):
        return float(line.split(":")[1])
    at, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _tree(lines)
    next(lines)  # the Else line repeats the split
    return int(at), float(limit), low, _tree(lines)


def fit_boosted_trees(spark: SparkSession, features: list[list[float]], labels: list[int],
                      trees: int = 15, depth: int = 4, seed: int = 7) -> BoostedTrees:
    """Fit trees to a small labelled sample held by the caller."""
    rows = [(list(map(float, x)), float(y)) for x, y in zip(features, labels, strict=True)]
    sample = spark.createDataFrame(rows, "x array<double>, label double").coalesce(1) \
        .select(array_to_vector(F.col("x")).alias("features"), "label")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=seed).fit(sample)
    printed = iter([line.strip() for line in model.toDebugString.splitlines() if line.strip()])
    found = []
    for line in printed:
        if weight := re.match(r"Tree \d+ \(weight (\S+)\):", line):
            found.append((float(weight[1]), _tree(printed)))
    return BoostedTrees(found)
