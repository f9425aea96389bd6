"""A random forest trained with Spark ML and evaluated as a single SQL expression."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

# Matches a split or leaf line in the model's `toDebugString`, which lists nodes in depth-first order.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\d)")

# A leaf prediction, or a split: (feature, threshold, subtree for <= threshold, subtree for > threshold).
type Tree = int | tuple[str, float, Tree, Tree]


@dataclass(frozen=True)
class Forest:
    """An ensemble of decision trees over named features, each predicting 0 or 1."""

    trees: tuple[Tree, ...]

    @classmethod
    def fit(
        cls, training_df: DataFrame, features: Sequence[str], trees: int, depth: int
    ) -> "Forest":
        """Train on rows with the numeric `features` columns and a `label` of 0 or 1."""
        assembled_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(training_df)
        classifier = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=0
        )
        nodes = _NODE_PATTERN.finditer(classifier.fit(assembled_df).toDebugString)
        return cls(tuple(_parse_tree(nodes, features) for _ in range(trees)))

    def share_of_votes(self, struct_col: str) -> str:
        """Return SQL for the fraction of trees that predict 1, reading features from the struct `struct_col`."""
        return f"({' + '.join(_tree_to_sql(tree, struct_col) for tree in self.trees)}) / {len(self.trees)}"


def _parse_tree(nodes: Iterator[re.Match], features: Sequence[str]) -> Tree:
    feature_index, threshold, prediction = next(nodes).groups()
    if prediction:
        return int(prediction)
    return (
        features[int(feature_index)],
        float(threshold),
        _parse_tree(nodes, features),
        _parse_tree(nodes, features),
    )


def _tree_to_sql(tree: Tree, struct_col: str) -> str:
    if isinstance(tree, int):
        return str(tree)
    feature, threshold, left, right = tree
    return f"if({struct_col}.{feature} <= {threshold}D, {_tree_to_sql(left, struct_col)}, {_tree_to_sql(right, struct_col)})"
