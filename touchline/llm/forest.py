"""Random forest training with MLlib, and NumPy inference that can run in any Python task."""

from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from touchline.runtime import resolve_output_folder


def train_forest(
    examples: DataFrame, trees: int, depth: int, seed: int
) -> RandomForestClassificationModel:
    """Train a random forest on a `features` column (array of doubles) and a boolean `label` column."""
    label = (
        col("label")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )
    training_df = examples.select(
        array_to_vector(col("features")).alias("features"), label
    )
    classifier = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, seed=seed, maxMemoryInMB=32
    )
    return classifier.setFeatureSubsetStrategy("onethird").fit(training_df)


class Forest(NamedTuple):
    """A random forest stored as flat node arrays. A leaf's child pointers refer to the leaf itself.

    Running inference in the task that reads the texts avoids a shuffle to join them with their findings.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    positive_share: np.ndarray

    @classmethod
    def of(
        cls, spark: SparkSession, model: RandomForestClassificationModel
    ) -> "Forest":
        """Convert an MLlib model by saving it and reading back its node table."""
        model_dir = resolve_output_folder(spark, "forest")
        model.write().save(model_dir)
        nodes = spark.read.parquet(f"{model_dir}/data").selectExpr(
            "treeID AS tree",
            "nodeData.id AS node",
            "greatest(nodeData.split.featureIndex, 0) AS feature",
            "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0) AS threshold",
            "IF(nodeData.leftChild < 0, nodeData.id, nodeData.leftChild) AS left",
            "IF(nodeData.leftChild < 0, nodeData.id, nodeData.rightChild) AS right",
            "nodeData.impurityStats[1] / (nodeData.impurityStats[0] + nodeData.impurityStats[1]) AS share",
        )
        nodes = nodes.toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])
        tree, node, feature, threshold, left, right, positive_share = (
            column.to_numpy() for column in nodes.columns
        )
        roots = np.flatnonzero(node == 0)
        return cls(
            roots,
            feature,
            threshold,
            roots[tree] + left,
            roots[tree] + right,
            positive_share,
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of `features`, averaged over all trees."""
        rows = np.arange(len(features))[:, None]
        node = np.tile(self.roots, (len(features), 1))
        while (self.left[node] != node).any():
            node = np.where(
                features[rows, self.feature[node]] <= self.threshold[node],
                self.left[node],
                self.right[node],
            )
        return self.positive_share[node].mean(axis=1)
