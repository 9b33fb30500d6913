"""A random forest trained with Spark ML and evaluated as a column expression, so it can score array elements."""

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.expressions import let

# Bootstrap sampling depends on partitioning and row order, so both are fixed for reproducibility.
TRAINING_PARTITIONS = 8

NODES_TYPE = "array<struct<feature: int, threshold: double, left: int, right: int, share: double>>"


@dataclass(frozen=True)
class Forest:
    """A forest flattened into one node list. Leaves point to themselves and store the positive rate as ``share``."""

    nodes: list[dict]
    roots: list[int]
    depth: int

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for a feature array: the mean leaf ``share`` across all trees."""

        def predict(nodes: Column, values: Column) -> Column:
            def descend(node_idx: Column, _level: Column) -> Column:
                node = nodes[node_idx]
                return F.when(
                    values[node["feature"]] <= node["threshold"], node["left"]
                ).otherwise(node["right"])

            def add_tree_score(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + nodes[
                        F.aggregate(F.array_repeat(F.lit(0), self.depth), root, descend)
                    ]["share"]
                )

            roots = F.from_json(F.lit(json.dumps(self.roots)), "array<int>")
            return F.aggregate(roots, F.lit(0.0), add_tree_score) / len(self.roots)

        node_array = F.from_json(F.lit(json.dumps(self.nodes)), NODES_TYPE)
        return let(
            node_array,
            lambda nodes: let(features, lambda values: predict(nodes, values)),
        )


def fit_forest(
    training_df: DataFrame, path: str, trees: int, depth: int, seed: int
) -> Forest:
    """Fit on a ``features`` array and boolean ``label``. Save the Spark ML model to ``path``, which must not exist."""
    sorted_df = training_df.repartition(
        TRAINING_PARTITIONS, "features"
    ).sortWithinPartitions("features", "label")
    vector_df = sorted_df.select(
        array_to_vector("features").alias("features"), F.col("label").cast("double")
    )
    RandomForestClassifier(
        numTrees=trees, maxDepth=depth, minInstancesPerNode=2, seed=seed
    ).fit(vector_df).save(path)
    return load_forest(training_df.sparkSession, path)


def load_forest(spark: SparkSession, path: str) -> Forest:
    """Load a saved Spark ML random forest with two classes and continuous features."""
    node_rows = sorted(
        spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    )
    nodes, roots, depths = [], [], {}
    for node_idx, row in enumerate(node_rows):
        if row.id == 0:
            roots.append(node_idx)
            depths[node_idx] = 0
        if row.leftChild < 0:
            positive_rate = sum(row.impurityStats[1:]) / (sum(row.impurityStats) or 1)
            nodes.append(
                {
                    "feature": 0,
                    "left": node_idx,
                    "right": node_idx,
                    "share": positive_rate,
                }
            )
        else:
            left = roots[-1] + row.leftChild
            right = roots[-1] + row.rightChild
            split = row["split"]
            threshold = split.leftCategoriesOrThreshold[0]
            nodes.append(
                {
                    "feature": split.featureIndex,
                    "threshold": threshold,
                    "left": left,
                    "right": right,
                }
            )
            depths[left] = depths[right] = depths[node_idx] + 1
    return Forest(nodes, roots, max(depths.values()))
