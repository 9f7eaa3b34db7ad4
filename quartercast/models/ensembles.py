"""Convert trees to and from an MLlib model, used for scoring and persistence, via its on-disk format."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import from_json, inline, lit

from quartercast.models.boosting import variance
from quartercast.sources.files import RemovableFolder
from quartercast.workspace import shared_folder

_WEIGHTS_SCHEMA = "_1 int, _2 string, _3 double"
_NODES_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)

# (input slot, threshold, left child, right child, weighted prediction). Child IDs are -1 for a leaf.
Node = tuple[int, float | None, int, int, float]


def as_mllib_model(
    spark: SparkSession,
    trees: Sequence[np.ndarray],
    weights: Sequence[float],
    n_inputs: int,
    **params,
) -> GBTRegressionModel:
    """Build an MLlib model with the given ``params`` that predicts the weighted sum of a booster's trees."""

    def build_metadata(class_name: str, param_map: dict) -> str:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": version,
        }
        sizes = {"numFeatures": n_inputs, "numTrees": len(trees)}
        return json.dumps(
            {
                **header,
                **sizes,
                "uid": uuid.uuid4().hex,
                "paramMap": param_map,
                "defaultParamMap": {},
            }
        )

    def write_parquet(name: str, rows: list[dict], schema: str) -> None:
        row_array = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
        spark.range(1, numPartitions=1).select(inline(row_array)).write.parquet(
            f"{temp_dir.path}/{name}"
        )

    version = spark.version
    temp_dir = RemovableFolder(spark, shared_folder(spark), "trees")
    nodes = [
        {"treeID": i, "nodeData": node}
        for i, tree in enumerate(trees)
        for node in _serialise_nodes(tree)
    ]
    trees_metadata = [
        {"_1": i, "_2": build_metadata("DecisionTreeRegressionModel", {}), "_3": weight}
        for i, weight in enumerate(weights)
    ]
    try:
        write_parquet("data", nodes, _NODES_SCHEMA)
        write_parquet("treesMetadata", trees_metadata, _WEIGHTS_SCHEMA)
        temp_dir.publish(
            "metadata", build_metadata("GBTRegressionModel", params).encode()
        )
        return GBTRegressionModel.load(temp_dir.path)
    finally:
        temp_dir.remove()


def extract_tree_nodes(
    spark: SparkSession, model: GBTRegressionModel
) -> list[dict[int, Node]]:
    """Return each tree's nodes keyed by node ID. The root has ID 0."""
    temp_dir = RemovableFolder(spark, shared_folder(spark), "trees")
    try:
        model.save(temp_dir.path)
        node_rows = spark.read.parquet(f"{temp_dir.path}/data").collect()
    finally:
        temp_dir.remove()
    weights = model.treeWeights
    trees = [{} for _ in weights]
    for tree_id, node in node_rows:
        slot, thresholds, _ = node.split
        value = node.prediction * weights[tree_id]
        trees[tree_id][node.id] = (
            slot,
            thresholds[0] if thresholds else None,
            node.leftChild,
            node.rightChild,
            value,
        )
    return trees


def _serialise_nodes(tree: np.ndarray) -> Iterator[dict]:
    for node_id, (stats, left, slot, _, threshold, gain) in enumerate(tree.tolist()):
        yield {
            "id": node_id,
            "prediction": stats[1] / stats[0],
            "impurity": variance(stats),
            "impurityStats": list(stats),
            "rawCount": int(stats[0]),
            "gain": gain if left else -1.0,
            "leftChild": left or -1,
            "rightChild": left + 1 if left else -1,
            "split": {
                "featureIndex": slot if left else -1,
                "leftCategoriesOrThreshold": [threshold] if left else [],
                "numCategories": -1,
            },
        }
