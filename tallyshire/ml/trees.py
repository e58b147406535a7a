"""Load saved MLlib trees into flat arrays for scoring.

An MLlib model uses several JVM objects per node, and loading or applying it copies all of them.
A forest has millions of nodes, and this representation needs only 18 bytes for each.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from tallyshire.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# "value" is a split's threshold or a leaf's prediction. A leaf's children both point to itself.
_NODE_DTYPE = np.dtype(
    [("feature", "i2"), ("left", "i4"), ("right", "i4"), ("value", "f8")]
)


def read_trees(
    spark: SparkSession, model_dir: str, num_features: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Read a saved model and return each tree's nodes and impurity reduction per feature."""
    model_df = spark.read.parquet(f"{model_dir}/data")
    columns = (
        ("treeID", "nodeData.*")
        if "treeID" in model_df.columns
        else ("0 AS treeID", "*")
    )
    nodes_df = model_df.selectExpr(*columns).selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0) AS feature",
        "if(leftChild < 0, id, leftChild) AS left",
        "if(leftChild < 0, id, rightChild) AS right",
        "if(leftChild < 0, prediction, split.leftCategoriesOrThreshold[0]) AS value",
        "if(leftChild < 0, 0, gain * impurityStats[0]) AS gain",
    )
    trees, gains = [], []
    for _, tree in nodes_df.toArrow().to_pandas().sort_values("id").groupby("treeID"):
        trees.append(
            np.rec.fromarrays([tree[name] for name in _NODE_DTYPE.names], _NODE_DTYPE)
        )
        gains.append(np.bincount(tree["feature"], tree["gain"], num_features))
    return trees, np.array(gains)


def predict_tree(tree: np.ndarray, rows: pa.ListArray) -> np.ndarray:
    """Return the tree's prediction for each feature vector in ``rows``."""
    flat_rows = rows.values.to_numpy()
    offsets = rows.offsets.to_numpy()[:-1].astype(np.intp)
    feature = tree["feature"].astype(np.intp)
    value = tree["value"].copy()
    children = np.column_stack([tree["left"], tree["right"]]).astype(np.intp)
    nodes = np.zeros(len(rows), np.intp)
    while True:
        values = value.take(nodes)
        next_nodes = children.take(
            2 * nodes + (flat_rows.take(offsets + feature.take(nodes)) > values)
        )
        if np.array_equal(next_nodes, nodes):
            return values
        nodes = next_nodes
