"""Binary classification tree (Spark ML) and a table of its split structure."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NODE_SCHEMA = (
    "node_id int, depth int, parent_id int, is_leaf boolean, feature_index int, feature string, "
    "threshold double, left_id int, right_id int, prediction double, impurity double, gain double"
)


def fit_tree(
    df: DataFrame,
    features: str = "features",
    label: str = "label",
    max_depth: int = 5,
    max_bins: int = 32,
    impurity: str = "entropy",
    seed: int = 42,
) -> DecisionTreeClassificationModel:
    data = df.select(array_to_vector(features).alias("features"), F.col(label).cast("double").alias("label"))
    return DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, impurity=impurity, seed=seed).fit(data)


def predict_tree(model: DecisionTreeClassificationModel, df: DataFrame, features: str = "features") -> DataFrame:
    """Adds ``prediction`` (0/1) to ``df``."""
    vec = df.withColumn("_vec", array_to_vector(features))
    model = model.copy()
    model.setFeaturesCol("_vec").setPredictionCol("prediction")
    model.setRawPredictionCol("_raw").setProbabilityCol("_prob")
    return model.transform(vec).drop("_vec", "_raw", "_prob")


def tree_nodes(spark: SparkSession, model: DecisionTreeClassificationModel, names: list[str] | None = None) -> DataFrame:
    """Pre-order list of nodes with split feature, threshold and children."""
    rows: list[tuple] = []

    def visit(node, depth, parent):
        node_id = len(rows)
        rows.append(None)
        is_leaf = node.getClass().getSimpleName() == "LeafNode"
        if is_leaf:
            rows[node_id] = (node_id, depth, parent, True, None, None, None, None, None, float(node.prediction()), float(node.impurity()), None)
            return node_id
        split = node.split()
        feat = int(split.featureIndex())
        thr = float(split.threshold()) if split.getClass().getSimpleName() == "ContinuousSplit" else None
        left = visit(node.leftChild(), depth + 1, node_id)
        right = visit(node.rightChild(), depth + 1, node_id)
        name = names[feat] if names and feat < len(names) else None
        rows[node_id] = (node_id, depth, parent, False, feat, name, thr, left, right, float(node.prediction()), float(node.impurity()), float(node.gain()))
        return node_id

    visit(model._java_obj.rootNode(), 0, None)
    return spark.createDataFrame(rows, NODE_SCHEMA)
