"""Vectorized batch inference for large MLlib random forests.

MLlib's ``transform`` gives every task a copy of the forest, with several objects per node, and traverses all trees
row by row, causing frequent CPU cache misses. This module broadcasts the splits as arrays, once per executor. Leaf
probabilities come from MLlib and are summed in tree order, so the results match MLlib's exactly.
"""

import re
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from txnsentry.kernels.blocks import as_list_array, as_matrix
from txnsentry.kernels.voting_trees import FlatTree, predict_probabilities
from txnsentry.schema import FRAUD, VECTOR
from txnsentry.session import run_concurrently

PROBABILITIES = "_probabilities"

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: ")


def with_probabilities(
    df: DataFrame,
    model: DecisionTreeClassificationModel | RandomForestClassificationModel,
    features: Column,
) -> DataFrame:
    """Score the ``features`` array with an MLlib model and add the class probabilities as an array column."""
    column_params = {
        "featuresCol": "_input",
        "probabilityCol": "_output",
        "rawPredictionCol": "",
        "predictionCol": "",
    }
    input_df = df.withColumn("_input", array_to_vector(features))
    scored_df = model.transform(
        input_df, {model.getParam(param): name for param, name in column_params.items()}
    )
    return scored_df.withColumn(PROBABILITIES, vector_to_array(col("_output"))).drop(
        "_input", "_output"
    )


def make_block_scorer(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Callable[[Column], Column]:
    """Broadcast the forest and return an Arrow UDF that maps a feature array to its fraud probability."""
    flattened_trees = run_concurrently(
        spark, [partial(_flatten_tree, spark, tree) for tree in model.trees]
    )
    broadcast_forest = spark.sparkContext.broadcast(tuple(zip(*flattened_trees)))

    @arrow_udf("double")
    def fraud_probability(vectors: pa.Array) -> pa.Array:
        return pa.array(
            predict_probabilities(*broadcast_forest.value, as_matrix(vectors))[:, FRAUD]
        )

    return fraud_probability


def _flatten_tree(
    spark: SparkSession, model: DecisionTreeClassificationModel
) -> tuple[FlatTree, np.ndarray]:
    """Parse a tree's splits from its debug string and get its class probabilities by scoring one point per leaf."""
    nodes = [
        (int(feature), float(threshold)) if feature else None
        for feature, threshold in _NODE_PATTERN.findall(model.toDebugString)
    ]
    if len(nodes) != model.numNodes:
        raise ValueError(
            f"only {len(nodes)} of a tree's {model.numNodes} nodes are leaves or splits of a number"
        )
    tree = FlatTree.of(nodes)
    leaf_ids, points = tree.point_per_leaf(model.numFeatures)
    leaf_samples = pa.table(
        {
            "leaf": leaf_ids,
            VECTOR: as_list_array(
                points.ravel(), np.full(len(points), points.shape[1])
            ),
        }
    )
    predictions = (
        with_probabilities(spark.createDataFrame(leaf_samples), model, col(VECTOR))
        .drop(VECTOR)
        .coalesce(1)
        .toArrow()
    )
    leaf_probabilities = np.zeros((len(nodes), model.numClasses))
    leaf_probabilities[predictions["leaf"].to_numpy()] = as_matrix(
        predictions[PROBABILITIES]
    )
    return tree, leaf_probabilities
