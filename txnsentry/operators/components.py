"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, 2020).

Each node selects a leader from itself and its neighbours, and the graph is replaced by the edges between leaders.
With randomized leader selection, the graph shrinks by a constant factor per iteration regardless of its diameter.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, xxhash64

from txnsentry.kernels.linking import merge_labels
from txnsentry.operators.groups import GroupFacts
from txnsentry.workspace import materialize

# Once at most this many edges remain, a single task labels the contracted graph.
MAX_EDGES_PER_TASK = 500_000


def connected_components(
    links: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in a (``node``, ``other``) edge list with its ``component``, the minimum node id in it."""
    # Edges usually form stars around their minimum node, so choosing it as the first leader collapses them in one pass.
    leaders, links = _contract_graph(materialize(links), F.min("other"))
    contractions = [leaders]
    while links.count() > max_edges_per_task:
        random_priority = struct(xxhash64(lit(len(contractions)), "other"), "other")
        leaders, links = _contract_graph(links, F.min(random_priority)["other"])
        contractions.append(leaders)

    labels = links.groupBy().applyInArrow(
        _label_components_locally, "node bigint, component bigint"
    )
    for leaders in reversed(contractions):
        labelled = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = materialize(
            labelled.selectExpr("node", "coalesce(component, leader) AS component")
        )
    if len(contractions) == 1:
        return labels
    component_stats = labels.groupBy("component").agg(
        F.min("node").alias("least"), count("*").alias("size")
    )
    return (
        GroupFacts.of(component_stats, "component", "size")
        .attach(labels)
        .selectExpr("node", "least AS component")
    )


def _contract_graph(
    links: DataFrame, leader_agg: Column
) -> tuple[DataFrame, DataFrame]:
    """Return each node's leader and the distinct edges between different leaders.

    Both sides of the joins are materialized so adaptive execution can split partitions skewed by high-degree nodes.
    """
    endpoints = links.selectExpr(
        "explode(array(node, other)) AS one", "array(node, other) AS both"
    )
    leader_candidates = endpoints.selectExpr("one AS node", "explode(both) AS other")
    leaders = materialize(
        leader_candidates.groupBy("node").agg(leader_agg.alias("leader"))
    )
    source_relabelled = links.join(leaders, "node").selectExpr(
        "other AS node", "leader AS other"
    )
    relabelled = source_relabelled.join(leaders, "node").filter("leader != other")
    contracted_edges = relabelled.selectExpr(
        "least(leader, other) AS node", "greatest(leader, other) AS other"
    )
    return leaders, materialize(contracted_edges.distinct())


def _label_components_locally(links: pa.Table) -> pa.Table:
    nodes, endpoint_indices = np.unique(
        np.concatenate([links["node"], links["other"]]), return_inverse=True
    )
    labels = merge_labels(np.arange(len(nodes)), *np.split(endpoint_indices, 2))
    return pa.table({"node": nodes, "component": nodes[labels]})
