"""Exact connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration merges every node into its lowest-hash neighbour. This removes a constant fraction
of the nodes regardless of topology, so even a long chain converges in O(log n) iterations.
Every iteration is staged to truncate the lineage and tolerate executor loss.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, when, xxhash64

from vitrine.operators.joins import lookup_join
from vitrine.scratch import stage


def group_by_shared_keys(node_keys: DataFrame) -> DataFrame:
    """Group nodes that share a key, directly or transitively.

    `node_keys` has a bigint `node` and a `key`, and is read more than once. Each node is linked
    only to the minimum node for its key, so the edge count is linear rather than quadratic.
    Returns `node` and `component` (the group's minimum node id), omitting isolated nodes.
    """
    shared_keys = (
        node_keys.groupBy("key")
        .agg(F.min("node").alias("other"), F.max("node").alias("highest"))
        .filter("other < highest")
    )
    edges = lookup_join(node_keys, shared_keys, ["key"], "inner", spread_by=["node"])
    return connected_components(edges.select("node", "other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node with the minimum node id in its connected component.

    `edges` has the bigint columns `node` and `other`. Self-loops are ignored.
    """
    contractions = []
    edges = _stage_simple_graph(edges)
    while not edges.isEmpty():
        representatives = stage(
            _choose_representatives(edges, ranking=len(contractions) // 2)
        )
        edges = _stage_simple_graph(_contract_edges(edges, representatives))
        contractions.append(representatives)
    if not contractions:
        return edges.withColumnRenamed("other", "component")
    labels = contractions.pop().selectExpr("node", "leader AS component")
    for representatives in reversed(contractions):
        labels = stage(_propagate_labels(representatives, labels))
    return stage(_label_by_lowest_node(labels))


def _stage_simple_graph(edges: DataFrame) -> DataFrame:
    canonical = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return stage(canonical.filter("node != other").distinct())


def _choose_representatives(edges: DataFrame, ranking: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    Two iterations with the same ranking contract a star of any size. Ranking 0 orders by node id,
    which contracts the star around a key's minimum node in a single iteration.
    """

    def rank(node_col: str) -> Column:
        return xxhash64(lit(ranking), node_col) if ranking else col(node_col)

    min_endpoint = when(rank("node") < rank("other"), col("node")).otherwise(
        col("other")
    )
    endpoints = explode(array("node", "other"))
    candidates = edges.select(min_endpoint.alias("offer"), endpoints.alias("node"))
    return candidates.groupBy("node").agg(
        min_by("offer", rank("offer")).alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their representatives.

    Both inputs are staged, so AQE can split the skewed partitions of high-degree nodes.
    """

    def relabel_and_swap(df: DataFrame) -> DataFrame:
        return df.join(representatives, "node").selectExpr(
            "other AS node", "leader AS other"
        )

    return relabel_and_swap(relabel_and_swap(edges))


def _propagate_labels(representatives: DataFrame, labels: DataFrame) -> DataFrame:
    """Assign each node its representative's label. An unlabelled one is its component's root."""
    representative_labels = labels.withColumnRenamed("node", "leader")
    joined = lookup_join(
        representatives, representative_labels, ["leader"], "left", spread_by=["node"]
    )
    return joined.selectExpr("node", "coalesce(component, leader) AS component")


def _label_by_lowest_node(labels: DataFrame) -> DataFrame:
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    joined = lookup_join(labels, min_nodes, ["component"], "inner", spread_by=["node"])
    return joined.selectExpr("node", "lowest AS component")
