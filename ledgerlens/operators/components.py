"""Connected components of a graph represented as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.graph import merge_components
from ledgerlens.operators.skew import lookup, get_max_rows_in_memory
from ledgerlens.storage import checkpoint, checkpoint_and_count


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the lowest hash among it and its neighbours."""
    first, second = F.col("first"), F.col("second")
    first_if_lower = F.when(
        F.xxhash64(first, F.lit(seed)) < F.xxhash64(second, F.lit(seed)), first
    )
    return (
        edges.select(
            F.explode(F.array(first, second)).alias("node"),
            first_if_lower.otherwise(second).alias("choice"),
        )
        .groupBy("node")
        .agg(F.min_by("choice", F.xxhash64("choice", F.lit(seed))).alias("component"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, then drop self-loops and duplicate edges."""
    joined = edges
    for endpoint, other_endpoint in ("first", "second"), ("second", "first"):
        mapping = leaders.toDF(endpoint, f"new_{endpoint}")
        joined = lookup(
            joined, mapping, [endpoint], spread=[other_endpoint], sample_from=edges
        )
    return (
        joined.where("new_first != new_second")
        .select(
            F.least("new_first", "new_second").alias("first"),
            F.greatest("new_first", "new_second").alias("second"),
        )
        .distinct()
    )


def _label_components_in_memory(edges: DataFrame) -> DataFrame:
    """Label components in a single task. The caller must ensure that the edges fit in memory."""

    def label_nodes(table: pa.Table) -> pa.Table:
        endpoints = np.stack([table["first"].to_numpy(), table["second"].to_numpy()])
        nodes, endpoints = np.unique(endpoints, return_inverse=True)
        roots = merge_components(np.arange(len(nodes)), *endpoints)
        return pa.table({"node": nodes, "component": nodes[roots]})

    return edges.groupBy(F.lit(True)).applyInArrow(
        label_nodes, "node long, component long"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(first, second)`` to the lowest node of its ``component``.

    Follows Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020):
    each pass of randomized contraction shrinks any graph by a constant factor, so even a long
    chain needs only logarithmically many passes. Once the remaining edges fit in memory, they
    are labelled in a single step. Self-loops are ignored.
    """
    limit = get_max_rows_in_memory(edges.sparkSession)
    edges, num_edges = checkpoint_and_count(
        edges.select("first", "second").where("first != second")
    )
    leaders_by_pass = []
    while num_edges > limit:
        leaders_by_pass.append(
            checkpoint(_choose_leaders(edges, seed=len(leaders_by_pass)))
        )
        edges, num_edges = checkpoint_and_count(
            _contract_edges(edges, leaders_by_pass[-1])
        )

    labels = _label_components_in_memory(edges)
    if not leaders_by_pass:
        return labels
    for leaders in reversed(leaders_by_pass):
        leader_labels = labels.toDF("component", "later")
        labels = lookup(
            leaders, leader_labels, ["component"], "left", spread=["node"]
        ).select("node", F.coalesce("later", "component").alias("component"))
    labels = checkpoint(labels)
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    return lookup(labels, min_nodes, ["component"], spread=["node"]).select(
        "node", F.col("lowest").alias("component")
    )
