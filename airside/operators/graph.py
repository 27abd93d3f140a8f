"""Connected components of a graph stored as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from airside.operators.joins import skew_safe_join
from airside.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a ``component``.

    The label is one of the component's nodes. Self-loops are ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration maps every node
    to the lowest-hash node among itself and its neighbours, then relabels the edges. The graph
    shrinks by a constant factor per iteration, so even a long chain needs only O(log n) iterations,
    and high-degree nodes are handled by an ordinary aggregation.
    """
    edges = materialize(edges.filter(col("a") != col("b")).select("a", "b"))
    node_mappings = []
    for seed in count():
        node_mappings.append(materialize(_find_min_neighbours(edges, seed)))
        edges = materialize(_contract_edges(edges, node_mappings[-1]))
        if edges.isEmpty():
            break

    labels = node_mappings.pop()
    for node_mapping in reversed(node_mappings):
        parent_labels = labels.select(
            col("node").alias("component"), col("component").alias("onward")
        )
        labels = skew_safe_join(node_mapping, parent_labels, ["component"]).select(
            "node", coalesce("onward", "component").alias("component")
        )
    return labels


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("node"))
        for endpoint in ("a", "b")
    ]
    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(*ranked_endpoints).alias("lower"),
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("component"))
    )


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(node_mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
    return (
        edges.filter(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
