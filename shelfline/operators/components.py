"""Connected components by iterative graph contraction.

The method is that of Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
Contractions" (2018). Each iteration merges every node into the node of lowest random priority within two
hops. A star collapses in one iteration and a chain in logarithmically many, each on a smaller graph than
the last. Once few enough edges remain, a single task resolves them with union-find.
"""

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from shelfline.operators.frames import union_all
from shelfline.operators.joins import aggregate_by_key
from shelfline.workspace import checkpoint

# Pickle the union-find UDF by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNION_FIND_MAX_EDGES = 250_000


def connected_components(
    edges: DataFrame, union_find_max_edges: int = UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Find the connected components of a graph with edges ``(a, b)`` between bigint node IDs.

    Returns each ``node`` that has an edge to another node, with ``component``, the lowest node ID in its
    component, and ``component_size``.
    """
    contractions = []
    edges = _normalize_edges(edges)
    while edges.count() > union_find_max_edges:
        contraction = checkpoint(_merge_nearby(edges, seed=len(contractions)))
        contractions.append(contraction)
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", contraction), "b", contraction)
        )

    labels = checkpoint(
        edges.groupBy().applyInArrow(_union_find, "node bigint, label bigint")
    )
    for contraction in reversed(contractions):
        labels = checkpoint(_relabel(contraction, "label", labels))
    components = aggregate_by_key(
        labels,
        "label",
        F.min("node").alias("component"),
        count("*").alias("component_size"),
    )
    return labels.join(components, "label").drop("label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return checkpoint(
        non_loops.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _merge_nearby(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the lowest-priority node within two hops."""
    min_label = min_by("label", xxhash64("label", lit(seed))).alias("label")
    neighbours = union_all([edges.toDF("node", "label"), edges.toDF("label", "node")])
    with_self_loops = neighbours.select(
        "node", explode(array("node", "label")).alias("label")
    )
    one_hop_labels = checkpoint(with_self_loops.groupBy("node").agg(min_label))
    return (
        union_all([one_hop_labels, _relabel(neighbours, "label", one_hop_labels)])
        .groupBy("node")
        .agg(min_label)
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    lookup = labels.select(col("node").alias(column), col("label").alias("_label"))
    return (
        df.join(lookup, column, "left")
        .withColumn(column, coalesce("_label", column))
        .select(df.columns)
    )


def _union_find(edges: pa.Table) -> pa.Table:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        parent[find_root(a)] = find_root(b)
    labels = {"node": list(parent), "label": [find_root(node) for node in parent]}
    return pa.table(labels, pa.schema({"node": pa.int64(), "label": pa.int64()}))
