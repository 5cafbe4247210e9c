"""Connected components of an undirected graph."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.balance import join_lookup
from tillroll.workspace import materialize


def label_clusters(
    df: DataFrame, node_col: str, edges: DataFrame, aggs: Sequence[Column]
) -> DataFrame:
    """Compute ``aggs`` per connected component of ``node_col`` and join the results back to each row."""
    components = connected_components(edges).withColumnRenamed("node", node_col)
    members = join_lookup(df, components, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )
    clusters = materialize(members.groupBy("component").agg(*aggs))
    return join_lookup(members, clusters, "component").drop("component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every non-isolated ``node`` with a ``component``, identified by one of the component's nodes.

    ``edges`` has the columns ``a`` and ``b``. Uses randomised contraction (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020): each node is merged into the lowest-hash node among itself
    and its neighbors, which shrinks the graph by a constant factor. The number of iterations is logarithmic even
    for a path graph, no iteration adds edges, and no step collects a node's full adjacency list.
    """
    edges = _normalize_edges(edges)
    labels = edges.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    ).limit(0)
    contractions = []
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(contractions)))
        edges = _normalize_edges(
            _relabel(_relabel(edges, "a", leaders), "b", leaders, keys_like=edges)
        )
        contractions.append(leaders)
    if contractions:
        labels = contractions.pop()
    for leaders in reversed(contractions):
        labels = materialize(_relabel(leaders, "component", labels))
    return labels.select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        F.struct(F.xxhash64(F.lit(seed), name).alias("hash"), F.col(name).alias("node"))
        for name in ("a", "b")
    ]
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    lookup = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    labelled = join_lookup(df, lookup, column, "left", keys_like)
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")
