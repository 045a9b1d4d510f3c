"""Connected components by iterative graph contraction.

Implements the algorithm of Boegeholz, Brand and Todor (2020), "In-database connected component
analysis". It converges in a logarithmic number of iterations regardless of graph topology, and
each iteration shrinks the graph.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holderscope.operators.joins import (
    lookup_join,
    aggregate_by_keys,
    with_group_aggregates,
)
from holderscope.sources.storage import materialize, release_materialized


def group_by_shared_keys(df: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Group IDs that are linked by shared keys, directly or transitively.

    Returns one row per ID, with the group's minimum ID as ``root`` and its member count as
    ``size``. Null keys do not create links.
    """
    pairs = (
        df.select(F.col(id_col).alias("node"), key_col).dropna(subset="node").distinct()
    )
    # Link each node to the minimum node for its key: one edge per row instead of one per pair.
    star_edges = with_group_aggregates(pairs.dropna(), [key_col], other=F.min("node"))
    members = pairs.select(F.col("node").alias(id_col), "node").distinct()
    groups = _relabel_nodes(
        members, find_connected_components(star_edges.select("node", "other")), "node"
    )
    return with_group_aggregates(
        groups, ["node"], root=F.min(id_col), size=F.count("*")
    ).drop("node")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list (``node``, ``other``) to its component label ``target``."""
    edges = materialize(edges.filter("node <> other").distinct())
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_choose_contraction_targets(edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, mapping, "node"), mapping, "other"
        )
        previous_edges = edges
        edges = materialize(contracted.filter("node <> other").distinct())
        release_materialized(previous_edges)
    if not mappings:
        return edges.toDF("node", "target")
    # Compose in reverse order so that each mapping is only joined to a smaller one.
    labels = reduce(
        lambda acc, earlier: _relabel_nodes(earlier, acc, "target"), reversed(mappings)
    )
    labels = materialize(labels)
    release_materialized(edges, *mappings)
    return labels


def _choose_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-ranked neighbour, including itself, using a seeded hash as rank.

    The first iteration ranks by node ID instead, which contracts each star to its centre.
    """

    def sort_key(node_col: str) -> Column:
        rank = F.xxhash64(F.lit(seed), node_col) if seed else F.col(node_col)
        return F.struct(rank.alias("rank"), F.col(node_col).alias("id"))

    min_endpoint = F.least(sort_key("node"), sort_key("other")).alias("first")
    endpoints = edges.select(
        F.explode(F.array("node", "other")).alias("node"), min_endpoint
    )
    return aggregate_by_keys(endpoints, ["node"], target=F.min("first")["id"])


def _relabel_nodes(df: DataFrame, mapping: DataFrame, node_col: str) -> DataFrame:
    """Replace node IDs in ``node_col`` with their targets, leaving unmapped IDs unchanged."""
    joined = lookup_join(df, mapping.toDF(node_col, "_target"), [node_col])
    return joined.withColumn(node_col, F.coalesce("_target", node_col)).select(
        df.columns
    )
