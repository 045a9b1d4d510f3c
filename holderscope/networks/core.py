"""The k-core of each quarter's holdings network."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.networks.graph import (
    NODE_KEY,
    NodeBlock,
    HoldingGraph,
    build_weighted_edges,
)
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.sources.schemas import BIGINT

MIN_CORE_DEGREE = 5


def compute_k_core(graph: HoldingGraph, min_degree: int = MIN_CORE_DEGREE) -> DataFrame:
    """Return the nodes of the largest subgraph in which every degree is at least ``min_degree``.

    Nodes below the threshold are pruned iteratively: the two sides alternately recount their edges
    to the remaining nodes until convergence.
    """

    def update_degrees(
        block: NodeBlock, previous: np.ndarray, neighbours: np.ndarray, _: list
    ) -> tuple:
        degrees = block.sums(neighbours >= min_degree)
        return degrees, degrees != previous

    initial_state = graph.start(lambda block: block.degrees)
    nodes = graph.settle(
        initial_state, partial(HoldingGraph.update, respond=update_degrees), BIGINT
    )
    core = nodes.filter(F.col("value") >= min_degree)
    return core.selectExpr(*NODE_KEY, "value AS core_degree", "degree AS full_degree")


def holding_network_core(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the managers and securities in the 5-core of each quarter's holdings network."""
    edges = build_weighted_edges(Build.from_folder(spark, folder, period).valued)
    return compute_k_core(HoldingGraph.of(edges.drop("weight")))
