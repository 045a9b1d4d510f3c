"""Weighted PageRank on each quarter's holdings network.

Managers and securities are updated alternately using successive over-relaxation (SOR). The optimal
relaxation factor is known for bipartite graphs (Young, 1954), and at the usual damping it needs
about a third of the passes of plain iteration. A quarter has converged when an iteration changes
none of its managers' scores by more than the relative tolerance.

The solver works on normalised scores: a node's score, scaled to a mean of one, divided by its
strength. This is what a node sends per dollar of edge weight, so one weight serves both directions.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.networks.graph import (
    NODE_KEY,
    NodeBlock,
    HoldingGraph,
    UpdateFn,
    build_weighted_edges,
)
from holderscope.operators.joins import with_date_aggregates
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.sources.schemas import DOUBLE
from holderscope.sources.storage import release_materialized


@dataclass(frozen=True)
class PageRank:
    """Weighted PageRank solver with configurable damping and convergence tolerance."""

    damping: float = 0.85
    tolerance: float = 1e-9

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1:
            raise ValueError(
                f"damping must be at least 0 and below 1, not {self.damping}"
            )

    @property
    def relaxation(self) -> float:
        """The optimal SOR relaxation factor for this damping."""
        return 2 / (1 + math.sqrt(1 - self.damping**2))

    def scores(self, holdings: DataFrame) -> DataFrame:
        """Return the ``score`` of every manager and security; each quarter's scores sum to one."""
        edges = build_weighted_edges(holdings)
        graph = HoldingGraph.of(edges)
        release_materialized(edges)
        sor_update = _make_sor_update(self.damping, self.relaxation, self.tolerance)
        initial_state = graph.start(lambda block: 1 / block.strengths)
        nodes = graph.settle(
            initial_state, partial(HoldingGraph.update, respond=sor_update), DOUBLE
        )
        with_counts = with_date_aggregates(nodes, node_count=F.count("*"))
        score = F.col("value") * F.col("strength") / F.col("node_count")
        return with_counts.select(*NODE_KEY, score.alias("score"))


def _make_sor_update(damping: float, relaxation: float, tolerance: float) -> UpdateFn:
    """Return an SOR update function that flags only changes above the relative tolerance."""

    def sor_update(
        block: NodeBlock, previous: np.ndarray, neighbours: np.ndarray, _: list
    ) -> tuple:
        scores = 1 - damping + damping * block.sums(block.weights * neighbours)
        normalised = previous + relaxation * (scores / block.strengths - previous)
        return normalised, np.abs(normalised - previous) > tolerance * normalised

    return sor_update


def holding_network_rank(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute PageRank for managers and securities in each quarter's value-weighted network."""
    return PageRank().scores(Build.from_folder(spark, folder, period).valued)
