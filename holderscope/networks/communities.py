"""Community detection for managers with overlapping holdings.

Managers and securities are alternately assigned to the community with the largest modularity gain
in their quarter's network, as in Barber (2007), "Modularity and community detection in bipartite
networks". Modularity subtracts the edges expected by chance, so a security held by every manager
does not cause communities to merge.
"""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.networks.graph import (
    NodeBlock,
    HoldingGraph,
    added,
    select_nodes_by_type,
)
from holderscope.operators.blocks import runs
from holderscope.operators.joins import (
    lookup_join,
    aggregate_by_keys,
    with_group_aggregates,
)
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.filings import REPORT_KEY
from holderscope.plans.holdings import HOLDING_KEY, SECURITY_DATE_KEY
from holderscope.sources.schemas import BIGINT
from holderscope.sources.storage import materialize

COMMUNITY_KEY = ("rdate", "community")


def detect_communities(holdings: DataFrame) -> DataFrame:
    """Return each manager's ``community`` (its smallest ``mgrno``) and community size per quarter.

    Each quarter is iterated until no manager changes community. Convergence is guaranteed because
    every change increases the modularity or, on a tie, the label. The result depends only on the
    holdings, not on their order or partitioning.
    """
    # Use hashes as security ids; distinct 64-bit integers cannot collide under xxhash64.
    graph = HoldingGraph.of(
        holdings.select(*REPORT_KEY, F.xxhash64("permno").alias("permno"))
    )
    hashes = graph.start(lambda block: block.ids, "security", lambda _, ids: ids)
    nodes = graph.settle(
        graph.update(
            hashes, "manager", _assign_minhash_labels, _compute_community_degrees
        ),
        _reassign_communities,
        BIGINT,
        _compute_community_degrees,
    )
    members = select_nodes_by_type(
        nodes, "manager", "value", "rdate"
    ).withColumnRenamed("manager", "community")
    labelled = with_group_aggregates(
        members, COMMUNITY_KEY, name=F.min("mgrno"), community_size=F.count("*")
    )
    return labelled.select(
        "rdate", "mgrno", F.col("name").alias("community"), "community_size"
    )


def _reassign_communities(
    graph: HoldingGraph, state: DataFrame, side: str
) -> DataFrame:
    """Assign each node on one side to the community with the largest modularity gain."""
    return graph.update(
        state, side, _select_best_communities, _compute_community_degrees
    )


def _assign_minhash_labels(
    block: NodeBlock, previous: np.ndarray, hashes: np.ndarray, all_hashes: list
) -> tuple:
    """Initialise each manager's label from the MinHash of its portfolio.

    Two managers share a label with probability equal to the Jaccard similarity of their holdings.
    The label is the hash's rank within its quarter, which is more compact and preserves order.
    """
    min_hashes = np.minimum.reduceat(hashes, np.cumsum(block.degrees) - block.degrees)
    labels = sum(np.searchsorted(part, min_hashes) for part in all_hashes).astype(
        np.int32
    )
    return labels, labels != previous


def _compute_community_degrees(block: NodeBlock, labels: np.ndarray) -> np.ndarray:
    """Sum the degrees of one block's nodes by community."""
    return np.bincount(labels, block.degrees).astype(np.int64)


def _select_best_communities(
    block: NodeBlock,
    previous: np.ndarray,
    neighbours: np.ndarray,
    reaches: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    community_degrees = added(reaches)
    edge_nodes = np.repeat(np.arange(len(block.ids)), block.degrees)
    node_label_keys = np.sort(edge_nodes * len(community_degrees) + neighbours)
    key_starts, edge_counts = runs(node_label_keys)
    node_idx, candidates = np.divmod(
        node_label_keys[key_starts], len(community_degrees)
    )
    # Use integer arithmetic so that ties are detected exactly.
    total_edges = int(community_degrees.sum())
    dtype = np.int64 if int(block.degrees.max()) * total_edges < 2**63 else object
    gain = (
        edge_counts.astype(dtype) * total_edges
        - block.degrees.astype(dtype)[node_idx] * community_degrees[candidates]
    )
    node_starts = runs(node_idx)[0]
    is_best = gain == np.maximum.reduceat(gain, node_starts)[node_idx]
    best_labels = np.maximum.reduceat(
        np.where(is_best, candidates, 0), node_starts
    ).astype(np.int32)
    return best_labels, best_labels != previous


def aggregate_ownership_by_community(
    holdings: DataFrame, members: DataFrame
) -> DataFrame:
    """Aggregate holdings to one row per security, quarter and community.

    ``owner_count`` of the community's ``community_size`` managers hold the security. Together they
    own ``io_ratio`` of its shares outstanding and ``holder_share`` of its institutional holdings.
    """
    ownership = aggregate_by_keys(
        lookup_join(holdings, members, REPORT_KEY),
        [*SECURITY_DATE_KEY, "community", "community_size"],
        owner_count=F.count("*"),
        io_ratio=F.sum("stake"),
    )
    holder_share = (F.col("io_ratio") / F.col("ior")).alias("holder_share")
    with_ratio = with_group_aggregates(
        ownership, SECURITY_DATE_KEY, ior=F.sum("io_ratio")
    )
    return with_ratio.select(*ownership.columns, holder_share)


def _load_stakes(spark: SparkSession, folder: str, period: Period) -> DataFrame:
    return materialize(
        Build.from_folder(spark, folder, period).valued.select(*HOLDING_KEY, "stake")
    )


def manager_community_members(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each manager's community for each quarter."""
    holdings = Build.from_folder(spark, folder, period).valued
    return detect_communities(materialize(holdings.select(*HOLDING_KEY)))


def manager_communities(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each security's quarterly ownership by manager community."""
    stakes = _load_stakes(spark, folder, period)
    return aggregate_ownership_by_community(stakes, detect_communities(stakes))
