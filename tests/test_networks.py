"""Test graph jobs against dense linear algebra, brute force and planted communities."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from holderscope.networks import graph
from holderscope.networks.communities import detect_communities
from holderscope.networks.core import compute_k_core
from tests.sample_data import make_df, quarter

VALUED_HOLDINGS_SCHEMA = "rdate date, mgrno bigint, permno bigint, value_usd double"
Q1, Q2 = quarter(1), quarter(2)


def assert_is_k_core(core_df, edge_rows: list[tuple], min_degree: int) -> None:
    edges = [
        ((day, "manager", mgrno), (day, "security", permno))
        for day, mgrno, permno in edge_rows
    ]
    full_degrees = core_degrees = Counter(node for edge in edges for node in edge)
    while any(degree < min_degree for degree in core_degrees.values()):
        edges = [
            edge
            for edge in edges
            if all(core_degrees[node] >= min_degree for node in edge)
        ]
        core_degrees = Counter(node for edge in edges for node in edge)
    assert 0 < len(core_degrees) < len(full_degrees)
    assert sorted(core_df.collect()) == sorted(
        (*node, core_degrees[node], full_degrees[node]) for node in core_degrees
    )


def test_k_core_prunes_until_convergence(spark):
    cycle_edges = [(Q1, m, s) for m in (0, -1) for s in (0, -1)]
    path_edges = [(Q1, n // 2, (n + 1) // 2) for n in range(1, 12)]
    edges = [*cycle_edges, *path_edges, (Q2, 1, 1)]
    edges_df = graph.build_weighted_edges(
        make_df(spark, VALUED_HOLDINGS_SCHEMA, [(*edge, 1.0) for edge in edges])
    )
    assert_is_k_core(compute_k_core(graph.HoldingGraph.of(edges_df), 2), edges, 2)


def test_detects_planted_communities_despite_hubs_and_noise(spark):
    rng = random.Random(4)
    sector_by_manager = {manager: manager // 30 for manager in range(120)}
    edges = {(999, security) for security in range(80)}
    for manager, sector in sector_by_manager.items():
        securities = [
            *rng.sample(range(20 * sector, 20 * sector + 20), 12),
            rng.randrange(80),
            500,
        ]
        edges |= {(manager, security) for security in securities}
    holdings_df = make_df(
        spark, VALUED_HOLDINGS_SCHEMA, [(Q1, *edge, 1.0) for edge in edges]
    )
    members = sorted(detect_communities(holdings_df).collect())
    assert {
        row.mgrno: row.community // 30 for row in members if row.mgrno != 999
    } == sector_by_manager
    assert {row.community for row in members} == {0, 30, 60, 90}
    assert sorted(detect_communities(holdings_df.repartition(5)).collect()) == members
