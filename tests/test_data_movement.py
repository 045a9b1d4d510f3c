"""Tests for the shuffles and intermediate writes of expensive jobs."""

import random
import re

import pytest
from pyspark.sql import DataFrameWriter
from holderscope.catalog import jobs
from holderscope.networks import graph
from holderscope.networks.communities import detect_communities
from holderscope.networks.core import compute_k_core
from tests.compare import assert_same_rows, get_physical_plan
from tests.sample_data import make_df, quarter
from tests.test_networks import VALUED_HOLDINGS_SCHEMA, assert_is_k_core
from tests.test_plans import NO_BROADCAST_CONF


def get_exchanges(df) -> list[str]:
    plan_sections = get_physical_plan(df).split("\n\n")
    return [
        section for section in plan_sections if re.match(r"\(\d+\) Exchange", section)
    ]


def filter_shuffles_by_columns(shuffles: list[str], *columns: str) -> list[str]:
    return [
        shuffle
        for shuffle in shuffles
        if all(re.search(rf"\b{name}#", shuffle) for name in columns)
    ]


@pytest.fixture
def writes(monkeypatch, configure) -> dict[str, list[str]]:
    """Record each Parquet write's shuffles by output path, with size-based broadcasts disabled."""
    configure(NO_BROADCAST_CONF)
    shuffles_by_path = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path, **options):
        shuffles_by_path[path] = get_exchanges(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return shuffles_by_path


@pytest.fixture
def network(spark):
    """Return holdings for a sparse quarter with a hub manager and a quarter with a single edge."""
    rng = random.Random(6)
    edges = [
        (m, s) for m in range(60) for s in rng.sample(range(40), rng.randint(1, 6))
    ]
    edges += [(-1, s) for s in range(45)] + [(m, 99) for m in range(30)]
    rows = [(quarter(1), *edge, rng.uniform(1, 99)) for edge in edges]
    return make_df(spark, VALUED_HOLDINGS_SCHEMA, [*rows, (quarter(2), 1, 1, 5.0)])


@pytest.fixture
def five_blocks(monkeypatch) -> None:
    monkeypatch.setattr(graph, "block_count", lambda *_: 5)


def test_communities_shuffle_no_edges_and_are_independent_of_block_count(
    network, writes, request
):
    expected = detect_communities(network).toArrow()
    assert not any(
        filter_shuffles_by_columns(shuffles, "mgrno", "permno")
        for shuffles in writes.values()
    )
    request.getfixturevalue("five_blocks")
    assert_same_rows(detect_communities(network), expected)


def test_k_core_shuffles_only_node_values(network, writes, five_blocks):
    edges_df = network.drop("value_usd")
    assert_is_k_core(
        compute_k_core(graph.HoldingGraph.of(edges_df), 3), edges_df.collect(), 3
    )
    assert all(
        filter_shuffles_by_columns(shuffles, "sender") == shuffles
        for shuffles in writes.values()
    )
