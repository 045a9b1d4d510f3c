"""Tests for community detection payload size once most manager assignments have converged."""

import random

from pyspark.sql import functions as F

from holderscope.networks import graph
from holderscope.networks.communities import detect_communities
from tests.compare import assert_same_rows
from tests.sample_data import make_df, quarter
from tests.test_networks import VALUED_HOLDINGS_SCHEMA


def test_later_sweeps_send_only_deltas(spark, monkeypatch):
    rng = random.Random(2)
    edges = {
        (m, m // 6 * 4 + rng.randrange(5)) for m in range(12_000) for _ in range(3)
    }
    rows = [(quarter(1), *edge, 1.0) for edge in edges]
    holdings_df = make_df(
        spark, VALUED_HOLDINGS_SCHEMA, [*rows, (quarter(2), 1, 1, 1.0)]
    )
    expected = detect_communities(holdings_df).toArrow()
    payload_sizes = []
    original_materialize = graph.materialize

    def materialize_spy(state_df):
        materialized_df = original_materialize(state_df)
        if "payload" in materialized_df.columns:
            payload_sizes.append(
                materialized_df.agg(F.sum(F.length("payload"))).first()[0]
            )
        return materialized_df

    monkeypatch.setattr(graph, "materialize", materialize_spy)
    monkeypatch.setattr(graph, "SWEEPS_PER_CHECK", 1)
    assert_same_rows(detect_communities(holdings_df), expected)
    assert payload_sizes[-1] < payload_sizes[0] / 5
