"""Test generic operators and column functions against brute-force implementations."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from holderscope.functions.binomial import expected_deviation
from holderscope.functions.dates import is_quarter_end, quarter_end, quarter_index
from holderscope.operators import ranking
from holderscope.operators.components import group_by_shared_keys
from holderscope.operators.joins import aggregate_by_keys
from holderscope.operators.selection import select_max_per_key
from holderscope.operators.timeseries import as_of_join, pair_with_previous_quarter
from holderscope.operators.vector_search import find_nearest_neighbours
from tests.sample_data import make_df, month_end, quarter

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)
entity_times = st.sets(st.tuples(st.integers(0, 2), st.integers(1, 8)))


def test_quarter_functions_on_every_day(spark):
    days = [date(2019, 1, 1) + timedelta(n) for n in range(800)]
    df = make_df(spark, "day date", zip(days)).select(
        "day", quarter_end("day"), is_quarter_end("day"), quarter_index("day")
    )
    for day, end, is_end, index in df.collect():
        quarter_num = math.ceil(day.month / 3)
        last_day = month_end(day.year, 3 * quarter_num)
        assert (end, is_end, index) == (
            last_day,
            day == last_day,
            4 * day.year + quarter_num,
        )


def test_binomial_deviation_matches_exact_sum(spark):
    cases = [
        (n, p)
        for n in (1, 2, 5, 20, 21, 22, 300)
        for p in (0.0, 0.001, 0.3, 0.5, 0.95, 1.0)
    ]
    df = make_df(spark, "n bigint, p double", cases)
    for n, p, actual in df.select(
        "*", expected_deviation(F.col("n"), F.col("p"))
    ).collect():
        terms = (
            abs(k / n - p) * math.comb(n, k) * p**k * (1 - p) ** (n - k)
            for k in range(n + 1)
        )
        assert actual == pytest.approx(math.fsum(terms), rel=1e-11, abs=1e-15)


def test_binomial_deviation_converges_to_normal_limit(spark):
    trials, p = 10**12, 0.3
    [actual] = (
        spark.range(1).select(expected_deviation(F.lit(trials), F.lit(p))).first()
    )
    assert actual == pytest.approx(
        math.sqrt(2 * p * (1 - p) / (math.pi * trials)), rel=1e-9
    )


def test_select_max_per_key_returns_entire_row(spark):
    rows = [(1, 1, 9), (1, 2, None), (1, None, 9), (2, None, None)]
    df = make_df(spark, "k int, a int, b int", rows)
    assert sorted(select_max_per_key(df, ["k"], ["a"]).collect()) == [
        (1, 2, None),
        (2, None, None),
    ]


@few_examples
@given(left_rows=entity_times, right_rows=entity_times)
def test_as_of_join(spark, left_rows, right_rows):
    left_df = make_df(spark, "id int, t int", left_rows)
    right_df = make_df(spark, "id int, since int", right_rows)
    expected = {
        (
            entity,
            time,
            max((t for e, t in right_rows if e == entity and t <= time), default=None),
        )
        for entity, time in left_rows
    }
    assert (
        set(as_of_join(left_df, right_df, "id", F.col("t"), F.col("since")).collect())
        == expected
    )


@few_examples
@given(input_keys=entity_times)
def test_pair_with_previous_quarter_matches_full_outer_join(spark, input_keys):
    values = {key: key[1] for key in input_keys}
    df = make_df(
        spark, "id int, rdate date, x int", [(e, quarter(t), t) for e, t in input_keys]
    )
    keys = sorted(input_keys | {(entity, time + 1) for entity, time in input_keys})
    expected = [
        (e, quarter(t), values.get((e, t - 1)), values.get((e, t))) for e, t in keys
    ]
    assert sorted(pair_with_previous_quarter(df, ["id"], "x").collect()) == expected


@pytest.mark.usefixtures("many_partitions")
class TestRanking:
    """Test ranking when one group spans many partitions and a third of its values are tied."""

    GROUPS = {
        0: [0.0] * 200 + [random.Random(n).gauss(0, 1) for n in range(400)],
        1: [3.0],
        2: [2.0, -1.0],
        3: [7.0] * 5,
    }

    @pytest.fixture
    def rows(self, spark):
        data = [
            (g, n, x) for g, values in self.GROUPS.items() for n, x in enumerate(values)
        ]
        return make_df(spark, "g int, id int, x double", data)

    def test_order_statistics(self, rows):
        actual_df = aggregate_by_keys(
            ranking.add_group_row_number(rows, ["g"], ["x", "id"]),
            ["g"],
            median=ranking.median("x"),
            top=ranking.value_at_rank("x", ranking.quantile_rank(99, 100)),
        )
        assert sorted(actual_df.collect()) == [
            (
                g,
                statistics.median(values),
                sorted(values)[math.ceil(99 * len(values) / 100) - 1],
            )
            for g, values in self.GROUPS.items()
        ]

    @pytest.mark.parametrize(
        ("rule", "ties"), [(ranking.lowest_rank, 0), (ranking.middle_rank, 0.5)]
    )
    def test_quantile_bins(self, rows, rule, ties):
        dated_df = rows.withColumn("rdate", F.date_add(F.lit(quarter(1)), "g"))
        binned_rows = ranking.assign_quantile_bins(
            dated_df, "id", "x", 5, rule
        ).collect()
        assert len(binned_rows) == rows.count()
        for row in binned_rows:
            values = self.GROUPS[row.g]
            rank = sum(x < row.x for x in values) + ties * values.count(row.x)
            assert row.bin == 1 + math.floor(5 * rank / len(values))

    def test_empty_input(self, rows):
        assert ranking.add_group_row_number(rows.limit(0), ["g"], ["x", "id"]).isEmpty()


def test_connected_components_with_long_chain_hot_key_and_isolated_nodes(spark):
    chain = random.Random(5).sample(range(1000), 200)
    rows = [
        (node, f"link {n}") for n, pair in enumerate(pairwise(chain)) for node in pair
    ]
    rows += [(node, "") for node in range(2000, 2300)] * 2
    rows += [(-1, None), (-2, None), (-3, "own"), (None, "own"), (None, "")]
    components = defaultdict(list)
    df = make_df(spark, "id bigint, mark string", rows)
    for row in group_by_shared_keys(df, "id", "mark").orderBy("id").collect():
        components[row.root, row.size].append(row.id)
    expected = [sorted(chain), list(range(2000, 2300)), [-1], [-2], [-3]]
    assert components == {(nodes[0], len(nodes)): nodes for nodes in expected}


def test_nearest_neighbours_approximate_exhaustive_search(spark):
    vectors = np.random.default_rng(0).normal(size=(600, 8))
    vectors_with_zero = [*vectors.tolist(), [0.0] * 8]
    df = make_df(spark, "id bigint, vector array<double>", enumerate(vectors_with_zero))
    actual = find_nearest_neighbours(df, count=5, leaf_size=64).collect()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    assert (
        len({(row.id, row.neighbour) for row in actual})
        == len(actual)
        == 5 * len(vectors)
    )
    assert [row.similarity for row in actual] == pytest.approx(
        [cosines[row[:2]] for row in actual]
    )
    assert sum(row.similarity for row in actual) > 0.97 * np.sort(cosines)[:, -5:].sum()


@pytest.mark.parametrize("size", [1500, 15_000])
def test_nearest_neighbours_maintain_recall_across_dataset_sizes(spark, size):
    vectors = np.random.default_rng(size).normal(size=(size, 12))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    df = make_df(spark, "id bigint, vector array<double>", enumerate(vectors.tolist()))
    actual = {
        row[:2]
        for row in find_nearest_neighbours(df, count=5).filter("id < 1000").collect()
    }
    exact_neighbours = np.argsort(-vectors[:1000] @ vectors.T)[:, 1:6]
    assert (
        np.mean([(i, j) in actual for (i, _), j in np.ndenumerate(exact_neighbours)])
        >= 0.95
    )


@pytest.mark.usefixtures("many_partitions")
def test_exclusive_prefix_sum_accumulates_across_buckets(spark):
    df = spark.range(200).withColumn("group", F.col("id") % 3)
    actual_df = ranking.add_exclusive_prefix_sum(
        df, ["group"], F.shiftright("id", 4), ["id"], F.col("id")
    )
    assert sorted(actual_df.collect()) == [
        (n, n % 3, sum(range(n % 3, n, 3))) for n in range(200)
    ]


def test_nearest_by_value_matches_within_date_and_breaks_ties_by_smallest_id(spark):
    days = [date(2020, 1, day) for day in (1, 2, 3)]
    schema = "rdate date, permno bigint, me double"
    candidates = [
        (days[0], 9, 1.0),
        (days[0], 8, 3.0),
        (days[0], 7, 3.0),
        (days[2], 6, 2.0),
    ]
    rows = [
        *((days[0], -n, me) for n, me in enumerate([0.0, 1.0, 2.0, 50.0])),
        (days[1], 1, 2.0),
    ]
    input_dfs = make_df(spark, schema, rows), make_df(spark, schema, candidates)
    actual_df = ranking.find_nearest_by_value(*input_dfs, "permno", "me")
    assert {row.permno: row.nearest for row in actual_df.collect()} == {
        0: 9,
        -1: 9,
        -2: 7,
        -3: 7,
    }
