"""Test shuffle behaviour for manager traits and their downstream models."""

import re

import pytest
from holderscope.catalog import jobs
from holderscope.operators.timeseries import pair_with_previous_quarter
from tests.compare import assert_same_rows
from tests.sample_data import make_df, quarter
from tests.test_data_movement import filter_shuffles_by_columns
from tests.test_plans import NO_BROADCAST_CONF

# Disable AQE because an adaptive plan only shows exchange reuse after execution.
STATIC_PLAN_CONF = {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}
POSITION_VALUE_PATTERN = r"(shares\w*|value_usd)"


def find_report_partial_sum_shuffles(shuffles: list[str]) -> list[str]:
    report_key_pattern = r"hashpartitioning\(mgrno#\w+, rdate#"
    return [
        shuffle
        for shuffle in filter_shuffles_by_columns(shuffles, "sum")
        if re.search(report_key_pattern, shuffle)
    ]


def test_partitioning_by_year_preserves_quarter_pairs(spark):
    rows = [
        (1, 3, 1.0),
        (1, 4, 2.0),
        (1, 4, 7.0),
        (1, 5, None),
        (1, 8, 4.0),
        (2, 4, None),
    ]
    df = make_df(
        spark, "id int, rdate date, x double", [(i, quarter(n), x) for i, n, x in rows]
    )
    yearly_df = pair_with_previous_quarter(df, ["id"], "x", together=["id"])
    assert all(row.year == row.rdate.year for row in yearly_df.collect())
    assert_same_rows(
        yearly_df.drop("year"), pair_with_previous_quarter(df, ["id"], "x")
    )
