"""Test sketch estimates against exact results."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from holderscope.analytics import sketches
from tests.sample_data import quarter

EXACT_HOLDERS_SQL = """
SELECT
    cusip,
    coalesce(year(fdate)::VARCHAR, 'all') AS time_span,
    count(*) AS position_count,
    count(DISTINCT mgrno) AS holder_estimate
FROM positions
WHERE mgrno IS NOT NULL AND fdate IS NOT NULL AND cusip IS NOT NULL
    AND shares > 0 AND NOT isnan(shares)
GROUP BY cusip, ROLLUP (year(fdate))
"""


def test_large_holder_estimates_are_within_tolerance_and_ignore_duplicates(spark):
    def collect_estimates(positions_df):
        rows = sketches.estimate_holders(
            sketches.build_holder_sketches(positions_df)
        ).collect()
        return {row.time_span: row.holder_estimate for row in rows}

    def make_positions(start, end, fdate):
        literal_columns = {
            "fdate": F.lit(fdate),
            "cusip": F.lit("A"),
            "shares": F.lit(1.0),
        }
        return spark.range(start, end).toDF("mgrno").withColumns(literal_columns)

    positions_df = make_positions(0, 60_000, quarter(1)).union(
        make_positions(40_000, 90_000, quarter(5))
    )
    actual = collect_estimates(positions_df)
    assert actual == pytest.approx(
        {"2020": 60_000, "2021": 50_000, "all": 90_000}, rel=0.05
    )
    assert collect_estimates(positions_df.union(positions_df).repartition(3)) == actual


def test_finds_frequent_cusips_when_cardinality_exceeds_sketch_capacity(spark):
    total = 200_000
    frequent_counts = {"": 66_000, "just enough": 1000, "too few": 799}
    cusip_counts = {**frequent_counts, None: 5000}
    positions_df = spark.range(total - sum(frequent_counts.values())).select(
        F.col("id").cast("string")
    )
    for cusip, count in cusip_counts.items():
        positions_df = positions_df.union(
            spark.range(count).select(F.lit(cusip).cast("string"))
        )
    shuffled_df = (
        positions_df.toDF("cusip")
        .withColumn("fdate", F.lit(quarter(1)) - 9)
        .orderBy(F.rand(1))
    )
    rows = sketches.find_frequent_codes(shuffled_df).collect()
    assert {row[:3] for row in rows} == {
        (quarter(1), cusip, total) for cusip in ("", "just enough")
    }
    assert all(
        math.isclose(row.count_estimate, frequent_counts[row.cusip], abs_tol=200)
        for row in rows
    )
