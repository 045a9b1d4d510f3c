"""Test the build against a small hand-computed example and check each rule in isolation."""

import math
from datetime import date

import pytest

from holderscope import Build, Period
from holderscope.sources.schemas import CALENDAR_SCHEMA, PANEL_SCHEMA
from holderscope.sources.storage import create_literal_df
from tests.compare import assert_same_rows
from tests.sample_data import COMMON_STOCK_CODES, quarter, write_sources

Q0, Q1, Q2, Q3, Q4, Q5 = map(quarter, range(6))
YEAR_2020 = Period(date(2020, 1, 1), Q4)

# Security 1 splits two for one in Q3, security 2 is delisted in October, security 4 is foreign.
QUOTES = [
    (1, date(2020, 2, 28), 1, 18, 2, 2),
    (1, Q1, 1, 20, 2, 2),
    (1, Q2, 1, -24, 2, 2),
    (1, Q3, 2, 13, 1, 1),
    (1, Q4, 2, 14, 1, 1),
    (1, Q5, 2, 15, 1, 1),
    (2, Q1, 1, 5, 1, 1),
    (2, Q2, 1, 5, 1, 1),
    (2, Q3, 1, None, 1, 1),
    (2, date(2020, 10, 30), 1, 4, 1, 1),
    (3, Q1, 0, 7, 1, 1),
    (3, Q2, 1, 7, 0, 1),
    (3, Q4, 1, 8, 1, 1),
]
FOREIGN_QUOTE = (4, Q1, 1, 9, 1, 1, "NS", "EQTY", "COM", "N", "CORP")

# Manager 10 restates Q1, 20 skips Q2, 30 files two reports at once, 40 files Q4 a quarter late.
FILINGS = [
    *((10, day, day, "Alpha") for day in (Q0, Q1, Q2, Q3, Q4, Q5)),
    (10, Q1, Q1, "Alpha LP"),
    (10, Q1, Q2, "Alpha"),
    *((20, day, day, "Beta") for day in (Q1, Q3, Q4)),
    (30, Q2, Q3, "Gamma"),
    (30, Q3, Q3, "Gamma"),
    (40, Q1, Q1, "Omega"),
    (40, Q4, Q5, "Omega"),
]
POSITIONS_BY_VINTAGE = {
    (10, Q1): {"A1": 300, "A2": 100, "B1": 200, "D1": 70, "Z9": 10, None: 10},
    (10, Q2): {"A1": 300, "B1": 0, "C1": 50},
    (10, Q3): {"A1": 600, "B1": 700},
    (10, Q4): {"A1": 600, "C1": 500},
    (20, Q1): {"A1": 100, "C1": 50},
    (20, Q3): {"A1": 200, "B1": 500},
    (20, Q4): {"B1": 500, "C1": 500},
    (30, Q3): {"A1": 200},
    (40, Q5): {"A1": 900},
}
CODES = [(1, "A1"), (1, "A1"), (1, "A2"), (2, "B1"), (2, None), (3, "C1"), (4, "D1")]
CLASSES = [
    (10, 1, None, 2020, None, "DED"),
    (20, 1, None, 2020, None, "QIX"),
    (20, 2, None, 2020, None, "TRA"),
    (30, 1, None, 2019, None, "TRA"),
    (40, 1, None, 2020, None, None),
]


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory):
    source_dir = write_sources(
        tmp_path_factory.mktemp("example"),
        market_monthly=[
            *(quote + COMMON_STOCK_CODES for quote in QUOTES),
            FOREIGN_QUOTE,
        ],
        filings=FILINGS,
        positions=[
            (*key, *position)
            for key, positions in POSITIONS_BY_VINTAGE.items()
            for position in positions.items()
        ],
        id_history=CODES,
        manager_classes=CLASSES,
    )
    return Build.from_folder(spark, source_dir, YEAR_2020)


@pytest.fixture
def build_of(spark, tmp_path):
    """Return a Build factory for one manager, security and quarter that accepts table overrides."""

    def make_build(period=YEAR_2020, **overrides):
        defaults = {
            "market_monthly": [
                (1, Q1, 1, 10, 1, 1, *COMMON_STOCK_CODES),
                (1, Q2, 1, 10, 1, 1, *COMMON_STOCK_CODES),
            ],
            "filings": [(10, Q1, Q1)],
            "positions": [(10, Q1, "A1", 100)],
            "id_history": [(1, "A1")],
        }
        return Build.from_folder(
            spark, write_sources(tmp_path, **{**defaults, **overrides}), period
        )

    return make_build


def test_calendar(spark, example):
    expected = [
        (10, Q1, Q1, 0, 0, 3),
        (10, Q2, Q2, 0, 0, 2),
        (10, Q3, Q3, 0, 0, 3),
        (10, Q4, Q4, 0, 0, 3),
        (20, Q1, Q1, 1, 1, 3),
        (20, Q3, Q3, 1, 0, 3),
        (20, Q4, Q4, 0, 1, 3),
        (30, Q2, Q3, 1, 0, 2),
        (30, Q3, Q3, 0, 1, 3),
        (40, Q1, Q1, 1, 1, 3),
        (40, Q4, Q5, 1, 1, 3),
    ]
    assert_same_rows(
        example.calendar, create_literal_df(spark, expected, CALENDAR_SCHEMA)
    )


def test_panel(spark, example):
    expected = [
        (1, Q1, 2, 800, 0.625, None, 2, 10, 2000, 0.02, 0, 0.4, 0, 0.3, 0.1, 0.1),
        (1, Q2, 2, 800, 0.625, 0, 2, 12, 2000, 0.024, 0, 0.4, 0, 0.3, 0, 0),
        (1, Q3, 3, 1000, 0.44, 0, 1, 13, 2000, 0.026, 0, 0.5, 0, 0.3, 0.1, 0.1),
        (1, Q4, 1, 600, 1, -1 / 3, 1, 14, 2000, 0.028, 0, 0.3, 0, 0.3, 0, 0),
        (2, Q1, 1, 200, 1, None, 1, 5, 1000, 0.005, 0, 0.2, 0, 0.2, 0, 0),
        (2, Q2, None, None, None, None, 1, 5, 1000, 0.005, 1, 0, 0, 0, 0, 0),
        (2, Q3, 2, 1200, 37 / 72, 0, 1, None, 1000, None, 0, 1.2, 1, 0.7, 0.5, 0.5),
        (2, Q4, 1, 500, 1, -1 / 3, 1, 4, 1000, 0.004, 0, 0.5, 0, 0, 0.5, 0.5),
        (3, Q2, 1, 50, 1, 1 / 3, 1, None, 1000, None, 0, 0.05, 0, 0.05, 0, 0),
        (3, Q4, 2, 1000, 0.5, 0.5, 1, 8, 1000, 0.008, 0, 1, 0, 0.5, 0.5, 0.5),
    ]
    assert_same_rows(example.panel, create_literal_df(spark, expected, PANEL_SCHEMA))


def test_empty_first_vintage_is_not_replaced_by_later_vintage(build_of):
    build = build_of(
        filings=[(10, Q1, Q1), (10, Q1, Q2)], positions=[(10, Q2, "A1", 100)]
    )
    assert build.holdings.isEmpty()


def test_cusip_mapped_to_two_securities_counts_for_both(build_of):
    quotes = [(permno, Q1, 1, 10, 1, 1, *COMMON_STOCK_CODES) for permno in (1, 2)]
    build = build_of(market_monthly=quotes, id_history=[(1, "A1"), (2, "A1")])
    assert sorted(build.holdings.select("permno", "shares").collect()) == [
        (1, 100),
        (2, 100),
    ]


def test_non_quarter_end_vintage_has_no_split_factor(build_of):
    day = date(2020, 3, 30)
    assert build_of(
        filings=[(10, Q1, day)], positions=[(10, day, "A1", 100)]
    ).holdings.isEmpty()


def test_excludes_nan_shares_and_null_join_keys(build_of):
    positions = [(10, Q1, "A1", math.nan), (10, Q1, "A1", 5), (None, Q1, "A1", 9)]
    build = build_of(filings=[(10, Q1, Q1), (None, Q1, Q1)], positions=positions)
    assert build.holdings.select("mgrno", "shares", "num_inst").collect() == [
        (10, 5, 1)
    ]


@pytest.mark.parametrize("factor", [0, None, math.nan])
def test_invalid_split_factor_keeps_holding_but_excludes_it_from_metrics(
    build_of, factor
):
    build = build_of(market_monthly=[(1, Q1, 1, 10, 1, factor, *COMMON_STOCK_CODES)])
    assert build.holdings.count() == 1
    assert build.metrics.isEmpty()


def test_period_ending_mid_quarter_includes_quarter_end_vintage(build_of):
    april_quote = (1, date(2020, 4, 30), 1, 10, 1, 2, *COMMON_STOCK_CODES)
    june_quote = (1, Q2, 1, 10, 1, 5, *COMMON_STOCK_CODES)
    build = build_of(
        Period(date(2020, 1, 1), date(2020, 5, 15)),
        market_monthly=[april_quote, june_quote],
        filings=[(10, Q1, Q2)],
        positions=[(10, Q2, "A1", 100)],
    )
    assert build.holdings.select("rdate", "shares_adj").collect() == [(Q1, 200)]


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(Q2, Q1)
