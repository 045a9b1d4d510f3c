"""Build the security-by-quarter ownership panel in a single pass over the holdings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holderscope.functions import measures
from holderscope.functions.numbers import square
from holderscope.operators.joins import aggregate_by_keys
from holderscope.operators.timeseries import entity_window, quarters_since_previous
from holderscope.plans.classes import (
    TRADING_CLASSES,
    class_column_name,
    class_share_aggregates,
)
from holderscope.plans.holdings import SECURITY_DATE_KEY
from holderscope.plans.market import (
    MARKET_VALUE_COLUMNS,
    filter_with_shares_outstanding,
)
from holderscope.sources.schemas import PANEL_SCHEMA

METRIC_COLUMNS = ("numowners", "io_total", "ioc_hhi", "dbreadth")
OWNERSHIP_COLUMNS = ("io_missing", "ior", "io_g1")


def aggregate_security_totals(
    holdings: DataFrame, extra_keys: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute the counts and sums per security and report date that all measures derive from.

    ``extra_keys`` lists additional columns to group by.
    """
    return aggregate_by_keys(
        holdings,
        [*SECURITY_DATE_KEY, *extra_keys],
        numowners=F.count("*"),
        numinst=F.max("num_inst"),
        newinst=F.sum("first_report"),
        oldinst=F.sum("last_report"),
        io_total=F.sum("shares_adj"),
        io_ss=F.sum(square("shares_adj")),
        **extra_aggs,
    )


def add_metrics(totals: DataFrame) -> DataFrame:
    """Add concentration, change in breadth and their intermediate terms to security totals.

    Breadth is compared with the last date on which the security had any holder, however far back.
    """
    window = entity_window("permno")
    with_terms = totals.withColumns(
        {
            "ioc_hhi": measures.concentration(),
            "d_owner": measures.continuing_owners(),
            "lag_rdate": F.lag("rdate").over(window),
            "lag_numinst": F.lag("numinst").over(window),
            "lag_d_owner": F.lag(measures.continuing_owners()).over(window),
            "lag_quarters": quarters_since_previous("permno"),
        }
    )
    return with_terms.withColumn("dbreadth", measures.breadth_change())


def join_to_market_spine(security_metrics: DataFrame, market: DataFrame) -> DataFrame:
    """Left join onto all security-quarters with shares outstanding, even those with no holders."""
    return filter_with_shares_outstanding(market).join(
        security_metrics, list(SECURITY_DATE_KEY), "left"
    )


def add_ownership(spine: DataFrame) -> DataFrame:
    """Add the ownership ratio and its two data quality flags."""
    return spine.withColumns(
        {
            "io_missing": measures.ownership_missing(),
            "ior": measures.ownership_ratio("io_total"),
            "io_g1": measures.ownership_above_one(),
        }
    )


def class_ratio_columns() -> dict[str, Column]:
    """Return an ownership ratio expression for each trading class, based on its total shares."""
    return {
        class_column_name("io", name): measures.ownership_ratio(
            class_column_name("shares", name)
        )
        for name in TRADING_CLASSES
    }


def base_panel(holdings: DataFrame, market: DataFrame) -> DataFrame:
    """Build the panel without class ratios. Unheld securities get null metrics and a zero ratio."""
    spine = join_to_market_spine(
        add_metrics(aggregate_security_totals(holdings)), market
    )
    return add_ownership(spine).select(
        *SECURITY_DATE_KEY, *METRIC_COLUMNS, *MARKET_VALUE_COLUMNS, *OWNERSHIP_COLUMNS
    )


def build_full_panel(holdings_with_classes: DataFrame, market: DataFrame) -> DataFrame:
    """Build the full panel from holdings that include their manager's class counts."""
    return build_panel_from_totals(
        aggregate_security_totals(holdings_with_classes, **class_share_aggregates()),
        market,
    )


def build_panel_from_totals(totals: DataFrame, market: DataFrame) -> DataFrame:
    """Build the full panel from security totals that include shares per class."""
    spine = add_ownership(join_to_market_spine(add_metrics(totals), market))
    return spine.withColumns(class_ratio_columns()).select(PANEL_SCHEMA.names)
