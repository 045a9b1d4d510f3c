"""Composition of the pipeline stages, from the raw tables to the ownership panel."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.classes import with_class_counts
from holderscope.plans.filings import build_filing_calendar, reports
from holderscope.plans.holdings import (
    SECURITY_DATE_KEY,
    build_adjusted_positions,
    filter_valid_holdings,
    build_bucketed_holdings,
    deduplicate_positions,
    lines_with_quotes,
    map_to_securities,
    join_codes_to_market,
    build_report_holdings,
    filter_usable_positions,
    value_holdings,
    add_portfolio_weights,
)
from holderscope.plans.identifiers import build_code_map
from holderscope.plans.market import build_quarterly_market
from holderscope.plans.panel import (
    METRIC_COLUMNS,
    add_metrics,
    base_panel,
    build_full_panel,
    aggregate_security_totals,
)
from holderscope.sources.schemas import HOLDINGS_SCHEMA, POSITIONS_SCHEMA
from holderscope.sources.tables import SourceFolder


@dataclass(frozen=True, eq=False)
class Build:
    """Lazy query plans for a period's derived tables. Nothing runs until an action is called.

    ``tables`` maps the names in :data:`holderscope.sources.schemas.SOURCE_SCHEMAS` to DataFrames
    from any source, such as files, a catalog or a database.
    """

    tables: Mapping[str, DataFrame]
    period: Period = DEFAULT_PERIOD

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
    ) -> Self:
        """Create a build from the Parquet tables in a source folder."""
        return cls(SourceFolder(spark, folder), period)

    @cached_property
    def market(self) -> DataFrame:
        """Split-adjusted market data per security and quarter."""
        return build_quarterly_market(self.tables["market_monthly"], self.period)

    @cached_property
    def calendar(self) -> DataFrame:
        """The earliest vintage of each report in the period, with entry and exit flags."""
        return build_filing_calendar(reports(self.tables["filings"]), self.period)

    @cached_property
    def codes(self) -> DataFrame:
        """Mapping from filed codes to securities."""
        return build_code_map(self.tables["id_history"])

    @cached_property
    def positions(self) -> DataFrame:
        """Filed positions that are eligible for the holdings table."""
        return filter_usable_positions(self.tables["positions"], self.period)

    @cached_property
    def lines(self) -> DataFrame:
        """Shares as filed per manager, vintage and security."""
        return deduplicate_positions(map_to_securities(self.positions, self.codes))

    @cached_property
    def quoted_codes(self) -> DataFrame:
        """Market data keyed by filed code and vintage."""
        return join_codes_to_market(self.codes, self.market)

    @cached_property
    def vintage_holdings(self) -> DataFrame:
        """Split-adjusted shares per manager, vintage and security."""
        return build_adjusted_positions(
            self.positions.select(POSITIONS_SCHEMA.names), self.quoted_codes
        )

    @cached_property
    def holdings(self) -> DataFrame:
        """Split-adjusted shares per security, report date and manager."""
        holdings = build_report_holdings(
            self.positions, self.calendar, self.quoted_codes
        )
        return holdings.select(HOLDINGS_SCHEMA.names)

    @cached_property
    def holdings_to_save(self) -> DataFrame:
        """Holdings partitioned to match the output file layout."""
        holdings = build_bucketed_holdings(
            self.positions, self.calendar, self.quoted_codes
        )
        return holdings.select(HOLDINGS_SCHEMA.names)

    @cached_property
    def held(self) -> DataFrame:
        """Valid holdings, meaning those that count towards ownership."""
        return filter_valid_holdings(self.holdings)

    @cached_property
    def held_by_position(self) -> DataFrame:
        """Valid holdings, partitioned by manager and security for time series operations."""
        position_key = ["mgrno", "permno"]
        holdings = build_report_holdings(
            self.positions, self.calendar, self.quoted_codes, position_key
        )
        return filter_valid_holdings(holdings.select(HOLDINGS_SCHEMA.names))

    def lines_with_quotes(self, estimated_rows: int = 0) -> DataFrame:
        """Return the filing lines for valid quarter-end holdings, joined to security quotes."""
        return lines_with_quotes(
            self.positions, self.calendar, self.codes, self.market, estimated_rows
        )

    def held_under(self, calendar: DataFrame) -> DataFrame:
        """Return valid holdings for the given filing calendar, including all of its columns.

        This is the cheapest way to add manager attributes: joining them to the calendar first
        avoids another shuffle of the large holdings table.
        """
        return filter_valid_holdings(
            build_report_holdings(self.positions, calendar, self.quoted_codes)
        )

    @cached_property
    def held_with_classes(self) -> DataFrame:
        """Valid holdings with their manager's trading class counts."""
        return self.held_under(
            with_class_counts(self.calendar, self.tables["manager_classes"])
        )

    @cached_property
    def valued(self) -> DataFrame:
        """Priced holdings with their market value, ownership stake and portfolio weight."""
        return add_portfolio_weights(value_holdings(self.held, self.market))

    @cached_property
    def metrics(self) -> DataFrame:
        """Owner counts, concentration, breadth and their components by security and report date."""
        return add_metrics(aggregate_security_totals(self.held))

    @cached_property
    def base_panel(self) -> DataFrame:
        """The panel without class ratios. Does not require manager classifications."""
        return base_panel(self.held, self.market)

    @cached_property
    def panel(self) -> DataFrame:
        """The security-by-quarter ownership panel."""
        return build_full_panel(self.held_with_classes, self.market)


def security_metrics(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return owner count, shares held, concentration and change in breadth per held security."""
    return Build.from_folder(spark, folder, period).metrics.select(
        *SECURITY_DATE_KEY, *METRIC_COLUMNS
    )


def breadth_components(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the components of the change in breadth, including the lag to the comparison date."""
    current_cols = ("numowners", "numinst", "newinst", "oldinst", "d_owner")
    lag_cols = ("lag_rdate", "lag_numinst", "lag_d_owner", "lag_quarters")
    return Build.from_folder(spark, folder, period).metrics.select(
        *SECURITY_DATE_KEY, *current_cols, *lag_cols
    )


def valued_holdings(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return holdings valued at report-date prices, with ownership stake and portfolio weight."""
    return Build.from_folder(spark, folder, period).valued
