"""Build split-adjusted holdings per security, report date and manager from filed positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holderscope.functions.dates import is_quarter_end
from holderscope.functions.measures import adjusted_shares
from holderscope.functions.numbers import all_present, is_positive, or_zero
from holderscope.operators.joins import (
    repartition_by_keys,
    lookup_join,
    shuffle_join,
    aggregate_by_keys,
    with_group_aggregates,
)
from holderscope.period import Period
from holderscope.plans.filings import REPORT_KEY, VINTAGE_KEY
from holderscope.plans.market import (
    key_by_vintage,
    filter_priced_securities,
    build_quote_histories,
)
from holderscope.sources.saved_table import buckets_per_quarter

HOLDING_KEY = ("permno", "rdate", "mgrno")
SECURITY_DATE_KEY = ("permno", "rdate")


def is_valid_position() -> Column:
    """Return a predicate for raw positions with a manager, vintage, CUSIP and positive shares."""
    return all_present(*VINTAGE_KEY, "cusip") & is_positive("shares")


def filter_usable_positions(positions: DataFrame, period: Period) -> DataFrame:
    """Keep positions with positive shares in vintages covered by the period's market table.

    The market join would drop other vintages anyway; filtering here enables predicate pushdown.
    """
    return positions.filter(
        is_positive("shares") & period.to_quarter_end().contains("fdate")
    )


def map_to_securities(positions: DataFrame, code_map: DataFrame) -> DataFrame:
    """Join each position to every security its CUSIP maps to, dropping unmatched CUSIPs."""
    return lookup_join(positions, code_map, ["cusip"], "inner")


def deduplicate_positions(positions: DataFrame) -> DataFrame:
    """Deduplicate by manager, vintage and security, taking the maximum shares, never the sum."""
    return aggregate_by_keys(
        positions, [*VINTAGE_KEY, "permno"], shares=F.max("shares")
    )


def adjust_for_splits(positions: DataFrame, market: DataFrame) -> DataFrame:
    """Scale positions by their vintage's split factor, since shares are filed as of that date.

    Positions with no market row on that date are dropped, which leaves only common stock.
    """
    matched = lookup_join(
        positions, key_by_vintage(market), ["permno", "fdate"], "inner"
    )
    return matched.withColumn("shares_adj", adjusted_shares())


def join_codes_to_market(code_map: DataFrame, market: DataFrame) -> DataFrame:
    """Return the market row of every mapped security for each CUSIP and vintage."""
    return lookup_join(key_by_vintage(market), code_map, ["permno"], "inner")


def build_adjusted_positions(
    positions: DataFrame, cusip_quotes: DataFrame, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the largest position per manager, vintage and security, adjusted for splits.

    A single join on CUSIP and vintage avoids a shuffle of the positions, reduces skew from widely
    held CUSIPs, and filters to common stock before deduplication.
    Positions assigned to reports are deduplicated per ``rdate`` and keep their report columns.
    If given, ``partition_cols`` sets the partitioning of both the deduplication and the result.
    """
    return _deduplicate_and_adjust(
        _join_quotes(positions, cusip_quotes), partition_cols
    )


def _join_quotes(positions: DataFrame, cusip_quotes: DataFrame) -> DataFrame:
    return lookup_join(positions, cusip_quotes, ["cusip", "fdate"], "inner").drop(
        "cusip"
    )


def _deduplicate_and_adjust(
    positions: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    keys = dict.fromkeys([*SECURITY_DATE_KEY, "fdate", "mgrno", *partition_cols])
    deduplicated = aggregate_by_keys(
        positions.repartition(*partition_cols) if partition_cols else positions,
        [name for name in keys if name in positions.columns],
        **{name: F.max(name) for name in positions.columns if name not in keys},
    )
    return deduplicated.withColumn("shares_adj", adjusted_shares())


def assign_to_reports(
    positions: DataFrame, calendar: DataFrame, join_keys: Sequence[str] = VINTAGE_KEY
) -> DataFrame:
    """Join each position to every report that uses its vintage, adding the report's columns."""
    return lookup_join(positions, calendar, join_keys, "inner")


def build_report_holdings(
    positions: DataFrame,
    calendar: DataFrame,
    cusip_quotes: DataFrame,
    partition_cols: Sequence[str] = SECURITY_DATE_KEY,
) -> DataFrame:
    """Build the adjusted holdings for each report in the calendar, keeping all calendar columns.

    Deduplication runs last, so a downstream aggregation, window or join on ``partition_cols``
    can reuse its shuffle.
    """
    with_quotes = _join_quotes(
        positions.select(*VINTAGE_KEY, "cusip", "shares"), cusip_quotes
    )
    return _deduplicate_and_adjust(
        assign_to_reports(with_quotes, calendar), partition_cols
    )


def build_bucketed_holdings(
    positions: DataFrame, calendar: DataFrame, cusip_quotes: DataFrame
) -> DataFrame:
    """Build report holdings partitioned by date and security bucket, so writing needs no shuffle.

    Market columns make up most of an output row, so they are joined last and shuffled only once.
    The report join uses the date as its first key, so per-date values compress well in the shuffle.
    """
    by_date = assign_to_reports(positions, calendar, ["fdate", "mgrno"])
    with_reports = by_date.select(
        *calendar.drop("mgrno").columns, "cusip", "mgrno", "shares"
    )
    bucket = F.pmod(
        F.xxhash64("permno"), F.lit(buckets_per_quarter(positions.sparkSession))
    )
    bucketed = cusip_quotes.withColumn("bucket", bucket)
    return build_adjusted_positions(with_reports, bucketed, ["rdate", "bucket"]).drop(
        "bucket"
    )


def filter_valid_holdings(holdings: DataFrame) -> DataFrame:
    """Keep holdings with positive adjusted shares, which excludes zero or null split factors."""
    return holdings.filter("shares_adj > 0")


def filter_quarter_ends(holdings: DataFrame) -> DataFrame:
    """Select shares held on calendar quarter ends, the only dates comparable across quarters."""
    return holdings.filter(is_quarter_end("rdate")).select(*HOLDING_KEY, "shares_adj")


def lines_with_quotes(
    positions: DataFrame,
    calendar: DataFrame,
    code_map: DataFrame,
    market: DataFrame,
    estimated_rows: int = 0,
) -> DataFrame:
    """Return valid line items of quarter-end reports, each with its security's full ``quotes`` map.

    Deduplicating to the largest line item per holding is deferred to the next shuffle. A position's
    vintages are pivoted to one row per year for both joins, and pricing needs no further join.
    ``estimated_rows`` is the approximate number of positions, if known.
    """
    year = F.year("fdate").alias("year")
    quarterly = positions.filter(is_quarter_end("fdate")).select(
        year, F.quarter("fdate").alias("quarter"), "mgrno", "cusip", "shares"
    )
    max_shares = (
        or_zero(F.max(F.when(F.col("quarter") == n, F.col("shares"))))
        for n in (1, 2, 3, 4)
    )
    keys = ["year", "mgrno"]
    yearly = aggregate_by_keys(
        repartition_by_keys(quarterly, keys, estimated_rows),
        [*keys, "cusip"],
        shares=F.array(*max_shares),
    )
    yearly_reports = aggregate_by_keys(
        calendar.filter(is_quarter_end("fdate") & is_quarter_end("rdate")),
        [year, "mgrno"],
        reports=F.sort_array(F.collect_list(F.struct("rdate", "fdate"))),
    )
    # Manager-level columns go first; with no nulls, rows share a prefix that compresses well.
    with_reports = assign_to_reports(yearly, yearly_reports, keys).select(
        "mgrno", "reports", "shares", "cusip"
    )
    # Spark estimates a map as one entry, so without the hint it would broadcast far too much data.
    histories = lookup_join(
        build_quote_histories(market).hint("merge"), code_map, ["permno"], "inner"
    )
    with_quotes = shuffle_join(with_reports, histories, ["cusip"])
    line_items = with_quotes.select("*", F.inline("reports")).withColumns(
        {
            "shares": F.nullifzero(F.element_at("shares", F.quarter("fdate"))),
            "cfacshr": F.col("quotes")[F.col("fdate")]["cfacshr"],
        }
    )
    return filter_valid_holdings(
        line_items.select(*HOLDING_KEY, adjusted_shares().alias("shares_adj"), "quotes")
    )


def value_holdings(holdings: DataFrame, market: DataFrame) -> DataFrame:
    """Compute each holding's dollar value and stake on the report date, dropping unpriced ones."""
    quotes = filter_priced_securities(market).select(*SECURITY_DATE_KEY, "p", "tso")
    # Only quarter ends have quotes. The explicit filter lets a job reuse these rows for trades.
    return value_quoted_holdings(
        lookup_join(filter_quarter_ends(holdings), quotes, SECURITY_DATE_KEY, "inner")
    )


def value_quoted_holdings(holdings: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute dollar value and stake for holdings that have the report date's ``p`` and ``tso``."""
    value_exprs = ("shares_adj * p AS value_usd", "shares_adj / tso AS stake")
    return holdings.selectExpr(
        *REPORT_KEY, "permno", "shares_adj", *value_exprs, *extra_cols
    )


def add_portfolio_weights(holdings: DataFrame) -> DataFrame:
    """Add ``weight``, each holding's fraction of its manager's portfolio value."""
    with_portfolio = with_group_aggregates(
        holdings, REPORT_KEY, portfolio_value=F.sum("value_usd")
    )
    return with_portfolio.selectExpr(
        *holdings.columns, "value_usd / portfolio_value AS weight"
    )
