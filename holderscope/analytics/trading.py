"""Infer trades from consecutive holdings and compute manager and security trading metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holderscope.analytics.portfolios import describe_portfolios
from holderscope.functions.binomial import expected_deviation
from holderscope.functions.dates import quarter_end
from holderscope.functions.numbers import sum_if, weighted_mean
from holderscope.operators.joins import (
    lookup_join,
    aggregate_by_keys,
    with_date_aggregates,
)
from holderscope.operators.timeseries import (
    pair_with_previous_quarter,
    consecutive_run_id,
    is_run_start,
)
from holderscope.period import DEFAULT_PERIOD, Period
from holderscope.plans.build import Build
from holderscope.plans.classes import MANAGER_YEAR_KEY
from holderscope.plans.filings import REPORT_KEY
from holderscope.plans.holdings import (
    HOLDING_KEY,
    SECURITY_DATE_KEY,
    filter_quarter_ends,
    value_quoted_holdings,
)
from holderscope.sources.storage import materialize

TRAITS = (
    "log_holdings",
    "log_stake",
    "weight_hhi",
    "block_weight",
    "turnover",
    "exit_rate",
)
MIN_TRADERS = 5
CHURN_QUARTERS = 4


def _pair_adjacent_quarters(
    holdings: DataFrame, *extra_cols: str, together: Sequence[str] = (), size: int = 0
) -> DataFrame:
    """Pair adjacent quarters into ``_before`` and ``_now`` columns for shares and extra columns."""
    shares = holdings.withColumnRenamed("shares_adj", "shares")
    position_key = ["mgrno", "permno"]
    value_cols = [*extra_cols, "shares"]
    paired = pair_with_previous_quarter(
        shares, position_key, *value_cols, together=together, size=size
    )
    return paired.fillna(0, ["shares_before", "shares_now"])


def infer_trades(holdings: DataFrame) -> DataFrame:
    """Classify each position per quarter as opened, closed, increased, decreased or unchanged.

    Only managers with holdings at both ends of the quarter are included, so that starting, pausing
    or ceasing to report is not treated as a trade.
    """
    nonempty_reports = filter_quarter_ends(holdings).select(*REPORT_KEY).distinct()
    consecutive_reports = nonempty_reports.withColumn(
        "new", is_run_start("mgrno")
    ).filter(~F.col("new"))
    shares_before = F.col("shares_before")
    shares_now = F.col("shares_now")
    trade_type = (
        F.when(shares_before == 0, "opened")
        .when(shares_now == 0, "closed")
        .when(shares_now > shares_before, "increased")
        .when(shares_now < shares_before, "decreased")
        .otherwise("unchanged")
    )
    return lookup_join(
        _pair_adjacent_quarters(filter_quarter_ends(holdings)),
        consecutive_reports,
        REPORT_KEY,
        "inner",
    ).select(
        *REPORT_KEY, "permno", shares_before, shares_now, trade_type.alias("trade_type")
    )


def _get_trading_prices(market: DataFrame) -> DataFrame:
    """Return the trade ``price`` and next quarter's ``next_price`` per security and quarter."""
    report_dates = F.posexplode(
        F.array(*(quarter_end("qdate", shift) for shift in (-1, 0, 1)))
    )
    quotes = market.filter(F.col("p") > 0).repartition("permno")
    next_price, current_price, previous_price = (
        F.max(F.when(F.col("age") == age, F.col("p"))) for age in range(3)
    )
    return aggregate_by_keys(
        quotes.select("permno", report_dates.alias("age", "rdate"), "p"),
        SECURITY_DATE_KEY,
        price=F.coalesce(current_price, previous_price),
        next_price=F.coalesce(next_price, current_price),
    )


def _add_line_prices(positions: DataFrame) -> DataFrame:
    """Derive trade prices from each row's ``quotes``, plus ``tso`` if the row can be valued."""
    dates = (quarter_end("rdate", -1), F.col("rdate"), quarter_end("rdate", 1))
    quotes = [F.col("quotes")[day] for day in dates]
    previous_price, current_price, next_price = (
        F.when(quote["p"] > 0, quote["p"]) for quote in quotes
    )
    tso = quotes[1]["tso"]
    return positions.select(
        *HOLDING_KEY,
        "shares_adj",
        F.coalesce(current_price, previous_price).alias("price"),
        F.coalesce(next_price, current_price).alias("next_price"),
        F.when(current_price.isNotNull() & (tso > 0), tso).alias("tso"),
    )


def _pair_by_manager(priced_holdings: DataFrame, size: int) -> DataFrame:
    """Pair all value columns across adjacent quarters, partitioned by manager and year.

    Calls on the same holdings within a job reuse the shuffle.
    """
    quote_cols = priced_holdings.drop(*HOLDING_KEY, "shares_adj").columns
    return _pair_adjacent_quarters(
        priced_holdings, *quote_cols, together=["mgrno"], size=size
    )


def _value_by_manager(priced_holdings: DataFrame, size: int) -> DataFrame:
    """Compute the value of priced holdings, partitioned by manager and ``year``."""
    column_mapping = {"shares_now": "shares_adj", "price_now": "p", "tso_now": "tso"}
    holdings = _pair_by_manager(priced_holdings, size).withColumnsRenamed(
        column_mapping
    )
    return value_quoted_holdings(holdings.filter(F.isnotnull("tso")), "year")


def measure_turnover(
    holdings: DataFrame, market: DataFrame | None = None, size: int = 0
) -> DataFrame:
    """Compute dollars bought and sold, turnover and exit rate per manager and quarter.

    Turnover is dollars traded over mean portfolio value; exit rate is the fraction of positions
    closed. Both ends of a quarter use the same price, the later one if available, so that price
    moves alone cause no turnover. Holdings are priced in their existing partitions, then paired
    and aggregated in one shuffle by manager and year.

    ``market`` can be omitted for quarter-end holdings that already have ``price`` and
    ``next_price``. ``size`` is the estimated row count of the holdings, if known.
    """
    if market is not None:
        holdings = lookup_join(
            filter_quarter_ends(holdings),
            _get_trading_prices(market),
            SECURITY_DATE_KEY,
        )
    shares_before = F.col("shares_before")
    shares_now = F.col("shares_now")
    price = F.coalesce("price_now", "next_price_before")
    totals = aggregate_by_keys(
        _pair_by_manager(holdings, size),
        [*REPORT_KEY, "year"],
        bought_usd=sum_if(
            shares_now > shares_before, price * (shares_now - shares_before)
        ),
        sold_usd=sum_if(
            shares_now < shares_before, price * (shares_before - shares_now)
        ),
        mean_value=F.sum(price * (shares_before + shares_now) / 2),
        held_before=F.count_if(shares_before > 0),
        held_now=F.count_if(shares_now > 0),
        closed=F.count_if(shares_now == 0),
    )
    return totals.filter((F.col("held_before") > 0) & (F.col("held_now") > 0)).select(
        *REPORT_KEY,
        "bought_usd",
        "sold_usd",
        ((F.col("bought_usd") + F.col("sold_usd")) / F.col("mean_value")).alias(
            "turnover"
        ),
        (F.col("closed") / F.col("held_before")).alias("exit_rate"),
    )


def compute_yearly_traits(portfolios: DataFrame, turnover: DataFrame) -> DataFrame:
    """Average the six diversification and trading traits per manager and year.

    Each input has one row per report, and only quarters present in both are included. A single
    shuffle by manager and year covers the matching, the averaging and a later join on those keys.
    """
    log_cols = {
        "log_holdings": F.log("holding_count"),
        "log_stake": F.log("mean_stake"),
    }
    combined = portfolios.withColumns(log_cols).unionByName(
        turnover, allowMissingColumns=True
    )
    quarterly_traits = aggregate_by_keys(
        combined.withColumn("year", F.year("rdate")).repartition(*MANAGER_YEAR_KEY),
        [*MANAGER_YEAR_KEY, "rdate"],
        sides=F.count("*"),
        **{name: F.max(name) for name in TRAITS},
    )
    return aggregate_by_keys(
        quarterly_traits.filter(F.col("sides") == 2),
        MANAGER_YEAR_KEY,
        quarter_count=F.count("*").cast("int"),
        **{name: F.avg(name) for name in TRAITS},
    )


def aggregate_flows(trades: DataFrame) -> DataFrame:
    """Aggregate buyers, sellers and split-adjusted shares traded per security and quarter."""
    change = F.col("shares_now") - F.col("shares_before")
    return aggregate_by_keys(
        trades,
        SECURITY_DATE_KEY,
        buyers=F.count_if(change > 0),
        sellers=F.count_if(change < 0),
        opened_count=F.count_if(F.col("shares_before") == 0),
        closed_count=F.count_if(F.col("shares_now") == 0),
        shares_bought=sum_if(change > 0, change),
        shares_sold=sum_if(change < 0, -change),
    )


def measure_herding(flows: DataFrame, min_traders: int = MIN_TRADERS) -> DataFrame:
    """Compute each security's buy/sell imbalance beyond that expected from independent traders.

    Follows Lakonishok, Shleifer and Vishny (1992), "The impact of institutional trading on stock
    prices". Securities with fewer than ``min_traders`` traders count towards the market buy share
    but are excluded from the output.
    """
    traders = (F.col("buyers") + F.col("sellers")).alias("traders")
    counts = materialize(flows.select(*SECURITY_DATE_KEY, "buyers", traders))
    actively_traded = with_date_aggregates(
        counts, market_buy_share=F.try_divide(F.sum("buyers"), F.sum("traders"))
    ).filter(F.col("traders") >= min_traders)
    return actively_traded.select(
        *SECURITY_DATE_KEY,
        "traders",
        "market_buy_share",
        F.abs(F.col("buyers") / F.col("traders") - F.col("market_buy_share")).alias(
            "imbalance"
        ),
        expected_deviation(F.col("traders"), F.col("market_buy_share")).alias(
            "expected_imbalance"
        ),
    ).withColumn("herding", F.col("imbalance") - F.col("expected_imbalance"))


def measure_investor_horizon(
    valued_holdings: DataFrame, turnover: DataFrame
) -> DataFrame:
    """Compute the share-weighted churn (trailing four-quarter mean turnover) of security holders.

    Follows Gaspar, Massa and Matos (2005), "Shareholder investment horizons and the market for
    corporate control".
    """
    window_end_dates = F.explode(
        F.array([quarter_end("rdate", shift) for shift in range(CHURN_QUARTERS)])
    )
    exploded_turnover = turnover.select(
        "mgrno", window_end_dates.alias("rdate"), "turnover"
    )
    return aggregate_by_keys(
        lookup_join(
            valued_holdings,
            aggregate_by_keys(exploded_turnover, REPORT_KEY, churn=F.avg("turnover")),
            REPORT_KEY,
        ),
        SECURITY_DATE_KEY,
        rated_owners=F.count("churn"),
        holder_turnover=weighted_mean(F.col("churn"), F.col("shares_adj")),
    )


def find_spells(holdings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive quarters in which a manager holds a security."""
    return aggregate_by_keys(
        filter_quarter_ends(holdings).withColumn(
            "spell", consecutive_run_id("mgrno", "permno")
        ),
        ["mgrno", "permno", "spell"],
        start_rdate=F.min("rdate"),
        end_rdate=F.max("rdate"),
        quarter_count=F.count("*").cast("int"),
        peak_shares=F.max("shares_adj"),
    ).drop("spell")


def position_changes(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Infer each manager's quarterly trades from its split-adjusted holdings."""
    return infer_trades(Build.from_folder(spark, folder, period).held_by_position)


def manager_turnover(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute each manager's quarterly portfolio turnover."""
    build = Build.from_folder(spark, folder, period)
    return measure_turnover(build.held, build.market)


def manager_year_traits(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the yearly diversification and trading traits used to classify managers."""
    build = Build.from_folder(spark, folder, period)
    row_count = build.tables["positions"].count()
    priced_holdings = _add_line_prices(build.lines_with_quotes(row_count))
    portfolios = describe_portfolios(
        _value_by_manager(priced_holdings, row_count), gathered_by=MANAGER_YEAR_KEY
    )
    return compute_yearly_traits(
        portfolios, measure_turnover(priced_holdings, size=row_count)
    )


def security_flows(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate institutional buying and selling per security and quarter."""
    return aggregate_flows(position_changes(spark, folder, period))


def security_herding(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute quarterly herding for each security traded by at least five managers."""
    return measure_herding(security_flows(spark, folder, period))


def investor_horizon(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate each security's investor horizon from holder turnover rather than trading class."""
    build = Build.from_folder(spark, folder, period)
    return measure_investor_horizon(
        build.valued, measure_turnover(build.held, build.market)
    )


def holding_spells(
    spark: SparkSession, folder: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the continuous holding periods for each manager and security."""
    return find_spells(Build.from_folder(spark, folder, period).held_by_position)
