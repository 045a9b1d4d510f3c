"""Column expressions for market and ownership measures, using the standard column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holderscope.functions.numbers import to_indicator, nan_to_null, or_zero

# Shares outstanding are published in thousands, and market value is reported in millions.
THOUSAND = 1e3
MILLION = 1e6


def adjusted_price() -> Column:
    """Return the split-adjusted price, or null if the adjustment factor is zero.

    A negative source price only indicates a quote, so the sign is ignored.
    """
    return F.try_divide(F.abs(nan_to_null("mthprc")), nan_to_null("mthcumfacpr"))


def adjusted_shares_outstanding() -> Column:
    """Return the split-adjusted number of shares outstanding."""
    return nan_to_null("shrout") * nan_to_null("mthcumfacshr") * THOUSAND


def market_value() -> Column:
    """Return the market value in millions of dollars."""
    return F.col("p") * F.col("tso") / MILLION


def adjusted_shares() -> Column:
    """Return the split-adjusted share count of a filed position."""
    return F.expr("shares * cfacshr")


def concentration() -> Column:
    """Return the Herfindahl index of a security's institutional holders, from 1/owners to 1."""
    return F.expr("try_divide(io_ss, io_total * io_total)")


def continuing_owners() -> Column:
    """Return the number of holders that file again in the next quarter."""
    return F.expr("numowners - oldinst")


def breadth_change() -> Column:
    """Return the change in owners, net of filer entries and exits, over the lagged filer count.

    Follows Lehavy and Sloan (2008), "Investor recognition and stock returns".
    """
    return F.expr("((numowners - newinst) - lag_d_owner) / lag_numinst")


def ownership_ratio(shares: Column | str) -> Column:
    """Return shares as an uncapped fraction of shares outstanding, treating null shares as zero."""
    return F.try_divide(or_zero(shares), "tso")


def ownership_missing() -> Column:
    """Return an indicator that is 1 when no institution reports the security."""
    return to_indicator(F.col("io_total").isNull())


def ownership_above_one() -> Column:
    """Return an indicator that is 1 when reported shares exceed shares outstanding."""
    return to_indicator(ownership_ratio("io_total") > 1)
