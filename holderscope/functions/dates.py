"""Calendar arithmetic on date columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_end(column: Column | str) -> Column:
    """Return the last calendar day of the date's month."""
    return F.last_day(column)


def quarter_end(column: Column | str, shift: int = 0) -> Column:
    """Return the last calendar day of the date's quarter, offset by ``shift`` quarters."""
    return F.last_day(F.add_months(F.trunc(column, "quarter"), 3 * shift + 2))


def is_quarter_end(column: str) -> Column:
    """Return whether the date is the last day of a calendar quarter."""
    return F.col(column) == quarter_end(column)


def quarter_index(column: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar quarter."""
    return F.year(column) * 4 + F.quarter(column)
