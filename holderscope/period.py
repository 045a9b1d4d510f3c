"""The date range covered by a build."""

import calendar
import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"period ends on {self.end}, before it starts on {self.start}"
            )

    def __str__(self) -> str:
        return f"{self.start}/{self.end}"

    def contains(self, column: str) -> Column:
        """Return whether a date column falls within the period."""
        return F.expr(
            f"{column} >= DATE '{self.start}' AND {column} <= DATE '{self.end}'"
        )

    def to_quarter_end(self) -> "Period":
        """Return the period extended to the end of its last calendar quarter."""
        year = self.end.year
        month = 3 * math.ceil(self.end.month / 3)
        return Period(
            self.start, date(year, month, calendar.monthrange(year, month)[1])
        )


DEFAULT_PERIOD = Period(date(2020, 1, 1), date(2025, 12, 31))
