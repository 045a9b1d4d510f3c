"""Least squares from sufficient statistics. Only the normal equations reach the driver."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from itertools import combinations_with_replacement, groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from holderscope.functions.numbers import square, sum_if
from holderscope.operators.joins import lookup_by_date, aggregate_by_keys
from holderscope.sources.schemas import DATE, DOUBLE, STRING, make_schema
from holderscope.sources.storage import create_literal_df

# Relative tolerance below which variation is treated as floating-point noise.
NUMERICAL_TOLERANCE = 1e-12

# A fixed-effects slope is undefined if the regressor's residual variation is below this threshold.
MIN_WITHIN_VARIATION = 1e-9


@dataclass(frozen=True)
class Moments:
    """The means and population covariance matrix of a set of columns."""

    means: np.ndarray
    covariance: np.ndarray

    @staticmethod
    def aggregates(columns: Sequence[str]) -> dict[str, Column]:
        """Return the aggregate expressions whose results :meth:`from_row` reads."""
        pairs = combinations_with_replacement(columns, 2)
        return {
            "means": F.array(*map(F.avg, columns)),
            "covariances": F.array(*(F.covar_pop(*pair) for pair in pairs)),
        }

    @classmethod
    def from_row(cls, row: Row) -> "Moments":
        """Build moments from an aggregated row. Nulls from empty input become zeros."""
        means = np.nan_to_num(np.array(row.means, dtype=float))
        upper = np.zeros((len(means), len(means)))
        upper[np.triu_indices(len(means))] = np.nan_to_num(
            np.array(row.covariances, dtype=float)
        )
        return cls(means, upper + np.triu(upper, 1).T)

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> "Moments":
        """Compute the moments of the given columns over all rows."""
        return cls.from_row(
            aggregate_by_keys(df, [], **cls.aggregates(columns)).first()
        )

    @property
    def deviations(self) -> np.ndarray:
        """The standard deviations, exactly zero for constant columns."""
        std_devs = np.sqrt(np.diag(self.covariance))
        return np.where(
            std_devs > NUMERICAL_TOLERANCE * np.abs(self.means), std_devs, 0.0
        )

    @property
    def scales(self) -> np.ndarray:
        """The inverse standard deviations used to standardise, zero for constant columns."""
        std_devs = self.deviations
        return np.divide(1, std_devs, out=np.zeros_like(std_devs), where=std_devs > 0)

    @property
    def correlation(self) -> np.ndarray:
        """The correlation matrix, with zeros in the row and column of each constant variable."""
        return self.covariance * np.outer(self.scales, self.scales)


@dataclass(frozen=True)
class RegressionFit:
    """OLS coefficients for one date, intercept first.

    If ``unique`` is false, the system is rank-deficient and this is one of many solutions.
    """

    rdate: date
    coefficients: list[float]
    unique: bool


def fit_by_date(
    df: DataFrame, outcome: str, regressors: Sequence[str]
) -> list[RegressionFit]:
    """Fit an OLS regression with an intercept for each report date."""
    moments_by_date = aggregate_by_keys(
        df, ["rdate"], **Moments.aggregates([*regressors, outcome])
    )
    return [
        _solve_ols(row.rdate, Moments.from_row(row))
        for row in sorted(moments_by_date.collect())
    ]


def _solve_ols(rdate: date, moments: Moments) -> RegressionFit:
    correlation = moments.correlation
    standardised, _, rank, _ = np.linalg.lstsq(
        correlation[:-1, :-1], correlation[:-1, -1], NUMERICAL_TOLERANCE
    )
    slopes = standardised * moments.scales[:-1] * moments.deviations[-1]
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    return RegressionFit(
        rdate, [float(intercept), *slopes.tolist()], bool(rank == len(slopes))
    )


def fit_two_way_fixed_effects(df: DataFrame, unit_col: str) -> DataFrame:
    """Regress ``y`` on ``x`` with unit and date fixed effects for each ``outcome``.

    ``outcome`` must have low cardinality. The panel may be unbalanced. Unit effects are removed by
    demeaning and date effects by solving one equation per date, which is exact and needs no
    iteration. Standard errors are clustered by unit.
    """
    with_effects = lookup_by_date(
        df, _estimate_date_effects(df, unit_col), ["outcome", "rdate"]
    )
    x = F.col("x") - F.col("x_effect")
    y = F.col("y") - F.col("y_effect")
    unit_stats = aggregate_by_keys(
        with_effects,
        ["outcome", unit_col],
        n=F.count("*"),
        xx=F.regr_sxx(y, x),
        xy=F.regr_sxy(y, x),
    )
    variation = F.sum("xx")
    slope = F.when(variation >= MIN_WITHIN_VARIATION, F.sum("xy") / variation)
    sum_squared_scores = F.sum(square(F.col("xy") - F.col("slope") * F.col("xx")))
    return aggregate_by_keys(
        unit_stats.join(
            F.broadcast(aggregate_by_keys(unit_stats, ["outcome"], slope=slope)),
            "outcome",
            "left",
        ),
        ["outcome"],
        row_count=F.sum("n"),
        slope=F.max("slope"),
        std_error=F.try_divide(F.sqrt(sum_squared_scores), variation),
    )


def _estimate_date_effects(df: DataFrame, unit_col: str) -> DataFrame:
    """Regress ``x`` and ``y`` on date indicators, all demeaned within each unit."""
    dates = sorted(row.rdate for row in df.select("rdate").distinct().collect())
    unit_window = Window.partitionBy("outcome", unit_col)
    demeaned = df.withColumns(
        {
            "x": F.col("x") - F.avg("x").over(unit_window),
            "y": F.col("y") - F.avg("y").over(unit_window),
            "dates": F.collect_list("rdate").over(unit_window),
        }
    )
    overlap_exprs = [
        sum_if(F.array_contains("dates", rdate), 1 / F.size("dates")) for rdate in dates
    ]
    equations = aggregate_by_keys(
        demeaned,
        ["outcome", "rdate"],
        n=F.count("*"),
        x=F.sum("x"),
        y=F.sum("y"),
        together=F.array(overlap_exprs),
    )
    effects = []
    for outcome, group in groupby(sorted(equations.collect()), lambda row: row.outcome):
        system = list(group)
        date_indices = [dates.index(row.rdate) for row in system]
        overlaps = np.array([row.together for row in system])[:, date_indices]
        gram = np.diag([row.n for row in system]) - overlaps
        solution = np.linalg.lstsq(
            gram, [(row.x, row.y) for row in system], NUMERICAL_TOLERANCE
        )[0].tolist()
        effects += [
            (outcome, row.rdate, *pair)
            for row, pair in zip(system, solution, strict=True)
        ]
    schema = make_schema(outcome=STRING, rdate=DATE, x_effect=DOUBLE, y_effect=DOUBLE)
    return create_literal_df(df.sparkSession, effects, schema)
