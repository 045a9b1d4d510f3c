"""Test fitted models against dense least squares and held-out accuracy."""

import numpy as np
import pandas as pd
import pytest
from holderscope.analytics.trading import TRAITS
from holderscope.models import manager_styles, regressions
from holderscope.operators.regression import fit_by_date, fit_two_way_fixed_effects
from holderscope.sources.storage import materialize
from holderscope.sources.tables import read_table
from tests.compare import run_reference_query
from tests.sample_data import make_df, quarter

TRAITS_SCHEMA = "mgrno bigint, year int, " + ", ".join(
    f"{name} double" for name in TRAITS
)
SAME_SECTOR_PAIRS = [(m, s) for m in range(60) for s in range(60) if m // 20 == s // 20]


def fitted(design: np.ndarray, outcome) -> np.ndarray:
    return design @ np.linalg.lstsq(design, outcome, rcond=1e-10)[0]


def compute_roc_auc(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.asarray(labels, dtype=bool)
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def fit_dummy_variable_ols(pdf: pd.DataFrame, x: str, y: str) -> tuple:
    dummies = np.c_[pd.get_dummies(pdf.permno), pd.get_dummies(pdf.rdate)].astype(float)
    x, y = (pdf[name] - fitted(dummies, pdf[name]) for name in (x, y))
    slope = x @ y / (x @ x)
    cluster_scores = (x * (y - slope * x)).groupby(pdf.permno).sum()
    return len(pdf), slope, np.linalg.norm(cluster_scores) / (x @ x)


@pytest.fixture(scope="module")
def traits(medium) -> pd.DataFrame:
    return run_reference_query("manager_year_traits", medium).to_pandas()


class TestRegressions:

    def test_fitted_values_exist_for_rank_deficient_design(self, spark):
        sizes = {1: [50], 2: [0.1] * 7, 3: [3, 900], 4: [3, 3, 900, 900], 5: [0.5, 2]}
        rows = [
            (n, quarter(q), me, 0.1 + n / 10)
            for q in sizes
            for n, me in enumerate(sizes[q])
        ]
        panel_df = make_df(
            spark, "permno bigint, rdate date, me double, ior double", rows
        )
        actual = (
            regressions.compute_residual_ownership(panel_df)
            .toPandas()
            .merge(panel_df.toPandas())
        )
        group_means = actual.groupby(["rdate", "me"]).logit_ior.transform("mean")
        np.testing.assert_allclose(actual.fitted, group_means, atol=1e-9)

    def test_fits_three_nearly_equal_market_caps_exactly(self, spark):
        sizes = {1: [1000, 1000.1, 1000.25], 2: [1000, 1000.01, 1000.025]}
        ratios = (0.05, 0.9, 0.2)
        rows = [
            (n, quarter(q), me, ratios[n])
            for q in sizes
            for n, me in enumerate(sizes[q])
        ]
        panel_df = make_df(
            spark, "permno bigint, rdate date, me double, ior double", rows
        )
        assert (
            regressions.compute_residual_ownership(panel_df)
            .toPandas()
            .residual.abs()
            .max()
            < 1e-6
        )

    def test_flags_collinear_quarters_as_non_unique(self, spark):
        second_regressor = {
            1: lambda x: x * x,
            2: lambda x: 0.1,
            3: lambda x: 0.3 * x + 7,
        }
        rows = [
            (quarter(q), x, f(x), x % 3)
            for q, f in second_regressor.items()
            for x in range(9)
        ]
        rows += [(quarter(4), 1, 5, 2), (quarter(4), 2, 3, 1)]
        df = make_df(spark, "rdate date, a double, b double, y double", rows)
        fits = fit_by_date(df, "y", ["a", "b"])
        assert [fit.unique for fit in fits] == [True, False, False, False]

    def test_fixed_effects_handle_disconnected_panel_and_absorbed_regressor(
        self, spark
    ):
        rng = np.random.default_rng(0)
        disconnected_keys = [
            (unit, t + 5 * (unit // 4)) for unit in range(8) for t in range(unit % 2, 4)
        ]
        panel_keys = [*disconnected_keys, (9, 20)]
        rows = [("free", u, quarter(t), *rng.normal(size=2)) for u, t in panel_keys]
        rows += [
            ("absorbed", u, quarter(t), u / 3 + t / 7, rng.normal())
            for u, t in panel_keys
        ]
        schema = "outcome string, permno bigint, rdate date, x double, y double"
        stacked_df = make_df(spark, schema, rows)
        absorbed_fit, free_fit = sorted(
            fit_two_way_fixed_effects(stacked_df, "permno").collect()
        )
        expected = fit_dummy_variable_ols(
            stacked_df.toPandas().query("outcome == 'free'"), "x", "y"
        )
        assert free_fit[1:] == pytest.approx(expected, rel=1e-9)
        assert absorbed_fit[1:] == (len(panel_keys), None, None)


class TestManagerStyles:

    @pytest.mark.parametrize(("year", "expected"), [(2020, "TRA"), (2024, None)])
    def test_prediction_with_single_class_or_empty_training_set(
        self, spark, year, expected
    ):
        traits_df = make_df(
            spark, TRAITS_SCHEMA, [(m, year, *[float(m)] * 6) for m in (1, 2)]
        )
        classes_df = make_df(
            spark, "mgrno bigint, year int, tqi string", [(1, year, "TRA")]
        )
        predictions = manager_styles.predict_classes(traits_df, classes_df).collect()
        assert [row.predicted_tqi for row in predictions] == [expected, expected]

    def test_constant_trait_yields_no_principal_components(self, spark):
        rows = [
            (m, 2020, 0.1, *np.random.default_rng(m).normal(size=5)) for m in range(30)
        ]
        assert manager_styles.compute_principal_components(
            make_df(spark, TRAITS_SCHEMA, rows)
        ).isEmpty()

    @pytest.mark.parametrize("distinct", [1, 2, 3])
    def test_few_distinct_points_form_separate_clusters(self, spark, distinct):
        turnovers = [0.0] * 50 + [float(n) for n in range(distinct)]
        rows = [(m, 2020, 0.1, 0.1, 0.1, 0.1, x, 0.1) for m, x in enumerate(turnovers)]
        actual = sorted(
            manager_styles.cluster_styles(make_df(spark, TRAITS_SCHEMA, rows)).collect()
        )
        assert [row.style_cluster - 1 for row in actual] == turnovers
        assert max(row.distance for row in actual) < 1e-9
