"""Test the linear models against NumPy and exhaustive search."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tallyshire.ml import least_squares
from tallyshire.ml.least_absolute import fit_least_absolute
from tallyshire.ml.least_squares import fit_least_squares
from tallyshire.plans.models import linear
from tallyshire.plans.models.dataset import minmax_scaled_features, split_by_year
from tallyshire.plans.panel.features import FEATURES, LABEL, read_model_columns
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import write_panel


def build_design_matrix(pdf, features=FEATURES):
    return np.column_stack([np.ones(len(pdf)), pdf[list(features)].to_numpy(float)])


def fit_with_numpy(pdf, features=FEATURES, label=LABEL):
    return np.linalg.lstsq(
        build_design_matrix(pdf, features), pdf[label].to_numpy(float)
    )[0]


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.fixture(scope="module")
def earning(sample_features):
    """Return the sample rows with positive revenue, adding the split and NumPy prediction."""
    pdf = sample_features[sample_features[LABEL] > 0]
    predicted = build_design_matrix(pdf) @ fit_with_numpy(pdf[pdf.year != 2018])
    return pdf.assign(
        split=np.where(pdf.year == 2018, "test", "train"), predicted=predicted
    )


def test_coefficients_match_numpy(spark, sample_panel_dir, earning):
    actual = dict(collect_rows(linear.linear_coefficients(spark, sample_panel_dir)))
    expected = fit_with_numpy(earning[earning.split == "train"])
    assert [actual[term] for term in ("intercept", *FEATURES)] == pytest.approx(
        expected, rel=1e-8
    )


def test_predictions_match_numpy(spark, sample_panel_dir, earning):
    actual = collect_rows(linear.linear_actual_vs_predicted(spark, sample_panel_dir))
    columns = ["county", "year", "split", LABEL, "predicted"]
    expected = sorted(earning[columns].itertuples(index=False))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], abs=0.01
    )


def test_rmse_matches_numpy(spark, sample_panel_dir, earning):
    by_split = earning.groupby("split")
    expected = [
        (name, len(pdf), rmse(pdf[LABEL] - pdf.predicted)) for name, pdf in by_split
    ]
    assert_rows(linear.linear_rmse(spark, sample_panel_dir), expected)


def test_backtest_matches_separate_fit_per_year(spark, sample_panel_dir, earning):
    expected = []
    for year in sorted(set(earning.year))[1:]:
        train = earning[earning.year < year]
        test = earning[earning.year == year]
        errors = (
            test[LABEL] - build_design_matrix(test) @ fit_with_numpy(train),
            test[LABEL] - train[LABEL].mean(),
        )
        expected.append((year, len(train), len(test), *map(rmse, errors)))
    assert_rows(linear.walk_forward_backtest(spark, sample_panel_dir), expected)


def test_new_retail_counties_are_ranked_by_predicted_revenue_with_one_shop(
    spark, sample_panel_dir, sample_features, earning
):
    candidates = sample_features.query(
        "year == 2018 and rec == 0 and global_total_pop > 0"
    )
    predicted = build_design_matrix(candidates.assign(rec=1)) @ fit_with_numpy(
        earning[earning.split == "train"]
    )
    expected = candidates.assign(value=predicted).groupby("county").value.mean()
    expected = expected.sort_values(ascending=False, kind="stable")

    ranking = (
        linear.best_new_retail_counties(spark, sample_panel_dir)
        .sort("position")
        .toPandas()
    )
    assert list(ranking.position) == list(range(1, len(expected) + 1))
    assert list(ranking.county) == list(expected.index)
    assert list(ranking.predicted_rev) == pytest.approx(list(expected), abs=0.01)


@pytest.mark.parametrize("count", [1, 2, 50])
def test_least_squares_handles_rank_deficient_input(spark, count):
    rng = np.random.default_rng(count)
    pdf = pd.DataFrame(
        {"a": rng.integers(0, 10**6, count), "y": rng.normal(0, 100, count)}
    )
    pdf = pdf.assign(copy=3 * pdf.a + 1, constant=0.1, zero=0)
    features = ["a", "copy", "constant", "zero"]
    model = fit_least_squares(spark.createDataFrame(pdf), features, "y")
    expected = build_design_matrix(pdf, ["a"]) @ fit_with_numpy(pdf, ["a"], "y")
    assert build_design_matrix(pdf, features) @ model.coefficients == pytest.approx(
        expected, abs=1e-6
    )
    assert model.coefficients[3:] == pytest.approx([0, 0], abs=1e-6)


def test_factors_from_many_partitions_are_merged_on_executors(spark, monkeypatch):
    monkeypatch.setattr(least_squares, "MAX_FETCHED_FACTORS", 3)
    df = spark.range(1000, numPartitions=12).selectExpr("id AS x", "5 + 2 * id AS y")
    summary = least_squares.summarise(df, ["x"], "y")[0]
    assert summary.rows == 1000
    assert summary.best_fit().coefficients == pytest.approx([5, 2])


@pytest.mark.parametrize("noise", ["cauchy", "outliers", "none"])
def test_least_absolute_fit_is_within_tolerance_of_exhaustive_optimum(spark, noise):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame(rng.lognormal(8, 2, (24, 2)), columns=["a", "b"])
    noise_by_type = {
        "cauchy": 1e5 * rng.standard_cauchy(24),
        "outliers": 1e9 * (pdf.index % 7 == 0),
    }
    pdf = pdf.assign(y=40 * pdf.a + 3 * pdf.b + noise_by_type.get(noise, 0), twin=pdf.a)

    # At least one optimal fit passes exactly through as many points as it has coefficients.
    x = build_design_matrix(pdf, "ab")
    y = pdf.y.to_numpy()
    candidate_fits = (
        np.linalg.solve(x[idx], y[idx]) for idx in map(list, combinations(range(24), 3))
    )
    optimal_mae = min(np.abs(y - x @ fit).mean() for fit in candidate_fits)

    features = ["a", "b", "twin"]
    fit = fit_least_absolute(spark.createDataFrame(pdf).coalesce(2), features, "y")
    actual_mae = np.abs(
        y - build_design_matrix(pdf, features) @ fit.model.coefficients
    ).mean()
    assert fit.mean_error == pytest.approx(actual_mae, abs=1e-4)
    assert fit.error_bound <= optimal_mae + 1e-4
    assert actual_mae <= 1.01 * optimal_mae + 1


def test_robust_regression_has_lower_mae_than_least_squares(
    spark, sample_panel_dir, earning
):
    train = earning[earning.split == "train"]
    fit = (
        linear.robust_revenue_regression(spark, sample_panel_dir)
        .toPandas()
        .set_index("term")
    )
    errors = (
        train[LABEL]
        - build_design_matrix(train) @ fit.coefficient[["intercept", *FEATURES]]
    )
    assert list(fit.train_mae) == pytest.approx([errors.abs().mean()] * 8)
    assert set(fit.train_rows) == {len(train)}
    assert errors.abs().mean() < 0.9 * (train[LABEL] - train.predicted).abs().mean()


def test_scaling_uses_training_range_without_clipping(spark, tmp_path):
    values_by_year = {2017: (10, 5), 2019: (20, 5), 2018: (25, 7)}
    rows = [
        {"county": "A", "year": y, "rec_sales": s, "med": m}
        for y, (s, m) in values_by_year.items()
    ]
    scaled_df = minmax_scaled_features(spark, write_panel(tmp_path, rows))
    expected = [("train", 0.0, 0.0), ("train", 1.0, 0.0), ("test", 1.5, 2.0)]
    assert_rows(scaled_df.select("split", LABEL, "med"), expected)


@pytest.mark.parametrize(
    ("earlier_only", "years"), [(False, [2017, 2019]), (True, [2017])]
)
def test_train_split_includes_later_years_unless_earlier_only(
    spark, tmp_path, earlier_only, years
):
    rows = [
        {"county": "A", "year": year, "rec_sales": sales}
        for year in (2017, 2018, 2019)
        for sales in (-1, 0, 1)
    ]
    features_df = read_model_columns(spark, write_panel(tmp_path, rows))
    splits = split_by_year(features_df, 2018, earlier_only)
    assert_rows(
        splits.of("train", "test", "unserved").select("split", "year", LABEL),
        [
            *(("train", year, 1) for year in years),
            ("test", 2018, 1),
            ("unserved", 2018, 0),
        ],
    )


def test_least_absolute_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("tallyshire.ml.least_absolute.MAX_STEPS", 1)
    df = spark.range(50).selectExpr("id AS x", "pow(id % 7, 6) AS y")
    with pytest.raises(ArithmeticError, match="no proven fit"):
        fit_least_absolute(df, ["x"], "y")
