"""Test the random forest using holdout accuracy, a brute-force reference and model invariants."""

import weakref
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import functions as F

from tallyshire.ml import layout, out_of_bag
from tallyshire.ml.forest import Forest, ForestSettings, bin_rows, fit_forest
from tallyshire.ml.layout import settle
from tallyshire.ml.out_of_bag import predict_out_of_bag
from tallyshire.plans.models import forest
from tallyshire.plans.models.comparison import model_comparison
from tallyshire.plans.models.deployment import stored_model_scoring
from tallyshire.plans.models.training import revenue_model
from tallyshire.plans.panel.features import FEATURES, LABEL
from tests.support.compare import assert_rows, read_report, collect_rows
from tests.support.spark import get_query_plan
from tests.support.tables import write_panel

SMALL_FOREST_SETTINGS = ForestSettings(trees=20, depth=4)


@pytest.fixture(scope="module")
def stepped_dir(tmp_path_factory):
    """Write a panel where revenue depends only on retail shop count, at 1,000 dollars per shop."""
    rows = [
        dict(
            county=f"C{n}",
            year=year,
            global_total_pop=9,
            rec=n % 4,
            rec_sales=1 + n % 4 * 1000,
        )
        for n in range(100)
        for year in (2017, 2018)
    ]
    return write_panel(tmp_path_factory.mktemp("stepped"), rows)


@pytest.fixture(scope="module")
def noisy(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.integers(0, 12, (300, 2)), columns=["a", "b"])
    return spark.createDataFrame(
        pdf.assign(y=1000 * pdf.a + rng.integers(0, 5000, 300))
    )


def test_revenue_model_beats_mean_baseline_and_writes_report(
    spark, sample_panel_dir, sample_features, tmp_path
):
    scored = revenue_model(spark, sample_panel_dir, tmp_path).toPandas()
    train, test, unserved = (
        scored[scored.split == name] for name in ("train", "test", "unserved")
    )
    assert len(train) == len(sample_features.query("year != 2018 and total_rev > 0"))
    assert scored.forest_pred.between(train[LABEL].min(), train[LABEL].max()).all()
    baseline_error = (test[LABEL] - train[LABEL].mean()).abs().median()
    assert (test[LABEL] - test.forest_pred).abs().median() < baseline_error / 3

    unserved_features = sample_features.query("year == 2018 and total_rev == 0")
    assert len(unserved) == len(unserved_features)
    joined = unserved.merge(unserved_features, on="county")
    assert joined.forest_pred.rank().corr(joined.total_expected_consumers.rank()) > 0.7

    report = read_report(tmp_path, "revenue_model")
    test_rmse = np.sqrt(np.square(test[LABEL] - test.linear_pred).mean())
    assert report["linear_rmse"]["test"] == pytest.approx(test_rmse)
    assert sum(report["forest_importances"].values()) == pytest.approx(1)
    assert report["training_ranges"][LABEL] == [train[LABEL].min(), train[LABEL].max()]


def test_out_of_bag_score_on_sample_data(spark, sample_panel_dir):
    scored = forest.forest_oob_score(spark, sample_panel_dir).toPandas()
    assert scored.oob_trees.mean() == pytest.approx(200 / np.e, abs=1)
    assert scored.oob_trees.std() == pytest.approx(
        np.sqrt(200 / np.e * (1 - 1 / np.e)), abs=0.5
    )
    assert scored.oob_pred.between(scored.actual.min(), scored.actual.max()).all()
    r2 = 1 - np.square(scored.actual - scored.oob_pred).mean() / scored.actual.var(
        ddof=0
    )
    assert list(scored.oob_r2.unique()) == pytest.approx([r2])
    assert r2 > 0.6


def test_jobs_recover_known_effect(spark, stepped_dir):
    holdout = forest.forest_holdout_predictions(
        spark, stepped_dir, settings=SMALL_FOREST_SETTINGS
    ).toPandas()
    assert len(holdout) == 100
    assert list(holdout.predicted) == pytest.approx(list(holdout.actual))

    gains = collect_rows(
        forest.next_shop_revenue(spark, stepped_dir, settings=SMALL_FOREST_SETTINGS),
        "rec",
        "gain",
    )
    assert dict(gains) == pytest.approx({0: 1000, 1: 1000, 2: 1000, 3: 0})

    importances_df = forest.forest_feature_importances(
        spark, stepped_dir, settings=SMALL_FOREST_SETTINGS
    )
    other_features = sorted(set(FEATURES) - {"rec"})
    expected = [
        (1, "rec", 1.0),
        *((rank, name, 0.0) for rank, name in enumerate(other_features, 2)),
    ]
    assert collect_rows(importances_df, "position", "feature", "importance") == expected

    errors_df = model_comparison(
        spark, stepped_dir, settings=SMALL_FOREST_SETTINGS
    ).where("split = 'test'")
    zero_errors = dict.fromkeys(["forest", "least_absolute", "least_squares"], 0)
    expected = pytest.approx({**zero_errors, "training_mean": 1000}, abs=1e-6)
    assert dict(collect_rows(errors_df, "model", "mae")) == expected


def test_constant_label_gives_zero_importances_and_null_r2(spark, tmp_path):
    rows = [
        dict(county="A", year=2017, rec=n, med=n % 7, rec_sales=987_654_321)
        for n in range(90)
    ]
    data_dir = write_panel(tmp_path, rows)
    importances_df = forest.forest_feature_importances(
        spark, data_dir, settings=SMALL_FOREST_SETTINGS
    )
    assert collect_rows(importances_df, "importance") == [(0.0,)] * len(FEATURES)
    scored_df = forest.forest_oob_score(spark, data_dir, settings=SMALL_FOREST_SETTINGS)
    assert set(collect_rows(scored_df, "oob_pred", "oob_r2")) == {(987_654_321, None)}


def test_single_training_row_predicts_its_label_and_scores_are_written(spark, tmp_path):
    rows = [
        {"county": "A", "year": 2017, "rec_sales": 70},
        {"county": "B", "year": 2018},
    ]
    data_dir = write_panel(tmp_path, rows)
    scores = collect_rows(
        forest.unserved_county_scores(
            spark, data_dir, tmp_path, settings=SMALL_FOREST_SETTINGS
        )
    )
    assert scores == [("B", 2018, 0, 70.0)]
    assert (
        collect_rows(spark.read.parquet(f"{tmp_path}/unserved_scores.parquet"))
        == scores
    )
    oob_df = forest.forest_oob_score(spark, data_dir, settings=SMALL_FOREST_SETTINGS)
    assert collect_rows(oob_df) == [("A", 2017, 70, 0, None, None)]


def test_splits_treat_features_as_ordered(spark):
    df = spark.range(300).selectExpr("id % 3 AS x", "if(id % 3 = 1, 100, 0) AS y")
    stumps = fit_forest(df, ["x"], "y", ForestSettings(trees=5, depth=1))
    # A single threshold cannot separate the middle value from both of its neighbours.
    assert dict(collect_rows(stumps.predict(df, "p"), "x", "p"))[1] == pytest.approx(
        50, abs=10
    )


def test_outliers_are_separated_from_largest_inliers(spark):
    df = (
        spark.range(1000)
        .selectExpr("if(id < 992, id, 100000) AS x")
        .selectExpr("x", "x AS y")
    )
    predicted = dict(
        collect_rows(
            fit_forest(df, ["x"], "y", SMALL_FOREST_SETTINGS).predict(df, "p"), "x", "p"
        )
    )
    assert predicted[100_000] == pytest.approx(100_000, rel=0.1)
    assert predicted[991] == pytest.approx(991, rel=0.1)


def test_rare_outliers_keep_split_threshold_in_and_out_of_bag(spark):
    df = spark.range(300_000).selectExpr(
        "if(id < 5, 1e9, id) AS x", "if(id < 5, 10000000, id % 100) AS y"
    )
    settings = ForestSettings(trees=12, depth=2)
    outlier_df = df.where("x = 1e9").limit(1)
    prediction = fit_forest(df, ["x"], "y", settings).predict(outlier_df, "p").first().p
    oob_df = predict_out_of_bag(df, ["x"], "y", settings).where("x = 1e9")
    assert prediction == pytest.approx(10_000_000, rel=0.1)
    assert oob_df.agg(F.avg("oob_pred")).first()[0] == pytest.approx(
        prediction, rel=0.15
    )


def test_next_shop_revenue_recovers_gain_at_every_shop_count(spark, tmp_path):
    rows = [
        dict(
            county=f"C{n}", year=year, global_total_pop=9, rec=n, rec_sales=1 + n * 1000
        )
        for n in range(102)
        for year in range(2006, 2019)
    ]
    data_dir = write_panel(tmp_path, rows)
    gains_df = forest.next_shop_revenue(
        spark, data_dir, settings=ForestSettings(trees=10)
    )
    expected = dict.fromkeys(range(101), 1000)
    assert dict(
        collect_rows(gains_df.where("rec <= 100"), "rec", "gain")
    ) == pytest.approx(expected)


def test_saved_models_match_fitted_models_and_score_new_panel(
    spark, stepped_dir, tmp_path
):
    columns = "county", "year", "linear_pred", "forest_pred"
    scores_df = stored_model_scoring(
        spark, stepped_dir, tmp_path, settings=ForestSettings(30)
    )
    expected_df = revenue_model(spark, stepped_dir, settings=ForestSettings(30))
    assert collect_rows(scores_df, *columns) == collect_rows(expected_df, *columns)
    assert set(collect_rows(scores_df, "features_out_of_range")) == {(0,)}

    other_dir = write_panel(tmp_path / "other", [dict(county="New", year=2030, rec=5)])
    scores_df = stored_model_scoring(
        spark, other_dir, model_dir=f"{tmp_path}/revenue_models"
    )
    assert_rows(scores_df, [("New", 2030, 0, 5001.0, 3001.0, 2)])


def test_saved_forest_matches_mllib_without_loading_mllib_models(
    spark, noisy, tmp_path, monkeypatch
):
    settings = ForestSettings(trees=30)
    metadata = fit_forest(noisy, ["a", "b"], "y", settings).save(spark, tmp_path)
    subforests = [RandomForestRegressionModel.load(f"{tmp_path}/{i}") for i in range(2)]
    scored_df = subforests[1].transform(
        subforests[0].transform(bin_rows(noisy, "ab", "y", settings).rows)
    )
    expected_df = scored_df.selectExpr(
        *noisy.columns, "25 / 30 * _grove_0 + 5 / 30 * _grove_25"
    )
    importances = np.average(
        [model.featureImportances.toArray() for model in subforests], 0, [25, 5]
    )

    monkeypatch.setattr(RandomForestRegressionModel, "load", None)
    loaded = Forest.load(spark, tmp_path, metadata)
    assert collect_rows(loaded.predict(noisy, "p")) == collect_rows(expected_df)
    assert loaded.importances() == pytest.approx(
        dict(zip("ab", importances)), rel=1e-12
    )


def test_large_subforests_are_fitted_sequentially_and_released(noisy, monkeypatch):
    live_objects = weakref.WeakSet()
    live_counts = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(regressor, df):
        live_counts.append(len(live_objects))
        live_objects.add(regressor)
        live_objects.add(model := original_fit(regressor, df))
        return model

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    monkeypatch.setattr("tallyshire.ml.forest.LEAVES_AT_ONCE", 100, raising=False)
    fit_forest(noisy, ["a", "b"], "y", ForestSettings(trees=75, depth=2))
    assert live_counts == [0, 0, 0]


def test_next_shop_revenue_does_not_send_mllib_trees_to_executors(
    spark, stepped_dir, monkeypatch
):
    cache_node_ids_flags = []
    original_fit = RandomForestRegressor.fit

    def spy_fit(regressor, df):
        cache_node_ids_flags.append(regressor.getCacheNodeIds())
        return original_fit(regressor, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", spy_fit)
    monkeypatch.setattr(RandomForestRegressionModel, "transform", None)
    gains = collect_rows(
        forest.next_shop_revenue(spark, stepped_dir, settings=SMALL_FOREST_SETTINGS),
        "rec",
        "gain",
    )
    assert dict(gains) == pytest.approx({0: 1000, 1: 1000, 2: 1000, 3: 0})
    assert cache_node_ids_flags == [True]


def test_results_are_independent_of_input_partitioning(noisy):
    def collect_predictions(df):
        predictions_df = fit_forest(df, ["a", "b"], "y", SMALL_FOREST_SETTINGS).predict(
            noisy, "p"
        )
        return collect_rows(predictions_df), collect_rows(
            predict_out_of_bag(df, ["a", "b"], "y", SMALL_FOREST_SETTINGS)
        )

    assert collect_predictions(noisy.repartition(7)) == collect_predictions(
        noisy.orderBy("y").coalesce(1)
    )


def test_out_of_bag_predictions_match_reference_implementation(noisy, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_PARTITION", 100)
    settings = ForestSettings(trees=6, depth=3)
    partitioned_df = settle(noisy, spread_if_small=False)
    pdf = partitioned_df.toPandas()

    def predict(sample, oob_rows, depth):
        splits = [
            (name, value) for name in "ab" for value in sorted(set(sample[name]))[:-1]
        ]
        if depth == 0 or not splits:
            return pd.Series(sample.y.mean(), oob_rows.index)

        def squared_error(split):
            groups = sample.y.groupby(sample[split[0]].to_numpy() <= split[1])
            return (groups.var(ddof=0) * groups.size()).sum()

        name, value = min(splits, key=squared_error)
        left = predict(
            sample[sample[name] <= value], oob_rows[oob_rows[name] <= value], depth - 1
        )
        right = predict(
            sample[sample[name] > value], oob_rows[oob_rows[name] > value], depth - 1
        )
        return pd.concat([left, right])

    tree_preds = pd.DataFrame(index=pdf.index)
    for tree in range(settings.trees):
        draws = (
            partitioned_df.select(out_of_bag.bootstrap_draws(settings.seed, tree))
            .toPandas()
            .squeeze()
        )
        tree_preds[tree] = predict(
            pdf.loc[pdf.index.repeat(draws)], pdf[draws == 0], settings.depth
        )
    pdf = pdf.drop(columns="row_key")
    expected = pdf.assign(
        oob_trees=tree_preds.count(axis=1), oob_pred=tree_preds.mean(axis=1)
    )

    actual = predict_out_of_bag(noisy, ["a", "b"], "y", settings).toPandas()
    pd.testing.assert_frame_equal(actual, expected, check_dtype=False, rtol=1e-12)


def test_out_of_bag_trees_reuse_binned_rows_in_large_partitions(noisy, monkeypatch):
    settings = ForestSettings(trees=3, depth=3)
    expected = collect_rows(predict_out_of_bag(noisy, ["a", "b"], "y", settings))
    samples = []
    original_fit = DecisionTreeRegressor.fit

    def spy_fit(regressor, sample):
        samples.append(sample)
        return original_fit(regressor, sample)

    monkeypatch.setattr(DecisionTreeRegressor, "fit", spy_fit)
    monkeypatch.setattr(DecisionTreeRegressionModel, "transform", None)
    monkeypatch.setattr(layout, "ROWS_PER_PARTITION", 30)
    monkeypatch.setattr(out_of_bag, "ROWS_PER_TASK", 150, raising=False)
    assert (
        collect_rows(predict_out_of_bag(noisy, ["a", "b"], "y", settings)) == expected
    )
    assert [sample.rdd.getNumPartitions() for sample in samples] == [2, 2, 2]
    assert not any(
        step in get_query_plan(samples[0]) for step in ("bucketizer", "UDF", "lambda")
    )


def test_out_of_bag_prediction_excludes_trees_trained_on_the_row(spark):
    df = spark.range(30).selectExpr("id AS x", "if(id = 29, 1000000, 1) AS y")
    outlier_df = predict_out_of_bag(df, ["x"], "y", SMALL_FOREST_SETTINGS).where(
        "x = 29"
    )
    assert collect_rows(outlier_df, "oob_pred") == [(1.0,)]


def test_duplicate_rows_are_preserved_and_evenly_partitioned(spark, monkeypatch):
    monkeypatch.setattr(layout, "ROWS_PER_PARTITION", 250)
    df = settle(spark.range(1001).selectExpr("least(id, 1) AS x"))
    assert df.count() == df.select("row_key").distinct().count() == 1001
    assert max(Counter(collect_rows(df.select(F.spark_partition_id()))).values()) < 260
