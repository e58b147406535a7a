import numpy as np
import pytest

from tallyshire.jobs import JOBS
from tallyshire.plans.models.segments import (
    county_market_clusters,
    retail_presence_classifier,
)
from tallyshire.plans.panel.features import FEATURES
from tests.support.compare import assert_rows, collect_rows
from tests.support.tables import write_panel


def county(name, population, year=2018, **measures):
    return {"county": name, "year": year, "global_total_pop": population, **measures}


def test_each_county_is_assigned_to_nearest_centroid(
    spark, sample_panel_dir, sample_features
):
    populated_pdf = sample_features.query("year == 2018 and global_total_pop > 0")
    points = populated_pdf.groupby("county")[list(FEATURES)].mean()
    points = (points - points.min()) / (points.max() - points.min())

    clusters_df = county_market_clusters(spark, sample_panel_dir)
    assignments = clusters_df.toPandas().set_index("county").loc[points.index]
    centroids = points.groupby(assignments.cluster).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert list(distances.argmin(axis=1)) == list(assignments.cluster)
    assert list(assignments.distance) == pytest.approx(list(distances.min(axis=1)))
    assert_rows(
        county_market_clusters(spark, sample_panel_dir), collect_rows(clusters_df)
    )


@pytest.mark.parametrize("sizes", [[5], [1, 2, 3], [1, 2, 3, 10**3, 10**6, 10**9]])
def test_cluster_count_is_min_of_k_and_distinct_points(spark, tmp_path, sizes):
    rows = [
        county(f"{prefix}{size}", size, unemprate=0.1)
        for size in sizes
        for prefix in "abbb"
    ]
    assignments = collect_rows(
        county_market_clusters(spark, write_panel(tmp_path, rows)), "county", "cluster"
    )
    cluster_by_county = dict(assignments)
    assert set(cluster_by_county.values()) == set(range(min(len(sizes), 5)))
    assert all(
        cluster_by_county[f"a{size}"] == cluster_by_county[f"b{size}"] for size in sizes
    )


def test_classifier_auc_on_holdout_year_is_better_than_chance(spark, sample_panel_dir):
    scored_pdf = retail_presence_classifier(spark, sample_panel_dir).toPandas()
    positive_scores, negative_scores = (
        scored_pdf.probability[scored_pdf.has_retail == label].to_numpy()
        for label in (1, 0)
    )
    assert scored_pdf.probability.between(0, 1).all()
    assert (positive_scores[:, None] > negative_scores).mean() > 0.65


@pytest.mark.parametrize("shops", [0, 3])
def test_single_class_training_set_predicts_probability_zero_or_one(
    spark, tmp_path, shops
):
    rows = [
        county("A", 10, 2016, rec=shops),
        county("A", 9, 2015, rec=3 - shops),
        county("B", 5),
    ]
    scored_df = retail_presence_classifier(spark, write_panel(tmp_path, rows))
    assert_rows(scored_df, [("B", False, float(shops > 0))])


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in JOBS.items()
        if ".models." in job.__module__ and name != "feature_correlations"
    ],
)
def test_model_without_training_rows_returns_empty_result(spark, tmp_path, name):
    rows = [county("A", 0, rec_sales=5), county("B", 0)]
    assert_rows(JOBS[name](spark, write_panel(tmp_path, rows)), [])
