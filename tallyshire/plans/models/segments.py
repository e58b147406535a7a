"""Market segmentation and retail presence classification."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.ml.classification import with_probability
from tallyshire.ml.clustering import cluster_points
from tallyshire.ml.scaling import fit_min_max
from tallyshire.plans.licences.shops import SOURCES
from tallyshire.plans.models.dataset import create_result_df
from tallyshire.plans.panel.assembly import FOCUS_YEAR
from tallyshire.plans.panel.features import FEATURES, read_model_columns
from tallyshire.runtime import materialise

# Years before the focus year that have complete shop lists.
COMPLETE_YEARS = (2016, 2017)
NON_SHOP_FEATURES = tuple(name for name in FEATURES if name not in SOURCES)


def county_market_clusters(
    spark: SparkSession, data_dir: str, year: int = FOCUS_YEAR, clusters: int = 5
) -> DataFrame:
    """Cluster one year's populated counties with k-means on min-max scaled features."""
    populated_df = read_model_columns(spark, data_dir, [year]).filter(
        "global_total_pop > 0"
    )
    # Round the means so that order-dependent floating-point error cannot separate identical points.
    means = (F.expr(f"round(avg({name}), 10) AS {name}") for name in FEATURES)
    counties = materialise(populated_df.groupBy("county").agg(*means))
    scaler = fit_min_max(counties, FEATURES)
    if scaler is None:
        return create_result_df(spark, "county string, cluster int, distance double")
    return cluster_points(scaler.apply(counties), FEATURES, clusters).drop(*FEATURES)


def retail_presence_classifier(
    spark: SparkSession,
    data_dir: str,
    year: int = FOCUS_YEAR,
    training_years: Sequence[int] = COMPLETE_YEARS,
) -> DataFrame:
    """Predict the probability of retail shops per county from population, income and unemployment."""
    df = materialise(
        read_model_columns(spark, data_dir, [year, *training_years])
        .filter("global_total_pop > 0")
        .selectExpr("county", "year", *NON_SHOP_FEATURES, "rec > 0 AS has_retail")
    )
    train_df = df.filter(F.col("year").isin(*training_years))
    scored_df = with_probability(
        df.filter(F.col("year") == year), train_df, NON_SHOP_FEATURES, "has_retail"
    )
    return scored_df.select("county", "has_retail", "probability")
