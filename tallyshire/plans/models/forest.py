"""Random forest revenue model: evaluation, feature importances and new-market predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.ml.forest import Forest, ForestSettings, fit_forest
from tallyshire.ml.out_of_bag import predict_out_of_bag
from tallyshire.plans.models.dataset import Splits, read_splits, create_result_df
from tallyshire.plans.panel.assembly import FOCUS_YEAR, KEYS
from tallyshire.plans.panel.features import FEATURES, LABEL
from tallyshire.runtime import materialise
from tallyshire.sources.output import Output

SCORES_TABLE = "unserved_scores"


def fit_revenue_forest(splits: Splits, settings: ForestSettings) -> Forest | None:
    """Fit a random forest that predicts revenue from the unscaled training features."""
    return fit_forest(splits.of("train"), FEATURES, LABEL, settings)


def with_forest_prediction(
    df: DataFrame, forest: Forest | None, output_col: str
) -> DataFrame:
    """Add the forest's prediction as ``output_col``, or return no rows if ``forest`` is None."""
    if forest is None:
        return df.limit(0).withColumn(output_col, F.lit(None).cast("double"))
    return forest.predict(df, output_col)


def score_unserved(splits: Splits, settings: ForestSettings) -> DataFrame:
    """Fit the forest and return ``predicted_rev`` for holdout-year rows with zero revenue."""
    forest = fit_revenue_forest(splits, settings)
    scored_df = with_forest_prediction(splits.of("unserved"), forest, "predicted_rev")
    return scored_df.select(*KEYS, "total_expected_consumers", "predicted_rev")


def forest_holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    holdout_year: int = FOCUS_YEAR,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return actual revenue and the forest's predictions for the holdout year."""
    splits = read_splits(spark, data_dir, holdout_year)
    forest = fit_revenue_forest(splits, settings)
    scored_df = with_forest_prediction(splits.of("test"), forest, "predicted")
    return scored_df.selectExpr(*KEYS, f"{LABEL} AS actual", "predicted")


def forest_oob_score(
    spark: SparkSession,
    data_dir: str,
    holdout_year: int = FOCUS_YEAR,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each training row's out-of-bag prediction and the overall out-of-bag R-squared."""
    train_df = read_splits(spark, data_dir, holdout_year).of("train")
    scored_df = materialise(
        predict_out_of_bag(train_df, FEATURES, LABEL, settings).selectExpr(
            *KEYS, f"{LABEL} AS actual", "oob_trees", "oob_pred"
        )
    )
    unexplained_ratio = F.try_divide(
        F.expr("avg(pow(actual - oob_pred, 2))"), F.var_pop("actual")
    )
    r2 = F.when(F.min("actual") < F.max("actual"), 1 - unexplained_ratio)
    return scored_df.withColumn(
        "oob_r2", scored_df.filter("oob_trees > 0").agg(r2).scalar()
    )


def forest_feature_importances(
    spark: SparkSession,
    data_dir: str,
    holdout_year: int = FOCUS_YEAR,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Rank features by importance, measured as their share of the forest's impurity reduction."""
    forest = fit_revenue_forest(read_splits(spark, data_dir, holdout_year), settings)
    importances = forest.importances() if forest else {}
    ranked = sorted(importances, key=lambda feature: (-importances[feature], feature))
    rows = (
        (feature, importances[feature], position)
        for position, feature in enumerate(ranked, 1)
    )
    return create_result_df(
        spark, "feature string, importance double, position int", rows
    )


def unserved_county_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_year: int = FOCUS_YEAR,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict potential revenue for zero-revenue counties and save it for joining to the map."""
    scores = score_unserved(read_splits(spark, data_dir, holdout_year), settings)
    return Output(spark, output).store(SCORES_TABLE, scores)


def next_shop_revenue(
    spark: SparkSession,
    data_dir: str,
    holdout_year: int = FOCUS_YEAR,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict the marginal revenue of one more retail shop per county; it may be zero or negative."""
    splits = read_splits(spark, data_dir, holdout_year)
    forest = fit_revenue_forest(splits, settings)
    current_df = with_forest_prediction(splits.inhabited(), forest, "predicted_now")
    scenario_df = current_df.withColumns(
        {"rec_today": F.col("rec"), "rec": F.col("rec") + 1}
    )
    return with_forest_prediction(scenario_df, forest, "predicted_next").selectExpr(
        "county",
        "med",
        "rec_today AS rec",
        "predicted_now",
        "predicted_next",
        "predicted_next - predicted_now AS gain",
    )
