"""Linear revenue baseline, its evaluation, and a variant that is robust to outliers."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.ml.least_absolute import fit_least_absolute
from tallyshire.ml.least_squares import LinearModel, fit_least_squares, summarise
from tallyshire.operators.ranking import with_position
from tallyshire.plans.models.dataset import (
    Splits,
    read_modeling_rows,
    read_splits,
    create_result_df,
)
from tallyshire.plans.panel.assembly import FOCUS_YEAR, KEYS
from tallyshire.plans.panel.features import FEATURES, LABEL


def fit_baseline(splits: Splits) -> LinearModel | None:
    """Fit an ordinary least squares regression of revenue on the unscaled training features."""
    return fit_least_squares(splits.of("train"), FEATURES, LABEL)


def with_linear_prediction(
    df: DataFrame, model: LinearModel | None, output_col: str
) -> DataFrame:
    """Add the model's prediction as ``output_col``, or return no rows if ``model`` is None."""
    if model is None:
        return df.limit(0).withColumn(output_col, F.lit(None).cast("double"))
    return df.withColumn(output_col, model.prediction())


def compute_rmse_by_split(df: DataFrame, prediction_col: str) -> DataFrame:
    """Compute the row count and root mean squared error for each split."""
    squared_error = F.pow(F.col(LABEL) - F.col(prediction_col), 2)
    return df.groupBy("split").agg(
        F.count("*").alias("row_count"), F.sqrt(F.avg(squared_error)).alias("rmse")
    )


def _score_splits(spark: SparkSession, data_dir: str, holdout_year: int) -> DataFrame:
    splits = read_splits(spark, data_dir, holdout_year)
    return with_linear_prediction(
        splits.of("train", "test"), fit_baseline(splits), "predicted"
    )


def linear_coefficients(
    spark: SparkSession, data_dir: str, holdout_year: int = FOCUS_YEAR
) -> DataFrame:
    """Return the baseline's intercept and coefficients, in dollars per unit of each feature."""
    model = fit_baseline(read_splits(spark, data_dir, holdout_year))
    return create_result_df(
        spark, "term string, coefficient double", model.terms() if model else ()
    )


def linear_actual_vs_predicted(
    spark: SparkSession, data_dir: str, holdout_year: int = FOCUS_YEAR
) -> DataFrame:
    """Return actual revenue and baseline predictions for train and test rows, for a scatter plot."""
    scored_df = _score_splits(spark, data_dir, holdout_year)
    return scored_df.selectExpr(*KEYS, "split", f"{LABEL} AS actual", "predicted")


def linear_rmse(
    spark: SparkSession, data_dir: str, holdout_year: int = FOCUS_YEAR
) -> DataFrame:
    """Return the baseline's RMSE in dollars on the training set and the holdout year."""
    return compute_rmse_by_split(
        _score_splits(spark, data_dir, holdout_year), "predicted"
    )


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's RMSE for each year when trained on earlier years only.

    ``baseline_rmse`` is the RMSE of predicting the training mean. All fits and errors are derived
    from per-year summary statistics, which are computed in a single pass.
    """
    df = read_modeling_rows(spark, data_dir)
    yearly_stats = sorted(summarise(df, FEATURES, LABEL, by="year").items())
    cumulative_stats = accumulate(stats for _, stats in yearly_stats)
    results = (
        (
            year,
            train.rows,
            test.rows,
            test.rmse(train.best_fit()),
            test.rmse(train.mean_model()),
        )
        for (year, test), train in zip(yearly_stats[1:], cumulative_stats)
    )
    schema = "year int, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double"
    return create_result_df(spark, schema, results)


def best_new_retail_counties(
    spark: SparkSession, data_dir: str, holdout_year: int = FOCUS_YEAR
) -> DataFrame:
    """Rank counties with no retail shops by their predicted revenue if one were opened."""
    splits = read_splits(spark, data_dir, holdout_year)
    scenario_df = splits.inhabited().filter("rec = 0").withColumn("rec", F.lit(1))
    counties = (
        with_linear_prediction(scenario_df, fit_baseline(splits), "predicted")
        .groupBy("county")
        .agg(
            F.max(LABEL).alias("current_rev"), F.avg("predicted").alias("predicted_rev")
        )
    )
    return with_position(counties, [F.desc("predicted_rev"), "county"])


def robust_revenue_regression(
    spark: SparkSession, data_dir: str, holdout_year: int = FOCUS_YEAR
) -> DataFrame:
    """Fit revenue by least absolute deviations to limit the influence of very large counties.

    ``train_mae`` is guaranteed to be within one percent plus one dollar of the optimum.
    """
    train_df = read_splits(spark, data_dir, holdout_year).of("train")
    fit = fit_least_absolute(train_df, FEATURES, LABEL)
    terms = (
        [(*term, fit.mean_error, fit.rows) for term in fit.model.terms()] if fit else ()
    )
    schema = "term string, coefficient double, train_mae double, train_rows bigint"
    return create_result_df(spark, schema, terms)
