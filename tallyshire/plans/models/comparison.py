"""Compare the revenue models by training and holdout error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.ml.forest import ForestSettings
from tallyshire.ml.least_absolute import fit_least_absolute
from tallyshire.ml.least_squares import summarise
from tallyshire.plans.models.dataset import read_splits, create_result_df
from tallyshire.plans.models.forest import fit_revenue_forest
from tallyshire.plans.panel.assembly import FOCUS_YEAR
from tallyshire.plans.panel.features import FEATURES, LABEL
from tallyshire.runtime import run_concurrently

_SCHEMA = "model string, split string, row_count bigint, rmse double, mae double"


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    holdout_year: int = FOCUS_YEAR,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return train and test RMSE and MAE for the mean model, both linear models and the forest."""
    splits = read_splits(spark, data_dir, holdout_year)
    forest, robust_fit, summaries = run_concurrently(
        spark,
        lambda: fit_revenue_forest(splits, settings),
        lambda: fit_least_absolute(splits.of("train"), FEATURES, LABEL),
        lambda: summarise(splits.of("train"), FEATURES, LABEL),
    )
    if forest is None:
        return create_result_df(spark, _SCHEMA)

    linear_models = {
        "training_mean": summaries[0].mean_model(),
        "least_squares": summaries[0].best_fit(),
        "least_absolute": robust_fit.model,
    }
    residual = F.col(LABEL) - F.col("predicted")
    return (
        forest.predict(splits.of("train", "test"), "forest")
        .withColumns(
            {name: model.prediction() for name, model in linear_models.items()}
        )
        .unpivot(["split", LABEL], [*linear_models, "forest"], "model", "predicted")
        .groupBy("model", "split")
        .agg(
            F.count("*").alias("row_count"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
            F.avg(F.abs(residual)).alias("mae"),
        )
    )
