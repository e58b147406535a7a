"""End-to-end training and scoring job for the revenue models."""

from pyspark.sql import DataFrame, SparkSession

from tallyshire.ml.forest import ForestSettings, fit_forest
from tallyshire.ml.scaling import fit_min_max
from tallyshire.plans.models.dataset import split_by_year
from tallyshire.plans.models.forest import with_forest_prediction
from tallyshire.plans.models.linear import (
    fit_baseline,
    compute_rmse_by_split,
    with_linear_prediction,
)
from tallyshire.plans.panel.assembly import FOCUS_YEAR, KEYS, get_or_build_panel
from tallyshire.plans.panel.features import FEATURES, LABEL, add_market_features
from tallyshire.runtime import run_concurrently
from tallyshire.sources.output import Output


def revenue_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    holdout_year: int = FOCUS_YEAR,
    earlier_only: bool = False,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit the linear baseline and the forest, and score training, test and unserved rows.

    Training includes years after the holdout year unless ``earlier_only`` is set. The
    ``revenue_model`` report contains the baseline's coefficients and RMSE, the forest's feature
    importances, and each column's training range for downstream scaling.
    """
    out = Output(spark, output)
    features = add_market_features(get_or_build_panel(spark, data_dir, out))
    splits = split_by_year(features, holdout_year, earlier_only)

    def fit_and_evaluate_baseline():
        model = fit_baseline(splits)
        scored_df = with_linear_prediction(
            splits.of("train", "test"), model, "linear_pred"
        )
        return model, dict(
            compute_rmse_by_split(scored_df, "linear_pred")
            .select("split", "rmse")
            .collect()
        )

    scaler = fit_min_max(splits.of("train"), (*FEATURES, LABEL))
    forest, (baseline, rmse_by_split) = run_concurrently(
        spark,
        lambda: fit_forest(splits.of("train"), FEATURES, LABEL, settings, scaler),
        fit_and_evaluate_baseline,
    )
    out.report(
        "revenue_model",
        linear_rmse=rmse_by_split,
        linear_coefficients=baseline and dict(baseline.terms()),
        forest_importances=forest and forest.importances(),
        training_ranges=scaler and scaler.bounds,
    )
    predictions = with_linear_prediction(
        splits.of("train", "test", "unserved"), baseline, "linear_pred"
    )
    predictions = with_forest_prediction(predictions, forest, "forest_pred")
    return predictions.select(*KEYS, "split", LABEL, "linear_pred", "forest_pred")
