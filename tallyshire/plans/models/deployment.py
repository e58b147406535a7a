"""Persist the revenue models and use them for batch scoring of any panel."""

import json
import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.functions.numbers import row_sum
from tallyshire.ml.forest import Forest, ForestSettings, fit_forest
from tallyshire.ml.least_squares import LinearModel
from tallyshire.ml.scaling import fit_min_max
from tallyshire.plans.models.dataset import Splits, split_by_year
from tallyshire.plans.models.forest import with_forest_prediction
from tallyshire.plans.models.linear import fit_baseline, with_linear_prediction
from tallyshire.plans.panel.assembly import FOCUS_YEAR, KEYS, get_or_build_panel
from tallyshire.plans.panel.features import (
    FEATURES,
    LABEL,
    add_market_features,
    select_model_columns,
)
from tallyshire.runtime import run_concurrently
from tallyshire.sources.filesystem import read_text, write_text
from tallyshire.sources.output import Output

MODELS_FOLDER = "revenue_models"
SCORES_TABLE = "revenue_scores"
_MANIFEST_FILE = "models.json"


def train_and_save_models(
    splits: Splits, model_dir: str, settings: ForestSettings
) -> None:
    """Fit both models and save them to ``model_dir`` with the features' training ranges.

    The trees are written to a new subdirectory and the manifest that references it is written
    last, so existing models stay intact and in use until the new ones are fully saved.
    """
    spark = splits.rows.sparkSession
    train_df = splits.of("train")
    manifest = {"training_ranges": {}}
    if scaler := fit_min_max(train_df, (*FEATURES, LABEL)):
        forest, baseline = run_concurrently(
            spark,
            lambda: fit_forest(train_df, FEATURES, LABEL, settings, scaler),
            lambda: fit_baseline(splits),
        )
        trees_dir = f"trees-{uuid.uuid4().hex}"
        manifest = {
            "training_ranges": {name: scaler.bounds[name] for name in FEATURES},
            "linear": dict(baseline.terms()),
            "forest": forest.save(spark, f"{model_dir}/{trees_dir}"),
            "trees": trees_dir,
        }
    write_text(spark, f"{model_dir}/{_MANIFEST_FILE}", json.dumps(manifest))


def score_panel(panel: DataFrame, model_dir: str) -> DataFrame:
    """Score the panel with the saved models, returning no rows if their training set was empty.

    ``features_out_of_range`` counts the features that fall outside their training range.
    """
    spark = panel.sparkSession
    manifest = json.loads(read_text(spark, f"{model_dir}/{_MANIFEST_FILE}"))
    baseline = forest = None
    if ranges := manifest["training_ranges"]:
        baseline = LinearModel(
            tuple(ranges), np.array(list(manifest["linear"].values()))
        )
        forest = Forest.load(
            spark, f"{model_dir}/{manifest['trees']}", manifest["forest"]
        )
    df = select_model_columns(add_market_features(panel))
    df = with_linear_prediction(df, baseline, "linear_pred")
    out_of_range_flags = [
        (~F.col(name).between(*bounds)).cast("int") for name, bounds in ranges.items()
    ]
    return with_forest_prediction(df, forest, "forest_pred").select(
        *KEYS,
        LABEL,
        "linear_pred",
        "forest_pred",
        row_sum([F.lit(0), *out_of_range_flags]).alias("features_out_of_range"),
    )


def stored_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
    holdout_year: int = FOCUS_YEAR,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score every panel row with saved models and write the scores.

    If ``model_dir`` is given, training is skipped. Otherwise, the models are first trained on this
    panel and saved to ``revenue_models`` in the output directory, where later runs can reuse them.
    """
    out = Output(spark, output)
    panel = get_or_build_panel(spark, data_dir, out)
    if model_dir is None:
        model_dir = out.path(MODELS_FOLDER)
        train_and_save_models(
            split_by_year(add_market_features(panel), holdout_year), model_dir, settings
        )
    return out.store(SCORES_TABLE, score_panel(panel, model_dir))
