"""Out-of-bag predictions for a random forest regressor.

MLlib's random forest does not expose which rows each tree was trained on. The trees are therefore
fitted individually with MLlib, using custom bootstrap weights and the same bins and depth as
`fit_forest`. Each weight is derived from a hash of the row and tree, so samples are never stored.
"""

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshire.ml.forest import ForestSettings, bin_rows, clip_to_label_range
from tallyshire.ml.trees import predict_tree, read_trees
from tallyshire.runtime import (
    run_concurrently,
    materialise,
    new_run_folder,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

TREE_BATCH_SIZE = 25
# Every training task sends a histogram for every node, regardless of its row count. Fitting trees
# concurrently already saturates the cores, so use large partitions.
ROWS_PER_TASK = 500_000

_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def bootstrap_draws(seed: int, tree_index: int) -> Column:
    """Return a row's Poisson(1) bootstrap count for a tree, derived from its ``row_key``."""
    uniform = _uniform_hash_expr(seed, f"{tree_index:d}")
    cases = (
        f"WHEN {uniform} < {cdf!r}D THEN {k}" for k, cdf in enumerate(_POISSON_CDF)
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE {len(_POISSON_CDF)} END")


def predict_out_of_bag(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Add each row's out-of-bag tree count (``oob_trees``) and mean prediction (``oob_pred``)."""
    binned = bin_rows(df, features, label, settings)
    if binned is None:
        return df.selectExpr("*", "int(NULL) AS oob_trees", "double(NULL) AS oob_pred")

    # MLlib scans its input three times per tree, so materialise the binned features first.
    examples = materialise(
        binned.rows.select("features", label, "row_key")
        .repartition(math.ceil(binned.count / ROWS_PER_TASK), "row_key")
        .sortWithinPartitions("row_key", label)
    )
    fit = partial(_fit_tree, examples, label, binned.tree_options, settings.seed)
    fit_jobs = (partial(fit, i) for i in range(settings.trees))
    fitted_trees = run_concurrently(df.sparkSession, *fit_jobs, at_once=TREE_BATCH_SIZE)
    trees = {i: tree for i, tree in enumerate(fitted_trees) if tree is not None}
    scored_df = materialise(
        _with_oob_totals(binned.rows, trees, settings.seed).drop("features", "_bins")
    )
    mean = clip_to_label_range(F.col("_total") / F.col("oob_trees"), binned.label_range)
    prediction = F.when(F.col("oob_trees") > 0, mean).alias("oob_pred")
    return scored_df.select(*df.columns, "oob_trees", prediction)


def _uniform_hash_expr(seed: int, tree_expr: str) -> str:
    return f"xxhash64(row_key, {seed:d}, {tree_expr}) / pow(2, 64) + 0.5"


def _fit_tree(
    examples: DataFrame, label: str, options: Mapping[str, int], seed: int, number: int
) -> np.ndarray | None:
    """Fit one tree and return its nodes, or None if its sample is empty (tiny inputs only)."""
    spark = examples.sparkSession
    weight = bootstrap_draws(seed, number).alias("_draws")
    sample_df = examples.select("features", label, weight).filter("_draws > 0")
    if (first_row := sample_df.first()) is None:
        return None
    regressor = DecisionTreeRegressor(labelCol=label, weightCol="_draws", **options)
    regressor.fit(sample_df).save(model_dir := new_run_folder(spark))
    (nodes,), _ = read_trees(spark, model_dir, len(first_row.features))
    return nodes


def _with_oob_totals(
    rows: DataFrame, trees: Mapping[int, np.ndarray], seed: int
) -> DataFrame:
    """Add each row's out-of-bag tree count (``oob_trees``) and prediction sum (``_total``)."""
    broadcast_trees = rows.sparkSession.sparkContext.broadcast(list(trees.values()))

    @F.arrow_udf("double")
    def sum_predictions(bins: pa.Array, oob_flags: pa.Array) -> pa.Array:
        total = np.zeros(len(bins))
        flat_mask = oob_flags.flatten().to_numpy(zero_copy_only=False)
        for i, tree in enumerate(broadcast_trees.value):
            oob_mask = flat_mask[i :: len(broadcast_trees.value)]
            total[oob_mask] += predict_tree(tree, bins.filter(oob_mask))
        return pa.array(total)

    tree_ids = ", ".join(map(str, trees))
    uniform = _uniform_hash_expr(seed, "tree")
    oob_flags = F.expr(
        f"transform(array({tree_ids}), tree -> {uniform} < {_POISSON_CDF[0]!r}D)"
    )
    count = F.size(F.array_remove("_unseen", False))
    total = sum_predictions("_bins", "_unseen")
    scored_df = rows.withColumn("_unseen", oob_flags).withColumns(
        {"oob_trees": count, "_total": total}
    )
    return scored_df.drop("_unseen")
