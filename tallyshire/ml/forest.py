"""Deterministic random forest regression built on MLlib."""

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyshire.ml.binning import compute_split_candidates
from tallyshire.ml.layout import settle
from tallyshire.ml.scaling import MinMaxScale, fit_min_max
from tallyshire.ml.trees import predict_tree, read_trees
from tallyshire.runtime import (
    run_concurrently,
    new_run_folder,
    register_pickle_by_value,
)
from tallyshire.sources.filesystem import copy_folder

register_pickle_by_value(__name__)

# Trees are fitted concurrently in subforests of this size. MLlib runs a fit with one task per
# input partition and aggregates every node's histogram across those tasks.
TREES_PER_SUBFOREST = 25
# MLlib keeps the trees being trained in a single JVM. Subforests are queued if their combined leaf
# count could exceed this limit, and each is saved and released once it finishes.
LEAVES_AT_ONCE = 100 * 2**14


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. Each level of ``depth`` costs one pass and up to doubles the nodes.

    Each feature is split into ``bins`` bins, except count features, which get one bin per value.
    """

    trees: int = 200
    seed: int = 42
    depth: int = 14
    bins: int = 32


@dataclass(frozen=True)
class BinnedRows:
    """Deterministically partitioned training rows, with their binning and MLlib tree options.

    ``rows`` holds the bin indices both as the ``_bins`` array and as the ``features`` vector.
    """

    rows: DataFrame
    count: int
    thresholds: dict[str, list[float]]
    label_range: tuple[float, float]
    tree_options: dict[str, int]


@dataclass(frozen=True)
class Forest:
    """A fitted forest, with its bin thresholds and the range of its training labels.

    ``groves`` lists the folders of its MLlib subforests; ``trees`` has their nodes as flat arrays.
    """

    thresholds: dict[str, list[float]]
    groves: list[str]
    label_range: tuple[float, float]
    trees: Broadcast
    feature_shares: list[float]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the mean of the trees' predictions as ``output_col``."""
        trees = self.trees

        @F.arrow_udf("double")
        def predict_mean(bins: pa.Array) -> pa.Array:
            mean, num_trees = 0.0, sum(map(len, trees.value))
            for subforest in trees.value:
                total = sum(predict_tree(tree, bins) for tree in subforest)
                mean += len(subforest) / num_trees * (total / len(subforest))
            return pa.array(mean)

        prediction = clip_to_label_range(predict_mean("_bins"), self.label_range)
        return _with_bins(df, self.thresholds).select(
            *df.columns, prediction.alias(output_col)
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the squared error reduction, averaged over the trees."""
        return dict(zip(self.thresholds, self.feature_shares))

    def save(self, spark: SparkSession, folder: str) -> dict:
        """Write the trees to a new folder and return the metadata that `load` needs."""
        for i, subforest_path in enumerate(self.groves):
            copy_folder(spark, subforest_path, f"{folder}/{i}")
        return {
            "thresholds": self.thresholds,
            "groves": len(self.groves),
            "label_range": self.label_range,
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, metadata: dict) -> "Forest":
        """Load a forest from the folder and metadata produced by `save`."""
        subforest_paths = [f"{folder}/{i}" for i in range(metadata["groves"])]
        return cls.of_groves(spark, **{**metadata, "groves": subforest_paths})

    @classmethod
    def of_groves(
        cls,
        spark: SparkSession,
        thresholds: dict[str, list[float]],
        groves: list[str],
        label_range: tuple[float, float],
    ) -> "Forest":
        """Build a forest from the MLlib models in the ``groves`` folders, read one at a time."""
        trees, gains = zip(
            *(read_trees(spark, path, len(thresholds)) for path in groves)
        )
        importances = _normalize_to_unit_sum(
            sum(
                len(tree_gains)
                * _normalize_to_unit_sum(sum(map(_normalize_to_unit_sum, tree_gains)))
                for tree_gains in gains
            )
        )
        broadcast_trees = spark.sparkContext.broadcast(trees)
        return cls(
            thresholds, groves, label_range, broadcast_trees, importances.tolist()
        )


def bin_rows(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: ForestSettings,
    scale: MinMaxScale | None = None,
) -> BinnedRows | None:
    """Bin features for MLlib's trees, or return None if empty. Passing ``scale`` saves a pass."""
    scale = scale or fit_min_max(df, [*features, label])
    if scale is None:
        return None
    rows, split_candidates, num_rows = run_concurrently(
        df.sparkSession,
        lambda: settle(df, spread_if_small=False),
        lambda: compute_split_candidates(df, features, scale, settings.bins),
        df.count,
    )
    thresholds = {
        name: values.tolist() for name, values in zip(features, split_candidates)
    }
    # MLlib finds its splits from a sample of maxBins squared rows. The sample must cover every
    # row, or the thresholds that separate a few large outliers from the rest are lost.
    max_bins = max(
        math.isqrt(num_rows) + 1, *(len(values) + 1 for values in split_candidates)
    )
    tree_options = {"maxDepth": settings.depth, "maxBins": max_bins}
    # A VectorAssembler would mark the bins as categorical, and the trees would ignore their order.
    rows = _with_bins(rows, thresholds).withColumn("features", array_to_vector("_bins"))
    return BinnedRows(rows, num_rows, thresholds, scale.bounds[label], tree_options)


def fit_forest(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: ForestSettings = ForestSettings(),
    scale: MinMaxScale | None = None,
) -> Forest | None:
    """Fit trees on bootstrap samples without feature subsampling; return None for empty input."""
    binned = bin_rows(df.select(*features, label), features, label, settings, scale)
    if binned is None:
        return None
    spark = df.sparkSession
    save_lock = threading.Lock()

    def fit_subforest(first_tree: int) -> str:
        subforest = RandomForestRegressor(
            labelCol=label,
            predictionCol=f"_grove_{first_tree}",
            numTrees=min(TREES_PER_SUBFOREST, settings.trees - first_tree),
            # MLlib adds the partition index to its seed, so subforest seeds must be far apart.
            seed=settings.seed + (first_tree << 24),
            featureSubsetStrategy="all",
            # Avoids sending the trees to each task and traversing them from the root on every pass.
            cacheNodeIds=True,
            **binned.tree_options,
        ).fit(binned.rows)
        # Save one subforest at a time, since saving takes several times the model's own memory.
        with save_lock:
            subforest.save(folder := new_run_folder(spark))
        return folder

    fit_jobs = (
        partial(fit_subforest, first_tree)
        for first_tree in range(0, settings.trees, TREES_PER_SUBFOREST)
    )
    max_subforest_leaves = TREES_PER_SUBFOREST * min(binned.count, 2**settings.depth)
    subforest_paths = run_concurrently(
        spark, *fit_jobs, at_once=max(LEAVES_AT_ONCE // max_subforest_leaves, 1)
    )
    return Forest.of_groves(
        spark, binned.thresholds, subforest_paths, binned.label_range
    )


def clip_to_label_range(prediction: Column, label_range: tuple[float, float]) -> Column:
    """Clip a mean prediction to the label range, which rounding error can make it exceed."""
    low, high = map(F.lit, label_range)
    return F.least(F.greatest(prediction, low), high)


def _normalize_to_unit_sum(amounts: np.ndarray) -> np.ndarray:
    return amounts / (amounts.sum() or 1)


def _with_bins(df: DataFrame, thresholds: dict[str, list[float]]) -> DataFrame:
    bucketizer = Bucketizer(
        inputCols=list(thresholds),
        outputCols=[f"{name}_bin" for name in thresholds],
        # Bucketizer requires at least one threshold, even for a constant feature.
        splitsArray=[
            [-math.inf, *(splits or [0.0]), math.inf] for splits in thresholds.values()
        ],
    )
    bins = F.array(*bucketizer.getOutputCols())
    return bucketizer.transform(df).select(*df.columns, bins.alias("_bins"))
