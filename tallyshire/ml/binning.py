"""Candidate split thresholds for decision trees."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshire.ml.scaling import MinMaxScale

# Divides a feature's range into fewer than 900 log-spaced histogram buckets. Widths are on the
# order of a millionth of the range at the low end, then grow by 1.6% per bucket.
_BUCKET_EXPR = "floor(64 * log1p(1e6 * scaled))"
# Integers below the limit get a bucket each. A feature made up mostly of these is a count feature,
# provided its values repeat: a single-row bin is missing from a third of the bootstrap samples.
COUNT_LIMIT, COUNT_ROWS_PER_VALUE = 1000, 4


def compute_split_candidates(
    df: DataFrame, features: Sequence[str], scale: MinMaxScale, max_bins: int
) -> list[np.ndarray]:
    """Return, for each feature, ascending thresholds that split it into at most ``max_bins`` bins.

    MLlib's pure quantile binning groups outliers with much smaller values (e.g. a capital city with
    dozens of towns), so no tree can separate them. These thresholds are evenly spaced in a blend of
    rank and value, which also covers the tail. They come from a histogram of all rows, so they do
    not depend on sampling or row order. Count features instead keep one bin per histogram bucket,
    so that an increment of one can change a prediction.
    """
    stack_args = ", ".join(
        f"'{name}', double({name}), {scale.expression(name)}" for name in features
    )
    integer_value = F.expr(
        f"if(value = rint(value) AND abs(value) < {COUNT_LIMIT}, value, NULL) AS whole"
    )
    histogram = (
        df.selectExpr(
            f"stack({len(features)}, {stack_args}) AS (feature, value, scaled)"
        )
        .groupBy("feature", F.expr(_BUCKET_EXPR).alias("slot"), integer_value)
        .agg(
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.count("*").alias("rows"),
        )
        .toArrow()
        .to_pandas()
        .sort_values("low")
    )
    return [
        _select_thresholds(histogram[histogram.feature == name], max_bins)
        for name in features
    ]


def _select_thresholds(histogram: pd.DataFrame, max_bins: int) -> np.ndarray:
    num_integer_rows = histogram.rows[histogram.whole.notna()].sum()
    is_count_feature = num_integer_rows > max(
        histogram.rows.sum() / 2, COUNT_ROWS_PER_VALUE * len(histogram)
    )
    if not is_count_feature:
        histogram = histogram.groupby("slot").agg(
            {"low": "min", "high": "max", "rows": "sum"}
        )
    lows, highs, counts = histogram[["low", "high", "rows"]].to_numpy().T
    thresholds = (highs[:-1] + lows[1:]) / 2
    if is_count_feature or len(thresholds) < max_bins:
        return thresholds
    rank_fractions = counts.cumsum()[:-1] / counts.sum()
    value_fractions = (thresholds - lows[0]) / (highs[-1] - lows[0])
    indices = np.searchsorted(
        (rank_fractions + value_fractions) / 2, np.arange(1, max_bins) / max_bins
    )
    return np.unique(thresholds[indices.clip(max=len(thresholds) - 1)])
