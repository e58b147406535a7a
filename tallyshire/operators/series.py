"""Operators for short time series.

Inputs have one row per key and period, so the size of a window partition is bounded by the number
of periods, regardless of how many source rows the key had.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interpolate(df: DataFrame, keys: Sequence[str], time: str, value: str) -> DataFrame:
    """Fill nulls in ``value`` and record the fill method in the ``method`` column.

    Gaps between two ``observed`` values are linearly ``interpolated``. Leading and trailing nulls
    take the nearest value and are marked ``carried``. An all-null series stays ``missing``.
    """
    window = Window.partitionBy(*keys).orderBy(time)
    current = F.col(value)
    point = F.when(
        current.isNotNull(), F.struct(F.col(time).alias("at"), current.alias("level"))
    )
    neighbours_df = df.withColumn("_point", point).select(
        *df.columns,
        F.expr("lag(_point) IGNORE NULLS").over(window).alias("_before"),
        F.expr("lead(_point) IGNORE NULLS").over(window).alias("_after"),
    )

    before, after = F.col("_before"), F.col("_after")
    fraction = (F.col(time) - before["at"]) / (after["at"] - before["at"])
    interpolated = before["level"] + (after["level"] - before["level"]) * fraction
    nearest = F.coalesce(before["level"], after["level"])
    method = (
        F.when(current.isNotNull(), "observed")
        .when(interpolated.isNotNull(), "interpolated")
        .when(nearest.isNotNull(), "carried")
        .otherwise("missing")
    )
    filled_df = neighbours_df.withColumns(
        {value: F.coalesce(current, interpolated, nearest), "method": method}
    )
    return filled_df.drop("_before", "_after")


def find_consecutive_runs(df: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Return the first and last period of each maximal run of consecutive integers, per key."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(time))
    return (
        df.withColumn("_run", F.col(time) - row_number)
        .groupBy(*keys, "_run")
        .agg(F.min(time).alias(f"first_{time}"), F.max(time).alias(f"last_{time}"))
        .drop("_run")
    )
