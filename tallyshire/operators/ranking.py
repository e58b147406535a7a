"""Exact ranking for tables and groups that are too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshire.functions import ColumnOrName
from tallyshire.runtime import materialise


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number as ``position``. The ``order_by`` columns must have no ties."""
    return _with_first_position(df, order_by, within, F.lit(1))


def with_descending_rank(
    df: DataFrame, value_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a rank as ``position``: 1 plus the number of rows in the group with a greater value.

    Only distinct values are sorted, so a very common value does not skew the range partitions.
    Rows with a null value or group key get a null position.
    """
    df = materialise(df)
    keys = [*within, value_col]
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
    )
    ranks = _with_first_position(counts, [F.desc(value_col)], within, F.col("_rows"))
    return df.join(ranks, keys, "left").select(*df.columns, "position")


def _with_first_position(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add ``position``: 1 plus the total weight of all preceding rows in the group.

    Rows are split into evenly sized range partitions, each with its own running sum. Only the
    partition totals, one row per shuffle partition and group, go through a shared window.
    """
    partitioned_df = df.repartitionByRange(*within, *order_by)
    partitioned_df = materialise(
        partitioned_df.withColumn("_range", F.spark_partition_id())
    )

    offset_window = _cumulative_window(Window.partitionBy(*within).orderBy("_range"))
    offsets = (
        partitioned_df.groupBy(*within, "_range")
        .agg(F.sum(weight).alias("_total"))
        .withColumn("_offset", F.sum("_total").over(offset_window) - F.col("_total"))
    )
    row_window = _cumulative_window(
        Window.partitionBy(*within, "_range").orderBy(*order_by)
    )
    position = F.col("_offset") + F.sum(weight).over(row_window) - weight + 1
    return partitioned_df.join(offsets, [*within, "_range"]).select(
        *df.columns, position.alias("position")
    )


def _cumulative_window(window):
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
