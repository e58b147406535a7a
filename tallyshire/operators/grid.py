"""Densify a sparse entity-by-period table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyshire.operators.bounded import collect_bounded
from tallyshire.runtime import materialise

MAX_PERIODS = 100_000


def complete_grid(df: DataFrame, entity_col: str, period_col: str) -> DataFrame:
    """Return a row for every combination of entity and period, filling new rows with nulls.

    ``df`` must be unique by entity and period. A row with a null in one key is dropped, but its
    other key still contributes to the grid. Only the missing keys are generated, from each entity's
    set of periods, so the existing rows are not joined or shuffled again.
    """
    df = materialise(df)
    periods_df = df.select(period_col).filter(F.col(period_col).isNotNull()).distinct()
    calendar = F.lit(
        [row[0] for row in collect_bounded(periods_df, MAX_PERIODS, "periods")]
    )
    missing_df = (
        df.groupBy(entity_col)
        .agg(F.collect_set(period_col).alias("_seen"))
        .select(
            entity_col, F.explode(F.array_except(calendar, "_seen")).alias(period_col)
        )
    )
    keys_not_null = F.col(entity_col).isNotNull() & F.col(period_col).isNotNull()
    return df.unionByName(missing_df, allowMissingColumns=True).filter(keys_not_null)


def complete_periods(
    df: DataFrame,
    keys_df: DataFrame,
    entity_col: str,
    period_col: str,
    periods: Sequence[int],
) -> DataFrame:
    """Like `complete_grid`, but for a ``df`` computed from only the given ``periods``.

    The existing entities and periods come from ``keys_df``; its other columns are not read.
    """
    periods_df = (
        keys_df.filter(F.col(period_col).isin(*periods)).select(period_col).distinct()
    )
    calendar = F.lit([row[0] for row in periods_df.collect()]).cast(
        ArrayType(periods_df.schema[0].dataType)
    )
    grid = (
        keys_df.select(entity_col)
        .dropna()
        .distinct()
        .withColumn(period_col, F.explode(calendar))
    )
    return grid.join(df, [entity_col, period_col], "left")
