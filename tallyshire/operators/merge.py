"""Unions and outer joins of DataFrames with different schemas."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshire.functions import quoted
from tallyshire.runtime import materialise

# Salts are hashed to shuffle partitions, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 8

_SALT = "_salt"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], source_col: str) -> DataFrame:
    """Like `union_by_name`, but record each row's source name in ``source_col``."""
    return union_by_name(
        df.withColumn(source_col, F.lit(name)) for name, df in dfs.items()
    )


def salted(frame: DataFrame) -> DataFrame:
    """Add a salt column so that a DataFrame with duplicate keys can be used in `outer_merge`.

    Rows are salted by partition id, which spreads even exact duplicates, and then materialised so
    that losing an executor cannot change the salts. The number of salts scales with the session's
    shuffle partitions. This lets a hot key use the whole cluster and bounds each key's salt set.
    """
    num_salts = SALTS_PER_PARTITION * int(
        frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return materialise(frame.withColumn(_SALT, F.spark_partition_id() % num_salts))


def outer_merge(keys: Sequence[str], dfs: Sequence[DataFrame]) -> DataFrame:
    """Full outer join the DataFrames on non-null keys. Each must be unique by key or `salted`.

    Chained full outer joins shuffle at every step, and Spark cannot split a hot key in them.
    Instead, the unique DataFrames are unioned and merged in a single aggregation, which also
    collects each key's salts from every salted DataFrame. Each key is then replicated to only those
    salts, so rare keys add no overhead and hot keys stay spread across many tasks.
    """
    unique_dfs = [df for df in dfs if _SALT not in df.columns]
    salted_dfs = {f"_salts_{i}": df for i, df in enumerate(dfs) if _SALT in df.columns}

    value_cols = [
        quoted(name) for df in unique_dfs for name in df.columns if name not in keys
    ]
    key_salts = (
        df.selectExpr(*keys, f"{_SALT} AS {name}") for name, df in salted_dfs.items()
    )
    merged_df = (
        union_by_name([*unique_dfs, *key_salts])
        .groupBy(*keys)
        .agg(
            *(F.expr(f"max({name}) AS {name}") for name in value_cols),
            *(F.collect_set(name).alias(name) for name in salted_dfs),
        )
    )
    for name, df in salted_dfs.items():
        replicated_df = merged_df.withColumn(_SALT, F.explode_outer(name)).drop(name)
        merged_df = replicated_df.join(df, [*keys, _SALT], "left").drop(_SALT)
    return merged_df
