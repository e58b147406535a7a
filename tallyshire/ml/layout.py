"""Deterministic partitioning and ordering that depend only on row contents.

MLlib's random numbers depend on partition and row position, so a seeded fit is reproducible only
if every row has the same partition and position on each run.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshire.runtime import materialise

ROWS_PER_PARTITION = 100_000
# Small inputs still get a few partitions, as fitting costs far more per row than scanning.
SMALL_PARTITION_ROWS, SMALL_PARTITIONS = 500, 8


def settle(df: DataFrame, spread_if_small: bool = True) -> DataFrame:
    """Repartition and sort rows evenly and deterministically, adding a pseudo-random ``row_key``.

    Duplicate rows get different keys, so they do not cause partition skew.
    """
    columns = df.columns
    row_counts = materialise(df.groupBy(*columns).agg(F.count("*").alias("_copies")))
    num_rows, max_copies = row_counts.agg(
        F.zeroifnull(F.sum("_copies")), F.max("_copies")
    ).first()
    num_partitions = max(
        math.ceil(num_rows / ROWS_PER_PARTITION),
        min(
            math.ceil(num_rows / SMALL_PARTITION_ROWS),
            SMALL_PARTITIONS if spread_if_small else 1,
        ),
        1,
    )
    chunks = row_counts.selectExpr(
        "*", f"explode(sequence(1, _copies, {ROWS_PER_PARTITION})) AS _first"
    )
    if num_rows and max_copies > ROWS_PER_PARTITION:
        chunks = chunks.repartition(num_partitions, *columns, "_first")
    chunk_end_expr = f"least(_copies, _first + {ROWS_PER_PARTITION - 1})"
    keyed_df = chunks.selectExpr(
        *columns, f"explode(sequence(_first, {chunk_end_expr})) AS _copy"
    ).select(*columns, F.xxhash64(*columns, "_copy").alias("row_key"))
    partitioned_df = keyed_df.repartition(
        num_partitions, "row_key"
    ).sortWithinPartitions("row_key", *columns)
    return materialise(partitioned_df)
