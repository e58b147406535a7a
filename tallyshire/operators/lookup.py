"""Many-to-one joins against lookup tables with one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshire.runtime import materialise

BROADCAST_BYTES = 32 * 2**20


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a lookup table for many-to-one joins so that no hot key ends up in a single task.

    The table is materialised and its size estimated. A small table gets a broadcast hint, which
    avoids shuffling the other side. A large table uses a shuffle join, where materialising still
    matters: adaptive query execution splits skewed partitions only if both sides come directly
    from a shuffle, which is not the case after an aggregation on the join key.
    """
    df = materialise(df)
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return F.broadcast(df) if size_bytes <= BROADCAST_BYTES else df
