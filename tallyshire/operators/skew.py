"""Salted many-to-many joins for keys that may be skewed on both sides."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshire.operators.lookup import prepare_lookup
from tallyshire.operators.merge import union_with_source
from tallyshire.runtime import materialise

ROWS_PER_SALT = 1000


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], keep_unmatched: bool = False
) -> DataFrame:
    """Inner join on ``keys``, or left join if ``keep_unmatched``, salting hot keys to avoid skew.

    Adaptive query execution detects skew from a partition's input size, which can be small even
    when the join produces billions of rows. Here hot keys are salted on both sides and each pair of
    salts is joined separately. Both inputs are read twice, so they should be materialised.
    """
    sides = {"_left": left, "_right": right}
    hot_keys = prepare_lookup(
        union_with_source(
            {name: side.select(*keys) for name, side in sides.items()}, "_side"
        )
        .groupBy(*keys)
        .agg(
            *(
                F.count_if(F.col("_side") == name).alias(f"{name}_rows")
                for name in sides
            )
        )
        .filter(F.greatest("_left_rows", "_right_rows") > ROWS_PER_SALT)
    )
    how = "left" if keep_unmatched else "inner"
    if hot_keys.isEmpty():
        return left.join(right, list(keys), how)

    salted_keys = [*keys, *sides]
    # Set the partition count explicitly so Spark does not coalesce the small input partitions.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def num_salts_expr(name: str) -> str:
        return f"greatest(ceil({name}_rows / {ROWS_PER_SALT}), 1)"

    def salt_and_replicate(side: str, other_side: str) -> DataFrame:
        salt = F.expr(
            f"pmod(xxhash64(monotonically_increasing_id()), {num_salts_expr(side)})"
        )
        # Materialise so that losing an executor cannot change a row's salt.
        salted_df = materialise(
            sides[side].join(hot_keys, list(keys), "left").withColumn(side, salt)
        )
        replicated_df = salted_df.withColumn(
            other_side,
            F.expr(f"explode(sequence(0, {num_salts_expr(other_side)} - 1))"),
        )
        return replicated_df.repartition(num_partitions, *salted_keys)

    salted_right = salt_and_replicate("_right", "_left").drop(
        "_left_rows", "_right_rows"
    )
    joined_df = salt_and_replicate("_left", "_right").join(
        salted_right.withColumn("_met", F.lit(True)), salted_keys, how
    )
    # A row whose key has matches must not appear as unmatched because one salt bucket is empty.
    joined_df = joined_df.filter("_met OR zeroifnull(_right_rows) = 0")
    return joined_df.drop(*sides, "_left_rows", "_right_rows", "_met")
