"""Split rows into valid and quarantined sets using named checks."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maps each failure reason to the condition a valid row must meet. A null result is a failure.
Checks = Mapping[str, Column]


def first_failure_reason(checks: Checks) -> Column:
    """Return the reason for a row's first failed check, or null if all checks pass."""
    return F.coalesce(
        *(F.when(~check.eqNullSafe(True), reason) for reason, check in checks.items())
    )


def filter_valid_rows(df: DataFrame, checks: Checks) -> DataFrame:
    """Return the rows that pass every check, using a plain conjunction for predicate pushdown."""
    return df.filter(reduce(operator.and_, checks.values()))


def filter_invalid_rows(df: DataFrame, checks: Checks) -> DataFrame:
    """Return the rows that fail any check, with the first failure in the ``reason`` column."""
    return df.withColumn("reason", first_failure_reason(checks)).filter(
        "reason IS NOT NULL"
    )
