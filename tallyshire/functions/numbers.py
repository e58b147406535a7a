"""Numeric expressions that handle null, non-finite and malformed values."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from tallyshire.functions import ColumnOrName, as_column

_BIGINT_LIMIT = 2.0**63


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value))


def exceeds_bigint_range(value: ColumnOrName) -> Column:
    """Return whether the value is finite but outside the bigint range."""
    value = as_column(value)
    is_out_of_range = (value >= _BIGINT_LIMIT) | (value < -_BIGINT_LIMIT)
    return F.coalesce(is_finite(value) & is_out_of_range, F.lit(False))


def whole(value: ColumnOrName) -> Column:
    """Truncate toward zero to a bigint. Null or non-finite input gives 0; overflow gives null."""
    truncated = F.when(is_finite(value), as_column(value).cast("bigint")).otherwise(0)
    return F.when(~exceeds_bigint_range(value), truncated)


def row_sum(columns: Iterable[ColumnOrName]) -> Column:
    """Sum the columns row-wise, treating nulls as 0."""
    zero = F.lit(0)
    return reduce(operator.add, (F.coalesce(column, zero) for column in columns))


def integer_divide_or_zero(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide integers exactly, truncating toward zero. Return 0 for nulls or a zero divisor."""
    quotient = F.call_function("div", dividend, F.nullifzero(divisor))
    return F.coalesce(quotient, F.lit(0))


def divide_if_positive(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    divisor = as_column(divisor)
    return F.when(divisor > 0, as_column(dividend) / divisor)


def parse_strict_number(text: ColumnOrName, data_type: DataType) -> Column:
    """Parse a plain decimal number with an optional minus sign. Return null for other formats.

    A plain cast is too lenient for published data: it accepts ``1e5``, ``12d`` and padding.
    """
    text = as_column(text)
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))
    return F.when(
        text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), finite_or_null(text.try_cast(data_type))
    )


def equal_width_bin(
    value: ColumnOrName, low: ColumnOrName, high: ColumnOrName, num_bins: int
) -> Column:
    """Return the value's zero-based bin index among ``num_bins`` equal-width bins of the range.

    The last bin includes the upper bound. An empty range maps all values to bin 0, and a null
    value returns null.
    """
    value, low, high = map(as_column, (value, low, high))
    bin_index = F.least(
        F.floor(num_bins * (value - low) / (high - low)), F.lit(num_bins - 1)
    )
    return F.when(value.isNotNull(), F.when(high > low, bin_index).otherwise(0)).cast(
        "int"
    )
