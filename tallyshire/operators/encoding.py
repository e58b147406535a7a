"""One-hot encoding of categorical columns."""

import hashlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshire.operators.bounded import collect_bounded

MAX_CATEGORIES = 100_000


@dataclass(frozen=True)
class OneHotEncoding:
    """The category codes of one column, sorted by code point. Nulls are encoded as all zeros."""

    column: str
    codes: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        """The indicator names, formatted as ``<column>_<code>``."""
        return [f"{self.column}_{code}" for code in self.codes]

    @property
    def columns(self) -> dict[str, str]:
        """A mapping from indicator column name to category code.

        Spark column names are case-insensitive, so names that differ only by case are suffixed
        with a hash of their code. The hash does not depend on which other codes are present.
        """
        name_counts = Counter(name.casefold() for name in self.names)
        return {
            (
                name if name_counts[name.casefold()] == 1 else f"{name}_{_digest(code)}"
            ): code
            for name, code in zip(self.names, self.codes)
        }

    def flags(self) -> Column:
        """Return all indicators as a single array column of zeros and ones."""
        return F.transform(
            F.lit(list(self.codes)).cast("array<string>"), self._indicator
        )

    def indicators(self) -> list[Column]:
        """Return one indicator column per category."""
        return [
            self._indicator(code).alias(name) for name, code in self.columns.items()
        ]

    def _indicator(self, code: Column | str) -> Column:
        return F.col(self.column).eqNullSafe(code).cast("int")


def fit_one_hot(df: DataFrame, columns: Sequence[str]) -> list[OneHotEncoding]:
    """Fit a one-hot encoding for each of the given string columns in a single pass."""
    codes_df = df.unpivot([], list(columns), "column", "code").filter(
        "code IS NOT NULL"
    )
    categories = sorted(
        collect_bounded(codes_df.distinct(), MAX_CATEGORIES, "distinct codes")
    )
    return [
        OneHotEncoding(
            column, tuple(row.code for row in categories if row.column == column)
        )
        for column in columns
    ]


def _digest(code: str) -> str:
    return hashlib.sha256(code.encode()).hexdigest()[:10]
