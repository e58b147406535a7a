"""Min-max scaling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MinMaxScale:
    """A fitted min-max scaler holding the minimum and maximum of each column.

    A constant column is only shifted and so maps to 0, whereas MLlib's scaler maps it to 0.5.
    """

    bounds: Mapping[str, tuple[float, float]]

    def expression(self, name: str) -> str:
        """Return SQL that scales a column's fitted range to [0, 1], without clipping."""
        low, high = self.bounds[name]
        return f"({name} - {low!r}D) / {(high - low) or 1!r}D"

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace every fitted column with its scaled values."""
        return df.withColumns(
            {name: F.expr(self.expression(name)) for name in self.bounds}
        )


def fit_min_max(df: DataFrame, columns: Sequence[str]) -> MinMaxScale | None:
    """Fit a min-max scaler in one pass. Return None if any column has no non-null values."""
    bounds = df.selectExpr(
        *(f"array(min({name}), max({name}))" for name in columns)
    ).first()
    if any(low is None for low, _ in bounds):
        return None
    return MinMaxScale(dict(zip(columns, map(tuple, bounds))))
