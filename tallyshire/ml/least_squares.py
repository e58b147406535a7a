"""Exact single-pass least squares using tall-skinny QR (TSQR).

Each task reduces its rows to the small triangular R factor of their QR decomposition, and stacked
factors are reduced the same way (Demmel, Grigori, Hoemmen and Langou, 2012). MLlib's solver falls
back to an approximate iterative method when features are collinear, and cannot share a pass between
several fits. The R factor handles both cases, as it can replace its rows in any sum of squares.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshire.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

# Above this many partitions, factors are merged on the executors before being collected.
MAX_FETCHED_FACTORS = 256
# Singular values below this tolerance, relative to the feature norms, are treated as noise.
RANK_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one weight per feature, in the feature's original units."""

    features: tuple[str, ...]
    coefficients: np.ndarray

    def terms(self) -> list[tuple[str, float]]:
        """Return (name, coefficient) pairs, starting with the intercept."""
        return list(zip(("intercept", *self.features), self.coefficients.tolist()))

    def prediction(self) -> Column:
        """Return the prediction as an expression over the feature columns."""
        (_, intercept), *weights = self.terms()
        products = (f"{weight!r}D * {name}" for name, weight in weights)
        return F.expr(" + ".join((f"{intercept!r}D", *products)))


@dataclass(frozen=True)
class Summary:
    """Sufficient statistics for least squares: the R factor of the matrix [1, features, label].

    The factor's first row is proportional to the column means, and the remaining rows hold the
    variation around those means.
    """

    features: tuple[str, ...]
    rows: int
    factor: np.ndarray

    def __add__(self, other: "Summary") -> "Summary":
        factor = _qr_r_factor([self.factor, other.factor])
        return Summary(self.features, self.rows + other.rows, factor)

    def best_fit(self) -> LinearModel:
        """Solve least squares. Constant features get zero weight; collinear ones share a weight."""
        means = self.factor[0] / self.factor[0, 0]
        centred = self.factor[1:]
        norms = np.linalg.norm(self.factor[:, 1:-1], axis=0)
        norms[norms == 0] = 1
        u, singular_values, vt = np.linalg.svd(
            centred[:, 1:-1] / norms, full_matrices=False
        )
        nonzero = singular_values > RANK_TOLERANCE
        weights = (
            (centred[:, -1] @ u[:, nonzero] / singular_values[nonzero])
            @ vt[nonzero]
            / norms
        )
        return LinearModel(
            self.features, np.array([means[-1] - means[1:-1] @ weights, *weights])
        )

    def mean_model(self) -> LinearModel:
        """Return the baseline model that always predicts the mean label."""
        mean = self.factor[0, -1] / self.factor[0, 0]
        return LinearModel(
            self.features, np.array([mean, *np.zeros(len(self.features))])
        )

    def rmse(self, model: LinearModel) -> float:
        """Return the model's root mean squared error on the summarised rows."""
        errors = self.factor @ np.append(model.coefficients, -1)
        return float(np.sqrt(errors @ errors / self.rows))


def summarise(
    df: DataFrame, features: Sequence[str], label: str, by: str = "0", weight: str = "1"
) -> dict[int, Summary]:
    """Summarise a materialised DataFrame for each value of the low-cardinality integer ``by``.

    ``label``, ``by`` and ``weight`` may be SQL expressions. Values must not be null.
    """
    columns = ("1", *features, label)
    design = df.selectExpr(
        f"int({by}) AS part",
        "1L AS rows",
        *(f"sqrt({weight}) * {name} AS x{index}" for index, name in enumerate(columns)),
    )
    factors = design.mapInPandas(_reduce_rows, design.schema)
    if df.rdd.getNumPartitions() > MAX_FETCHED_FACTORS:
        factors = factors.repartition(MAX_FETCHED_FACTORS).mapInPandas(
            _reduce_rows, design.schema
        )
    collected_factors = pd.DataFrame(factors.collect(), columns=design.columns)
    return {
        group_id: Summary(tuple(features), num_rows, factor)
        for group_id, (num_rows, factor) in _compute_factors_by_group(
            [collected_factors]
        ).items()
    }


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str, weight: str = "1"
) -> LinearModel | None:
    """Fit a least-squares model with an intercept; return None for empty input."""
    summaries = summarise(df, features, label, weight=weight)
    return summaries[0].best_fit() if summaries else None


def _reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce each group to its R factor, storing the row count in the factor's first row."""
    for group_id, (num_rows, factor) in _compute_factors_by_group(batches).items():
        counts = [num_rows] + [0] * (len(factor) - 1)
        yield pd.DataFrame(factor).add_prefix("x").assign(part=group_id, rows=counts)


def _compute_factors_by_group(batches) -> dict[int, tuple[int, np.ndarray]]:
    factors = {}
    for batch in batches:
        for group_id, group in batch.groupby("part"):
            values = group.drop(columns=["part", "rows"]).to_numpy(float)
            num_rows, factor = factors.get(group_id, (0, values[:0]))
            factors[int(group_id)] = num_rows + int(group["rows"].sum()), _qr_r_factor(
                [factor, values]
            )
    return factors


def _qr_r_factor(blocks: Sequence[np.ndarray]) -> np.ndarray:
    return np.linalg.qr(np.vstack(blocks), mode="r")
