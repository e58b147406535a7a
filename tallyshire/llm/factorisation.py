"""A second-order factorisation machine for binary labels (Rendle, "Factorization Machines", 2010)."""

from typing import NamedTuple

import numpy as np

from tallyshire.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    sigmoid,
)

BATCH_ROWS = 96
LEARNING_RATE = 0.03
# Adam's decay rates for the first and second moment estimates (beta1 and beta2).
MOMENTUM, SQUARED_MOMENTUM = 0.9, 0.999


class SparseRows(NamedTuple):
    """A CSR feature matrix: column indices, values and row offsets. Rows must not be empty."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select the rows at the given indices."""
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            self.columns[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values``, which has one value per stored entry, within each row."""
        return np.add.reduceat(entry_values, self.bounds[:-1], axis=-1)


class FactorisationMachine(NamedTuple):
    """Linear ``weights`` per feature, and ``factors`` (rank x features) for pairwise interactions."""

    weights: np.ndarray
    factors: np.ndarray

    def margins(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the log-odds and the per-factor sums of each row.

        The pairwise interaction term is half the difference between the squared sum and the sum
        of squares, so it takes time linear in the row's number of entries.
        """
        factor_sums = np.array(
            [rows.sums(factor[rows.columns] * rows.values) for factor in self.factors]
        )
        sum_of_squares = rows.sums(
            (self.factors**2).sum(axis=0)[rows.columns] * rows.values**2
        )
        linear = rows.sums(self.weights[rows.columns] * rows.values)
        return linear + ((factor_sums**2).sum(axis=0) - sum_of_squares) / 2, factor_sums

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Return the gradient of the mean log loss: row 0 for the weights, the rest for the factors."""
        margins, factor_sums = self.margins(rows)
        row_indices = offsets_to_row_indices(rows.bounds)
        entry_grads = ((sigmoid(margins) - labels) / len(labels))[
            row_indices
        ] * rows.values

        def sum_by_feature(entry_values: np.ndarray) -> np.ndarray:
            return np.bincount(rows.columns, entry_values, len(self.weights))

        all_interactions = np.array(
            [sum_by_feature(entry_grads * sums[row_indices]) for sums in factor_sums]
        )
        self_interactions = self.factors * sum_by_feature(entry_grads * rows.values)
        return np.vstack(
            [sum_by_feature(entry_grads), all_interactions - self_interactions]
        )


def fit_factorisation_machine(
    rows: SparseRows, labels: np.ndarray, penalties: np.ndarray, rank: int, steps: int
) -> FactorisationMachine:
    """Minimise log loss with a per-feature L2 penalty, using Adam on seeded mini-batches.

    With no training rows, all parameters are 0, so every predicted probability is 0.5.
    """
    rng = np.random.default_rng(0)
    parameters = np.zeros((1 + rank, len(penalties)))
    model = FactorisationMachine(parameters[0], parameters[1:])
    if not len(labels):
        return model
    parameters[1:] = rng.normal(0, 0.02, model.factors.shape)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        batch = rng.choice(len(labels), min(BATCH_ROWS, len(labels)), replace=False)
        gradient = (
            model.gradient(rows.take(batch), labels[batch]) + penalties * parameters
        )
        first_moment += (1 - MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - SQUARED_MOMENTUM) * (gradient**2 - second_moment)
        step_size = LEARNING_RATE * (1 - (step - 1) / steps) / (1 - MOMENTUM**step)
        parameters -= (
            step_size
            * first_moment
            / (np.sqrt(second_moment / (1 - SQUARED_MOMENTUM**step)) + 1e-4)
        )
    return model
