"""Least absolute deviations (LAD) regression with a certified optimality gap.

This is an interior-point method (Portnoy and Koenker, 1997): Newton steps on the absolute error
smoothed by a logarithmic barrier, which shrinks as the fit improves. Each iteration takes one
weighted least-squares pass and one line-search pass. It also yields a feasible solution to the
dual problem, which gives a lower bound on the error of any fit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshire.ml.least_squares import LinearModel, fit_least_squares, summarise

MAX_STEPS = 200
STEP_SIZES = (0.001, 0.01, 0.06, 0.125, 0.25, 0.5, 0.75, 1.0, 1.5)


@dataclass(frozen=True)
class LeastAbsoluteFit:
    """A model, its training mean absolute error (MAE), and a lower bound on the optimal MAE."""

    model: LinearModel
    rows: int
    mean_error: float
    error_bound: float


def fit_least_absolute(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    relative_gap: float = 0.009,
    absolute_gap: float = 0.5,
) -> LeastAbsoluteFit | None:
    """Fit until the duality gap is within the combined relative and absolute tolerance.

    ``df`` is scanned about a dozen times, so it should be materialised. Returns None for empty
    input, and raises ``ArithmeticError`` if the fit has not converged after `MAX_STEPS` iterations.
    """
    summaries = summarise(df, features, label)
    if not summaries:
        return None
    model = summaries[0].best_fit()
    mae = df.agg(F.avg(F.abs(F.col(label) - model.prediction()))).first()[0]
    lower_bound, barrier_ratio = 0.0, 0.5

    for _ in range(MAX_STEPS):
        if mae <= lower_bound * (1 + relative_gap) + absolute_gap:
            return LeastAbsoluteFit(model, summaries[0].rows, mae, lower_bound)
        derivatives_df = _with_derivatives(df, label, model, barrier_ratio * mae)
        newton_step = fit_least_squares(
            derivatives_df, features, "slope / curvature", weight="curvature"
        )
        step_size, mae, dual_bound = _line_search(derivatives_df, newton_step)
        model = LinearModel(
            model.features, model.coefficients + step_size * newton_step.coefficients
        )
        lower_bound = max(lower_bound, dual_bound)
        if step_size >= 0.75:
            barrier_ratio = max(barrier_ratio / 4, relative_gap / 4)
    raise ArithmeticError(
        f"no proven fit: the mean error is {mae:g}, the bound {lower_bound:g}"
    )


def _with_derivatives(
    df: DataFrame, label: str, model: LinearModel, barrier: float
) -> DataFrame:
    """Add each row's residual and the first and second derivatives of its smoothed loss."""
    residuals = df.withColumn("residual", F.col(label) - model.prediction())
    return residuals.selectExpr(
        "*",
        f"{barrier!r}D AS barrier",
        "hypot(residual, barrier) AS size",
        "residual / (barrier + size) AS slope",
        "barrier / (barrier + size) / size AS curvature",
    )


def _line_search(
    derivatives_df: DataFrame, newton_step: LinearModel
) -> tuple[float, float, float]:
    """Return the best step size, the resulting MAE, and a lower bound on the optimal MAE.

    The linearised slopes after a full Newton step are orthogonal to every feature, so scaling them
    into [-1, 1] gives a dual feasible point. Their mean product with the residuals is then the same
    for all models and is a lower bound on any model's MAE.
    """
    trials = (
        derivatives_df.select("*", newton_step.prediction().alias("move"))
        .withColumn("length", F.explode(F.lit(list(STEP_SIZES))))
        .selectExpr(
            "*", "residual - length * move AS left", "slope - curvature * move AS dual"
        )
        .withColumn("size", F.hypot("left", "barrier"))
        .groupBy("length")
        .agg(
            F.expr("avg(size - barrier * ln(barrier + size)) AS smoothed_error"),
            F.expr("avg(abs(left)) AS error"),
            F.expr("avg(dual * residual) / greatest(max(abs(dual)), 0.5) AS bound"),
        )
    )
    best = min(
        trials.collect(), key=lambda trial: (trial.smoothed_error, -trial.length)
    )
    return best.length, best.error, best.bound
