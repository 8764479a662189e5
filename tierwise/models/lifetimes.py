"""Estimate the probability that a customer is still active using the BG/NBD model.

The model is that of Fader, Hardie and Lee, "Counting Your Customers the Easy Way" (Marketing
Science, 2005). A customer buys at a constant rate, drawn from Gamma(r, alpha), and after each
repeat purchase churns permanently with a probability drawn from Beta(a, b).

All segments are fitted together by Newton's method. Each step is one Spark aggregation, which sums
the log-likelihood on a finite-difference stencil around every segment's current parameters.
"""

import logging
from collections import defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    element_at,
    exp,
    greatest,
    lit,
    log1p,
    posexplode,
    size,
    when,
)

from tierwise.operators.joins import SummaryTable
from tierwise.sources.scratch import materialize

log = logging.getLogger(__name__)

PARAMETER_NAMES = ("r", "alpha", "a", "b")
MAX_STEPS = 200
TOLERANCE = (
    1e-5  # Convergence threshold on the predicted log-likelihood gain per customer.
)
LOG_BOUND = 15.0  # Parameters stay between exp(-15) and exp(15).

_FINITE_DIFFERENCE_STEP = 1e-3
_BASIS_VECTORS = np.eye(len(PARAMETER_NAMES))
_PARAMETER_PAIRS = list(combinations(range(len(PARAMETER_NAMES)), 2))
_STENCIL_DIRECTIONS = np.array(
    [
        *_BASIS_VECTORS,
        *(_BASIS_VECTORS[i] + _BASIS_VECTORS[j] for i, j in _PARAMETER_PAIRS),
    ]
)
_STENCIL = _FINITE_DIFFERENCE_STEP * np.vstack(
    [np.zeros(len(PARAMETER_NAMES)), _STENCIL_DIRECTIONS, -_STENCIL_DIRECTIONS]
)


def estimate_alive_probabilities(
    purchase_days: DataFrame, as_of: date, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Return each buyer's purchase summary, fitted segment parameters and ``p_alive``.

    If a segment has not converged after ``max_steps``, log a warning and use its best parameters.
    """
    first_purchase_date = element_at("marks", 1)
    buyers = materialize(
        purchase_days.select(
            "customer_id",
            "segment",
            (size("marks") - 1).cast("long").alias("x"),
            datediff(element_at("marks", -1), first_purchase_date)
            .cast("long")
            .alias("t_x"),
            datediff(lit(as_of), first_purchase_date).cast("long").alias("age_days"),
        )
    )
    fitted_params = {
        segment: point[np.newaxis] for segment, point in _fit(buyers, max_steps).items()
    }
    buyers_with_params = _with_parameters(buyers, fitted_params).drop("point")
    return buyers_with_params.withColumn("p_alive", exp(-_log_inverse_p_alive()))


def _fit(buyers: DataFrame, max_steps: int) -> dict[str, np.ndarray]:
    """Return the maximum-likelihood log-parameters for each segment."""
    # The size of both aggregates is bounded by the date range, not by the number of buyers.
    history_counts = materialize(
        buyers.groupBy("segment", "x", "t_x", "age_days").count()
    )
    repeat_counts = defaultdict(dict)
    for segment, x, n_buyers in (
        history_counts.groupBy("segment", "x").sum("count").collect()
    ):
        repeat_counts[segment][x] = n_buyers
    optimizers = {
        segment: _TrustRegionOptimizer(counts)
        for segment, counts in repeat_counts.items()
    }

    r = col("r")
    alpha = col("alpha")
    age = col("age_days")
    timing_term = (
        _log_inverse_p_alive() - r * log1p(age / alpha) - col("x") * F.log(alpha + age)
    )
    timing_sum = F.sum(timing_term * col("count"))
    for _ in range(max_steps):
        points = {
            segment: opt.trial + _STENCIL
            for segment, opt in optimizers.items()
            if not opt.is_done
        }
        if not points:
            break
        timing_sums = {segment: np.empty(len(_STENCIL)) for segment in points}
        evaluated = (
            _with_parameters(history_counts, points)
            .groupBy("segment", "point")
            .agg(timing_sum)
        )
        for segment, point, value in evaluated.collect():
            timing_sums[segment][point] = value
        for segment, values in timing_sums.items():
            optimizers[segment].advance(values)
    if unconverged := sorted(
        segment for segment, opt in optimizers.items() if not opt.is_done
    ):
        log.warning(
            "the fits of %s did not converge in %d steps", unconverged, max_steps
        )
    return {segment: opt.best for segment, opt in optimizers.items()}


def _log_inverse_p_alive() -> Column:
    """Return log(1 + churn odds), computed in log space to avoid overflow for frequent buyers."""
    r, alpha, a, b, x = map(col, (*PARAMETER_NAMES, "x"))
    inactivity_term = log1p((col("age_days") - col("t_x")) / (alpha + col("t_x")))
    log_odds = F.log(a) - F.log(b + (x - 1)) + (r + x) * inactivity_term
    softplus = greatest(log_odds, lit(0.0)) + log1p(exp(-F.abs(log_odds)))
    return when(x > 0, softplus).otherwise(0.0)


def _with_parameters(df: DataFrame, log_points: dict[str, np.ndarray]) -> DataFrame:
    """Add the model parameters, repeating each row once per parameter ``point`` of its segment."""
    params_table = pa.table(
        {
            "segment": pa.array(log_points, pa.string()),
            "points": pa.array(
                [np.exp(points).tolist() for points in log_points.values()],
                pa.list_(pa.list_(pa.float64())),
            ),
        }
    )
    param_cols = [
        col("values")[index].alias(name) for index, name in enumerate(PARAMETER_NAMES)
    ]
    return (
        SummaryTable.of_local(df.sparkSession, params_table)
        .attach_to(df, ["segment"])
        .select("*", posexplode("points").alias("point", "values"))
        .select(*df.columns, "point", *param_cols)
    )


class _TrustRegionOptimizer:
    """Trust-region Newton optimizer for the log-parameters of one segment."""

    def __init__(self, buyers_by_repeats: dict[int, int]):
        buyer_counts = np.bincount(
            list(buyers_by_repeats), weights=list(buyers_by_repeats.values())
        )
        self._n_buyers = buyer_counts.sum()
        self._with_more_repeats = self._n_buyers - np.cumsum(buyer_counts)
        mean_repeats = self._with_more_repeats.sum() / self._n_buyers
        self.best = self.trial = np.log(
            [1, 365 / (1 + mean_repeats), 0.3, 1 + mean_repeats]
        )
        self.is_done = False
        self._around_best = np.full(len(_STENCIL), -np.inf)
        self._radius = 1.0

    def advance(self, timing_sums: np.ndarray) -> None:
        """Accept or reject ``trial`` based on its log-likelihood, then choose the next trial."""
        log_likelihoods = (
            timing_sums + self._count_sums(self.trial + _STENCIL)
        ) / self._n_buyers
        step_norm = np.linalg.norm(self.trial - self.best)
        if log_likelihoods[0] > self._around_best[0]:
            self.best, self._around_best = self.trial, log_likelihoods
            self._radius = max(self._radius, 2 * step_norm)
        else:
            self._radius = step_norm / 4

        gradient, hessian = _estimate_gradient_and_hessian(self._around_best)
        eigenvalues, eigenvectors = np.linalg.eigh(hessian)
        projected_gradient = eigenvectors.T @ gradient
        # Ascend along every eigenvector, even where the curvature is zero or positive.
        step = np.clip(
            projected_gradient / (np.abs(eigenvalues) + 1e-9),
            -self._radius,
            self._radius,
        )
        self.trial = np.clip(self.best + eigenvectors @ step, -LOG_BOUND, LOG_BOUND)
        self.is_done = projected_gradient @ step < TOLERANCE

    def _count_sums(self, log_points: np.ndarray) -> np.ndarray:
        """Sum the log-gamma terms, which depend only on x and are finite sums for integer x."""
        r, _, a, b = np.exp(log_points).T[:, :, np.newaxis]
        k = np.arange(len(self._with_more_repeats))
        return np.log((r + k) * (b + k) / (a + b + k)) @ self._with_more_repeats


def _estimate_gradient_and_hessian(
    stencil_values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the gradient and Hessian from stencil values using central differences."""
    n = len(PARAMETER_NAMES)
    forward, backward = np.split(stencil_values[1:], 2)
    curvatures = (
        forward + backward - 2 * stencil_values[0]
    ) / _FINITE_DIFFERENCE_STEP**2
    hessian = np.diag(curvatures[:n])
    for (i, j), pair_curvature in zip(_PARAMETER_PAIRS, curvatures[n:]):
        hessian[i, j] = hessian[j, i] = (
            pair_curvature - curvatures[i] - curvatures[j]
        ) / 2
    return (forward - backward)[:n] / (2 * _FINITE_DIFFERENCE_STEP), hessian
