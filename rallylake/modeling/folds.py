"""Fit one logistic regression per training cutoff, sharing scans across all folds.

Fitting each fold separately would scan its matches dozens of times. Newton's method needs only a few scans, and each
scan serves every cutoff: tasks compute partial sums of the loss, gradient and Hessian for every fold, and Spark
aggregates them. The result is the same maximum-likelihood estimate that a separate regression converges to.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylake.errors import ConvergenceError
from rallylake.modeling.features import FEATURES

_NUM_TERMS = 1 + len(FEATURES)
_MAX_SCANS = 200
_LOSS_TOLERANCE = 1e-9


@dataclass
class _FitState:
    """Optimizer state for one fold: the best ``weights`` so far, their mean ``loss`` and the next ``step`` to try."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(_NUM_TERMS))
    step: np.ndarray = field(default_factory=lambda: np.zeros(_NUM_TERMS))
    loss: float = np.inf
    converged: bool = False

    def update(self, sums: np.ndarray) -> None:
        """Halve the step if it increased the loss. Otherwise accept it and compute the next Newton step."""
        hessian = sums[:-1, :-1]
        gradient = sums[-1, :-1]
        row_count = sums[-1, -1]
        if not (loss := sums[0, -1] / row_count) <= self.loss:
            self.step /= 2
            return
        self.weights, self.loss = self.weights + self.step, loss
        # Least squares on unit-scaled terms also handles features that are constant or identical within a fold.
        scale = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1))
        self.step = (
            np.linalg.lstsq(
                hessian / np.outer(scale, scale), gradient / scale, rcond=1e-10
            )[0]
            / scale
        )
        self.converged = self.step @ gradient / (2 * row_count) <= _LOSS_TOLERANCE


def fit_folds(
    matches_df: DataFrame,
    rating_fills: Mapping[date, float],
    max_scans: int = _MAX_SCANS,
) -> dict[date, list[float]]:
    """Return the intercept and coefficients for each cutoff date, fitted on the matches before that date.

    ``rating_fills`` maps each cutoff to the value used to impute null features. A fold converges when the expected loss
    reduction is within tolerance. Raises ``ConvergenceError`` if any fold has not converged after ``max_scans``.
    """
    training_df = matches_df.selectExpr(
        "match_date", "double(side_one_won) AS outcome", "1D AS intercept", *FEATURES
    )
    states = {cutoff: _FitState() for cutoff in rating_fills}
    scan_count = 0
    while unconverged := {
        cutoff: state for cutoff, state in states.items() if not state.converged
    }:
        if (scan_count := scan_count + 1) > max_scans:
            raise ConvergenceError(
                f"No convergence in {max_scans} scans for {', '.join(map(str, sorted(unconverged)))}"
            )
        task = _make_aggregation_task(
            [
                (cutoff, rating_fills[cutoff], state.weights + state.step)
                for cutoff, state in unconverged.items()
            ]
        )
        totals = np.zeros((len(unconverged), _NUM_TERMS + 1, _NUM_TERMS + 1))
        for flat_index, total in (
            training_df.mapInArrow(task, "cell long, part double")
            .groupBy("cell")
            .agg(F.sum("part"))
            .collect()
        ):
            totals.flat[flat_index] = total
        for state, sums in zip(unconverged.values(), totals):
            state.update(sums)
    return {cutoff: state.weights.tolist() for cutoff, state in states.items()}


def _make_aggregation_task(folds: list[tuple[date, float, np.ndarray]]):
    """Build the ``mapInArrow`` function. It is a closure so that executors do not need this package installed."""

    def aggregate_partition(batches):
        sums = np.zeros((len(folds), _NUM_TERMS + 1, _NUM_TERMS + 1))
        for batch in batches:
            match_dates, outcomes, *terms = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns
            )
            design_matrix = np.column_stack(terms)
            for fold_sums, (cutoff, fill_value, weights) in zip(sums, folds):
                train_mask = match_dates < np.datetime64(cutoff)
                x_train = np.nan_to_num(design_matrix[train_mask], nan=fill_value)
                logits = x_train @ weights
                probabilities = 0.5 + 0.5 * np.tanh(logits / 2)
                fold_sums[0, -1] += (
                    np.logaddexp(0, logits) - outcomes[train_mask] * logits
                ).sum()
                fold_sums[:-1, :-1] += x_train.T @ (
                    x_train * (probabilities * (1 - probabilities))[:, None]
                )
                fold_sums[-1, :-1] += x_train.T @ (outcomes[train_mask] - probabilities)
                fold_sums[-1, -1] += len(x_train)
        yield pa.RecordBatch.from_pydict(
            {"cell": np.arange(sums.size), "part": sums.ravel()}
        )

    return aggregate_partition
