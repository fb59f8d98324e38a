"""Calibrate margins into fraud probabilities with a fitted logistic curve (Platt scaling).

See Platt, "Probabilistic Outputs for Support Vector Machines" (1999). The targets are smoothed
slightly away from 0 and 1, which keeps the fit finite even if the margins separate the classes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskframe import kernels
from riskframe.frames import create_small_dataframe
from riskframe.models import LinearModel, Scaler, divisors
from riskframe.operators.features import fit_scalers
from riskframe.operators.svm import svm_score_all
from riskframe.passes import Fit, RowBlocks
from riskframe.schema import LABEL
from riskframe.training.svm import BACKTRACK_FACTOR, STEP_SIZES

MAX_ITER = 100

# A Newton step with a predicted improvement below this is the final one and skips the line search.
CONVERGENCE_TOLERANCE = 1e-12


class CalibrationCurve(NamedTuple):
    """Parameters and fit metrics of probability = 1 / (1 + exp(-(slope * margin + bias)))."""

    n_rows: int
    slope: float
    bias: float
    log_loss: float
    brier: float


def calibrate_margins(
    df: DataFrame, models: Sequence[LinearModel], label: str = LABEL
) -> DataFrame:
    """Fit each model's curve to labelled, complete rows. Constant margins get a slope of 0."""
    scored = svm_score_all(df, models)
    columns = ["margin", label]
    subsets = [[model_no] for model_no in range(len(models))]
    with RowBlocks(scored, columns, "model_no") as blocks:
        model_moments = fit_scalers(blocks.table(), columns, "model_no", subsets)
        curves = blocks.run(
            [_fit_curve(moments) for moments in model_moments if moments.n_rows],
            subsets,
        )
    rows = [(model.name, *curve) for model, curve in zip(models, curves)]
    schema = "model_name string, n_rows bigint, slope double, bias double, log_loss double, brier double"
    return create_small_dataframe(df.sparkSession, rows, schema)


def _fit_curve(moments: Scaler) -> Fit[CalibrationCurve]:
    """Run Newton's method on standardised margins, given the moments of margin and label."""
    n_rows, (mean, fraud_rate) = moments.n_rows, moments.means
    scale_factor = 1 / divisors(moments.deviations)[0]
    n_fraud = np.rint(fraud_rate * n_rows)
    targets = np.array([1 / (n_rows - n_fraud + 2), (n_fraud + 1) / (n_fraud + 2)])
    prior = targets @ [1 - fraud_rate, fraud_rate]
    kernel = partial(
        kernels.logistic_totals, mean=mean, factor=scale_factor, targets=targets
    )

    params = np.array([0.0, np.log(prior / (1 - prior))])
    step = np.zeros(2)
    best_loss = np.inf
    for _ in range(MAX_ITER):
        candidates = params + STEP_SIZES[:, None] * step
        losses, gradients, hessians, _ = yield partial(kernel, trials=candidates)
        best_idx = losses.argmin()
        if losses[best_idx] > best_loss:
            step = step * BACKTRACK_FACTOR
            continue
        params = candidates[best_idx]
        best_loss = losses[best_idx]
        step = -np.linalg.pinv(hessians[best_idx]) @ gradients[best_idx]
        if -gradients[best_idx] @ step <= CONVERGENCE_TOLERANCE * n_rows:
            params = params + step
            break

    (loss,), _, _, (squared_error,) = yield partial(kernel, trials=params[None])
    slope = params[0] * scale_factor
    return CalibrationCurve(
        n_rows, slope, params[1] - slope * mean, loss / n_rows, squared_error / n_rows
    )
