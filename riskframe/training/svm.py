"""Linear SVMs on scaled features: mean hinge loss, an L2 penalty and an unpenalised intercept.

With a few dozen features, it is cheap to aggregate the Hessian in each pass too. Newton's method on
a smoothed hinge loss with gradually reduced smoothing (Lee and Mangasarian, "SSVM", 2001) then needs
about a dozen passes, where a first-order method needs a hundred or more. A fit stops once the
duality gap proves that its objective is within ``TOLERANCE`` of the true minimum.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from riskframe import kernels
from riskframe.defaults import SVM_MAX_ITER, SVM_PENALTY
from riskframe.models import LinearModel, Scaler, divisors
from riskframe.operators.features import fit_scaler, fit_scalers
from riskframe.passes import Fit, RowBlocks
from riskframe.schema import FEATURES, LABEL

logger = logging.getLogger(__name__)

TOLERANCE = 0.002

# Each pass evaluates these fractions of the Newton step, so the line search needs no extra pass.
STEP_SIZES = np.array([1.0, 0.5, 0.15])
BACKTRACK_FACTOR = 0.04

# The smoothing is multiplied by this factor whenever the Newton step's predicted improvement falls
# below this fraction of the smoothing error.
SMOOTHING_DECAY_FACTOR = 0.25
SMOOTHING_DECAY_THRESHOLD = 0.3


@dataclass(frozen=True)
class SvmSettings:
    """The objective is the hinge loss plus ``penalty`` / 2 times the summed squared weights.

    With ``balanced``, the loss is the average of the two classes' mean losses, not the mean of all
    rows, so the rare fraud class has the same total weight as the majority class.
    """

    penalty: float = SVM_PENALTY
    balanced: bool = False
    max_iter: int = SVM_MAX_ITER

    def __post_init__(self) -> None:
        if self.penalty <= 0 or self.max_iter < 1:
            raise ValueError("the penalty and the iteration limit must be positive")


@dataclass(frozen=True)
class FittedSvm:
    """A model with its training row counts, objective and a proven lower bound on the optimum."""

    model: LinearModel
    n_rows: int
    n_fraud: int
    objective: float
    lower_bound: float


@dataclass(frozen=True)
class SvmTask:
    """One of several fits to the same table: its name, training subset and settings."""

    name: str
    parts: Collection[int]
    settings: SvmSettings = SvmSettings()


def svm_fit(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    settings: SvmSettings = SvmSettings(),
    scaler: Scaler | None = None,
    name: str = "svm",
) -> FittedSvm:
    """Train on labelled, complete rows. Features are scaled over them unless a scaler is given."""
    features = scaler.features if scaler else features
    with RowBlocks(train, [*features, label]) as blocks:
        scaler = scaler or fit_scaler(blocks.table(), features)
        return blocks.run([minimise_hinge_loss(name, scaler, settings)])[0]


def svm_fit_many(
    df: DataFrame,
    part_col: str,
    tasks: Sequence[SvmTask],
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> list[FittedSvm]:
    """Train one model per task in shared passes, each scaled and fitted on its own subset."""
    subsets = [task.parts for task in tasks]
    with RowBlocks(df, [*features, label], part_col) as blocks:
        scalers = fit_scalers(blocks.table(), features, part_col, subsets)
        fits = [
            minimise_hinge_loss(task.name, scaler, task.settings)
            for task, scaler in zip(tasks, scalers)
        ]
        return blocks.run(fits, subsets)


def minimise_hinge_loss(
    name: str, scaler: Scaler, settings: SvmSettings
) -> Fit[FittedSvm]:
    """Fit one model. Its parameters are the standardised features' weights, then the intercept."""
    scale_factors = 1 / divisors(scaler.deviations)
    ridge = np.append(np.full(len(scale_factors), settings.penalty), 0.0)
    params, step = np.zeros((2, len(ridge)))
    smoothing, best_smoothed_loss = 1.0, np.inf
    best_params = params
    objective = np.inf
    lower_bound = 0.0

    for _ in range(settings.max_iter):
        candidates = params + STEP_SIZES[:, None] * step
        (
            class_counts,
            hinge_losses,
            smoothed_losses,
            neg_gradients,
            class_hessians,
            gradient_drift,
        ) = yield partial(
            kernels.hinge_totals,
            means=scaler.means,
            factors=scale_factors,
            trials=candidates,
            softness=smoothing,
        )
        if not class_counts.all():
            # If a class is missing, a constant margin that predicts the other class has zero loss.
            best_params = np.append(0 * scale_factors, 1.0 if class_counts[1] else -1.0)
            objective = 0.0
            break
        class_weights = (
            0.5 / class_counts
            if settings.balanced
            else np.full(2, 1 / class_counts.sum())
        )
        penalties = candidates**2 @ ridge / 2
        smoothed_losses = class_weights @ smoothed_losses + penalties
        best_idx = smoothed_losses.argmin()
        if smoothed_losses[best_idx] > best_smoothed_loss:
            step = step * BACKTRACK_FACTOR
            continue

        params = candidates[best_idx]
        best_smoothed_loss = smoothed_losses[best_idx]
        loss = class_weights @ hinge_losses[:, best_idx]
        neg_gradients = class_weights[:, None] * neg_gradients[:, best_idx]
        if loss + penalties[best_idx] < objective:
            best_params = params
            objective = loss + penalties[best_idx]
        lower_bound = max(
            lower_bound, _dual_lower_bound(neg_gradients, settings.penalty)
        )
        if objective - lower_bound <= TOLERANCE * objective:
            break

        gradient = ridge * params - neg_gradients.sum(axis=0)
        hessian = np.tensordot(class_weights, class_hessians[:, best_idx], 1) + np.diag(
            ridge + 1e-9
        )
        step = -np.linalg.solve(hessian, gradient)
        smoothing_error = (
            loss
            + neg_gradients.sum(axis=0) @ params
            - np.abs(neg_gradients[:, -1]).sum()
        )
        if (
            max(-gradient @ step / SMOOTHING_DECAY_THRESHOLD, TOLERANCE * objective / 2)
            < smoothing_error
        ):
            # Extrapolate the step to the predicted minimum of the loss with reduced smoothing.
            step += np.linalg.solve(
                hessian,
                (1 - SMOOTHING_DECAY_FACTOR)
                * class_weights
                @ gradient_drift[:, best_idx],
            )
            smoothing = smoothing * SMOOTHING_DECAY_FACTOR
            best_smoothed_loss = np.inf
    else:
        logger.warning(
            "%s stopped at %g; the minimum is at least %g", name, objective, lower_bound
        )

    weights = best_params[:-1]
    intercept = float(best_params[-1] - weights @ (scaler.means * scale_factors))
    model = LinearModel(name, scaler.features, scaler.deviations, weights, intercept)
    return FittedSvm(
        model,
        int(class_counts.sum()),
        int(class_counts[1]),
        float(objective),
        float(lower_bound),
    )


def _dual_lower_bound(neg_gradients: np.ndarray, penalty: float) -> float:
    """Return a lower bound on the objective from the dual problem.

    The slopes of the smoothed loss are feasible dual variables once both classes have equal sums.
    ``neg_gradients`` holds, per class, the sum of the rows weighted by those slopes; the magnitude
    of its last column is the class's sum of dual variables.
    """
    dual_sums = np.abs(neg_gradients[:, -1])
    balanced_sum = (dual_sums.min() / dual_sums) @ neg_gradients
    linear_term = 2 * dual_sums.min()
    quadratic_term = balanced_sum @ balanced_sum / penalty
    scale = linear_term / quadratic_term if quadratic_term > linear_term else 1.0
    return scale * linear_term - scale**2 * quadratic_term / 2
