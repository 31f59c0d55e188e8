"""Empirical calibration for systematic error that grows with the true effect, with leave-one-out validation.

With t the log of the true effect, an estimate is normally distributed with mean intercept + slope * t and variance
(sd_intercept + sd_slope * |t|)^2 plus its squared standard error (Schuemie et al., 2018). Each control is calibrated
with a model fitted to the other controls, so coverage is measured out of sample. The settings bound the number of
controls per analysis; only the number of analyses grows, so Spark parallelises across analyses.
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.functions.statistics import Z_95
from carelines.layout import ANALYSIS_KEY
from carelines.operators.calibration import MIN_CONTROLS, USABLE, controls
from carelines.operators.definitions import POSITIVE_CONTROL
from carelines.operators.staging import repartition_for_fan_out

ERROR_MODEL_PARAMETERS = ("intercept", "slope", "sd_intercept", "sd_slope")
CALIBRATED_Z_SCORES = {
    "calibrated_log_rr": 0,
    "calibrated_log_lb": Z_95,
    "calibrated_log_ub": -Z_95,
}

# Standard deviations are searched on an asinh(sd / smallest standard error) scale: linear near 0, logarithmic beyond.
_GRID_STEP = 0.2
_MIN_GRID_STEP = 1e-3
_NEIGHBOUR_OFFSETS = np.array(
    [step for step in product((-1, 0, 1), repeat=2) if any(step)]
)

# A local maximum of the grid is refined only if it is within this much log likelihood per control of the best one.
_PRUNING_THRESHOLD = 0.1
_STANDARD_ERROR_BOUNDS = (1e-9, 1e100)


def calibrate_leave_one_out(
    estimates: DataFrame, definitions: DataFrame, keys: Sequence[str] = ANALYSIS_KEY
) -> DataFrame:
    """Calibrate each main effect estimate with an error model fitted to the other `controls`.

    Adds true_effect, the control count, the `ERROR_MODEL_PARAMETERS`, the `CALIBRATED_Z_SCORES` columns and `covered`.
    The parameters are null for unusable estimates and where `systematic_error_model` would have too few controls. The
    calibrated values are the true effects that would put the estimate at the model mean and 1.96 standard deviations
    to either side; they are null if the error grows too fast for a unique solution.
    """

    def fit_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return _fit_leave_one_out(pdf.sort_values("outcome_id")).assign(
            **dict(zip(keys, key))
        )

    control_outcomes = controls(definitions).selectExpr(
        "outcome_id",
        "effect_size AS true_effect",
        f"kind = '{POSITIVE_CONTROL}' AS positive",
    )
    labelled_estimates = estimates.join(
        control_outcomes, "outcome_id", "left"
    ).selectExpr(
        "*", f"IF(true_effect IS NOT NULL AND {USABLE}, outcome_id, NULL) AS left_out"
    )
    control_estimates = labelled_estimates.where("left_out IS NOT NULL").select(
        *keys, *control_outcomes.columns, "log_rr", "se_log_rr"
    )
    output_template = labelled_estimates.selectExpr(
        *keys,
        "left_out",
        "0L AS controls",
        *(f"double(NULL) AS {name}" for name in ERROR_MODEL_PARAMETERS),
    )
    fits = (
        repartition_for_fan_out(control_estimates, *keys)
        .groupBy(*keys)
        .applyInPandas(fit_group, output_template.schema)
    )
    join_key = F.struct(*keys, "left_out").alias("whose")
    return (
        labelled_estimates.select("*", join_key)
        .join(
            fits.select(join_key, "controls", *ERROR_MODEL_PARAMETERS), "whose", "left"
        )
        .selectExpr(
            *estimates.columns,
            "true_effect",
            "zeroifnull(controls) AS controls",
            *(
                f"IF({USABLE}, {name}, NULL) AS {name}"
                for name in ERROR_MODEL_PARAMETERS
            ),
        )
        .withColumns(
            {
                name: F.expr(_true_effect_expr(z))
                for name, z in CALIBRATED_Z_SCORES.items()
            }
        )
        .withColumn(
            "covered",
            F.expr("ln(true_effect) BETWEEN calibrated_log_lb AND calibrated_log_ub"),
        )
    )


def compute_leave_one_out_coverage(
    calibrated: DataFrame, keys: Sequence[str] = ANALYSIS_KEY
) -> DataFrame:
    """Count the calibrated control intervals and compute their coverage, per analysis and true_effect."""
    return (
        calibrated.where("true_effect IS NOT NULL")
        .groupBy(*keys, "true_effect")
        .agg(
            F.expr("count(covered) AS intervals"),
            F.expr("avg(int(covered)) AS coverage"),
        )
    )


def _true_effect_expr(z: float) -> str:
    """Return SQL for the t at which log_rr has the given z-score. Once the sign of t is known, it solves a quadratic."""
    excess, z = "(log_rr - intercept)", f"({z}D)"
    signed_sd_slope = (
        f"IF({excess} < {z} * hypot(sd_intercept, se_log_rr), -sd_slope, sd_slope)"
    )
    leading_coef = f"(slope * slope - pow({z} * sd_slope, 2))"
    sqrt_term = f"sqrt(pow(slope * sd_intercept + {excess} * {signed_sd_slope}, 2) + se_log_rr * se_log_rr * {leading_coef})"
    numerator = f"{excess} * slope + {z} * {z} * sd_intercept * {signed_sd_slope} - {z} * {sqrt_term}"
    return (
        f"IF(slope > {Z_95}D * sd_slope, try_divide({numerator}, {leading_coef}), NULL)"
    )


def _fit_leave_one_out(control_estimates: pd.DataFrame) -> pd.DataFrame:
    """Fit one model per held-out control, followed by one model on all controls."""
    t = np.log(control_estimates.true_effect.to_numpy())
    train_masks = ~np.eye(
        len(control_estimates) + 1, len(control_estimates), dtype=bool
    )
    has_distinct_effects = np.where(train_masks, t, np.inf).min(axis=1) < np.where(
        train_masks, t, -np.inf
    ).max(axis=1)
    can_fit = has_distinct_effects & (
        (train_masks & control_estimates.positive.to_numpy()).sum(axis=1)
        >= MIN_CONTROLS
    )
    fits = pd.DataFrame(np.nan, range(len(train_masks)), list(ERROR_MODEL_PARAMETERS))
    if can_fit.any():
        fits.loc[can_fit] = _SystematicErrorFitter(
            t,
            control_estimates.log_rr.to_numpy(),
            control_estimates.se_log_rr.to_numpy(),
        ).best_fits(train_masks[can_fit])
    return fits.assign(
        left_out=pd.array([*control_estimates.outcome_id, None], "Int64"),
        controls=train_masks.sum(axis=1),
    )


class _SystematicErrorFitter:
    """Fit the error model to one analysis's controls. For fixed sd parameters, this is weighted least squares."""

    def __init__(self, t: np.ndarray, y: np.ndarray, se: np.ndarray):
        self.t = t
        self.y = y
        self.se = np.clip(se, *_STANDARD_ERROR_BOUNDS)
        self.units = self.se.min() / np.array([1, abs(t).max()])

    def best_fits(self, train_masks: np.ndarray) -> np.ndarray:
        """Return the `ERROR_MODEL_PARAMETERS` for each row of `train_masks`, which selects the controls to fit on.

        The likelihood can be multimodal, so each local maximum of a grid is refined by pattern search and the best is kept.
        """
        fit_ids, points = self._grid_peaks(train_masks)
        log_liks = self._line(points, train_masks[fit_ids])[0]
        steps = np.full(len(fit_ids), _GRID_STEP / 2)
        while len(active := np.flatnonzero(steps > _MIN_GRID_STEP)):
            candidates = np.maximum(
                points[active] + _NEIGHBOUR_OFFSETS[:, None] * steps[active, None], 0
            )
            candidate_log_liks = self._line(candidates, train_masks[fit_ids[active]])[0]
            best = candidate_log_liks.argmax(axis=0), np.arange(len(active))
            improved = candidate_log_liks[best] > log_liks[active] + 1e-10
            points[active[improved]], log_liks[active[improved]] = (
                candidates[best][improved],
                candidate_log_liks[best][improved],
            )
            steps[active[~improved]] /= 2
        order = np.lexsort((-log_liks, fit_ids))
        best_points = points[order[np.diff(fit_ids[order], prepend=-1) > 0]]
        return np.column_stack(
            [
                *self._line(best_points, train_masks)[1:],
                self.units * np.sinh(best_points),
            ]
        )

    def _grid_peaks(self, train_masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return fit indices and their search starting points. Fits share the grid, so their sums are matrix products."""
        max_sd = 4 * np.ptp(self.y) / np.array([1, abs(self.t[self.t != 0]).min()])
        axes = (
            np.arange(0, upper + 2 * _GRID_STEP, _GRID_STEP)
            for upper in np.arcsinh(max_sd / self.units)
        )
        grid = np.stack(np.meshgrid(*axes, indexing="ij"), axis=-1)
        weights = self._weights(grid)
        t = self.t
        y = self.y - np.median(self.y)
        w, wt, wy, wtt, wty, wyy = (
            (weights * term) @ train_masks.T for term in (1, t, y, t * t, t * y, y * y)
        )
        with np.errstate(all="ignore"):
            weighted_rss = (
                wyy - wy * wy / w - (wty - wt * wy / w) ** 2 / (wtt - wt * wt / w)
            )
        log_liks = np.nan_to_num(
            (np.log(weights) @ train_masks.T - abs(weighted_rss) - 1e-13 * wyy) / 2,
            nan=-np.inf,
        )
        padded = np.pad(log_liks, ((1, 1), (1, 1), (0, 0)), constant_values=-np.inf)
        neighbour_max = np.max(
            [
                np.roll(padded, offset, (0, 1))[1:-1, 1:-1]
                for offset in _NEIGHBOUR_OFFSETS
            ],
            axis=0,
        )
        *cells, fit_ids = np.nonzero(
            log_liks
            >= np.maximum(
                neighbour_max, log_liks.max(axis=(0, 1)) - _PRUNING_THRESHOLD * len(t)
            )
        )
        return fit_ids, grid[*cells]

    def _weights(self, points: np.ndarray) -> np.ndarray:
        sd = self.units * np.sinh(points)
        return 1 / ((sd[..., :1] + sd[..., 1:] * abs(self.t)) ** 2 + self.se**2)

    def _line(
        self, points: np.ndarray, train_masks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log likelihood, intercept and slope of the weighted least squares fit at each search point."""
        unmasked_weights = self._weights(points)
        weights = unmasked_weights * train_masks
        mean_t, mean_y = (
            weights @ values / weights.sum(axis=-1) for values in (self.t, self.y)
        )
        dt = self.t - mean_t[..., None]
        dy = self.y - mean_y[..., None]
        slope = (weights * dt * dy).sum(axis=-1) / (weights * dt * dt).sum(axis=-1)
        weighted_sq_residuals = weights * (dy - slope[..., None] * dt) ** 2
        return (
            (np.log(unmasked_weights) * train_masks - weighted_sq_residuals).sum(
                axis=-1
            )
            / 2,
            mean_y - slope * mean_t,
            slope,
        )
