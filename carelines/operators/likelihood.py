"""Hazard ratio likelihood curves that can be shared and summed across sites, and their profile likelihood intervals.

A normal approximation is undefined for a site with no outcomes in one arm, although that site still provides evidence
against extreme ratios. Its curve retains that evidence, and the curves of all sites sum to the curve of a single model
stratified by site (Schuemie et al., 2022).
"""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from numpy.polynomial import Polynomial
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.operators.hazards import aggregate_by_risk_set_size
from carelines.operators.staging import repartition_for_fan_out

# Log hazard ratios at which each curve is evaluated, from -10 through 10.
LOG_RR_GRID = np.arange(-200, 201) / 20

# Drop from the maximum log likelihood at the 95% bounds: half the chi-square quantile with one degree of freedom.
LOG_LIKELIHOOD_DROP_95 = 1.920729

_INTERPOLATION_POINTS = 6
_BISECTION_ITERATIONS = 32


def compute_likelihood_curves(stratified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the Cox log_likelihood, relative to no effect, for each group and log_rr in `LOG_RR_GRID`.

    The curve is 0 everywhere if no outcome occurs while the other arm is at risk in its stratum. A curve contains no
    explicit counts, but as with any exact likelihood, its asymptotic slopes reveal the numbers of informative outcomes.
    """
    relative_risk = "(target_at_risk * exp(log_rr) + comparator_at_risk) / (target_at_risk + comparator_at_risk)"
    term = f"IF(target_at_risk > 0, outcomes * (treatment * log_rr - ln({relative_risk})), 0)"
    return (
        repartition_for_fan_out(
            aggregate_by_risk_set_size(stratified, keys), *keys, "target_at_risk"
        )
        .withColumn("log_rr", F.explode(F.lit(LOG_RR_GRID)))
        .groupBy(*keys, "log_rr")
        .agg(F.expr(f"sum({term}) AS log_likelihood"))
    )


def sum_likelihood_curves(curves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum the curves by `keys` and count the sites and informative_sites that contribute."""
    return curves.groupBy(*keys, "log_rr").agg(
        F.expr("sum(log_likelihood) AS log_likelihood"),
        F.expr("count_if(log_likelihood != 0) AS informative_sites"),
        F.expr("count(log_likelihood) AS sites"),
    )


def compute_profile_intervals(curves: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `compute_likelihood_curves` output by `keys` and return informative_sites, rr, ci95_lb and ci95_ub.

    rr is null if the maximum is on the grid boundary, and a bound is null if the curve does not drop far enough on that
    side. A curve with missing grid points raises an error, since it would introduce a discontinuity in the sum.
    """
    interval_udf = F.pandas_udf(
        _estimate_interval_batch, "rr double, ci95_lb double, ci95_ub double"
    )
    is_complete = (F.col("points.log_rr") == F.lit(LOG_RR_GRID)) & F.expr(
        "array_min(points.sites) = array_max(points.sites)"
    )
    log_liks = F.when(is_complete, F.col("points.log_likelihood")).otherwise(
        F.raise_error("a likelihood curve is incomplete")
    )
    return (
        sum_likelihood_curves(curves, keys)
        .groupBy(*keys)
        .agg(
            F.expr("max(informative_sites) AS informative_sites"),
            F.expr(
                "sort_array(collect_list(struct(log_rr, log_likelihood, sites))) AS points"
            ),
        )
        .select(*keys, "informative_sites", interval_udf(log_liks).alias("ratios"))
        .select(*keys, "informative_sites", "ratios.*")
    )


def _estimate_interval_batch(curves: pd.Series) -> pd.DataFrame:
    return np.exp(
        pd.DataFrame(
            map(_estimate_interval, curves),
            columns=["rr", "ci95_lb", "ci95_ub"],
            dtype=float,
        )
    )


def _estimate_interval(log_liks: np.ndarray) -> tuple[float, float, float]:
    """Locate a concave curve's maximum and where it drops by `LOG_LIKELIHOOD_DROP_95`, using polynomial interpolation."""
    if not log_liks.any():
        return np.nan, np.nan, np.nan
    max_index = int(log_liks.argmax())
    peak_polynomial = _fit_local_polynomial(log_liks, max_index)
    slope = peak_polynomial.deriv()
    mle = _bisect_root(
        slope, *LOG_RR_GRID.take([max_index - 1, max_index + 1], mode="clip")
    )
    on_boundary = (
        slope(LOG_RR_GRID[0]) <= 0
        if max_index == 0
        else max_index == len(LOG_RR_GRID) - 1 and slope(LOG_RR_GRID[-1]) >= 0
    )
    threshold = peak_polynomial(mle) - LOG_LIKELIHOOD_DROP_95

    def find_bound(outside_indices: np.ndarray) -> float:
        if not len(outside_indices):
            return np.nan
        inner = np.clip(
            mle,
            *LOG_RR_GRID.take(
                [outside_indices[0] - 1, outside_indices[0] + 1], mode="clip"
            ),
        )
        return _bisect_root(
            _fit_local_polynomial(log_liks, outside_indices[0]) - threshold,
            inner,
            LOG_RR_GRID[outside_indices[0]],
        )

    lower_indices, upper_indices = (
        np.flatnonzero((log_liks <= threshold) & side)
        for side in (LOG_RR_GRID < mle, LOG_RR_GRID > mle)
    )
    return (
        np.nan if on_boundary else mle,
        find_bound(lower_indices[::-1]),
        find_bound(upper_indices),
    )


def _fit_local_polynomial(log_liks: np.ndarray, index: int) -> Polynomial:
    start = np.clip(
        index - _INTERPOLATION_POINTS // 2, 0, len(LOG_RR_GRID) - _INTERPOLATION_POINTS
    )
    neighbours = slice(start, start + _INTERPOLATION_POINTS)
    return (
        Polynomial.fit(
            LOG_RR_GRID[neighbours],
            log_liks[neighbours] - log_liks[index],
            _INTERPOLATION_POINTS - 1,
        )
        + log_liks[index]
    )


def _bisect_root(
    function: Callable[[float], float], positive_end: float, negative_end: float
) -> float:
    for _ in range(_BISECTION_ITERATIONS):
        midpoint = (positive_end + negative_end) / 2
        positive_end, negative_end = (
            (midpoint, negative_end)
            if function(midpoint) > 0
            else (positive_end, midpoint)
        )
    return midpoint
