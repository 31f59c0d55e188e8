"""Minimum covariance determinant (MCD) estimation for many groups at once, using only DataFrame functions.

The estimate is the mean and covariance of the fixed-fraction subset of a group's points whose covariance has the
smallest determinant. It is found by concentration steps (Rousseeuw and Van Driessen, 1999) from two deterministic
initial estimates. Each group is regularised with pseudo-observations from a prior, such as the estimate of a parent
group. A single-point group therefore stays close to the prior and a large group is dominated by its own data, with no
size threshold at which the method changes.
"""

import math
from itertools import combinations_with_replacement, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelines.operators.joins import broadcast_if_small
from carelines.operators.staging import materialise, union_all

# A fit has converged once a step lowers its log determinant by no more than this.
TOLERANCE = 0.01

# Points are ranked in log-scale buckets ("shells") whose squared distances differ by about 3%.
_SHELLS_PER_UNIT = 32


def fit_robust_covariance(
    points: DataFrame,
    priors: DataFrame,
    n_dims: int,
    prior_weight: float,
    floor: float = 0.01,
    support: float = 0.75,
) -> DataFrame:
    """Estimate the `centre`, `covariance`, `precision` and `log_det` of the vectors `x` for each `group`.

    Both matrices are in row-major order. Each point has `n_dims` coordinates, and its covariance is the group's
    divided by its `weight`. `priors` has a `centre` and `covariance` for each group, which count as `prior_weight`
    pseudo-observations. The fraction `floor` of the prior covariance is always added, so that identical points do not
    give a singular matrix. `support` is the fraction of points used for the estimate.

    Each initial estimate is iterated until convergence, which the floor guarantees. `points` is read once per step and
    should be persisted. A step is one aggregation with map-side combine, so a group of any size shuffles only a few
    hundred rows per task.
    """
    active = materialise(
        _invert_covariance(
            _initial_estimates(points, priors, n_dims), n_dims
        ).withColumn("log_det", F.lit(math.inf))
    )
    converged = []
    while not active.isEmpty():
        fits = broadcast_if_small(active)
        moments = _concentration_step(points.join(fits, "group"), n_dims, support).join(
            fits, ["group", "start"]
        )
        updated = materialise(
            _invert_covariance(
                _pool_with_prior(moments, n_dims, prior_weight, floor, support), n_dims
            )
        )
        is_improving = F.col("previous") - F.col("log_det") > TOLERANCE
        active = updated.where(is_improving)
        converged.append(updated.where(~is_improving))
    best = F.min(F.struct("log_det", "centre", "covariance", "precision")).alias("best")
    return (
        union_all([active, *converged])
        .groupBy("group")
        .agg(best)
        .select("group", "best.*")
    )


def squared_mahalanobis(n_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `x` from `centre`, using `precision` scaled by `weight`."""
    terms = (
        f"{1 + (i != j)} * (x[{i}] - centre[{i}]) * (x[{j}] - centre[{j}]) * precision[{i * n_dims + j}]"
        for i, j in combinations_with_replacement(range(n_dims), 2)
    )
    return F.expr(f"weight * abs({' + '.join(terms)})")


def chi_square_cdf(value: float, dof: int) -> float:
    """Compute the CDF from the closed form for one or two degrees of freedom and the recurrence from k to k + 2."""
    half = value / 2
    base_cdf = math.erf(math.sqrt(half)) if dof % 2 else 1 - math.exp(-half)
    lower_dofs = range(2 - dof % 2, dof, 2)
    return base_cdf - sum(
        half ** (k / 2) * math.exp(-half) / math.gamma(k / 2 + 1) for k in lower_dofs
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _initial_estimates(points: DataFrame, priors: DataFrame, n_dims: int) -> DataFrame:
    """Return two initial estimates per group: the prior covariance at the prior centre and at the group's medians."""
    medians = F.array(
        *(F.percentile(F.round(F.col("x")[i], 2), 0.5) for i in range(n_dims))
    ).alias("medians")
    return (
        points.groupBy("group")
        .agg(medians)
        .join(
            priors.selectExpr("group", "struct(centre, covariance) AS prior"), "group"
        )
        .selectExpr(
            "group",
            "prior",
            "prior.covariance",
            "posexplode(array(prior.centre, medians)) AS (start, centre)",
        )
    )


def _concentration_step(
    points_with_fits: DataFrame, n_dims: int, support: float
) -> DataFrame:
    """Compute weighted sums over the `support` fraction of each group's points closest to its current fit.

    The distance bucket at the cutoff is weighted fractionally.
    """
    axes = range(n_dims)
    terms = {"n": "1", "w": "weight"} | {f"s{i}": f"weight * x[{i}]" for i in axes}
    terms |= {
        f"s{i}_{j}": f"weight * x[{i}] * x[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    window = Window.partitionBy("group", "start").orderBy("shell")
    n_support = (
        F.sum("n").over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        * support
    )
    n_closer = F.sum("n").over(window) - F.col("n")
    shell = F.floor(F.log(squared_mahalanobis(n_dims) + 1e-3) * _SHELLS_PER_UNIT).alias(
        "shell"
    )
    return (
        points_with_fits.groupBy("group", "start", shell)
        .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()))
        .withColumn(
            "part",
            F.least(
                F.greatest((n_support - n_closer) / F.col("n"), F.lit(0.0)), F.lit(1.0)
            ),
        )
        .groupBy("group", "start")
        .agg(*(F.expr(f"sum(part * {name}) AS {name}") for name in terms))
    )


def _pool_with_prior(
    sums: DataFrame, n_dims: int, prior_weight: float, floor: float, support: float
) -> DataFrame:
    """Pool the moments of the selected points with the prior, applying the consistency correction for normal data."""
    axes = range(n_dims)
    consistency = support / chi_square_cdf(
        chi_square_quantile(support, n_dims), n_dims + 2
    )

    def covariance_sql(i: int, j: int) -> str:
        within = f"{consistency}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j} / w) / n"
        between = f"pull * w / n * apart{i} * apart{j}"
        return f"(1 - pull) * ({within} + {between}) + (pull + {floor}D) * prior.covariance[{i * n_dims + j}]"

    mean_diffs = (f"s{i} / w - prior.centre[{i}] AS apart{i}" for i in axes)
    return sums.selectExpr(
        "*", f"{prior_weight}D / ({prior_weight}D + n) AS pull", *mean_diffs
    ).selectExpr(
        "group",
        "start",
        "prior",
        "log_det AS previous",
        f"array({', '.join(f'prior.centre[{i}] + (1 - pull) * apart{i}' for i in axes)}) AS centre",
        f"array({', '.join(covariance_sql(i, j) for i, j in product(axes, axes))}) AS covariance",
    )


def _invert_covariance(moments: DataFrame, n_dims: int) -> DataFrame:
    """Invert `covariance` with the sweep operator, whose pivots give the determinant."""
    row = f"int(at div {n_dims})"
    column = f"at % {n_dims}"
    pivot = f"state.matrix[k * {n_dims + 1}]"
    sweep_sql = f"""aggregate(sequence(0, {n_dims - 1}), named_struct('matrix', covariance, 'log_det', 0D), (state, k) ->
        named_struct(
            'matrix', transform(state.matrix, (cell, at) -> CASE
                WHEN {row} = k AND {column} = k THEN -1 / {pivot}
                WHEN {row} = k OR {column} = k THEN cell / {pivot}
                ELSE cell - state.matrix[{row} * {n_dims} + k] * state.matrix[k * {n_dims} + {column}] / {pivot} END),
            'log_det', state.log_det + ln({pivot})))"""
    return (
        moments.withColumn("swept", F.expr(sweep_sql))
        .withColumns(
            {
                "precision": F.expr("transform(swept.matrix, cell -> -cell)"),
                "log_det": F.col("swept.log_det"),
            }
        )
        .drop("swept")
    )
