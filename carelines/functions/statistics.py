"""Column expressions for normal tail probabilities, logits, ratio estimates and integer summary statistics."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Z_95 = 1.96

# Coefficients of Hart's rational approximation of the normal tail (Computer Approximations, 1968),
# highest power first. Needed because Spark has no built-in error function (erf).
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
_TAIL_UNDERFLOW_Z = 40


def two_sided_p_value(z: str) -> Column:
    """Return the two-sided p-value of the z-score in column `z`."""

    def polynomial_sql(coefficients: Sequence[float]) -> str:
        return reduce(
            lambda acc, term: f"({acc} * abs({z}) + {term})",
            (f"{c}D" for c in coefficients),
        )

    tail = f"exp(-{z} * {z} / 2) * {polynomial_sql(_TAIL_NUMERATOR)} / {polynomial_sql(_TAIL_DENOMINATOR)}"
    return F.expr(f"IF(abs({z}) > {_TAIL_UNDERFLOW_Z}, 0D, 2 * {tail})")


def logit(probability: str) -> Column:
    """Return the log odds of a probability strictly between 0 and 1."""
    return F.expr(f"ln({probability} / (1 - {probability}))")


def preference_score(score: str, treated_fraction: str) -> Column:
    """Rescale a propensity score as if both treatments were equally prevalent (Walker et al., 2013)."""
    numerator = f"{score} * (1 - {treated_fraction})"
    return F.expr(f"{numerator} / ({numerator} + (1 - {score}) * {treated_fraction})")


def ratio_with_ci(prefix: str = "") -> dict[str, Column]:
    """Derive rr, ci95_lb and ci95_ub from log_rr and se_log_rr. All five column names start with `prefix`."""
    log_rr = f"{prefix}log_rr"
    margin = f"{Z_95} * {prefix}se_log_rr"
    return {
        f"{prefix}rr": F.expr(f"exp({log_rr})"),
        f"{prefix}ci95_lb": F.expr(f"exp({log_rr} - {margin})"),
        f"{prefix}ci95_ub": F.expr(f"exp({log_rr} + {margin})"),
    }


def round_for_reporting(value: str, decimals: int) -> Column:
    """Round half to even, after rounding to 10 decimals so that floating-point error cannot break a tie."""
    return F.expr(f"bround(bround({value}, 10), {decimals})")


def percentiles(
    value: str, probabilities: Mapping[str, float], frequency: str = "1"
) -> list[Column]:
    """Return named aggregates for exact, linearly interpolated percentiles of an integer column.

    The aggregates share one histogram per group, built map-side with a counter per distinct value. This suits
    days, ages and dose counts; for continuous values use `operators.quantiles`.
    """
    probabilities_sql = ", ".join(
        f"{probability}D" for probability in probabilities.values()
    )
    percentiles_sql = f"percentile({value}, array({probabilities_sql}), {frequency})"
    return [
        F.expr(f"{percentiles_sql}[{i}] AS {name}")
        for i, name in enumerate(probabilities)
    ]


def spread(value: str, prefix: str) -> list[Column]:
    """Return the `<prefix>_q1`, `_median`, `_q3`, `_mean` and `_sd` aggregates of an integer column."""
    return [
        *percentiles(
            value, {f"{prefix}_q1": 0.25, f"{prefix}_median": 0.5, f"{prefix}_q3": 0.75}
        ),
        F.expr(f"avg({value}) AS {prefix}_mean"),
        F.expr(f"stddev_samp({value}) AS {prefix}_sd"),
    ]
