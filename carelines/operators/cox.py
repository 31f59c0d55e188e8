"""Multivariable Cox models fitted by Newton-Raphson, with one aggregation over the population per iteration.

Each iteration weights every person by their relative hazard under the current coefficients, then sums the weights, the
weighted terms and their products per stratum and day. This is aggregated map-side, so shuffle size is bounded by the
number of days per stratum. Cumulative sums over the days give the risk sets, which yield the log partial likelihood
(Breslow ties), its gradient and the information matrix. A UDF gets one row per study and solves a small linear system.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from carelines.operators.hazards import with_inference_stats
from carelines.operators.joins import broadcast_if_small
from carelines.operators.populations import exits
from carelines.operators.staging import run_concurrently, materialise, union_all

# Fit statuses. A model is not identified if a term, or a linear combination of terms, is constant in all risk sets.
# It is unbounded if the likelihood is still increasing when a coefficient's magnitude exceeds `MAX_COEFFICIENT`.
FITTED = "ok"
NO_OUTCOMES = "no_outcomes"
NOT_IDENTIFIED = "not_identified"
UNBOUNDED = "unbounded"
NOT_CONVERGED = "not_converged"

MAX_COEFFICIENT = 10
MAX_NEWTON_STEPS = 100

_MAX_STEP_SIZE = 3
_TOLERANCE = 1e-9
_SINGULARITY_THRESHOLD = 1e-10
_MAX_EXPONENT = 300

_VECTOR_TYPE = pa.list_(pa.float64())
_FIT_STATE_TYPE = pa.struct(
    {
        "status": pa.string(),
        "beta": _VECTOR_TYPE,
        "errors": _VECTOR_TYPE,
        "best": _VECTOR_TYPE,
        "best_likelihood": pa.float64(),
    }
)


@dataclass(frozen=True)
class OutcomeModel:
    """A Cox model specification. Each term is a numeric or Boolean column, or an interaction like 'treatment:female'."""

    name: str
    terms: Sequence[str]

    def __post_init__(self) -> None:
        if not self.terms or len(set(self.terms)) < len(self.terms):
            raise ValueError(
                f"model {self.name!r} needs at least one term, and each only once"
            )

    @property
    def columns(self) -> set[str]:
        return {column for term in self.terms for column in term.split(":")}


def fit_outcome_models(
    population: DataFrame,
    keys: Sequence[str],
    models: Sequence[OutcomeModel],
    max_steps: int = MAX_NEWTON_STEPS,
) -> DataFrame:
    """Fit the models to a stratified population and return `status` and `ESTIMATE_COLUMNS` per group, model and term.

    Estimates are null unless the status is `FITTED`. Any number of strata is supported. Rows with a null in a term are
    excluded from that model. All groups iterate together, each stops as soon as it finishes, and a failed fit does not
    affect the others.
    """
    if not models or len({model.name for model in models}) < len(models):
        raise ValueError("give at least one model, and each a name of its own")
    covariate_columns = sorted(
        set().union(*(model.columns for model in models))
        - {"treatment", "stratum_id", *keys}
    )
    exit_counts = materialise(
        exits(population, [*keys, "stratum_id", *covariate_columns])
    )
    fit_tasks = (partial(_fit, exit_counts, keys, model, max_steps) for model in models)
    return with_inference_stats(
        union_all(run_concurrently(population.sparkSession, *fit_tasks))
    )


def _fit(
    exit_counts: DataFrame, keys: Sequence[str], model: OutcomeModel, max_steps: int
) -> DataFrame:
    term_indices = range(len(model.terms))
    term_exprs = (
        " * ".join(f"double(`{column}`)" for column in term.split(":"))
        for term in model.terms
    )
    design_matrix = exit_counts.dropna(subset=list(model.columns)).selectExpr(
        *keys,
        "stratum_id",
        "survival_time",
        "subjects",
        "outcomes",
        *(f"{expr} AS x{i}" for i, expr in enumerate(term_exprs)),
    )
    initial_state = (
        f"struct(NULL, array_repeat(0D, {len(term_indices)}), NULL, NULL, NULL)"
    )
    active_fits = materialise(
        design_matrix.groupBy(*keys)
        .agg(F.array(*(F.avg(f"x{i}") for i in term_indices)).alias("centre"))
        .withColumn("fit", F.expr(initial_state).cast(from_arrow_type(_FIT_STATE_TYPE)))
    )
    newton_step_udf = F.arrow_udf(_newton_step_batch, from_arrow_type(_FIT_STATE_TYPE))
    finished_by_step = []
    while len(finished_by_step) < max_steps and not active_fits.isEmpty():
        current_fits = broadcast_if_small(active_fits)
        sums = _aggregate_likelihood_terms(
            design_matrix.join(current_fits, list(keys)), keys, term_indices
        ).join(current_fits, list(keys))
        updated_fits = materialise(
            sums.select(*keys, "centre", newton_step_udf("fit", "sums").alias("fit"))
        )
        finished_by_step.append(updated_fits.where("fit.status IS NOT NULL"))
        active_fits = updated_fits.where("fit.status IS NULL")
    return (
        union_all([*finished_by_step, active_fits])
        .select(
            "*",
            F.lit(model.name).alias("model"),
            F.posexplode(F.lit(list(model.terms))).alias("place", "term"),
        )
        .selectExpr(
            *keys,
            "model",
            "term",
            f"coalesce(fit.status, '{NOT_CONVERGED}') AS status",
            f"IF(fit.status = '{FITTED}', fit.beta[place], NULL) AS log_rr",
            "fit.errors[place] AS se_log_rr",
        )
    )


def _aggregate_likelihood_terms(
    design_matrix: DataFrame, keys: Sequence[str], term_indices: range
) -> DataFrame:
    """Compute each group's log likelihood, gradient and information matrix at fit.beta, as the struct `sums`.

    `squares` is the diagonal of the information matrix before centring.
    """
    moments = {"s": "weight"} | {f"s{i}": f"weight * x{i}" for i in term_indices}
    moments |= {
        f"s{i}_{j}": f"weight * x{i} * x{j}"
        for i, j in combinations_with_replacement(term_indices, 2)
    }
    outcome_exprs = {"outcomes": "outcomes", "o": "outcomes * eta"} | {
        f"o{i}": f"outcomes * x{i}" for i in term_indices
    }
    eta = " + ".join(f"x{i} * fit.beta[{i}]" for i in term_indices)
    risk_set_window = f"(PARTITION BY {', '.join(keys)}, stratum_id ORDER BY survival_time DESC ROWS UNBOUNDED PRECEDING)"
    vector_exprs = {
        "gradient": [f"o{i} - outcomes * s{i} / s" for i in term_indices],
        "information": [
            f"outcomes * (s{i}_{j} / s - (s{i} / s) * (s{j} / s))"
            for i, j in map(sorted, product(term_indices, term_indices))
        ],
        "squares": [f"outcomes * s{i}_{i} / s" for i in term_indices],
    }
    vector_sums = (
        f"array({', '.join(f'sum({expr})' for expr in exprs)}) AS {name}"
        for name, exprs in vector_exprs.items()
    )
    sums_expr = f"struct(sum(outcomes) AS outcomes, sum(o - outcomes * ln(s)) AS likelihood, {', '.join(vector_sums)}) AS sums"
    return (
        design_matrix.withColumns(
            {f"x{i}": F.expr(f"x{i} - centre[{i}]") for i in term_indices}
        )
        .withColumn(
            "eta", F.expr(f"greatest(-{_MAX_EXPONENT}, least({_MAX_EXPONENT}, {eta}))")
        )
        .withColumn("weight", F.expr("subjects * exp(eta)"))
        .groupBy(*keys, "stratum_id", "survival_time")
        .agg(
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in (moments | outcome_exprs).items()
            )
        )
        .selectExpr(
            *keys,
            *outcome_exprs,
            *(f"sum({name}) OVER {risk_set_window} AS {name}" for name in moments),
        )
        .groupBy(*keys)
        .agg(F.expr(sums_expr))
    )


def _newton_step_batch(fits: pa.Array, sums: pa.Array) -> pa.Array:
    return pa.array(
        map(_newton_step, fits.to_pylist(), sums.to_pylist()), _FIT_STATE_TYPE
    )


def _newton_step(fit: dict, sums: dict) -> dict:
    """Run one Newton-Raphson update and return the next coefficients to try, or a terminal status.

    A step that decreased the likelihood is halved. A large step that has barely shrunk since the previous one, as when
    no finite maximum exists, is scaled to the maximum step size to save passes over the population.
    """
    beta = np.array(fit["beta"])
    best_likelihood = fit["best_likelihood"]
    if not sums["outcomes"]:
        return {"status": NO_OUTCOMES}
    if best_likelihood is not None and not sums[
        "likelihood"
    ] >= best_likelihood - _TOLERANCE * (1 + abs(best_likelihood)):
        return fit | {"beta": (beta + fit["best"]) / 2}
    information = np.reshape(sums["information"], (len(beta), -1))
    scale = np.sqrt(sums["squares"])
    if (
        not (scale > 0).all()
        or np.linalg.eigvalsh(information / np.outer(scale, scale))[0]
        < _SINGULARITY_THRESHOLD
    ):
        return {"status": NOT_IDENTIFIED if best_likelihood is None else UNBOUNDED}
    covariance = np.linalg.inv(information)
    step = covariance @ sums["gradient"]
    if (abs(step) * np.maximum(scale / sums["outcomes"] ** 0.5, 1)).max() < _TOLERANCE:
        return {
            "status": FITTED,
            "beta": beta + step,
            "errors": np.sqrt(covariance.diagonal()),
        }
    if ((abs(beta) > MAX_COEFFICIENT) & (beta * step > 0)).any():
        return {"status": UNBOUNDED}
    is_diverging = (
        best_likelihood is not None
        and (beta - fit["best"]) @ (step - 0.9 * (beta - fit["best"])) > 0
    )
    if abs(step).max() > (0.5 if is_diverging else _MAX_STEP_SIZE):
        step *= _MAX_STEP_SIZE / abs(step).max()
    return {"beta": beta + step, "best": beta, "best_likelihood": sums["likelihood"]}
