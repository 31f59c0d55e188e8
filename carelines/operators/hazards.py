"""Hazard ratios from Cox models with treatment as the only covariate and Breslow's method for ties."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelines.functions.arms import max_by_arm, sum_by_arm
from carelines.functions.persons import FEMALE
from carelines.functions.privacy import MIN_CELL_COUNT, suppress_small_cells
from carelines.functions.statistics import ratio_with_ci, two_sided_p_value
from carelines.layout import ARM_TOTAL_COLUMNS, ARMS, PERSON_COUNT_COLUMNS
from carelines.operators.joins import salted_join
from carelines.operators.populations import exits

SUBGROUPS = {
    "female": f"gender_concept_id = {FEMALE}",
    "age_75_plus": "year(cohort_start_date) - year_of_birth >= 75",
}
RRR_COLUMN_MAPPING = {"log_rr": "log_rrr", "se_log_rr": "se_log_rrr", "rr": "rrr"}

_BISECTION_ITERATIONS = 50


def with_inference_stats(estimates: DataFrame) -> DataFrame:
    """Add rr, its 95% confidence interval and the p-value, derived from log_rr and se_log_rr."""
    return (
        estimates.selectExpr("*", "log_rr / se_log_rr AS z")
        .withColumns({**ratio_with_ci(), "p": two_sided_p_value("z")})
        .drop("z")
    )


def estimate_hazard_ratios(
    exit_counts: DataFrame, keys: Sequence[str], strata: Sequence[str] = ()
) -> DataFrame:
    """Return `PERSON_COUNT_COLUMNS` and `ESTIMATE_COLUMNS` per group, from `exits` counts with few strata.

    Risk sets are running sums over days, so each model receives one row per stratum, arm and day with an outcome,
    regardless of the number of persons. The estimates are null where the likelihood has no finite maximum.
    """
    group_window = Window.partitionBy(*keys)
    at_risk_window = Window.partitionBy(*keys, *strata).orderBy(F.desc("survival_time"))
    risk_sets = (
        exit_counts.repartition(*keys)
        .select(
            "*",
            *sum_by_arm("subjects", "subjects", group_window),
            *sum_by_arm("outcomes", "outcomes", group_window),
            *sum_by_arm("subjects", "at_risk", at_risk_window),
            F.row_number().over(at_risk_window).alias("day_no"),
        )
        .where("outcomes > 0 OR day_no = 1")
    )
    return _fit_cox_by_group(risk_sets, [*keys, *PERSON_COUNT_COLUMNS])


def aggregate_by_risk_set_size(stratified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum subjects, days and outcomes by group, arm and risk set size at exit (target_at_risk, comparator_at_risk).

    Risk sets with the same arm sizes are equivalent in the likelihood, so millions of matched sets aggregate to a
    few rows. Both sizes are 0 for uninformative exits: those with no outcome or with nobody at risk in the other arm.
    """
    at_risk_window = Window.partitionBy("stratum_id", *keys).orderBy(
        F.desc("survival_time")
    )
    is_informative = "outcomes > 0 AND target_at_risk > 0 AND comparator_at_risk > 0"
    return (
        exits(stratified, [*keys, "stratum_id"])
        .select("*", *sum_by_arm("subjects", "at_risk", at_risk_window))
        .groupBy(
            *keys,
            "treatment",
            *(
                F.expr(f"IF({is_informative}, {arm}_at_risk, 0) AS {arm}_at_risk")
                for arm in ARMS
            ),
        )
        .agg(
            F.expr("sum(subjects * survival_time) AS days"),
            F.expr("sum(subjects) AS subjects"),
            F.expr("sum(outcomes) AS outcomes"),
        )
    )


def estimate_conditional_hazard_ratios(
    stratified: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `ARM_TOTAL_COLUMNS` and `ESTIMATE_COLUMNS` per group, for any number and size of strata or matched sets."""
    group_window = Window.partitionBy(*keys)
    totals = (
        total
        for name in ("subjects", "days", "outcomes")
        for total in sum_by_arm(name, name, group_window)
    )
    return _fit_cox_by_group(
        aggregate_by_risk_set_size(stratified, keys).select("*", *totals),
        [*keys, *ARM_TOTAL_COLUMNS],
    )


def _fit_cox_by_group(risk_sets: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    columns = ["treatment", "outcomes", "target_at_risk", "comparator_at_risk"]

    def fit_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [
                (
                    *key,
                    *_maximise_likelihood(
                        *pdf[columns].sort_values(columns).to_numpy(float).T
                    ),
                )
            ]
        )

    schema = risk_sets.selectExpr(
        *group_columns, "double(NULL) AS log_rr", "double(NULL) AS se_log_rr"
    ).schema
    return with_inference_stats(
        risk_sets.groupBy(*group_columns).applyInPandas(fit_group, schema)
    )


def _maximise_likelihood(
    treatment: np.ndarray,
    outcomes: np.ndarray,
    target_at_risk: np.ndarray,
    comparator_at_risk: np.ndarray,
) -> tuple[float | None, float | None]:
    """Return the log hazard ratio at which expected and observed target outcomes are equal, and its standard error."""
    is_informative = (outcomes > 0) & (target_at_risk > 0) & (comparator_at_risk > 0)
    outcomes = outcomes[is_informative]
    observed = outcomes @ treatment[is_informative]
    total = outcomes.sum()
    if observed in (0, total):
        return None, None
    offset = np.log(target_at_risk[is_informative] / comparator_at_risk[is_informative])
    log_odds = math.log(observed / (total - observed))
    low = log_odds - offset.max()
    high = log_odds - offset.min()
    for _ in range(_BISECTION_ITERATIONS):
        log_rr = (low + high) / 2
        target_prob = 1 / (1 + np.exp(-log_rr - offset))
        low, high = (
            (log_rr, high) if outcomes @ target_prob < observed else (low, log_rr)
        )
    return log_rr, (outcomes @ (target_prob * (1 - target_prob))) ** -0.5


def estimate_stratified_hazard_ratios(
    stratified: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply `estimate_hazard_ratios` to a population with a low-cardinality stratum_id."""
    return estimate_hazard_ratios(
        exits(stratified, [*keys, "stratum_id"]), keys, ["stratum_id"]
    )


def estimate_matched_hazard_ratios(
    matched: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return `ESTIMATE_COLUMNS` and the underlying counts for a population of matched pairs.

    An outcome is informative only while the matched partner is still at risk, which gives the model a closed form.
    """
    pairs = matched.groupBy(*keys, "stratum_id").agg(
        F.expr(
            "sum(IF(treatment = 1, survival_time, -survival_time)) AS target_longer_by"
        ),
        *max_by_arm("outcome_count > 0", "outcome"),
    )
    a = "nullif(target_first, 0)"
    b = "nullif(comparator_first, 0)"
    return with_inference_stats(
        pairs.groupBy(*keys)
        .agg(
            F.expr("count(*) AS pairs"),
            F.expr(
                "count_if(target_outcome AND target_longer_by <= 0) AS target_first"
            ),
            F.expr(
                "count_if(comparator_outcome AND target_longer_by >= 0) AS comparator_first"
            ),
        )
        .selectExpr(
            "*", f"ln({a} / {b}) AS log_rr", f"sqrt(1 / {a} + 1 / {b}) AS se_log_rr"
        )
    )


def estimate_subgroup_interactions(
    stratified: DataFrame,
    persons: DataFrame,
    keys: Sequence[str],
    subgroups: Mapping[str, str] = SUBGROUPS,
    min_cell_count: int = MIN_CELL_COUNT,
) -> DataFrame:
    """Estimate the ratio (rrr) of the hazard ratios inside and outside each subgroup, with the subgroup's counts.

    `subgroups` maps names to SQL predicates on the population and person columns.
    """
    with_demographics = salted_join(stratified, persons, "subject_id")
    contrasts = estimate_subgroup_contrasts(
        count_subgroup_exits(with_demographics, keys, subgroups), keys
    )
    return suppress_small_cells(
        contrasts.withColumnsRenamed(RRR_COLUMN_MAPPING),
        PERSON_COUNT_COLUMNS,
        min_cell_count,
    )


def count_subgroup_exits(
    stratified: DataFrame, keys: Sequence[str], subgroups: Mapping[str, str]
) -> DataFrame:
    """Count `exits` by stratum, `subgroup` and subgroup membership (`inside`)."""
    memberships = F.create_map(
        *(
            column
            for name, predicate in subgroups.items()
            for column in (F.lit(name), F.expr(predicate))
        )
    )
    exploded = stratified.select(
        "*", F.explode(memberships).alias("subgroup", "inside")
    )
    return exits(exploded, [*keys, "subgroup", "inside", "stratum_id"])


def estimate_subgroup_contrasts(
    exit_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each subgroup's counts and ratio of hazard ratios (`ESTIMATE_COLUMNS`) from `count_subgroup_exits` output."""
    return with_inference_stats(
        estimate_hazard_ratios(
            exit_counts, [*keys, "subgroup", "inside"], ["stratum_id"]
        )
        .groupBy(*keys, "subgroup")
        .agg(
            *(
                F.expr(f"sum(IF(inside, {column}, 0)) AS {column}")
                for column in PERSON_COUNT_COLUMNS
            ),
            F.expr(
                "IF(count(log_rr) = 2, sum(IF(inside, log_rr, -log_rr)), NULL) AS log_rr"
            ),
            F.expr(
                "IF(count(log_rr) = 2, sqrt(sum(se_log_rr * se_log_rr)), NULL) AS se_log_rr"
            ),
        )
    )
