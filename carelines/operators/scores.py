"""Propensity score stratification, trimming and overlap between treatment arms.

A population has treatment (1 for the target arm) and propensity_score columns; `keys` identify each study. Per-study
statistics are aggregated and joined back, so no single task has to sort or hold an entire study.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelines.functions.arms import sum_by_arm
from carelines.functions.statistics import preference_score
from carelines.operators.joins import materialise_lookup
from carelines.operators.quantiles import (
    interpolated_quantile,
    rank_near_quantiles,
    value_at_rank,
)
from carelines.operators.staging import repartition_for_fan_out

NUM_STRATA = 5
EQUIPOISE_BOUNDS = (0.3, 0.7)
DENSITY_POINTS = 100

_VALID_SCORE_CONDITION = "propensity_score > 0 AND propensity_score < 1"
_BINS_PER_BANDWIDTH = 64


def filter_valid_scores(population: DataFrame) -> DataFrame:
    """Keep rows whose propensity score is strictly between 0 and 1."""
    return population.where(_VALID_SCORE_CONDITION)


def get_analysis_population(population: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that `stratify` keeps, plus all rows of studies that cannot be stratified."""
    stratifiable = (
        filter_valid_scores(population)
        .where("treatment = 1")
        .selectExpr(*keys, "true AS stratifiable")
        .distinct()
    )
    return (
        population.join(materialise_lookup(stratifiable), list(keys), "left")
        .where(f"stratifiable IS NULL OR {_VALID_SCORE_CONDITION}")
        .drop("stratifiable")
    )


def with_strata(
    population: DataFrame, keys: Sequence[str], num_strata: int = NUM_STRATA
) -> DataFrame:
    """Add a 1-based stratum_id, using exact quantiles of the target arm's scores as cut points.

    Tied scores share a stratum. The stratum_id is null for rows without a valid score, and for all rows of a study
    that has no target row with a valid score.
    """
    if num_strata < 2:
        raise ValueError("at least two strata are needed")
    cut_indices = range(1, num_strata)
    cut_points = (
        rank_near_quantiles(
            filter_valid_scores(population).where("treatment = 1"),
            keys,
            "propensity_score",
            [k / num_strata for k in cut_indices],
        )
        .groupBy(*keys)
        .agg(
            *(
                value_at_rank(
                    f"({k} * total + {num_strata - 1}) DIV {num_strata}"
                ).alias(f"cut_{k}")
                for k in cut_indices
            )
        )
    )
    cuts_below_expr = " + ".join(
        f"int(cut_{k} < propensity_score)" for k in cut_indices
    )
    return population.join(
        materialise_lookup(cut_points), list(keys), "left"
    ).selectExpr(
        *population.columns,
        f"IF({_VALID_SCORE_CONDITION}, 1 + {cuts_below_expr}, NULL) AS stratum_id",
    )


def stratify(
    population: DataFrame, keys: Sequence[str], num_strata: int = NUM_STRATA
) -> DataFrame:
    """Assign strata using `with_strata` and drop rows without a stratum."""
    return with_strata(population, keys, num_strata).where("stratum_id IS NOT NULL")


def with_stratum_weights(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a `weight` column that scales each stratum's comparator arm to the size of its target arm.

    `counts` has a few rows of `subjects` counts per stratum_id and treatment. The weight is null for rows without a
    stratum and for strata that are missing an arm.
    """
    arm_sizes = sum_by_arm("subjects", "size", Window.partitionBy(*keys, "stratum_id"))
    has_both_arms = "stratum_id IS NOT NULL AND target_size > 0 AND comparator_size > 0"
    weight_expr = f"IF({has_both_arms}, IF(treatment = 1, 1D, target_size / comparator_size), NULL) AS weight"
    return counts.select("*", *arm_sizes).selectExpr(*counts.columns, weight_expr)


def with_preference_score(population: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add preference_score, keeping only rows with a valid score in studies that have both arms."""
    scored_df = filter_valid_scores(population)
    target_shares = (
        scored_df.groupBy(*keys)
        .agg(F.expr("avg(treatment) AS share"))
        .where("share > 0 AND share < 1")
    )
    return (
        scored_df.join(materialise_lookup(target_shares), list(keys))
        .withColumn("preference_score", preference_score("propensity_score", "share"))
        .drop("share")
    )


def trim_to_equipoise(
    population: DataFrame,
    keys: Sequence[str],
    bounds: tuple[float, float] = EQUIPOISE_BOUNDS,
) -> DataFrame:
    """Keep persons in clinical equipoise, meaning their preference score is within `bounds` (inclusive)."""
    return with_preference_score(population, keys).where(
        F.col("preference_score").between(*bounds)
    )


def _compute_bandwidths(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each arm's size and Silverman bandwidth, for studies with at least two rows per arm and non-constant scores."""
    arm_keys = [*keys, "treatment"]
    arm_stats = scored_df.groupBy(*arm_keys).agg(
        F.expr("count(*) AS size"),
        F.expr("stddev_samp(preference_score) AS sd"),
        F.expr("min(preference_score) AS lowest"),
        F.expr("max(preference_score) AS highest"),
    )
    study_eligibility = arm_stats.groupBy(*keys).agg(
        F.expr("min(size) >= 2 AND min(lowest) < max(highest) AS drawable")
    )
    iqr_df = (
        rank_near_quantiles(scored_df, arm_keys, "preference_score", [0.25, 0.75])
        .groupBy(*arm_keys)
        .agg((interpolated_quantile(0.75) - interpolated_quantile(0.25)).alias("iqr"))
    )
    scale_expr = "CASE WHEN lowest = highest THEN lowest WHEN iqr > 0 THEN least(sd, iqr / 1.34D) ELSE sd END"
    return (
        arm_stats.join(iqr_df, arm_keys)
        .join(study_eligibility.where("drawable"), list(keys))
        .selectExpr(
            *arm_keys, "size", f"0.9D * {scale_expr} * pow(size, -0.2D) AS bandwidth"
        )
    )


def estimate_preference_density(
    population: DataFrame, keys: Sequence[str], num_points: int = DENSITY_POINTS
) -> DataFrame:
    """Estimate the Gaussian kernel density of each arm's preference scores on an evenly spaced grid from 0 to 1.

    Scores are first grouped into bins of 1/64 bandwidth, each represented by its mean, so the kernel is evaluated per
    bin rather than per person. The resulting error in the density is well below 1%.
    """
    scored_df = with_preference_score(population, keys)
    bins = (
        scored_df.join(
            materialise_lookup(_compute_bandwidths(scored_df, keys)),
            [*keys, "treatment"],
        )
        .selectExpr(
            "*", f"rint(preference_score / bandwidth * {_BINS_PER_BANDWIDTH}) AS bin"
        )
        .groupBy(*keys, "treatment", "size", "bandwidth", "bin")
        .agg(
            F.expr("avg(preference_score) AS centre"), F.expr("count(*) / size AS mass")
        )
    )
    kernel_expr = f"exp(-pow((preference_score - centre) / bandwidth, 2) / 2) / (bandwidth * {math.sqrt(math.tau)}D)"
    return (
        repartition_for_fan_out(bins, "bin")
        .selectExpr("*", f"explode(sequence(0, {num_points - 1})) AS grid_no")
        .selectExpr("*", f"grid_no / {num_points - 1} AS preference_score")
        .groupBy(*keys, "grid_no", "preference_score")
        .agg(*sum_by_arm(f"mass * {kernel_expr}", "density"))
    )
