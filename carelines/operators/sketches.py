"""Approximate aggregations using mergeable sketches, which shuffle a few kilobytes per group instead of person-level rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.operators.scores import filter_valid_scores

# 2^13 registers give a standard error of about 1.1%.
_PERSON_SKETCH_EXPR = "hll_sketch_agg(subject_id, 13) AS sketch"
_PERSON_ESTIMATE_EXPR = "hll_sketch_estimate(hll_union_agg(sketch)) AS persons"
_QUANTILE_ACCURACY = 5_000


def estimate_concept_counts(
    events: DataFrame, concept_ancestor: DataFrame
) -> DataFrame:
    """Return exact record counts and approximate distinct person counts per concept, including its descendants.

    Events are first aggregated by their own concept, so only the sketches are rolled up the hierarchy.
    """
    return (
        events.groupBy(F.expr("concept_id AS descendant_concept_id"))
        .agg(F.expr("count(*) AS records"), F.expr(_PERSON_SKETCH_EXPR))
        .join(concept_ancestor, "descendant_concept_id")
        .groupBy(F.expr("ancestor_concept_id AS concept_id"))
        .agg(F.expr("sum(records) AS records"), F.expr(_PERSON_ESTIMATE_EXPR))
    )


def estimate_treated_persons(
    prescriptions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return exact prescription counts and approximate distinct person counts per drug class by month, by year and overall."""
    return (
        prescriptions.where(F.col("start_date").between(start_date, end_date))
        .groupBy("class_id", F.expr("trunc(start_date, 'month') AS month_start"))
        .agg(F.expr("count(*) AS prescriptions"), F.expr(_PERSON_SKETCH_EXPR))
        .selectExpr(
            "*",
            f"""stack(3, 'month', month_start, 'year', trunc(month_start, 'year'), 'all', DATE'{start_date}')
                AS (grain, period_start)""",
        )
        .groupBy("class_id", "grain", "period_start")
        .agg(
            F.expr("sum(prescriptions) AS prescriptions"), F.expr(_PERSON_ESTIMATE_EXPR)
        )
    )


def estimate_score_deciles(population: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate the nine deciles of each arm's propensity scores, with a rank error of at most 0.02% of the arm size."""
    deciles = F.percentile_approx(
        "propensity_score", [decile / 10 for decile in range(1, 10)], _QUANTILE_ACCURACY
    )
    return (
        filter_valid_scores(population)
        .groupBy(*keys, "treatment")
        .agg(F.expr("count(*) AS subjects"), deciles.alias("deciles"))
        .selectExpr("*", "posexplode(deciles) AS (place, score)")
        .selectExpr(*keys, "treatment", "place + 1 AS decile", "subjects", "score")
    )
