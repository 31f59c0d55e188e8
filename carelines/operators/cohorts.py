"""Target, outcome and negative control cohorts, whose entry event is a diagnosis or a procedure."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.functions.persons import FEMALE, is_eligible
from carelines.operators.definitions import (
    NEGATIVE_CONTROL,
    OUTCOME,
    TARGET,
    get_criteria_concepts,
    filter_by_kind,
)
from carelines.operators.intervals import merge_spans
from carelines.operators.joins import materialise_lookup
from carelines.operators.vocabulary import expand_descendants, filter_by_set_names

COHORT_COLUMNS = ("cohort_id", "subject_id", "cohort_start_date", "cohort_end_date")
DIAGNOSIS_SET = "diagnosis"
OUTCOME_EPISODE_DAYS = 365


def get_first_diagnoses(
    conditions: DataFrame,
    concept_sets: DataFrame,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return each person's earliest study diagnosis as (subject_id, first_diagnosis). Supports streaming input.

    `preprocess` may repartition the diagnosis dates by person and deduplicate them before aggregation.
    """
    return (
        conditions.join(filter_by_set_names(concept_sets, DIAGNOSIS_SET), "concept_id")
        .select("subject_id", "day")
        .transform(preprocess)
        .groupBy("subject_id")
        .agg(F.expr("min(day) AS first_diagnosis"))
    )


def build_target_cohorts(
    first_diagnoses: DataFrame,
    persons: DataFrame,
    periods: DataFrame,
    definitions: DataFrame,
) -> DataFrame:
    """Build cohorts of eligible women, from first diagnosis to the end of the observation period that contains it.

    The first diagnosis is selected before filtering, so there is no fallback to a later one if it does not qualify.
    All target cohorts are built in one pass: the diagnosis year determines which cohorts a person enters.
    """
    cohort_years = (
        filter_by_kind(definitions, TARGET)
        .where("start_year <= end_year")
        .selectExpr("cohort_id", "explode(sequence(start_year, end_year)) AS year")
    )
    return (
        first_diagnoses.join(persons, "subject_id")
        .where(is_eligible("first_diagnosis"))
        .join(periods, "subject_id")
        .where("first_diagnosis BETWEEN period_start AND period_end")
        .groupBy("subject_id", F.expr("first_diagnosis AS cohort_start_date"))
        .agg(F.expr("max(period_end) AS cohort_end_date"))
        .withColumn("year", F.year("cohort_start_date"))
        .join(materialise_lookup(cohort_years), "year")
        .select(*COHORT_COLUMNS)
    )


def compute_population_funnel(
    first_diagnoses: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return one row of attrition counts, from all persons to women diagnosed at or above the study's minimum age."""
    return persons.join(first_diagnoses, "subject_id", "left").agg(
        F.expr("count(*) AS persons"),
        F.expr(f"count_if(gender_concept_id = {FEMALE}) AS women"),
        F.expr(
            f"count_if(gender_concept_id = {FEMALE} AND first_diagnosis IS NOT NULL) AS diagnosed_women"
        ),
        F.count_if(is_eligible("first_diagnosis")).alias("aged_50_plus"),
    )


def get_outcome_concepts(definitions: DataFrame, concept_sets: DataFrame) -> DataFrame:
    """Return the (cohort_id, concept_id) lookup table for the outcome cohorts."""
    concepts = get_criteria_concepts(filter_by_kind(definitions, OUTCOME), concept_sets)
    return materialise_lookup(concepts.select("cohort_id", "concept_id").distinct())


def build_outcome_cohorts(
    conditions: DataFrame,
    periods: DataFrame,
    concepts: DataFrame,
    episode_days: int = OUTCOME_EPISODE_DAYS,
    deduplicate: Callable[[DataFrame], DataFrame] = lambda claims: claims.distinct(),
) -> DataFrame:
    """Build episodes for each outcome in `concepts`, so that repeated claims for one fracture count once.

    Each claim within an observation period spans `episode_days`, capped at the period end; overlapping spans merge.
    `deduplicate` removes duplicate claims and may also repartition by person to co-partition them with `periods`.
    """
    spans = (
        conditions.join(concepts, "concept_id")
        .selectExpr("cohort_id", "subject_id", "day AS cohort_start_date")
        .transform(deduplicate)
        .join(periods, "subject_id")
        .where("cohort_start_date BETWEEN period_start AND period_end")
        .withColumn(
            "cohort_end_date",
            F.expr(f"least(cohort_start_date + {episode_days}, period_end)"),
        )
    )
    return merge_spans(
        spans, ["cohort_id", "subject_id"], "cohort_start_date", "cohort_end_date"
    )


def build_negative_control_cohorts(
    events: DataFrame, definitions: DataFrame, concept_ancestor: DataFrame
) -> DataFrame:
    """Build a one-day cohort row for each event of a negative control concept or its descendants, without merging."""
    controls = filter_by_kind(definitions, NEGATIVE_CONTROL).selectExpr(
        "cohort_id", "cohort_id AS concept_id"
    )
    return events.join(
        materialise_lookup(expand_descendants(controls, concept_ancestor)), "concept_id"
    ).selectExpr(
        "cohort_id", "subject_id", "day AS cohort_start_date", "day AS cohort_end_date"
    )


def compute_cohort_counts(cohort: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the name, row count and distinct person count of each non-empty cohort."""
    return (
        cohort.groupBy("cohort_id")
        .agg(
            F.expr("count(*) AS entries"),
            F.expr("count(DISTINCT subject_id) AS persons"),
        )
        .join(definitions, "cohort_id", "left")
        .select("cohort_id", "cohort_name", "entries", "persons")
    )


def diff_cohorts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer join two versions of a cohort table on cohort, person and start date, and label each change type."""
    return (
        old.withColumnRenamed("cohort_end_date", "old_end")
        .join(
            new.withColumnRenamed("cohort_end_date", "new_end"),
            list(COHORT_COLUMNS[:3]),
            "full",
        )
        .selectExpr(
            "*",
            """CASE WHEN old_end IS NULL THEN 'inserted' WHEN new_end IS NULL THEN 'deleted'
                    WHEN old_end != new_end THEN 'updated' ELSE 'unchanged' END AS change""",
        )
    )
