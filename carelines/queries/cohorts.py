"""Queries for health records, concept sets, cohorts and prescriptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelines.operators import cohorts, drug_cohorts, prescriptions, records, sketches
from carelines.operators.cohort_specs import CohortSpec
from carelines.operators.definitions import (
    DRUG_CLASS,
    NEW_USER,
    OUTCOME,
    collect_cohort_ids,
)
from carelines.operators.rules import (
    UNRESTRICTED_CRITERIA,
    CONFIRMED_CRITERIA,
    EntryCriteria,
)
from carelines.operators.staging import union_all
from carelines.operators.vocabulary import resolve_concept_sets
from carelines.plans import cohort_definitions, cohort_jobs, loading
from carelines.plans.outputs import OutputStores
from carelines.plans.study import Cohorts
from carelines.protocol import DEFAULT_PROTOCOL, Protocol
from carelines.sources.database import Database
from carelines.sources.schemas import RECORD_TABLES


def load_health_records(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Validate the record table schemas, write the tables and return data quality issue counts per table."""
    database = Database.checked(spark, folder, *RECORD_TABLES, "concept")
    return loading.load_health_records(database, OutputStores.at(spark, output))


def concept_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each concept set to its concepts by expanding descendants and applying exclusions."""
    database = Database.at(spark, folder)
    return resolve_concept_sets(
        database.concept_set, database.concept, database.concept_ancestor
    )


def population_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the persons left after each filter, from all persons to women first diagnosed at age 50 or older."""
    study = Cohorts.at(spark, folder)
    return cohorts.compute_population_funnel(study.diagnosed, study.persons)


def target_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall and yearly target cohorts: women aged 50 or older, indexed on their first diagnosis."""
    return Cohorts.at(spark, folder).targets


def cohort_entry_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate drug cohort entries: prescription dates under observation, numbered per cohort and person."""
    entries = Cohorts.at(spark, folder).entries(
        UNRESTRICTED_CRITERIA, DRUG_CLASS, NEW_USER
    )
    return entries.select(
        "cohort_id", "subject_id", "ordinal", "entry_date", "period_start", "period_end"
    )


def inclusion_masks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entry event with a bitmask of the cohort inclusion rules it satisfies."""
    masks = Cohorts.at(spark, folder).masks
    return masks.select(
        "cohort_id",
        "subject_id",
        "ordinal",
        "entry_date",
        "period_end",
        "rule_mask",
        "qualified",
    )


def inclusion_rule_stats(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute the attrition from each inclusion rule, by entry event (mode 0) and by person (mode 1)."""
    return cohort_jobs.store_inclusion_stats(
        Cohorts.at(spark, folder), OutputStores.at(spark, output).work
    )


def drug_eras(spark: SparkSession, folder: str) -> DataFrame:
    """Build drug eras (periods of continuous exposure) per person and drug cohort."""
    study = Cohorts.at(spark, folder)
    return drug_cohorts.build_drug_eras(
        study.database.drug_exposure, study.drugs(DRUG_CLASS, NEW_USER)
    )


def drug_class_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the treatment periods of diagnosed persons for each drug class."""
    return Cohorts.at(spark, folder).treatment_spans


def new_user_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the new-user cohorts compared in the study: persons who start a drug as their first treatment."""
    return Cohorts.at(spark, folder).new_users


def cohorts_from_rules(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    criteria: EntryCriteria = CONFIRMED_CRITERIA,
) -> DataFrame:
    """Write new users that meet `criteria` (default: confirmed diagnosis, one-year washout of competing drugs)."""
    return cohort_jobs.store_rule_cohorts(
        Cohorts.at(spark, folder), criteria, OutputStores.at(spark, output).work
    )


def run_cohort_definitions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    specs: Sequence[CohortSpec] | None = None,
    table: str = "defined_cohort",
) -> DataFrame:
    """Build cohorts from `specs` (default: incident fractures in frail persons) and write them to `table`."""
    study = Cohorts.at(spark, folder)
    specs = (
        cohort_definitions.build_fragility_specs(study.database.cohort_definition)
        if specs is None
        else specs
    )
    cohort_df = cohort_definitions.run_cohort_definitions(
        specs, study, OutputStores.at(spark, output).work, table
    )
    return cohort_df.drop("period_end")


def study_cohorts_from_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Build the target, drug and outcome cohorts from specs in a single pass over the records."""
    study = Cohorts.at(spark, folder)
    specs = cohort_definitions.build_study_specs(study.database.cohort_definition)
    return study.from_specs(specs).select(*cohorts.COHORT_COLUMNS)


def study_cohorts_from_buckets(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the target, drug and outcome cohorts without a shuffle, from records bucketed once by person."""
    study = loading.cohorts_by_person(
        Database.at(spark, folder), OutputStores.at(spark, output).work
    )
    cohort_dfs = (study.targets, study.treatment_spans, study.new_users, study.outcomes)
    return union_all(df.select(*cohorts.COHORT_COLUMNS) for df in cohort_dfs)


def outcome_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return fracture episodes, merging repeated claims for the same fracture."""
    return Cohorts.at(spark, folder).outcomes


def negative_control_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all diagnoses and procedures that qualify as negative control outcomes."""
    return Cohorts.at(spark, folder).negative_controls


def prescription_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Return all study drug prescriptions with their drug class and days of supply per dose unit."""
    return Cohorts.at(spark, folder).prescriptions


def person_demographics(
    spark: SparkSession, folder: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return gender and date of birth for treated persons observed across the study period."""
    study = Cohorts.at(spark, folder)
    return prescriptions.get_person_demographics(
        study.observed(protocol), study.prescriptions
    )


def prescriptions_with_age(
    spark: SparkSession, folder: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return prescriptions for persons observed across the study period, with gender, age and month columns."""
    study = Cohorts.at(spark, folder)
    return prescriptions.get_prescriptions_with_age(
        study.prescriptions, study.observed(protocol)
    )


def monthly_prescriptions(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Aggregate prescriptions, persons and days covered by drug class and study month."""
    return cohort_jobs.write_monthly_prescriptions(
        Cohorts.at(spark, folder), OutputStores.at(spark, output), protocol
    )


def create_cohorts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Build and write all cohort and prescription tables, and return row and person counts per cohort."""
    return cohort_jobs.create_cohorts(
        Cohorts.at(spark, folder), OutputStores.at(spark, output), protocol
    )


def replace_cohort(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    cohort_id: int | None = None,
    episode_days: int = 180,
) -> DataFrame:
    """Overwrite one stored outcome cohort using a different episode length, and return the full cohort table.

    `cohort_id` defaults to the lowest outcome cohort ID. If `output` has no cohort table yet, the outcome cohorts
    are written there first.
    """
    study = Cohorts.at(spark, folder)
    work_store = OutputStores.at(spark, output).work
    outcome_definitions = study.defined(OUTCOME)
    outcome_ids = collect_cohort_ids(outcome_definitions)
    if cohort_id is not None and cohort_id not in outcome_ids:
        raise ValueError(f"cohort {cohort_id} is not defined as an outcome")
    if not work_store.exists("cohort"):
        cohort_jobs.store_cohorts(work_store, study.outcomes)
    selected_ids = outcome_ids[:1] if cohort_id is None else [cohort_id]
    episodes = study.outcome_episodes(
        outcome_definitions.where(F.col("cohort_id").isin(selected_ids)), episode_days
    )
    return cohort_jobs.store_cohorts(work_store, episodes, only=selected_ids).select(
        *cohorts.COHORT_COLUMNS
    )


def approx_concept_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct person count per concept, to help select controls and concept sets."""
    database = Database.at(spark, folder)
    event_dfs = [
        records.drugs(database.drug_exposure),
        records.conditions(database.condition_occurrence),
        records.get_procedure_events(database.procedure_occurrence),
    ]
    return sketches.estimate_concept_counts(
        union_all(event_dfs), database.concept_ancestor
    )


def approx_treated_persons(
    spark: SparkSession, folder: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Estimate the distinct persons treated with each drug class, by month, by year and overall."""
    return sketches.estimate_treated_persons(
        Cohorts.at(spark, folder).prescriptions, protocol.start, protocol.end
    )
