"""Conversion of study settings to `CohortSpec`s, and the job that builds and stores cohorts from any specs."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Row

from carelines.functions.persons import FEMALE, MIN_STUDY_AGE
from carelines.operators.cohort_specs import (
    AfterDays,
    Age,
    CohortSpec,
    EntryEventLimit,
    EraEnd,
    Gender,
    YearRangeCriterion,
    OccurrenceCriterion,
    RecordSelector,
    all_of,
    any_of,
    at_least,
    none_of,
)
from carelines.operators.cohorts import DIAGNOSIS_SET, OUTCOME_EPISODE_DAYS
from carelines.operators.definitions import (
    DRUG_CLASS,
    NEW_USER,
    OUTCOME,
    TARGET,
    filter_by_kind,
)
from carelines.operators.rules import CONDITIONS, DRUGS, PRIOR_FRACTURE_SET, PROCEDURES
from carelines.plans.study import Cohorts
from carelines.sources.store import ParquetStore, filter_partitions

_DIAGNOSES = RecordSelector(CONDITIONS, DIAGNOSIS_SET)
_FRACTURES = RecordSelector(CONDITIONS, PRIOR_FRACTURE_SET)
_ELIGIBLE = all_of(Age(MIN_STUDY_AGE), Gender(FEMALE))

# Incident fracture in a frail person: no fracture in the previous 180 days, and at least two of three frailty indicators:
# age 65 or over; kidney disease or steroid use in the past year; a diagnosis with any procedure within 90 days of it.
FRAGILITY_CRITERIA = all_of(
    none_of(OccurrenceCriterion(_FRACTURES, -180, -1)),
    at_least(
        2,
        Age(65),
        any_of(
            OccurrenceCriterion(RecordSelector(CONDITIONS, "kidney"), -365),
            OccurrenceCriterion(RecordSelector(DRUGS, "steroid"), -365),
        ),
        OccurrenceCriterion(
            _DIAGNOSES, having=OccurrenceCriterion(RecordSelector(PROCEDURES), -90, 90)
        ),
    ),
)


def build_study_specs(cohort_definition: DataFrame) -> list[CohortSpec]:
    """Build specs for the target, drug class, new user and outcome cohorts.

    The definitions are collected to the driver; their number is bounded by the study settings.
    """
    definitions = filter_by_kind(
        cohort_definition, TARGET, DRUG_CLASS, NEW_USER, OUTCOME
    ).collect()
    return sorted(
        map(_definition_to_spec, definitions), key=lambda spec: spec.cohort_id
    )


def build_fragility_specs(cohort_definition: DataFrame) -> list[CohortSpec]:
    """Build outcome cohort specs restricted to entry events that meet `FRAGILITY_CRITERIA`."""
    return [
        replace(spec, criteria=FRAGILITY_CRITERIA)
        for spec in build_study_specs(filter_by_kind(cohort_definition, OUTCOME))
    ]


def run_cohort_definitions(
    specs: Sequence[CohortSpec], source: Cohorts, work_store: ParquetStore, table: str
) -> DataFrame:
    """Build the cohorts, overwrite only their partitions in `table`, and return their stored rows."""
    cohorts_df = source.from_specs(specs).hint("rebalance", "cohort_id")
    partitions = [(spec.cohort_id,) for spec in specs]
    return filter_partitions(
        work_store.replace(table, cohorts_df, ["cohort_id"], partitions),
        ["cohort_id"],
        partitions,
    )


def _definition_to_spec(defined: Row) -> CohortSpec:
    if defined.kind == TARGET:
        criteria = all_of(
            _ELIGIBLE, YearRangeCriterion(defined.start_year, defined.end_year)
        )
        return CohortSpec(
            defined.cohort_id,
            [_DIAGNOSES],
            criteria,
            entries=EntryEventLimit.FIRST_EVER,
        )
    entry_rules = [rule for rule in defined.criteria if rule is not None]
    set_names = [rule.set_name for rule in entry_rules]
    if defined.kind == OUTCOME:
        return CohortSpec(
            defined.cohort_id,
            [RecordSelector(CONDITIONS, set_names)],
            exit=AfterDays(OUTCOME_EPISODE_DAYS),
        )
    entry_selectors = [
        RecordSelector(DRUGS, [rule.set_name], rule.min_supply) for rule in entry_rules
    ]
    era_exit = EraEnd(set_names, defined.gap_days)
    if defined.kind == DRUG_CLASS:
        return CohortSpec(
            defined.cohort_id,
            entry_selectors,
            OccurrenceCriterion(_DIAGNOSES),
            era_exit,
        )
    exclusion_criteria = none_of(
        OccurrenceCriterion(RecordSelector(DRUGS, [defined.barred_set])),
        OccurrenceCriterion(_FRACTURES),
    )
    criteria = all_of(
        OccurrenceCriterion(_DIAGNOSES, having=_ELIGIBLE), exclusion_criteria
    )
    return CohortSpec(
        defined.cohort_id,
        entry_selectors,
        criteria,
        era_exit,
        EntryEventLimit.FIRST_OBSERVED,
    )
