"""Boundary tests for the cohort rules, using small synthetic datasets with known results."""

from datetime import date

import pytest

from carelines.functions.persons import birth_date, age_in_years
from carelines.operators import drug_cohorts
from carelines.operators.cohorts import COHORT_COLUMNS
from carelines.operators.staging import create_local_frame
from carelines.plans.outputs import OutputStores
from carelines.plans.study import Cohorts
from tests.building import (
    BREAK,
    CLASS_A,
    DIAGNOSIS,
    DRUG_A,
    DRUG_B,
    FRACTURE,
    STARTS_A,
    TARGET,
    concept,
    condition,
    exposure,
    concept_set_item,
    link,
    period,
    person,
    rows,
    small_database,
)


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputStores.at(spark, str(tmp_path))


def make_cohorts(spark, num_persons=1, **tables) -> Cohorts:
    person_ids = range(1, num_persons + 1)
    default_tables = {
        "person": [person(n) for n in person_ids],
        "observation_period": [period(person_id=n) for n in person_ids],
    }
    return Cohorts(small_database(spark, **(default_tables | tables)))


def test_concept_sets_prioritize_exclusions_and_keep_invalid_concepts_only_if_listed(
    spark,
):
    study = make_cohorts(
        spark,
        concept=[
            *map(concept, (1, 3, 5, 6)),
            concept(2, invalid_reason="D"),
            concept(4, invalid_reason=""),
        ],
        concept_ancestor=[
            link(1, 3),
            link(1, 4),
            link(1, 5),
            link(1, 6),
            link(1, 7),
            link(3, 5),
        ],
        concept_set=[
            concept_set_item("s", 1),
            concept_set_item("s", 2, False),
            concept_set_item("s", 3, excluded=True),
            concept_set_item("s", 8),
            concept_set_item("S", 1, False),
        ],
    )
    assert rows(study.concept_sets) == [("S", 1), ("s", 1), ("s", 2), ("s", 6)]


def test_drug_eras_merge_exposures_up_to_max_gap(spark):
    exposures_by_person = [
        [(0, 9, 1), (39, 50, 1)],
        [(0, 9, 1), (40, 50, 1)],
        [(0, 60, 1), (4, 5, 1), (80, 85, 1)],
        [(0, None, 28), (100, None, None), (200, 190, 5)],
    ]
    records = [
        exposure(DRUG_A, *values, person_id)
        for person_id, exposures in enumerate(exposures_by_person, 1)
        for values in exposures
    ]
    study = make_cohorts(spark, drug_exposure=records * 2)
    eras = drug_cohorts.build_drug_eras(
        study.database.drug_exposure, study.drugs("drug_class")
    )
    assert rows(eras.drop("cohort_id")) == [
        (1, 0, 50, 2),
        *[(2, 0, 9, 1), (2, 40, 50, 1)],
        (3, 0, 85, 3),
        *[(4, 0, 28, 1), (4, 100, 101, 1), (4, 200, 200, 1)],
    ]


def test_target_cohort_considers_only_first_diagnosis(spark):
    diagnoses = [
        condition(DIAGNOSIS, -1200),
        condition(DIAGNOSIS, 0),
        condition(DIAGNOSIS, 0, person_id=2),
    ]
    assert rows(make_cohorts(spark, 2, condition_occurrence=diagnoses).targets) == [
        (TARGET, 2, 0, 3000)
    ]


def test_rule_lookback_spans_observation_start_through_entry_date(spark):
    study = make_cohorts(
        spark,
        4,
        drug_exposure=[
            *(
                exposure(DRUG_A, 0, 30, person_id=person_id)
                for person_id in range(1, 5)
            ),
            exposure(DRUG_B, -2001, person_id=1),
            exposure(0, -5, person_id=1, source=DRUG_B),
            exposure(DRUG_B, 0, supply=None, person_id=3),
        ],
        condition_occurrence=[
            *(
                condition(DIAGNOSIS, start, person_id)
                for person_id, start in enumerate((0, 1, -2000, -2001), 1)
            ),
            condition(FRACTURE, -2001, 1),
            condition(FRACTURE, 0, 4),
        ],
    )
    masks = study.masks.where(f"cohort_id = {STARTS_A}")
    assert rows(masks, "subject_id", "rule_mask") == [
        (1, 0b111),
        (2, 0b110),
        (3, 0b101),
        (4, 0b010),
    ]


def test_source_concept_extends_treatment_span_up_to_observation_end(spark):
    records = [
        exposure(0, -20, 0, source=DRUG_A),
        exposure(DRUG_A, 0, 10),
        exposure(0, 40, 500, source=DRUG_A),
    ]
    study = make_cohorts(
        spark, drug_exposure=records, observation_period=[period(-200, 100)]
    )
    assert rows(study.treatment_spans) == [(CLASS_A, 1, 0, 100)]


def test_outcome_episodes_merge_only_when_overlapping(spark):
    claims = [condition(FRACTURE, start) for start in (0, 365, 731, 2900, 3001)]
    assert rows(make_cohorts(spark, condition_occurrence=claims).outcomes) == [
        (BREAK, 1, 0, 730),
        (BREAK, 1, 731, 1096),
        (BREAK, 1, 2900, 3000),
    ]


def test_birth_dates_and_ages(spark):
    date_parts = [
        (1, 1952, None, 0),
        (2, 1952, 2, 29),
        (3, 1952, 2, 30),
        (4, 1952, 2, 28),
    ]
    persons = create_local_frame(
        spark,
        date_parts,
        "id int, year_of_birth int, month_of_birth int, day_of_birth int",
    )
    ages = persons.withColumn("born", birth_date()).select(
        "born", age_in_years("born", "DATE'2015-02-28'")
    )
    assert ages.collect() == [
        (date(1952, 7, 15), 62),
        (date(1952, 2, 29), 62),
        (None, None),
        (date(1952, 2, 28), 63),
    ]
