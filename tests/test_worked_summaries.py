"""Test summary operators on small inputs against hand-calculated results."""

from datetime import date

from pytest import approx

from carelines.operators import (
    cohorts,
    comparisons,
    covariates,
    pathways,
    prescriptions,
    reports,
    scores,
)
from carelines.operators.staging import create_local_frame
from carelines.plans.study import Cohorts
from carelines.protocol import Protocol
from tests.building import (
    DIAGNOSIS,
    concept,
    condition,
    day,
    estimate,
    period,
    person,
    rows,
    small_database,
    table,
)


def test_population_funnel_uses_first_diagnosis_and_birth_year(spark):
    persons = [
        person(1, 1965),
        person(2, 1966),
        person(3, 1965),
        person(4),
        person(5, gender=8507),
    ]
    diagnoses = [
        condition(DIAGNOSIS, *args)
        for args in ((0, 1), (0, 2), (-1, 3), (400, 3), (0, 5), (0, 99))
    ]
    study = Cohorts(
        small_database(spark, person=persons, condition_occurrence=diagnoses)
    )
    assert rows(cohorts.compute_population_funnel(study.diagnosed, study.persons)) == [
        (5, 4, 3, 1)
    ]


def test_demographics_impute_birth_date_and_deduplicate_treated_persons(spark):
    persons = [
        person(1),
        person(2, gender=8507, month_of_birth=3, day_of_birth=0),
        person(3),
        person(4),
    ]
    periods = [
        period(person_id=1),
        period(-2100, person_id=1),
        period(person_id=2),
        period(person_id=4),
    ]
    observed_df = Cohorts(
        small_database(spark, person=persons, observation_period=periods)
    ).observed(Protocol())
    treated_df = create_local_frame(spark, [(1,), (1,), (2,), (3,)], "subject_id long")
    demographics = sorted(
        prescriptions.get_person_demographics(observed_df, treated_df).collect()
    )
    assert [
        (row.subject_id, row.gender.lower(), row.birth_date) for row in demographics
    ] == [
        (1, "female", date(1950, 7, 15)),
        (2, "male", date(1950, 3, 15)),
    ]


def test_binary_covariate_proportion_uses_group_size_as_denominator(spark):
    index_df = create_local_frame(spark, [(1,)] * 4 + [(2,)], "class_id long")
    covariates_df = create_local_frame(
        spark,
        [(1, 7210)] * 3 + [(1, 13003), (2, 7210)],
        "class_id long, covariate_id long",
    )
    concept_df = table(spark, "concept", [concept(7, "Gout")])
    assert rows(
        covariates.summarize_binary_covariates(
            covariates_df, index_df, ["class_id"], concept_df
        )
    ) == [
        (1, 7210, 210, "Gout", 3, 0.75),
        (1, 13003, 3, "65-69", 1, 0.25),
        (2, 7210, 210, "Gout", 1, 1),
    ]


def test_trimming_uses_preference_score_instead_of_propensity_score(spark):
    # With 25% treated, the preference score odds are three times the propensity score odds.
    records = [
        (1, 1, 0.25),
        (1, 0, 0.1),
        (1, 0, 0.4),
        (1, 0, 0.5),
        (1, 1, None),
        (1, 1, 1.0),
        (2, 1, 0.5),
    ]
    population_df = create_local_frame(
        spark, records, "study_id long, treatment int, propensity_score double"
    )
    trimmed_df = scores.trim_to_equipoise(population_df, ["study_id"])
    assert rows(trimmed_df, "propensity_score", "preference_score") == [
        approx((0.25, 0.5)),
        approx((0.4, 2 / 3)),
    ]


def test_comparison_date_range_covers_start_dates_of_available_arms(spark):
    starts = [(1, day(5)), (1, day(9)), (2, day(7)), (2, day(30))]
    ranges_df = comparisons.get_exposure_date_ranges(
        create_local_frame(spark, starts, "cohort_id long, cohort_start_date date")
    )
    pairs_df = create_local_frame(
        spark, [(1, 2), (1, 2), (1, 3)], "target_id long, comparator_id long"
    )
    summary_df = comparisons.get_comparison_date_ranges(ranges_df, pairs_df)
    assert rows(summary_df) == [
        (1, 2, 5, 9, 7, 30, 5, 30),
        (1, 3, 5, 9, None, None, 5, 9),
    ]


def test_confidence_interval_bounds_are_inclusive_and_required_for_valid_estimate(
    spark,
):
    bounds = [
        (0.5, 0.99),
        (0.5, 1.0),
        (1.0, 2.0),
        (1.01, 2.0),
        (None, 0.5),
        (0.5, float("nan")),
    ]
    estimates = [
        estimate(1, database_id=str(n), ci95_lb=low, ci95_ub=high)
        for n, (low, high) in enumerate(bounds)
    ]
    (summary,) = rows(
        reports.summarize_interval_directions(table(spark, "site_estimate", estimates))
    )
    assert summary[4:] == (6, 4, 1, 1, 2, 0.5)


def test_top_pathways_break_ties_by_name_and_compute_share_of_all_treated_persons(
    spark,
):
    path_counts = [
        (1, name, None, None, persons)
        for name, persons in (("B", 7), ("A", 7), ("C", 4), ("D", 2))
    ]
    steps_schema = ", ".join(f"{name} string" for name in pathways.STEP_NAMES)
    cleaned_df = create_local_frame(
        spark, path_counts, f"target_id long, {steps_schema}, persons long"
    )
    top_df = pathways.get_top_pathways(
        cleaned_df, small_database(spark).cohort_definition, top=3
    )
    expected = [(1, "A", 7, 0.35), (2, "B", 7, 0.35), (3, "C", -5, None)]
    assert (
        rows(top_df, "path_rank", pathways.STEP_NAMES[0], "persons", "share")
        == expected
    )
