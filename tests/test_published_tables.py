"""Tests for study populations and their published tables, using synthetic rows with hand-calculated results."""

import math

from pytest import approx

from carelines.layout import QUESTION_KEY
from carelines.operators import populations, reports
from carelines.operators.staging import create_local_frame
from tests.building import concept, day, estimate, rows, table

MEMBERS_SCHEMA = """subject_id long, treatment int, in_both boolean, cohort_start_date date, cohort_end_date date,
             period_end date, target_id long, comparator_id long"""


def member(
    subject_id, treatment=1, treated=10, observed_days=20, in_both=False
) -> tuple:
    return (
        subject_id,
        treatment,
        in_both,
        day(0),
        day(treated),
        day(observed_days),
        1,
        2,
    )


def make_follow_up_inputs(spark, members, outcome_days: dict):
    outcomes = [
        (9, subject_id, day(offset))
        for subject_id, offsets in outcome_days.items()
        for offset in offsets
    ]
    cohort = create_local_frame(
        spark, outcomes, "cohort_id long, subject_id long, cohort_start_date date"
    )
    question_schema = (
        "target_id long, comparator_id long, outcome_id long, of_interest boolean"
    )
    history = populations.with_outcome_history(
        create_local_frame(spark, members, MEMBERS_SCHEMA), cohort
    )
    return history, create_local_frame(spark, [(1, 2, 9, True)], question_schema)


def test_outcome_on_index_date_is_not_counted_and_does_not_exclude_subject(spark):
    members = [*map(member, range(1, 6)), member(6, treated=0), member(7, in_both=True)]
    outcome_days = {1: [0], 2: [-1, 5], 3: [1, 1, 10], 4: [11, 20], 5: [21]}
    population = populations.build_study_population(
        *make_follow_up_inputs(spark, members, outcome_days)
    )
    assert rows(
        population, "analysis_id", "subject_id", "outcome_count", "survival_time"
    ) == [
        *((1, 1, 0, 10), (1, 3, 2, 1), (1, 4, 0, 10), (1, 5, 0, 10)),
        *((2, 1, 0, 20), (2, 3, 2, 1), (2, 4, 2, 11), (2, 5, 0, 20), (2, 6, 0, 20)),
    ]


def test_attrition_suppresses_counts_below_five_and_complementary_cells(spark):
    members = [
        member(0, in_both=True),
        member(0, 0, in_both=True),
        member(1, treated=0),
        *map(member, range(2, 7)),
    ]
    attrition = populations.build_attrition_table(
        *make_follow_up_inputs(spark, members, {2: [-900]})
    ).where("analysis_id = 1")
    count_columns = (
        f"{arm}_{metric}"
        for arm in ("target", "comparator")
        for metric in ("persons", "dropped")
    )
    assert rows(attrition, "sequence_number", *count_columns) == [
        (1, 7, None, -5, None),
        (2, 6, 1, 0, None),
        (3, 5, 1, 0, 0),
        (4, -5, None, 0, 0),
    ]


def test_power_treats_suppressed_count_as_five_and_reports_it_as_a_bound(spark):
    outcome_counts = [(50, 50), (5, 20), (4, 20), (0, 0)]
    site_estimates = [
        estimate(n, target_outcomes=target, comparator_outcomes=comparator)
        for n, (target, comparator) in enumerate(outcome_counts)
    ]
    results = table(spark, "site_estimate", site_estimates)
    assert rows(
        reports.build_power_table(results),
        "outcome_id",
        "has_hidden",
        "target_years",
        "target_rate",
        "mdrr",
    ) == [
        (0, False, 1000, 50, approx(math.exp(2.8015852 / 5))),
        (1, False, 1000, 5, approx(math.exp(2.8015852 / 2.5))),
        (2, True, 1000, 5, approx(math.exp(2.8015852 / 2.5))),
        (3, False, 1000, 0, None),
    ]
    report = reports.build_power_report(results)
    assert rows(
        report,
        "outcome_id",
        "target_subjects",
        "target_outcomes",
        "target_rate",
        "mdrr",
    ) == [
        (0, "1,000", "50", "50.00", "1.75"),
        (1, "1,000", "5", "5.00", "3.07"),
        (2, "1,000", "<5", "<5.00", ">3.07"),
        (3, "1,000", "0", "0.00", "NA"),
    ]


def test_direction_is_lower_or_higher_only_when_confidence_interval_excludes_one(spark):
    ci_bounds = [(0.5, 0.99), (0.5, 1.0), (1.01, 100.01), (math.nan, 2.0)]
    site_estimates = [
        estimate(9, analysis_id=n, rr=0.9, ci95_lb=low, ci95_ub=high)
        for n, (low, high) in enumerate(ci_bounds)
    ]
    results = table(spark, "site_estimate", [*site_estimates, estimate(8)])
    name_exprs = (
        "'Éx' AS target_name",
        "'Other D' AS comparator_name",
        "'Hip' AS outcome_name",
    )
    questions = results.selectExpr(
        *QUESTION_KEY, "outcome_id = 9 AS of_interest", *name_exprs
    ).distinct()
    report = reports.build_main_results_table(results, questions)
    assert set(rows(report, "title")) == {
        ("Hip risk in new-users of éx versus other D in the one database",)
    }
    assert rows(report, "analysis_id", "hazard_ratio", "p_text", "direction") == [
        (0, "0.90 (0.50 - 0.99)", "NA", "lower"),
        (1, "0.90 (0.50 - 1.00)", "NA", "similar"),
        (2, "0.90 (1.01 - NA)", "NA", "higher"),
        (3, "0.90 (NA - 2.00)", "NA", None),
    ]
