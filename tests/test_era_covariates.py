from carelines.operators.era_covariates import build_era_covariates
from carelines.operators.staging import create_local_frame
from tests.building import (
    DRUG_A,
    DRUG_B,
    FRACTURE,
    condition,
    day,
    exposure,
    link,
    rows,
    small_database,
)

GROUP = 5

# One person per case: their drug exposures and the expected (analysis_id, era_start, covered_days)
# rows for the drug group containing A and B.
CASES = {
    "begun long before and still taken": (
        [(DRUG_A, -900, 10)],
        [(410, -900, 366), (412, -900, 31), (413, -900, 1)],
    ),
    "ends on the first day of the year": ([(DRUG_A, -400, -365)], [(410, -400, 1)]),
    "ends a day earlier": ([(DRUG_A, -400, -366)], []),
    "two drugs bridge thirty days": (
        [(DRUG_A, -70, -61), (DRUG_B, -31, -30)],
        [(410, -70, 41), (412, -70, 1)],
    ),
    "but not thirty-one": ([(DRUG_A, -70, -62), (DRUG_B, -31, -31)], [(410, -70, 10)]),
    "a refill after the index bridges nothing": (
        [(DRUG_A, -5, -1), (DRUG_A, 1, 9)],
        [(410, -5, 5), (412, -5, 5)],
    ),
    "a reversed end counts as the start": (
        [(DRUG_A, 0, -9)],
        [(410, 0, 1), (412, 0, 1), (413, 0, 1)],
    ),
}


def test_era_covariates_at_window_and_gap_boundaries(spark):
    records = []
    expected = [
        (9, 1000 * FRACTURE + analysis_id, -31, days)
        for analysis_id, days in ((210, 2), (212, 1))
    ]
    for person_id, (exposures, features) in enumerate(CASES.values()):
        records += [exposure(*values, person_id=person_id) for values in exposures] * 2
        expected += [
            (person_id, 1000 * GROUP + analysis_id, start, days)
            for analysis_id, start, days in features
        ]
    database = small_database(
        spark,
        drug_exposure=records,
        condition_occurrence=[
            condition(FRACTURE, -31, 9),
            condition(FRACTURE, -31, 77),
        ],
        concept_ancestor=[
            link(GROUP, DRUG_A),
            link(GROUP, DRUG_B),
            link(0, DRUG_A),
            link(FRACTURE, FRACTURE),
        ],
    )
    index_df = create_local_frame(
        spark,
        [(person_id, day(0)) for person_id in range(10)],
        "subject_id long, index_date date",
    )
    actual = build_era_covariates(index_df, database)
    assert rows(
        actual, "subject_id", "covariate_id", "era_start", "covered_days"
    ) == sorted(expected)


def test_eras_are_built_per_index_row_and_incomplete_rows_are_ignored(spark):
    early = exposure(DRUG_A, -50, -40)
    late = exposure(DRUG_A, -20, -10)
    incomplete = [
        {**late, column: None}
        for column in ("person_id", "drug_concept_id", "drug_exposure_start_date")
    ]
    shorter = {**late, "drug_exposure_end_date": day(-15)}
    database = small_database(
        spark,
        drug_exposure=[early, early, late, shorter, *incomplete],
        condition_occurrence=[],
        concept_ancestor=[
            link(GROUP, DRUG_A),
            link(GROUP, DRUG_A),
            link(None, DRUG_A),
            link(GROUP, None),
        ],
    )
    index_rows = [(None, 1, day(0)), (2, 1, day(-35)), (3, 1, None), (4, None, day(0))]
    index_df = create_local_frame(
        spark, index_rows, "class_id long, subject_id long, index_date date"
    )
    assert rows(
        build_era_covariates(index_df, database),
        "class_id",
        "analysis_id",
        "era_start",
        "covered_days",
    ) == [
        (None, 410, -50, 41),
        (None, 412, -50, 21),
        (2, 410, -50, 11),
        (2, 412, -50, 11),
    ]
    without_groups = database.replacing(
        concept_ancestor=database.concept_ancestor.limit(0)
    )
    assert rows(build_era_covariates(index_df, without_groups)) == []
