"""Test that matching passes population rows through and yields the same matches regardless of task count."""

import pytest

from carelines.operators import matching, staging
from tests.comparing import assert_same_rows, physical_plan

STUDY_KEY = ["study_id"]


@pytest.fixture
def population(spark):
    return spark.range(3000).selectExpr(
        "id % 3 AS study_id",
        "id AS row_id",
        "int(pmod(hash(id), 4) = 0) AS treatment",
        "pmod(xxhash64(id), 40) / 40 AS propensity_score",
        "IF(id % 5 = 0, NULL, DATE'2020-01-01' + int(id)) AS cohort_start_date",
    )


@pytest.mark.parametrize(
    "match", [matching.match_one_to_one, matching.match_variable_ratio]
)
def test_matching_with_rows_avoids_population_join(population, monkeypatch, match):
    monkeypatch.setattr(matching, "ROWS_PER_GROUP", 150)
    expected = matching.get_matched_rows(
        population, match(population, STUDY_KEY), STUDY_KEY
    ).toArrow()
    monkeypatch.setattr(staging, "RECORDS_PER_TASK", 200)
    actual_df = matching.get_matched_rows(
        population, match(population, STUDY_KEY, with_rows=True), STUDY_KEY
    )
    assert "SortMergeJoin" not in physical_plan(actual_df)
    assert expected.num_rows > 1000
    assert_same_rows(actual_df, expected)
