import pandas as pd
import pytest
from carelines.operators import reports
from carelines.sources.store import ParquetStore
from tests.building import estimate, rows, table


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "store"))


@pytest.mark.parametrize(
    "filters, found",
    [
        ({}, [("one", 1), ("one", 2), ("two", 1), ("two", 2)]),
        ({"outcomes": [1], "databases": ["two"], "targets": []}, [("two", 1)]),
        (
            {"outcomes": [1], "databases": ["two"], "joined_by": "or"},
            [("one", 1), ("two", 1), ("two", 2)],
        ),
        ({"comparators": [0]}, []),
    ],
)
def test_filter_results_applies_optional_filters(spark, filters, found):
    results = table(
        spark,
        "site_estimate",
        [estimate(n, database_id=name) for n in (1, 2) for name in ("one", "two")],
    )
    assert (
        rows(reports.filter_results(results, **filters), "database_id", "outcome_id")
        == found
    )


def test_filter_by_exposures_requires_every_exposure_in_either_arm(spark):
    pairs = [(1, 2), (2, 1), (1, 3), (3, 2)]
    results = table(
        spark,
        "site_estimate",
        [estimate(9, target_id=a, comparator_id=b) for a, b in pairs],
    )
    assert rows(
        reports.filter_by_exposures(results, [2, 1]), "target_id", "comparator_id"
    ) == [(1, 2), (2, 1)]
