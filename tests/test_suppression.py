import random
from collections import Counter

import numpy as np
import pytest

from carelines.operators import suppression
from carelines.operators.staging import create_local_frame
from carelines.plans.outputs import OutputStores
from carelines.plans.protected_counts import publish_protected_counts
from carelines.plans.study import Cohorts
from tests.building import DRUG_A, exposure, rows, small_database

COUNTS_SCHEMA = "path string, year int, persons long"


def exposed(
    coefficients: np.ndarray, is_small: np.ndarray, is_published: np.ndarray
) -> bool:
    """Return whether any small count is a linear combination of the published counts, using least squares."""
    targets = coefficients[is_small].T
    known = coefficients[is_published].T
    return bool(
        (
            abs(known @ np.linalg.lstsq(known, targets)[0] - targets).max(
                axis=0, initial=0
            )
            < 1e-6
        ).any()
    )


def assert_safe_and_minimal_suppression(
    coefficients, true_counts, published, minimum: int = 5
) -> None:
    coefficients = np.array(coefficients, float)
    is_published = np.array([value is not None for value in published])
    is_small = np.array([0 < count < minimum for count in true_counts])
    assert all(value in (None, count) for value, count in zip(published, true_counts))
    assert not exposed(coefficients, is_small, is_published)
    for cell_index in np.flatnonzero(~is_published & ~is_small):
        assert exposed(
            coefficients,
            is_small,
            is_published | (np.arange(len(is_published)) == cell_index),
        )


def assert_protected(
    table: list[tuple],
    counts: dict,
    minimum: int = 5,
    total_labels: tuple = (None, None),
) -> None:
    def includes(cell, inner_cell) -> bool:
        return all(
            label in (total, inner_label)
            for label, total, inner_label in zip(cell, total_labels, inner_cell)
        )

    cells = {
        (path, year)
        for inner in counts
        for path in (inner[0], total_labels[0])
        for year in (inner[1], total_labels[1])
    }
    assert Counter(row[:2] for row in table) == Counter(cells)
    coefficients = [[includes(row, inner) for inner in counts] for row in table]
    assert [row[2] for row in table] == (
        np.array(coefficients) @ list(counts.values())
    ).tolist()
    assert_safe_and_minimal_suppression(
        coefficients, [row[2] for row in table], [row[3] for row in table], minimum
    )


def apply_suppression(spark, counts: dict, minimum: int = 5):
    counts_df = create_local_frame(
        spark, [(*cell, count) for cell, count in counts.items()], COUNTS_SCHEMA
    )
    return suppression.protect_cross_table(counts_df, "path", "year", minimum)


@pytest.mark.parametrize(
    "paths, years, small_share",
    [(12, 8, 0.1), (60, 3, 0.15), (40, 4, 0.6), (5, 1, 0.3)],
)
def test_suppression_protects_small_counts_without_over_suppressing(
    spark, paths, years, small_share
):
    rng = random.Random(paths)
    cells = [
        (f"p{path}", year)
        for path in range(paths)
        for year in range(years)
        if rng.random() < 0.8
    ]
    counts = {
        cell: rng.randint(1, 4) if rng.random() < small_share else rng.randint(5, 12)
        for cell in cells
    }
    table = rows(apply_suppression(spark, counts))
    assert_protected(table, counts)
    suppression.validate_cross_table(
        create_local_frame(spark, table, f"{COUNTS_SCHEMA}, published long"),
        "path",
        "year",
    )


def test_single_small_count_suppresses_smallest_rectangle_regardless_of_row_order(
    spark,
):
    counts = dict(
        zip(
            [(path, year) for path in "abc" for year in (1, 2, 3)],
            [9, 20, 70, 30, 10, 80, 60, 50, 90],
        )
    )
    for ordered_counts in (counts, dict(reversed(counts.items()))):
        suppressed_df = apply_suppression(spark, ordered_counts, minimum=10).where(
            "published IS NULL"
        )
        assert rows(suppressed_df, "path", "year") == [
            ("a", 1),
            ("a", 2),
            ("b", 1),
            ("b", 2),
        ]


@pytest.mark.parametrize(
    "hidden",
    [[], [3], [3, 10], [3, 10, 20, 50]],
    ids=["shown", "row", "column", "chain"],
)
def test_validation_detects_recoverable_small_count(spark, hidden):
    cells = [(path, year) for path in ("a", "b", None) for year in (1, 2, None)]
    table = [
        (*cell, n, None if n in hidden else n)
        for cell, n in zip(cells, [3, 10, 13, 20, 30, 50, 23, 40, 63])
    ]
    with pytest.raises(suppression.DisclosureError):
        suppression.validate_cross_table(
            create_local_frame(spark, table, f"{COUNTS_SCHEMA}, published long"),
            "path",
            "year",
        )


def test_nothing_is_exported_if_disclosure_check_fails(spark, tmp_path, monkeypatch):
    def publish_unsuppressed(
        counts_df, *args, original_protect=suppression.protect_cross_table
    ):
        protected_df = original_protect(counts_df, *args)
        return (
            protected_df.withColumn("published", protected_df.persons)
            if counts_df.sparkSession is spark
            else protected_df
        )

    monkeypatch.setattr(suppression, "protect_cross_table", publish_unsuppressed)
    outputs = OutputStores.at(spark, str(tmp_path))
    with pytest.raises(suppression.DisclosureError):
        publish_protected_counts(
            Cohorts(small_database(spark, drug_exposure=[exposure(DRUG_A, 0)])), outputs
        )
    assert outputs.export.tables() == []
