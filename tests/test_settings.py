from datetime import date

import pytest

from carelines.operators.comparisons import (
    get_pair_negative_controls,
    find_settings_errors,
)
from carelines.operators.definitions import collect_drug_classes
from carelines.protocol import Protocol
from carelines.sources.database import Database
from tests.building import definition, rows, small_database, table


def test_pair_uses_listed_negative_controls_or_defaults_to_all(spark):
    control_lists = [
        (1, "301; 301;x"),
        (1, "303;41;999"),
        (1, None),
        (2, None),
        (3, ""),
        (4, "tbd"),
        (5, "999"),
    ]
    controls = [
        definition(control_id, "negative_control") for control_id in (301, 302, 303)
    ]
    database = small_database(
        spark,
        comparison=[
            {"target_id": target_id, "comparator_id": 9, "control_ids": ids}
            for target_id, ids in control_lists
        ],
        cohort_definition=[definition(41, "outcome"), *controls],
    )
    actual = get_pair_negative_controls(database.comparison, database.cohort_definition)
    default_controls = [
        (target_id, control_id)
        for target_id in (2, 3, 4)
        for control_id in (301, 302, 303)
    ]
    assert rows(actual, "target_id", "outcome_id") == [
        (1, 301),
        (1, 303),
        *default_controls,
    ]
    assert rows(
        find_settings_errors(database).where("setting = 'control_ids'"),
        "target_id",
        "piece",
        "problem",
    ) == [
        (1, "41", "undefined"),
        (1, "999", "undefined"),
        (1, "x", "unreadable"),
        (4, "tbd", "unreadable"),
        (5, "999", "undefined"),
    ]


def test_control_ids_column_is_optional(spark, tmp_path):
    database = small_database(spark)
    without_control_ids = database.comparison.drop("control_ids")
    without_control_ids.write.parquet(str(tmp_path / "comparison.parquet"))
    on_disk = Database.checked(spark, str(tmp_path), "comparison")
    for variant in (
        on_disk,
        database.replacing(comparison=without_control_ids),
        Database(spark, lambda name: without_control_ids),
    ):
        assert rows(variant.comparison) == rows(database.comparison)


def test_drug_classes_exceeding_bitmask_capacity_raise_value_error(spark):
    definitions = table(
        spark,
        "cohort_definition",
        [definition(cohort_id, "drug_class") for cohort_id in range(63)],
    )
    assert collect_drug_classes(definitions.where("cohort_id > 0"))[-1].bit == 2**61
    with pytest.raises(ValueError, match="at most 62"):
        collect_drug_classes(definitions)


@pytest.mark.parametrize(
    "choices",
    [{"end": date(2011, 1, 1)}, {"min_cell_count": -1}, {"strata": 1}, {"penalty": -1}],
)
def test_invalid_protocol_raises_value_error(choices):
    with pytest.raises(ValueError):
        Protocol(**choices)
