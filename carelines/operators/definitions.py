"""Helpers for querying the cohort definitions in the study settings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGET = "target"
DRUG_CLASS = "drug_class"
NEW_USER = "new_user"
OUTCOME = "outcome"
NEGATIVE_CONTROL = "negative_control"
POSITIVE_CONTROL = "positive_control"

# Drug class combinations are encoded as a bitmask, which must fit in a bigint.
MAX_DRUG_CLASSES = 62


@dataclass(frozen=True)
class DrugClass:
    """A cohort of kind drug_class. `bit` is its flag in the class combination bitmask."""

    class_id: int
    name: str
    long_acting: bool
    stop_group: str | None
    bit: int


def filter_by_kind(cohort_definition: DataFrame, *kinds: str) -> DataFrame:
    """Return the cohort definitions matching any of the given kinds."""
    return cohort_definition.where(F.col("kind").isin(*kinds))


def collect_cohort_ids(definitions: DataFrame) -> list[int]:
    """Collect the cohort ids to the driver in ascending order. The result size is bounded by the settings."""
    return sorted(row.cohort_id for row in definitions.select("cohort_id").collect())


def get_criteria_concepts(definitions: DataFrame, concept_sets: DataFrame) -> DataFrame:
    """Return one row per definition, criterion and concept in that criterion's concept set."""
    return (
        definitions.selectExpr("*", "inline(criteria)")
        .drop("criteria")
        .join(concept_sets, "set_name")
    )


def collect_drug_classes(cohort_definition: DataFrame) -> list[DrugClass]:
    """Collect the drug classes in ascending id order and assign each a bit in the combination bitmask."""
    class_definitions = filter_by_kind(cohort_definition, DRUG_CLASS).select(
        "cohort_id", "cohort_name", "long_acting", "stop_group"
    )
    class_rows = sorted(class_definitions.take(MAX_DRUG_CLASSES + 1))
    if len(class_rows) > MAX_DRUG_CLASSES:
        raise ValueError(f"a study can have at most {MAX_DRUG_CLASSES} drug classes")
    return [
        DrugClass(*row, bit=1 << position) for position, row in enumerate(class_rows)
    ]


def get_class_property(
    classes: Sequence[DrugClass], field_name: str, sql_type: str
) -> Column:
    """Return a column that looks up `field_name` of the drug class identified by class_id."""
    entries = (
        F.lit(value)
        for drug_class in classes
        for value in (drug_class.class_id, getattr(drug_class, field_name))
    )
    return F.create_map(*entries).cast(f"map<bigint, {sql_type}>")[F.col("class_id")]
