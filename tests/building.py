"""Builders for small hand-written test tables. All persons, codes and dates in the tests are synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelines.operators.staging import create_local_frame
from carelines.sources.database import Database
from carelines.sources.schemas import SCHEMAS

ORIGIN = date(2015, 1, 1)

DIAGNOSIS = 10
FRACTURE = 20
DRUG_A = 31
DRUG_B = 32
DRUG_C = 33
TARGET = 1
CLASS_A = 11
CLASS_B = 12
CLASS_C = 13
STARTS_A = 21
STARTS_B = 22
BREAK = 41


def day(offset: int | None) -> date | None:
    return None if offset is None else ORIGIN + timedelta(offset)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with dates converted to day offsets from `ORIGIN`."""
    collected = (df.select(*columns) if columns else df).collect()
    normalised = [
        tuple(
            (value - ORIGIN).days if isinstance(value, date) else value for value in row
        )
        for row in collected
    ]
    return sorted(
        normalised, key=lambda row: [(value is not None, value) for value in row]
    )


@contextmanager
def override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def corrupt_parquet_files(directory: Path, but: str) -> int:
    """Corrupt every Parquet file outside partition `but` so that reading it fails. Return the number corrupted."""
    files_to_corrupt = [
        file for file in directory.rglob("*.parquet") if but not in file.parts
    ]
    for file in files_to_corrupt:
        file.write_bytes(b"not Parquet")
    return len(files_to_corrupt)


def table(spark: SparkSession, name: str, records: list[dict]) -> DataFrame:
    """Build an input table from records, filling missing columns with null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return create_local_frame(
        spark,
        [[record.get(column) for column in columns] for record in records],
        SCHEMAS[name],
    )


def write_tables(
    spark: SparkSession, directory: Path, tables: dict[str, list[dict]]
) -> str:
    for name, records in tables.items():
        pq.write_table(
            table(spark, name, records).toArrow(), directory / f"{name}.parquet"
        )
    return str(directory)


def person(person_id=1, birth_year=1950, gender=8532, **overrides) -> dict:
    fields = {
        "person_id": person_id,
        "year_of_birth": birth_year,
        "gender_concept_id": gender,
    }
    return {"race_concept_id": 0, "ethnicity_concept_id": 0, **fields, **overrides}


def period(start=-2000, end=3000, person_id=1) -> dict:
    dates = {
        "observation_period_start_date": day(start),
        "observation_period_end_date": day(end),
    }
    return {"person_id": person_id, **dates}


def exposure(
    concept_id, start, end=None, supply=1, person_id=1, source=None, record_no=0
) -> dict:
    return {
        "drug_exposure_id": hash(
            (
                concept_id,
                2 * start,
                2 * (end or 0),
                2 * (supply or 0),
                person_id,
                record_no,
            )
        ),
        "person_id": person_id,
        "drug_concept_id": concept_id,
        "drug_source_concept_id": source,
        "drug_exposure_start_date": day(start),
        "drug_exposure_end_date": day(end),
        "days_supply": supply,
    }


def condition(concept_id, start, person_id=1, record_no=0) -> dict:
    return {
        "condition_occurrence_id": hash((concept_id, 2 * start, person_id, record_no)),
        "person_id": person_id,
        "condition_concept_id": concept_id,
        "condition_start_date": day(start),
    }


def concept(concept_id, name=None, invalid_reason=None) -> dict:
    fields = {"concept_id": concept_id, "concept_name": name or f"Concept {concept_id}"}
    return {**fields, "domain_id": "Condition", "invalid_reason": invalid_reason}


def link(ancestor, descendant, levels=1) -> dict:
    return {
        "ancestor_concept_id": ancestor,
        "descendant_concept_id": descendant,
        "min_levels_of_separation": levels,
    }


def concept_set_item(
    set_name,
    concept_id,
    include_descendants=True,
    excluded=False,
    site_no=None,
    item_id=0,
) -> dict:
    flags = {"is_excluded": excluded, "include_descendants": include_descendants}
    return {
        "item_id": item_id,
        "set_name": set_name,
        "concept_id": concept_id,
        "site_no": site_no,
        **flags,
    }


def comorbidity_item(
    index_name, component, points, concept_id, include_descendants=False
) -> dict:
    fields = {"index_name": index_name, "component": component, "points": points}
    return {
        "item_id": 0,
        **fields,
        "concept_id": concept_id,
        "include_descendants": include_descendants,
    }


def definition(cohort_id, kind, criteria=(), name=None, **overrides) -> dict:
    defaults = {
        "start_year": 2012,
        "end_year": 2021,
        "gap_days": 30,
        "long_acting": False,
    }
    fields = {
        "cohort_id": cohort_id,
        "cohort_name": name or f"Cohort {cohort_id}",
        "kind": kind,
    }
    return {**fields, "criteria": list(criteria), **defaults, **overrides}


def estimate(outcome_id, log_rr=0.0, se=0.1, **overrides) -> dict:
    key = {
        "database_id": "one",
        "target_id": STARTS_A,
        "comparator_id": STARTS_B,
        "analysis_id": 1,
    }
    sizes = {"subjects": 1000, "days": 365250, "outcomes": 50}
    counts = {
        f"{arm}_{name}": size
        for name, size in sizes.items()
        for arm in ("target", "comparator")
    }
    return {
        **key,
        "outcome_id": outcome_id,
        "log_rr": log_rr,
        "se_log_rr": se,
        **counts,
        **overrides,
    }


def small_database(spark: SparkSession, **tables: list[dict]) -> Database:
    """Build a database with one observed woman, diagnosed on day -100, and three drug classes (C is long-acting)."""
    codes = (DIAGNOSIS, FRACTURE, DRUG_A, DRUG_B, DRUG_C)
    concept_sets = {
        "diagnosis": DIAGNOSIS,
        "prior_fracture": FRACTURE,
        "a": DRUG_A,
        "b": DRUG_B,
        "c": DRUG_C,
    }
    defaults = {
        "person": [person()],
        "observation_period": [period()],
        "condition_occurrence": [condition(DIAGNOSIS, -100)],
        "concept": [concept(code) for code in codes],
        "concept_ancestor": [link(code, code, 0) for code in codes],
        "concept_set": [
            concept_set_item(name, code) for name, code in concept_sets.items()
        ],
        "cohort_definition": [
            definition(TARGET, "target"),
            definition(CLASS_A, "drug_class", [("a", 1, 30)], "A"),
            definition(CLASS_B, "drug_class", [("b", 1, 30)], "B"),
            definition(CLASS_C, "drug_class", [("c", 1, 30)], "C", long_acting=True),
            definition(STARTS_A, "new_user", [("a", 1, 30)], barred_set="b"),
            definition(STARTS_B, "new_user", [("b", 1, 30)], barred_set="a"),
            definition(BREAK, "outcome", [("prior_fracture", None, None)]),
        ],
        "comparison": [
            {
                "target_id": STARTS_A,
                "comparator_id": STARTS_B,
                "outcome_ids": str(BREAK),
            }
        ],
    }
    return Database(
        spark, lambda name: table(spark, name, {**defaults, **tables}.get(name, []))
    )
