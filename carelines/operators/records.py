"""Normalise the record tables to a common schema, so operators are independent of an event's source table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelines.sources.database import Database

PERSONS, PERIODS = "person", "observation_period"


def conditions(condition_occurrence: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project diagnoses to the event schema (subject_id, concept_id, day), plus `extra_exprs`."""
    return condition_occurrence.selectExpr(
        "person_id AS subject_id",
        "condition_concept_id AS concept_id",
        "condition_start_date AS day",
        *extra_exprs,
    )


def drugs(drug_exposure: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project prescriptions to the event schema, plus `extra_exprs`."""
    return drug_exposure.selectExpr(
        "person_id AS subject_id",
        "drug_concept_id AS concept_id",
        "drug_exposure_start_date AS day",
        *extra_exprs,
    )


def get_procedure_events(
    procedure_occurrence: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Project procedures to the event schema, plus `extra_exprs`."""
    return procedure_occurrence.selectExpr(
        "person_id AS subject_id",
        "procedure_concept_id AS concept_id",
        "procedure_date AS day",
        *extra_exprs,
    )


def get_event_spans(database: Database, table_name: str) -> DataFrame:
    """Return a table's events with record_id, source_concept_id, days_supply and last_day.

    last_day is the end date, falling back to the start plus days_supply and then to the next day. It is never
    before the start. Procedures have no id, so their concept id is used as record_id.
    """
    to_events, *source_exprs = {
        "drug_exposure": (
            drugs,
            "drug_exposure_id",
            "drug_exposure_end_date",
            "drug_source_concept_id",
            "days_supply",
        ),
        "condition_occurrence": (
            conditions,
            "condition_occurrence_id",
            "condition_end_date",
            "NULL",
            "NULL",
        ),
        "procedure_occurrence": (
            get_procedure_events,
            "procedure_concept_id",
            "NULL",
            "NULL",
            "NULL",
        ),
    }[table_name]
    column_types = {
        "record_id": "bigint",
        "end_date": "date",
        "source_concept_id": "bigint",
        "days_supply": "int",
    }
    extra_exprs = (
        f"{data_type}({source_expr}) AS {name}"
        for (name, data_type), source_expr in zip(column_types.items(), source_exprs)
    )
    last_day = F.expr(
        "greatest(day, coalesce(end_date, day + coalesce(days_supply, 1)))"
    )
    return (
        to_events(getattr(database, table_name), *extra_exprs)
        .withColumn("last_day", last_day)
        .drop("end_date")
    )


def periods(observation_period: DataFrame) -> DataFrame:
    """Return the distinct observation periods as subject_id, period_start and period_end (both inclusive)."""
    return _select_periods(observation_period).distinct()


def get_partitioned_periods(database: Database, tables: Iterable[str]) -> DataFrame:
    """Return the distinct observation periods, partitioned by `Database.gathered_by_person` for `tables`."""
    return database.gathered_by_person(
        _select_periods(database.observation_period), tables
    ).distinct()


def _select_periods(observation_period: DataFrame) -> DataFrame:
    return observation_period.selectExpr(
        "person_id AS subject_id",
        "observation_period_start_date AS period_start",
        "observation_period_end_date AS period_end",
    )


def get_outermost_periods(database: Database, tables: Iterable[str]) -> DataFrame:
    """Return the periods that have an end date and are not nested in another period of the same person.

    The result is partitioned as in `get_partitioned_periods`. A nested period adds no observed days, has no longer
    lookback and ends no later, so it cannot affect a cohort. Dropping it limits join fan-out for persons with very
    many periods. Duplicates count as nested, so the same sort removes them without a hash aggregation.
    """
    period_window = Window.partitionBy("subject_id").orderBy(
        "period_start", F.desc("period_end")
    )
    latest_end = F.max("period_end").over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        _select_periods(database.observation_period)
        .where("period_end IS NOT NULL")
        .transform(database.gathered_by_person, tables)
        .withColumn("latest_end", latest_end)
        .where("latest_end IS NULL OR period_end > latest_end")
        .drop("latest_end")
    )


def persons(person: DataFrame) -> DataFrame:
    """Return the person table with person_id renamed to subject_id."""
    return person.withColumnRenamed("person_id", "subject_id")
