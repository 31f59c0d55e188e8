"""Data quality checks for the record tables. Issues are only counted; no rows are dropped or repaired."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.operators import records
from carelines.operators.intervals import merge_spans
from carelines.operators.joins import skew_join
from carelines.operators.staging import create_local_frame, union_all
from carelines.sources.database import Database
from carelines.sources.schemas import RECORD_TABLES

_COUNT_COLUMNS = (
    "row_count",
    "repeated_rows",
    "unknown_person",
    "unknown_concept",
    "reversed_dates",
    "unobserved",
)


def build_quality_report(database: Database) -> DataFrame:
    """Count rows, duplicates, orphaned ids, reversed dates and events outside observation for each record table.

    Duplicates are counted first and events are then aggregated per person and day. This limits skew in the joins
    to persons and observation periods, which see at most one row per event table, person and day.
    """
    person_profile = _profile_table(database, "person")
    known_persons = database.person.selectExpr(
        "person_id AS subject_id", "true AS known_person"
    ).distinct()
    period_profile = _profile_table(
        database,
        "observation_period",
        "observation_period_end_date < observation_period_start_date",
    )
    record_counts = (
        _aggregate_daily_events(database)
        .unionByName(
            period_profile.withColumnRenamed("person_id", "subject_id"),
            allowMissingColumns=True,
        )
        .join(known_persons, "subject_id", "left")
        .withColumn("unknown_person", F.expr("IF(known_person, 0, row_count)"))
    )
    totals = (
        record_counts.unionByName(person_profile, allowMissingColumns=True)
        .groupBy("table_no")
        .agg(*(F.expr(f"sum({column}) AS {column}") for column in _COUNT_COLUMNS))
    )
    table_names = create_local_frame(
        database.spark,
        list(enumerate(RECORD_TABLES)),
        "table_no int, table_name string",
    )
    return (
        table_names.join(totals, "table_no", "left")
        .select("table_name", *_COUNT_COLUMNS)
        .fillna(0)
    )


def _profile_table(
    database: Database, table_name: str, reversed_dates_predicate: str = "false"
) -> DataFrame:
    """Deduplicate a table and add the quality counts that require no join."""
    table = getattr(database, table_name)
    return (
        table.groupBy(*table.columns)
        .agg(F.expr("count(*) AS row_count"))
        .selectExpr(
            "*",
            f"{RECORD_TABLES.index(table_name)} AS table_no",
            "row_count - 1 AS repeated_rows",
            f"IF({reversed_dates_predicate}, row_count, 0) AS reversed_dates",
        )
    )


def _aggregate_daily_events(database: Database) -> DataFrame:
    count_columns = ("row_count", "repeated_rows", "reversed_dates")
    drugs = _profile_table(
        database, "drug_exposure", "drug_exposure_end_date < drug_exposure_start_date"
    )
    conditions = _profile_table(
        database, "condition_occurrence", "condition_end_date < condition_start_date"
    )
    procedures = _profile_table(database, "procedure_occurrence")
    events = union_all(
        [
            records.drugs(drugs, "table_no", *count_columns),
            records.conditions(conditions, "table_no", *count_columns),
            records.get_procedure_events(procedures, "table_no", *count_columns),
        ]
    )
    periods = records.periods(database.observation_period).where(
        "period_start <= period_end"
    )
    merged_periods = merge_spans(periods, ["subject_id"], "period_start", "period_end")
    known_concepts = database.concept.selectExpr("concept_id", "true AS known_concept")
    return (
        skew_join(events, known_concepts, "concept_id", "left")
        .groupBy("table_no", "subject_id", "day")
        .agg(
            *(F.expr(f"sum({column}) AS {column}") for column in count_columns),
            F.expr("sum(IF(known_concept, 0, row_count)) AS unknown_concept"),
        )
        .join(
            merged_periods.withColumnRenamed("subject_id", "observed_id"),
            F.expr(
                "subject_id = observed_id AND day BETWEEN period_start AND period_end"
            ),
            "left",
        )
        .withColumn("unobserved", F.expr("IF(observed_id IS NULL, row_count, 0)"))
    )
