"""Era-based baseline covariates, which capture a drug started before a lookback window and still taken during it."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.operators import records
from carelines.operators.intervals import merge_spans
from carelines.operators.joins import skew_join
from carelines.operators.membership import prefilter_by_cohort
from carelines.operators.rules import CONDITIONS, DRUGS
from carelines.operators.staging import repartition_by_record_count, union_all
from carelines.sources.database import Database

GAP_DAYS = 30


class EraWindow(NamedTuple):
    """A lookback window for one record table's eras, from `days_back` days before the index date through that date."""

    analysis_id: int
    table: str
    days_back: int


STUDY_WINDOWS = (
    EraWindow(210, CONDITIONS, 365),
    EraWindow(212, CONDITIONS, 30),
    EraWindow(410, DRUGS, 365),
    EraWindow(412, DRUGS, 30),
    EraWindow(413, DRUGS, 0),
)


def build_era_covariates(
    index: DataFrame,
    database: Database,
    windows: Sequence[EraWindow] = STUDY_WINDOWS,
    gap_days: int = GAP_DAYS,
) -> DataFrame:
    """Return one row per index row, concept group and window where an era of the group overlaps the window.

    An era merges the records of a concept and its descendants that start on or before the index date, allowing gaps
    of up to `gap_days`. Each row has covariate_id, analysis_id, the era_start of the earliest overlapping era and the
    covered_days in the window. `index` must have distinct rows with subject_id and index_date, and should be
    materialised.

    Records are merged per concept first, so only the resulting eras fan out in the ancestor join. Both merge passes
    also partition by concept, which spreads a person with very many records across the cluster. Each pass takes one
    shuffle, with a partition count based on its row count, and processes at most one record per concept and day.
    """
    tables = sorted({window.table for window in windows})
    record_count = sum(map(database.size, tables))
    spans = union_all(
        records.get_event_spans(database, table).withColumn("table_no", F.lit(n))
        for n, table in enumerate(tables)
    )
    cohort_spans = prefilter_by_cohort(spans, index).select(
        "subject_id", "table_no", "concept_id", "day", "last_day"
    )
    daily_spans = (
        skew_join(cohort_spans, index, "subject_id")
        .where("day <= index_date")
        .transform(
            repartition_by_record_count, record_count, "subject_id", "concept_id", "day"
        )
        .groupBy(*index.columns, "table_no", "concept_id", "day")
        .agg(F.expr("max(last_day) AS last_day"))
    )
    ancestors = database.concept_ancestor.where("ancestor_concept_id != 0").selectExpr(
        "descendant_concept_id AS concept_id", "ancestor_concept_id AS code"
    )

    def merge_into_eras(
        df: DataFrame, concept_column: str, expected_rows: int
    ) -> DataFrame:
        repartitioned = repartition_by_record_count(
            df, expected_rows, "subject_id", concept_column
        )
        return merge_spans(
            repartitioned,
            [*index.columns, "table_no", concept_column],
            "day",
            "last_day",
            str(gap_days),
        )

    concept_eras = merge_into_eras(daily_spans, "concept_id", record_count)
    stack_args = ", ".join(
        f"{window.analysis_id}, {tables.index(window.table)}, index_date - {window.days_back}"
        for window in windows
    )
    return (
        merge_into_eras(
            skew_join(concept_eras, ancestors, "concept_id"),
            "code",
            int(record_count * _mean_ancestor_count(ancestors)),
        )
        .selectExpr(
            "*",
            f"stack({len(windows)}, {stack_args}) AS (analysis_id, window_table_no, window_start)",
        )
        .where("table_no = window_table_no AND last_day >= window_start")
        .groupBy(*index.columns, "table_no", "code", "analysis_id")
        .agg(
            F.expr("min(day) AS era_start"),
            F.expr(
                "int(sum(datediff(least(last_day, index_date), greatest(day, window_start)) + 1)) AS covered_days"
            ),
        )
        .withColumn("covariate_id", F.expr("1000 * code + analysis_id"))
        .select(
            *index.columns, "covariate_id", "analysis_id", "era_start", "covered_days"
        )
    )


def _mean_ancestor_count(ancestors: DataFrame) -> float:
    """Return the mean number of ancestors per concept, which approximates the fan-out of the ancestor join."""
    return ancestors.groupBy("concept_id").count().agg(F.avg("count")).first()[0] or 0.0
