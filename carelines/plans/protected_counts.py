"""Job that publishes counts and totals with complementary suppression, so small cells cannot be recovered."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.operators import definitions, suppression
from carelines.operators.populations import build_attrition_table
from carelines.operators.staging import run_concurrently
from carelines.plans.outputs import OutputStores, with_database_id, write_all
from carelines.plans.study import Cohorts, Comparisons, Treatments
from carelines.protocol import DEFAULT_PROTOCOL, Protocol

# Row and column dimensions of the pathway table, each mapped to the label used for its marginal totals.
TOTAL_LABELS = {"path": "all", "diagnosis_year": -1}


def count_paths_by_year(source: Cohorts) -> DataFrame:
    """Count `persons` in the main target cohort by `path` of drug combinations and `diagnosis_year`."""
    main_target_ids = definitions.collect_cohort_ids(
        source.defined(definitions.TARGET)
    )[:1]
    return (
        Treatments(source)
        .sequences.join(
            source.targets.where(F.col("cohort_id").isin(main_target_ids)), "subject_id"
        )
        .selectExpr(
            "concat_ws('-', combo_1, combo_2, combo_3) AS path",
            "year(cohort_start_date) AS diagnosis_year",
        )
        .groupBy(*TOTAL_LABELS)
        .agg(F.expr("count(*) AS persons"))
    )


def publish_protected_counts(
    source: Cohorts, outputs: OutputStores, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Export the pathway and attrition counts with suppressed cells left empty.

    Nothing is exported unless both tables pass validation. Returns the pathway table with its unsuppressed counts.
    """
    min_cell_count = protocol.min_cell_count
    comparisons = Comparisons(source)

    def build_pathway_counts() -> DataFrame:
        protected = suppression.protect_cross_table(
            count_paths_by_year(source), *TOTAL_LABELS, min_cell_count
        )
        stored = outputs.work.write("pathway_count_review", protected)
        suppression.validate_cross_table(stored, *TOTAL_LABELS, min_cell_count)
        return stored.fillna(TOTAL_LABELS)

    def build_attrition_counts() -> DataFrame:
        unsuppressed_counts = build_attrition_table(
            comparisons.followed_members, comparisons.questions, min_cell_count=0
        )
        return suppression.protect_attrition(unsuppressed_counts, min_cell_count)

    pathway_counts, attrition_counts = run_concurrently(
        source.database.spark, build_pathway_counts, build_attrition_counts
    )
    tables = {
        "protected_pathway_counts": pathway_counts.drop("persons"),
        "protected_attrition": attrition_counts,
    }
    write_all(
        outputs.export,
        {
            name: with_database_id(_sort_for_export(df), protocol.database_id)
            for name, df in tables.items()
        },
    )
    return pathway_counts


def _sort_for_export(df: DataFrame) -> DataFrame:
    """Sort by all columns so that row order does not reveal which suppressions are primary or complementary."""
    return df.orderBy(*df.columns)
