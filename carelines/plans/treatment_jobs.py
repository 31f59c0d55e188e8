"""Jobs that mine treatment pathways from the stored cohorts and summarise lines of therapy."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.functions.text import format_summary_stats
from carelines.operators import comorbidity, covariates, lines, pathways, persistence
from carelines.operators.custom_covariates import (
    STUDY_BUILDERS,
    CovariateBuilder,
    custom_covariate_counts,
)
from carelines.operators.definitions import TARGET, collect_cohort_ids
from carelines.operators.staging import run_concurrently
from carelines.plans.outputs import OutputStores, write_all
from carelines.plans.study import Cohorts, StoredCohorts
from carelines.protocol import DEFAULT_PROTOCOL, Protocol
from carelines.sources.database import Database
from carelines.sources.store import CsvStore

CLASS_KEY = ["class_id"]


def run_pathway_analysis(
    source: StoredCohorts,
    outputs: OutputStores,
    target_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Store and publish pathways for all target cohorts, and lines of therapy for the main target cohort.

    If `target_ids` is given, only those targets' partitions are recomputed and overwritten. Returns the named paths
    of all stored targets.
    """
    work_store = outputs.work
    all_target_ids = collect_cohort_ids(source.defined(TARGET))
    selected_ids = all_target_ids if target_ids is None else list(target_ids)
    is_selected = F.col("cohort_id").isin(selected_ids)
    targets = source.targets.where(is_selected)

    def write_partitions(name: str, df: DataFrame) -> DataFrame:
        if target_ids is None:
            return work_store.write(name, df, ["target_id"])
        return work_store.replace(
            name, df, ["target_id"], [(target_id,) for target_id in selected_ids]
        )

    segments = pathways.build_pathway_segments(
        targets, source.treatment_spans, source.classes, source.pathway_records
    )
    events = write_partitions(
        "pathway_events", pathways.build_pathway_events(segments)
    ).where(F.col("target_id").isin(selected_ids))

    def publish_paths() -> DataFrame:
        paths = write_partitions(
            "pathway_paths", pathways.count_named_paths(events, source.classes)
        )
        cleaned_paths = pathways.clean_pathways(paths)
        write_all(
            outputs.results,
            {"run_pathway_analysis": paths, "cleaned_pathways": cleaned_paths},
        )
        return paths

    def write_stats() -> None:
        write_partitions(
            "pathway_stats",
            pathways.compute_pathway_stats(
                targets, events, source.defined(TARGET).where(is_selected)
            ),
        )

    def write_lines() -> None:
        main_target_events = events.where(F.col("target_id").isin(all_target_ids[:1]))
        sequences = work_store.write(
            "subject_sequences",
            pathways.sequences(main_target_events).drop("target_id"),
        )
        therapy_lines = work_store.write(
            "therapy_lines",
            lines.build_therapy_lines(
                sequences, source.treatment_spans, source.periods
            ),
        )
        work_store.write(
            "line_prescriptions",
            lines.rank_line_prescriptions(therapy_lines, source.prescriptions),
        )

    includes_main_target = set(all_target_ids[:1]) <= set(selected_ids)
    return run_concurrently(
        work_store.spark,
        publish_paths,
        write_stats,
        *([write_lines] if includes_main_target else [])
    )[0]


def run_line_analysis(
    therapy_lines: DataFrame,
    source: Cohorts,
    outputs: OutputStores,
    protocol: Protocol = DEFAULT_PROTOCOL,
    builders: Sequence[CovariateBuilder] = STUDY_BUILDERS,
) -> DataFrame:
    """Publish durations, adherence, switches, fractures and baseline covariates for `therapy_lines`.

    Comorbidity indices are included if the settings define code lists for them. Returns the duration summary.
    """
    work_store = outputs.work
    treatment_ends = work_store.write(
        "treatment_ends",
        lines.compute_treatment_ends(
            therapy_lines, source.prescriptions, source.classes
        ),
    )
    durations, *_ = run_concurrently(
        work_store.spark,
        lambda: _publish_persistence(
            therapy_lines, treatment_ends, source, outputs.results, protocol.end
        ),
        lambda: _publish_baseline(
            lines.get_first_line_starters(treatment_ends),
            source.database,
            outputs,
            builders,
        ),
        lambda: work_store.write(
            "first_line_cohort",
            lines.build_first_line_cohort(treatment_ends),
            ["cohort_id"],
        ),
    )
    return durations


def _publish_persistence(
    therapy_lines: DataFrame,
    treatment_ends: DataFrame,
    source: Cohorts,
    results_store: CsvStore,
    study_end: date,
) -> DataFrame:
    drug_classes = source.classes
    formatted_days = format_summary_stats("days")
    durations = persistence.duration_summary(treatment_ends, drug_classes, study_end)
    total_durations = persistence.whole_treatment_duration(
        lines.compute_total_treatment_durations(therapy_lines, source.prescriptions)
    )
    fractures = persistence.first_stop_fractures(source.database, treatment_ends)
    fracture_summary = persistence.fractures_after_stop(
        treatment_ends, fractures, drug_classes, study_end
    )
    tables = {
        "run_line_analysis": durations.withColumns(
            formatted_days | format_summary_stats("doses")
        ),
        "whole_treatment_duration": total_durations.withColumns(formatted_days),
        "one_year_adherence": persistence.one_year_adherence(treatment_ends, study_end),
        "switch_gaps": persistence.switch_gaps(
            treatment_ends, drug_classes
        ).withColumns(formatted_days),
        "fractures_after_stop": fracture_summary.withColumns(formatted_days),
    }
    return write_all(results_store, tables)["run_line_analysis"].select(
        *durations.columns
    )


def _publish_baseline(
    index_rows: DataFrame,
    database: Database,
    outputs: OutputStores,
    builders: Sequence[CovariateBuilder],
) -> None:
    def build_binary_summary() -> DataFrame:
        default_covariates = outputs.work.write(
            "default_covariates",
            covariates.build_default_covariates(index_rows, database),
        )
        return covariates.summarize_binary_covariates(
            default_covariates, index_rows, CLASS_KEY, database.concept
        )

    def build_continuous_summary() -> DataFrame:
        return covariates.summarize_continuous_covariates(
            covariates.build_continuous_covariates(index_rows, database), CLASS_KEY
        )

    def build_custom_counts() -> DataFrame:
        return custom_covariate_counts(index_rows, database, CLASS_KEY, builders)

    def publish_comorbidity() -> None:
        if database.has("comorbidity_item"):
            summary = comorbidity.summarize_comorbidity(
                comorbidity.compute_comorbidity_indices(index_rows, database), CLASS_KEY
            )
            outputs.results.write("comorbidity_summary", summary, CLASS_KEY)

    run_concurrently(
        database.spark,
        publish_comorbidity,
        lambda: outputs.results.write(
            "binary_covariate_summary", build_binary_summary(), CLASS_KEY
        ),
        lambda: outputs.results.write(
            "continuous_covariate_summary", build_continuous_summary(), CLASS_KEY
        ),
        lambda: outputs.results.write(
            "custom_covariate_counts", build_custom_counts(), CLASS_KEY
        ),
    )
