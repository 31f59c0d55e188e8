"""Queries for treatment pathways, lines of therapy and the baseline characteristics of treatment initiators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelines.operators import (
    comorbidity,
    covariates,
    custom_covariates,
    lines,
    pathways,
    persistence,
)
from carelines.operators.custom_covariates import STUDY_BUILDERS, CovariateBuilder
from carelines.operators.definitions import DRUG_CLASS, TARGET, collect_cohort_ids
from carelines.operators.era_covariates import build_era_covariates
from carelines.operators.staging import run_concurrently, materialise
from carelines.plans import cohort_jobs, treatment_jobs
from carelines.plans.outputs import OutputStores
from carelines.plans.study import Cohorts, StoredCohorts, Treatments
from carelines.plans.treatment_jobs import CLASS_KEY
from carelines.protocol import DEFAULT_PROTOCOL, Protocol


def pathway_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Split each person's time on treatment into segments with a constant combination of drug classes."""
    return Treatments.at(spark, folder).segments


def pathway_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first three treatment steps per person and target cohort."""
    return Treatments.at(spark, folder).events


def pathway_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count the persons in each target cohort who received any treatment."""
    study = Treatments.at(spark, folder)
    return pathways.compute_pathway_stats(
        study.cohorts.targets, study.events, study.database.cohort_definition
    )


def run_pathway_analysis(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    target_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Build and publish pathways from the cohort tables in `output`, and return person counts per named pathway.

    If `output` has no cohort tables yet, the ones required for the analysis are written there first.
    """
    study = Cohorts.at(spark, folder)
    outputs = OutputStores.at(spark, output)
    if not (outputs.work.exists("cohort") and outputs.work.exists("prescription")):
        targets = study.targets
        required_ids = collect_cohort_ids(study.defined(TARGET, DRUG_CLASS))
        run_concurrently(
            spark,
            lambda: cohort_jobs.store_cohorts(
                outputs.work, targets, study.treatment_spans, only=required_ids
            ),
            lambda: cohort_jobs.store_prescriptions(outputs.work, study.prescriptions),
        )
    return treatment_jobs.run_pathway_analysis(
        StoredCohorts(study.database, outputs.work), outputs, target_ids
    )


def cleaned_pathways(spark: SparkSession, folder: str) -> DataFrame:
    """Count persons per pathway after collapsing overlaps during a treatment switch into single treatments."""
    return pathways.clean_pathways(Treatments.at(spark, folder).paths)


def top_pathways(
    spark: SparkSession, folder: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Return the ten most common cleaned pathways per target cohort, to show prescribing trends over the years."""
    study = Treatments.at(spark, folder)
    cleaned = pathways.clean_pathways(study.paths)
    return pathways.get_top_pathways(
        cleaned,
        study.database.cohort_definition,
        min_cell_count=protocol.min_cell_count,
    )


def subject_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per treated person in the main target cohort, with the first three steps as columns."""
    return Treatments.at(spark, folder).sequences


def therapy_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's lines of therapy with their drug class, dates and subsequent treatment."""
    return Treatments.at(spark, folder).lines


def line_prescriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the prescriptions within each line of therapy, most recent first."""
    study = Treatments.at(spark, folder)
    return lines.rank_line_prescriptions(study.lines, study.cohorts.prescriptions)


def treatment_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Return the supply end date and total doses for each line of therapy."""
    return Treatments.at(spark, folder).ends


def whole_treatment_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the total duration of treatment with the first drug class, including gaps."""
    study = Treatments.at(spark, folder)
    return persistence.whole_treatment_duration(
        lines.compute_total_treatment_durations(
            study.lines, study.cohorts.prescriptions
        )
    )


def one_year_adherence(
    spark: SparkSession, folder: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Count persons who remain on first-line therapy for about one year, by drug class and start month."""
    return persistence.one_year_adherence(
        Treatments.at(spark, folder).ends, protocol.end
    )


def switch_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the treatment gaps between consecutive lines of therapy."""
    study = Treatments.at(spark, folder)
    return persistence.switch_gaps(materialise(study.ends), study.cohorts.classes)


def fractures_after_stop(
    spark: SparkSession, folder: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute the timing of first vertebral fractures relative to first-line discontinuation, to detect a rebound."""
    study = Treatments.at(spark, folder)
    line_ends = materialise(study.ends)
    fractures = persistence.first_stop_fractures(study.database, line_ends)
    return persistence.fractures_after_stop(
        line_ends, fractures, study.cohorts.classes, protocol.end
    )


def run_line_analysis(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Publish all line-of-therapy results and return the duration and dose summary."""
    study = Treatments.at(spark, folder)
    outputs = OutputStores.at(spark, output)
    lines_df = outputs.work.write("therapy_lines", study.lines)
    return treatment_jobs.run_line_analysis(lines_df, study.cohorts, outputs, protocol)


def fracture_site_covariates(spark: SparkSession, folder: str) -> DataFrame:
    """Build each first-line initiator's fracture covariates by site, for the year and the month before treatment."""
    study = Treatments.at(spark, folder)
    return custom_covariates.fracture_site_covariates(
        study.starters, study.database
    ).drop("index_date")


def sustained_exposure_covariate(spark: SparkSession, folder: str) -> DataFrame:
    """Return first-line initiators whose steroid exposure before treatment spans at least 90 days."""
    study = Treatments.at(spark, folder)
    return custom_covariates.sustained_exposure_covariate(
        study.starters, study.database
    ).drop("index_date")


def custom_covariate_counts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    builders: Sequence[CovariateBuilder] = STUDY_BUILDERS,
) -> DataFrame:
    """Aggregate all custom covariates by first-line drug class and write one CSV result per class."""
    study = Treatments.at(spark, folder)
    counts = custom_covariates.custom_covariate_counts(
        study.starters, study.database, CLASS_KEY, builders
    )
    return OutputStores.at(spark, output).results.write(
        "custom_covariate_counts", counts, CLASS_KEY
    )


def prior_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each first-line initiator's specific fracture and kidney diagnoses in the year before treatment."""
    study = Treatments.at(spark, folder)
    return custom_covariates.prior_conditions(study.starters, study.database).drop(
        "index_date"
    )


def default_covariates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build sparse baseline covariates for each first-line initiator and store them for reuse."""
    study = Treatments.at(spark, folder)
    features = covariates.build_default_covariates(study.starters, study.database)
    stored_features = OutputStores.at(spark, output).work.write(
        "default_covariates", features
    )
    return stored_features.selectExpr(
        "*", f"{covariates.ANALYSIS_ID_EXPR} AS analysis_id"
    ).drop("index_date")


def era_covariates(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Find drug and condition group eras overlapping each first-line initiator's prior year, month and index date."""
    study = Treatments.at(spark, folder)
    features = build_era_covariates(study.starters, study.database)
    return (
        OutputStores.at(spark, output)
        .work.write("era_covariates", features)
        .drop("index_date")
    )


def binary_covariate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the prevalence of each baseline covariate by first-line drug class."""
    study = Treatments.at(spark, folder)
    features = covariates.build_default_covariates(study.starters, study.database)
    return covariates.summarize_binary_covariates(
        features, study.starters, CLASS_KEY, study.database.concept
    )


def continuous_covariate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the distributions of age and prior-year healthcare utilization by first-line drug class."""
    study = Treatments.at(spark, folder)
    features = covariates.build_continuous_covariates(study.starters, study.database)
    return covariates.summarize_continuous_covariates(features, CLASS_KEY)


def comorbidity_indices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Charlson, DCSI and CHA2DS2-VASc scores per first-line initiator from the configured concept sets."""
    return Treatments.at(spark, folder).comorbidity


def comorbidity_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Summarize the three comorbidity index distributions by first-line drug class, with one CSV result per class."""
    summary = comorbidity.summarize_comorbidity(
        comorbidity_indices(spark, folder), CLASS_KEY
    )
    return OutputStores.at(spark, output).results.write(
        "comorbidity_summary", summary, CLASS_KEY
    )
