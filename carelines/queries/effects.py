"""Queries that compare new users of two drugs, from health records to calibrated effect estimates."""

from pyspark.sql import DataFrame, SparkSession

from carelines.analysis_plan import SENSITIVITY_PLAN, AnalysisPlan
from carelines.layout import (
    PAIR_KEY,
    POPULATION_KEY,
    QUESTION_KEY,
    SUBJECT_COUNT_COLUMNS,
)
from carelines.operators import (
    calibration,
    comparisons,
    hazards,
    populations,
    propensity,
)
from carelines.operators.staging import repartition_for_fan_out, materialise
from carelines.plans import effect_jobs, planned_jobs, protected_counts, whole_study
from carelines.plans.effect_jobs import EffectAnalyses
from carelines.plans.outputs import OutputStores
from carelines.plans.study import Cohorts, Comparisons
from carelines.protocol import DEFAULT_PROTOCOL, Protocol
from carelines.sources.database import Database
from carelines.sources.schemas import RECORD_TABLES, SETTINGS_TABLES, VOCABULARY_TABLES


def run_study(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    **stages: bool
) -> DataFrame:
    """Run the study end to end and return the row counts of its main result tables.

    Pass `cohorts=False`, `analyses=False` or `export=False` to skip that stage and reuse a previous run's output.
    Pass `by_person=True` to build the cohorts from records bucketed by person.
    """
    database = Database.checked(
        spark, folder, *RECORD_TABLES, *VOCABULARY_TABLES, *SETTINGS_TABLES
    )
    return whole_study.run_study(
        database, OutputStores.at(spark, output), protocol, **stages
    )


def comparison_outcomes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the named drug pairs and outcomes to estimate, and write settings errors to `settings_problems`."""
    database = Database.at(spark, folder)
    OutputStores.at(spark, output).results.write(
        "settings_problems", comparisons.find_settings_errors(database)
    )
    return comparisons.get_comparison_outcomes(
        database.comparison, database.cohort_definition
    )


def comparison_covariates(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sparse feature matrix used to train each drug pair's propensity model."""
    study = Comparisons.at(spark, folder)
    return comparisons.build_comparison_covariates(
        materialise(study.members), study.database
    )


def study_population(spark: SparkSession, folder: str) -> DataFrame:
    """Build the at-risk population, with follow-up time and outcomes, per drug pair, outcome and risk window."""
    study = Comparisons.at(spark, folder)
    return populations.build_study_population(
        repartition_for_fan_out(study.followed_members, "subject_id"), study.questions
    )


def attrition_table(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Publish the number of persons remaining in each arm after each population filter."""
    study = Comparisons.at(spark, folder)
    attrition = populations.build_attrition_table(
        study.followed_members, study.questions, protocol.min_cell_count
    )
    return OutputStores.at(spark, output).results.write("attrition_table", attrition)


def publish_protected_counts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Export pathway and attrition counts with small cells protected from differencing, and return them for review."""
    return protected_counts.publish_protected_counts(
        Cohorts.at(spark, folder), OutputStores.at(spark, output), protocol
    )


def arm_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute person counts, days at risk, outcome counts and incidence rates per population and arm."""
    return populations.compute_arm_incidence(
        Comparisons.at(spark, folder).exits, POPULATION_KEY
    )


def exposure_date_summary(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish treatment start date ranges per exposure and per comparison, and return the latter."""
    study = Cohorts.at(spark, folder)
    results_store = OutputStores.at(spark, output).results
    date_ranges = results_store.write(
        "exposure_summary", comparisons.get_exposure_date_ranges(study.new_users)
    )
    return results_store.write(
        "exposure_date_summary",
        comparisons.get_comparison_date_ranges(date_ranges, study.database.comparison),
    )


def propensity_model(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Fit and store each drug pair's propensity model, and publish its coefficients ranked by magnitude."""
    study = Cohorts.at(spark, folder)
    outputs = OutputStores.at(spark, output)
    coefficients = propensity.build_coefficient_table(
        EffectAnalyses(study, outputs.work, protocol).models, study.database.concept
    )
    return outputs.results.write("propensity_model", coefficients)


def propensity_scores(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Return each new user's probability of receiving the target drug, stored once per drug pair for all outcomes."""
    return EffectAnalyses(
        Cohorts.at(spark, folder), OutputStores.at(spark, output).work, protocol
    ).scores


def propensity_penalty_search(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cross-validate the propensity model's regularization penalty for each drug pair."""
    analyses = EffectAnalyses(
        Cohorts.at(spark, folder), OutputStores.at(spark, output).work
    )
    return propensity.cross_validate_penalties(analyses.features)


def propensity_diagnostics(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Check whether each drug pair's propensity model is usable, with and without its concept include/exclude lists."""
    return planned_jobs.propensity_diagnostics(
        Cohorts.at(spark, folder), OutputStores.at(spark, output), protocol
    )


def crude_hazard_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate unadjusted hazard ratios for all drug pairs, outcomes and controls."""
    estimates = hazards.estimate_hazard_ratios(
        Comparisons.at(spark, folder).exits, POPULATION_KEY
    )
    return estimates.drop(*SUBJECT_COUNT_COLUMNS)


def calibrated_outcome_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Compute p-values for the crude hazard ratios of the outcomes of interest, calibrated on negative controls."""
    study = Comparisons.at(spark, folder)
    crude_estimates = materialise(
        hazards.estimate_hazard_ratios(study.exits, POPULATION_KEY)
    )
    return (
        calibration.with_calibrated_p(
            crude_estimates,
            study.database.cohort_definition,
            [*PAIR_KEY, "analysis_id"],
        )
        .join(study.questions.where("of_interest"), list(QUESTION_KEY), "left_semi")
        .select(*POPULATION_KEY, "controls", "rr", "se_log_rr", "calibrated_p")
    )


def run_effect_analyses(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Estimate stratified and matched hazard ratios per drug pair and outcome, resuming from results in `output`."""
    return effect_jobs.run_effect_analyses(
        Cohorts.at(spark, folder), OutputStores.at(spark, output), protocol
    )


def run_subgroup_analyses(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Estimate subgroup interactions for older age and kidney disease, reusing populations stored in `output`."""
    return effect_jobs.run_subgroup_analyses(
        Cohorts.at(spark, folder), OutputStores.at(spark, output), protocol
    )


def run_planned_analyses(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    plan: AnalysisPlan = SENSITIVITY_PLAN,
) -> DataFrame:
    """Estimate calibrated hazard ratios for the analyses in `plan` (default: trimming and cross-validated scores)."""
    return planned_jobs.run_planned_analyses(
        Cohorts.at(spark, folder), OutputStores.at(spark, output), plan, protocol
    )
