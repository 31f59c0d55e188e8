"""Queries for estimates submitted by other databases: calibration, export and report tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelines.layout import ESTIMATE_KEY, RESULT_KEY
from carelines.operators import calibration, growing_error, reports
from carelines.plans import export_jobs, network_jobs
from carelines.plans.outputs import OutputStores
from carelines.plans.study import Comparisons
from carelines.protocol import DEFAULT_PROTOCOL, Protocol
from carelines.sources.database import Database


def _load_main_effects(database: Database) -> DataFrame:
    return reports.get_main_effects(database.site_estimate)


def empirical_null(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each analysis's empirical null distribution to its negative controls to measure systematic bias."""
    database = Database.at(spark, folder)
    return calibration.empirical_null(
        _load_main_effects(database), database.cohort_definition
    )


def calibrated_p_values(spark: SparkSession, folder: str) -> DataFrame:
    """Compute p-values for all main and subgroup effects, calibrated against each analysis's empirical null."""
    database = Database.at(spark, folder)
    estimates = reports.deduplicate_estimates(database.site_estimate)
    calibrated = calibration.with_calibrated_p(estimates, database.cohort_definition)
    return calibrated.select(
        *ESTIMATE_KEY, "log_rr", "se_log_rr", "controls", "calibrated_p"
    )


def systematic_error_model(spark: SparkSession, folder: str) -> DataFrame:
    """Model each analysis's bias as a function of true effect size, using its negative and positive controls."""
    database = Database.at(spark, folder)
    return calibration.systematic_error_model(
        _load_main_effects(database), database.cohort_definition
    )


def calibrated_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate each hazard ratio and its confidence interval for the systematic error of its analysis."""
    database = Database.at(spark, folder)
    return calibration.with_calibrated_intervals(
        _load_main_effects(database), database.cohort_definition
    ).selectExpr(
        *RESULT_KEY,
        "calibrated_log_rr IS NOT NULL AS calibrated",
        *(
            f"calibrated_{column}"
            for column in ("log_rr", "se_log_rr", "rr", "ci95_lb", "ci95_ub")
        ),
    )


def control_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confidence interval coverage of the controls' true effects. Expect about 95% after calibration."""
    database = Database.at(spark, folder)
    calibrated = calibration.with_calibrated_intervals(
        _load_main_effects(database), database.cohort_definition
    )
    return calibration.control_coverage(calibrated, database.cohort_definition)


def left_out_calibration(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Calibrate intervals for error that increases with effect size, and publish leave-one-out control coverage."""
    database = Database.at(spark, folder)
    outputs = OutputStores.at(spark, output)
    calibrated = growing_error.calibrate_leave_one_out(
        _load_main_effects(database), database.cohort_definition
    )
    fit_columns = (
        "true_effect",
        "controls",
        *growing_error.ERROR_MODEL_PARAMETERS,
        *growing_error.CALIBRATED_Z_SCORES,
        "covered",
    )
    calibration_df = outputs.work.write(
        "left_out_calibration", calibrated.select(*RESULT_KEY, *fit_columns)
    )
    outputs.results.write(
        "left_out_coverage",
        growing_error.compute_leave_one_out_coverage(calibration_df),
    )
    return calibration_df


def control_results(spark: SparkSession, folder: str) -> DataFrame:
    """Return each control's raw and calibrated estimates with its true effect size, for a calibration plot."""
    database = Database.at(spark, folder)
    estimate_columns = (
        "log_rr",
        "se_log_rr",
        "calibrated_log_rr",
        "calibrated_se_log_rr",
    )
    return (
        calibration.with_calibrated_intervals(
            _load_main_effects(database), database.cohort_definition
        )
        .join(calibration.controls(database.cohort_definition), "outcome_id")
        .select(*RESULT_KEY, "outcome_name", "effect_size", *estimate_columns)
    )


def export_results(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Export calibrated estimates as shareable CSV tables with small cells suppressed, and return the main table."""
    database = Database.at(spark, folder)
    export_store = OutputStores.at(spark, output).export
    return export_jobs.export_results(
        database.site_estimate, database, export_store, protocol
    )


def run_network_report(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
    blinded: bool = False,
) -> DataFrame:
    """Export each database's estimates separately, merge the exports into one store and build the formatted report."""
    return network_jobs.run_network_report(
        Database.at(spark, folder), OutputStores.at(spark, output), protocol, blinded
    )


def pooled_hazard_ratios(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Pool all databases into one calibrated random-effects hazard ratio per research question, with heterogeneity."""
    database = Database.at(spark, folder)
    results_store = OutputStores.at(spark, output).results
    return network_jobs.pool_results(
        _load_main_effects(database), database.cohort_definition, results_store
    )


def share_including_one(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how many databases report a lower, similar or higher risk for each research question."""
    return reports.summarize_interval_directions(
        _load_main_effects(Database.at(spark, folder))
    )


def main_results_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build a human-readable results table for the outcomes of interest."""
    study = Comparisons.at(spark, folder)
    return reports.build_main_results_table(
        _load_main_effects(study.database), study.questions
    )


def power_table(
    spark: SparkSession, folder: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Compute person-years, incidence rates and the minimum detectable relative risk for each result."""
    return reports.build_power_table(
        _load_main_effects(Database.at(spark, folder)), protocol.min_cell_count
    )


def power_report(
    spark: SparkSession, folder: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Format the power table for display, marking values derived from suppressed counts with '<' or '>'."""
    return reports.build_power_report(
        _load_main_effects(Database.at(spark, folder)), protocol.min_cell_count
    )


def subgroup_table(
    spark: SparkSession, folder: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Build a table of subgroup effects with the on-treatment and intent-to-treat analyses side by side."""
    return reports.build_subgroup_table(
        Database.at(spark, folder).site_estimate, protocol.min_cell_count
    )


def blinded_result_search(
    spark: SparkSession,
    folder: str,
    blinded: bool = True,
    exposures: Sequence[int] = (),
    **filters,
) -> DataFrame:
    """List the results involving each exposure, hiding the estimates unless `blinded` is False.

    Only results that involve all of `exposures` are returned. `filters` are passed to `reports.filter_results`,
    for example `outcomes=[401], databases=["a"], joined_by="or"`.
    """
    study = Comparisons.at(spark, folder)
    results = reports.filter_results(
        reports.filter_by_exposures(_load_main_effects(study.database), exposures),
        **filters,
    )
    return reports.search_by_exposure(
        results, study.questions, study.database.cohort_definition, blinded
    )
