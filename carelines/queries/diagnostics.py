"""Queries for scored populations from other studies: stratification, matching, balance, hazard ratios and survival."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from carelines.layout import SUBJECT_COUNT_COLUMNS
from carelines.operators import (
    balance,
    hazards,
    likelihood,
    matching,
    records,
    scores,
    sketches,
    survival,
)
from carelines.operators.cox import OutcomeModel
from carelines.plans import diagnostics_jobs
from carelines.plans.diagnostics_jobs import (
    OUTCOME_MODELS,
    STUDY_KEY,
    update_covariate_balance,
    update_survival_curves,
)
from carelines.plans.outputs import OutputStores
from carelines.plans.study import Cohorts
from carelines.protocol import DEFAULT_PROTOCOL, Protocol
from carelines.sources.database import Database
from carelines.sources.folders import intermediate_scope


def _load_scored_population(spark: SparkSession, folder: str) -> DataFrame:
    return Database.at(spark, folder).scored_population


def _load_stratified_population(spark: SparkSession, folder: str) -> DataFrame:
    return scores.stratify(_load_scored_population(spark, folder), STUDY_KEY)


def propensity_strata(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each row to a stratum using the propensity score quintiles of its study's target arm."""
    return _load_stratified_population(spark, folder).select(
        *STUDY_KEY, "row_id", "treatment", "stratum_id"
    )


def preference_trimming(spark: SparkSession, folder: str) -> DataFrame:
    """Filter to rows in equipoise (preference score from 0.3 to 0.7), where either treatment was likely."""
    trimmed = scores.trim_to_equipoise(
        _load_scored_population(spark, folder), STUDY_KEY
    )
    return trimmed.select(*STUDY_KEY, "row_id", "treatment", "preference_score")


def preference_density(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the preference score density per arm. The overlap indicates how comparable the arms are."""
    densities = scores.estimate_preference_density(
        _load_scored_population(spark, folder), STUDY_KEY
    )
    return OutputStores.at(spark, output).results.write("preference_density", densities)


def approx_score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate propensity score deciles per arm in a single pass."""
    return sketches.estimate_score_deciles(
        _load_scored_population(spark, folder), STUDY_KEY
    )


def propensity_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match target and comparator rows one-to-one on propensity score."""
    return matching.match_one_to_one(_load_scored_population(spark, folder), STUDY_KEY)


def variable_ratio_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match up to four comparators per target on propensity score, to use more of a large comparator arm."""
    return matching.match_variable_ratio(
        _load_scored_population(spark, folder), STUDY_KEY
    )


def covariate_balance(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Compute baseline covariate prevalence per arm and the between-arm difference, before and after stratification."""
    balance_df = update_covariate_balance(
        Database.at(spark, folder), OutputStores.at(spark, output).work
    )
    return balance_df.select(*STUDY_KEY, "covariate_id", *balance.BALANCE)


def published_balance(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Publish covariate balance with values rounded and small-cell means suppressed."""
    outputs = OutputStores.at(spark, output)
    balance_df = update_covariate_balance(Database.at(spark, folder), outputs.work)
    return outputs.results.write(
        "published_balance",
        balance.published_balance(balance_df, STUDY_KEY, protocol.min_cell_count),
    )


def balance_extremes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the minimum and maximum covariate imbalance per study, before and after stratification."""
    return balance.balance_extremes(covariate_balance(spark, folder, output), STUDY_KEY)


def balance_detail(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """List covariates by name with absolute imbalance before and after stratification, to find residual imbalance."""
    return balance.balance_detail(
        covariate_balance(spark, folder, output),
        STUDY_KEY,
        Database.at(spark, folder).concept,
    )


def baseline_table(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Build the baseline characteristics table for each study, in conventional "Table 1" order."""
    database = Database.at(spark, folder)
    balance_df = covariate_balance(spark, folder, output)
    return balance.baseline_table(
        balance_df, STUDY_KEY, database.concept_set, database.concept
    )


def stratified_hazard_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each study's hazard ratio, stratified by propensity score."""
    estimates = hazards.estimate_stratified_hazard_ratios(
        _load_stratified_population(spark, folder), STUDY_KEY
    )
    return estimates.drop(*SUBJECT_COUNT_COLUMNS)


def matched_hazard_ratios(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the one-to-one matched pairs and estimate each study's hazard ratio conditional on them."""
    pairs = OutputStores.at(spark, output).work.write(
        "matched_pairs", propensity_matching(spark, folder)
    )
    matched = matching.get_matched_rows(
        _load_scored_population(spark, folder), pairs, STUDY_KEY
    )
    return hazards.estimate_matched_hazard_ratios(matched, STUDY_KEY).drop("p")


def variable_ratio_hazard_ratios(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the variable-ratio matched sets and estimate each study's hazard ratio using all matched comparators."""
    with intermediate_scope(spark):
        matched_sets = OutputStores.at(spark, output).work.write(
            "matched_sets", variable_ratio_matching(spark, folder)
        )
    return hazards.estimate_conditional_hazard_ratios(
        matching.get_matched_rows(
            _load_scored_population(spark, folder), matched_sets, STUDY_KEY
        ),
        STUDY_KEY,
    )


def adjusted_hazard_ratios(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    models: Sequence[OutcomeModel] = OUTCOME_MODELS,
) -> DataFrame:
    """Estimate the treatment effect adjusted for age, gender and kidney disease, and fit its interactions jointly.

    The published table also includes each model's status, which explains any missing estimates.
    """
    with intermediate_scope(spark):
        estimates = diagnostics_jobs.estimate_adjusted_hazard_ratios(
            Cohorts.at(spark, folder), models
        )
        return (
            OutputStores.at(spark, output)
            .results.write("adjusted_hazard_ratios", estimates.hint("rebalance"))
            .drop("status")
        )


def profile_likelihood_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate stratified hazard ratios with profile likelihood intervals (one-sided if an arm has no outcomes)."""
    curves = likelihood.compute_likelihood_curves(
        _load_stratified_population(spark, folder), STUDY_KEY
    )
    return likelihood.compute_profile_intervals(curves, STUDY_KEY).drop(
        "informative_sites"
    )


def subgroup_interactions(
    spark: SparkSession, folder: str, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Estimate each study's treatment-by-subgroup interactions for women and for persons aged 75 or older."""
    stratified = _load_stratified_population(spark, folder)
    persons = records.persons(Database.at(spark, folder).person)
    return hazards.estimate_subgroup_interactions(
        stratified, persons, STUDY_KEY, min_cell_count=protocol.min_cell_count
    )


def kaplan_meier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute unadjusted Kaplan-Meier curves with 95% confidence intervals per study and arm."""
    return survival.kaplan_meier(
        _load_scored_population(spark, folder), STUDY_KEY
    ).drop("subjects")


def weighted_kaplan_meier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Kaplan-Meier curves with comparators weighted to match the target arm's stratum distribution."""
    return survival.weighted_kaplan_meier(
        _load_stratified_population(spark, folder), STUDY_KEY
    ).drop("subjects")


def matched_kaplan_meier(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Kaplan-Meier curves for variable-ratio matches, weighting comparators by their set's treatment odds."""
    matched_sets = variable_ratio_matching(spark, folder)
    return survival.matched_kaplan_meier(
        _load_scored_population(spark, folder), matched_sets, STUDY_KEY
    ).drop("subjects")


def published_survival_curves(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Publish compact weighted survival curves for all studies as one table, reusing curves stored in `output`."""
    outputs = OutputStores.at(spark, output)
    curves = update_survival_curves(
        _load_scored_population(spark, folder), outputs.work, protocol.min_cell_count
    )
    return outputs.results.write("survival_curves", curves)


def follow_up_distribution(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the distribution of follow-up time per study and arm."""
    distribution = survival.follow_up_distribution(
        scores.get_analysis_population(
            _load_scored_population(spark, folder), STUDY_KEY
        ),
        STUDY_KEY,
    )
    return OutputStores.at(spark, output).results.write(
        "follow_up_distribution", distribution
    )
