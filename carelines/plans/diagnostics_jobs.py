"""Diagnostics for scored populations supplied by external tools, stored in one partition per study."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.functions.privacy import MIN_CELL_COUNT
from carelines.operators import survival
from carelines.operators.balance import balance_from_records
from carelines.operators.cox import OutcomeModel, fit_outcome_models
from carelines.operators.hazards import SUBGROUPS
from carelines.operators.joins import skew_join
from carelines.operators.scores import stratify, with_strata
from carelines.operators.staging import materialise
from carelines.plans.study import Cohorts
from carelines.sources.database import Database
from carelines.sources.fingerprints import compute_group_fingerprints
from carelines.sources.schemas import RECORD_TABLES, VOCABULARY_TABLES
from carelines.sources.store import ParquetStore, filter_partitions

STUDY_KEY = ["study_id"]

# Covariates available as outcome model terms in addition to treatment. Age is in decades.
BASELINE_COVARIATES = {
    "age": "(year(cohort_start_date) - year_of_birth) / 10",
    "kidney": "kidney IS NOT NULL",
    **SUBGROUPS,
}

_ADJUSTED_MODEL_TERMS = ("treatment", "age", "female", "kidney")
OUTCOME_MODELS = (
    OutcomeModel("adjusted", _ADJUSTED_MODEL_TERMS),
    OutcomeModel(
        "joint",
        (
            *_ADJUSTED_MODEL_TERMS,
            "age_75_plus",
            "treatment:female",
            "treatment:kidney",
            "treatment:age_75_plus",
        ),
    ),
)


def _build_incrementally(
    work_store: ParquetStore,
    table: str,
    population: DataFrame,
    build_fn: Callable[[DataFrame], DataFrame],
    upstream_fingerprint: str = "",
) -> DataFrame:
    """Run `build_fn` for studies missing from `table`, and return the stored rows for all studies in `population`.

    A stored study is rebuilt if its input rows or the `upstream_fingerprint` of any other inputs have changed.
    """
    fingerprints = compute_group_fingerprints(population, STUDY_KEY)
    studies = sorted(fingerprints)
    stored_df = work_store.complete(
        table,
        lambda missing_studies: build_fn(
            filter_partitions(population, STUDY_KEY, missing_studies)
        ),
        STUDY_KEY,
        studies,
        version=lambda study: f"{fingerprints[study]}:{upstream_fingerprint}",
    )
    return filter_partitions(stored_df, STUDY_KEY, studies)


def update_covariate_balance(database: Database, work_store: ParquetStore) -> DataFrame:
    """Update and return covariate balance for every study, skipping stored studies whose inputs are unchanged."""

    def build_balance(population: DataFrame) -> DataFrame:
        return balance_from_records(
            with_strata(population, STUDY_KEY), STUDY_KEY, database
        )

    source_fingerprint = database.fingerprint(*RECORD_TABLES, *VOCABULARY_TABLES)
    return _build_incrementally(
        work_store,
        "study_balance",
        database.scored_population,
        build_balance,
        source_fingerprint,
    )


def update_survival_curves(
    population: DataFrame,
    work_store: ParquetStore,
    min_cell_count: int = MIN_CELL_COUNT,
) -> DataFrame:
    """Update and return publishable survival curves for every study.

    Studies already stored with the same input rows and `min_cell_count` are skipped.
    """

    def build_curves(pending_population: DataFrame) -> DataFrame:
        curves = survival.weighted_kaplan_meier(
            stratify(pending_population, STUDY_KEY), STUDY_KEY
        )
        return survival.published_survival_curves(curves, STUDY_KEY, min_cell_count)

    return _build_incrementally(
        work_store, f"study_curves_min_{min_cell_count}", population, build_curves
    )


def with_baseline_covariates(population: DataFrame, source: Cohorts) -> DataFrame:
    """Add the `BASELINE_COVARIATES` as of cohort_start_date, dropping rows whose subject has no person record."""
    join_key = F.struct("subject_id", "cohort_start_date").alias("start")
    index_dates = materialise(
        population.selectExpr(
            "subject_id", "cohort_start_date AS index_date"
        ).distinct()
    )
    covariates = materialise(
        index_dates.join(source.persons, "subject_id")
        .join(source.with_kidney_disease(index_dates), index_dates.columns, "left")
        .withColumnRenamed("index_date", "cohort_start_date")
        .select(
            join_key,
            *(
                F.expr(expression).alias(name)
                for name, expression in BASELINE_COVARIATES.items()
            ),
        )
    )
    return skew_join(population.select("*", join_key), covariates, "start").drop(
        "start"
    )


def estimate_adjusted_hazard_ratios(
    source: Cohorts, models: Sequence[OutcomeModel] = OUTCOME_MODELS
) -> DataFrame:
    """Fit each model per study, stratified by propensity score, and return every term's estimate and the fit status."""
    return fit_outcome_models(
        with_baseline_covariates(
            stratify(source.database.scored_population, STUDY_KEY), source
        ),
        STUDY_KEY,
        models,
    )
