"""Jobs that run propensity model diagnostics and execute an `AnalysisPlan`, continuing when a model fails to fit."""

import json
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from carelines.analysis_plan import (
    Analysis,
    AnalysisPlan,
    CrossValidation,
    Design,
    PropensityModel,
    Stratification,
)
from carelines.functions.privacy import suppress_small_cells
from carelines.layout import (
    ARM_TOTAL_COLUMNS,
    PAIR_KEY,
    PERSON_COUNT_COLUMNS,
    POPULATION_KEY,
    QUESTION_KEY,
)
from carelines.operators import (
    calibration,
    comparisons,
    hazards,
    matching,
    model_checks,
    populations,
    propensity,
)
from carelines.operators.covariates import with_covariate_names
from carelines.operators.definitions import NEGATIVE_CONTROL, collect_cohort_ids
from carelines.operators.joins import SORTED_ROWS_PER_RECORD
from carelines.operators.logistic import NotConverged
from carelines.operators.model_checks import OK
from carelines.operators.scores import stratify
from carelines.operators.staging import (
    run_concurrently,
    repartition_by_record_count,
    create_local_frame,
    materialise,
    union_all,
)
from carelines.plans.outputs import OutputStores, with_database_id, write_all
from carelines.plans.pair_work import (
    MEMBER,
    PairFilter,
    PairWork,
    named_after,
    stored_per_pair,
)
from carelines.plans.study import Cohorts
from carelines.protocol import DEFAULT_PROTOCOL, Protocol
from carelines.sources.store import ParquetStore, filter_partitions

# Failure statuses for pairs that passed screening: an arm falls in a single fold, or the fit hit the iteration limit.
TOO_FEW = "too_few"
NOT_CONVERGED = "not_converged"

_MODEL_SCHEMA = "target_id long, comparator_id long, status string, penalty double, covariate_id long, coefficient double"
_ESTIMATE_COLUMNS = ("log_rr", "se_log_rr", "rr", "ci95_lb", "ci95_ub", "p")


class AnalysisStepCache(PairWork):
    """Cache of intermediate analysis tables, each keyed only by the parameters it depends on.

    This lets analyses reuse features, models and scores, both within a plan and across plans.
    """

    def __init__(self, source: Cohorts, work_store: ParquetStore):
        super().__init__(source, work_store, "planned")

    @stored_per_pair
    def all_features(self, filter_pairs: PairFilter) -> DataFrame:
        members = filter_pairs(self.members)
        covariates = comparisons.build_comparison_covariates(
            members, self.study.database, use_lists=False
        )
        return propensity.build_member_features(members, covariates)

    @stored_per_pair
    def all_correlations(self, filter_pairs: PairFilter) -> DataFrame:
        return model_checks.compute_treatment_correlations(
            filter_pairs(self.all_features)
        )

    @stored_per_pair
    def listed_correlations(self, filter_pairs: PairFilter) -> DataFrame:
        return comparisons.filter_by_concept_lists(
            filter_pairs(self.all_correlations), self.study.database
        )

    @stored_per_pair
    def listed_features(self, filter_pairs: PairFilter) -> DataFrame:
        """Filter the cached features by each pair's concept lists, which only remove covariates and need no rescan."""
        return propensity.filter_features(
            filter_pairs(self.all_features), filter_pairs(self.listed_correlations)
        )

    def features(self, use_lists: bool) -> DataFrame:
        return self.listed_features if use_lists else self.all_features

    def correlations(self, use_lists: bool) -> DataFrame:
        return self.listed_correlations if use_lists else self.all_correlations

    def screen(self, use_lists: bool) -> DataFrame:
        pairs = create_local_frame(
            self.store.spark, self.pairs, "target_id long, comparator_id long"
        )
        return model_checks.screen_correlations(self.correlations(use_lists), pairs)

    def models(self, model: PropensityModel) -> DataFrame:
        """Return each pair's fit status and, if it is `OK`, the penalty and one row per coefficient."""

        def build(filter_pairs: PairFilter) -> DataFrame:
            spark = self.store.spark
            screened_pairs = filter_pairs(self.screen(model.use_lists)).collect()
            fits = run_concurrently(
                spark, *(partial(self._fit, model, pair) for pair in screened_pairs)
            )
            return create_local_frame(
                spark, [row for rows in fits for row in rows], _MODEL_SCHEMA
            )

        return self.stored(named_after("models", model), build)

    def scores(self, model: PropensityModel) -> DataFrame:
        def build(filter_pairs: PairFilter) -> DataFrame:
            coefficients = (
                filter_pairs(self.models(model))
                .where(F.col("status") == OK)
                .drop("status", "penalty")
            )
            return propensity.predict_propensity_scores(
                filter_pairs(self.features(model.use_lists)), coefficients
            )

        return self.stored(named_after("scores", model), build)

    def strata(self, design: Design, plan: AnalysisPlan) -> DataFrame:
        """Return the design's study population for each outcome, with each person's stratum or matched set."""

        def build(filter_pairs: PairFilter) -> DataFrame:
            trimmed_scores = filter_pairs(self.scores(design.model)).where(
                F.col("preference_score").between(*design.trim_to)
            )
            members = materialise(
                filter_pairs(self.followed_members).join(
                    trimmed_scores.hint("merge"), MEMBER
                )
            )
            questions = self.questions(plan)
            partitioned_members = populations.partition_by_risk_window(
                members, questions, [design.risk_window]
            )
            population = populations.build_study_population(
                partitioned_members, questions, ["propensity_score"]
            ).drop("analysis_id")
            if isinstance(design.adjustment, Stratification):
                return stratify(population, QUESTION_KEY, design.adjustment.count)
            candidates = population.withColumn("row_id", F.col("subject_id"))
            matched_sets = matching.match_variable_ratio(
                candidates, QUESTION_KEY, **asdict(design.adjustment), with_rows=True
            )
            return matching.get_matched_rows(
                candidates, matched_sets, QUESTION_KEY
            ).drop("row_id")

        return self.stored(
            named_after("strata", design, _get_sorted_controls(plan)), build
        )

    def estimates(self, design: Design, plan: AnalysisPlan) -> DataFrame:
        """Return the status, penalty, counts and estimates per pair and outcome; counts are zero if an arm is empty."""

        def build(filter_pairs: PairFilter) -> DataFrame:
            population = filter_pairs(self.strata(design, plan))
            if not isinstance(design.adjustment, Stratification):
                # Matched sets are too small for partial aggregation to reduce the shuffle size.
                population = repartition_by_record_count(
                    population,
                    population.count() // SORTED_ROWS_PER_RECORD,
                    "stratum_id",
                    *QUESTION_KEY,
                )
            hazard_ratios = hazards.estimate_conditional_hazard_ratios(
                population, QUESTION_KEY
            )
            return (
                filter_pairs(self.questions(plan))
                .join(
                    self.models(design.model)
                    .select(*PAIR_KEY, "status", "penalty")
                    .distinct(),
                    list(PAIR_KEY),
                )
                .join(
                    hazard_ratios.where(
                        "target_subjects > 0 AND comparator_subjects > 0"
                    ),
                    list(QUESTION_KEY),
                    "left",
                )
                .fillna(0, ARM_TOTAL_COLUMNS)
            )

        return self.stored(
            named_after("estimates", design, _get_sorted_controls(plan)), build
        )

    def questions(self, plan: AnalysisPlan) -> DataFrame:
        """Return each pair's outcomes of interest and controls; `as_control` flags those the plan allows as controls."""
        as_control = F.lit(True)
        for (target_id, comparator_id), control_ids in _get_sorted_controls(plan):
            is_pair = (F.col("target_id") == target_id) & (
                F.col("comparator_id") == comparator_id
            )
            as_control &= ~is_pair | F.col("outcome_id").isin(control_ids)
        flagged = self.study.questions.withColumn("as_control", as_control)
        return flagged.where("of_interest OR as_control").select(
            *QUESTION_KEY, "as_control"
        )

    def _fit(self, model: PropensityModel, screened_pair: Row) -> list[tuple]:
        pair, penalty = (
            screened_pair.target_id,
            screened_pair.comparator_id,
        ), model.penalty

        def build_failure_rows(status: str) -> list[tuple]:
            return [(*pair, status, None, None, None)]

        if screened_pair.status != OK:
            return build_failure_rows(screened_pair.status)
        features = filter_partitions(self.features(model.use_lists), PAIR_KEY, [pair])
        try:
            if isinstance(penalty, CrossValidation):
                cv_results = propensity.cross_validate_penalties(
                    features, penalty.penalties, penalty.folds, model.max_iterations
                )
                if (best := cv_results.where("chosen").first()) is None:
                    return build_failure_rows(TOO_FEW)
                penalty = best.penalty
            terms = propensity.fit_propensity_models(
                features, penalty, model.max_iterations
            ).collect()
        except NotConverged:
            return build_failure_rows(NOT_CONVERGED)
        return [
            (*pair, OK, penalty, term.covariate_id, term.coefficient) for term in terms
        ]


def propensity_diagnostics(
    source: Cohorts, outputs: OutputStores, protocol: Protocol = DEFAULT_PROTOCOL
) -> DataFrame:
    """Write and return each pair's screening status and separation metrics, with and without its concept lists.

    Covariates that are highly correlated with treatment are written to `suspect_covariates`.
    """
    cache = AnalysisStepCache(source, outputs.work)

    def compute_diagnostics(use_lists: bool) -> tuple[DataFrame, DataFrame]:
        separation = model_checks.compute_separation_metrics(
            cache.scores(PropensityModel(use_lists, protocol.penalty))
        )
        high_correlations = cache.correlations(use_lists).where(
            model_checks.HIGH_CORRELATION_CONDITION
        )
        tables = (
            cache.screen(use_lists).join(separation, list(PAIR_KEY), "left"),
            with_covariate_names(
                high_correlations.select(*PAIR_KEY, "covariate_id", "correlation"),
                source.database.concept,
            ),
        )
        use_lists_col = F.lit(use_lists).alias("use_lists")
        return tuple(
            table.select(*PAIR_KEY, use_lists_col, *table.drop(*PAIR_KEY).columns)
            for table in tables
        )

    diagnostics = run_concurrently(
        outputs.work.spark,
        partial(compute_diagnostics, True),
        partial(compute_diagnostics, False),
    )
    tables = dict(
        zip(
            ("propensity_diagnostics", "suspect_covariates"),
            map(union_all, zip(*diagnostics)),
        )
    )
    return write_all(outputs.results, tables)["propensity_diagnostics"]


def run_planned_analyses(
    source: Cohorts,
    outputs: OutputStores,
    plan: AnalysisPlan,
    protocol: Protocol = DEFAULT_PROTOCOL,
) -> DataFrame:
    """Run a plan's analyses concurrently and return their calibrated results with unsuppressed counts.

    The results are exported with small cell counts suppressed, together with the definition of each analysis.
    """
    spark = outputs.work.spark
    definitions = source.database.cohort_definition
    if unknown_ids := set().union(*plan.controls.values()) - set(
        collect_cohort_ids(source.defined(NEGATIVE_CONTROL))
    ):
        raise ValueError(
            f"the settings define no negative controls {sorted(unknown_ids)}"
        )
    cache = AnalysisStepCache(source, outputs.work)

    def run_analysis(analysis: Analysis) -> DataFrame:
        return cache.estimates(analysis.design, plan).withColumn(
            "analysis_id", F.lit(analysis.analysis_id)
        )

    run_concurrently(spark, lambda: cache.members, lambda: cache.study.questions)
    _, *estimates = run_concurrently(
        spark,
        lambda: cache.followed_members,
        *(partial(run_analysis, a) for a in plan.analyses),
    )
    calibrated = calibration.with_calibrated_p(
        union_all(estimates), definitions, [*PAIR_KEY, "analysis_id"], "as_control"
    )
    columns = (
        *POPULATION_KEY,
        "status",
        "penalty",
        *ARM_TOTAL_COLUMNS,
        *_ESTIMATE_COLUMNS,
        "calibrated_p",
    )
    results = outputs.work.write("planned_result", calibrated.select(*columns))
    analysis_rows = [
        (a.analysis_id, a.description, _serialize_design(a.design))
        for a in plan.analyses
    ]
    export_tables = {
        "planned_result": with_database_id(
            suppress_small_cells(
                results, PERSON_COUNT_COLUMNS, protocol.min_cell_count
            ),
            protocol.database_id,
        ),
        "planned_analysis": create_local_frame(
            spark,
            analysis_rows,
            "analysis_id int, description string, definition string",
        ),
    }
    write_all(outputs.export, export_tables)
    return results


def _get_sorted_controls(plan: AnalysisPlan) -> list[tuple[tuple[int, int], list[int]]]:
    return sorted(
        (pair, sorted(set(control_ids))) for pair, control_ids in plan.controls.items()
    )


def _serialize_design(design: Design) -> str:
    adjustment = {type(design.adjustment).__name__.lower(): asdict(design.adjustment)}
    return json.dumps(asdict(design) | {"adjustment": adjustment})
