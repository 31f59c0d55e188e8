"""Propensity models: sparse logistic regressions that predict from covariates which of two drugs a new user gets.

The number of partitions per pair scales with its member count, and the fits for all pairs, folds and penalties
share the same passes over the data. Only covariate ids and coefficients, which are bounded by the vocabulary size,
are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelines.functions.statistics import preference_score
from carelines.layout import PAIR_KEY
from carelines.operators.covariates import with_covariate_names
from carelines.operators.joins import materialise_lookup
from carelines.operators.logistic import INTERCEPT, NO_FOLD, fit_models
from carelines.operators.staging import create_local_frame

PENALTY = 0.005
CANDIDATE_PENALTIES = (0.1, 0.02, 0.005, 0.001)
FOLDS = 5
MAX_ITERATIONS = 1000

_MODEL_SCHEMA = "target_id long, comparator_id long, fold int, penalty double, covariate_id long, coefficient double"


def build_member_features(members: DataFrame, covariates: DataFrame) -> DataFrame:
    """Return one row per member who is in exactly one arm, with sorted covariate_ids that include `INTERCEPT`."""
    member_key = (*PAIR_KEY, "subject_id", "treatment")
    intercepts = members.where("NOT in_both").selectExpr(
        *member_key, f"{INTERCEPT}L AS covariate_id"
    )
    return (
        covariates.unionByName(intercepts)
        .groupBy("subject_id", *PAIR_KEY, "treatment")
        .agg(F.expr("sort_array(collect_list(covariate_id)) AS covariate_ids"))
        .select(*member_key, "covariate_ids")
    )


def filter_features(features: DataFrame, selected_covariates: DataFrame) -> DataFrame:
    """Restrict each member's features to the `selected_covariates` of their pair, which must include `INTERCEPT`."""
    exploded = features.withColumn("covariate_id", F.explode("covariate_ids"))
    return (
        exploded.join(
            materialise_lookup(selected_covariates.select(*PAIR_KEY, "covariate_id")),
            [*PAIR_KEY, "covariate_id"],
        )
        .groupBy(*features.drop("covariate_ids").columns)
        .agg(F.expr("sort_array(collect_list(covariate_id)) AS covariate_ids"))
    )


def fit_propensity_models(
    features: DataFrame, penalty: float = PENALTY, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit a model for each pair that has both arms and return its intercept and non-zero coefficients.

    `features` is the materialised output of `build_member_features`. Each model minimises the mean log loss plus
    `penalty` times the L1 norm of its coefficients.
    """
    pair_sizes = features.groupBy(*PAIR_KEY).agg(
        F.expr("count(*) AS members"), F.expr("sum(treatment) AS treated")
    )
    single_fold_features = features.withColumn("fold", F.lit(0))
    models = _fit(
        single_fold_features,
        pair_sizes.where("treated NOT IN (0, members)"),
        [penalty],
        [NO_FOLD],
        max_iterations,
    )
    return models.drop("fold", "penalty")


def build_coefficient_table(models: DataFrame, concept: DataFrame) -> DataFrame:
    """Return the model coefficients with covariate names, ranked by absolute value within each pair."""
    magnitude_window = Window.partitionBy(*PAIR_KEY).orderBy(
        F.abs("coefficient").desc(), "covariate_id"
    )
    return with_covariate_names(models, concept).select(
        *PAIR_KEY,
        "covariate_id",
        F.expr(
            f"IF(covariate_id = {INTERCEPT}, '(Intercept)', covariate_name) AS covariate_name"
        ),
        "coefficient",
        F.row_number().over(magnitude_window).alias("magnitude_rank"),
    )


def predict_propensity_scores(features: DataFrame, models: DataFrame) -> DataFrame:
    """Compute propensity_score and preference_score for every member of a pair that has a model."""
    treated_shares = features.groupBy(*PAIR_KEY).agg(F.expr("avg(treatment) AS share"))
    return (
        _predict_log_odds(
            features, models.join(treated_shares, list(PAIR_KEY)), PAIR_KEY
        )
        .selectExpr(
            "*",
            "1 / (1 + exp(-greatest(-36D, least(36D, log_odds)))) AS propensity_score",
        )
        .withColumn("preference_score", preference_score("propensity_score", "share"))
        .select(
            *PAIR_KEY, "subject_id", "treatment", "propensity_score", "preference_score"
        )
    )


def cross_validate_penalties(
    features: DataFrame,
    penalties: Sequence[float] = CANDIDATE_PENALTIES,
    num_folds: int = FOLDS,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Compute the cross-validated log loss of each penalty and flag the best one per pair.

    Only pairs in which each arm appears in at least two folds are evaluated.
    """
    features_with_fold = features.selectExpr(
        "*", f"int(pmod(subject_id, {num_folds})) AS fold"
    )
    pair_sizes = (
        features_with_fold.groupBy(*PAIR_KEY, "fold", "treatment")
        .count()
        .groupBy(*PAIR_KEY)
        .agg(
            F.expr("sum(count) AS members"),
            F.expr("sum(count * treatment) AS treated"),
            F.expr("least(sum(treatment), sum(1 - treatment)) AS fewest_folds"),
        )
    )
    models = _fit(
        features_with_fold,
        pair_sizes.where("fewest_folds >= 2"),
        penalties,
        range(num_folds),
        max_iterations,
    )
    loss_window = Window.partitionBy(*PAIR_KEY).orderBy("log_loss", F.desc("penalty"))
    return (
        _predict_log_odds(features_with_fold, models, [*PAIR_KEY, "fold"])
        .selectExpr("*", "IF(treatment = 1, -log_odds, log_odds) AS against")
        .groupBy(*PAIR_KEY, "penalty")
        .agg(
            F.expr("count(*) AS members"),
            F.expr(
                "round(avg(greatest(against, 0) + log1p(exp(-abs(against)))), 10) AS log_loss"
            ),
        )
        .withColumn("chosen", F.row_number().over(loss_window) == 1)
    )


def _predict_log_odds(
    features: DataFrame, models: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each member's log odds under every model that matches on `keys`.

    Each model is collapsed to one row with a coefficient map, so members are scored without a shuffle. Terms are
    summed in covariate id order, so identical covariates give exactly equal scores.
    """
    by_model = models.groupBy(*models.drop("covariate_id", "coefficient").columns)
    coefficient_maps = by_model.agg(
        F.expr(
            "map_from_entries(collect_list(struct(covariate_id, round(coefficient, 10)))) AS terms"
        )
    )
    log_odds_sql = "aggregate(array_intersect(covariate_ids, map_keys(terms)), 0D, (total, id) -> total + terms[id])"
    return (
        features.join(materialise_lookup(coefficient_maps), list(keys))
        .withColumn("log_odds", F.expr(f"round({log_odds_sql}, 10)"))
        .drop("terms")
    )


def _fit(
    features: DataFrame,
    pair_sizes: DataFrame,
    penalties: Sequence[float],
    holdout_folds: Sequence[int],
    max_iterations: int,
) -> DataFrame:
    """Fit one model per pair in `pair_sizes`, penalty and held-out fold, and return the coefficients."""
    models = fit_models(
        features, sorted(pair_sizes.collect()), penalties, holdout_folds, max_iterations
    )
    coefficient_rows = [
        (*model.pair, model.fold, model.penalty, *term)
        for model in models
        for term in model.terms
    ]
    return create_local_frame(features.sparkSession, coefficient_rows, _MODEL_SCHEMA)
