"""Propensity model diagnostics: covariates highly correlated with treatment, and score separation between the arms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelines.functions.arms import sum_by_arm
from carelines.layout import PAIR_KEY
from carelines.operators.propensity import INTERCEPT
from carelines.operators.scores import EQUIPOISE_BOUNDS
from carelines.operators.staging import materialise

OK = "ok"
EMPTY_ARM = "empty_arm"
HIGH_CORRELATION = "high_correlation"

# Flag absolute correlations above 0.5; the tolerance stops floating-point error from flagging exactly 0.5.
HIGH_CORRELATION_CONDITION = "abs(correlation) > 0.500000001D"


def compute_treatment_correlations(features: DataFrame) -> DataFrame:
    """Compute per-arm counts and the correlation with treatment, per pair and covariate_id of `build_member_features`.

    Covariates are binary, so Pearson's correlation follows from four counts and the features can stay sparse. It is
    null if the covariate or the treatment is constant. The `INTERCEPT` row holds the member counts.
    """
    covariate_counts = (
        features.selectExpr(
            *PAIR_KEY, "treatment", "explode(covariate_ids) AS covariate_id"
        )
        .groupBy(*PAIR_KEY, "covariate_id")
        .agg(*sum_by_arm("1", "holders"))
    )
    h1 = F.col("target_holders")
    h0 = F.col("comparator_holders")
    n1, n0 = (
        F.max(arm_count).over(Window.partitionBy(*PAIR_KEY)).cast("double")
        for arm_count in (h1, h0)
    )
    denominator = F.sqrt(n1 * n0 * (h1 + h0) * (n1 + n0 - h1 - h0))
    return covariate_counts.withColumn(
        "correlation", F.try_divide(h1 * n0 - h0 * n1, denominator)
    )


def screen_correlations(correlations: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each pair's member, covariate and flagged-covariate counts, max_correlation and resulting `status`."""
    status = f"""CASE WHEN target_members = 0 OR comparator_members = 0 THEN '{EMPTY_ARM}'
                      WHEN suspects > 0 THEN '{HIGH_CORRELATION}' ELSE '{OK}' END AS status"""
    return (
        correlations.unionByName(pairs, allowMissingColumns=True)
        .groupBy(*PAIR_KEY)
        .agg(
            F.expr("zeroifnull(max(target_holders)) AS target_members"),
            F.expr("zeroifnull(max(comparator_holders)) AS comparator_members"),
            F.expr(f"count_if(covariate_id != {INTERCEPT}) AS covariates"),
            F.expr("max(abs(correlation)) AS max_correlation"),
            F.expr(f"count_if({HIGH_CORRELATION_CONDITION}) AS suspects"),
        )
        .selectExpr("*", status)
    )


def compute_separation_metrics(
    scores: DataFrame, keys: Sequence[str] = PAIR_KEY
) -> DataFrame:
    """Compute each group's exact `auc` of propensity_score (ties count half) and share of members in `equipoise`.

    To avoid sorting a whole group in one task, the distinct scores are range-partitioned. A target outranks the
    lower-scoring comparators in its own partition and all comparators in earlier partitions.
    """
    equipoise_count = F.count_if(
        F.col("preference_score").between(*EQUIPOISE_BOUNDS)
    ).alias("undecided")
    score_counts = materialise(
        scores.groupBy(*keys, "propensity_score")
        .agg(*sum_by_arm("1D", "size"), equipoise_count)
        .repartitionByRange(*keys, "propensity_score")
        .selectExpr(
            "*",
            "spark_partition_id() AS part",
            "target_size * comparator_size / 2 AS wins",
        )
    )

    def merge_counts(
        partial_counts: DataFrame, group_key: Sequence[str], order_by: str
    ) -> DataFrame:
        comparators_below = F.sum("comparator_size").over(
            Window.partitionBy(*group_key).orderBy(order_by)
        ) - F.col("comparator_size")
        return (
            partial_counts.withColumn(
                "wins", F.col("wins") + F.col("target_size") * comparators_below
            )
            .groupBy(*group_key)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("wins", "target_size", "comparator_size", "undecided")
                )
            )
        )

    return merge_counts(
        merge_counts(score_counts, [*keys, "part"], "propensity_score"), keys, "part"
    ).selectExpr(
        *keys,
        "try_divide(wins, target_size * comparator_size) AS auc",
        "undecided / (target_size + comparator_size) AS equipoise",
    )
