"""Pool estimates across databases with a random-effects meta-analysis (DerSimonian and Laird, 1986)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelines.layout import POPULATION_KEY
from carelines.operators.calibration import USABLE
from carelines.operators.hazards import with_inference_stats


def pool_estimates(
    results: DataFrame, keys: Sequence[str] = POPULATION_KEY
) -> DataFrame:
    """Return the `ESTIMATE_COLUMNS` per `keys` group, pooled over the `databases` that have a usable estimate.

    tau2 is the between-database variance of the true effects, and i2 the share of total variation that it explains.
    `results` has one row per database in each group, so group size is bounded and a single shuffle is enough.
    """

    def window_sum(expression: str) -> Column:
        return F.expr(f"sum({expression})").over(Window.partitionBy(*keys))

    weighted = (
        results.where(USABLE)
        .withColumn("w", F.pow("se_log_rr", -2))
        .withColumns(
            {
                "k": window_sum("1"),
                "w_total": window_sum("w"),
                "fixed": F.try_divide(window_sum("w * log_rr"), window_sum("w")),
            }
        )
        .withColumns(
            {
                "q": window_sum("w * pow(log_rr - fixed, 2)"),
                "c": window_sum("try_divide(w * (w_total - w), w_total)"),
            }
        )
        .withColumn("excess", F.expr("IF(k > 1, greatest(q - (k - 1), 0), 0)"))
        .withColumn("tau2", F.expr("IF(excess > 0, try_divide(excess, c), 0)"))
        .withColumn("weight", F.expr("pow(se_log_rr * se_log_rr + tau2, -1)"))
    )
    return with_inference_stats(
        weighted.groupBy(*keys).agg(
            F.expr("count(*) AS databases"),
            F.expr("max(tau2) AS tau2"),
            F.expr("max(IF(excess > 0, excess / q, 0)) AS i2"),
            F.expr("try_divide(sum(weight * log_rr), sum(weight)) AS log_rr"),
            F.expr("nullif(pow(sum(weight), -0.5), 0) AS se_log_rr"),
        )
    )
