"""Aggregates that pivot the two treatment arms into `target_<name>` and `comparator_<name>` columns."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from carelines.layout import ARMS


def sum_by_arm(expr: str, name: str, window: WindowSpec | None = None) -> list[Column]:
    """Sum a SQL expression per arm, within a group or over `window`. An arm with no rows gets 0."""
    sums = {
        arm: F.expr(f"sum(IF(treatment = {treatment}, {expr}, 0))")
        for arm, treatment in ARMS.items()
    }
    return [
        (total.over(window) if window else total).alias(f"{arm}_{name}")
        for arm, total in sums.items()
    ]


def max_by_arm(expr: str, name: str) -> list[Column]:
    """Return the maximum of a SQL expression per arm within a group. An arm with no rows gets null."""
    return [
        F.expr(f"max(IF(treatment = {code}, {expr}, NULL)) AS {arm}_{name}")
        for arm, code in ARMS.items()
    ]
