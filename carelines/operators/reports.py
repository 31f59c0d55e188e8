"""Report tables built from the effect estimates submitted by multiple databases."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelines.functions.privacy import (
    MIN_CELL_COUNT,
    suppress_small_cells,
    is_small_cell,
)
from carelines.functions.text import (
    format_count,
    format_estimate,
    format_estimate_with_ci,
    lower_first,
    format_subgroup_ratio,
)
from carelines.layout import (
    ARMS,
    ESTIMATE_KEY,
    ESTIMATE_COLUMNS,
    INTENT_TO_TREAT,
    ON_TREATMENT,
    PERSON_COUNT_COLUMNS,
    POPULATION_KEY,
    QUESTION_KEY,
    RESULT_KEY,
    SUBJECT_COUNT_COLUMNS,
)
from carelines.operators.definitions import NEW_USER, filter_by_kind
from carelines.operators.populations import DAYS_PER_YEAR

# Sum of the standard normal quantiles for 80% power and a two-sided 5% significance level.
_POWER_Z = 2.8015852

_REPORT_LABEL_COLUMNS = (
    "database_name",
    "database_description",
    "outcome_name",
    "analysis_description",
)


def _effect_direction(prefix: str = "") -> Column:
    lower = f"{prefix}ci95_lb"
    upper = f"{prefix}ci95_ub"
    return F.expr(
        f"""CASE WHEN nanvl({lower}, NULL) IS NULL OR nanvl({upper}, NULL) IS NULL THEN NULL
                 WHEN {upper} < 1 THEN 'lower' WHEN {lower} > 1 THEN 'higher' ELSE 'similar' END AS {prefix}direction"""
    )


def deduplicate_estimates(site_estimate: DataFrame) -> DataFrame:
    """Deduplicate estimates on `ESTIMATE_KEY`. Rows with the same key are identical, so only the key is compared."""
    return site_estimate.dropDuplicates(list(ESTIMATE_KEY))


def get_main_effects(site_estimate: DataFrame) -> DataFrame:
    """Return the deduplicated whole-population estimates, excluding subgroups."""
    return deduplicate_estimates(site_estimate.where("subgroup IS NULL")).drop(
        "subgroup"
    )


def summarize_interval_directions(results: DataFrame) -> DataFrame:
    """Count the confidence intervals that are below 1, above 1 or include 1, across all databases."""
    return (
        results.select("*", _effect_direction())
        .groupBy(*POPULATION_KEY)
        .agg(
            F.expr("count(*) AS results"),
            F.expr("count(direction) AS estimates"),
            *(
                F.expr(f"count_if(direction = '{direction}') AS {direction}_risk")
                for direction in ("lower", "higher", "similar")
            ),
        )
        .selectExpr("*", "try_divide(similar_risk, estimates) AS share_similar")
    )


def build_main_results_table(results: DataFrame, questions: DataFrame) -> DataFrame:
    """Return the results for outcomes of interest with a title, formatted hazard ratio and effect direction."""
    target, comparator = (lower_first(f"{arm}_name") for arm in ARMS)
    title = F.concat(
        "outcome_name",
        F.lit(" risk in new-users of "),
        target,
        F.lit(" versus "),
        comparator,
    )
    return results.join(questions.where("of_interest"), list(QUESTION_KEY)).select(
        *RESULT_KEY,
        F.concat(title, F.lit(" in the "), "database_id", F.lit(" database")).alias(
            "title"
        ),
        *_format_estimate_columns(),
        _effect_direction(),
    )


def _format_estimate_columns(prefix: str = "") -> tuple[Column, Column]:
    return format_estimate_with_ci(prefix).alias(
        f"{prefix}hazard_ratio"
    ), format_estimate(f"{prefix}p").alias(f"{prefix}p_text")


def build_network_report(named_results: DataFrame) -> DataFrame:
    """Format exported main effects for display: labels, raw and calibrated ratios, p-values and effect direction."""
    return named_results.select(
        *RESULT_KEY,
        *_REPORT_LABEL_COLUMNS,
        *PERSON_COUNT_COLUMNS,
        *(f"calibrated_{name}" for name in ("rr", "ci95_lb", "ci95_ub", "p")),
        *_format_estimate_columns(),
        *_format_estimate_columns("calibrated_"),
        _effect_direction("calibrated_"),
    )


def build_subgroup_report(named_interactions: DataFrame) -> DataFrame:
    """Format exported subgroup effects for display: labels, the ratio of ratios, and raw and calibrated p-values."""
    return named_interactions.select(
        *ESTIMATE_KEY,
        *_REPORT_LABEL_COLUMNS,
        *SUBJECT_COUNT_COLUMNS,
        format_subgroup_ratio().alias("ratio_text"),
        *(
            format_estimate(name).alias(f"{name}_text")
            for name in ("p", "calibrated_p")
        ),
    )


def build_power_table(
    results: DataFrame,
    min_cell_count: int = MIN_CELL_COUNT,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Compute person-years, incidence per 1000 person-years and the minimum detectable relative risk (mdrr).

    Small cells are replaced by their upper bound, `min_cell_count`. `extra_columns` are passed through.
    """
    small_cell_flags = {
        column: is_small_cell(column, min_cell_count) for column in PERSON_COUNT_COLUMNS
    }
    information_sql = (
        "(target_outcomes + comparator_outcomes) * target_share * comparator_share"
    )
    return (
        results.withColumn("has_hidden", reduce(or_, small_cell_flags.values()))
        .withColumns(
            {
                column: F.when(is_small, min_cell_count).otherwise(F.col(column))
                for column, is_small in small_cell_flags.items()
            }
        )
        .selectExpr(
            "*",
            *(f"{arm}_days / {DAYS_PER_YEAR}D AS {arm}_years" for arm in ARMS),
            *(
                f"try_divide({arm}_subjects, target_subjects + comparator_subjects) AS {arm}_share"
                for arm in ARMS
            ),
        )
        .selectExpr(
            *RESULT_KEY,
            "has_hidden",
            *(f"{arm}_years" for arm in ARMS),
            *(
                f"try_divide(1000D * {arm}_outcomes, {arm}_years) AS {arm}_rate"
                for arm in ARMS
            ),
            f"exp(try_divide({_POWER_Z}D, sqrt({information_sql}))) AS mdrr",
            *extra_columns,
        )
    )


def build_power_report(
    results: DataFrame, min_cell_count: int = MIN_CELL_COUNT
) -> DataFrame:
    """Format the counts and `build_power_table` output for display.

    Values derived from a suppressed outcome count are marked as bounds with '<' or '>'.
    """
    formatted_counts = {
        f"{column}_text": format_count(column, min_cell_count)
        for column in PERSON_COUNT_COLUMNS
    }
    power_table = build_power_table(
        results.withColumns(formatted_counts), min_cell_count, list(formatted_counts)
    )
    is_suppressed_sql = {arm: f"startswith({arm}_outcomes_text, '<')" for arm in ARMS}
    return power_table.withColumn("mdrr", format_estimate("mdrr")).selectExpr(
        *RESULT_KEY,
        *(f"{column}_text AS {column}" for column in PERSON_COUNT_COLUMNS),
        *(f"format_number({arm}_years, 0) AS {arm}_years" for arm in ARMS),
        *(
            f"IF({is_suppressed_sql[arm]}, '<', '') || format_number({arm}_rate, 2) AS {arm}_rate"
            for arm in ARMS
        ),
        f"IF(mdrr != 'NA' AND ({' OR '.join(is_suppressed_sql.values())}), '>', '') || mdrr AS mdrr",
    )


def build_subgroup_table(
    site_estimate: DataFrame, min_cell_count: int = MIN_CELL_COUNT
) -> DataFrame:
    """Pivot subgroup effects into on-treatment and intent-to-treat columns.

    If a database reported both analyses for a question, only the subgroups present in both are kept.
    """
    analysis_ids = {"on_treatment": ON_TREATMENT, "intent": INTENT_TO_TREAT}
    effect_exprs = {
        f"{label}_{name}": f"max(IF(analysis_id = {analysis_id}, {column}, NULL))"
        for label, analysis_id in analysis_ids.items()
        for name, column in (("rrr", "rr"), ("p", "p"))
    }
    site_question_key = ("database_id", *QUESTION_KEY)
    return (
        site_estimate.where(
            f"subgroup IS NOT NULL AND analysis_id IN ({ON_TREATMENT}, {INTENT_TO_TREAT})"
        )
        .groupBy(*site_question_key, "subgroup")
        .agg(
            F.expr("bit_or(shiftleft(1, analysis_id)) AS analyses"),
            *(
                F.expr(f"min_by({column}, analysis_id) AS {column}")
                for column in SUBJECT_COUNT_COLUMNS
            ),
            *(
                F.expr(f"{effect_expr} AS {name}")
                for name, effect_expr in effect_exprs.items()
            ),
        )
        .withColumn(
            "answered_with",
            F.bit_or("analyses").over(Window.partitionBy(*site_question_key)),
        )
        .where("analyses = answered_with")
        .withColumns(
            {
                column: format_count(column, min_cell_count)
                for column in SUBJECT_COUNT_COLUMNS
            }
        )
        .selectExpr(
            *site_question_key,
            "subgroup",
            "replace(subgroup, 'Subgroup: ') AS label",
            *SUBJECT_COUNT_COLUMNS,
            *effect_exprs,
        )
    )


def filter_results(
    results: DataFrame,
    *,
    targets: Sequence[int] = (),
    comparators: Sequence[int] = (),
    outcomes: Sequence[int] = (),
    databases: Sequence[str] = (),
    analyses: Sequence[int] = (),
    joined_by: Literal["and", "or"] = "and",
) -> DataFrame:
    """Return the results that match all or any of the id lists, depending on `joined_by`. Empty lists are ignored."""
    if joined_by not in ("and", "or"):
        raise ValueError(f"lists are joined by 'and' or by 'or', not by {joined_by!r}")
    filters = zip(RESULT_KEY, (databases, targets, comparators, outcomes, analyses))
    predicates = [
        F.col(column).isin(list(values)) for column, values in filters if values
    ]
    return (
        results.where(reduce(and_ if joined_by == "and" else or_, predicates))
        if predicates
        else results
    )


def filter_by_exposures(results: DataFrame, exposure_ids: Sequence[int]) -> DataFrame:
    """Return the results in which each of `exposure_ids` is either the target or the comparator."""
    for exposure_id in exposure_ids:
        results = results.where(
            (F.col("target_id") == exposure_id)
            | (F.col("comparator_id") == exposure_id)
        )
    return results


def blind_estimates(results: DataFrame) -> DataFrame:
    """Set all raw and calibrated effect estimates to null, so that diagnostics can be reviewed blinded."""
    estimate_columns = [
        name
        for name in results.columns
        if name.removeprefix("calibrated_") in ESTIMATE_COLUMNS
    ]
    return results.withColumns(dict.fromkeys(estimate_columns, F.expr("double(NULL)")))


def search_by_exposure(
    results: DataFrame,
    questions: DataFrame,
    definitions: DataFrame,
    blinded: bool = True,
    min_cell_count: int = MIN_CELL_COUNT,
) -> DataFrame:
    """For each new-user cohort, return the on-treatment results of interest in which it is target or comparator."""
    exposure_results = (
        results.where(f"analysis_id = {ON_TREATMENT}")
        .join(questions.where("of_interest"), list(QUESTION_KEY), "left_semi")
        .selectExpr(
            "*",
            "explode(array_distinct(array(target_id, comparator_id))) AS exposure_id",
        )
        .join(
            filter_by_kind(definitions, NEW_USER).selectExpr(
                "cohort_id AS exposure_id"
            ),
            "exposure_id",
        )
        .selectExpr(
            "exposure_id",
            "database_id",
            *QUESTION_KEY,
            "IF(exposure_id = target_id, 'target', 'comparator') AS arm",
            *SUBJECT_COUNT_COLUMNS,
            *ESTIMATE_COLUMNS,
        )
    )
    return suppress_small_cells(
        blind_estimates(exposure_results) if blinded else exposure_results,
        SUBJECT_COUNT_COLUMNS,
        min_cell_count,
    )


def build_censoring_report(
    published: DataFrame, keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Return the number and share of suppressed values per group and count column."""
    return (
        published.groupBy(*keys)
        .agg(
            F.expr("count(*) AS row_count"),
            *(F.expr(f"count_if({name} < 0) AS {name}") for name in count_columns),
        )
        .unpivot([*keys, "row_count"], list(count_columns), "column_name", "censored")
        .selectExpr(*keys, "column_name", "censored", "censored / row_count AS share")
    )
