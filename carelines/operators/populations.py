"""Build study populations: the persons at risk of each outcome and their time at risk.

A target-comparator pair has hundreds of nearly identical populations, one per outcome and risk window. Members are
therefore joined to their outcomes once, and only expanded to one row per outcome after the last shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelines.functions.arms import sum_by_arm
from carelines.functions.privacy import MIN_CELL_COUNT, suppress_small_cells
from carelines.layout import (
    ARMS,
    INTENT_TO_TREAT,
    ON_TREATMENT,
    PAIR_KEY,
    POPULATION_KEY,
    QUESTION_KEY,
)
from carelines.operators.joins import SORTED_ROWS_PER_RECORD
from carelines.operators.staging import (
    checkpoint_frame,
    range_partition_by_record_count,
    repartition_by_record_count,
)

DAYS_PER_YEAR = 365.25

# Attrition steps in order, each mapped to the SQL predicate that a member must satisfy.
ATTRITION_STEPS = {
    "cohort": "true",
    "not in both": "NOT in_both",
    "no prior outcome": "outcome.prior IS NOT TRUE",
    "time at risk": "window_days >= 1",
}


def with_outcome_history(
    members: DataFrame, outcome_cohorts: DataFrame, record_count: int = 0
) -> DataFrame:
    """Add `history`, a map from outcome_id to a summary struct for each outcome cohort the member was ever in.

    `record_count` is the number of source records behind `outcome_cohorts` and determines the partition count.
    """
    outcome_dates = outcome_cohorts.selectExpr(
        "cohort_id AS outcome_id", "subject_id", "cohort_start_date AS day"
    )
    outcome_dates = repartition_by_record_count(
        outcome_dates, record_count, *outcome_dates.columns
    ).distinct()
    summary_sql = """struct(
        bool_or(day < cohort_start_date) AS prior,
        min(IF(day > cohort_start_date, datediff(day, cohort_start_date), NULL)) AS first_day,
        count_if(day > cohort_start_date AND day <= cohort_end_date) AS on_treatment,
        count_if(day > cohort_start_date AND day <= period_end) AS observed)"""
    entries_sql = "collect_list(struct(outcome_id, outcome)) FILTER (WHERE outcome_id IS NOT NULL)"
    return (
        repartition_by_record_count(members, record_count, "subject_id")
        .join(
            repartition_by_record_count(outcome_dates, record_count, "subject_id"),
            "subject_id",
            "left",
        )
        .groupBy(*members.columns, "outcome_id")
        .agg(F.expr(f"{summary_sql} AS outcome"))
        .groupBy("subject_id", *members.drop("subject_id").columns)
        .agg(F.expr(f"map_from_entries({entries_sql}) AS history"))
        .select(*members.columns, "history")
    )


def _explode_risk_windows(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "*",
        f"""stack(2, {ON_TREATMENT}, datediff(cohort_end_date, cohort_start_date),
                     {INTENT_TO_TREAT}, datediff(period_end, cohort_start_date)) AS (analysis_id, window_days)""",
    )


def partition_by_risk_window(
    members: DataFrame,
    questions: DataFrame,
    analysis_ids: Sequence[int] = (ON_TREATMENT, INTENT_TO_TREAT),
) -> DataFrame:
    """Expand materialised `members` to one row per risk window in `analysis_ids`, range-partition and checkpoint.

    Use this before `build_study_population` when its output will be stored. Each task gets a bounded share of the
    output rows, from few populations and with similar follow-up. Readers of other risk windows can then skip its
    file, and `exits` does most of its aggregation before the shuffle.
    """
    question_sizes = members.groupBy(*PAIR_KEY).count().join(questions, list(PAIR_KEY))
    estimated_rows = (
        len(analysis_ids)
        * question_sizes.selectExpr("zeroifnull(sum(count))").first()[0]
    )
    risk_windows = _explode_risk_windows(members).where(
        F.col("analysis_id").isin(*analysis_ids)
    )
    sort_keys = (*PAIR_KEY, "analysis_id", "window_days", "subject_id")
    return checkpoint_frame(
        range_partition_by_record_count(
            risk_windows, estimated_rows // SORTED_ROWS_PER_RECORD, *sort_keys
        ).sortWithinPartitions(*sort_keys)
    )


def _candidates(members: DataFrame, questions: DataFrame) -> DataFrame:
    risk_windows = (
        members if "window_days" in members.columns else _explode_risk_windows(members)
    )
    return risk_windows.join(
        questions.select(*QUESTION_KEY), list(PAIR_KEY)
    ).selectExpr("*", "history[outcome_id] AS outcome")


def build_study_population(
    members: DataFrame, questions: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per pair, outcome, risk window and person at risk, with outcome count and follow-up time.

    `members` is the output of `get_pair_members` with an outcome history, optionally partitioned by
    `partition_by_risk_window`. Its `extra_columns` are passed through. The risk window starts the day after
    treatment starts, and survival_time ends at the first outcome within it.
    """
    return (
        _candidates(members, questions)
        .where(" AND ".join(ATTRITION_STEPS.values()))
        .selectExpr(
            *POPULATION_KEY,
            "subject_id",
            "treatment",
            "cohort_start_date",
            f"zeroifnull(IF(analysis_id = {ON_TREATMENT}, outcome.on_treatment, outcome.observed)) AS outcome_count",
            "least(outcome.first_day, window_days) AS survival_time",
            *extra_columns,
        )
    )


def exits(population: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the subjects leaving follow-up, and those with an outcome, per group, arm and survival_time.

    These counts are sufficient for survival statistics, and each arm has at most one row per day of follow-up.
    """
    return population.groupBy(*keys, "treatment", "survival_time").agg(
        F.expr("count(*) AS subjects"),
        F.expr("count_if(outcome_count > 0) AS outcomes"),
    )


def count_population_exits(members: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute the `exits` counts of `build_study_population` without building the population.

    Baseline counts are computed once, assuming no outcomes. They are then copied per outcome and corrected for
    the few members who had it, so additional negative controls add almost no work.
    """
    question_keys = questions.select(*QUESTION_KEY)
    at_risk = (
        _explode_risk_windows(members)
        .where(ATTRITION_STEPS["not in both"])
        .where(ATTRITION_STEPS["time at risk"])
    )
    baseline_counts = (
        at_risk.groupBy(
            *PAIR_KEY,
            "analysis_id",
            "treatment",
            F.expr("window_days AS survival_time"),
        )
        .agg(F.expr("count(*) AS subjects"), F.expr("0 AS outcomes"))
        .join(question_keys, list(PAIR_KEY))
    )
    corrections = (
        at_risk.selectExpr("*", "explode(history) AS (outcome_id, outcome)")
        .where("outcome.prior OR outcome.first_day <= window_days")
        .join(question_keys, list(QUESTION_KEY))
        .selectExpr(
            *POPULATION_KEY,
            "treatment",
            """stack(2, window_days, -1, 0, IF(outcome.prior, NULL, outcome.first_day), 1, 1)
               AS (survival_time, subjects, outcomes)""",
        )
        .where("survival_time IS NOT NULL")
    )
    return (
        baseline_counts.unionByName(corrections)
        .groupBy(*POPULATION_KEY, "treatment", "survival_time")
        .agg(F.expr("sum(subjects) AS subjects"), F.expr("sum(outcomes) AS outcomes"))
        .where("subjects > 0")
    )


def compute_arm_incidence(exit_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute subjects, days at risk, outcomes and the incidence rate per 1000 person-years, per group and arm."""
    return (
        exit_counts.groupBy(*keys, "treatment")
        .agg(
            F.expr("sum(subjects) AS subjects"),
            F.expr("sum(subjects * survival_time) AS days"),
            F.expr("sum(outcomes) AS outcomes"),
        )
        .selectExpr("*", f"1000 * outcomes / (days / {DAYS_PER_YEAR}D) AS rate")
    )


def compute_arm_totals(population: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum subjects, days at risk and outcomes per group, with separate columns for each arm."""
    return population.groupBy(*keys).agg(
        *sum_by_arm("1", "subjects"),
        *sum_by_arm("survival_time", "days"),
        *sum_by_arm("int(outcome_count > 0)", "outcomes"),
    )


def build_attrition_table(
    members: DataFrame, questions: DataFrame, min_cell_count: int = MIN_CELL_COUNT
) -> DataFrame:
    """Count the persons remaining in each arm after each attrition step, for the outcomes of interest.

    Small cells are suppressed. The dropped count is null when the count before or after the step is suppressed,
    because it would reveal that value.
    """
    questions_of_interest = questions.where("of_interest")
    steps_passed_sql = f"array_position(array({', '.join(ATTRITION_STEPS.values())}, false), false) - 1 AS steps_passed"
    counts = (
        _candidates(members, questions_of_interest)
        .groupBy(*POPULATION_KEY, "treatment", F.expr(steps_passed_sql))
        .count()
    )
    population_keys = questions_of_interest.selectExpr(
        *QUESTION_KEY,
        f"explode(array({ON_TREATMENT}, {INTENT_TO_TREAT})) AS analysis_id",
    )
    remaining = (
        counts.unionByName(population_keys, allowMissingColumns=True)
        .select(
            "*", F.posexplode(F.lit(list(ATTRITION_STEPS))).alias("step", "description")
        )
        .groupBy(*POPULATION_KEY, F.expr("step + 1 AS sequence_number"), "description")
        .agg(*sum_by_arm("IF(steps_passed > step, count, 0)", "persons"))
    )
    step_window = Window.partitionBy(*POPULATION_KEY).orderBy("sequence_number")

    def count_dropped(count_column: str) -> Column:
        before = F.lag(count_column).over(step_window)
        after = F.col(count_column)
        return F.when((before >= 0) & (after >= 0), before - after)

    suppressed = suppress_small_cells(
        remaining, [f"{arm}_persons" for arm in ARMS], min_cell_count
    )
    return suppressed.withColumns(
        {f"{arm}_dropped": count_dropped(f"{arm}_persons") for arm in ARMS}
    )
