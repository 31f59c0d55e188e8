"""Treatment pathways: the sequence of drug classes and class combinations that each person receives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelines.functions.privacy import (
    MIN_CELL_COUNT,
    suppress_small_cells,
    is_small_cell,
)
from carelines.operators.definitions import (
    TARGET,
    DrugClass,
    get_class_property,
    filter_by_kind,
)
from carelines.operators.staging import repartition_by_record_count

STEPS = (1, 2, 3)
STEP_NAMES = tuple(f"step_{step}" for step in STEPS)

_MEMBER_KEY = ("target_id", "subject_id")


def build_pathway_segments(
    targets: DataFrame,
    spans: DataFrame,
    classes: Sequence[DrugClass],
    record_count: int = 0,
) -> DataFrame:
    """Split the treatment spans that start within a person's target cohort into segments with one combination each.

    A span adds its class's bit on its first day and subtracts it on the day after its last. Spans of one class
    never overlap, so the running sum is the combination's bitmask and no join back to the spans is needed.
    segment_end is exclusive. `record_count`, the number of source records, determines the number of partitions.
    """
    members = targets.selectExpr(
        "cohort_id AS target_id",
        "subject_id",
        "cohort_start_date AS target_start",
        "cohort_end_date AS target_end",
    )
    member_window = Window.partitionBy(*_MEMBER_KEY).orderBy("segment_start")
    return (
        spans.withColumnRenamed("cohort_id", "class_id")
        .withColumn("bit", get_class_property(classes, "bit", "bigint"))
        .transform(repartition_by_record_count, record_count, "subject_id")
        .join(
            repartition_by_record_count(members, record_count, "subject_id"),
            "subject_id",
        )
        .where("cohort_start_date BETWEEN target_start AND target_end")
        .selectExpr(
            *_MEMBER_KEY,
            "stack(2, cohort_start_date, bit, cohort_end_date + 1, -bit) AS (segment_start, change)",
        )
        .groupBy(*_MEMBER_KEY, "segment_start")
        .agg(F.expr("sum(change) AS change"))
        .select(
            *_MEMBER_KEY,
            "segment_start",
            F.lead("segment_start").over(member_window).alias("segment_end"),
            F.sum("change").over(member_window).alias("combo_id"),
        )
        .where("combo_id != 0")
    )


def build_pathway_events(segments: DataFrame, max_steps: int = len(STEPS)) -> DataFrame:
    """Return each person's first steps, dropping segments that repeat the previous combination, even after a gap."""
    member_window = Window.partitionBy(*_MEMBER_KEY).orderBy("segment_start")
    return (
        segments.withColumn("previous", F.lag("combo_id").over(member_window))
        .where("combo_id IS DISTINCT FROM previous")
        .withColumn("ordinal", F.row_number().over(member_window))
        .where(f"ordinal <= {max_steps}")
        .selectExpr(
            *_MEMBER_KEY,
            "ordinal",
            "combo_id",
            "segment_start AS step_start",
            "segment_end AS step_end",
        )
    )


def compute_pathway_stats(
    targets: DataFrame, events: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Compute the size and the number of treated persons of every target cohort, including empty ones."""
    cohort_sizes = targets.groupBy(F.expr("cohort_id AS target_id")).agg(
        F.expr("count(*) AS target_persons")
    )
    treated_counts = (
        events.where("ordinal = 1")
        .groupBy("target_id")
        .agg(F.expr("count(*) AS pathway_persons"))
    )
    return (
        filter_by_kind(definitions, TARGET)
        .selectExpr("cohort_id AS target_id")
        .join(cohort_sizes, "target_id", "left")
        .join(treated_counts, "target_id", "left")
        .fillna(0)
        .selectExpr("*", "try_divide(pathway_persons, target_persons) AS treated_share")
    )


def sequences(events: DataFrame) -> DataFrame:
    """Pivot events to one row per target and treated person, with step_count and each step's combo_<n> and start_<n>."""
    step_aggs = (
        F.expr(f"max(IF(ordinal = {step}, {column}, NULL)) AS {prefix}_{step}")
        for step in STEPS
        for column, prefix in (("combo_id", "combo"), ("step_start", "start"))
    )
    return events.groupBy(*_MEMBER_KEY).agg(
        F.expr("max(ordinal) AS step_count"), *step_aggs
    )


def format_combination_name(combo: str, classes: Sequence[DrugClass]) -> Column:
    """Join the names of a combination's classes with '+', highest id first. Return null for an empty combination."""
    names = (
        F.when(F.expr(f"{combo} & {drug_class.bit} != 0"), drug_class.name)
        for drug_class in reversed(classes)
    )
    return F.when(F.expr(f"{combo} != 0"), F.concat_ws("+", *names))


def count_named_paths(events: DataFrame, classes: Sequence[DrugClass]) -> DataFrame:
    """Count persons per target and path. A missing step has combination 0 and a null name."""
    combo_columns = [f"combo_{step}" for step in STEPS]
    return (
        sequences(events)
        .fillna(0, combo_columns)
        .groupBy("target_id", *combo_columns)
        .agg(F.expr("count(*) AS persons"))
        .withColumns(
            {
                name: format_combination_name(combo, classes)
                for name, combo in zip(STEP_NAMES, combo_columns)
            }
        )
        .select("target_id", *combo_columns, *STEP_NAMES, "persons")
    )


def _strip_adjacent_treatment(step: str, *adjacent_steps: str) -> Column:
    """If a combination's name contains an adjacent step's name, remove the plus signs and the first such name."""
    stripped = f"replace({step}, '+')"
    cases = " ".join(
        f"""WHEN contains({step}, '+') AND contains({step}, {adjacent}) THEN IF(contains({stripped}, {adjacent}),
                overlay({stripped} PLACING '' FROM instr({stripped}, {adjacent}) FOR length({adjacent})), {stripped})"""
        for adjacent in adjacent_steps
    )
    return F.expr(f"CASE {cases} ELSE {step} END")


def clean_pathways(paths: DataFrame) -> DataFrame:
    """Collapse overlaps during a switch into single treatments, then re-aggregate the named paths.

    In 'A', 'A+B', 'B' the middle step is only the old supply running out, so the path becomes 'A', 'B'.
    The rules are applied from left to right, each to the output of the previous one.
    """
    return (
        paths.withColumn("step_1", _strip_adjacent_treatment("step_1", "step_2"))
        .withColumn("step_2", _strip_adjacent_treatment("step_2", "step_1", "step_3"))
        .withColumn("step_3", _strip_adjacent_treatment("step_3", "step_2"))
        .withColumn("step_2", F.expr("IF(step_2 != step_1, step_2, NULL)"))
        .withColumn("step_3", F.expr("IF(step_3 != step_2, step_3, NULL)"))
        .groupBy("target_id", *STEP_NAMES)
        .agg(F.expr("sum(persons) AS persons"))
    )


def get_top_pathways(
    cleaned_paths: DataFrame,
    definitions: DataFrame,
    top: int = 10,
    min_cell_count: int = MIN_CELL_COUNT,
) -> DataFrame:
    """Return each target's most common paths with their share of its treated persons, suppressing small cells."""
    totals = cleaned_paths.groupBy("target_id").agg(F.expr("sum(persons) AS treated"))
    rank_window = Window.partitionBy("target_id").orderBy(
        F.desc("persons"), *STEP_NAMES
    )
    ranked = (
        cleaned_paths.withColumn("path_rank", F.row_number().over(rank_window))
        .where(f"path_rank <= {top}")
        .join(totals, "target_id")
        .join(
            definitions.selectExpr(
                "cohort_id AS target_id", "cohort_name AS target_name"
            ),
            "target_id",
        )
        .withColumn(
            "share",
            F.when(
                ~is_small_cell("persons", min_cell_count), F.expr("persons / treated")
            ),
        )
        .select(
            "target_id", "path_rank", "target_name", *STEP_NAMES, "persons", "share"
        )
    )
    return suppress_small_cells(ranked, ["persons"], min_cell_count)
