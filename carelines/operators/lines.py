"""Lines of therapy: assign prescriptions to lines and compute when each line actually ended.

Prescriptions are pre-aggregated per person, class and day before the join to the lines, so window partitions
are bounded by the number of calendar days even when the prescriptions are heavily skewed towards one person.

Second and third lines include prescriptions of every class, unless `own_class_only` is set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelines.operators.definitions import DrugClass, get_class_property
from carelines.operators.intervals import era_bucket_expr

LINE_KEY = ("line", "class_id", "subject_id")

# Line variants: either the whole treatment, or a single line classified by what follows it.
WHOLE_TREATMENT, LAST_LINE, BEFORE_SWITCH, BEFORE_COMBINATION = range(4)

# A longer gap between two prescriptions counts as a discontinuation of the line.
MAX_GAP_DAYS = 365

_EXPOSURE_IN_LINE_CONDITION = f"""exposure_date >= line_start AND CASE variant
    WHEN {BEFORE_SWITCH} THEN exposure_date < line_end
    WHEN {BEFORE_COMBINATION} THEN exposure_date <= line_end ELSE true END"""

# subject_id comes first because Spark sorts fastest when the leading column has high cardinality.
_LINE_PARTITION_KEY = ("subject_id", "line", "class_id")
_PRODUCT_COLUMNS = ("drug_concept_id", "days_supply", "duration")
_RANKS_PER_ROW = 10_000


def build_therapy_lines(
    sequences: DataFrame, spans: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return one row per line, class and person, for each treatment span that starts on a step's start date.

    Line 0 covers the whole treatment from the first step onward. Line 3 exists only after a combination.
    """
    transition_variant = (
        f"IF(bit_count(combo_2) = 1, {BEFORE_SWITCH}, {BEFORE_COMBINATION})"
    )
    steps = sequences.selectExpr(
        "subject_id",
        f"""stack(4,
            0, start_1, NULL, {WHOLE_TREATMENT},
            1, start_1, start_2, IF(step_count = 1, {LAST_LINE}, {transition_variant}),
            2, start_2, start_3, IF(step_count = 2, {LAST_LINE}, {transition_variant}),
            3, IF(bit_count(combo_2) > 1, start_3, NULL), NULL, {LAST_LINE}
        ) AS (line, line_start, next_start, variant)""",
    )
    span_starts = spans.selectExpr(
        "cohort_id AS class_id",
        "subject_id",
        "cohort_start_date AS line_start",
        "cohort_end_date",
    )
    last_visits = periods.groupBy("subject_id").agg(
        F.expr("max(period_end) AS last_visit")
    )
    return (
        steps.join(span_starts, ["subject_id", "line_start"])
        .join(last_visits, "subject_id")
        .selectExpr(
            *LINE_KEY,
            "variant",
            "line_start",
            f"IF(variant = {BEFORE_SWITCH}, next_start, cohort_end_date) AS line_end",
            "last_visit",
        )
    )


def _class_filter_expr(own_class_only: bool) -> str:
    """Return the class predicate: lines 0 and 1 match their own class; later lines match any class by default."""
    return (
        "prescribed_class = class_id"
        if own_class_only
        else "prescribed_class = class_id OR line >= 2"
    )


def _select_supplies(prescriptions: DataFrame) -> DataFrame:
    return prescriptions.selectExpr(
        "subject_id",
        "start_date AS exposure_date",
        "class_id AS prescribed_class",
        "drug_concept_id",
        "days_supply",
        "bigint(unit_days) * days_supply AS duration",
        "1L AS copies",
    )


def _aggregate_line_supplies(
    lines: DataFrame, supplies: DataFrame, bucket_days: int, own_class_only: bool
) -> DataFrame:
    """Aggregate each line's prescriptions into buckets whose dates are at most `bucket_days` apart.

    Each bucket has its first_date, prescription count, total doses and latest prescription (`newest`).
    """
    daily_supplies = supplies.groupBy(
        "subject_id", "exposure_date", "prescribed_class"
    ).agg(
        F.expr("sum(copies) AS prescriptions"),
        F.expr("sum(copies * days_supply) AS doses"),
        F.max(F.struct("exposure_date", *_PRODUCT_COLUMNS)).alias("newest"),
    )
    bucket = F.expr(era_bucket_expr("exposure_date", str(bucket_days)))
    return (
        daily_supplies.repartition("subject_id")
        .join(lines, "subject_id")
        .where(_class_filter_expr(own_class_only))
        .where(_EXPOSURE_IN_LINE_CONDITION)
        .groupBy(*_LINE_PARTITION_KEY, "variant", "line_start", "last_visit", bucket)
        .agg(
            F.expr("min(exposure_date) AS first_date"),
            F.expr("sum(prescriptions) AS prescriptions"),
            F.expr("sum(doses) AS doses"),
            F.expr("max(newest) AS newest"),
        )
        .withColumn("exposure_date", F.col("newest.exposure_date"))
    )


def rank_line_prescriptions(
    lines: DataFrame, prescriptions: DataFrame, own_class_only: bool = False
) -> DataFrame:
    """Rank each line's prescriptions by date, product, supply and duration, all descending.

    To avoid sorting a whole line in one task, the rank is the number of prescriptions on later days, plus those
    ranked earlier on the same day, plus the position among duplicates. Large sets of duplicates span many tasks.
    """
    preceding = (Window.unboundedPreceding, -1)
    later_days = (
        Window.partitionBy(*_LINE_PARTITION_KEY)
        .orderBy(F.desc("exposure_date"))
        .rowsBetween(*preceding)
    )
    same_day = (
        Window.partitionBy(*_LINE_PARTITION_KEY, "exposure_date")
        .orderBy(*map(F.desc, _PRODUCT_COLUMNS))
        .rowsBetween(*preceding)
    )
    supplies = _select_supplies(prescriptions)
    supply_counts = supplies.groupBy(*supplies.drop("copies").columns).agg(
        F.expr("count(*) AS copies")
    )
    return (
        _aggregate_line_supplies(lines, supply_counts, 0, own_class_only)
        .withColumn("newer", F.sum("prescriptions").over(later_days))
        .join(supply_counts, ["subject_id", "exposure_date"])
        .where(_class_filter_expr(own_class_only))
        .withColumn(
            "ahead",
            F.zeroifnull("newer") + F.zeroifnull(F.sum("copies").over(same_day)),
        )
        .selectExpr(
            "*",
            f"explode(sequence(ahead + 1, ahead + copies, {_RANKS_PER_ROW})) AS first_rank",
        )
        .repartition("subject_id", "first_rank")
        .selectExpr(
            *LINE_KEY,
            f"explode(sequence(first_rank, least(first_rank + {_RANKS_PER_ROW - 1}, ahead + copies))) AS p_rank",
            "variant",
            "drug_concept_id",
            "exposure_date",
            "days_supply",
            "duration",
        )
    )


def compute_treatment_ends(
    lines: DataFrame,
    prescriptions: DataFrame,
    classes: Sequence[DrugClass],
    own_class_only: bool = False,
) -> DataFrame:
    """Compute when lines 1 to 3 end: with the last supply before the first gap of over a year, else the final supply.

    Gaps do not end the lines of long-acting classes. If a person started several classes together and any of them
    was discontinued, only the discontinued ones are kept. A one-year bucket cannot contain a discontinuation, so
    only the gaps between buckets are checked.
    """
    line_window = Window.partitionBy(*_LINE_PARTITION_KEY).orderBy("exposure_date")
    has_gap = F.expr(
        f"coalesce(datediff(next_date, exposure_date) > {MAX_GAP_DAYS}, false)"
    )
    return (
        _aggregate_line_supplies(
            lines.where("line >= 1"),
            _select_supplies(prescriptions),
            MAX_GAP_DAYS,
            own_class_only,
        )
        .withColumns(
            {
                "next_date": F.lead("first_date").over(line_window),
                "doses": F.sum("doses").over(line_window),
            }
        )
        .withColumn(
            "broken", has_gap & ~get_class_property(classes, "long_acting", "boolean")
        )
        .where("broken OR next_date IS NULL")
        .withColumn("ending_no", F.row_number().over(line_window))
        .where("ending_no = 1")
        .withColumn(
            "any_broken", F.max("broken").over(Window.partitionBy("subject_id", "line"))
        )
        .where("broken OR NOT any_broken")
        .selectExpr(
            "*", "date_add(exposure_date, int(newest.duration)) AS treatment_end"
        )
        .selectExpr(
            *LINE_KEY,
            "variant",
            "line_start",
            "exposure_date AS last_exposure",
            "treatment_end",
            "datediff(treatment_end, line_start) AS treatment_days",
            "datediff(last_visit, treatment_end) AS days_after",
            "doses",
        )
    )


def compute_total_treatment_durations(
    lines: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Compute the `days` from treatment start to the end of the final supply, per first drug class and person."""
    return (
        _aggregate_line_supplies(
            lines.where("line = 0"),
            _select_supplies(prescriptions),
            MAX_GAP_DAYS,
            own_class_only=True,
        )
        .groupBy("class_id", "subject_id")
        .agg(
            F.expr(
                "max_by(datediff(exposure_date, line_start) + newest.duration, exposure_date) AS days"
            )
        )
    )


def build_first_line_cohort(treatment_ends: DataFrame) -> DataFrame:
    """Return the first lines as a cohort table, with the drug class as cohort_id."""
    return treatment_ends.where("line = 1").selectExpr(
        "class_id AS cohort_id",
        "subject_id",
        "line_start AS cohort_start_date",
        "treatment_end AS cohort_end_date",
    )


def get_first_line_starters(treatment_ends: DataFrame) -> DataFrame:
    """Return the index rows (class_id, subject_id, index_date) used to characterise first-line starters."""
    return treatment_ends.where("line = 1").selectExpr(
        "class_id", "subject_id", "line_start AS index_date"
    )
