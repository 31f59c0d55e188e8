"""Find the events in the year up to an index date, without joining index rows to individual events.

Dates are bucketed into blocks as long as the look-back window, so a window covers the end of one block and the start
of the next. For the index dates in a block, two bounds then determine exactly whether an event type is in the window:
`held_until`, a year after its last occurrence in the previous block, and `held_from`, its first one in this block.
This limits skew: even with a billion records, a person's rows scale with concepts times years, partitioned by year.

Index rows have subject_id and index_date. Events have subject_id and day; their other columns define the event type.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelines.operators.membership import apply_bloom_filter
from carelines.operators.staging import repartition_for_fan_out

LOOK_BACK_DAYS = 365

# Maps each event type to any number of broader types, leaving the other columns unchanged.
RollupFn = Callable[[DataFrame], DataFrame]

_PERSON_BLOCK_KEY = ["subject_id", "block"]
_COVERAGE_BOUND_COLUMNS = ("held_until", "held_from")


def join_prior_year_events(
    index: DataFrame, events: DataFrame, rollup: RollupFn | None = None
) -> DataFrame:
    """Return each index row once per event type the person had from 365 days before through the index date."""
    bucketed_index = _with_time_block(index, "index_date")
    in_window = (
        _compute_event_coverage(events, bucketed_index)
        .join(bucketed_index, _PERSON_BLOCK_KEY)
        .where("index_date <= held_until OR index_date >= held_from")
        .drop(*_COVERAGE_BOUND_COLUMNS)
    )
    return (rollup(in_window) if rollup else in_window).distinct().drop("block")


def count_prior_year_events(
    index: DataFrame, keys: Sequence[str], events: DataFrame, rollup: RollupFn
) -> DataFrame:
    """Return partial sums (`holders`) of `subjects` over the `join_prior_year_events` rows, per group and event type.

    The sums come from running totals, which avoids a row explosion even for a person with an index row on every day.
    """
    bucketed_index = _with_time_block(index, "index_date")
    index_bounds = bucketed_index.groupBy(*_PERSON_BLOCK_KEY).agg(
        F.expr("min(index_date) AS earliest"), F.expr("max(index_date) AS latest")
    )
    coverage = rollup(
        _compute_event_coverage(events, bucketed_index)
        .join(index_bounds, _PERSON_BLOCK_KEY)
        .where("earliest <= held_until OR latest >= held_from")
        .drop("earliest", "latest")
    )
    event_type_columns = coverage.drop(
        *_PERSON_BLOCK_KEY, *_COVERAGE_BOUND_COLUMNS
    ).columns

    def running_total_expr(date_expr: str, default: str) -> str:
        offset = f"least(datediff({date_expr}, first_date), size(running) - 1)"
        return f"IF({date_expr} IS NULL, {default}, zeroifnull(get(running, {offset})))"

    total = "element_at(running, -1)"
    uncovered = f"greatest(0, {running_total_expr('held_from - 1', total)} - {running_total_expr('held_until', '0')})"
    return (
        coverage.groupBy(*_PERSON_BLOCK_KEY, *event_type_columns)
        .agg(
            F.expr("max(held_until) AS held_until"),
            F.expr("min(held_from) AS held_from"),
        )
        .join(_compute_running_totals(bucketed_index, keys), _PERSON_BLOCK_KEY)
        .selectExpr(*keys, *event_type_columns, f"{total} - {uncovered} AS holders")
        .where("holders > 0")
    )


def _with_time_block(df: DataFrame, date_column: str) -> DataFrame:
    return df.selectExpr(
        "*", f"floor(unix_date({date_column}) / {LOOK_BACK_DAYS + 1}) AS block"
    )


def _compute_event_coverage(events: DataFrame, bucketed_index: DataFrame) -> DataFrame:
    """Return a held_from row and a held_until row, where they exist, per person, block and event type.

    The index date range is pushed down to the scan, and a Bloom filter drops nearly all events of other persons and
    years before the first shuffle. The later join to the index removes the false positives.
    """
    index_stats = bucketed_index.selectExpr(
        f"min(index_date) - {LOOK_BACK_DAYS}", "max(index_date)", "count(*)"
    )
    min_date, max_date, row_count = index_stats.first()
    lookup_keys = bucketed_index.selectExpr(
        "subject_id", "explode(array(block - 1, block)) AS block"
    )
    in_range = events.where(F.col("day").between(min_date, max_date))
    candidates = apply_bloom_filter(
        _with_time_block(in_range, "day"), lookup_keys, _PERSON_BLOCK_KEY, 2 * row_count
    )
    event_key = events.drop("day").columns
    current_block = "struct(block, date(NULL) AS held_until, first_day AS held_from)"
    next_block = f"struct(block + 1 AS block, last_day + {LOOK_BACK_DAYS} AS held_until, date(NULL) AS held_from)"
    coverage = (
        candidates.groupBy(*event_key, "block")
        .agg(F.expr("min(day) AS first_day"), F.expr("max(day) AS last_day"))
        .selectExpr(*event_key, f"inline(array({current_block}, {next_block}))")
    )
    return repartition_for_fan_out(coverage, *_PERSON_BLOCK_KEY)


def _compute_running_totals(
    bucketed_index: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Build the daily `running` total of subjects from first_date to the last date, per person, block and group."""
    group_key = [*_PERSON_BLOCK_KEY, *keys]
    date_window = Window.partitionBy(*group_key).orderBy("index_date")
    days_to_next = F.coalesce(
        F.datediff(F.lead("index_date").over(date_window), "index_date"), F.lit(1)
    )
    return (
        repartition_for_fan_out(bucketed_index, *_PERSON_BLOCK_KEY)
        .withColumn(
            "totals", F.array_repeat(F.sum("subjects").over(date_window), days_to_next)
        )
        .groupBy(*group_key)
        .agg(
            F.expr("min(index_date) AS first_date"),
            F.expr(
                "flatten(sort_array(collect_list(struct(index_date, totals))).totals) AS running"
            ),
        )
    )
