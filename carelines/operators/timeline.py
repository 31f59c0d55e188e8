"""Build cohorts for any number of `CohortSpec`s in a single pass over each record table.

Records are pre-aggregated map-side, then aggregated into a timeline: one row per person and day, with a count for each
record selector used by a spec. Every criterion is a column on that timeline. A windowed count is the difference of two
running totals, and an anchored criterion is a running total over the days on which its nested criterion is met. This
avoids joins between records at any nesting depth, and bounds the work per person by the number of calendar days.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import batched
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelines.operators import records
from carelines.operators.cohort_specs import (
    AfterDays,
    Age,
    CohortSpec,
    Criterion,
    EntryEventLimit,
    EraEnd,
    Gender,
    CriteriaGroup,
    YearRangeCriterion,
    ObservationCriterion,
    OccurrenceCriterion,
)
from carelines.operators.cohorts import COHORT_COLUMNS
from carelines.operators.intervals import with_era_start
from carelines.operators.joins import materialise_lookup
from carelines.operators.rules import DRUGS
from carelines.operators.staging import create_local_frame, union_all
from carelines.operators.vocabulary import filter_by_set_names
from carelines.sources.database import Database

_TIMELINE_SCHEMA = """
    cohort_id long, subject_id long, cohort_start_date date, cohort_end_date date, entry_dates long, period_end date"""
_MEMBER_KEY = ("subject_id", "cohort_id")
_FLAGS_PER_WORD = 63


def build_cohorts(
    specs: Sequence[CohortSpec], database: Database, concept_sets: DataFrame
) -> DataFrame:
    """Build the `COHORT_COLUMNS` for all `specs` from the resolved `concept_sets`.

    Each qualifying entry event starts an interval that ends on its exit day. A person's intervals in a cohort are merged
    if they overlap by at least one day. Each merged interval also has entry_dates, its number of distinct entry dates,
    and the latest period_end among them.
    """
    if len({spec.cohort_id for spec in specs}) < len(specs):
        raise ValueError("each cohort needs an id of its own")
    specs = [spec for spec in specs if spec.entry]
    if not specs:
        return create_local_frame(database.spark, [], _TIMELINE_SCHEMA)
    entry_window = Window.partitionBy(*_MEMBER_KEY).orderBy(
        "day", "period_start", F.desc("period_end")
    )
    qualified_entries = (
        _Timeline(specs, database, concept_sets)
        .entry_events()
        .withColumn("ordinal", F.row_number().over(entry_window))
        .where("qualified AND (ordinal = 1 OR NOT first_only)")
        .groupBy(*_MEMBER_KEY, "day")
        .agg(
            F.expr("max(exit_day) AS exit_day"), F.expr("max(period_end) AS period_end")
        )
    )
    return (
        with_era_start(qualified_entries, _MEMBER_KEY, "day", "exit_day")
        .groupBy(*_MEMBER_KEY, F.expr("era_start AS cohort_start_date"))
        .agg(
            F.expr("max(exit_day) AS cohort_end_date"),
            F.expr("count(*) AS n"),
            F.expr("max(period_end) AS end"),
        )
        .selectExpr(*COHORT_COLUMNS, "n AS entry_dates", "end AS period_end")
    )


class _Timeline:
    """Person-days within observation periods. Evaluating a criterion adds the columns it needs, each only once."""

    def __init__(
        self, specs: Sequence[CohortSpec], database: Database, concept_sets: DataFrame
    ):
        occurrence_criteria = [
            criterion for spec in specs for criterion in spec.counted()
        ]
        selectors = dict.fromkeys(
            [
                *(selector for spec in specs for selector in spec.entry),
                *(criterion.records for criterion in occurrence_criteria),
            ]
        )
        eras = dict.fromkeys(
            spec.exit for spec in specs if isinstance(spec.exit, EraEnd)
        )
        self._specs = specs
        self._kinds = {selector: f"records_{i}" for i, selector in enumerate(selectors)}
        self._eras = {era: f"era_{i}" for i, era in enumerate(eras)}
        self._told_apart = {
            criterion.records.table
            for criterion in occurrence_criteria
            if criterion.needs_count
        }
        self._tables = sorted(
            {selector.table for selector in selectors} | ({DRUGS} if eras else set())
        )
        self._counts: dict[tuple, str] = {}
        self._days = (
            self._with_first_days(
                self._with_era_ends(self._record_days(database, concept_sets))
            )
            .join(records.get_partitioned_periods(database, self._tables), "subject_id")
            .where("day BETWEEN period_start AND period_end")
            .join(records.persons(database.person), "subject_id", "left")
            .withColumn("day_no", F.unix_date("day"))
        )

    def entry_events(self) -> DataFrame:
        """Return one entry event per cohort, person, day and observation period, with its `qualified` flag and `exit_day`."""
        entry_structs = [
            F.struct(
                F.lit(spec.cohort_id).cast("long").alias("cohort_id"),
                F.lit(spec.entries is EntryEventLimit.FIRST_OBSERVED).alias(
                    "first_only"
                ),
                self._verdict(spec.criteria).alias("qualified"),
                self._exit_day(spec).alias("exit_day"),
            )
            for spec in self._specs
        ]
        matched_entries = (
            F.when(self._enters(spec), entry)
            for spec, entry in zip(self._specs, entry_structs)
        )
        key_columns = ("subject_id", "day", "period_start", "period_end")
        return self._days.select(
            *key_columns, F.inline(F.array_compact(F.array(*matched_entries)))
        )

    def _record_days(self, database: Database, concept_sets: DataFrame) -> DataFrame:
        """Aggregate by person and day into a record count per selector and the latest prescription end date per era.

        Selector and era flags are packed into bitmasks for the shuffles, and are only unpacked into separate columns
        once the data is partitioned by person.
        """
        flag_batches = batched(
            [*self._kinds.values(), *self._eras.values()], _FLAGS_PER_WORD
        )
        flags_by_mask = {f"marks_{i}": names for i, names in enumerate(flag_batches)}
        set_groups = list(
            dict.fromkeys(
                selector.sets
                for selector in (*self._kinds, *self._eras)
                if selector.sets is not None
            )
        )
        membership_flags = F.array(
            *(F.bool_or(F.col("set_name").isin(*names)) for names in set_groups)
        ).cast("array<boolean>")
        concept_lookup = materialise_lookup(
            filter_by_set_names(concept_sets, *set().union(*set_groups))
            .groupBy("concept_id")
            .agg(membership_flags.alias("in_list"))
        )

        def is_in_sets(
            set_names: Sequence[str] | None, column: str = "in_list"
        ) -> Column:
            return (
                F.lit(True)
                if set_names is None
                else F.col(column)[set_groups.index(set_names)]
            )

        def flag_records(table: str) -> DataFrame:
            events = records.get_event_spans(database, table).join(
                concept_lookup, "concept_id", "left"
            )
            flags = {}
            is_relevant = F.col("in_list").isNotNull()
            for selector, name in self._kinds.items():
                if selector.table == table:
                    flags[name] = is_in_sets(selector.sets) & _in_range(
                        F.col("days_supply"), selector.min_supply, None
                    )
                    is_relevant |= selector.sets is None
            if table == DRUGS and self._eras:
                events = events.join(
                    concept_lookup.toDF("source_concept_id", "source_in_list"),
                    "source_concept_id",
                    "left",
                )
                is_relevant |= F.col("source_in_list").isNotNull()
                for era, name in self._eras.items():
                    flags[name] = is_in_sets(era.sets) | is_in_sets(
                        era.sets, "source_in_list"
                    )
            bitmasks = (
                _to_bitmask(names, flags).alias(mask)
                for mask, names in flags_by_mask.items()
            )
            in_era = reduce(
                or_,
                (flags[name] for name in self._eras.values() if name in flags),
                F.lit(False),
            )
            last_day = F.when(in_era, F.col("last_day")).alias("last_day")
            flagged_events = events.where(is_relevant).select(
                "subject_id", "day", "record_id", last_day, *bitmasks
            )
            return (
                flagged_events.distinct()
                if table in self._told_apart
                else flagged_events
            )

        flag_exprs = {
            name: f"{mask} & {1 << bit} != 0"
            for mask, names in flags_by_mask.items()
            for bit, name in enumerate(names)
        }
        return (
            union_all(map(flag_records, self._tables))
            .groupBy("subject_id", "day", *flags_by_mask)
            .agg(F.expr("count(*) AS records"), F.expr("max(last_day) AS last_day"))
            .transform(database.gathered_by_person, self._tables)
            .groupBy("subject_id", "day")
            .agg(
                *(
                    F.expr(f"sum(IF({flag_exprs[name]}, records, 0)) AS {name}")
                    for name in self._kinds.values()
                ),
                *(
                    F.expr(f"max(IF({flag_exprs[name]}, last_day, NULL)) AS {name}")
                    for name in self._eras.values()
                ),
            )
        )

    def _with_era_ends(self, person_days: DataFrame) -> DataFrame:
        """Replace each era column with the end date of the era containing that day, or null if there is none.

        On the first day of a new era, the running maximum end date is the end of the previous era. That value is
        backfilled to the preceding days.
        """
        person_window = Window.partitionBy("subject_id").orderBy("day")
        preceding_window = person_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = person_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        following_window = (
            Window.partitionBy("subject_id")
            .orderBy(F.desc("day"))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        max_end_dates, era_ends = {}, {}
        for era, name in self._eras.items():
            max_end_dates |= {
                f"{name}_so_far": F.max(name).over(preceding_window),
                f"{name}_last": F.max(name).over(full_window),
            }
            starts_new_era = F.col(name).isNotNull() & (
                F.datediff("day", f"{name}_so_far") > era.gap_days
            )
            era_end = F.coalesce(
                F.min(F.when(starts_new_era, F.col(f"{name}_so_far"))).over(
                    following_window
                ),
                F.col(f"{name}_last"),
            )
            era_ends[name] = F.when(
                F.coalesce(name, f"{name}_so_far").isNotNull(), era_end
            )
        active_era_ends = {
            name: F.when(F.col(name) >= F.col("day"), F.col(name)) for name in era_ends
        }
        return (
            person_days.withColumns(max_end_dates)
            .withColumns(era_ends)
            .withColumns(active_era_ends)
            .drop(*max_end_dates)
        )

    def _with_first_days(self, person_days: DataFrame) -> DataFrame:
        """Add each person's first record date per selector, including records outside observation periods."""
        person_window = Window.partitionBy("subject_id")
        first_days = {
            f"first_{name}": F.expr(f"min(IF({name} > 0, day, NULL))")
            for name in self._kinds.values()
        }
        return person_days.withColumns(
            {
                name: first_day.over(person_window)
                for name, first_day in first_days.items()
            }
        )

    def _enters(self, spec: CohortSpec) -> Column:
        entry_columns = [self._kinds[selector] for selector in spec.entry]
        if spec.entries is EntryEventLimit.FIRST_EVER:
            return F.col("day") == F.array_min(
                F.array(*(f"first_{name}" for name in entry_columns))
            )
        return reduce(or_, (F.col(name) > 0 for name in entry_columns))

    def _exit_day(self, spec: CohortSpec) -> Column:
        match spec.exit:
            case AfterDays(days):
                return F.least("period_end", F.date_add("day", days))
            case EraEnd():
                return F.least("period_end", self._eras[spec.exit])
        return F.col("period_end")

    def _verdict(self, criterion: Criterion | None) -> Column:
        """Return a non-null boolean column indicating whether the criterion is met on each day."""
        match criterion:
            case None:
                return F.lit(True)
            case CriteriaGroup(members, at_least, at_most):
                num_met = reduce(
                    add,
                    (self._verdict(member).cast("int") for member in members),
                    F.lit(0),
                )
                return _in_range(num_met, at_least, at_most)
            case OccurrenceCriterion():
                return _in_range(
                    self._count(criterion), criterion.at_least, criterion.at_most
                )
            case Age(at_least, at_most):
                age = F.year("day") - F.col("year_of_birth")
                return age.isNotNull() & _in_range(age, at_least, at_most)
            case Gender(concept_id):
                return F.col("gender_concept_id").eqNullSafe(concept_id)
            case YearRangeCriterion(first_year, last_year):
                return _in_range(F.year("day"), first_year, last_year)
            case ObservationCriterion(days_before, days_after):
                return F.expr(
                    f"day BETWEEN period_start + {days_before} AND period_end - {days_after}"
                )
        raise TypeError(f"{criterion!r} is no criterion")

    def _count(self, criterion: OccurrenceCriterion) -> Column:
        cache_key = (
            criterion.records,
            criterion.first_day,
            criterion.last_day,
            criterion.having,
        )
        if cache_key not in self._counts:
            daily_count = F.when(
                self._verdict(criterion.having), F.col(self._kinds[criterion.records])
            )
            period_window = Window.partitionBy(
                "subject_id", "period_start", "period_end"
            ).orderBy("day_no")

            def running_total(day_offset: int) -> Column:
                return F.coalesce(
                    F.sum(daily_count).over(
                        period_window.rangeBetween(
                            Window.unboundedPreceding, day_offset
                        )
                    ),
                    F.lit(0),
                )

            count_before_start = (
                F.lit(0)
                if criterion.first_day is None
                else running_total(criterion.first_day - 1)
            )
            count_through_end = running_total(
                Window.unboundedFollowing
                if criterion.last_day is None
                else criterion.last_day
            )
            self._counts[cache_key] = f"count_{len(self._counts)}"
            self._days = self._days.withColumn(
                self._counts[cache_key], count_through_end - count_before_start
            )
        return F.col(self._counts[cache_key])


def _to_bitmask(flag_names: Sequence[str], flags: dict[str, Column]) -> Column:
    """Build a bigint bitmask with one bit per name in `flag_names`, set if that flag is present in `flags` and true."""
    bits = (
        F.when(flags[name], 1 << bit).otherwise(0)
        for bit, name in enumerate(flag_names)
        if name in flags
    )
    return reduce(add, bits, F.expr("0L"))


def _in_range(value: Column, low: int | None, high: int | None) -> Column:
    return (F.lit(True) if low is None else value >= low) & (
        F.lit(True) if high is None else value <= high
    )
