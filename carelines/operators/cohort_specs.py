"""Declarative cohort specifications: entry events, inclusion criteria and exit strategy.

Each criterion is evaluated for a person on an index date within one observation period, and considers only records that
start in that period. Criteria can be nested: a `CriteriaGroup` contains any criteria, and an `OccurrenceCriterion` can
apply a criterion to each record it counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from enum import Enum

from carelines.operators.rules import COUNTED_TABLES, DRUGS


@dataclass(frozen=True)
class RecordSelector:
    """Selects records of a table whose concept is in any of the named `sets`, or all records if `sets` is None."""

    table: str
    sets: Sequence[str | None] | str | None = None
    min_supply: int | None = None

    def __post_init__(self) -> None:
        if self.table not in COUNTED_TABLES:
            raise ValueError(
                f"records come from {', '.join(COUNTED_TABLES)}, not from {self.table!r}"
            )
        if self.min_supply is not None and self.table != DRUGS:
            raise ValueError("only prescriptions have a supply")
        if self.sets is not None:
            object.__setattr__(self, "sets", _normalize_set_names(self.sets))


@dataclass(frozen=True)
class OccurrenceCriterion:
    """Requires between `at_least` and `at_most` matching `records` to start from `first_day` through `last_day`.

    Days are offsets from the index date; None extends the window to the observation period boundary. With `having`, a
    record counts only if that criterion is met on the record's own date. Records are deduplicated by id, and repeats
    of a procedure on the same day count once.
    """

    records: RecordSelector
    first_day: int | None = None
    last_day: int | None = 0
    at_least: int = 1
    at_most: int | None = None
    having: Criterion | None = None

    def __post_init__(self) -> None:
        _validate_range(self.first_day, self.last_day)
        _validate_range(self.at_least, self.at_most)

    @property
    def needs_count(self) -> bool:
        """Whether evaluation needs a record count rather than just an existence check."""
        return self.at_least > 1 or bool(self.at_most)


@dataclass(frozen=True)
class Age:
    """Requires age (index year minus year of birth) to be in a range. Not met if the person record is missing."""

    at_least: int | None = None
    at_most: int | None = None


@dataclass(frozen=True)
class Gender:
    concept_id: int


@dataclass(frozen=True)
class YearRangeCriterion:
    first: int
    last: int


@dataclass(frozen=True)
class ObservationCriterion:
    """Requires a minimum number of observed days before and after the index date."""

    days_before: int = 0
    days_after: int = 0


@dataclass(frozen=True)
class CriteriaGroup:
    """Requires between `at_least` and `at_most` of the `members` criteria to be met."""

    members: Sequence[Criterion]
    at_least: int
    at_most: int | None = None

    def __post_init__(self) -> None:
        _validate_range(self.at_least, self.at_most)
        object.__setattr__(self, "members", tuple(self.members))


Criterion = (
    OccurrenceCriterion
    | Age
    | Gender
    | YearRangeCriterion
    | ObservationCriterion
    | CriteriaGroup
)


def all_of(*criteria: Criterion) -> CriteriaGroup:
    return CriteriaGroup(criteria, len(criteria))


def any_of(*criteria: Criterion) -> CriteriaGroup:
    return CriteriaGroup(criteria, 1)


def at_least(count: int, *criteria: Criterion) -> CriteriaGroup:
    return CriteriaGroup(criteria, count)


def none_of(*criteria: Criterion) -> CriteriaGroup:
    return CriteriaGroup(criteria, 0, 0)


class EntryEventLimit(Enum):
    """Which entry events are evaluated. If a first event fails the criteria, there is no fallback to a later one."""

    ALL = "all"
    FIRST_OBSERVED = "first observed"
    FIRST_EVER = "first ever"


@dataclass(frozen=True)
class ObservationEnd:
    """Exit at the end of the observation period. All other exit strategies are capped at this date."""


@dataclass(frozen=True)
class AfterDays:
    days: int

    def __post_init__(self) -> None:
        _validate_range(0, self.days)


@dataclass(frozen=True)
class EraEnd:
    """Exit at the end of the drug era containing the entry date, or of the observation period if there is no such era.

    An era merges prescriptions that match `sets` by mapped product or source code, regardless of days supply, across
    gaps of up to `gap_days`.
    """

    sets: Sequence[str | None] | str
    gap_days: int

    def __post_init__(self) -> None:
        _validate_range(0, self.gap_days)
        object.__setattr__(self, "sets", _normalize_set_names(self.sets))


@dataclass(frozen=True)
class CohortSpec:
    """A cohort definition. An entry event is a date within an observation period that has any `entry` record."""

    cohort_id: int
    entry: Sequence[RecordSelector]
    criteria: Criterion | None = None
    exit: ObservationEnd | AfterDays | EraEnd = ObservationEnd()
    entries: EntryEventLimit = EntryEventLimit.ALL

    def counted(self) -> Iterator[OccurrenceCriterion]:
        """Yield every `OccurrenceCriterion`, including nested ones."""
        stack = [self.criteria]
        while stack:
            match criterion := stack.pop():
                case CriteriaGroup():
                    stack.extend(criterion.members)
                case OccurrenceCriterion():
                    yield criterion
                    stack.append(criterion.having)


def _normalize_set_names(set_names: Sequence[str | None] | str) -> tuple[str, ...]:
    """Return sorted, distinct set names. Nulls are dropped because, like unknown names, they denote an empty set."""
    return (
        (set_names,)
        if isinstance(set_names, str)
        else tuple(sorted(set(set_names) - {None}))
    )


def _validate_range(low: int | None, high: int | None) -> None:
    if low is not None and high is not None and high < low:
        raise ValueError(f"the range from {low} through {high} is empty")
