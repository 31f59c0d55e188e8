import random
from collections import defaultdict
from datetime import date, timedelta
from functools import cache

import pytest

from carelines.operators.cohort_specs import (
    AfterDays,
    Age,
    CohortSpec,
    EntryEventLimit,
    EraEnd,
    Gender,
    CriteriaGroup,
    YearRangeCriterion,
    ObservationCriterion,
    OccurrenceCriterion,
    RecordSelector,
    all_of,
    any_of,
)
from carelines.operators.rules import CONDITIONS, DRUGS, PROCEDURES
from carelines.plans.cohort_definitions import run_cohort_definitions
from carelines.plans.study import Cohorts
from carelines.sources.store import ParquetStore
from tests.awkward_data import generate_edge_case_tables
from tests.building import (
    DIAGNOSIS,
    DRUG_A,
    FRACTURE,
    ORIGIN,
    condition,
    exposure,
    period,
    rows,
    small_database,
)

FRACTURES = RecordSelector(CONDITIONS, "prior_fracture")
DIAGNOSES = RecordSelector(CONDITIONS, "diagnosis")
RECORD_KINDS = [
    DIAGNOSES,
    RecordSelector(CONDITIONS, ["kidney", "breaks"]),
    RecordSelector(DRUGS, "x", min_supply=2),
    RecordSelector(DRUGS, "steroid"),
    RecordSelector(PROCEDURES),
]


class ReferenceCohortBuilder:
    """Reference implementation that evaluates cohort specs with nested loops over the edge-case tables."""

    def __init__(self, concept_sets):
        tables = generate_edge_case_tables()
        self.sets = concept_sets.groupby("set_name").concept_id.apply(set).to_dict()
        self.persons = {row["person_id"]: row for row in tables["person"]}
        self.rows = defaultdict(set)
        for table_name in ("observation_period", DRUGS, CONDITIONS, PROCEDURES):
            for row in tables[table_name]:
                self.rows[table_name, row["person_id"]].add(tuple(row.items()))
        self.days, self.holds = cache(self.days), cache(self.holds)

    def among(self, concept_id, set_names) -> bool:
        return set_names is None or any(
            concept_id in self.sets.get(name, ()) for name in set_names
        )

    def days(self, person_id: int, selector: RecordSelector) -> list[date]:
        event_dates = []
        for row in map(dict, self.rows[selector.table, person_id]):
            concept_id = row[f"{selector.table.partition('_')[0]}_concept_id"]
            meets_min_supply = (
                selector.min_supply is None
                or (row["days_supply"] or 0) >= selector.min_supply
            )
            if self.among(concept_id, selector.sets) and meets_min_supply:
                event_dates.append(
                    next(value for value in row.values() if isinstance(value, date))
                )
        return event_dates

    def holds(
        self,
        criterion,
        person_id: int,
        index_date: date,
        period_start: date,
        period_end: date,
    ) -> bool:
        person = self.persons.get(person_id)
        match criterion:
            case CriteriaGroup(members, low, high):
                value = sum(
                    self.holds(member, person_id, index_date, period_start, period_end)
                    for member in members
                )
            case OccurrenceCriterion(selector, first_day, last_day, low, high, having):
                window_start = (
                    period_start
                    if first_day is None
                    else max(period_start, index_date + timedelta(first_day))
                )
                window_end = (
                    period_end
                    if last_day is None
                    else min(period_end, index_date + timedelta(last_day))
                )
                event_dates = [
                    day
                    for day in self.days(person_id, selector)
                    if window_start <= day <= window_end
                ]
                value = sum(
                    having is None
                    or self.holds(having, person_id, day, period_start, period_end)
                    for day in event_dates
                )
            case Age(low, high) if person:
                value = index_date.year - person["year_of_birth"]
            case YearRangeCriterion(low, high):
                value = index_date.year
            case ObservationCriterion(days_before, days_after):
                return (index_date - period_start).days >= days_before and (
                    period_end - index_date
                ).days >= days_after
            case _:
                return bool(person) and criterion == Gender(person["gender_concept_id"])
        return low <= value and (high is None or value <= high)

    def era_end(self, exit_rule: EraEnd, person_id: int, index_date: date) -> date:
        spans = []
        for row in map(dict, self.rows[DRUGS, person_id]):
            if self.among(row["drug_concept_id"], exit_rule.sets) or self.among(
                row["drug_source_concept_id"], exit_rule.sets
            ):
                start, supply = row["drug_exposure_start_date"], (
                    1 if row["days_supply"] is None else row["days_supply"]
                )
                spans.append(
                    (
                        start,
                        max(
                            start,
                            row["drug_exposure_end_date"] or start + timedelta(supply),
                        ),
                    )
                )
        return next(
            (
                end
                for start, end, _ in merge_into_eras(spans, exit_rule.gap_days)
                if start <= index_date <= end
            ),
            date.max,
        )

    def cohort(self, spec: CohortSpec, person_id: int) -> list[tuple]:
        event_dates = sorted(
            {day for selector in spec.entry for day in self.days(person_id, selector)}
        )
        periods = [
            tuple(dict(row).values())[1:]
            for row in self.rows["observation_period", person_id]
        ]
        candidate_dates = (
            event_dates[:1]
            if spec.entries is EntryEventLimit.FIRST_EVER
            else event_dates
        )
        entries = [
            (day, *bounds)
            for day in candidate_dates
            for bounds in periods
            if bounds[0] <= day <= bounds[1]
        ]
        entries.sort(key=lambda entry: (entry[0], entry[1], -entry[2].toordinal()))
        spans = []
        for day, period_start, period_end in (
            entries[:1] if spec.entries is EntryEventLimit.FIRST_OBSERVED else entries
        ):
            if self.holds(spec.criteria, person_id, day, period_start, period_end):
                end = (
                    self.era_end(spec.exit, person_id, day)
                    if isinstance(spec.exit, EraEnd)
                    else date.max
                )
                spans.append(
                    (
                        day,
                        min(
                            period_end,
                            end,
                            day + timedelta(getattr(spec.exit, "days", 99_999)),
                        ),
                    )
                )
        eras = merge_into_eras(spans, 0)
        return [
            (
                spec.cohort_id,
                person_id,
                (start - ORIGIN).days,
                (end - ORIGIN).days,
                len(entry_dates),
            )
            for start, end, entry_dates in eras
        ]


def merge_into_eras(spans: list[tuple[date, date]], gap_days: int) -> list[list]:
    eras = []
    for start, end in sorted(spans):
        if not eras or (start - eras[-1][1]).days > gap_days:
            eras.append([start, end, set()])
        eras[-1][1:] = max(eras[-1][1], end), eras[-1][2] | {start}
    return eras


def random_criterion(rng: random.Random, depth: int):
    if depth and rng.random() < 0.6:
        members = [random_criterion(rng, depth - 1) for _ in range(3)]
        min_count = rng.choice([0, 1, 1, 2])
        return CriteriaGroup(
            members, min_count, rng.choice([None, min_count]) if min_count else 0
        )
    if not depth and rng.random() < 0.4:
        return rng.choice(
            [
                Age(65),
                Age(53, 66),
                Gender(8532),
                YearRangeCriterion(2014, 2017),
                ObservationCriterion(365, 30),
            ]
        )
    window = rng.choice(
        [(None, 0), (-365, -1), (-180, 180), (0, 0), (1, None), (None, None), (30, 730)]
    )
    count_bounds = rng.choice([(1, None), (1, None), (0, 0), (2, None), (1, 2)])
    return OccurrenceCriterion(
        rng.choice(RECORD_KINDS),
        *window,
        *count_bounds,
        having=random_criterion(rng, depth - 1) if depth else None,
    )


def build_cohort_rows(spark, specs, **tables) -> list[tuple]:
    cohort = Cohorts(small_database(spark, **tables)).from_specs(specs)
    return rows(cohort, "cohort_id", "cohort_start_date", "cohort_end_date")


def test_nested_window_is_inclusive_can_extend_past_entry_and_is_clipped_to_observation_period(
    spark,
):
    def make_nested_spec(cohort_id, first_day, last_day):
        criterion = OccurrenceCriterion(
            DIAGNOSES,
            having=OccurrenceCriterion(RecordSelector(DRUGS, "a"), first_day, last_day),
        )
        return CohortSpec(cohort_id, [FRACTURES], criterion, AfterDays(7))

    windows = [(150, 150), (0, 149), (151, None), (-200, 0), (None, None)]
    assert build_cohort_rows(
        spark,
        [
            make_nested_spec(cohort_id, *window)
            for cohort_id, window in enumerate(windows)
        ],
        observation_period=[period(-110, 60)],
        condition_occurrence=[condition(DIAGNOSIS, -100), condition(FRACTURE, 0)],
        drug_exposure=[exposure(DRUG_A, day) for day in (-111, 50, 61)],
    ) == [(0, 0, 7), (4, 0, 7)]


def test_cohort_exit_uses_enclosing_drug_era_or_falls_back_to_observation_end(spark):
    specs = [
        CohortSpec(gap_days, [FRACTURES], exit=EraEnd("a", gap_days))
        for gap_days in (19, 20)
    ]
    empty_group_specs = [
        CohortSpec(1, [FRACTURES], all_of()),
        CohortSpec(2, [FRACTURES], any_of()),
        CohortSpec(3, []),
    ]
    assert build_cohort_rows(
        spark,
        specs + empty_group_specs,
        condition_occurrence=[condition(FRACTURE, 15)],
        drug_exposure=[exposure(DRUG_A, 0, 10), exposure(0, 30, 40, source=DRUG_A)],
    ) == [(1, 15, 3000), (19, 15, 3000), (20, 15, 40)]


def test_rerun_overwrites_only_the_specified_cohorts(spark, tmp_path):
    study = Cohorts(small_database(spark))
    store = ParquetStore(spark, str(tmp_path))
    run_cohort_definitions(
        [
            CohortSpec(cohort_id, [RecordSelector(CONDITIONS)])
            for cohort_id in (1, 2, 3)
        ],
        study,
        store,
        "mine",
    )
    updated_specs = [
        CohortSpec(1, [DIAGNOSES], exit=AfterDays(1)),
        CohortSpec(2, [FRACTURES]),
    ]
    assert rows(
        run_cohort_definitions(updated_specs, study, store, "mine"),
        "cohort_id",
        "cohort_end_date",
    ) == [(1, -99)]
    assert rows(store.read("mine"), "cohort_id", "cohort_end_date") == [
        (1, -99),
        (3, 3000),
    ]


@pytest.mark.parametrize(
    "make",
    [
        lambda: RecordSelector("person"),
        lambda: RecordSelector(CONDITIONS, min_supply=1),
        lambda: OccurrenceCriterion(DIAGNOSES, 1, 0),
        lambda: OccurrenceCriterion(DIAGNOSES, at_most=0),
        lambda: AfterDays(-1),
    ],
)
def test_invalid_spec_raises_value_error(make):
    with pytest.raises(ValueError):
        make()
