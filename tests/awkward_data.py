"""A synthetic database with as many edge cases as the schemas allow.

Dates lie on a coarse grid with up to one day of jitter, so records often fall exactly on era, window and period
boundaries. The data has tied scores and times, duplicate rows, orphaned foreign keys, and a skewed key: one person
has a third of the records.
"""

import math
import random

from tests.building import (
    comorbidity_item,
    concept,
    condition,
    day,
    definition,
    estimate,
    exposure,
    concept_set_item,
    link,
    period,
    person,
)

DRUGS = (111, 112, 121, 122, 131, 141, 142, 151, 199, 0)
CONDITIONS = (201, 202, 203, 211, 212, 213, 221, 222, 231, *range(301, 309), 299, 0)
SUBGROUPS = ("", "Subgroup: old", "subgroup: Subgroup: x")
PERSONS = range(-3, 500)
SKEWED_PERSON_ID = 7


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        **_build_vocabulary(),
        **_build_settings(),
        **_generate_records(rng),
        **_generate_scored_population(rng),
        **_generate_estimates(rng),
    }


def _build_vocabulary() -> dict[str, list[dict]]:
    descendants = {
        100: (110, 111, 112, 120, 121, 122, 131),
        110: (111, 112),
        120: (121, 122, 112),
        140: (141, 142),
        200: (201, 202, 203),
        210: (211, 212, 213, 299),
        220: (221, 222),
        301: (302,),
    }
    names = {
        100: "Chapter: bones: ÄLL BONE DRUGS",
        210: ' break, "any" \\ site ',
        220: "KIDNEY (µ FORM)",
    }
    invalid_reasons = {122: "D", 203: "", 212: "U", 142: "D"}
    known_codes = sorted({*descendants, *DRUGS, *CONDITIONS} - {199, 299, 0})
    return {
        "concept": [
            concept(code, names.get(code), invalid_reasons.get(code))
            for code in (*known_codes, 0, 8532, 8507, 91)
        ],
        "concept_ancestor": [link(code, code, 0) for code in known_codes]
        + [
            link(ancestor, code, 2 + code % 2)
            for ancestor, codes in descendants.items()
            for code in codes
        ],
    }


def _build_settings() -> dict[str, list[dict]]:
    items = [
        *(
            concept_set_item("diagnosis", 200),
            concept_set_item("diagnosis", 200),
            concept_set_item("diagnosis", 202, excluded=True),
        ),
        *(
            concept_set_item("prior_fracture", 213),
            concept_set_item("stop_fracture", 210, False),
            concept_set_item("fracture", 210),
            concept_set_item("kidney", 220),
        ),
        *(
            concept_set_item("steroid", 140, False),
            concept_set_item("steroid", 151, excluded=True),
            concept_set_item("Diagnosis", 231),
            concept_set_item("none", 9),
        ),
        *(
            concept_set_item("x", 110),
            concept_set_item("x1", 111),
            concept_set_item("y", 120),
            concept_set_item("z", 131),
            concept_set_item("z", 122, False),
            concept_set_item("breaks", 210),
        ),
        *(
            concept_set_item("site", 210, site_no=0),
            concept_set_item("site", 211, site_no=0),
            concept_set_item("site", 299, False, site_no=18),
        ),
        *(
            concept_set_item("table_history", 220),
            concept_set_item("table_history", 210),
            concept_set_item("table_history", 220),
            concept_set_item("table_drugs", 100),
        ),
    ]
    definitions = [
        definition(2, "target", start_year=2012, end_year=2021),
        definition(3, "target", start_year=2013, end_year=2013),
        definition(4, "target", start_year=2020, end_year=2010),
        definition(
            11,
            "drug_class",
            [("x", 2, 30), ("x1", 1, 7)],
            "Ex",
            gap_days=30,
            stop_group="fast",
        ),
        definition(
            12,
            "drug_class",
            [("y", 1, 180)],
            "Ex plus",
            gap_days=0,
            long_acting=True,
            stop_group="slow",
        ),
        definition(13, "drug_class", [("z", 0, 1)], "Zé+D", gap_days=180),
        definition(14, "drug_class", [("none", 1, 1)], "Unused"),
        definition(
            21,
            "new_user",
            [("x", 1, 30), ("x1", 1, 7)],
            "Éx starters",
            gap_days=90,
            barred_set="z",
        ),
        definition(22, "new_user", [("z", 1, 1)], gap_days=365, barred_set="x1"),
        definition(23, "new_user", [("y", 4, 1)], gap_days=0),
        definition(
            41,
            "outcome",
            [("breaks", None, None), ("prior_fracture", None, None)],
            'Break, "any"',
        ),
        definition(42, "outcome", [(None, None, None)]),
        *(
            definition(code, "negative_control", effect_size=1.0)
            for code in range(301, 308)
        ),
        definition(308, "negative_control", effect_size=None),
        *(
            definition(code, "positive_control", effect_size=1.0 + code % 3)
            for code in range(501, 509)
        ),
    ]
    comparisons = [
        (21, 22, " 41;;x;302;41\n; 499", "110;9", None),
        (21, 22, "42;1234567890123456789", "131", ""),
        (23, 21, "41", "141", "140; 210;299"),
        (22, 22, "41", None, None),
        (21, 29, "", None, "tbd"),
    ]
    columns = (
        "target_id",
        "comparator_id",
        "outcome_ids",
        "excluded_concept_ids",
        "included_concept_ids",
    )
    comorbidities = [
        *[("charlson", "kidney", 1, 220, True)] * 2,
        *(
            ("charlson", "kidney", 3, 222),
            ("charlson", "unlisted", 6, 299),
            ("charlson", "nobody's", 2, 9),
        ),
        *(("chads2_vasc", "kidney", 2, 221), ("chads2", "unused", 1, 231)),
    ]
    return {
        "comorbidity_item": [
            comorbidity_item(*comorbidity) for comorbidity in comorbidities
        ],
        "concept_set": [
            {**item, "item_id": item_id} for item_id, item in enumerate(items)
        ],
        "cohort_definition": definitions,
        "comparison": [dict(zip(columns, row)) for row in comparisons],
    }


def _random_day(rng: random.Random, first_year: int = -2, last_year: int = 6) -> int:
    grid_day = 365 * rng.randint(first_year, last_year) + rng.choice(
        (0, 0, 30, 90, 180, 335)
    )
    return grid_day + rng.choice((-1, 0, 0, 1))


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    return records + rng.sample(records, len(records) // 10)


def _generate_records(rng: random.Random) -> dict[str, list[dict]]:
    def sample_person_id() -> int:
        return SKEWED_PERSON_ID if rng.random() < 1 / 3 else rng.choice(PERSONS)

    persons = [
        person(
            person_id,
            rng.choice((1935, 1948, 1952, 1962, 1963, 2019)),
            rng.choice((8532,) * 8 + (8507, 0)),
            month_of_birth=rng.choice((None, 1, 2, 2, 13)),
            day_of_birth=rng.choice((None, 0, 1, 29, 31)),
            race_concept_id=rng.choice((0, 91, 92)),
        )
        for person_id in PERSONS
        if person_id % 40 and person_id != SKEWED_PERSON_ID
    ]
    periods = [
        period(_random_day(rng, -4, -3), _random_day(rng, 3, 7), person_id)
        for person_id in PERSONS
        if person_id % 30
    ]
    periods += [
        period(_random_day(rng, -3, 3), _random_day(rng, 0, 7), rng.choice(PERSONS))
        for _ in range(300)
    ]
    exposures = []
    for record_no in range(9000):
        start = _random_day(rng)
        end = rng.choice(
            (None, start - 3, start, start + 29, start + 30, start + 90, start + 365)
        )
        supply = rng.choice((None, -1, 0, 1, 2, 4, 4, 30))
        source = rng.choice((None, 0, 0, 111, 131))
        exposures.append(
            exposure(
                rng.choice(DRUGS),
                start,
                end,
                supply,
                sample_person_id(),
                source,
                record_no,
            )
        )
    conditions = [
        condition(
            rng.choice(CONDITIONS), _random_day(rng), sample_person_id(), record_no
        )
        for record_no in range(6000)
    ]
    conditions += [
        condition(201, _random_day(rng, -3, -2), person_id) for person_id in PERSONS
    ]
    procedures = [
        {
            "person_id": sample_person_id(),
            "procedure_concept_id": rng.choice((0, 302, 305, 77)),
            "procedure_date": day(_random_day(rng)),
        }
        for _ in range(600)
    ]
    return {
        "person": [person(SKEWED_PERSON_ID), *persons],
        "observation_period": _with_duplicates(
            rng, [period(-2000, 3000, SKEWED_PERSON_ID), *periods]
        ),
        "drug_exposure": _with_duplicates(rng, exposures),
        "condition_occurrence": _with_duplicates(rng, conditions),
        "procedure_occurrence": _with_duplicates(rng, procedures),
    }


def _generate_scored_population(rng: random.Random) -> dict[str, list[dict]]:
    studies = {
        1: (
            700,
            lambda: (
                rng.choice((None, 0.0, 1.0, math.nan))
                if rng.random() < 0.05
                else rng.betavariate(2, 3)
            ),
        ),
        2: (
            200,
            lambda: rng.choice((0.11, 0.52, 0.52, 0.52, 0.52, 0.52, 0.52, 0.52, 0.91)),
        ),
        3: (40, lambda: 0.4),
        4: (20, lambda: None),
        5: (3, rng.random),
        6: (1, lambda: 0.999),
        7: (30, lambda: rng.random() / 1e6),
        -8: (60, lambda: 0.5 + rng.random() / 1e3),
    }
    population = []
    for study_id, (size, sample_score) in studies.items():
        for _ in range(size):
            score = sample_score()
            row = {
                "row_id": 2**60 + len(population),
                "study_id": study_id,
                "subject_id": rng.choice(
                    (SKEWED_PERSON_ID, rng.choice(PERSONS), rng.choice(PERSONS))
                ),
                "cohort_start_date": day(_random_day(rng)),
                "treatment": int(rng.random() < (0.5 if score is None else score)),
                "survival_time": rng.choice(
                    (1, 50, 100, 250, 300, rng.randint(1, 600 // abs(study_id)))
                ),
                "outcome_count": rng.choice((0, 0, 1, 3)),
                "propensity_score": score,
            }
            population.append(row)
    return {"scored_population": population}


def _generate_estimates(rng: random.Random) -> dict[str, list[dict]]:
    def maybe_corrupt(value: float) -> float | None:
        return (
            rng.choice((None, math.nan, math.inf, 0.0, 1.0, 250.0))
            if rng.random() < 0.07
            else value
        )

    estimates = []
    for database_id in ('Süd, "east"', " padded ", "padded", "", "two\nlines"):
        for analysis_id in (1, 2, 3):
            for outcome_id in (41, 42, 499, *range(301, 309), *range(501, 509)):
                for subgroup in (None, *rng.sample(SUBGROUPS, rng.randint(0, 2))):
                    true_log_rr = (
                        math.log(1 + outcome_id % 3) if outcome_id > 500 else 0
                    )
                    se = rng.choice((0.02, 0.1, 0.7))
                    log_rr = rng.gauss(
                        0.1 + 0.9 * true_log_rr,
                        math.hypot(se, 0.15 * (analysis_id - 1)),
                    )
                    values = {
                        "rr": math.exp(log_rr),
                        "ci95_lb": math.exp(log_rr - 2 * se),
                        "p": rng.random(),
                    }
                    values |= {
                        "ci95_ub": math.exp(log_rr + 2 * se),
                        "log_rr": log_rr,
                        "se": se,
                    }
                    counts = {
                        f"{arm}_{name}": rng.choice(
                            (0, 1, 4, 5, 1234, 1234567, 0 if name == "days" else -5)
                        )
                        for name in ("subjects", "days", "outcomes")
                        for arm in ("target", "comparator")
                    }
                    key = {
                        "database_id": database_id,
                        "analysis_id": analysis_id,
                        "subgroup": subgroup,
                    }
                    estimates.append(
                        estimate(
                            outcome_id,
                            **key,
                            **counts,
                            **{k: maybe_corrupt(v) for k, v in values.items()},
                        )
                    )
    return {"site_estimate": _with_duplicates(rng, estimates)}
