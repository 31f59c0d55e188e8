"""Declarative entry criteria and inclusion rules for drug cohorts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from carelines.functions.persons import FEMALE, MIN_STUDY_AGE
from carelines.operators.cohorts import DIAGNOSIS_SET
from carelines.operators.definitions import DRUG_CLASS, NEW_USER

DRUGS, CONDITIONS, PROCEDURES = COUNTED_TABLES = (
    "drug_exposure",
    "condition_occurrence",
    "procedure_occurrence",
)

# Placeholder for a rule's set_name that resolves to the barred_set of each cohort's definition.
EXCLUDED_SET_PLACEHOLDER = "<barred_set>"
PRIOR_FRACTURE_SET = "prior_fracture"

# The rules that a cohort entry passes are stored as a bigint bitmask, which limits their number.
MAX_RULES = 62


@dataclass(frozen=True)
class InclusionRule:
    """Require at least, or `exactly`, `count` records of a concept set in a lookback window before cohort entry.

    The window runs from `from_days_before` to `to_days_before` days before entry, inclusive, and never starts before
    the observation period. Records are deduplicated by id, and procedures by concept and day. `min_age` counts only
    records from the year the person reaches that age onwards; `gender` counts only records of persons of that gender.
    """

    table: str
    set_name: str | None
    count: int = 1
    exactly: bool = False
    from_days_before: int | None = None
    to_days_before: int = 0
    min_age: int | None = None
    gender: int | None = None

    def __post_init__(self) -> None:
        if self.table not in COUNTED_TABLES:
            raise ValueError(
                f"a rule counts records of {', '.join(COUNTED_TABLES)}, not of {self.table!r}"
            )
        if self.count < 0 or (
            self.from_days_before is not None
            and self.from_days_before < self.to_days_before
        ):
            raise ValueError(
                f"a rule needs a count from 0 and a window that does not end before it begins: {self}"
            )

    @property
    def needs_count(self) -> bool:
        """Whether the rule needs a record count rather than just an existence check."""
        return self.count + self.exactly > 1


@dataclass(frozen=True)
class EntryCriteria:
    """Inclusion rules per kind of drug cohort, indexed from 0, and required observation days around cohort entry."""

    drug_class_rules: Sequence[InclusionRule] = ()
    new_user_rules: Sequence[InclusionRule] = ()
    observed_before: int = 0
    observed_after: int = 0

    def __post_init__(self) -> None:
        if max(len(self.drug_class_rules), len(self.new_user_rules)) > MAX_RULES:
            raise ValueError(f"a cohort can have at most {MAX_RULES} rules")

    def for_kinds(self, *kinds: str) -> EntryCriteria:
        """Return a copy with only the rules for the given cohort kinds."""
        return replace(
            self,
            drug_class_rules=self.drug_class_rules if DRUG_CLASS in kinds else (),
            new_user_rules=self.new_user_rules if NEW_USER in kinds else (),
        )

    def numbered(self) -> Iterator[tuple[bool, int, InclusionRule]]:
        """Yield (is_new_user, rule_index, rule) for each rule."""
        for is_new_user, rules in (
            (False, self.drug_class_rules),
            (True, self.new_user_rules),
        ):
            for rule_index, rule in enumerate(rules):
                yield is_new_user, rule_index, rule


UNRESTRICTED_CRITERIA = EntryCriteria()

# Drug class cohorts require a prior diagnosis. New users must be women diagnosed at age 50 or later, with no prior
# exposure to an excluded drug and no prior fracture.
STUDY_CRITERIA = EntryCriteria(
    drug_class_rules=[InclusionRule(CONDITIONS, DIAGNOSIS_SET)],
    new_user_rules=[
        InclusionRule(CONDITIONS, DIAGNOSIS_SET, min_age=MIN_STUDY_AGE, gender=FEMALE),
        InclusionRule(DRUGS, EXCLUDED_SET_PLACEHOLDER, 0, exactly=True),
        InclusionRule(CONDITIONS, PRIOR_FRACTURE_SET, 0, exactly=True),
    ],
)

# Sensitivity analysis: at least two diagnoses, a 365-day washout for excluded drugs, no prior fracture, and
# observation for 365 days before and 30 days after entry.
CONFIRMED_CRITERIA = EntryCriteria(
    new_user_rules=[
        InclusionRule(CONDITIONS, DIAGNOSIS_SET, 2),
        InclusionRule(
            DRUGS, EXCLUDED_SET_PLACEHOLDER, 0, exactly=True, from_days_before=365
        ),
        InclusionRule(CONDITIONS, PRIOR_FRACTURE_SET, 0, exactly=True),
    ],
    observed_before=365,
    observed_after=30,
)
