"""Column expressions that derive gender, date of birth and age from the person table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender concept IDs in the common data model.
FEMALE = 8532
MALE = 8507

# A missing birth month or day is imputed as the middle of the year or month.
DEFAULT_BIRTH_MONTH = 7
DEFAULT_BIRTH_DAY = 15

MIN_STUDY_AGE = 50


def gender_label() -> Column:
    """Map `gender_concept_id` to 'MALE', 'FEMALE' or 'UNKNOWN'."""
    return F.expr(
        f"CASE gender_concept_id WHEN {MALE} THEN 'MALE' WHEN {FEMALE} THEN 'FEMALE' ELSE 'UNKNOWN' END"
    )


def birth_date() -> Column:
    """Return the date of birth, or null for an invalid date such as 30 February."""
    month = f"coalesce(month_of_birth, {DEFAULT_BIRTH_MONTH})"
    day = f"coalesce(nullif(day_of_birth, 0), {DEFAULT_BIRTH_DAY})"
    return F.expr(
        f"date(try_make_timestamp_ntz(year_of_birth, {month}, {day}, 0, 0, 0))"
    )


def age_in_years(dob: str, as_of: str) -> Column:
    """Return the age in completed years. A 29 February birthday falls on 1 March in non-leap years."""
    before_birthday = (
        f"100 * month({as_of}) + day({as_of}) < 100 * month({dob}) + day({dob})"
    )
    return F.expr(f"year({as_of}) - year({dob}) - int({before_birthday})")


def is_eligible(as_of: str) -> Column:
    """Check whether the person is female and reaches the minimum study age by the calendar year of `as_of`."""
    return F.expr(
        f"gender_concept_id = {FEMALE} AND year({as_of}) - year_of_birth >= {MIN_STUDY_AGE}"
    )
