"""Study drug prescriptions, patient demographics and monthly prescription volumes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.functions.persons import birth_date, age_in_years, gender_label
from carelines.operators.definitions import (
    DRUG_CLASS,
    get_criteria_concepts,
    filter_by_kind,
)
from carelines.operators.joins import materialise_lookup, salted_join


def build_prescription_cohorts(
    drug_exposure: DataFrame, definitions: DataFrame, concept_sets: DataFrame
) -> DataFrame:
    """Return one row per prescription and matching drug class dose form whose minimum days supply it meets.

    unit_days is the duration of one dose unit of that form. Requires no shuffle and supports streaming input.
    """
    dose_forms = get_criteria_concepts(
        filter_by_kind(definitions, DRUG_CLASS), concept_sets
    ).selectExpr(
        "cohort_id AS class_id",
        "concept_id AS drug_concept_id",
        "min_supply",
        "unit_days",
    )
    return (
        drug_exposure.join(materialise_lookup(dose_forms), "drug_concept_id")
        .where("days_supply >= min_supply")
        .selectExpr(
            "class_id",
            "person_id AS subject_id",
            "drug_exposure_id",
            "drug_concept_id",
            "drug_exposure_start_date AS start_date",
            "drug_exposure_end_date AS end_date",
            "days_supply",
            "unit_days",
        )
    )


def get_observed_persons(
    persons: DataFrame, periods: DataFrame, start: date, end: date
) -> DataFrame:
    """Return gender, birth date and observation period of persons observed from the `start` year to the `end` year.

    If several periods qualify, the earliest is used, with ties broken by the longest.
    """
    spanning_periods = (
        periods.where(
            f"period_start <= DATE'{start.year}-12-31' AND period_end >= DATE'{end.year}-01-01'"
        )
        .groupBy("subject_id")
        .agg(
            F.expr("min(period_start) AS period_start"),
            F.expr(
                "min_by(period_end, struct(period_start, -unix_date(period_end))) AS period_end"
            ),
        )
    )
    demographics = persons.select(
        "subject_id", gender_label().alias("gender"), birth_date().alias("birth_date")
    )
    return demographics.join(spanning_periods, "subject_id")


def get_person_demographics(
    observed_persons: DataFrame, prescriptions: DataFrame
) -> DataFrame:
    """Filter the output of `get_observed_persons` to persons who were prescribed a study drug."""
    return observed_persons.join(
        prescriptions.select("subject_id").distinct(), "subject_id"
    )


def get_prescriptions_with_age(
    prescriptions: DataFrame, observed_persons: DataFrame
) -> DataFrame:
    """Return the prescriptions of `observed_persons` with gender, start and end month, and exact age at the start."""
    return (
        salted_join(prescriptions, observed_persons, "subject_id")
        .withColumn("age", age_in_years("birth_date", "start_date"))
        .selectExpr(
            "class_id",
            "subject_id",
            "drug_exposure_id",
            "start_date",
            "end_date",
            "gender",
            "trunc(start_date, 'month') AS start_month",
            "trunc(end_date, 'month') AS end_month",
            "age",
        )
    )


def aggregate_monthly_prescriptions(
    prescriptions: DataFrame,
    observed_persons: DataFrame,
    definitions: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Count prescriptions, persons and covered days per drug class and month for `observed_persons`.

    Months without prescriptions are zero-filled. Prescriptions are pre-aggregated per person and month before the
    join to persons to avoid hot keys.
    """
    first_day_sql = f"DATE'{start.replace(day=1)}'"
    month_spine = filter_by_kind(definitions, DRUG_CLASS).selectExpr(
        "cohort_id AS class_id",
        f"explode(sequence({first_day_sql}, DATE'{end}', INTERVAL 1 MONTH)) AS month_start",
    )
    volumes = (
        prescriptions.where(
            f"start_date >= {first_day_sql} AND start_date <= last_day(DATE'{end}')"
        )
        .groupBy(
            "class_id",
            F.expr("trunc(start_date, 'month') AS month_start"),
            "subject_id",
        )
        .agg(
            F.expr("count(*) AS own"),
            F.expr("sum(datediff(end_date, start_date) + 1) AS days"),
        )
        .join(observed_persons, "subject_id", "left_semi")
        .groupBy("class_id", "month_start")
        .agg(
            F.expr("sum(own) AS prescriptions"),
            F.expr("count(*) AS persons"),
            F.expr("sum(days) AS covered_days"),
        )
    )
    return month_spine.join(volumes, ["class_id", "month_start"], "left").fillna(0)
