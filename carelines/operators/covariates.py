"""Baseline covariates from the year up to an index date, and their summary statistics.

`index_df` is any DataFrame of distinct rows with subject_id and index_date; its other columns are passed through.
It is read more than once, so it should be materialised. A covariate id is 1000 * code + analysis.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelines.functions.statistics import percentiles
from carelines.operators import records
from carelines.operators.joins import skew_join
from carelines.operators.look_back import (
    RollupFn,
    count_prior_year_events,
    join_prior_year_events,
)
from carelines.operators.staging import union_all
from carelines.sources.database import Database

GENDER = 1
AGE_GROUP = 3
RACE = 4
ETHNICITY = 5
CONDITION_GROUP = 210
DRUG_GROUP = 410
ANALYSIS_NAMES = {
    GENDER: "Gender",
    AGE_GROUP: "Age group",
    RACE: "Race",
    ETHNICITY: "Ethnicity",
    CONDITION_GROUP: "Condition groups in the prior year",
    DRUG_GROUP: "Drug groups in the prior year",
}
ANALYSIS_ID_EXPR = "int(pmod(covariate_id, 1000))"
COVARIATE_CODE_EXPR = "(covariate_id - pmod(covariate_id, 1000)) DIV 1000"

AGE_GROUP_YEARS = 5

_COVARIATE_ID_EXPR = "1000 * code + analysis AS covariate_id"
_PERCENTILES = {
    "p10_value": 0.1,
    "p25_value": 0.25,
    "median_value": 0.5,
    "p75_value": 0.75,
    "p90_value": 0.9,
}


def _build_demographic_covariates(index_df: DataFrame, person: DataFrame) -> DataFrame:
    stack_expr = f"""stack(4,
        {GENDER}, nullif(gender_concept_id, 0),
        {AGE_GROUP}, floor((year(index_date) - year_of_birth) / {AGE_GROUP_YEARS}),
        {RACE}, nullif(race_concept_id, 0),
        {ETHNICITY}, nullif(ethnicity_concept_id, 0)) AS (analysis, code)"""
    return (
        index_df.join(records.persons(person), "subject_id")
        .selectExpr(*index_df.columns, stack_expr)
        .where("code IS NOT NULL")
        .selectExpr(*index_df.columns, _COVARIATE_ID_EXPR)
    )


def _get_coded_events(database: Database) -> DataFrame:
    conditions = records.conditions(
        database.condition_occurrence, f"{CONDITION_GROUP} AS analysis"
    )
    drugs = records.drugs(database.drug_exposure, f"{DRUG_GROUP} AS analysis")
    return conditions.unionByName(drugs).where("concept_id != 0")


def _make_concept_rollup(database: Database) -> RollupFn:
    """Return a transform that replaces concept_id and analysis with covariate ids for the concept and its ancestors."""
    ancestors = database.concept_ancestor.where("ancestor_concept_id != 0").selectExpr(
        "descendant_concept_id AS concept_id", "ancestor_concept_id AS code"
    )

    def roll_up_concepts(events: DataFrame) -> DataFrame:
        passthrough_columns = events.drop("concept_id", "analysis").columns
        return skew_join(events, ancestors, "concept_id").selectExpr(
            *passthrough_columns, _COVARIATE_ID_EXPR
        )

    return roll_up_concepts


def build_default_covariates(index_df: DataFrame, database: Database) -> DataFrame:
    """Return one row per index row and covariate_id, covering demographics, condition groups and drug groups."""
    group_covariates = join_prior_year_events(
        index_df, _get_coded_events(database), _make_concept_rollup(database)
    )
    return _build_demographic_covariates(index_df, database.person).unionByName(
        group_covariates
    )


def count_subjects_by_covariate(
    index_df: DataFrame, keys: Sequence[str], database: Database
) -> DataFrame:
    """Count subjects (`holders`) per group and covariate_id, for the covariates of `build_default_covariates`.

    Each index row is weighted by its `subjects` column.
    """
    group_counts = count_prior_year_events(
        index_df, keys, _get_coded_events(database), _make_concept_rollup(database)
    )
    demographics = _build_demographic_covariates(index_df, database.person).selectExpr(
        *keys, "covariate_id", "subjects AS holders"
    )
    return (
        group_counts.unionByName(demographics)
        .groupBy(*keys, "covariate_id")
        .agg(F.expr("sum(holders) AS holders"))
    )


def with_covariate_names(df: DataFrame, concept: DataFrame) -> DataFrame:
    """Add covariate_name: an age range such as '65-69', or the concept name if the code is in the vocabulary."""
    age_range = (
        f"concat({AGE_GROUP_YEARS} * code, '-', {AGE_GROUP_YEARS} * (code + 1) - 1)"
    )
    return (
        df.selectExpr("*", f"{COVARIATE_CODE_EXPR} AS code")
        .join(concept.selectExpr("concept_id AS code", "concept_name"), "code", "left")
        .selectExpr(
            *df.columns,
            f"IF({ANALYSIS_ID_EXPR} = {AGE_GROUP}, {age_range}, concept_name) AS covariate_name",
        )
    )


def summarize_binary_covariates(
    covariates: DataFrame, index_df: DataFrame, keys: Sequence[str], concept: DataFrame
) -> DataFrame:
    """Compute the count and proportion of index rows with each covariate, per group."""
    group_sizes = index_df.groupBy(*keys).agg(F.expr("count(*) AS size"))
    counts = (
        covariates.groupBy(*keys, "covariate_id")
        .agg(F.expr("count(*) AS persons"))
        .join(group_sizes, list(keys))
    )
    return with_covariate_names(counts, concept).selectExpr(
        *keys,
        "covariate_id",
        f"{ANALYSIS_ID_EXPR} AS analysis_id",
        "covariate_name",
        "persons",
        "persons / size AS mean_value",
    )


def build_continuous_covariates(index_df: DataFrame, database: Database) -> DataFrame:
    """Return four measures per index row: age and prior-year counts of distinct conditions, drugs and procedures."""
    domains = {
        "conditions": records.conditions(database.condition_occurrence),
        "drugs": records.drugs(database.drug_exposure),
        "procedures": records.get_procedure_events(database.procedure_occurrence),
    }
    events = union_all(
        df.withColumn("domain", F.lit(domain_id))
        for domain_id, df in enumerate(domains.values())
    )
    domain_counts = (
        join_prior_year_events(index_df, events.where("concept_id != 0"))
        .groupBy(*index_df.columns)
        .agg(
            *(
                F.expr(f"count_if(domain = {domain_id}) AS {name}")
                for domain_id, name in enumerate(domains)
            )
        )
    )
    return (
        index_df.join(domain_counts, index_df.columns, "left")
        .fillna(0, list(domains))
        .join(records.persons(database.person), "subject_id", "left")
        .selectExpr("*", "year(index_date) - year_of_birth AS age")
        .unpivot(index_df.columns, ["age", *domains], "measure", "value")
    )


def summarize_continuous_covariates(
    measures: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact percentiles of each integer measure, per group."""
    return measures.groupBy(*keys, "measure").agg(
        F.expr("count(*) AS persons"),
        F.expr("avg(value) AS mean_value"),
        F.expr("stddev_samp(value) AS sd_value"),
        F.expr("double(min(value)) AS min_value"),
        *percentiles("value", _PERCENTILES),
        F.expr("double(max(value)) AS max_value"),
    )
