"""Target-comparator drug pairs and their outcomes, members and covariates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelines.functions.text import parse_id_list, find_invalid_ids
from carelines.layout import PAIR_KEY, QUESTION_KEY
from carelines.operators.covariates import (
    ANALYSIS_ID_EXPR,
    COVARIATE_CODE_EXPR,
    CONDITION_GROUP,
    DRUG_GROUP,
    build_default_covariates,
)
from carelines.operators.definitions import NEGATIVE_CONTROL, filter_by_kind
from carelines.operators.joins import materialise_lookup
from carelines.operators.staging import materialise
from carelines.operators.vocabulary import expand_descendants
from carelines.sources.database import Database

# A covariate is kept only if its prevalence among a pair's members is at least 1 / RARE_COVARIATE_DIVISOR.
RARE_COVARIATE_DIVISOR = 1000


def pairs(comparison: DataFrame) -> DataFrame:
    """Return the distinct target-comparator pairs; a pair may span several rows in the settings."""
    return comparison.select(*PAIR_KEY).distinct()


def with_cohort_names(df: DataFrame, definitions: DataFrame, *roles: str) -> DataFrame:
    """Add a `<role>_name` column for each `<role>_id`; the name is null if the id is undefined."""
    for role in roles:
        names = definitions.selectExpr(
            f"cohort_id AS {role}_id", f"cohort_name AS {role}_name"
        )
        df = df.join(names, f"{role}_id", "left").selectExpr(
            *df.columns, f"{role}_name"
        )
    return df


def get_pair_negative_controls(
    comparison: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Return each pair's negative controls: those listed in its control_ids, or all controls if no id is listed.

    Controls are set per pair because an outcome unaffected by one pair's drugs may be a side effect of another's.
    Ids that are not negative controls are ignored.
    """
    all_control_ids = (
        filter_by_kind(definitions, NEGATIVE_CONTROL)
        .agg(F.collect_list("cohort_id"))
        .scalar()
    )
    return (
        comparison.groupBy(*PAIR_KEY)
        .agg(F.flatten(F.collect_list(parse_id_list("control_ids"))).alias("chosen"))
        .withColumn("defined", all_control_ids)
        .selectExpr(
            *PAIR_KEY,
            "explode(IF(size(chosen) = 0, defined, array_intersect(defined, chosen))) AS outcome_id",
        )
    )


def get_comparison_outcomes(comparison: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return each pair's listed outcomes (flagged of_interest) and negative controls, with cohort names."""
    listed_outcomes = comparison.select(
        *PAIR_KEY, F.explode(parse_id_list("outcome_ids")).alias("outcome_id")
    )
    negative_controls = get_pair_negative_controls(comparison, definitions)
    outcomes = (
        listed_outcomes.withColumn("listed", F.lit(True))
        .unionByName(negative_controls.withColumn("listed", F.lit(False)))
        .groupBy(*QUESTION_KEY)
        .agg(F.expr("bool_or(listed) AS of_interest"))
    )
    return with_cohort_names(outcomes, definitions, "target", "comparator", "outcome")


def find_settings_errors(database: Database) -> DataFrame:
    """Return the errors in the comparison settings that need a manual fix: malformed ids and undefined ids."""
    settings = database.comparison.selectExpr(
        *PAIR_KEY,
        """stack(6,
            'target_id', 'cohort', string(target_id),
            'comparator_id', 'cohort', string(comparator_id),
            'outcome_ids', 'cohort', outcome_ids,
            'control_ids', 'control', control_ids,
            'excluded_concept_ids', 'concept', excluded_concept_ids,
            'included_concept_ids', 'concept', included_concept_ids) AS (setting, refers_to, text)""",
    )
    controls = filter_by_kind(database.cohort_definition, NEGATIVE_CONTROL)
    valid_ids = (
        database.cohort_definition.selectExpr(
            "'cohort' AS refers_to", "cohort_id AS id"
        )
        .unionByName(controls.selectExpr("'control' AS refers_to", "cohort_id AS id"))
        .unionByName(
            database.concept.selectExpr("'concept' AS refers_to", "concept_id AS id")
        )
    )
    malformed_ids = settings.withColumn("piece", F.explode(find_invalid_ids("text")))
    undefined_ids = settings.withColumn("id", F.explode(parse_id_list("text"))).join(
        valid_ids, ["refers_to", "id"], "left_anti"
    )
    return (
        malformed_ids.selectExpr(
            *PAIR_KEY, "setting", "piece", "'unreadable' AS problem"
        )
        .unionByName(
            undefined_ids.selectExpr(
                *PAIR_KEY, "setting", "string(id) AS piece", "'undefined' AS problem"
            )
        )
        .distinct()
    )


def get_pair_members(new_users: DataFrame, comparison: DataFrame) -> DataFrame:
    """Return the new users in both arms of each pair, with treatment (1 for the target) and in_both columns.

    The arms are joined as a lookup table, so new users stay partitioned by person and no task gets an entire cohort.
    """
    arms = pairs(comparison).selectExpr(
        *PAIR_KEY, "stack(2, target_id, 1, comparator_id, 0) AS (cohort_id, treatment)"
    )
    arm_count = F.count("*").over(Window.partitionBy(*PAIR_KEY, "subject_id"))
    return new_users.join(materialise_lookup(arms), "cohort_id").withColumn(
        "in_both", arm_count > 1
    )


def build_comparison_covariates(
    members: DataFrame, database: Database, use_lists: bool = True
) -> DataFrame:
    """Build each pair's propensity model features: one row per member and covariate, excluding members of both arms.

    Covariates too rare to be informative are dropped. With `use_lists`, `filter_by_concept_lists` is also applied.
    A person's history is read once per start date, however many pairs they are in. `members` should be materialised.
    """
    index_df = members.where("NOT in_both").selectExpr(
        *PAIR_KEY, "subject_id", "treatment", "cohort_start_date AS index_date"
    )
    join_keys = ["subject_id", "index_date"]
    grouped_covariates = build_default_covariates(
        index_df.select(*join_keys).distinct(), database
    ).groupBy(*join_keys)
    member_covariates = materialise(
        index_df.join(
            grouped_covariates.agg(
                F.expr("collect_list(covariate_id) AS covariate_ids")
            ),
            join_keys,
        )
    )
    features = member_covariates.withColumn("covariate_id", F.explode("covariate_ids"))
    frequent_covariates = (
        features.groupBy(*PAIR_KEY, "covariate_id")
        .agg(F.expr("count(*) AS holders"))
        .join(
            index_df.groupBy(*PAIR_KEY).agg(F.expr("count(*) AS members")),
            list(PAIR_KEY),
        )
        .where(f"holders * {RARE_COVARIATE_DIVISOR} >= members")
        .select(*PAIR_KEY, "covariate_id")
    )
    selected_covariates = (
        filter_by_concept_lists(frequent_covariates, database)
        if use_lists
        else frequent_covariates
    )
    return features.join(
        materialise_lookup(selected_covariates), selected_covariates.columns
    ).select(*PAIR_KEY, "subject_id", "covariate_id", "treatment")


def filter_by_concept_lists(df: DataFrame, database: Database) -> DataFrame:
    """Keep rows whose covariate_id is allowed by their pair's excluded and included concept lists.

    The lists apply only to condition and drug groups, and are used to exclude the treatments themselves from a model.
    """
    listed_concepts = database.comparison.selectExpr(
        *PAIR_KEY,
        "stack(2, true, excluded_concept_ids, false, included_concept_ids) AS (excluded, ids)",
    ).select(*PAIR_KEY, "excluded", F.explode(parse_id_list("ids")).alias("concept_id"))
    exclusion_flags = (
        listed_concepts.unionByName(
            expand_descendants(listed_concepts, database.concept_ancestor)
        )
        .groupBy(*PAIR_KEY, F.expr("concept_id AS code"))
        .agg(F.expr("bool_or(excluded) AS excluded"))
    )
    pair_defaults = listed_concepts.groupBy(*PAIR_KEY).agg(
        F.expr("bool_or(NOT excluded) AS unlisted_excluded")
    )
    return (
        df.withColumn("code", F.expr(COVARIATE_CODE_EXPR))
        .join(exclusion_flags, [*PAIR_KEY, "code"], "left")
        .join(pair_defaults, list(PAIR_KEY), "left")
        .where(
            f"{ANALYSIS_ID_EXPR} NOT IN {CONDITION_GROUP, DRUG_GROUP} OR NOT coalesce(excluded, unlisted_excluded, false)"
        )
        .select(*df.columns)
    )


def get_exposure_date_ranges(new_users: DataFrame) -> DataFrame:
    """Return the earliest and latest treatment start date of each new-user cohort."""
    return new_users.groupBy(F.expr("cohort_id AS exposure_id")).agg(
        F.expr("min(cohort_start_date) AS min_date"),
        F.expr("max(cohort_start_date) AS max_date"),
    )


def get_comparison_date_ranges(
    date_ranges: DataFrame, comparison: DataFrame
) -> DataFrame:
    """Return each pair's per-arm date ranges (from `get_exposure_date_ranges`) and the overall range covering both."""
    summary = pairs(comparison)
    for arm in ("target", "comparator"):
        summary = summary.join(
            date_ranges.toDF(f"{arm}_id", f"{arm}_min_date", f"{arm}_max_date"),
            f"{arm}_id",
            "left",
        )
    return summary.selectExpr(
        *PAIR_KEY,
        "* EXCEPT (target_id, comparator_id)",
        "least(target_min_date, comparator_min_date) AS min_date",
        "greatest(target_max_date, comparator_max_date) AS max_date",
    )
