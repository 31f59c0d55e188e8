"""Build drug exposure cohorts: entry events, inclusion rules, eras and cohort exits.

All cohorts share one scan of each record table, aggregated in bounded tasks to one row per person, day and concept
group. Inclusion rules are evaluated as running counts over each person's days instead of joining entries to prior
records. The cost per person therefore scales with the number of days and is never quadratic in their record count.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelines.operators import records
from carelines.operators.cohorts import COHORT_COLUMNS
from carelines.operators.definitions import NEW_USER
from carelines.operators.intervals import (
    era_bucket_expr,
    merge_daily_spans,
    with_era_start,
)
from carelines.operators.joins import materialise_lookup
from carelines.operators.rules import (
    UNRESTRICTED_CRITERIA,
    EXCLUDED_SET_PLACEHOLDER,
    CONDITIONS,
    COUNTED_TABLES,
    DRUGS,
    PROCEDURES,
    EntryCriteria,
    InclusionRule,
)
from carelines.operators.staging import create_local_frame
from carelines.sources.database import Database

_MEMBER_KEY = ("subject_id", "cohort_id")
_CONCEPT_KEY = ["table_no", "concept_id"]


def build_concept_role_lookup(
    definitions: DataFrame,
    concept_sets: DataFrame,
    criteria: EntryCriteria = UNRESTRICTED_CRITERIA,
) -> DataFrame:
    """Map each concept to its `roles`: the drug cohorts that it defines or whose inclusion rules count it.

    Concepts with the same table and roles are interchangeable, and `stand_in` is their representative concept ID.
    """
    rules = create_local_frame(
        definitions.sparkSession,
        [
            (*rule_key, COUNTED_TABLES.index(rule.table), rule.set_name)
            for *rule_key, rule in criteria.numbered()
        ],
        "new_user boolean, rule_no int, table_no int, set_name string",
    )
    cohorts = definitions.selectExpr("*", f"kind = '{NEW_USER}' AS new_user")
    exposure_sets = cohorts.selectExpr(
        "*", _table_index_expr(DRUGS), "inline(criteria)"
    )
    rule_set_name = F.when(
        F.col("set_name") == EXCLUDED_SET_PLACEHOLDER, F.col("barred_set")
    ).otherwise(F.col("set_name"))
    return materialise_lookup(
        exposure_sets.unionByName(
            cohorts.join(rules, "new_user").withColumn("set_name", rule_set_name),
            allowMissingColumns=True,
        )
        .join(concept_sets, "set_name")
        .groupBy(*_CONCEPT_KEY)
        .agg(
            F.expr(
                "sort_array(collect_set(struct(cohort_id, new_user, gap_days, rule_no, min_supply))) AS roles"
            )
        )
        .withColumn(
            "stand_in",
            F.min("concept_id").over(Window.partitionBy("table_no", "roles")),
        )
    )


def _table_index_expr(table: str) -> str:
    return f"{COUNTED_TABLES.index(table)} AS table_no"


def _get_coded_exposures(drug_exposure: DataFrame) -> DataFrame:
    """Return each exposure's span (`day` to `last_day`) twice: for its mapped concept and for its source concept."""
    return drug_exposure.selectExpr(
        _table_index_expr(DRUGS),
        "person_id AS subject_id",
        "drug_exposure_id AS record_id",
        "days_supply",
        "drug_exposure_start_date AS day",
        """greatest(drug_exposure_start_date, coalesce(
               drug_exposure_end_date, drug_exposure_start_date + coalesce(days_supply, 1))) AS last_day""",
        "posexplode(array(drug_concept_id, drug_source_concept_id)) AS (by_source, concept_id)",
    )


def _get_required_tables(criteria: EntryCriteria) -> set[str]:
    return {DRUGS, records.PERIODS, *(rule.table for *_, rule in criteria.numbered())}


def _get_coded_records(database: Database, criteria: EntryCriteria) -> DataFrame:
    """Union the coded drug exposures with the records of any other table used by an inclusion rule."""
    coded_records = _get_coded_exposures(database.drug_exposure)
    for table, to_events, id_column in (
        (CONDITIONS, records.conditions, "condition_occurrence_id"),
        (PROCEDURES, records.get_procedure_events, "procedure_concept_id"),
    ):
        if table in _get_required_tables(criteria):
            events = to_events(
                getattr(database, table),
                _table_index_expr(table),
                f"{id_column} AS record_id",
            )
            coded_records = coded_records.unionByName(
                events.withColumn("by_source", F.lit(0)), allowMissingColumns=True
            )
    return coded_records


def _explode_roles(coded_records: DataFrame, roles: DataFrame) -> DataFrame:
    """Explode records to one row per role. Source concepts extend eras but don't count for cohort entry or rules."""
    exploded = coded_records.join(roles, _CONCEPT_KEY).selectExpr(
        *coded_records.columns, "inline(roles)"
    )
    return exploded.where("by_source = 0 OR rule_no IS NULL")


def get_cohort_exposures(drug_exposure: DataFrame, roles: DataFrame) -> DataFrame:
    """Return each exposure for every cohort whose eras it contributes to, possibly twice. Supports streaming input."""
    return _explode_roles(_get_coded_exposures(drug_exposure), roles).where(
        "rule_no IS NULL"
    )


def build_drug_eras(drug_exposure: DataFrame, roles: DataFrame) -> DataFrame:
    """Build eras of continuous use per cohort and person, allowing gaps of up to the cohort's gap_days."""
    exposures = get_cohort_exposures(drug_exposure, roles)
    bucketed_spans = exposures.groupBy(
        *_MEMBER_KEY, "gap_days", F.expr(era_bucket_expr("day", "gap_days"))
    ).agg(
        F.expr("min(day) AS day"),
        F.expr("max(last_day) AS last_day"),
        F.expr("count(DISTINCT record_id) AS exposures"),
    )
    return (
        with_era_start(bucketed_spans, _MEMBER_KEY, "day", "last_day", "gap_days")
        .groupBy(*_MEMBER_KEY, "era_start")
        .agg(F.expr("max(last_day) AS era_end"), F.expr("sum(exposures) AS exposures"))
        .select("cohort_id", "subject_id", "era_start", "era_end", "exposures")
    )


def entry_events(
    database: Database,
    roles: DataFrame,
    criteria: EntryCriteria = UNRESTRICTED_CRITERIA,
) -> DataFrame:
    """Return the days that meet the minimum supply, once per period with enough observation before and after them.

    Rows are numbered by `ordinal` and include the observation period, era end, rule_count, rule_mask (one bit per
    rule passed) and `qualified`. `roles` must come from `build_concept_role_lookup` with the same criteria.
    """
    return _build_entry_events(
        database,
        roles,
        criteria,
        records.get_partitioned_periods(database, _get_required_tables(criteria)),
        "day",
    )


def get_pruned_entry_events(
    database: Database, roles: DataFrame, criteria: EntryCriteria
) -> DataFrame:
    """Return the small subset of `entry_events` needed to build the cohorts.

    A refill is redundant if an earlier entry in the same era and period passes the same rules. Nested observation
    periods are also redundant, unless a drug class rule could be easier to pass with a shorter lookback.
    """
    if any(rule.exactly for rule in criteria.drug_class_rules):
        periods = records.get_partitioned_periods(
            database, _get_required_tables(criteria)
        )
    else:
        periods = records.get_outermost_periods(
            database, _get_required_tables(criteria)
        )
    return _build_entry_events(
        database, roles, criteria, periods, era_bucket_expr("day", "gap_days")
    )


def _build_entry_events(
    database: Database,
    roles: DataFrame,
    criteria: EntryCriteria,
    periods: DataFrame,
    bucket_expr: str,
) -> DataFrame:
    """Build entry events, keeping the earliest of those with the same `bucket_expr` value and rule results.

    Records are shuffled under their representative concept ID and only exploded by role afterwards.
    """
    rules = [rule for *_, rule in criteria.numbered()]
    if any(rule.min_age is not None or rule.gender is not None for rule in rules):
        periods = periods.join(records.persons(database.person), "subject_id", "left")
    counted_table_nos = [
        COUNTED_TABLES.index(rule.table) for rule in rules if rule.needs_count
    ]
    coded_records = _get_coded_records(database, criteria).join(roles, _CONCEPT_KEY)
    if counted_table_nos:
        coded_records = coded_records.withColumn(
            "told_apart",
            F.when(
                F.col("table_no").isin(counted_table_nos), F.col("record_id")
            ).otherwise(0),
        )
    coded_records = database.gathered_by_person(
        coded_records,
        _get_required_tables(criteria),
        ["day", "told_apart" if counted_table_nos else "stand_in"],
    )
    person_days = (
        coded_records.groupBy(
            "subject_id",
            "day",
            "by_source",
            "table_no",
            F.expr("stand_in AS concept_id"),
        )
        .agg(
            F.expr("max(last_day) AS last_day"),
            F.expr("max(days_supply) AS days_supply"),
            (F.count_distinct("told_apart") if counted_table_nos else F.lit(1)).alias(
                "records"
            ),
        )
        .transform(database.gathered_by_person, _get_required_tables(criteria))
        .join(
            periods.withColumnRenamed("subject_id", "observed_id"),
            F.expr(
                "subject_id = observed_id AND day BETWEEN period_start AND period_end"
            ),
            "left",
        )
    )
    is_observed = f"day BETWEEN period_start + {criteria.observed_before} AND period_end - {criteria.observed_after}"
    can_enter = F.expr(
        f"coalesce(by_source = 0 AND days_supply >= min_supply AND {is_observed}, false) AS can_enter"
    )
    exposure_days = (
        _explode_roles(person_days, roles)
        .withColumn("day_no", F.unix_date("day"))
        .withColumn(
            "rule_mask",
            reduce(
                add,
                (_rule_mask_bit(*rule) for rule in criteria.numbered()),
                F.expr("0L"),
            ),
        )
        .where("rule_no IS NULL")
        .groupBy(
            *_MEMBER_KEY,
            "period_start",
            "period_end",
            "new_user",
            "gap_days",
            "rule_mask",
            can_enter,
            F.expr(bucket_expr),
        )
        .agg(F.expr("min(day) AS entry_date"), F.expr("max(last_day) AS last_day"))
    )
    entry_window = Window.partitionBy(*_MEMBER_KEY).orderBy(
        "entry_date", "period_start", F.desc("period_end")
    )
    # Number the entries before filtering out the other days, so that this window shares a sort with the era windows.
    running_entry_count = F.count_if("can_enter").over(
        entry_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    rule_count = f"IF(new_user, {len(criteria.new_user_rules)}, {len(criteria.drug_class_rules)})"
    return (
        exposure_days.withColumn("ordinal", running_entry_count.cast("int"))
        .transform(with_era_start, _MEMBER_KEY, "entry_date", "last_day", "gap_days")
        .withColumn(
            "era_end",
            F.max("last_day").over(Window.partitionBy(*_MEMBER_KEY, "era_start")),
        )
        .where("can_enter")
        .selectExpr(
            "*",
            f"{rule_count} AS rule_count",
            f"bit_count(rule_mask) = {rule_count} AS qualified",
        )
    )


def _rule_mask_bit(new_user: bool, rule_no: int, rule: InclusionRule) -> Column:
    """Return the rule's mask bit on days where it passes and 0 otherwise, evaluated per cohort, person and period."""
    predicates = [f"rule_no = {rule_no}"]
    if rule.min_age is not None:
        predicates.append(f"year(day) - year_of_birth >= {rule.min_age}")
    if rule.gender is not None:
        predicates.append(f"gender_concept_id = {rule.gender}")
    range_start = (
        Window.unboundedPreceding
        if rule.from_days_before is None
        else -rule.from_days_before
    )
    day_window = Window.partitionBy(*_MEMBER_KEY, "period_start", "period_end").orderBy(
        "day_no"
    )
    record_count = F.expr(f"sum(IF({' AND '.join(predicates)}, records, 0))").over(
        day_window.rangeBetween(range_start, -rule.to_days_before)
    )
    passed = (
        F.zeroifnull(record_count) == rule.count
        if rule.exactly
        else F.zeroifnull(record_count) >= rule.count
    )
    return F.when(passed & (F.col("new_user") == new_user), 1 << rule_no).otherwise(0)


def qualified_spans(entries: DataFrame) -> DataFrame:
    """Return the spans of qualified entries. In new-user cohorts, only a person's first entry is eligible."""
    return entries.where("qualified AND (NOT new_user OR ordinal = 1)").selectExpr(
        *_MEMBER_KEY,
        "new_user",
        "entry_date AS cohort_start_date",
        "least(era_end, period_end) AS cohort_end_date",
        "period_end",
    )


def build_drug_class_cohorts(spans: DataFrame) -> DataFrame:
    """Merge overlapping drug class `qualified_spans`, each of which runs to the end of its era or period."""
    merged = merge_daily_spans(
        spans.where("NOT new_user"), _MEMBER_KEY, "cohort_start_date", "cohort_end_date"
    )
    return merged.select(*COHORT_COLUMNS)


def build_new_user_cohorts(spans: DataFrame) -> DataFrame:
    """Select the new-user rows of `qualified_spans`, keeping period_end for follow-up after treatment ends."""
    return spans.where("new_user").select(*COHORT_COLUMNS, "period_end")


def get_first_qualified_entries(entries: DataFrame) -> DataFrame:
    """Return the first qualified entry per cohort and person, even if earlier entries fail, with entry counts."""
    qualified_ordinal = "IF(qualified, ordinal, NULL)"
    return (
        entries.groupBy("cohort_id", "subject_id")
        .agg(
            F.expr(f"min_by(entry_date, {qualified_ordinal}) AS cohort_start_date"),
            F.expr(
                f"min_by(least(era_end, period_end), {qualified_ordinal}) AS cohort_end_date"
            ),
            F.expr("count(*) AS entries"),
            F.expr("count_if(qualified) AS qualified_entries"),
        )
        .where("qualified_entries > 0")
    )


def count_by_rule_mask(entries: DataFrame) -> DataFrame:
    """Count entries per cohort and rule mask, over all entries (mode 0) and each person's best entry (mode 1)."""
    lowest_rule_passed = F.expr("rule_mask & -rule_mask")
    rank_window = Window.partitionBy(*_MEMBER_KEY).orderBy(
        F.bit_count("rule_mask").desc(), lowest_rule_passed, "ordinal"
    )
    return (
        entries.withColumn("place", F.row_number().over(rank_window))
        .groupBy("cohort_id", "rule_count", "rule_mask")
        .agg(F.expr("array(count(*), count_if(place = 1)) AS by_mode"))
        .selectExpr(
            "cohort_id",
            "rule_count",
            "rule_mask",
            "posexplode(by_mode) AS (mode_id, entries)",
        )
        .where("entries > 0")
    )


def compute_inclusion_rule_stats(mask_counts: DataFrame) -> DataFrame:
    """Count the entries that pass each rule and those that fail only that rule, from `count_by_rule_mask` output."""
    return (
        mask_counts.where("rule_count > 0")
        .selectExpr("*", "explode(sequence(0, rule_count - 1)) AS rule_id")
        .selectExpr(
            "*",
            "getbit(rule_mask, rule_id) = 1 AS passed",
            "rule_count - bit_count(rule_mask) AS failures",
        )
        .groupBy("cohort_id", "mode_id", "rule_id")
        .agg(
            F.expr("sum(entries) AS base_count"),
            F.expr("sum(IF(passed, entries, 0)) AS passed_count"),
            F.expr("sum(IF(NOT passed AND failures = 1, entries, 0)) AS gain_count"),
            F.expr("sum(IF(failures = 0, entries, 0)) AS final_count"),
        )
    )
