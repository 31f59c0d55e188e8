"""Input table schemas and schema validation."""

from pyspark.sql.types import StructType

RECORD_TABLES = (
    "person",
    "observation_period",
    "drug_exposure",
    "condition_occurrence",
    "procedure_occurrence",
)
VOCABULARY_TABLES = ("concept", "concept_ancestor")
SETTINGS_TABLES = ("concept_set", "cohort_definition", "comparison")

SCHEMAS = {
    "person": """
        person_id bigint, gender_concept_id bigint, year_of_birth int, month_of_birth int,
        day_of_birth int, race_concept_id bigint, ethnicity_concept_id bigint""",
    "observation_period": """
        person_id bigint, observation_period_start_date date, observation_period_end_date date""",
    "drug_exposure": """
        drug_exposure_id bigint, person_id bigint, drug_concept_id bigint, drug_source_concept_id bigint,
        drug_exposure_start_date date, drug_exposure_end_date date, days_supply int,
        visit_occurrence_id bigint""",
    "condition_occurrence": """
        condition_occurrence_id bigint, person_id bigint, condition_concept_id bigint,
        condition_start_date date, condition_end_date date, visit_occurrence_id bigint""",
    "procedure_occurrence": "person_id bigint, procedure_concept_id bigint, procedure_date date",
    "concept": "concept_id bigint, concept_name string, domain_id string, invalid_reason string",
    "concept_ancestor": """
        ancestor_concept_id bigint, descendant_concept_id bigint, min_levels_of_separation int""",
    "concept_set": """
        item_id bigint, set_name string, concept_id bigint, is_excluded boolean,
        include_descendants boolean, site_no int""",
    "cohort_definition": """
        cohort_id bigint, cohort_name string, kind string,
        criteria array<struct<set_name: string, min_supply: int, unit_days: int>>,
        start_year int, end_year int, gap_days int, long_acting boolean, barred_set string,
        stop_group string, effect_size double""",
    "comparison": """
        target_id bigint, comparator_id bigint, outcome_ids string, excluded_concept_ids string,
        included_concept_ids string, control_ids string""",
    "comorbidity_item": """
        item_id bigint, index_name string, component string, points int, concept_id bigint,
        include_descendants boolean""",
    "scored_population": """
        row_id bigint, study_id bigint, subject_id bigint, cohort_start_date date, treatment int,
        survival_time int, outcome_count int, propensity_score double""",
    "site_estimate": """
        database_id string, target_id bigint, comparator_id bigint, outcome_id bigint, analysis_id int,
        subgroup string, rr double, ci95_lb double, ci95_ub double, p double, log_rr double,
        se_log_rr double, target_subjects bigint, comparator_subjects bigint, target_days bigint,
        comparator_days bigint, target_outcomes bigint, comparator_outcomes bigint""",
}

# Declared columns that may be missing from a table, in which case they are read as null.
OPTIONAL_COLUMNS = {"comparison": ("control_ids",)}

_COMPARISON_KEY_DDL = "database_id string, target_id bigint, comparator_id bigint"
_POPULATION_KEY_DDL = f"{_COMPARISON_KEY_DDL}, outcome_id bigint, analysis_id int"
_ESTIMATE_DDL = """
    rr double, ci95_lb double, ci95_ub double, p double, log_rr double, se_log_rr double,
    target_subjects bigint, comparator_subjects bigint, target_days bigint, comparator_days bigint,
    target_outcomes bigint, comparator_outcomes bigint, calibrated_p double"""

# Schemas of the CSV tables a database may submit: exported results and raw estimates from other tools.
EXPORT_SCHEMAS = {
    "database": "database_id string, database_name string, description string, is_meta_analysis boolean",
    "analysis": "analysis_id int, description string",
    "censoring_report": "database_id string, table_name string, column_name string, censored bigint, share double",
    "covariate_analysis": "covariate_analysis_id int, covariate_analysis_name string",
    "exposure_of_interest": "exposure_id bigint, exposure_name string",
    "outcome_of_interest": "outcome_id bigint, outcome_name string",
    "negative_control_outcome": "outcome_id bigint, outcome_name string, effect_size double",
    "positive_control_outcome": "outcome_id bigint, outcome_name string, effect_size double",
    "covariate": "database_id string, covariate_id bigint, covariate_analysis_id int, covariate_name string",
    "exposure_summary": "database_id string, exposure_id bigint, min_date date, max_date date",
    "exposure_date_summary": f"""
        {_COMPARISON_KEY_DDL}, target_min_date date, target_max_date date, comparator_min_date date,
        comparator_max_date date, min_date date, max_date date""",
    "site_estimate": SCHEMAS["site_estimate"],
    "cohort_method_result": f"""
        {_POPULATION_KEY_DDL}, {_ESTIMATE_DDL}, calibrated_rr double, calibrated_ci95_lb double,
        calibrated_ci95_ub double, calibrated_log_rr double, calibrated_se_log_rr double""",
    "interaction_result": f"{_POPULATION_KEY_DDL}, subgroup string, {_ESTIMATE_DDL}",
    "attrition_table": f"""
        {_POPULATION_KEY_DDL}, sequence_number int, description string, target_persons bigint,
        comparator_persons bigint, target_dropped bigint, comparator_dropped bigint""",
    "covariate_balance": f"""
        {_POPULATION_KEY_DDL}, covariate_id bigint, target_mean_before double, comparator_mean_before double,
        std_diff_before double, target_mean_after double, comparator_mean_after double, std_diff_after double""",
    "follow_up_distribution": f"""
        {_POPULATION_KEY_DDL}, treatment int, subjects bigint, min_days int, p10_days double, p25_days double,
        median_days double, p75_days double, p90_days double, max_days int""",
    "preference_density": f"""
        {_COMPARISON_KEY_DDL}, grid_no int, preference_score double, target_density double, comparator_density double""",
    "propensity_model": f"{_COMPARISON_KEY_DDL}, covariate_id bigint, covariate_name string, coefficient double, magnitude_rank int",
    "likelihood_curve": "database_id string, study_id bigint, log_rr double, log_likelihood double",
    "survival_curves": f"""
        {_POPULATION_KEY_DDL}, survival_time int, target_survival double, target_survival_lb double,
        target_survival_ub double, comparator_survival double, comparator_survival_lb double,
        comparator_survival_ub double, target_at_risk bigint, comparator_at_risk bigint""",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def validate_schema(
    table_name: str, actual_schema: StructType, expected_schema: StructType | str
) -> None:
    """Raise a `SchemaError` that lists every missing column and type mismatch. Extra columns are allowed."""
    if isinstance(expected_schema, str):
        expected_schema = StructType.fromDDL(expected_schema)
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
