"""Keys, codes and column groups shared by the tables of an effect estimation study."""

# A question compares a drug pair on one outcome. It has several analyses, each with its own population.
PAIR_KEY = ("target_id", "comparator_id")
QUESTION_KEY = (*PAIR_KEY, "outcome_id")
POPULATION_KEY = (*QUESTION_KEY, "analysis_id")

# Each database reports one result per population, consisting of a main estimate and one estimate per subgroup.
RESULT_KEY = ("database_id", *POPULATION_KEY)
ESTIMATE_KEY = (*RESULT_KEY, "subgroup")

# Outcomes within an analysis share its systematic error, so they are calibrated together.
ANALYSIS_KEY = ("database_id", *PAIR_KEY, "analysis_id")

# Value of the `treatment` column for each arm.
ARMS = {"target": 1, "comparator": 0}

ON_TREATMENT = 1
INTENT_TO_TREAT = 2
MATCHED_INTENT_TO_TREAT = 3
ANALYSES = {
    ON_TREATMENT: "On treatment, stratified by propensity score",
    INTENT_TO_TREAT: "Intent to treat, stratified by propensity score",
    MATCHED_INTENT_TO_TREAT: "Intent to treat, matched one to one on propensity score",
}

ESTIMATE_COLUMNS = ("rr", "ci95_lb", "ci95_ub", "p", "log_rr", "se_log_rr")
SUBJECT_COUNT_COLUMNS = ("target_subjects", "comparator_subjects")
PERSON_COUNT_COLUMNS = (
    *SUBJECT_COUNT_COLUMNS,
    "target_outcomes",
    "comparator_outcomes",
)
ARM_TOTAL_COLUMNS = (
    *SUBJECT_COUNT_COLUMNS,
    "target_days",
    "comparator_days",
    "target_outcomes",
    "comparator_outcomes",
)
