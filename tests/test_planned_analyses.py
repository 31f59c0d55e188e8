import json
import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from carelines.analysis_plan import (
    Analysis,
    AnalysisPlan,
    CrossValidation,
    Design,
    Matching,
    PropensityModel,
)
from carelines.layout import INTENT_TO_TREAT, ON_TREATMENT
from carelines.operators import model_checks
from carelines.operators.staging import create_local_frame
from carelines.plans.outputs import OutputStores
from carelines.plans.planned_jobs import run_planned_analyses
from carelines.plans.study import Cohorts
from tests.building import (
    DIAGNOSIS,
    DRUG_A,
    DRUG_B,
    condition,
    exposure,
    period,
    person,
    rows,
    small_database,
)
from tests.test_propensity import FEATURES_SCHEMA

TUNED_SCORE_MODEL = PropensityModel(penalty=CrossValidation((0.1, 0.005), folds=2))
PLAN = AnalysisPlan(
    [
        Analysis(
            1,
            "trimmed and stratified",
            Design(ON_TREATMENT, PropensityModel(), (0.4, 0.6)),
        ),
        Analysis(
            2,
            "tuned and matched",
            Design(
                INTENT_TO_TREAT, TUNED_SCORE_MODEL, (0.3, 0.7), Matching(max_ratio=2)
            ),
        ),
        Analysis(3, "cut short", Design(model=PropensityModel(max_iterations=1))),
    ],
    controls={(23, 21): range(301, 307)},
)


def test_correlation_at_threshold_is_not_flagged(spark):
    covariates_by_arm = {1: [[7, 8], [7, 8], [7, 8], [8]], 0: [[7, 8], [8], [8], [8]]}
    members = [
        (1, 2, 0, arm, [0, *covariate_ids])
        for arm, covariate_lists in covariates_by_arm.items()
        for covariate_ids in covariate_lists
    ]
    members += [(1, 3, 0, 1, [0, 7]), (1, 3, 0, 0, [0])]
    pairs = create_local_frame(
        spark, [(1, 2), (1, 3), (1, 4)], "target_id long, comparator_id long"
    )
    correlations = model_checks.compute_treatment_correlations(
        create_local_frame(spark, members, FEATURES_SCHEMA)
    )
    assert rows(model_checks.screen_correlations(correlations, pairs)) == [
        (1, 2, 4, 4, 2, 0.5, 0, "ok"),
        (1, 3, 1, 1, 1, 1.0, 1, "high_correlation"),
        (1, 4, 0, 0, 0, None, 0, "empty_arm"),
    ]


def test_single_fold_arm_reports_too_few_and_changed_input_is_recomputed(
    spark, tmp_path
):
    def run_and_get_statuses(exposures):
        database = small_database(
            spark,
            person=[person(1), person(2)],
            observation_period=[period(person_id=person_id) for person_id in (1, 2)],
            condition_occurrence=[
                condition(DIAGNOSIS, -100, person_id) for person_id in (1, 2)
            ],
            drug_exposure=exposures,
            concept_ancestor=[],
        )
        plan = AnalysisPlan([Analysis(1, "tuned", Design(model=TUNED_SCORE_MODEL))])
        return rows(
            run_planned_analyses(
                Cohorts(database), OutputStores.at(spark, str(tmp_path)), plan
            ),
            "status",
        )

    assert run_and_get_statuses(
        [exposure(DRUG_A, 0), exposure(DRUG_B, 0, person_id=2)]
    ) == [("too_few",)]
    assert run_and_get_statuses([exposure(DRUG_A, 0)]) == [("empty_arm",)]
