"""Tests for multivariable Cox models, conditional Cox models on matched sets, and profile likelihood estimates."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pytest import approx
from carelines.operators import cox, hazards, likelihood
from carelines.operators.cox import OutcomeModel, fit_outcome_models
from carelines.operators.staging import create_local_frame
from carelines.plans.likelihood_jobs import run_likelihood_pooling
from tests import brute_force
from tests.building import rows

FOLLOW_UP_SCHEMA = "study_id long, stratum_id long, treatment int, survival_time int, outcome_count int"
RATIO_COLUMNS = ["rr", "ci95_lb", "ci95_ub"]


def assert_matches_reference_fit(
    actual: pd.DataFrame, population: pd.DataFrame, model: OutcomeModel
) -> None:
    terms = actual[actual.model == model.name].set_index("term")
    assert sorted(terms.index) == sorted(model.terms)
    for term, *expected in zip(
        model.terms, *brute_force.fit_multivariable_cox(population, model.terms)
    ):
        brute_force.assert_estimates(terms.loc[term], *expected)


def simulate_study(
    study_id: int, size: int = 300, rare_effect: float = 1
) -> pd.DataFrame:
    rng = np.random.default_rng(study_id)
    df = pd.DataFrame(
        {"treatment": rng.integers(2, size=size), "dose": rng.normal(50, 5, size)}
    )
    df["rare"] = np.arange(size) % 30 == 0
    survival_days = rng.exponential(
        60 * np.exp(-0.5 * df.treatment - 0.05 * (df.dose - 50) - rare_effect * df.rare)
    )
    return df.assign(
        study_id=study_id,
        stratum_id=rng.integers(3, size=size),
        survival_time=1 + survival_days.astype(int),
        outcome_count=rng.integers(3, size=size),
    )


def test_failed_fits_report_status_without_affecting_other_studies(spark):
    studies = [
        simulate_study(1, rare_effect=4),
        simulate_study(2).assign(outcome_count=0),
        simulate_study(3).assign(
            dose=lambda df: 0.1 * df.stratum_id + 0.3 * df.treatment
        ),
        simulate_study(4).assign(
            outcome_count=lambda df: df.outcome_count * df.treatment
        ),
        simulate_study(5).assign(stratum_id=np.arange(300) // 10),
    ]
    model = OutcomeModel("all", ["treatment", "dose", "rare"])
    actual = fit_outcome_models(
        spark.createDataFrame(pd.concat(studies)), ["study_id"], [model]
    ).toPandas()
    expected_statuses = [
        cox.FITTED,
        cox.NO_OUTCOMES,
        cox.NOT_IDENTIFIED,
        cox.UNBOUNDED,
        cox.FITTED,
    ]
    assert list(actual.groupby("study_id").status.first()) == expected_statuses
    assert list(actual.log_rr.isna()) == list(actual.status != cox.FITTED)
    for study in (studies[0], studies[4]):
        assert_matches_reference_fit(
            actual[actual.study_id == study.study_id[0]], study, model
        )


def test_fit_matches_hand_calculation_and_reports_non_convergence_at_max_steps(spark):
    # The likelihood r / (r + 4) · 1 / (r + 1) is maximized at r = 2, where each risk set has variance 2/9.
    follow_up_rows = [
        (1, 1, 1, 5, 1),
        *[(1, 1, 0, 5, 0)] * 4,
        (1, 1, 0, 4, 0),
        (1, 2, 0, 3, 2),
        (1, 2, 1, 9, 0),
    ]
    population = create_local_frame(spark, follow_up_rows, FOLLOW_UP_SCHEMA)
    models = [OutcomeModel("plain", ["treatment"])]
    expected = [(approx(2), approx(1.5))]
    assert (
        rows(fit_outcome_models(population, ["study_id"], models), "rr", "se_log_rr")
        == expected
    )
    assert (
        rows(
            hazards.estimate_conditional_hazard_ratios(population, ["study_id"]),
            "rr",
            "se_log_rr",
        )
        == expected
    )
    unconverged = fit_outcome_models(population, ["study_id"], models, max_steps=1)
    assert rows(unconverged, "status", "rr", "se_log_rr") == [
        (cox.NOT_CONVERGED, None, None)
    ]


def test_matched_sets_aggregate_to_one_row_per_risk_set_pattern(spark):
    members = spark.range(200_000).selectExpr(
        "1L AS study_id",
        "id DIV 5 AS stratum_id",
        "int(id % 5 = 0) AS treatment",
        "1 + pmod(hash(id), 3000) AS survival_time",
        "pmod(hash(id, 1), 2) AS outcome_count",
    )
    patterns = hazards.aggregate_by_risk_set_size(members, ["study_id"]).toPandas()
    assert len(patterns) == 10 and patterns.subjects.sum() == 200_000


def test_arm_without_outcomes_gives_one_sided_interval_and_contributes_to_pooling(
    spark,
):
    # Site 1 has likelihood 1 / (r + 1)², site 2 has r / (r + 1), and site 3 has no outcomes.
    site_rows = [
        (1, 1, 0, 1, 1),
        (1, 1, 1, 1, 0),
        (1, 2, 0, 1, 1),
        (1, 2, 1, 2, 0),
        (2, 1, 1, 1, 1),
        (2, 1, 0, 1, 0),
    ]
    curves = likelihood.compute_likelihood_curves(
        create_local_frame(spark, [*site_rows, (3, 1, 1, 1, 0)], FOLLOW_UP_SCHEMA),
        ["study_id"],
    )
    upper = math.exp(likelihood.LOG_LIKELIHOOD_DROP_95 / 2) * (1 + math.exp(-10)) - 1
    lower = 1 / (math.exp(likelihood.LOG_LIKELIHOOD_DROP_95) * (1 + math.exp(-10)) - 1)
    assert rows(likelihood.compute_profile_intervals(curves, ["study_id"])) == [
        (1, 1, None, None, approx(upper)),
        (2, 1, None, approx(lower), None),
        (3, 0, None, None, None),
    ]
    pooled = curves.withColumn("study_id", F.lit(0))
    assert rows(
        likelihood.compute_profile_intervals(pooled, ["study_id"]),
        "informative_sites",
        "rr",
    ) == [(2, approx(0.5))]
    with pytest.raises(PySparkException, match="incomplete"):
        likelihood.compute_profile_intervals(
            curves.where("log_rr != 1"), ["study_id"]
        ).collect()


def test_profile_interval_is_accurate_when_narrower_than_grid_spacing(spark):
    num_events = 10**8
    curve = [
        (1, beta, num_events * (beta - 3 * math.log((math.exp(beta) + 1) / 2)))
        for beta in likelihood.LOG_RR_GRID.tolist()
    ]
    curves = create_local_frame(
        spark, curve, "study_id long, log_rr double, log_likelihood double"
    )
    margin = math.sqrt(2 * likelihood.LOG_LIKELIHOOD_DROP_95 * 1.5 / num_events)
    expected = approx((0.5, 0.5 * math.exp(-margin), 0.5 * math.exp(margin)), rel=1e-7)
    assert rows(
        likelihood.compute_profile_intervals(curves, ["study_id"]), *RATIO_COLUMNS
    ) == [expected]
