import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from carelines.layout import ANALYSIS_KEY
from carelines.operators.pooling import pool_estimates
from tests import brute_force
from tests.building import definition, estimate, rows, table

KEY = list(ANALYSIS_KEY)
TRUE_EFFECTS_SQL = """(
    SELECT * REPLACE (if(kind = 'negative_control', 1, effect_size) AS effect_size) FROM cohort_definition)"""
ESTIMATES_SQL = f"""
    SELECT e.*, kind, effect_size, subgroup IS NULL AS is_main,
           coalesce(isfinite(log_rr) AND isfinite(se_log_rr) AND se_log_rr > 0, false) AS usable
    FROM (SELECT DISTINCT * FROM site_estimate) e LEFT JOIN {TRUE_EFFECTS_SQL} ON cohort_id = outcome_id"""


def approx_within(value, tolerance: float = 0.002):
    return approx(value, abs=tolerance, rel=tolerance, nan_ok=True)


def fit_null_distribution(controls: pd.DataFrame) -> tuple[float, float]:
    if len(controls) <= 5:
        return math.nan, math.nan
    log_rr = controls.log_rr.to_numpy()
    se = controls.se_log_rr.to_numpy()
    mean, _, sd = brute_force.fit_error_model(np.zeros(len(controls)), log_rr, se)
    return mean, sd


def reference_p_values(
    null_distribution: tuple[float, float], estimates: pd.DataFrame
) -> list[float]:
    usable = (
        np.isfinite(estimates.log_rr)
        & np.isfinite(estimates.se_log_rr)
        & (estimates.se_log_rr > 0)
    )
    z = (estimates.log_rr - null_distribution[0]) / np.hypot(
        null_distribution[1], estimates.se_log_rr
    )
    return [brute_force.two_sided_p(value) for value in z.where(usable)]


@pytest.fixture
def definitions(spark):
    negative = [
        definition(cohort_id, "negative_control", effect_size=1.0)
        for cohort_id in range(20)
    ]
    positive = [
        definition(cohort_id, "positive_control", effect_size=2.0)
        for cohort_id in range(20, 30)
    ]
    return table(spark, "cohort_definition", negative + positive)


def test_pooled_estimates_match_hand_calculation(spark):
    site_estimates = [
        (1, 0.0, 0.1),
        (1, 0.4, 0.1),
        (1, None, 0.1),
        (1, 9.0, 0.0),
        (2, 0.1, 0.3),
        (2, 0.2, 0.4),
        (3, 0.5, 0.2),
    ]
    pooled = pool_estimates(
        table(spark, "site_estimate", [estimate(*values) for values in site_estimates])
    )
    assert rows(
        pooled, "outcome_id", "databases", "tau2", "i2", "log_rr", "se_log_rr"
    ) == [
        approx((1, 2, 0.07, 7 / 8, 0.2, 0.2)),
        approx((2, 2, 0, 0, 0.136, 0.24)),
        approx((3, 1, 0, 0, 0.5, 0.2)),
    ]
