import numpy as np
import pytest
from pytest import approx

from carelines.operators import propensity
from carelines.operators.staging import create_local_frame
from tests import brute_force
from tests.comparing import physical_plan

COMPARISON_KEY = ["target_id", "comparator_id"]
FEATURES_SCHEMA = "target_id long, comparator_id long, subject_id long, treatment int, covariate_ids array<long>"


def test_cross_validation_evaluates_penalties_on_held_out_folds(spark):
    rng = np.random.default_rng(5)
    subject_ids = np.arange(-150, 150)
    feature_matrix = (rng.random((len(subject_ids), 25)) < 0.3).astype(float)
    treatment = (
        rng.random(len(subject_ids))
        < 1 / (1 + np.exp(1 - 2.5 * feature_matrix[:, 0] + 1.5 * feature_matrix[:, 1]))
    ).astype(int)
    members = [
        (
            1,
            2,
            int(subject_id),
            int(arm),
            [0, *(np.flatnonzero(indicators) + 1).tolist()],
        )
        for subject_id, arm, indicators in zip(subject_ids, treatment, feature_matrix)
    ]
    targets_in_one_fold = [
        (1, 3, subject_id, int(subject_id % 5 == 0), [0, 1]) for subject_id in range(40)
    ]
    cv_results = propensity.cross_validate_penalties(
        create_local_frame(spark, members + targets_in_one_fold, FEATURES_SCHEMA)
    ).toPandas()

    assert set(cv_results.comparator_id) == {2} and set(cv_results.members) == {300}
    for row in cv_results.itertuples():
        held_out_logits = np.zeros(len(subject_ids))
        for fold in range(5):
            train_mask = subject_ids % 5 != fold
            intercept, weights = brute_force.fit_lasso(
                feature_matrix[train_mask], treatment[train_mask], row.penalty
            )
            held_out_logits[~train_mask] = (
                intercept + feature_matrix[~train_mask] @ weights
            )
        assert row.log_loss == approx(
            brute_force.log_loss(held_out_logits, treatment).mean(), abs=1e-3
        )
    assert list(cv_results.chosen) == list(
        cv_results.log_loss == cv_results.log_loss.min()
    )
    assert sorted(cv_results.penalty) == [0.001, 0.005, 0.02, 0.1]


@pytest.fixture
def features(spark):
    members = [
        (1, 2, n, int(n % 3 == 0 or n % 7 == 0), [0, 1 + n % 3, 5 + n % 2])
        for n in range(60)
    ]
    return create_local_frame(spark, members, FEATURES_SCHEMA)


def test_propensity_scoring_avoids_shuffle(features):
    scores = propensity.predict_propensity_scores(
        features, propensity.fit_propensity_models(features)
    )
    assert "hashpartitioning" not in physical_plan(scores)
