"""Brute-force reference implementations of the statistics, used to verify the distributed versions."""

import math

import numpy as np
import pandas as pd
from pytest import approx


def two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def logit(probability):
    return np.log(probability / (1 - probability))


def with_logit_scores(population: pd.DataFrame) -> pd.DataFrame:
    valid_df = population[
        (population.propensity_score > 0) & (population.propensity_score < 1)
    ]
    return valid_df.assign(logit=logit(valid_df.propensity_score))


def strata(population: pd.DataFrame) -> np.ndarray:
    scores = np.sort(population.propensity_score[population.treatment == 1])
    cut_points = [scores[math.ceil(k * len(scores) / 5) - 1] for k in range(1, 5)]
    return 1 + np.searchsorted(cut_points, population.propensity_score, side="left")


def fit_cox(population: pd.DataFrame, stratum=0) -> tuple[float, float]:
    """Estimate log_rr and its standard error by Newton's method, building a separate risk set for each event."""
    time = population.survival_time.to_numpy()
    arm = population.treatment.to_numpy()
    stratum = np.broadcast_to(np.asarray(stratum), time.shape)
    event = population.outcome_count.to_numpy() > 0
    at_risk = (time >= time[event, None]) & (stratum == stratum[event, None])
    targets = (at_risk & (arm == 1)).sum(axis=1)
    comparators = (at_risk & (arm == 0)).sum(axis=1)
    if not (comparators[arm[event] == 1].any() and targets[arm[event] == 0].any()):
        return math.nan, math.nan
    beta = 0.0
    for _ in range(60):
        target_prob = (
            targets * math.exp(beta) / (targets * math.exp(beta) + comparators)
        )
        information = (target_prob * (1 - target_prob)).sum()
        beta += np.clip((arm[event] - target_prob).sum() / information, -0.7, 0.7)
    return beta, information**-0.5


def risk_sets(population: pd.DataFrame, stratum) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the event rows and, for each event, a mask of the rows at risk."""
    time = population.survival_time.to_numpy()
    stratum = np.asarray(stratum)
    event = population.outcome_count.to_numpy() > 0
    return event, (time >= time[event, None]) & (stratum == stratum[event, None])


def fit_multivariable_cox(
    population: pd.DataFrame, terms
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate coefficients and standard errors with damped Newton steps. Return NaN if the fit does not converge."""
    x = np.column_stack(
        [population[term.split(":")].astype(float).prod(axis=1) for term in terms]
    )
    x, (event, at_risk), beta = (
        x - x.mean(axis=0),
        risk_sets(population, population.stratum_id),
        np.zeros(len(terms)),
    )
    for _ in range(200):
        weights = at_risk * np.exp(x @ beta)
        weights /= weights.sum(axis=1, keepdims=True)
        means = weights @ x
        information = (x.T * weights.sum(axis=0)) @ x - means.T @ means
        if abs(beta).max() > 12 or np.linalg.eigvalsh(information)[0] < 1e-9:
            break
        step = np.linalg.solve(information, (x[event] - means).sum(axis=0))
        if abs(step).max() < 1e-10:
            return beta, np.sqrt(np.linalg.inv(information).diagonal())
        beta += step / max(2 * abs(step).max(), 1)
    return np.full((2, len(terms)), math.nan)


def profile_interval(population: pd.DataFrame, stratum) -> list[float]:
    """Return the hazard ratio and its profile likelihood bounds, by bisection over log ratios from -10 to 10."""
    arm, (event, at_risk) = population.treatment.to_numpy(), risk_sets(
        population, stratum
    )
    targets = at_risk @ arm
    comparators = at_risk @ (1 - arm)
    if not (targets * comparators).any():
        return [math.nan] * 3

    def log_likelihood(beta):
        return (
            beta * arm[event] - np.log(targets * math.exp(beta) + comparators)
        ).sum()

    def gradient(beta):
        return (arm[event] - targets / (targets + comparators * math.exp(-beta))).sum()

    def find_root(func, start, end):
        if func(end) > 0:
            return math.nan
        for _ in range(60):
            midpoint = (start + end) / 2
            start, end = (midpoint, end) if func(midpoint) > 0 else (start, midpoint)
        return start

    mle = (
        -10
        if gradient(-10) <= 0
        else 10 if gradient(10) >= 0 else find_root(gradient, -10, 10)
    )
    bounds = (
        find_root(
            lambda beta: log_likelihood(beta) - log_likelihood(mle) + 1.920729, mle, end
        )
        for end in (-10, 10)
    )
    return np.exp([mle if abs(mle) < 10 else math.nan, *bounds]).tolist()


def arm_totals(population: pd.DataFrame) -> list[int]:
    """Return the subject, day and outcome totals, each for the target arm and then the comparator arm."""
    values = (1, population.survival_time, population.outcome_count > 0)
    return [
        int((value * (population.treatment == arm)).sum())
        for value in values
        for arm in (1, 0)
    ]


def assert_estimates(row, log_rr: float, se: float, ratio: str = "rr") -> None:
    names = (f"log_{ratio}", f"se_log_{ratio}", ratio, "ci95_lb", "ci95_ub", "p")
    ratio_and_ci = np.exp([log_rr, log_rr - 1.96 * se, log_rr + 1.96 * se])
    for name, value in zip(
        names, (log_rr, se, *ratio_and_ci, two_sided_p(log_rr / se))
    ):
        if name in row:
            assert row[name] == approx(value, rel=1e-8, abs=1e-9, nan_ok=True), name


def greedy_nearest_match(
    population: pd.DataFrame, caliper: float
) -> set[tuple[int, int]]:
    """Match pairs within the caliper in order of increasing distance, skipping rows that are already matched."""
    pairs = population[population.treatment == 1].merge(
        population[population.treatment == 0], how="cross"
    )
    pairs = pairs.assign(distance=(pairs.logit_x - pairs.logit_y).abs()).sort_values(
        "distance"
    )
    pairs = pairs[pairs.distance <= caliper]
    matched_ids, matches = set(), set()
    for pair in zip(pairs.row_id_x, pairs.row_id_y):
        if matched_ids.isdisjoint(pair):
            matched_ids.update(pair)
            matches.add(pair)
    return matches


def assert_valid_matching(
    population: pd.DataFrame, pairs: pd.DataFrame, caliper: float
) -> None:
    """Assert a maximal 1:1 matching within the caliper, where no matched target has a closer unmatched comparator."""
    targets, comparators = (
        population[population.treatment == arm].set_index("row_id").logit
        for arm in (1, 0)
    )
    assert pairs.target_row_id.is_unique and pairs.comparator_row_id.is_unique
    matched_targets = targets[pairs.target_row_id].to_numpy()
    distances = np.abs(
        matched_targets - comparators[pairs.comparator_row_id].to_numpy()
    )
    assert (distances <= caliper + 1e-12).all()
    if "distance" in pairs:
        np.testing.assert_allclose(pairs.distance, distances, atol=1e-12)
    unmatched_comparators = comparators.drop(pairs.comparator_row_id).to_numpy()
    assert (
        np.abs(
            targets.drop(pairs.target_row_id).to_numpy()[:, None]
            - unmatched_comparators
        )
        > caliper
    ).all()
    assert (
        np.abs(matched_targets[:, None] - unmatched_comparators)
        >= distances[:, None] - 1e-12
    ).all()


def log_loss(log_odds: np.ndarray, treatment: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, log_odds) - treatment * log_odds


def fit_lasso(
    features: np.ndarray, treatment: np.ndarray, penalty: float, max_iter: int = 1500
) -> tuple[float, np.ndarray]:
    """Fit L1-penalised logistic regression by accelerated proximal gradient. Return the intercept and coefficients."""
    means = features.mean(axis=0)
    design = np.column_stack([np.ones(len(treatment)), features - means])
    step_size = 4 * len(treatment) / np.linalg.norm(design, 2) ** 2
    thresholds = np.r_[0, np.full(features.shape[1], step_size * penalty)]
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(max_iter):
        updated = lookahead - step_size * (
            design.T @ (1 / (1 + np.exp(-(design @ lookahead))) - treatment)
        ) / len(treatment)
        updated = np.sign(updated) * np.maximum(np.abs(updated) - thresholds, 0)
        weights, lookahead = updated, updated + iteration / (iteration + 3) * (
            updated - weights
        )
    return weights[0] - means @ weights[1:], weights[1:]


def fit_error_model(
    true_effect: np.ndarray, log_rr: np.ndarray, se: np.ndarray
) -> tuple[float, float, float]:
    """Return the maximum likelihood intercept, slope and sd by grid search over sd. Equal true effects give slope 0."""
    sd = np.r_[np.arange(0, 2, 0.0002), np.arange(2, 2 + 2 * np.ptp(log_rr), 0.002)]
    weight = 1 / (sd[:, None] ** 2 + se**2)
    design = np.column_stack([np.ones(len(se)), true_effect])
    normal_matrices = np.einsum("gn,ni,nj->gij", weight, design, design) + np.diag(
        [0, 1e-12]
    )
    coefficients = np.linalg.solve(
        normal_matrices, ((weight * log_rr) @ design)[..., None]
    )[..., 0]
    best_idx = np.argmax(
        (np.log(weight) - weight * (log_rr - coefficients @ design.T) ** 2).sum(axis=1)
    )
    return *coefficients[best_idx], sd[best_idx]


def kernel_density(scores: np.ndarray, grid: np.ndarray) -> np.ndarray:
    sd = scores.std(ddof=1)
    iqr = np.subtract(*np.quantile(scores, [0.75, 0.25]))
    scale = scores[0] if np.ptp(scores) == 0 else min(sd, iqr / 1.34) or sd
    bandwidth = 0.9 * scale * len(scores) ** -0.2
    return np.exp(-(((grid[:, None] - scores) / bandwidth) ** 2) / 2).mean(axis=1) / (
        bandwidth * math.sqrt(math.tau)
    )
