import numpy as np
import pandas as pd
import pytest

from carelines.operators import matching
from carelines.operators.matching import match_one_to_one
from carelines.operators.staging import union_all
from tests import brute_force
from tests.building import override_conf


def generate_matching_scenarios(decimals: int) -> pd.DataFrame:
    """Generate one study per propensity score scenario.

    The arms are overlapping, separated, imbalanced, alternating with widening logit gaps, or already paired.
    """
    rng = np.random.default_rng(3)
    size = 600
    scores = rng.beta(2, 2, size)
    alternating = np.arange(size) % 2
    scenarios = [
        (scores, rng.random(size) < scores),
        (scores, scores > 0.5),
        (scores, rng.random(size) < 0.05),
        (np.linspace(0.5, 0.95, size), alternating),
        (np.repeat(scores[::2], 2) * (1 + 1e-7 * rng.random(size)), alternating),
    ]
    frames = (
        pd.DataFrame(
            {
                "study_id": study_id,
                "row_id": range(size),
                "treatment": arm,
                "propensity_score": score,
            }
        )
        for study_id, (score, arm) in enumerate(scenarios)
    )
    return pd.concat(frames).astype({"treatment": "int32"}).round(decimals)


def collect_matched_pairs(
    spark, population: pd.DataFrame, num_partitions: int, block_size: int
) -> pd.DataFrame:
    with override_conf(
        spark,
        {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        shuffled = spark.createDataFrame(
            population.sample(frac=1, random_state=num_partitions)
        )
        pairs = match_one_to_one(
            shuffled, ["study_id"], group_size=block_size
        ).toPandas()
    return pairs.sort_values(["study_id", "target_row_id"], ignore_index=True)


@pytest.mark.parametrize("block_size", [7, 100, 10_000])
def test_pairs_are_valid_and_count_is_close_to_greedy_matching(spark, block_size):
    population = generate_matching_scenarios(decimals=15)
    pairs = collect_matched_pairs(spark, population, 5, block_size)
    for study_id, subjects in brute_force.with_logit_scores(population).groupby(
        "study_id"
    ):
        study_pairs = pairs[pairs.study_id == study_id]
        caliper = 0.2 * subjects.logit.std()
        brute_force.assert_valid_matching(subjects, study_pairs, caliper)
        assert len(study_pairs) >= 0.98 * len(
            brute_force.greedy_nearest_match(subjects, caliper)
        )


def test_tie_breaking_is_deterministic_across_partitioning_and_row_order(spark):
    population = generate_matching_scenarios(decimals=2)
    pairs = collect_matched_pairs(spark, population, 11, block_size=11)
    pd.testing.assert_frame_equal(
        pairs, collect_matched_pairs(spark, population, 1, block_size=11)
    )
    for study_id, subjects in brute_force.with_logit_scores(population).groupby(
        "study_id"
    ):
        brute_force.assert_valid_matching(
            subjects, pairs[pairs.study_id == study_id], 0.2 * subjects.logit.std()
        )


def test_group_size_stays_bounded_for_million_row_studies(spark, monkeypatch):
    size = 1_000_000
    max_group_size = matching.ROWS_PER_GROUP + 3 * size // matching.ROWS_PER_GROUP

    def with_size_check(match_fn):
        def wrapper(group: pd.DataFrame) -> pd.DataFrame:
            if len(group) > max_group_size:
                raise OverflowError(f"a group has {len(group)} rows")
            return match_fn(group)

        return wrapper

    for name in ("_settle_block", "_settle_band"):
        monkeypatch.setattr(matching, name, with_size_check(getattr(matching, name)))
    tied_score_sql = "round(0.4D + pmod(xxhash64(id), 1000) / 5000, 3)"
    uniform_sql = "pmod(hash(id), 1000) / 1000"
    scenarios = [
        (tied_score_sql, f"{uniform_sql} < {tied_score_sql}"),
        (tied_score_sql, f"{uniform_sql} < 0.5"),
        (f"0.5D + 0.45D * id / {size}", "id % 2 = 0"),
        ("IF(id < 2000, 0.01D, 0.5D + id / 1e12)", f"id > {size // 2}"),
    ]
    studies = union_all(
        spark.range(size).selectExpr(
            f"{study_id} AS study_id",
            "id AS row_id",
            f"{score} AS score",
            f"int({arm}) AS arm",
        )
        for study_id, (score, arm) in enumerate(scenarios)
    ).withColumnsRenamed({"score": "propensity_score", "arm": "treatment"})
    pair_counts = dict(
        match_one_to_one(studies, ["study_id"]).groupBy("study_id").count().collect()
    )
    assert (
        pair_counts[0] > 440_000
        and min(pair_counts[study_id] for study_id in (1, 2, 3)) > 497_000
    )
