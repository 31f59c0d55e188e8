import hashlib
import random

import numpy as np
import pytest

from carelines.llm.convolution import PRIMES, find_exact_matches, squared_differences
from carelines.llm.periodic_runs import find_periodic_runs
from carelines.llm.queries import periodic_run_report
from tests.comparing import physical_plan
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    split_words,
)


def reference_runs(
    words: list[str], min_length: int = 12
) -> list[tuple[int, int, int]]:
    """Find runs by trying every period at every position, keeping the smallest period for each span."""
    codes = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        bounds = np.flatnonzero(
            np.diff(codes[:-period] == codes[period:], prepend=False, append=False)
        ).reshape(-1, 2)
        for start, end in bounds[
            bounds[:, 1] - bounds[:, 0] + period >= max(min_length, 2 * period)
        ].tolist():
            period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def generate_repetitive_text(seed: int) -> str:
    """Generate nested repetitions over a small vocabulary, with occasional random words inserted."""
    rng = random.Random(seed)
    vocabulary = split_words(generate_text(seed, rng.choice([2, 3, 5, 60])))
    words = rng.choices(vocabulary, k=rng.randint(1, 9))
    while len(words) < 150:
        words = (words * 7)[: rng.randint(len(words), 7 * len(words))] + rng.choices(
            vocabulary, k=rng.randint(0, 3)
        )
    return " ".join(rng.choices(vocabulary, k=rng.randint(0, 40)) + words)


def collect_periodic_runs(spark, rows, **options) -> list[tuple]:
    result_rows = (
        find_periodic_runs(make_documents(spark, rows), **options)
        .select("doc_id", "runs", "collapsed")
        .collect()
    )
    return sort_rows(
        (doc_id, list(map(tuple, runs)), collapsed)
        for doc_id, runs, collapsed in result_rows
    )


@pytest.mark.parametrize("prime", PRIMES)
def test_squared_differences_match_direct_computation(prime):
    rng = np.random.default_rng(1)
    blocks = rng.integers(0, 2**31, (3, 5))
    windows = rng.integers(0, 2**31, (3, 16))
    expected = [
        [
            sum((a - b) ** 2 for a, b in zip(block, window[shift:])) % prime
            for shift in range(12)
        ]
        for block, window in zip(blocks.tolist(), windows.tolist())
    ]
    assert squared_differences(blocks, windows, prime).tolist() == expected


def test_sum_divisible_by_one_prime_is_not_a_match():
    prime = next(iter(PRIMES))
    a = next(
        a
        for a in range(1, 50_000)
        if round((prime - a * a) ** 0.5) ** 2 == prime - a * a
    )
    block = np.array([[0, 0]])
    window = np.array([[a, round((prime - a * a) ** 0.5), 0, 0]])
    assert squared_differences(block, window, prime)[0, 0] == 0
    assert find_exact_matches(block, window).tolist() == [[False, False, True]]


@pytest.mark.parametrize("min_length", [2, 5, 12, 40])
def test_runs_match_brute_force(spark, min_length):
    rows = [(seed, generate_repetitive_text(seed)) for seed in range(150)] + (
        edge_case_rows() if min_length == 12 else []
    )
    runs = [reference_runs(split_words(text), min_length) for _, text in rows]
    expected = [
        (doc_id, doc_runs, reference_collapse(split_words(text), doc_runs))
        for (doc_id, text), doc_runs in zip(rows, runs)
    ]
    assert collect_periodic_runs(spark, rows, min_length=min_length) == sort_rows(
        expected
    )


def test_detects_each_period_at_minimum_run_length_but_not_below(spark):
    def make_text(period: int, length: int) -> str:
        return " ".join(
            [
                *(f"lead{i}" for i in range(period % 7)),
                *(f"w{i % period}" for i in range(length)),
            ]
        )

    min_lengths = {period: max(12, 2 * period) for period in range(1, 140)}
    actual = collect_periodic_runs(
        spark,
        [(period, make_text(period, length)) for period, length in min_lengths.items()],
    )
    assert [runs for _, runs, _ in actual] == [
        [(period % 7, length, period)] for period, length in min_lengths.items()
    ]
    too_short = collect_periodic_runs(
        spark,
        [
            (period, make_text(period, length - 1))
            for period, length in min_lengths.items()
        ],
    )
    assert not any(runs for _, runs, _ in too_short)


def test_runs_do_not_cross_document_boundaries(spark):
    docs = make_documents(
        spark, [(doc_id, "ha " * 11) for doc_id in range(4)]
    ).coalesce(1)
    assert find_periodic_runs(docs).where("size(runs) > 0").isEmpty()


def test_long_interrupted_run_avoids_quadratic_time(spark):
    half = "ha " * 150_000
    assert collect_periodic_runs(spark, [(1, f"{half}oh {half}")]) == [
        (1, [(0, 150_000, 1), (150_001, 150_000, 1)], "ha oh ha")
    ]


def test_report_selects_first_longest_run_on_tie(spark):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    report_df = periodic_run_report(
        make_documents(spark, [(1, "x " + "a b c " * 4 + "a " + "d " * 13), (2, None)])
    )
    assert sort_rows(report_df.collect()) == [
        (1, 2, 1, 13, 3, 4333, digest("1,13,3\n14,13,1\n"), digest("x a b c d")),
        (2, 0, None, None, None, None, digest(""), digest("")),
    ]


def test_filter_and_aggregate_evaluate_udf_once_on_text_from_array_functions(spark):
    docs = spark.range(20).selectExpr(
        "id AS doc_id", "concat_ws(' ', transform(sequence(0, id), n -> 'ha')) AS text"
    )
    total_df = periodic_run_report(docs).where("n_runs > 0").selectExpr("sum(length)")
    assert physical_plan(total_df).count("ArrowEvalPython") == 1 and total_df.first()[
        0
    ] == sum(range(12, 21))


def test_preserves_other_columns_and_avoids_shuffle(spark):
    docs = make_documents(spark, [(1, "one")])
    result_df = find_periodic_runs(docs.selectExpr("*", "1 AS runs", "2 AS found"))
    assert result_df.columns == [
        *docs.columns,
        "found",
        "runs",
        "collapsed",
    ] and result_df.first()[-3:] == (2, [], "one")
    assert "Exchange" not in physical_plan(result_df)
    assert find_periodic_runs(make_documents(spark, [])).isEmpty()
