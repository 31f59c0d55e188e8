import random
from itertools import combinations

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelines.llm import jaccard_join, queries
from carelines.llm.batches import sizes_to_offsets
from carelines.llm.components import connected_components
from carelines.llm.jaccard_join import JaccardJoin
from carelines.llm.prefix_tree import find_similar_groups
from carelines.operators import joins
from carelines.operators.staging import create_local_frame
from tests.building import rows
from tests.comparing import assert_same_rows
from tests.conftest import sample_folder
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    split_words,
)


def get_shingles(text: str | None) -> set[tuple]:
    words = split_words(text, lower=True)
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_clusters(sets: dict, percent: int) -> dict:
    """Cluster sets by comparing all pairs and propagating the minimum label until convergence."""
    pairs = combinations([key for key in sets if sets[key]], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    labels = {key: key for key in sets}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def near_duplicate_rows() -> list[tuple]:
    """Build near-threshold clusters, a transitive chain, pairs exactly at the threshold, and a shared passage."""
    rng, texts = random.Random(8), []
    for cluster in range(6):
        base_words = split_words(generate_text(cluster, 60 + 30 * cluster))
        for _ in range(40 if cluster == 1 else 8):
            edited = list(base_words)
            for _ in range(rng.randint(0, 4)):
                edited[rng.randrange(len(edited))] = f"edit{rng.randrange(3)}"
            texts.append(" ".join(edited))
    chain_words = [f"w{i}" for i in range(400)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [" ".join(chain_words[-size:]) for size in (14, 12, 10)]
    texts += [f"{generate_text(50, 40)} {generate_text(100 + i, i)}" for i in range(30)]
    texts += ["ONE", "two  words", "a b c d", "a b c d e", "A B C D E"]
    return [*zip(rng.sample(range(-50, 1000), len(texts)), texts), *edge_case_rows()]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11)), min_size=1, max_size=25),
    st.sampled_from([30, 50, 80, 100]),
)
def test_prefix_tree_clusters_match_brute_force(sets, percent):
    elements = np.array([element for members in sets for element in members], np.int64)
    actual = find_similar_groups(
        elements, sizes_to_offsets([len(members) for members in sets]), percent
    )
    assert actual == list(reference_clusters(dict(enumerate(sets)), percent).values())


def test_large_near_duplicate_cluster_avoids_pairwise_comparison():
    sets = np.tile(np.arange(100), (20_000, 1))
    for seed in range(3):
        sets[
            np.arange(len(sets)),
            np.random.default_rng(seed).integers(100, size=len(sets)),
        ] = -1
    sets[sets < 0] = 100 + np.arange((sets < 0).sum())
    assert set(
        find_similar_groups(sets.ravel(), np.arange(len(sets) + 1) * 100, 80)
    ) == {0}


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(common_shingles=7, slice_shingles=300),
        JaccardJoin(percent=50, common_shingles=0),
    ],
    ids=["usual", "sliced", "looser"],
)
def test_components_match_brute_force(spark, join):
    input_rows = near_duplicate_rows()
    sets = {doc_id: get_shingles(text) for doc_id, text in input_rows}
    labels = reference_clusters(
        {doc_id: shingles for doc_id, shingles in sets.items() if doc_id is not None},
        join.percent,
    )
    assert 20 < len(set(labels.values())) < len(labels) - 50
    expected = [
        (doc_id, len(sets[doc_id]), labels.get(doc_id)) for doc_id, _ in input_rows
    ]
    assert rows(join.components(make_documents(spark, input_rows))) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(slice_documents=6)], ids=["usual", "sliced"]
)
def test_links_emit_each_similar_pair_once_and_map_duplicates_to_canonical_id(
    spark, join
):
    sets = {
        doc_id: get_shingles(text)
        for doc_id, text in near_duplicate_rows()
        if doc_id is not None and split_words(text)
    }
    canonical_ids = {
        doc_id: min(other for other in sets if sets[other] == shingles)
        for doc_id, shingles in sets.items()
    }
    pairs = combinations(sorted(set(canonical_ids.values()), reverse=True), 2)
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    ]
    duplicate_edges = [
        (doc_id, canonical_id, 1.0)
        for doc_id, canonical_id in canonical_ids.items()
        if canonical_id < doc_id
    ]
    expected = sorted(
        [*duplicate_edges, *(pair for pair in scored_pairs if pair[2] >= 0.8)]
    )
    assert rows(join.links(make_documents(spark, near_duplicate_rows()))) == expected


def test_deduplicate_keeps_one_document_per_cluster_without_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    first = generate_text(1, 200)
    second = generate_text(2, 200)
    input_rows = [
        (7, first),
        (3, f"{first} more"),
        (7, second),
        (9, second),
        (4, None),
        (5, None),
        (None, first),
    ]
    deduplicated_df = JaccardJoin().deduplicate(
        docs := make_documents(spark, input_rows)
    )
    assert deduplicated_df.columns == docs.columns and rows(
        deduplicated_df, "doc_id"
    ) == [(None,), (3,), (4,), (5,)]


@pytest.fixture
def shipped(monkeypatch) -> list[int]:
    """Record how many sets each join step sends to tiles."""

    def count_and_fill(tiles, sets, original_fill=jaccard_join._filled):
        counts.append(tiles.count())
        return original_fill(tiles, sets)

    counts = []
    monkeypatch.setattr(jaccard_join, "_filled", count_and_fill)
    return counts


def test_templated_documents_below_threshold_are_pruned_before_tiling(spark, shipped):
    def make_page(doc_id: int, num_unique_words: int) -> tuple:
        return doc_id, " ".join(
            [
                *(f"t{i}" for i in range(170)),
                *(f"d{doc_id}w{i}" for i in range(num_unique_words)),
            ]
        )

    input_rows = [
        *(make_page(doc_id, 30) for doc_id in range(2000)),
        make_page(-1, 15),
        make_page(-2, 26),
        make_page(-3, 27),
    ]
    duplicates_df = (
        JaccardJoin()
        .components(make_documents(spark, input_rows))
        .where("doc_id != component_id")
    )
    assert (
        rows(duplicates_df, "doc_id", "component_id") == [(-1, -2)]
        and sum(shipped) <= 10
    )


def two_cluster_rows(cluster_size: int) -> list[tuple]:
    """Build near-duplicates of two texts that share 160 of their 180 words, just below the similarity threshold."""
    shared_words = [f"t{i}" for i in range(160)]
    return [
        (
            doc_id,
            " ".join(
                [
                    *shared_words,
                    *(f"f{doc_id % 2}w{i}" for i in range(20)),
                    f"own{doc_id}",
                ]
            ),
        )
        for doc_id in range(2 * cluster_size)
    ]


def test_large_clusters_just_below_threshold_skip_cross_slice_comparison(
    spark, shipped
):
    components_df = JaccardJoin(slice_documents=40).components(
        make_documents(spark, two_cluster_rows(1000))
    )
    assert rows(components_df, "doc_id", "component_id") == [
        (doc_id, doc_id % 2) for doc_id in range(2000)
    ]
    within_slices, between_slices = shipped
    assert within_slices <= 4 * 2000 and between_slices == 0


def test_finds_single_edge_between_two_large_clusters(spark, shipped):
    def truncate(doc_id: int, text: str) -> tuple:
        return doc_id, " ".join(split_words(text)[:179])

    cluster_rows = two_cluster_rows(150)
    input_rows = [
        *cluster_rows,
        truncate(1000, cluster_rows[0][1]),
        truncate(1001, cluster_rows[1][1]),
    ]
    sets = {doc_id: get_shingles(text) for doc_id, text in input_rows}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    assert [(a, b) for a, b in edges if a % 2 != b % 2] == [(1000, 1001)]
    components_df = JaccardJoin(slice_documents=12).components(
        make_documents(spark, input_rows)
    )
    assert set(rows(components_df, "component_id")) == {(0,)} and 0 < shipped[
        1
    ] < 2 * len(input_rows)


def test_empty_input_yields_no_components(spark):
    assert JaccardJoin().components(make_documents(spark, [])).count() == 0


def test_connected_components_reduce_chain_and_hub_to_star_graphs(spark):
    chain = random.Random(2).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((50, spoke) for spoke in range(40, 60)),
        (1, 1),
        (40, 50),
    ]
    actual = dict(
        rows(
            connected_components(
                create_local_frame(spark, edges, "node long, other long")
            )
        )
    )
    assert actual == dict.fromkeys(range(101, 200), 100) | dict.fromkeys(
        range(41, 60), 40
    )


def test_sample_corpus_clusters_match_reference_sql(spark):
    folder = sample_folder("sf0.01")
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    assert_same_rows(
        queries.near_duplicate_groups(spark, folder),
        connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL),
    )
