import hashlib
import re

import pytest
from pyspark.sql import functions as F
from pytest import approx

from carelines.llm.merkle import (
    count_changed_sections,
    fingerprint,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from carelines.llm.ordering import with_next_row
from carelines.operators.staging import create_local_frame
from tests.building import rows
from tests.llm.corpus import (
    make_documents,
    sort_rows,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PARAGRAPHS = [f"paragraph {number} 😀" for number in range(60)]


def reference_merkle_root(text: str | None) -> str:
    def digest(level, content):
        return hashlib.sha256(f"{level}:{content}".encode()).hexdigest()

    sections = [""]
    for paragraph in (text or "").split("\n"):
        leaves = "".join(
            digest("sentence", sentence)
            for sentence in re.split("(?<=[.!?]) ", paragraph)
        )
        sections[-1] += (paragraph_hash := digest("paragraph", leaves))
        if not paragraph or paragraph_hash[0] in "01":
            sections.append("")
    return digest(
        "root", "".join(digest("section", section) for section in sections if section)
    )


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    input_rows = [
        *edge_case_rows(),
        *enumerate(
            ["a\nb", "b\na", "a\nb\n", "a\n\nb", "ab", "\n", "\n".join(PARAGRAPHS)]
        ),
    ]
    input_rows += enumerate(
        ["a. b", "a.b", "a.  b", "a.\nb", "a. b. ", "a. b.", ". . "], 100
    )
    actual = rows(fingerprint(make_documents(spark, input_rows)), "doc_id", "tree.root")
    assert actual == sort_rows(
        (doc_id, reference_merkle_root(text)) for doc_id, text in input_rows
    )
    assert len({root for _, root in actual}) == len(
        {text or "" for _, text in input_rows}
    )
    assert fingerprint(make_documents(spark, [])).count() == 0


def test_similarity_is_length_weighted_fraction_of_shared_paragraphs(spark):
    cases = [
        (1, "aaa\nb", "aaa\nb"),
        (2, "aaa\nb", "aaa\nccccc"),
        (3, "a", "b"),
        (4, None, ""),
        (5, "a", "a\na\nb"),
    ]
    left = build_merkle_tree(F.col("left"))
    right = build_merkle_tree(F.col("right"))
    result_df = create_local_frame(
        spark, cases, "id int, left string, right string"
    ).select(
        "id", tree_similarity(left, right), count_changed_sections(left, right) > 0
    )
    assert rows(result_df) == [
        (1, 1, False),
        (2, approx(4 / 12), True),
        (3, 0, True),
        (4, 1, False),
        (5, 0.5, True),
    ]


def test_similarity_counts_unchanged_sentences_in_edited_paragraph(spark):
    before, after = (
        build_merkle_tree(F.lit(text))
        for text in ("One. Two? Six! Ten.", "One. Two? Six! Nine more.")
    )
    assert rows(spark.range(1).select(tree_similarity(before, after))) == [(15 / 31,)]


def test_locate_edits_returns_changed_paragraphs(spark):
    before = "\n".join(PARAGRAPHS)
    after = "\n".join(
        [*PARAGRAPHS[:3], "inserted", *PARAGRAPHS[3:40], "rewritten", *PARAGRAPHS[41:]]
    )
    old_df = fingerprint(
        make_documents(
            spark, [(1, before), (1, before), (2, generate_text(2)), (3, None)]
        )
    )
    new_df = fingerprint(
        make_documents(
            spark, [(1, after), (2, generate_text(2)), (3, ""), (4, "fresh")]
        )
    )
    texts = {1: after, 4: "fresh"}
    added = [
        texts[doc_id][start:end]
        for doc_id, start, end in rows(
            locate_edits(old_df, new_df), "doc_id", "start", "end"
        )
    ]
    assert added == ["inserted", "rewritten", "fresh"]
    assert {
        before[start:end]
        for start, end in rows(locate_edits(new_df, old_df), "start", "end")
    } == {PARAGRAPHS[40]}


@pytest.mark.parametrize("count", [0, 1, 2, 3000])
@pytest.mark.parametrize("wrap", [False, True])
def test_with_next_row_finds_successor_across_range_partitions(spark, count, wrap):
    keys_df = with_conflicting_columns(
        spark.range(count).selectExpr("xxhash64(id) AS doc_id", "id AS value")
    )
    sorted_rows = rows(keys_df, "doc_id", "value")
    next_rows = [*sorted_rows[1:], *(sorted_rows[:1] if wrap else [(None, None)])]
    actual = rows(
        with_next_row(keys_df, "doc_id", "value", wrap=wrap),
        "doc_id",
        "value",
        "next.doc_id",
        "next.value",
    )
    assert actual == [
        (*row, *next_row) for row, next_row in zip(sorted_rows, next_rows)
    ]


def test_with_next_row_orders_null_and_duplicate_keys(spark):
    keys_df = create_local_frame(spark, zip([None, *[1] * 9, *[5] * 9]), "key long")
    expected = [(None, 1), *[(1, 1)] * 8, (1, 5), (5, 1), *[(5, 5)] * 8]
    assert rows(with_next_row(keys_df, "key", wrap=True), "key", "next.key") == expected


def test_similarity_matches_length_weighted_jaccard_of_sentences(spark):
    def reference_similarity(*texts):
        left, right = (set(re.split("\n|(?<=[.!?]) ", text or "")) for text in texts)
        return sum(len(sentence) + 1 for sentence in left & right) / sum(
            len(sentence) + 1 for sentence in left | right
        )

    pairs = [
        (
            generate_text(seed),
            generate_text(seed)[: 20 * seed] + generate_text(seed + 1),
        )
        for seed in range(30)
    ]
    pairs += [(text, "one") for _, text in edge_case_rows()]
    pairs_df = create_local_frame(
        spark, [(i, *pair) for i, pair in enumerate(pairs)], "n int, a string, b string"
    )
    result_df = pairs_df.select(
        "n",
        tree_similarity(build_merkle_tree(F.col("a")), build_merkle_tree(F.col("b"))),
    )
    assert [value for _, value in rows(result_df)] == approx(
        [reference_similarity(*pair) for pair in pairs]
    )
