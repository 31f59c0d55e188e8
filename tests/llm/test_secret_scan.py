"""Tests for secret scanning and redaction. All credentials are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelines.llm import queries
from carelines.llm.secret_scan import (
    BASE_RULES,
    RULES,
    SecretRule,
    find_candidates,
    redact,
    scan_secrets,
    build_trigram_index,
)
from carelines.llm.trigram_query import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from carelines.operators import joins
from tests.building import rows
from tests.comparing import physical_plan
from tests.conftest import sample_folder
from tests.llm.corpus import make_documents, sort_rows, edge_case_rows, generate_text

HEX = "0123456789abcdef01234567"
ACCESS = "AKIA" + "TEST" * 4
SECRETS = [
    f'token = "{HEX}"',
    "PassWord':'hunter2",
    "API_KEY=abcdef apikey:abcde",
    "secret=token: abcdefg",
    f"{ACCESS} {ACCESS[:-1]} {HEX[:-1]}",
    "-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n-----END TEST PRIVATE KEY-----",
    "Bearer eyJtYWRlLXVw.eyJtYWRlLXVw.bm90LXNpZ25lZA",
    "https://user:made-up@host.example/path",
    f"ghp_{'x' * 36} xoxb-{'0' * 10} sk_live_{'x' * 16}",
    "toKen=abcdefg",
]


def reference_spans(text: str | None, rules=RULES) -> list[tuple]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def matches_query(text: str, query) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, part) for part in query.parts
    )


def test_trigram_query_contains_required_trigrams():
    assert build_trigram_query("AKIA[A-Z]+") == AllOf(frozenset({"aki", "kia"}))
    assert build_trigram_query("ab[cd]") == AnyOf(frozenset({"abc", "abd"}))
    assert build_trigram_query("(one|two).*end") == AllOf(
        frozenset({AnyOf(frozenset({"one", "two"})), "end"})
    )
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["ab.cd", "(word)?x", "word|x", "[^a]bc", r"\p{L}word", "[a-c&&[b]]word", "éèê"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "[ab]", "[^a]", ".", r"\b", "(?=a)", "(?i:b)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map(lambda pair: "({}|{})".format(*pair)),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{1,3}"])).map(
            lambda pair: "(?:{}){}".format(*pair)
        ),
    ),
    max_leaves=6,
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "b", "B", "c", " ", "abc", "cab"]), max_size=12).map(
        "".join
    ),
)
def test_trigram_query_has_no_false_negatives(pattern, text):
    assert all(
        matches_query(match[0], build_trigram_query(pattern))
        for match in re.finditer(pattern, text)
    )


@pytest.mark.parametrize("broadcast_rows", [0, joins.BROADCAST_ROWS])
def test_spans_match_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    mixed_texts = [
        " 😀 ".join(rng.choices([*SECRETS, generate_text(seed, 9)], k=5))
        for seed in range(40)
    ]
    texts = [
        *SECRETS,
        *mixed_texts,
        f"{generate_text(7, 30_000)} {ACCESS}",
        f"{HEX} " * 3000,
    ]
    input_rows = [
        *enumerate(texts),
        *edge_case_rows(),
        (None, ACCESS),
        (0, "same id, no secret"),
    ]
    expected = sort_rows((doc_id, reference_spans(text)) for doc_id, text in input_rows)
    assert (
        rows(scan_secrets(make_documents(spark, input_rows)), "doc_id", "spans")
        == expected
    )
    assert {kind for _, spans in expected for kind, *_ in spans} == {
        rule.kind for rule in RULES
    }


def test_full_index_supports_custom_rules_and_only_candidates_are_verified(spark):
    docs = make_documents(
        spark, [(1, "Pin 1234"), (2, "spin"), (3, "in a pin"), (4, "pin 5678")]
    )
    rule = SecretRule("pin", r"(?i)pin \d{4}")
    index_df = build_trigram_index(docs.where("doc_id < 4"))
    assert rows(index_df.where("doc_id = 2"), "trigram") == [("pin",), ("spi",)]
    assert rows(find_candidates(index_df, {0: build_trigram_query(rule.pattern)})) == [
        (1, [0]),
        (3, [0]),
    ]
    assert rows(
        scan_secrets(docs, [rule], index_df).where("size(spans) > 0"), "doc_id", "spans"
    ) == [(1, [("pin", 0, 8)])]


def test_redact_merges_overlapping_spans_and_removes_all_secrets(spark):
    texts = [
        f"é {SECRETS[0]} and {ACCESS}",
        HEX + ACCESS,
        "clean",
        None,
        " ".join(SECRETS),
    ]
    scanned_df = scan_secrets(make_documents(spark, enumerate(texts)))
    redacted = [
        text
        for _, text in rows(
            scanned_df.select("doc_id", redact(F.col("text"), F.col("spans"), "#"))
        )
    ]
    assert (
        redacted[:4] == ['é #" and #', "##", "clean", None]
        and reference_spans(redacted[4]) == []
    )


def test_redacts_long_text_with_many_secrets(spark):
    gaps = [f" {'é😀 ' * (i % 200)}" for i in range(20_000)]
    scanned_df = scan_secrets(
        make_documents(spark, [(1, ACCESS.join(gaps))]), BASE_RULES
    )
    assert scanned_df.select(
        redact(F.col("text"), F.col("spans"), "#") == "#".join(gaps)
    ).first()[0]


def test_empty_input_yields_no_spans_and_rules_without_trigrams_skip_index_join(spark):
    assert scan_secrets(make_documents(spark, [])).count() == 0
    assert "Join" not in physical_plan(
        scan_secrets(
            make_documents(spark, [(1, HEX)]), [SecretRule("hex", "[0-9a-f]{24,}")]
        )
    )


def test_sample_report_hashes_base_spans_without_python_udfs(spark):
    def build_expected_row(doc_id, text):
        base_spans = reference_spans(text, BASE_RULES)
        all_spans = reference_spans(text)
        counts = (
            sum(kind == rule.kind for kind, *_ in base_spans) for rule in BASE_RULES
        )
        serialized_base, serialized_all = (
            ",".join("{}:{}:{}".format(*span) for span in spans)
            for spans in (base_spans, all_spans)
        )
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_base.encode()).hexdigest(),
            serialized_all,
        )

    folder = sample_folder("sf0.01")
    report_df = queries.secret_report(spark, folder)
    docs = queries.read_table(spark, folder, "documents")
    assert rows(report_df) == [
        build_expected_row(*row) for row in rows(docs, "doc_id", "text")
    ]
    assert not re.search("Python|Arrow|Pandas", physical_plan(report_df))
