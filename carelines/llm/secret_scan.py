"""Secret detection and redaction with a trigram inverted index, using only DataFrame functions."""

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import add, and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelines.llm.columns import pack_row, let, unpack_row, prefix_scan, text_or_empty
from carelines.llm.trigram_query import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    get_trigrams,
)
from carelines.operators.joins import broadcast_if_small
from carelines.operators.staging import materialise

_SPANS_TYPE = "array<struct<start: int, rule: int, end: int, kind: string>>"

# Seeking to a character offset takes linear time, so texts are split into chunks of this length before redaction.
# This matters for texts with many secrets.
_STRIP_CHARS = 256


@dataclass(frozen=True)
class SecretRule:
    """A regex rule for detecting one kind of secret.

    Leftmost, non-overlapping matches of `pattern` are secrets if capture group `group` has at least `min_length`
    characters. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Adds the published formats of private keys, JWTs, HTTP and URL credentials and common service tokens.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{11,31}-----)?",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/@]{3,}+@"),
    SecretRule("code_host_token", r"\bgh[opsru]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
)


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build the postings (`trigram`, `doc_id`) of the lowercased texts, optionally restricted to `trigrams`.

    A full index stored sorted by trigram can be reused by later rules, which then read only the postings they need.
    """
    trigram_regex = "..." if trigrams is None else _build_trie_regex(sorted(trigrams))
    matches = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(f"(?s)(?=({trigram_regex}))"), 1
    )
    return docs.select(F.explode(F.array_distinct(matches)).alias("trigram"), "doc_id")


def find_candidates(index: DataFrame, queries: dict[int, Query]) -> DataFrame:
    """Return each `doc_id` whose postings satisfy any of `queries`, with the keys of those queries in `rules`."""
    satisfied = [
        F.when(_query_to_predicate(query, F.col("held")), rule_id)
        for rule_id, query in queries.items()
    ]
    return (
        index.where(F.col("trigram").isin(sorted(_collect_trigrams(queries))))
        .groupBy("doc_id")
        .agg(F.collect_set("trigram").alias("held"))
        .select("doc_id", F.array_compact(F.array(*satisfied)).alias("rules"))
        .where(F.size("rules") > 0)
    )


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add a `spans` column with the `kind`, `start` and `end` of each secret, sorted by start and then rule order.

    Offsets are zero-based code points, end-exclusive, and cover the whole match. A rule is evaluated only on documents
    whose postings satisfy its trigram query, or on all if it has no required trigram. If no `index` is given, one is
    built for the trigrams that the rules use. An empty or null text has no spans. Rows with the same id, including
    null, share their postings, but each is verified against its own text.
    """
    queries = {
        rule_id: query
        for rule_id, rule in enumerate(rules)
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    texts = docs.select(pack_row(docs), "doc_id", text_or_empty())
    if queries:
        postings = (
            build_trigram_index(docs, _collect_trigrams(queries))
            if index is None
            else index
        )
        candidates = materialise(
            find_candidates(postings, queries).withColumnRenamed("doc_id", "candidate")
        )
        texts = texts.join(
            broadcast_if_small(candidates), F.expr("doc_id <=> candidate"), "left"
        )

    def apply_rule(rule_id: int, rule: SecretRule) -> Column:
        spans = _find_rule_spans(F.col("text"), rule, rule_id)
        return (
            F.when(F.array_contains("rules", rule_id), spans)
            if rule_id in queries
            else spans
        )

    by_rule = F.array(
        *(apply_rule(rule_id, rule) for rule_id, rule in enumerate(rules))
    ).cast(f"array<{_SPANS_TYPE}>")
    sorted_spans = F.sort_array(F.flatten(F.array_compact(by_rule)))
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return unpack_row(texts.withColumn("spans", spans), "spans")


def redact(text: Column, spans: Column, placeholder: str = "[REDACTED]") -> Column:
    """Replace each run of overlapping spans in `text` with a single `placeholder`. A null text stays null."""

    def replace_spans(max_ends: Column, chunks: Column) -> Column:
        def redact_span(span: Column, i: Column) -> Column:
            start = max_ends[i]
            length = span["start"] - max_ends[i]
            gap_chunks = F.slice(
                chunks,
                (start / _STRIP_CHARS).cast("int") + 1,
                (length / _STRIP_CHARS).cast("int") + 2,
            )
            gap_text = F.substr(
                F.concat_ws("", gap_chunks), start % _STRIP_CHARS + 1, length
            )
            return F.when(length >= 0, F.concat(gap_text, F.lit(placeholder)))

        return F.concat_ws(
            "",
            F.transform(spans, redact_span),
            F.substr(text, F.element_at(max_ends, -1) + 1),
        )

    running_max_ends = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
    text_chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_STRIP_CHARS}}}+"), 0)
    redacted = let(
        running_max_ends,
        lambda max_ends: let(
            text_chunks, lambda chunks: replace_spans(max_ends, chunks)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _collect_trigrams(queries: dict[int, Query]) -> set[str]:
    return set().union(*map(get_trigrams, queries.values()))


def _build_trie_regex(strings: Sequence[str]) -> str:
    """Build a regex for sorted, equal-length strings that branches per character instead of trying each string."""
    if not strings:
        return "(?!)"
    if not strings[0]:
        return ""
    branches = {
        re.escape(head): [s[1:] for s in group]
        for head, group in groupby(strings, lambda s: s[0])
    }
    alternation = "|".join(
        head + _build_trie_regex(tails) for head, tails in branches.items()
    )
    return (
        f"(?=[{''.join(branches)}])(?:{alternation})"
        if len(branches) > 1
        else alternation
    )


def _query_to_predicate(query: Query, trigrams: Column) -> Column:
    if isinstance(query, str):
        return F.array_contains(trigrams, query)
    return reduce(
        and_ if isinstance(query, AllOf) else or_,
        (_query_to_predicate(part, trigrams) for part in query.parts),
    )


def _find_rule_spans(text: Column, rule: SecretRule, rule_id: int) -> Column:
    """Return a rule's spans, or null if nothing matches. End offsets are cumulative sums of gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def build_span(match: Column, end: Column) -> Column:
        start = (end - F.length(match)).alias("start")
        return F.struct(
            start,
            F.lit(rule_id).alias("rule"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
        )

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            add,
        )
        values = F.regexp_extract_all(text, pattern, rule.group)
        spans = F.zip_with(matches, ends, build_span)
        return F.array_compact(
            F.zip_with(
                spans,
                values,
                lambda span, value: F.when(F.length(value) >= rule.min_length, span),
            )
        )

    return let(
        F.regexp_extract_all(text, pattern, 0),
        lambda matches: F.when(F.size(matches) > 0, to_spans(matches)),
    )
