"""Convert a regular expression into a Boolean trigram query that any matching text must satisfy (Cox, 2012).

Trigrams are lowercased, so one index serves both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as node
from re import _parser as parser

# A subpattern is expanded into literal strings only if it can match at most this many.
MAX_EXPANSIONS = 12

# Nested classes, class intersections and \v have different meanings in Python, which parses the pattern, and Spark.
_INCOMPATIBLE_SYNTAX_RE = re.compile(r"\[[^\]]*(\[|&&)|\\v")
_REPEAT_OPS = (node.MAX_REPEAT, node.MIN_REPEAT, node.POSSESSIVE_REPEAT)
_ZERO_WIDTH_OPS = (node.AT, node.ASSERT, node.ASSERT_NOT)


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


type Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Return a query that every matching text satisfies, or `MATCH_ALL` if no trigram is known to be required."""
    if _INCOMPATIBLE_SYNTAX_RE.search(pattern):
        return MATCH_ALL
    try:
        return _query_for_sequence(parser.parse(pattern))
    except re.error:
        return MATCH_ALL


def get_trigrams(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(get_trigrams, query.parts))
    )


def _all_of(parts: Iterable[Query]) -> Query:
    flattened = frozenset(
        term
        for part in parts
        for term in (part.parts if isinstance(part, AllOf) else [part])
    )
    return next(iter(flattened)) if len(flattened) == 1 else AllOf(flattened)


def _any_of(parts: Iterable[Query]) -> Query:
    alternatives = frozenset(parts)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return next(iter(alternatives)) if len(alternatives) == 1 else AnyOf(alternatives)


def _query_for_literals(literals: set[str]) -> Query:
    return _any_of(
        _all_of(literal[i : i + 3] for i in range(len(literal) - 2))
        for literal in literals
    )


def _query_for_sequence(items: Iterable[tuple]) -> Query:
    """Return the conjunction of the queries for each run of expandable nodes and for each node between the runs."""
    parts, literals = [], {""}
    for item in items:
        expansions = _expand_node(*item)
        if extended := _concat_expansions([literals, expansions]):
            literals = extended
            continue
        parts += [
            _query_for_literals(literals),
            MATCH_ALL if expansions else _query_for_node(*item),
        ]
        literals = expansions or {""}
    return _all_of([*parts, _query_for_literals(literals)])


def _query_for_node(op: int, arg) -> Query:
    if op is node.SUBPATTERN or (op in _REPEAT_OPS and arg[0] > 0):
        return _query_for_sequence(arg[-1])
    if op is node.BRANCH:
        return _any_of(map(_query_for_sequence, arg[1]))
    return MATCH_ALL


def _expand_node(op: int, arg) -> set[str] | None:
    """Return all strings that a node can match, lowercased, or None if there are too many or any is non-ASCII."""
    if op is node.LITERAL:
        return {chr(arg).lower()} if arg < 128 else None
    if op is node.RANGE:
        return _union_expansions(
            _expand_node(node.LITERAL, code) for code in range(arg[0], arg[1] + 1)
        )
    if op is node.IN:
        return _union_expansions(_expand_node(*item) for item in arg)
    if op is node.SUBPATTERN:
        return _expand_sequence(arg[-1])
    if op is node.BRANCH:
        return _union_expansions(map(_expand_sequence, arg[1]))
    if op in _REPEAT_OPS and arg[1] <= MAX_EXPANSIONS:
        min_count, max_count, body = arg
        return _union_expansions(
            _concat_expansions([_expand_sequence(body)] * n)
            for n in range(min_count, max_count + 1)
        )
    return {""} if op in _ZERO_WIDTH_OPS else None


def _expand_sequence(items: Iterable[tuple]) -> set[str] | None:
    return _concat_expansions(_expand_node(*item) for item in items)


def _concat_expansions(parts: Iterable[set[str] | None]) -> set[str] | None:
    expansions = {""}
    for part in parts:
        if part is None or len(expansions) * len(part) > MAX_EXPANSIONS:
            return None
        expansions = {head + tail for head in expansions for tail in part}
    return expansions


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    expansions: set[str] = set()
    for alternative in alternatives:
        if (
            alternative is None
            or len(expansions := expansions | alternative) > MAX_EXPANSIONS
        ):
            return None
    return expansions
