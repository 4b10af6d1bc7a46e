"""Build the trigram query that a text must satisfy to match a regular expression (Cox, 2012).

Queries apply to the lowercased text and to ASCII characters only. They allow false positives, never false negatives.
"""

from __future__ import annotations

from collections.abc import Iterable
from re import _parser as syntax
from typing import NamedTuple

# A subpattern is expanded into its exact matches only if there are at most this many.
MAX_EXACT_STRINGS = 12


class BooleanQuery(NamedTuple):
    """An AND (if ``needs_all``) or OR of ``terms``, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: frozenset[BooleanQuery | str]


Query = BooleanQuery | str
MATCH_ALL = BooleanQuery(True, frozenset())


def trigram_query(pattern: str) -> Query:
    """Return the query for a pattern, or ``MATCH_ALL`` if it requires no trigram or uses Java-specific syntax."""
    if (
        "&&" in pattern
        or "[[" in pattern
        or "]]" in pattern
        or r"\v" in pattern
        or r"\0" in pattern
    ):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except syntax.error:
        return MATCH_ALL


def trigrams_of(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else {trigram for term in query.terms for trigram in trigrams_of(term)}
    )


def _all_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries) - {MATCH_ALL}
    return next(iter(terms)) if len(terms) == 1 else BooleanQuery(True, terms)


def _any_of(queries: Iterable[Query]) -> Query:
    terms = frozenset(queries)
    if MATCH_ALL in terms:
        return MATCH_ALL
    return next(iter(terms)) if len(terms) == 1 else BooleanQuery(False, terms)


def _strings_query(strings: set[str]) -> Query:
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in strings
    )


def _sequence_query(sequence: Iterable[tuple]) -> Query:
    """Greedily expand runs of nodes into exact strings, then AND the queries of all runs and unexpanded nodes."""
    conditions, run_strings = [], {""}
    for node in sequence:
        node_strings = _exact_strings(*node)
        if extended := _concat_string_sets(run_strings, node_strings):
            run_strings = extended
        else:
            conditions += [
                _strings_query(run_strings),
                MATCH_ALL if node_strings else _node_query(*node),
            ]
            run_strings = node_strings or {""}
    return _all_of([*conditions, _strings_query(run_strings)])


def _node_query(opcode: object, value: tuple) -> Query:
    if opcode is syntax.SUBPATTERN:
        return _sequence_query(value[-1])
    if opcode is syntax.BRANCH:
        return _any_of(map(_sequence_query, value[-1]))
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_count, _, body = value
        return _sequence_query(list(body) * min(min_count, 3))
    return MATCH_ALL


def _exact_strings(opcode: object, value: tuple | int) -> set[str] | None:
    """Return all strings that a node can match, lowercased, or ``None`` if there are too many."""
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is syntax.RANGE and value[1] - value[0] < MAX_EXACT_STRINGS:
        return _union_string_sets(
            _exact_strings(syntax.LITERAL, code)
            for code in range(value[0], value[1] + 1)
        )
    if opcode is syntax.IN:
        return _union_string_sets(_exact_strings(*member) for member in value)
    if opcode is syntax.BRANCH:
        return _union_string_sets(map(_sequence_exact_strings, value[-1]))
    if opcode is syntax.SUBPATTERN:
        return _sequence_exact_strings(value[-1])
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT) and value[1] <= 3:
        min_count, max_count, body = value
        return _union_string_sets(
            _sequence_exact_strings(list(body) * n)
            for n in range(min_count, max_count + 1)
        )
    return {""} if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else None


def _sequence_exact_strings(sequence: Iterable[tuple]) -> set[str] | None:
    strings = {""}
    for node in sequence:
        strings = _concat_string_sets(strings, _exact_strings(*node))
    return strings


def _concat_string_sets(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        not prefixes
        or not suffixes
        or len(prefixes) * len(suffixes) > MAX_EXACT_STRINGS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_string_sets(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    alternatives = list(alternatives)
    strings = set().union(*alternatives) if all(alternatives) else set()
    return strings if 0 < len(strings) <= MAX_EXACT_STRINGS else None
