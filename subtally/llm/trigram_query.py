"""Derive the trigrams that a text must contain to match a regular expression.

The analysis follows Cox, "Regular expression matching with a trigram index" (2012). It is
conservative: unsupported syntax adds no constraints. Trigrams are lowercase printable ASCII.
"""

import re
import warnings
from collections.abc import Iterable
from re import _parser as syntax

_MAX_EXACT_STRINGS = 64
_MAX_ALTERNATIVES = 256
_MAX_CLASS_MEMBERS = 8

# An OR of trigram sets. A text satisfies the query if it contains every trigram in at least one set.
TrigramQuery = frozenset[frozenset[str]]
MATCH_ALL: TrigramQuery = frozenset({frozenset()})

# The analysis result for a subpattern: either all the strings it can match, or a trigram query.
_MatchInfo = set[str] | TrigramQuery


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Return a query that every matching text satisfies, or `MATCH_ALL` if no trigram is required."""
    if re.search(r"\[(?:\\.|[^\]\\])*(?:\[|&&)", pattern):
        return MATCH_ALL  # Python would misparse Java's nested and intersected character classes.
    try:
        with warnings.catch_warnings(action="error"):
            return _as_query(_analyze_sequence(syntax.parse(pattern)))
    except (re.error, Warning):
        return MATCH_ALL


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    conjuncts, exact_strings = [], {""}
    for operator, argument in nodes:
        match_info = _analyze_node(operator, argument)
        if not isinstance(match_info, set):
            conjuncts += [exact_strings, match_info]
            exact_strings = {""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            conjuncts.append(exact_strings)
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        _and_queries(map(_as_query, [*conjuncts, exact_strings]))
        if conjuncts
        else exact_strings
    )


def _analyze_node(operator: int, argument) -> _MatchInfo:
    match operator:
        case syntax.LITERAL:
            return _analyze_char_class([argument])
        case syntax.RANGE:
            return _analyze_char_class(range(argument[0], argument[1] + 1))
        case syntax.IN:
            members = _analyze_alternation(
                [_analyze_node(*member) for member in argument]
            )
            is_small = isinstance(members, set) and len(members) <= _MAX_CLASS_MEMBERS
            return members if is_small else MATCH_ALL
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = argument
            if max_count <= 3:
                return _analyze_alternation(
                    [
                        _analyze_sequence(list(body) * n)
                        for n in range(min_count, max_count + 1)
                    ]
                )
            return _as_query(_analyze_sequence(list(body) * min(min_count, 3)))
    return MATCH_ALL


def _analyze_char_class(code_points: Iterable[int]) -> _MatchInfo:
    all_printable = all(0x20 <= code < 0x7F for code in code_points)
    return {chr(code).lower() for code in code_points} if all_printable else MATCH_ALL


def _analyze_alternation(branches: list[_MatchInfo]) -> _MatchInfo:
    if all(isinstance(branch, set) for branch in branches):
        return set().union(*branches)
    return _or_alternatives(
        trigrams for branch in branches for trigrams in _as_query(branch)
    )


def _as_query(known: _MatchInfo) -> TrigramQuery:
    if not isinstance(known, set):
        return known
    return _or_alternatives(
        frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _and_queries(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    """Combine queries with AND, skipping any that would produce too many alternatives.
    Skipping a query can only add false positives."""
    combined = MATCH_ALL
    for query in sorted(queries, key=len):
        if len(combined) * len(query) <= _MAX_ALTERNATIVES:
            combined = _or_alternatives(
                left | right for left in combined for right in query
            )
    return combined


def _or_alternatives(alternatives: Iterable[frozenset[str]]) -> TrigramQuery:
    """Combine alternatives with OR, dropping any that is a redundant superset of another."""
    distinct = set(alternatives)
    return frozenset(
        trigrams
        for trigrams in distinct
        if not any(other < trigrams for other in distinct)
    )
