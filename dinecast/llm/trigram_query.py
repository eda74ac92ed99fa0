"""Derive the trigrams a text must contain to match a regular expression (Cox, 2012).

Queries may produce false positives but never false negatives. Trigrams are lowercase ASCII and target an index
of lowercased text, so the same index supports both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax
from typing import Any

_MAX_EXPANSIONS = 32
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
_Node = tuple[Any, Any]


@dataclass(frozen=True)
class Query:
    """A boolean query whose parts, trigrams or subqueries, are combined with AND if `needs_all` and OR otherwise."""

    needs_all: bool
    parts: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by this query and its subqueries."""
        return set().union(
            *[
                {part} if isinstance(part, str) else part.trigrams()
                for part in self.parts
            ]
        )


MATCH_ALL = Query(True, ())


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a regex pattern.

    Returns `MATCH_ALL` if no trigram is required, or if Java and Python parse the pattern differently.
    """
    has_nested_class = re.search(r"\[[^\]]*(\[|&&)", re.sub(r"\\.", "", pattern))
    if has_nested_class or r"\v" in pattern or r"\0" in pattern:
        return MATCH_ALL
    try:
        return _build_sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def _build_sequence_query(nodes: Iterable[_Node]) -> Query:
    """Expand consecutive nodes into segments of up to `_MAX_EXPANSIONS` strings, and require one string per segment."""
    clauses, segment_expansions = [], {""}
    for node in nodes:
        node_expansions = _expand_node(node)
        if extended := _concat_expansions(segment_expansions, node_expansions):
            segment_expansions = extended
        else:
            clauses += [
                _build_expansions_query(segment_expansions),
                _build_inner_query(node),
            ]
            segment_expansions = node_expansions or {""}
    return _all_of([*clauses, _build_expansions_query(segment_expansions)])


def _build_inner_query(node: _Node) -> Query:
    opcode, value = node
    if opcode is syntax.BRANCH:
        return _any_of([_build_sequence_query(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN or opcode in _REPEAT_OPCODES and value[0] > 0:
        return _build_sequence_query(value[-1])
    return MATCH_ALL


def _expand_node(node: _Node) -> set[str] | None:
    """Return every string the node can match, lowercased, or None unless they form a small set of ASCII strings."""
    opcode, value = node
    if opcode is syntax.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if opcode is syntax.RANGE and value[1] - value[0] < 8:
        return _union_expansions(
            [
                _expand_node((syntax.LITERAL, code))
                for code in range(value[0], value[1] + 1)
            ]
        )
    if opcode is syntax.IN:
        return _union_expansions([_expand_node(member) for member in value])
    if opcode is syntax.BRANCH:
        return _union_expansions([_expand_sequence(branch) for branch in value[1]])
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(value[-1])
    if opcode in _REPEAT_OPCODES and value[1] <= _MAX_EXPANSIONS:
        return _union_expansions(
            [
                _expand_sequence(list(value[2]) * count)
                for count in range(value[0], value[1] + 1)
            ]
        )
    return {""} if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT) else None


def _expand_sequence(nodes: Iterable[_Node]) -> set[str] | None:
    expansions = {""}
    for node in nodes:
        expansions = _concat_expansions(expansions, _expand_node(node))
    return expansions


def _concat_expansions(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_EXPANSIONS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_expansions(alternatives: list[set[str] | None]) -> set[str] | None:
    if (
        None in alternatives
        or len(merged := set().union(*alternatives)) > _MAX_EXPANSIONS
    ):
        return None
    return merged


def _build_expansions_query(expansions: set[str]) -> Query:
    return _any_of(
        [
            _all_of([text[i : i + 3] for i in range(len(text) - 2)])
            for text in sorted(expansions)
        ]
    )


def _all_of(parts: list[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(parts: list[Query]) -> Query:
    return (
        MATCH_ALL if MATCH_ALL in parts else Query(False, tuple(dict.fromkeys(parts)))
    )
