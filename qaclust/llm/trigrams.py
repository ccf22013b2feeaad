"""The trigrams that every match of a regular expression must hold.

A pattern is read from left to right.  As long as its parts can only match a few texts, these are listed;
any other part ends the list.  A match holds at least one text of each list, and so all trigrams of that text.
Lists with a text of fewer than three characters demand nothing.

Trigrams are in lower case and stand for text in either case.  Patterns must mean the same to Python, which
parses them here, and to Java, which searches.  Letters beyond ASCII are never demanded.
"""

from __future__ import annotations

from collections.abc import Iterable
from re import _constants as ops
from re import _parser as parser

MOST_TEXTS = 64  # in one list
MOST_LETTERS = 8  # of a character class that is spelled out
REPEATS = (ops.MAX_REPEAT, ops.MIN_REPEAT, ops.POSSESSIVE_REPEAT)
NO_WIDTH = (ops.AT, ops.ASSERT, ops.ASSERT_NOT)


def _joined(first: set[str] | None, then: set[str] | None) -> set[str] | None:
    if first is None or then is None or len(first) * len(then) > MOST_TEXTS:
        return None
    return {a + b for a in first for b in then}


def _class(members: list) -> set[str] | None:
    codes: set[int] = set()
    for op, value in members:
        if op is ops.LITERAL:
            codes.add(value)
        elif op is ops.RANGE and value[1] - value[0] < MOST_LETTERS:
            codes.update(range(value[0], value[1] + 1))
        else:
            return None
    return {chr(c).lower() for c in codes} if len(codes) <= MOST_LETTERS and max(codes) < 128 else None


def _texts(part: tuple) -> set[str] | None:
    """All texts that a part of a pattern can match, or None if they are many or unknown."""
    op, value = part
    if op is ops.LITERAL:
        return {chr(value).lower()} if value < 128 else None
    if op is ops.IN:
        return _class(value)
    if op in NO_WIDTH:
        return {""}
    if op is ops.SUBPATTERN:
        return _all_texts(value[-1])
    if op is ops.ATOMIC_GROUP:
        return _all_texts(value)
    if op is ops.BRANCH:
        each = [_all_texts(branch) for branch in value[1]]
        return None if None in each else set().union(*each)
    if op in REPEATS and value[1] <= MOST_LETTERS:
        once, found, texts = _all_texts(value[2]), set(), {""}
        for times in range(value[1] + 1):
            if texts is None:
                return None
            if times >= value[0]:
                found |= texts
            texts = _joined(texts, once)
        return found
    return None


def _all_texts(parts: Iterable[tuple]) -> set[str] | None:
    texts: set[str] | None = {""}
    for part in parts:
        texts = _joined(texts, _texts(part))
    return texts


def _lists(parts: Iterable[tuple]) -> list[set[str]]:
    """Lists of texts; a match of the parts holds at least one text of each."""
    found, run = [], {""}
    for part in parts:
        texts = _texts(part)
        longer = _joined(run, texts)
        if longer is not None:
            run = longer
            continue
        op, value = part
        inner: list[set[str]] = []
        if op in REPEATS and value[0] > 0:
            run = _joined(run, _all_texts(value[2])) or run  # its first copy follows at once
            inner = _lists(value[2])
        elif op is ops.SUBPATTERN:
            inner = _lists(value[-1])
        elif op is ops.ATOMIC_GROUP:
            inner = _lists(value)
        elif op is ops.BRANCH:
            each = [[texts for texts in _lists(branch) if _trigrams(texts)] for branch in value[1]]
            inner = [set().union(*(max(lists, key=lambda texts: min(map(len, texts))) for lists in each))] if all(each) else []
        found += [run, *inner]
        run = texts or {""}
    return [*found, run]


def _trigrams(texts: set[str]) -> list[list[str]]:
    """The trigrams of each text, without texts that hold all trigrams of another; none if a text is too short."""
    if min(map(len, texts)) < 3:
        return []
    sets = {frozenset(text[i : i + 3] for i in range(len(text) - 2)) for text in texts}
    return sorted(sorted(own) for own in sets if not any(other < own for other in sets))


def required_trigrams(pattern: str) -> list[list[list[str]]]:
    """A Boolean query: of each list, all trigrams of at least one entry.  An empty query demands nothing."""
    queries = [_trigrams(texts) for texts in _lists(parser.parse(pattern))]
    return [query for n, query in enumerate(queries) if query and query not in queries[:n]]
