"""Any text that matches a pattern holds the trigrams demanded of it."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from qaclust.llm.secrets import RULES
from qaclust.llm.trigrams import required_trigrams

PATTERNS = [rule.pattern for rule in RULES] + [
    r"(?:abc|abd)+ef?gh", r"^(?=x)x?yz{2,4}w*end$", r"(one|two|three)(?:four|[0-9]+five)six", r"(?>stop|go)\.txt",
    r"(?:long[a-z]*er|short\d*er)", r"a{3,}b", r"(?i)STRAßE-?weg", r"(?:ab|c)?(?:de|f)?(?:gh|i)?(?:jk|l)?(?:mn|o)?(?:pq|r)?stu", r"",
]


@pytest.mark.parametrize("pattern", PATTERNS)
def test_matches_hold_the_required_trigrams(pattern):
    queries = required_trigrams(pattern)

    @settings(max_examples=150, deadline=None, database=None)
    @given(st.from_regex(pattern, fullmatch=True))
    def check(text):
        assert all(any(all(t in text.lower() for t in entry) for entry in query) for query in queries)

    check()


def test_queries_keep_what_a_pattern_demands():
    assert required_trigrams("abcd") == [[["abc", "bcd"]]]
    assert required_trigrams("(?:abc|abcd)x*") == [[["abc"]]]
    assert required_trigrams("abc.*(?:def|gh)") == [[["abc"]]]
    assert required_trigrams("ab.*cd") == []
