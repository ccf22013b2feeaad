"""Conversions from decoded attribute text to typed values, as SQL text.

Each takes SQL text for the decoded value of one attribute (null when the
attribute is absent) and mirrors the three column kinds of a table spec.
"""

from __future__ import annotations

from qaclust.functions.xml import sql_str

# An optional sign, then one or more ASCII digits, nothing else.
STRICT_INT = r"\A[+-]?[0-9]+\z"

# The dumps' timestamp layout: yyyy-MM-ddTHH:mm:ss.SSS, nothing else.
STRICT_TIMESTAMP = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"

MILLIS_PER_DAY = 86_400_000
INT_SENTINEL = -1


def missing_to_empty(text: str) -> str:
    """STRING columns: the text as written, or '' when the attribute is absent."""
    return f"coalesce({text}, '')"


def strict_int(text: str) -> str:
    """The 32-bit integer the text writes, or null when it writes none.

    Only an optional sign and ASCII digits are accepted: padding, fractions,
    exponents, non-ASCII digits and out-of-range values give null.
    """
    return f"CASE WHEN {text} RLIKE {sql_str(STRICT_INT)} THEN try_cast({text} AS INT) END"


def int_or_sentinel(text: str) -> str:
    """INT columns: ``strict_int``, with -1 for absent or unparseable text."""
    return f"coalesce({strict_int(text)}, {INT_SENTINEL})"


def epoch_millis(text: str) -> str:
    """Milliseconds since 1970-01-01T00:00:00.000 UTC, or null when invalid.

    The text must match the layout exactly and name a real calendar time;
    nothing rolls over (30 February is invalid).  A literal 'Z' is appended
    before parsing, so the result never depends on the session time zone.
    """
    parsed = f"try_to_timestamp(concat({text}, 'Z'), {sql_str(TIMESTAMP_FORMAT)})"
    return f"CASE WHEN {text} RLIKE {sql_str(STRICT_TIMESTAMP)} THEN unix_millis({parsed}) END"


def epoch_days(text: str) -> str:
    """DATE columns: whole days since 1970-01-01, truncated toward zero; null when invalid."""
    return f"CAST({epoch_millis(text)} DIV {MILLIS_PER_DAY} AS INT)"
