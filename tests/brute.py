"""Plain-Python restatements of the ingestion rules, used as test oracles.

Well-formedness and entity decoding come from expat, a strict XML 1.0 parser,
so they are checked independently of the regular expressions the library
uses.  Everything here runs on the driver over small test tables only.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone
from xml.parsers import expat

_INT = re.compile(r"[+-]?[0-9]+")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}")
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def ascii_lower(s: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


def clean(line: str) -> str:
    if line.startswith("﻿"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def is_envelope(value: str, root: str) -> bool:
    t = ascii_lower(value.strip(" \t\r\n\x0b\x0c"))
    return t == "" or t.startswith("<?xml") or t in (f"<{root}>", f"</{root}>")


def parse_element(value: str):
    """Ordered (name, value) attributes of a one-element line, or None if malformed."""
    p = expat.ParserCreate()
    p.ordered_attributes = True
    events = []
    p.StartElementHandler = lambda name, attrs: events.append(("start", name, attrs))
    p.EndElementHandler = lambda name: events.append(("end", name))
    p.CharacterDataHandler = lambda d: events.append(("chars", d))
    p.CommentHandler = lambda d: events.append(("other",))
    p.ProcessingInstructionHandler = lambda t, d: events.append(("other",))
    p.StartDoctypeDeclHandler = lambda *a: events.append(("other",))
    p.XmlDeclHandler = lambda *a: events.append(("other",))
    try:
        p.Parse(value, True)
    except expat.ExpatError:
        return None
    if len(events) != 2 or events[0][0] != "start" or events[1][0] != "end":
        return None
    attrs = events[0][2]
    if not attrs:
        return None
    return list(zip(attrs[0::2], attrs[1::2]))


def attribute(attrs, name: str):
    want = ascii_lower(name)
    for n, v in attrs:
        if ascii_lower(n) == want:
            return v
    return None


def strict_int(raw):
    if raw is None or not _INT.fullmatch(raw):
        return None
    v = int(raw)
    return v if -(2**31) <= v < 2**31 else None


def int_or_sentinel(raw) -> int:
    v = strict_int(raw)
    return -1 if v is None else v


def epoch_days(raw):
    if raw is None or not _TS.fullmatch(raw):
        return None
    try:
        dt = datetime.strptime(raw, "%Y-%m-%dT%H:%M:%S.%f").replace(tzinfo=timezone.utc)
    except ValueError:
        return None
    delta = dt - _EPOCH
    ms = (delta.days * 86400 + delta.seconds) * 1000 + delta.microseconds // 1000
    q = abs(ms) // 86_400_000
    return q if ms >= 0 else -q


def ingest_rows(rows, spec):
    """(accepted, rejected) for raw (line_id, file, line) rows under ``spec``.

    accepted: {line_id: tuple(typed values in spec order)}
    rejected: {line_id: (reason, value)}
    """
    accepted, rejected = {}, {}
    for line_id, _file, line in rows:
        value = clean(line)
        if is_envelope(value, spec.root):
            continue
        attrs = parse_element(value)
        if attrs is None:
            rejected[line_id] = ("malformed", value)
            continue
        out, ok = [], True
        for c in spec.columns:
            raw = attribute(attrs, c.name)
            if c.kind == "STRING":
                out.append("" if raw is None else raw)
            elif c.kind == "INT":
                out.append(int_or_sentinel(raw))
            else:
                d = epoch_days(raw)
                if d is None and (c.required or raw is not None):
                    ok = False
                out.append(d)
        if ok:
            accepted[line_id] = tuple(out)
        else:
            rejected[line_id] = ("bad_date", value)
    return accepted, rejected
