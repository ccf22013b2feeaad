"""Licence notices in documents, against an exhaustive search."""

from __future__ import annotations

import re

from corpus import frame, texts
from qaclust.llm.licences import CONDITIONS, NOTICES, find_licences


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())


def test_notices_equal_exhaustive_search(spark):
    odd = [
        "Some text before. Licensed under the Apache License, Version 2.0. And after.",
        "licensed UNDER the apache  license version 2.0", "Released under the MIT License. Released under the MIT License.",
        "This work is licensed under the GNU General Public License, version 3.", "This work is now licensed under the GNU General Public License version 3",
        "released under the", "The licence was released. Under the table lay MIT.", "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.",
        "Released under the MIT License. " * 2000,
    ]
    rows = list(enumerate(odd)) + [(i + 100, t) for i, t in texts(2)]
    got = {r.doc_id: r.licences for r in find_licences(frame(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert [[x.licence for x in got[i]] for i in range(8)] == [["Apache-2.0"], ["Apache-2.0"], ["MIT", "MIT"], ["GPL-3.0"], ["GPL-3.0"], [], [], ["CC-BY-NC-4.0", "CC-BY-4.0"]]
    assert len(got[8]) == 2000
    for doc, text in rows[:8]:
        own = split(text)
        best = 0.0
        for notices in NOTICES.values():
            for notice in notices:
                test = split(notice)
                pairs = set(zip(test, test[1:], strict=False))
                for i in range(len(own)):
                    for j in range(i + 2, len(own) + 1):
                        part = own[i:j]
                        best = max(best, 2 * len(pairs & set(zip(part, part[1:], strict=False))) / (len(pairs) + len(part) - 1))
        assert (best >= 0.8) == bool(got[doc])
        assert not got[doc] or abs(max(x.dice for x in got[doc]) - best) < 1e-9
    assert find_licences(frame(spark, rows).limit(0)).count() == 0


def test_similar_notices_are_told_apart(spark):
    known = [(licence, text) for notices in (NOTICES, CONDITIONS) for licence, texts in notices.items() for text in texts]
    rows = [(i, f"Some words before it. {text} Some words after it.") for i, (_, text) in enumerate(known)]
    got = {r.doc_id: [x.licence for x in r.licences] for r in find_licences(frame(spark, rows)).collect()}
    assert [got[i] for i in range(len(known))] == [[licence] for licence, _ in known]
    assert {"GPL-2.0", "AGPL-3.0", "LGPL-2.1", "CC-BY-NC-SA-4.0", "BSD-2-Clause", "ISC"} <= {licence for licence, _ in known}


def test_versions_and_wordings_that_are_no_notices_themselves(spark):
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation; either version {}, or (at your option) any later version."
    want = {  # headers as files have them, with small differences from the notices
        "# " + gpl.format("Library General Public License", "2 of the License"): ["LGPL-2.0"],
        "/* " + gpl.format("General Public License", "1") + " */": ["GPL-1.0"],
        " * This file is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.": ["GPL-2.0"],
        "This wiki is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": ["CC-BY-SA-3.0"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 1.0 International License": [],
        "// SPDX-License-Identifier: MPL-2.0\nint x;": ["MPL-2.0"],
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\n Copyright (C) 2007 Free Software Foundation": ["GPL-3.0"],
        "This is free and unencumbered software, released into the public domain!": ["Unlicense"],
        "This work is licensed under the GNU General Public License, version 4.": [],
    }
    got = {r.doc_id: [x.licence for x in r.licences] for r in find_licences(frame(spark, list(enumerate(want)) + [(99, text) for text in list(want)[:1]])).collect()}
    assert [got[i] for i in range(len(want))] == list(want.values()) and got[99] == ["LGPL-2.0"]
