"""Find licence notices in documents by the Dice coefficient over word bigrams.

Texts are normalised to lower-case words without punctuation.  A passage matches a notice if twice
the bigrams they share reach a given part of the sum of their sizes.  That bounds both the passage's size and
the least number of shared bigrams, so most notices are ruled out by counting, before any passage
is compared.

A notice that names a version only matches where that number stands in the same place, whatever the coefficient.

Null and empty texts hold no notice.  A notice of a single word has no bigrams and never matches.
Rows are judged one by one, so repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qaclust.llm.tokens import PUNCTUATION, blocks, words

LEAST_DICE = 0.8

#: Notices by which works state their licence.
NOTICES = {
    "Apache-2.0": (
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ),
    "BSD-3-Clause": (
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "AGPL-3.0": (
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "LGPL-2.0": (
        "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    "LGPL-2.1": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ),
    "LGPL-3.0": (
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "GPL-1.0": (
        "GNU GENERAL PUBLIC LICENSE Version 1, February 1989",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 1, or (at your option) any later version.",
    ),
    "GPL-2.0": (
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ),
    "GPL-3.0": (
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
}

#: The parts of Creative Commons licences, and what each version calls its reach.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

NOTICES |= {
    f"CC-{code}-{version}": (f"This work is licensed under a Creative Commons {name} {version} {reach} License.", f"Licensed under CC {code} {version}.")
    for code, name in CREATIVE_COMMONS.items() for version, reach in VERSIONS.items()
}
NOTICES = {licence: (*texts, f"SPDX-License-Identifier: {licence}") for licence, texts in NOTICES.items()}

_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties"

#: Conditions of licences that begin alike.  Where one matches, it counts before any notice inside it.
CONDITIONS = {"BSD-2-Clause": (_BSD_CONDITIONS + _BSD_DISCLAIMER,), "BSD-3-Clause": (_BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,)}

DIGITS = np.frombuffer(b"0123456789", np.uint8)

FOUND = "array<struct<licence:string,start:int,length:int,dice:double>>"
_FOUND = pa.struct([("licence", pa.string()), ("start", pa.int32()), ("length", pa.int32()), ("dice", pa.float64())])


def _bigrams(keys: np.ndarray) -> np.ndarray:
    return keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + keys[1:]


def templates(notices: dict[str, tuple[str, ...]]) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Each notice's licence, its sorted distinct bigrams, and those with a number, for notices that have some."""
    flat = [(licence, text) for licence, texts in notices.items() for text in texts]
    out = []
    for block in blocks(pa.array([text for _, text in flat], pa.string())):
        own = words(block, PUNCTUATION, fold_case=True)
        digit = np.isin(block.data[own.start], DIGITS)
        for i, (a, b) in enumerate(pairwise(own.bounds)):
            if b - a > 1:
                bigrams = _bigrams(own.key[a:b])
                out.append((flat[block.first_row + i][0], np.unique(bigrams), np.unique(bigrams[digit[a + 1 : b]])))
    return out


def _fewest(size: int, least: float) -> int:
    """How many bigrams a passage must share at least with a template of a size."""
    return ceil(least * size / (2 - least) - 1e-9)


def best_passages(bigrams: np.ndarray, places: np.ndarray, template: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
    """First word, words and Dice of the passages of one text that match a template, best first, without overlap.

    bigrams, places: the text's bigrams that some template holds, and their word positions.
    """
    own = np.isin(bigrams, template)
    bigrams, places = bigrams[own], places[own]
    size = len(template)
    fewest, longest = _fewest(size, least), int(size * (2 - least) / least + 1e-9)
    if len(places) < fewest:
        return
    near = np.flatnonzero(places[fewest - 1 :] - places[: len(places) - fewest + 1] < longest)
    found = []
    for i in near.tolist():
        seen: set[int] = set()
        best = (0.0, 0, 0)
        for j in range(i, int(np.searchsorted(places, places[i] + longest))):
            seen.add(int(bigrams[j]))
            length = int(places[j] - places[i]) + 1
            best = max(best, (2 * len(seen) / (size + length), -int(places[i]), length + 1))
        if best[0] >= least:
            found.append(best)
    taken: list[tuple[int, int]] = []
    for dice, start, length in sorted(found, reverse=True):
        if all(-start + length <= a or -start >= b for a, b in taken):
            taken.append((-start, -start + length))
            yield -start, length, dice


def find_licences(docs: DataFrame, notices: dict[str, tuple[str, ...]] = NOTICES, least: float = LEAST_DICE, conditions: dict[str, tuple[str, ...]] = CONDITIONS) -> DataFrame:
    """doc_id and licences: (licence, first word, words, dice) of each notice found, by position.

    Where notices of several licences match the same words, the best match counts; of equal ones the first by name.
    """
    known = [(rank, licence, template, numbers if rank else numbers[:0]) for rank, texts in enumerate((conditions, notices)) for licence, template, numbers in templates(texts)]
    every = np.unique(np.concatenate([template for _, _, template, _ in known])) if known else np.zeros(0, np.uint64)
    holds = np.array([np.isin(every, template) for _, _, template, _ in known]).reshape(len(known), len(every)).T
    needs = np.array([np.isin(every, numbers) for *_, numbers in known]).reshape(len(known), len(every)).T
    needed = needs.sum(axis=0)
    fewest = np.array([_fewest(len(template), least) for _, _, template, _ in known])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = np.zeros(1 << 16, bool)
        maybe[every >> np.uint64(48)] = True
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for block in blocks(batch["text"]):
                own = words(block, PUNCTUATION, fold_case=True)
                if len(own.key) < 2:
                    continue
                bigrams = _bigrams(own.key)
                at = np.flatnonzero(maybe[bigrams >> np.uint64(48)])
                at = at[np.isin(bigrams[at], every)]
                row = np.searchsorted(own.bounds, at, side="right") - 1
                inside = at + 1 < own.bounds[row + 1]
                at, row = at[inside], row[inside]
                for r in np.unique(row).tolist():
                    a, b = np.searchsorted(row, [r, r + 1])
                    found_here, places = bigrams[at[a:b]], at[a:b] - own.bounds[r]
                    held = np.unique(np.searchsorted(every, found_here))
                    likely = np.flatnonzero((holds[held].sum(axis=0) >= fewest) & (needs[held].sum(axis=0) == needed))
                    hits = sorted((rank, -dice, licence, start, length) for rank, licence, template, numbers in map(known.__getitem__, likely) for start, length, dice in best_passages(found_here, places, template, least)
                                  if np.isin(numbers, found_here[np.searchsorted(places, start) : np.searchsorted(places, start + length - 1)]).all())
                    kept: list[tuple] = []
                    for _, dice, licence, start, length in hits:
                        if all(start + length <= k[0] or start >= k[0] + k[2] for k in kept):
                            kept.append((start, licence, length, -dice))
                    found[block.first_row + r] = [{"licence": licence, "start": start, "length": length, "dice": dice} for start, licence, length, dice in sorted(kept)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.list_(_FOUND))], names=["doc_id", "licences"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, f"doc_id long, licences {FOUND}")


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the licence notices it holds."""
    found = find_licences(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", F.size("licences").cast("long").alias("n_notices"), F.expr("array_sort(array_distinct(licences.licence))").alias("licences"), F.array_max("licences.dice").alias("best_dice"))
