"""Find licence notices in documents.

Texts are cut into overlapping windows of words. MinHash bands over a window's
shingles retrieve the notices it may hold, and the share of a notice's shingles
that stand in and around the window decides exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.batches import text_slices
from pricelake.llm.shingles import ALPHANUMERIC, Tokens, mix, shingle_hashes

BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
BSD_ENDORSEMENT = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission.")
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES')
#: Standard notices, and short licences whole, by SPDX identifier. Long ones lie in license_texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", f"{BSD_CONDITIONS} {BSD_ENDORSEMENT} {BSD_DISCLAIMER}"),
    ("BSD-2-Clause", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
                "2.0 which is available at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
SHINGLE = 3
HASHES = 48
STEPS_PER_WINDOW = 4


def full_texts() -> list[tuple[str, str]]:
    """Whole texts of the longer licences by SPDX identifier."""
    files = sorted(resources.files(__package__).joinpath("license_texts").iterdir(), key=lambda file: file.name)
    return [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8")) for file in files if file.name.endswith(".txt")]


class Templates:
    """MinHashes and shingle sets of the notices that fit windows of one width."""

    def __init__(self, notices: list[tuple[str, str]], width: int):
        tokens = Tokens(pa.array([text for _, text in notices]), ALPHANUMERIC)
        shingles, owner = shingle_hashes(tokens.hashes(), tokens.counts, SHINGLE)
        chosen = [i for i, n in enumerate(tokens.counts) if width // 2 < n <= width or width == 8 and n <= 8]
        self.width, self.names = width, [notices[i][0] for i in chosen]
        self.sets = [np.unique(shingles[owner == i]) for i in chosen]
        self.hashes = np.stack([[permuted(s, k).min() for s in self.sets] for k in range(HASHES)]) if chosen else None


def permuted(shingles: np.ndarray, number: int) -> np.ndarray:
    """The shingles' hashes in one of HASHES random orders, top 32 bits."""
    odd = int(mix(np.array([number], np.uint64), 21)[0]) | 1
    return ((shingles * np.uint64(odd)) >> np.uint64(32)).astype(np.uint32)


def widths(notices: list[tuple[str, str]]) -> list[int]:
    """Window widths, each twice the one before, up to the longest notice."""
    longest = max(Tokens(pa.array([text for _, text in notices]), ALPHANUMERIC).counts)
    return [8 << k for k in range(12) if 4 << k < max(longest, 5)]


def windows_like(shingles: np.ndarray, owner: np.ndarray, groups: list[Templates]) -> set[tuple[int, int, int]]:
    """Windows that share a MinHash band with a notice: group, notice, first shingle."""
    starts = np.searchsorted(owner, owner)
    place = np.arange(len(shingles)) - starts
    cells = [np.flatnonzero(place % (g.width // STEPS_PER_WINDOW) == 0) for g in groups]
    # widths double, so the cells of a width are made of those of the width before
    merged = [cells[0], *(np.searchsorted(fine, wide) for fine, wide in zip(cells[:-1], cells[1:], strict=True))]
    found = set()
    for k in range(HASHES):
        least = permuted(shingles, k)
        for number, (group, cell) in enumerate(zip(groups, cells, strict=True)):
            least = np.minimum.reduceat(least, merged[number])
            window, text = least.copy(), owner[cell]
            for ahead in range(1, STEPS_PER_WINDOW):
                joined = np.minimum(window[:-ahead], least[ahead:])
                window[:-ahead] = np.where(text[ahead:] == text[:-ahead], joined, window[:-ahead])
            for notice, value in enumerate(group.hashes[k]):
                found.update((number, notice, int(cell[w])) for w in np.flatnonzero(window == value))
    return found


def matches(shingles: np.ndarray, owner: np.ndarray, groups: list[Templates], contained: float) -> list[tuple]:
    """Notices in a batch: text, name, share of its shingles, first word, words."""
    if len(shingles) == 0:
        return []
    best: dict[tuple[int, str], tuple[float, int, int, int]] = {}
    for number, notice, at in sorted(windows_like(shingles, owner, groups)):
        group = groups[number]
        begin, end = np.searchsorted(owner, [owner[at], owner[at] + 1])
        low = max(at - group.width, begin)
        around = shingles[low:min(at + 2 * group.width, end)]
        inside = np.flatnonzero(np.isin(around, group.sets[notice]))
        share = len(np.unique(around[inside])) / len(group.sets[notice])
        if share >= contained:
            row = (share, len(group.sets[notice]), int(begin - low - inside[0]), int(inside[-1] - inside[0]) + SHINGLE)
            key = (int(owner[at]), group.names[notice])
            best[key] = max(best.get(key, row), row)
    rows = [(text, name, (share, size), -first, words) for (text, name), (share, size, first, words) in best.items()]
    # notices that differ in a word or two, or begin alike, match the same place; the best and longest one counts
    return sorted((text, name, score[0], first, words) for text, name, score, first, words in rows if not any(
        o[0] == text and o[2] > score and o[3] < first + words and first < o[3] + o[4] for o in rows))


def find_licenses(documents: DataFrame, notices: list[tuple[str, str]] | None = None, contained: float = 0.8) -> DataFrame:
    """Licence notices in the whole text of every document.

    ``documents`` has ``doc_id`` and ``text``; ``notices`` are pairs of a name
    and a text, by default NOTICES and the whole texts of the longer licences. Case and punctuation don't matter. A notice is found where at
    least ``contained`` of its 3-word shingles stand together. A window over a
    whole notice shares a third or more of all its shingles, so the chance that
    48 bands of one hash each miss it is below one in a hundred million.
    Returns ``doc_id, license, containment, first_word, words``, the best match
    of each licence in each row; texts without a notice, null and empty ones
    give no row.
    """
    notices = NOTICES + full_texts() if notices is None else notices
    groups = [g for g in (Templates(notices, w) for w in widths(notices)) if g.names]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            tokens = Tokens(batch["text"], ALPHANUMERIC)
            shingles, owner = shingle_hashes(tokens.hashes(), tokens.counts, SHINGLE)
            rows = matches(shingles, owner, groups, contained)
            text, name, share, first, words = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(text, pa.int64())), pa.array(name, pa.string()), pa.array(share, pa.float64()),
                 pa.array(first, pa.int64()), pa.array(words, pa.int64())],
                ["doc_id", "license", "containment", "first_word", "words"])

    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(scan, "doc_id bigint, license string, containment double, first_word bigint, words bigint")
