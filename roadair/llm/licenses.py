"""Find licence notices in documents with MinHash over overlapping windows.

Templates are divided by size. For a class of up to ``u`` shingles, a text is
cut into windows of ``2u`` shingles that overlap by half, so a notice always
lies whole in one window. How alike a window and a notice within it are at
least follows from their sizes; a class gets as many MinHash bands, of one hash
each, as it takes to miss such a pair less than once in a million. Templates
that share a band with a window are checked by exact shingle containment.

Some licences have notices that differ in a few words. Where like notices of two
licences fit the same place, only the one that fits better counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadair.llm.decontamination import exact_shingles, plain_words
from roadair.llm.words import byte_classes, hashed_words, shingle_hashes

SHINGLE = 5
THRESHOLD = 0.8
MISS = 1e-6

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
        "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:")
_BSD_CLAUSES = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
                "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
                "disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
              "from this software without specific prior written permission.")

#: Notices as licensors ask for them, and their usual one-line forms. The opening that BSD licences share doesn't say which one it is.
TEMPLATES = {
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3.", _GNU.format("Affero General Public License", 3)],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [_BSD],
    "BSD-2-Clause": [f"{_BSD} {_BSD_CLAUSES}"],
    "BSD-3-Clause": [f"{_BSD} {_BSD_CLAUSES} {_BSD_NAMES}"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."],
    "CC0-1.0": ["The author has waived all copyright and related or neighboring rights to this work.", "This work is marked with CC0 1.0 Universal."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", _GNU.format("General Public License", 2)],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", _GNU.format("General Public License", 3)],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.",
    ],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1.", _GNU.format("Lesser General Public License", 2.1)],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3.", _GNU.format("Lesser General Public License", 3)],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
        "this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
}


@dataclass
class SizeClass:
    """Templates of up to ``largest`` shingles, with their smallest hash in each band (one row per band)."""

    largest: int
    templates: np.ndarray
    minima: np.ndarray


@dataclass
class LicenseSearch:
    size: int = SHINGLE
    threshold: float = THRESHOLD
    names: list[str] = field(default_factory=list)
    shingles: list[set[bytes]] = field(default_factory=list)
    classes: list[SizeClass] = field(default_factory=list)
    windows: list[int] = field(default_factory=list)
    factors: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))

    @classmethod
    def of(cls, templates: dict[str, list[str]], size: int = SHINGLE, threshold: float = THRESHOLD) -> LicenseSearch:
        search, by_size = cls(size, threshold), {}
        for name, notices in templates.items():
            for notice in notices:
                hashes = [shingle_hashes(w, size)[0] for w in hashed_words(pa.array([notice]), byte_classes("gap"), True)][0]
                if not len(hashes):
                    raise ValueError(f"a notice of {name} has fewer than {size} words")
                by_size.setdefault(1 << (len(hashes) - 1).bit_length(), []).append((len(search.names), np.unique(hashes)))
                search.names.append(name)
                search.shingles.append(exact_shingles(plain_words(notice), size))
        search.windows = [2 << (len(s) - 1).bit_length() for s in search.shingles]
        bands = {}
        for largest, members in by_size.items():
            held = [math.ceil(threshold * len(h) - 1e-9) for _, h in members]
            alike = min(n / (2 * largest + len(h) - n) for n, (_, h) in zip(held, members))
            bands[largest] = math.ceil(math.log(MISS) / math.log(1 - alike))
        search.factors = np.random.default_rng(5).integers(0, 1 << 63, max(bands.values()), np.uint64) * np.uint64(2) + np.uint64(1)
        for largest, members in sorted(by_size.items()):
            minima = np.array([[(h * f).min() for _, h in members] for f in search.factors[:bands[largest]]])
            search.classes.append(SizeClass(largest, np.array([k for k, _ in members]), minima))
        return search

    def found_in(self, texts: pa.Array) -> Iterator[tuple[int, int, float, int]]:
        """Row, template, contained share and first word of the window, the best window for each row and template."""
        best: dict[tuple[int, int], tuple[float, int]] = {}
        for words in hashed_words(texts, byte_classes("gap"), True):
            hashes, rows = shingle_hashes(words, self.size)
            if not len(hashes):
                continue
            own = np.arange(len(rows)) - np.searchsorted(rows, rows)  # place of each shingle in its text
            at, plain = None, []
            for row, start, group, template in sorted(self._candidates(hashes, rows, own)):
                if row != at:
                    at, plain = row, plain_words(texts[row].as_py())
                window = exact_shingles(plain[start:start + 2 * group + self.size - 1], self.size)
                share = len(self.shingles[template] & window) / len(self.shingles[template])
                if share >= self.threshold and share > best.get((row, template), (0, 0))[0]:
                    best[row, template] = (share, start)
        for (row, template), (share, start) in sorted(best.items()):
            others = ((t, *best[row, t]) for t in range(len(self.names)) if (row, t) in best)
            if not any(self._better(other, (template, share, start)) for other in others):
                yield row, template, share, start

    def _better(self, a: tuple[int, float, int], b: tuple[int, float, int]) -> bool:
        """Whether template ``a`` is another licence's, like ``b``, and fits the same place better: by its share, or as the longer one."""
        own, near = self.shingles[b[0]], self.shingles[a[0]]
        same_place = a[2] < b[2] + self.windows[b[0]] and b[2] < a[2] + self.windows[a[0]]
        return (self.names[a[0]] != self.names[b[0]] and same_place and len(own & near) >= len(own) / 2
                and (a[1], len(near)) > (b[1], len(own)))

    def _candidates(self, hashes, rows, own) -> set[tuple[int, int, int, int]]:
        """Row, start, window class and template where a window shares a band with a template.

        Windows of all classes share their bands: the smallest hash of a long window is that of its parts.
        """
        found, levels, finer, size = set(), [], np.arange(len(own)), 1
        groups = {group.largest: group for group in self.classes}
        while size <= max(groups):
            blocks = finer if size == 1 else finer[own[finer] % size == 0]
            first = np.searchsorted(finer, blocks)
            second = np.minimum(first + 1, np.append(first[1:], len(finer)) - 1)  # a block is made of two of the level below, or one at a text's end
            joined = np.append(rows[blocks[1:]] == rows[blocks[:-1]], False)
            levels.append((groups.get(size), blocks, joined, first, second))
            finer, size = blocks, 2 * size
        for band, factor in enumerate(self.factors):
            least = hashes * factor
            for group, blocks, joined, first, second in levels:
                if len(first) < len(least):
                    least = np.minimum(least[first], least[second])
                if group is not None and band < len(group.minima):
                    window = np.where(joined, np.minimum(least, np.append(least[1:], least[-1])), least)
                    for k in np.flatnonzero(np.isin(window, group.minima[band])):
                        for template in group.templates[group.minima[band] == window[k]]:
                            found.add((int(rows[blocks[k]]), int(own[blocks[k]]), group.largest, int(template)))
        return found


def license_notices(docs: DataFrame, templates: dict[str, list[str]] | None = None, size: int = SHINGLE,
                    threshold: float = THRESHOLD, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for each document and licence found in it: id, ``license``, ``containment``, ``first_word`` of the window.

    Words are compared without case and ASCII punctuation. Null and empty texts
    hold no notice; repeated rows are reported for each row.
    """
    sent = docs.sparkSession.sparkContext.broadcast(LicenseSearch.of(templates or TEMPLATES, size, threshold))
    given = docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = sent.value
        for batch in batches:
            best: dict[tuple[int, str], tuple[float, int]] = {}
            for row, template, share, start in search.found_in(batch.column(1)):
                key = row, search.names[template]
                best[key] = max(best.get(key, (0.0, 0)), (share, start))
            if best:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([row for row, _ in best])), pa.array([name for _, name in best]),
                     pa.array([share for share, _ in best.values()]), pa.array([start for _, start in best.values()], pa.int32())],
                    ["doc", "license", "containment", "first_word"])

    kind = given.schema["doc"].dataType.simpleString()
    found = given.mapInArrow(scan, f"doc {kind}, license string, containment double, first_word int")
    return found.withColumnRenamed("doc", doc_id)
