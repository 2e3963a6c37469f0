"""License notices in documents, found by MinHash and verified exactly.

Templates and documents are compared as shingles (five words in a row).  A
template is cut into windows of a width that suits its length.  Documents are
cut into overlapping windows of the same widths; one of them lies wholly
inside any occurrence of the template.  Windows that agree in a band of their
MinHash signatures retrieve the template, and the share of the template's
shingles around that place decides.

Full license texts lie in ``license_texts``, named by SPDX identifier.  Short
wordings ("under the MIT License") are looked up word for word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from nftlens.llm.arrow_text import mix, ngrams, slices, utf8_buffer, words
from nftlens.session import ship_package

SHINGLE = 5
CONTAINMENT = 0.8

#: 12 bands of 2 hashes: windows that share 80 % of their shingles collide in a
#: band but for once in 200,000 times, those that share half once in 30.
BANDS, BAND_SIZE = 12, 2

KNOWN_BITS = 20

#: Bytes of text hashed at a time.
STRETCH = 1 << 18

#: Notices that projects and pages print, by SPDX identifier and wording.
TEMPLATES: Mapping[str, str] = {
    "MIT": "Released under the MIT License.",
    "MIT (permission notice)": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 (file header)": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0"),
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 (file header)": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}

def _versions(name: str, short: str, version: str) -> list[str]:
    """How a version of a GNU license is written."""
    major = version.removesuffix(".0")
    return [f"{n} {v}" for n in (name, f"{name} {short}", f"GNU {short}", short)
            for v in (f"version {major}", f"version {version}", f"v{major}", f"v{version}", major, version)] + [
        f"version {major} of the {name}", f"version {version} of the {name}", f"{short}v{major}", f"{short}v{version}"]


def _commons(short: str, long: str) -> list[str]:
    """How a Creative Commons license of version 4.0 is written."""
    return [f"CC {short} 4.0", f"Creative Commons {short} 4.0", f"Creative Commons {long} 4.0",
            f"Creative Commons {long} 4.0 International", f"Creative Commons {long} 4.0 International License"]


#: What texts call a license, by SPDX identifier.
NAMES: Mapping[str, list[str]] = {
    "MIT": ["MIT", "MIT License", "MIT Licence", "Expat License"],
    "ISC": ["ISC", "ISC License"],
    "Zlib": ["Zlib", "zlib License"],
    "0BSD": ["0BSD", "Zero-Clause BSD License"],
    "BSD-2-Clause": ["BSD-2-Clause", "BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License",
                     "FreeBSD License"],
    "BSD-3-Clause": ["BSD-3-Clause", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License",
                     "Modified BSD License", "Revised BSD License"],
    "BSD": ["BSD License", "BSD-style License"],
    "Apache-2.0": ["Apache-2.0", "Apache 2.0 License", "Apache License 2.0", "Apache License v2.0",
                   "Apache License Version 2.0", "Apache License v2", "Apache 2 License", "Apache License Version 2"],
    "BSL-1.0": ["BSL-1.0", "Boost Software License", "Boost Software License Version 1.0"],
    "MPL-2.0": ["MPL-2.0", "MPL v2.0", "Mozilla Public License 2.0", "Mozilla Public License v. 2.0",
                "Mozilla Public License v2.0", "Mozilla Public License Version 2.0"],
    "EPL-1.0": ["EPL-1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License v 1.0",
                "Eclipse Public License Version 1.0"],
    "EPL-2.0": ["EPL-2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0",
                "Eclipse Public License Version 2.0"],
    "GPL-2.0": _versions("GNU General Public License", "GPL", "2.0"),
    "GPL-3.0": _versions("GNU General Public License", "GPL", "3.0"),
    "LGPL-2.1": _versions("GNU Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _versions("GNU Lesser General Public License", "LGPL", "3.0"),
    "AGPL-3.0": _versions("GNU Affero General Public License", "AGPL", "3.0"),
    "GPL": ["GNU General Public License", "GNU GPL"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL"],
    "AGPL": ["GNU Affero General Public License", "GNU AGPL"],
    "Unlicense": ["Unlicense", "The Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons CC0 License"],
    "CC-BY-4.0": _commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-NC-4.0": _commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-ND-4.0": _commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-SA-4.0": _commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
GRANTS = ("licensed", "released", "distributed", "available", "published", "provided", "issued", "shared")
LINKS = ("under", "under the", "under a", "under the terms of", "under the terms of the", "under terms of the")


def wordings() -> list[tuple[str, str]]:
    """(SPDX identifier, wording) of short notices.  A name of one word needs
    more before it than "under", which may speak of something else."""
    return [(spdx, text) for spdx, names in NAMES.items() for name in names for text in (
        f"SPDX-License-Identifier {name}", *(f"{grant} {link} {name}" for grant, link in product(GRANTS, LINKS)),
        *(f"{link} {name}" for link in LINKS if " " in name))]


def license_texts() -> dict[str, str]:
    """Full texts as templates."""
    return {f"{file.stem} (text)": file.read_text("utf-8")
            for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}


FOUND = T.ArrayType(T.StructType([
    T.StructField("template", T.StringType()),
    T.StructField("containment", T.DoubleType()),
    T.StructField("first_word", T.LongType()),
    T.StructField("last_word", T.LongType()),
]))


def window_width(shingles: int) -> int:
    """The largest power of two of which an aligned window fits in any place
    of so many shingles, however they lie."""
    width = 1
    while 3 * width <= shingles:  # 2 * width, and half a width for alignment
        width *= 2
    return width


def permuted(grams: np.ndarray) -> np.ndarray:
    """A row of hashes of the shingles for each hash of the signature."""
    seeds = mix(np.arange(1, BANDS * BAND_SIZE + 1, dtype=np.uint64))
    spread = grams[None, :] * (seeds[:, None] | np.uint64(1))
    return spread ^ (spread >> np.uint64(29))


def band_keys(least: np.ndarray, width: int) -> np.ndarray:
    """A key for each band and window from the least hashes of the windows."""
    keys = np.full((len(least) // BAND_SIZE, least.shape[1]), width, np.uint64)
    for i in range(BAND_SIZE):
        keys = mix(keys * np.uint64(31) + least[i::BAND_SIZE])
    return keys


class Wordings:
    """Short notices, found word for word."""

    def __init__(self, texts: list[tuple[str, str]]):
        self.names: dict[bytes, str] = {}
        self.first = np.zeros(1 << KNOWN_BITS, bool)
        data, bounds = utf8_buffer(pa.array([text for _, text in texts], pa.string()))
        hashes, _, at = words(data, bounds)
        for i, (name, _) in enumerate(texts):
            own = hashes[at[i]:at[i + 1]]
            if len(own):
                self.names.setdefault(own.tobytes(), name)
                self.first[own[0] >> np.uint64(64 - KNOWN_BITS)] = True
        self.sizes = sorted({len(key) // 8 for key in self.names}, reverse=True)

    def matches(self, hashes: np.ndarray) -> list[tuple[str, float, int, int]]:
        """(name, 1.0, first and last word) of all notices, the longest each."""
        found, done = [], 0
        for at in np.flatnonzero(self.first[hashes >> np.uint64(64 - KNOWN_BITS)]).tolist():
            if at < done or not self.sizes:
                continue
            longest = hashes[at:at + self.sizes[0]].tobytes()
            for size in self.sizes:
                if 8 * size <= len(longest) and (name := self.names.get(longest[:8 * size])):
                    done = at + size
                    found.append((name, 1.0, at, done - 1))
                    break
        return found


class Catalogue:
    """Templates by the band keys of all their windows."""

    def __init__(self, templates: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in templates]
        self.grams: list[np.ndarray] = []
        #: Place of each shingle in its template, -1 if it has several.
        self.order: list[np.ndarray] = []
        places: dict[int, set[int]] = defaultdict(set)
        #: By width, rules most keys out before the search among all.
        self.known: dict[int, np.ndarray] = {}
        texts = pa.array([text for _, text in templates], pa.string())
        for _, data, bounds in slices(texts, 1 << 40):
            hashes, _, at = words(data, bounds)
            for i in range(len(bounds) - 1):
                grams = ngrams(hashes[at[i]:at[i + 1]], SHINGLE)
                own, first, count = np.unique(grams, return_index=True, return_counts=True)
                self.grams.append(own)
                self.order.append(np.where(count == 1, first, -1))
                if not len(grams):
                    continue
                width, views, size = window_width(len(grams)), permuted(grams), 1
                while size < width:
                    views, size = np.minimum(views[:, :-size], views[:, size:]), 2 * size
                keys = np.unique(band_keys(views, width))
                self.known.setdefault(width, np.zeros(1 << KNOWN_BITS, bool))[keys >> np.uint64(64 - KNOWN_BITS)] = True
                for key in keys.tolist():
                    places[key].add(i)
        self.places = dict(places)
        self.widths = set(self.known)

    def candidates(self, grams: np.ndarray) -> set[tuple[int, int, int]]:
        """(template, first and last shingle) of the windows that retrieve one."""
        found = set()
        #: Least hashes of neighbouring stretches of ``size`` shingles.
        least, size = permuted(grams), 1
        while self.widths and least.shape[1] and 2 * size <= 2 * max(self.widths):
            if size == 1 and 1 in self.widths:  # a single shingle: one band says it all
                found |= self._looked_up(band_keys(least[:BAND_SIZE], 1), 1, 1)
            if 2 * size in self.widths:  # windows of two stretches begin at each stretch
                found |= self._looked_up(band_keys(np.minimum(least[:, :-1], least[:, 1:]), 2 * size), 2 * size, size)
            even = least.shape[1] // 2 * 2
            least, size = np.minimum(least[:, 0:even:2], least[:, 1:even:2]), 2 * size
        return found

    def _looked_up(self, keys: np.ndarray, width: int, stride: int) -> set[tuple[int, int, int]]:
        band, window = np.nonzero(self.known[width][keys >> np.uint64(64 - KNOWN_BITS)])
        return {(t, w * stride, w * stride + width)
                for key, w in zip(keys[band, window].tolist(), window.tolist())
                for t in self.places.get(key, ())}

    def matches(self, grams: np.ndarray, containment: float) -> list[tuple[str, float, int, int]]:
        """(template, containment, first and last word) of all places in a text."""
        found = []
        for t in {t for t, _, _ in self.candidates(grams)}:
            own = self.grams[t]
            which = np.minimum(np.searchsorted(own, grams), len(own) - 1)
            hits = np.flatnonzero(own[which] == grams)
            which = which[hits]
            # A new place begins after a long gap, and where the template begins anew.
            new = np.diff(hits, prepend=hits[:1]) > 2 * len(own) + SHINGLE
            clear = np.flatnonzero(self.order[t][which] >= 0)
            step = np.diff(self.order[t][which[clear]])
            new[clear[1:][(step == 0) | (step < -len(own) / 2)]] = True
            for place in np.split(np.arange(len(hits)), np.flatnonzero(new)):
                if len(place) and (share := len(np.unique(which[place])) / len(own)) >= containment:
                    found.append((self.names[t], share, int(hits[place[0]]), int(hits[place[-1]]) + SHINGLE - 1))
        return found


def best_readings(found: list[tuple[str, float, int, int]]) -> list[tuple[str, float, int, int]]:
    """Places by template and position, without those that lie for the most part
    in another of which more words agree: licenses share passages, and long
    notices hold short ones."""
    kept: list[tuple[str, float, int, int]] = []
    for place in sorted(found, key=lambda m: (-m[1] * (m[3] - m[2] + 1), m)):
        _, _, first, last = place
        if all(2 * (min(last, k[3]) - max(first, k[2]) + 1) <= last - first + 1 for k in kept):
            kept.append(place)
    return sorted(kept, key=lambda m: (m[0], m[2]))


@lru_cache(maxsize=2)
def _catalogue(templates: tuple[tuple[str, str], ...], usual: bool) -> tuple[Catalogue, Wordings]:
    short = [(name, text) for name, text in templates if len(re.findall(r"[^\W_]+", text)) < SHINGLE]
    return Catalogue(templates), Wordings(short + wordings() * usual)


def find_licenses(docs: DataFrame, templates: Mapping[str, str] | None = None, id_col: str = "doc_id",
                  text_col: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """``id_col`` and ``licenses`` for every row of ``docs``.

    ``licenses`` has (template, containment, first_word, last_word) for each
    place where at least ``containment`` of the distinct shingles of a template
    stand together, by name; words count from 0.  Without ``templates``, these are
    the full license texts, the usual notices and all short wordings.  Templates
    of fewer than five words are found word for word.  Null and empty texts have no licenses; repeated
    rows and repeated or null ids are scanned row by row; other columns are
    ignored.
    """
    ship_package(docs.sparkSession)
    usual = templates is None
    narrow = docs.select(id_col, text_col)
    given = tuple((TEMPLATES | license_texts() if usual else templates).items())
    schema = T.StructType([narrow.schema[0], T.StructField("licenses", FOUND)])
    kind = pa.list_(pa.struct([("template", pa.string()), ("containment", pa.float64()),
                               ("first_word", pa.int64()), ("last_word", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        catalogue, short = _catalogue(given, usual)
        for batch in batches:
            rows: list[list[dict]] = []
            for _, data, bounds in slices(batch.column(1), STRETCH):
                hashes, _, at = words(data, bounds)
                windows = catalogue.candidates(ngrams(hashes, SHINGLE))
                ends = np.array([(first, last - 1) for _, first, last in windows], np.int64)
                texts = set((np.searchsorted(at, ends, side="right") - 1).ravel().tolist())
                places: dict[int, list] = defaultdict(list)
                for name, share, first, last in short.matches(hashes):
                    i = int(np.searchsorted(at, first, side="right")) - 1
                    if last < at[i + 1]:
                        places[i].append((name, share, first - int(at[i]), last - int(at[i])))
                found: list[list[dict]] = [[] for _ in range(len(bounds) - 1)]
                for i in texts | set(places):
                    if i in texts:
                        places[i] += catalogue.matches(ngrams(hashes[at[i]:at[i + 1]], SHINGLE), containment)
                    found[i] = [dict(zip(("template", "containment", "first_word", "last_word"), m))
                                for m in best_readings(places[i])]
                rows += found
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=schema.names)

    return narrow.mapInArrow(scan, schema)
