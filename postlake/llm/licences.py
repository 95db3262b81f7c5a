"""Search for licence notices in texts.

Windows as long as a notice slide over each text. A window and a notice that
agree on the smallest hash of their five-word shingles in any of ``BANDS``
independent hash functions are compared: the share of the notice's shingles
that the window holds decides. Signs don't count, so neither do comment marks at the
start of each line. If they have a similarity of 0.6, as a copy with
a fifth of its shingles changed has in a window that is off by a few words, the
chance that all functions miss it is 0.4 ** 12, one in 60,000.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from postlake.llm.batches import map_batches, texts_as_bytes
from postlake.llm.shingles import SHINGLE_WORDS, shingle_hashes
from postlake.llm.suffixes import sliding_minimum

BANDS = 12
#: Odd factors, one for each hash function.
FACTORS = np.random.default_rng(7).integers(0, 1 << 63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
MIN_PERCENT = 75

#: ASCII signs as spaces, and the typographic ones, three bytes each.
SIGNS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
TYPOGRAPHIC = re.compile(rb"\xe2\x80[\x90-\xbf]|\xc2[\xa0\xa9\xab\xbb]")


def mentions(*names: str) -> tuple[str, ...]:
    """Sentences that put something under a licence with one of these names.
    Where they have few words, the one before belongs to a whole shingle."""
    verbs = "licensed released distributed available published provided shared".split()
    texts = []
    for name in names:
        words = len(plain(name.encode()).split())
        before = [""] if words + 2 >= SHINGLE_WORDS else ["", "is ", "are "] if words + 3 >= SHINGLE_WORDS else ["project is ", "software is ", "code is ", "work is "]
        texts += [f"{start}{verb} under {name}" for verb in verbs for start in before]
        texts += [f"under the terms of {name}", *([f"under {name}"] if words + 1 >= SHINGLE_WORDS else [])]
    return tuple(texts)


def plain(text: bytes) -> bytes:
    """The text with a space for each byte of a sign."""
    if b"\xe2\x80" in text or b"\xc2" in text:
        text = TYPOGRAPHIC.sub(lambda sign: b" " * len(sign[0]), text)
    return text.translate(SIGNS)


def gnu(kind: str, version: str) -> str:
    """The header that the GNU licences ask for in each file."""
    return (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        f"{kind} as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
        "any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; "
        "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
        f"{kind} for more details."
    )


#: Notices by which texts and programs state their licence: short mentions,
#: file headers and characteristic paragraphs ("text"), and whole licences.
NOTICES: dict[str, str | Sequence[str]] = {
    "MIT": mentions("the MIT License", "an MIT license", "a MIT license", "MIT license", "MIT", "the MIT/X11 license", "the Expat license"),
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so"
    ),
    "Apache-2.0": mentions(
        "the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 license", "Apache License 2.0", "Apache License, Version 2.0",
        "Apache 2.0", "the Apache License", "the Apache Software License",
    ) + ("SPDX-License-Identifier: Apache-2.0",),
    "Apache-2.0 text": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License "
        "for the specific language governing permissions and limitations under the License.",
    ),
    "BSD": mentions("the BSD License", "a BSD license", "a BSD-style license", "the BSD 2-Clause License", "the BSD 3-Clause License",
                    "the 2-Clause BSD License", "the 3-Clause BSD License", "the New BSD License", "the Simplified BSD License")
    + ("SPDX-License-Identifier: BSD-2-Clause", "SPDX-License-Identifier: BSD-3-Clause",
       "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    "BSD text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"
    ),
    "ISC": mentions("the ISC License", "an ISC license", "ISC license", "ISC"),
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MPL-2.0 text": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at"
    ),
    "Zlib text": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
        "liable for any damages arising from the use of this software. Permission is granted to anyone to use this software "
        "for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the "
        "following restrictions"
    ),
    "BSL-1.0": mentions("the Boost Software License, Version 1.0", "the Boost Software License"),
    "Unlicense text": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": mentions("CC0 1.0", "the CC0 license", "CC0 1.0 Universal", "the Creative Commons Zero license")
    + ("has waived all copyright and related or neighboring rights to",),
}
for _version in ("1.1", "2.0"):
    NOTICES[f"MPL-{_version}"] = mentions(
        f"the Mozilla Public License, version {_version}", f"the Mozilla Public License {_version}", f"the terms of the Mozilla Public License, v. {_version}",
        f"the MPL {_version}", f"MPL {_version}",
    ) + (f"SPDX-License-Identifier: MPL-{_version}",)
for _short, _kind, _versions in (
    ("GPL", "General Public License", ("1", "2", "3")),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
):
    NOTICES[_short] = mentions(f"the GNU {_kind}", f"the {_short}", f"the GNU {_short}")
    for _version in _versions:
        _name = f"{_short}-{_version if '.' in _version else _version + '.0'}"
        NOTICES[_name] = mentions(
            *(f"{start} {end}" for start in (f"the GNU {_kind}", f"the {_short}", f"the GNU {_short}", f"GNU {_short}", _short)
              for end in (f"version {_version}", f"v{_version}", f"{_version}.0")),
            f"the {_short}v{_version} license", f"the {_short}v{_version}", f"{_short}v{_version}",
        ) + (f"This work is licensed under the GNU {_kind}, version {_version}.", f"SPDX-License-Identifier: {_name}")
        NOTICES[f"{_name} text"] = gnu(_kind, _version)
for _parts, _title in (
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        _spelt = [_title, _title.replace("ShareAlike", "Share Alike").replace("NonCommercial", "Non-Commercial").replace("NoDerivatives", "NoDerivs")]
        NOTICES[f"CC-{_parts}-{_version}"] = mentions(
            f"CC {_parts} {_version}", f"a CC {_parts} {_version}", f"the CC {_parts} {_version}",
            *(f"{article}Creative Commons {title} {_version}" for title in _spelt for article in ("", "a ", "the ")),
        ) + ((f"Licensed under CC {_parts} {_version} terms.",))
for _file in sorted(files("postlake.llm").joinpath("notices").iterdir(), key=lambda file: file.name):
    NOTICES[f"{_file.name.removesuffix('.txt')} full text"] = _file.read_text(encoding="utf-8")


def shares(hashes: np.ndarray, shingles: np.ndarray, width: int) -> np.ndarray:
    """How many different ones of the sorted ``shingles`` each window of
    ``width`` hashes holds, by its start."""
    found = np.minimum(np.searchsorted(shingles, hashes), len(shingles) - 1)
    places = np.flatnonzero(shingles[found] == hashes)
    order = np.argsort(found[places], kind="stable")
    again = np.concatenate([[False], np.diff(found[places][order]) == 0])[: len(order)]
    before = np.full(len(places), -1)
    before[order[again]] = places[order[np.flatnonzero(again) - 1]]
    # A shingle is new in windows that start after its last place, and not after its own.
    steps = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(steps, np.maximum(before, places - width) + 1, 1)
    np.add.at(steps, places + 1, -1)
    return np.cumsum(steps)[: len(hashes) - width + 1]


def word_starts(text: bytes) -> np.ndarray:
    spaces = np.isin(np.frombuffer(b" " + text, np.uint8), np.frombuffer(b" \t\n\r\x0b\f", np.uint8))
    return np.flatnonzero(spaces[:-1] & ~spaces[1:])


class Notices:
    """Notices with their shingles, and for each band the one with the smallest hash."""

    def __init__(self, notices: Mapping[str, str | Sequence[str]]):
        self.notices: list[tuple[str, np.ndarray, int]] = []
        #: Notices and bands that have a shingle as their smallest.
        self.owners: dict[int, list[tuple[int, int]]] = {}
        for name, texts in notices.items():
            for text in dict.fromkeys([texts] if isinstance(texts, str) else texts):
                every = shingle_hashes(plain(text.encode()))
                shingles = np.unique(every)
                if len(shingles):
                    smallest = shingles[(shingles[None, :] * FACTORS[:, None]).argmin(axis=1)]
                    for band, own in enumerate(smallest.tolist()):
                        self.owners.setdefault(own, []).append((len(self.notices), band))
                    self.notices.append((name, shingles, len(every)))
        #: Whether a notice has a smallest shingle with these first 20 bits.
        self.first_bits = np.zeros(1 << 20, bool)
        self.first_bits[np.array(list(self.owners), np.uint64) >> np.uint64(44)] = True

    def find(self, text: bytes) -> list[tuple[str, int, int, float]]:
        """Name, first word, number of words and share of each notice found, in
        order. Of notices that overlap, the one with most shingles found counts.

        A window agrees with a notice in a band where it holds the notice's
        smallest shingle and none smaller, so only windows around such
        shingles need their minimum."""
        signless = plain(text)
        hashes = shingle_hashes(signless)
        wanted: dict[int, list[tuple[int, int]]] = {}
        for place in np.flatnonzero(self.first_bits[hashes >> np.uint64(44)]).tolist():
            for notice, band in self.owners.get(int(hashes[place]), ()):
                wanted.setdefault(notice, []).append((place, band))
        found = []
        for notice, agreeing in wanted.items():
            name, shingles, length = self.notices[notice]
            width = min(length, len(hashes))
            counts = shares(hashes, shingles, width)
            if 100 * counts.max() < MIN_PERCENT * len(shingles):
                continue
            starts = np.zeros(len(counts), bool)
            for place, band in agreeing:
                low = max(0, place - width + 1)
                minimum = sliding_minimum(hashes[low : place + width] * FACTORS[band], width)
                starts[low : low + len(minimum)] |= minimum == hashes[place : place + 1] * FACTORS[band]
            end, best = -1, None
            for start in np.flatnonzero(starts & (100 * counts >= MIN_PERCENT * len(shingles))).tolist():
                if start > end:  # of overlapping windows, the first with the largest share
                    best = [int(counts[start]), start, width, name, len(shingles)]
                    found.append(best)
                elif counts[start] > best[0]:
                    best[:2] = int(counts[start]), start
                end = start + width - 1
        if not found:
            return []
        chosen: list[list] = []
        taken = np.zeros(len(hashes) + SHINGLE_WORDS, bool)
        for hit in sorted(found, key=lambda hit: (-hit[0], hit[4], hit[1])):
            words = slice(hit[1], hit[1] + hit[2] + SHINGLE_WORDS - 1)
            if not taken[words].any():
                taken[words] = True
                chosen.append(hit)
        # Places among words without signs, as places among the text's own words.
        own = np.searchsorted(word_starts(text), word_starts(signless), side="right") - 1
        rows = []
        for count, start, size, name, total in sorted(chosen, key=lambda hit: hit[1]):
            first, last = int(own[start]), int(own[min(start + size + SHINGLE_WORDS - 2, len(own) - 1)])
            rows.append((name, first, last - first + 1, count / total))
        return rows


def scan_licences(
    df: DataFrame, notices: Mapping[str, str | Sequence[str]] = NOTICES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Places where texts hold a licence notice: ``key``, ``licence``,
    ``first_word`` (from 0), ``n_words`` and ``share`` (of the notice's shingles).

    White space, signs and the case of A-Z don't count; words are numbered as in
    the text, signs included. A licence can have several notices. A notice of fewer than five
    words matches only a text that is that notice. Null and empty texts have no
    notices. Null keys are kept, and repeated rows are searched each.
    """
    known = Notices(notices)
    schema = T.StructType([
        T.StructField(key, df.schema[key].dataType), T.StructField("licence", T.StringType()),
        T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType()), T.StructField("share", T.DoubleType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            found = [(n, *hit) for n, value in zip(names, texts_as_bytes(batch.column(1))) for hit in known.find(value)]
            types = [batch.schema.types[0], pa.string(), pa.int64(), pa.int64(), pa.float64()]
            columns = zip(*found) if found else [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=schema.names)

    return map_batches(df.select(key, text), run, schema)
