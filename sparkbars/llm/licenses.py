"""Find license notices in texts by conditional compression against known wordings."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars.llm.text_bytes import pieces

_BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:"
)
_BSD_SOURCE = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
)
_BSD_BINARY = (
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "All advertising materials mentioning features or use of this software must display the following acknowledgement: This "
    "product includes software developed by the organization."
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)


def _bsd(*clauses: str) -> list[str]:
    """The whole license text, with numbered clauses and with plain ones."""
    numbered = [f"{i}. {clause}" for i, clause in enumerate(clauses, 1)]
    return [" ".join([_BSD_OPENING, *x, _BSD_DISCLAIMER]) for x in (numbered, clauses)]


#: Usual wordings of public licenses' notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.", *_bsd(_BSD_SOURCE, _BSD_BINARY)],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.", *_bsd(_BSD_SOURCE, _BSD_BINARY, _BSD_NAMES)],
    "BSD-4-Clause": [
        "Licensed under the BSD 4-Clause License.",
        *_bsd(_BSD_SOURCE, _BSD_BINARY, _BSD_ADVERTISING, _BSD_NAMES),
    ],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
#: A line with one of these may belong to a notice.
CUES = r"(?i)licen[cs]e|copyright|warrant|public domain|creative commons|all rights reserved|permission is|redistribution"
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


class NoticeMatcher:
    """Names the notices whose wordings shorten a block's compressed form most."""

    def __init__(self, notices: dict[str, list[str]]):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.known = [
            (name, _WORD.findall(text.lower()), zstandard.ZstdCompressor(level=3, dict_data=_dictionary(text)))
            for name, texts in notices.items()
            for text in texts
        ]
        self.vocabulary = {word for _, words, _ in self.known for word in words}

    def match(self, block: str) -> list[tuple[str | None, float, list[str], list[str]]]:
        """Per notice: license, share of bytes saved, words missing from its wording, and the block's words in no wording.

        The words of a confirmed wording are taken out, and the rest is matched again until none is confirmed. Different
        wordings of one license are one notice. A block without a confirmed wording has one row without a license.
        """
        found: list[tuple[str, float, list[str], set[int]]] = []
        rest = block
        while confirmed := self._confirm(rest):
            i, saved, missing, rest = confirmed
            name = self.known[i][0]
            if same := next((x for x in found if x[0] == name and i not in x[3]), None):
                same[2].extend(missing)
                same[3].add(i)
            else:
                found.append((name, saved, missing, {i}))
        if not found:
            return [(None, max(0.0, *(self._saved(i, block)[1] for i in range(len(self.known)))), [], [])]
        added = _WORD.findall(rest.lower())
        return [(name, saved, missing, added) for name, saved, missing, _ in found]

    def _saved(self, i: int, text: str) -> tuple[int, float]:
        """Bytes that a wording saves in the compressed text, and their share."""
        data = " ".join(text.split()).encode()
        alone = len(self.plain.compress(data))
        saved = alone - len(self.known[i][2].compress(data))
        return saved, saved / alone

    def _confirm(self, block: str) -> tuple[int, float, list[str], str] | None:
        """A confirmed wording: its place, share of bytes saved and missing words, and the block without its words.

        Each wording is held against the part of the block around the longest run of words they share, and tried in the
        order of the bytes it saves there. One is confirmed if nine tenths of its words stand there in order and none
        with a digit or a hyphen (a version or variant) is missing or added to it.
        """
        spans = [x.span() for x in _WORD.finditer(block)]
        words = [block[start:end].lower() for start, end in spans]
        counts, tried = Counter(words), []
        for i, (_, wording, _) in enumerate(self.known):
            if 10 * (Counter(wording) - counts).total() > len(wording):
                continue  # too many of its words are nowhere in the block
            run = SequenceMatcher(None, wording, words, autojunk=False).find_longest_match()
            low, high = max(0, run.b - run.a - len(wording)), min(len(words), run.b - run.a + 2 * len(wording))
            part = block[spans[low][0] if low else 0 : spans[high - 1][1] if high < len(words) else len(block)]
            tried.append((*self._saved(i, part), i, low, high))
        for _, saved, i, low, high in sorted(tried, key=lambda x: (-x[0], x[2])):
            wording = self.known[i][1]
            steps = SequenceMatcher(None, wording, words[low:high], autojunk=False).get_opcodes()
            changes = [x for x in steps if x[0] != "equal"]
            missing = [word for _, a, b, _, _ in changes for word in wording[a:b]]
            inside = []
            for _, a, b, c, d in changes:  # before and after the wording, only words in the place of missing ones count
                first = c if a else max(c, d - b)
                inside += words[low + first : low + (d if b < len(wording) else min(d, c + b - a))]
            if 10 * len(missing) <= len(wording) and not any(re.search(r"[\d-]", word) for word in missing + inside):
                rest, at = [], 0
                for kind, _, _, c, d in steps:
                    if kind == "equal":
                        rest.append(block[at : spans[low + c][0]])
                        at = spans[low + d - 1][1]
                return i, saved, missing, " ".join([*rest, block[at:]])
        return None


def _dictionary(text: str) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def candidate_blocks(text: str, vocabulary: set[str]) -> Iterator[tuple[int, int]]:
    """Runs of lines with a cue in them, as far as most words of each neighbouring line occur in notices.

    Lines without words, as between the paragraphs of a license, are passed over.
    """
    lines, at = [], 0
    for line in text.split("\n"):
        lines.append((at, at + len(line)))
        at += len(line) + 1
    done = 0

    def familiar(i: int, step: int) -> int | None:
        """The next line with words from line i on, if it is like a notice."""
        while done <= i < len(lines):
            if words := _WORD.findall(text[slice(*lines[i])].lower()):
                return i if 4 * sum(word in vocabulary for word in words) >= 3 * len(words) else None
            i += step
        return None

    for i, (start, end) in enumerate(lines):
        if i < done or not re.search(CUES, text[start:end]):
            continue
        first, last = i, i
        while (line := familiar(first - 1, -1)) is not None:
            first = line
        while (line := familiar(last + 1, 1)) is not None:
            last = line
        done = last + 1
        yield lines[first][0], lines[last][1]


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """License notices in `text`: a row for each notice in a block of lines that looks like one or several.

    Returns doc_id, start and end (code points, end excluded), license (null if no known wording is confirmed), saved
    (the share of compressed bytes its wording saves), missing (words of the wording that the block lacks), added (words
    of the block that are in none of the wordings found) and notice (the block's text). Null texts and texts without cues have no rows; repeated rows
    are searched one by one. Of `docs`, only `doc_id` and `text` are read.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = NoticeMatcher(notices)
        words = pa.list_(pa.string())
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.float64(), words, words, pa.string()]
        for batch in batches:
            for part in pieces(batch, "text"):
                rows, of = [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    for start, end in candidate_blocks(text, matcher.vocabulary):
                        for notice in matcher.match(text[start:end]):
                            rows.append((start, end, *notice, text[start:end]))
                            of.append(i)
                columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
                ids = part.column("doc_id").take(pa.array(of, pa.int64()))
                names = ["doc_id", "start", "end", "license", "saved", "missing", "added", "notice"]
                yield pa.RecordBatch.from_arrays([ids, *columns], names)

    schema = "start long, end long, license string, saved double, missing array<string>, added array<string>, notice string"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(F.col("text").rlike(CUES))
    return texts.mapInArrow(find, f"doc_id long, {schema}")
