"""Find license notices by compressing text beside known wordings.

Sentences that may begin a notice are compressed by themselves and with the
wordings of each license as a raw Zstandard dictionary. Every license that
saves enough is then compared word by word, whole texts over their full
length, and the wording most alike wins with its exact differences.
"""

from __future__ import annotations

import re
from difflib import SequenceMatcher
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What short notices call each license.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License", "Apache 2.0 License", "Apache-2.0"],
    "GPL": ["GNU General Public License", "GNU General Public License, version 3", "GNU GPL", "GPL", "GPLv3"],
    "AGPL": ["GNU Affero General Public License", "GNU Affero General Public License, version 3", "GNU AGPL", "AGPL", "AGPLv3"],
    "LGPL": [
        "GNU Lesser General Public License", "GNU Lesser General Public License, version 3", "GNU Library General Public License",
        "GNU LGPL", "LGPL", "LGPLv3",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD": ["BSD License", "BSD"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License", "MPL 2.0"],
    "CC0": ["CC0 1.0 Universal", "CC0"],
} | {
    f"CC-{short}": [f"CC {short} 4.0", f"CC {short}", f"Creative Commons {long} 4.0 International License", f"Creative Commons {long} License"]
    for short, long in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    }.items()
}
PHRASES = [
    "Released under the {}.", "Licensed under the {}.", "Licensed under {}.", "This work is licensed under the {}.",
    "This work is licensed under a {}.", "This project is licensed under the {}.", "This software is released under the {}.",
    "Distributed under the terms of the {}.", "Available under the {}.", "Under the {}.",
]
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
    "the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is "
    "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details."
)
HEADERS = {
    "GPL": [_GNU_HEADER.format("General Public License"), "GNU General Public License Version 3, 29 June 2007"],
    "AGPL": [_GNU_HEADER.format("Affero General Public License"), "GNU Affero General Public License Version 3, 19 November 2007"],
    "LGPL": [_GNU_HEADER.format("Lesser General Public License"), "GNU Lesser General Public License Version 3, 29 June 2007"],
    "MIT": ["The MIT License (MIT)"],
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}


def _short_notices(name: str) -> list[str]:
    """Every phrase with every name; names of one word only where the phrase itself speaks of licensing."""
    return [p.format(n) for n in NAMES[name] for p in PHRASES if " " in n or re.search("(?i)licensed|released|distributed", p)]


def _templates() -> dict[str, list[str]]:
    """By license: the whole texts, headers and titles, and short notices."""
    found = {name: [] for name in NAMES}
    for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        found[path.stem.partition("_")[0]].append(path.read_text(encoding="utf-8"))
    return {
        name: [PHRASES[0].format(NAMES[name][0]), *texts, *HEADERS.get(name, []), *_short_notices(name)]
        for name, texts in found.items()
    }


TEMPLATES = _templates()
CANDIDATE = (
    r"(?i)licen[cs]e|creative commons legal code|permission is hereby granted|redistribution and use|free software"
    r"|under (the |a )?(terms of )?(the )?(mit|bsd|apache|gnu|[al]?gpl(v\d)?|mpl|cc0?|creative)\b"
)
LEAST_SAVING = 0.3  # share of the compressed size that a license's wordings must save
LEAST_ALIKE = 0.8  # share of equal words that confirms a wording
LEVEL = 19
LONG = 30  # words from which a wording is a text of several sentences
OPENING = 40  # words of a long wording that must agree before all of it is compared

_SENTENCE = re.compile(r"[.:;!?|]\s+")
_SENTENCE_END = re.compile(r"(?<!\bv)[.:;!?|](?=\s)|\n\s*\n|\Z")
_BREAK = re.compile(r"[.:;!?|]\s|\n\s*\n")
_BEGUN = "Licensed under "
_PARAGRAPH_END = re.compile(r"\n\s*\n|\Z")
_WORD = re.compile(r"\d[\d.]*|[^\W\d_]+")
_FOUND = "array<struct<license:string,start:int,end:int,saving:double,alike:double,differences:array<string>>>"
_ARROW = pa.list_(pa.struct([
    ("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
    ("saving", pa.float64()), ("alike", pa.float64()), ("differences", pa.list_(pa.string())),
]))


def _words(text: str) -> tuple[list[str], list[int]]:
    """Words in lower case without punctuation, and where each ends.

    Numbers all look alike, so versions don't count as wording, but the number of clauses does.
    """
    found = list(_WORD.finditer(text))
    clauses = [text[m.end() + 1 : m.end() + 7].lower() == "clause" for m in found]
    return ["N" if m[0][0].isdigit() and not c else m[0].lower() for m, c in zip(found, clauses)], [m.end() for m in found]


def _compare(wording: list[str], words: list[str], least_run: int = 1) -> tuple[float, int, int, list[str]]:
    """Share of equal words from the first to the last shared run, where these are, and the differences up to there."""
    runs = [m for m in SequenceMatcher(None, wording, words, autojunk=False).get_matching_blocks() if m.size >= least_run]
    if not runs:
        return 0.0, 0, 0, []
    first, last = runs[0].b, runs[-1].b + runs[-1].size
    changes, a, b = [], 0, 0
    for at, to, size in [*runs, (len(wording), last, 0)]:
        if at > a or to > b:
            changes.append(f"{' '.join(wording[a:at])} -> {' '.join(words[b:to])}")
        a, b = at + size, to + size
    return 2 * sum(m.size for m in runs) / (len(wording) + last - first), first, last, changes


class LicenseScanner:
    """Compressors and words of every license's wordings."""

    def __init__(self, templates: dict[str, list[str]]):
        self.licenses = []
        for name, wordings in templates.items():
            words = [_words(w)[0] for w in wordings]
            long = [(w, t) for w, t in zip(words, wordings) if len(w) > LONG]
            short = [(w, t) for w, t in zip(words, wordings) if len(w) <= LONG]
            for w, t in long:
                self.licenses.append((name, [w], len(t), self._beside(t)))
            if short:
                self.licenses.append((name, [w for w, _ in short], 0, self._beside("\n".join(t for _, t in short))))
        # Words that few licenses use in short notices tell them apart.
        used = {}
        for name, wordings, size, _ in self.licenses:
            for word in {w for wording in wordings for w in wording} if not size else ():
                used.setdefault(word, set()).add(name)
        self.telling = {w for w, names in used.items() if 2 * len(names) <= len(templates)} - {"by", "N"}
        self.alone = zstandard.ZstdCompressor(level=LEVEL, write_content_size=False)
        self.empty = len(self.alone.compress(b""))
        self.candidate = re.compile(CANDIDATE)

    @staticmethod
    def _beside(wording: str) -> zstandard.ZstdCompressor:
        content = zstandard.ZstdCompressionDict(wording.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False)

    def saving(self, block: str, beside: zstandard.ZstdCompressor, at_most: int | None = None) -> float:
        """Share of the compressed size that a dictionary saves; ``at_most`` bounds that size, for a notice within a long sentence."""
        data = block.encode()
        alone = len(self.alone.compress(data)) - self.empty
        return (alone - len(beside.compress(data)) + self.empty) / max(1, min(alone, at_most or alone))

    @lru_cache(maxsize=100_000)
    def judge_short(self, sentence: str) -> tuple | None:
        """The short notice most like this sentence; words around it are differences too."""
        words, ends = _words(sentence)
        best = None
        for name, wordings, size, beside in self.licenses:
            if size or self.saving(sentence, beside, at_most=40) < LEAST_SAVING:
                continue
            for wording in wordings:
                alike, first, last, changes = _compare(wording, words)
                telling = self.telling.intersection(wording)
                if alike < LEAST_ALIKE or ("under" in wording) > ("under" in words[first:last]) or telling != self.telling.intersection(words[first:last]):
                    continue
                if last < len(words):
                    changes = [*changes, f" -> {' '.join(words[last:])}"]
                key = (len(telling), -len(changes), alike)
                if best is None or key > best[0]:
                    best = key, name, ends[last - 1], beside, alike, changes
        if best is None:
            return None
        _, name, end, beside, alike, changes = best
        return name, end, self.saving(sentence, beside), alike, changes

    def judge_long(self, text: str, start: int) -> tuple | None:
        """The long wording most like the text from here on, compared over its full length."""
        best = None
        for name, (wording, *_), size, beside in self.licenses:
            if not size or self.saving(text[start : start + 400], beside) < LEAST_SAVING:
                continue
            block = text[start : start + 3 * size // 2 + 400]
            words, ends = _words(block)
            if _compare(wording[:OPENING], words[:OPENING])[0] < LEAST_ALIKE:
                continue
            alike, first, last, changes = _compare(wording, words[: len(wording) * 5 // 4 + OPENING], least_run=3)
            if first and _BREAK.search(block, 0, ends[first]):
                continue  # the wording begins with a later sentence
            if last and (best is None or alike > best[3]):
                rest = _words(text[start + ends[last - 1] : _PARAGRAPH_END.search(text, start + ends[last - 1]).start()])[0]
                if rest:  # terms may have been added at the end
                    changes = [*changes, f" -> {' '.join(rest)}"]
                best = name, ends[last - 1], self.saving(block[: ends[last - 1]], beside), alike, changes
        return best

    def scan(self, text: str) -> list[dict]:
        found, covered = [], 0
        for line in re.finditer(r"[^\n]+", text):
            # A notice begins with a sentence of the line, and may go on over the next lines.
            for start in [line.start(), *(m.end() for m in _SENTENCE.finditer(text, line.start(), line.end()))]:
                if start < covered or not self.candidate.search(text, start, max(line.end(), start + 80)):
                    continue
                best = self.judge_long(text, start)
                end = 0 if best else _SENTENCE_END.search(text, start).end()
                for stop in sorted({min(end, line.end()), end}) if end else ():
                    if best := self.judge_short(text[start:stop]):
                        end = stop
                        break
                while best:
                    license_name, size, saving, alike, changes = best
                    covered = start + size
                    found.append({
                        "license": license_name, "start": start, "end": covered,
                        "saving": saving, "alike": alike, "differences": changes,
                    })
                    start = covered  # a sentence may go on with another license
                    best = self.judge_short(_BEGUN + text[start:end]) if end > start else None
                    best = best and (best[0], best[1] - len(_BEGUN), *best[2:])
        return found


@lru_cache(maxsize=1)
def _scanner(templates: tuple) -> LicenseScanner:
    return LicenseScanner(dict(templates))


def scan_licenses(
    docs: DataFrame, text: str = "text", found: str = "licenses", templates: dict[str, list[str]] | None = None
) -> DataFrame:
    """Add the license notices in each whole text as an array of structs.

    Each has the ``license``, its place in the text from ``start`` to ``end``
    in characters, the share of the compressed size that the template saves
    (``saving``), the share of equal words (``alike``) and the ``differences``
    as ``template words -> found words``. Texts without a notice, empty and
    null ones get an empty array. A column of the name ``found`` is replaced.
    """
    known = tuple((name, tuple(wordings)) for name, wordings in (templates or TEMPLATES).items())

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        scanner = _scanner(known)
        return pa.array([scanner.scan(t.as_py()) for t in texts], _ARROW)

    value = F.when(F.col(text).rlike(CANDIDATE), F.col(text)).otherwise("")  # only texts that may hold one go to Python
    return docs.withColumn(found, scan(value))
