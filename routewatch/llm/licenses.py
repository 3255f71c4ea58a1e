"""Licence statements in documents, found by how well a known wording compresses them.

Words that speak of licences or rights are cues. Around each, a window as long as a wording
is a candidate block, whatever lines it is spread over. Each block is compressed with its
wording as a raw zstandard dictionary; the wordings that save most describe it best. The
best few are then compared word by word. The block gets the licence whose wording it
follows if the words that identify it (name, variant and version) are all there, otherwise
it is ``UNKNOWN``; either way the words that differ are listed.

Null and empty texts have no candidate. A document may hold several licences; each
statement is a row, and repeated statements are repeated rows.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.llm import tables

#: Usual wordings of licence statements, by SPDX identifier; braces hold the words that identify the licence.
#: GPL and BSD stand for statements that leave the version or variant open.
TEMPLATES = {
    "MIT": ["Released under the {MIT License}.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and {associated documentation files}"],
    "Apache-2.0": ["Licensed under the {Apache License}, Version {2.0}."],
    "GPL-3.0": ["This work is licensed under the {GNU General Public License}, version {3}.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General Public License} "
                "as published by the Free Software Foundation, either version {3} of the License"],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General Public License}"],
    "BSD": ["{Redistribution and use in source and binary forms}, with or without modification, are permitted provided that the following conditions are met"],
    "BSD-3-Clause": ["Neither the name of the copyright holder nor the names of its contributors may be used to {endorse or promote products} "
                     "derived from this software without specific prior written permission"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}."],
    "CC-BY-4.0": ["Licensed under {CC BY 4.0}.", "This work is licensed under a {Creative Commons Attribution 4.0} International License."],
    "CC-BY-SA-4.0": ["Licensed under {CC BY-SA 4.0}.", "This work is licensed under a {Creative Commons Attribution-ShareAlike 4.0} International License."],
    "CC-BY-NC-4.0": ["Licensed under {CC BY-NC 4.0}.", "This work is licensed under a {Creative Commons Attribution-NonCommercial 4.0} International License."],
}
UNKNOWN = "unknown"
CUE = re.compile("licen[cs]e|copyright|redistribut|hereby|commons|endorse")
WORD = re.compile(r"[\w.-]*\w")
#: Share of a wording's words that a block must follow in order.
LEAST_ALIKE = 0.75


def word_list(text: str) -> list[str]:
    return WORD.findall(text.lower().replace("licence", "license"))


class Wording:
    """A usual wording: its words, the ranges of those that identify the licence, and its cues."""

    def __init__(self, license: str, text: str):
        import zstandard

        self.license, self.words, self.names = license, [], []
        for n, part in enumerate(re.split("[{}]", text)):
            start = len(self.words)
            self.words += word_list(part)
            if n % 2:
                self.names.append((start, len(self.words)))
        self.cues = [(m[0], i) for i, word in enumerate(self.words) if (m := CUE.search(word))]
        self.slack = 1 + len(self.words) // 4
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            " ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def compare(self, own: list[str]) -> tuple[int, int, int, bool, list[str]] | None:
        """First and last word that match, how many do, whether the licence is named, and the words that differ."""
        match = SequenceMatcher(None, self.words, own, autojunk=False)
        *ranges, _ = match.get_matching_blocks()
        same = sum(r.size for r in ranges)
        if same < LEAST_ALIKE * len(self.words):
            return None
        named = all(any(r.a <= a and b <= r.a + r.size for r in ranges) for a, b in self.names)
        differs: set[str] = set()
        for kind, a, b, c, d in match.get_opcodes():
            if kind != "equal" and 0 < b and a < len(self.words):  # what stands before and after is other text
                c, d = (max(c, d - b), d) if not a else (c, min(d, c + b - a)) if b == len(self.words) else (c, d)
                differs.update(self.words[a:b], own[c:d])
        return ranges[0].b, ranges[-1].b + ranges[-1].size - 1, same, named, sorted(differs)


class Scanner:
    def __init__(self, templates: dict[str, list[str]]):
        import zstandard

        self.plain = zstandard.ZstdCompressor(level=3)
        self.wordings = [Wording(name, text) for name, texts in templates.items() for text in texts]

    def find(self, text: str) -> list[tuple[int, str, float, float, list[str], str]]:
        """Per statement: line, licence, share of size saved, likeness, the words that differ, and its lines."""
        lines = text.split("\n")
        words, ends = [], []
        for line in lines:
            words += word_list(line)
            ends.append(len(words))
        hits = {hit[:3]: hit for at, word in enumerate(words) if (cue := CUE.search(word)) for hit in self._around(words, at, cue[0])}
        found, taken = [], set()
        for first, last, same, named, share, wording, differs in sorted(hits.values(), key=lambda h: (-h[2], not h[3], -h[4], h[0])):
            if taken.isdisjoint(range(first, last + 1)):
                taken.update(range(first, last + 1))
                a, b = bisect_right(ends, first), bisect_right(ends, last)
                found.append((a, wording.license if named else UNKNOWN, share, same / len(wording.words), differs, "\n".join(lines[a:b + 1])))
        return sorted(found, key=lambda row: row[0])

    def _around(self, words: list[str], at: int, cue: str) -> Iterator[tuple]:
        """The best statement of which the cue at this place is part."""
        blocks = []
        for wording in self.wordings:
            for place in (i for own, i in wording.cues if own == cue):
                start = max(at - place - wording.slack, 0)
                block = words[start:at - place + len(wording.words) + wording.slack]
                data = " ".join(block).encode("utf-8", "replace")
                blocks.append((1 - len(wording.compressor.compress(data)) / len(self.plain.compress(data)), start, block, wording))
        best = None
        for share, start, block, wording in sorted(blocks, key=lambda b: -b[0])[:6]:
            if hit := wording.compare(block):
                first, last, same, named, differs = hit
                if start + first <= at <= start + last and (best is None or (same, named, share) > best[2:5]):
                    best = start + first, start + last, same, named, share, wording, differs
        if best:
            yield best


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """Per licence statement in (doc_id, text): its first line, the licence, and how it departs from the usual wording."""
    templates = templates or TEMPLATES

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(templates)
        for batch in batches:
            rows = [(doc_id, *hit) for doc_id, text in zip(batch["doc_id"], batch["text"]) for hit in scanner.find(text)]
            yield pd.DataFrame(rows, columns=["doc_id", "line", "license", "saved", "alike", "differs", "block"])

    return docs.where(F.col("text").rlike(f"(?i){CUE.pattern}")).select("doc_id", "text").mapInPandas(
        scanned, "doc_id long, line int, license string, saved double, alike double, differs array<string>, block string")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents state a licence, and which one."""
    return find_licenses(tables.read(spark, data_dir, "documents"))
