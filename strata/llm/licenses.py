"""Finding licence notices in texts by patience alignment with known ones.

Windows of a text that hold enough of a notice's words are aligned with it: words
that occur once in both are anchors, the longest run of them in the same order in
both stays, and the gaps between are aligned in the same way.  A notice is found
where the aligned words cover enough of it, also if its text was changed a little.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from strata.llm.arrays import lower_ascii, span_hashes, text_slices, utf8
from strata.sources.tables import read_table

#: The share of a notice's words that must be aligned.
COVERAGE = 0.8

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.1": ("{Lesser} ", "2.1"), "LGPL-3.0": ("{Lesser} ", "3"),
        "AGPL-3.0": ("{Affero} ", "3")}
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {GNU} %sGeneral
    Public License as published by the Free Software Foundation"""

#: Notices as their publishers word them, by licence and form.  Words in braces tell a
#: notice from similar ones and must be found.
NOTICES: dict[str, str | tuple[str, ...]] = {
    "MIT": "Released under the {MIT} License.",
    "MIT permission": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so""",
    "Apache-2.0": "Licensed under the {Apache} License, Version {2}.0.",
    "Apache-2.0 header": """Unless required by applicable law or agreed to in writing, software distributed under the
        License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
        implied.""",
    "BSD": ("""Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met""", "Released under the {BSD} License."),
    "ISC": ("""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
            "Released under the {ISC} License."),
    **{name: f"This work is licensed under the {{GNU}} {kind}General Public License, version {{{version}}}."
       for name, (kind, version) in _GNU.items()},
    "GPL header": _GNU_HEADER % "",
    "LGPL header": _GNU_HEADER % "{Lesser} ",
    "AGPL header": _GNU_HEADER % "{Affero} ",
    "MPL-2.0": "This Source Code Form is subject to the terms of the {Mozilla} Public License, v. {2}.0.",
    **{f"CC-{code}-4.0": (f"This work is licensed under a Creative Commons {{{name}}} {{4}}.0 International License.",
                          f"Licensed under {{CC {code} 4}}.0.") for code, name in _CREATIVE_COMMONS.items()},
    "CC0-1.0": ("Released under {CC0} 1.0 Universal.", """To the extent possible under law, the author has {waived} all
        copyright and related or neighboring rights to this work"""),
    "All rights reserved": "All rights reserved.",
}

_WORD_BYTE = np.zeros(258, bool)
_WORD_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of runs of letters and digits, and each text's first run."""
    inside = np.concatenate([[False], _WORD_BYTE[data], [False]])
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return starts, ends, np.searchsorted(starts, bounds)


def align(text: list[int], notice: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, in ascending order in both lists."""
    low = 0
    while low < min(len(text), len(notice)) and text[low] == notice[low]:
        low += 1
    high = 0
    while high < min(len(text), len(notice)) - low and text[-1 - high] == notice[-1 - high]:
        high += 1
    pairs = [(i, i) for i in range(low)]
    tail = [(len(text) - i, len(notice) - i) for i in range(high, 0, -1)]
    inner, other = text[low:len(text) - high], notice[low:len(notice) - high]
    counts, wanted = Counter(inner), Counter(other)
    place = {word: i for i, word in enumerate(other) if wanted[word] == 1}
    anchors = [(i, place[word]) for i, word in enumerate(inner) if counts[word] == 1 and word in place]
    # patience sorting: the longest run of anchors that ascends in the notice, too
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, (_, position) in enumerate(anchors):
        pile = bisect_left(tops, position)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [position], [i]
    chain, at = [], piles[-1] if piles else -1
    while at >= 0:
        chain.append(anchors[at])
        at = before[at]
    last_text = last_notice = 0
    for i, j in [*reversed(chain), (len(inner), len(other))] if chain else []:
        pairs += [(low + last_text + x, low + last_notice + y)
                  for x, y in align(inner[last_text:i], other[last_notice:j])]
        if i < len(inner):
            pairs.append((low + i, low + j))
        last_text, last_notice = i + 1, j + 1
    return pairs + tail


@lru_cache(maxsize=1)
def _notice_words(notices: tuple[tuple[str, str], ...]) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Each notice's name, its words' hashes and the positions of words in braces."""
    found = []
    for name, text in notices:
        data = lower_ascii(np.frombuffer(text.encode(), np.uint8))
        starts, ends, _ = _words(data, np.array([0, len(data)]))
        inside = np.cumsum(data == ord("{")) > np.cumsum(data == ord("}"))
        found.append((name, span_hashes(data, starts, ends), np.flatnonzero(inside[starts])))
    return found


def _matches(hashes: np.ndarray, rows: np.ndarray, notice: np.ndarray, telling: np.ndarray, known: np.ndarray,
             coverage: float) -> Iterator[tuple[int, list[int], list[int], float]]:
    """``row, aligned words, telling ones of them, coverage``; ``known`` marks words that the notice has.

    Without ``telling`` positions in the notice, all its words tell it.
    """
    wanted = set(notice[telling].tolist())
    size, needed = len(notice), int(np.ceil(coverage * len(notice)))
    hits = np.concatenate([[0], np.cumsum(known)])
    reach = size + size // 4 + 1
    ends = np.minimum(np.arange(len(known)) + reach, len(known))
    after = 0
    for start in np.flatnonzero(known & (hits[ends] - hits[:-1] >= needed)).tolist():
        if start < after:
            continue
        row = int(np.searchsorted(rows, start, "right")) - 1
        if wanted and not wanted.issubset(hashes[start:min(start + 2 * size, rows[row + 1])].tolist()):
            continue
        best: list[tuple[int, int]] = []
        for length in (size, reach, 2 * size):
            pairs = align(hashes[start:min(start + length, rows[row + 1])].tolist(), notice.tolist())
            best = max(best, pairs, key=len)
        place = {j: start + i for i, j in best}
        if len(best) >= needed and all(j in place for j in telling.tolist()) and best[-1][0] - best[0][0] < reach + size // 4:
            after = start + best[-1][0] + 1
            words = [start + i for i, _ in best]
            yield row, words, [place[j] for j in telling.tolist()] or words, len(best) / size


def find_licenses(documents: DataFrame, notices: dict[str, str | tuple[str, ...]] | None = None,
                  coverage: float = COVERAGE) -> DataFrame:
    """Every licence notice in the documents, with where it stands.

    ``documents`` has ``doc_id`` and ``text``; other columns are not read.  Case and
    signs between words don't matter.  Where the words that tell a notice belong to a
    longer one too, only the longer one counts.  Returns ``doc_id, license, coverage, start,
    end``: the share of the notice's words found and the span's characters.  A
    document has a row for each notice in it and none if it has none, as with a null
    or empty text.  Repeated rows repeat their notices.
    """
    wanted = tuple((name, text) for name, texts in (NOTICES if notices is None else notices).items()
                   for text in ((texts,) if isinstance(texts, str) else texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = _notice_words(wanted)
        vocabulary = np.unique(np.concatenate([h for _, h, _ in listed]))
        member = [np.append(np.isin(vocabulary, h), False) for _, h, _ in listed]
        for batch in text_slices(batches, "text"):
            data, bounds = utf8(batch.column("text"))
            lowered = lower_ascii(data)
            starts, ends, rows = _words(lowered, bounds)
            hashes = span_hashes(lowered, starts, ends)
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            at = np.where(vocabulary[at] == hashes, at, len(vocabulary))
            matches = [(name, *match) for (name, notice, telling), has in zip(listed, member)
                       for match in _matches(hashes, rows, notice, telling, has[at], coverage)]
            found, taken = [], set()
            for name, row, words, telling, share in sorted(matches, key=lambda m: (-len(m[2]), -m[4])):
                if taken.issuperset(telling):
                    continue
                taken.update(words)
                text = data[bounds[row]:ends[words[-1]]].tobytes()
                begin = len(text[:starts[words[0]] - bounds[row]].decode("utf-8", "replace"))
                found.append((batch.column("doc_id")[row].as_py(), name, share, begin, len(text.decode("utf-8", "replace"))))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.string(), pa.float64(), pa.int64(),
                                                                  pa.int64()))],
                    ["doc_id", "license", "coverage", "start", "end"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, license string, coverage double, start long, end long")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(read_table(spark, root, "documents"))
