"""Find licence phrases and licence notices with a positional index of rare words.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in
lower case.  A first pass counts in how many documents each word of the known
phrases and notices occurs, so the rarest words, those with the highest IDF,
are known for this corpus.  Only they are looked up.

* A phrase is looked up by its rarest word.  Each hit gives a place where the
  phrase would begin, and its other words must stand at theirs from there.
* A notice may be reworded.  Each of its rarest words votes for the place where
  the notice would begin; where enough different words agree on nearly the
  same place, the notice's mandatory phrases must stand in that range.

Both passes only read the table.  Long texts are split into words block by
block, and only the places of known words are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 20
RAREST = 12  # words of a notice that vote
AGREE = 0.6  # share of them that must agree on a place
SLACK = 12  # words by which their places may differ

# Phrase -> label of the licence it names.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


@dataclass(frozen=True)
class Notice:
    """A licence's usual wording, and the phrases that any version of it must hold."""

    label: str
    text: str
    mandatory: tuple[str, ...]


# Notices that the authors of these licences ask to put into files.
NOTICES = (
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files, to deal in the Software without restriction, including without limitation the rights to"
        " use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted", "without restriction"),
    ),
    Notice(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
        " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,"
        " software distributed under the License is distributed on an AS IS BASIS",
        ("in compliance with the license", "apache org licenses"),
    ),
    Notice(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation, either version 3 of the License, or any later"
        " version",
        ("gnu general public license", "free software foundation"),
    ),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met: Redistributions of source code must retain the above copyright notice",
        ("source and binary forms", "conditions are met"),
    ),
    Notice(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was"
        " not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        ("mozilla public license",),
    ),
    Notice("cc-by", "licensed under CC BY 4.0", ("cc by 4 0",)),
    Notice("cc-by-sa", "licensed under CC BY-SA 4.0", ("cc by sa",)),
    Notice("cc-by-nc", "licensed under CC BY-NC 4.0", ("cc by nc",)),
)

FOUND = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
        ("notices", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("share", pa.float64())]))),
    ]
)
FOUND_DDL = (
    "doc_id long, n_words long, phrases array<struct<label:string,start:long>>,"
    " notices array<struct<label:string,start:long,share:double>>"
)

_LOWER = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else 0x20
    for c in range(256)
)


def _words(text: str | bytes) -> list[bytes]:
    return (text.encode() if isinstance(text, str) else text).translate(_LOWER).split()


@dataclass(frozen=True)
class Places:
    """Where known words stand in one text: ascending positions and word numbers."""

    count: int  # all words of the text
    at: np.ndarray
    word: np.ndarray

    def of(self, word: int) -> np.ndarray:
        return self.at[self.word == word]

    def holds(self, at: np.ndarray, word: int) -> np.ndarray:
        """Whether ``word`` stands at each of the positions ``at``."""
        i = np.minimum(np.searchsorted(self.at, at), len(self.at) - 1)
        return (self.at[i] == at) & (self.word[i] == word)


def find_places(text: bytes, numbers: dict[bytes, int]) -> Places:
    data, begin, count, at, word = text.translate(_LOWER), 0, 0, [], []
    while begin < len(data):
        end = data.find(b" ", begin + BLOCK_BYTES)
        end = len(data) if end < 0 else end
        words = data[begin:end].split()
        found = np.fromiter(map(numbers.get, words, repeat(-1)), np.int32, len(words))
        known = np.flatnonzero(found >= 0)
        at.append(known + count)
        word.append(found[known])
        begin, count = end, count + len(words)
    if not at:
        return Places(0, np.zeros(0, np.int64), np.zeros(0, np.int32))
    return Places(count, np.concatenate(at), np.concatenate(word))


class RareWordIndex:
    """Phrases and notices under their rarest words; ``seen`` counts the documents with each word."""

    def __init__(self, phrases: dict[str, str], notices: tuple[Notice, ...], seen: dict[bytes, int]):
        self.numbers: dict[bytes, int] = {}
        self.seen = seen
        self.phrases = [(label, *self._phrase(text)) for text, label in phrases.items()]
        self.notices = [
            (n.label, len(_words(n.text)), self._postings(n.text), [self._phrase(p) for p in n.mandatory]) for n in notices
        ]

    def _number(self, word: bytes) -> int:
        return self.numbers.setdefault(word, len(self.numbers))

    def _phrase(self, text: str) -> tuple[list[int], int]:
        """Word numbers, and the place of the rarest."""
        words = _words(text)
        return [self._number(w) for w in words], min(range(len(words)), key=lambda i: self.seen.get(words[i], 0))

    def _postings(self, text: str) -> list[tuple[int, list[int]]]:
        """(word number, its places) for the rarest words."""
        words = _words(text)
        rarest = sorted(dict.fromkeys(words), key=lambda w: self.seen.get(w, 0))[:RAREST]
        return [(self._number(r), [i for i, w in enumerate(words) if w == r]) for r in rarest]

    def phrase_starts(self, places: Places, words: list[int], rarest: int) -> np.ndarray:
        starts = places.of(words[rarest]) - rarest
        for i, word in enumerate(words):
            starts = starts[places.holds(starts + i, word)] if len(starts) else starts
        return starts

    def notice_starts(self, places: Places, notice: tuple) -> Iterator[tuple[int, float]]:
        """(start, share of the rarest words that agree on it)."""
        _, length, postings, mandatory = notice
        votes = [places.of(word) - i for word, at in postings for i in at]
        voter = np.repeat([k for k, (_, at) in enumerate(postings) for _ in at], [len(v) for v in votes])
        start = np.concatenate(votes)
        if len(start) < AGREE * len(postings):
            return
        order = np.argsort(start, kind="stable")
        start, voter = start[order], voter[order]
        group = np.cumsum(np.diff(start, prepend=start[0]) > SLACK)
        voters = np.bincount(np.unique(group * len(postings) + voter) // len(postings))
        likely = np.flatnonzero(voters >= AGREE * len(postings))
        if not len(likely):
            return
        needed = [self.phrase_starts(places, *phrase) for phrase in mandatory]
        for g in likely.tolist():
            begins, votes_for = np.unique(start[slice(*np.searchsorted(group, [g, g + 1]))], return_counts=True)
            begin = int(begins[np.argmax(votes_for)])
            if all(np.searchsorted(p, begin - SLACK) < np.searchsorted(p, begin + length + SLACK) for p in needed):
                yield max(0, begin), float(voters[g] / len(postings))

    def scan(self, text: bytes) -> tuple[int, list[dict], list[dict]]:
        places = find_places(text, self.numbers)
        if not len(places.at):
            return places.count, [], []
        phrases = [
            {"label": label, "start": start}
            for label, words, rarest in self.phrases
            for start in self.phrase_starts(places, words, rarest).tolist()
        ]
        notices = [
            {"label": notice[0], "start": start, "share": share}
            for notice in self.notices
            for start, share in self.notice_starts(places, notice)
        ]
        return places.count, phrases, notices


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist())


def count_documents(docs: DataFrame, words: list[bytes]) -> dict[bytes, int]:
    """In how many documents each of ``words`` occurs; the driver gets one number for each."""
    numbers = {w: i for i, w in enumerate(words)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(words), np.int64)
        for batch in batches:
            for text in _texts(batch):
                seen[np.unique(find_places(text, numbers).word)] += 1
        yield pa.RecordBatch.from_pydict({"word": np.arange(len(words)), "seen": seen})

    counted = docs.select("text").mapInArrow(count, "word long, seen long").groupBy("word").agg(F.sum("seen").alias("seen"))
    return {words[r["word"]]: r["seen"] for r in counted.collect()}


def scan_licenses(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES
) -> DataFrame:
    """(doc_id, n_words, phrases, notices) for every document.

    ``phrases`` lists every place where a phrase's words stand one after the
    other, by phrase and then place; ``notices`` lists where a licence notice
    begins, and which share of its rarest words agrees.  Places count words
    from 0.  Null texts count as empty and have no places; each row is judged
    by itself, so repeated rows and null ids stay; an empty table gives an
    empty result; other columns are ignored.
    """
    known = sorted({w for text in [*phrases, *(t for n in notices for t in (n.text, *n.mandatory))] for w in _words(text)})
    index = RareWordIndex(phrases, notices, count_documents(docs, known))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [index.scan(text) for text in _texts(batch)]
            columns = [list(c) for c in zip(*found)] or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, f.type) for c, f in zip(columns, list(FOUND)[1:]))], schema=FOUND
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, FOUND_DDL)
