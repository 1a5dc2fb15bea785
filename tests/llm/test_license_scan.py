"""Licence phrases against a plain scan of every word, and notices in changed wording."""

from __future__ import annotations

import re

import pytest

from campusflow.llm import license_scan
from campusflow.llm.license_scan import NOTICES, PHRASES, scan_licenses

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TEXTS = [
    None,
    "",
    " .,\n",
    "MIT License",
    "mit—license, then the MIT-License; Apache License 2.0 (the mit license)",
    "GENERAL public license general public general public license",
    "the mit of license mit 1license mit license1 É mit license",
    "river " * 300 + "apache license " * 40,
    "mit license",
    "mit license",
]


def plain_places(text: str | None) -> tuple[int, list[tuple[str, int]]]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(WORD, lowered)
    found = [
        (label, i)
        for phrase, label in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    return len(words), sorted(found)


@pytest.mark.parametrize("block", [license_scan.BLOCK_BYTES, 7])
def test_phrases_match_a_plain_scan(spark, monkeypatch, block):
    for text in TEXTS:
        places = license_scan.find_places((text or "").encode(), {b"mit": 0, b"license": 1})
        assert places.count == plain_places(text)[0]
    monkeypatch.setattr(license_scan, "BLOCK_BYTES", block)
    index = license_scan.RareWordIndex(PHRASES, NOTICES, {b"license": 9, b"mit": 3})
    for text in TEXTS:
        count, phrases, _ = index.scan((text or "").encode())
        assert (count, sorted((p["label"], p["start"]) for p in phrases)) == plain_places(text)


def test_every_row_is_scanned(spark):
    rows = [(None if i == 3 else i, t, 5, "x") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int, phrases string").repartition(3)
    got = {r["doc_id"]: (r["n_words"], sorted(map(tuple, r["phrases"]))) for r in scan_licenses(docs).collect()}
    assert got == {None if i == 3 else i: plain_places(t) for i, t in enumerate(TEXTS)}


def test_notices_are_found_in_changed_wording(spark):
    mit = next(n for n in NOTICES if n.label == "mit").text
    bsd = next(n for n in NOTICES if n.label == "bsd").text
    texts = [
        f"Copyright Somebody.\n// {mit}.",
        "intro words " * 9 + mit.replace("any person", "each and every person or company").replace("merge, ", ""),
        mit.replace("without restriction", "with care"),  # a mandatory phrase is missing
        " ".join(reversed(mit.split())),
        bsd.upper(),
        "This text is licensed under CC BY-NC 4.0.",
        "permission is hereby granted, free of charge, without restriction",
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r["doc_id"]: [(n["label"], n["start"]) for n in r["notices"]] for r in found}
    assert got[0] == [("mit", 2)] and [label for label, _ in got[1]] == ["mit"] and abs(got[1][0][1] - 18) <= 12
    assert got[2] == got[3] == got[6] == [] and got[4] == [("bsd", 0)] and got[5] == [("cc-by-nc", 3)]


def test_an_empty_table_gives_an_empty_result(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
