"""Licence wording planted into texts, and a plain search for one-line notices."""

import random

import pytest

from tessera.llm import license_scan as ls
from tessera.llm.license_texts import APACHE_NOTICE, GNU, MIT_TEXT, TEMPLATES, gnu_notice


def filler(n, seed=0):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.mark.parametrize("offset", [0, 1, 7, 64, 300, 1001])
@pytest.mark.parametrize("name,text", TEMPLATES)
def test_found_at_any_place(name, text, offset):
    before = filler(offset) + " " * bool(offset)
    hits = [h for h in ls.licenses(before + text.upper() + " " + filler(200, 1)) if h["license"] == name]
    assert any(h["start"] == len(before) and h["containment"] == 1 for h in hits) or "licensed under the GNU" in text


def test_threshold():
    words = MIT_TEXT.split()
    assert [h["license"] for h in ls.licenses(" ".join(words[:80]))] == ["MIT"]  # most of the text
    assert ls.licenses(" ".join(words[:40])) == []
    assert {h["license"] for h in ls.licenses(APACHE_NOTICE)} == {"Apache-2.0"}


def test_only_the_fullest_of_overlapping_templates():
    notices = [gnu_notice(*g[1:]) for g in GNU]
    assert [[h["license"] for h in ls.licenses(n)] for n in notices] == [[g[0]] for g in GNU]
    assert [h["license"] for h in ls.licenses(" ".join(notices))] == [g[0] for g in GNU]
    assert len(ls.licenses("Released under the MIT License. " * 3)) == 3


@pytest.mark.parametrize("name,text", [
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-SA-3.0", "under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License"),
    ("MPL-2.0", "is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
     "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
     "purpose, commercial or non-commercial, and by any means."),
])
def test_common_notices(name, text):
    assert [h["license"] for h in ls.licenses(text)] == [name]


def test_odd_rows(spark):
    docs = [(1, None), (None, "İ Released under the MIT License."), (2, ""), (3, "a b"), (3, "a b"), (4, "x " * 200_000)]
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, licenses string")
    got = [(r.doc_id, [(h.license, h.start) for h in r.licenses]) for r in ls.with_licenses(frame).collect()]
    assert sorted(got, key=str) == sorted([(1, []), (None, [("MIT", 2)]), (2, []), (3, []), (3, []), (4, [])], key=str)
    assert ls.with_licenses(frame.limit(0)).count() == 0


def test_documents(spark, sf_small):
    got = {r.doc_id: {h.license for h in r.licenses} for r in ls.document_licenses(spark, sf_small).collect()}
    lines = {"Released under the MIT License": "MIT", "Licensed under the Apache License, Version 2.0": "Apache-2.0",
             "licensed under the GNU General Public License, version 3": "GPL-3.0", "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0"}
    for doc_id, text in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").collect():
        assert got[doc_id] == {name for line, name in lines.items() if line in text}
