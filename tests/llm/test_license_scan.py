"""License detections and phrase places, against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import re

from ledgerlens.llm import license_scan
from ledgerlens.llm.license_scan import Detection, outermost

TEXTS = [
    (1, "Licensed under the Apache License, Version 2.0 (the \"License\")."),
    (2, "GNU Lesser General\nPublic License v2.1 or later; CC-BY 4.0. All rights reserved, cc by"),
    (3, "SPDX-License-Identifier: MIT"),
    (4, None), (5, ""), (6, "!!! \n"),
    (7, "Creative Commons Attribution-ShareAlike 4.0 International License"),
    (8, "the BSD 3-Clause License and the mit licence"),
    (9, "Acc by cc bye CC\tBY é" + " x" * 50_000 + " general PUBLIC license"),
    (10, "permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    (10, "cc by"),
]


def _documents(spark):
    return spark.createDataFrame([(i, t, "x", 7) for i, t in TEXTS],
                                 "doc_id long, text string, detections string, n_words int")


def test_labels_of_known_notices(spark):
    found = license_scan.find_licenses(_documents(spark)).collect()
    labels = {(r.doc_id, r.n_words): sorted({d.label for d in r.detections}) for r in found}
    assert labels == {(1, 10): ["apache"], (2, 18): ["cc-by", "gpl", "lgpl", "reserved"], (3, 4): ["mit"], (4, 0): [],
                      (5, 0): [], (6, 0): [], (7, 8): ["cc-by-sa"], (8, 9): ["bsd", "mit"],
                      (9, 50_010): ["cc-by", "gpl"], (10, 16): ["mit"], (10, 2): ["cc-by"]}


def test_phrase_places_equal_a_plain_search(spark, workdir):
    _documents(spark).write.parquet(f"{workdir}/documents.parquet")
    got = sorted(tuple(r)[:6] for r in license_scan.document_licenses(spark, workdir).collect())
    expected = []
    for i, text in TEXTS:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = [(k, label) for label, phrase in license_scan.PHRASES.items() for k in range(len(words))
                  if words[k:k + len(phrase.split())] == phrase.split()]
        expected.append((i, len(words), len(places), min((k for k, _ in places), default=None),
                         max((k for k, _ in places), default=None), ",".join(sorted({x for _, x in places}))))
    assert got == sorted(expected)


def test_every_rule_finds_only_texts_with_its_keywords():
    for rule in license_scan.signature_rules():
        plain = re.sub(r"\(\?:([^()|]*)[^()]*\)\??", r"\1", rule.pattern)
        for _ in range(3):
            plain = re.sub(r"\(\?:([^()|]*)[^()]*\)[?*]?", r"\1", plain)
        for written, example in (("[cs]", "c"), (" ?", " "), (r"\d+", "2"), (r"\d", "2"), ("?", ""), ("[abc]", "a")):
            plain = plain.replace(written, example)
        sample = plain
        assert re.search(rf"(?<= ){rule.pattern}(?= )", f" {sample} "), (rule, sample)
        assert all(word in sample for word in rule.keywords), (rule, sample)


def test_earlier_rules_suppress_what_lies_inside():
    def at(priority, start, end):
        return Detection(priority, start, -end, None)

    short, long, late, beside = at(1, 3, 5), at(2, 0, 9), at(3, 1, 4), at(3, 8, 12)
    assert set(outermost([beside, late, long, short, at(2, 0, 9)])) == {short, long, beside}


def test_no_documents(spark, workdir):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{workdir}/documents.parquet")
    assert license_scan.document_licenses(spark, workdir).collect() == []
