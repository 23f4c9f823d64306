"""Licence scans on texts made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from plantline.llm.licenses import evaluate, scan_licenses, to_postfix


@pytest.mark.parametrize(
    ("expression", "postfix"),
    [
        ("MIT", "mit"),
        ("MIT OR Apache-2.0 AND BSD-3-Clause", "mit apache-2.0 bsd-3-clause and or"),
        ("(MIT OR Apache-2.0) AND BSD-3-Clause", "mit apache-2.0 or bsd-3-clause and"),
        ("GPL-2.0-only WITH Classpath-exception-2.0 OR MIT */", "gpl-2.0-only classpath-exception-2.0 with mit or"),
        ("MIT OR (Apache-2.0 AND", "mit apache-2.0 or"),
        ("MIT is what we chose", "mit"),
        ("OR MIT", ""),
        ("", ""),
    ],
)
def test_postfix(expression, postfix):
    assert " ".join(to_postfix(expression)) == postfix


def test_choice_takes_the_freest_side_and_both_the_strictest():
    assert evaluate("MIT OR GPL-3.0-only") == ({"mit", "gpl-3"}, 1.0)
    assert evaluate("MIT AND GPL-3.0-or-later") == ({"mit", "gpl-3"}, 0.5)
    assert evaluate("GPL-2.0+ WITH Classpath-exception-2.0") == ({"gpl-2"}, 0.5)
    assert evaluate("---") == (set(), None)


def test_scan(spark):
    long = "filler " * 50_000
    texts = {
        1: "Released under the MIT\n License; again UNDER THE MIT LICENSE.",
        2: "Apache License, Version 2.0 or CC BY-NC-NC, cc by nc cc by nc",
        3: "// SPDX-License-Identifier: MIT OR GPL-3.0-only */\nunder the smith license",
        4: None,
        5: "",
        6: long + "under the mit license",
        7: "gnu general public license, version 3 éunder the mit license",
    }
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, labels string")
    got = {r[0]: tuple(r[1:]) for r in scan_licenses(docs).collect()}
    assert got == {
        1: (10, 2, 1, 6, "mit", "mit", 1.0),
        2: (16, 4, 0, 13, "apache-2,cc-by-nc", "apache-2,cc-by-nc", 0.2),
        3: (13, 0, None, None, "", "gpl-3,mit", 1.0),
        4: (0, 0, None, None, "", "", 0.0),
        5: (0, 0, None, None, "", "", 0.0),
        6: (50_004, 1, 50_000, 50_000, "mit", "mit", 1.0),
        7: (10, 0, None, None, "", "gpl-3", 0.5),
    }
    assert scan_licenses(docs.limit(0)).count() == 0


def test_phrases_equal_a_plain_search(spark):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    rng = random.Random(5)
    parts = [*phrases.values(), *" ".join(phrases.values()).split(), "Under THE", "é", "smith", "2.0"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(rng.randrange(40))) for _ in range(300)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        found = [(at, label) for label, p in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        labels = {label for _, label in found}
        want = (len(words), len(found), min(found)[0] if found else None, max(found)[0] if found else None, ",".join(sorted(labels)))
        assert tuple(got[i])[1:6] == want
        assert labels <= set(got[i].labels.split(","))
