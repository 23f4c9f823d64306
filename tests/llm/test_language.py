"""Language profiles on texts made up for the test."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from plantline.llm.language import identify_language, language_profiles

WORDS = {
    "en": "the and that with this have from they would there their what about which when".split(),
    "de": "der und die das nicht mit auch sich über für können größer eine wird durch".split(),
    "es": "que los una para con por está más como pero también año señor donde todo".split(),
}


def test_held_out_documents_get_their_language(spark):
    rng = np.random.default_rng(3)
    rows = [(i, " ".join(rng.choice(WORDS[lang], 40)), lang) for i in range(300) for lang in [list(WORDS)[i % 3]]]
    train = spark.createDataFrame([*rows[:200], (1, None, "en"), (2, "x", None), (3, "123", "xx")], "doc_id long, text string, lang string")
    profiles = language_profiles(train)
    assert set(profiles) >= set(WORDS)
    test = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows[200:]], "doc_id long, text string, score double")
    got = {r.doc_id: r.lang_pred for r in identify_language(test, profiles).collect()}
    assert np.mean([got[i] == lang for i, _, lang in rows[200:]]) > 0.98
    odd = spark.createDataFrame(
        [(1, None), (2, ""), (3, "12 %& ½ 🙂"), (4, "THE AND"), (5, "über " * 50_000), (6, "the"), (6, "the")], "doc_id long, text string"
    )
    found = identify_language(odd, profiles).collect()
    assert len(found) == 7 and all(0 <= r.score <= 1 for r in found)
    assert {r.doc_id: r.lang_pred for r in found} == {1: "und", 2: "und", 3: "und", 4: "en", 5: "de", 6: "en"}
    assert identify_language(odd.limit(0), profiles).count() == 0
    assert language_profiles(train.limit(0)) == {}
    assert {r.lang_pred for r in identify_language(odd, {}).collect()} == {"und"}


def ranked(texts, length=400):
    """Places of the most frequent letter sequences of some texts, counted one by one."""
    counts = Counter()
    for text in texts:
        letters = "".join(c if "a" <= c <= "z" or ord(c) > 127 else " " for c in text.lower())
        padded = b" " + " ".join(letters.split(" ")).encode() + b" "
        while b"  " in padded:
            padded = padded.replace(b"  ", b" ")
        two = [(a * 0x6A4D + b * 0x0101) % 65536 for a, b in zip(padded, padded[1:])]
        counts.update(c for c in padded if c != 32)
        counts.update(two)
        counts.update((t * 0x2F35 + c * 0x4D1B + 77) % 65536 for t, c in zip(two, padded[2:]))
    return {slot: i for i, slot in enumerate(sorted(counts, key=lambda k: (-counts[k], k))[:length])}


def test_distances_equal_a_plain_count(spark):
    rng = np.random.default_rng(8)
    rows = [(i, " ".join(rng.choice(WORDS[lang], 1 + i % 30)) + "!", lang) for i in range(90) for lang in [list(WORDS)[i % 3]]]
    table = spark.createDataFrame([*rows, (90, "я", "ru")], "doc_id long, text string, lang string")
    profiles = {lang: ranked([t for _, t, own in rows if own == lang]) for lang in WORDS}
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(table, language_profiles(table.where("lang <> 'ru'"))).collect()}
    for doc_id, text, _ in rows:
        own = ranked([text])
        apart = {
            lang: sum(min(abs(places[slot] - i), 400) if slot in places else 400 for slot, i in own.items())
            for lang, places in profiles.items()
        }
        best = min(sorted(apart), key=apart.get)
        assert got[doc_id] == (best, pytest.approx(1 - apart[best] / 400 / len(own)))
    assert got[90][1] == 0  # no sequence in common with any profile
