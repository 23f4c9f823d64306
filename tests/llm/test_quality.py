"""The quality classifier on texts made up for the test, judged on rows it did not learn from."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from plantline.llm.quality import BUCKET_BITS, QualityModel, feature_sets, keep_good, score_quality, train_quality
from plantline.llm.batches import text_bytes

GOOD = "the quiet river bends past old mills where people meet and talk about rain and harvest".split()
JUNK = "click here free win $$$ buy now !!! best offer limited cheap deal prize".split()


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    return [(i, " ".join(rng.choice(GOOD if i % 3 else JUNK, rng.integers(5, 60))), int(i % 3 > 0)) for i in range(600)]


@pytest.fixture(scope="module")
def model(spark, rows):
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = [(r[0], r[2]) for r in rows if r[0] < 400] + [(5, 1), (0, 0), (9999, 1), (None, 1), (6, None)]
    return train_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"), max_rows=300)


def test_held_out_accuracy(spark, rows, model):
    docs = spark.createDataFrame([(*r[:2], 0.0) for r in rows if r[0] >= 400], "doc_id long, text string, score double")
    truth = {r[0]: r[2] for r in rows}
    got = score_quality(docs, model).collect()
    assert np.mean([r.predicted == truth[r.doc_id] for r in got]) > 0.98


def test_odd_texts_have_a_score_and_whole_texts_count(spark, rows, model):
    odd = [(1, None), (2, ""), (3, " "), (4, "é"), (5, GOOD[0] * 40_000), (None, "a"), (6, "same"), (6, "same")]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    got = score_quality(docs, model).collect()
    assert len(got) == len(odd) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    by_id = {r.doc_id: r.score for r in got}
    assert by_id[1] == by_id[2]
    late = spark.createDataFrame([(1, "the " * 40_000), (2, "the " * 40_000 + "buy now !!! " * 40_000)], "doc_id long, text string")
    first, second = sorted(score_quality(late, model).collect())
    assert second.score < first.score
    assert score_quality(docs.limit(0), model).count() == 0


def test_kept_rows_are_whole_and_labels_may_be_missing(spark, rows, model):
    docs = spark.createDataFrame([(r[1], r[0], "x") for r in rows[400:]], "text string, doc_id long, predicted string")
    kept = keep_good(docs, model)
    assert kept.schema == docs.schema
    scored = score_quality(docs, model).where("predicted = 1")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in scored.collect())
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert keep_good(docs, train_quality(docs, none)).count() == docs.count()


def test_words_and_runs_stay_inside_their_document():
    texts = ["ab cd", "", "cd", None, "x ab", "efg"]
    alone = [[sorted(b[s[0] : e[0]].tolist()) for b, s, e in feature_sets(*text_bytes(pa.array([t], pa.string())))] for t in texts]
    data, offsets = text_bytes(pa.array(texts))
    for i, want in enumerate(alone):
        got = [sorted(b[s[i] : e[i]].tolist()) for b, s, e in feature_sets(data, offsets)]
        assert [g for g in got if g] == [w for w in want if w]
    words = [b[s[0] : e[0]] for b, s, e in feature_sets(*text_bytes(pa.array(["ab cd ab"])))][-1]
    assert len(words) == 3 and words[0] == words[2] != words[1]
    assert isinstance(QualityModel(np.zeros(1 << BUCKET_BITS), 0.0).bias, float)
