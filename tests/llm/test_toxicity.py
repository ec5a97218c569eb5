"""Nearest examples against a plain cosine search, and trust in votes; all texts are made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fundrisk.llm import toxicity


@pytest.fixture(scope="module")
def model_and_docs(spark):
    # "vile", "foul" and "mean" mark toxic texts; a long text may hold one of them by chance.
    pick = random.Random(3)
    words = [f"{a}{b}" for a in "bcdfgh" for b in ("alo", "emi", "iru", "oxa", "uno")]
    rows = []
    for k in range(900):
        bad = k % 6 == 0
        marks = pick.choices(["vile", "vileness", "foul", "foulest", "mean"], k=4 if bad else int(k % 40 == 1))
        rows.append((k, " ".join(pick.choices(words, k=30 if bad else 90) + marks), int(bad)))
    rows += [(900, "nothing telling in it, but labelled", 1), (901, None, 0), (902, "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 600 or doc_id >= 900").select("doc_id", "toxic")
    return toxicity.learn(docs.drop("toxic"), labels), docs


def test_neighbours_equal_a_search_of_all_examples(model_and_docs):
    model, _ = model_and_docs
    used = np.flatnonzero(model.vectors.any(1))
    for k in used[::7]:
        ids, near = model.nearest(model.vectors[k], but=k)
        cosine = model.vectors @ model.vectors[k]
        cosine[k] = 0
        assert np.allclose(near, np.sort(cosine)[::-1][: len(near)], atol=1e-5) and k not in ids and len(ids) == model.neighbours


def test_scores_are_chances_of_texts_not_seen(model_and_docs):
    model, docs = model_and_docs
    rows = [r for r in toxicity.score(docs, model).collect() if 600 <= r.doc_id < 900]
    assert sum((r.toxicity >= 0.5) == r.toxic for r in rows) >= 0.97 * len(rows)
    assert abs(sum(r.toxicity for r in rows) - sum(r.toxic for r in rows)) < 10


def test_text_without_telling_terms_finds_its_copy(spark, model_and_docs):
    model, _ = model_and_docs
    docs = spark.createDataFrame([(1, "nothing telling in it, but labelled"), (2, "nothing telling"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert got[1].toxicity > 0.5 and got[1].evidence == ["900"]
    assert got[2].toxicity < 0.1 and got[2].evidence == [] and got[3].toxicity < 0.1
