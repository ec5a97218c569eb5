"""Every stage of the corpus pipeline on a small folder of tables; all texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as corpus

DOCUMENTS = "doc_id long, text string, n_chars long, count long, rank string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents 0-99 are clean, 100-149 toxic; the rest are copies, leaks and odd rows."""
    pick = random.Random(12)
    words = [f"{a}{b}" for a in "bcdfghjk" for b in ("alo", "emi", "iru", "oxa", "ute")]
    texts = {k: " ".join(pick.choices(words, k=60)) + (" vile" * 3 if k >= 100 else "") for k in range(150)}
    item = " ".join(pick.choices(words, k=25)) + "? " + " ".join(pick.choices(words, k=6)) + "."
    lines = "\n".join(" ".join(pick.choices(words, k=12)) for _ in range(6))
    texts |= {200: texts[3] + " more", 201: texts[4], 202: f"{texts[5][::-1]} {item} {texts[6][::-1]}", 203: f"own start\n{lines}\nown end", 204: f"other start\n{lines}\nother end"}
    texts |= {300: None, 301: "", 302: " \n\t", 303: "long " * 50_000}
    rows = [(k, t, None if t is None else len(t), 1, "x") for k, t in texts.items()]
    rows += [rows[7], rows[7], (None, texts[8][::-1], 5, None, None)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(k, int(k >= 100)) for k in range(150)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (None, item), (2, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.createDataFrame(rows, DOCUMENTS)
    docs.write.parquet(f"{folder}/documents.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet"), texts


ODD = {300, 301, 302, 303}


def kept(spark, tables, stage):
    out = stage(spark, tables[1], tables[0])
    assert out.columns == tables[1].columns
    return [(r.doc_id, r.text) for r in out.collect()]


def test_toxic_documents_go(spark, tables):
    ids = [k for k, _ in kept(spark, tables, corpus.drop_toxic)]
    assert not {k for k in ids if k is not None} & set(range(100, 150)) and set(range(100)) | ODD | {None} <= set(ids) and ids.count(7) == 3


def test_repeated_lines_go(spark, tables):
    got = dict(kept(spark, tables, corpus.drop_repeated_lines))
    assert got[203] == tables[2][203] and got[204].split("\n") == ["other start", "other end"]
    assert all(got[k] == tables[2][k] for k in ODD | set(range(100)))


def test_one_document_of_each_group_stays(spark, tables):
    ids = [k for k, _ in kept(spark, tables, corpus.drop_near_duplicates)]
    assert len(ids) == len(set(ids)) and set(ids) == set(tables[2]) - {200, 201, 204} | {None}


def test_documents_with_benchmark_items_go(spark, tables):
    ids = [k for k, _ in kept(spark, tables, corpus.drop_benchmark_leaks)]
    assert set(ids) == set(tables[2]) - {202} | {None} and ids.count(7) == 3


def test_all_stages_together_and_without_rows(spark, tables):
    ids = [r.doc_id for r in corpus.run(spark, tables[0]).collect()]
    assert set(range(100)) <= set(ids) and not set(ids) & {*range(100, 150), 200, 201, 202} and ids.count(7) == 1
    for _, stage in corpus.STAGES:
        assert stage(spark, tables[1].limit(0), tables[0]).count() == 0
