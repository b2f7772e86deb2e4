"""Every stage of the corpus pipeline on odd rows: nulls, repeated rows, no rows, and columns named like its own. All texts are made up."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row string, hash long, score double, topic string, place int"
ODD = ("k", "r", 1, 0.9, "t", 2)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    clean = [(i, f"the garden of house {i} lies near the river and has {i * 7} old trees", "en", "web") for i in range(40)]
    german = [(100 + i, f"der Garten von Haus {i} liegt nahe am Fluss und hat {i * 7} alte Bäume", "de", "books") for i in range(40)]
    toxic = [(200 + i, f"you damnfool number {i} go away damnfool", "en", "web") for i in range(40)]
    copies = [(300, "one text that stands here twice, word by word, for all to see", "en", "web"), (301, "one text that stands here twice, word by word, for all to see", "en", "web")]
    odd = [(400, None, None, None), (401, "", "en", None), (402, "1234 !", None, "web"), (None, "a text without an id", "en", "web"), copies[0]]
    rows = [(*r, len(r[1] or ""), *ODD) for r in [*clean, *german, *toxic, *copies, *odd]]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(r[0], 1, int(200 <= r[0] < 240)) for r in [*clean, *german, *toxic]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def stage(spark, folder, name):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    run = dict(corpus_pipeline.STAGES)[name]
    empty = run(spark, docs.limit(0), folder)
    assert empty.collect() == []
    got = run(spark, docs, folder)
    if name != "pieces":
        assert got.columns == docs.columns == empty.columns
        assert {tuple(r) for r in got.collect()} <= {tuple(r) for r in docs.collect()} or name == "language"
    return Counter(r.doc_id for r in got.collect()), Counter(r.doc_id for r in docs.select("doc_id").collect()), got


def test_toxic_documents_go_and_clean_ones_stay(spark, folder):
    left, all_, _ = stage(spark, folder, "toxicity")
    assert not [i for i in left if i and 200 <= i < 240]
    assert left == Counter({i: n for i, n in all_.items() if not (i and 200 <= i < 240)})


def test_texts_without_a_letter_go_and_languages_are_named(spark, folder):
    left, all_, got = stage(spark, folder, "language")
    assert all_ - left == Counter([400, 401, 402])
    assert {(r.doc_id, r.lang) for r in got.filter("doc_id < 140").collect()} == {(i, "en") for i in range(40)} | {(100 + i, "de") for i in range(40)}


def test_one_of_each_group_of_copies_stays(spark, folder):
    left, _, got = stage(spark, folder, "near_duplicates")
    assert left[300] == 1 and left[301] == 0
    assert sum(r.text in (None, "") for r in got.select("text").collect()) == 1


def test_the_mix_repeats_no_document(spark, folder):
    left, all_, _ = stage(spark, folder, "mixing")
    assert left and not left - all_


def test_pieces_decode_to_their_texts(spark, folder):
    left, all_, got = stage(spark, folder, "pieces")
    assert left == all_
    assert all(r.decodes or r.doc_id == 400 for r in got.collect())


def test_all_stages_in_a_row(spark, folder):
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == ["doc_id", "source", "lang", "n_tokens", "ids", "decodes"]
    assert got.count() > 0
