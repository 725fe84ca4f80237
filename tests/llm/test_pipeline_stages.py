"""Each stage of the corpus pipeline, and all of them together, on small tables."""

from __future__ import annotations

import random

import corpus_pipeline
from corpus_pipeline import known_language, one_of_near_duplicates, without_recurring_lines
from tests.llm.helpers import document, documents

# syllables of two made-up languages and of one that no document names
SYLLABLES = {"aa": "tha ing wer ent ous ble".split(), "bb": "zu ück ögl sch ein ßt".split(), None: "qvo xix jyj kwk vuv pfp".split()}


def prose(seed, lang, words=120):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(SYLLABLES[lang]) for _ in range(draw.randrange(1, 4))) for _ in range(words))


def corpus(spark, rows):
    return spark.createDataFrame([(i, text, lang, "s", len(text or "")) for i, text, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")


def test_texts_in_no_learned_language_go_and_gaps_are_filled(spark):
    rows = [(i, prose(i, "ab"[i % 2] * 2), "ab"[i % 2] * 2) for i in range(120)]
    rows += [(200, prose(200, "aa"), None), (201, prose(201, None), None), (202, "12 34", "aa"), (203, None, None), (204, "tha", None)]
    found = {r.doc_id: r.lang for r in known_language(spark, corpus(spark, rows), "").collect()}
    assert found == {i: lang for i, _, lang in rows[:120]} | {200: "aa", 204: found[204]}


def test_a_corpus_that_names_no_language_stays(spark):
    rows = [(1, "some words", None), (2, "日本", None), (3, "12", None), (4, None, None)]
    assert {r.doc_id for r in known_language(spark, corpus(spark, rows), "").collect()} == {1, 2}


def test_one_document_of_near_duplicates_stays_once(spark):
    text = document(1, 300)
    rows = [(1, text), (2, text + " more"), (3, document(3, 300)), (3, document(3, 300)), (4, None), (5, None)]
    found = sorted(r.doc_id for r in one_of_near_duplicates(spark, documents(spark, rows), "").collect())
    assert found == [1, 3, 4, 5]


def test_the_whole_run_packs_what_every_stage_keeps(spark, scratch):
    good = [(i, prose(i, "ab"[i % 2] * 2), "ab"[i % 2] * 2) for i in range(90)]
    bad = [(i, " ".join(f"$$$ {i * k % 97} ###" for k in range(90)), "aa") for i in range(100, 190)]
    rest = [(300, good[0][1] + " tha", "aa"), (301, prose(301, None), None)]
    corpus(spark, good + bad + rest).write.parquet(f"{scratch}/corpus/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i, _, _ in good + bad], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/corpus/labels.parquet")
    pieces = corpus_pipeline.run(spark, f"{scratch}/corpus").toPandas()
    assert set(pieces.doc_id) == set(range(90))
    assert (pieces.groupby("doc_id").length.sum() == pieces.groupby("doc_id").doc_tokens.first()).all()
    assert pieces.groupby("sequence_id").length.sum().max() <= 1024


def test_only_documents_without_any_text_left_go(spark):
    shared = "All rights reserved."
    rows = [(1, f"{shared}\nfirst of all"), (2, f"全新的一行\n{shared}"), (3, f"milk\nbread\n{shared}"), (4, f" \n{shared}\n　"),
            (5, shared)]
    found = {r.doc_id: r.text for r in without_recurring_lines(spark, documents(spark, rows), "").collect()}
    assert found == {1: rows[0][1], 2: "全新的一行", 3: "milk\nbread"}
