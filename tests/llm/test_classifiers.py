"""Quality and language models on texts that they haven't learned from."""

from __future__ import annotations

from strata.llm.language import UNKNOWN, learn_languages, tell_languages
from strata.llm.quality import learn_quality, score_quality
from tests.llm.helpers import document, documents

# sentences made up for the test
SENTENCES = {"en": "the river runs through the quiet valley and people walk there with their dogs",
             "de": "der Fluss fließt durch das ruhige Tal und die Leute gehen dort mit ihren Hunden",
             "fr": "la rivière coule dans la vallée calme et les gens y marchent avec leurs chiens"}


def shuffled(text: str, seed: int) -> str:
    words = text.split()
    return " ".join(words[(i * 5 + seed) % len(words)] for i in range(9))


def test_junk_scores_low_and_prose_high_on_held_out_texts(spark):
    rows = [(i, document(i, 60) if i % 2 else "WIN!!! CLICK!!! " * 9 + document(i, 3)) for i in range(240)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows] + [(3, None), (None, 1)], "doc_id long, quality int")
    model = learn_quality(documents(spark, rows), labels)
    fresh = [(1000 + i, text) for i, text in rows[:40]] + [(1, None), (2, ""), (None, " ")]
    table = documents(spark, fresh)
    found = score_quality(table, model)
    assert sorted(found.columns) == sorted(table.columns)
    scores = [(r.doc_id, r.score) for r in found.collect()]
    assert len(scores) == len(fresh) and all(0 <= s <= 1 for _, s in scores)
    assert all((s >= 0.5) == (i % 2 == 1) for i, s in scores if i is not None and i >= 1000)


def test_without_labels_every_text_scores_one_half(spark):
    model = learn_quality(documents(spark, [(1, "a b")]), spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in score_quality(documents(spark, [(1, "a b"), (2, None)]), model).collect()} == {0.5}


def test_languages_of_held_out_texts_are_told(spark):
    rows = [(i, shuffled(SENTENCES[lang], i), lang) for i in range(90) for lang in (list(SENTENCES)[i % 3],)]
    table = spark.createDataFrame([*rows, (200, None, "en"), (201, "text", None)], "doc_id long, text string, lang string")
    model = learn_languages(table)
    asked = [(i, sentence) for i, sentence in enumerate(SENTENCES.values())] + [(7, None), (8, ""), (9, "12 + 3!")]
    found = {r.doc_id: (r.lang_pred, r.score) for r in tell_languages(documents(spark, asked), model).collect()}
    assert [found[i][0] for i in range(3)] == list(SENTENCES)
    assert {found[i] for i in (7, 8, 9)} == {(UNKNOWN, 0.0)}
    assert all(0 <= score <= 1 for _, score in found.values())


def test_without_texts_to_learn_from_no_language_is_known(spark):
    table = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert learn_languages(table) is None
    assert {r.lang_pred for r in tell_languages(documents(spark, [(1, "some text")]), None).collect()} == {UNKNOWN}
