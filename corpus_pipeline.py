"""Turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it
kept.  Its result is written and read again, so a lost executor never costs more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import vocabulary_path
from strata.llm.language import UNKNOWN, learn_languages, tell_languages
from strata.llm.line_templates import drop_recurring_lines
from strata.llm.near_duplicates import find_near_duplicates
from strata.llm.packing import pack_documents
from strata.llm.quality import learn_quality, score_quality
from strata.llm.tables import sent_whole
from strata.session import materialise
from strata.sources.tables import read_table


#: How far the score of a text's likeliest language must be from 1 / L, which is a guess among L languages, to 1.  Of
#: documents in a learned language, 1 in 1,000 is nearer to a guess; of those in another language, over 19 in 20 are.
LEAST_FIT = 1 / 3
#: Shorter texts hold too few letters to be rejected by their score.
JUDGED_CHARS = 200


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones finds likelier good than bad."""
    model = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("score >= 0.5").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus names; a missing ``lang`` is filled in.

    In a corpus that names no language, all documents with a letter stay as they are.
    If it names only one, no document is taken for one in another.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    guess = 1 / len(model.languages)
    least = guess + LEAST_FIT * (1 - guess) if guess < 1 else 0.0
    fits = (F.col("score") >= least) | (F.length("text") < JUDGED_CHARS)
    told = tell_languages(docs, model).where((F.col("lang_pred") != UNKNOWN) & fits)
    return told.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def without_recurring_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that another keeps; those with nothing else go."""
    left = drop_recurring_lines(docs).where((F.col("n_dropped") == 0) | F.col("text").rlike(r"(?U)\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most five-word shingles, and one row of repeated ones."""
    found = materialise(find_near_duplicates(docs, shingle_words=5, percent=80))
    dropped = sent_whole(materialise(found.where("not kept").select("doc_id").distinct()))
    repeated = sent_whole(materialise(found.where("kept and doc_id is not null").groupBy("doc_id").count()
                                      .where("count > 1").select("doc_id")))
    kept = docs.join(dropped, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences of 1,024 tokens that hold all documents."""
    return pack_documents(docs, vocabulary_path())


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("line dedup", without_recurring_lines),
    ("MinHash near-dedup", one_of_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents under ``sf_dir`` that pass every stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
