"""Text jobs over the document corpus: word frequencies and per-document profiles.

Words are maximal runs of Unicode letters, found by splitting each document
on runs of non-letters on the JVM (no Python per row).  Word frequencies explode the
words and count them with a partially aggregated group-by, so frequent words
are combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import palindrome_count, vowel_count, words
from strata.sources.tables import read_table, spread_if_narrow


def word_count(documents: DataFrame, min_len: int = 4) -> DataFrame:
    """Occurrences of each lower-cased word of at least ``min_len`` characters."""
    exploded = documents.select(F.explode(words(F.col("text"))).alias("w"))
    lowered = exploded.select(F.lower("w").alias("word")).where(F.length("word") >= min_len)
    return lowered.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))


def word_profile(documents: DataFrame) -> DataFrame:
    """Per document: plain vowels and palindromic words."""
    return documents.select("doc_id", vowel_count(F.col("text")).alias("vowels"),
                            palindrome_count(F.col("text")).alias("palindromes"))


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spread_if_narrow(read_table(spark, root, "documents").select("doc_id", "text"))


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``word_count`` over the raw tables in ``root``."""
    return word_count(_documents(spark, root))


def word_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``word_profile`` over the raw tables in ``root``."""
    return word_profile(_documents(spark, root))


WORD_COUNT_SQL = r"""
WITH w AS (SELECT lower(unnest(regexp_extract_all(text, '\p{L}+'))) AS word FROM documents)
SELECT word, COUNT(*) AS occurrences FROM w WHERE length(word) >= 4 GROUP BY word
"""
