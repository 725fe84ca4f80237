"""Text column expressions: words, filtered tokens, vowel and palindrome counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_LETTERS = r"\P{L}+"


def words(text: Column) -> Column:
    """Array of the maximal runs of Unicode letters in ``text`` (empty for NULL).

    Splitting on runs of non-letters is cheaper than extracting letter runs;
    dropping the empty pieces at the ends gives the same words.
    """
    pieces = F.filter(F.split(text, NON_LETTERS), lambda w: w != "")
    return F.coalesce(pieces, F.array().cast("array<string>"))


def tokens(text: Column, min_len: int = 4, stopwords: Iterable[str] = (), lower: bool = True) -> Column:
    """Words of at least ``min_len`` characters, optionally lower-cased, minus stop words."""
    ws = words(text)
    if lower:
        ws = F.transform(ws, lambda w: F.lower(w))
    stop = sorted(set(stopwords))
    stop_arr = F.array(*[F.lit(s) for s in stop]) if stop else None

    def keep(w: Column) -> Column:
        cond = F.length(w) >= min_len
        if stop_arr is not None:
            cond = cond & ~F.array_contains(stop_arr, w)
        return cond
    return F.filter(ws, keep)


def vowel_count(text: Column) -> Column:
    """Plain vowels a, e, i, o, u in either case; accented vowels do not count."""
    return F.coalesce(F.regexp_count(text, F.lit("[aeiouAEIOU]")), F.lit(0)).cast("bigint")


def palindrome_count(text: Column) -> Column:
    """Words equal to their own reversal, case-sensitively (one letter included)."""
    return F.size(F.filter(words(text), lambda w: w == F.reverse(w))).cast("bigint")
