"""Cleaning operators: de-duplication, lenient numeric coercion, rejects.

Coercion rules are data, not code: each rule names a column, the characters
to strip, sentinel texts with fixed values and the target type.  One select
applies every rule, and the matching reject report is one ``explode`` over an
array of failures built in the same pass, so a table is scanned once.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class NumericRule:
    """How to read one text column as a number."""

    column: str
    dtype: str                      # e.g. "bigint", "decimal(18,2)"
    strip: str = ""                 # characters removed before parsing
    sentinels: dict[str, str] = field(default_factory=dict)  # whole text -> value
    fill: str | None = "0"          # value for missing or unreadable input

    def cleaned_text(self) -> Column:
        text = F.col(self.column)
        if self.strip:
            text = F.regexp_replace(text, "[" + re.escape(self.strip) + "]", "")
        return text

    def parsed(self) -> Column:
        """The parsed value, NULL when missing or unreadable."""
        parsed = _try_cast(self.cleaned_text(), self.dtype)
        for text, fixed in self.sentinels.items():
            parsed = F.when(F.col(self.column) == F.lit(text), F.lit(fixed).cast(self.dtype)).otherwise(parsed)
        return parsed

    def coerced(self) -> Column:
        value = self.parsed()
        if self.fill is not None:
            value = F.coalesce(value, F.lit(self.fill).cast(self.dtype))
        return value.alias(self.column)


def _try_cast(c: Column, dtype: str) -> Column:
    return c.try_cast(dtype)


def dedupe_ignoring(df: DataFrame, ignore: str) -> DataFrame:
    """Drop rows equal to an earlier row in every column but ``ignore``.

    The earliest copy (smallest ``ignore``) is kept.  NULLs compare equal, as
    in a GROUP BY.
    """
    others = [c for c in df.columns if c != ignore]
    kept = df.groupBy(*others).agg(F.min(ignore).alias(ignore))
    return kept.select(*df.columns)


def coerce_numeric(df: DataFrame, rules: Sequence[NumericRule]) -> DataFrame:
    """Apply every rule's lenient parse and zero fill in one projection."""
    by_name = {r.column: r for r in rules}
    return df.select(*[by_name[c].coerced() if c in by_name else F.col(c) for c in df.columns])


def rejected_values(df: DataFrame, key: str, rules: Sequence[NumericRule]) -> DataFrame:
    """One row per (key, column) whose raw value is missing or unreadable."""
    failures = F.array(*[
        F.when(rule.parsed().isNull(),
               F.struct(F.lit(rule.column).alias("column_name"),
                        F.col(rule.column).cast("string").alias("raw_value")))
        for rule in rules])
    exploded = df.select(key, F.explode(F.filter(failures, lambda x: x.isNotNull())).alias("f"))
    return exploded.select(key, "f.column_name", "f.raw_value")


def nan_to_null(c: str) -> Column:
    """The column with NaN turned into NULL."""
    return F.when(~F.isnan(F.col(c)), F.col(c)).alias(c)


def conform(df: DataFrame, renames: dict[str, str] | None = None, types: dict[str, str] | None = None,
            null_tokens: Sequence[str] = (), fills: dict[str, object] | None = None,
            trimmed: bool = True) -> DataFrame:
    """Raw to trusted in one projection: rename, treat null tokens, type, fill.

    Text equal to any of ``null_tokens`` (after trimming, unless ``trimmed`` is off) becomes NULL;
    ``types`` casts leniently (unreadable values become NULL, never errors);
    ``fills`` replaces the remaining NULLs.
    """
    renames, types, fills = renames or {}, types or {}, fills or {}
    out = []
    for c in df.columns:
        name = renames.get(c, c)
        col = F.col(c)
        if null_tokens and dict(df.dtypes)[c] == "string":
            col = F.when((F.trim(col) if trimmed else col).isin(*null_tokens), F.lit(None)).otherwise(col)
        if name in types:
            col = col.try_cast(types[name])
        if name in fills:
            col = F.coalesce(col, F.lit(fills[name]))
        out.append(col.alias(name))
    return df.select(*out)


def mask_sha1(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace values by the hex SHA-1 of their UTF-8 text (a pseudonym, not encryption)."""
    return df.select(*[F.sha1(F.col(c).cast("string")).alias(c) if c in columns else F.col(c)
                       for c in df.columns])
