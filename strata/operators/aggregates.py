"""Aggregation operators beyond plain group-by sums and counts.

Exact order statistics are computed from per-group value counts rather than
from collected value lists: rows are first reduced map-side to distinct
``(group, value)`` pairs with a multiplicity, and a distributed running count
over those pairs (or, for small value domains, a window per group) locates
the order statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ranking import running_total


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str,
                    probs: dict[str, float], spread: bool = False) -> DataFrame:
    """Quantiles per group with linear interpolation at position ``(n - 1) * p``.

    Returns one row per group of ``by`` with one double column per entry of
    ``probs`` (name -> probability).  NULL values are ignored.  With p = 0.5 and
    an even count this is the mean of the two middle values.

    Rows are first reduced to ``(group, value, count)``, so a group costs its
    number of distinct values, not rows.  By default a window per group
    accumulates the counts (one task per group, spilling if needed: right for
    small value domains such as ages or prices).  With ``spread`` a
    distributed running total over all (group, value) pairs gives each value
    its position instead, so no task holds a whole group even when a group has
    a vast number of distinct values; it costs a checkpoint.
    """
    by = list(by)
    counted = (df.where(F.col(value).isNotNull())
                 .groupBy(*by, value).agg(F.count(F.lit(1)).alias("__c")))
    if not spread:
        w_run = Window.partitionBy(*by).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        w_all = Window.partitionBy(*by)
        joined = (counted.withColumn("__before", F.coalesce(F.sum("__c").over(w_run), F.lit(0)))
                         .withColumn("__start", F.lit(0))
                         .withColumn("__n", F.sum("__c").over(w_all)))
        return _locate(joined, by, value, probs)
    ranked = running_total(counted, [*by, value], "__c", "__before")
    starts = ranked.groupBy(*by).agg(F.min("__before").alias("__start"), F.sum("__c").alias("__n"))
    if by:
        keyed = starts.select(*[F.col(k).alias(f"__g_{k}") for k in by], "__start", "__n")
        cond = [ranked[k].eqNullSafe(keyed[f"__g_{k}"]) for k in by]
        joined = ranked.join(keyed, cond).drop(*[f"__g_{k}" for k in by])
    else:
        joined = ranked.join(starts)
    return _locate(joined, by, value, probs)


def _locate(joined: DataFrame, by: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Pick the interpolated order statistics from rows carrying their positions."""
    cum_excl = F.col("__before") - F.col("__start")
    cum_incl = cum_excl + F.col("__c")
    # the value covering 0-based position k is the row with cum_excl <= k < cum_incl
    aggs: list[Column] = []
    for name, p in probs.items():
        pos = (F.col("__n") - 1) * F.lit(p)
        lo, hi = F.floor(pos), F.ceil(pos)
        covers_lo = (cum_excl <= lo) & (lo < cum_incl)
        covers_hi = (cum_excl <= hi) & (hi < cum_incl)
        aggs += [F.max(F.when(covers_lo, F.col(value))).cast("double").alias(f"__lo_{name}"),
                 F.max(F.when(covers_hi, F.col(value))).cast("double").alias(f"__hi_{name}"),
                 F.max(pos - lo).cast("double").alias(f"__f_{name}")]
    grouped = (joined.groupBy(*by) if by else joined.groupBy()).agg(*aggs)
    return grouped.select(*by, *[
        (F.col(f"__lo_{n}") + F.col(f"__f_{n}") * (F.col(f"__hi_{n}") - F.col(f"__lo_{n}"))).alias(n)
        for n in probs])


def five_numbers(df: DataFrame, by: Sequence[str], value: str, prefix: str = "",
                 suffix: str = "") -> DataFrame:
    """Minimum, quartiles and maximum per group (as doubles)."""
    names = {f"{prefix}{k}{suffix}": p for k, p in
             [("min", 0.0), ("q1", 0.25), ("median", 0.5), ("q3", 0.75), ("max", 1.0)]}
    return exact_quantiles(df, by, value, names)


def share_with_other(counts: DataFrame, label: str, count: str, min_pct: float = 2.0,
                     other: str = "OTHERS", pct_col: str = "percent") -> DataFrame:
    """Percent per label; labels under ``min_pct`` merge into one ``other`` row.

    ``counts`` holds one row per label (already aggregated), so it is as large
    as the number of labels; the grand total arrives as a scalar subquery.
    """
    total = counts.agg(F.sum(count)).scalar()
    pct = F.col(count) * F.lit(100.0) / total
    labelled = counts.select(F.when(pct < min_pct, F.lit(other)).otherwise(F.col(label)).alias(label),
                             pct.alias(pct_col))
    return labelled.groupBy(label).agg(F.sum(pct_col).alias(pct_col))


def signed_total(df: DataFrame, by: Sequence[str], amount: str, kind: str,
                 credit: str, col: str = "balance") -> DataFrame:
    """Sum of ``amount`` per group, adding ``credit`` rows and subtracting the rest.

    NULL amounts are ignored; a group with only NULL amounts totals 0.
    """
    signed = F.when(F.col(kind) == F.lit(credit), F.col(amount)).otherwise(-F.col(amount))
    return df.groupBy(*by).agg(F.coalesce(F.sum(signed), F.lit(0.0)).alias(col))


def first_non_null(value: str, order: Column | str) -> Column:
    """The value of ``value`` on the earliest row (by ``order``) where it is not NULL."""
    o = F.col(order) if isinstance(order, str) else order
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), o))


def ordered_list(df: DataFrame, by: Sequence[str], item: Column, order: Sequence[Column],
                 sep: str, col: str) -> DataFrame:
    """Join each group's items in ``order`` into one text.

    Meant for already-limited groups (e.g. a top three); items travel as
    ``struct(order..., item)`` so the sort is done on the bounded array.
    """
    keyed = df.select(*by, F.struct(*[o.alias(f"k{i}") for i, o in enumerate(order)],
                                    item.alias("item")).alias("__e"))
    grouped = keyed.groupBy(*by).agg(F.sort_array(F.collect_list("__e")).alias("__l"))
    return grouped.select(*by, F.array_join(F.transform("__l", lambda e: e["item"]), sep).alias(col))


def arg_max(df: DataFrame, value: str, order: str, by: Sequence[str] = ()) -> DataFrame:
    """The row (per group) holding the largest ``value``; the smallest ``order`` wins ties.

    A distributed arg-max: ``min`` over a struct of (-value, order, row) is
    combined map-side, so no group is gathered into one task.  NULL values
    are ignored.
    """
    rest = [c for c in df.columns if c not in by]
    keyed = df.where(F.col(value).isNotNull()).select(
        *by, F.struct((-F.col(value)).alias("__k0"), F.col(order).alias("__k1"),
                      F.struct(*rest).alias("row")).alias("__s"))
    best = keyed.groupBy(*by).agg(F.min("__s").alias("__b")) if by else keyed.agg(F.min("__s").alias("__b"))
    return best.select(*by, "__b.row.*").where(F.col(value).isNotNull())


def summary_stats(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Min, max, mean and exact median (mean of the two middle values for even counts)."""
    base = df.where(F.col(value).isNotNull())
    basic = (base.groupBy(*by) if by else base.groupBy()).agg(
        F.min(value).alias("min"), F.max(value).alias("max"), F.avg(value).cast("double").alias("mean"))
    med = exact_quantiles(base, by, value, {"median": 0.5})
    if not by:
        return basic.select("*", med.select("median").scalar().alias("median"))
    return basic.join(med, list(by))


def first_last(df: DataFrame, value: str, order: str, by: Sequence[str] = (),
               first: str = "first", last: str = "last") -> DataFrame:
    """The value on the first and on the last row by position ``order``."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(F.min_by(value, order).alias(first), F.max_by(value, order).alias(last))


def above_mean(df: DataFrame, value: str) -> DataFrame:
    """Rows strictly above the mean of ``value``, compared exactly as value * n > sum."""
    priced = df.where(F.col(value).isNotNull())
    total = priced.agg(F.sum(value)).scalar()
    n = priced.agg(F.count(F.lit(1))).scalar()
    return priced.where(F.col(value) * n > total).orderBy(value)
