"""Join operators that pre-aggregate before joining.

Aggregating the many side first means the join meets one row per key, so a
parent with very many children (or a seller with very many sales) never
multiplies rows or concentrates them in one join task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_children(parent: DataFrame, child: DataFrame, on: str, col: str = "children") -> DataFrame:
    """Each parent row with the number of child rows referencing it (0 kept)."""
    counts = child.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias(col))
    return parent.join(counts, on, "left").withColumn(col, F.coalesce(F.col(col), F.lit(0)))


def attach_totals(left: DataFrame, facts: DataFrame, on: str, value: Column, col: str,
                  zero: Column | None = None) -> DataFrame:
    """Each left row with the total of ``value`` over the facts sharing its key."""
    totals = facts.groupBy(on).agg(F.sum(value).alias(col))
    joined = left.join(totals, on, "left")
    if zero is not None:
        joined = joined.withColumn(col, F.coalesce(F.col(col), zero))
    return joined


def age_at_event(people: DataFrame, links: DataFrame, events: DataFrame, person: str, event: Sequence[str],
                 birth_year: Column, event_year: Column, lo: int = 0, hi: int = 12,
                 col: str = "age") -> DataFrame:
    """Link rows joined to people and events, keeping ages ``lo``..``hi`` at the event.

    Two equi-joins with a residual range filter; age is the year difference.
    """
    joined = links.join(events, list(event)).join(people, person)
    age = (event_year - birth_year).cast("int")
    return joined.withColumn(col, age).where(F.col(col).between(lo, hi))
