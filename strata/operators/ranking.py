"""Ordering, top-k and numbering operators.

Two shapes of "rank" appear in the jobs:

* top-k reports (``top_k``) keep only the first k rows of a total order.  They
  run as Spark's distributed take-ordered (each partition keeps its own k
  best, one task merges at most k per partition) and only the k survivors are
  numbered.
* full numberings (``number_rows``) give every row its position in a total
  order.  A window without a partition key would pull the whole table into one
  task, so instead the table is range-partitioned and sorted, each partition
  numbers its rows locally, and a per-partition offset table (one row per
  partition, a size known in advance) supplies the global start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import cut_lineage

OrderSpec = Sequence[Column | str]


def _cols(order: OrderSpec) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def top_k(df: DataFrame, order: OrderSpec, k: int, rank_col: str | None = "rank") -> DataFrame:
    """First ``k`` rows of ``df`` in ``order``, numbered from 1 in ``rank_col``.

    ``order`` must end with a unique key so the cut is deterministic.
    """
    head = df.orderBy(*_cols(order)).limit(k)
    if rank_col is None:
        return head
    numbered = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*_cols(order))))
    return numbered.select(rank_col, *[c for c in df.columns])


def first_row(df: DataFrame, order: OrderSpec) -> DataFrame:
    """The single first row of ``df`` in ``order`` (empty if ``df`` is)."""
    return top_k(df, order, 1, rank_col=None)


def top_n_per_group(df: DataFrame, by: Sequence[str], order: OrderSpec, n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group of ``by``.

    Spark plans this as a per-partition group limit before the shuffle, so a
    large group only sends its n best rows onward.
    """
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


_ID = "__strata_mid"
_PID = "__strata_pid"


def number_rows(df: DataFrame, order: OrderSpec, col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Give every row its 1-based position in ``order`` without a one-task window.

    ``order`` must be a total order (end it with a unique key).  The sorted
    table is checkpointed so the local numbering and the partition counts are
    computed from the same partition contents.
    """
    order_cols = _cols(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn(_ID, F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    pid = F.shiftright(F.col(_ID), 33)
    local = F.col(_ID) - F.shiftleft(pid, 33)
    with_pid = ranged.withColumn(_PID, pid)
    counts = with_pid.groupBy(_PID).agg(F.count(F.lit(1)).alias("__strata_n"))
    # one row per partition: a bounded table, safe to number in one task
    offsets = counts.select(
        _PID,
        (F.sum("__strata_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__strata_off"))
    out = (with_pid.join(F.broadcast(offsets), _PID)
           .withColumn(col, (F.coalesce(F.col("__strata_off"), F.lit(0)) + local + 1).cast("bigint")))
    return out.drop(_ID, _PID, "__strata_off")


def running_total(df: DataFrame, order: OrderSpec, value: str, col: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``col``: the sum of ``value`` over all rows before this one in ``order``.

    Same layout as :func:`number_rows`: totals per range partition give each
    partition its starting offset; inside a partition a window over the
    partition id (already co-located) adds the local prefix sum.
    """
    order_cols = _cols(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order_cols)
                .sortWithinPartitions(*order_cols)
                .withColumn(_ID, F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged).withColumn(_PID, F.shiftright(F.col(_ID), 33))
    totals = ranged.groupBy(_PID).agg(F.sum(value).alias("__strata_t"))
    offsets = totals.select(
        _PID,
        F.coalesce(F.sum("__strata_t").over(
            Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("__strata_off"))
    local = F.sum(value).over(Window.partitionBy(_PID).orderBy(_ID)
                              .rowsBetween(Window.unboundedPreceding, -1))
    out = (ranged.withColumn("__strata_loc", F.coalesce(local, F.lit(0)))
           .join(F.broadcast(offsets), _PID)
           .withColumn(col, F.col("__strata_off") + F.col("__strata_loc")))
    return out.drop(_ID, _PID, "__strata_off", "__strata_loc")


def ranked_frequency(df: DataFrame, value: Column | str, value_name: str, count_name: str,
                     position_col: str = "position") -> DataFrame:
    """Count occurrences per value and number the values by count desc, value asc."""
    counted = (df.select((F.col(value) if isinstance(value, str) else value).alias(value_name))
                 .groupBy(value_name).agg(F.count(F.lit(1)).alias(count_name)))
    numbered = number_rows(counted, [F.col(count_name).desc(), F.col(value_name).asc_nulls_last()],
                           position_col)
    return numbered.select(F.col(position_col).cast("int").alias(position_col), value_name, count_name)


def change_from_previous(df: DataFrame, order_col: str, value: str, col: str) -> DataFrame:
    """Value minus the value of the nearest earlier ``order_col`` present.

    Intended for aggregated series (one row per period), which are small
    enough that one ordered window over them is fine.
    """
    w = Window.orderBy(order_col)
    return df.withColumn(col, F.col(value) - F.lag(value).over(w))
