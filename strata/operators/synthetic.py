"""Reproducible random draws as pure column expressions.

Every draw is a hash of (row key, seed, column name), so a row gets the same
values however the table is partitioned, re-run or recomputed after an
executor loss, and different columns draw independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UNIT = 1 << 30


def _key(key: Column | str) -> Column:
    return F.col(key) if isinstance(key, str) else key


def uniform_int(key: Column | str, seed: int, name: str, lo: int, hi: int) -> Column:
    """Integer uniform in ``[lo, hi)``."""
    return (F.lit(lo) + F.pmod(F.xxhash64(_key(key), F.lit(seed), F.lit(name)), F.lit(hi - lo))).cast("int")


def uniform_unit(key: Column | str, seed: int, name: str) -> Column:
    """Double uniform in ``[0, 1)`` on a grid of 2**-30."""
    return F.pmod(F.xxhash64(_key(key), F.lit(seed), F.lit(name)), F.lit(_UNIT)) / F.lit(float(_UNIT))


def random_choice(key: Column | str, seed: int, name: str, values: Sequence[str]) -> Column:
    """One of ``values``, each equally likely."""
    index = uniform_int(key, seed, name, 0, len(values))
    return F.element_at(F.array(*[F.lit(v) for v in values]), index + 1)


def weighted_label(key: Column | str, seed: int, name: str,
                   weights: Sequence[tuple[str, float]], default: str) -> Column:
    """A label drawn with the given probabilities; the remainder goes to ``default``."""
    u = uniform_unit(key, seed, name)
    expr = None
    cumulative = 0.0
    for label, weight in weights:
        cumulative += weight
        cond = u < F.lit(cumulative)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def draw_from_pool(spark: SparkSession, n: int, pool: DataFrame, pool_index: str, value: str,
                   seed: int, id_col: str = "person_id", name: str = "pool") -> DataFrame:
    """``n`` rows with ids 0..n-1, each with a uniform draw (with replacement) from ``pool``.

    ``pool`` holds ``pool_index`` numbered 0..size-1.  The pool is small and
    bounded by construction, so it is broadcast and the draw is a map-side
    join; the row table itself is generated in parallel by ``range``.
    """
    size = pool.agg(F.count(F.lit(1))).scalar()
    rows = spark.range(n).withColumnRenamed("id", id_col)
    rows = rows.withColumn("__i", F.pmod(F.xxhash64(F.col(id_col), F.lit(seed), F.lit(name)), size))
    picked = rows.join(F.broadcast(pool.select(F.col(pool_index).alias("__i"), value)), "__i")
    return picked.drop("__i")
