"""Data-quality checks: duplicate keys, NULLs and orphan references.

Each check is one aggregation per table (NULL counts for every column are
computed in a single pass), so the cost is a scan plus a key shuffle per table,
never a pairwise comparison.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "table_name string, check_name string, column_name string, violations bigint"


@dataclass(frozen=True)
class KeySpec:
    """A table, its key column and an optional (parent table, column) reference."""

    table: str
    key: str
    parent: tuple[str, str] | None = None


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """One row per column of ``df`` with its NULL count (zeros included)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return counts.selectExpr(
        f"stack({len(df.columns)}, {stacked}) as (column_name, violations)"
    ).select(F.lit(table).alias("table_name"), F.lit("null").alias("check_name"),
             "column_name", F.col("violations").cast("bigint"))


def duplicate_key_rows(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose key value occurs on more than one row (all such rows counted)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return per_key.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("duplicate_key").alias("check_name"),
        F.lit(key).alias("column_name"), "violations")


def orphan_rows(child: DataFrame, parent: DataFrame, table: str, column: str,
                parent_column: str) -> DataFrame:
    """Rows of ``child`` whose reference has no row in ``parent`` (NULLs excluded)."""
    keys = parent.select(F.col(parent_column).alias(column)).distinct()
    orphans = child.select(column).where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit("orphan").alias("check_name"),
        F.lit(column).alias("column_name"), "violations")


def constraint_violations(tables: dict[str, DataFrame], specs: list[KeySpec]) -> DataFrame:
    """Union of all checks, keeping only those with at least one violation."""
    parts: list[DataFrame] = []
    for spec in specs:
        df = tables[spec.table]
        parts.append(duplicate_key_rows(df, spec.table, spec.key))
        parts.append(null_counts(df, spec.table))
        if spec.parent is not None:
            parent_table, parent_col = spec.parent
            parts.append(orphan_rows(df, tables[parent_table], spec.table, parent_col, parent_col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0)


def _fingerprint(df: DataFrame) -> tuple[int, int]:
    """Number of rows and the sum of their hashes."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def check_agree(one: DataFrame, other: DataFrame) -> None:
    """Raise unless two results hold the same rows, in any order (count and checksum)."""
    a, b = _fingerprint(one), _fingerprint(other)
    if a != b:
        raise AssertionError(f"two ways to the same answer differ: {a} != {b}")
