"""Reading the raw tables the jobs start from.

Every raw table is one Parquet dataset named after the table inside a folder
that the caller passes in.  Reads are lazy: Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Where raw table ``name`` lives under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The raw table ``name`` from ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Several raw tables from ``root``."""
    return [read_table(spark, root, n) for n in names]


def spread_if_narrow(df: DataFrame) -> DataFrame:
    """Spread the rows of a scan over all cores if it has fewer parts than those.

    Parsing a few large row groups would otherwise keep most cores idle.  Inputs
    with enough parts are left as they are, so they need no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
