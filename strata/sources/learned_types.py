"""Headerless CSV files whose column types are learned once, stored beside them, and held against later files.

Files lie in folders ``<period>=<value>``.  The earliest period teaches the types; a type is ``integer``, ``decimal``
or ``text``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.files import path_exists, read_delimited

# What the values of a type look like.
FORMS = {"integer": r"^-?[0-9]+\z", "decimal": r"^-?[0-9]+(\.[0-9]+)?\z"}
TYPES_FOLDER = "_column_types"  # Spark passes over folders with this mark when it reads the files
STORED = "position int, column_name string, stored_type string"


def read_texts(spark: SparkSession, path: str, names: Sequence[str], period: str) -> DataFrame:
    """All records with every field as text; fields that a record lacks at its end are NULL."""
    columns = ", ".join(f"`{c}` string" for c in [*names, period])
    return read_delimited(spark, path, columns, header=False)


def _filled(name: str) -> Column:
    return F.coalesce(F.col(name) != "", F.lit(False))


def learn_types(records: DataFrame, names: Sequence[str]) -> DataFrame:
    """The narrowest type of each column that fits all its values; ``text`` for columns without any."""
    def column_type(name: str) -> Column:
        fits = [F.when(F.bool_and(F.when(_filled(name), F.col(name).rlike(form))), kind) for kind, form in FORMS.items()]
        return F.coalesce(*fits, F.lit("text"))

    found = records.agg(F.array(*[
        F.struct(F.lit(i).alias("position"), F.lit(name).alias("column_name"), column_type(name).alias("stored_type"))
        for i, name in enumerate(names, 1)]).alias("types"))
    return found.select(F.inline("types"))


def stored_types(spark: SparkSession, path: str, names: Sequence[str], period: str) -> DataFrame:
    """The types stored beside the files; learned from the earliest period if there are none yet.

    All types go to one file, which appears whole or not at all.
    """
    folder = f"{path}/{TYPES_FOLDER}"
    if not (path_exists(spark, folder) and spark.read.schema(STORED).parquet(folder).take(1)):
        records = read_texts(spark, path, names, period)
        earliest = records.agg(F.min(period)).first()[0]
        learn_types(records.where(F.col(period) == earliest), names).coalesce(1).write.mode("append").parquet(folder)
    return spark.read.schema(STORED).parquet(folder).distinct()


def column_drift(spark: SparkSession, path: str, names: Sequence[str], period: str) -> DataFrame:
    """Per period and column with any: values that don't fit the stored type, and empty or absent values."""
    types = {r["position"]: r["stored_type"] for r in stored_types(spark, path, names, period).collect()}

    def found(position: int, name: str) -> Column:
        kind = types[position]
        misfit = _filled(name) & ~F.col(name).rlike(FORMS[kind]) if kind in FORMS else F.lit(False)
        return F.struct(F.lit(position).alias("position"), F.lit(name).alias("column_name"),
                        F.lit(kind).alias("stored_type"), F.count_if(misfit).alias("misfits"),
                        F.count_if(~_filled(name)).alias("empties"))

    per_period = read_texts(spark, path, names, period).groupBy(period).agg(
        F.array(*[found(i, name) for i, name in enumerate(names, 1)]).alias("columns"))
    return per_period.select(period, F.inline("columns")).where("misfits > 0 or empties > 0")
