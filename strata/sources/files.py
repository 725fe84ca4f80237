"""Readers and writers for delimited text, JSON, Parquet zones and archives.

Writers are idempotent: they overwrite their target (or, for partitioned
outputs, only the partitions they write), so a rerun after a failure or a
replayed stream batch leaves one copy, never two.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BOM = "﻿"


# ---- readers ----------------------------------------------------------------

def read_delimited(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   header: bool = True, multiline: bool = False) -> DataFrame:
    """CSV with an explicit schema: quoted separators, doubled quotes, CR line ends.

    With ``multiline``, quoted values may hold line breaks of any kind; lines then
    end with a line feed, and each file is read by one task.
    """
    reader = spark.read.option("multiLine", True).option("lineSep", "\n") if multiline else spark.read
    return (reader.schema(schema)
            .option("header", header).option("sep", sep)
            .option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def read_headerless(spark: SparkSession, path: str, names: Sequence[str],
                    sep: str = ",") -> DataFrame:
    """CSV without a header; types inferred, then the columns named."""
    df = spark.read.option("inferSchema", True).option("sep", sep).csv(path)
    return df.toDF(*names)


def read_lines(spark: SparkSession, path: str, dtype: str = "string", line_sep: str | None = None) -> DataFrame:
    """One value per text line, cast leniently (unreadable values become NULL).

    Lines end with a line feed, a carriage return or both, unless ``line_sep`` names their end.
    """
    df = spark.read.text(path, lineSep=line_sep)
    return df.select(F.expr(f"try_cast(value as {dtype})").alias("value"))


def read_json(spark: SparkSession, path: str, schema: StructType | str,
              multiline: bool = True) -> DataFrame:
    """JSON with an explicit schema; one document per file by default."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder is at ``path``, in whatever store that names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


# ---- writers ----------------------------------------------------------------

def write_report(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the table as written.

    Returning the written copy cuts the lineage: later actions read the
    report instead of recomputing it.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_delimited(df: DataFrame, path: str, sep: str = ",", bom: bool = False,
                    order: Sequence[Column | str] | None = None,
                    single_file: bool = False) -> None:
    """CSV export with a header; values kept as they are (no trimming).

    Separators and quotes inside values are quoted with doubled quotes.  A
    UTF-8 byte-order mark, when asked for, is carried as the first character
    of the header.  ``single_file`` is for small, bounded exports only.
    """
    out = df
    if bom:
        first = out.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    if order:
        out = out.orderBy(*order)
    if single_file:
        out = out.coalesce(1)
    (out.write.mode("overwrite")
        .option("header", True).option("sep", sep)
        .option("quote", '"').option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path))


def write_lines(df: DataFrame, path: str, line: Column | str,
                order: Sequence[Column | str], single_file: bool = True,
                compression: str | None = None) -> None:
    """One text line per row.

    With ``single_file`` the rows are globally sorted by ``order`` into one
    file (for bounded reports).  Otherwise each output file is sorted by
    ``order`` on its own and files follow the input's partitions, which for
    range-generated or range-partitioned input is already the global order;
    no extra shuffle is spent.
    """
    line_col = F.col(line) if isinstance(line, str) else line
    if single_file:
        out = df.orderBy(*order).select(F.coalesce(line_col, F.lit("")).alias("value")).coalesce(1)
    else:
        out = df.sortWithinPartitions(*order).select(F.coalesce(line_col, F.lit("")).alias("value"))
    writer = out.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_partitioned_json(df: DataFrame, path: str, by: Sequence[str]) -> None:
    """Overwrite ``path`` with JSON partitioned by ``by`` (NULLs in the default partition)."""
    df.write.mode("overwrite").partitionBy(*by).json(path)


def write_chunked_json(df: DataFrame, path: str, max_records: int = 100,
                       partition_by: Sequence[str] = ()) -> None:
    """JSON with at most ``max_records`` records per file."""
    writer = (df.write.mode("overwrite").option("maxRecordsPerFile", max_records)
              .option("partitionOverwriteMode", "dynamic"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def write_value_folders(df: DataFrame, path: str, by: Sequence[str], max_records: int = 100) -> DataFrame:
    """Chunked JSON in nested folders that bear the bare values of ``by``, with each folder's ``files``.

    Spark names partition folders ``column=value``, so all are written at once
    beside their places and then renamed.  A folder that exists already is an
    error: nothing is replaced.  ``by`` should have few values, such as days.
    """
    spark = df.sparkSession
    staged = f"{path}/_staged-{uuid.uuid4().hex}"
    write_chunked_json(df, staged, max_records, by)
    names = spark.read.schema(df.select(*by).schema).json(staged).select(*by, F.input_file_name().alias("file"))
    found = names.groupBy(*by, F.regexp_extract("file", "^(.*)/[^/]+$", 1).alias("folder")).agg(
        F.count_distinct("file").alias("files")).collect()
    jvm = spark.sparkContext._jvm
    for row in found:
        source = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row["folder"]))
        values = [part.split("=", 1)[1] for part in source.toString().split("/")[-len(by):]]
        target = jvm.org.apache.hadoop.fs.Path("/".join([path, *values]))
        files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(target):
            raise FileExistsError(target.toString())
        files.mkdirs(target.getParent())
        if not files.rename(source, target):
            raise OSError(f"could not rename {source.toString()} to {target.toString()}")
    schema = StructType([*df.select(*by).schema.fields, StructField("files", LongType())])
    return spark.createDataFrame([tuple(row[c] for c in (*by, "files")) for row in found], schema)


def write_zone(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Parquet zone write; with partitions, only the partitions present are replaced."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def register_dataset(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                     partitioned: bool = False) -> DataFrame:
    """Expose a written dataset as a SQL table, discovering its partitions."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source=fmt)
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def publish_view(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Point the SQL name ``name`` to the Parquet dataset at ``path`` in one statement.

    Readers find the dataset published before or the new one, each whole, and never none.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return spark.table(name)


def land_raw(df: DataFrame, root: str, origin: str, fmt: str, dataset: str, run_date: str) -> str:
    """Land ``df`` unfiltered under ``raw/<origin>/<fmt>/<dataset>/yyyy/MM/dd``.

    ``run_date`` is the run's local date (``yyyy-MM-dd``), taken by the caller
    from its wall clock so a late-evening run is filed under its own day.
    CSV values are quoted, so that :func:`read_delimited` with ``multiline`` reads
    back every text as it was.  Returns the folder written.
    """
    yyyy, mm, dd = run_date.split("-")
    path = f"{root.rstrip('/')}/raw/{origin}/{fmt}/{dataset}/{yyyy}/{mm}/{dd}"
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = (writer.option("header", True).option("quote", '"').option("escape", '"').option("quoteAll", True)
                  .option("lineSep", "\n").option("emptyValue", "")
                  .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    writer.format(fmt).save(path)
    return path


def archive_snapshot(df: DataFrame, root: str, run_date: str) -> str:
    """A dated, gzip-compressed CSV copy of a day's input, replaced on rerun."""
    path = f"{root.rstrip('/')}/{run_date.replace('-', '')}"
    (df.write.mode("overwrite").option("header", True).option("compression", "gzip")
       .option("quote", '"').option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path
