"""Daily sales files: parse, quarantine, per-file reports, text report, archive.

Each landed CSV file arrives as rows of ``(file_name, line_no, line,
landed_at)``; line 0 is the header (spelled several ways, once with six names
over five fields), data lines follow in ``line_no`` order.  Lines are read
with a fixed five-field layout, never with the header.  A landing repeated
verbatim counts once.

Per-file statistics that depend on line order (first and last sale by
position, runs of equal products) are computed with bucketed windows over
``line_no`` plus a small per-bucket fix-up, so one very large file is spread
over many tasks instead of one.  Where landings of one file disagree, reports
use the text that landed first for each ``line_no``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.ranking import running_total
from strata.session import output_path, run_path
from strata.sources.files import write_lines, write_report
from strata.sources.tables import read_table

INT_RE = r"^[+-]?[0-9]+$"
PRICE_RE = r"^[+-]?[0-9]+(\.[0-9]+)?$"
DATE_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
RUN_BUCKET = 100_000


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Every distinct line of each file once, with its first landing."""
    return rows.groupBy("file_name", "line_no", "line").agg(F.min("landed_at").alias("landed_at"))


def reported_rows(rows: DataFrame) -> DataFrame:
    """One text per line number: the earliest landing's, then the smallest.

    A file that lands again later changes nothing.
    """
    first = rows.groupBy("file_name", "line_no").agg(F.min(F.struct("landed_at", "line")).alias("first"))
    return first.select("file_name", "line_no", "first.line", "first.landed_at")


def _fields(rows: DataFrame) -> DataFrame:
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    return rows.withColumn("__text", text).withColumn("__f", F.split(F.col("__text"), ",", -1))


def _valid(f: Column) -> Column:
    def at(i: int) -> Column:
        return F.get(f, i)
    return (
        (F.size(f) == 5)
        & at(0).rlike(INT_RE) & at(0).try_cast("bigint").isNotNull()
        & (F.trim(at(1)) != "")
        & at(2).rlike(INT_RE) & at(2).try_cast("int").isNotNull()
        & at(3).rlike(PRICE_RE) & at(3).try_cast("decimal(18,2)").isNotNull()
        & at(4).rlike(DATE_RE) & F.try_to_date(at(4), "dd/MM/yyyy").isNotNull())


def _classified(rows: DataFrame) -> DataFrame:
    data = _fields(distinct_rows(rows).where(F.col("line_no") >= 1))
    return data.withColumn("__ok", F.coalesce(_valid(F.col("__f")), F.lit(False)))


def sale_lines_parsed(rows: DataFrame) -> DataFrame:
    """Valid data lines parsed into typed sale lines, keeping file and position."""
    data = _classified(rows).where(F.col("__ok"))
    f = F.col("__f")
    return data.select(
        "file_name", "line_no",
        F.get(f, 0).cast("bigint").alias("sale_id"),
        F.get(f, 1).alias("product"),
        F.get(f, 2).cast("int").alias("quantity"),
        F.get(f, 3).cast("decimal(18,2)").alias("price"),
        F.try_to_date(F.get(f, 4), "dd/MM/yyyy").alias("sale_date"))


def sale_lines_rejected(rows: DataFrame) -> DataFrame:
    """Invalid data lines with a reason: blank, field_count or bad_value."""
    bad = _classified(rows).where(~F.col("__ok"))
    reason = (F.when(F.trim(F.col("__text")) == "", "blank")
               .when(F.size("__f") != 5, "field_count")
               .otherwise("bad_value"))
    return bad.select("file_name", "line_no", "line", reason.alias("reason"))


def count_runs(df: DataFrame, by: list[str], order: str, value: str, col: str = "runs",
               bucket: int = RUN_BUCKET) -> DataFrame:
    """Number of maximal runs of equal adjacent ``value`` per group, in ``order``.

    Rows are windowed per (group, order bucket) so no task holds a whole
    large group; the first row of each bucket is then compared with the last
    row of the previous non-empty bucket in a window over bucket summaries.
    No two rows of a group share an ``order`` value.
    """
    keyed = df.select(*by, order, value, F.floor(F.col(order) / bucket).alias("__b"))
    w = Window.partitionBy(*by, "__b").orderBy(order)
    marked = keyed.withColumn("__prev", F.lag(value).over(w)).withColumn("__rn", F.row_number().over(w))
    inner = (F.col("__rn") > 1) & ~F.col(value).eqNullSafe(F.col("__prev"))
    per_bucket = marked.groupBy(*by, "__b").agg(
        F.count_if(inner).alias("__inner"),
        F.min_by(value, order).alias("__first"),
        F.max_by(value, order).alias("__last"))
    wb = Window.partitionBy(*by).orderBy("__b")
    starts = (F.when(F.row_number().over(wb) == 1, 1)
               .when(~F.col("__first").eqNullSafe(F.lag("__last").over(wb)), 1)
               .otherwise(0))
    return (per_bucket.withColumn("__s", starts + F.col("__inner"))
            .groupBy(*by).agg(F.sum("__s").cast("bigint").alias(col)))


def daily_sales_report(rows: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """One row per file: run time, first/last sale by position, runs, distincts, lines.

    ``parsed`` holds the valid lines of :func:`reported_rows`, if they are written already.
    """
    files = rows.groupBy("file_name").agg(F.min("landed_at").alias("report_time"))
    if parsed is None:
        parsed = sale_lines_parsed(reported_rows(rows))
    # a file has one reported line for each number, so the number alone orders them
    stats = parsed.groupBy("file_name").agg(
        F.min_by("sale_date", "line_no").alias("first_sale_date"),
        F.max_by("sale_date", "line_no").alias("last_sale_date"),
        F.count_distinct("product").alias("distinct_products"),
        F.count(F.lit(1)).alias("sales_lines"))
    runs = count_runs(parsed, ["file_name"], "line_no", "product", "product_runs")
    out = files.join(stats, "file_name", "left").join(runs, "file_name", "left")
    return out.select(
        "file_name", "report_time", "first_sale_date", "last_sale_date",
        F.coalesce("product_runs", F.lit(0)).cast("bigint").alias("product_runs"),
        F.coalesce("distinct_products", F.lit(0)).cast("bigint").alias("distinct_products"),
        F.coalesce("sales_lines", F.lit(0)).cast("bigint").alias("sales_lines"))


def daily_report_lines(rows: DataFrame, head: int = 10, reports: DataFrame | None = None) -> DataFrame:
    """The consolidated text report, one row per output line with a global ``seq``.

    Per file: report time, first and last sale date, product runs, the header,
    the first ``head`` data lines as stored, and an empty line.  Files follow
    report time, then name.  ``seq`` is a file's offset (a distributed running
    total of per-file line counts) plus the line's position in its block.
    """
    if reports is None:
        reports = daily_sales_report(rows)
    distinct = reported_rows(rows).drop("landed_at")

    def fmt_date(c: Column) -> Column:
        return F.coalesce(F.date_format(c, "dd/MM/yyyy"), F.lit(""))

    summary = reports.select(
        "file_name",
        F.posexplode(F.array(F.date_format("report_time", "yyyy/MM/dd HH:mm"),
                             fmt_date(F.col("first_sale_date")), fmt_date(F.col("last_sale_date")),
                             F.col("product_runs").cast("string"))).alias("pos", "line"))
    header = distinct.where(F.col("line_no") == 0).select("file_name", F.lit(4).alias("pos"), "line")
    body_w = Window.partitionBy("file_name").orderBy("line_no")
    body = (distinct.where(F.col("line_no").between(1, head))
            .withColumn("__k", F.row_number().over(body_w))
            .where(F.col("__k") <= head)
            .select("file_name", (F.col("__k") + 4).alias("pos"), "line"))
    blocks = summary.unionByName(header).unionByName(body)
    # at most head + 5 lines a file; a file without a header leaves no gap
    blocks = blocks.withColumn("pos", F.row_number().over(Window.partitionBy("file_name").orderBy("pos")) - 1)
    sizes = blocks.groupBy("file_name").agg(F.count(F.lit(1)).alias("__n"))
    trailer = sizes.select("file_name", F.col("__n").alias("pos"), F.lit("").alias("line"))
    ordered = reports.select("file_name", "report_time").join(sizes, "file_name")
    ordered = ordered.withColumn("__n", F.col("__n") + 1)
    offsets = running_total(ordered, [F.col("report_time"), F.col("file_name")], "__n", "__offset")
    every = blocks.unionByName(trailer).join(offsets.select("file_name", "__offset"), "file_name")
    return every.select((F.col("__offset") + F.col("pos") + 1).cast("bigint").alias("seq"),
                        "file_name", "line")


def archive_listing(rows: DataFrame) -> DataFrame:
    """Per file: archive date and number of distinct lines, header included."""
    distinct = distinct_rows(rows)
    return distinct.groupBy("file_name").agg(
        F.to_date(F.min("landed_at")).alias("archive_date"),
        F.count_distinct("line_no", "line").alias("lines"))


def archive_layout(rows: DataFrame, listing: DataFrame) -> DataFrame:
    """The distinct lines of each file with their ``day``, laid out and sorted for the archive.

    Rows are range-partitioned by (file, line_no, line), so a very large file is
    spread over several tasks as consecutive parts.  Copies of a line share a
    range, so the same shuffle serves to remove them.
    """
    landed = listing.select("file_name", F.col("archive_date").alias("landed_at"))
    lines = rows.select("file_name", "line_no", "line").join(landed, "file_name")
    distinct = distinct_rows(lines.repartitionByRange("file_name", "line_no", "line"))
    return distinct.select(
        F.date_format("landed_at", "yyyyMMdd").alias("day"), F.col("file_name").alias("file"), "line_no", "line",
    ).sortWithinPartitions("day", "file", "line_no", "line")


def write_archive(rows: DataFrame, path: str, listing: DataFrame | None = None) -> None:
    """Gzip text copy of each file under ``day=yyyyMMdd/file=<name>``, lines in order.

    Reading a file's parts in name order gives its lines in order (concatenated
    gzip members are one valid stream).  Only the partitions of the files written
    are replaced, so a rerun rewrites the same copy and other days' archives stay
    untouched.  ``listing`` is the :func:`archive_listing` of ``rows``, if it is
    written already; its size then tells Spark how to join it.
    """
    if listing is None:
        listing = rows.groupBy("file_name").agg(F.to_date(F.min("landed_at")).alias("archive_date"))
    (archive_layout(rows, listing).select("day", "file", F.col("line").alias("value"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("compression", "gzip").partitionBy("day", "file").text(path))


# ---- jobs over a folder of raw tables --------------------------------------

def _rows(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sale_file_rows")


def sale_lines_parsed_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse with the fixed layout; quarantine the rest; return the parsed lines."""
    rows = _rows(spark, root)
    write_report(sale_lines_rejected(rows), run_path(spark, "sales_files", "quarantine"))
    return sale_lines_parsed(rows)


def sale_lines_rejected_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``sale_lines_rejected`` over the raw tables in ``root``."""
    return write_report(sale_lines_rejected(_rows(spark, root)),
                        run_path(spark, "sales_files", "quarantine"))


def daily_sales_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Parse the reported lines once, then write one report per file from them."""
    rows = _rows(spark, root)
    # a file's neighbouring lines stay together, so its repeated products merge before they are shuffled
    reported = reported_rows(rows.repartitionByRange("file_name", "line_no"))
    parsed = write_report(sale_lines_parsed(reported).select("file_name", "line_no", "product", "sale_date"),
                          run_path(spark, "sales_files", "reported_lines"))
    return write_report(daily_sales_report(rows, parsed), run_path(spark, "sales_files", "reports"))


def daily_report_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the per-file reports once, then the numbered lines and the text file."""
    rows = _rows(spark, root)
    reports = write_report(daily_sales_report(rows), run_path(spark, "sales_files", "reports"))
    lines = write_report(daily_report_lines(rows, reports=reports),
                         run_path(spark, "sales_files", "report_lines"))
    write_lines(lines, output_path(spark, "sales_files", "report_txt"), "line", ["seq"],
                single_file=True)
    return lines


def sale_files_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``sale_files_archive`` over the raw tables in ``root``."""
    rows = _rows(spark, root)
    listing = write_report(archive_listing(rows), run_path(spark, "sales_files", "archive_listing"))
    write_archive(rows, output_path(spark, "sales_files", "archive"), listing)
    return listing


DISTINCT_LINES_CTE = "d AS (SELECT DISTINCT file_name, line_no, line FROM sale_file_rows WHERE line_no >= 1)"
REPORTED_LINES_CTE = """d AS (SELECT file_name, line_no, arg_min(line, (landed_at, line)) AS line FROM sale_file_rows
      WHERE line_no >= 1 GROUP BY file_name, line_no)"""
SALE_LINES_CTE = r"""
f AS (SELECT *, regexp_replace(line, '\r$', '') AS t, string_split(regexp_replace(line, '\r$', ''), ',') AS p FROM d),
c AS (SELECT *, len(p) = 5
        AND regexp_matches(p[1], '^[+-]?[0-9]+$') AND TRY_CAST(p[1] AS BIGINT) IS NOT NULL
        AND trim(p[2]) <> ''
        AND regexp_matches(p[3], '^[+-]?[0-9]+$') AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL
        AND regexp_matches(p[4], '^[+-]?[0-9]+(\.[0-9]+)?$')
        AND regexp_matches(p[5], '^[0-9]{2}/[0-9]{2}/[0-9]{4}$')
        AND try_strptime(p[5], '%d/%m/%Y') IS NOT NULL AS ok FROM f)
"""

SALE_LINES_PARSED_SQL = f"""WITH {DISTINCT_LINES_CTE}, {SALE_LINES_CTE}
SELECT file_name, line_no, CAST(p[1] AS BIGINT) AS sale_id, p[2] AS product, CAST(p[3] AS INTEGER) AS quantity,
       CAST(p[4] AS DECIMAL(18,2)) AS price, CAST(strptime(p[5], '%d/%m/%Y') AS DATE) AS sale_date
FROM c WHERE ok
"""

SALE_LINES_REJECTED_SQL = f"""WITH {DISTINCT_LINES_CTE}, {SALE_LINES_CTE}
SELECT file_name, line_no, line,
       CASE WHEN trim(t) = '' THEN 'blank' WHEN len(p) <> 5 THEN 'field_count' ELSE 'bad_value' END AS reason
FROM c WHERE NOT ok
"""

DAILY_SALES_REPORT_SQL = f"""WITH {REPORTED_LINES_CTE}, {SALE_LINES_CTE},
v AS (SELECT file_name, line_no, p[2] AS product, CAST(strptime(p[5], '%d/%m/%Y') AS DATE) AS sale_date
      FROM c WHERE ok),
r AS (SELECT *, CASE WHEN product IS NOT DISTINCT FROM
                     lag(product) OVER (PARTITION BY file_name ORDER BY line_no, product) THEN 0 ELSE 1 END AS s FROM v),
s AS (SELECT file_name, arg_min(sale_date, (line_no, product)) AS first_sale_date,
             arg_max(sale_date, (line_no, product)) AS last_sale_date,
             SUM(s) AS product_runs, COUNT(DISTINCT product) AS distinct_products, COUNT(*) AS sales_lines
      FROM r GROUP BY file_name),
fl AS (SELECT file_name, MIN(landed_at) AS report_time FROM sale_file_rows GROUP BY file_name)
SELECT fl.file_name, fl.report_time, s.first_sale_date, s.last_sale_date,
       CAST(COALESCE(s.product_runs, 0) AS BIGINT) AS product_runs,
       CAST(COALESCE(s.distinct_products, 0) AS BIGINT) AS distinct_products,
       CAST(COALESCE(s.sales_lines, 0) AS BIGINT) AS sales_lines
FROM fl LEFT JOIN s ON fl.file_name = s.file_name
"""

SALE_FILES_ARCHIVE_SQL = """
SELECT file_name, CAST(MIN(landed_at) AS DATE) AS archive_date, COUNT(DISTINCT (line_no, line)) AS lines
FROM sale_file_rows GROUP BY file_name
"""
