"""Sales of each shop and date, kept current while its daily files land.

A batch reads its own lines, and of the stored ones only those of files that landed before.  Of several texts for one
line of a file, the one that landed first counts.  So a batch stores:

* under ``lines``, the lines that now count, each with the text it replaces, if any;
* under ``files``, the names of the files that it touched;
* under ``sales``, what that adds to, or takes from, each shop, date and product.

The sums over all batches are the current sales; sums merge, whatever order files come in.  Everything is written under
the batch's number, so a batch that runs again after a stop replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.plans.sales_files import REPORTED_LINES_CTE, SALE_LINES_CTE, reported_rows, sale_lines_parsed

LINE = ["file_name", "line_no"]
LINES = "file_name string, line_no int, line string, landed_at timestamp_ntz, replaced string, epoch long"


def _earlier_lines(spark: SparkSession, store: str, batch: DataFrame, epoch: int) -> DataFrame:
    """The text that counted before ``epoch`` for each line of the files in ``batch``."""
    before = F.col("epoch") < epoch
    known = spark.read.schema("file_name string, epoch long").parquet(f"{store}/files").where(before)
    landed = known.join(batch.select("file_name").distinct(), "file_name", "left_semi")
    # the few epochs of these files prune the folders that are read
    stored = spark.read.schema(LINES).parquet(f"{store}/lines").where(before).join(landed, ["epoch", "file_name"])
    return stored.groupBy(*LINE).agg(F.min(F.struct("landed_at", "line")).alias("old"))


def _sales(lines: DataFrame, sign: int) -> DataFrame:
    """What valid lines add to (or, with a ``sign`` of -1, take from) the sales."""
    # the folder that a file lies in names its shop
    shop = F.substring_index("file_name", "/", 1)
    return sale_lines_parsed(lines).select(
        shop.alias("shop"), "sale_date", F.lower(F.trim("product")).alias("product"), F.lit(sign).alias("lines"),
        (F.col("quantity") * sign).cast("long").alias("units"),
        (F.col("price") * F.col("quantity") * sign).alias("revenue"))


def start_shop_sales(spark: SparkSession, landing: str, schema: StructType, store: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``landing``, which holds rows like those of the raw file-row table; results go to ``store``."""
    def process(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        lines = reported_rows(batch)
        if epoch:
            lines = lines.join(_earlier_lines(session, store, batch, epoch), LINE, "left")
        else:
            lines = lines.withColumn("old", F.lit(None).cast("struct<landed_at: timestamp_ntz, line: string>"))
        wins = F.col("old").isNull() | (F.struct("landed_at", "line") < F.col("old"))
        path = f"{store}/lines/epoch={epoch}"
        lines.where(wins).select(*LINE, "line", "landed_at", F.col("old.line").alias("replaced")).write.mode(
            "overwrite").parquet(path)
        batch.select("file_name").distinct().write.mode("overwrite").parquet(f"{store}/files/epoch={epoch}")
        counted = session.read.parquet(path)
        replaced = counted.where("replaced is not null").withColumn("line", F.col("replaced"))
        changes = _sales(counted, 1).unionByName(_sales(replaced, -1))
        _summed(changes).write.mode("overwrite").parquet(f"{store}/sales/epoch={epoch}")

    writer = (spark.readStream.schema(schema).parquet(landing)
              .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("shop", "sale_date", "product").agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def current_shop_sales(spark: SparkSession, store: str) -> DataFrame:
    """Lines, units, revenue and distinct products of each shop and sale date."""
    products = _summed(spark.read.parquet(f"{store}/sales")).where("lines > 0")
    return products.groupBy("shop", "sale_date").agg(
        F.sum("lines").alias("sales_lines"), F.sum("units").alias("units"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"), F.count(F.lit(1)).alias("products"))


SHOP_SALES_BY_DATE_SQL = f"""WITH {REPORTED_LINES_CTE}, {SALE_LINES_CTE}
SELECT string_split(file_name, '/')[1] AS shop, CAST(strptime(p[5], '%d/%m/%Y') AS DATE) AS sale_date,
       COUNT(*) AS sales_lines, CAST(SUM(CAST(p[3] AS INTEGER)) AS BIGINT) AS units,
       CAST(SUM(CAST(p[3] AS INTEGER) * CAST(p[4] AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS revenue,
       COUNT(DISTINCT lower(trim(p[2]))) AS products
FROM c WHERE ok GROUP BY ALL
"""
