"""Incremental daily-sales reports on Structured Streaming.

Landed sales files arrive in a folder as Parquet rows shaped like the raw
file-row table, one landing per file.  Each micro-batch:

1. stores its rows in the job's line store, partitioned by epoch and by a
   hash bucket of the file name (overwrite per epoch, so a replayed batch
   writes the same files again instead of adding copies);
2. recomputes the report of every file it touched from all of that file's
   stored lines (bucket pruning keeps the read to the touched buckets), so a
   file landed twice still yields one report equal to the batch report;
3. writes those reports under its epoch and archives the touched files.

The checkpoint records which landed files were processed, so a stop and
restart resumes without loss or duplicates.  The current report table keeps,
per file, the report from the latest epoch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.plans.sales_files import daily_sales_report, write_archive

BUCKETS = 64


def _bucket(c: str = "file_name") -> F.Column:
    return F.pmod(F.xxhash64(F.col(c)), F.lit(BUCKETS)).cast("int")


def start_incremental_reports(spark: SparkSession, landing: str, schema: StructType, store: str,
                              checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream over ``landing``; outputs go under ``store``."""
    lines_path, reports_path, archive_path = f"{store}/lines", f"{store}/reports", f"{store}/archive"

    def process(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select("file_name", "line_no", "line", "landed_at").withColumn("file_bucket", _bucket())
        (rows.write.mode("overwrite").partitionBy("file_bucket")
             .parquet(f"{lines_path}/epoch={epoch_id}"))
        touched = rows.select("file_name", "file_bucket").distinct()
        stored = batch.sparkSession.read.parquet(lines_path)
        # at most BUCKETS small integers, used to prune the line store's partitions
        buckets = [r[0] for r in touched.select("file_bucket").distinct().collect()]
        history = (stored.where(F.col("file_bucket").isin(buckets))
                   .join(touched, ["file_name", "file_bucket"], "left_semi")
                   .select("file_name", "line_no", "line", "landed_at"))
        reports = daily_sales_report(history).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
        reports.write.mode("overwrite").parquet(f"{reports_path}/epoch={epoch_id}")
        write_archive(history, archive_path)

    writer = (spark.readStream.schema(schema).parquet(landing)
              .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_reports(spark: SparkSession, store: str) -> DataFrame:
    """One row per file: its report from the latest epoch that touched it."""
    cols = ["report_time", "first_sale_date", "last_sale_date", "product_runs",
            "distinct_products", "sales_lines"]
    all_reports = spark.read.parquet(f"{store}/reports")
    latest = all_reports.groupBy("file_name").agg(F.max_by(F.struct(*cols), "epoch").alias("r"))
    return latest.select("file_name", *[F.col(f"r.{c}").alias(c) for c in cols])
