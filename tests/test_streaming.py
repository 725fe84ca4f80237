"""Streams over landed drops, stopped and restarted, equal the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from strata.plans import sales_files, titles
from strata.streaming.sales_reports import current_reports, start_incremental_reports
from strata.streaming.shop_sales import current_shop_sales, start_shop_sales
from strata.streaming.titles_merge import MERGE_COLUMNS, merged_titles, start_title_merge
from tests.conftest import assert_same


def _run_in_drops(spark, df, unit, folder, start, **options):
    landing, store, checkpoint = (os.path.join(folder, p) for p in ("landing", "store", "checkpoint"))
    bucket = F.pmod(F.xxhash64(unit), F.lit(2))
    for part in (0, 1):
        df.where(bucket == part).write.mode("append").parquet(landing)
        query = start(spark, landing, df.schema, store, checkpoint, **options)
        query.awaitTermination()
        query.stop()
    # a replay of the first drop lands again: it must not add rows
    df.where(bucket == 0).write.mode("append").parquet(landing)
    query = start(spark, landing, df.schema, store, checkpoint, **options)
    query.awaitTermination()
    query.stop()
    return store


def test_incremental_reports(spark, odd, scratch):
    rows = spark.read.parquet(os.path.join(odd, "sale_file_rows.parquet"))
    store = _run_in_drops(spark, rows, F.col("file_name"), os.path.join(scratch, "sales-stream"),
                          start_incremental_reports)
    assert_same(current_reports(spark, store), sales_files.daily_sales_report(rows).toPandas())


def test_title_merge(spark, odd, scratch):
    pages = spark.read.parquet(os.path.join(odd, "title_pages.parquet"))
    store = _run_in_drops(spark, pages, F.col("page_id"), os.path.join(scratch, "title-stream"),
                          start_title_merge, compact_every=2)
    want = titles.titles_trusted(pages).select(*MERGE_COLUMNS)
    assert_same(merged_titles(spark, store), want.toPandas())


def test_shop_sales_follow_the_earliest_text(spark, scratch):
    # lines made up for the test; line 1 of a file is sold anew by an earlier landing that arrives late
    landing, store, checkpoint = (os.path.join(scratch, "shop-stream", p) for p in ("landing", "store", "checkpoint"))
    schema = "file_name string, line_no int, line string, landed_at timestamp_ntz"
    day = [dt.datetime(2024, 5, d) for d in range(1, 5)]
    drops = [[("s1/a.csv", 0, "header", day[1]), ("s1/a.csv", 1, "1,Tea,2,1.50,01/05/2024", day[1]),
              ("s1/a.csv", 2, "2, TEA,1,1.50,01/05/2024", day[1]), ("s1/a.csv", 3, "broken", day[1])],
             [("s1/a.csv", 1, "1,Milk,9,9.00,01/05/2024", day[2]), ("s1/b.csv", 1, "3,Milk,1,0.10,01/05/2024", day[2])],
             [("s1/a.csv", 1, "1,Rice,1,4.00,02/05/2024", day[0]), ("c.csv", 1, "1,Rice,1,4.00,02/05/2024", day[3])]]
    for drop in drops:
        df = spark.createDataFrame(drop, schema)
        df.write.mode("append").parquet(landing)
        start_shop_sales(spark, landing, df.schema, store, checkpoint).awaitTermination()
    first, second = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    assert {tuple(r) for r in current_shop_sales(spark, store).collect()} == {
        ("s1", first, 2, 2, Decimal("1.60"), 2), ("s1", second, 1, 1, Decimal("4.00"), 1),
        ("c.csv", second, 1, 1, Decimal("4.00"), 1)}
