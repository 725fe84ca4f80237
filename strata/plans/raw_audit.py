"""Audit of the raw zone: landed records read back by date and compared with the pages that they came from.

A landed line is a JSON object with ``page_id``, ``position`` (of the result in its page, from 0) and ``result``, filed
under ``media_type=<type>/landing_date=<yyyy-MM-dd>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.plans.api_pages import END, parsed_body
from strata.sources.files import write_report

FOLDERS = ["media_type", "landing_date"]


def landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every landed line with its folders, and ``readable`` if it is one complete JSON object."""
    lines = spark.read.schema("value string, media_type string, landing_date date").text(path, lineSep="\n")
    doc = F.col("doc")
    is_object = F.schema_of_variant(F.try_variant_get(doc, "$[0]", "variant")).startswith("OBJECT")
    complete = F.try_variant_get(doc, "$[1]", "string") == END
    return lines.withColumn("doc", parsed_body(F.col("value"))).withColumn(
        "readable", F.coalesce(is_object & complete, F.lit(False))).drop("doc")


def _digest(result: Column) -> Column:
    """Equal for equal records: fields come in declared order, absent and NULL ones are left out."""
    return F.sha2(F.to_json(F.struct(result.alias("result"))), 256)


def audit(pages: DataFrame, lines: DataFrame) -> DataFrame:
    """Per media type and landing date of ``pages``: records, and how many landed lines are at fault.

    ``missing`` counts results without a readable line, ``changed`` those with a line that differs in any value,
    ``repeated`` the readable lines beyond a result's first.  Lines are read with the fields that pages declare.
    Records meet their lines by a digest in one aggregate, so no record is shuffled whole.
    """
    result = pages.schema["results"].dataType.elementType
    declared = StructType().add("page_id", "long").add("position", "integer").add("result", result)
    none = F.lit(None).cast("string")
    fetched = pages.select("media_type", F.to_date("fetched_at").alias("landing_date"), "page_id",
                           F.posexplode_outer("results").alias("position", "r")).select(
        *FOLDERS, "page_id", "position", F.when(F.col("position").isNotNull(), _digest(F.col("r"))).alias("record"),
        none.alias("line"), F.lit(0).alias("broken"), F.lit(True).alias("fetched"))
    read = lines.withColumn("j", F.when(F.col("readable"), F.from_json("value", declared)))
    landed = read.select(
        *FOLDERS, "j.page_id", "j.position", none.alias("record"),
        F.when(F.col("readable"), _digest(F.col("j.result"))).alias("line"),
        (~F.col("readable")).cast("int").alias("broken"), F.lit(False).alias("fetched"))
    each = fetched.unionByName(landed).groupBy(*FOLDERS, "page_id", "position").agg(
        F.max("record").alias("record"), F.count("line").alias("lines"), F.min("line").alias("low"),
        F.max("line").alias("high"), F.sum("broken").alias("broken"), F.max("fetched").alias("fetched"))
    known = F.col("record").isNotNull()
    differs = (F.col("low") != F.col("record")) | (F.col("high") != F.col("record"))
    return each.groupBy(*FOLDERS).agg(
        F.count("record").alias("records"), F.sum("broken").alias("unreadable"),
        F.count_if(known & (F.col("lines") == 0)).alias("missing"), F.count_if(known & differs).alias("changed"),
        F.sum(F.when(known & (F.col("lines") > 1), F.col("lines") - 1).otherwise(0)).alias("repeated"),
        F.max("fetched").alias("fetched")).where("fetched").drop("fetched")


def audit_raw_zone(pages: DataFrame, path: str, report: str) -> DataFrame:
    """Audit the raw zone at ``path``; write the audit and the unreadable lines under ``report``."""
    lines = landed_lines(pages.sparkSession, path)
    write_report(lines.where("not readable").select(*FOLDERS, "value"), f"{report}/quarantine")
    return write_report(audit(pages, lines), f"{report}/audit")
