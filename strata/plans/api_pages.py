"""Result pages fetched from a movie-database API: what arrived, and what is still missing.

Each recorded response is one attempt at a request ``(run_id, endpoint, page)``.
Failed requests are asked again, so a request may have several attempts; good
ones may differ, and the one asked last counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import local_date_parts
from strata.session import run_path
from strata.sources.files import write_chunked_json, write_report
from strata.sources.tables import read_table

REQUEST = ["run_id", "endpoint", "page"]
LOCAL_ZONE = "-03:00"
RESULTS_PER_FILE = 100


# Closes the array around a parsed body; no body can hold it, as it is drawn anew for each run.
END = uuid.uuid4().hex
# A page number is an int.
LAST_PAGE = 2**31 - 1
PAGES_PER_LIST = 50_000


def parsed_body(body: Column) -> Column:
    """``body`` as the first element of a JSON array, followed by ``END`` alone if it is one complete value.

    The parser stops after the first complete value, so ``END`` is missing or comes later if anything follows that.
    """
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(f', "{END}"]')))


def attempts(responses: DataFrame) -> DataFrame:
    """Every response with ``good``, its number of results and the ``total_pages`` that it names.

    An attempt is good if its status is 200 and its body is a JSON object with a list of ``results``.
    """
    doc = F.col("__doc")
    total = F.try_variant_get(doc, "$[0].total_pages", "variant")
    number = F.try_variant_get(doc, "$[0].total_pages", "double")
    whole = F.schema_of_variant(total).rlike("^(BIGINT|DECIMAL|DOUBLE)") & (number == F.floor(number)) & (number <= LAST_PAGE)
    complete = F.try_variant_get(doc, "$[1]", "string") == END
    read = responses.withColumn("__doc", parsed_body(F.col("body"))).withColumn(
        "__results", F.try_variant_get(doc, "$[0].results", "array<variant>"))
    return read.withColumn(
        "good", F.coalesce((F.col("status") == 200) & complete & F.col("__results").isNotNull(), F.lit(False))
    ).withColumn("records", F.size("__results").cast("long")).withColumn(
        "total_pages", F.when(whole, number.cast("long"))).drop("__doc", "__results")


PAGE_COLUMNS = ["response_id", "landing_date", "records", "body"]


def fetched_pages(responses: DataFrame, columns: list[str] = PAGE_COLUMNS) -> DataFrame:
    """One row per request with its number of attempts and ``columns`` of its latest good response, if any."""
    landing = F.make_date(*local_date_parts(F.col("requested_at"), LOCAL_ZONE))
    latest = F.when(F.col("good"), F.struct("requested_at", "response_id"))
    found = attempts(responses).withColumn("landing_date", landing).groupBy(*REQUEST).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("response_id", "requested_at", "landing_date", "records", "body"), latest).alias("r"))
    return found.select(*REQUEST, "attempts", "r.*").select(*REQUEST, "attempts", *columns)


def fetch_gaps(responses: DataFrame) -> DataFrame:
    """Expected pages without a good response in their run.

    A run expects the pages up to the size that its latest good response names, and all that it asked for.
    Sizes that aren't whole numbers or exceed the largest page number are passed over.
    """
    tried = attempts(responses).select(*REQUEST, "status", "good", "total_pages",
                                       F.struct("requested_at", "response_id").alias("at"))
    asked = tried.groupBy(*REQUEST).agg(F.count(F.lit(1)).alias("attempts"), F.max("good").alias("good"),
                                        F.max_by("status", "at").alias("last_status"))
    sizes = tried.where("good and total_pages is not null").groupBy("run_id", "endpoint").agg(
        F.max_by("total_pages", "at").alias("size")).where("size > 0")
    # two steps, so that no list grows with the size
    first = F.explode(F.sequence(F.lit(1).cast("long"), "size", F.lit(PAGES_PER_LIST).cast("long"))).alias("first")
    expected = sizes.select("run_id", "endpoint", "size", first).select("run_id", "endpoint", F.explode(F.sequence(
        F.col("first").cast("int"), F.least("size", F.col("first") + (PAGES_PER_LIST - 1)).cast("int"))).alias("page"),
                            F.lit(0).cast("long").alias("attempts"), F.lit(False).alias("good"),
                            F.lit(None).cast("int").alias("last_status"))
    return asked.unionByName(expected).groupBy(*REQUEST).agg(
        F.sum("attempts").alias("attempts"), F.max("good").alias("good"), F.max("last_status").alias("last_status")
    ).where(~F.col("good")).drop("good")


def land_results(pages: DataFrame, path: str) -> DataFrame:
    """Write the results of fetched pages as JSON by endpoint and landing date; count records and files."""
    folders = ["endpoint", "landing_date"]
    results = pages.where("response_id is not null").select(
        *REQUEST, "landing_date", "response_id", F.posexplode(
            F.try_variant_get(parsed_body(F.col("body")), "$[0].results", "array<variant>")).alias("position", "result"))
    write_chunked_json(results.repartitionByRange(*folders, "response_id", "position"), path, RESULTS_PER_FILE, folders)
    landed = pages.sparkSession.read.schema("response_id long, endpoint string, landing_date date").json(path)
    return landed.select(*folders, F.input_file_name().alias("file")).groupBy(*folders).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("file").alias("files"))


def api_page_fetch_job(spark: SparkSession, root: str) -> DataFrame:
    """Fetched pages of all runs; lands their results, a report of them and the failed attempts."""
    responses = read_table(spark, root, "api_responses")
    run = run_path(spark, "api")
    write_report(attempts(responses).where("not good").select(*responses.columns), f"{run}/quarantine")
    pages = write_report(fetched_pages(responses), f"{run}/pages")
    write_report(land_results(pages, f"{run}/raw"), f"{run}/landed")
    return pages


def api_fetch_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Pages that each run should fetch again."""
    return fetch_gaps(read_table(spark, root, "api_responses"))
