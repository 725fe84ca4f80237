"""One title base out of two sources: fetched result pages, and recorded answers of the API.

A title is known by its media type and id.  Whichever source saw it last gives all of its columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.api_pages import fetched_pages, parsed_body
from strata.plans.titles import TITLE_KEY
from strata.session import run_path
from strata.sources.files import write_report
from strata.sources.tables import read_table

MEDIA_TYPES = {"/discover/movie": "movie", "/discover/tv": "tv"}
UTC_AHEAD = "interval 3 hours"  # recorded times are UTC, those of pages are local
FIELDS = {"id": "bigint", "title": "string", "name": "string", "release_date": "string", "first_air_date": "string",
          "overview": "string", "vote_count": "bigint", "vote_average": "double"}


def _copies(rows: DataFrame, source: str, seen_at: Column, order: list[str]) -> DataFrame:
    """Copies of titles from ``rows`` with their ``FIELDS``, and the key by which the newest is chosen."""
    film = F.col("media_type") == "movie"
    released = F.when(film, F.col("release_date")).otherwise(F.col("first_air_date"))
    copy = F.struct(F.when(film, F.col("title")).otherwise(F.col("name")).alias("title"),
                    F.try_to_date(released, "yyyy-MM-dd").alias("release_date"),
                    "overview", "vote_count", "vote_average", seen_at.alias("seen_at"))
    from_pages = F.lit(source == "pages")
    newest = F.struct(seen_at.alias("seen_at"), from_pages.alias("from_pages"),
                      *[F.col(c).cast("long").alias(f"tie{i}") for i, c in enumerate(order)])
    return rows.where("id is not null").select("media_type", F.col("id").alias("title_id"), copy.alias("copy"),
                                               newest.alias("newest"), from_pages.alias("from_pages"))


def page_copies(pages: DataFrame) -> DataFrame:
    """Every result of the fetched pages."""
    rows = pages.select("media_type", "page_id", "fetched_at", F.posexplode(
        F.arrays_zip(*[F.col(f"results.{f}").alias(f) for f in FIELDS])).alias("position", "r"))
    return _copies(rows.select("media_type", "page_id", "fetched_at", "position", "r.*"), "pages",
                   F.col("fetched_at"), ["page_id", "position"])


def api_copies(responses: DataFrame) -> DataFrame:
    """Every result in the latest good answer to each request for films or series."""
    kind = F.create_map(*[F.lit(x) for pair in MEDIA_TYPES.items() for x in pair])[F.col("endpoint")]
    asked = responses.where(F.col("endpoint").isin(*MEDIA_TYPES))
    bodies = fetched_pages(asked, ["response_id", "requested_at", "body"]).where("response_id is not null")
    results = bodies.select(kind.alias("media_type"), "response_id", "requested_at", F.posexplode(
        F.try_variant_get(parsed_body(F.col("body")), "$[0].results", "array<variant>")).alias("position", "r"))
    rows = results.select("media_type", "response_id", "requested_at", "position",
                          *[F.try_variant_get("r", f"$.{f}", t).alias(f) for f, t in FIELDS.items()])
    return _copies(rows, "api", F.col("requested_at") - F.expr(UTC_AHEAD), ["response_id", "position"])


def merged_sources(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per title in either source, with the columns of its newest copy; pages win ties.

    Both sources meet in a single aggregate, which reduces copies before the shuffle.
    """
    titles = page_copies(pages).unionByName(api_copies(responses)).groupBy(*TITLE_KEY).agg(
        F.max("from_pages").alias("in_pages"), F.max(~F.col("from_pages")).alias("in_api"),
        F.max_by("copy", "newest").alias("copy"))
    return titles.select(*TITLE_KEY, "in_pages", "in_api", "copy.*")


def titles_sources_merged_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the merged titles to the trusted zone."""
    merged = merged_sources(read_table(spark, root, "title_pages"), read_table(spark, root, "api_responses"))
    return write_report(merged, run_path(spark, "lake", "trusted", "merged_titles"))
