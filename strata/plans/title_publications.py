"""Publications of the trusted titles: one for each day with fetched pages, and a log of what each one changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans.titles import TITLE_KEY, in_studied_genres, titles_trusted
from strata.session import run_path
from strata.sources.files import publish_view, write_report
from strata.sources.tables import read_table

PUBLISHED = "published_titles"


def publication_log(pages: DataFrame) -> DataFrame:
    """Per day with fetched pages: titles in the table then, and those added, removed and refreshed that day.

    A later fetch always wins, so a title's state changes only on days on which it was fetched, and that day's best copy
    decides.  One pass over all copies therefore gives every publication, without building the tables in between.
    """
    day = F.to_date("fetched_at").alias("publish_date")
    copies = pages.select("media_type", "page_id", "fetched_at", day, F.posexplode(F.arrays_zip(
        F.col("results.id").alias("id"), F.col("results.genres").alias("genres"))).alias("position", "r"))
    studied = F.coalesce(in_studied_genres(F.col("media_type"), F.col("r.genres")), F.lit(False))
    states = copies.groupBy("media_type", F.col("r.id").alias("title_id"), "publish_date").agg(
        F.max_by(studied, F.struct("fetched_at", "page_id", "position")).alias("now"))
    before = F.lag("now", 1, False).over(Window.partitionBy(*TITLE_KEY).orderBy("publish_date"))
    changes = states.withColumn("before", before).groupBy("publish_date").agg(
        F.count_if(F.expr("now and not before")).alias("added"), F.count_if(F.expr("before and not now")).alias("removed"),
        F.count_if(F.expr("now and before")).alias("refreshed"))
    # a row for each day, so this window stays small
    days = pages.select(day).distinct().join(changes, "publish_date", "left").na.fill(0)
    so_far = Window.orderBy("publish_date").rowsBetween(Window.unboundedPreceding, 0)
    return days.select("publish_date", F.sum(F.col("added") - F.col("removed")).over(so_far).alias("titles"),
                       "added", "removed", "refreshed")


def titles_publication_log_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the newest trusted titles as ``published_titles`` and return the log of all publications."""
    pages = read_table(spark, root, "title_pages")
    path = run_path(spark, "lake", "published", "titles")
    write_report(titles_trusted(pages), f"{path}/titles")
    log = write_report(publication_log(pages), f"{path}/log")
    publish_view(spark, PUBLISHED, f"{path}/titles")
    return log


# Builds the table of every publication in full and compares each with the one before.
TITLES_PUBLICATION_LOG_SQL = """
WITH days AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS day FROM title_pages),
x AS (SELECT page_id, media_type, fetched_at, unnest(results) AS r, generate_subscripts(results, 1) AS pos FROM title_pages),
w AS (SELECT day, media_type, r.id AS id, arg_max(r.genres, (fetched_at, page_id, pos)) AS genres,
             MAX(fetched_at) AS fetched_at
      FROM days JOIN x ON CAST(fetched_at AS DATE) <= day GROUP BY day, media_type, r.id),
t AS (SELECT * FROM w WHERE list_has_any(genres, CASE WHEN media_type = 'movie' THEN ['Horror', 'Mystery', 'Thriller']
                                                      ELSE ['Mystery'] END)),
prior AS (SELECT day, lag(day) OVER (ORDER BY day) AS before FROM days),
olds AS (SELECT p.day, t.media_type, t.id FROM prior p JOIN t ON t.day = p.before),
both_days AS (SELECT coalesce(t.day, o.day) AS day, t.day IS NOT NULL AS is_new, o.day IS NOT NULL AS is_old, t.fetched_at
              FROM t FULL JOIN olds o ON t.day = o.day AND t.media_type = o.media_type AND t.id IS NOT DISTINCT FROM o.id)
SELECT d.day AS publish_date, COUNT(*) FILTER (is_new) AS titles, COUNT(*) FILTER (is_new AND NOT is_old) AS added,
       COUNT(*) FILTER (is_old AND NOT is_new) AS removed,
       COUNT(*) FILTER (is_new AND is_old AND CAST(fetched_at AS DATE) = d.day) AS refreshed
FROM days d LEFT JOIN both_days b ON b.day = d.day GROUP BY d.day
"""
