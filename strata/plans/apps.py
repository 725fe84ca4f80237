"""App-store crawl: cleaning to one row per app, then rankings and shares.

The crawl lists some apps several times with different counts, and a few
rows are shifted one column left.  ``apps_clean`` drops verbatim repeats,
coerces installs, price and reviews leniently (unreadable values become 0,
and are reported by ``apps_rejected_values``) and consolidates to one row per
app: numeric measures take their maximum, descriptive columns their first
non-null value in crawl order.  Every ranking below works on that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.aggregates import first_non_null, share_with_other
from strata.operators.cleaning import NumericRule, coerce_numeric, dedupe_ignoring, nan_to_null, rejected_values
from strata.operators.ranking import first_row, top_k
from strata.session import run_path
from strata.sources.files import write_report
from strata.sources.tables import read_table

# How the crawl's text columns are read as numbers.
APP_RULES = [
    NumericRule("installs", "bigint", strip="+,"),
    NumericRule("price", "decimal(18,2)", strip="$", sentinels={"Everyone": "0"}),
    NumericRule("reviews", "bigint"),
]

MEASURES = ["rating", "reviews", "installs", "price"]
CLEAN_COLUMNS = ["app", "category", "rating", "reviews", "size", "installs", "type", "price",
                 "content_rating", "genres", "last_updated", "current_ver", "android_ver"]


def apps_clean(listings: DataFrame) -> DataFrame:
    """One row per app: repeats dropped, numbers coerced, measures maxed, text first non-null."""
    # Hash-partitioning by app once satisfies both the de-duplication (whose
    # key contains app) and the per-app consolidation: one shuffle, not two.
    distinct = dedupe_ignoring(listings.repartition("app"), "row_no")
    coerced = coerce_numeric(distinct, APP_RULES).withColumn("rating", nan_to_null("rating"))
    attrs = [c for c in CLEAN_COLUMNS if c not in MEASURES and c != "app"]
    merged = coerced.groupBy("app").agg(
        *[F.max(m).alias(m) for m in MEASURES],
        *[first_non_null(c, "row_no").alias(c) for c in attrs])
    return merged.select(*CLEAN_COLUMNS)


def apps_rejected_values(listings: DataFrame) -> DataFrame:
    """Crawl rows whose installs, price or reviews were missing or unreadable."""
    distinct = dedupe_ignoring(listings, "row_no")
    return rejected_values(distinct, "row_no", APP_RULES)


def apps_top_installs(clean: DataFrame, k: int = 5) -> DataFrame:
    """Top apps by installs, then rating (NULL last), then reviews."""
    ranked = top_k(clean.select("app", "installs", "rating", "reviews"),
                   [F.col("installs").desc(), F.col("rating").desc_nulls_last(),
                    F.col("reviews").desc(), F.col("app")], k)
    return ranked.select(F.col("rank").cast("int"), "app", "installs", "rating", "reviews")


def apps_category_share(clean: DataFrame, min_pct: float = 2.0) -> DataFrame:
    """Percent of apps per category; categories under 2 percent merge into OTHERS."""
    counts = (clean.where(F.col("category").isNotNull())
              .groupBy("category").agg(F.count(F.lit(1)).alias("apps")))
    return share_with_other(counts, "category", "apps", min_pct)


def app_most_expensive(clean: DataFrame) -> DataFrame:
    """The app with the highest price; the smallest name wins a tie."""
    return first_row(clean.select("app", "price"), [F.col("price").desc(), F.col("app")])


def apps_mature_count(clean: DataFrame) -> DataFrame:
    """Number of apps rated exactly 'Mature 17+'."""
    return clean.agg(F.count_if(F.col("content_rating") == F.lit("Mature 17+")).alias("apps"))


def apps_top_reviews(clean: DataFrame, k: int = 10) -> DataFrame:
    """Top apps by number of reviews."""
    ranked = top_k(clean.select("app", "reviews"), [F.col("reviews").desc(), F.col("app")], k)
    return ranked.select(F.col("rank").cast("int"), "app", "reviews")


def apps_stalest(clean: DataFrame, k: int = 15) -> DataFrame:
    """Apps longest without an update, counted from the latest update in the data."""
    dated = clean.select("app", F.try_to_date(F.col("last_updated"), "MMMM d, yyyy").alias("last_update"))
    dated = dated.where(F.col("last_update").isNotNull())
    latest = dated.agg(F.max("last_update")).scalar()
    aged = dated.withColumn("days_since_update", F.datediff(latest, F.col("last_update")).cast("int"))
    ranked = top_k(aged, [F.col("days_since_update").desc(), F.col("app")], k)
    return ranked.select(F.col("rank").cast("int"), "app", "last_update", "days_since_update")


def game_most_expensive(clean: DataFrame) -> DataFrame:
    """The most expensive app in category GAME."""
    games = clean.where(F.col("category") == F.lit("GAME")).select("app", "price")
    return first_row(games, [F.col("price").desc(), F.col("app")])


def games_top_price(clean: DataFrame, k: int = 10) -> DataFrame:
    """The most expensive apps in category GAME, ranked."""
    games = clean.where(F.col("category") == F.lit("GAME")).select("app", "price")
    ranked = top_k(games, [F.col("price").desc(), F.col("app")], k)
    return ranked.select(F.col("rank").cast("int"), "app", "price")


# ---- jobs over a folder of raw tables --------------------------------------

def _clean(spark: SparkSession, root: str) -> DataFrame:
    return apps_clean(read_table(spark, root, "app_listings"))


def apps_clean_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the reject report and the cleaned table in a folder for each run; return the cleaned table."""
    folder = run_path(spark, "apps")
    listings = read_table(spark, root, "app_listings")
    write_report(apps_rejected_values(listings), f"{folder}/rejected_values")
    return write_report(apps_clean(listings), f"{folder}/clean")


def apps_rejected_values_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``apps_rejected_values`` over the raw tables in ``root``."""
    return apps_rejected_values(read_table(spark, root, "app_listings"))


def apps_top_installs_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``apps_top_installs`` over the raw tables in ``root``."""
    return apps_top_installs(_clean(spark, root))


def apps_category_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``apps_category_share`` over the raw tables in ``root``."""
    return apps_category_share(_clean(spark, root))


def app_most_expensive_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``app_most_expensive`` over the raw tables in ``root``."""
    return app_most_expensive(_clean(spark, root))


def apps_mature_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``apps_mature_count`` over the raw tables in ``root``."""
    return apps_mature_count(_clean(spark, root))


def apps_top_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``apps_top_reviews`` over the raw tables in ``root``."""
    return apps_top_reviews(_clean(spark, root))


def apps_stalest_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``apps_stalest`` over the raw tables in ``root``."""
    return apps_stalest(_clean(spark, root))


def game_most_expensive_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``game_most_expensive`` over the raw tables in ``root``."""
    return game_most_expensive(_clean(spark, root))


def games_top_price_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``games_top_price`` over the raw tables in ``root``."""
    return games_top_price(_clean(spark, root))


# ---- the same questions in SQL, used as an independent check ----------------

APPS_CLEAN_CTE = """
dedup AS (
  SELECT MIN(row_no) AS row_no, app, category, rating, reviews, size, installs, type, price,
         content_rating, genres, last_updated, current_ver, android_ver
  FROM app_listings
  GROUP BY ALL),
coerced AS (
  SELECT row_no, app, category,
         CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
         COALESCE(TRY_CAST(reviews AS BIGINT), 0) AS reviews_n,
         COALESCE(TRY_CAST(regexp_replace(installs, '[+,]', '', 'g') AS BIGINT), 0) AS installs_n,
         COALESCE(CASE WHEN price = 'Everyone' THEN 0::DECIMAL(18,2)
                       ELSE TRY_CAST(replace(price, '$', '') AS DECIMAL(18,2)) END, 0) AS price_n,
         size, type, content_rating, genres, last_updated, current_ver, android_ver
  FROM dedup),
clean AS (
  SELECT app, arg_min(category, CASE WHEN category IS NOT NULL THEN row_no END) AS category,
         MAX(rating) AS rating, MAX(reviews_n) AS reviews,
         arg_min(size, CASE WHEN size IS NOT NULL THEN row_no END) AS size,
         MAX(installs_n) AS installs,
         arg_min(type, CASE WHEN type IS NOT NULL THEN row_no END) AS type,
         MAX(price_n) AS price,
         arg_min(content_rating, CASE WHEN content_rating IS NOT NULL THEN row_no END) AS content_rating,
         arg_min(genres, CASE WHEN genres IS NOT NULL THEN row_no END) AS genres,
         arg_min(last_updated, CASE WHEN last_updated IS NOT NULL THEN row_no END) AS last_updated,
         arg_min(current_ver, CASE WHEN current_ver IS NOT NULL THEN row_no END) AS current_ver,
         arg_min(android_ver, CASE WHEN android_ver IS NOT NULL THEN row_no END) AS android_ver
  FROM coerced GROUP BY app)
"""

APPS_CLEAN_SQL = f"WITH {APPS_CLEAN_CTE} SELECT * FROM clean"

APPS_TOP_INSTALLS_SQL = f"""WITH {APPS_CLEAN_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY installs DESC, rating DESC NULLS LAST, reviews DESC, app)
            AS INTEGER) AS rank, app, installs, rating, reviews
FROM clean ORDER BY rank LIMIT 5
"""

APPS_CATEGORY_SHARE_SQL = f"""WITH {APPS_CLEAN_CTE},
c AS (SELECT category, COUNT(*) * 100.0 / SUM(COUNT(*)) OVER () AS percent
      FROM clean WHERE category IS NOT NULL GROUP BY category)
SELECT CASE WHEN percent < 2 THEN 'OTHERS' ELSE category END AS category, SUM(percent) AS percent
FROM c GROUP BY 1
"""

APP_MOST_EXPENSIVE_SQL = f"""WITH {APPS_CLEAN_CTE}
SELECT app, price FROM clean ORDER BY price DESC, app LIMIT 1
"""

APPS_MATURE_COUNT_SQL = f"""WITH {APPS_CLEAN_CTE}
SELECT COUNT(*) FILTER (WHERE content_rating = 'Mature 17+') AS apps FROM clean
"""

APPS_TOP_REVIEWS_SQL = f"""WITH {APPS_CLEAN_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY reviews DESC, app) AS INTEGER) AS rank, app, reviews
FROM clean ORDER BY rank LIMIT 10
"""

APPS_STALEST_SQL = f"""WITH {APPS_CLEAN_CTE},
d AS (SELECT app, CAST(try_strptime(last_updated, '%B %-d, %Y') AS DATE) AS last_update FROM clean),
a AS (SELECT app, last_update,
             CAST(date_diff('day', last_update, MAX(last_update) OVER ()) AS INTEGER) AS days_since_update
      FROM d WHERE last_update IS NOT NULL)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY days_since_update DESC, app) AS INTEGER) AS rank,
       app, last_update, days_since_update
FROM a ORDER BY rank LIMIT 15
"""

GAME_MOST_EXPENSIVE_SQL = f"""WITH {APPS_CLEAN_CTE}
SELECT app, price FROM clean WHERE category = 'GAME' ORDER BY price DESC, app LIMIT 1
"""

GAMES_TOP_PRICE_SQL = f"""WITH {APPS_CLEAN_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY price DESC, app) AS INTEGER) AS rank, app, price
FROM clean WHERE category = 'GAME' ORDER BY rank LIMIT 10
"""

APPS_REJECTED_VALUES_SQL = """
WITH dedup AS (
  SELECT MIN(row_no) AS row_no, app, category, rating, reviews, size, installs, type, price,
         content_rating, genres, last_updated, current_ver, android_ver
  FROM app_listings GROUP BY ALL)
SELECT row_no, 'installs' AS column_name, installs AS raw_value FROM dedup
WHERE TRY_CAST(regexp_replace(installs, '[+,]', '', 'g') AS BIGINT) IS NULL
UNION ALL
SELECT row_no, 'price', price FROM dedup
WHERE price IS DISTINCT FROM 'Everyone' AND TRY_CAST(replace(price, '$', '') AS DECIMAL(18,2)) IS NULL
UNION ALL
SELECT row_no, 'reviews', reviews FROM dedup WHERE TRY_CAST(reviews AS BIGINT) IS NULL
"""
