"""Library catalogue questions over books, authors and publishers.

Book counts are aggregated per author or publisher id before joining the
(much smaller) author and publisher tables, so the hot publisher is reduced
map-side and joins meet one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.aggregates import exact_quantiles
from strata.operators.ranking import first_row, top_k
from strata.session import output_path
from strata.sources.files import write_delimited
from strata.sources.tables import read_table


def books_published_after(books: DataFrame, day: str = "2014-12-31") -> DataFrame:
    """Books published after ``day`` (NULL dates drop out)."""
    return books.where(F.col("published_on") > F.lit(day).cast("date"))


def books_most_expensive(books: DataFrame, k: int = 10) -> DataFrame:
    """The most expensive books, ranked by price, then id."""
    priced = books.where(F.col("price").isNotNull()).select("book_id", "title", "price")
    ranked = top_k(priced, [F.col("price").desc(), F.col("book_id")], k)
    return ranked.select(F.col("rank").cast("int"), "book_id", "title", "price")


def _books_per(books: DataFrame, key: str) -> DataFrame:
    return (books.where(F.col(key).isNotNull())
                 .groupBy(key).agg(F.count(F.lit(1)).alias("book_count")))


def publishers_top_with_address(books: DataFrame, publishers: DataFrame, k: int = 5) -> DataFrame:
    """Publishers with most books, grouped by name, state and city."""
    per_pub = _books_per(books, "publisher_id").join(
        publishers.select("publisher_id", "publisher_name", "state", "city"), "publisher_id")
    grouped = per_pub.groupBy("publisher_name", "state", "city").agg(
        F.sum("book_count").cast("bigint").alias("book_count"))
    ranked = top_k(grouped, [F.col("book_count").desc(), F.col("publisher_name").asc_nulls_last(),
                             F.col("state").asc_nulls_last(), F.col("city").asc_nulls_last()], k)
    return ranked.select(F.col("rank").cast("int"), "publisher_name", "state", "city", "book_count")


def authors_book_counts(authors: DataFrame, books: DataFrame) -> DataFrame:
    """Every author with their number of books, zeros kept."""
    counts = _books_per(books, "author_id")
    joined = authors.select("author_id", "author_name", "birth_date").join(counts, "author_id", "left")
    return joined.select("author_id", "author_name", "birth_date",
                         F.coalesce(F.col("book_count"), F.lit(0)).cast("bigint").alias("book_count"))


def excluded_states(publishers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` alphabetically smallest distinct non-null publisher states."""
    states = publishers.where(F.col("state").isNotNull()).select("state").distinct()
    return top_k(states, [F.col("state")], n, rank_col=None)


def authors_published_outside(authors: DataFrame, books: DataFrame, publishers: DataFrame,
                              excluded: DataFrame | None = None) -> DataFrame:
    """Distinct names of authors with a book from a publisher outside the excluded states.

    An author also published inside those states is kept: the test is "at
    least one book outside", a semi join, not "no book inside".
    """
    excluded = excluded if excluded is not None else excluded_states(publishers)
    outside = (publishers.where(F.col("state").isNotNull())
               .join(F.broadcast(excluded), "state", "left_anti").select("publisher_id"))
    writers = (books.join(outside, "publisher_id", "left_semi")
               .select("author_id").where(F.col("author_id").isNotNull()).distinct())
    return (authors.join(writers, "author_id", "left_semi")
            .select("author_name").distinct())


def author_most_published(authors: DataFrame, books: DataFrame) -> DataFrame:
    """The author with the most books; the smallest id wins a tie."""
    counts = authors_book_counts(authors, books)
    return first_row(counts.select("author_id", "author_name", "book_count"),
                     [F.col("book_count").desc(), F.col("author_id")])


def authors_without_books(authors: DataFrame, books: DataFrame) -> DataFrame:
    """Distinct names of authors who have no book."""
    ids = books.select("author_id").where(F.col("author_id").isNotNull())
    return (authors.join(ids, "author_id", "left_anti")
            .select("author_name").distinct())


def top_books_with_names(books: DataFrame, authors: DataFrame, publishers: DataFrame,
                         k: int = 10) -> DataFrame:
    """The most expensive books with author and publisher names."""
    top = (books.where(F.col("price").isNotNull())
           .select("book_id", "title", "price", "author_id", "publisher_id"))
    top = top_k(top, [F.col("price").desc(), F.col("book_id")], k)
    named = (top.join(authors.select("author_id", "author_name"), "author_id", "left")
                .join(publishers.select("publisher_id", "publisher_name"), "publisher_id", "left"))
    return named.select(F.col("rank").cast("int"), "book_id", "title", "price",
                        "author_name", "publisher_name").orderBy("rank")


def top_publishers_by_id(books: DataFrame, publishers: DataFrame, k: int = 5) -> DataFrame:
    """Publishers with most books, by id and name."""
    per_pub = _books_per(books, "publisher_id").join(
        publishers.select("publisher_id", "publisher_name"), "publisher_id")
    ranked = top_k(per_pub.select("publisher_id", "publisher_name", "book_count"),
                   [F.col("book_count").desc(), F.col("publisher_id")], k)
    return ranked.select(F.col("rank").cast("int"), "publisher_id", "publisher_name",
                         F.col("book_count").cast("bigint")).orderBy("rank")


def book_price_summary(books: DataFrame) -> DataFrame:
    """Min, max, mean and exact median price per publisher."""
    priced = books.where(F.col("publisher_id").isNotNull() & F.col("price").isNotNull())
    basic = priced.groupBy("publisher_id").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        (F.sum("price").cast("double") / F.count("price")).alias("mean_price"))
    median = exact_quantiles(priced, ["publisher_id"], "price", {"median_price": 0.5})
    return basic.join(median, "publisher_id").select(
        "publisher_id", "min_price", "max_price", "mean_price", "median_price")


def books_above_mean_price(books: DataFrame) -> DataFrame:
    """Books strictly above the mean price, compared exactly (price * n > sum)."""
    priced = books.where(F.col("price").isNotNull())
    total = priced.agg(F.sum("price")).scalar()
    n = priced.agg(F.count(F.lit(1))).scalar()
    return (priced.where(F.col("price") * n > total)
            .select("book_id", "title", "price"))


# ---- jobs over a folder of raw tables --------------------------------------

def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, f"library_{name}")


def books_published_after_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``books_published_after`` over the raw tables in ``root``."""
    return books_published_after(_t(spark, root, "books"))


def books_most_expensive_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``books_most_expensive`` over the raw tables in ``root``."""
    return books_most_expensive(_t(spark, root, "books"))


def publishers_top_with_address_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``publishers_top_with_address`` over the raw tables in ``root``."""
    return publishers_top_with_address(_t(spark, root, "books"), _t(spark, root, "publishers"))


def authors_book_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``authors_book_counts`` over the raw tables in ``root``."""
    return authors_book_counts(_t(spark, root, "authors"), _t(spark, root, "books"))


def authors_published_outside_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``authors_published_outside`` over the raw tables in ``root``."""
    return authors_published_outside(_t(spark, root, "authors"), _t(spark, root, "books"),
                                     _t(spark, root, "publishers"))


def author_most_published_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``author_most_published`` over the raw tables in ``root``."""
    return author_most_published(_t(spark, root, "authors"), _t(spark, root, "books"))


def authors_without_books_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``authors_without_books`` over the raw tables in ``root``."""
    return authors_without_books(_t(spark, root, "authors"), _t(spark, root, "books"))


def export_top_books_job(spark: SparkSession, root: str) -> DataFrame:
    """Ten most expensive books with names, exported as one semicolon CSV."""
    top = top_books_with_names(_t(spark, root, "books"), _t(spark, root, "authors"),
                               _t(spark, root, "publishers"))
    write_delimited(top, output_path(spark, "library", "top_books_csv"), sep=";",
                    order=["rank"], single_file=True)
    return top


def export_top_publishers_job(spark: SparkSession, root: str) -> DataFrame:
    """Five publishers with most books, exported as one pipe-separated CSV."""
    top = top_publishers_by_id(_t(spark, root, "books"), _t(spark, root, "publishers"))
    write_delimited(top, output_path(spark, "library", "top_publishers_csv"), sep="|",
                    order=["rank"], single_file=True)
    return top


def book_price_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``book_price_summary`` over the raw tables in ``root``."""
    return book_price_summary(_t(spark, root, "books"))


def books_above_mean_price_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``books_above_mean_price`` over the raw tables in ``root``."""
    return books_above_mean_price(_t(spark, root, "books"))


# ---- the same questions in SQL, used as an independent check ----------------

BOOKS_PUBLISHED_AFTER_SQL = """
SELECT * FROM library_books WHERE published_on > DATE '2014-12-31'
"""

BOOKS_MOST_EXPENSIVE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY price DESC, book_id) AS INTEGER) AS rank,
       book_id, title, price
FROM library_books WHERE price IS NOT NULL ORDER BY price DESC, book_id LIMIT 10
"""

PUBLISHERS_TOP_WITH_ADDRESS_SQL = """
WITH g AS (
  SELECT p.publisher_name, p.state, p.city, COUNT(*) AS book_count
  FROM library_books b JOIN library_publishers p ON b.publisher_id = p.publisher_id
  GROUP BY p.publisher_name, p.state, p.city)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY book_count DESC, publisher_name NULLS LAST,
            state NULLS LAST, city NULLS LAST) AS INTEGER) AS rank,
       publisher_name, state, city, book_count
FROM g ORDER BY rank LIMIT 5
"""

AUTHORS_BOOK_COUNTS_SQL = """
SELECT a.author_id, a.author_name, a.birth_date,
       (SELECT COUNT(*) FROM library_books b WHERE b.author_id = a.author_id) AS book_count
FROM library_authors a
"""

AUTHORS_PUBLISHED_OUTSIDE_SQL = """
WITH excluded AS (
  SELECT DISTINCT state FROM library_publishers WHERE state IS NOT NULL
  ORDER BY state LIMIT 3)
SELECT DISTINCT a.author_name
FROM library_authors a JOIN library_books b ON a.author_id = b.author_id
JOIN library_publishers p ON b.publisher_id = p.publisher_id
WHERE p.state IS NOT NULL AND p.state NOT IN (SELECT state FROM excluded)
"""

AUTHOR_MOST_PUBLISHED_SQL = """
SELECT a.author_id, a.author_name, COUNT(b.book_id) AS book_count
FROM library_authors a LEFT JOIN library_books b ON a.author_id = b.author_id
GROUP BY a.author_id, a.author_name ORDER BY book_count DESC, a.author_id LIMIT 1
"""

AUTHORS_WITHOUT_BOOKS_SQL = """
SELECT DISTINCT a.author_name FROM library_authors a
WHERE NOT EXISTS (SELECT 1 FROM library_books b WHERE b.author_id = a.author_id)
"""

EXPORT_TOP_BOOKS_SQL = """
WITH top AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY price DESC, book_id) AS INTEGER) AS rank, *
  FROM library_books WHERE price IS NOT NULL ORDER BY price DESC, book_id LIMIT 10)
SELECT t.rank, t.book_id, t.title, t.price, a.author_name, p.publisher_name
FROM top t LEFT JOIN library_authors a ON t.author_id = a.author_id
LEFT JOIN library_publishers p ON t.publisher_id = p.publisher_id
"""

EXPORT_TOP_PUBLISHERS_SQL = """
WITH g AS (
  SELECT p.publisher_id, p.publisher_name, COUNT(*) AS book_count
  FROM library_books b JOIN library_publishers p ON b.publisher_id = p.publisher_id
  GROUP BY p.publisher_id, p.publisher_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY book_count DESC, publisher_id) AS INTEGER) AS rank,
       publisher_id, publisher_name, book_count
FROM g ORDER BY rank LIMIT 5
"""

BOOK_PRICE_SUMMARY_SQL = """
SELECT publisher_id, MIN(price) AS min_price, MAX(price) AS max_price,
       AVG(price)::DOUBLE AS mean_price,
       quantile_cont(price::DOUBLE, 0.5) AS median_price
FROM library_books WHERE publisher_id IS NOT NULL AND price IS NOT NULL
GROUP BY publisher_id
"""

BOOKS_ABOVE_MEAN_PRICE_SQL = """
SELECT book_id, title, price FROM library_books
WHERE price * (SELECT COUNT(price) FROM library_books) > (SELECT SUM(price) FROM library_books)
"""
