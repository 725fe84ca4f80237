"""Library jobs against the SQL statement of the same question, run in DuckDB."""

from __future__ import annotations

import glob
import os

import pytest

from strata.plans import library
from strata.session import output_path
from tests.conftest import assert_same, duck

CASES = [
    (library.books_published_after_job, library.BOOKS_PUBLISHED_AFTER_SQL),
    (library.books_most_expensive_job, library.BOOKS_MOST_EXPENSIVE_SQL),
    (library.publishers_top_with_address_job, library.PUBLISHERS_TOP_WITH_ADDRESS_SQL),
    (library.authors_book_counts_job, library.AUTHORS_BOOK_COUNTS_SQL),
    (library.authors_published_outside_job, library.AUTHORS_PUBLISHED_OUTSIDE_SQL),
    (library.author_most_published_job, library.AUTHOR_MOST_PUBLISHED_SQL),
    (library.authors_without_books_job, library.AUTHORS_WITHOUT_BOOKS_SQL),
    (library.export_top_books_job, library.EXPORT_TOP_BOOKS_SQL),
    (library.export_top_publishers_job, library.EXPORT_TOP_PUBLISHERS_SQL),
    (library.book_price_summary_job, library.BOOK_PRICE_SUMMARY_SQL),
    (library.books_above_mean_price_job, library.BOOKS_ABOVE_MEAN_PRICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_library_matches_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), duck(root).execute(sql).df())


def test_export_is_one_semicolon_file_in_rank_order(spark, sf001):
    top = library.export_top_books_job(spark, sf001).collect()
    files = glob.glob(os.path.join(output_path(spark, "library", "top_books_csv"), "*.csv"))
    assert len(files) == 1
    lines = open(files[0], encoding="utf-8").read().splitlines()
    assert lines[0] == "rank;book_id;title;price;author_name;publisher_name"
    assert [int(l.split(";")[0]) for l in lines[1:]] == [r["rank"] for r in top]


def test_median_even_count_averages_middle(spark):
    from decimal import Decimal
    # made-up prices for the test: even group, odd group, NULL ignored
    rows = [(1, 1, Decimal("1.00")), (2, 1, Decimal("3.00")), (3, 1, Decimal("10.00")),
            (4, 1, Decimal("4.00")), (5, 2, Decimal("5.00")), (6, 2, None)]
    books = spark.createDataFrame(rows, "book_id long, publisher_id long, price decimal(18,2)")
    got = {r["publisher_id"]: r["median_price"] for r in library.book_price_summary(books).collect()}
    assert got == {1: 3.5, 2: 5.0}
