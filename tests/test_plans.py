"""Physical-plan properties and partitioning independence."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import apps, dashboard, library, names, rentals, sales_files, store, text, titles
from tests.conftest import rows_of

PURE_JOBS = [
    store.seller_commission_job, store.state_mean_spend_job, store.store_distinct_customers_approx_job,
    library.book_price_summary_job, library.authors_published_outside_job, apps.apps_top_installs_job,
    names.names_top3_by_decade_job, text.word_count_job, text.word_profile_job,
    sales_files.daily_sales_report_job,
    titles.title_keyword_bridge_job, dashboard.age_box_by_type_job, dashboard.keywords_by_decade_job,
    rentals.rental_revenue_by_month_job,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PURE_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"):
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(store.seller_commission_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Concluído)" in plan
    read = [line for line in plan.splitlines() if "store_transactions" in line][0]
    assert "customer_name" not in read and "city" not in read


def test_results_do_not_depend_on_partitioning(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "sale_file_rows.parquet"))
    a = rows_of(sales_files.daily_sales_report(rows).toPandas())
    b = rows_of(sales_files.daily_sales_report(rows.repartition(7, "line_no")).toPandas())
    assert a == b
    pages = spark.read.parquet(os.path.join(sf001, "title_pages.parquet"))
    one = rows_of(titles.titles_trusted(pages).drop("genres", "keywords", "countries").toPandas())
    two = rows_of(titles.titles_trusted(pages.repartition(5)).drop("genres", "keywords", "countries").toPandas())
    assert one == two
    tx = spark.read.parquet(os.path.join(sf001, "store_transactions.parquet"))
    c = rows_of(store.seller_commission(tx, spark.read.parquet(os.path.join(sf001, "store_sellers.parquet"))).toPandas())
    d = rows_of(store.seller_commission(tx.repartition(3, F.col("seller_id")),
                                        spark.read.parquet(os.path.join(sf001, "store_sellers.parquet"))).toPandas())
    assert c == d


def test_shares_sum_to_one_hundred(spark, sf001, odd):
    for root in (sf001, odd):
        total = apps.apps_category_share_job(spark, root).agg(F.sum("percent")).first()[0]
        assert abs(total - 100.0) < 1e-9
        for job in (dashboard.cast_by_sex_job, dashboard.titles_by_language_job):
            share = job(spark, root).agg(F.sum("share")).first()[0]
            assert share is None or abs(share - 100.0) < 1e-9
