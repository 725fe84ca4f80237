"""Store jobs against the SQL statement of the same question, run in DuckDB."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import store
from tests.conftest import assert_same, duck

CASES = [
    (store.seller_commission_job, store.SELLER_COMMISSION_SQL),
    (store.seller_most_sales_job, store.SELLER_MOST_SALES_SQL),
    (store.product_most_sold_job, store.PRODUCT_MOST_SOLD_SQL),
    (store.customer_top_spender_job, store.CUSTOMER_TOP_SPENDER_SQL),
    (store.dependant_of_lowest_seller_job, store.DEPENDANT_OF_LOWEST_SELLER_SQL),
    (store.dependants_with_seller_totals_job, store.DEPENDANTS_WITH_SELLER_TOTALS_SQL),
    (store.products_least_sold_job, store.PRODUCTS_LEAST_SOLD_SQL),
    (store.state_mean_spend_job, store.STATE_MEAN_SPEND_SQL),
    (store.sales_deleted_job, store.SALES_DELETED_SQL),
    (store.state_product_mean_qty_job, store.STATE_PRODUCT_MEAN_QTY_SQL),
    (store.customers_masked_job, store.CUSTOMERS_MASKED_SQL),
    (store.store_monthly_revenue_job, store.STORE_MONTHLY_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_store_matches_sql(spark, job, sql, scale):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), duck(root).execute(sql).df())


def test_distinct_customers_within_bounds(spark, sf001):
    got = store.store_distinct_customers_approx_job(spark, sf001).toPandas()
    exact = duck(sf001).execute(store.STORE_DISTINCT_CUSTOMERS_SQL).df()
    got["month"] = got["month"].astype(str)
    exact["month"] = exact["month"].astype(str).str[:10]
    merged = got.merge(exact, on=["seller_id", "month"], suffixes=("", "_exact"))
    assert len(merged) == len(got) == len(exact)
    assert (merged["lines"] == merged["lines_exact"]).all()
    small = merged[merged["customers_exact"] <= 100]
    assert (small["customers"] == small["customers_exact"]).all()
    rel = (merged["customers"] - merged["customers_exact"]).abs() / merged["customers_exact"].clip(lower=1)
    assert rel.max() <= 0.05


def test_constraint_report(spark, odd):
    got = {tuple(r[:3]): r[3] for r in store.store_constraint_violations_job(spark, odd).collect()}
    con = duck(odd)
    dup = con.execute("""SELECT COALESCE(SUM(n),0) FROM (SELECT COUNT(*) n FROM store_transactions
                         GROUP BY sale_id HAVING COUNT(*) > 1)""").fetchone()[0]
    assert got.get(("store_transactions", "duplicate_key", "sale_id"), 0) == dup
    orphans = con.execute("""SELECT COUNT(*) FROM store_transactions t WHERE NOT EXISTS
                             (SELECT 1 FROM store_sellers s WHERE s.seller_id = t.seller_id)""").fetchone()[0]
    assert got.get(("store_transactions", "orphan", "seller_id"), 0) == orphans
    nulls = con.execute("SELECT COUNT(*) FROM store_transactions WHERE state IS NULL").fetchone()[0]
    assert got.get(("store_transactions", "null", "state"), 0) == nulls
    assert all(v > 0 for v in got.values())


def test_distinct_customers_are_exact_in_small_groups_and_near_in_large_ones(spark):
    sales = spark.range(200_000).selectExpr(
        "if(id < 150, 1, 2) AS seller_id", "DATE'2024-01-05' AS sale_date",
        "CASE WHEN id < 150 THEN nullif(id % 100, 7) ELSE id % 60000 END AS customer_id")
    found = {r.seller_id: r for r in store.distinct_customers(sales.repartition(5)).collect()}
    assert found[1].customers == 99 and found[1].lines == 150 and found[2].lines == 199_850
    assert abs(found[2].customers / 60_000 - 1) < 0.05


def test_the_top_spender_goes_by_the_largest_name_on_any_line(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "store_transactions.parquet")).limit(1)
    done, open_ = (lines.withColumns({"status": F.lit(status), "customer_name": F.lit(name), "sale_id": F.lit(i)})
                   for i, (status, name) in enumerate([("Concluído", "Ana"), ("Em aberto", "Zoe")]))
    assert store.customer_top_spender(done.unionByName(open_)).first()["customer_name"] == "Zoe"
