"""Rental normalisation against SQL, plus a lossless-split property."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from strata.plans import rentals as R
from tests.conftest import assert_same, duck

CASES = [
    (R.rental_customers_job, R.RENTAL_CUSTOMERS_SQL),
    (R.rental_cars_job, R.RENTAL_CARS_SQL),
    (R.rental_fuels_job, R.RENTAL_FUELS_SQL),
    (R.rental_sellers_job, R.RENTAL_SELLERS_SQL),
    (R.rental_facts_job, R.RENTAL_FACTS_SQL),
    (R.rental_car_dimension_job, R.RENTAL_CAR_DIMENSION_SQL),
    (R.rental_revenue_by_month_job, R.RENTAL_REVENUE_BY_MONTH_SQL),
    (R.rental_seller_revenue_job, R.RENTAL_SELLER_REVENUE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rentals_match_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), duck(root).execute(sql).df())


def test_split_joins_back_where_consistent(spark, sf001):
    rentals = spark.read.parquet(os.path.join(sf001, "car_rentals.parquet"))
    facts = R.rental_facts(rentals)
    customers = R.entity_table(rentals, "customer")
    joined = facts.join(customers, "customer_id")
    assert joined.count() == facts.count() == rentals.select("rental_id").distinct().count()


def _rentals(spark, *changes):
    """Rentals made up for the test: one row for each dict of values that differ from the first rental."""
    first = {
        "rental_id": 1, "car_km": 10, "rental_date": "20240105", "rental_time": "9:30", "daily_count": 2,
        "daily_rate": Decimal("10.50"), "return_date": "20240107", "return_time": "10:00", "customer_id": 1,
        "customer_name": "Ana", "customer_city": "Rio", "customer_state": "RJ", "customer_country": "BR", "car_id": 1,
        "car_class": "A", "car_brand": "B", "car_model": "C", "car_year": 2020, "fuel_id": 1, "fuel_type": "Gas",
        "seller_id": 1, "seller_name": "Rui", "seller_sex": 0, "seller_state": "SP"}
    types = {int: "bigint", str: "string", Decimal: "decimal(18,2)"}
    schema = ", ".join(f"{c} {types[type(v)]}" for c, v in first.items())
    return spark.createDataFrame([tuple((first | change).values()) for change in changes], schema)


def test_whole_rows_are_shuffled_once_at_most(spark):
    rentals = _rentals(spark, {}, {})
    for table in (R.entity_table(rentals, "customer"), R.entity_table(rentals, "fuel"), R.rental_facts(rentals)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1


def test_copies_of_a_rental_merge_before_the_shuffle(spark):
    plan = R.rental_facts(_rentals(spark, {}, {}))._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan.split("Exchange hashpartitioning")[1]


def test_latest_values_of_repeated_conflicting_and_missing_ids(spark):
    rentals = _rentals(
        spark, {}, {}, {"rental_id": 2, "rental_date": "20240106", "customer_name": "Eva", "customer_city": None},
        {"rental_id": 3, "rental_date": "soon", "customer_name": "Zoe"}, {"rental_id": 4, "customer_id": None},
        # one rental with two texts: the greater name decides, not the greater seller
        {"rental_id": 5, "customer_id": 2, "customer_name": "A", "seller_id": 9},
        {"rental_id": 5, "customer_id": 2, "customer_name": "B", "seller_id": 3},
        {"rental_id": None, "customer_id": 3, "rental_time": None})
    customers = {r.customer_id: (r.customer_name, r.customer_city) for r in R.entity_table(rentals, "customer").collect()}
    assert customers[1] == ("Eva", None) and customers[None] == ("Ana", "Rio") and customers.keys() == {1, 2, 3, None}
    facts = {r.rental_id: r for r in R.rental_facts(rentals).collect()}
    assert facts.keys() == {1, 2, 3, 4, 5, None} and facts[5].seller_id == 3
    assert facts[3].rental_start is None and facts[None].rental_start is None and facts[1].total_amount == Decimal("21.00")


def test_constraint_report(spark, odd):
    got = {(r[0], r[1]): r[2] for r in R.rental_constraint_violations_job(spark, odd).collect()}
    con = duck(odd)
    total, distinct = con.execute("SELECT COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM car_rentals)) FROM car_rentals").fetchone()
    assert got.get(("rental", "repeated_row"), 0) == total - distinct
    conflicts = con.execute("""SELECT COUNT(*) FROM (SELECT customer_id FROM (SELECT DISTINCT customer_id, customer_name,
        customer_city, customer_state, customer_country FROM car_rentals) GROUP BY customer_id HAVING COUNT(*) > 1)""").fetchone()[0]
    assert got.get(("customer", "conflict"), 0) == conflicts
    bad = con.execute("""SELECT COUNT(DISTINCT rental_id) FROM car_rentals
        WHERE try_strptime(rental_date, '%Y%m%d') IS NULL OR try_strptime(return_date, '%Y%m%d') IS NULL""").fetchone()[0]
    assert got.get(("rental", "bad_date"), 0) == bad
    assert all(v > 0 for v in got.values())
