"""Store analytics over the order-entry extract.

The extract repeats some sale lines verbatim, so every job first keeps one
copy per distinct line (copies share ``sale_id``).  "Completed" means status
``Concluído``; soft-deleted lines are not excluded except where stated.
Amounts are ``quantity * unit_price`` in exact decimal arithmetic.

Scale notes: aggregates are pre-aggregated per seller / customer / product
before any join, so joins to the seller and dependant tables meet one row per
key.  The hot seller and hot product only affect partial aggregation, which
Spark does map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numbers import round_ratio_half_up
from strata.operators.ranking import first_row, top_k
from strata.sources.files import write_report
from strata.sources.tables import read_table
from strata.operators.quality import constraint_violations, KeySpec
from strata.session import run_path

COMPLETED = "Concluído"


def distinct_lines(transactions: DataFrame, columns: list[str]) -> DataFrame:
    """One row per distinct sale line, projected to ``columns``.

    Copies of a line are equal in ``sale_id``, so keeping ``sale_id`` in the
    projection makes the projected distinct equal the full-row distinct while
    shuffling only the needed columns.
    """
    cols = ["sale_id"] + [c for c in columns if c != "sale_id"]
    return transactions.select(*cols).distinct()


def completed_lines(transactions: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct completed sale lines projected to ``columns``."""
    done = transactions.where(F.col("status") == F.lit(COMPLETED))
    return distinct_lines(done, columns)


def amount() -> F.Column:
    """Line amount: quantity times unit price, exact decimal."""
    return F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")


def seller_totals(transactions: DataFrame) -> DataFrame:
    """Completed sales total per seller_id (sellers with completed lines only)."""
    lines = completed_lines(transactions, ["seller_id", "quantity", "unit_price"])
    return lines.groupBy("seller_id").agg(F.sum(amount()).alias("seller_total"))


def seller_commission(transactions: DataFrame, sellers: DataFrame) -> DataFrame:
    """Sales total and commission owed per seller name, largest commission first.

    Sellers sharing a name form one row.  Commission is the sum of
    ``commission_pct * amount / 100``; as the rate is fixed per seller this is
    the rate times the seller's total, so lines are summed per seller first.
    """
    totals = seller_totals(transactions)
    joined = totals.join(sellers.select("seller_id", "seller_name", "commission_pct"), "seller_id")
    out = joined.groupBy("seller_name").agg(
        F.sum("seller_total").alias("total"),
        F.sum(F.col("commission_pct") * F.col("seller_total")).alias("raw_commission"))
    return (out.select(
        "seller_name",
        F.col("total").cast("decimal(18,2)").alias("total"),
        round_ratio_half_up(F.col("raw_commission"), F.lit(100), 2).alias("commission"))
        .orderBy(F.col("commission").desc(), F.col("seller_name")))


def seller_most_sales(transactions: DataFrame, sellers: DataFrame) -> DataFrame:
    """The registered seller with most completed lines."""
    lines = completed_lines(transactions, ["seller_id"])
    counts = lines.groupBy("seller_id").agg(F.count(F.lit(1)).alias("sales"))
    named = counts.join(sellers.select("seller_id", "seller_name"), "seller_id")
    return first_row(named.select("seller_id", "seller_name", "sales"),
                     [F.col("sales").desc(), F.col("seller_id")])


def _names_for(top: DataFrame, lines: DataFrame, key: str, name: str) -> DataFrame:
    """Attach ``max(name)`` per key, computed only over the lines of the keys in ``top``.

    Keeping strings out of the big aggregation lets Spark use hash (not sort)
    aggregation there; ``top`` holds a handful of keys, so the name lookup
    touches only their lines.
    """
    keys = top.select(key)
    names = (lines.join(F.broadcast(keys), key, "left_semi")
             .groupBy(key).agg(F.max(name).alias(name)))
    return top.join(names, key, "left")


def product_most_sold(transactions: DataFrame, start: str = "2020-02-03",
                      end: str = "2024-02-02") -> DataFrame:
    """Product with the most completed lines (not units) between two dates, inclusive."""
    window = transactions.where(F.col("sale_date").between(F.lit(start).cast("date"),
                                                          F.lit(end).cast("date")))
    lines = completed_lines(window, ["product_id", "product_name"])
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("sales"))
    best = first_row(counts, [F.col("sales").desc(), F.col("product_id")])
    return _names_for(best, lines, "product_id", "product_name").select("product_id", "product_name", "sales")


def customer_top_spender(transactions: DataFrame) -> DataFrame:
    """The customer with the largest completed spend, under the largest name on any of their lines."""
    lines = completed_lines(transactions, ["customer_id", "customer_name", "quantity", "unit_price"])
    spend = lines.groupBy("customer_id").agg(F.sum(amount()).cast("decimal(18,2)").alias("spend"))
    best = first_row(spend, [F.col("spend").desc(), F.col("customer_id")])
    return _names_for(best, transactions, "customer_id", "customer_name").select("customer_id", "customer_name", "spend")


def dependant_of_lowest_seller(transactions: DataFrame, sellers: DataFrame,
                               dependants: DataFrame) -> DataFrame:
    """Dependant (smallest id) of the eligible seller with the lowest completed total.

    Eligible sellers exist in the seller table, have a dependant and have at
    least one completed line.
    """
    totals = (seller_totals(transactions)
              .join(sellers.select("seller_id"), "seller_id", "left_semi")
              .join(dependants.select("seller_id"), "seller_id", "left_semi"))
    lowest = first_row(totals, [F.col("seller_total").asc(), F.col("seller_id")])
    candidates = dependants.join(lowest, "seller_id")
    pick = first_row(candidates, [F.col("dependant_id")])
    return pick.select("dependant_id", "dependant_name", "birth_date", "seller_id",
                       F.col("seller_total").cast("decimal(18,2)").alias("seller_total"))


def dependants_with_seller_totals(transactions: DataFrame, dependants: DataFrame) -> DataFrame:
    """Every dependant with the completed total of their seller (0 if none).

    The total is aggregated once per seller and then attached, so a seller with
    several dependants does not multiply its lines.
    """
    totals = seller_totals(transactions)
    joined = dependants.select("dependant_id", "dependant_name", "seller_id").join(
        totals, "seller_id", "left")
    return joined.select(
        "dependant_id", "dependant_name", "seller_id",
        F.coalesce(F.col("seller_total"), F.lit(0)).cast("decimal(18,2)").alias("seller_total"))


def products_least_sold(transactions: DataFrame, channels: tuple[int, ...] = (1, 2),
                        k: int = 10) -> DataFrame:
    """Product and channel pairs with fewest units over the given channels."""
    chosen = transactions.where(F.col("channel_id").isin(*channels))
    lines = completed_lines(chosen, ["product_id", "product_name", "channel_id",
                                     "channel_name", "quantity"])
    units = lines.groupBy("product_id", "channel_id").agg(F.sum("quantity").alias("units"))
    ranked = top_k(units, [F.col("units").asc(), F.col("product_id"), F.col("channel_id")], k)
    named = _names_for(ranked, lines, "product_id", "product_name")
    named = _names_for(named, lines, "channel_id", "channel_name")
    return named.select(F.col("rank").cast("int"), "product_id", "product_name",
                        "channel_id", "channel_name", F.col("units").cast("bigint"))


def state_mean_spend(transactions: DataFrame) -> DataFrame:
    """Mean completed line amount per state, exact and rounded half-up."""
    lines = completed_lines(transactions, ["state", "quantity", "unit_price"])
    agg = lines.groupBy("state").agg(F.sum(amount()).alias("s"), F.count(F.lit(1)).alias("n"))
    return (agg.select("state", round_ratio_half_up("s", "n", 2).alias("mean_spend"))
               .orderBy(F.col("mean_spend").desc(), F.col("state")))


def sales_deleted(transactions: DataFrame) -> DataFrame:
    """Distinct ids of soft-deleted sales."""
    return transactions.where(F.col("deleted")).select("sale_id").distinct()


def state_product_mean_qty(transactions: DataFrame) -> DataFrame:
    """Mean units per completed line per state and product, to four places."""
    lines = completed_lines(transactions, ["state", "product_id", "product_name", "quantity"])
    agg = lines.groupBy("state", "product_id", "product_name").agg(
        F.sum("quantity").alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select("state", "product_id", "product_name",
                      round_ratio_half_up("s", "n", 4).alias("mean_quantity"))


def customers_masked(transactions: DataFrame) -> DataFrame:
    """Distinct customers with the name replaced by its SHA-1 hex digest.

    SHA-1 without a salt only hides names that cannot be guessed; it is a
    pseudonym for joining shared extracts, not an anonymisation.
    """
    pairs = transactions.select("customer_id", "customer_name").distinct()
    return pairs.select("customer_id", F.sha1(F.col("customer_name")).alias("name_sha1"))


#: Binary logarithm of the number of customers that a sketch counts exactly.
SKETCH_SIZE = 14


def distinct_customers(transactions: DataFrame) -> DataFrame:
    """Distinct customers per seller and month, and lines.

    Each scan task keeps a sketch for each seller and month, and only sketches are
    moved and merged.  A sketch counts exactly until it holds ``2 ** SKETCH_SIZE``
    customers; beyond that, its standard error is 0.8 %.
    """
    months = transactions.groupBy("seller_id", F.trunc("sale_date", "month").alias("month")).agg(
        F.theta_sketch_agg("customer_id", SKETCH_SIZE).alias("sketch"), F.count(F.lit(1)).alias("lines"))
    return months.select("seller_id", "month", F.coalesce(F.theta_sketch_estimate("sketch"), F.lit(0)).alias("customers"),
                         "lines")


def monthly_revenue(transactions: DataFrame) -> DataFrame:
    """Completed revenue, units and lines per month and sales channel."""
    lines = completed_lines(transactions, ["sale_date", "channel_id", "channel_name", "quantity", "unit_price"])
    return lines.groupBy(F.trunc("sale_date", "month").alias("month"), "channel_id").agg(
        F.max("channel_name").alias("channel_name"),
        F.sum(amount()).cast("decimal(18,2)").alias("revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("lines"))


STORE_KEYS = [
    KeySpec("store_transactions", "sale_id", parent=("store_sellers", "seller_id")),
    KeySpec("store_sellers", "seller_id"),
    KeySpec("store_dependants", "dependant_id", parent=("store_sellers", "seller_id")),
]


def store_constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Duplicate keys, NULLs and orphan seller references per store table."""
    return constraint_violations(tables, STORE_KEYS)


# ---- jobs over a folder of raw tables --------------------------------------

def _tx(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "store_transactions")


def seller_commission_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``seller_commission`` over the raw tables in ``root``."""
    return seller_commission(_tx(spark, root), read_table(spark, root, "store_sellers"))


def seller_most_sales_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``seller_most_sales`` over the raw tables in ``root``."""
    return seller_most_sales(_tx(spark, root), read_table(spark, root, "store_sellers"))


def product_most_sold_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``product_most_sold`` over the raw tables in ``root``."""
    return product_most_sold(_tx(spark, root))


def customer_top_spender_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``customer_top_spender`` over the raw tables in ``root``."""
    return customer_top_spender(_tx(spark, root))


def dependant_of_lowest_seller_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``dependant_of_lowest_seller`` over the raw tables in ``root``."""
    return dependant_of_lowest_seller(_tx(spark, root), read_table(spark, root, "store_sellers"),
                                      read_table(spark, root, "store_dependants"))


def dependants_with_seller_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``dependants_with_seller_totals`` over the raw tables in ``root``."""
    return dependants_with_seller_totals(_tx(spark, root),
                                         read_table(spark, root, "store_dependants"))


def products_least_sold_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``products_least_sold`` over the raw tables in ``root``."""
    return products_least_sold(_tx(spark, root))


def state_mean_spend_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``state_mean_spend`` over the raw tables in ``root``."""
    return state_mean_spend(_tx(spark, root))


def sales_deleted_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``sales_deleted`` over the raw tables in ``root``."""
    return sales_deleted(_tx(spark, root))


def state_product_mean_qty_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``state_product_mean_qty`` over the raw tables in ``root``."""
    return state_product_mean_qty(_tx(spark, root))


def customers_masked_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the masked customer export (Parquet) and return it as written."""
    masked = customers_masked(_tx(spark, root))
    return write_report(masked, run_path(spark, "store", "customers_masked"))


def store_distinct_customers_approx_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``store_distinct_customers_approx`` over the raw tables in ``root``."""
    return distinct_customers(_tx(spark, root))


def store_monthly_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``store_monthly_revenue`` over the raw tables in ``root``."""
    return monthly_revenue(_tx(spark, root))


def store_constraint_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Check keys, NULLs and seller references; write the report and return it."""
    tables = {name: read_table(spark, root, name)
              for name in ("store_transactions", "store_sellers", "store_dependants")}
    report = store_constraint_violations(tables)
    return write_report(report, run_path(spark, "store", "constraint_violations"))


# ---- the same questions in SQL, used as an independent check ----------------

_DISTINCT_COMPLETED = """
  completed AS (
    SELECT DISTINCT * FROM store_transactions WHERE status = 'Concluído')
"""

SELLER_COMMISSION_SQL = f"""
WITH {_DISTINCT_COMPLETED}
SELECT s.seller_name,
       CAST(SUM(c.quantity * c.unit_price) AS DECIMAL(18,2)) AS total,
       CAST(ROUND(SUM(s.commission_pct * c.quantity * c.unit_price) / 100, 2) AS DECIMAL(18,2))
         AS commission
FROM completed c JOIN store_sellers s ON c.seller_id = s.seller_id
GROUP BY s.seller_name
"""

SELLER_MOST_SALES_SQL = f"""
WITH {_DISTINCT_COMPLETED}
SELECT s.seller_id, s.seller_name, COUNT(*) AS sales
FROM completed c JOIN store_sellers s ON c.seller_id = s.seller_id
GROUP BY s.seller_id, s.seller_name
ORDER BY sales DESC, s.seller_id LIMIT 1
"""

PRODUCT_MOST_SOLD_SQL = f"""
WITH {_DISTINCT_COMPLETED}
SELECT product_id, MAX(product_name) AS product_name, COUNT(*) AS sales
FROM completed WHERE sale_date BETWEEN DATE '2020-02-03' AND DATE '2024-02-02'
GROUP BY product_id ORDER BY sales DESC, product_id LIMIT 1
"""

CUSTOMER_TOP_SPENDER_SQL = f"""
WITH {_DISTINCT_COMPLETED}
SELECT customer_id,
       (SELECT MAX(customer_name) FROM store_transactions t WHERE t.customer_id = completed.customer_id) AS customer_name,
       CAST(SUM(quantity * unit_price) AS DECIMAL(18,2)) AS spend
FROM completed GROUP BY customer_id ORDER BY spend DESC, customer_id LIMIT 1
"""

DEPENDANT_OF_LOWEST_SELLER_SQL = f"""
WITH {_DISTINCT_COMPLETED},
totals AS (
  SELECT seller_id, SUM(quantity * unit_price) AS seller_total FROM completed
  WHERE seller_id IN (SELECT seller_id FROM store_sellers)
    AND seller_id IN (SELECT seller_id FROM store_dependants)
  GROUP BY seller_id),
lowest AS (SELECT * FROM totals ORDER BY seller_total, seller_id LIMIT 1)
SELECT d.dependant_id, d.dependant_name, d.birth_date, d.seller_id,
       CAST(l.seller_total AS DECIMAL(18,2)) AS seller_total
FROM store_dependants d JOIN lowest l ON d.seller_id = l.seller_id
ORDER BY d.dependant_id LIMIT 1
"""

DEPENDANTS_WITH_SELLER_TOTALS_SQL = f"""
WITH {_DISTINCT_COMPLETED},
totals AS (SELECT seller_id, SUM(quantity * unit_price) AS t FROM completed GROUP BY seller_id)
SELECT d.dependant_id, d.dependant_name, d.seller_id,
       CAST(COALESCE(t.t, 0) AS DECIMAL(18,2)) AS seller_total
FROM store_dependants d LEFT JOIN totals t ON d.seller_id = t.seller_id
"""

PRODUCTS_LEAST_SOLD_SQL = f"""
WITH {_DISTINCT_COMPLETED},
units AS (
  SELECT product_id, MAX(product_name) AS product_name, channel_id,
         MAX(channel_name) AS channel_name, CAST(SUM(quantity) AS BIGINT) AS units
  FROM completed WHERE channel_id IN (1, 2) GROUP BY product_id, channel_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units, product_id, channel_id) AS INTEGER) AS rank,
       product_id, product_name, channel_id, channel_name, units
FROM units ORDER BY units, product_id, channel_id LIMIT 10
"""

STATE_MEAN_SPEND_SQL = f"""
WITH {_DISTINCT_COMPLETED}
SELECT state, CAST(ROUND(SUM(quantity * unit_price) / COUNT(*), 2) AS DECIMAL(18,2)) AS mean_spend
FROM completed GROUP BY state
"""

SALES_DELETED_SQL = """
SELECT DISTINCT sale_id FROM store_transactions WHERE deleted ORDER BY sale_id
"""

STATE_PRODUCT_MEAN_QTY_SQL = f"""
WITH {_DISTINCT_COMPLETED}
SELECT state, product_id, product_name,
       CAST(ROUND(SUM(quantity)::DECIMAL(38,4) / COUNT(*), 4) AS DECIMAL(18,4)) AS mean_quantity
FROM completed GROUP BY state, product_id, product_name
"""

CUSTOMERS_MASKED_SQL = """
SELECT DISTINCT customer_id, sha1(customer_name) AS name_sha1 FROM store_transactions
"""

STORE_DISTINCT_CUSTOMERS_SQL = """
SELECT seller_id, CAST(date_trunc('month', sale_date) AS DATE) AS month,
       COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS lines
FROM store_transactions GROUP BY 1, 2
"""

STORE_MONTHLY_REVENUE_SQL = f"""
WITH {_DISTINCT_COMPLETED}
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, channel_id, MAX(channel_name) AS channel_name,
       CAST(SUM(quantity * unit_price) AS DECIMAL(18,2)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units,
       COUNT(*) AS lines
FROM completed GROUP BY 1, 2
"""
