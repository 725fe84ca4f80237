"""Car rentals: normalise the wide rental rows into entity tables and a star.

Each wide row carries a rental plus its customer, car, fuel and seller.  The
split keeps one row per entity id; where an id carries differing attributes
the values of its latest rental (by start, then rental id) win, chosen with a
``max`` aggregate so popular cars or customers are reduced map-side.  Repeated
rows don't change a maximum, which Spark knows (not so of ``max_by``): it then
leaves out the shuffle that would remove them first.  The constraint report
lists what blocks a clean split: repeated rows, ids with conflicting attributes
and unreadable dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import run_path
from strata.sources.files import write_report
from strata.sources.tables import read_table

# Attribute columns of each entity split out of the wide rows, keyed by id.
ENTITIES = {
    "customer": ("customer_id", ["customer_name", "customer_city", "customer_state", "customer_country"]),
    "car": ("car_id", ["car_class", "car_brand", "car_model", "car_year", "fuel_id"]),
    "fuel": ("fuel_id", ["fuel_type"]),
    "seller": ("seller_id", ["seller_name", "seller_sex", "seller_state"]),
}
FACT_COLUMNS = ["rental_id", "customer_id", "car_id", "seller_id", "car_km", "rental_date", "rental_time",
                "return_date", "return_time", "daily_count", "daily_rate"]


def parse_date(text: Column) -> Column:
    """A real calendar date from ``yyyyMMdd`` text, else NULL."""
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def date_time(date_text: Column, time_text: Column) -> Column:
    """Zone-less timestamp from ``yyyyMMdd`` and ``H:mm`` texts; NULL if either is invalid."""
    day = parse_date(date_text)
    hour = F.regexp_extract(time_text, r"^([0-9]{1,2}):([0-9]{2})$", 1)
    minute = F.regexp_extract(time_text, r"^([0-9]{1,2}):([0-9]{2})$", 2)
    valid = day.isNotNull() & (hour != "") & (hour.cast("int") < 24) & (minute.cast("int") < 60)
    return F.when(valid, F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                              hour.cast("int"), minute.cast("int"), F.lit(0)))


def _start() -> Column:
    return date_time(F.col("rental_date"), F.col("rental_time"))


def _latest_key() -> Column:
    """Sort key for "latest rental": unparsable starts first, then start, then id."""
    start = _start()
    return F.struct(start.isNotNull().alias("k0"),
                    F.coalesce(start, F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")).alias("k1"),
                    F.col("rental_id").alias("k2"))


def distinct_rentals(rentals: DataFrame) -> DataFrame:
    """The wide rental rows with verbatim repeats removed."""
    return rentals.distinct()


def entity_table(rentals: DataFrame, entity: str, deduplicated: bool = False) -> DataFrame:
    """One row per id of ``entity`` with the attributes of its latest rental.

    ``deduplicated`` says the rows are already distinct (e.g. a written
    distinct copy).
    """
    key, attrs = ENTITIES[entity]
    rows = rentals if deduplicated else distinct_rentals(rentals)
    latest = rows.groupBy(key).agg(F.max(F.struct(_latest_key().alias("o"), F.struct(*attrs).alias("a"))).alias("r"))
    return latest.select(key, *[F.col(f"r.a.{c}").alias(c) for c in attrs])


def rental_facts(rentals: DataFrame, deduplicated: bool = False) -> DataFrame:
    """One row per rental with keys, parsed times, mileage and exact amount."""
    # Rows are compared column by column: those behind the last one kept decide nothing.
    last = max(rentals.columns.index(c) for c in FACT_COLUMNS)
    rentals = rentals.select(rentals.columns[:last + 1])
    distinct = rentals if deduplicated else distinct_rentals(rentals)
    others = [c for c in distinct.columns if c != "rental_id"]
    latest = distinct.groupBy("rental_id").agg(
        F.max(F.struct(_latest_key().alias("o"), F.struct(*others).alias("rest"))).alias("r"))
    r = latest.select("rental_id", "r.rest.*")
    return r.select(
        "rental_id", "customer_id", "car_id", "seller_id", "car_km",
        date_time(F.col("rental_date"), F.col("rental_time")).alias("rental_start"),
        date_time(F.col("return_date"), F.col("return_time")).alias("return_at"),
        "daily_count", "daily_rate",
        (F.col("daily_count").cast("decimal(20,0)") * F.col("daily_rate")).cast("decimal(18,2)").alias("total_amount"))


def rental_car_dimension(rentals: DataFrame, deduplicated: bool = False) -> DataFrame:
    """The car table with its fuel type folded in."""
    cars = entity_table(rentals, "car", deduplicated)
    fuels = entity_table(rentals, "fuel", deduplicated)
    return cars.join(fuels, "fuel_id").select("car_id", "car_class", "car_brand", "car_model",
                                              "car_year", "fuel_id", "fuel_type")


def rental_revenue_by_month(facts: DataFrame, car_dimension: DataFrame) -> DataFrame:
    """Rentals, revenue and days per start month and car class."""
    joined = facts.where(F.col("rental_start").isNotNull()).join(car_dimension.select("car_id", "car_class"), "car_id")
    return joined.groupBy(F.trunc(F.to_date("rental_start"), "month").alias("month"), "car_class").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.sum("total_amount").cast("decimal(18,2)").alias("revenue"),
        F.sum("daily_count").cast("bigint").alias("days"))


def seller_revenue(facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Rentals, days and revenue per seller from the star (facts aggregated before the join)."""
    per = facts.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("rentals"), F.sum("daily_count").cast("bigint").alias("days"),
        F.sum("total_amount").cast("decimal(18,2)").alias("revenue"))
    return per.join(sellers.select("seller_id", "seller_name", "seller_state"), "seller_id", "left").select(
        "seller_id", "seller_name", "seller_state", "rentals", "days", "revenue")


def rental_constraint_violations(rentals: DataFrame) -> DataFrame:
    """Repeated rows, conflicting entity attributes and bad dates, counted."""
    distinct = distinct_rentals(rentals)
    unique = distinct.agg(F.count(F.lit(1))).scalar()
    repeated = rentals.agg(F.count(F.lit(1)).alias("total")).select(
        F.lit("rental").alias("entity"), F.lit("repeated_row").alias("check_name"),
        (F.col("total") - unique).cast("bigint").alias("violations"))
    parts = [repeated]
    rental_attrs = [c for c in distinct.columns if c != "rental_id"]
    specs = {"rental": ("rental_id", rental_attrs), **ENTITIES}
    for entity, (key, attrs) in specs.items():
        combos = distinct.select(key, *attrs).distinct()
        conflicted = combos.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        parts.append(conflicted.agg(F.count(F.lit(1)).cast("bigint").alias("violations")).select(
            F.lit(entity).alias("entity"), F.lit("conflict").alias("check_name"), "violations"))
    bad = distinct.where(parse_date(F.col("rental_date")).isNull() | parse_date(F.col("return_date")).isNull())
    parts.append(bad.agg(F.count_distinct("rental_id").cast("bigint").alias("violations")).select(
        F.lit("rental").alias("entity"), F.lit("bad_date").alias("check_name"), "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("violations") > 0)


# ---- jobs over a folder of raw tables --------------------------------------

def _rentals(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "car_rentals")


def _entity_job(entity: str):
    """A job that splits the ``entity`` table out of the wide rental rows and writes it."""
    def run(spark: SparkSession, root: str) -> DataFrame:
        table = entity_table(_rentals(spark, root), entity)
        return write_report(table, run_path(spark, "rentals", "normalised", f"{entity}s"))
    run.__name__ = f"rental_{entity}s_job"
    run.__doc__ = f"Split the {entity} table out of the wide rental rows and write it."
    return run


rental_customers_job = _entity_job("customer")
rental_cars_job = _entity_job("car")
rental_fuels_job = _entity_job("fuel")
rental_sellers_job = _entity_job("seller")


def rental_facts_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``rental_facts`` over the raw tables in ``root``."""
    return write_report(rental_facts(_rentals(spark, root)),
                        run_path(spark, "rentals", "normalised", "rentals"))


def rental_constraint_violations_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``rental_constraint_violations`` over the raw tables in ``root``."""
    return write_report(rental_constraint_violations(_rentals(spark, root)),
                        run_path(spark, "rentals", "constraint_violations"))


def rental_car_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the star (fact plus customer, car and seller dimensions); return the car dimension."""
    star = run_path(spark, "rentals", "star")
    rentals = _rentals(spark, root)
    write_report(rental_facts(rentals), f"{star}/fact_rental")
    write_report(entity_table(rentals, "customer"), f"{star}/dim_customer")
    write_report(entity_table(rentals, "seller"), f"{star}/dim_seller")
    return write_report(rental_car_dimension(rentals), f"{star}/dim_car")


def rental_seller_revenue_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``rental_seller_revenue`` over the raw tables in ``root``."""
    rentals = _rentals(spark, root)
    return seller_revenue(rental_facts(rentals), entity_table(rentals, "seller"))


def rental_revenue_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``rental_revenue_by_month`` over the raw tables in ``root``."""
    rentals = _rentals(spark, root)
    return rental_revenue_by_month(rental_facts(rentals), rental_car_dimension(rentals))


# ---- the same tables in SQL, used as an independent check -------------------

RENTALS_CTE = r"""
d AS (SELECT DISTINCT * FROM car_rentals),
s AS (SELECT *,
        CASE WHEN regexp_matches(rental_date, '^[0-9]{8}$') AND regexp_matches(rental_time, '^[0-9]{1,2}:[0-9]{2}$')
             THEN try_strptime(rental_date || ' ' || lpad(rental_time, 5, '0'), '%Y%m%d %H:%M') END AS start_ts,
        CASE WHEN regexp_matches(return_date, '^[0-9]{8}$') AND regexp_matches(return_time, '^[0-9]{1,2}:[0-9]{2}$')
             THEN try_strptime(return_date || ' ' || lpad(return_time, 5, '0'), '%Y%m%d %H:%M') END AS return_ts
      FROM d)
"""


def _entity_sql(entity: str) -> str:
    key, attrs = ENTITIES[entity]
    cols = ", ".join(f"a.{c} AS {c}" for c in attrs)
    packed = ", ".join(attrs)
    return f"""WITH {RENTALS_CTE}
SELECT {key}, {cols} FROM (
  SELECT {key}, arg_max(struct_pack({packed}),
                        (start_ts IS NOT NULL, coalesce(start_ts, TIMESTAMP '0001-01-01'), rental_id)) AS a
  FROM s GROUP BY {key})
"""


RENTAL_CUSTOMERS_SQL = _entity_sql("customer")
RENTAL_CARS_SQL = _entity_sql("car")
RENTAL_FUELS_SQL = _entity_sql("fuel")
RENTAL_SELLERS_SQL = _entity_sql("seller")

RENTAL_FACTS_SQL = f"""WITH {RENTALS_CTE},
r AS (SELECT rental_id, arg_max(s, (start_ts IS NOT NULL, coalesce(start_ts, TIMESTAMP '0001-01-01'), s)) AS x
      FROM s GROUP BY rental_id)
SELECT rental_id, x.customer_id AS customer_id, x.car_id AS car_id, x.seller_id AS seller_id, x.car_km AS car_km,
       x.start_ts AS rental_start, x.return_ts AS return_at, x.daily_count AS daily_count,
       x.daily_rate AS daily_rate, CAST(x.daily_count * x.daily_rate AS DECIMAL(18,2)) AS total_amount
FROM r
"""

RENTAL_CAR_DIMENSION_SQL = f"""WITH cars AS ({RENTAL_CARS_SQL}), fuels AS ({RENTAL_FUELS_SQL})
SELECT car_id, car_class, car_brand, car_model, car_year, fuel_id, fuel_type FROM cars JOIN fuels USING (fuel_id)
"""

RENTAL_REVENUE_BY_MONTH_SQL = f"""WITH facts AS ({RENTAL_FACTS_SQL}), dim AS ({RENTAL_CAR_DIMENSION_SQL})
SELECT CAST(date_trunc('month', rental_start) AS DATE) AS month, car_class, COUNT(*) AS rentals,
       CAST(SUM(total_amount) AS DECIMAL(18,2)) AS revenue, CAST(SUM(daily_count) AS BIGINT) AS days
FROM facts JOIN dim USING (car_id) WHERE rental_start IS NOT NULL GROUP BY ALL
"""

RENTAL_SELLER_REVENUE_SQL = f"""WITH facts AS ({RENTAL_FACTS_SQL}), sellers AS ({RENTAL_SELLERS_SQL})
SELECT f.seller_id, s.seller_name, s.seller_state, COUNT(*) AS rentals, CAST(SUM(f.daily_count) AS BIGINT) AS days,
       CAST(SUM(f.total_amount) AS DECIMAL(18,2)) AS revenue
FROM facts f LEFT JOIN sellers s USING (seller_id) GROUP BY f.seller_id, s.seller_name, s.seller_state
"""
