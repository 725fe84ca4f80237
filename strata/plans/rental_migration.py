"""Moves the wide rental table of a database to normalised tables, in steps that can be stopped anywhere.

The new rental table takes the name of the original one.  So the original is
renamed before the new table is filled, and it is dropped last, after every
foreign key was found to resolve.  Until then all rows can be read from it, and a
migration that was stopped is finished by the next one with the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from strata.plans.rentals import RENTAL_CAR_DIMENSION_SQL, RENTAL_CUSTOMERS_SQL, RENTAL_FACTS_SQL, RENTAL_SELLERS_SQL
from strata.plans.rentals import entity_table, rental_facts
from strata.session import run_path
from strata.sources.tables import table_path

ORIGINAL, RETIRED = "rentals", "rentals_wide"

# The entity tables, filled in this order, and the rental table that refers to them.
ENTITY_TABLES = {
    "fuels": ("fuel", "fuel_id BIGINT, fuel_type STRING"),
    "cars": ("car", "car_id BIGINT, car_class STRING, car_brand STRING, car_model STRING, car_year BIGINT, "
                    "fuel_id BIGINT"),
    "customers": ("customer", "customer_id BIGINT, customer_name STRING, customer_city STRING, "
                              "customer_state STRING, customer_country STRING"),
    "sellers": ("seller", "seller_id BIGINT, seller_name STRING, seller_sex SMALLINT, seller_state STRING"),
}
RENTAL_COLUMNS = ("rental_id BIGINT, customer_id BIGINT, car_id BIGINT, seller_id BIGINT, car_km BIGINT, "
                  "rental_start TIMESTAMP_NTZ, return_at TIMESTAMP_NTZ, daily_count BIGINT, "
                  "daily_rate DECIMAL(18,2), total_amount DECIMAL(18,2)")
FOREIGN_KEYS = [("cars", "fuel_id", "fuels"), (ORIGINAL, "car_id", "cars"), (ORIGINAL, "customer_id", "customers"),
                (ORIGINAL, "seller_id", "sellers")]


def fill_table(name: str, columns: str, rows: DataFrame) -> None:
    """Create the table ``name`` with declared ``columns`` unless it exists, and replace its rows."""
    spark = rows.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet")
    rows.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)


def unresolved_keys(spark: SparkSession, database: str) -> dict[str, int]:
    """How many distinct keys of each foreign key have no row in the table that they refer to."""
    counts = {}
    for table, key, target in FOREIGN_KEYS:
        missing = spark.table(f"{database}.{table}").select(key).distinct().join(
            spark.table(f"{database}.{target}"), key, "left_anti")
        counts[f"{table}.{key}"] = missing.count()
    return {name: n for name, n in counts.items() if n}


def migration_steps(spark: SparkSession, database: str) -> Iterator[str]:
    """Migrate ``database``, naming each step when it is done.

    Starts from the wide table ``rentals``, or from where an earlier migration was
    stopped.  A migrated database is left as it is.  The wide table must be an
    external one, so that dropping it leaves its files alone.
    """
    original, retired = f"{database}.{ORIGINAL}", f"{database}.{RETIRED}"
    source = retired if spark.catalog.tableExists(retired) else original
    wide = spark.table(source)
    if "customer_name" not in wide.columns:
        return
    if spark.catalog.getTable(source).tableType != "EXTERNAL":
        raise ValueError(f"{source} owns its files, which dropping it would delete; make it an external table")
    for table, (entity, columns) in ENTITY_TABLES.items():
        # repeated rows have the same attributes, so they needn't be removed first
        fill_table(f"{database}.{table}", columns, entity_table(wide, entity, deduplicated=True))
        yield f"filled {table}"
    if source == original:
        spark.sql(f"ALTER TABLE {original} RENAME TO {retired}")
        yield "renamed the original"
    fill_table(original, RENTAL_COLUMNS, rental_facts(spark.table(retired), deduplicated=True))
    yield "filled rentals"
    if missing := unresolved_keys(spark, database):
        raise ValueError(f"keys without a row in the table that they refer to: {missing}")
    yield "checked foreign keys"
    spark.sql(f"DROP TABLE {retired}")
    yield "dropped the original"


def wide_rentals(spark: SparkSession, database: str) -> DataFrame:
    """The rentals of a migrated ``database`` with the columns of all tables."""
    return spark.sql(f"""
        SELECT rental_id, car_km, rental_start, return_at, daily_count, daily_rate,
               customer_id, customer_name, customer_city, customer_state, customer_country,
               car_id, car_class, car_brand, car_model, car_year, fuel_id, fuel_type,
               seller_id, seller_name, seller_sex, seller_state
        FROM {database}.{ORIGINAL} JOIN {database}.customers USING (customer_id) JOIN {database}.cars USING (car_id)
             JOIN {database}.fuels USING (fuel_id) JOIN {database}.sellers USING (seller_id)""")


def rental_schema_migration_job(spark: SparkSession, root: str) -> DataFrame:
    """Migrate the raw rental table in a database of its own for each run, and read its rows back."""
    database = f"rentals_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{run_path(spark, 'rentals', 'migrated')}'")
    spark.catalog.createTable(f"{database}.{ORIGINAL}", path=table_path(root, "car_rentals"), source="parquet")
    for _ in migration_steps(spark, database):
        pass
    return wide_rentals(spark, database)


# ---- the same rows in SQL, used as an independent check ----------------------

RENTAL_SCHEMA_MIGRATION_SQL = f"""
WITH facts AS ({RENTAL_FACTS_SQL}), customers AS ({RENTAL_CUSTOMERS_SQL}), cars AS ({RENTAL_CAR_DIMENSION_SQL}),
     sellers AS ({RENTAL_SELLERS_SQL})
SELECT rental_id, car_km, rental_start, return_at, daily_count, daily_rate,
       customer_id, customer_name, customer_city, customer_state, customer_country,
       car_id, car_class, car_brand, car_model, car_year, fuel_id, fuel_type,
       seller_id, seller_name, seller_sex, seller_state
FROM facts JOIN customers USING (customer_id) JOIN cars USING (car_id) JOIN sellers USING (seller_id)
"""
