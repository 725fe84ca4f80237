"""Use of the rental fleet: on how many days of a month each car was out, and on how many it was rented twice at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.rentals import RENTAL_FACTS_SQL, rental_facts
from strata.session import run_path
from strata.sources.files import write_report
from strata.sources.tables import read_table


def fleet_utilisation(facts: DataFrame) -> DataFrame:
    """One row per car and month with a day taken.

    A rental takes its days up to, but not including, the day of its return; one that ends on the day it began takes
    that day.  Rentals without a start or return, or that end before they start, drop out.

    Each rental becomes one row a month, and each car's month is 31 counters.  These combine before the shuffle, so
    neither long rentals nor a car with very many of them make a large group.
    """
    start, end = F.to_date("rental_start"), F.to_date("return_at")
    taken = facts.where("return_at >= rental_start").select(
        "car_id", start.alias("first"), F.when(start == end, start).otherwise(F.date_sub(end, 1)).alias("last"))
    months = taken.withColumn("month", F.explode(F.sequence(
        F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))))
    spans = months.select("car_id", "month", F.day(F.greatest("first", "month")).alias("lo"),
                          F.day(F.least("last", F.last_day("month"))).alias("hi"))
    days = range(1, 32)
    counted = spans.groupBy("car_id", "month").agg(
        F.count(F.lit(1)).alias("rentals"), *[F.count_if(F.lit(d).between(F.col("lo"), F.col("hi"))).alias(f"d{d}") for d in days])

    def days_with(rentals: int) -> F.Column:
        return F.size(F.filter(F.array(*[f"d{d}" for d in days]), lambda n: n >= rentals)).cast("bigint")

    return counted.select("car_id", "month", "rentals", days_with(1).alias("days_out"), days_with(2).alias("days_double"))


def rental_fleet_utilisation_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the monthly use of every car."""
    facts = rental_facts(read_table(spark, root, "car_rentals"))
    return write_report(fleet_utilisation(facts), run_path(spark, "rentals", "fleet_utilisation"))


RENTAL_FLEET_UTILISATION_SQL = f"""WITH facts AS ({RENTAL_FACTS_SQL}),
days AS (SELECT rental_id, car_id, unnest(generate_series(
           date_trunc('day', rental_start),
           greatest(date_trunc('day', rental_start), date_trunc('day', return_at) - INTERVAL 1 DAY),
           INTERVAL 1 DAY)) AS day
         FROM facts WHERE return_at >= rental_start),
per_day AS (SELECT car_id, day, COUNT(*) AS n FROM days GROUP BY car_id, day),
per_month AS (SELECT car_id, CAST(date_trunc('month', day) AS DATE) AS month, COUNT(DISTINCT rental_id) AS rentals
              FROM days GROUP BY ALL)
SELECT m.car_id, m.month, m.rentals, COUNT(*) AS days_out, COUNT(*) FILTER (n > 1) AS days_double
FROM per_month m JOIN per_day d ON m.car_id = d.car_id AND m.month = CAST(date_trunc('month', d.day) AS DATE)
GROUP BY ALL
"""
