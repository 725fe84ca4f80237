"""Birth-name registry: counts per year and sex, top names, decade leaders.

Rows count as they are (repeats included).  "Most registered" questions that
have one winner per small key set (per sex) are answered with a distributed
arg-max (``min`` over a struct of the sort keys), so no single task ever holds
all names of one sex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.aggregates import ordered_list
from strata.operators.ranking import top_k, top_n_per_group
from strata.session import output_path
from strata.sources.files import write_partitioned_json
from strata.sources.tables import read_table


def names_upper(names: DataFrame) -> DataFrame:
    """Names upper-cased (no trimming), other columns unchanged."""
    return names.select(F.upper("name").alias("name"), "sex", "year", "births")


def names_by_year_sex(names: DataFrame) -> DataFrame:
    """Non-null names per year and sex (NULL sex is a group)."""
    return names.groupBy("year", "sex").agg(F.count("name").alias("names"))


def names_top_by_sex(names: DataFrame, sexes: tuple[str, ...] = ("F", "M")) -> DataFrame:
    """Per sex, the upper-cased name and year with most rows."""
    counted = (names.where(F.col("sex").isin(*sexes) & F.col("name").isNotNull())
               .groupBy("sex", F.upper("name").alias("name"), "year")
               .agg(F.count(F.lit(1)).alias("row_count")))
    best = counted.groupBy("sex").agg(
        F.min(F.struct((-F.col("row_count")).alias("neg"), "name", "year")).alias("b"))
    return best.select("sex", "b.name", "b.year", (-F.col("b.neg")).alias("row_count"))


def names_earliest_totals(names: DataFrame, k: int = 10) -> DataFrame:
    """The earliest year and sex groups with their row counts."""
    counted = names.groupBy("year", "sex").agg(F.count(F.lit(1)).alias("row_count"))
    ranked = top_k(counted, [F.col("year"), F.col("sex").asc_nulls_last()], k, rank_col="position")
    return ranked.select(F.col("position").cast("int"), "year", "sex", "row_count")


def names_top3_by_decade(names: DataFrame, since: int = 1950, n: int = 3) -> DataFrame:
    """Each decade's three most registered names as 'NAME (n), ...'."""
    cleaned = names.select(F.upper(F.trim("name")).alias("name"),
                           (F.col("year") - F.pmod("year", F.lit(10))).alias("decade"), "births")
    cleaned = cleaned.where(F.col("name").isNotNull() & (F.col("decade") >= since))
    totals = cleaned.groupBy("decade", "name").agg(F.sum("births").alias("total"))
    top = top_n_per_group(totals, ["decade"], [F.col("total").desc(), F.col("name")], n)
    label = F.format_string("%s (%d)", F.col("name"), F.col("total"))
    out = ordered_list(top, ["decade"], label, [F.col("rank")], ", ", "top_names")
    return out.select(F.col("decade").cast("int"), "top_names").orderBy("decade")


def births_by_decade_sex(names: DataFrame) -> DataFrame:
    """Registered births (the count column summed, not rows) per decade and sex."""
    decade = (F.col("year") - F.pmod("year", F.lit(10))).cast("int").alias("decade")
    return names.groupBy(decade, "sex").agg(F.sum("births").cast("bigint").alias("births"),
                                            F.count(F.lit(1)).alias("rows"))


# ---- jobs over a folder of raw tables --------------------------------------

def _names(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "birth_names")


def names_upper_export_job(spark: SparkSession, root: str) -> DataFrame:
    """Upper-case names, show schema and count, write JSON by sex then year."""
    upper = names_upper(_names(spark, root))
    upper.printSchema()
    print(f"rows: {upper.count()}")
    path = output_path(spark, "names", "upper_json")
    write_partitioned_json(upper, path, ["sex", "year"])
    return upper


def names_by_year_sex_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``names_by_year_sex`` over the raw tables in ``root``."""
    return names_by_year_sex(_names(spark, root))


def names_top_by_sex_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``names_top_by_sex`` over the raw tables in ``root``."""
    return names_top_by_sex(_names(spark, root))


def names_earliest_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``names_earliest_totals`` over the raw tables in ``root``."""
    return names_earliest_totals(_names(spark, root))


def births_by_decade_sex_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``births_by_decade_sex`` over the raw tables in ``root``."""
    return births_by_decade_sex(_names(spark, root))


def names_top3_by_decade_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``names_top3_by_decade`` over the raw tables in ``root``."""
    return names_top3_by_decade(_names(spark, root))


# ---- the same questions in SQL, used as an independent check ----------------

NAMES_UPPER_EXPORT_SQL = "SELECT upper(name) AS name, sex, year, births FROM birth_names"

NAMES_BY_YEAR_SEX_SQL = "SELECT year, sex, COUNT(name) AS names FROM birth_names GROUP BY year, sex"

NAMES_TOP_BY_SEX_SQL = """
WITH c AS (SELECT sex, upper(name) AS name, year, COUNT(*) AS row_count FROM birth_names
           WHERE sex IN ('F', 'M') AND name IS NOT NULL GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sex ORDER BY row_count DESC, name, year) AS rn FROM c)
SELECT sex, name, year, row_count FROM r WHERE rn = 1
"""

NAMES_EARLIEST_TOTALS_SQL = """
WITH c AS (SELECT year, sex, COUNT(*) AS row_count FROM birth_names GROUP BY year, sex)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY year, sex NULLS LAST) AS INTEGER) AS position, year, sex, row_count
FROM c ORDER BY position LIMIT 10
"""

NAMES_TOP3_BY_DECADE_SQL = """
WITH c AS (SELECT upper(trim(name)) AS name, year - year % 10 AS decade, births FROM birth_names
           WHERE name IS NOT NULL),
t AS (SELECT decade, name, SUM(births) AS total FROM c WHERE decade >= 1950 GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY decade ORDER BY total DESC, name) AS rn FROM t)
SELECT CAST(decade AS INTEGER) AS decade,
       string_agg(name || ' (' || CAST(total AS VARCHAR) || ')', ', ' ORDER BY rn) AS top_names
FROM r WHERE rn <= 3 GROUP BY decade
"""

BIRTHS_BY_DECADE_SEX_SQL = """
SELECT CAST(year - year % 10 AS INTEGER) AS decade, sex, CAST(SUM(births) AS BIGINT) AS births, COUNT(*) AS rows
FROM birth_names GROUP BY 1, 2
"""
