"""Synthetic population built from the most common registered names.

A pool of the most frequent names is drawn with replacement into a large
table of people, each with a random education level, country and birth year.
Draws are hashes of the person id, so the table is identical for a given seed
whatever the partitioning.  Follow-up questions (born since 2000, a birth
cohort, generations per country) are answered both through the DataFrame
API and through SQL on a registered view, and the two answers are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.quality import check_agree
from strata.operators.ranking import top_k
from strata.operators.synthetic import draw_from_pool, random_choice, uniform_int, weighted_label
from strata.session import run_path
from strata.sources.files import read_lines, write_lines, write_report
from strata.sources.tables import read_table

POPULATION_SIZE = 10_000_000
POOL_SIZE = 3_000
SEED = 40

# Education levels and their probabilities; the rest is the last level.
EDUCATION_WEIGHTS = [("Fundamental", 0.33), ("Médio", 0.442)]
EDUCATION_DEFAULT = "Superior"

# Countries drawn uniformly.
COUNTRIES = ["Brasil", "Argentina", "Uruguai", "Paraguai", "Chile", "Peru", "Colômbia",
             "Venezuela", "Equador", "Bolívia", "Suriname", "Guiana", "Guiana Francesa"]

# Birth years are uniform over this inclusive range.
BIRTH_YEARS = (1945, 2009)

# Generations by inclusive birth-year range; any other year gets the default.
GENERATIONS = [("Baby Boomers", 1944, 1964), ("Geração X", 1965, 1979), ("Millennials", 1980, 1994)]
GENERATION_DEFAULT = "Geração Z"


def name_pool(names: DataFrame, size: int = POOL_SIZE) -> DataFrame:
    """The ``size`` names with most births (trimmed, upper-cased), numbered from 0."""
    cleaned = names.select(F.upper(F.trim("name")).alias("name"), "births").where(F.col("name").isNotNull())
    totals = cleaned.groupBy("name").agg(F.sum("births").alias("total"))
    top = top_k(totals, [F.col("total").desc(), F.col("name")], size, rank_col="pool_index")
    return top.select((F.col("pool_index") - 1).alias("pool_index"), "name")


def people_enriched(spark: SparkSession, names: DataFrame, n: int = POPULATION_SIZE,
                    seed: int = SEED) -> DataFrame:
    """The synthetic population: ids, pool names and hashed random attributes."""
    people = draw_from_pool(spark, n, name_pool(names), "pool_index", "name", seed)
    return people.select(
        "person_id", "name",
        weighted_label("person_id", seed, "education", EDUCATION_WEIGHTS, EDUCATION_DEFAULT).alias("education"),
        random_choice("person_id", seed, "country", COUNTRIES).alias("country"),
        uniform_int("person_id", seed, "birth_year", BIRTH_YEARS[0], BIRTH_YEARS[1] + 1).alias("birth_year"))


def generation(year: F.Column) -> F.Column:
    """Generation label of a birth year; years outside the ranges get the default."""
    expr = None
    for label, lo, hi in GENERATIONS:
        cond = year.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(GENERATION_DEFAULT))


def people_born_since(spark: SparkSession, people: DataFrame, year: int = 2000,
                      view: str = "people") -> DataFrame:
    """People born in ``year`` or later, checked against the same SQL query."""
    api = people.where(F.col("birth_year") >= year)
    people.createOrReplaceTempView(view)
    sql = spark.sql(f"SELECT * FROM {view} WHERE birth_year >= {int(year)}")
    check_agree(api, sql)
    return api


def people_cohort_count(spark: SparkSession, people: DataFrame, lo: int = 1980, hi: int = 1994,
                        view: str = "people") -> DataFrame:
    """Number of people born in ``lo``..``hi``, checked against SQL."""
    api = people.where(F.col("birth_year").between(lo, hi)).agg(F.count(F.lit(1)).alias("millennials"))
    people.createOrReplaceTempView(view)
    sql = spark.sql(f"SELECT COUNT(*) AS millennials FROM {view} "
                    f"WHERE birth_year BETWEEN {int(lo)} AND {int(hi)}")
    check_agree(api, sql)
    return api


def generations_by_country(people: DataFrame) -> DataFrame:
    """People per country and generation."""
    return (people.groupBy("country", generation(F.col("birth_year")).alias("generation"))
            .agg(F.count(F.lit(1)).alias("people"))
            .orderBy("country", "generation"))


def write_population(people: DataFrame, path: str) -> DataFrame:
    """Write ``people`` under ``path`` as the table ``population`` and its names as ``names_txt``; return the table.

    The names are taken from the written table, so people are drawn once.
    """
    written = write_report(people, f"{path}/population")
    write_lines(written, f"{path}/names_txt", "name", ["person_id"], single_file=False)
    return written


def population_name_counts(names: DataFrame, people: DataFrame) -> DataFrame:
    """People per name, counted from the exported lines (column ``value``) and checked against the table."""
    counts = names.groupBy(F.col("value").alias("name")).agg(F.count("*").alias("people"))
    check_agree(counts, people.groupBy("name").agg(F.count("*").alias("people")))
    return counts


# ---- jobs over a folder of raw tables --------------------------------------

def _people(spark: SparkSession, root: str) -> DataFrame:
    return people_enriched(spark, read_table(spark, root, "birth_names"))


def people_enriched_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the population as a Parquet table, and its names as text with one on each line."""
    return write_population(_people(spark, root), run_path(spark, "people"))


def population_name_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Export a population, read its names back from the text file and count the people of each name."""
    folder = run_path(spark, "people")
    people = write_population(_people(spark, root), folder)
    return population_name_counts(read_lines(spark, f"{folder}/names_txt", line_sep="\n"), people)


def people_born_since_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``people_born_since`` over the raw tables in ``root``."""
    return people_born_since(spark, _people(spark, root))


def people_cohort_count_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``people_cohort_count`` over the raw tables in ``root``."""
    return people_cohort_count(spark, _people(spark, root))


def generations_by_country_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``generations_by_country`` over the raw tables in ``root``."""
    return generations_by_country(_people(spark, root))
