"""Name registry, synthetic population and text jobs."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from strata.plans import names, people, text
from strata.sources.files import read_lines
from tests.conftest import assert_same, duck

NAME_CASES = [
    (names.names_upper_export_job, names.NAMES_UPPER_EXPORT_SQL),
    (names.names_by_year_sex_job, names.NAMES_BY_YEAR_SEX_SQL),
    (names.names_top_by_sex_job, names.NAMES_TOP_BY_SEX_SQL),
    (names.names_earliest_totals_job, names.NAMES_EARLIEST_TOTALS_SQL),
    (names.names_top3_by_decade_job, names.NAMES_TOP3_BY_DECADE_SQL),
    (text.word_count_job, text.WORD_COUNT_SQL),
    (names.births_by_decade_sex_job, names.BIRTHS_BY_DECADE_SEX_SQL),
]


@pytest.mark.parametrize("job,sql", NAME_CASES, ids=[c[0].__name__ for c in NAME_CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_names_match_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), duck(root).execute(sql).df())


def test_population_is_partitioning_independent_and_in_proportion(spark, sf001):
    src = spark.read.parquet(os.path.join(sf001, "birth_names.parquet"))
    a = people.people_enriched(spark, src, n=200_000)
    b = people.people_enriched(spark, src.repartition(7), n=200_000).repartition(5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    shares = {r["education"]: r["n"] / 200_000 for r in a.groupBy("education").agg(F.count("*").alias("n")).collect()}
    assert abs(shares["Fundamental"] - 0.33) < 0.003 and abs(shares["Médio"] - 0.442) < 0.003
    years = a.agg(F.min("birth_year"), F.max("birth_year")).first()
    assert tuple(years) == (1945, 2009)
    assert a.select("country").distinct().count() == 13
    pool = people.name_pool(src).count()
    assert a.select("name").distinct().count() <= min(pool, 3000)


def test_generation_labels(spark):
    df = spark.createDataFrame([(1943,), (1944,), (1964,), (1965,), (1980,), (1994,), (1995,), (None,)],
                               "birth_year int")
    got = [r[0] for r in df.select(people.generation(F.col("birth_year"))).collect()]
    assert got == ["Geração Z", "Baby Boomers", "Baby Boomers", "Geração X", "Millennials",
                   "Millennials", "Geração Z", "Geração Z"]


def test_sql_and_dataframe_agree(spark, sf001):
    src = spark.read.parquet(os.path.join(sf001, "birth_names.parquet"))
    pop = people.people_enriched(spark, src, n=50_000)
    since = people.people_born_since(spark, pop)
    assert since.where(F.col("birth_year") < 2000).count() == 0
    cohort = people.people_cohort_count(spark, pop).first()[0]
    assert cohort == pop.where(F.col("birth_year").between(1980, 1994)).count()


def test_word_profile_brute_force(spark):
    # made-up texts for the test: accents, one-letter words, mixed case, NULL
    docs = [(1, "Ana viu a arara. Ótimo, Level level!"), (2, None), (3, "ÉÉ ee oo xyz ÀbA")]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r["doc_id"]: (r["vowels"], r["palindromes"]) for r in text.word_profile(df).collect()}
    import regex
    for doc_id, t in docs:
        t = t or ""
        vowels = sum(ch in "aeiouAEIOU" for ch in t)
        pals = sum(w == w[::-1] for w in regex.findall(r"\p{L}+", t))
        assert got[doc_id] == (vowels, pals)


def test_names_read_back_from_lines_are_those_of_the_table(spark, scratch):
    names = ["MARY, ANN", 'SAY "HI"', "007", " X ", "", "É", "A\rB"]
    population = spark.createDataFrame([(i, names[i * i % 7]) for i in range(100)], "person_id long, name string")
    written = people.write_population(population, f"{scratch}/some_people")
    lines = read_lines(spark, f"{scratch}/some_people/names_txt", line_sep="\n")
    counts = {r.name: r.people for r in people.population_name_counts(lines, written).collect()}
    assert counts == Counter(names[i * i % 7] for i in range(100))
    with pytest.raises(AssertionError):
        people.population_name_counts(lines.where("value <> '007'"), written)


def test_an_earlier_population_stays_readable(spark, scratch, monkeypatch):
    monkeypatch.setattr(people, "_people", lambda s, root: s.range(5).selectExpr("id AS person_id", "'A' AS name"))
    first = people.people_enriched_job(spark, "")
    assert people.people_enriched_job(spark, "").count() == first.count() == 5
