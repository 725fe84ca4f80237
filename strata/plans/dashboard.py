"""Dashboard datasets over the refined child-cast model.

Child titles are the titles with at least one child credit; child actors are
the distinct people with one.  Each dataset here is one visual's table:
distinct-title counts per dimension, age distributions, rankings and KPIs.
Distinct counts run as Spark's two-level distinct aggregation; order
statistics use exact per-group value counts (ages are a small domain), and
full rankings use the distributed numbering operator.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.arrays import split_in_thirds
from strata.operators.aggregates import exact_quantiles
from strata.operators.ranking import change_from_previous, number_rows, top_k, top_n_per_group
from strata.plans import titles as T
from strata.sources.tables import read_table

KEY = T.TITLE_KEY

# Title columns that the fact carries where a dataset asks for them, so that it needn't join titles again.
OF_CREDITS = ("certification", "vote_average", "original_language")


@dataclass
class ChildModel:
    """The refined tables the dashboard reads."""

    fact: DataFrame          # child credits
    trusted: DataFrame       # trusted titles with what credits and this dataset need
    people: DataFrame        # trusted people

    @property
    def child_titles(self) -> DataFrame:
        return self.fact.select(*KEY).distinct()

    @property
    def child_actors(self) -> DataFrame:
        return self.fact.select("person_id").distinct()


def build_model(pages: DataFrame, profiles: DataFrame, columns: tuple[str, ...] = ()) -> ChildModel:
    """Trusted titles with ``columns``, trusted people and the child-cast fact from the raw tables.

    Naming the columns that a dataset needs keeps the others out of the scan and
    out of the de-duplication.
    """
    trusted = T.trusted_titles(pages, [*T.CREDIT_COLUMNS, *columns])
    people = T.people_trusted(profiles)
    return ChildModel(T.child_cast_fact(trusted, people, also=tuple(c for c in columns if c in OF_CREDITS)),
                      trusted, people)


def _distinct_titles(df: DataFrame, by: list[str], col: str = "titles") -> DataFrame:
    return df.groupBy(*by).agg(F.count_distinct(*KEY).alias(col))


def titles_by_country(m: ChildModel) -> DataFrame:
    """Distinct child titles per country of origin."""
    bridged = m.child_titles.join(T.country_bridge(m.trusted), KEY)
    return _distinct_titles(bridged, ["country"])


def titles_by_year(m: ChildModel) -> DataFrame:
    """Distinct child titles per release year."""
    return _distinct_titles(m.fact, ["release_year"])


def child_actors_by_year(m: ChildModel) -> DataFrame:
    """Distinct child actors per release year, and those whose first year it is."""
    years = m.fact.groupBy("person_id").agg(F.collect_set("release_year").alias("years"))
    active = years.select(F.explode("years").alias("release_year"), F.array_min("years").alias("first_year"))
    return active.groupBy("release_year").agg(
        F.count("*").alias("children"), F.count_if(F.col("release_year") == F.col("first_year")).alias("newcomers"))


def titles_by_type(m: ChildModel) -> DataFrame:
    """Distinct child titles per media type."""
    return _distinct_titles(m.fact, ["media_type"])


def keyword_frequency(m: ChildModel) -> DataFrame:
    """Child titles per keyword, numbered by frequency for a word cloud."""
    bridged = m.child_titles.join(T.keyword_bridge(m.trusted), KEY)
    counts = _distinct_titles(bridged, ["keyword"])
    ranked = number_rows(counts, [F.col("titles").desc(), F.col("keyword")], "rank")
    return ranked.select(F.col("rank").cast("int"), "keyword", "titles")


def cast_by_sex(m: ChildModel) -> DataFrame:
    """Distinct child actors per gender and their share of all child actors."""
    actors = m.fact.select("person_id", "gender").distinct()
    counts = actors.groupBy("gender").agg(F.count(F.lit(1)).alias("actors"))
    total = actors.select("person_id").distinct().agg(F.count(F.lit(1))).scalar()
    return counts.select("gender", "actors", (F.col("actors") * F.lit(100.0) / total).alias("share"))


def _decade(c: str) -> F.Column:
    return (F.col(c) - F.pmod(F.col(c), F.lit(10))).cast("int")


def titles_by_decade_type(m: ChildModel) -> DataFrame:
    """Distinct child titles per release decade and media type."""
    return _distinct_titles(m.fact.withColumn("decade", _decade("release_year")), ["decade", "media_type"])


def related_genres(m: ChildModel) -> DataFrame:
    """Child titles per genre, over every genre the child titles carry."""
    bridged = m.child_titles.join(T.genre_bridge(m.trusted), KEY)
    return _distinct_titles(bridged, ["genre"])


def age_box_by_type(m: ChildModel) -> DataFrame:
    """Minimum, quartiles and maximum of child-credit ages per media type."""
    probs = {"min_age": 0.0, "q1_age": 0.25, "median_age": 0.5, "q3_age": 0.75, "max_age": 1.0}
    return exact_quantiles(m.fact, ["media_type"], "age", probs)


def cast_most_titles(m: ChildModel, k: int = 10) -> DataFrame:
    """The child actors with most titles, split into films and series."""
    per = m.fact.groupBy("person_id").agg(
        F.max("person_name").alias("person_name"),
        F.count_distinct(F.when(F.col("media_type") == "movie", F.col("title_id"))).alias("films"),
        F.count_distinct(F.when(F.col("media_type") == "tv", F.col("title_id"))).alias("series"))
    per = per.withColumn("titles", F.col("films") + F.col("series"))
    ranked = top_k(per.select("person_id", "person_name", "films", "series", "titles"),
                   [F.col("titles").desc(), F.col("person_id")], k)
    return ranked.select(F.col("rank").cast("int"), "person_id", "person_name", "films", "series", "titles")


def mean_age_kpi(m: ChildModel) -> DataFrame:
    """Mean child age per release year and its change from the previous year present."""
    per_year = m.fact.groupBy("release_year").agg(F.avg("age").alias("mean_age"))
    return change_from_previous(per_year, "release_year", "mean_age", "change")


def film_cast_by_age(m: ChildModel) -> DataFrame:
    """Every child film credit, numbered youngest first."""
    films = m.fact.where(F.col("media_type") == "movie").select(
        "title_id", "title", "person_id", "person_name", "age")
    ranked = number_rows(films, [F.col("age"), F.col("title_id"), F.col("person_id")], "rank")
    return ranked.select(F.col("rank").cast("bigint"), "title_id", "title", "person_id", "person_name", "age")


def cast_popularity_profile(m: ChildModel) -> DataFrame:
    """Per child actor: popularity, mean child age and distinct titles."""
    return m.fact.groupBy("person_id").agg(
        F.max("person_name").alias("person_name"), F.max("popularity").alias("popularity"),
        F.avg("age").alias("mean_age"), F.count_distinct(*KEY).alias("titles"))


def keywords_by_decade(m: ChildModel, k: int = 5) -> DataFrame:
    """The five keywords on most child titles per decade, with their share."""
    decades = m.fact.select(*KEY, _decade("release_year").alias("decade")).distinct()
    bridged = decades.join(T.keyword_bridge(m.trusted), KEY)
    counts = _distinct_titles(bridged, ["decade", "keyword"])
    totals = counts.groupBy("decade").agg(F.sum("titles").alias("__total"))
    shared = counts.join(totals, "decade").withColumn(
        "share", F.col("titles") * F.lit(100.0) / F.col("__total"))
    top = top_n_per_group(shared, ["decade"], [F.col("titles").desc(), F.col("keyword")], k)
    return top.select("decade", F.col("rank").cast("int"), "keyword", "titles", "share")


def popularity_by_age(m: ChildModel) -> DataFrame:
    """One point per child actor: youngest age, popularity, gender and titles."""
    return m.fact.groupBy("person_id").agg(
        F.min("age").alias("age"), F.max("popularity").alias("popularity"),
        F.max("gender").alias("gender"), F.count_distinct(*KEY).alias("titles"))


def age_box_by_certification(m: ChildModel) -> DataFrame:
    """Child-credit age quartiles and mean per content certification."""
    probs = {"min_age": 0.0, "q1_age": 0.25, "median_age": 0.5, "q3_age": 0.75, "max_age": 1.0}
    box = exact_quantiles(m.fact, ["certification"], "age", probs)
    means = m.fact.groupBy("certification").agg(F.avg("age").alias("mean_age"))
    return box.join(means, box["certification"].eqNullSafe(means["certification"])).select(
        box["certification"], "min_age", "q1_age", "median_age", "q3_age", "max_age", "mean_age")


def cast_continued_acting(m: ChildModel) -> DataFrame:
    """Child actors with a credit at an age above 12, with counts."""
    every = T.with_age(T.credits(m.trusted), m.people).where(F.col("age") > 12)
    later = every.join(m.child_actors, "person_id", "left_semi")
    return later.groupBy("person_id").agg(
        F.max("name").alias("person_name"), F.count_distinct(*KEY).alias("later_titles"),
        F.max("age").cast("int").alias("last_age"))


def child_title_ratings(m: ChildModel) -> DataFrame:
    """Mean audience score of the distinct child titles per media type."""
    return m.fact.select(*KEY, "vote_average").distinct().groupBy("media_type").agg(
        F.avg("vote_average").alias("mean_vote"), F.count(F.lit(1)).alias("titles"))


def mean_certification(m: ChildModel) -> DataFrame:
    """Mean numeric certification of the distinct child titles per media type."""
    text = F.trim("certification")
    numeric = F.when(text.rlike(r"^[0-9]+$"), text.try_cast("bigint"))
    rows = m.fact.select(*KEY, "certification").distinct().withColumn("__c", numeric).where(F.col("__c").isNotNull())
    return rows.groupBy("media_type").agg(F.avg("__c").alias("mean_certification"),
                                          F.count(F.lit(1)).alias("titles"))


def cast_died_in_childhood(m: ChildModel) -> DataFrame:
    """Number of child actors who died aged 12 or under."""
    died = m.people.where(F.col("death_date").isNotNull() & F.col("birth_date").isNotNull()
                          & ((F.year("death_date") - F.year("birth_date")) <= 12))
    return m.child_actors.join(died, "person_id", "left_semi").agg(F.count(F.lit(1)).alias("actors"))


def age_quartiles_approx(m: ChildModel, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles from a mergeable sketch; each is an age that occurs."""
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy)
    return m.fact.groupBy("media_type").agg(q.alias("q")).select(
        "media_type", F.col("q")[0].cast("int").alias("q1_age"),
        F.col("q")[1].cast("int").alias("median_age"), F.col("q")[2].cast("int").alias("q3_age"))


def keywords_in_both(trusted: DataFrame) -> DataFrame:
    """Keywords carried by at least one studied film and one studied series."""
    per = T.keyword_bridge(trusted).groupBy("keyword").agg(
        F.count_if(F.col("media_type") == "movie").alias("films"),
        F.count_if(F.col("media_type") == "tv").alias("series"))
    return per.where((F.col("films") > 0) & (F.col("series") > 0)).select("keyword")


def titles_by_language(m: ChildModel) -> DataFrame:
    """Distinct child titles per original language and their share of all child titles."""
    langs = m.fact.select(*KEY, "original_language").distinct()
    total = m.child_titles.agg(F.count(F.lit(1))).scalar()
    counts = langs.groupBy("original_language").agg(F.count(F.lit(1)).alias("titles"))
    return counts.select("original_language", "titles", (F.col("titles") * F.lit(100.0) / total).alias("share"))


def cast_thirds(trusted: DataFrame) -> DataFrame:
    """Each trusted title's billed cast split into three ordered parts."""
    pairs = F.transform("cast", lambda c: F.struct(c["order"].alias("o"), c["person_id"].alias("p")))
    ordered = F.coalesce(F.transform(F.array_sort(pairs), lambda c: c["p"]), F.array().cast("array<bigint>"))
    first, second, rest = split_in_thirds(ordered)
    return trusted.select("media_type", "title_id", first.alias("part_1"), second.alias("part_2"),
                            rest.alias("part_3"))


# ---- jobs over a folder of raw tables --------------------------------------

def _job(fn, *columns: str):
    """Wrap a dashboard function, which needs these title columns, as a job over the raw tables in ``root``."""
    def run(spark: SparkSession, root: str) -> DataFrame:
        return fn(build_model(read_table(spark, root, "title_pages"), read_table(spark, root, "person_profiles"), columns))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


titles_by_country_job = _job(titles_by_country, "countries")
titles_by_year_job = _job(titles_by_year)
child_actors_by_year_job = _job(child_actors_by_year)
titles_by_type_job = _job(titles_by_type)
keyword_frequency_job = _job(keyword_frequency, "keywords")
cast_by_sex_job = _job(cast_by_sex)
titles_by_decade_type_job = _job(titles_by_decade_type)
related_genres_job = _job(related_genres, "genres")
age_box_by_type_job = _job(age_box_by_type)
cast_most_titles_job = _job(cast_most_titles)
mean_age_kpi_job = _job(mean_age_kpi)
film_cast_by_age_job = _job(film_cast_by_age)
cast_popularity_profile_job = _job(cast_popularity_profile)
keywords_by_decade_job = _job(keywords_by_decade, "keywords")
popularity_by_age_job = _job(popularity_by_age)
age_box_by_certification_job = _job(age_box_by_certification, "certification")
cast_continued_acting_job = _job(cast_continued_acting)
child_title_ratings_job = _job(child_title_ratings, "vote_average")
mean_certification_job = _job(mean_certification, "certification")
cast_died_in_childhood_job = _job(cast_died_in_childhood)
age_quartiles_approx_job = _job(age_quartiles_approx)
titles_by_language_job = _job(titles_by_language, "original_language")


def keywords_in_both_job(spark: SparkSession, root: str) -> DataFrame:
    """Keywords of both films and series in the raw tables in ``root``."""
    return keywords_in_both(T.trusted_titles(read_table(spark, root, "title_pages"), ["keywords"]))


def cast_thirds_job(spark: SparkSession, root: str) -> DataFrame:
    """Billed casts in three parts, from the raw tables in ``root``."""
    return cast_thirds(T.trusted_titles(read_table(spark, root, "title_pages"), ["cast"]))


# ---- the same datasets in SQL, used as an independent check -----------------

CHILD_CTE = T.CHILD_FACT_CTE

TITLES_BY_COUNTRY_SQL = f"""WITH {CHILD_CTE},
ct AS (SELECT DISTINCT media_type, title_id FROM fact)
SELECT b.country, COUNT(DISTINCT (ct.media_type, ct.title_id)) AS titles
FROM ct JOIN (SELECT media_type, title_id, unnest(countries) AS country FROM trusted) b
  USING (media_type, title_id) GROUP BY b.country
"""

TITLES_BY_YEAR_SQL = f"""WITH {CHILD_CTE}
SELECT release_year, COUNT(DISTINCT (media_type, title_id)) AS titles FROM fact GROUP BY release_year
"""

CHILD_ACTORS_BY_YEAR_SQL = f"""WITH {CHILD_CTE},
firsts AS (SELECT person_id, MIN(release_year) AS release_year FROM fact GROUP BY person_id)
SELECT release_year, COUNT(DISTINCT person_id) AS children,
       (SELECT COUNT(*) FROM firsts WHERE firsts.release_year = fact.release_year) AS newcomers
FROM fact GROUP BY release_year
"""

TITLES_BY_TYPE_SQL = f"""WITH {CHILD_CTE}
SELECT media_type, COUNT(DISTINCT (media_type, title_id)) AS titles FROM fact GROUP BY media_type
"""

KEYWORD_FREQUENCY_SQL = f"""WITH {CHILD_CTE},
ct AS (SELECT DISTINCT media_type, title_id FROM fact),
k AS (SELECT b.keyword, COUNT(*) AS titles FROM ct
      JOIN (SELECT media_type, title_id, unnest(keywords) AS keyword FROM trusted) b USING (media_type, title_id)
      GROUP BY b.keyword)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY titles DESC, keyword) AS INTEGER) AS rank, keyword, titles FROM k
"""

CAST_BY_SEX_SQL = f"""WITH {CHILD_CTE},
a AS (SELECT DISTINCT person_id, gender FROM fact)
SELECT gender, COUNT(*) AS actors, COUNT(*) * 100.0 / (SELECT COUNT(DISTINCT person_id) FROM fact) AS share
FROM a GROUP BY gender
"""

TITLES_BY_DECADE_TYPE_SQL = f"""WITH {CHILD_CTE}
SELECT CAST(release_year - release_year % 10 AS INTEGER) AS decade, media_type,
       COUNT(DISTINCT (media_type, title_id)) AS titles
FROM fact GROUP BY ALL
"""

RELATED_GENRES_SQL = f"""WITH {CHILD_CTE},
ct AS (SELECT DISTINCT media_type, title_id FROM fact)
SELECT b.genre, COUNT(DISTINCT (ct.media_type, ct.title_id)) AS titles FROM ct
JOIN (SELECT media_type, title_id, unnest(genres) AS genre FROM trusted) b USING (media_type, title_id)
WHERE b.genre IS NOT NULL GROUP BY b.genre
"""

AGE_BOX_BY_TYPE_SQL = f"""WITH {CHILD_CTE}
SELECT media_type, MIN(age)::DOUBLE AS min_age, quantile_cont(age, 0.25) AS q1_age,
       quantile_cont(age, 0.5) AS median_age, quantile_cont(age, 0.75) AS q3_age, MAX(age)::DOUBLE AS max_age
FROM fact GROUP BY media_type
"""

CAST_MOST_TITLES_SQL = f"""WITH {CHILD_CTE},
p AS (SELECT person_id, MAX(person_name) AS person_name,
             COUNT(DISTINCT title_id) FILTER (WHERE media_type = 'movie') AS films,
             COUNT(DISTINCT title_id) FILTER (WHERE media_type = 'tv') AS series
      FROM fact GROUP BY person_id)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY films + series DESC, person_id) AS INTEGER) AS rank,
       person_id, person_name, films, series, films + series AS titles
FROM p ORDER BY rank LIMIT 10
"""

MEAN_AGE_KPI_SQL = f"""WITH {CHILD_CTE},
y AS (SELECT release_year, AVG(age) AS mean_age FROM fact GROUP BY release_year)
SELECT release_year, mean_age, mean_age - lag(mean_age) OVER (ORDER BY release_year) AS change FROM y
"""

FILM_CAST_BY_AGE_SQL = f"""WITH {CHILD_CTE}
SELECT ROW_NUMBER() OVER (ORDER BY age, title_id, person_id) AS rank, title_id, title, person_id, person_name, age
FROM fact WHERE media_type = 'movie'
"""

CAST_POPULARITY_PROFILE_SQL = f"""WITH {CHILD_CTE}
SELECT person_id, MAX(person_name) AS person_name, MAX(popularity) AS popularity, AVG(age) AS mean_age,
       COUNT(DISTINCT (media_type, title_id)) AS titles
FROM fact GROUP BY person_id
"""

KEYWORDS_BY_DECADE_SQL = f"""WITH {CHILD_CTE},
d AS (SELECT DISTINCT media_type, title_id, CAST(release_year - release_year % 10 AS INTEGER) AS decade FROM fact),
k AS (SELECT decade, b.keyword, COUNT(DISTINCT (d.media_type, d.title_id)) AS titles FROM d
      JOIN (SELECT media_type, title_id, unnest(keywords) AS keyword FROM trusted) b USING (media_type, title_id)
      GROUP BY ALL),
s AS (SELECT *, titles * 100.0 / SUM(titles) OVER (PARTITION BY decade) AS share,
             ROW_NUMBER() OVER (PARTITION BY decade ORDER BY titles DESC, keyword) AS rank FROM k)
SELECT decade, CAST(rank AS INTEGER) AS rank, keyword, titles, share FROM s WHERE rank <= 5
"""

POPULARITY_BY_AGE_SQL = f"""WITH {CHILD_CTE}
SELECT person_id, MIN(age) AS age, MAX(popularity) AS popularity, MAX(gender) AS gender,
       COUNT(DISTINCT (media_type, title_id)) AS titles
FROM fact GROUP BY person_id
"""

AGE_BOX_BY_CERTIFICATION_SQL = f"""WITH {CHILD_CTE}
SELECT t.certification, MIN(age)::DOUBLE AS min_age, quantile_cont(age, 0.25) AS q1_age,
       quantile_cont(age, 0.5) AS median_age, quantile_cont(age, 0.75) AS q3_age, MAX(age)::DOUBLE AS max_age,
       AVG(age) AS mean_age
FROM fact f JOIN trusted t USING (media_type, title_id) GROUP BY t.certification
"""

CAST_CONTINUED_ACTING_SQL = f"""WITH {CHILD_CTE},
later AS (SELECT c.person_id, c.media_type, c.title_id, CAST(c.release_year - year(p.birth_date) AS INTEGER) AS age,
                 p.name FROM every_credit c JOIN people p USING (person_id)
          WHERE c.release_year - year(p.birth_date) > 12)
SELECT person_id, MAX(name) AS person_name, COUNT(DISTINCT (media_type, title_id)) AS later_titles,
       MAX(age) AS last_age
FROM later WHERE person_id IN (SELECT person_id FROM fact) GROUP BY person_id
"""

CHILD_TITLE_RATINGS_SQL = f"""WITH {CHILD_CTE},
ct AS (SELECT DISTINCT media_type, title_id FROM fact)
SELECT media_type, AVG(t.vote_average) AS mean_vote, COUNT(*) AS titles
FROM ct JOIN trusted t USING (media_type, title_id) GROUP BY media_type
"""

MEAN_CERTIFICATION_SQL = f"""WITH {CHILD_CTE},
ct AS (SELECT DISTINCT media_type, title_id FROM fact),
c AS (SELECT media_type, TRY_CAST(trim(t.certification) AS BIGINT) AS v FROM ct JOIN trusted t USING (media_type, title_id)
      WHERE regexp_matches(trim(t.certification), '^[0-9]+$'))
SELECT media_type, AVG(v) AS mean_certification, COUNT(*) AS titles FROM c WHERE v IS NOT NULL GROUP BY media_type
"""

CAST_DIED_IN_CHILDHOOD_SQL = f"""WITH {CHILD_CTE}
SELECT COUNT(*) AS actors FROM people
WHERE person_id IN (SELECT person_id FROM fact) AND death_date IS NOT NULL AND birth_date IS NOT NULL
  AND year(death_date) - year(birth_date) <= 12
"""

KEYWORDS_IN_BOTH_SQL = f"""WITH {CHILD_CTE},
k AS (SELECT media_type, unnest(keywords) AS keyword FROM trusted)
SELECT keyword FROM k GROUP BY keyword
HAVING COUNT(*) FILTER (WHERE media_type = 'movie') > 0 AND COUNT(*) FILTER (WHERE media_type = 'tv') > 0
"""

TITLES_BY_LANGUAGE_SQL = f"""WITH {CHILD_CTE},
ct AS (SELECT DISTINCT media_type, title_id FROM fact)
SELECT t.original_language, COUNT(*) AS titles, COUNT(*) * 100.0 / (SELECT COUNT(*) FROM ct) AS share
FROM ct JOIN trusted t USING (media_type, title_id) GROUP BY t.original_language
"""
