"""Movie-database lake: raw landing, trusted titles and people, refined model.

Fetched result pages hold an array of titles each.  The trusted zone keeps
one typed row per title, keyed by (media_type, title_id) because films and
series have separate id spaces; the copy fetched last wins.  Only titles in
the studied genres are kept.  The refined zone is a snowflake: title and
person dimensions, genre/keyword/country bridges and a fact of main-cast
members aged 0 to 12 at release ("child credits").

All de-duplication is a ``max_by`` aggregate per key, which Spark combines
map-side, so a title fetched on many pages or a person cast in many titles
does not gather its copies in one task before reduction.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.arrays import zip_to_rows
from strata.session import output_path, run_path
from strata.sources.files import register_dataset, write_delimited, write_report, write_value_folders, write_zone
from strata.sources.tables import read_table

# Genres that put a title in scope, per media type.
STUDIED_GENRES = {"movie": ["Horror", "Mystery", "Thriller"], "tv": ["Mystery"]}
MAIN_CAST_MAX_ORDER = 4
CHILD_AGE = (0, 12)
TITLE_KEY = ["media_type", "title_id"]

TRUSTED_COLUMNS = ["media_type", "title_id", "title", "release_date", "release_year", "original_language",
                   "overview", "vote_count", "vote_average", "popularity", "genres", "keywords",
                   "countries", "certification", "ingest_date"]

# Fields of a fetched result that a trusted column is made of, where they aren't just its own name.
SOURCE_FIELDS = {
    "title": ["title", "name"],
    "release_date": ["release_date", "first_air_date"],
    "release_year": ["release_date", "first_air_date"],
    "countries": ["origin_country"],
    "media_type": [], "title_id": [], "ingest_date": [],
}


def exploded_results(pages: DataFrame) -> DataFrame:
    """One row per result of every page, with its 0-based position in the page."""
    return pages.select("page_id", "media_type", "page", "fetched_at",
                        F.posexplode("results").alias("position", "r"))


def latest_copies(pages: DataFrame, fields: list[str]) -> DataFrame:
    """The winning copy of every title: latest fetch, then largest page, then position.

    Only ``fields`` of the results are read: each is taken from the array on its
    own, so that the scan leaves out the others.
    """
    names = ["id", *fields]
    columns = pages.select("media_type", "page_id", "fetched_at", *[F.col(f"results.{n}").alias(n) for n in names])
    rows = columns.select("media_type", "page_id", "fetched_at",
                          F.posexplode(F.arrays_zip(*names)).alias("position", "r"))
    win = rows.groupBy("media_type", F.col("r.id").alias("title_id")).agg(
        F.max_by(F.struct("fetched_at", "r"), F.struct("fetched_at", "page_id", "position")).alias("w"))
    return win.select(*TITLE_KEY, F.col("w.fetched_at").alias("fetched_at"), F.col("w.r").alias("r"))


def in_studied_genres(media_type: F.Column, genres: F.Column) -> F.Column:
    """True where a title carries one of its media type's studied genres."""
    cond = None
    for kind, wanted in STUDIED_GENRES.items():
        c = (media_type == kind) & F.arrays_overlap(F.coalesce(genres, F.array().cast("array<string>")),
                                                     F.array(*[F.lit(g) for g in wanted]))
        cond = c if cond is None else cond | c
    return cond


def trusted_titles(pages: DataFrame, columns: list[str]) -> DataFrame:
    """Key and ``columns`` of the studied titles; ``cast`` is the winning copy's cast."""
    fields = {f for c in ["genres", *columns] for f in SOURCE_FIELDS.get(c, [c])}
    return typed_titles(latest_copies(pages, sorted(fields)), columns)


def typed_titles(w: DataFrame, columns: list[str]) -> DataFrame:
    """Studied-genre titles typed from winning copies ``(media_type, title_id, fetched_at, r)``."""
    r = F.col("r")
    is_movie = F.col("media_type") == "movie"
    date_text = F.when(is_movie, r["release_date"]).otherwise(r["first_air_date"])
    release = F.try_to_date(date_text, "yyyy-MM-dd")
    typed = {
        "title": F.when(is_movie, F.coalesce(r["title"], r["name"])).otherwise(F.coalesce(r["name"], r["title"])),
        "release_date": release,
        "release_year": F.year(release),
        "keywords": F.array_sort(F.array_distinct(F.filter(
            F.transform(F.coalesce(r["keywords"], F.array().cast("array<string>")), lambda k: F.lower(F.trim(k))),
            lambda k: k.isNotNull()))),
        "countries": F.array_sort(F.array_distinct(F.filter(
            F.coalesce(r["origin_country"], F.array().cast("array<string>")), lambda c: c.isNotNull()))),
        "certification": F.nullif(r["certification"], F.lit("")),
        "ingest_date": F.to_date("fetched_at"),
    }
    return w.where(in_studied_genres(F.col("media_type"), r["genres"])).select(
        *TITLE_KEY, *[typed.get(c, r[c]).alias(c) for c in columns if c not in TITLE_KEY])


def titles_trusted(pages: DataFrame) -> DataFrame:
    """One typed row per studied title from the latest fetched copy."""
    return trusted_titles(pages, TRUSTED_COLUMNS)


def people_trusted(profiles: DataFrame) -> DataFrame:
    """Latest profile per person (ties: larger popularity) with parsed dates."""
    latest = profiles.groupBy("person_id").agg(
        F.max_by(F.struct(*[c for c in profiles.columns if c != "person_id"]),
                 F.struct("fetched_at", "popularity")).alias("p"))
    p = F.col("p")
    return latest.select(
        "person_id", p["name"].alias("name"), p["gender"].alias("gender"),
        F.try_to_date(p["birthday"], "yyyy-MM-dd").alias("birth_date"),
        F.try_to_date(p["deathday"], "yyyy-MM-dd").alias("death_date"),
        p["place_of_birth"].alias("place_of_birth"), p["popularity"].alias("popularity"),
        p["known_for_department"].alias("known_for_department"),
        F.to_date(p["fetched_at"]).alias("ingest_date"))


PEOPLE_COLUMNS = ["person_id", "name", "gender", "birth_date", "death_date", "place_of_birth",
                  "popularity", "known_for_department"]


# What credits need of the trusted titles.
CREDIT_COLUMNS = ["title", "release_year", "cast"]


def credits(titles: DataFrame, max_order: int | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per (title, person) with the person's smallest billing order.

    ``titles`` has ``CREDIT_COLUMNS`` and the further title columns named in ``also``.
    """
    of_title = ["release_year", "title", *also]
    cast = titles.select(*TITLE_KEY, *of_title, F.explode("cast").alias("c")).select(
        *TITLE_KEY, *of_title, F.col("c.person_id").alias("person_id"), F.col("c.order").alias("billing_order"))
    if max_order is not None:
        cast = cast.where(F.col("billing_order").between(0, max_order))
    return cast.where(F.col("person_id").isNotNull()).groupBy(*TITLE_KEY, "person_id").agg(
        F.min("billing_order").alias("billing_order"), *[F.max(c).alias(c) for c in of_title])


def with_age(credit_rows: DataFrame, people: DataFrame, completed_years: bool = False) -> DataFrame:
    """Attach person data and age at release; drop unknown ages.

    By default age is the release year minus the birth year.  With
    ``completed_years`` it is the whole years between birth and release date,
    which needs ``release_date`` on the credit rows.
    """
    joined = credit_rows.join(people, "person_id")
    if completed_years:
        age = F.floor(F.months_between("release_date", "birth_date") / 12).cast("int")
    else:
        age = (F.col("release_year") - F.year("birth_date")).cast("int")
    return joined.withColumn("age", age).where(F.col("age").isNotNull())


def child_cast_fact(titles: DataFrame, people: DataFrame, max_order: int = MAIN_CAST_MAX_ORDER,
                    ages: tuple[int, int] = CHILD_AGE, also: tuple[str, ...] = ()) -> DataFrame:
    """Main-cast members (billing order 0..``max_order``) aged within ``ages`` at release.

    Age is the release year minus the birth year; a person listed twice in
    one cast keeps the smallest billing order.  ``also`` names title columns to
    carry along.
    """
    main = credits(titles, max_order, also)
    aged = with_age(main, people).where(F.col("age").between(*ages))
    return aged.select(*TITLE_KEY, "person_id", F.col("billing_order").cast("int"), "age",
                       F.col("release_year").cast("int"), "title",
                       F.col("name").alias("person_name"), "gender", "popularity", *also)


def main_cast_exclusions(titles: DataFrame, people: DataFrame, max_order: int = MAIN_CAST_MAX_ORDER,
                         ages: tuple[int, int] = CHILD_AGE) -> DataFrame:
    """The main-cast credits that :func:`child_cast_fact` doesn't hold, each with the first reason that applies."""
    joined = credits(titles, max_order).join(
        people.select("person_id", "name", "birth_date", F.lit(True).alias("known")), "person_id", "left")
    age = (F.col("release_year") - F.year("birth_date")).cast("int")
    reason = (F.when(F.col("release_year").isNull(), "no_release_date").when(F.col("known").isNull(), "no_profile")
              .when(F.col("birth_date").isNull(), "no_birth_date").when(age < ages[0], "born_later")
              .when(age > ages[1], f"over_{ages[1]}"))
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *TITLE_KEY, "person_id", F.col("billing_order").cast("int"), "title", F.col("name").alias("person_name"),
        age.alias("age"), "reason")


def cast_credits(titles: DataFrame, people: DataFrame) -> DataFrame:
    """One row for each place in the cast of each title, whoever holds it, with the age at release.

    ``titles`` has ``CREDIT_COLUMNS``.  The cast is taken as three parallel lists;
    repeated and empty entries keep their places.
    """
    cast = F.col("cast")
    entries = zip_to_rows(person_id=cast["person_id"], character=cast["character"], billing_order=cast["order"])
    rows = titles.select(*TITLE_KEY, "release_year", F.posexplode(entries).alias("position", "entry"))
    return rows.select(*TITLE_KEY, "release_year", "position", "entry.*").join(
        people.select("person_id", F.col("name").alias("person_name"), "birth_date"), "person_id", "left").select(
        *TITLE_KEY, "position", "person_id", "character", F.col("billing_order").cast("int"), "person_name",
        (F.col("release_year") - F.year("birth_date")).cast("int").alias("age"))


def genre_bridge(trusted: DataFrame) -> DataFrame:
    """Distinct (title, genre) pairs."""
    return trusted.select(*TITLE_KEY, F.explode("genres").alias("genre")).where(
        F.col("genre").isNotNull()).distinct()


def keyword_bridge(trusted: DataFrame) -> DataFrame:
    """(title, keyword) pairs over the cleaned keywords."""
    return trusted.select(*TITLE_KEY, F.explode("keywords").alias("keyword"))


def country_bridge(trusted: DataFrame) -> DataFrame:
    """(title, country) pairs over the distinct countries."""
    return trusted.select(*TITLE_KEY, F.explode("countries").alias("country"))


def flat_pages(pages: DataFrame) -> DataFrame:
    """Every result of every page as title, date text, overview and votes."""
    rows = exploded_results(pages)
    is_movie = F.col("media_type") == "movie"
    r = F.col("r")
    return rows.select(
        "page_id", F.col("position").cast("int"), "media_type",
        F.when(is_movie, r["title"]).otherwise(r["name"]).alias("title"),
        F.when(is_movie, r["release_date"]).otherwise(r["first_air_date"]).alias("release_date"),
        r["overview"].alias("overview"), r["vote_count"].alias("vote_count"),
        r["vote_average"].alias("vote_average"))


def raw_records(pages: DataFrame) -> DataFrame:
    """One raw JSON record per result, with the page's landing-date folders."""
    rows = exploded_results(pages)
    day = F.to_date("fetched_at")
    return rows.select("media_type", F.date_format(day, "yyyy").alias("yyyy"),
                       F.date_format(day, "MM").alias("MM"), F.date_format(day, "dd").alias("dd"),
                       "page_id", "page", "fetched_at", "position", "r.*")


def land_raw_pages(spark: SparkSession, pages: DataFrame, root: str, max_records: int = 100) -> DataFrame:
    """Land pages unchanged as JSON under ``raw/api/json/<media_type>/yyyy/MM/dd``, report what was written.

    Records are spread by range, so that a day with many pages is written by many
    tasks.  A day's folder must not exist yet.
    """
    by = ["media_type", "yyyy", "MM", "dd"]
    spread = raw_records(pages).repartitionByRange(*by, "page_id", "position")
    folders = write_value_folders(spread, f"{root.rstrip('/')}/raw/api/json", by, max_records)
    files = folders.select("media_type", F.make_date("yyyy", "MM", "dd").alias("landing_date"), "files")
    counted = pages.select("media_type", F.to_date("fetched_at").alias("landing_date"),
                           F.size("results").alias("n")).groupBy("media_type", "landing_date").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(F.greatest("n", F.lit(0))).cast("bigint").alias("records"))
    return counted.join(files, ["media_type", "landing_date"], "left").select(
        "media_type", "landing_date", "pages", "records", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"))


def write_trusted_titles(trusted: DataFrame, path: str) -> DataFrame:
    """Write trusted titles by ingest year, month and day, register ``trusted_titles`` and return it."""
    laid = trusted.withColumn("ingest_year", F.year("ingest_date")).withColumn(
        "ingest_month", F.month("ingest_date")).withColumn("ingest_day", F.dayofmonth("ingest_date"))
    write_zone(laid, path, ["ingest_year", "ingest_month", "ingest_day"])
    register_dataset(trusted.sparkSession, "trusted_titles", path, partitioned=True)
    return trusted.sparkSession.read.schema(laid.schema).parquet(path).select(*TRUSTED_COLUMNS)


def write_trusted_people(people: DataFrame, path: str) -> DataFrame:
    """Write trusted people by ingest date, register ``trusted_people`` and return it."""
    write_zone(people, path, ["ingest_date"])
    register_dataset(people.sparkSession, "trusted_people", path, partitioned=True)
    return people.sparkSession.read.schema(people.schema).parquet(path).select(*PEOPLE_COLUMNS)


# ---- jobs over a folder of raw tables --------------------------------------

def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "title_pages")


def _profiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "person_profiles")


def titles_raw_landing_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``titles_raw_landing`` over the raw tables in ``root``."""
    return land_raw_pages(spark, _pages(spark, root), run_path(spark, "lake", "landing"))


def title_pages_flat_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``title_pages_flat`` over the raw tables in ``root``."""
    flat = flat_pages(_pages(spark, root))
    write_delimited(flat, output_path(spark, "lake", "exports", "title_pages_csv"), bom=True)
    return flat


def titles_trusted_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the trusted titles by ingest date and register them as a SQL table.

    Each run writes a zone of its own and points the table to it.  So a title
    fetched again on a later day leaves no row behind under its earlier day.
    """
    return write_trusted_titles(titles_trusted(_pages(spark, root)), run_path(spark, "lake", "trusted", "titles"))


def people_trusted_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the trusted people by ingest date, a zone for each run, and register them as a SQL table."""
    return write_trusted_people(people_trusted(_profiles(spark, root)), run_path(spark, "lake", "trusted", "people"))


def child_cast_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the credits of children among the main cast to the refined zone."""
    fact = child_cast_fact(trusted_titles(_pages(spark, root), CREDIT_COLUMNS), people_trusted(_profiles(spark, root)))
    return write_report(fact, run_path(spark, "lake", "refined", "child_cast_fact"))


def child_cast_exclusions_job(spark: SparkSession, root: str) -> DataFrame:
    """Say of every main-cast credit outside the child cast fact why it isn't in there."""
    return main_cast_exclusions(trusted_titles(_pages(spark, root), CREDIT_COLUMNS),
                                people_trusted(_profiles(spark, root)))


def title_cast_credits_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole cast of the studied titles to the refined zone."""
    rows = cast_credits(trusted_titles(_pages(spark, root), CREDIT_COLUMNS), people_trusted(_profiles(spark, root)))
    return write_report(rows, run_path(spark, "lake", "refined", "bridge_title_cast"))


def title_genre_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``title_genre_bridge`` over the raw tables in ``root``."""
    return genre_bridge(trusted_titles(_pages(spark, root), ["genres"]))


def title_keyword_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``title_keyword_bridge`` over the raw tables in ``root``."""
    return keyword_bridge(trusted_titles(_pages(spark, root), ["keywords"]))


def title_country_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``title_country_bridge`` over the raw tables in ``root``."""
    return country_bridge(trusted_titles(_pages(spark, root), ["countries"]))


def staged_tables(pages: DataFrame, profiles: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Trusted titles with their casts and trusted people, written once for all that is derived from them."""
    titles = write_report(trusted_titles(pages, [*TRUSTED_COLUMNS, "cast"]), f"{root}/_staging/titles_with_cast")
    return titles, write_report(people_trusted(profiles), f"{root}/_staging/people")


def build_refined_model(spark: SparkSession, titles: DataFrame, people: DataFrame, root: str) -> DataFrame:
    """Write every refined table under ``root`` and return (table_name, path, rows) for each.

    ``titles`` and ``people`` are those of :func:`staged_tables`.
    """
    trusted = titles.select(*TRUSTED_COLUMNS)
    tables = {
        "dim_title": trusted.drop("genres", "keywords", "countries"),
        "dim_person": people.select(*PEOPLE_COLUMNS),
        "bridge_title_genre": genre_bridge(trusted),
        "bridge_title_keyword": keyword_bridge(trusted),
        "bridge_title_country": country_bridge(trusted),
        "fact_child_cast": child_cast_fact(titles, people),
    }
    return reduce(DataFrame.unionByName, [
        _counted(write_report(df, f"{root}/{name}"), name, f"{root}/{name}") for name, df in tables.items()])


def _counted(df: DataFrame, name: str, path: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows")


def title_model_refined_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the refined model of titles and people, a folder for each run."""
    refined = run_path(spark, "lake", "refined")
    return build_refined_model(spark, *staged_tables(_pages(spark, root), _profiles(spark, root), refined), refined)


def lake_run(spark: SparkSession, pages: DataFrame, profiles: DataFrame, lake_root: str) -> DataFrame:
    """Raw landing, trusted conversion, refined model and catalog registration in a new lake."""
    lake = lake_root.rstrip("/")
    raw = land_raw_pages(spark, pages, lake)
    titles, people = staged_tables(pages, profiles, f"{lake}/refined")
    trusted_titles_path, trusted_people_path = f"{lake}/trusted/titles", f"{lake}/trusted/people"
    trusted = _counted(write_trusted_titles(titles.select(*TRUSTED_COLUMNS), trusted_titles_path),
                       "trusted_titles", trusted_titles_path)
    known = _counted(write_trusted_people(people, trusted_people_path), "trusted_people", trusted_people_path)
    refined = build_refined_model(spark, titles, people, f"{lake}/refined")
    # one row per refined table (six): a fixed, small list
    for row in refined.select("table_name", "path").collect():
        register_dataset(spark, f"refined_{row['table_name']}", row["path"])
    landed = raw.agg(F.coalesce(F.sum("records"), F.lit(0)).cast("bigint").alias("rows")).select(
        F.lit("raw_records").alias("table_name"), F.lit(f"{lake}/raw/api/json").alias("path"), "rows")
    return landed.unionByName(trusted).unionByName(known).unionByName(refined)


def lake_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Run ``lake_run`` over the raw tables in ``root``, in a lake for each run."""
    return lake_run(spark, _pages(spark, root), _profiles(spark, root), run_path(spark, "lake_run"))


# ---- the same tables in SQL, used as an independent check -------------------

CHILD_FACT_CTE = r"""
x AS (SELECT page_id, media_type, fetched_at, unnest(results) AS r,
             generate_subscripts(results, 1) - 1 AS pos FROM title_pages),
w AS (SELECT media_type, r.id AS title_id, arg_max(r, (fetched_at, page_id, pos)) AS r,
             MAX(fetched_at) AS fetched_at FROM x GROUP BY media_type, r.id),
trusted AS (
  SELECT media_type, title_id,
         CASE WHEN media_type = 'movie' THEN coalesce(r.title, r.name) ELSE coalesce(r.name, r.title) END AS title,
         CAST(try_strptime(CASE WHEN media_type = 'movie' THEN r.release_date ELSE r.first_air_date END,
                           '%Y-%m-%d') AS DATE) AS release_date,
         CAST(year(CAST(try_strptime(CASE WHEN media_type = 'movie' THEN r.release_date
                                          ELSE r.first_air_date END, '%Y-%m-%d') AS DATE)) AS INTEGER) AS release_year,
         r.original_language AS original_language, r.overview AS overview, r.vote_count AS vote_count,
         r.vote_average AS vote_average, r.popularity AS popularity, r.genres AS genres,
         list_sort(list_distinct(list_transform(coalesce(r.keywords, []), lambda k: lower(trim(k))))) AS keywords,
         list_sort(list_distinct(coalesce(r.origin_country, []))) AS countries,
         nullif(r.certification, '') AS certification, CAST(fetched_at AS DATE) AS ingest_date,
         struct_extract(r, 'cast') AS cast_list
  FROM w
  WHERE (media_type = 'movie' AND list_has_any(r.genres, ['Horror', 'Mystery', 'Thriller']))
     OR (media_type = 'tv' AND list_has_any(r.genres, ['Mystery']))),
people AS (
  SELECT person_id, p.name AS name, p.gender AS gender,
         CAST(try_strptime(p.birthday, '%Y-%m-%d') AS DATE) AS birth_date,
         CAST(try_strptime(p.deathday, '%Y-%m-%d') AS DATE) AS death_date,
         p.place_of_birth AS place_of_birth, p.popularity AS popularity,
         p.known_for_department AS known_for_department
  FROM (SELECT person_id, arg_max(struct_pack(name, gender, birthday, deathday, place_of_birth, popularity,
                                              known_for_department), (fetched_at, popularity)) AS p
        FROM person_profiles GROUP BY person_id)),
cast_rows AS (SELECT media_type, title_id, release_year, title, unnest(cast_list) AS c FROM trusted),
every_credit AS (SELECT media_type, title_id, c.person_id AS person_id, MIN(c['order']) AS billing_order,
                        MAX(release_year) AS release_year, MAX(title) AS title
                 FROM cast_rows WHERE c.person_id IS NOT NULL GROUP BY media_type, title_id, c.person_id),
main_credit AS (SELECT media_type, title_id, c.person_id AS person_id, MIN(c['order']) AS billing_order,
                       MAX(release_year) AS release_year, MAX(title) AS title
                FROM cast_rows WHERE c.person_id IS NOT NULL AND c['order'] BETWEEN 0 AND 4
                GROUP BY media_type, title_id, c.person_id),
fact AS (SELECT m.media_type, m.title_id, m.person_id, CAST(m.billing_order AS INTEGER) AS billing_order,
                CAST(m.release_year - year(p.birth_date) AS INTEGER) AS age, m.release_year, m.title,
                p.name AS person_name, p.gender, p.popularity
         FROM main_credit m JOIN people p USING (person_id)
         WHERE m.release_year - year(p.birth_date) BETWEEN 0 AND 12)
"""

TITLES_TRUSTED_SQL = f"""WITH {CHILD_FACT_CTE}
SELECT media_type, title_id, title, release_date, release_year, original_language, overview, vote_count,
       vote_average, popularity, genres, keywords, countries, certification, ingest_date FROM trusted
"""

PEOPLE_TRUSTED_SQL = f"""WITH {CHILD_FACT_CTE} SELECT * FROM people"""

CHILD_CAST_FACT_SQL = f"""WITH {CHILD_FACT_CTE} SELECT * FROM fact"""

CHILD_CAST_EXCLUSIONS_SQL = f"""WITH {CHILD_FACT_CTE}
SELECT media_type, title_id, person_id, CAST(billing_order AS INTEGER) AS billing_order, title,
       p.name AS person_name, CAST(release_year - year(p.birth_date) AS INTEGER) AS age,
       CASE WHEN release_year IS NULL THEN 'no_release_date' WHEN p.person_id IS NULL THEN 'no_profile'
            WHEN p.birth_date IS NULL THEN 'no_birth_date' WHEN year(p.birth_date) > release_year THEN 'born_later'
            ELSE 'over_12' END AS reason
FROM main_credit m LEFT JOIN people p USING (person_id)
WHERE (media_type, title_id, person_id) NOT IN (SELECT (media_type, title_id, person_id) FROM fact)
"""

TITLE_CAST_CREDITS_SQL = f"""WITH {CHILD_FACT_CTE},
places AS (SELECT media_type, title_id, release_year, unnest(cast_list) AS c,
                  generate_subscripts(cast_list, 1) - 1 AS position FROM trusted)
SELECT media_type, title_id, CAST(position AS INTEGER) AS position, c.person_id AS person_id,
       c.character AS character, CAST(c['order'] AS INTEGER) AS billing_order, p.name AS person_name,
       CAST(release_year - year(p.birth_date) AS INTEGER) AS age
FROM places LEFT JOIN people p ON p.person_id = c.person_id
"""

TITLE_GENRE_BRIDGE_SQL = f"""WITH {CHILD_FACT_CTE}
SELECT DISTINCT media_type, title_id, genre FROM (SELECT media_type, title_id, unnest(genres) AS genre FROM trusted)
WHERE genre IS NOT NULL
"""

TITLE_KEYWORD_BRIDGE_SQL = f"""WITH {CHILD_FACT_CTE}
SELECT media_type, title_id, unnest(keywords) AS keyword FROM trusted
"""

TITLE_COUNTRY_BRIDGE_SQL = f"""WITH {CHILD_FACT_CTE}
SELECT media_type, title_id, unnest(countries) AS country FROM trusted
"""

TITLE_PAGES_FLAT_SQL = """
WITH x AS (SELECT page_id, media_type, unnest(results) AS r, generate_subscripts(results, 1) - 1 AS pos
           FROM title_pages)
SELECT page_id, CAST(pos AS INTEGER) AS position, media_type,
       CASE WHEN media_type = 'movie' THEN r.title ELSE r.name END AS title,
       CASE WHEN media_type = 'movie' THEN r.release_date ELSE r.first_air_date END AS release_date,
       r.overview AS overview, r.vote_count AS vote_count, r.vote_average AS vote_average
FROM x
"""
