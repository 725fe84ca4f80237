"""Title lake and dashboard datasets against SQL over the same raw tables."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from strata.plans import dashboard as D
from strata.plans import titles as T
from tests.conftest import assert_same, duck

CASES = [
    (T.titles_trusted_job, T.TITLES_TRUSTED_SQL),
    (T.people_trusted_job, T.PEOPLE_TRUSTED_SQL),
    (T.child_cast_fact_job, T.CHILD_CAST_FACT_SQL),
    (T.child_cast_exclusions_job, T.CHILD_CAST_EXCLUSIONS_SQL),
    (T.title_cast_credits_job, T.TITLE_CAST_CREDITS_SQL),
    (D.child_actors_by_year_job, D.CHILD_ACTORS_BY_YEAR_SQL),
    (T.title_genre_bridge_job, T.TITLE_GENRE_BRIDGE_SQL),
    (T.title_keyword_bridge_job, T.TITLE_KEYWORD_BRIDGE_SQL),
    (T.title_country_bridge_job, T.TITLE_COUNTRY_BRIDGE_SQL),
    (T.title_pages_flat_job, T.TITLE_PAGES_FLAT_SQL),
    (D.titles_by_country_job, D.TITLES_BY_COUNTRY_SQL),
    (D.titles_by_year_job, D.TITLES_BY_YEAR_SQL),
    (D.titles_by_type_job, D.TITLES_BY_TYPE_SQL),
    (D.keyword_frequency_job, D.KEYWORD_FREQUENCY_SQL),
    (D.cast_by_sex_job, D.CAST_BY_SEX_SQL),
    (D.titles_by_decade_type_job, D.TITLES_BY_DECADE_TYPE_SQL),
    (D.related_genres_job, D.RELATED_GENRES_SQL),
    (D.age_box_by_type_job, D.AGE_BOX_BY_TYPE_SQL),
    (D.cast_most_titles_job, D.CAST_MOST_TITLES_SQL),
    (D.mean_age_kpi_job, D.MEAN_AGE_KPI_SQL),
    (D.film_cast_by_age_job, D.FILM_CAST_BY_AGE_SQL),
    (D.cast_popularity_profile_job, D.CAST_POPULARITY_PROFILE_SQL),
    (D.keywords_by_decade_job, D.KEYWORDS_BY_DECADE_SQL),
    (D.popularity_by_age_job, D.POPULARITY_BY_AGE_SQL),
    (D.age_box_by_certification_job, D.AGE_BOX_BY_CERTIFICATION_SQL),
    (D.cast_continued_acting_job, D.CAST_CONTINUED_ACTING_SQL),
    (D.child_title_ratings_job, D.CHILD_TITLE_RATINGS_SQL),
    (D.mean_certification_job, D.MEAN_CERTIFICATION_SQL),
    (D.cast_died_in_childhood_job, D.CAST_DIED_IN_CHILDHOOD_SQL),
    (D.keywords_in_both_job, D.KEYWORDS_IN_BOTH_SQL),
    (D.titles_by_language_job, D.TITLES_BY_LANGUAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_titles_match_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), duck(root).execute(sql).df())


def test_fact_is_not_empty(spark, sf001):
    assert T.child_cast_fact_job(spark, sf001).count() > 0


def test_approx_quartiles_within_one_percent(spark, sf001):
    got = {r["media_type"]: r for r in D.age_quartiles_approx_job(spark, sf001).collect()}
    con = duck(sf001)
    ages = con.execute(f"WITH {T.CHILD_FACT_CTE} SELECT media_type, list(age ORDER BY age) FROM fact GROUP BY 1").fetchall()
    for media_type, values in ages:
        n = len(values)
        for col, p in (("q1_age", 0.25), ("median_age", 0.5), ("q3_age", 0.75)):
            v = got[media_type][col]
            assert v in values
            # 0-based exact rank, either interpolated or the nearest-rank one
            ranks = (p * (n - 1), math.ceil(p * n) - 1)
            lo = values.index(v)
            hi = n - 1 - values[::-1].index(v)
            assert any(lo - 0.01 * n <= r <= hi + 0.01 * n for r in ranks)


def test_cast_thirds_splits_in_order(spark, sf001):
    rows = D.cast_thirds_job(spark, sf001).collect()
    assert rows
    for r in rows:
        n = len(r["part_1"]) + len(r["part_2"]) + len(r["part_3"])
        assert len(r["part_1"]) == len(r["part_2"]) == n // 3


def test_raw_landing_chunks_and_counts(spark, sf001, scratch):
    import glob
    pages = spark.read.parquet(os.path.join(sf001, "title_pages.parquet"))
    root = os.path.join(scratch, "lake-landing")
    report = {(r["media_type"], r["landing_date"]): r for r in T.land_raw_pages(spark, pages, root).collect()}
    total_records = sum(r["records"] for r in report.values())
    assert total_records == pages.selectExpr("sum(size(results))").first()[0]
    assert sum(r["pages"] for r in report.values()) == pages.count()
    for r in report.values():
        assert r["files"] >= -(-r["records"] // 100)
    day = next(iter(report.values()))
    assert glob.glob(os.path.join(root, "raw", "api", "json", day["media_type"], f"{day['landing_date']:%Y/%m/%d}", "*.json"))
    for f in glob.glob(os.path.join(root, "raw", "api", "json", "*", "*", "*", "*", "*.json")):
        with open(f, encoding="utf-8") as fh:
            assert sum(1 for _ in fh) <= 100


def test_refined_model_round_trips(spark, sf001, scratch):
    pages = spark.read.parquet(os.path.join(sf001, "title_pages.parquet"))
    profiles = spark.read.parquet(os.path.join(sf001, "person_profiles.parquet"))
    root = os.path.join(scratch, "refined-check")
    summary = {r["table_name"]: r for r in T.build_refined_model(
        spark, *T.staged_tables(pages, profiles, root), root).collect()}
    con = duck(sf001)
    expected = {
        "fact_child_cast": T.CHILD_CAST_FACT_SQL,
        "bridge_title_genre": T.TITLE_GENRE_BRIDGE_SQL,
        "bridge_title_keyword": T.TITLE_KEYWORD_BRIDGE_SQL,
        "bridge_title_country": T.TITLE_COUNTRY_BRIDGE_SQL,
    }
    for name, sql in expected.items():
        written = spark.read.parquet(summary[name]["path"])
        want = con.execute(sql).df()
        assert summary[name]["rows"] == len(want)
        assert_same(written.select(*want.columns), want)
    dim = spark.read.parquet(summary["dim_title"]["path"])
    assert dim.count() == con.execute(f"WITH {T.CHILD_FACT_CTE} SELECT COUNT(*) FROM trusted").fetchone()[0]


def test_lake_run_registers_tables(spark, sf001, scratch):
    pages = spark.read.parquet(os.path.join(sf001, "title_pages.parquet"))
    profiles = spark.read.parquet(os.path.join(sf001, "person_profiles.parquet"))
    out = {r["table_name"]: r["rows"] for r in T.lake_run(spark, pages, profiles, os.path.join(scratch, "lake")).collect()}
    assert out["raw_records"] == pages.selectExpr("sum(size(results))").first()[0]
    want = duck(sf001).execute(T.TITLES_TRUSTED_SQL).df()
    assert out["trusted_titles"] == len(want)
    assert_same(spark.table("trusted_titles").select(*want.columns), want)
    assert spark.table("refined_fact_child_cast").count() == out["fact_child_cast"]


def test_cast_thirds_brute_force(spark, sf001):
    got = {(r["media_type"], r["title_id"]): (list(r["part_1"]), list(r["part_2"]), list(r["part_3"]))
           for r in D.cast_thirds_job(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute(f"""WITH {T.CHILD_FACT_CTE}
        SELECT media_type, title_id, list(c.person_id ORDER BY c['order'], c.person_id) FILTER (WHERE c IS NOT NULL)
        FROM (SELECT media_type, title_id, unnest(CASE WHEN cast_list IS NULL OR len(cast_list) = 0 THEN [NULL] ELSE cast_list END) AS c
              FROM trusted) GROUP BY ALL""").fetchall()
    assert len(rows) == len(got)
    for media_type, title_id, ids in rows:
        ids = list(ids or [])
        n3 = len(ids) // 3
        assert got[(media_type, title_id)] == (ids[:n3], ids[n3:2 * n3], ids[2 * n3:])


def test_age_in_completed_years(spark):
    import datetime as dt
    credits = spark.createDataFrame([(1, 2010, dt.date(2010, 3, 1))], "person_id long, release_year int, release_date date")
    people = spark.createDataFrame([(1, dt.date(2000, 6, 1))], "person_id long, birth_date date")
    assert T.with_age(credits, people).first()["age"] == 10
    assert T.with_age(credits, people, completed_years=True).first()["age"] == 9


def test_title_fetched_again_leaves_no_earlier_row(spark, sf001, scratch):
    root = os.path.join(scratch, "fetched-again")
    pages = spark.read.parquet(os.path.join(sf001, "title_pages.parquet"))
    again = pages.withColumn("fetched_at", F.expr("fetched_at + interval 40 days")).withColumn(
        "page_id", F.col("page_id") + 1_000_000)
    for name, table in (("first", pages), ("second", pages.union(again))):
        table.write.mode("overwrite").parquet(os.path.join(root, name, "title_pages.parquet"))
    first = T.titles_trusted_job(spark, os.path.join(root, "first"))
    second = T.titles_trusted_job(spark, os.path.join(root, "second"))
    table = spark.table("trusted_titles")
    assert table.count() == table.select(*T.TITLE_KEY).distinct().count() == second.count() == first.count()


def test_scan_reads_only_needed_title_fields(spark, sf001):
    plan = D.titles_by_year_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "release_date" in plan and "overview" not in plan and "keywords" not in plan
