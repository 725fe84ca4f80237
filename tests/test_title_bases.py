"""Titles merged from two sources, publications of them, and the audit of what was landed; rows made up for the test."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from strata.plans import raw_audit, title_publications, title_sources
from strata.sources.files import publish_view

RESULT = ("struct<id: bigint, title: string, name: string, release_date: string, first_air_date: string, overview: string, "
          "vote_count: bigint, vote_average: double, genres: array<string>>")
PAGES = f"page_id long, media_type string, fetched_at timestamp_ntz, results array<{RESULT}>"


def result(id, title=None, genres=None, released=None):
    return (id, title, None, released, None, None, 1, 7.0, genres)


def test_newest_copy_gives_all_columns(spark):
    at = dt.datetime(2024, 5, 1, 12)
    pages = spark.createDataFrame([
        (1, "movie", at, [result(1, "page", released="2020-01-02"), result(2, "page"), result(None, "none"), result(3, "old")]),
        (2, "movie", at, [result(3, "new", released="soon")])], PAGES)

    def answer(i, page, minutes, *results, endpoint="/discover/movie"):
        return i, 1, endpoint, page, at + dt.timedelta(hours=3, minutes=minutes), 200, json.dumps({"results": results})

    responses = spark.createDataFrame([
        answer(1, 1, 0, {"id": 1, "title": "tie"}), answer(2, 2, 1, {"id": 2, "title": "api", "vote_average": 7}, {"title": "no id"}),
        answer(3, 3, 2, {"id": 1, "name": "series", "title": "no"}, endpoint="/discover/tv"),
        answer(4, 4, 2, {"id": 9}, endpoint="/people"), answer(5, 5, -1, {"id": 4, "title": "first"}, {"id": 4, "title": "last"})],
        "response_id long, run_id long, endpoint string, page int, requested_at timestamp_ntz, status int, body string")
    got = {(r["media_type"], r["title_id"]): r for r in title_sources.merged_sources(pages, responses).collect()}
    assert {k: (r["in_pages"], r["in_api"], r["title"]) for k, r in got.items()} == {
        ("movie", 1): (True, True, "page"), ("movie", 2): (True, True, "api"), ("movie", 3): (True, False, "new"),
        ("movie", 4): (False, True, "last"), ("tv", 1): (False, True, "series")}
    assert got["movie", 1]["release_date"] == dt.date(2020, 1, 2) and got["movie", 3]["release_date"] is None
    assert got["movie", 2]["seen_at"] == at + dt.timedelta(minutes=1) and got["movie", 2]["vote_count"] is None


def test_log_tells_what_each_publication_changed(spark):
    day = [dt.datetime(2024, 5, d, 9) for d in range(1, 6)]
    horror, other = ["Horror"], ["Comedy"]
    pages = spark.createDataFrame([
        (1, "movie", day[0], [result(1, "a", horror), result(2, "b", other)]), (2, "movie", day[1], [result(1, "a", horror)]),
        (3, "movie", day[2], [result(1, "a", other), result(2, "b", horror), result(3, "c", horror)]),
        (4, "movie", day[3], []), (5, "movie", day[4], [result(1, "a", None), result(3, "c", horror)]),
        (6, "movie", day[4], [result(3, "c", other)])], PAGES)
    by_day = [tuple(r)[1:] for r in title_publications.publication_log(pages).orderBy("publish_date").collect()]
    assert by_day == [(1, 1, 0, 0), (1, 0, 0, 1), (2, 2, 1, 0), (2, 0, 0, 0), (1, 0, 1, 0)]


def test_view_moves_to_the_new_dataset(spark, scratch):
    for n in (1, 2):
        path = os.path.join(scratch, f"published-{n}")
        spark.range(n).write.parquet(path)
        assert publish_view(spark, "published_numbers", path).count() == n


def test_audit_finds_each_fault(spark, scratch):
    at = dt.datetime(2024, 5, 1, 12)
    pages = spark.createDataFrame([(1, "movie", at, [result(i, 'line\n"x"') for i in range(5)]), (2, "tv", at, [])], PAGES)
    rows = pages.select("page_id", F.posexplode("results").alias("position", "result"))
    good = [r[0] for r in rows.orderBy("position").select(F.to_json(F.struct("page_id", "position", "result"))).collect()]
    turned = json.dumps(dict(reversed(json.loads(good[0]).items())))
    lines = [turned, good[1], good[1], good[2].replace("7.0", "7.5"), good[3][:20], "[1]", good[3] + "x", ""]
    path = os.path.join(scratch, "audited")
    spark.createDataFrame([("movie", at.date(), v) for v in lines], "media_type string, landing_date date, value string").write.partitionBy(
        "media_type", "landing_date").text(path)
    got = {tuple(r) for r in raw_audit.audit_raw_zone(pages, path, os.path.join(scratch, "audit-report")).collect()}
    assert got == {("movie", at.date(), 5, 4, 2, 1, 1), ("tv", at.date(), 0, 0, 0, 0, 0)}
    assert spark.read.parquet(os.path.join(scratch, "audit-report", "quarantine")).count() == 4
