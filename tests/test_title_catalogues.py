"""Catalogues survive their way through CSV files, whatever their texts hold."""

from __future__ import annotations

import datetime
import uuid

import pytest

from strata.plans import title_catalogues as C

# texts made up to be hard to keep in a CSV file
HARD = ['He said "no", twice', '"', '""', ",", "\\", 'ends in \\', '\\"', "a\nb", "a\r\nb", "a\rb", "\n", " both ends ", "   ",
        "\t", "#x", "é 👍", "null", "NULL", "'", 'a,"b\n",c', "﻿x"]


def catalogue(spark, texts, genres="Drama,Mystery"):
    rows = [(i // 20, i % 20, i, text, "2001-02-03", genres, i, i / 7, text) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, C.COLUMNS).repartition(2)


def test_every_text_survives(spark, scratch):
    texts = HARD + ["", None]
    lake = f"{scratch}/{uuid.uuid4().hex}"
    found = C.trusted_catalogues(spark, {"movie": catalogue(spark, texts), "tv": catalogue(spark, texts[:3])}, lake, "2024-03-09")
    films = {r.title_id: r for r in found.where("media_type = 'movie'").collect()}
    assert [films[i].title for i in range(len(texts))] == [t or None for t in texts]
    assert [films[i].overview for i in range(len(texts))] == [t or None for t in texts]
    assert all(films[i].vote_average == i / 7 and films[i].release_date == datetime.date(2001, 2, 3) for i in films)
    assert found.count() == len(texts) + 3


def test_only_studied_genres_and_real_dates_are_kept(spark, scratch):
    rows = [(1, 0, 1, "a", "2001-02-30", "Thriller", 1, 1.0, "x"), (1, 1, 2, "b", "", "Crime, Horror", 1, 1.0, "x"),
            (1, 2, 3, "c", None, None, None, None, None), (1, 3, 4, "d", "2001-02-03", "Mystery,Thriller", 1, 1.0, "x")]
    table = spark.createDataFrame(rows, C.COLUMNS)
    found = C.trusted_catalogues(spark, {"movie": table, "tv": table}, f"{scratch}/{uuid.uuid4().hex}", "2024-03-09")
    assert sorted((r.media_type, r.title_id, r.release_date) for r in found.collect()) == [
        ("movie", 1, None), ("movie", 4, datetime.date(2001, 2, 3)), ("tv", 4, datetime.date(2001, 2, 3))]


def test_damaged_and_missing_records_are_noticed(spark, scratch):
    path = f"{scratch}/{uuid.uuid4().hex}"
    table = catalogue(spark, ["a", "b"])
    land = C.land_raw(table.where("id = 0"), path, "local", "csv", "movie", "2024-03-09")
    with pytest.raises(AssertionError):
        C.landed_catalogue(spark, table, land)
    spark.createDataFrame([("page_id,position",), ("1,2,3,4,5,6,7,8,9,10,11",)], "line string").coalesce(1).write.mode(
        "append").text(land)
    with pytest.raises(ValueError, match="unreadable"):
        C.landed_catalogue(spark, table, land)
