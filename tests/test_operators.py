"""Reusable operators on small rows built here, checked by brute force."""

from __future__ import annotations

import datetime
import os
from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from strata.functions import dates, text
from strata.operators import aggregates, cleaning, joins, ranking
from strata.sources import api, files


def test_number_rows_matches_sorted_positions(spark):
    df = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id"))
    got = ranking.number_rows(df, [F.col("v").desc(), F.col("id")], "rank", partitions=5)
    rows = sorted(got.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, 1001))
    assert [r["v"] for r in rows] == sorted((r["v"] for r in rows), reverse=True)


def test_running_total(spark):
    df = spark.createDataFrame([(i, i % 4) for i in range(50)], "k long, w long")
    got = {r["k"]: r["before"] for r in ranking.running_total(df, ["k"], "w", "before", partitions=3).collect()}
    acc = 0
    for i in range(50):
        assert got[i] == acc
        acc += i % 4


@pytest.mark.parametrize("spread", [False, True])
def test_exact_quantiles_interpolate(spark, spread):
    rows = [("a", v) for v in [1, 2, 3, 4, 10, 2]] + [("b", 5), (None, 7), (None, 9)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: (r["q1"], r["med"], r["q3"]) for r in
           aggregates.exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}, spread).collect()}
    assert got == {"a": (2.0, 2.5, 3.75), "b": (5.0, 5.0, 5.0), None: (7.5, 8.0, 8.5)}


def test_share_with_other_keeps_exactly_two(spark):
    counts = spark.createDataFrame([("x", 49), ("y", 49), ("z", 2)] + [], "c string, n long")
    got = {r[0]: r[1] for r in aggregates.share_with_other(counts, "c", "n").collect()}
    assert got == {"x": 49.0, "y": 49.0, "z": 2.0}
    counts = spark.createDataFrame([("x", 98), ("y", 1), ("z", 1)], "c string, n long")
    got = {r[0]: r[1] for r in aggregates.share_with_other(counts, "c", "n").collect()}
    assert got == {"x": 98.0, "OTHERS": 2.0}


def test_arg_max_and_first_last(spark):
    df = spark.createDataFrame([(1, "a", 5), (2, "a", 7), (3, "a", 7), (4, "b", None)], "o int, g string, v int")
    best = {r["g"]: r["o"] for r in aggregates.arg_max(df, "v", "o", ["g"]).collect()}
    assert best == {"a": 2}
    fl = aggregates.first_last(df, "v", "o", ["g"]).orderBy("g").collect()
    assert [(r["first"], r["last"]) for r in fl] == [(5, 7), (None, None)]


def test_summary_stats_global_and_grouped(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 3.0), (2, 2.0)], "g int, v double")
    glob = aggregates.summary_stats(df, "v").first()
    assert (glob["min"], glob["max"], glob["mean"], glob["median"]) == (1.0, 3.0, 2.0, 2.0)
    per = {r["g"]: r["median"] for r in aggregates.summary_stats(df, "v", ["g"]).collect()}
    assert per == {1: 2.0, 2: 2.0}


def test_above_mean_excludes_equal(spark):
    df = spark.createDataFrame([("a", Decimal("1.00")), ("b", Decimal("2.00")), ("c", Decimal("3.00"))],
                               "p string, price decimal(18,2)")
    assert [r["p"] for r in aggregates.above_mean(df, "price").collect()] == ["c"]


def test_count_children_and_attach_totals(spark):
    parent = spark.createDataFrame([(1,), (2,)], "id long")
    child = spark.createDataFrame([(1, 5), (1, 6), (None, 7)], "id long, v long")
    got = {r["id"]: r["children"] for r in joins.count_children(parent, child, "id").collect()}
    assert got == {1: 2, 2: 0}
    tot = {r["id"]: r["t"] for r in joins.attach_totals(parent, child, "id", F.col("v"), "t", F.lit(0)).collect()}
    assert tot == {1: 11, 2: 0}


def test_conform_and_mask(spark):
    df = spark.createDataFrame([("1", "N/A"), ("x", "b")], "a string, b string")
    got = cleaning.conform(df, renames={"a": "n"}, types={"n": "int"}, null_tokens=["N/A"], fills={"n": 0}).collect()
    assert [(r["n"], r["b"]) for r in got] == [(1, None), (0, "b")]
    import hashlib
    masked = cleaning.mask_sha1(df, ["b"]).collect()
    assert masked[1]["b"] == hashlib.sha1(b"b").hexdigest()


def test_dates(spark):
    df = spark.createDataFrame([("2024-01-05",), ("05/01/2024",), ("x",)], "t string")
    got = [r[0] for r in df.select(dates.parse_date(F.col("t"), ["yyyy-MM-dd", "dd/MM/yyyy"])).collect()]
    assert got == [datetime.date(2024, 1, 5), datetime.date(2024, 1, 5), None]
    ts = spark.createDataFrame([(datetime.datetime(2024, 1, 5, 2, 30),)], "ts timestamp_ntz")
    y, m, d = dates.local_date_parts(F.col("ts"), "America/Sao_Paulo")
    assert tuple(ts.select(y, m, d).first()) == (2024, 1, 4)
    assert spark.range(1).select(dates.decade(F.lit(1987))).first()[0] == 1980


def test_fetch_pages_records_errors(spark):
    # a made-up transport for the test: pages above 2 fail
    def fake(url: str) -> str:
        page = int(url.split("page=")[1].split("&")[0])
        if page > 2:
            raise ValueError("not found")
        return '{"page": %d}' % page
    req = api.page_requests(spark.createDataFrame([("movie", 1), ("tv", 3)], "kind string, page int"),
                            "https://api.example.test/discover", "kind", "page")
    got = {r["url"]: (r["body"], r["error"]) for r in api.fetch_pages(req, fake, partitions=2).collect()}
    assert got["https://api.example.test/discover/movie?page=1"] == ('{"page": 1}', None)
    assert got["https://api.example.test/discover/tv?page=3"][1].startswith("ValueError")


def test_land_raw_and_archive_round_trip(spark, scratch):
    df = spark.createDataFrame([("a,b", " x ")], "c1 string, c2 string")
    root = os.path.join(scratch, "landing")
    path = files.land_raw(df, root, "local", "csv", "movies", "2024-03-09")
    assert path.endswith("raw/local/csv/movies/2024/03/09")
    back = spark.read.option("header", True).option("escape", '"').csv(path).collect()
    assert (back[0]["c1"], back[0]["c2"]) == ("a,b", " x ")
    arch = files.archive_snapshot(df, os.path.join(scratch, "archive"), "2024-03-09")
    files.archive_snapshot(df, os.path.join(scratch, "archive"), "2024-03-09")
    assert spark.read.option("header", True).csv(arch).count() == 1


def test_bom_export(spark, scratch):
    df = spark.createDataFrame([('say "hi", bye', 1)], "t string, n int")
    out = os.path.join(scratch, "bom")
    files.write_delimited(df, out, bom=True, single_file=True)
    name = [f for f in os.listdir(out) if f.endswith(".csv")][0]
    raw = open(os.path.join(out, name), "rb").read()
    assert raw.startswith("﻿".encode("utf-8"))
    assert b'"say ""hi"", bye"' in raw


def test_readers_handle_quotes_cr_and_headerless(spark, scratch):
    # made-up rows for the test, written with CR-only line ends, a quoted comma and a doubled quote
    folder = os.path.join(scratch, "readers")
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "actors.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write('Actor,Total Gross\r"Doe, Jane",10.50\r"Say ""Hi""",3\r')
    got = files.read_delimited(spark, os.path.join(folder, "actors.csv"),
                               "actor string, gross decimal(18,2)").collect()
    assert [(r["actor"], float(r["gross"])) for r in got] == [("Doe, Jane", 10.5), ('Say "Hi"', 3.0)]
    with open(os.path.join(folder, "scores.csv"), "w", encoding="utf-8") as fh:
        fh.write("ana,10,9\nbia,7,8\n")
    rows = files.read_headerless(spark, os.path.join(folder, "scores.csv"), ["name", "s1", "s2"]).collect()
    assert [(r["name"], r["s1"], r["s2"]) for r in rows] == [("ana", 10, 9), ("bia", 7, 8)]
    with open(os.path.join(folder, "numbers.txt"), "w", encoding="utf-8") as fh:
        fh.write("1\n2\nx\n40\n")
    values = [r[0] for r in files.read_lines(spark, os.path.join(folder, "numbers.txt"), "bigint").collect()]
    assert values == [1, 2, None, 40]
    with open(os.path.join(folder, "doc.json"), "w", encoding="utf-8") as fh:
        fh.write('{\n "page": 1,\n "results": [{"title": "A"}, {"title": "B"}]\n}\n')
    doc = files.read_json(spark, os.path.join(folder, "doc.json"),
                          "page int, results array<struct<title:string>>").first()
    assert doc["page"] == 1 and [r["title"] for r in doc["results"]] == ["A", "B"]


def test_ledger_and_operations_on_small_rows(spark):
    from strata.plans import ledger

    # made-up ledger rows for the test: a kind that is neither C nor D, and a NULL amount
    rows = [("a", 10.0, "C"), ("a", 4.0, "D"), ("a", 1.0, "X"), ("b", None, "C"), ("c", 2.0, None)]
    df = spark.createDataFrame(rows, "account string, amount double, kind string")
    got = {r["account"]: r["balance"] for r in ledger.ledger_balance(df).collect()}
    assert got == {"a": 5.0, "b": 0.0, "c": -2.0}
    ops = spark.createDataFrame(
        [(1, "+", 7.0, -3.0), (1, "/", 7.0, 0.0), (1, "%", 7.0, -3.0), (2, "/", 7.0, 0.0), (3, "?", -7.0, 3.0)],
        "user_id int, op string, a double, b double")
    best = {r["user_id"]: r["max_result"] for r in ledger.max_of_operations(ops).collect()}
    assert best == {1: 4.0, 2: None, 3: -7.0 % 3.0}
    vals = spark.createDataFrame([(v,) for v in [8, 3, 8, 6, 2, 10, 12, 4, 1]], "value long")
    top = ledger.top_even_total(vals).first()
    assert list(top["top_values"]) == [12, 10, 8, 8, 6] and top["total"] == 44


def test_names_ties_and_groups(spark):
    from strata.plans import names

    # made-up registry rows for the test
    rows = [("ana", "F", 1990, 5), ("Ana", "F", 1990, 1), ("bia", "F", 1991, 9), ("bia", "F", 1991, 9),
            (" ana", "F", 1990, 3), (None, "M", 1955, 4), ("Rui", "M", 1955, 2), ("rui", None, 1956, 7)]
    df = spark.createDataFrame(rows, "name string, sex string, year int, births int")
    top = {r["sex"]: (r["name"], r["year"], r["row_count"]) for r in names.names_top_by_sex(df).collect()}
    assert top == {"F": ("ANA", 1990, 2), "M": ("RUI", 1955, 1)}
    per = {(r["year"], r["sex"]): r["names"] for r in names.names_by_year_sex(df).collect()}
    assert per[(1955, "M")] == 1 and per[(1956, None)] == 1
    dec = {r["decade"]: r["top_names"] for r in names.names_top3_by_decade(df).collect()}
    assert dec == {1950: "RUI (9)", 1990: "BIA (18), ANA (9)"}


def test_rental_date_time_parsing(spark):
    from strata.plans import rentals

    rows = [("20240131", "9:05"), ("20240131", "23:59"), ("00000000", "10:00"), ("20240230", "10:00"),
            ("20240131", "24:00"), ("20240131", "9:5"), ("2024013", "10:00")]
    df = spark.createDataFrame(rows, "d string, t string")
    got = [r[0] for r in df.select(rentals.date_time(F.col("d"), F.col("t"))).collect()]
    assert got == [datetime.datetime(2024, 1, 31, 9, 5), datetime.datetime(2024, 1, 31, 23, 59),
                   None, None, None, None, None]
