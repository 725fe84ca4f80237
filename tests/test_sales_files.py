"""Daily sales-file jobs: SQL checks and a brute-force check of the text report."""

from __future__ import annotations

import datetime
import glob
import gzip
import os

import pytest

from strata.plans import sales_files as sf
from strata.session import output_path
from tests.conftest import assert_same, duck

CASES = [
    (sf.sale_lines_parsed_job, sf.SALE_LINES_PARSED_SQL),
    (sf.sale_lines_rejected_job, sf.SALE_LINES_REJECTED_SQL),
    (sf.daily_sales_report_job, sf.DAILY_SALES_REPORT_SQL),
    (sf.sale_files_archive_job, sf.SALE_FILES_ARCHIVE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sales_files_match_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), duck(root).execute(sql).df())


def test_runs_across_buckets(spark):
    rows = [("f", i, p) for i, p in enumerate(["A", "A", "B", "A", "A", "A", "C", "C", "B"], start=1)]
    rows += [("g", 1, "X")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, product string")
    for bucket in (1, 2, 3, 100):
        got = {r[0]: r[1] for r in sf.count_runs(df, ["file_name"], "line_no", "product", bucket=bucket).collect()}
        assert got == {"f": 5, "g": 1}


def test_report_lines_brute_force(spark, odd):
    lines = sf.daily_report_lines_job(spark, odd).orderBy("seq").collect()
    assert [r["seq"] for r in lines] == list(range(1, len(lines) + 1))
    con = duck(odd)
    reports = con.execute(sf.DAILY_SALES_REPORT_SQL + " ORDER BY report_time, file_name").fetchall()
    rows = con.execute("""SELECT file_name, line_no, arg_min(line, (landed_at, line))
                          FROM sale_file_rows GROUP BY ALL""").fetchall()
    by_file: dict[str, dict[int, str]] = {}
    for f, n, l in rows:
        by_file.setdefault(f, {})[n] = l
    expected = []
    for f, t, first, last, runs, _, _ in reports:
        expected += [t.strftime("%Y/%m/%d %H:%M"), first.strftime("%d/%m/%Y") if first else "",
                     last.strftime("%d/%m/%Y") if last else "", str(runs)]
        expected.append(by_file[f][0])
        expected += [by_file[f][n] for n in sorted(k for k in by_file[f] if 1 <= k <= 10)]
        expected.append("")
    assert [r["line"] for r in lines] == expected
    txt = glob.glob(os.path.join(output_path(spark, "sales_files", "report_txt"), "part-*"))
    assert len(txt) == 1


def test_archive_copies_are_exact(spark, odd):
    sf.sale_files_archive_job(spark, odd)
    sf.sale_files_archive_job(spark, odd)  # a rerun rewrites, never adds a copy
    con = duck(odd)
    name, = con.execute("SELECT file_name FROM sale_file_rows ORDER BY file_name LIMIT 1").fetchone()
    lines = [r[1] for r in con.execute(
        "SELECT DISTINCT line_no, line FROM sale_file_rows WHERE file_name = ? ORDER BY line_no, line",
        [name]).fetchall()]
    root = output_path(spark, "sales_files", "archive")
    day, = con.execute("SELECT strftime(MIN(landed_at), '%Y%m%d') FROM sale_file_rows WHERE file_name = ?",
                       [name]).fetchone()
    shop, base = name.split("/")
    parts = sorted(p for p in glob.glob(os.path.join(root, f"day={day}", "file=*", "*.gz"))
                   if shop in p and base in p)
    assert len({os.path.dirname(p) for p in parts}) == 1
    text = "".join(gzip.open(p, "rt", encoding="utf-8", newline="\n").read() for p in parts)
    assert text.split("\n")[:-1] == lines


def test_archive_lays_out_and_deduplicates_lines_in_one_shuffle(spark):
    day = datetime.datetime(2024, 1, 2)
    schema = "file_name string, line_no int, line string, landed_at timestamp_ntz"
    rows = spark.createDataFrame([("a.csv", 1, "x", day), ("a.csv", 1, "x", day)], schema)
    listing = spark.sql("SELECT 'a.csv' AS file_name, DATE'2024-01-02' AS archive_date, 1L AS lines")
    layout = sf.archive_layout(rows, listing)
    plan = layout._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == 1 and "Exchange hashpartitioning" not in plan
    assert [tuple(r) for r in layout.collect()] == [("20240102", "a.csv", 1, "x")]


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_archive_of_repeated_and_missing_values(spark, scratch, broadcast):
    # lines made up for the test: copies that landed later, two texts of one line, and nulls in each column
    early, late = datetime.datetime(2024, 1, 2), datetime.datetime(2024, 1, 5)
    rows = [("a", n, f"line {n}", at) for n in range(300) for at in (late, early)]
    rows += [("a", 7, "another 7", late), ("a", 8, None, late), ("a", None, "no number", None),
             (None, 1, "no file", early), ("b", 1, "no time", None)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp_ntz").repartition(5)
    path = os.path.join(scratch, f"archive{broadcast}")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    adaptive = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # the file gets several parts
    try:
        sf.write_archive(df, path)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", adaptive)
    texts = {}
    for part in sorted(glob.glob(os.path.join(path, "day=*", "file=*", "*.gz"))):
        folder = os.path.relpath(os.path.dirname(part), path)
        texts[folder] = texts.get(folder, "") + gzip.open(part, "rt", encoding="utf-8").read()
    lines = [f"line {n}" for n in range(300)]
    lines[7:9] = ["another 7", "line 7", "", "line 8"]
    assert texts == {"day=20240102/file=a": "\n".join(["no number", *lines, ""]),
                     "day=__HIVE_DEFAULT_PARTITION__/file=b": "no time\n"}
    assert {tuple(r) for r in sf.archive_listing(df).collect()} == {
        ("a", early.date(), 301), (None, early.date(), 1), ("b", None, 1)}


def test_a_file_that_lands_again_changes_nothing(spark):
    day = datetime.datetime(2024, 1, 2)
    first = [("a.csv", 0, "id,product,quantity,price,date", day), ("a.csv", 1, "1,pen,2,1.50,02/01/2024\r", day),
             ("a.csv", 2, "2,pen,2,1.50,03/01/2024\r\r", day)]
    again = [(name, line_no, line, day + datetime.timedelta(days=3)) for name, line_no, line, _ in first]
    changed = [("a.csv", 1, "1,cup,9,9.00,09/01/2024", day + datetime.timedelta(days=4))]
    schema = "file_name string, line_no int, line string, landed_at timestamp"
    reports = [sf.daily_sales_report(spark.createDataFrame(rows, schema)).collect()
               for rows in (first, first + again, first + again + changed)]
    assert reports[0] == reports[1] == reports[2]
    assert reports[0][0].sales_lines == 1  # of two carriage returns only one is dropped
    assert sf.sale_lines_parsed(spark.createDataFrame(first + again, schema)).count() == 1


def test_report_of_written_lines_needs_no_texts(spark, scratch):
    # lines made up for the test: a later landing with other texts, a file without sales, and nulls
    early, late = datetime.datetime(2024, 1, 2), datetime.datetime(2024, 1, 5)
    rows = spark.createDataFrame(
        [("a", n, f"{n},{product},1,2.00,0{n}/01/2024", early) for n, product in enumerate(["pen", "pen", "cup", "pen"], 1)]
        + [("a", 3, "3,hat,1,2.00,09/01/2024", late), ("a", None, "9,hat,1,2.00,09/01/2024", early), ("a", 5, None, early),
           ("b", 1, "?", None), (None, 1, "1,hat,1,2.00,09/01/2024", early)],
        "file_name string, line_no int, line string, landed_at timestamp_ntz")
    path = os.path.join(scratch, "reported_lines")
    sf.sale_lines_parsed(sf.reported_rows(rows)).write.parquet(path)
    report = sf.daily_sales_report(rows, spark.read.parquet(path))
    assert "split(" not in report._jdf.queryExecution().executedPlan().toString()
    expected = {("a", early, datetime.date(2024, 1, 1), datetime.date(2024, 1, 4), 3, 2, 4),
                ("b", None, None, None, 0, 0, 0), (None, early, None, None, 0, 0, 0)}
    assert {tuple(r) for r in report.collect()} == {tuple(r) for r in sf.daily_sales_report(rows).collect()} == expected


def test_report_lines_of_a_file_without_a_header_have_no_gap(spark):
    import datetime
    at = datetime.datetime(2024, 1, 2)
    rows = spark.createDataFrame([("a", 1, "1,x,1,2.00,01/01/2024", at), ("b", 0, "id", at), ("b", 1, "?", at)],
                                 "file_name string, line_no int, line string, landed_at timestamp_ntz")
    lines = sf.daily_report_lines(rows).orderBy("seq").collect()
    assert [r.seq for r in lines] == list(range(1, 14))
    assert [r.line for r in lines[4:6]] == ["1,x,1,2.00,01/01/2024", ""] and [r.line for r in lines[10:]] == ["id", "?", ""]
