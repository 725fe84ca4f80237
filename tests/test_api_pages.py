"""Fetched pages and gaps against a plain reading of the same responses."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from strata.plans import api_pages

SCHEMA = "response_id long, run_id long, endpoint string, page int, requested_at timestamp_ntz, status int, body string"


def good_body(row):
    try:
        body = json.loads(row["body"] or "")
    except ValueError:
        return None
    return body if row["status"] == 200 and isinstance(body, dict) and isinstance(body.get("results"), list) else None


def plain(rows):
    requests, sizes = defaultdict(list), defaultdict(list)
    for r in rows:
        at, body = (r["requested_at"], r["response_id"]), good_body(r)
        requests[r["run_id"], r["endpoint"], r["page"]].append((at, r, body))
        if body and type(body.get("total_pages")) is int:
            sizes[r["run_id"], r["endpoint"]].append((at, body["total_pages"]))
    fetched, gaps = set(), set()
    for key, tries in requests.items():
        best = max((t for t in tries if t[2] is not None), key=lambda t: t[0], default=None)
        if best is None:
            fetched.add((*key, len(tries), None, None, None, None))
            gaps.add((*key, len(tries), max(tries, key=lambda t: t[0])[1]["status"]))
        else:
            r = best[1]
            fetched.add((*key, len(tries), r["response_id"], (r["requested_at"] - dt.timedelta(hours=3)).date(),
                         len(best[2]["results"]), r["body"]))
    for (run, endpoint), found in sizes.items():
        gaps |= {(run, endpoint, p, 0, None) for p in range(1, max(found)[1] + 1) if (run, endpoint, p) not in requests}
    return fetched, gaps


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pages_and_gaps_match_a_plain_reading(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = spark.read.parquet(os.path.join(root, "api_responses.parquet")).collect()
    fetched, gaps = plain(rows)
    got = api_pages.api_page_fetch_job(spark, root).collect()
    assert len(got) == len(fetched) and {tuple(r) for r in got} == fetched
    missing = api_pages.api_fetch_gaps_job(spark, root).collect()
    assert len(missing) == len(gaps) and {tuple(r) for r in missing} == gaps


def test_incomplete_bodies_are_not_good(spark):
    # bodies made up for the test
    bodies = ['{"results": [], "total_pages": 3}', '{"results": [1]', '{"results": []} x', '{"results": {}}', "[]", "", None,
              '{"results": []}{"results": []}', '{"results": []}, "end"', '{"results": []}, "end"]', ' {"total_pages": "4", "results": [{"id": 1}, null]}\n']
    now = dt.datetime(2024, 5, 1, 1, 0)
    df = spark.createDataFrame([(i, 1, "/a", i, now, 200, b) for i, b in enumerate(bodies)], SCHEMA)
    found = {r["response_id"]: r for r in api_pages.attempts(df).collect()}
    assert [i for i in found if found[i]["good"]] == [0, 10]
    assert (found[10]["records"], found[10]["total_pages"], found[0]["total_pages"]) == (2, None, 3)
    assert api_pages.fetched_pages(df).where("page = 0").first()["landing_date"] == dt.date(2024, 4, 30)


def test_sizes_beyond_any_page_are_passed_over(spark):
    now = dt.datetime(2024, 5, 1, 12)
    sizes = [(1, 3), (2, 3_000_000_000), (3, 60_001)]  # run 1 also names a size of nonsense later
    rows = [(run, run, "/a", 1, now, 200, json.dumps({"results": [], "total_pages": size})) for run, size in sizes]
    rows.append((9, 1, "/a", 2, now + dt.timedelta(hours=1), 200, '{"results": [], "total_pages": 1e300}'))
    gaps = api_pages.fetch_gaps(spark.createDataFrame(rows, SCHEMA)).groupBy("run_id").agg(
        F.count("*"), F.min("page"), F.max("page")).collect()
    assert sorted(map(tuple, gaps)) == [(1, 1, 3, 3), (3, 60_000, 2, 60_001)]


def test_results_land_in_small_files(spark, scratch):
    body = json.dumps({"results": [{"id": i} for i in range(250)]})
    df = spark.createDataFrame([(1, 1, "/a/b", 1, dt.datetime(2024, 5, 1, 12), 200, body)], SCHEMA)
    landed = api_pages.land_results(api_pages.fetched_pages(df), os.path.join(scratch, "landed-results")).collect()
    assert [(r["endpoint"], r["records"]) for r in landed] == [("/a/b", 250)] and landed[0]["files"] >= 3
