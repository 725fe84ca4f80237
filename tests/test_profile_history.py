"""Versions of person profiles against a plain walk over their fetches."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from strata.plans import profile_history, titles

SCHEMA = ("person_id long, name string, gender int, birthday string, deathday string, place_of_birth string, "
          "popularity double, known_for_department string, fetched_at timestamp_ntz")


def test_versions_open_on_change_only(spark):
    day = [dt.datetime(2024, 1, d) for d in range(1, 7)]
    rows = [(1, "A", None, "", None, None, 1.0, None, day[0]), (1, "A", None, "never", None, None, 1.0, None, day[1]),
            (1, "B", None, None, None, None, 1.0, None, day[2]), (1, "A", None, None, None, None, 1.0, None, day[3]),
            (1, "A", None, None, None, None, 1.0, None, day[3]), (1, "C", None, None, None, None, 0.5, None, day[3]),
            (2, None, None, None, None, None, None, None, day[4])]
    got = profile_history.profile_versions(spark.createDataFrame(rows, SCHEMA)).orderBy("person_id", "version").collect()
    assert [(r["person_id"], r["version"], r["name"], r["valid_from"], r["valid_to"], r["is_current"]) for r in got] == [
        (1, 1, "A", day[0], day[2], False), (1, 2, "B", day[2], day[3], False), (1, 3, "A", day[3], None, True),
        (2, 1, None, day[4], None, True)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_current_versions_are_the_trusted_people(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    history = profile_history.title_people_dimension_history_job(spark, root)
    trusted = titles.people_trusted_job(spark, root)
    current = history.where("is_current").select("person_id", "birth_date", "popularity")
    assert current.exceptAll(trusted.select(*current.columns)).isEmpty()
    assert current.count() == trusted.count() == history.select("person_id").distinct().count()
