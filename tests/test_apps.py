"""App-crawl jobs against the SQL statement of the same question, run in DuckDB."""

from __future__ import annotations

import os

import pytest

from strata.plans import apps
from tests.conftest import assert_same, duck

CASES = [
    (apps.apps_clean_job, apps.APPS_CLEAN_SQL),
    (apps.apps_rejected_values_job, apps.APPS_REJECTED_VALUES_SQL),
    (apps.apps_top_installs_job, apps.APPS_TOP_INSTALLS_SQL),
    (apps.apps_category_share_job, apps.APPS_CATEGORY_SHARE_SQL),
    (apps.app_most_expensive_job, apps.APP_MOST_EXPENSIVE_SQL),
    (apps.apps_mature_count_job, apps.APPS_MATURE_COUNT_SQL),
    (apps.apps_top_reviews_job, apps.APPS_TOP_REVIEWS_SQL),
    (apps.apps_stalest_job, apps.APPS_STALEST_SQL),
    (apps.game_most_expensive_job, apps.GAME_MOST_EXPENSIVE_SQL),
    (apps.games_top_price_job, apps.GAMES_TOP_PRICE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_apps_match_sql(spark, job, sql, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, root), duck(root).execute(sql).df())


def test_clean_edge_rows(spark):
    # made-up crawl rows: a verbatim repeat, a shifted row, NaN rating, 'Everyone' price
    cols = ("row_no long, app string, category string, rating double, reviews string, size string, "
            "installs string, type string, price string, content_rating string, genres string, "
            "last_updated string, current_ver string, android_ver string")
    rows = [
        (1, "A", "GAME", 4.0, "10", "1M", "1,000+", "Free", "0", "Everyone", "g", "May 1, 2018", "1", "4"),
        (2, "A", "GAME", 4.0, "10", "1M", "1,000+", "Free", "0", "Everyone", "g", "May 1, 2018", "1", "4"),
        (3, "A", None, float("nan"), "12", "2M", "5,000+", None, "$1.50", "Teen", "g", "x", "2", "5"),
        (4, "B", "1.9", 19.0, "3.0M", "1,000+", "Free", "0", "Everyone", "Mature 17+", "y", "z", "w", "v"),
    ]
    df = spark.createDataFrame(rows, cols)
    got = {r["app"]: r for r in apps.apps_clean(df).collect()}
    assert got["A"]["installs"] == 5000 and got["A"]["reviews"] == 12
    assert float(got["A"]["price"]) == 1.5 and got["A"]["rating"] == 4.0
    assert got["A"]["category"] == "GAME" and got["A"]["content_rating"] == "Everyone"
    assert got["B"]["installs"] == 0 and float(got["B"]["price"]) == 0 and got["B"]["reviews"] == 0
    rejects = {(r["row_no"], r["column_name"]) for r in apps.apps_rejected_values(df).collect()}
    assert rejects == {(4, "installs"), (4, "reviews")}
