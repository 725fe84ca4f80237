"""The rental migration against SQL, and finished after a stop at any step."""

from __future__ import annotations

import os

import pytest

from strata.plans import rental_migration as M
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_migrated_rows_match_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    found = M.rental_schema_migration_job(spark, root)
    assert_same(found, duck(root).execute(M.RENTAL_SCHEMA_MIGRATION_SQL).df())


def external_rentals(spark, sf001, scratch, database):
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/{database}'")
    path = os.path.join(sf001, "car_rentals.parquet")
    spark.catalog.createTable(f"{database}.rentals", path=path, source="parquet")
    return path


def contents(spark, database):
    return {t.name: sorted(map(str, spark.table(f"{database}.{t.name}").collect()))
            for t in spark.catalog.listTables(database) if not t.isTemporary}


def test_a_stop_at_any_step_leads_to_the_same_tables(spark, sf001, scratch):
    path = external_rentals(spark, sf001, scratch, "whole")
    steps = list(M.migration_steps(spark, "whole"))
    expected = contents(spark, "whole")
    assert set(expected) == {"rentals", "cars", "customers", "fuels", "sellers"} and steps[-1] == "dropped the original"
    assert list(M.migration_steps(spark, "whole")) == [] and contents(spark, "whole") == expected
    for stop in range(1, len(steps)):
        external_rentals(spark, sf001, scratch, f"stopped_{stop}")
        running = M.migration_steps(spark, f"stopped_{stop}")
        for _ in range(stop):
            next(running)
        running.close()
        list(M.migration_steps(spark, f"stopped_{stop}"))
        assert contents(spark, f"stopped_{stop}") == expected
    assert os.path.exists(path)


def test_a_table_that_owns_its_files_is_refused(spark, sf001, scratch):
    spark.sql(f"CREATE DATABASE managed LOCATION '{scratch}/managed'")
    spark.read.parquet(os.path.join(sf001, "car_rentals.parquet")).write.saveAsTable("managed.rentals")
    with pytest.raises(ValueError, match="external"):
        list(M.migration_steps(spark, "managed"))


def test_a_missing_key_keeps_the_original(spark, sf001, scratch):
    external_rentals(spark, sf001, scratch, "broken")
    with pytest.raises(ValueError, match="rentals.seller_id': 1"):
        for step in M.migration_steps(spark, "broken"):
            if step == "filled rentals":
                sellers = spark.table("broken.sellers")
                spark.createDataFrame(sellers.collect()[1:], sellers.schema).write.insertInto("broken.sellers", True)
    assert spark.catalog.tableExists("broken.rentals_wide")
