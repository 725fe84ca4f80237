"""Types of headerless files: learned once, stored, and held against later files."""

from __future__ import annotations

import os

from strata.sources import learned_types

NAMES = ["id", "price", "note", "last"]


def write(spark, folder, year, *lines):
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.mode("append").text(
        os.path.join(folder, f"year={year}"))


def test_types_are_learned_from_the_earliest_period_only(spark, scratch):
    folder = os.path.join(scratch, "typed-files")
    write(spark, folder, 2001, "1,2.5,x,", "-2,3,7,", ",,,")
    write(spark, folder, 2002, '1.5,"a, b",y,z', "3,4")
    drift = {tuple(r) for r in learned_types.column_drift(spark, folder, NAMES, "year").collect()}
    assert drift == {("2001", 1, "id", "integer", 0, 1), ("2001", 2, "price", "decimal", 0, 1),
                     ("2001", 3, "note", "text", 0, 1), ("2001", 4, "last", "text", 0, 3),
                     ("2002", 1, "id", "integer", 1, 0), ("2002", 2, "price", "decimal", 1, 0),
                     ("2002", 3, "note", "text", 0, 1), ("2002", 4, "last", "text", 0, 1)}
    # an earlier period that comes later doesn't change what was learned
    write(spark, folder, 2000, "a,b,c,d")
    again = learned_types.column_drift(spark, folder, NAMES, "year").where("year = 2000").collect()
    assert [(r["column_name"], r["stored_type"], r["misfits"]) for r in again] == [("id", "integer", 1), ("price", "decimal", 1)]
