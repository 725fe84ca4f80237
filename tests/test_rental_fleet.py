"""Days on which cars were out, on rentals made up for the test."""

from __future__ import annotations

import datetime as dt

from strata.plans import rental_fleet


def test_days_by_month(spark):
    def at(month, day, hour=9):
        return dt.datetime(2024, month, day, hour)

    rentals = [(1, at(1, 30), at(2, 2)), (1, at(1, 31), at(1, 31, 12)), (1, at(2, 1), at(2, 1)), (1, at(3, 2), at(3, 1)),
               (1, None, at(5, 1)), (2, at(2, 1), at(5, 1)), (2, at(4, 30), None)]
    facts = spark.createDataFrame(rentals, "car_id long, rental_start timestamp_ntz, return_at timestamp_ntz")
    got = {(r[0], r[1].month, *r[2:]) for r in rental_fleet.fleet_utilisation(facts).collect()}
    assert got == {(1, 1, 2, 2, 1), (1, 2, 2, 1, 1), (2, 2, 1, 29, 0), (2, 3, 1, 31, 0), (2, 4, 1, 30, 0)}
