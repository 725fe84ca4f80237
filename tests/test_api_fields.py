"""Fields of recorded bodies, on bodies made up for the test."""

from __future__ import annotations

import datetime as dt

from strata.plans import api_fields


def test_every_place_below_complete_objects(spark):
    at = [dt.datetime(2024, 5, d) for d in range(1, 8)]
    bodies = ['{"a": 1, "b": [1, 2.0, null], "c": {"d": "x"}}', ' {"a": 123456789012345678901234567890, "c": {"d": null}}\n',
              '{"a": 1', '[{"a": 1}]', '{"a": 1} x', None, '{"b": [{"\\u0061": true}, "t"], "c": NaN}']
    rows = [("/x", t, b) for t, b in zip(at, bodies)] + [("/y", at[3], '{"e": 1e3, "E": [], "n": null}')]
    responses = spark.createDataFrame(rows, "endpoint string, requested_at timestamp_ntz, body string")
    got = {tuple(r) for r in api_fields.field_catalogue(responses).collect()}
    assert got == {
        ("/x", "a", "integer", 2, 0, at[0], at[1]), ("/x", "b", "list", 1, 0, at[0], at[0]),
        ("/x", "b[]", "number", 3, 1, at[0], at[0]), ("/x", "c", "object", 2, 0, at[0], at[1]),
        ("/x", "c.d", "text", 2, 1, at[0], at[1]), ("/y", "e", "number", 1, 0, at[3], at[3]),
        ("/y", "E", "list", 1, 0, at[3], at[3]), ("/y", "n", None, 1, 1, at[3], at[3])}


def test_kinds_and_escaped_names():
    found = list(api_fields.body_fields('{"b": [{"\\u0061": true}, "t", [0]], "b": 2}'))
    assert sorted(found) == [("b", "integer"), ("b", "list"), ("b[]", "list"), ("b[]", "object"), ("b[]", "text"),
                             ("b[].a", "boolean"), ("b[][]", "integer")]
    assert not list(api_fields.body_fields("[" * 200_000))
