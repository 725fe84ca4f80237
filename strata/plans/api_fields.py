"""Catalogue of the fields in recorded API bodies: what a table over them could hold."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import run_path
from strata.sources.files import write_report
from strata.sources.tables import read_table, spread_if_narrow

FOUND = "endpoint string, path string, kind string, n long, first_seen timestamp_ntz, last_seen timestamp_ntz"


class _Members(list):
    """The (name, value) pairs of a JSON object, repeated names included."""


def _refuse(constant: str):
    raise ValueError(constant)


def _kind(value) -> str | None:
    if value is None:
        return None
    kinds = {bool: "boolean", int: "integer", float: "number", str: "text", list: "list", _Members: "object"}
    return kinds[type(value)]


def body_fields(body: str | None) -> Iterator[tuple[str, str | None]]:
    """Path and kind of every value below a body; nothing unless it is one complete JSON object.

    Bodies nested deeper than the JSON parser can follow count as incomplete.
    """
    try:
        # whole numbers of any length are told by their spelling alone
        top = json.loads(body or "", object_pairs_hook=_Members, parse_int=lambda _: 0, parse_constant=_refuse)
    except (ValueError, RecursionError):
        return
    open_values = [("", top)] if isinstance(top, _Members) else []
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, _Members):
            below = [(f"{path}.{name}" if path else name, v) for name, v in value]
        else:
            below = [(f"{path}[]", v) for v in value]
        for place, v in below:
            yield place, _kind(v)
            if isinstance(v, list):
                open_values.append((place, v))


def _count_fields(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found: dict[tuple, list] = {}
        for endpoint, at, body in batch.itertuples(index=False, name=None):
            for path, kind in body_fields(body):
                entry = found.setdefault((endpoint, path, kind), [0, at, at])
                entry[:] = entry[0] + 1, min(entry[1], at), max(entry[2], at)
        # a name can hold half a surrogate pair, which no column can
        yield pd.DataFrame([(e, p.encode("utf-8", "replace").decode(), k, *v) for (e, p, k), v in found.items()],
                           columns=["endpoint", "path", "kind", "n", "first_seen", "last_seen"])


def field_catalogue(responses: DataFrame) -> DataFrame:
    """One row per endpoint and path: type, occurrences, JSON nulls, and when it was seen first and last.

    Fields lie at any depth, so bodies are walked in Arrow batches.  Each batch hands on one row per path and kind.
    """
    bodies = spread_if_narrow(responses.where("body is not null").select("endpoint", "requested_at", "body"))
    found = bodies.mapInPandas(_count_fields, FOUND)
    total = found.groupBy("endpoint", "path").agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"), F.sum("n").alias("occurrences"),
        F.coalesce(F.sum(F.when(F.col("kind").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))
    kinds = F.col("kinds")
    json_type = (F.when(F.size(kinds) <= 1, F.get(kinds, 0))
                 .when(kinds == F.array(F.lit("integer"), F.lit("number")), "number").otherwise("mixed"))
    return total.select("endpoint", "path", json_type.alias("json_type"), "occurrences", "nulls", "first_seen", "last_seen")


def api_field_catalogue_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the catalogue of all recorded bodies."""
    return write_report(field_catalogue(read_table(spark, root, "api_responses")), run_path(spark, "api_fields"))
