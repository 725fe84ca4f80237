"""Film and series catalogues: landed as CSV, read back with declared types, conformed for the trusted zone.

A catalogue holds one row per listed title, with its genres in one text.  Texts may
hold quotes, line breaks and separators.  What is read back is compared with what
was handed over before anything is trusted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.cleaning import conform
from strata.operators.quality import check_agree
from strata.plans.titles import in_studied_genres
from strata.sources.files import land_raw, read_delimited, write_report

COLUMNS = ("page_id BIGINT, position INT, id BIGINT, title STRING, release_date STRING, genres STRING, "
           "vote_count BIGINT, vote_average DOUBLE, overview STRING")
CORRUPT = "_corrupt_record"


def landed_catalogue(spark: SparkSession, catalogue: DataFrame, path: str) -> DataFrame:
    """The catalogue as read from its CSV files under ``path``, with empty texts as NULL.

    Raises if a record can't be read, or if the records differ from those of ``catalogue``.
    """
    read = read_delimited(spark, path, f"{COLUMNS}, {CORRUPT} STRING", multiline=True)
    damaged = read.where(F.col(CORRUPT).isNotNull()).select("page_id", CORRUPT).take(1)
    if damaged:
        raise ValueError(f"unreadable record in {path}: {damaged[0][CORRUPT]!r}")
    read = conform(read.drop(CORRUPT), null_tokens=[""], trimmed=False)
    check_agree(read, conform(catalogue.select(read.columns), null_tokens=[""], trimmed=False))
    return read


def trusted_catalogue(read: DataFrame, media_type: str) -> DataFrame:
    """The records of a catalogue in the studied genres, typed and named as in the trusted zone."""
    kept = read.where(in_studied_genres(F.lit(media_type), F.split("genres", ",")))
    return conform(kept, renames={"id": "title_id"}).withColumns(
        {"media_type": F.lit(media_type), "release_date": F.try_to_date("release_date", "yyyy-MM-dd")}).select(
        "page_id", "position", "media_type", "title_id", "title", "release_date", "genres", "vote_count",
        "vote_average", "overview")


def trusted_catalogues(spark: SparkSession, catalogues: dict[str, DataFrame], lake: str, run_date: str) -> DataFrame:
    """Land each catalogue whole in the raw zone of ``lake``, and write what is studied to its trusted zone.

    ``catalogues`` has the columns ``COLUMNS`` for each media type.  Returns the
    trusted records of all of them.
    """
    tables = []
    for media_type, catalogue in catalogues.items():
        path = land_raw(catalogue, lake, "local", "csv", media_type, run_date)
        trusted = trusted_catalogue(landed_catalogue(spark, catalogue, path), media_type)
        tables.append(write_report(trusted, f"{lake}/trusted/catalogues/{media_type}"))
    return reduce(DataFrame.unionByName, tables)
