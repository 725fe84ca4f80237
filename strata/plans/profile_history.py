"""The person dimension as a history: every state of a profile, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import run_path
from strata.sources.files import write_report
from strata.sources.tables import read_table

COLUMNS = ["name", "gender", "birthday", "deathday", "place_of_birth", "popularity", "known_for_department"]


def profile_versions(profiles: DataFrame) -> DataFrame:
    """One row per person and state that lasted over one or more fetches in a row.

    Of several rows of one fetch, the one with the largest popularity counts, then
    the largest other columns.  A state that comes back later is a new version.
    """
    fetches = profiles.groupBy("person_id", "fetched_at").agg(
        F.max(F.struct("popularity", *[c for c in COLUMNS if c != "popularity"])).alias("p"))
    state = F.struct(
        "p.name", "p.gender", F.try_to_date("p.birthday", "yyyy-MM-dd").alias("birth_date"),
        F.try_to_date("p.deathday", "yyyy-MM-dd").alias("death_date"),
        "p.place_of_birth", "p.popularity", "p.known_for_department")
    in_time = Window.partitionBy("person_id").orderBy("fetched_at")
    before = fetches.select("person_id", "fetched_at", state.alias("state")).withColumn(
        "before", F.lag("state").over(in_time))
    changed = before.where(~F.col("state").eqNullSafe(F.col("before")))
    ends = F.lead("fetched_at").over(in_time)
    return changed.select("person_id", F.row_number().over(in_time).alias("version"), "state.*",
                          F.col("fetched_at").alias("valid_from"), ends.alias("valid_to"),
                          ends.isNull().alias("is_current"))


def title_people_dimension_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the history of all profiles to the refined zone."""
    return write_report(profile_versions(read_table(spark, root, "person_profiles")),
                        run_path(spark, "lake", "refined", "dim_person_history"))
