"""Keep the trusted titles current as result pages stream in.

Each micro-batch reduces its pages to one candidate per title (the batch's
latest copy, with its ordering key) and writes the candidates under its
epoch, overwriting that epoch's folder so a replayed batch is harmless.
Every ``compact_every`` epochs the batch also folds the newest snapshot and
all later candidates into a new snapshot under ``snapshot/upto=<epoch>``.

The trusted table is the upsert of the newest snapshot and the candidates
after it: per (media_type, title_id) the copy with the greatest
(fetched_at, page_id, position) wins, so a newer fetch replaces an older one
and a late, older page never replaces a newer fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from strata.plans import titles as T
from strata.sources.files import path_exists

MERGE_COLUMNS = ["media_type", "title_id", "title", "release_date", "vote_count", "vote_average", "ingest_date"]


def _candidates(pages: DataFrame) -> DataFrame:
    rows = T.exploded_results(pages).select(
        "media_type", F.col("r.id").alias("title_id"),
        F.struct("fetched_at", "page_id", "position").alias("k"), "fetched_at", "r")
    return _winners(rows)


def _winners(rows: DataFrame) -> DataFrame:
    best = rows.groupBy(*T.TITLE_KEY).agg(F.max_by(F.struct("k", "fetched_at", "r"), "k").alias("c"))
    return best.select(*T.TITLE_KEY, F.col("c.k").alias("k"), F.col("c.fetched_at").alias("fetched_at"),
                       F.col("c.r").alias("r"))


def _current_rows(spark: SparkSession, store: str, upto_epoch: int | None = None) -> DataFrame | None:
    """Newest snapshot (at or before ``upto_epoch``) plus the candidates after it."""
    snap_root, cand_root = f"{store}/snapshot", f"{store}/candidates"
    if not path_exists(spark, cand_root):
        return None
    cands = spark.read.parquet(cand_root)
    if upto_epoch is not None:
        cands = cands.where(F.col("epoch") <= upto_epoch)
    rows = cands.drop("epoch")
    if path_exists(spark, snap_root):
        snaps = spark.read.parquet(snap_root)
        if upto_epoch is not None:
            snaps = snaps.where(F.col("upto") < upto_epoch)
        # the number of snapshots is the number of compactions: a small list
        versions = [r[0] for r in snaps.select("upto").distinct().collect()]
        if versions:
            newest = max(versions)
            rows = (snaps.where(F.col("upto") == newest).drop("upto")
                    .unionByName(cands.where(F.col("epoch") > newest).drop("epoch")))
    return rows


def start_title_merge(spark: SparkSession, landing: str, schema: StructType, store: str,
                      checkpoint: str, available_now: bool = True, compact_every: int = 4) -> StreamingQuery:
    """Start the upsert stream over landed pages; outputs go under ``store``."""
    def process(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        _candidates(batch).write.mode("overwrite").parquet(f"{store}/candidates/epoch={epoch_id}")
        if compact_every and epoch_id % compact_every == compact_every - 1:
            rows = _current_rows(session, store, upto_epoch=epoch_id)
            _winners(rows).write.mode("overwrite").parquet(f"{store}/snapshot/upto={epoch_id}")

    writer = (spark.readStream.schema(schema).parquet(landing)
              .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merged_titles(spark: SparkSession, store: str) -> DataFrame:
    """The upserted trusted titles, in the merge table's columns."""
    winners = _winners(_current_rows(spark, store))
    return T.typed_titles(winners.select(*T.TITLE_KEY, "fetched_at", "r"), MERGE_COLUMNS)


def compact(spark: SparkSession, store: str, snapshot: str) -> DataFrame:
    """Write the current merged table to ``snapshot`` and return it."""
    merged_titles(spark, store).write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)
