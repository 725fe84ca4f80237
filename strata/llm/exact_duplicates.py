"""Finding documents with equal texts, whatever their number of copies.

Each scan task keeps its texts' fingerprints in a counting quotient filter: the
leading bits (the quotient) name a run, and the run holds the remaining bits in
order, each with its count.  Runs of the same quotient merge without loss, as a
fingerprint can be rebuilt from them.  Fingerprints with a merged count above one
route their texts to a comparison of all bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrays import lower_ascii, text_slices, utf8
from strata.llm.tables import sent_whole
from strata.session import materialise
from strata.sources.tables import read_table


def normalised_texts(documents: DataFrame, with_text: bool) -> DataFrame:
    """``doc_id``, a 64-bit fingerprint and the SHA-256 of each text with A-Z in lower case.

    ``with_text`` adds that text's bytes as ``normalised``.  A null text counts as empty.
    """
    names = ["doc_id", "fingerprint", "text_sha256"] + ["normalised"] * with_text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            data, bounds = utf8(batch.column("text"))
            data = lower_ascii(data)
            texts = [data[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            digests = [hashlib.sha256(t) for t in texts]
            columns = [batch.column("doc_id"),
                       pa.array([int.from_bytes(d.digest()[:8], "little", signed=True) for d in digests], pa.int64()),
                       pa.array([d.hexdigest() for d in digests], pa.string())]
            if with_text:
                columns.append(pa.array([t.tobytes() for t in texts], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, fingerprint long, text_sha256 string" + ", normalised binary" * with_text)


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int | None = None) -> DataFrame:
    """Values of the column ``fingerprint`` that occur more than once, with their number ``copies``.

    ``quotient_bits`` sets how many runs the filters have.  By default there are
    some for each shuffle partition, so that a run stays small whatever the input.
    """
    if quotient_bits is None:
        partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        quotient_bits = max(4, (4 * partitions - 1).bit_length())
    shift = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
        if not values:
            return
        slots, counts = np.unique(np.concatenate(values), return_counts=True)
        quotients, starts = np.unique(slots >> shift, return_index=True)
        remainders = slots & ((np.uint64(1) << shift) - np.uint64(1))
        ends = np.append(starts[1:], len(slots)).tolist()
        runs = list(zip(starts.tolist(), ends))
        yield pa.RecordBatch.from_arrays(
            [pa.array(quotients.astype(np.int64)), pa.array([remainders[a:b].tobytes() for a, b in runs], pa.binary()),
             pa.array([counts[a:b].astype(np.int64).tobytes() for a, b in runs], pa.binary())],
            ["quotient", "remainders", "counts"])

    def merge(runs: pa.Table) -> pa.Table:
        quotient = np.uint64(runs.column("quotient")[0].as_py())
        joined = [np.frombuffer(b"".join(runs.column(name).to_pylist()), kind)
                  for name, kind in (("remainders", np.uint64), ("counts", np.int64))]
        order = np.argsort(joined[0], kind="stable")
        remainders, counts = joined[0][order], joined[1][order]
        starts = np.flatnonzero(np.append(True, remainders[1:] != remainders[:-1]))
        totals = np.add.reduceat(counts, starts)
        found = (quotient << shift) | remainders[starts][totals > 1]
        return pa.table({"fingerprint": found.view(np.int64), "copies": totals[totals > 1]})

    filters = fingerprints.select("fingerprint").mapInArrow(
        build, "quotient long, remainders binary, counts binary")
    return filters.groupBy("quotient").applyInArrow(merge, "fingerprint long, copies long")


def find_exact_duplicates(documents: DataFrame) -> DataFrame:
    """The group of equal texts that each document belongs to, and the one that stays.

    ``documents`` has ``doc_id`` and ``text``; other columns are not read.  Texts
    are equal if all their bytes are, once A-Z are in lower case; a null text
    counts as empty.  The largest ``doc_id`` of a group stays.  Returns a row for
    each input row: ``doc_id, keep_id, group_size, kept, text_sha256``.  Repeated
    rows count towards the size and are all marked as kept or dropped alike, as
    they share their ``doc_id``.  A row without ``doc_id`` stays only if its whole
    group has none.
    """
    digests = materialise(normalised_texts(documents, with_text=False))
    repeated = sent_whole(materialise(repeated_fingerprints(digests)))
    suspects = normalised_texts(documents, with_text=True).join(repeated, "fingerprint", "left_semi")
    groups = suspects.groupBy("normalised", "text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).drop("normalised")
    return (digests.join(groups.withColumn("grouped", F.lit(True)), "text_sha256", "left")
            .withColumn("keep_id", F.when(F.col("grouped"), F.col("keep_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "keep_id", F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of equal texts."""
    return find_exact_duplicates(read_table(spark, root, "documents"))
