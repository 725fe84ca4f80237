"""Finding documents whose word shingles nearly agree.

Signatures are circulant: one fixed permutation spreads the shingles, a second one
is shifted by one more step for each coordinate, and the smallest value over a
document is its coordinate.  Documents that agree in a whole band of coordinates
are compared on their full sets of shingles.

A bucket of documents that agree in a band is compared with its smallest id first.
As most buckets hold copies of one text, that connects them with as many
comparisons as documents.  Where a large bucket stays in several unconnected
groups, its documents are compared with one other of its documents at a time,
another in each band and round.  What is still apart then is compared in full.
Pairs whose sets must differ too much, by the parities of hashed shingles, are ruled
out before their texts are read.  So no link within a bucket is lost, and a large
group of copies costs no square of its size.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrays import list_column, lower_ascii, mix, text_slices, utf8, span_hashes, words
from strata.llm.tables import connected_components, sent_whole
from strata.session import materialise
from strata.sources.tables import read_table

#: Coordinates that must agree in a band.
BAND_ROWS = 5
#: The chance, at most, that no band of a pair just at the threshold agrees.
MISSED = 1e-6
#: Bits that hold the parities of a set; more of them tell larger sets apart.
PARITY_BITS = 1024
#: Pairs for each row of a bucket that are few enough to compare parities without further rounds.
EASY_PAIRS = 100
#: Sets' parities that are sent to all executors, at most: about 30 MB.
PROFILE_ROWS = 200_000


def shingle_sets(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A
    text of fewer words than a shingle has one shingle of all its words; a text
    without words has none.
    """
    data, bounds = utf8(column)
    data = lower_ascii(data)
    starts, ends, rows = words(data, bounds)
    hashes = span_hashes(data, starts, ends)
    runs = hashes.copy()
    for i in range(1, shingle_words):
        runs = runs[:-1] * np.uint64(0xD6E8FEB86659FD93) + hashes[i:]
    runs = mix(runs)
    sets = []
    for a, b in pairwise(rows.tolist()):
        if b - a >= shingle_words:
            sets.append(np.unique(runs[a:b - shingle_words + 1]))
        else:
            text = hashlib.blake2b(hashes[a:b].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(text, np.uint64)[:b - a])
    return sets


def circulant_signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """One row of ``coordinates`` 32-bit minima for each set; no set may be empty."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    place = (mix(np.concatenate(sets) ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(32)).astype(np.uint32)
    result = np.empty((len(sets), coordinates), np.uint32)
    value, other = np.empty_like(place), np.empty_like(place)
    for shift in range(coordinates):
        np.subtract(place, np.uint32(shift), out=value)
        for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            np.right_shift(value, np.uint32(bits), out=other)
            np.bitwise_xor(value, other, out=value)
            np.multiply(value, np.uint32(factor), out=value)
        np.right_shift(value, np.uint32(16), out=other)
        np.bitwise_xor(value, other, out=value)
        result[:, shift] = np.minimum.reduceat(value, starts)
    return result


def set_parities(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 64-bit numbers for each set: whether an odd number of shingles hash to each bit."""
    row = np.repeat(np.arange(len(sets)) * PARITY_BITS, [len(s) for s in sets])
    place = (mix(np.concatenate(sets)) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(row + place, minlength=len(sets) * PARITY_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _signed_sets(documents: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, set_key, parities, bands`` of each row.

    Sets that are too small to reach ``percent`` with any other set have no bands.
    """
    at_threshold = (percent / 100) ** BAND_ROWS
    bands = math.ceil(math.log(MISSED) / math.log1p(-at_threshold))
    smallest = math.ceil(percent / (100 - percent)) if percent < 100 else math.inf

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), shingle_words)
            sizes = np.array([len(s) for s in sets])
            large = [s for s in sets if len(s) >= smallest]
            keys = np.zeros((len(large), bands), np.uint64)
            if large:
                signatures = circulant_signatures(large, bands * BAND_ROWS).astype(np.uint64)
                for i in range(BAND_ROWS):
                    keys = mix(keys + signatures[:, i::BAND_ROWS])
                keys = mix(keys + np.arange(1, bands + 1, dtype=np.uint64))
            limits = np.concatenate([[0], np.cumsum(np.where(sizes >= smallest, bands, 0))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 list_column(set_parities(sets), np.arange(len(sets) + 1) * (PARITY_BITS // 64), pa.int64()),
                 list_column(keys.ravel().view(np.int64), limits, pa.int64())],
                ["doc_id", "n_shingles", "set_key", "parities", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_key binary, parities array<long>, bands array<long>")


def _compared(pairs: DataFrame, documents: DataFrame, shingle_words: int) -> DataFrame:
    """``a, b, shared, total``: sizes of the intersection and union of each pair's full sets.

    ``pairs`` is a written table.  Where it is small enough to be sent to all
    executors, only texts in pairs are shuffled.
    """
    texts = documents.select("doc_id", "text")
    first = sent_whole(materialise(pairs.select("a").distinct()))
    left = texts.join(first, texts.doc_id == first.a, "left_semi").select(F.col("doc_id").alias("a"),
                                                                      F.col("text").alias("text_a"))
    right = texts.join(sent_whole(pairs), texts.doc_id == F.col("b")).select("a", "b", F.col("text").alias("text_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text_b"):
            shared, total = [], []
            for x, y in zip(shingle_sets(batch.column("text_a"), shingle_words),
                            shingle_sets(batch.column("text_b"), shingle_words)):
                union = len(np.unique(np.concatenate([x, y])))
                shared.append(len(x) + len(y) - union)
                total.append(union)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()),
                                              pa.array(total, pa.int64())], ["a", "b", "shared", "total"])

    return right.join(left, "a").select("a", "b", "text_a", "text_b").mapInArrow(
        run, "a long, b long, shared long, total long")


def _may_be_near(percent: int) -> Column:
    """Whether the parities of two sets, ``x`` and ``y``, leave room for a similarity of ``percent``.

    Each shingle that only one of the sets has turns one parity, so the sets differ in
    at least as many shingles as their parities do.
    """
    turned = [F.bit_count(F.col("x.parities")[i].bitwiseXOR(F.col("y.parities")[i])) for i in range(PARITY_BITS // 64)]
    return (100 + percent) * reduce(Column.__add__, turned) <= (100 - percent) * (
        F.col("x.n_shingles") + F.col("y.n_shingles"))


def find_near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The component of near duplicates that each document belongs to.

    ``documents`` has ``doc_id`` and ``text``; other columns are not read.  Two
    documents are linked if the intersection of their shingle sets is at least
    ``percent`` hundredths of the union.  A null text and one without words have
    no shingles and no links.  Returns a row for each input row: ``doc_id,
    n_shingles, component_id, kept``; ``component_id`` is the smallest ``doc_id``
    that can be reached, and that document is kept.  Rows that share a ``doc_id``
    count as one document, linked where any of them is; a row without one is
    linked with nothing and kept.
    """
    signed = materialise(_signed_sets(documents, shingle_words, percent))
    with_words = signed.where("n_shingles > 0 and doc_id is not null")
    sets = with_words.groupBy("set_key").agg(F.min("doc_id").alias("set_id"))
    copies = materialise(with_words.select("set_key", "doc_id").join(sets, "set_key")
                         .select(F.col("doc_id").alias("a"), F.col("set_id").alias("b")).where("a <> b").distinct())

    members = with_words.join(sent_whole(copies), with_words.doc_id == F.col("a"), "left_anti").select(
        F.explode("bands").alias("band"), "doc_id").distinct()
    firsts = members.groupBy("band").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    crowded = materialise(members.join(firsts, "band").select("band", "doc_id", "first_id"))
    stars = materialise(crowded.where("doc_id <> first_id").select("first_id", "doc_id").distinct())
    profiles = sent_whole(materialise(with_words.join(
        materialise(crowded.select("doc_id").distinct()), "doc_id", "left_semi").select(
        "doc_id", "n_shingles", "parities").dropDuplicates(["doc_id"])), PROFILE_ROWS)
    near = f"100 * shared >= {percent} * total"
    possible = materialise(
        stars.join(profiles.alias("x"), F.col("first_id") == F.col("x.doc_id"))
        .select(stars.doc_id.alias("b"), F.struct("x.*").alias("x"))
        .join(profiles.alias("y"), (F.col("b") == F.col("y.doc_id")) & _may_be_near(percent))
        .select(F.col("x.doc_id").alias("a"), "b"))
    links = _compared(possible, documents, shingle_words).where(near).select("a", "b")
    components = materialise(connected_components(copies.union(links)))

    bucket_rows, turn, linked = crowded.count(), 0, True
    while True:
        placed = crowded.join(components.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
            "band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
        groups = placed.groupBy("band", "component").agg(F.count("*").alias("n")).groupBy("band").agg(
            F.count("*").alias("groups"), ((F.sum("n") ** 2 - F.sum(F.col("n") ** 2)) / 2).alias("pairs"))
        still_open = materialise(groups.where("groups > 1"))
        pairs_left = still_open.agg(F.sum("pairs")).first()[0]
        if not pairs_left:
            break
        apart = materialise(placed.join(still_open.select("band"), "band").join(profiles, "doc_id"))
        exhaustive = pairs_left <= bucket_rows * (EASY_PAIRS if turn else 1) or not linked
        if exhaustive:
            others = apart
        else:
            others = apart.groupBy("band").agg(F.min_by(
                F.struct("doc_id", "component", "n_shingles", "parities"),
                F.xxhash64("doc_id", "band", F.lit(turn))).alias("one")).select("band", "one.*")
        pairs = materialise(apart.alias("x").join(others.alias("y"), (
            F.col("x.band") == F.col("y.band")) & (F.col("x.component") != F.col("y.component")) & _may_be_near(percent))
            .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct())
        more = materialise(_compared(pairs, documents, shingle_words).where(near).select("a", "b"))
        linked = not more.isEmpty()
        if linked:
            components = materialise(connected_components(
                components.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more)))
        if exhaustive:
            break
        turn += 1

    found = signed.select("doc_id", "n_shingles").join(
        components.select(F.col("id").alias("doc_id"), "component"), "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's near duplicates by three-word shingles at a similarity of 0.85."""
    return find_near_duplicates(read_table(spark, root, "documents"), shingle_words=3, percent=85)
