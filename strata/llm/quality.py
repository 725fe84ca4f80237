"""Scoring documents by quality with a logistic regression over hashed word n-grams.

The model learns by follow-the-regularised-leader updates from a bounded sample of
labelled documents.  Scoring adds up the weights of a text's words and word pairs,
a sparse dot product, in the scan tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrays import mix, span_hashes, text_slices, utf8
from strata.llm.samples import held_out
from strata.llm.tables import add_from_text
from strata.sources.tables import read_table

#: Labelled documents that a model learns from, at most.
TRAINING_ROWS = 6_000
WEIGHT_BITS = 18

_KINDS = np.full(256, 2, np.uint8)  # signs; 1 is a letter or digit, 0 white space
_KINDS[[9, 10, 11, 12, 13, 32]] = 0
_KINDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_REPEATED = np.uint64(0x2545F4914F6CDD1D)


def word_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word pairs of all texts, and each text's bounds in them.

    Words are runs of letters and digits or of signs.  A word that follows itself
    gives the same pair whatever the word.  A text of n words has 2n features.
    """
    data, bounds = utf8(column)
    kinds = _KINDS[data]
    change = np.ones(len(data), bool)
    change[1:] = kinds[1:] != kinds[:-1]
    change[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(change)
    ends = np.append(starts[1:], len(data))
    solid = kinds[starts] > 0
    starts, ends = starts[solid], ends[solid]
    single = span_hashes(data, starts, ends)
    rows = np.searchsorted(starts, bounds)
    before = np.concatenate([single[:1], single[:-1]])
    opening = rows[:-1][rows[:-1] < len(single)]
    before[opening] = 0
    pairs = np.where(before == single, _REPEATED, before * np.uint64(31) + single)
    features = np.stack([single, mix(pairs)], axis=1).ravel() >> np.uint64(64 - WEIGHT_BITS)
    return features.astype(np.int32), 2 * rows


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = 4, alpha: float = 0.5,
          beta: float = 0.1, l1: float = 1e-3, l2: float = 1e-4) -> np.ndarray:
    """Weights of the features, and last the bias, after ``rounds`` passes over the examples.

    An example has the features that occur, their shares of the text and its label.
    """
    z, n = np.zeros((1 << WEIGHT_BITS) + 1), np.zeros((1 << WEIGHT_BITS) + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * l1 - z[at]
        return np.where(np.abs(z[at]) <= l1, 0, pull / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(rounds):
        for features, shares, label in examples:
            at, x = np.append(features, 1 << WEIGHT_BITS), np.append(shares * 10, 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / alpha * w
            n[at] += gradient ** 2
    return weights(slice(None)).astype(np.float32)


def learn_quality(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """A model from at most ``training_rows`` labelled documents that are not held out.

    The sample is the rows with the smallest hashes of their ids.  Null labels and
    ids are left out.  Without any label the model scores every text 0.5.
    """
    known = labels.where(~held_out() & F.col("quality").isNotNull()).groupBy("doc_id").agg(
        F.max("quality").alias("quality"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            features, bounds = word_features(batch.column("text"))
            found = [np.unique(features[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array([f.tobytes() for f, _ in found], pa.binary()),
                 pa.array([(c / max(1, c.sum())).astype(np.float32).tobytes() for _, c in found], pa.binary())],
                ["doc_id", "quality", "features", "shares"])

    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(
        "doc_id", "text", F.col("quality").cast("int")).mapInArrow(
        run, "doc_id long, quality int, features binary, shares binary").collect()
    rows.sort(key=lambda r: (r.doc_id * 0x9E3779B97F4A7C15 & 0xFFFFFFFF, r.doc_id))
    return train([(np.frombuffer(r.features, np.int32), np.frombuffer(r.shares, np.float32), r.quality) for r in rows])


def score_quality(documents: DataFrame, model: np.ndarray) -> DataFrame:
    """The documents with ``score``: how likely a text is of good quality, from 0 to 1.

    Only the column ``text`` is scored, and all of it.  A null or empty text gets
    the score of the bias.  Each row gives a row; an older ``score`` is replaced.
    """
    def scores(texts: pa.Array) -> list[pa.Array]:
        features, bounds = word_features(texts)
        sums = np.concatenate([[0], np.cumsum(model[features], dtype=np.float64)])
        logits = 10 * (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(1, np.diff(bounds)) + model[-1]
        return [pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))))]

    return add_from_text(documents, "score double", scores)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, with whether it was held out from training."""
    documents = read_table(spark, root, "documents")
    model = learn_quality(documents, read_table(spark, root, "labels"))
    scores = score_quality(documents.select("doc_id", "text"), model)
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
