"""Telling the language of texts with a string kernel.

The kernel of two texts is the cosine of their sets of byte n-grams of several
lengths (a blended spectrum, by presence).  Nystroem features stand for a text by
its kernels with some landmark texts, and a kernel ridge regression for each
language tells it from the rest.  Scoring is a product of matrices for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.arrays import lower_ascii, text_slices, utf8
from strata.llm.samples import held_out
from strata.llm.tables import add_from_text
from strata.sources.tables import read_table

#: Texts of each language that a model learns from, and how many of them are landmarks.
TRAINING_ROWS = 1_000
LANDMARKS = 16
LENGTHS = (2, 3, 4)
BUCKETS = 1 << 15
UNKNOWN = "und"
#: Texts in one product of matrices.
BATCH_TEXTS = 64


def ngram_presence(column: pa.Array) -> np.ndarray:
    """A row of zeros and ones for each text: which hashed byte n-grams occur in it."""
    data, bounds = utf8(column)
    code = lower_ascii(data).astype(np.uint32)
    row = np.repeat(np.arange(len(column), dtype=np.uint32) * np.uint32(BUCKETS), np.diff(bounds))
    present = np.zeros(len(column) * BUCKETS, np.float32)
    value = code
    for length in range(2, max(LENGTHS) + 1):
        value = value[:-1] * np.uint32(257) + code[length - 1:]
        if length in LENGTHS and len(value):
            bucket = (value * np.uint32(0x9E3779B1)) >> np.uint32(17)
            inside = row[:len(value)] == row[length - 1:]
            present[(row[:len(value)] + bucket)[inside]] = 1
    return present.reshape(len(column), BUCKETS)


def _unit(present: np.ndarray) -> np.ndarray:
    return present / np.sqrt(np.maximum(1, present.sum(axis=1, keepdims=True)))


@dataclass
class LanguageModel:
    """Landmarks as columns of n-gram presence, and each language's weights for the kernels."""
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """A row for each text with a value for each language, near 1 for its own and 0 for others."""
        present = ngram_presence(column)
        kernels = present @ self.landmarks / np.sqrt(np.maximum(1, present.sum(axis=1, keepdims=True)))
        return np.hstack([kernels, np.ones((len(kernels), 1), np.float32)]) @ self.weights


def learn_languages(documents: DataFrame, ridge: float = 1e-3, training_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """A model from at most ``training_rows`` texts of each language that are not held out.

    Rows without a letter or ``lang`` are left out; if none are left there is no model.
    The landmarks and the rest of the sample are the rows with the smallest hashes.
    """
    usable = documents.where(~held_out() & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = usable.select("doc_id", "lang").withColumn("place", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))).where(F.col("place") <= training_rows)
    sample = usable.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    marks = sample.where(F.col("place") <= LANDMARKS).orderBy("lang", "place").select("lang", "text").toArrow()
    if not marks.num_rows:
        return None
    landmarks = _unit(ngram_presence(marks.column("text").combine_chunks())).T.copy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            for start in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(start, BATCH_TEXTS)
                kernels = (_unit(ngram_presence(part.column("text"))) @ landmarks).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.array([k.tobytes() for k in kernels], pa.binary())], ["lang", "kernels"])

    rows = sample.select("text", "lang").mapInArrow(run, "lang string, kernels binary").collect()
    languages = sorted({r.lang for r in rows})
    kernels = np.array([np.frombuffer(r.kernels, np.float32) for r in rows], np.float64)
    truth = np.array([[r.lang == language for language in languages] for r in rows], np.float64)
    values, vectors = np.linalg.eigh((landmarks.T @ landmarks).astype(np.float64))
    useful = values > 1e-6 * values.max()
    to_features = vectors[:, useful] / np.sqrt(values[useful])
    features = np.hstack([kernels @ to_features, np.ones((len(rows), 1))])
    # every language counts alike, however many of its texts are in the sample
    weight = (1 / truth.sum(axis=0))[truth.argmax(axis=1)][:, None]
    penalty = ridge * np.eye(features.shape[1])
    penalty[-1, -1] = 1e-9
    solved = np.linalg.solve(features.T @ (weight * features) + penalty, features.T @ (weight * truth))
    weights = np.vstack([to_features @ solved[:-1], solved[-1:]])
    return LanguageModel(languages, landmarks, weights.astype(np.float32))


def tell_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents with ``lang_pred`` and ``score``: the likeliest language and how well it fits, 0 to 1.

    Only the column ``text`` is looked at, and all of it.  A null text and one
    without letters are ``und`` with score 0, as is every text if there is no model.
    Each row gives a row; older columns of these names are replaced.
    """
    letter = regex.compile(r"\p{L}")

    def tell(texts: pa.Array) -> list[pa.Array]:
        if model is None:
            return [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array([0.0] * len(texts))]
        fit = np.vstack([model.scores(texts.slice(i, BATCH_TEXTS)) for i in range(0, len(texts), BATCH_TEXTS)])
        known = [letter.search(t.as_py() or "") is not None for t in texts]
        return [pa.array([model.languages[i] if k else UNKNOWN for i, k in zip(fit.argmax(axis=1), known)]),
                pa.array(np.where(known, np.clip(fit.max(axis=1).astype(np.float64), 0, 1), 0.0))]

    return add_from_text(documents, "lang_pred string, score double", tell)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language, with whether it was held out from training."""
    documents = read_table(spark, root, "documents")
    told = tell_languages(documents.select("doc_id", "text"), learn_languages(documents))
    return told.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
