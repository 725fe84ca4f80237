"""Whitening of embeddings on the leading principal components, found by a Jacobi-Davidson method.

The covariance is never formed.  It is only multiplied with a few vectors at a
time, as a sum over all rows that Spark's tasks share, each of which centres its
rows before it multiplies them.  The searched directions are the eigenvectors of
that product:

1. Rayleigh-Ritz: the best approximations within a small subspace.
2. Approximations whose residual has reached double precision are locked.
3. For each other one, MINRES solves a correction equation that is projected away
   from the approximations and the locked directions.  All equations advance
   together, so a step costs one pass over the rows.
4. The corrections extend the subspace, and the search goes on with 1.

The driver holds a few columns as long as an embedding, never rows of the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import materialise
from strata.sources.tables import read_table

#: Steps of an embedding's grid per unit, and the grid's shift to positive numbers.
GRID_STEPS, GRID_SHIFT = 64, 1_000_000
#: Passes over the rows that one correction may take, and the share of a residual that may stay.
INNER_STEPS, INNER_REST = 8, 0.1
#: The subspace starts anew from its best directions beyond so many times their number.
WIDEST = 6
#: Numbers of a batch that a task handles at once.
BLOCK_NUMBERS = 1 << 20
EPSILON = float(np.finfo(float).eps)


@dataclass(frozen=True)
class Whitening:
    """Directions of unit length as columns, with the variance of the rows along each."""

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Grid vectors less their mean; whole numbers are taken off exactly before the fraction."""
        return centred(x, self.rows, self.sums)


def centred(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """Vectors of whole numbers less the mean ``sums / rows``."""
    whole, rest = np.divmod(sums, rows)
    return (x - whole) - rest / rows


def grid_vectors(embeddings: DataFrame) -> DataFrame:
    """Each usable embedding as whole numbers: ``vec_id, x``.

    Left out are embeddings that are null or empty, hold a null, a NaN or an
    infinite entry, or have another length than most of the table's (of equally
    frequent lengths the longest counts).
    """
    whole = embeddings.where(F.size("embedding") > 0).where(F.forall(
        "embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * GRID_STEPS) + GRID_SHIFT).alias("x"))
    whole = materialise(whole)
    lengths = whole.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("x") == (lengths.length if lengths else 0))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Parts of the batches with their vectors as rows of a matrix."""
    for batch in batches:
        if batch.num_rows:
            length = len(batch.column("x")[0])
            for start in range(0, batch.num_rows, step := max(1, BLOCK_NUMBERS // length)):
                part = batch.slice(start, step)
                yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def sum_over_rows(vectors: DataFrame, compute: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of what ``compute`` makes of all blocks of vectors, flattened.

    Every task adds up its own blocks, so that Spark moves one small array a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(compute(x) for _, x in _blocks(batches))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": np.arange(total.size, dtype=np.int32), "value": total.ravel()})

    parts = vectors.select("x").mapInArrow(run, f"place int, value {kind}")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place")
    return found["value"].to_numpy()


def minres(multiply: Callable[[np.ndarray], np.ndarray], right: np.ndarray) -> np.ndarray:
    """Approximate solutions of a symmetric system for each column of ``right``, all advanced together."""
    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(x > 0, x, 1.0)

    size = np.linalg.norm(right, axis=0)
    v, v_before, beta = right / safe(size), np.zeros_like(right), np.zeros_like(size)
    w, w_before, solution = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos, cos_before, sin, sin_before = np.ones_like(size), np.ones_like(size), np.zeros_like(size), np.zeros_like(size)
    rest = size.copy()
    for _ in range(INNER_STEPS):
        image = multiply(v)
        delta = (v * image).sum(axis=0)
        image -= delta * v + beta * v_before
        beta_next = np.linalg.norm(image, axis=0)
        diagonal = cos * delta - cos_before * sin * beta
        length = safe(np.hypot(diagonal, beta_next))
        w, w_before = (v - sin_before * beta * w_before - (sin * delta + cos_before * cos * beta) * w) / length, w
        cos, cos_before, sin, sin_before = diagonal / length, cos, beta_next / length, sin
        solution += cos * rest * w
        rest = -sin * rest
        v, v_before, beta = image / safe(beta_next), v, beta_next
        if (np.abs(rest) <= INNER_REST * size).all():
            break
    return solution


def _extension(basis: np.ndarray, added: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``added`` that ``basis`` lacks."""
    for _ in range(2):  # the second time takes off what rounding left
        norms = np.linalg.norm(added, axis=0)
        added = added[:, norms > 0] / norms[norms > 0]
        added = added - basis @ (basis.T @ added)
        left, sizes, _ = np.linalg.svd(added, full_matrices=False)
        added = left[:, sizes > 1e-8]
    return added[:, :basis.shape[0] - basis.shape[1]]


def leading_eigenvectors(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int
                         ) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric operator and their eigenvectors, by a block Jacobi-Davidson method.

    ``multiply`` applies the operator to the columns of a matrix.  Ends when each
    residual is within ``size`` roundings of the largest eigenvalue, or when the
    subspace is the whole space.
    """
    wanted = min(wanted, size)
    locked, locked_values = np.zeros((size, 0)), np.zeros(0)
    basis = np.linalg.qr(np.random.default_rng(11).standard_normal((size, wanted)))[0]
    images = multiply(basis)
    while True:
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn  # now the best approximations, best first
        open_ = wanted - locked.shape[1]
        residuals = images[:, :open_] - basis[:, :open_] * values[:open_]
        residuals -= locked @ (locked.T @ residuals)
        largest = max(values[0], locked_values.max(initial=0.0), 0.0)
        reached = np.linalg.norm(residuals, axis=0) <= size * EPSILON * largest
        if reached.all() or basis.shape[1] + locked.shape[1] >= size:
            values = np.concatenate([locked_values, values[:open_]])
            order = np.argsort(-values)
            return values[order], np.hstack([locked, basis[:, :open_]])[:, order]
        # only the leading ones are locked, so that none of a larger eigenvalue is missed
        lock = int(np.argmin(reached))
        locked, locked_values = np.hstack([locked, basis[:, :lock]]), np.concatenate([locked_values, values[:lock]])
        basis, images, values = basis[:, lock:], images[:, lock:], values[lock:]
        residuals, open_ = residuals[:, lock:], open_ - lock
        if basis.shape[1] > WIDEST * wanted:
            basis, images = basis[:, :2 * wanted], images[:, :2 * wanted]
        away = np.hstack([locked, basis[:, :open_]])

        def corrected(t: np.ndarray) -> np.ndarray:
            t = t - away @ (away.T @ t)
            t = multiply(t) - t * values[:open_]
            return t - away @ (away.T @ t)

        added = _extension(np.hstack([locked, basis]), minres(corrected, -residuals))
        if not added.shape[1]:  # nothing new was found: go on in any direction that is left
            added = _extension(np.hstack([locked, basis]),
                               np.random.default_rng(basis.shape[1]).standard_normal((size, open_)))
        basis, images = np.hstack([basis, added]), np.hstack([images, multiply(added)])


def learn_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """The leading components of all ``vectors`` (see :func:`grid_vectors`), or nothing without any.

    Components along which the rows don't differ are left out.
    """
    rows = vectors.count()
    if not rows:
        return None
    sums = sum_over_rows(vectors, lambda x: x.sum(axis=0), "long")

    def products(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x, rows, sums)
            return c.T @ (c @ block)
        return sum_over_rows(vectors, part).reshape(block.shape) / rows

    total = float((sum_over_rows(vectors, lambda x: (centred(x, rows, sums) ** 2).sum(axis=0)) / rows).sum())
    values, directions = leading_eigenvectors(products, len(sums), components)
    used = values > len(sums) * EPSILON * total
    values, directions = values[used], directions[:, used]
    scaled = directions / np.sqrt(values)
    error = 0.0
    if len(values):
        def square(x: np.ndarray) -> np.ndarray:
            z = centred(x, rows, sums) @ scaled
            return np.vstack([z.T @ z, z.sum(axis=0)])
        found = (sum_over_rows(vectors, square) / rows).reshape(-1, len(values))
        error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(len(values))).max())
    return Whitening(rows, sums, directions, values, total, error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Each vector's place along the components, in units of their standard deviation.

    Returns ``vec_id, deviation, whitened``: ``deviation`` is the exact sum of the
    squares of ``rows * x - sums``, and ``whitened`` has one number a component.
    Repeated rows each give a row.
    """
    rows, sums, scaled = model.rows, model.sums, model.directions / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _blocks(batches):
            apart = rows * x - sums
            if int(np.abs(apart).max()) ** 2 * x.shape[1] >= 1 << 63:
                apart = apart.astype(object)  # whole numbers of any size
            squares = (apart * apart).sum(axis=1)
            kind = pa.decimal128(38, 0)
            deviation = pa.array(squares, pa.int64()).cast(kind) if squares.dtype != object else pa.array(
                squares.tolist(), kind)
            z = centred(x, rows, sums) @ scaled
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), deviation,
                 pa.ListArray.from_arrays(np.arange(0, z.size + 1, z.shape[1], dtype=np.int32), z.ravel())],
                ["vec_id", "deviation", "whitened"])

    return vectors.select("vec_id", "x").mapInArrow(
        run, "vec_id long, deviation decimal(38,0), whitened array<double>")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding on up to 32 components, one row for each of them.

    ``explained`` is the component's share of the variance.  ``deviation`` is null
    where it exceeds a 64-bit number.
    """
    vectors = grid_vectors(read_table(spark, root, "embeddings"))
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    model = learn_whitening(vectors)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], schema)
    shares = F.array(*map(F.lit, (model.variances / model.total_variance).tolist()))
    placed = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return placed.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"), "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
