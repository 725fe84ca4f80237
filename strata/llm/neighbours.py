"""Approximate nearest neighbours by a neighbour graph.

Vectors are dealt to shards of bounded size by a hash of their id.  NN-descent
builds a graph in each shard: joins list the neighbours of each vector's
neighbours, in both directions, and the nearest of them become its neighbours in
the next round.  Each query then walks every shard's graph greedily from some
entries towards nearer vectors, and the nearest vectors of all shards are its
result.  Queries go to the shards in blocks, so no task holds all of them.

Nearness is the inner product.  For vectors of unequal lengths the graph uses one
more dimension that makes all lengths equal, which leaves the order of the inner
products with a query as it is.

Equal vectors are one point of the graph, so they can't crowd out others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from strata.session import materialise
from strata.sources.tables import read_table

SHARD_ROWS = 8_192
QUERY_BLOCK_ROWS = 4_096
#: Neighbours that a vector has in the graph.
DEGREE = 16
#: Vectors that a query keeps in sight as it walks a graph.
BEAM = 256
ROUNDS = 6


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more dimension that gives all of them the length ``longest``."""
    rest = np.sqrt(np.maximum(0, longest ** 2 - (vectors.astype(np.float64) ** 2).sum(axis=1)))
    return np.hstack([vectors, rest[:, None]]).astype(np.float32)


def _first_neighbours(points: np.ndarray, degree: int) -> list[np.ndarray]:
    """The nearest on the same sides of random planes, and as many drawn from all.

    The drawn ones connect the groups, so that later rounds can leave them.
    """
    random = np.random.default_rng(len(points))
    groups = [np.arange(len(points))]
    while len(groups[0]) > 8 * degree:
        groups = [part for group in groups for part in np.array_split(
            group[np.argsort(points[group] @ random.standard_normal(points.shape[1]))], 2)]
    result: list[np.ndarray] = [np.zeros(0, np.int32)] * len(points)
    for group in groups:
        near = points[group] @ points[group].T
        np.fill_diagonal(near, -np.inf)
        best = group[np.argsort(-near, axis=1, kind="stable")[:, :min(degree // 2, len(group) - 1)]]
        for place, own in zip(group.tolist(), best):
            ends = np.union1d(own, random.integers(0, len(points), degree - degree // 2))
            result[place] = ends[ends != place].astype(np.int32)
    return result


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of vectors that are finite, not zero and of the commonest length.

    Rows that share a ``vec_id`` count as one vector, the smallest of them.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    sound = embeddings.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    size = sound.agg(F.mode(F.size("embedding"))).first()[0]
    return sound.where(F.size("embedding") == (size or 0)).groupBy("vec_id").agg(
        F.min(F.col("embedding").cast("array<float>")).alias("embedding"))


def distinct_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """``vec_id, embedding, copies``: each different vector with the ``ids`` smallest ids that have it."""
    order = Window.partitionBy("embedding").orderBy("vec_id")
    first = vectors.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= ids)
    return first.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.sort_array(F.collect_list("vec_id")).alias("copies"))


def neighbour_graph(vectors: DataFrame, shards: int, longest: float, degree: int = DEGREE,
                    rounds: int = ROUNDS) -> DataFrame:
    """``shard, place, vec_id, embedding, copies, neighbours`` of every row of ``vectors``.

    ``place`` is a vector's position in its shard and ``neighbours`` has those of
    its nearest ones.  Rounds end early once hardly any neighbour changes.
    """
    def start(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        near = _first_neighbours(_levelled(_matrix(rows.column("embedding")), longest), degree)
        return pa.table({"shard": rows.column("shard"), "place": pa.array(np.arange(len(near)), pa.int32()),
                         "vec_id": rows.column("vec_id"), "embedding": rows.column("embedding"),
                         "copies": rows.column("copies"), "neighbours": pa.array(near, pa.list_(pa.int32()))})

    def improve(key: tuple, around: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        points = _levelled(_matrix(rows.column("embedding")), longest)
        around = around.sort_by("place")
        lists = around.column("candidates").combine_chunks()
        edges = np.searchsorted(around.column("place").to_numpy(), np.arange(len(points) + 1))
        limits, values = lists.offsets.to_numpy()[edges], lists.values.to_numpy()
        nearest, changed = [], []
        for place, old in enumerate(rows.column("neighbours").to_pylist()):
            ids = np.unique(np.append(values[limits[place]:limits[place + 1]], old))
            ids = ids[ids != place].astype(np.int32)
            near = points[ids] @ points[place]
            best = ids[np.argsort(-near, kind="stable")[:degree]]
            nearest.append(best)
            changed.append(len(np.setdiff1d(best, old)))
        return pa.table({"place": rows.column("place"), "neighbours": pa.array(nearest, pa.list_(pa.int32())),
                         "changed": pa.array(changed, pa.int32()), "shard": rows.column("shard")})

    shape = "shard int, place int, vec_id long, embedding array<float>, copies array<long>, neighbours array<int>"
    sharded = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
    first = materialise(sharded.groupBy("shard").applyInArrow(start, shape))
    points, graph = first.drop("neighbours"), first.select("shard", "place", "neighbours")
    for _ in range(rounds):
        links = graph.select("shard", "place", F.explode("neighbours").alias("other"))
        back = links.groupBy("shard", F.col("other").alias("place")).agg(F.collect_list(F.col("place")).alias("back"))
        # a vector that very many have as neighbour offers some of them; each of them keeps its own list
        both = materialise(graph.join(back, ["shard", "place"], "left").select("shard", "place", F.array_union(
            "neighbours", F.coalesce(F.slice(F.shuffle("back", F.lit(7)), 1, degree), F.array().cast("array<int>"))).alias("both")))
        second = both.select("shard", "place", F.explode("both").alias("via")).join(
            both.select("shard", F.col("place").alias("via"), F.col("both").alias("candidates")), ["shard", "via"])
        graph = materialise(second.select("shard", "place", "candidates").groupBy("shard").cogroup(
            graph.join(points, ["shard", "place"]).groupBy("shard")).applyInArrow(
            improve, "place int, neighbours array<int>, changed int, shard int"))
        if (graph.agg(F.avg("changed")).first()[0] or 0) < 0.02 * degree:
            break
    return points.join(graph.select("shard", "place", "neighbours"), ["shard", "place"])


def walk(points: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the nearest points that greedy walks find, and their products with the queries.

    Each query keeps the ``beam`` nearest points seen.  It looks at the neighbours of
    the nearest ones not yet visited until it has visited all that it keeps.
    """
    n, beam, step = len(points), min(beam, len(points)), 4
    entries = np.linspace(0, n - 1, min(n, beam)).astype(np.int64)
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), bool)
    seen[:, entries] = True
    seen[:, n] = True
    kept = np.tile(entries, (len(queries), 1))
    near = queries @ points[entries].T
    fresh = np.ones(kept.shape, bool)
    while fresh.any():
        order = np.argpartition(np.where(fresh, -near, np.inf), min(step, beam - 1), axis=1)[:, :step]
        active = fresh[rows, order]
        fresh[rows, order] = False
        found = np.where(active[:, :, None], links[kept[rows, order]], n).reshape(len(queries), -1)
        found[seen[rows, found]] = n
        found.sort(axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = n
        seen[rows, found] = True
        real = found < n
        value = np.full(found.shape, -np.inf, np.float32)
        at = np.nonzero(real)
        value[at] = np.einsum("ij,ij->i", points[found[at]], queries[at[0]])
        near, kept = np.hstack([near, value]), np.hstack([kept, found])
        fresh = np.hstack([fresh, real])
        best = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
        near, kept, fresh = near[rows, best], kept[rows, best], fresh[rows, best]
    return kept, near


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 20, beam: int = BEAM) -> DataFrame:
    """Each query's ``k`` nearest other vectors, as far as the walks find them.

    ``embeddings`` has ``vec_id`` and ``embedding``; the queries are its rows where
    ``is_query`` holds.  Vectors that are null, zero or hold null or non-finite
    numbers take no part, nor do those of another length than most; see
    :func:`usable_vectors` for repeated ids.  Returns ``query_id, rank, vec_id,
    score``, nearest first and ties by ``vec_id``; ``score`` is the inner product in
    double precision.  A query without other vectors gives no row.
    """
    vectors = materialise(usable_vectors(embeddings))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") ** 2))
    different = materialise(distinct_vectors(vectors, k + 1))
    count, longest = different.agg(F.count("*"), F.max(norm)).first()
    shards = max(1, math.ceil(count / SHARD_ROWS))
    graph = materialise(neighbour_graph(different, shards, longest or 1.0))
    queries = vectors.where(is_query)
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK_ROWS))

    def search(key: tuple, rows: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if rows.num_rows and asked.num_rows:
            rows = rows.sort_by("place")
            vectors_, copies = _matrix(rows.column("embedding")), rows.column("copies").to_pylist()
            links = np.full((len(copies), 2 * DEGREE), len(copies), np.int64)
            near = [np.array(x, np.int64) for x in rows.column("neighbours").to_pylist()]
            filled = np.zeros(len(copies), np.int64)
            for place, ends in enumerate(near):
                links[place, :len(ends)] = ends
                filled[place] = len(ends)
            for place, ends in enumerate(near):  # and back, where there is room
                for end in ends[filled[ends] < links.shape[1]].tolist():
                    links[end, filled[end]] = place
                    filled[end] += 1
            points = _levelled(vectors_, longest)
            wanted, targets = asked.column("query_id").to_numpy(), _matrix(asked.column("target"))
            for start in range(0, len(wanted), 256):
                own, target = wanted[start:start + 256], targets[start:start + 256]
                kept, _ = walk(points, links, np.hstack([target, np.zeros((len(target), 1), np.float32)]), beam)
                for query, vector, places in zip(own, target, kept):
                    score = vectors_[places].astype(np.float64) @ vector.astype(np.float64)
                    least = np.sort(score)[-min(k + 1, len(score))]
                    best = sorted((-value, i) for place, value in zip(places[score >= least].tolist(),
                                                                      score[score >= least].tolist())
                                  for i in copies[place] if i != query)
                    found += [(query, i, -value) for value, i in best[:k]]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    in_blocks = graph.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    in_shards = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("target"),
                               F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
                               F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    found = in_blocks.groupBy("shard", "block").cogroup(in_shards.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_vectors(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)
