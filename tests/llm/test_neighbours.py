"""Nearest vectors against products with all vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from strata.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, shard string"


def test_walks_find_nearly_all_of_the_nearest_vectors(spark):
    random = np.random.default_rng(1)
    vectors = (random.standard_normal((900, 12)) * random.uniform(0.5, 2, (900, 1))).astype(np.float32)
    odd = [(1000, None, ""), (1001, [0.0] * 12, ""), (1002, [float("nan")] * 12, ""), (1003, [None] * 12, ""),
           (1005, [1.0, 2.0], ""), (1006, [float("inf")] * 12, ""), (None, [1.0] * 12, "")]
    table = spark.createDataFrame([(i, v.tolist(), "s") for i, v in enumerate(vectors)] + odd, SCHEMA)
    found = nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20).toPandas()
    hits = 0
    for query, rows in found.sort_values("rank").groupby("query_id"):
        products = vectors.astype(float) @ vectors[query].astype(float)
        assert np.allclose(rows.score, products[rows.vec_id], atol=1e-9) and rows["rank"].tolist() == list(range(1, 21))
        assert query not in set(rows.vec_id)
        products[query] = -np.inf
        hits += len(set(np.argsort(-products)[:20]) & set(rows.vec_id))
    assert found.query_id.nunique() == 45 and hits >= 0.9 * 45 * 20


def test_few_equal_or_no_vectors(spark):
    equal = spark.createDataFrame([(i, [1.0, 0.0], "s") for i in (0, 3, 5, 5)], SCHEMA)
    found = nearest_vectors(equal, F.col("vec_id") == 0).collect()
    assert [(r.rank, r.vec_id, r.score) for r in sorted(found, key=lambda r: r.rank)] == [(1, 3, 1.0), (2, 5, 1.0)]
    assert nearest_vectors(equal.limit(1), F.lit(True)).count() == 0
    assert nearest_vectors(equal.where("false"), F.lit(True)).count() == 0


def test_many_equal_vectors_give_their_smallest_ids_and_hide_no_others(spark):
    random = np.random.default_rng(2)
    near = [[1.0, 0.01 * i, 0.0, 0.0] for i in range(1, 6)]
    rows = [(i, [1.0, 0.0, 0.0, 0.0], "s") for i in random.permutation(np.arange(100, 700)).tolist()]
    rows += [(i, v, "s") for i, v in enumerate(near)]
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id").isin(4, 110, 650), k=20).collect()
    ids = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (4, 110, 650)}
    assert ids[4] == [3, 2, 1, 0, *range(100, 116)]
    assert ids[110] == [0, 1, 2, 3, 4, *(i for i in range(100, 116) if i != 110)]
    assert ids[650] == [0, 1, 2, 3, 4, *range(100, 115)]
