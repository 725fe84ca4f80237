"""Small helpers for joins, graphs and text columns that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.llm.arrays import text_slices
from strata.session import materialise

#: Rows of a few numbers that every executor can hold, about 100 MB, and the size of their files.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 64 << 20


def sent_whole(narrow: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """A written table, marked to be sent to all executors if it is small.

    Beyond ``rows`` or ``BROADCAST_BYTES`` it is returned unmarked, and Spark joins by
    a shuffle with the same result.  The count reads the files' footers only.
    """
    size = int(narrow._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(narrow) if size <= BROADCAST_BYTES and narrow.count() <= rows else narrow


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each id can reach over ``links`` (columns ``a, b``).

    Every round links the neighbours of an id to the smallest of them, first the
    larger ones and then the smaller, until each id is linked to its component's
    smallest only.  Rounds grow with the logarithm of the longest path.  Minima
    are aggregated before they are joined back, so an id with very many links
    takes no task of its own.  Ids without a link to another id are left out.
    Returns ``id, component``.
    """
    def to_smallest(edges: DataFrame, smaller: bool) -> DataFrame:
        """Links from neighbours of ``a`` (those below it, or those above) to the smallest."""
        smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("smallest"))
        near = edges.join(smallest, "a")
        if smaller:
            ends = near.select(F.explode(F.array("a", "b")).alias("x"), "smallest")
        else:
            ends = near.where("b > a").select(F.col("b").alias("x"), "smallest")
        return ends.where("x <> smallest").select(F.col("x").alias("a"), F.col("smallest").alias("b")).distinct()

    edges = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(size) == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = tuple(size)
        both = edges.union(edges.select("b", "a"))
        edges = materialise(to_smallest(to_smallest(both, smaller=False), smaller=True))


def add_from_text(documents: DataFrame, added: str, compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """The documents with the columns ``added`` (a schema string) that ``compute`` makes of their texts.

    All other columns stay; those with the names of added ones are replaced.
    """
    new = StructType.fromDDL(added)
    own = documents.drop(*new.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*batch.columns, *compute(batch.column("text"))],
                                             [*batch.schema.names, *new.names])

    return own.mapInArrow(run, StructType(own.schema.fields + new.fields))
