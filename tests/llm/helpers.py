"""Small tables that the tests of the corpus operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

VOCABULARY = """amber basin cedar delta ember fjord grove heron inlet jetty knoll larch meadow north ocean prairie quarry
    ridge summit tundra upland valley willow yonder zephyr""".split()


def document(seed: int, words: int) -> str:
    """Made-up text that differs from that of any other seed."""
    state, result = seed * 7919 + 17, []
    for _ in range(words):
        state = (state * 1103515245 + 12345) % (1 << 31)
        result.append(VOCABULARY[(state >> 8) % len(VOCABULARY)] + str((state >> 16) % 10))
    return " ".join(result)


def documents(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """A table of documents with columns whose names operators also use for themselves."""
    return spark.createDataFrame([(i, text, "x", 1.5, "n") for i, text in rows],
                                 "doc_id long, text string, band string, score double, component string")
