"""Packing documents into training sequences of a fixed length with little padding.

Each scan task packs its own documents, so nothing is shuffled.  Tokens that fill
whole sequences are cut off first.  What is left of each document is cut into
short pieces, and the pieces of many documents are spread over as few windows as
can hold them by Karmarkar-Karp differencing: the two partial partitions with the
largest imbalance are merged so that the fullest window of one meets the emptiest
of the other, which leaves windows of nearly equal length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.bpe import encoded, vocabulary_path
from strata.sources.tables import read_table

#: Windows that are balanced together; the last one or two of them may stay partly empty.
GROUP_WINDOWS = 128


def balanced_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions in ``lengths`` dealt to windows of nearly equal sums of at most ``capacity``.

    Starts with the fewest windows that the total allows and takes one more
    whenever the fullest exceeds the capacity.  No length may exceed it.
    """
    windows = max(1, -(-sum(lengths) // capacity))
    while True:
        # a partial partition: its imbalance, and its windows that aren't empty, fullest first
        partial = [(-length, i, [(length, [i])]) for i, length in enumerate(lengths)]
        heapq.heapify(partial)
        serial = len(partial)
        while len(partial) > 1:
            a, b = heapq.heappop(partial)[2], heapq.heappop(partial)[2]
            alone = max(0, min(windows - len(b), len(a)))
            shared = len(a) - alone
            merged = a[:alone] + b[:len(b) - shared]
            merged += [(x + y, p + q) for (x, p), (y, q) in zip(a[alone:], reversed(b[len(b) - shared:]))]
            merged.sort(key=lambda window: -window[0])
            emptiest = merged[-1][0] if len(merged) == windows else 0
            heapq.heappush(partial, (emptiest - merged[0][0], serial, merged))
            serial += 1
        result = partial[0][2] if partial else []
        if not result or result[0][0] <= capacity:
            return [pieces for _, pieces in result]
        windows += 1


def pack_documents(documents: DataFrame, path: str, sequence_tokens: int = 1024,
                   piece_tokens: int = 256, separator: int = 0) -> DataFrame:
    """Pieces of token sequences of at most ``sequence_tokens``, covering every document.

    ``documents`` has ``doc_id`` and ``text``; other columns are not read.  A
    document is its ids in the vocabulary at ``path`` and then ``separator``, so
    an empty or null text is one id long.  Every row is packed, repeated rows
    too.  An empty table gives no rows.  Returns one row a piece: ``doc_id,
    start, length, ids, doc_tokens, sequence_id, offset``.  ``ids`` holds
    little-endian unsigned 32-bit numbers; ``offset`` is the piece's place in
    its sequence.
    """
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        rest: list[tuple] = []
        held = 0

        def rows_of(pieces: list[tuple]) -> Iterator[tuple]:
            nonlocal sequence
            for window in balanced_windows([p[2] for p in pieces], sequence_tokens):
                offset = 0
                for i in window:
                    yield *pieces[i], sequence, offset
                    offset += pieces[i][2]
                sequence += 1

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        for batch, ids, bounds in encoded(batches, "text", path):
            rows: list[tuple] = []
            ids = ids.astype("<u4")
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                tokens = np.append(ids[a:b], np.uint32(separator))
                size = len(tokens)
                whole = size - size % sequence_tokens
                for start in range(0, whole, sequence_tokens):
                    rows.append((doc, start, sequence_tokens, tokens[start:start + sequence_tokens].tobytes(),
                                 size, sequence, 0))
                    sequence += 1
                for start in range(whole, size, piece_tokens):
                    length = min(piece_tokens, size - start)
                    # two tokens of room a window let the balance differ that much
                    if held + length > GROUP_WINDOWS * (sequence_tokens - 2):
                        rows += rows_of(rest)
                        rest, held = [], 0
                    rest.append((doc, start, length, tokens[start:start + length].tobytes(), size))
                    held += length
            if rows:
                yield batch_of(rows)
        if rest:
            yield batch_of(list(rows_of(rest)))

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in sequences of 1,024 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
