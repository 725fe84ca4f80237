"""Byte-pair encoding and decoding of whole corpora with a given byte-level vocabulary.

A task cuts its texts into words, keeps the distinct ones and encodes them
together.  A pair occurrence index maps each pair of neighbouring symbols to all
its positions in those words.  Ranks that occur are applied in ascending order,
each at all its positions at once, and the lists of the pairs that this creates
are updated.  A symbol made by rank r can only be part of later ranks, so one
ascending pass gives what encoding word by word would.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrays import expand, span_hashes, text_slices, utf8
from strata.sources.tables import read_table

#: Bytes of text whose new words are encoded together.
INDEX_BYTES = 4 << 20
#: Distinct words that a worker remembers; it starts anew beyond that.
KNOWN_WORDS = 500_000

SPACE, LETTER, NUMBER, OTHER = range(4)
SUFFIXES = {"s": 1, "t": 1, "m": 1, "d": 1, "re": 2, "ve": 2, "ll": 2}


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Vocabulary:
    """Merges and tokens of a byte-level tokenizer file, as arrays."""

    def __init__(self, definition: dict):
        model = definition["model"]
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in set(printable)]
        letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        vocab = model["vocab"]
        self.byte_ids = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        byte_of = {c: b for b, c in letters.items()}
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            if token not in self.special:
                self.token_bytes[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.token_bytes[i] = token.encode()
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.left = np.array([vocab[a] for a, _ in pairs], np.int64)
        self.right = np.array([vocab[b] for _, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.none = size  # stands for "no symbol"
        keys = self.left * (size + 1) + self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols, or -1 for pairs that are never merged."""
        keys = left.astype(np.int64) * (self.none + 1) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)


@lru_cache(maxsize=4)
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary in the tokenizer file at ``path``, read once a process."""
    with open(path, encoding="utf-8") as file:
        return Vocabulary(json.load(file))


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    kinds = np.full(0x110000, OTHER, np.uint8)
    text = "".join(map(chr, range(0xD800)))
    rest = "".join(map(chr, range(0xE000, 0x110000)))
    for start, part in ((0, text), (0xE000, rest)):
        for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
            for run in regex.finditer(pattern, part):
                kinds[start + run.start():start + run.end()] = kind
    return kinds


def word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where the words of each text start, in bytes; ``bounds`` are the texts' bounds.

    Words are runs of letters, of numbers or of other signs with one space
    before them, English contractions after an apostrophe, and white space.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    code = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    at_byte = np.flatnonzero((data & 0xC0) != 0x80)
    edges = np.searchsorted(at_byte, bounds)
    kind = _character_kinds()[code]
    first = np.zeros(len(code) + 1, bool)  # the first character of a text, or the end of all
    first[edges] = True
    start = first.copy()
    start[1:-1] |= kind[1:] != kind[:-1]
    # the last white space before a word is a word of its own, or part of it if it is a space
    after_space = np.flatnonzero(start[1:-1] & ~first[1:-1] & (kind[:-1] == SPACE)) + 1
    start[after_space - 1] = True
    start[after_space[code[after_space - 1] == 32]] = False
    quotes = np.flatnonzero((code == 39) & start[:-1] & ~first[1:])
    for at in quotes[kind[quotes + 1] == LETTER].tolist() if len(quotes) else ():
        following = code[at + 1:at + 3].tolist()
        if len(following) == 2 and first[at + 2]:
            following.pop()
        text = "".join(map(chr, following))
        length = SUFFIXES.get(text[:1]) or SUFFIXES.get(text)
        if length:
            start[at + 1] = False
            start[at + 2:at + 1 + length] = False
            start[at + 1 + length] = True
    return at_byte[np.flatnonzero(start[:-1])]


def merge_words(vocabulary: Vocabulary, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all the words between ``bounds`` and the number of ids of each word."""
    n, none = len(data), vocabulary.none
    symbols = np.full(n + 1, none, np.int32)
    symbols[:n] = vocabulary.byte_ids[data]
    following = np.arange(1, n + 2, dtype=np.int32)
    following[bounds[1:] - 1] = n
    preceding = np.arange(-1, n, dtype=np.int32)
    preceding[bounds[:-1]] = n
    ranks = vocabulary.ranks(symbols[:n], symbols[following[:n]])
    known = np.flatnonzero(ranks >= 0)
    known = known[np.argsort(ranks[known], kind="stable")]
    limits = np.searchsorted(ranks[known], np.arange(len(vocabulary.left) + 1)).tolist()
    created: dict[int, list[int]] = defaultdict(list)
    left, right, merged = vocabulary.left.tolist(), vocabulary.right.tolist(), vocabulary.merged.tolist()
    for rank in range(len(left)):
        at = known[limits[rank]:limits[rank + 1]]
        if rank in created:
            at = np.concatenate([at, np.array(created.pop(rank), np.int64)])
            at.sort()
        elif not len(at):
            continue
        after = following[at]
        alive = (symbols[at] == left[rank]) & (symbols[after] == right[rank])
        if not alive.all():
            at, after = at[alive], after[alive]
            if not len(at):
                continue
        if left[rank] == right[rank] and len(at) > 1:
            # in a run of one symbol every second pair overlaps the merge before it
            opens = np.concatenate([[True], after[:-1] != at[1:]])
            place = np.arange(len(at))
            keep = (place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0
            at, after = at[keep], after[keep]
        beyond, before = following[after], preceding[at]
        symbols[at] = merged[rank]
        symbols[after] = none
        following[at] = beyond
        preceding[beyond] = at
        apart = np.concatenate([[True], before[1:] != at[:-1]])
        pairs = np.concatenate([at, before[apart]])
        new = vocabulary.ranks(symbols[pairs], np.concatenate([symbols[beyond], symbols[at[apart]]]))
        useful = new >= 0
        for key, position in zip(new[useful].tolist(), pairs[useful].tolist()):
            created[key].append(position)
    live = symbols[:n] != none
    return symbols[:n][live], np.add.reduceat(live, bounds[:-1], dtype=np.int64)


class Encoder:
    """Encodes batches of texts, remembering the words that it has encoded."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        special = self.vocabulary.special
        hashes = [span_hashes(np.frombuffer(t.encode(), np.uint8), np.array([0]), np.array([len(t.encode())]))[0]
                  for t in special]
        order = np.argsort(np.array(hashes, np.uint64))
        self.hashes = np.array(hashes, np.uint64)[order]
        self.ids = np.array(list(special.values()), np.int32)[order]
        self.starts, self.lengths = np.arange(len(special)), np.ones(len(special), np.int64)

    def _segments(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of texts and of the special tokens in them, and where those tokens start."""
        found = []
        raw = data.tobytes()
        for token in map(str.encode, self.vocabulary.special):
            at = raw.find(token)
            while at >= 0:
                row = np.searchsorted(bounds, at, "right")
                if at + len(token) <= bounds[row]:
                    found.append((at, at + len(token)))
                at = raw.find(token, at + len(token))
        if not found:
            return bounds, np.zeros((0, 2), np.int64)
        spans = np.array(found, np.int64)
        return np.union1d(bounds, spans.ravel()), spans

    def _learn(self, hashes: np.ndarray, texts: list[np.ndarray], lengths: np.ndarray) -> None:
        ids, counts = merge_words(self.vocabulary, np.concatenate(texts), np.concatenate([[0], np.cumsum(lengths)]))
        starts = len(self.ids) + np.cumsum(counts) - counts
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        all_hashes = np.concatenate([self.hashes, hashes])
        order = np.argsort(all_hashes)
        self.hashes = all_hashes[order]
        self.starts = np.concatenate([self.starts, starts])[order]
        self.lengths = np.concatenate([self.lengths, counts])[order]

    def _known(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[at] == hashes

    def encode(self, batches: list[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each string column: all token ids, and each row's bounds in them."""
        if len(self.hashes) > KNOWN_WORDS:
            self._forget()
        parts, hashes, texts, lengths = [], [], [], []
        for column in batches:
            data, bounds = utf8(column)
            edges, special = self._segments(data, bounds)
            starts = word_starts(data, edges)
            if len(special):
                inside = np.searchsorted(special[:, 0], starts, "left") - 1
                starts = starts[(inside < 0) | (starts >= special[inside, 1])]
            ends = np.append(starts[1:], len(data))
            found, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            parts.append((found, which.astype(np.int32), np.searchsorted(starts, bounds)))
            fresh = ~self._known(found)
            at = first[fresh]
            hashes.append(found[fresh])
            lengths.append(ends[at] - starts[at])
            texts.append(data[expand(starts[at], lengths[-1])])
        every, first = np.unique(np.concatenate(hashes), return_index=True) if hashes else ((), ())
        if len(every):
            sizes, text = np.concatenate(lengths), np.concatenate(texts)
            begins = np.cumsum(sizes) - sizes
            self._learn(every, [text[expand(begins[first], sizes[first])]], sizes[first])
        for found, which, rows in parts:
            at = np.searchsorted(self.hashes, found)
            counts = self.lengths[at][which] if len(at) else np.zeros(0, np.int64)
            ids = self.ids[expand(self.starts[at][which], counts)] if len(at) else np.zeros(0, np.int32)
            yield ids, np.concatenate([[0], np.cumsum(counts)])[rows]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """This process's encoder for the tokenizer file at ``path``."""
    return Encoder(load_vocabulary(path))


def encoded(batches: Iterator[pa.RecordBatch], column: str, path: str
            ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches with the token ids of their text column and each row's bounds in those."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in text_slices(batches, column):
        held.append(batch)
        size += batch.column(column).nbytes
        if size >= INDEX_BYTES:
            for part, result in zip(held, encoder(path).encode([b.column(column) for b in held])):
                yield part, *result
            held, size = [], 0
    if held:
        for part, result in zip(held, encoder(path).encode([b.column(column) for b in held])):
            yield part, *result


def encode_and_decode(documents: DataFrame, path: str) -> DataFrame:
    """Each document's token ids, and the text that those ids decode to.

    ``documents`` has ``doc_id`` and ``text``; other columns are not read.  A null
    text counts as empty and gives no ids.  Strings of special tokens in a text
    become those tokens, as in the tokenizers library.  Every row gives one row,
    repeated rows too.  Returns ``doc_id, n_tokens, ids, decoded``, where ``ids``
    holds little-endian unsigned 32-bit numbers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_vocabulary(path).token_bytes
        for batch, ids, bounds in encoded(batches, "text", path):
            raw, pieces = ids.astype("<u4"), list(map(tokens.__getitem__, ids.tolist()))
            rows = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()),
                 pa.array([raw[a:b].tobytes() for a, b in rows], pa.binary()),
                 pa.array([b"".join(pieces[a:b]).decode("utf-8", "replace") for a, b in rows], pa.string())],
                ["doc_id", "n_tokens", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids binary, decoded string")


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of its decoded text."""
    encodings = encode_and_decode(read_table(spark, root, "documents"), vocabulary_path())
    return encodings.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                            F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
