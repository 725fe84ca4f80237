"""SentencePiece encoding and decoding of whole corpora with a table of distinct marked words.

A SentencePiece model writes a space as a mark and puts one mark before the text.
Where no piece of the vocabulary holds a mark after another character, no piece
crosses from one marked word to the next, so words can be segmented apart.  Each
task keeps a table of the distinct marked words that it has met, segments each of
them once, and joins their ids, in the order of the words, to those of the text.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from strata.llm.arrays import expand, list_column, text_slices
from strata.sources.tables import read_table

MARK = "▁"
#: A run of marks and what follows up to the next one.
MARKED_WORD = re.compile(f"{MARK}+[^{MARK}]*")
#: Distinct words that a worker remembers; it starts anew beyond that.
KNOWN_WORDS = 500_000
#: Words of at most so many characters are segmented side by side, longer ones one by one.
WORD_WIDTHS = (8, 16, 32, 64)


def piece_model_path(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceTable:
    """The pieces of a byte-pair SentencePiece model, and the words segmented with them."""

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        self.pieces = {model.id_to_piece(i): i for i in every
                       if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.scores = {piece: model.get_score(i) for piece, i in self.pieces.items()}
        byte_of = {i: int(model.id_to_piece(i)[1:-1], 16) for i in every if model.is_byte(i)}
        self.byte_ids = {byte: i for i, byte in byte_of.items()}
        self.texts = pa.array([
            bytes([byte_of[i]]) if i in byte_of else b"" if model.is_control(i) or model.is_unknown(i)
            else model.id_to_piece(i).replace(MARK, " ").encode() for i in every], pa.binary())
        self.end = model.eos_id()
        if (len(self.byte_ids) < 256 or any(map(model.is_unused, every))
                or model.normalize(" ﬁ  Å") != f"{MARK * 2}ﬁ{MARK * 2}Å"
                or any(MARK in piece.lstrip(MARK) for piece in self.pieces)):
            raise ValueError(f"{path}: needs single bytes for unknown characters, texts that stay as they are, "
                             "and no piece that crosses into the next word")
        self._pair_table(len(every))
        self._forget()

    def _forget(self) -> None:
        self.words: dict[str, int] = {}
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _pair_table(self, size: int) -> None:
        """All pairs of symbols that join to a piece, as sorted keys; a character without a piece is ``size`` + code."""
        symbol = self.pieces | {c: size + ord(c) for piece in self.pieces for c in piece if c not in self.pieces}
        self.size, self.base = size, size + 0x110000
        self.symbol_of_code = np.arange(size, self.base, dtype=np.int64)
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.symbol_of_code[ord(piece)] = i
        place = {score: i for i, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        pairs = sorted((symbol[piece[:cut]] * self.base + symbol[piece[cut:]], place[self.scores[piece]], i)
                       for piece, i in self.pieces.items() for cut in range(1, len(piece))
                       if piece[:cut] in symbol and piece[cut:] in symbol)
        self.keys, self.ranks, self.joined = np.array(pairs, np.int64).T.copy()
        self.never = len(place)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each pair of symbols, the best being 0, and the piece it joins to."""
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], self.never), self.joined[at]

    def _segment_side_by_side(self, words: list[str], width: int
                              ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Symbols of words of at most ``width`` characters: each step joins the best pair of every word.

        Gives, for the words that are finished at each step, their places in ``words``,
        how many symbols each has, and those symbols one after another.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = np.full((len(words), width), -1, np.int64)
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols[np.arange(width) < lengths[:, None]] = self.symbol_of_code[codes]
        ranks = self._look_up(symbols[:, :-1], symbols[:, 1:])[0]
        which = np.arange(len(words))
        while True:
            best = ranks.argmin(axis=1)  # the leftmost of equals
            rows = np.arange(len(which))
            done = ranks[rows, best] == self.never
            rest = symbols[done]
            yield which[done], lengths[done], rest[np.arange(rest.shape[1]) < lengths[done][:, None]]
            if done.all():
                return
            which, lengths, best = which[~done], lengths[~done] - 1, best[~done]
            symbols, ranks, rows = symbols[~done], ranks[~done], np.arange(len(which))
            symbols[rows, best] = self._look_up(symbols[rows, best], symbols[rows, best + 1])[1]
            symbols = symbols[np.arange(symbols.shape[1]) != best[:, None] + 1].reshape(len(which), -1)
            ranks = ranks[np.arange(ranks.shape[1]) != best[:, None]].reshape(len(which), -1)
            if not ranks.shape[1]:
                ranks = np.full((len(which), 1), self.never)
                continue
            inner = best < ranks.shape[1]
            ranks[rows[inner], best[inner]] = self._look_up(symbols[rows[inner], best[inner]],
                                                            symbols[rows[inner], best[inner] + 1])[0]
            inner = best > 0
            ranks[rows[inner], best[inner] - 1] = self._look_up(symbols[rows[inner], best[inner] - 1],
                                                                symbols[rows[inner], best[inner]])[0]

    def _segment_alone(self, word: str) -> list[int]:
        """The symbols of one word of any length: a heap holds its pairs, the best first, the leftmost of equals."""
        parts, scores = list(word), self.scores
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        pairs = [(-scores[a + b], i, i + 1, len(a + b))
                 for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in scores]
        heapq.heapify(pairs)
        while pairs:
            _, left, right, size = heapq.heappop(pairs)
            if not parts[left] or not parts[right] or len(parts[left]) + len(parts[right]) != size:
                continue  # one of the two has been joined since
            parts[left] += parts[right]
            parts[right] = ""
            after[left] = beyond = after[right]
            if beyond < len(parts):
                before[beyond] = left
            for a, b in ((before[left], left), (left, beyond)):
                if a >= 0 and b < len(parts) and (joined := parts[a] + parts[b]) in scores:
                    heapq.heappush(pairs, (-scores[joined], a, b, len(joined)))
        return [self.pieces[p] if p in self.pieces else self.size + ord(p) for p in parts if p]

    def learn(self, words: list[str]) -> None:
        """Segments words and adds them to the table."""
        least, order, sizes, symbols = 0, [], [], []
        for width in WORD_WIDTHS:
            if chosen := [word for word in words if least < len(word) <= width]:
                for which, lengths, found in self._segment_side_by_side(chosen, width):
                    order += map(chosen.__getitem__, which.tolist())
                    sizes.append(lengths)
                    symbols.append(found)
            least = width
        for word in words:
            if len(word) > least:
                order.append(word)
                symbols.append(np.array(self._segment_alone(word), np.int64))
                sizes.append(np.array([len(symbols[-1])]))
        if not order:
            return
        ids, lengths = np.concatenate(symbols), np.concatenate(sizes)
        unknown = ids >= self.size
        if unknown.any():  # characters without a piece become their bytes
            characters = [chr(i - self.size).encode() for i in ids[unknown].tolist()]
            counts = np.ones(len(ids), np.int64)
            counts[unknown] = list(map(len, characters))
            lengths = np.add.reduceat(counts, np.cumsum(lengths) - lengths)
            ids, unknown = np.repeat(ids, counts), np.repeat(unknown, counts)
            ids[unknown] = [self.byte_ids[b] for b in b"".join(characters)]
        self.words.update(zip(order, range(len(self.words), len(self.words) + len(order))))
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(lengths)])

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text, the end id last."""
        if len(self.words) > KNOWN_WORDS:
            self._forget()
        split = [MARKED_WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts]
        self.learn(list(set().union(*split).difference(self.words)))
        which = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64)
        lengths = self.bounds[which + 1] - self.bounds[which]
        ids = self.ids[expand(self.bounds[which], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.cumsum(list(map(len, split)))]
        return list_column(np.insert(ids, ends, self.end), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)]),
                           pa.int32())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids: a space for each mark but the first."""
        pieces = pa.ListArray.from_arrays(ids.offsets, self.texts.take(ids.values))
        return pc.utf8_slice_codeunits(pc.binary_join(pieces, b"").cast(pa.string()), 1)


@lru_cache(maxsize=2)
def piece_table(path: str) -> PieceTable:
    """This process's table for the model at ``path``."""
    return PieceTable(path)


def encode_and_decode_pieces(documents: DataFrame, path: str) -> DataFrame:
    """Each document's SentencePiece ids with the end id last, and the text that they decode to.

    ``documents`` has ``doc_id`` and ``text``; other columns are not read.  A null
    or empty text gives the end id alone.  Every row gives one row, repeated rows
    too.  Returns ``doc_id, ids, decoded``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(path)
        for batch in text_slices(batches, "text"):
            ids = table.encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), ids, table.decode(ids)], ["doc_id", "ids", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of pieces, with digests of its ids and of its decoded text."""
    encodings = encode_and_decode_pieces(read_table(spark, root, "documents"), piece_model_path())
    return encodings.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                            F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
                            F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
