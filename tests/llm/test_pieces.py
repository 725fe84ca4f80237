"""SentencePiece encoding against the library itself."""

from __future__ import annotations

import random

import pytest
from sentencepiece import SentencePieceProcessor

from strata.llm.pieces import PieceTable, encode_and_decode_pieces, piece_model_path
from tests.llm.helpers import document, documents

ODD_TEXTS = [None, "", " ", "  two  spaces ", "a\r\n\n b\t\tc", "été ÅNGSTRÖM ﬁ", "日本語 テキスト", "👩‍👩‍👧 emoji", "a▁b▁▁c",
             "<s> </s> <0x0A> <unk>", "=" * 5000, "ab" * 3000, " " * 3000, "日本" * 2000, "\x00\x01﻿", document(5, 4000)]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=piece_model_path())


def test_ids_and_decoded_texts_are_those_of_the_library(spark, library):
    rows = list(enumerate(ODD_TEXTS)) + [(3, ODD_TEXTS[3])]
    found = encode_and_decode_pieces(documents(spark, rows), piece_model_path()).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(ODD_TEXTS[row.doc_id] or "", add_eos=True)
        assert row.ids == ids and row.decoded == library.decode(ids)


def test_words_of_random_letters_are_segmented_as_by_the_library(library):
    draw = random.Random(3)
    texts = ["".join(draw.choice("etaoin srhld▁é日\n<") for _ in range(draw.randrange(90))) for _ in range(3000)]
    assert PieceTable(piece_model_path()).encode(texts).to_pylist() == library.encode(texts, add_eos=True)


def test_no_documents_give_no_pieces(spark):
    assert encode_and_decode_pieces(documents(spark, []), piece_model_path()).count() == 0
