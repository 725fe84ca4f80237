"""Encoding against the tokenizers library, and packing as an exact division of all tokens."""

from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm.bpe import encode_and_decode, vocabulary_path
from strata.llm.packing import balanced_windows, pack_documents
from tests.llm.helpers import document, documents
from tests.llm.test_arrays import ALTERNATING, COMPLEMENT

ODD_TEXTS = [None, "", " ", "  two  spaces ", "it's we'll I'D ' 's", "a\r\n\n b\t\tc", "été ÅNGSTRÖM straße", "日本語 テキスト",
             "👩‍👩‍👧 emoji  space", "1234567890 3.14", "<|endoftext|>x<|endoftext|>", "=" * 5000, "ab" * 3000,
             "\x00\x01​﻿", document(5, 4000), ALTERNATING, COMPLEMENT]


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(vocabulary_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def test_ids_and_decoded_texts_are_those_of_the_tokenizers_library(spark, tokenizer):
    rows = list(enumerate(ODD_TEXTS)) + [(3, ODD_TEXTS[3])]
    found = encode_and_decode(documents(spark, rows), vocabulary_path()).collect()
    assert len(found) == len(rows)
    for row in found:
        ids = tokenizer.encode(ODD_TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and row.n_tokens == len(ids)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_pieces_hold_every_token_once_in_full_sequences(spark, tokenizer):
    texts = ODD_TEXTS + [document(i, 30 * i) for i in range(60)]
    pieces = pack_documents(documents(spark, list(enumerate(texts))).coalesce(1), vocabulary_path()).toPandas()
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        ids = tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
    assert pieces.doc_id.nunique() == len(texts)
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 1024
    assert pieces.sequence_id.nunique() <= -(-pieces.length.sum() // 1024) + 2


def test_no_documents_give_no_tokens(spark):
    assert encode_and_decode(documents(spark, []), vocabulary_path()).count() == 0
    assert pack_documents(documents(spark, []), vocabulary_path()).count() == 0


def test_differencing_balances_windows_and_opens_another_when_one_is_too_full():
    sums = [sum((8, 7, 6, 5, 4)[i] for i in w) for w in balanced_windows([8, 7, 6, 5, 4], 16)]
    assert sorted(sums) == [14, 16]
    assert len(balanced_windows([6, 6, 6], 9)) == 3
    assert balanced_windows([], 9) == []
