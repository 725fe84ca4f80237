"""Hashes of byte spans."""

from __future__ import annotations

import numpy as np

from strata.llm import arrays

#: A word of 1,024 letters whose complement has the same polynomial hash modulo a power of two, for any base.
ALTERNATING = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
COMPLEMENT = ALTERNATING.translate(str.maketrans("ab", "ba"))


def hashes(texts):
    data = "".join(texts).encode()
    ends = np.cumsum([len(t.encode()) for t in texts])
    return arrays.span_hashes(np.frombuffer(data, np.uint8), np.append(0, ends[:-1]), ends).tolist()


def test_a_hash_is_that_of_the_bytes_wherever_they_stand(monkeypatch):
    texts = ["", "a", "aa", "\x00", "\x00\x00", ALTERNATING, COMPLEMENT, "x" * 5000, ALTERNATING, "a", "é"]
    found = hashes(texts)
    assert all((a == b) == (x == y) for a, x in zip(found, texts) for b, y in zip(found, texts))
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 700)
    assert hashes(texts) == found and hashes([texts[5]]) == [found[5]]


def test_products_are_exact():
    draw = np.random.default_rng(1)
    prime = (1 << 61) - 1
    a, b = (np.append(draw.integers(0, prime, 500, dtype=np.uint64), np.uint64(prime - 1)) for _ in range(2))
    assert arrays._product(a, b).tolist() == [int(x) * int(y) % prime for x, y in zip(a, b)]
