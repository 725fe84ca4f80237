"""Exact and near duplicates against comparisons of all pairs."""

from __future__ import annotations

import hashlib
import re

import numpy as np

from strata.llm.exact_duplicates import find_exact_duplicates, repeated_fingerprints
from strata.llm.near_duplicates import find_near_duplicates, set_parities
from strata.llm.tables import connected_components
from tests.llm.helpers import document, documents


def test_equal_texts_form_groups_whatever_their_case(spark):
    rows = [(1, "Same text"), (2, "same TEXT"), (3, "other"), (4, None), (5, ""), (6, "ÉTÉ"), (7, "été"), (3, "other"),
            (None, "alone")]
    found = {r.doc_id: r for r in find_exact_duplicates(documents(spark, rows)).collect()}
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in found.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (3, 2, True), 4: (5, 2, False), 5: (5, 2, True),
        6: (6, 1, True), 7: (7, 1, True), None: (None, 1, True)}
    assert found[1].text_sha256 == hashlib.sha256(b"same text").hexdigest()


def test_no_documents_have_no_duplicates(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_quotient_filters_of_all_partitions_merge_to_exact_counts(spark):
    values = spark.range(0, 3000, 1, 7).selectExpr("xxhash64(id % 2000) AS fingerprint")
    for bits in (1, 6):
        found = repeated_fingerprints(values, bits).collect()
        assert len(found) == 1000 and {r.copies for r in found} == {2}


def shingles(text: str | None, n: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(zip(*[words[i:] for i in range(n)])) if len(words) >= n else frozenset([tuple(words)] if words else [])


def components_of_all_pairs(rows: list, n: int, percent: int) -> dict[int, int]:
    sets = {i: shingles(text, n) for i, text in rows if i is not None}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    return component


def test_near_duplicates_agree_with_a_comparison_of_all_pairs(spark):
    shared = document(0, 60)  # a passage that keeps unlinked texts in common buckets
    rows = [(None, "no id"), (0, None), (1, ""), (2, " \n\t"), (3, "two words"), (4, "TWO\twords"), (5, "one")]
    for group in range(6):
        words = (shared + " " + document(group + 1, 40)).split()
        for copy in range(6):  # each copy differs from the one before it in one word more
            words[len(words) - 1 - copy * 7] = f"changed{group}{copy}"
            rows.append((10 + group * 10 + copy, " ".join(words)))
    for n, percent in ((3, 85), (5, 80)):
        found = find_near_duplicates(documents(spark, rows), n, percent).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == components_of_all_pairs(rows, n, percent)
        assert {r.doc_id: r.n_shingles for r in found if r.doc_id is not None} == {
            i: len(shingles(text, n)) for i, text in rows if i is not None}
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_parities_differ_in_no_more_bits_than_sets_in_members():
    random = np.random.default_rng(3)
    sets = [np.unique(random.integers(0, 500, size, dtype=np.uint64)) for size in (1, 40, 200, 400)] + [
        np.zeros(0, np.uint64)]
    parities = set_parities(sets).reshape(len(sets), -1)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            turned = sum(int(x).bit_count() for x in (parities[i] ^ parities[j]).view(np.uint64))
            assert turned <= len(np.setxor1d(a, b))


def test_long_chains_become_one_component(spark):
    links = spark.range(1, 200).selectExpr("id AS a", "id - 1 AS b").union(spark.createDataFrame([(500, 501), (7, 7)]))
    found = {r.id: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(200)} | {500: 500, 501: 500}
