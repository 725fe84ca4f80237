"""The trie of conversations against one built turn by turn.  All chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import pytest

from strata.llm.conversation_trie import numbered_turns, prefix_trie, with_shared_openings


def conversations(spark, rows):
    """A table of turns with columns whose names the operator also uses for itself."""
    return spark.createDataFrame([(*row, 1, "n") for row in rows],
                                 "conv_id long, turn long, role string, text string, depth int, key string")


def plain_trie(rows):
    """Every node as the operator returns it, from prefixes as tuples."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: [row[2:] for row in sorted(own)] for c, own in turns.items()}
    taken = {c: zlib.crc32(str(c).encode()) % 6 for c in turns}
    rebuilt = {c: tuple(turns.get(c - c % 100, [])[:taken[c]] + own[taken[c]:]) for c, own in turns.items()}
    members = defaultdict(list)
    for conv_id, sequence in sorted(rebuilt.items()):
        for depth in range(len(sequence) + 1):
            members[sequence[:depth]].append(conv_id)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return sorted((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), children[node], leaves[node],
                   saved[node], hashlib.sha256(",".join(str(i) for i in ids if rebuilt[i] == node).encode()).hexdigest())
                  for node, ids in members.items())


@pytest.mark.parametrize("block_turns", [3, 1024])
def test_every_node_is_that_of_a_plain_trie(spark, block_turns):
    draw = random.Random(4)
    rows = [(conv_id, turn, draw.choice(["user", "assistant"]), draw.choice(["Hi.", "Why?", "Né 👍"]))
            for conv_id in [*range(60), *range(100, 140), 205, 1017] for turn in range(draw.randrange(1, 12))]
    rows += [(300, turn, "user", "Again.") for turn in range(40)] + [(301, turn, "user", "Again.") for turn in range(33)]
    rows += [(7, None, None, None), (7, None, None, None), (8, None, "user", ""), (9, 0, "", "Hi.")]
    # turns of equal number must be equal here, as their order is the operator's own
    rows = list({(c, t): row for row in rows for c, t in [row[:2]]}.values()) + [(7, None, None, None)]
    found = prefix_trie(with_shared_openings(numbered_turns(conversations(spark, rows))), block_turns)
    assert sorted(map(tuple, found.collect())) == plain_trie(rows)


def test_no_conversations_have_no_trie(spark):
    assert prefix_trie(with_shared_openings(numbered_turns(conversations(spark, [])))).count() == 0


def test_conversations_without_turns_end_at_the_root(spark):
    rows = [(c, 0, "user", "Hi.") for c in range(1, 40)]
    found = prefix_trie(with_shared_openings(numbered_turns(conversations(spark, rows))))
    assert sorted(map(tuple, found.collect())) == plain_trie(rows)
