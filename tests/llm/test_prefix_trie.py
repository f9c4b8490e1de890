"""The prefix trie against one that is built from all prefixes in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

from churnlab.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, key string, depth int"


def plain_trie(sequences: dict) -> Counter:
    members, longer = defaultdict(list), defaultdict(list)
    for conv, turns in sequences.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    leaves, saved, out = {}, {}, Counter()
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in longer[p]) or 1
        saved[p] = sum(saved[c] for c in longer[p]) + ((len(members[p]) - 1) * len(p[-1][1]) if p else 0)
        if p:
            longer[p[:-1]].append(p)
        ends = ",".join(map(str, sorted(c for c in members[p] if len(sequences[c]) == len(p))))
        out[min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(longer[p]),
            leaves[p], saved[p], hashlib.sha256(ends.encode()).hexdigest()] += 1
    return out


def nodes(spark, sequences: dict, **sizes) -> Counter:
    # Made-up turns.
    rows = [(c, i, *turn, "x", 1) for c, turns in sequences.items() for i, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = prefix_trie.turn_sequences(spark.createDataFrame(rows, SCHEMA))
    silent = [(c,) for c, turns in sequences.items() if not turns]
    found = found.unionByName(spark.createDataFrame(silent, "conv_id long").selectExpr("conv_id", "cast(array() as array<struct<a:bigint,b:bigint,chars:int>>) turns"))
    return Counter(tuple(r) for r in prefix_trie.trie_nodes(found, **sizes).collect())


def test_nodes_over_many_ranges_and_matrices(spark):
    r = random.Random(2)
    turns = [("user", "a"), ("assistant", "é🙂"), ("user", ""), ("", "long text " * 9)]
    sequences = {10 * i: [r.choice(turns[: 1 + i % 4]) for _ in range(r.randrange(9))] for i in range(150)}
    sequences |= {5001 + i: sequences[40] for i in range(60)}  # copies
    sequences |= {1: turns * 30, 2: turns * 30 + turns[:1], 3: turns * 20, 4: []}
    exact = plain_trie(sequences)
    assert nodes(spark, sequences, range_turns=20, matrix_turns=3) == exact
    assert nodes(spark, sequences) == exact


def test_copies_beyond_one_stretch_of_ids(spark):
    sequences = {i * 1500: [("user", "hello")] for i in range(40)}
    assert nodes(spark, sequences) == plain_trie(sequences)


def test_odd_turns(spark):
    """Null numbers come first, null roles and texts are empty, rows without a conversation don't count."""
    rows = [(1, None, None, "b", "", 0), (1, 0, "r", None, "", 0), (2, 5, "", "b", "", 0), (None, 0, "r", "t", "", 0)]
    found = prefix_trie.trie_nodes(prefix_trie.turn_sequences(spark.createDataFrame(rows, SCHEMA))).collect()
    assert Counter(tuple(r) for r in found) == plain_trie({1: [("", "b"), ("r", "")], 2: [("", "b")]})
    assert prefix_trie.trie_nodes(prefix_trie.turn_sequences(spark.createDataFrame([], SCHEMA))).count() == 0
