"""The conversation trie against a plain grouping of all prefixes."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest

from tickvault.llm import tries

# Made-up turns: copies, shared beginnings, equal texts by other roles, missing values.
TURNS = [
    (1, 0, "user", "hello"), (1, 1, "bot", "hi there"), (1, 2, "user", "bye"),
    (2, 0, "user", "hello"), (2, 1, "bot", "hi there"), (2, 2, "user", "bye"),
    (3, 0, "user", "hello"), (3, 1, "bot", "hi there"),
    (4, 0, "user", "hello"), (4, 1, "user", "hi there"),
    (5, 0, "user", "straße"), (5, None, "user", "hello"),
    (6, 0, None, None), (7, 0, "", ""), (8, 0, "u", "serhello"),
    (-9, 3, "user", "hello"), (-9, 5, "bot", "one"), (70_000, 0, "user", "hello"), (70_000, 1, "bot", "hi there"),
]
TURNLESS = [10, 11, 3]


def plain_nodes(sequences):
    """The figures of every prefix of ``sequences`` (conversation to its turns), by plain grouping."""
    members = defaultdict(list)
    for conv_id, turns in sequences.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    found = []
    for node, convs in members.items():
        under = [n for n in members if n[: len(node)] == node]
        childless = [n for n in under if not any(len(m) > len(n) and m[: len(n)] == n for m in under)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in under if n)
        ended = sorted(c for c in convs if len(sequences[c]) == len(node))
        children = sum(len(n) == len(node) + 1 for n in under)
        parent = min(members[node[:-1]]) if node else None
        digest = sha256(",".join(map(str, ended)).encode()).hexdigest()
        found.append((min(convs), len(node), parent, len(convs), children, len(childless), saved, digest))
    return sorted(found, key=repr)


@pytest.mark.parametrize("container_size", [1, 2, 1000])
def test_trie_equals_a_plain_grouping(spark, container_size):
    turns = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, depth int")
    extra = spark.createDataFrame([(c,) for c in TURNLESS], "conv_id long")
    sequences = {c: [] for c in TURNLESS}
    for conv_id, _, role, text in sorted(TURNS, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        sequences.setdefault(conv_id, []).append((role or "", text or ""))
    found = tries.shared_prefixes(tries.build_trie(turns.repartition(3), extra, container_size)).collect()
    assert sorted(map(tuple, found), key=repr) == plain_nodes(sequences)


def test_trie_of_nothing(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    trie = tries.build_trie(none)
    assert tries.shared_prefixes(trie).count() == trie.ends.count() == 0
