"""The conversation trie against one built turn by turn, over small conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tidewire.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, keys string, depth int"
WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_trie(turns: list[tuple], conversations: list[int] = ()) -> list[tuple]:
    """The same rows by walking every prefix of every conversation."""
    said = defaultdict(list, {c: [] for c in conversations})
    for conv_id, turn, role, text, *_ in turns:
        if conv_id is not None:
            said[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in said.items()}
    members = defaultdict(set)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].add(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def below(path: tuple) -> tuple[int, int]:
        leaves = saved = 0
        for child in children[path]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        words = len(WORD.findall(path[-1][1])) if path else 0
        return leaves or 1, saved + (len(members[path]) - 1) * words

    rows = []
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if paths[c] == path)
        parent = min(members[path[:-1]]) if path else None
        leaves, saved = below(path)
        rows.append((min(convs), len(path), parent, len(convs), len(children[path]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def made_up_conversations() -> list[tuple]:
    """Few different turns, so openings are shared at every depth; with copies, nulls and repeated rows."""
    pick = random.Random(11)
    rows = []
    for conv_id in range(-5, 120):
        for turn in range(pick.choice([0, 1, 1, 2, 3, 4, 9])):
            rows.append((conv_id * 1000, turn, pick.choice(["user", "assistant"]), pick.choice(["a b", "a  b c", "\n", "é x"]), "k", 1))
    rows += [(7, None, None, None, "k", 1), (7, None, "user", None, "k", 1), (7, 0, "", "", "k", 1), (7, 0, "", "", "k", 1)]
    rows += [(200_000 + i, t, "user", "a b", "k", 1) for i in range(40) for t in range(3)]
    rows += [(8, t, "user", "long", "k", 1) for t in range(300)] + [(None, 1, "user", "a b", "k", 1)]
    return rows


@pytest.mark.parametrize("forest", [1, 2, 7, 1000])
def test_trie_equals_a_walk_over_all_prefixes(spark, forest):
    rows = made_up_conversations()
    # Few conversations for each forest, so most nodes go over boundaries between forests.
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), forest_conversations=forest)
    assert sorted(map(tuple, found.collect()), key=str) == plain_trie(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    rows = [(1, 0, "user", "a", "k", 1), (2, 0, "user", "b", "k", 1)]
    listed = spark.createDataFrame([(1,), (2,), (10,), (9,), (None,)], "conv_id long")
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), listed).collect()
    assert sorted(map(tuple, found), key=str) == plain_trie(rows, [9, 10])
    only = prefix_trie(spark.createDataFrame([], SCHEMA), listed.where("conv_id > 8")).collect()
    assert list(map(tuple, only)) == plain_trie([], [9, 10])


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
