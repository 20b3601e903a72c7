"""The prefix trie against a plain version; all conversations are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

from aerowx.llm.conversation_trie import BAND, gather_turns, prefix_trie

COLUMNS = "conv_id long, turn int, role string, text string, depth string, n_convs int"


def plain_trie(conversations: dict[int, list]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    found = set()
    for node, those in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        parent = min(members[node[:-1]]) if node else None
        found.add((min(those), len(node), parent, len(those), len(children), len(leaves), saved))
    return found


def test_long_branching_conversations(spark):
    """Depths of several bands, so that sums pass from band to band."""
    rng = random.Random(4)
    conversations = {}
    for c in range(24):
        base = conversations[rng.randrange(c)] if c else []
        kept = base[: rng.randrange(len(base) + 1)]
        conversations[c] = kept + [(rng.choice("ua"), rng.choice(["é", "b", ""])) for _ in range(rng.randrange(3 * BAND))]
    rows = [(c, i, *turn, "x", 1) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    trie = prefix_trie(gather_turns(spark.createDataFrame(rows, COLUMNS)))
    held = {c: turns for c, turns in conversations.items() if turns}
    assert {tuple(r) for r in trie.nodes.collect()} == plain_trie(held)
    assert {r.member: r.depth for r in trie.ends.collect()} == {c: len(turns) for c, turns in held.items()}


def test_odd_conversations(spark):
    """Null turns, roles, texts and ids, a repeated row, and a conversation without turns."""
    rows = [(1, None, None, None, "x", 1), (1, 0, "u", "a", "x", 1), (1, 0, "u", "a", "x", 1), (None, 0, "u", "a", "x", 1)]
    gathered = gather_turns(spark.createDataFrame(rows, COLUMNS))
    turnless = gathered.selectExpr("0L as conv_id", "slice(turns, 1, 0) as turns")
    trie = prefix_trie(gathered.unionByName(turnless))
    assert {tuple(r) for r in trie.nodes.collect()} == plain_trie({0: [], 1: [("", ""), ("u", "a"), ("u", "a")]})


def test_no_conversations(spark):
    trie = prefix_trie(gather_turns(spark.createDataFrame([], COLUMNS)))
    assert trie.nodes.count() == trie.ends.count() == 0
