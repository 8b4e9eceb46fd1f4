"""The prefix trie equals a plain dictionary of prefixes, whatever the chunks."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from scorewise.llm import prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, kids = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                kids[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, cs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in kids
            saved[node[:d]] += (len(cs) - 1) * len(node[-1][1]) if node else 0
    out = set()
    for node, cs in members.items():
        ends = ",".join(map(str, sorted(c for c in cs if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(cs), len(node), parent, len(cs), len(kids[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return out


def _conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats: shared starts, a third of them identical, empty and long ones."""
    rng = random.Random(seed)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "a", "hello", "ça va 🙂", "x" * 50]))
    out = {k: [turn() for _ in range(rng.choice([0, 1, 2, 3, 8]))] for k in range(0, 900, 3)}
    out |= {k: [("user", "hi"), ("assistant", "hello")] for k in range(1, 450, 3)}
    long = [turn() for _ in range(300)]
    return out | {5000: long, 5001: long[:200] + [("user", "else")], 5002: [("user", str(1))]} | {6000 + k: [("user", str(k))] for k in range(300)}


@pytest.mark.parametrize("chunk_rows", [7, 10_000])
def test_nodes_equal_a_dictionary_of_prefixes(spark, chunk_rows):
    convs = _conversations(chunk_rows)
    rows = [(c, turns, "x") for c, turns in convs.items()] + [(None, [("user", "no id")], "x")]
    df = spark.createDataFrame(rows, "conv_id bigint, turns array<struct<role:string,text:string>>, prefix string")
    nodes = prefix_trie.prefix_trie(df, chunk_rows).collect()
    assert len(nodes) == len({(r.conv_id, r.depth) for r in nodes})
    assert {tuple(r) for r in nodes} == plain_trie(convs)


def test_null_and_repeated_rows(spark):
    turns = spark.createDataFrame(
        [(1, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, None, None), (2, 1, "user", "a"), (3, 5, "user", None)],
        "conv_id bigint, turn bigint, role string, text string")
    convs = {1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", ""), ("user", "a")], 3: [("user", "")]}
    assert {tuple(r) for r in prefix_trie.prefix_trie(prefix_trie.gather_turns(turns)).collect()} == plain_trie(convs)
    assert prefix_trie.prefix_trie(prefix_trie.gather_turns(turns.limit(0))).count() == 0
    nothing = spark.createDataFrame([(4, None), (4, [])], "conv_id bigint, turns array<struct<role:string,text:string>>")
    assert [tuple(r)[:4] for r in prefix_trie.prefix_trie(nothing).collect()] == [(4, 0, None, 2)]
