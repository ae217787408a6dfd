"""The prefix trie against one built from every start of every conversation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from ordersight.llm.prefix_trie import prefix_trie, with_ends_digest

TURNS = "conv_id bigint, turn bigint, role string, text string"


def expected(conversations: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    children = Counter(start[:-1] for start in members if start)
    leaves, saved = Counter(), Counter()
    for start, among in members.items():
        for depth in range(len(start) + 1):
            leaves[start[:depth]] += children[start] == 0
            saved[start[:depth]] += (len(among) - 1) * len(start[-1][1].encode()) if start else 0
    ends = lambda start: sha256(",".join(str(c) for c in sorted(members[start]) if conversations[c] == start).encode()).hexdigest()
    parent = lambda start: min(members[start[:-1]]) if start else -1
    return sorted((min(m), len(s), parent(s), len(m), children[s], leaves[s], saved[s], ends(s)) for s, m in members.items())


def found(turns, conversations=None) -> list[tuple]:
    rows = with_ends_digest(prefix_trie(turns, conversations)).collect()
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows)


@pytest.mark.parametrize("merged", ["true", "false"])
def test_equals_brute_force(spark, merged):
    """With ``merged`` all conversations share a partition; else the trie is put together from many."""
    rng = random.Random(5)
    made = {c: tuple((rng.choice("ua"), rng.choice(["", "a", "é", "text"])) for _ in range(rng.choice([1, 2, 3, 9]))) for c in range(300)}
    made |= {c: (("u", "hello"), ("a", "hot")) for c in range(300, 450)}  # a third of all conversations are equal
    made[500] = tuple(("u", str(i)) for i in range(400))
    made[501] = made[500][:399] + (("u", "x" * 200_000),)
    made[502] = ()
    rows = [(c, i, *t) for c, turns in made.items() for i, t in enumerate(turns)]
    rng.shuffle(rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
    try:
        assert found(spark.createDataFrame(rows, TURNS), spark.range(502, 503).toDF("conv_id")) == expected(made)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_null_values_and_repeated_turn_numbers(spark):
    rows = [(1, 2, "u", "b"), (1, None, "u", "a"), (2, 0, None, None), (3, 0, "", ""), (4, 1, "u", "p"), (4, 1, "u", "q"), (5, 1, "u", "q"), (5, 1, "u", "p"), (None, 0, "u", "a")]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], TURNS + ", path string, depth int")
    got = found(turns)
    assert [g[:4] for g in got if g[1] > 0] == [(1, 1, 1, 1), (1, 2, 1, 1), (2, 1, 1, 2), (4, 1, 1, 2), (4, 2, 4, 2)]
    assert found(turns.limit(0)) == []


def test_role_and_text_are_told_apart(spark):
    turns = spark.createDataFrame([(1, 0, "ab", "c"), (2, 0, "a", "bc"), (3, 0, "1:a", ""), (4, 0, "", "1:a")], TURNS)
    assert len(found(turns)) == 5
