"""The tree of common conversation beginnings against one that lists every prefix."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from campusflow.llm.balanced_parens import BalancedParens
from campusflow.llm.conversation_trie import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, depth int, path string"


def listed_prefixes(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in sorted(convs.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    below = {p: [q for q in members if q[: len(p)] == p] for p in members}
    return {
        (
            ids[0],
            len(p),
            members[p[:-1]][0] if p else None,
            len(ids),
            sum(len(q) == len(p) + 1 for q in below[p]),
            sum(len(below[q]) == 1 for q in below[p]),
            sum((len(members[q]) - 1) * len(q[-1][1]) for q in below[p] if q),
            hashlib.sha256(",".join(map(str, ends[p])).encode()).hexdigest(),
        )
        for p, ids in members.items()
    }


def made_up(count: int, seed: int) -> dict[int, list[tuple[str, str]]]:
    """Made-up chats, many of which begin alike or are equal."""
    rng = random.Random(seed)
    texts = ["", "hi", "Grüße \U0001f600", "a longer question", "thanks"]
    convs = {i: [(rng.choice("ua"), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 5]))] for i in range(count)}
    for i in range(count, count + 40):
        convs[i * 1000 - 50_000] = [("u", "hi"), ("a", "thanks"), ("u", "a longer question")]
    convs[999_999] = [("u", "hi")] * 300
    return convs


def rows_of(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = [
        # Nulls stand for the smallest turn and for empty roles and texts.
        (c, t or None, r, x or None, 7, "p")
        for c, turns in convs.items()
        for t, (r, x) in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return rows


@pytest.mark.parametrize("shard", [1, 40, 100_000])
def test_every_prefix_is_a_node(spark, shard):
    convs = made_up(250, shard)
    listed = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = prefix_tree(spark.createDataFrame(rows_of(convs), TURNS).repartition(5), listed, shard).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == listed_prefixes(convs)


def test_turns_alone_leave_out_empty_conversations(spark):
    convs = {c: t for c, t in made_up(60, 3).items() if t}
    rows = [*rows_of(convs), (None, 0, "u", "no id", 1, "")]
    got = prefix_tree(spark.createDataFrame(rows, TURNS)).collect()
    assert set(map(tuple, got)) == listed_prefixes(convs)


def test_repeated_rows_are_turns_and_ties_have_an_order(spark):
    rows = [(1, 0, "u", "a", 0, ""), (1, 0, "u", "b", 0, ""), (2, 0, "u", "b", 0, ""), (2, 0, "u", "a", 0, ""), (3, 1, "u", "c", 0, ""), (3, 1, "u", "c", 0, "")]
    got = {(r["conv_id"], r["depth"]): r["n_convs"] for r in prefix_tree(spark.createDataFrame(rows, TURNS)).collect()}
    assert got == {(1, 0): 3, (1, 1): 2, (1, 2): 2, (3, 1): 1, (3, 2): 1}


def test_no_conversations_give_no_nodes(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS)).isEmpty()


@pytest.mark.parametrize("nodes", [1, 2, 60, 3000])
def test_subtree_ends_and_parents(nodes):
    rng = random.Random(nodes)
    opens, stack, close, parents = [], [], {}, []
    while len(parents) < nodes or stack:
        if len(parents) < nodes and (len(stack) < 2 or rng.random() < 0.7):
            parents.append(stack[-1][0] if stack else -1)
            stack.append((len(parents) - 1, len(opens)))
            opens.append(True)
        else:
            close[stack.pop()[0]] = len(opens)
            opens.append(False)
    tree = BalancedParens(np.array(opens))
    assert tree.find_close().tolist() == [close[i] for i in range(nodes)]
    assert tree.parents().tolist() == parents
