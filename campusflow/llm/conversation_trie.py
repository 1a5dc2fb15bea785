"""How much conversations share from their first turns on, as a tree of common prefixes.

Each turn is a digest of its role and text, so a conversation is a path of
digests.  Equal paths are merged, and the different ones are sorted over the
whole table.  A shard is a run of neighbours in that order.  Its prefixes form
a tree, written as balanced parentheses: closing parentheses delimit subtrees,
leaf pairs count leaves, and cumulative arrays give the sums over a subtree.

Prefixes that reach beyond a shard lie on the path of its first or last
conversation, its spines.  Only those are merged between shards, by sums.
What two neighbours both count, the path they share, is taken off once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.balanced_parens import BalancedParens
from campusflow.llm.tables import materialize, salted_join

DIGEST = 16  # bytes kept of a turn's SHA-256
SHARD_TURNS = 100_000  # a shard ends with the conversation that reaches this many
ID_BITS = 12  # ids of equal conversations travel in ranges of 2**12
NO_ID = np.iinfo(np.int64).max

PARTS = pa.schema(
    [
        ("spine", pa.binary()),  # the prefix, if other shards may hold it too
        ("parent_spine", pa.binary()),
        ("depth", pa.int64()),
        ("conv_id", pa.int64()),
        ("parent_conv_id", pa.int64()),
        ("n_convs", pa.int64()),
        ("n_children", pa.int64()),
        ("n_leaves", pa.int64()),
        ("saved_tokens", pa.int64()),
        ("ends_sha256", pa.string()),
        # Set for a partition's first and last conversation only.
        ("partition", pa.int64()),
        ("first_path", pa.binary()),
        ("first_chars", pa.list_(pa.int64())),
        ("last_path", pa.binary()),
    ]
)
PARTS_DDL = (
    "spine binary, parent_spine binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long,"
    " n_leaves long, saved_tokens long, ends_sha256 string, partition long, first_path binary, first_chars array<long>,"
    " last_path binary"
)
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


@dataclass
class Conversation:
    """A path of turns that one or more conversations have in common."""

    path: bytes
    chars: np.ndarray  # code points in each turn's text
    count: int
    first_id: int
    ends: str  # digest of all their ids


def merge_equal(rows: Iterable[dict]) -> Iterator[Conversation]:
    """One conversation per path from rows sorted by path and id range."""
    path, merged, digest = None, None, None
    for row in rows:
        if row["path"] != path:
            if merged:
                merged.ends = digest.hexdigest()
                yield merged
            path, digest = row["path"], hashlib.sha256(row["ids"].encode())
            merged = Conversation(path, np.array(row["chars"], np.int64), row["count"], row["first_id"], "")
        else:
            digest.update(b"," + row["ids"].encode())
            merged.count += row["count"]
            merged.first_id = min(merged.first_id, row["first_id"])
    if merged:
        merged.ends = digest.hexdigest()
        yield merged


def common_turns(a: bytes, b: bytes) -> int:
    """With how many equal turns two paths begin."""
    whole = min(len(a), len(b))
    if a[:whole] == b[:whole]:
        return whole // DIGEST
    x, y = (np.frombuffer(p, np.uint8, whole) for p in (a, b))
    return int(np.argmax(x != y)) // DIGEST


def prefix_names(path: bytes, upto: int) -> list[bytes]:
    """A short name for each prefix of up to ``upto`` turns, the empty one included."""
    digest = hashlib.sha256()
    names = [digest.digest()[:DIGEST]]
    for i in range(upto):
        digest.update(path[i * DIGEST : (i + 1) * DIGEST])
        names.append(digest.digest()[:DIGEST])
    return names


def shard_nodes(convs: list[Conversation]) -> dict[str, list | np.ndarray]:
    """All prefixes of sorted, different conversations, with sums over their subtrees."""
    turns = np.array([len(c.path) // DIGEST for c in convs])
    shared = np.array([0, *(common_turns(a.path, b.path) for a, b in zip(convs, convs[1:]))])
    # The root opens first; then each conversation closes what it does not share and opens the rest.
    closes, opens = np.append(0, turns[:-1] - shared[1:]), turns - shared
    runs = np.column_stack([closes, opens]).ravel()
    bits = np.repeat(np.tile([False, True], len(convs)), runs)
    tree = BalancedParens(np.concatenate([[True], bits, np.zeros(turns[-1] + 1, bool)]))
    close = tree.find_close()
    number = np.arange(len(tree.nodes))
    after = number + (close - tree.nodes + 1) // 2  # the first node behind the subtree
    depth = tree.excess[tree.nodes] - 1
    last_opened = np.cumsum(opens)  # where each conversation ends
    begins = np.searchsorted(last_opened, number)
    upto = np.searchsorted(last_opened, after)  # conversations begins..upto-1 run through the node

    def sums(values: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[after] - total[number]

    counts = np.concatenate([[0], np.cumsum([c.count for c in convs])])
    n_convs = counts[upto] - counts[begins]
    chars = np.concatenate([[0], *(c.chars[s:] for c, s in zip(convs, shared))])
    first_ids = np.array([c.first_id for c in convs] + [NO_ID])
    least = np.minimum.reduceat(first_ids, np.column_stack([begins, upto]).ravel())[::2]
    leaves, parents = tree.leaf_pairs_before(), tree.parents()
    ends = [None] * len(number)
    for node, conv in zip(last_opened.tolist(), convs):
        ends[node] = conv.ends

    spine = np.full(len(number), None, object)
    for conv, on_path in ((convs[0], begins == 0), (convs[-1], after == len(number))):
        nodes = np.flatnonzero(on_path)
        names = prefix_names(conv.path, int(depth[nodes].max()))
        spine[nodes] = [names[d] for d in depth[nodes]]
    has_parent = parents >= 0
    parent_spine = np.where(has_parent, spine[parents], None)
    return {
        "spine": spine,
        "parent_spine": parent_spine,
        "depth": depth,
        "conv_id": least,
        "parent_conv_id": pa.array(least[parents], mask=~has_parent),
        "n_convs": n_convs,
        "n_children": np.bincount(parents[has_parent], minlength=len(number)),
        "n_leaves": leaves[close] - leaves[tree.nodes],
        "saved_tokens": sums((n_convs * chars) - chars),
        "ends_sha256": ends,
    }


def counted_twice(before: bytes, path: bytes, chars: np.ndarray) -> dict[str, list | np.ndarray]:
    """What to add to the prefixes that end one shard with ``before`` and begin the next with ``path``."""
    shared = common_turns(before, path)
    names = prefix_names(path, shared)
    behind = np.append(np.cumsum(chars[:shared][::-1])[::-1], 0)
    # Each shard keeps one copy of every text; a text on the shared path is kept once.
    saved = behind.copy()
    saved[1:] = behind[:-1]
    saved[0] = behind[0]
    extended = len(before) == shared * DIGEST  # then it is no leaf after all
    return {
        "spine": names,
        "parent_spine": [None, *names[:-1]],
        "depth": np.arange(shared + 1),
        "n_convs": np.zeros(shared + 1, np.int64),
        "n_children": -(np.arange(shared + 1) < shared).astype(np.int64),
        "n_leaves": np.full(shared + 1, -int(extended)),
        "saved_tokens": saved,
    }


def _batch(columns: dict) -> pa.RecordBatch:
    count = len(columns["depth"])
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type) for f in PARTS], schema=PARTS
    )


def _shards(batches: Iterator[pa.RecordBatch], shard_turns: int) -> Iterator[pa.RecordBatch]:
    """The nodes of each shard of one sorted partition, and what its neighbours count twice."""
    rows = (row for batch in batches for row in batch.to_pylist())
    shard: list[Conversation] = []
    begin, turns = None, 0
    for conv in merge_equal(rows):
        begin = begin or conv
        if turns >= shard_turns:
            yield _batch(shard_nodes(shard))
            yield _batch(counted_twice(shard[-1].path, conv.path, conv.chars))
            shard, turns = [], 0
        shard.append(conv)
        turns += len(conv.chars)
    if shard:
        yield _batch(shard_nodes(shard))
        border = {"partition": [TaskContext.get().partitionId()], "first_path": [begin.path], "first_chars": [begin.chars]}
        yield _batch({"depth": [0], "last_path": [shard[-1].path], **border})


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _batch(counted_twice(row["before"], row["first_path"], np.array(row["first_chars"], np.int64)))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, path, chars): each conversation's turn digests in order, and its texts' code points."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    turn = F.struct(
        F.col("turn").alias("turn"), digest.substr(1, 2 * DIGEST).alias("digest"), F.length(text).cast("long").alias("chars")
    )
    told = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), turn.alias("t"))
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None).alias("t"))
        told = told.unionByName(listed)
    ordered = F.sort_array(F.collect_list("t"))
    return (
        told.groupBy("conv_id")
        .agg(ordered.alias("ordered"))
        .select(
            "conv_id",
            F.unhex(F.array_join(F.col("ordered")["digest"], "")).alias("path"),
            F.col("ordered")["chars"].alias("chars"),
        )
    )


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS
) -> DataFrame:
    """One row per different beginning of a conversation, from none of its turns to all.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by
    ``turn``, null first; equal numbers by a digest of role and text, and
    repeated rows count as turns of their own.  Null roles and texts count as
    empty.  Conversations without turns are known only from
    ``conversations``, a list of conv_ids.  Rows without a conv_id are left
    out, other columns ignored; no conversations give an empty result.

    A node is named by the smallest conv_id that begins like it (``conv_id``)
    and its ``depth``.  ``n_convs`` counts the conversations that begin so,
    ``n_children`` the ways to go on, ``n_leaves`` the nodes below that do not
    go on, itself included.  ``saved_tokens`` adds up, over the subtree, the
    characters that need not be stored or read again because several
    conversations share them.  ``ends_sha256`` is the hash of the ids of the
    conversations that end here, ascending and joined by commas.
    """
    pieces = (
        _paths(turns, conversations)
        .groupBy("path", "chars", F.shiftright("conv_id", ID_BITS).alias("ids_from"))
        .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select(
            "path",
            "chars",
            "ids_from",
            F.size("ids").cast("long").alias("count"),
            F.get("ids", F.lit(0)).alias("first_id"),
            F.array_join(F.transform("ids", lambda i: i.cast("string")), ",").alias("ids"),
        )
    )
    in_order = pieces.repartitionByRange("path").sortWithinPartitions("path", "ids_from")
    parts = materialize(in_order.mapInArrow(partial(_shards, shard_turns=shard_turns), PARTS_DDL), "prefix-tree-parts")

    # One row per partition.
    following = Window.orderBy("partition")
    borders = (
        parts.where("partition is not null")
        .select("first_path", "first_chars", F.lag("last_path").over(following).alias("before"))
        .where("before is not null")
        .mapInArrow(_borders, PARTS_DDL)
    )
    nodes = parts.where("partition is null")
    spines = materialize(
        nodes.where("spine is not null")
        .unionByName(borders)
        .groupBy("spine")
        .agg(
            *[F.max(c).alias(c) for c in ("parent_spine", "depth", "ends_sha256")],
            F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in SUMS],
        ),
        "prefix-tree-spines",
    )
    below_spines = nodes.where("spine is null and parent_spine is not null").drop("parent_conv_id")
    columns = ["parent_spine", "depth", "conv_id", *SUMS, "ends_sha256"]
    named = spines.select(F.col("spine").alias("parent_spine"), F.col("conv_id").alias("parent_conv_id"))
    joined = salted_join(below_spines.select(*columns).unionByName(spines.select(*columns)), named, ["parent_spine"])
    inside = nodes.where("spine is null and parent_spine is null")
    result = ["conv_id", "depth", "parent_conv_id", *SUMS]
    return (
        joined.select(*result, "ends_sha256")
        .unionByName(inside.select(*result, "ends_sha256"))
        .select(*result, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
