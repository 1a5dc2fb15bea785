"""Remove passages that an earlier document already holds, word for word.

Half-window blocks are the anchors: any shared window of 2 x BLOCK words holds
at least one whole block at a fixed place of the document it came from.

1. Every document is cut into non-overlapping blocks, which are indexed, and
   every rolling window of block length probes that index.
2. Around the hits, all full windows are hashed, which extends a hit as far as
   the texts agree, and the smallest doc_id is found for each.
3. A document loses the words under windows that start in a smaller doc_id.

Only steps 2 and 3 need strong hashes, and only repeated passages reach them.
The documents are shuffled once; each step reads that same shuffle.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.shared_keys import (
    KEY_BITS,
    KEYS,
    bucket_edges,
    chunk_count,
    chunk_of,
    find_shared,
    is_member,
    joined_keys,
    pack_numbers,
    pack_sorted,
    sent_keys,
    unpack_numbers,
    unpack_sorted,
)
from campusflow.llm.word_hashes import blocks

WINDOW = 50
WINDOWS = "bucket int, chunk int, keys binary, owners binary, several binary"
REPEATS = "bucket int, chunk int, keys binary, owners binary"
KEPT = "doc_id long, text string, n_words long, n_removed long"
NO_ID = np.iinfo(np.int64).max  # null ids come after all others
_TOP = np.uint64(64 - KEY_BITS)


def _texts(chunk: pd.DataFrame) -> tuple[list[bytes], np.ndarray]:
    return [t.encode("utf-8", "replace") for t in chunk["text"]], chunk["order"].to_numpy(np.int64)


def _block_keys(chunk: pd.DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct block-length windows; flag 1: at a block's place, flag 2: more than once."""
    texts, _ = _texts(chunk)
    found = []
    for block in blocks(texts):
        keys, inside = block.windows(size) >> _TOP, block.starts(size)
        place = np.arange(len(keys)) - np.repeat(block.first[:-1], np.diff(block.first))[: len(keys)]
        found.append((keys << np.uint64(1) | (place % size != 0))[inside])
    marked = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)
    keys = marked >> np.uint64(1)
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    often = np.diff(np.append(begin, len(keys))) > 1
    return keys[begin], (marked[begin] & np.uint64(1) ^ np.uint64(1)) | often.astype(np.uint64) << np.uint64(1)


def _near_hits(hits: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of ``count`` full windows hold a block-length window that hit."""
    upto = np.concatenate([[0], np.cumsum(hits)])
    begin = np.arange(count)
    return upto[begin + size + 1] > upto[begin]


def _repeated_windows(chunk: pd.DataFrame, hits: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct full windows around hits, their smallest owner, and whether there are several."""
    texts, order = _texts(chunk)
    keys, owners = [], []
    for block in blocks(texts):
        full = block.windows(2 * size)
        if not len(full):
            continue
        hit = is_member(block.windows(size) >> _TOP, hits) & block.starts(size)
        near = _near_hits(hit, size, len(full)) & block.starts(2 * size)
        keys.append(full[near])
        owners.append(order[block.text_of_words()[: len(full)][near]])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    return _smallest_owner(keys, owners)


def _smallest_owner(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    if not len(keys):
        return keys, owners, np.zeros(0, bool)
    by_key = np.argsort(keys, kind="stable")
    keys, owners = keys[by_key], owners[by_key]
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    least = np.minimum.reduceat(owners, begin)
    return keys[begin], least, np.maximum.reduceat(owners, begin) > least


def _first_owners(group: pd.DataFrame) -> pd.DataFrame:
    """For one bucket, every chunk's windows that more than one document holds."""
    parts = [unpack_sorted(k) for k in group["keys"]]
    own = [unpack_numbers(o).view(np.int64) for o in group["owners"]]
    several = [np.unpackbits(np.frombuffer(s, np.uint8))[: len(k)].astype(bool) for s, k in zip(group["several"], parts)]
    keys, least, spread = _smallest_owner(np.concatenate(parts), np.concatenate(own))
    shared = spread | is_member(keys, np.sort(np.concatenate([k[s] for k, s in zip(parts, several)])))
    keys, least = keys[shared], least[shared]
    rows = []
    for chunk, part in zip(group["chunk"], parts):
        mine = is_member(keys, part)
        if mine.any():
            rows.append((int(group["bucket"].iloc[0]), chunk, pack_sorted(keys[mine]), pack_numbers(least[mine])))
    return pd.DataFrame(rows, columns=["bucket", "chunk", "keys", "owners"])


def _without_repeats(chunk: pd.DataFrame, keys: np.ndarray, owners: np.ndarray, width: int) -> pd.DataFrame:
    texts, order = _texts(chunk)
    rows = []
    for block in blocks(texts):
        full = block.windows(width)
        covered = np.zeros(len(block.words) + 1, np.int64)
        if len(full) and len(keys):
            at = np.minimum(np.searchsorted(keys, full), len(keys) - 1)
            earlier = owners[at] < order[block.text_of_words()[: len(full)]]
            begin = np.flatnonzero((keys[at] == full) & earlier & block.starts(width))
            covered[begin] += 1
            covered[begin + width] -= 1
        stays = np.cumsum(covered[:-1]) == 0
        for i, begin, end in zip(block.texts, block.first, block.first[1:]):
            words, own = texts[i].split(), stays[begin:end]
            kept = words if own.all() else list(compress(words, own))
            rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
    out = pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])
    out.insert(0, "doc_id", chunk["doc_id"].astype("Int64").to_numpy())
    return out


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text, n_words, n_removed) with repeated passages cut out.

    A passage is a run of at least ``window`` words (an even number) that also
    stands in a document with a smaller doc_id; the smallest keeps it.
    Repeats inside one document, or between rows with one doc_id, stay.
    ``text`` is the remaining words joined by one space.  Null texts count as
    empty, null ids as larger than all others; an empty table gives an empty
    result; columns other than doc_id and text are ignored.
    """
    size, count = window // 2, chunk_count(docs)
    dealt = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("order"),
        chunk_of("doc_id", count).alias("chunk"),
    )
    chunks = dealt.groupBy("chunk")

    def probe(key: tuple, chunk: pd.DataFrame) -> pd.DataFrame:
        return sent_keys(int(key[0]), *_block_keys(chunk, size), count)

    # A hit needs a block somewhere and a second occurrence anywhere.
    hits = find_shared(
        chunks.applyInPandas(probe, KEYS),
        lambda sent, some, every: ((some & np.uint64(1)) > 0) & ((sent > 1) | ((some & np.uint64(2)) > 0)),
    )

    def extend(key: tuple, chunk: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        columns = ["bucket", "chunk", "keys", "owners", "several"]
        if chunk.empty or found.empty:
            return pd.DataFrame([], columns=columns)
        keys, owners, several = _repeated_windows(chunk, joined_keys(zip(found["bucket"], found["keys"])), size)
        edges = bucket_edges(keys, count, 64)
        rows = [
            (b, int(key[0]), pack_sorted(keys[i:j]), pack_numbers(owners[i:j]), np.packbits(several[i:j]).tobytes())
            for b, (i, j) in enumerate(zip(edges, edges[1:]))
            if j > i
        ]
        return pd.DataFrame(rows, columns=columns)

    windows = chunks.cogroup(hits.groupBy("chunk")).applyInPandas(extend, WINDOWS)
    repeats = windows.groupBy("bucket").applyInPandas(_first_owners, REPEATS)

    def cut(chunk: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if chunk.empty:
            return pd.DataFrame([], columns=["doc_id", "text", "n_words", "n_removed"])
        found = found.sort_values("bucket")
        keys = joined_keys(zip(found["bucket"], found["keys"]))
        owners = [unpack_numbers(o).view(np.int64) for o in found["owners"]]
        return _without_repeats(chunk, keys, np.concatenate(owners) if owners else np.zeros(0, np.int64), window)

    return chunks.cogroup(repeats.groupBy("chunk")).applyInPandas(cut, KEPT)
