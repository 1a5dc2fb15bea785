"""Find out which hash keys of a corpus occur more than once.

Documents are dealt into chunks.  Each chunk sends its sorted, distinct keys
to buckets that cover ranges of the key space, every bucket finds the keys
that more than one chunk sent, and each chunk gets back its own shared keys.
Sorted keys travel as differences, a few bytes each, and a key costs at most
one entry per chunk however often it occurs, so common keys are no hot spots.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_BITS = 48
CHUNK_BYTES = 4 << 20
ROW_BYTES = 512  # of text whose keys one row between chunk and bucket holds at least
KEYS = "bucket int, chunk int, entries int, keys binary"


def chunk_count(docs: DataFrame) -> int:
    """Into how many chunks, and as many buckets, to deal the texts of ``docs``.

    A task holds the keys of one chunk or bucket, so their size is bounded.
    Each chunk sends a row to each bucket; on very large tables chunks grow
    with the square root of the table, so that these rows hold enough keys.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + int(min(size / CHUNK_BYTES, math.sqrt(size / ROW_BYTES)))


def chunk_of(key: str, chunks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(chunks)).cast("int")


def pack_numbers(values: np.ndarray) -> bytes:
    """Integers byte plane by byte plane: planes of zeros compress to nothing."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_numbers(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack_numbers(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(data), dtype=np.uint64)


def bucket_edges(sorted_keys: np.ndarray, buckets: int, bits: int = KEY_BITS) -> np.ndarray:
    """Where each of ``buckets`` equal ranges of the key space begins in ``sorted_keys``."""
    limits = np.array([(i << bits) // buckets for i in range(1, buckets)], np.uint64)
    return np.concatenate([[0], np.searchsorted(sorted_keys, limits), [len(sorted_keys)]])


def sent_keys(chunk: int, keys: np.ndarray, flags: np.ndarray, buckets: int) -> pd.DataFrame:
    """One row per bucket for a chunk's sorted, distinct keys, each with a two-bit flag."""
    edges = bucket_edges(keys, buckets)
    marked = keys << np.uint64(2) | flags.astype(np.uint64)
    rows = [
        (b, chunk, int(end - begin), pack_sorted(marked[begin:end]))
        for b, (begin, end) in enumerate(zip(edges, edges[1:]))
        if end > begin
    ]
    return pd.DataFrame(rows, columns=["bucket", "chunk", "entries", "keys"])


def find_shared(sent: DataFrame, is_shared: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Per chunk and bucket the keys that ``is_shared`` accepts.

    It gets, for each distinct key, the number of chunks that sent it and the
    bitwise or and and of their flags.
    """

    def match(group: pd.DataFrame) -> pd.DataFrame:
        parts = [unpack_sorted(data) for data in group["keys"]]
        together = np.sort(np.concatenate(parts))
        keys = together >> np.uint64(2)
        begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        flags = together & np.uint64(3)
        chosen = is_shared(
            np.diff(np.append(begin, len(keys))),
            np.bitwise_or.reduceat(flags, begin),
            np.bitwise_and.reduceat(flags, begin),
        )
        shared = keys[begin][chosen]
        rows = []
        for chunk, part in zip(group["chunk"], parts):
            own = part >> np.uint64(2)
            own = own[is_member(own, shared)]
            if len(own):
                rows.append((int(group["bucket"].iloc[0]), chunk, len(own), pack_sorted(own)))
        return pd.DataFrame(rows, columns=["bucket", "chunk", "entries", "keys"])

    return sent.groupBy("bucket").applyInPandas(match, KEYS)


def is_member(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return sorted_keys[at] == values


def joined_keys(rows: Iterable[tuple[int, bytes]]) -> np.ndarray:
    """A chunk's shared keys from all buckets, sorted."""
    parts = [unpack_sorted(data) for _, data in sorted(rows, key=lambda r: r[0])]
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)
