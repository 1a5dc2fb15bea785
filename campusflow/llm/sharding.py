"""Reproducible shuffle of a corpus into shards of equal row counts.

Every row gets a global number 0..n-1, a keyed Feistel network permutes the
numbers, and the permuted number gives shard and slot by division.  A row's
place can thus be computed from its number alone, and the same ids, shard
count and seed always give the same layout.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUMBERING_BUCKETS = 4096
ROUNDS = 6


def _mix(values: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = values ^ np.uint64(key)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def permute_numbers(numbers: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """A pseudo-random permutation of 0..total-1 applied to ``numbers``.

    The network permutes the next power of four; numbers that land beyond
    ``total`` walk on along their cycle until they are back inside.
    """
    half = np.uint64(max(1, (max(total - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = [int(k) for k in np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)]

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (_mix(right, key) & mask)
        return (left << half) | right

    out = once(numbers.astype(np.uint64))
    while (outside := out >= np.uint64(total)).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def number_rows(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with ``row_number`` (0..n-1) and ``row_total``, fixed by the keys.

    Rows are counted per hash bucket of the key, the few thousand counts are
    turned into bucket starts, and each bucket numbers its own rows, so no
    task sees more than its buckets.  Rows with equal keys are ordered by
    their other columns; fully equal rows are interchangeable.
    """
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(NUMBERING_BUCKETS))
    everything = Window.partitionBy(F.lit(0))
    starts = (
        rows.select(bucket.alias("_bucket"))
        .groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            "_bucket",
            (F.sum("_rows").over(everything.orderBy("_bucket")) - F.col("_rows")).alias("_start"),
            F.sum("_rows").over(everything).alias("row_total"),
        )
    )
    others = [F.col(c) for c in rows.columns if c != key]
    inside = Window.partitionBy("_bucket").orderBy(F.xxhash64(F.col(key)), F.col(key), *others)
    return (
        rows.withColumn("_bucket", bucket)
        .withColumn("_inside", F.row_number().over(inside) - 1)
        .join(F.broadcast(starts), "_bucket")  # at most NUMBERING_BUCKETS rows
        .withColumn("row_number", F.col("_start") + F.col("_inside"))
        .drop("_bucket", "_inside", "_start")
    )


def permuted(seed: int) -> Column:
    @F.pandas_udf("long")
    def place(number: pd.Series, total: pd.Series) -> pd.Series:
        if number.empty:
            return pd.Series([], dtype="int64")
        return pd.Series(permute_numbers(number.to_numpy(), int(total.iloc[0]), seed))

    return place(F.col("row_number"), F.col("row_total"))


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every document.

    ``size`` is the text's UTF-8 bytes plus 16; a null text counts as empty.
    Shards hold row counts at most one apart and slots run from 0 without
    gaps.  An empty table gives an empty result; null and repeated ids get
    places of their own; columns other than doc_id and text are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    placed = number_rows(rows, "doc_id").withColumn("_place", permuted(seed))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.pmod("_place", F.lit(shards)).cast("int").alias("shard"),
        F.floor(F.col("_place") / shards).cast("long").alias("slot"),
    )
