"""Find near-duplicate vectors with randomly rotated binary codes.

A vector is rotated at random and stored as the signs of its coordinates plus
one correction factor, the cosine between vector and code.  Dividing by it
makes the code's inner product with another rotated vector an unbiased
estimate of their cosine, with a known error bound.  Only pairs whose upper
bound reaches the threshold are computed exactly, in double precision.

Pairs come from several tables, each keyed by some of the sign bits; vectors
at the threshold meet in at least one table with probability ``RECALL``.  A
table's bucket is compared block by block, and blocks return sums per vector
and a spanning forest of links, never all pairs.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.components import connected_components
from campusflow.llm.tables import materialize, salted_join

THRESHOLD = 0.95
RECALL = 0.999
BUCKET_ROWS = 256
BLOCK_ROWS = 1024
BOUND = 4.0  # standard errors
CODED = "vec_id long, copies long, vector array<double>, keys array<long>"
FOUND = "u long, v long, links long"


@lru_cache(maxsize=4)
def rotation(size: int, seed: int = 0) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng([seed, size]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def table_shape(rows: int, threshold: float, recall: float = RECALL) -> tuple[int, int]:
    """Sign bits per key and number of tables for ``rows`` vectors."""
    bits = max(1, math.ceil(math.log2(max(2, rows / BUCKET_ROWS))))
    meet = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - meet)) if meet < 1 else 1


def table_keys(units: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """One key per vector and table, each from the signs along ``bits`` random directions."""
    directions = np.random.default_rng([1, units.shape[1]]).standard_normal((units.shape[1], bits * tables))
    signs = (units @ directions > 0).reshape(len(units), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def similar_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of pairs of unit vectors with a cosine of at least ``threshold``."""
    size = left.shape[1]
    turn = rotation(size)
    turned, other = left @ turn, right @ turn
    codes = np.where(turned > 0, 1.0, -1.0) / math.sqrt(size)
    factor = np.maximum((codes * turned).sum(axis=1), 1e-9)
    estimate = (codes @ other.T) / factor[:, None]
    error = BOUND * np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(max(1, size - 1))
    i, j = np.nonzero(estimate + error[:, None] >= threshold - 1e-9)
    exact = np.concatenate(
        [np.einsum("ij,ij->i", left[i[a : a + 65536]], right[j[a : a + 65536]]) for a in range(0, len(i), 65536)]
        or [np.zeros(0)]
    )
    return i[exact >= threshold], j[exact >= threshold]


def spanning_links(u: np.ndarray, v: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the links (u, v) connect, without any circle."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up] if up in parent else up
        return x

    kept = []
    for a, b in zip(u.tolist(), v.tolist()):
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
            kept.append((a, b))
    return kept


def _compare_blocks(group: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links of one pair of blocks: a count per vector (v null) and connecting links."""
    table, first, second = (int(group[c].iloc[0]) for c in ("table", "first", "second"))
    one, two = (group[group["block"] == b] for b in (first, second))
    columns = ["u", "v", "links"]
    if one.empty or two.empty:
        return pd.DataFrame([], columns=columns)
    left, right = np.stack(one["vector"]), np.stack(two["vector"])
    i, j = similar_pairs(left, right, threshold)
    ids, others = one["vec_id"].to_numpy(), two["vec_id"].to_numpy()
    # A pair counts in the first table in which it meets, and once in a block with itself.
    earlier = np.stack(one["keys"])[i, :table] == np.stack(two["keys"])[j, :table]
    new = ~earlier.any(axis=1) & ((ids[i] < others[j]) if first == second else True)
    i, j = i[new], j[new]
    counts = pd.concat(
        [
            pd.DataFrame({"u": ids[i], "links": two["copies"].to_numpy()[j]}),
            pd.DataFrame({"u": others[j], "links": one["copies"].to_numpy()[i]}),
        ]
    )
    sums = counts.groupby("u", as_index=False)["links"].sum()
    links = pd.DataFrame(spanning_links(ids[i], others[j]), columns=["u", "v"], dtype="int64").assign(links=0)
    return pd.concat([sums.assign(v=None), links])[columns].astype({"v": "Int64"})


def group_similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Vectors link when their cosine is at least ``threshold``; n_links counts
    the other vectors linked directly, component_id is the smallest vec_id
    reachable over links, and the vector with that id is kept.  Vectors that
    are null, empty or zero, or hold null or non-finite components, link with
    nothing, and neither do vectors of different lengths.  An empty table
    gives an empty result; columns other than vec_id and embedding are
    ignored.  vec_id must be unique where vectors are valid.
    """
    value = F.col("embedding").cast("array<double>")
    valid = F.coalesce(
        F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists(value, lambda x: x != 0),
        F.lit(False),
    )
    name = ["name_a", "name_b"]
    named = vectors.select(
        F.col("vec_id").cast("long"),
        value.alias("vector"),
        F.when(valid, F.xxhash64(value)).alias("name_a"),
        F.when(valid, F.xxhash64(F.lit(1), value)).alias("name_b"),
    )
    different = materialize(
        named.where("name_a is not null")
        .groupBy(*name)
        .agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector")),
        "different-vectors",
    )
    bits, tables = table_shape(different.count(), threshold)

    def encode(batches):
        for batch in batches:
            for _, same in batch.groupby(batch["vector"].map(len)):
                units = np.stack(same["vector"])
                units = units / np.abs(units).max(axis=1, keepdims=True)
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                yield pd.DataFrame(
                    {
                        "vec_id": same["first_id"].to_numpy(),
                        "copies": same["copies"].to_numpy(),
                        "vector": list(units),
                        "keys": list(table_keys(units, bits, tables)),
                    }
                )

    coded = materialize(different.select("first_id", "copies", "vector").mapInPandas(encode, CODED), "vector-codes")
    bucket = ["size", "table", "key"]
    entries = coded.select("vec_id", F.size("vector").alias("size"), F.posexplode("keys").alias("table", "key"))
    blocks = entries.groupBy(*bucket).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    placed = (
        coded.select("*", F.size("vector").alias("size"), F.posexplode("keys").alias("table", "key"))
        .join(blocks, bucket)
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("first", F.least("block", "other"))
        .withColumn("second", F.greatest("block", "other"))
        .drop("blocks", "other", "size")
    )
    found = materialize(
        placed.groupBy("table", "key", "first", "second", F.size("vector")).applyInPandas(
            lambda group: _compare_blocks(group, threshold), FOUND
        ),
        "vector-links",
    )
    counts = found.where("v is null").groupBy("u").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("v is not null").select("u", "v"))
    summary = (
        different.select(*name, "first_id", "copies")
        .join(counts.withColumnRenamed("u", "first_id"), "first_id", "left")
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .where("copies > 1 or links > 0")
        .select(
            *name,
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "first_id").alias("component_id"),
        )
    )
    return salted_join(named.select("vec_id", *name), summary, name).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )
