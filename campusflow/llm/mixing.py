"""Mix sources to target weights by hash-threshold histograms.

Each document has a fixed hash.  A source takes every document as many whole
times as its target allows, and once more those whose hash lies below the
source's threshold.  The threshold comes from a histogram of words per hash
bucket: the bucket in which the budget runs out is split again into finer
buckets until it holds a single hash.  Nothing is sorted, and a larger budget
always keeps what a smaller one took.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import free_name, literal_table, materialize
from campusflow.llm.text_columns import WORD, word_count

LEVEL_BITS = 12
LEVELS = 4
WEIGHTS = (5.0, 2.0, 1.0)


def target_sizes(
    sizes: Sequence[tuple[str | None, int]],
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    split ``share`` times all words.  No target exceeds ``most`` times its
    source; what a full source leaves goes to the others by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {source: weights[i % len(weights)] for i, (source, _) in enumerate(ordered)}
    size = dict(ordered)
    budget, free, targets = share * sum(size.values()), set(size), {}
    while free:
        unit = budget / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > most * size[s]}
        for s in full or free:
            targets[s] = most * size[s] if full else weight[s] * unit
        if not full:
            break
        budget -= sum(targets[s] for s in full)
        free -= full
    return targets


def _thresholds(sized: DataFrame, budgets: dict[str | None, float]) -> dict[str | None, int]:
    """Per source the hash below which documents sum to about its budget."""
    spark = sized.sparkSession
    bits = LEVEL_BITS * LEVELS
    open_buckets = {source: (0, budget) for source, budget in budgets.items()}
    for level in range(1, LEVELS + 1):
        rest = bits - level * LEVEL_BITS
        inside = literal_table(
            spark,
            [(s, prefix, left) for s, (prefix, left) in open_buckets.items()],
            "origin string,prefix bigint,budget double",
        )
        bucket = F.shiftright("hash", rest)
        histogram = (
            sized.join(
                F.broadcast(inside),  # one row per source
                F.col("source").eqNullSafe(F.col("origin"))
                & (F.shiftright("hash", rest + LEVEL_BITS) == F.col("prefix")),
            )
            .groupBy("origin", "budget", bucket.alias("bucket"))
            .agg(F.sum("size").alias("words"))
        )
        upto = F.sum("words").over(Window.partitionBy("origin").orderBy("bucket"))
        boundary = (
            histogram.withColumn("upto", upto)
            .where((F.col("upto") > F.col("budget")))
            .groupBy("origin")
            .agg(F.min(F.struct("bucket", (F.col("budget") - F.col("upto") + F.col("words")).alias("left"), "words")).alias("b"))
            .select("origin", "b.*")
        )
        found = {r["origin"]: r for r in boundary.collect()}  # one row per source
        if level == LEVELS:
            # The last bucket is taken whole if that comes nearer to the budget.
            return {s: r["bucket"] + (2 * r["left"] >= r["words"]) for s, r in found.items()}
        open_buckets = {s: (r["bucket"], r["left"]) for s, r in found.items()}
    return {}


def _measures(seed: int) -> list[Column]:
    """A document's source and fixed hash."""
    mask = (1 << (LEVEL_BITS * LEVELS)) - 1
    return [
        F.col("source").cast("string").alias("source"),
        F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit(mask)).alias("hash"),
    ]


def _sizes(docs: DataFrame, seed: int) -> DataFrame:
    return materialize(docs.select("doc_id", word_count(F.col("text")).alias("size"), *_measures(seed)), "mix-sizes")


def _plan(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source its size and target, how often all its documents are taken, and the threshold for once more."""
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = target_sizes(list(sizes.items()), weights, share, most)
    whole = {s: int(targets[s] // sizes[s]) if sizes[s] else 0 for s in sizes}
    budgets = {s: targets[s] - whole[s] * sizes[s] for s in sizes}
    cut = _thresholds(sized, {s: b for s, b in budgets.items() if b > 0})
    return literal_table(
        sized.sparkSession,
        [(s, sizes[s], float(targets[s]), whole[s], cut.get(s, 0)) for s in sizes],
        "origin string,source_size bigint,target double,copies bigint,cut bigint",
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every document.

    ``size`` counts words, ``taken`` the words the mix takes from the
    document, repeats included: a whole multiple of its size.  Null texts
    have size 0, null sources form a source of their own, an empty table
    gives an empty result.  Rows sharing one doc_id are taken alike.  Other
    columns are ignored.  The driver holds one row per source.
    """
    sized = _sizes(docs, seed)
    plan = _plan(sized, weights, share, most)
    return sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("origin"))).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * (F.col("copies") + (F.col("hash") < F.col("cut")).cast("long"))).alias("taken"),
    )


def repeat_by_mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """``docs`` with every row as often as :func:`mix_sources` takes it.

    Each row is repeated by its own count, also if it shares its doc_id or
    has none.  Texts without words are left out.
    """
    own_name, plan_name, time_name = (free_name(docs, name) for name in ("_own", "_plan", "_time"))
    plan = _plan(_sizes(docs, seed), weights, share, most).select(F.struct("*").alias(plan_name))
    own, found = F.col(own_name), F.col(plan_name)
    times = found["copies"] + (own["hash"] < found["cut"]).cast("long")
    return (
        docs.where(F.col("text").rlike(WORD))
        .withColumn(own_name, F.struct(*_measures(seed)))
        .join(F.broadcast(plan), own["source"].eqNullSafe(found["origin"]))  # one row per source
        .withColumn(time_name, F.explode(F.array_repeat(F.lit(1), times.cast("int"))))
        .select(*docs.columns)
    )
