"""Link documents whose sets of word n-grams are similar, by PartEnum signatures.

Two sets of similar size and Jaccard similarity differ in few elements.  The
domain of n-grams is cut into groups, and each group into three parts: with
more groups than half the allowed differences, some group has at most one
difference, so two of its three parts hold the same elements.  A signature is
the content of two parts of one group; similar sets always share one.

Sizes fall into bands that fix the number of groups.  A set that may have a
partner in the next band sends that band's signatures too.

Equal sets are merged first.  For each shared signature, all sets are then
compared with one pivot, the set that shares most.  Pairs that these links do
not connect are compared too unless their distances to the pivot already
rule out a link.  N-grams that no other of these sets has rule out most of
them beforehand: variants of one text with many changes of their own would
otherwise be compared with each other.  The others get a second pivot, the set
with the fewest n-grams of its own.  Counts of n-grams per hash cell bound
what two sets can have in common, so only the texts of likely pairs are read
again.  Bitmaps of those texts' n-grams give a closer bound, and only pairs
that pass it send their whole sets to one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from campusflow.llm.components import connected_components
from campusflow.llm.shared_keys import KEY_BITS, KEYS, chunk_count, chunk_of, find_shared, is_member, joined_keys, sent_keys
from campusflow.llm.tables import free_name, materialize, salted_join
from campusflow.llm.word_hashes import blocks, mix

WORDS = 5
PERCENT = 80
CELLS = 128
BROADCAST_IDS = 1_000_000
LOWEST = 32
SETS = "doc_id long, n_shingles long, set_a long, set_b long, signatures array<long>, cells array<int>, spare int"
_LOW = np.uint64(0xFFFFFFFF)


def shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Per text the sorted hashes of its distinct n-grams, A-Z in lower case.

    A text with fewer words has one n-gram, all of them; one without words none.
    """
    for block in blocks([t.lower() for t in texts]):
        grams = block.windows(words)
        short = {n: block.windows(n) for n in set(np.diff(block.first).tolist()) if 0 < n < words}
        for begin, end in zip(block.first.tolist(), block.first[1:].tolist()):
            count = end - begin
            if count >= words:
                yield np.unique(grams[begin : end - words + 1])
            else:
                yield short[count][begin : begin + 1] if count else grams[:0]


def size_bands(percent: int, size: int) -> list[tuple[int, int]]:
    """(band, largest size in it) for each band in which a set of ``size`` needs signatures."""
    band, begin = 0, 1
    found = []
    while begin * percent <= size * 100:
        end = begin * 10000 // (percent * percent) + 1
        # Either the set lies in the band, or a larger partner of it may.
        if size < end:
            found.append((band, end - 1))
        band, begin = band + 1, end
    return found


def most_differences(percent: int, largest: int) -> int:
    """In how many elements similar sets of at most ``largest`` elements can differ."""
    return (100 - percent) * 2 * largest // (100 + percent)


def spare_groups(differences: int) -> int:
    return differences // 8


def signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set, such that similar sets share at least one.

    There are :func:`spare_groups` more groups than needed, and similar sets
    share one more signature for each.
    """
    found = []
    low, high = (shingles & _LOW).astype(np.float64), (shingles >> np.uint64(32)).astype(np.float64)
    place = mix(shingles + np.uint64(1))
    for band, largest in size_bands(percent, len(shingles)):
        differences = most_differences(percent, largest)
        groups = differences // 2 + 1 + spare_groups(differences)
        part = ((place >> np.uint64(8)) % np.uint64(groups) * np.uint64(3) + (place & np.uint64(255)) % np.uint64(3)).astype(np.int64)

        def two_of_three(weights: np.ndarray) -> np.ndarray:
            sums = np.bincount(part, weights, 3 * groups).reshape(-1, 3)
            return (sums.sum(axis=1, keepdims=True) - sums).ravel().astype(np.uint64)

        name = np.arange(3 * groups, dtype=np.uint64) + np.uint64(band << 40)
        found.append(mix(mix(two_of_three(low) + name) ^ two_of_three(high)))
    return np.concatenate(found) >> np.uint64(64 - KEY_BITS) if found else np.zeros(0, np.uint64)


def _set_name(shingles: np.ndarray) -> tuple[int, int]:
    """128 bits that tell sets apart."""
    a, b = mix(shingles).sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)
    return int(a.astype(np.int64)), int(b.astype(np.int64))


def _encoded(rows: pd.DataFrame) -> list[bytes]:
    return [t.encode("utf-8", "replace") for t in rows["text"]]


def _cell_counts(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((mix(shingles) >> np.uint64(40)).astype(np.int64) % CELLS, minlength=CELLS).astype(np.int32)


def _chunk_keys(sets: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys of a chunk's sets; flag 1 marks those that several sets have."""
    keys = np.sort(np.concatenate([np.zeros(0, np.uint64), *map(np.unique, sets)]))
    if not len(keys):
        return keys, keys
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[begin], (np.diff(np.append(begin, len(keys))) > 1).astype(np.uint64)


def _in_chunks(docs: DataFrame, count: int) -> GroupedData:
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        chunk_of("doc_id", count).alias("chunk"),
    ).groupBy("chunk")


def find_sets(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document its set's size and name, and, if it shares signatures, those and its cell counts."""
    count = chunk_count(docs)
    chunks = _in_chunks(docs, count)

    def send(key: tuple, chunk: pd.DataFrame) -> pd.DataFrame:
        different = {}
        for shingles in shingle_sets(_encoded(chunk), words):
            name = _set_name(shingles)
            if name not in different:
                different[name] = signatures(shingles, percent)
        return sent_keys(int(key[0]), *_chunk_keys(different.values()), count)

    shared = find_shared(chunks.applyInPandas(send, KEYS), lambda sent, some, every: (sent > 1) | (some > 0))

    def describe(chunk: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        keys, rows = joined_keys(zip(found["bucket"], found["keys"])), []
        if not chunk.empty:
            for doc_id, shingles in zip(chunk["doc_id"].astype("Int64"), shingle_sets(_encoded(chunk), words)):
                own = np.unique(signatures(shingles, percent))
                own = own[is_member(own, keys)].astype(np.int64)
                spare = min((spare_groups(most_differences(percent, n)) for _, n in size_bands(percent, len(shingles))), default=0)
                row = (None if doc_id is pd.NA else doc_id, len(shingles), *_set_name(shingles))
                rows.append((*row, own, _cell_counts(shingles), spare) if len(own) else (*row, None, None, 0))
        out = pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_a", "set_b", "signatures", "cells", "spare"])
        return out.astype({"doc_id": "Int64"})

    return chunks.cogroup(shared.groupBy("chunk")).applyInPandas(describe, SETS)


def _bounded(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) with ``least``, the smallest distance their cell counts allow, and ``possible``."""

    def side(name: str) -> DataFrame:
        return sets.select(
            F.col("doc_id").alias(name), F.col("n_shingles").alias(f"{name}_size"), F.col("cells").alias(f"{name}_cells")
        )

    common = F.aggregate(
        F.zip_with("u_cells", "v_cells", lambda a, b: F.least(a, b)), F.lit(0).cast("long"), lambda total, x: total + x
    )
    smaller, larger = F.least("u_size", "v_size"), F.greatest("u_size", "v_size")
    counted = pairs.join(side("v"), "v").join(side("u"), "u").select(
        "u",
        "v",
        F.when(100 * smaller >= percent * larger, common).otherwise(smaller).alias("common"),
        (smaller + larger).alias("both"),
    )
    union = F.col("both") - F.col("common")
    return counted.select(
        "u", "v", (1 - F.col("common") / union).alias("least"), (100 * F.col("common") >= percent * union).alias("possible")
    )


def _texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The texts of the documents in ``ids``, a written table of distinct doc_ids."""
    few = ids.count() <= BROADCAST_IDS
    texts = docs.select(F.col("doc_id").cast("long"), "text").where("text is not null")
    return texts.join(F.broadcast(ids) if few else ids, "doc_id", "left_semi")


def _common_grams(ids: DataFrame, docs: DataFrame, words: int) -> DataFrame:
    """(v, size, common): how many n-grams a document of ``ids`` has, and how many of them others of ``ids`` have too."""
    texts = _texts_of(ids, docs)
    count = chunk_count(texts)
    chunks = _in_chunks(texts, count)

    def keys_of(chunk: pd.DataFrame) -> Iterator[np.ndarray]:
        return (s >> np.uint64(64 - KEY_BITS) for s in shingle_sets(_encoded(chunk), words))

    def send(key: tuple, chunk: pd.DataFrame) -> pd.DataFrame:
        return sent_keys(int(key[0]), *_chunk_keys(keys_of(chunk)), count)

    shared = find_shared(chunks.applyInPandas(send, KEYS), lambda sent, some, every: (sent > 1) | (some > 0))

    def describe(chunk: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        keys = joined_keys(zip(found["bucket"], found["keys"]))
        rows = [(v, len(own), int(is_member(own, keys).sum())) for v, own in zip(chunk["doc_id"], keys_of(chunk))]
        return pd.DataFrame(rows, columns=["v", "size", "common"])

    counted = chunks.cogroup(shared.groupBy("chunk")).applyInPandas(describe, "v long, size long, common long")
    # Rows that share an id count as the one with most in common.
    return counted.groupBy("v").agg(F.min("size").alias("size"), F.max("common").alias("common"))


def _bitmap(shingles: np.ndarray) -> bytes:
    """One bit per hash cell that holds an n-gram, with 4 to 8 cells for each n-gram."""
    cells = 8 << max(0, len(shingles).bit_length() - 1)
    bits = np.zeros(cells, bool)
    bits[(mix(shingles) >> np.uint64(20)) % np.uint64(cells)] = True
    return np.packbits(bits).tobytes()


def _most_common(u: bytes, u_size: int, v: bytes, v_size: int) -> int:
    """How many n-grams two sets of these bitmaps can have in common at most."""
    a, b = sorted((np.frombuffer(u, np.uint8), np.frombuffer(v, np.uint8)), key=len)
    sizes = (u_size, v_size) if len(u) <= len(v) else (v_size, u_size)
    b = np.bitwise_or.reduce(b.reshape(-1, len(a)), axis=0)
    # N-grams beyond the first of each cell may all be common ones.
    hidden = min(size - int(np.bitwise_count(bits).sum()) for size, bits in zip(sizes, (a, b)))
    return int(np.bitwise_count(a & b).sum()) + hidden


def _linked(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (u, v) that link, with their exact distance."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(shingle_sets(_encoded(batch), words))
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": [s.view(np.int64) for s in found],
                    "size": [len(s) for s in found],
                    "bits": [_bitmap(s) for s in found],
                }
            )

    def likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            most = np.array([_most_common(*row) for row in zip(*(batch[c] for c in ("u_bits", "u_size", "v_bits", "v_size")))])
            yield batch.loc[100 * most >= percent * (batch["u_size"] + batch["v_size"] - most), ["u", "v"]]

    def side(name: str, *columns: str) -> DataFrame:
        return sets.select(F.col("doc_id").alias(name), *[F.col(c).alias(f"{name}_{c}") for c in columns])

    ids = materialize(pairs.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct(), "candidate-ids")
    columns = "doc_id long, shingles array<long>, size long, bits binary"
    sets = materialize(_texts_of(ids, docs).mapInPandas(read, columns), "candidate-sets")
    marked = pairs.join(side("v", "size", "bits"), "v").join(side("u", "size", "bits"), "u")
    pairs = materialize(marked.mapInPandas(likely, "u long, v long").distinct(), "likely-pairs")
    common = F.size(F.array_intersect("u_shingles", "v_shingles"))
    counted = pairs.join(side("v", "shingles"), "v").join(side("u", "shingles"), "u").select(
        "u", "v", common.alias("common"), (F.size("u_shingles") + F.size("v_shingles")).alias("both")
    )
    union = F.col("both") - F.col("common")
    return counted.where(100 * F.col("common") >= percent * union).select(
        "u", "v", (1 - F.col("common") / union).alias("distance")
    )


def _linked_sets(sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(node, component) for the different sets that have links."""
    members = sets.select(F.col("doc_id").alias("v"), "spare", F.explode("signatures").alias("signature"))
    crowds = members.groupBy("signature").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    # Signatures of common passages alone are the most crowded.  Every set leaves out as many
    # as it has spare groups; the least crowded one that similar sets share always stays in both.
    by_crowd = Window.partitionBy("v").orderBy(F.desc("sets"), "signature")
    crowded = materialize(
        members.join(crowds, "signature")
        .withColumn("place", F.row_number().over(by_crowd))
        .where("place > spare")
        .select("signature", "v", "sets"),
        "signature-members",
    )
    shares = crowded.groupBy("v").agg(F.sum("sets").alias("shares"))
    pivots = crowded.join(shares, "v").groupBy("signature").agg(F.max(F.struct("shares", "v"))["v"].alias("u"))
    around = materialize(crowded.select("signature", "v").join(pivots, "signature"), "signature-pivots")
    near = materialize(_bounded(around.where("u <> v").select("u", "v").distinct(), sets, percent), "pivot-bounds")
    first = materialize(_pivot_links(near, docs, words, percent), "pivot-links")
    found = connected_components(first.select("u", "v"))

    # Members that their pivot does not reach may still have links of their own.
    apart = materialize(
        around.join(near.select("u", "v", "least"), ["u", "v"])
        .join(first, ["u", "v"], "left")
        .join(found.withColumnRenamed("node", "v"), "v", "left")
        .select("signature", "v", "least", "distance", F.coalesce("component", "v").alias("component")),
        "signature-distances",
    )
    open_members = _open_members(apart, docs, words, percent)
    hubs = open_members.groupBy("signature").agg(F.max(F.struct(2 * F.col("common") - F.col("size"), "v"))["v"].alias("hub"))
    to_hub = (
        open_members.where("distance is null")
        .join(hubs, "signature")
        .where("v <> hub")
        .select(F.least("v", "hub").alias("u"), F.greatest("v", "hub").alias("v"))
        .distinct()
    )
    likely = materialize(_bounded(to_hub, sets, percent).where("possible").select("u", "v"), "hub-pairs")
    links = first.select("u", "v").unionByName(_linked(likely, docs, words, percent).select("u", "v"))
    links = materialize(links, "hub-links")
    found = connected_components(links)

    pairs = _pairs_across(open_members, found, percent)
    likely = materialize(_bounded(pairs, sets, percent).where("possible").select("u", "v"), "other-pairs")
    if likely.isEmpty():
        return found
    return connected_components(links.unionByName(_linked(likely, docs, words, percent).select("u", "v")))


def _pivot_links(near: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Possible pairs (u, v) of ``near`` that link or lie in one component, with an upper bound of their distance.

    A long text shares signatures with many pivots.  It is compared with its
    nearest one first, then only with those in other components.
    """
    possible = near.where("possible").select("u", "v", "least")
    nearest = possible.groupBy("v").agg(F.min(F.struct("least", "u"))["u"].alias("u"))
    close = materialize(_linked(materialize(nearest, "nearest-pivots"), docs, words, percent), "nearest-links")
    found = connected_components(close.select("u", "v"))
    others = possible.join(nearest, ["u", "v"], "left_anti")
    for side in "uv":
        others = others.join(found.select(F.col("node").alias(side), F.col("component").alias(f"{side}_in")), side, "left")
    others = materialize(others.withColumn("together", F.coalesce(F.col("u_in") == F.col("v_in"), F.lit(False))), "other-pivots")
    joined = others.where("together").select("u", "v", F.lit(1.0).alias("distance"))
    far = _linked(others.where("not together").select("u", "v"), docs, words, percent)
    return close.unionByName(joined).unionByName(far)


def _open_members(apart: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Members of signatures in several components, without those whose own n-grams rule out any link."""
    unsettled = (
        apart.groupBy("signature")
        .agg(F.min("component").alias("a"), F.max("component").alias("b"))
        .where("a <> b")
        .select("signature")
    )
    members = apart.join(unsettled, "signature")
    # The second pass no longer counts n-grams that only sets ruled out in the first one share.
    for _ in range(2):
        members = _linkable(members.select("signature", "v", "least", "distance"), docs, words, percent)
    return members


def _linkable(members: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``members`` that have enough n-grams in common with others to link, with those counts."""
    ids = materialize(members.select(F.col("v").alias("doc_id")).distinct(), "open-ids")
    counted = materialize(members.join(_common_grams(ids, docs, words), "v"), "open-members")
    # The best partner a set can have holds all its common n-grams, and is as small as any here.
    smallest = counted.groupBy("signature").agg(F.min("size").alias("smallest"))
    union = F.col("size") + F.greatest(F.col("smallest") - F.col("common"), F.lit(0))
    return materialize(
        counted.join(smallest, "signature").where(100 * F.col("common") >= percent * union).drop("smallest"), "linkable-members"
    )


def _pairs_across(members: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of one signature and different components that may link.

    One of the two lies outside the signature's largest component, so only
    the members outside are compared with the others.  Whatever rules a pair
    out under one signature holds under all, so it needs to come up under one
    only: a pair is left out where the lowest signatures of both name an
    earlier one that they share.
    """
    named = members.join(components.withColumnRenamed("node", "v"), "v", "left").withColumn(
        "component", F.coalesce("component", "v")
    )
    largest = (
        named.groupBy("signature", "component")
        .agg(F.count(F.lit(1)).alias("members"))
        .groupBy("signature")
        .agg(F.max(F.struct("members", "component"))["component"].alias("largest"))
    )
    lowest = members.groupBy("v").agg(F.slice(F.sort_array(F.collect_set("signature")), 1, LOWEST).alias("lowest"))
    named = materialize(
        named.join(largest, "signature")
        .join(lowest, "v")
        .withColumn("outside", F.col("component") != F.col("largest"))
        .drop("largest"),
        "members-by-component",
    )
    outside = named.where("outside").select(
        "signature",
        *[F.col(name).alias(f"w_{name}") for name in ("component", "least", "size", "common", "lowest")],
        F.col("v").alias("w"),
    )
    in_common = F.least("common", "w_common")
    earliest = F.array_min(F.array_intersect("lowest", "w_lowest"))
    return (
        outside.join(named, "signature")
        .where("component <> w_component and (not outside or v < w)")
        .where(F.col("w_least") - F.coalesce("distance", F.lit(1.0)) <= (100 - percent) / 100 + 1e-9)
        .where(100 * in_common >= percent * (F.col("size") + F.col("w_size") - in_common))
        .where(F.coalesce(earliest, "signature") >= F.col("signature"))
        .select(F.least("v", "w").alias("u"), F.greatest("v", "w").alias("v"))
        .distinct()
    )


def group_similar(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents link when their sets of distinct ``words``-word n-grams have a
    Jaccard similarity of at least ``percent`` / 100; component_id is the
    smallest doc_id reachable over links.  Null and empty texts link with
    nothing.  Rows with a null id link with nothing and have a null
    component; rows sharing one id are told apart by their sets.  An empty
    table gives an empty result; other columns are ignored.
    """
    sets = materialize(find_sets(docs, words, percent), "shingle-sets")
    same = ["set_a", "set_b"]
    copies = (
        sets.where("n_shingles > 0")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    named = materialize(
        salted_join(sets.select("doc_id", "n_shingles", *same), copies, same).select(
            "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("first_id")
        ),
        "set-names",
    )
    firsts = named.where("doc_id = first_id").select("doc_id").distinct()
    different = sets.where("signatures is not null").join(firsts, "doc_id").dropDuplicates(["doc_id"])
    components = _linked_sets(materialize(different, "different-sets"), docs, words, percent)
    moved = components.where("node <> component").withColumnRenamed("node", "first_id")
    return salted_join(named, moved, ["first_id"]).select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")
    )


def _numbered(docs: DataFrame, row: str) -> DataFrame:
    """``docs`` with a unique number ``row`` that increases with doc_id, rows without one last."""
    placed = docs.withColumn(row, F.monotonically_increasing_id())
    # The old place spreads rows of one id over tasks.
    ordered = placed.orderBy(F.asc_nulls_last("doc_id"), row)
    return materialize(ordered.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")


def keep_one_per_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with only one row of every group of similar documents, one with the smallest doc_id.

    Rows that share a doc_id or have none are judged by their own text.
    Texts without words are in no group, so all of them stay.
    """
    unclear = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows")).where("doc_id is null or rows > 1")
    unique = unclear.isEmpty()
    key = "doc_id" if unique else free_name(docs, "_row")
    rows = docs if unique else _numbered(docs, key)
    groups = group_similar(rows.select(F.col(key).alias("doc_id"), "text"), words, percent)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(key))
    return rows.join(gone, key, "left_anti").select(*docs.columns)
