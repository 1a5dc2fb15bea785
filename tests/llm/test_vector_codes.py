"""Vector codes against a plain search of every codebook entry."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from campusflow.llm.vector_codes import choose_pivots, compress_vectors, nearest_entries, squared_distances, with_label_errors

SCHEMA = "vec_id long, embedding array<float>, label int, code int, error string, vector int"


def plain_codes(rows: list[tuple], rounds: int = 4) -> tuple[dict[int, tuple], str]:
    """vec_id -> (code, error), and the codebooks' hash, with loops over all entries."""
    kept = sorted(
        (i, [math.floor(1024 * x) for x in v])
        for i, v, *_ in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    )
    width = len(kept[0][1]) // 4
    parts = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(4)] for i, v in kept}
    books = [[parts[i][p] for i, _ in kept[:256]] for p in range(4)]

    def nearest(part: tuple, book: list) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            members = {}
            for i in parts:
                members.setdefault(nearest(parts[i][p], book)[1], []).append(parts[i][p])
            for e, own in members.items():
                book[e] = tuple(sum(column) // len(own) for column in zip(*own))
    codes = {}
    for i in parts:
        found = [nearest(parts[i][p], books[p]) for p in range(4)]
        codes[i] = ("".join(f"{e:02x}" for _, e in found), sum(d for d, _ in found))
    flat = ",".join(str(x) for book in books for entry in book for x in entry)
    return codes, hashlib.sha256(flat.encode()).hexdigest()


@pytest.mark.parametrize("count", [400, 30])
def test_codes_match_a_plain_search(spark, count):
    rng = np.random.default_rng(count)
    # Coarse components make ties between entries; some vectors are equal.
    vectors = [(np.round(v, 1).astype(np.float32) / 4).tolist() for v in rng.standard_normal((count, 8))]
    vectors[7:12] = [vectors[3]] * 5
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1.0, None] * 4]
    rows = [(i * 3, v, None if i % 4 == 0 else i % 3, 1, "x", 2) for i, v in enumerate([*odd, *vectors])]
    random.Random(1).shuffle(rows)
    got = with_label_errors(compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))).collect()
    codes, books = plain_codes(rows)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == codes and len(got) == len(codes)
    assert {r["codebooks_sha256"] for r in got} == {books}
    label = {i: k for i, _, k, *_ in rows}
    for r in got:
        assert r["label_error"] == sum(e for i, (_, e) in codes.items() if label[i] == label[r["vec_id"]])


def test_bounds_spare_most_distances():
    rng = np.random.default_rng(0)
    centres = rng.integers(-900, 900, (256, 16))
    parts = np.concatenate([centres[rng.integers(0, 256, 3000)] + rng.integers(-40, 40, (3000, 16)), centres])
    pivots = choose_pivots(centres)
    index, distance, evaluated = nearest_entries(parts, squared_distances(parts, pivots), centres, pivots)
    every = squared_distances(parts, centres)
    assert (index == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert evaluated < 0.1 * every.size


def test_short_vectors_are_filled_up(spark):
    rows = [(1, [0.5, 0.25, 0.125], None), (2, [], 1), (None, [0.5, 0.25, 0.125, 0.0, 1.0], 1)]
    got = compress_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r["vec_id"]: r["error"] for r in got} == {1: 0, 2: 0, None: 0}


def test_no_vectors_give_no_codes(spark):
    empty = spark.createDataFrame([(1, None, 0)], "vec_id long, embedding array<float>, label int")
    assert with_label_errors(compress_vectors(empty)).isEmpty()
