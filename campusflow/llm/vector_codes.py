"""Compress vectors to a few codebook indexes, with exact integer arithmetic.

Vectors become integers and are cut into equal parts.  Each part position has
a codebook, which starts from stored vectors and moves to the mean of the
parts assigned to each entry, round by round.

The nearest entry is found with fixed pivots, as in the LAESA search: the
distance of every part to a few pivots is computed once and stored with it.  A
round only needs the distances between the pivots and the entries.  By the
triangle inequality, the largest difference of the two is a lower bound of the
distance between part and entry.  Entries are tried in the order of that
bound, and those whose bound exceeds the best distance so far are never
evaluated.

Every task sums up its parts by entry, so the driver only gets the codebooks'
sums, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.llm.tables import materialize, salted_join

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
PIVOTS = 8
FIRST_TRIES = 8  # entries with the lowest bounds, tried before the others are ruled out
ROWS = 2048  # vectors handled at once
LARGEST = 2**24  # of a component's size, so that squared distances stay exact
_MARGIN = 1e-6  # bounds and distances are square roots, each off by less
_NEVER = np.iinfo(np.int64).max


def squared_distances(parts: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Of each row of ``parts`` to each of ``others``."""
    return np.stack([((parts - other) ** 2).sum(axis=1) for other in others], axis=1)


def choose_pivots(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries far apart: each next one is farthest from those chosen before."""
    chosen, away = [entries[0]], squared_distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(entries[int(np.argmax(away))])
        away = np.minimum(away, squared_distances(entries, chosen[-1][None])[:, 0])
    return np.array(chosen)


def nearest_entries(
    parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Each part's nearest entry, ties to the lower index, its squared distance, and how many distances it took."""
    known, across = np.sqrt(to_pivots), np.sqrt(squared_distances(entries, pivots))
    bound = np.zeros((len(parts), len(entries)))
    for p in range(len(pivots)):
        np.maximum(bound, np.abs(known[:, p : p + 1] - across[:, p]), out=bound)
    found = np.full(bound.shape, _NEVER)

    def evaluate(row: np.ndarray, entry: np.ndarray) -> None:
        found[row, entry] = ((parts[row] - entries[entry]) ** 2).sum(axis=1)

    tries = min(FIRST_TRIES, len(entries))
    first = np.argpartition(bound, tries - 1, axis=1)[:, :tries]
    evaluate(np.repeat(np.arange(len(parts)), tries), first.ravel())
    best = np.sqrt(found.min(axis=1))
    left = (bound <= best[:, None] + _MARGIN) & (found == _NEVER)
    evaluate(*np.nonzero(left))
    nearest = found.argmin(axis=1)
    return nearest, found[np.arange(len(parts)), nearest], len(parts) * tries + int(left.sum())


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)


class Codebooks:
    """The entries of each part position, and the pivots that stay the same."""

    def __init__(self, entries: np.ndarray):
        """``entries`` has one row of whole vectors for each entry."""
        self.entries = np.stack(np.split(entries, PARTS, axis=1))
        self.pivots = [choose_pivots(e) for e in self.entries]

    def pivot_distances(self, vectors: np.ndarray) -> np.ndarray:
        parts = np.split(vectors, PARTS, axis=1)
        return np.concatenate([squared_distances(p, v) for p, v in zip(parts, self.pivots)], axis=1)

    def assign(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, slice]]:
        """(vectors, indexes, squared distances, rows) for blocks of a batch; one column per part."""
        for begin in range(0, batch.num_rows, ROWS):
            block = batch.slice(begin, ROWS)
            vectors, known = (_matrix(block.column(c), block.num_rows) for c in ("vector", "to_pivots"))
            each = [
                nearest_entries(*part)[:2]
                for part in zip(np.split(vectors, PARTS, axis=1), np.split(known, PARTS, axis=1), self.entries, self.pivots)
            ]
            index, distance = (np.stack(columns, axis=1) for columns in zip(*each))
            yield vectors, index, distance, slice(begin, begin + ROWS)

    def move(self, sums: list) -> None:
        """Replace every used entry by the mean of its parts, rounded down."""
        for part, entry, count, total in sums:
            self.entries[part, entry] = np.array(total) // count

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) as integers, all of one length that :data:`PARTS` divides."""
    value = F.col("embedding")
    finite = F.forall(value, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = vectors.where(value.isNotNull() & finite).select(
        F.col("vec_id").cast("long"), "label", F.transform(value, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")
    )
    longest = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    length = max(1, -(-longest // PARTS)) * PARTS
    return kept.withColumn(
        "vector",
        F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(length) - F.size("vector"))),
    )


def _sums(whole: DataFrame, books: Codebooks) -> list:
    """(part, entry, count, componentwise sum) of the parts assigned to each used entry."""
    parts, entries, width = books.entries.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((parts, entries, width), np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for vectors, index, _, _ in books.assign(batch):
                for p, part in enumerate(np.split(vectors, parts, axis=1)):
                    np.add.at(total[p], index[:, p], part)
                    count[p] += np.bincount(index[:, p], minlength=entries)
        p, e = np.nonzero(count)
        yield pa.RecordBatch.from_pydict(
            {
                "part": np.repeat(p, width),
                "entry": np.repeat(e, width),
                "place": np.tile(np.arange(width), len(p)),
                "parts": np.repeat(count[p, e], width),
                "total": total[p, e].ravel(),
            }
        )

    summed = (
        whole.select("vector", "to_pivots")
        .mapInArrow(add_up, "part long, entry long, place long, parts long, total long")
        .groupBy("part", "entry", "place")
        .agg(F.sum("parts").alias("parts"), F.sum("total").alias("total"))
    )
    per_entry = summed.groupBy("part", "entry").agg(
        F.max("parts"), F.sort_array(F.collect_list(F.struct("place", "total")))["total"]
    )
    return [tuple(r) for r in per_entry.collect()]


def compress_vectors(vectors: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(vec_id, label, code, error, codebooks_sha256) for every vector with finite components.

    ``vectors`` has vec_id, embedding and label.  Rows without a vector, or
    with a null, NaN or infinite component, are left out.  A component x
    becomes floor(1024 * x).  Shorter vectors count as filled up with zeros.
    ``code`` has two hexadecimal digits per part, ``error`` is the squared
    distance between the vector and its code.  Codebooks start with the
    smallest vec_ids, null last and equal ids by vector; with fewer vectors
    than entries they are smaller.  Repeated rows count as often as they
    stand there; an empty table gives an empty result; other columns are
    ignored.  A component of 16,384 or more in size fails the job.
    """
    plain = _whole_vectors(vectors)
    in_range = F.array_max(F.transform("vector", lambda x: F.abs(x))) < LARGEST
    plain = plain.where(F.when(in_range, True).otherwise(F.raise_error(F.lit("a vector component is too large"))))
    first = plain.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(ENTRIES).collect()
    if not first:
        return plain.selectExpr("vec_id", "label", "'' as code", "0L as error", "'' as codebooks_sha256")
    books = Codebooks(np.array([r["vector"] for r in first], np.int64))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = books.pivot_distances(_matrix(batch.column("vector"), batch.num_rows))
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * known.shape[1]
            yield batch.append_column("to_pivots", pa.ListArray.from_arrays(offsets, known.ravel()))

    names = f"vec_id long, label {plain.schema['label'].dataType.simpleString()}"
    measured = plain.mapInArrow(measure, f"{names}, vector array<long>, to_pivots array<long>")
    whole = materialize(measured, "vectors-with-pivot-distances")
    for _ in range(rounds):
        books.move(_sums(whole, books))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, index, distance, rows in books.assign(batch):
                block = batch.slice(rows.start, ROWS)
                yield pa.RecordBatch.from_pydict(
                    {
                        "vec_id": block.column("vec_id"),
                        "label": block.column("label"),
                        "code": [row.tobytes().hex() for row in index.astype(np.uint8)],
                        "error": distance.sum(axis=1),
                    }
                )

    coded = whole.mapInArrow(encode, f"{names}, code string, error long")
    return coded.withColumn("codebooks_sha256", F.lit(books.sha256()))


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error of all vectors of one label; null is a label too."""
    keys = ["_labelled", "_label"]
    marked = codes.withColumn("_labelled", F.col("label").isNotNull()).withColumn(
        "_label", F.coalesce(F.col("label").cast("string"), F.lit(""))
    )
    return salted_join(marked, marked.groupBy(*keys).agg(F.sum("error").alias("label_error")), keys).drop(*keys)
