"""Pack token sequences of fixed capacity with minimum bin slack.

Documents longer than the capacity are cut into full pieces and a rest.  The
rests are packed by length alone: a subset-sum search over a bitset picks the
lengths that fill a window closest to its capacity, and the same window is
repeated as long as its lengths last.  The search therefore sees one count
per length, however many documents there are, and every task then looks up
the places of its own pieces.

Rests that would sit in a window with noticeable padding are cut once more,
into powers of two, which always fill windows exactly.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.llm.tables import literal_table, materialize

CAPACITY = 2048
END_TOKEN = 1
MOST_SLACK = 16
NUMBERING_BUCKETS = 256
CACHED_WORDS = 1_000_000
PIECES = "doc_id long, doc_tokens long, start long, length int, ids_crc32 long, part_crcs array<long>"


def _lower(text: bytes) -> bytes:
    """ASCII letters in lower case; special tokens such as <|endoftext|> keep theirs."""
    return text if b"<|" in text else text.lower()


#: Letters and the marks after them are always encoded apart.
_LETTERS_THEN_MARKS = re.compile(rb"([a-z]+)([!-/:-@[-`{-~]+)")


class WordEncoder:
    """Token ids of a text, word by word.

    The vocabulary ignores case and white space and never joins across the
    latter, so a text's ids are those of its lower-cased words in order.
    Words seen before come from a table that is emptied when full.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker per core
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit integers."""
        split = [_lower(text.encode("utf-8", "replace")).split() for text in texts]
        new = set().union(*split).difference(self._known)
        if len(self._known) + len(new) > CACHED_WORDS:
            self._known.clear()
            new = set().union(*split)
        apart = {w: m.groups() for w in new if (m := _LETTERS_THEN_MARKS.fullmatch(w))}
        whole = list((new - apart.keys()).union(*apart.values()).difference(self._known))
        found = self._tokenizer.encode_batch_fast([w.decode() for w in whole], add_special_tokens=False)
        self._known.update((w, np.asarray(e.ids, "<u4").tobytes()) for w, e in zip(whole, found))
        self._known.update((w, self._known[a] + self._known[b]) for w, (a, b) in apart.items())
        return [b"".join(map(self._known.__getitem__, words)) for words in split]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def powers_of_two(length: int) -> list[int]:
    """``length`` as a falling sum of powers of two."""
    return [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]


def cut_tokens(ids: bytes, capacity: int) -> Iterator[tuple[int, int, int, list[int]]]:
    """(start, length, crc32, crc32 of each power-of-two part) per piece of a document."""
    for start in range(0, len(ids) // 4, capacity):
        piece = ids[4 * start : 4 * (start + capacity)]
        crcs, at = [], 0
        for part in powers_of_two(len(piece) // 4):
            crcs.append(zlib.crc32(piece[4 * at : 4 * (at + part)]))
            at += part
        yield start, len(piece) // 4, zlib.crc32(piece), crcs


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Every document's pieces of at most ``capacity`` ids, end token included."""
    end = np.asarray([END_TOKEN], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            rows = []
            for at in range(0, len(batch), 256):
                part = batch.iloc[at : at + 256]
                for doc_id, ids in zip(part["doc_id"], encoder.encode(list(part["text"]))):
                    ids += end
                    rows += [(doc_id, len(ids) // 4, *piece) for piece in cut_tokens(ids, capacity)]
            yield pd.DataFrame(rows, columns=["doc_id", "doc_tokens", "start", "length", "ids_crc32", "part_crcs"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        cut, PIECES
    )


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill a window that starts with the longest one.

    Bit n of ``sums`` says that some choice of pieces has n tokens.  The
    states before each piece are kept, so the best choice can be read back.
    """
    longest = max(counts)
    room = capacity - longest
    sums, history, mask = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length] - (length == longest), room // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            history.append((length, sums))
            sums = more
        if sums >> room & 1:
            break
    chosen, total = {longest: 1}, sums.bit_length() - 1
    for length, before in reversed(history):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + 1
            total -= length
    return chosen


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Windows as (pieces per length, repeats), using up all ``counts``."""
    left, plan = {n: c for n, c in counts.items() if c}, []
    while left:
        window = fullest_window(left, capacity)
        repeats = min(left[n] // c for n, c in window.items())
        plan.append((window, repeats))
        for n, c in window.items():
            left[n] -= c * repeats
            if not left[n]:
                del left[n]
    return plan


def _numbered(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, counting the pieces of each length from 0."""
    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(NUMBERING_BUCKETS)))
    starts = (
        bucketed.groupBy("length", "_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select(
            "length",
            "_bucket",
            (F.sum("_rows").over(Window.partitionBy("length").orderBy("_bucket")) - F.col("_rows")).alias("_first"),
        )
    )
    inside = Window.partitionBy("length", "_bucket").orderBy("doc_id", "start", "ids_crc32")
    return (
        bucketed.withColumn("_inside", F.row_number().over(inside) - 1)
        .join(starts, ["length", "_bucket"])
        .withColumn("rank", F.col("_first") + F.col("_inside"))
        .drop("_bucket", "_inside", "_first")
    )


def _place(pieces: DataFrame, plan: list[tuple[dict[int, int], int]], first_id: int) -> tuple[DataFrame, int]:
    """``pieces`` with sequence_id and offset as planned; ids start at ``first_id``."""
    used: dict[int, int] = {}
    slots = []
    for window, repeats in plan:
        offset = 0
        for length, each in window.items():
            begin = used.get(length, 0)
            used[length] = begin + each * repeats
            slots.append((length, begin, used[length], each, first_id, offset))
            offset += each * length
        first_id += repeats
    table = literal_table(
        pieces.sparkSession,
        slots,
        "slot_length int,begin bigint,upto bigint,each bigint,first_sequence bigint,first_offset bigint",
    )
    turn = F.col("rank") - F.col("begin")
    placed = _numbered(pieces).join(
        F.broadcast(table),  # a few rows per length, whatever the number of pieces
        (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("begin")) & (F.col("rank") < F.col("upto")),
    )
    return (
        placed.select(
            *pieces.columns,
            (F.col("first_sequence") + F.floor(turn / F.col("each"))).cast("long").alias("sequence_id"),
            (F.col("first_offset") + turn % F.col("each") * F.col("length")).cast("long").alias("offset"),
        ),
        first_id,
    )


def _counts(pieces: DataFrame) -> dict[int, int]:
    """Pieces per length: at most one entry per length up to the capacity."""
    return {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}


def _well_filled(window: dict[int, int], capacity: int) -> bool:
    total = sum(n * c for n, c in window.items())
    return capacity - total <= MOST_SLACK or total & (total - 1) == 0


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Place every token of ``docs`` in a sequence of at most ``capacity`` tokens.

    Returns one row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset.  A document's ids end with one end token, so null
    and empty texts give one piece of length 1.  Repeated rows are packed
    each on their own, an empty table gives an empty result, and columns
    other than doc_id and text are ignored.  ``capacity`` must be a power of
    two.  ``tokenizer`` defaults to word_bpe_49k.json in $TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = materialize(token_pieces(docs, tokenizer, capacity), "token-pieces")
    plan = plan_windows(_counts(pieces), capacity)
    good = [w for w in plan if _well_filled(w[0], capacity)]
    kept: dict[int, int] = {}
    for window, repeats in good:
        for length, each in window.items():
            kept[length] = kept.get(length, 0) + each * repeats
    limits = literal_table(pieces.sparkSession, list(kept.items()), "kept_length int,kept bigint")
    ranked = _numbered(pieces).join(
        F.broadcast(limits), F.col("length") == F.col("kept_length"), "left"
    )  # one row per length
    loose = ranked.where(F.col("rank") >= F.coalesce("kept", F.lit(0)))
    bits = F.sequence(F.lit(capacity.bit_length() - 1), F.lit(0), F.lit(-1))
    sizes = F.transform(
        F.filter(bits, lambda b: F.expr("length").bitwiseAND(F.call_function("shiftleft", F.lit(1), b)) != 0),
        lambda b: F.call_function("shiftleft", F.lit(1), b),
    )
    parts = loose.select("doc_id", "doc_tokens", "start", sizes.alias("sizes"), "part_crcs").select(
        "doc_id",
        "doc_tokens",
        F.col("start").alias("piece_start"),
        "sizes",
        F.posexplode(F.arrays_zip("sizes", "part_crcs")).alias("at", "part"),
    ).select(
        "doc_id",
        "doc_tokens",
        (
            F.col("piece_start")
            + F.aggregate(F.slice("sizes", F.lit(1), F.col("at")), F.lit(0).cast("long"), lambda a, x: a + x)
        ).alias("start"),
        F.col("part.sizes").alias("length"),
        F.col("part.part_crcs").alias("ids_crc32"),
    )
    columns = ("doc_id", "doc_tokens", "start", "length", "ids_crc32")
    whole, next_id = _place(pieces.select(*columns), good, 0)
    part_plan = []
    for window, repeats in plan_windows(_counts(parts), capacity):
        if _well_filled(window, capacity):
            part_plan.append((window, repeats))
        else:  # a power of two needs no padding on its own
            part_plan += [({length: 1}, each * repeats) for length, each in window.items()]
    cut, _ = _place(parts, part_plan, next_id)
    return whole.unionByName(cut).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
