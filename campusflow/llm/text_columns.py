"""Word, line and character statistics of a text as Spark column expressions.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    An array used inside a higher-order function would otherwise be computed
    again for every element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    return F.regexp_extract_all(whole(text), F.lit(WORD), F.lit(0))


def word_count(text: Column) -> Column:
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def count_chars(text: Column, char_class: str) -> Column:
    """How many characters of ``text`` are in a class such as ``!?`` or ``\\p{Lu}``."""
    return F.length(F.regexp_replace(whole(text), f"[^{char_class}]+", "")).cast("long")


def count_other_chars(text: Column, char_class: str) -> Column:
    """How many characters of ``text`` are outside a class."""
    return F.length(F.regexp_replace(whole(text), f"[{char_class}]+", "")).cast("long")


def word_chars(word_array: Column) -> Column:
    return F.length(F.array_join(word_array, "")).cast("long")


def _equal_neighbours(ordered: Column) -> Column:
    """How many elements of a sorted array equal the one before."""
    return F.when(F.size(ordered) < 2, F.lit(0)).otherwise(
        F.size(
            F.filter(
                F.sequence(F.lit(1), F.size(ordered) - 1),
                lambda i: F.get(ordered, i) == F.get(ordered, i - 1),
            )
        )
    )


def written_lines(text: Column) -> Column:
    """The newline-separated lines that hold a word."""
    return F.filter(F.split(whole(text), "\n"), lambda line: line.rlike(WORD))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    return let(F.sort_array(written_lines(text)), _equal_neighbours).cast("long")


def _window_hashes(w: Column) -> Column:
    """A hash of every five-word window, put together from words, pairs and fours."""

    def from_word(array: Column, position: int) -> Column:
        return F.slice(array, position, F.greatest(F.size(array) - (position - 1), F.lit(0)))

    def together(left: Column, right: Column) -> Column:
        return F.zip_with(left, right, lambda a, b: F.xxhash64(a, b))

    fives = let(
        together(w, from_word(w, 2)),
        lambda pairs: together(together(pairs, from_word(pairs, 3)), from_word(w, 5)),
    )
    return F.slice(fives, 1, F.greatest(F.size(w) - (WINDOW - 1), F.lit(0)))


def _repeated_starts(hashes: Column) -> Column:
    """Sorted positions whose hash occurs at another position too."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def same(p: Column, k: Column, other: Column) -> Column:
        return F.coalesce(F.get(p, k)["h"] == F.get(p, other)["h"], F.lit(False))

    return let(
        placed,
        lambda p: F.sort_array(
            F.transform(
                F.filter(
                    F.sequence(F.lit(0), F.size(p) - 1), lambda k: same(p, k, k + 1) | same(p, k, k - 1)
                ),
                lambda k: F.get(p, k)["i"],
            )
        ),
    )


def _covered_words(starts: Column) -> Column:
    """Words under windows at ``starts``; each adds only those up to the next start."""
    return F.aggregate(
        F.sequence(F.lit(0), F.size(starts) - 1),
        F.lit(0).cast("long"),
        lambda total, k: total
        + F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - F.get(starts, k), F.lit(WINDOW))),
    )


def repeated_window_words(word_array: Column) -> Column:
    """Words lying in a five-word window that the text holds more than once.

    ``word_array`` must be a column or lambda variable, not an expression.
    Windows are compared by 64-bit hashes within one text.  Most texts repeat
    nothing and stop after one hash-set pass; only the others are sorted.
    """
    windows = F.greatest(F.size(word_array) - (WINDOW - 1), F.lit(0))
    return F.when(
        F.size(F.array_distinct(_window_hashes(word_array))) == windows, F.lit(0).cast("long")
    ).otherwise(let(let(_window_hashes(word_array), _repeated_starts), _covered_words))
