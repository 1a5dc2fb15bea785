"""Quality rules run as a short-circuit cascade.

Each rule rejects texts by one cheap statistic.  A sample tells how long each
rule takes and which rows it rejects; rules then run in order of rows
rejected per second, counting only rows that no earlier rule rejects.  Later
rules are never evaluated for a rejected row.  The order changes the cost,
never the verdict: a text is kept when no rule rejects it.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm import text_columns as tc
from campusflow.llm.pii import BASE_KINDS, LONG_STRING, Kind, replace_kind

SAMPLE_ROWS = 500
SAMPLE_SEED = 7
REPEATS = 4  # readings of the sample in one timed job
TIMINGS = 3  # timed jobs per rule
LEAST_SECONDS = 0.001
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
SYMBOLS = "#*$%&|<>"
SPACE = r"\x20\x09-\x0D"
LETTERS_AND_SPACE = rf"\p{{L}}\p{{M}}{SPACE}"
LONG_CODE = Kind("code", LONG_STRING, lambda t: t.rlike(LONG_STRING), lambda before, value: value.rlike("[0-9]"))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Column], Column]  # from a struct (text, words, n_words, word_chars) to a boolean


def _more_than(percent: int, part: Column, whole: Column) -> Column:
    return 100 * part > percent * whole


def _few_letters(d: Column) -> Column:
    """Whether letters are the smaller part of a text.

    Personal data and long codes count as one character each: a short
    sentence around a card number or token is prose all the same.
    """

    def lacks_letters(text: Column, chars: Column) -> Column:
        return _more_than(50, tc.count_other_chars(text, LETTERS_AND_SPACE), chars)

    def shorten(text: Column, kind: Kind) -> Column:
        return tc.let(text, lambda t: replace_kind(t, kind, "#"))

    short = reduce(shorten, (*BASE_KINDS, LONG_CODE), d["text"])
    # Few texts lack letters at first sight, so only those are searched for such data.
    return F.when(
        lacks_letters(d["text"], d["word_chars"]),
        tc.let(short, lambda t: lacks_letters(t, tc.count_other_chars(t, SPACE))),
    ).otherwise(F.lit(False))


RULES = (
    Rule("few_words", lambda d: d["n_words"] < LEAST_WORDS),
    Rule("symbols", lambda d: _more_than(10, tc.count_chars(d["text"], SYMBOLS), d["n_words"])),
    Rule("exclamations", lambda d: _more_than(30, tc.count_chars(d["text"], "!?"), d["n_words"])),
    Rule("shouting", lambda d: _more_than(50, tc.count_chars(d["text"], r"\p{Lu}"), d["word_chars"])),
    Rule("few_letters", _few_letters),
    Rule("long_words", lambda d: d["word_chars"] > 15 * d["n_words"]),
    Rule(
        "duplicate_lines",
        lambda d: _more_than(50, tc.duplicate_lines(d["text"]), F.size(tc.written_lines(d["text"]))),
    ),
    Rule(
        "repeated_words",
        lambda d: tc.let(
            d["words"], lambda w: _more_than(MOST_REPEATED_PERCENT, tc.repeated_window_words(w), d["n_words"])
        ),
    ),
)


def _described(text: Column) -> Column:
    """The struct that rules read."""
    return tc.let(
        tc.words(text),
        lambda w: F.struct(
            tc.whole(text).alias("text"),
            w.alias("words"),
            F.size(w).cast("long").alias("n_words"),
            tc.word_chars(w).alias("word_chars"),
        ),
    )


def cascade_order(
    texts: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS
) -> tuple[Rule, ...]:
    """``rules`` by rejections per second on a sample of about ``sample_rows`` texts from all over the table.

    A rule's cost is the time it adds to a job that reads the sample several times over.
    """
    share = min(1.0, sample_rows / max(1, texts.count()))
    sample = texts.select("text").sample(share, seed=SAMPLE_SEED).select(_described(F.col("text")).alias("d")).cache()
    try:
        verdicts = [rule.rejects(F.col("d")).cast("int").alias(rule.name) for rule in rules]
        patterns = sample.select(*verdicts).groupBy(*[r.name for r in rules]).count().collect()
        again = sample.withColumn("time", F.explode(F.sequence(F.lit(1), F.lit(REPEATS))))

        def seconds(verdict: Column) -> float:
            began = time.perf_counter()
            again.agg(F.sum(verdict.cast("int"))).collect()
            return time.perf_counter() - began

        def usual_seconds(verdict: Column) -> float:
            return median(seconds(verdict) for _ in range(TIMINGS))

        idle = usual_seconds(F.col("d.n_words") < 0)
        cost = {rule.name: max(LEAST_SECONDS, usual_seconds(rule.rejects(F.col("d"))) - idle) for rule in rules}
    finally:
        sample.unpersist()
    ordered, left = [], list(rules)
    while left:

        def yield_of(rule: Rule) -> float:
            return sum(p["count"] for p in patterns if p[rule.name]) / cost[rule.name]

        # Among rules that reject nothing more, the cheapest comes first.
        best = max(left, key=lambda rule: (yield_of(rule), -cost[rule.name]))
        ordered.append(best)
        left.remove(best)
        patterns = [p for p in patterns if not p[best.name]]
    return tuple(ordered)


def first_rejection(described: Column, rules: tuple[Rule, ...]) -> Column:
    """Name of the first rule that rejects the text, null if none does."""
    first, *others = rules
    return reduce(
        lambda chain, rule: chain.when(rule.rejects(described), rule.name),
        others,
        F.when(first.rejects(described), first.name),
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, with all their columns.

    Null and empty texts have too few words and go.  Repeated rows share one
    verdict; an empty table stays empty.
    """
    order = cascade_order(docs, rules)
    return docs.where(tc.let(_described(docs["text"]), lambda d: first_rejection(d, order)).isNull())


def rule_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document the statistics behind the verdict, and the verdict.

    Columns: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed (too few words or too many repeated ones),
    kept and rejected_by, the first rule that rejects the text: those two, then
    the others in the order of ``rules``.  Null texts count as empty, so they fail.  Columns
    other than doc_id and text are ignored.
    """
    based = ("few_words", "repeated_words")
    order = tuple(r for r in cascade_order(docs, rules) if r.name not in based)
    text, w = F.col("text"), F.col("words")
    counted = docs.select("doc_id", tc.whole(text).alias("text"), tc.words(text).alias("words")).select(
        "doc_id",
        "text",
        F.size(w).cast("long").alias("n_words"),
        tc.word_chars(w).alias("word_chars"),
        tc.repeated_window_words(w).alias("n_repeat_words"),
    )
    n_words, repeated = F.col("n_words"), F.col("n_repeat_words")
    few = n_words < LEAST_WORDS
    repetitive = _more_than(MOST_REPEATED_PERCENT, repeated, n_words)
    # The cascade decides; its order follows timings, so the reason is looked up in the order of the rules.
    others = tuple(r for r in rules if r.name not in based)
    verdict = tc.let(
        F.struct("text", "n_words", "word_chars"),
        lambda d: F.when(first_rejection(d, order).isNotNull(), first_rejection(d, others)),
    )
    return counted.select(
        "doc_id",
        "n_words",
        "word_chars",
        tc.count_chars(text, SYMBOLS).alias("n_symbols"),
        tc.duplicate_lines(text).alias("n_dup_lines"),
        "n_repeat_words",
        (few | repetitive).alias("base_failed"),
        F.when(few, "few_words").when(repetitive, "repeated_words").otherwise(verdict).alias("rejected_by"),
    ).select("*", F.col("rejected_by").isNull().alias("kept"))
