"""Text quality scores from a sparse ensemble of readable rules.

Shallow trees are grown on a bounded labelled sample.  Every path from a root
to an inner node or leaf is a rule: a conjunction of comparisons of text
statistics.  A logistic model with an L1 penalty then keeps the few rules
that matter and weighs them.  The model is a list of (rule, weight) and is
compiled into one Spark column expression, so scoring needs no model server
and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm import text_columns as tc

SAMPLE_ROWS = 10_000
TREES = 12
DEPTH = 3
PENALTY = 0.001
STATISTICS = (
    "words",
    "letters_per_word",
    "symbols_per_word",
    "exclamations_per_word",
    "digits_per_word",
    "capitals_per_letter",
    "different_words",
    "words_per_line",
)

# (statistic, is it above the threshold, threshold)
Condition = tuple[str, bool, float]


@dataclass(frozen=True)
class RuleModel:
    rules: tuple[tuple[tuple[Condition, ...], float], ...]  # conditions and weight
    intercept: float

    def score(self) -> Column:
        """Probability of good quality from the statistic columns."""
        total = F.lit(self.intercept)
        for conditions, weight in self.rules:
            total = total + F.when(_holds(conditions), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def _holds(conditions: Sequence[Condition]) -> Column:
    return reduce(and_, [F.col(s) > t if above else F.col(s) <= t for s, above, t in conditions])


def with_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and one column per statistic of the text."""
    text, w = F.col("_text"), F.col("_words")
    n = F.greatest(F.size(w), F.lit(1))
    chars = F.greatest(tc.word_chars(w), F.lit(1))
    return docs.select(*keep, tc.whole(F.col("text")).alias("_text"), tc.words(F.col("text")).alias("_words")).select(
        *keep,
        F.size(w).cast("double").alias("words"),
        (chars / n).alias("letters_per_word"),
        (tc.count_chars(text, "#*$%&|<>") / n).alias("symbols_per_word"),
        (tc.count_chars(text, "!?") / n).alias("exclamations_per_word"),
        (tc.count_chars(text, "0-9") / n).alias("digits_per_word"),
        (tc.count_chars(text, r"\p{Lu}") / chars).alias("capitals_per_letter"),
        # Hashes, because sets of strings have no fast path.
        (F.size(F.array_distinct(F.transform(w, lambda x: F.xxhash64(x)))) / n).alias("different_words"),
        (n / F.greatest(F.size(F.split(text, "\n")), F.lit(1))).alias("words_per_line"),
    )


def tree_rules(node, path: tuple[Condition, ...] = ()) -> set[tuple[Condition, ...]]:
    """The conditions on the way to every node below ``node``."""
    found = {path} if path else set()
    if node.subtreeDepth() > 0:
        split = node.split()
        statistic, threshold = STATISTICS[split.featureIndex()], split.threshold()
        found |= tree_rules(node.leftChild(), (*path, (statistic, False, threshold)))
        found |= tree_rules(node.rightChild(), (*path, (statistic, True, threshold)))
    return found


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = 0) -> RuleModel:
    """Fit on at most ``sample_rows`` rows of ``labels`` (doc_id, label 0 or 1).

    The sample is the rows with the smallest hashes, so it is the same on
    every run.  Null labels are left out.  Without both labels the score is
    the share of label 1, or a half without any.
    """
    chosen = (
        labels.where(F.col("label").isin(0, 1))
        .select(F.col("doc_id").alias("_id"), F.col("label").cast("double").alias("label"))
        .orderBy(F.xxhash64("_id", F.lit(seed)), "_id", "label")
        .limit(sample_rows)
    )
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    sample = (
        VectorAssembler(inputCols=list(STATISTICS), outputCol="statistics")
        .transform(with_statistics(joined, "label"))
        .select("label", *STATISTICS, "statistics")
        .cache()
    )
    try:
        counts = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
        if len(counts) < 2:
            share = next(iter(counts), 0.5)
            return RuleModel((), {0.0: -10.0, 1.0: 10.0}.get(share, 0.0))
        forest = RandomForestClassifier(
            featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=seed
        ).fit(sample)
        rules = sorted(set().union(*(tree_rules(tree._call_java("rootNode")) for tree in forest.trees)))
        fired = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="fired").transform(
            sample.select("label", *[_holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
        )
        lasso = LogisticRegression(
            featuresCol="fired", elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60
        ).fit(fired)
    finally:
        sample.unpersist()
    weighted = tuple((rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray()) if w)
    return RuleModel(weighted, float(lasso.intercept))


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """(doc_id, score) with a score from 0 to 1 for every row.

    Null and empty texts are scored as texts without words; repeated rows get
    equal scores; an empty table gives an empty result; columns other than
    doc_id and text are ignored.
    """
    return with_statistics(docs, "doc_id").select("doc_id", model.score().alias("score"))
