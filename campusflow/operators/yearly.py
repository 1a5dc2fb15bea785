"""Yearly measures per person and the match that combines them into the report.

``yearly_hours`` sums the distinct signed hours of each badge and year;
``yearly_publications`` counts the distinct publication ids of each author
text and year.  ``combine_yearly`` matches the two on year and person.

The two logs write a person differently: the attendance badge is an integer,
the author is free text (``7``, ``007``, ``+7``, ``ext-04821``).  An author
matches a badge when the text reads as that integer under the strict integer
rule; texts that do not read as an integer never match.

Plan notes.  The match is a full outer join on (year, badge) between two
aggregates, so both sides are already one row per key and the join cannot
fan out.  Author texts that are not integers are split off before the join
and appended afterwards: they could only ever be unmatched, and sending them
through the join would give them a null key that hashes every one of them to
the same reducer.  The attendance side is already hash-partitioned on
(year, person_id) by its aggregation, and the join keys are exactly those
columns, so only the publication side is exchanged for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.lines import strict_int
from campusflow.operators.parsing import keep_rows

REPORT_COLUMNS = ("year", "person_id", "count_pub", "hours")


def yearly_hours(distinct_facts: DataFrame) -> DataFrame:
    """(year, person_id, hours): the sum of distinct signed hours per badge and year.

    This is the sum of the year's distinct exit hours minus the sum of its
    distinct entry hours, not time on site; it may be negative.
    """
    return distinct_facts.groupBy("year", "person_id").agg(
        F.sum("signed_hour").cast("long").alias("hours")
    )


def yearly_publications(distinct_facts: DataFrame) -> DataFrame:
    """(year, person_id, count_pub): distinct publication ids per author text and year."""
    return distinct_facts.groupBy("year", "person_id").agg(
        F.count(F.lit(1)).alias("count_pub")
    )


def _split_authors(publications: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split yearly publications into authors that read as integers and the rest.

    Both halves are cut from the finished aggregate with :func:`keep_rows`, so
    the split is not pushed below the aggregation; the two branches then share
    one aggregation exchange instead of each scanning the log again.
    """
    keyed = publications.withColumn("_badge", strict_int(F.col("person_id")))
    columns = keyed.columns
    numeric = keep_rows(keyed, F.col("_badge").isNotNull(), columns)
    textual = keep_rows(keyed, F.col("_badge").isNull(), columns).drop("_badge")
    return numeric, textual


def combine_yearly(hours: DataFrame, publications: DataFrame) -> DataFrame:
    """Full outer match of yearly hours and yearly publications on year and person.

    For a match, person_id is the badge's decimal text; for an unmatched
    author, its text as written.  Missing measures are 0.  A badge matched by
    several author texts (``7`` and ``007``) appears once per text, each row
    carrying the badge's hours.
    """
    numeric, textual = _split_authors(publications)
    h = hours.alias("h")
    p = numeric.alias("p")
    joined = h.join(
        p,
        (F.col("h.year") == F.col("p.year")) & (F.col("h.person_id") == F.col("p._badge")),
        "full_outer",
    ).select(
        F.coalesce(F.col("h.year"), F.col("p.year")).alias("year"),
        F.when(F.col("h.person_id").isNotNull(), F.col("h.person_id").cast("string"))
        .otherwise(F.col("p.person_id"))
        .alias("person_id"),
        F.coalesce(F.col("p.count_pub"), F.lit(0).cast("long")).alias("count_pub"),
        F.coalesce(F.col("h.hours"), F.lit(0).cast("long")).alias("hours"),
    )
    unmatched_text = textual.select(
        "year", "person_id", "count_pub", F.lit(0).cast("long").alias("hours")
    )
    return joined.unionByName(unmatched_text)


def mixed_id_join(hours: DataFrame, publications: DataFrame) -> DataFrame:
    """(year, author_text, matched_person_id) for every yearly publications row.

    ``matched_person_id`` is the badge with attendance in the same year that
    the author text reads as, or null when the text is not a strict integer
    or that badge has no attendance that year.
    """
    numeric, textual = _split_authors(publications)
    badges = hours.select(
        F.col("year").alias("h_year"), F.col("person_id").alias("matched_person_id")
    )
    matched = numeric.join(
        badges,
        (F.col("year") == F.col("h_year")) & (F.col("_badge") == F.col("matched_person_id")),
        "left_outer",
    ).select("year", F.col("person_id").alias("author_text"), "matched_person_id")
    unmatched = textual.select(
        "year",
        F.col("person_id").alias("author_text"),
        F.lit(None).cast("int").alias("matched_person_id"),
    )
    return matched.unionByName(unmatched)
