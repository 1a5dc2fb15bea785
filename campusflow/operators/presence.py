"""Time on site and publications of an organisation's members, side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.functions.lines import strict_int
from campusflow.operators.visits import normalized_name

MEMBER_KINDS = ("staff", "student")


def presence_and_publications(roster: DataFrame, visit_hours: DataFrame, publication_facts: DataFrame) -> DataFrame:
    """(year, organization, people, hours, publications, correlation) of staff and students.

    ``visit_hours`` is the result of :func:`campusflow.operators.visits.paired_visit_hours`.
    Someone listed under several organisations belongs to each, once; names
    that differ in case or padding are one, and listings without a name are
    left out.  People count in the years in which they have a visit, an
    unpaired event or a publication; a figure they lack is 0.  ``correlation``
    is Pearson's, null for fewer than two people or if either figure is the
    same for all.
    """
    members = (
        roster.where(F.col("badge_kind").isin(*MEMBER_KINDS))
        .select("person_id", normalized_name(F.col("organization")).alias("organization"))
        .where("organization <> '' and person_id is not null")
        .distinct()
    )
    published = (
        publication_facts.select("year", strict_int(F.col("person_id")).alias("person_id"), "publication_id")
        .where("person_id is not null")
        .distinct()
        .groupBy("year", "person_id")
        .agg(F.count(F.lit(1)).alias("publications"))
    )
    # Whole seconds add up alike in any order.
    on_site = visit_hours.select("year", "person_id", F.round(F.col("hours") * 3600).cast("long").alias("seconds"))
    figures = on_site.join(published, ["year", "person_id"], "full_outer").select(
        "year",
        "person_id",
        F.coalesce("seconds", F.lit(0)).alias("seconds"),
        F.coalesce("publications", F.lit(0)).alias("publications"),
    )
    # Spark's corr fails on a figure that is the same for all.
    deviations = F.stddev_pop("seconds") * F.stddev_pop("publications")
    correlation = F.try_divide(F.covar_pop("seconds", "publications"), deviations)
    varied = (F.min("seconds") < F.max("seconds")) & (F.min("publications") < F.max("publications"))
    return (
        figures.join(members, "person_id")
        .groupBy("year", "organization")
        .agg(
            F.count(F.lit(1)).alias("people"),
            (F.sum("seconds") / F.lit(3600.0)).alias("hours"),
            F.sum("publications").alias("publications"),
            F.when(varied, correlation).alias("correlation"),
        )
    )
