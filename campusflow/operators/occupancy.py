"""How many visits are on site at once, and badges that are at two places at once.

Both jobs start from :func:`campusflow.operators.visits.organization_visits`.

Scale.  A visit is shuffled once, to the organisation and day of its entry and
exit.  The sweep there runs on one row per second in which the number of visits
changes: at most 86,400 rows a window.  What earlier days leave on site is a
running sum over one row per organisation and day.  Overlapping visits meet by
badge and day, so even a badge that many people share is spread over the
calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campusflow.operators.visits import dealt, organization_visits


def peak_occupancy(events: DataFrame) -> DataFrame:
    """(organization, day, peak, peak_at): most visits on site at one moment of each day.

    A visit is on site from its entry up to, but not at, its exit.  ``peak_at``
    is the first moment with that number, midnight if the day begins with it.
    Days on which no visit of some length begins have no row.
    """
    visits = organization_visits(events).where("entered < left")
    # One row for each day on which the visit changes the number on site.
    days = F.explode(F.array_distinct(F.array(F.to_date("entered"), F.to_date("left"))))
    by_day = dealt(visits.select("organization", "entered", "left", days.alias("day")), "organization", "day")
    changes = F.array(
        F.struct(F.col("entered").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
        F.struct(F.col("left").alias("at"), F.lit(-1).alias("change"), F.lit(0).alias("begun")),
        # The day's first moment counts too, whether or not anybody moves then.
        F.struct(F.col("day").cast("timestamp_ntz").alias("at"), F.lit(0).alias("change"), F.lit(0).alias("begun")),
    )
    per_second = (
        by_day.select("organization", "day", F.inline(changes))
        .where(F.to_date("at") == F.col("day"))
        .groupBy("organization", "day", "at")
        .agg(F.sum("change").alias("change"), F.sum("begun").alias("begun"))
    )
    so_far = Window.partitionBy("organization", "day").orderBy("at")
    swept = per_second.withColumn("on_site", F.sum("change").over(so_far))

    # The order of the struct prefers more visits, then the earlier moment.
    before_year_9999 = F.timestamp_diff("SECOND", F.col("at"), F.lit("9999-12-31").cast("timestamp_ntz"))
    per_day = swept.groupBy("organization", "day").agg(
        F.max(F.struct("on_site", before_year_9999.alias("_early"), "at")).alias("top"),
        F.sum("change").alias("change"),
        F.sum("begun").alias("begun"),
    )
    earlier_days = Window.partitionBy("organization").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    stayed = F.coalesce(F.sum("change").over(earlier_days), F.lit(0))
    return (
        per_day.withColumn("stayed", stayed)
        .where("begun > 0")
        .select("organization", "day", (F.col("stayed") + F.col("top.on_site")).alias("peak"), F.col("top.at").alias("peak_at"))
    )


def badge_conflicts(events: DataFrame) -> DataFrame:
    """Pairs of overlapping visits of one badge at two organisations.

    Columns: person_id, organization_a, entry_a, exit_a, organization_b,
    entry_b, exit_b, overlap_seconds; the organisation that comes first by
    code point is ``a``.  Entries and exits are paired per badge and
    organisation; visits of no length and events without an organisation are
    left out.
    """
    visits = organization_visits(events, apart=True).where("entered < left")
    # Two visits that overlap are both on site when the later one begins, so
    # they meet on that day.
    last_day = F.to_date(F.col("left") - F.expr("interval 1 second"))
    stays = visits.select("*", F.explode(F.sequence(F.to_date("entered"), last_day)).alias("day"))
    begins, ends = F.greatest("a.entered", "b.entered"), F.least("a.left", "b.left")
    pairs = stays.alias("a").join(
        stays.alias("b"),
        (F.col("a.person_id") == F.col("b.person_id"))
        & (F.col("a.day") == F.col("b.day"))
        & (F.col("a.organization") < F.col("b.organization"))
        & (begins < ends)
        & (F.to_date(begins) == F.col("a.day")),
    )
    return pairs.select(
        "a.person_id",
        *[F.col(f"{side}.{field}").alias(f"{name}_{side}") for side in "ab" for field, name in (("organization", "organization"), ("entered", "entry"), ("left", "exit"))],
        F.timestamp_diff("SECOND", begins, ends).alias("overlap_seconds"),
    )
