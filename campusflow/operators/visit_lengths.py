"""Usual and long visit lengths from small summaries that add up.

Each organisation and month gets one KLL quantile sketch of a few thousand
values at most, however many visits it has.  A year's figures come from
merging its twelve sketches, without looking at any visit again, and so would
those of a quarter or of several organisations.

With ``SKETCH_SIZE`` 800 an estimate's rank is off by less than 0.35% of the
visits in 99 of 100 cases, and merging does not add to that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.operators.visits import organization_visits

SKETCH_SIZE = 800


def monthly_visit_lengths(events: DataFrame) -> DataFrame:
    """(organization, year, month, visits, lengths): one summary per organisation and month of entry.

    ``lengths`` is a sketch of the visits' lengths in seconds.  Organisations
    as in :func:`campusflow.operators.visits.organization_visits`.
    """
    seconds = F.timestamp_diff("SECOND", F.col("entered"), F.col("left"))
    return (
        organization_visits(events)
        .groupBy("organization", F.year("entered").alias("year"), F.month("entered").alias("month"))
        .agg(F.count(F.lit(1)).alias("visits"), F.kll_sketch_agg_bigint(seconds, SKETCH_SIZE).alias("lengths"))
    )


def visit_length_percentiles(monthly: DataFrame) -> DataFrame:
    """(organization, year, month, visits, median_seconds, p90_seconds) from monthly summaries.

    Whole years have a null ``month``.  Numbers of visits are exact, lengths estimates.
    """
    yearly = monthly.groupBy("organization", "year").agg(
        F.lit(None).cast("int").alias("month"),
        F.sum("visits").alias("visits"),
        F.kll_merge_agg_bigint("lengths", SKETCH_SIZE).alias("lengths"),
    )
    return monthly.unionByName(yearly).select(
        "organization",
        "year",
        "month",
        "visits",
        F.kll_sketch_get_quantile_bigint("lengths", F.lit(0.5)).alias("median_seconds"),
        F.kll_sketch_get_quantile_bigint("lengths", F.lit(0.9)).alias("p90_seconds"),
    )
