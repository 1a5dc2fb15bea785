"""Approximate distinct counts per year for dashboards over very large logs.

Both use Theta sketches (``theta_sketch_agg``): each task builds a small
sketch per year, sketches merge in the shuffle, and the estimate is read
from the merged sketch.  Nothing proportional to the number of distinct
values is shuffled.  With 2^14 nominal entries a sketch is exact while a
year holds fewer distinct values than that, and beyond it the relative
standard error is about 0.8%.

Sketches skip empty strings, so texts are counted with a fixed first letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

LG_NOMINAL_ENTRIES = 14


def _distinct_per_year(facts: DataFrame, column: str, alias: str) -> DataFrame:
    is_text = isinstance(facts.schema[column].dataType, StringType)
    value = F.concat(F.lit("="), F.col(column)) if is_text else F.col(column)
    return facts.where(F.col(column).isNotNull()).groupBy("year").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(value, LG_NOMINAL_ENTRIES)).alias(alias)
    )


def approx_active_people(attendance_facts: DataFrame) -> DataFrame:
    """(year, people): estimated distinct badges per year."""
    return _distinct_per_year(attendance_facts, "person_id", "people")


def approx_distinct_publications(publication_facts: DataFrame) -> DataFrame:
    """(year, publications): estimated distinct publication id texts per year."""
    return _distinct_per_year(publication_facts, "publication_id", "publications")
