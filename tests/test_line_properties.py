"""Line reading against a plain-Python statement of the same rules, on random text.

The random lines are made up by the test generator.
"""

from __future__ import annotations

import calendar
import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from campusflow.functions.lines import normalize_line, parse_local_time, split_fields, strict_int

TIME_SHAPE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})")


def model_normalize(text: str) -> str:
    text = text.rstrip("\n").replace("\n", ", ")
    cuts = [i for i in (text.find("["), text.find("]")) if i >= 0]
    return text[: min(cuts)] if cuts else text


def model_fields(text: str) -> list[str]:
    if "|" not in text:
        return [text]
    parts = text.split("|")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def model_time(text):
    match = TIME_SHAPE.fullmatch(text or "")
    if not match:
        return None
    y, mo, d, h, mi, s = (int(g) for g in match.groups())
    if not (y >= 1 and 1 <= mo <= 12 and 1 <= d <= 31):
        return None
    if not ((h <= 23 and mi <= 59 and s <= 59) or (h == 24 and mi == 0 and s == 0)):
        return None
    day = min(d, calendar.monthrange(y, mo)[1])
    start = dt.datetime(y, mo, day)
    if y == 9999 and mo == 12 and day == 31 and h == 24:
        return "overflow"
    return start + dt.timedelta(hours=h, minutes=mi, seconds=s)


def model_int(text):
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value <= 2**31 - 1 else None


line_text = st.text(alphabet=list("ab7|\n\r[] -:0"), max_size=14)
time_text = st.builds(
    lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
    st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32),
    st.integers(0, 25), st.integers(0, 60), st.integers(0, 60),
) | st.text(alphabet=list("0123456789-: T"), max_size=20)
int_text = st.from_regex(r"[+-]?[0-9]{1,12}", fullmatch=True) | st.text(alphabet=list("+-07 .٣"), max_size=6)


@settings(max_examples=15, deadline=None)
@given(st.lists(line_text, min_size=1, max_size=150))
def test_normalize_and_fields_match_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    n = normalize_line(F.col("line"))
    rows = df.select("line", n.alias("n"), split_fields(n).alias("f")).collect()
    for row in rows:
        assert row["n"] == model_normalize(row["line"])
        assert row["f"] == model_fields(model_normalize(row["line"]))


@settings(max_examples=15, deadline=None)
@given(st.lists(time_text, min_size=1, max_size=150))
def test_time_parse_matches_model(spark, texts):
    texts = [t for t in texts if model_time(t) != "overflow"]
    if not texts:
        return
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_local_time(F.col("t")).alias("ts")).collect()
    for row in rows:
        assert row["ts"] == model_time(row["t"]), row["t"]


@settings(max_examples=15, deadline=None)
@given(st.lists(int_text, min_size=1, max_size=150))
def test_strict_int_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", strict_int(F.col("t")).alias("v")).collect()
    for row in rows:
        assert row["v"] == model_int(row["t"]), row["t"]
