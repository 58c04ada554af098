"""Invariants of the star, edge cases of the clock functions, and plan checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tunestar.functions.columns import (
    am_pm, day_of_week, hour_12, iso_week, time_of_day, weekday_name,
)
from tunestar.plans import approx


EDGE = [
    (dt.datetime(2021, 1, 1, 0, 0, 0), 12, "AM", 0 + 5, "Friday", 53),
    (dt.datetime(2021, 1, 3, 11, 59, 59), 11, "AM", 0, "Sunday", 53),
    (dt.datetime(2021, 4, 5, 12, 0, 0), 12, "PM", 1, "Monday", 14),
    (dt.datetime(2024, 2, 29, 13, 5, 7), 1, "PM", 4, "Thursday", 9),
    (dt.datetime(2024, 12, 30, 23, 59, 59), 11, "PM", 1, "Monday", 1),
]


def test_clock_and_calendar_edges(spark):
    df = spark.createDataFrame([(e[0],) for e in EDGE] + [(None,)], "ts timestamp_ntz")
    ts = F.col("ts")
    got = df.select(hour_12(ts), am_pm(ts), day_of_week(ts), weekday_name(ts.cast("date")),
                    iso_week(ts.cast("date"))).collect()
    assert [tuple(r) for r in got[:-1]] == [e[1:] for e in EDGE]
    assert all(v is None for v in got[-1])


def test_clock_text_ignores_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 0),), (None,)],
                                   "ts timestamp_ntz")
        got = [r[0] for r in df.select(time_of_day(F.col("ts"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == ["02:30:00", None]


# Operators that a job over growing tables must never plan.
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython"]
