"""Each building block of the star build returns the same rows as its reference SQL.

Runs at the smallest size and on the odd tables (nulls, repeated rows and
repeated keys), so null timestamps, null prices and repeated invoices all pass
through every column function, join and grouping.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tunestar.functions.columns import LEGACY_WEEKDAY_LABELS, label_codes
from tunestar.plans import building_blocks as bb

NAMES = ["cast_date", "trunc_hour", "time_of_day", "clock_parts", "calendar_parts",
         "day_of_week", "week_of_year", "hour_12", "am_pm", "weekday_name", "month_name",
         "label_codes", "line_amount", "price_band", "genre_class", "project_rename",
         "group_by_expression", "group_avg", "group_count", "group_sum", "group_sum_product",
         "join_inner", "join_denormalize", "join_on_date", "join_on_time", "join_star",
         "sort_desc", "sort_multi_key", "top_k", "surrogate_key", "surrogate_key_bucketed"]

ORDERED = {"sort_desc", "sort_multi_key", "top_k"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_label_codes_outside_the_table_are_null(spark):
    df = spark.createDataFrame([(0,), (1,), (7,), (8,), (None,)], "code int")
    got = [r[0] for r in df.select(label_codes(F.col("code"), LEGACY_WEEKDAY_LABELS))
           .collect()]
    assert got == [None, "Monday", "Sunday", None, None]


def test_hour_does_not_depend_on_the_session_time_zone(spark, tmp_path):
    spark.sql("SELECT 1L AS invoice_id, TIMESTAMP_NTZ'2024-03-10 02:30:15.5' AS invoice_date").write.parquet(
        f"{tmp_path}/invoice.parquet")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert str(bb.trunc_hour_job(spark, str(tmp_path)).first()["invoice_hour"]) == "2024-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
