"""What the reports read and how their lines are summed, by their plans."""

from __future__ import annotations

import re

import pytest

from tunestar.operators.quality import flag_known
from tunestar.plans import reports


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reports.top_tracks_job, reports.monthly_sales_job, reports.media_type_popularity_job])
def test_reports_read_only_what_they_use(spark, small_dir, job):
    read = ",".join(re.findall(r"FileScan parquet \[(.*?)\]", plan_of(job(spark, small_dir))))
    assert "track_id" in read
    for unused in ("billing", "composer", "title", "total", "customer_id"):
        assert unused not in read


def test_lines_are_summed_before_they_meet_the_track_dimension(spark, small_dir):
    plan = plan_of(reports.top_tracks_job(spark, small_dir))
    (line_scan,) = re.findall(r"^(.*)FileScan parquet .*invoice_line_id|^(.*)FileScan parquet \[invoice_id#\d+L,track_id", plan, re.M)
    depth = len(max(line_scan, key=len))
    above = plan[:plan.index("FileScan parquet [invoice_id")].splitlines()
    # Going up from the scan of the lines, the partial sum comes before any join on the track.
    on_the_way = [line for line in above if re.search(r"[A-Z]", line) and re.search(r"[A-Z]", line).start() < depth]
    names = [line for line in reversed(on_the_way) if "partial_sum(quantity" in line or "[track_id" in line]
    assert "partial_sum(quantity" in names[0]


@pytest.fixture
def plain_shuffles(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_rows_are_not_sorted_to_flag_known_keys(spark, plain_shuffles):
    rows = spark.createDataFrame([(1,), (1,), (2,), (None,)], "a long")
    flagged = flag_known(rows, "a", spark.createDataFrame([(1,), (1,), (None,)], "b long"), "b", "known")
    assert "SortMergeJoin" not in plan_of(flagged)
    assert sorted(flagged.collect(), key=str) == [(1, True), (1, True), (2, False), (None, False)]
