"""Stored-star jobs: idempotent refresh, restartable monthly loading, fact merge."""

from __future__ import annotations

import uuid

from tunestar.plans import refresh


def _counts(df):
    return {r.table_name: r.row_count for r in df.collect()}


def test_publish_reports_reads_the_stored_star(spark, small_dir, tmp_path):
    database = f"t_publish_{uuid.uuid4().hex[:8]}"
    refresh.refresh_star(spark, small_dir, database)
    counts = {r.report_name: r.row_count
              for r in refresh.publish_reports(spark, database, str(tmp_path)).collect()}
    assert counts["avg_invoice_by_company"] <= 10 and counts["top_countries"] <= 5
    assert counts["top_tracks"] <= 10
    assert spark.read.parquet(str(tmp_path / "monthly_sales")).count() == \
        counts["monthly_sales"]


def test_months_share_one_look_at_the_tracks(spark, small_dir, tmp_path, monkeypatch):
    calls, look = [], refresh.lines_of_known_tracks
    monkeypatch.setattr(refresh, "lines_of_known_tracks", lambda *given: calls.append(1) or look(*given))
    refresh.incremental_monthly_refresh(spark, small_dir, str(tmp_path / "state"), max_months=2)
    assert len(calls) == 1
