"""Streams over several landed files: restart, re-sent lines and exact results."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F
from tunestar.sources.tables import Store
from tunestar.streaming import landed, sales


def _land(df, folder, parts):
    """Write ``df`` as ``parts`` files, one job each, so they land one after another."""
    keyed = df.withColumn("__part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        keyed.where(F.col("__part") == i).drop("__part").coalesce(1).write.mode("append") \
            .parquet(folder)


def test_clean_deliveries_in_a_folder_table_load(spark, tmp_path):
    # Two deliveries made up for the test, without a bad line.
    for part in (1, 2):
        spark.createDataFrame([(f"{part}/Track.csv", 2, f"{part},Song,2,1,1,Someone,1000,2000,0.99")],
                              "file_name string, line_no long, text string").coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/landing_line.parquet")
    landed.run_track_stream(spark, str(tmp_path), f"{tmp_path}/state")
    assert landed.stored_tracks(spark, f"{tmp_path}/state").count() == 2


# Messages made up for the test: (message, invoice, line, second of arrival).
MESSAGES = [(1, 10, 100, 5.25), (2, 10, None, 9.0), (3, 10, 101, 9.0), (4, 10, 102, 12.0), (5, 10, 100, 40.0),
            (6, 10, None, 50.0), (7, 11, 110, 1.0), (8, 12, 120, 3.0), (9, 12, None, 40_000_000.0), (10, 12, 120, 2.0)]


def test_small_files_share_a_batch(spark, small_dir, tmp_path):
    src, state = str(tmp_path / "src"), str(tmp_path / "state")
    _land(Store(spark, small_dir).invoice_line, src, 3)
    sales.run_sales_stream(spark, small_dir, state, source_dir=src)
    assert spark.read.parquet(f"{state}/fact_invoice_line").select("batch_id").distinct().count() == 1
    # The rows are written straight into the batch's partition, not to a copy first.
    assert not (tmp_path / "state" / "batches").exists()
