"""Loading landed track files as they arrive.

Landed lines are read as a stream. Each micro-batch parses its track lines
with the same rules as the batch loader, skips lines of (file, line number)
that an earlier batch already loaded or rejected, and writes accepted rows,
rejected lines and the names of the files it saw into partitions named by the
batch id. A replayed batch rewrites only its own partitions and compares only
against earlier ones, so a restart after a stop loads every line exactly once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.folders import path_exists
from tunestar.sources.landed import (
    TRACK_LAYOUT, accepted_rows, landed_data_lines, parse_lines, rejected_lines,
)
from tunestar.sources.tables import stream_pattern, table_path
from tunestar.streaming.sales import _earlier, _write_partition, in_batches, stream_state


def track_batch_writer(spark: SparkSession, state: str):
    staging, quarantine, files = (f"{state}/staging_track", f"{state}/quarantine_track",
                                  f"{state}/loaded_files")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = landed_data_lines(batch, TRACK_LAYOUT)
        places = lines.select("file_name", "line_no")
        seen = [df.drop("batch_id") for df in (_earlier(places, staging, batch_id),
                                               _earlier(places, quarantine, batch_id)) if df is not None]
        if seen:
            lines = lines.join(reduce(lambda a, b: a.unionByName(b), seen),
                               ["file_name", "line_no"], "left_anti")
        parsed = parse_lines(lines, TRACK_LAYOUT)
        accepted = parsed.where(F.col("reason").isNull()).select(
            "file_name", "line_no", *[c for c, _ in TRACK_LAYOUT.columns])
        _write_partition(accepted, staging, batch_id)
        _write_partition(rejected_lines(parsed), quarantine, batch_id)
        _write_partition(lines.select("file_name").distinct(), files, batch_id)

    return write_batch


def run_track_stream(spark: SparkSession, data_dir: str, state: str,
                     source_dir: str | None = None, files_per_batch: int | None = None) -> None:
    """Load every landed-line file available now, then stop; rerun to resume."""
    schema = spark.read.parquet(table_path(data_dir, "landing_line")).schema
    reader = in_batches(spark.readStream.schema(schema), files_per_batch)
    stream = (reader.parquet(stream_pattern(data_dir, "landing_line"))
              if source_dir is None else reader.parquet(source_dir))
    (stream.writeStream.foreachBatch(track_batch_writer(spark, state))
     .option("checkpointLocation", f"{state}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def stored_tracks(spark: SparkSession, state: str) -> DataFrame:
    none = spark.createDataFrame([], "file_name string, line_no bigint, text string")
    tracks = accepted_rows(parse_lines(none, TRACK_LAYOUT), TRACK_LAYOUT)
    if not path_exists(spark, f"{state}/staging_track"):
        return tracks
    return spark.read.schema(tracks.schema).parquet(f"{state}/staging_track").select(*tracks.columns)


def stream_landed_track_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    state = stream_state(spark, data_dir, "landed-tracks")
    run_track_stream(spark, data_dir, state)
    return stored_tracks(spark, state)
