"""Storing the star: full refresh, report publishing, merge of late lines and
month-by-month incremental loading.

Stored tables live in one folder for each catalog database. A full refresh first
writes the next version of every star table, so all reads of the store tables finish
before any stored table changes; then one record makes all new versions current.
"""

from __future__ import annotations

import uuid
from functools import reduce
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.folders import path_exists, remove_own_folder
from tunestar.functions.columns import time_of_day
from tunestar.operators.lasting_keys import KeyDictionary
from tunestar.plans import reports
from tunestar.plans.loading import StrictLoadError, load_csv_tables
from tunestar.plans.star import (
    STAR_TABLES, Star, build_dim_address, build_dim_customer, build_dim_invoice,
    build_dim_track, build_fact, build_star, lines_of_known_tracks, sold_lines, star_from_tables,
)
from tunestar.plans.star import build_dim_date, build_dim_time
from tunestar.session import shuffles_removed, state_dir, work_dir
from tunestar.sources.specs import STORE_TABLES
from tunestar.sources.tables import Store
from tunestar.sources.versions import VersionedTables

DEFAULT_DATABASE = "tunestar_star"


def stored_tables(spark: SparkSession, database: str = DEFAULT_DATABASE) -> VersionedTables:
    return VersionedTables(spark, f"{state_dir(spark)}/warehouse/{database}.db")


def ensure_database(spark: SparkSession, database: str) -> None:
    location = stored_tables(spark, database).folder
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def _count_rows(tables: VersionedTables, names: list[str]) -> DataFrame:
    counts = [tables.read(t).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(t).alias("table_name"), F.col("row_count").cast("bigint"))
              for t in names]
    return reduce(lambda a, b: a.unionByName(b), counts)


def replace_tables(spark: SparkSession, frames: dict[str, DataFrame], database: str) -> None:
    """Replace stored tables as wholes, reading every input before the first replace.

    What a stopped run has left is overwritten, as it never became current. The tables
    of the catalog database follow the current versions, for use in SQL.
    """
    ensure_database(spark, database)
    tables = stored_tables(spark, database)
    tables.publish(frames)
    places = tables.current()[1]
    for name in frames:
        table, path = f"`{database}`.`{name}`", f"{tables.folder}/{places[name]}"
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=path, source="parquet")


def refresh_star(spark: SparkSession, data_dir: str, database: str = DEFAULT_DATABASE,
                 tables: list[str] | None = None) -> DataFrame:
    """Build the star from the store tables and replace the stored star tables.

    ``tables`` limits the refresh to some of the seven tables. Rerunning, also
    after a stop at any point, leaves every stored table equal to its build.
    """
    names = tables or STAR_TABLES
    built = build_star(Store(spark, data_dir)).tables()
    replace_tables(spark, {n: built[n] for n in names}, database)
    return _count_rows(stored_tables(spark, database), names)


def refresh_star_from_files(spark: SparkSession, csv_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Load the store's CSV files into typed staging tables and build the stored star from them.

    Bad lines of the track file are skipped. If any other file has one, the stored star
    stays as it was and ``StrictLoadError`` names the files. The staging tables are
    removed at the end, also after a failure.
    """
    staging = f"{work_dir(spark)}/staging-{uuid.uuid4().hex}"
    tables = VersionedTables(spark, staging)
    try:
        refused = [load.table_name for load in load_csv_tables(spark, csv_dir, tables) if load.refused]
        if refused:
            raise StrictLoadError(f"bad lines in the files of {', '.join(refused)}; the star is unchanged")
        staged = SimpleNamespace(**{name: tables.read(name) for name in STORE_TABLES})
        replace_tables(spark, build_star(staged).tables(), database)
    finally:
        remove_own_folder(spark, staging)
    return _count_rows(stored_tables(spark, database), STAR_TABLES)


def stored_star(spark: SparkSession, database: str = DEFAULT_DATABASE) -> Star:
    tables = stored_tables(spark, database)
    return star_from_tables({t: tables.read(t) for t in STAR_TABLES})


def store_sales_by_month(spark: SparkSession, star: Star, database: str = DEFAULT_DATABASE) -> None:
    """Store the fact once more with its lines laid out by calendar month."""
    months = F.broadcast(star.dim_date.select("date_id", F.date_format("full_date", "yyyy-MM").alias("month")))
    # A month is written by several tasks, so that a busy one does not wait for a single task.
    dealt = star.fact_invoice_line.join(months, "date_id").repartition("month", F.pmod("invoice_id", F.lit(4)))
    tables = stored_tables(spark, database)
    tables.switch({"sales_by_month": tables.write("sales_by_month", dealt, "month")})


def sales_of_months(spark: SparkSession, first: str, last: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Fact rows of the months from ``first`` to ``last`` (as in ``2024-03``); other months' files are not read."""
    return stored_tables(spark, database).read("sales_by_month").where(F.col("month").between(first, last))


REPORTS = {
    "avg_invoice_by_company": reports.avg_invoice_by_company,
    "media_type_popularity": reports.media_type_popularity,
    "monthly_sales": reports.monthly_sales,
    "top_countries": reports.top_countries,
    "top_tracks": reports.top_tracks,
}


def publish_reports(spark: SparkSession, database: str = DEFAULT_DATABASE,
                    out_dir: str | None = None) -> DataFrame:
    """Run the five dashboard reports on the stored star, one output folder each."""
    out = (out_dir or f"{state_dir(spark)}/reports").rstrip("/")
    star = stored_star(spark, database)
    rows = []
    for name, report in REPORTS.items():
        path = f"{out}/{name}"
        report(star).coalesce(1).write.mode("overwrite").parquet(path)
        rows.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                    .select(F.lit(name).alias("report_name"),
                            F.col("row_count").cast("bigint")))
    return reduce(lambda a, b: a.unionByName(b), rows)


def refresh_and_publish(spark: SparkSession, data_dir: str,
                        database: str = DEFAULT_DATABASE) -> DataFrame:
    refresh_star(spark, data_dir, database)
    return publish_reports(spark, database)


# Merge of late invoice lines into a stored fact.

FACT_BUCKETS = 64


def fact_bucket(col: F.Column, buckets: int = FACT_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def fact_keys(spark: SparkSession, fact_path: str) -> tuple[KeyDictionary, KeyDictionary]:
    """The dates' and clock times' keys that the stored fact at ``fact_path`` refers to."""
    return (KeyDictionary(spark, f"{fact_path}-keys/date", "full_date", "date_id", F.year("full_date")),
            KeyDictionary(spark, f"{fact_path}-keys/time", "time_of_day", "time_id", F.substring("time_of_day", 1, 2)))


def store_fact(spark: SparkSession, fact: DataFrame, path: str, dim_date: DataFrame, dim_time: DataFrame,
               buckets: int = FACT_BUCKETS) -> None:
    """Store a fact keyed by invoice line, partitioned by a hash bucket of the key.

    The keys of its dates and times are stored beside it, so that later batches keep them.
    """
    for keys, dimension in zip(fact_keys(spark, path), (dim_date, dim_time)):
        keys.start(dimension)
    with shuffles_removed(spark):
        (fact.withColumn("bucket", fact_bucket(F.col("invoice_line_id"), buckets))
         .write.mode("overwrite").partitionBy("bucket").parquet(path))


def merge_lines(spark: SparkSession, fact_path: str, batch_fact: DataFrame,
                buckets: int = FACT_BUCKETS) -> None:
    """Upsert fact rows by invoice_line_id into the stored fact, in place.

    Only the hash buckets the batch touches are rewritten. The merged buckets
    are written to a copy made for this run, then swapped in with a dynamic
    partition overwrite, so the stored fact is never read and written by the
    same job. A batch id replaces the stored row; one row per id is kept. The batch is
    stored first, as it is read twice, and each step's shuffle files go when it is done.
    """
    run = f"{work_dir(spark)}/merge-runs/{uuid.uuid4().hex}"
    copy = f"{run}/merged"
    try:
        with shuffles_removed(spark):
            (batch_fact.withColumn("bucket", fact_bucket(F.col("invoice_line_id"), buckets))
             .write.parquet(f"{run}/batch"))
        batch = spark.read.parquet(f"{run}/batch").withColumn("__src", F.lit(0))
        touched = batch.select("bucket").distinct()
        stored = (spark.read.parquet(fact_path).join(touched, "bucket", "left_semi")
                  .withColumn("__src", F.lit(1)))
        pick = Window.partitionBy("bucket", "invoice_line_id").orderBy("__src")
        merged = (batch.unionByName(stored)
                  .withColumn("__r", F.row_number().over(pick))
                  .where(F.col("__r") == 1).drop("__r", "__src"))
        with shuffles_removed(spark):
            merged.write.mode("overwrite").partitionBy("bucket").parquet(copy)
        previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            (spark.read.parquet(copy).write.mode("overwrite").partitionBy("bucket")
             .parquet(fact_path))
        finally:
            spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    finally:
        remove_own_folder(spark, run)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("bucket")


# Month-by-month incremental loading.

def _next_ids(new_keys: DataFrame, key: str, name: str, start: F.Column | int) -> DataFrame:
    """Number new keys after ``start`` in key order; a month adds at most 86,400 of them."""
    return new_keys.withColumn(name, (F.lit(start) + F.row_number().over(
        Window.orderBy(key))).cast("bigint"))


def incremental_monthly_refresh(spark: SparkSession, data_dir: str,
                                state: str | None = None,
                                max_months: int | None = None) -> DataFrame:
    """Load the star one calendar month of invoices at a time, restartable.

    Each month adds its dates, clock times, invoices, addresses and fact rows;
    lines travel with their invoice. Month rows are stored in a ``load_month``
    partition that a retry replaces whole, and a month is recorded as done only
    after all of its partitions are written, so a restart resumes at the first
    unfinished month and never applies one twice. New date and time keys
    continue after the largest key of the finished months, so keys once given
    never change. ``max_months`` stops after that many months (a partial run).
    """
    state = (state or f"{state_dir(spark)}/incremental").rstrip("/")
    store = Store(spark, data_dir)
    invoice = store.invoice.where(F.col("invoice_date").isNotNull()).withColumn(
        "load_month", F.date_format("invoice_date", "yyyy-MM"))
    progress_path = f"{state}/progress"
    done: dict[str, tuple[int, int]] = {}
    if path_exists(spark, progress_path):
        # One row per finished month, with the largest date and time keys given so far.
        done = {r.load_month: (r.max_date_id, r.max_time_id)
                for r in spark.read.parquet(progress_path).collect()}
    # The month list is bounded by the calendar span, not by the data size.
    months = sorted(r.load_month for r in invoice.select("load_month").distinct().collect())
    once = {"dim_track": build_dim_track(store.track, store.album, store.media_type, store.genre),
            "dim_customer": build_dim_customer(store.store_customer)}
    for name, built in once.items():
        # Spark leaves this mark when all files of a table are there.
        if not path_exists(spark, f"{state}/{name}/_SUCCESS"):
            built.write.mode("overwrite").parquet(f"{state}/{name}")
    dim_track = spark.read.parquet(f"{state}/dim_track")
    todo = [month for month in months if month not in done][:max_months]
    # Invoices and lines are dealt out by month once, so that each month reads only its own.
    dealt = f"{work_dir(spark)}/months-{uuid.uuid4().hex}"
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        ahead = invoice.where(F.col("load_month").isin(todo))
        ahead.repartition("load_month").write.partitionBy("load_month").parquet(f"{dealt}/invoice")
        # The tracks are the same for all months, so lines of unknown ones drop here, once.
        (lines_of_known_tracks(store.invoice_line, dim_track)
         .join(ahead.select("invoice_id", "load_month").distinct(), "invoice_id")
         .repartition("load_month").write.partitionBy("load_month").parquet(f"{dealt}/invoice_line"))
        for month in todo:
            date_start = max((d for d, _ in done.values()), default=0)
            time_start = max((t for _, t in done.values()), default=0)
            inv, lines = (spark.read.schema(frame.schema.add("load_month", "string")).parquet(f"{dealt}/{name}")
                          .where(F.col("load_month") == month).drop("load_month")
                          for name, frame in (("invoice", store.invoice), ("invoice_line", store.invoice_line)))
            keys = _apply_month(spark, inv, lines, month, sorted(done), state, date_start, time_start)
            spark.createDataFrame([(month, *keys)], "load_month string, max_date_id bigint, "
                                  "max_time_id bigint").write.mode("append").parquet(progress_path)
            done[month] = keys
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
        remove_own_folder(spark, dealt)
    counts = []
    for t in STAR_TABLES:
        path = f"{state}/{t}"
        df = spark.read.parquet(path) if path_exists(spark, path) else None
        if df is not None and "load_month" in df.columns:
            df = df.where(F.col("load_month").isin(sorted(done)) if done else F.lit(False))
        n = df.agg(F.count(F.lit(1)).alias("n")) if df is not None else \
            spark.createDataFrame([(0,)], "n bigint")
        counts.append(n.select(F.lit(t).alias("table_name"), F.col("n").cast("bigint")
                               .alias("row_count")))
    return reduce(lambda a, b: a.unionByName(b), counts)


def _write_month(df: DataFrame, path: str, month: str) -> None:
    (df.withColumn("load_month", F.lit(month)).write.mode("overwrite")
     .partitionBy("load_month").parquet(path))


def _apply_month(spark: SparkSession, inv: DataFrame, lines: DataFrame, month: str, finished: list[str],
                 state: str, date_start: int, time_start: int) -> tuple[int, int]:
    """Write one month's partitions; return the largest date and time keys after it.

    The month's lines are those of known tracks.
    Tables whose month rows depend only on the month's invoices are written
    straight into their partition. New clock times depend on the times of
    finished months, so they go through a copy made for this run before
    reaching the time table, which is never read and written by one job.
    """
    dates = build_dim_date(inv)
    new_dates = _next_ids(dates.drop("date_id"), "full_date", "date_id", date_start) \
        .select(*dates.columns)
    for name, df in (("dim_date", new_dates), ("dim_invoice", build_dim_invoice(inv)),
                     ("dim_address", build_dim_address(inv))):
        _write_month(df, f"{state}/{name}", month)
    month_rows = {n: spark.read.parquet(f"{state}/{n}").where(F.col("load_month") == month)
                  .drop("load_month") for n in ("dim_date", "dim_invoice", "dim_address")}
    times = build_dim_time(inv)
    time_path = f"{state}/dim_time"
    old_times = (spark.read.parquet(time_path).where(F.col("load_month").isin(finished))
                 .drop("load_month") if finished and path_exists(spark, time_path)
                 else spark.createDataFrame([], times.schema))
    fresh = times.drop("time_id").join(old_times.select("time_of_day"), "time_of_day",
                                       "left_anti")
    new_times = _next_ids(fresh, "time_of_day", "time_id", time_start).select(*times.columns)
    run_dir = f"{state}/month-runs/{uuid.uuid4().hex}"
    try:
        new_times.write.mode("overwrite").parquet(run_dir)
        staged_times = spark.read.parquet(run_dir)
        _write_month(staged_times, time_path, month)
        fact = sold_lines(lines, month_rows["dim_invoice"], month_rows["dim_date"],
                          old_times.unionByName(staged_times))
        _write_month(fact, f"{state}/fact_invoice_line", month)
        added_times = staged_times.count()
    finally:
        remove_own_folder(spark, run_dir)
    added_dates = month_rows["dim_date"].count()
    return date_start + added_dates, time_start + added_times


def merge_invoice_lines(spark: SparkSession, data_dir: str, fact_path: str,
                        batch_lines: DataFrame) -> DataFrame:
    """Upsert a batch of raw invoice lines into the stored fact at ``fact_path``.

    The batch is matched to the star's dimensions (built from the store tables)
    like any fact line, reduced to one row per invoice_line_id, then merged. Dates and
    clock times keep the keys that the stored fact has for them; new ones are numbered
    after the largest. Rerunning the same batch leaves the fact unchanged.
    """
    store = Store(spark, data_dir)
    dates, times = fact_keys(spark, fact_path)
    stamp = F.col("invoice_date")
    of_batch = store.invoice.join(batch_lines.select("invoice_id").distinct(), "invoice_id", "left_semi")
    dim_date = dates.extend(of_batch.select(stamp.cast("date").alias("full_date")))
    dim_time = times.extend(of_batch.select(time_of_day(stamp).alias("time_of_day")))
    batch_fact = build_fact(batch_lines, build_dim_invoice(of_batch),
                            build_dim_track(store.track, store.album, store.media_type, store.genre), dim_date, dim_time)
    one_per_id = batch_fact.dropDuplicates(["invoice_line_id"])
    merge_lines(spark, fact_path, one_per_id)
    return read_fact(spark, fact_path)


def resume_refresh(spark: SparkSession, data_dir: str,
                   database: str = DEFAULT_DATABASE) -> DataFrame:
    """Finish a refresh that stopped partway: every stored star table is replaced whole.

    The record of versions tells which tables are current. Copies that the stopped run
    left are not, and are overwritten. All seven tables become current together, so no
    table and no star mixes rows of two runs.
    """
    return refresh_star(spark, data_dir, database)


def _state_for(spark: SparkSession, data_dir: str) -> str:
    digest = uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip("/")).hex[:16]
    return f"{state_dir(spark)}/incremental/{digest}"


# Jobs over a data folder: (spark, data_dir) -> DataFrame.

def refresh_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_star(spark, data_dir)


def sales_of_last_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact by month, then read the twelve months up to the latest sale from it."""
    star = build_star(Store(spark, data_dir))
    store_sales_by_month(spark, star)
    latest = F.max("full_date")
    first, last = star.dim_date.agg(F.date_format(F.add_months(latest, -11), "yyyy-MM"),
                                    F.date_format(latest, "yyyy-MM")).first()
    return sales_of_months(spark, first or "", last or "")


def publish_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return refresh_and_publish(spark, data_dir)


def incremental_monthly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental_monthly_refresh(spark, data_dir, _state_for(spark, data_dir))
