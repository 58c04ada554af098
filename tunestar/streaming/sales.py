"""Keeping the fact and two reports current from a stream of invoice lines.

One streaming query reads invoice lines and, per micro-batch:

1. matches the batch to the star's dimensions (static, stored once when the
   stream starts) exactly as the batch fact build does;
2. keeps one row per invoice_line_id that no earlier batch stored (an
   anti-join against the stored fact of batches before this one);
3. writes those rows into a partition named by the batch id, and from there
   the batch's monthly and per-country sums into such partitions.

A replayed batch (after a stop between its writes and its commit) rewrites
its own partitions whole and compares only against earlier batches, so no
line is lost or counted twice. Progress lives in the query's checkpoint; the
reports are sums over the per-batch partitions, which hold at most a few
dozen rows per batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType, StructField, StructType

from tunestar.folders import path_exists
from tunestar.plans.reports import amount
from tunestar.plans.star import STAR_TABLES, build_fact, build_star, star_sql
from tunestar.session import state_dir
from tunestar.sources.tables import Store, stream_pattern, table_path

BATCH_BYTES = 256 << 20
DIMENSIONS = [t for t in STAR_TABLES if t != "fact_invoice_line"]


def store_dimensions(spark: SparkSession, data_dir: str, state: str) -> dict[str, DataFrame]:
    """The star's dimensions, stored once per stream state so batches reuse them."""
    if not path_exists(spark, f"{state}/dims/_complete"):
        built = build_star(Store(spark, data_dir)).tables()
        for name in DIMENSIONS:
            built[name].write.mode("overwrite").parquet(f"{state}/dims/{name}")
        spark.createDataFrame([(1,)], "done int").write.mode("overwrite").parquet(
            f"{state}/dims/_complete")
    return {name: spark.read.parquet(f"{state}/dims/{name}") for name in DIMENSIONS}


def in_batches(reader: DataStreamReader, files: int | None = None) -> DataStreamReader:
    """Batches of that many files, or of 256 MiB of whole files.

    A batch has a fixed cost, so many small files are best taken together.
    """
    return reader.option("maxFilesPerTrigger", files) if files else reader.option("maxBytesPerTrigger", BATCH_BYTES)


def _write_partition(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Write a batch's rows as one partition and read them back."""
    partition = f"{path}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(partition)
    return df.sparkSession.read.schema(df.schema).parquet(partition)


def _earlier(rows: DataFrame, path: str, batch_id: int) -> DataFrame | None:
    """What earlier batches wrote of such rows; their files may all be missing."""
    spark = rows.sparkSession
    if not path_exists(spark, path):
        return None
    schema = StructType([*rows.schema, StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(path).where(F.col("batch_id") < batch_id)


def sales_batch_writer(spark: SparkSession, dims: dict[str, DataFrame], state: str):
    fact_path = f"{state}/fact_invoice_line"

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        fact = build_fact(lines, dims["dim_invoice"], dims["dim_track"],
                          dims["dim_date"], dims["dim_time"]).dropDuplicates(["invoice_line_id"])
        earlier = _earlier(fact, fact_path, batch_id)
        if earlier is not None:
            fact = fact.join(earlier.select("invoice_line_id"), "invoice_line_id", "left_anti")
        _write_reports(_write_partition(fact, fact_path, batch_id), batch_id)

    def _write_reports(fresh: DataFrame, batch_id: int) -> None:
        monthly = (fresh.groupBy("date_id").agg(F.sum(amount()).alias("amount"))
                   .join(F.broadcast(dims["dim_date"].select("date_id", "year", "month")),
                         "date_id")
                   .groupBy("year", "month").agg(F.sum("amount").alias("amount")))
        _write_partition(monthly, f"{state}/monthly_sales", batch_id)
        country = (fresh.groupBy("address_id").agg(F.sum("quantity").alias("units"))
                   .join(dims["dim_address"].select("address_id", "country"), "address_id")
                   .groupBy("country").agg(F.sum("units").alias("units")))
        _write_partition(country, f"{state}/country_units", batch_id)

    return write_batch


def run_sales_stream(spark: SparkSession, data_dir: str, state: str,
                     source_dir: str | None = None, files_per_batch: int | None = None) -> None:
    """Process every invoice-line file available now, then stop.

    ``source_dir`` is a folder of invoice-line Parquet files (default: the
    store's invoice_line table); see :func:`in_batches` for the size of a batch.
    Rerunning resumes from the checkpoint and picks up files landed since.
    """
    dims = store_dimensions(spark, data_dir, state)
    schema = spark.read.parquet(table_path(data_dir, "invoice_line")).schema
    reader = in_batches(spark.readStream.schema(schema), files_per_batch)
    if source_dir is None:
        stream = reader.parquet(stream_pattern(data_dir, "invoice_line"))
    else:
        stream = reader.parquet(source_dir)
    query = (stream.writeStream.foreachBatch(sales_batch_writer(spark, dims, state))
             .option("checkpointLocation", f"{state}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stored_fact(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(f"{state}/fact_invoice_line").drop("batch_id")


def stored_monthly_sales(spark: SparkSession, state: str) -> DataFrame:
    return (spark.read.parquet(f"{state}/monthly_sales").groupBy("year", "month")
            .agg(F.sum("amount").cast("decimal(38,2)").alias("total_sales"))
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month")))


def stored_country_units(spark: SparkSession, state: str) -> DataFrame:
    return (spark.read.parquet(f"{state}/country_units").groupBy("country")
            .agg(F.sum("units").cast("bigint").alias("track_sold")))


def stream_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """The state folder of one stream over one data folder, under the shared work folder."""
    digest = uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip("/")).hex[:16]
    return f"{state_dir(spark)}/streams/{name}-{digest}"


# Jobs over a data folder: (spark, data_dir) -> DataFrame.

def stream_invoice_lines_to_fact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    state = stream_state(spark, data_dir, "sales")
    run_sales_stream(spark, data_dir, state)
    return stored_fact(spark, state)


def stream_monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    state = stream_state(spark, data_dir, "sales")
    run_sales_stream(spark, data_dir, state)
    return stored_monthly_sales(spark, state)


def stream_country_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    state = stream_state(spark, data_dir, "sales")
    run_sales_stream(spark, data_dir, state)
    return stored_country_units(spark, state)


# Reference SQL (DuckDB dialect) over views named like the store tables. Rows
# sharing an invoice_line_id are copies, so one row per id is a distinct row.

STREAM_INVOICE_LINES_TO_FACT_SQL = star_sql("""
SELECT DISTINCT * FROM fact_invoice_line""")

STREAM_MONTHLY_SALES_SQL = star_sql("""
SELECT d.year, d.month, CAST(SUM(f.unit_price * f.quantity) AS DECIMAL(38,2)) AS total_sales
FROM (SELECT DISTINCT * FROM fact_invoice_line) f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year, d.month
ORDER BY d.year NULLS LAST, d.month NULLS LAST""")

STREAM_COUNTRY_UNITS_SQL = star_sql("""
SELECT a.country, CAST(SUM(f.quantity) AS BIGINT) AS track_sold
FROM (SELECT DISTINCT * FROM fact_invoice_line) f
JOIN dim_address a ON f.address_id = a.address_id
GROUP BY a.country""")
