"""The five dashboard reports, their legacy variants and the ranked months.

Every report aggregates the fact down to the dimension key it needs (track,
date, invoice) before joining the dimension, so the large, skewed fact never
shuffles on a dimension attribute: the hot track becomes one pre-aggregated
row per task before any exchange. Top-k reports end in ``orderBy`` + ``limit``,
which Spark plans as a per-task top-k with no full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.columns import line_amount
from tunestar.operators.keys import top_k
from tunestar.plans.star import (
    Star, build_dim_time, build_dim_time_as_written, build_star, star_sql,
)
from tunestar.sources.tables import Store


def amount() -> F.Column:
    """Exact revenue of a line: unit price times quantity."""
    return line_amount(F.col("unit_price"), F.col("quantity"))


def avg_invoice_by_company(star: Star, k: int = 10) -> DataFrame:
    """Top companies by mean invoice total, each invoice weighted once per fact row."""
    per_invoice = (star.fact_invoice_line.groupBy("invoice_id", "customer_id")
                   .agg(F.count(F.lit(1)).alias("n")))
    joined = (per_invoice
              .join(star.dim_customer.select("customer_id", "company"), "customer_id")
              .join(star.dim_invoice.select("invoice_id", "total"), "invoice_id"))
    grouped = joined.groupBy("company").agg(
        (F.sum(F.col("total") * F.col("n")).cast("double")
         / F.sum(F.when(F.col("total").isNotNull(), F.col("n")))).alias("average"))
    return top_k(grouped.select(F.col("company").alias("customer"), "average"), k,
                 [F.desc_nulls_last("average"), F.asc_nulls_last("customer")])


def _sales_by_track(fact: DataFrame, weight: F.Column | None = None) -> DataFrame:
    w = F.lit(1) if weight is None else weight
    return fact.groupBy("track_id").agg(
        F.sum(w).cast("bigint").alias("lines"),
        F.sum(F.col("quantity") * w).cast("bigint").alias("units"),
        F.sum(amount() * w).alias("revenue"))


def media_type_popularity(star: Star) -> DataFrame:
    """Fact rows per media type, most popular first."""
    per_track = _sales_by_track(star.sold_lines)
    return (per_track.join(star.dim_track.select("track_id", "media_type"), "track_id")
            .groupBy("media_type").agg(F.sum("lines").cast("bigint").alias("total_track"))
            .orderBy(F.desc("total_track"), F.asc_nulls_last("media_type")))


def _monthly(fact: DataFrame, dim_date: DataFrame, weight: F.Column | None = None
             ) -> DataFrame:
    w = F.lit(1) if weight is None else weight
    per_date = fact.groupBy("date_id").agg(F.sum(amount() * w).alias("amount"))
    return (per_date.join(F.broadcast(dim_date.select("date_id", "year", "month")),
                          "date_id")
            .groupBy("year", "month")
            .agg(F.sum("amount").cast("decimal(38,2)").alias("total_sales")))


def monthly_sales(star: Star) -> DataFrame:
    """Revenue per calendar month, ordered by year then month name."""
    return (_monthly(star.fact_invoice_line, star.dim_date)
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month")))


def top_countries(star: Star, k: int = 5) -> DataFrame:
    """Billing countries with the most units sold."""
    per_invoice = (star.fact_invoice_line.groupBy("address_id")
                   .agg(F.sum("quantity").alias("units")))
    grouped = (per_invoice.join(star.dim_address.select("address_id", "country"),
                                "address_id")
               .groupBy("country").agg(F.sum("units").cast("bigint").alias("track_sold")))
    return top_k(grouped, k, [F.desc_nulls_last("track_sold"), F.asc_nulls_last("country")])


def _top_track_names(per_track: DataFrame, dim_track: DataFrame, k: int) -> DataFrame:
    grouped = (per_track.join(dim_track.select("track_id", "name"), "track_id")
               .groupBy("name").agg(F.sum("units").cast("bigint").alias("total_sold")))
    return top_k(grouped.select(F.col("name").alias("track"), "total_sold"), k,
                 [F.desc_nulls_last("total_sold"), F.asc_nulls_last("track")])


def top_tracks(star: Star, k: int = 10) -> DataFrame:
    """Track names with the most units sold; same-named tracks merge."""
    return _top_track_names(_sales_by_track(star.sold_lines), star.dim_track, k)


def top_months(star: Star, k: int = 100) -> DataFrame:
    """Calendar months with the highest revenue."""
    return top_k(_monthly(star.fact_invoice_line, star.dim_date), k,
                 [F.desc_nulls_last("total_sales"), F.asc_nulls_last("year"),
                  F.asc_nulls_last("month")])


def top_tracks_by_id(star: Star, k: int = 10) -> DataFrame:
    """Individual tracks with the most units sold."""
    per_track = _sales_by_track(star.sold_lines)
    joined = per_track.join(star.dim_track.select("track_id", "name", "album_title"),
                            "track_id")
    return top_k(joined.select("track_id", "name", "album_title",
                               F.col("units").alias("total_sold")), k,
                 [F.desc_nulls_last("total_sold"), F.asc_nulls_last("track_id")])


def clock_time_multiplicity(invoice: DataFrame) -> DataFrame:
    """Per clock-time key: how many distinct invoice timestamps share that time.

    The legacy fact repeats each line once per such timestamp. Reports over it
    weight each line by this count instead of materialising the repeats; the
    table has at most 86,400 rows, so it is broadcast.
    """
    per_clock = (build_dim_time_as_written(invoice).groupBy("time_of_day")
                 .agg(F.count(F.lit(1)).alias("multiplicity")))
    return (build_dim_time(invoice).select("time_id", "time_of_day")
            .join(per_clock, "time_of_day").select("time_id", "multiplicity"))


def _weighted(lines: DataFrame, invoice: DataFrame) -> DataFrame:
    return lines.join(F.broadcast(clock_time_multiplicity(invoice)), "time_id")


def monthly_sales_as_written(star: Star, legacy_dim_date: DataFrame,
                             invoice: DataFrame) -> DataFrame:
    """Monthly revenue over the legacy fact, in which each line repeats per timestamp
    sharing its clock time. ``star`` is the corrected star."""
    fact = _weighted(star.fact_invoice_line, invoice)
    return (_monthly(fact, legacy_dim_date, weight=F.col("multiplicity"))
            .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month")))


def top_tracks_as_written(star: Star, invoice: DataFrame, k: int = 10) -> DataFrame:
    """Top track names by units over the legacy, repeated fact."""
    per_track = _sales_by_track(_weighted(star.sold_lines, invoice), F.col("multiplicity"))
    return _top_track_names(per_track, star.dim_track, k)


# Jobs over a data folder: (spark, data_dir) -> DataFrame.

def _star(spark: SparkSession, data_dir: str, as_written: bool = False) -> Star:
    return build_star(Store(spark, data_dir), as_written=as_written)


def avg_invoice_by_company_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_invoice_by_company(_star(spark, data_dir))


def media_type_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return media_type_popularity(_star(spark, data_dir))


def monthly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales(_star(spark, data_dir))


def top_countries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_countries(_star(spark, data_dir))


def top_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tracks(_star(spark, data_dir))


def top_months_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_months(_star(spark, data_dir))


def top_tracks_by_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tracks_by_id(_star(spark, data_dir))


def monthly_sales_as_written_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(spark, data_dir)
    legacy = build_star(store, as_written=True)
    return monthly_sales_as_written(_star(spark, data_dir), legacy.dim_date, store.invoice)


def top_tracks_as_written_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(spark, data_dir)
    return top_tracks_as_written(_star(spark, data_dir), store.invoice)


# Reference SQL (DuckDB dialect) over views named like the store tables.

AVG_INVOICE_BY_COMPANY_SQL = star_sql("""
SELECT c.company AS customer,
  CAST(SUM(i.total) AS DOUBLE) / COUNT(i.total) AS average
FROM fact_invoice_line f
JOIN dim_customer c ON f.customer_id = c.customer_id
JOIN dim_invoice i ON f.invoice_id = i.invoice_id
GROUP BY c.company
ORDER BY average DESC NULLS LAST, customer ASC NULLS LAST
LIMIT 10""")

MEDIA_TYPE_POPULARITY_SQL = star_sql("""
SELECT t.media_type, COUNT(*) AS total_track
FROM fact_invoice_line f JOIN dim_track t ON f.track_id = t.track_id
GROUP BY t.media_type
ORDER BY total_track DESC, media_type ASC NULLS LAST""")

MONTHLY_SALES_SQL = star_sql("""
SELECT d.year, d.month, CAST(SUM(f.unit_price * f.quantity) AS DECIMAL(38,2)) AS total_sales
FROM fact_invoice_line f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year, d.month
ORDER BY d.year NULLS LAST, d.month NULLS LAST""")

TOP_COUNTRIES_SQL = star_sql("""
SELECT a.country, CAST(SUM(f.quantity) AS BIGINT) AS track_sold
FROM fact_invoice_line f JOIN dim_address a ON f.address_id = a.address_id
GROUP BY a.country
ORDER BY track_sold DESC NULLS LAST, country ASC NULLS LAST
LIMIT 5""")

TOP_TRACKS_SQL = star_sql("""
SELECT t.name AS track, CAST(SUM(f.quantity) AS BIGINT) AS total_sold
FROM fact_invoice_line f JOIN dim_track t ON f.track_id = t.track_id
GROUP BY t.name
ORDER BY total_sold DESC NULLS LAST, track ASC NULLS LAST
LIMIT 10""")

TOP_MONTHS_SQL = star_sql("""
SELECT d.year, d.month, CAST(SUM(f.unit_price * f.quantity) AS DECIMAL(38,2)) AS total_sales
FROM fact_invoice_line f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.year, d.month
ORDER BY total_sales DESC NULLS LAST, d.year NULLS LAST, d.month NULLS LAST
LIMIT 100""")

TOP_TRACKS_BY_ID_SQL = star_sql("""
SELECT t.track_id, t.name, t.album_title, CAST(SUM(f.quantity) AS BIGINT) AS total_sold
FROM fact_invoice_line f JOIN dim_track t ON f.track_id = t.track_id
GROUP BY t.track_id, t.name, t.album_title
ORDER BY total_sold DESC NULLS LAST, t.track_id
LIMIT 10""")

MONTHLY_SALES_AS_WRITTEN_SQL = star_sql("""
SELECT d.year, d.month, CAST(SUM(f.unit_price * f.quantity) AS DECIMAL(38,2)) AS total_sales
FROM fact_invoice_line_as_written f JOIN dim_date_as_written d ON f.date_id = d.date_id
GROUP BY d.year, d.month
ORDER BY d.year NULLS LAST, d.month NULLS LAST""")

TOP_TRACKS_AS_WRITTEN_SQL = star_sql("""
SELECT t.name AS track, CAST(SUM(f.quantity) AS BIGINT) AS total_sold
FROM fact_invoice_line_as_written f JOIN dim_track t ON f.track_id = t.track_id
GROUP BY t.name
ORDER BY total_sold DESC NULLS LAST, track ASC NULLS LAST
LIMIT 10""")
