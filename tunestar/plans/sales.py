"""Sales analytics over the star: genre classes, price bands, artists, albums,
countries, hours, weekdays, quarters and running totals.

Every job first aggregates the fact down to the one dimension key it needs
(track, date, time or invoice). The partial aggregate runs before the
exchange, so the hot track or hot customer is one row per task when it meets
the dimension join, and the join input is bounded by the dimension's key
count rather than by the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.operators.keys import rank_within, top_k
from tunestar.plans.reports import amount
from tunestar.plans.star import Star, build_star, of_known_tracks, star_sql
from tunestar.functions.columns import PRICE_HIGH, PRICE_LOW
from tunestar.sources.tables import Store

MONEY = "decimal(38,2)"


def _sums(*extra) -> list:
    return [F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum(amount()).alias("revenue"), *extra]


def _resum(*extra) -> list:
    return [F.sum("lines").cast("bigint").alias("lines"),
            F.sum("units").cast("bigint").alias("units"),
            F.sum("revenue").cast(MONEY).alias("revenue"), *extra]


def sales_by_genre_class_and_media(star: Star) -> DataFrame:
    per_track = star.sold_lines.groupBy("track_id").agg(*_sums())
    return (per_track
            .join(star.dim_track.select("track_id", "genre_class", "media_type"), "track_id")
            .groupBy("genre_class", "media_type").agg(*_resum()))


def sales_by_price_band(star: Star) -> DataFrame:
    """Units and revenue per list-price band, with lines paid below the band."""
    low = F.lit(PRICE_LOW).cast("decimal(10,2)")
    high = F.lit(PRICE_HIGH).cast("decimal(10,2)")
    per_track = star.sold_lines.groupBy("track_id").agg(
        *_sums(F.count_if(F.col("unit_price") < low).alias("below_low"),
               F.count_if(F.col("unit_price") <= high).alias("at_most_high")))
    discounted = (F.when(F.col("price_band") == "Standard", F.col("below_low"))
                  .when(F.col("price_band") == "Premium", F.col("at_most_high"))
                  .otherwise(F.lit(0)))
    return (per_track.join(star.dim_track.select("track_id", "price_band"), "track_id")
            .groupBy("price_band")
            .agg(*_resum(F.sum(discounted).cast("bigint").alias("discounted_lines"))))


def top_artists_by_revenue(star: Star, track: DataFrame, album: DataFrame,
                           artist: DataFrame, k: int = 20) -> DataFrame:
    per_track = of_known_tracks(star.sold_lines.groupBy("track_id").agg(*_sums()), star.dim_track)
    per_artist = (per_track
                  .join(track.select("track_id", "album_id"), "track_id")
                  .join(album.select("album_id", "artist_id"), "album_id")
                  .groupBy("artist_id").agg(
                      F.sum("revenue").cast(MONEY).alias("revenue"),
                      F.sum("units").cast("bigint").alias("units"),
                      F.count_distinct("track_id").cast("bigint").alias("tracks_sold")))
    named = per_artist.join(artist.select("artist_id", "name"), "artist_id")
    return top_k(named.select("artist_id", "name", "revenue", "units", "tracks_sold"), k,
                 [F.desc_nulls_last("revenue"), F.asc("artist_id")])


def album_sales(star: Star, track: DataFrame, album: DataFrame) -> DataFrame:
    """Sales per album; distinct customers come from a (album, customer) pre-aggregate."""
    per_track_customer = of_known_tracks(
        star.sold_lines.groupBy("track_id", "customer_id").agg(*_sums()), star.dim_track)
    per_album_customer = (per_track_customer
                          .join(track.select("track_id", "album_id"), "track_id")
                          .groupBy("album_id", "customer_id").agg(*_resum()))
    per_album = per_album_customer.groupBy("album_id").agg(
        *_resum(F.count("customer_id").cast("bigint").alias("customers")))
    return (per_album.join(album.select("album_id", "title"), "album_id")
            .select("album_id", "title", "lines", "units", "revenue", "customers"))


def sales_by_country_month(star: Star) -> DataFrame:
    """Revenue per normalised billing country and month, with the month share.

    Countries group on trimmed, lower-cased text; each group is written in its
    most frequent trimmed form over all of its fact rows (ties: smallest text).
    """
    per_invoice = star.fact_invoice_line.groupBy("address_id", "date_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(amount()).alias("revenue"))
    per_form = (per_invoice
                .join(star.dim_address.select("address_id", F.trim("country").alias("form")), "address_id")
                .join(F.broadcast(star.dim_date.select(
                    "date_id", "year", F.month("full_date").alias("month_number"))), "date_id")
                .groupBy(F.lower("form").alias("country_key"), "form", "year", "month_number")
                .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))
    # From here on there is one row for each written form of a country and month.
    of_form = Window.partitionBy("country_key", "form")
    first = Window.partitionBy("country_key").orderBy(F.desc("n"), F.asc("form")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    named = (per_form.withColumn("n", F.sum("lines").over(of_form))
             .withColumn("country", F.first("form").over(first))
             .groupBy("country_key", "country", "year", "month_number")
             .agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month_number"))
    share = F.when((F.col("revenue") != 0) & (month_total != 0),
                   F.col("revenue").cast("double") / month_total.cast("double"))
    return named.select("country", F.col("year").cast("bigint"),
                        F.col("month_number").cast("int"), "revenue",
                        share.alias("share"))


def hourly_sales_profile(star: Star) -> DataFrame:
    per_time = star.fact_invoice_line.groupBy("time_id").agg(*_sums())
    return (per_time.join(F.broadcast(star.dim_time.select("time_id", "am_pm", "hour")),
                          "time_id")
            .groupBy("am_pm", "hour").agg(*_resum())
            .select("am_pm", "hour", "lines", "units", "revenue"))


def weekday_sales(star: Star) -> DataFrame:
    per_invoice = star.fact_invoice_line.groupBy("date_id", "invoice_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(amount()).alias("revenue"))
    per_day_invoice = (per_invoice
                       .join(F.broadcast(star.dim_date.select("date_id", "weekday")),
                             "date_id")
                       .groupBy("weekday", "invoice_id")
                       .agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")))
    return per_day_invoice.groupBy("weekday").agg(
        F.count("invoice_id").cast("bigint").alias("invoices"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast(MONEY).alias("revenue"))


def _by_date(star: Star, *dims) -> DataFrame:
    per_date = star.fact_invoice_line.groupBy("date_id").agg(F.sum(amount()).alias("revenue"))
    return (per_date.join(F.broadcast(star.dim_date.select("date_id", *dims)), "date_id"))


def quarterly_sales_growth(star: Star) -> DataFrame:
    quarters = (_by_date(star, "year", "quarter").groupBy("year", "quarter")
                .agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    prior = quarters.select((F.col("year") + 1).alias("year"), "quarter",
                            F.col("revenue").alias("prior_revenue"))
    growth = F.when(F.col("prior_revenue") != 0,
                    F.col("revenue").cast("double") / F.col("prior_revenue").cast("double") - 1)
    return (quarters.join(prior, ["year", "quarter"], "left")
            .select("year", "quarter", "revenue", "prior_revenue", growth.alias("growth")))


def top_tracks_per_genre_class(star: Star, k: int = 5) -> DataFrame:
    per_track = star.sold_lines.groupBy("track_id").agg(
        F.sum("quantity").cast("bigint").alias("units"))
    joined = per_track.join(star.dim_track.select("track_id", "name", "genre_class"),
                            "track_id")
    ranked = rank_within(joined, ["genre_class"],
                         [F.desc_nulls_last("units"), F.asc("track_id")], k)
    return ranked.select("genre_class", F.col("rank").cast("int"), "track_id", "name", "units")


def running_revenue_by_year(star: Star) -> DataFrame:
    months = (_by_date(star, "year", F.month("full_date").alias("month_number"))
              .groupBy("year", "month_number")
              .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue")))
    ytd = F.sum("revenue").over(Window.partitionBy("year").orderBy("month_number")
                                .rowsBetween(Window.unboundedPreceding, 0))
    return months.select("year", F.col("month_number").cast("int"), "revenue",
                         ytd.cast(MONEY).alias("year_to_date"))


# Jobs over a data folder: (spark, data_dir) -> DataFrame.

def _star(spark: SparkSession, data_dir: str) -> Star:
    return build_star(Store(spark, data_dir))


def sales_by_genre_class_and_media_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_genre_class_and_media(_star(spark, data_dir))


def sales_by_price_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_price_band(_star(spark, data_dir))


def top_artists_by_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Store(spark, data_dir)
    return top_artists_by_revenue(build_star(s), s.track, s.album, s.artist)


def album_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    s = Store(spark, data_dir)
    return album_sales(build_star(s), s.track, s.album)


def sales_by_country_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_by_country_month(_star(spark, data_dir))


def hourly_sales_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_sales_profile(_star(spark, data_dir))


def weekday_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_sales(_star(spark, data_dir))


def quarterly_sales_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarterly_sales_growth(_star(spark, data_dir))


def top_tracks_per_genre_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_tracks_per_genre_class(_star(spark, data_dir))


def running_revenue_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_revenue_by_year(_star(spark, data_dir))


# Reference SQL (DuckDB dialect) over views named like the store tables.

SALES_BY_GENRE_CLASS_AND_MEDIA_SQL = star_sql("""
SELECT t.genre_class, t.media_type, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(SUM(f.quantity) AS BIGINT) AS units,
  CAST(SUM(f.unit_price * f.quantity) AS DECIMAL(38,2)) AS revenue
FROM fact_invoice_line f JOIN dim_track t ON f.track_id = t.track_id
GROUP BY t.genre_class, t.media_type""")

SALES_BY_PRICE_BAND_SQL = star_sql("""
SELECT t.price_band, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(SUM(f.quantity) AS BIGINT) AS units,
  CAST(SUM(f.unit_price * f.quantity) AS DECIMAL(38,2)) AS revenue,
  CAST(COUNT(*) FILTER (WHERE (t.price_band = 'Standard' AND f.unit_price < 0.99)
                           OR (t.price_band = 'Premium' AND f.unit_price <= 1.99))
       AS BIGINT) AS discounted_lines
FROM fact_invoice_line f JOIN dim_track t ON f.track_id = t.track_id
GROUP BY t.price_band""")

TOP_ARTISTS_BY_REVENUE_SQL = star_sql("""
SELECT ar.artist_id, ar.name,
  CAST(SUM(f.unit_price * f.quantity) AS DECIMAL(38,2)) AS revenue,
  CAST(SUM(f.quantity) AS BIGINT) AS units,
  CAST(COUNT(DISTINCT f.track_id) AS BIGINT) AS tracks_sold
FROM fact_invoice_line f
JOIN track t ON f.track_id = t.track_id
JOIN album al ON t.album_id = al.album_id
JOIN artist ar ON al.artist_id = ar.artist_id
GROUP BY ar.artist_id, ar.name
ORDER BY revenue DESC NULLS LAST, ar.artist_id
LIMIT 20""")

ALBUM_SALES_SQL = star_sql("""
SELECT al.album_id, al.title, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(SUM(f.quantity) AS BIGINT) AS units,
  CAST(SUM(f.unit_price * f.quantity) AS DECIMAL(38,2)) AS revenue,
  CAST(COUNT(DISTINCT f.customer_id) AS BIGINT) AS customers
FROM fact_invoice_line f
JOIN track t ON f.track_id = t.track_id
JOIN album al ON t.album_id = al.album_id
GROUP BY al.album_id, al.title""")

SALES_BY_COUNTRY_MONTH_SQL = star_sql("""
, rows_ AS (
  SELECT trim(a.country) AS form, lower(trim(a.country)) AS country_key, d.year,
    month(d.full_date) AS month_number, f.unit_price * f.quantity AS amount
  FROM fact_invoice_line f
  JOIN dim_address a ON f.address_id = a.address_id
  JOIN dim_date d ON f.date_id = d.date_id),
forms AS (
  SELECT country_key, form, row_number() OVER (
    PARTITION BY country_key ORDER BY COUNT(*) DESC, form) AS r
  FROM rows_ GROUP BY country_key, form),
m AS (
  SELECT country_key, year, month_number, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
  FROM rows_ GROUP BY country_key, year, month_number)
SELECT f.form AS country, m.year, CAST(m.month_number AS INTEGER) AS month_number, m.revenue,
  CASE WHEN m.revenue <> 0 AND SUM(m.revenue) OVER (PARTITION BY m.year, m.month_number) <> 0
       THEN CAST(m.revenue AS DOUBLE)
            / CAST(SUM(m.revenue) OVER (PARTITION BY m.year, m.month_number) AS DOUBLE)
  END AS share
FROM m JOIN forms f ON f.country_key IS NOT DISTINCT FROM m.country_key AND f.r = 1""")

HOURLY_SALES_PROFILE_SQL = star_sql("""
SELECT t.am_pm, t.hour, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(SUM(f.quantity) AS BIGINT) AS units,
  CAST(SUM(f.unit_price * f.quantity) AS DECIMAL(38,2)) AS revenue
FROM fact_invoice_line f JOIN dim_time t ON f.time_id = t.time_id
GROUP BY t.am_pm, t.hour""")

WEEKDAY_SALES_SQL = star_sql("""
SELECT d.weekday, CAST(COUNT(DISTINCT f.invoice_id) AS BIGINT) AS invoices,
  CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(SUM(f.unit_price * f.quantity) AS DECIMAL(38,2)) AS revenue
FROM fact_invoice_line f JOIN dim_date d ON f.date_id = d.date_id
GROUP BY d.weekday""")

QUARTERLY_SALES_GROWTH_SQL = star_sql("""
, q AS (
  SELECT d.year, d.quarter, CAST(SUM(f.unit_price * f.quantity) AS DECIMAL(38,2)) AS revenue
  FROM fact_invoice_line f JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY d.year, d.quarter)
SELECT a.year, a.quarter, a.revenue, b.revenue AS prior_revenue,
  CASE WHEN b.revenue <> 0 THEN CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1
  END AS growth
FROM q a LEFT JOIN q b ON b.year = a.year - 1 AND b.quarter = a.quarter""")

TOP_TRACKS_PER_GENRE_CLASS_SQL = star_sql("""
, u AS (
  SELECT t.genre_class, t.track_id, t.name, CAST(SUM(f.quantity) AS BIGINT) AS units
  FROM fact_invoice_line f JOIN dim_track t ON f.track_id = t.track_id
  GROUP BY t.genre_class, t.track_id, t.name),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre_class
    ORDER BY units DESC NULLS LAST, track_id) AS INTEGER) AS rank FROM u)
SELECT genre_class, rank, track_id, name, units FROM r WHERE rank <= 5""")

RUNNING_REVENUE_BY_YEAR_SQL = star_sql("""
, m AS (
  SELECT d.year, CAST(month(d.full_date) AS INTEGER) AS month_number,
    CAST(coalesce(SUM(f.unit_price * f.quantity), 0) AS DECIMAL(38,2)) AS revenue
  FROM fact_invoice_line f JOIN dim_date d ON f.date_id = d.date_id
  GROUP BY d.year, month(d.full_date))
SELECT year, month_number, revenue,
  CAST(SUM(revenue) OVER (PARTITION BY year ORDER BY month_number
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS year_to_date
FROM m""")
