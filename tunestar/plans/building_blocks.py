"""The star build's building blocks, each run on its own over the whole store.

Every job here applies one column function, join, grouping, sort or key
operator of the star build to the store tables, so each piece can be checked,
timed and explained in isolation. The jobs are plain DataFrame plans: scalar
functions stay inside whole-stage codegen, joins and groupings shuffle on
their keys, and only fixed-size lookup tables are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.columns import (
    LEGACY_WEEKDAY_LABELS, MONTH_LABELS, am_pm, day_of_week, exact_mean, genre_class, hour_12,
    iso_week, label_codes, line_amount, month_name, price_band, time_of_day, weekday_name,
)
from tunestar.operators.keys import gap_free_key, top_k
from tunestar.plans.star import build_dim_date, build_dim_time, build_star, star_sql
from tunestar.sources.tables import Store


def _ts() -> F.Column:
    return F.col("invoice_date")


def _invoice_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Store(spark, data_dir).invoice.select("invoice_id", "invoice_date")


# Scalar functions over every invoice timestamp.

def cast_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar date of every invoice timestamp."""
    return _invoice_dates(spark, data_dir).select(
        "invoice_id", "invoice_date", _ts().cast("date").alias("invoice_day"))


def _hour(stamp: F.Column) -> F.Column:
    """A zoneless timestamp floored to the hour, whatever the session's time zone."""
    return stamp - F.make_dt_interval(mins=F.minute(stamp), secs=F.date_part(F.lit("second"), stamp))


def trunc_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice timestamp floored to the hour, as a zoneless timestamp."""
    return _invoice_dates(spark, data_dir).select(
        "invoice_id", "invoice_date",
        _hour(_ts()).alias("invoice_hour"))


def time_of_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-padded 24-hour clock text of every invoice timestamp."""
    return _invoice_dates(spark, data_dir).select(
        "invoice_id", time_of_day(_ts()).alias("time_of_day"))


def clock_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, minute and whole second of every invoice timestamp."""
    return _invoice_dates(spark, data_dir).select(
        "invoice_id",
        F.hour(_ts()).cast("bigint").alias("hour"),
        F.minute(_ts()).cast("bigint").alias("minute"),
        F.floor(F.second(_ts())).cast("bigint").alias("second"))


def calendar_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of month, month, year and quarter of every invoice timestamp."""
    return _invoice_dates(spark, data_dir).select(
        "invoice_id",
        F.dayofmonth(_ts()).cast("bigint").alias("day"),
        F.month(_ts()).cast("bigint").alias("month"),
        F.year(_ts()).cast("bigint").alias("year"),
        F.quarter(_ts()).cast("bigint").alias("quarter"))


def day_of_week_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday number of every invoice, Sunday = 0."""
    return _invoice_dates(spark, data_dir).select(
        "invoice_id", day_of_week(_ts()).alias("day_of_week"))


def week_of_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO week number of every invoice."""
    return _invoice_dates(spark, data_dir).select(
        "invoice_id", iso_week(_ts().cast("date")).alias("week"))


def hour_12_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour on the twelve-hour clock of every invoice."""
    return _invoice_dates(spark, data_dir).select("invoice_id", hour_12(_ts()).alias("hour_12"))


def am_pm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of the day of every invoice."""
    return _invoice_dates(spark, data_dir).select("invoice_id", am_pm(_ts()).alias("am_pm"))


def weekday_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """True weekday name of every invoice, beside the legacy one-day-late name."""
    d = _ts().cast("date")
    return _invoice_dates(spark, data_dir).select(
        "invoice_id", weekday_name(d).alias("weekday"),
        weekday_name(d, as_written=True).alias("weekday_as_written"))


def month_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full month name of every invoice."""
    return _invoice_dates(spark, data_dir).select(
        "invoice_id", month_name(_ts().cast("date")).alias("month_name"))


def label_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and legacy weekday codes of every invoice, labelled from code tables."""
    month_code = F.month(_ts()).cast("bigint")
    weekday_code = day_of_week(_ts()) + 1
    return _invoice_dates(spark, data_dir).select(
        "invoice_id",
        month_code.alias("month_code"),
        label_codes(month_code, MONTH_LABELS).alias("month_label"),
        weekday_code.alias("weekday_code"),
        label_codes(weekday_code, LEGACY_WEEKDAY_LABELS).alias("weekday_label"))


def line_amount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue of every invoice line, price times quantity."""
    lines = Store(spark, data_dir).invoice_line
    return lines.select("invoice_line_id",
                        line_amount(F.col("unit_price"), F.col("quantity")).alias("amount"))


def price_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price band of every catalogue track."""
    return Store(spark, data_dir).track.select(
        "track_id", "unit_price", price_band(F.col("unit_price")).alias("price_band"))


def genre_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Television or music class of every genre."""
    return Store(spark, data_dir).genre.select(
        "genre_id", "name", genre_class(F.col("name")).alias("genre_class"))


def project_rename_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice's billing address under the star's column names."""
    return Store(spark, data_dir).invoice.select(
        F.col("invoice_id").alias("address_id"),
        F.col("billing_country").alias("country"),
        F.col("billing_state").alias("state"),
        F.col("billing_city").alias("city"),
        F.col("billing_address").alias("street"),
        F.col("billing_postal_code").alias("postal_code"))


# Groupings.

def group_by_expression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per calendar (year, month) that has an invoice."""
    inv = Store(spark, data_dir).invoice.where(_ts().isNotNull())
    return inv.select(F.year(_ts()).cast("bigint").alias("year"),
                      F.month(_ts()).cast("bigint").alias("month")).distinct()


def group_avg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean invoice total per customer; a missing customer forms one group."""
    inv = Store(spark, data_dir).invoice
    return inv.groupBy("customer_id").agg(exact_mean(F.col("total")).alias("avg_total"))


def group_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks with a named composer per genre (non-null values, not distinct ones)."""
    track = Store(spark, data_dir).track
    return track.groupBy("genre_id").agg(F.count("composer").alias("composers"))


def group_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per track over every invoice line."""
    lines = Store(spark, data_dir).invoice_line
    return lines.groupBy("track_id").agg(F.sum("quantity").cast("bigint").alias("units"))


def group_sum_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact revenue per billing country and invoice year."""
    store = Store(spark, data_dir)
    inv = store.invoice.select("invoice_id", "billing_country",
                               F.year(_ts()).cast("bigint").alias("year"))
    lines = store.invoice_line.select("invoice_id", "unit_price", "quantity")
    return (lines.join(inv, "invoice_id")
            .groupBy("billing_country", "year")
            .agg(F.sum(line_amount(F.col("unit_price"), F.col("quantity"))).alias("revenue")))


# Joins.

def join_inner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice line whose track exists, with the track name."""
    store = Store(spark, data_dir)
    return (store.invoice_line.select("invoice_line_id", "track_id")
            .join(store.track.select("track_id", "name"), "track_id")
            .select("invoice_line_id", "track_id", "name"))


def join_denormalize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every track flattened with its album title, media type and genre names."""
    store = Store(spark, data_dir)
    return (store.track.select("track_id", "name", "album_id", "media_type_id", "genre_id")
            .join(store.album.select("album_id", F.col("title").alias("album_title")),
                  "album_id")
            # media_type and genre are fixed-size lookup tables.
            .join(F.broadcast(store.media_type.select("media_type_id",
                                                      F.col("name").alias("media_type"))),
                  "media_type_id")
            .join(F.broadcast(store.genre.select("genre_id",
                                                 F.col("name").alias("genre_name"))),
                  "genre_id")
            .select("track_id", "name", "album_title", "media_type", "genre_name"))


def join_on_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice with its date key, looked up on the timestamp's calendar date."""
    inv = Store(spark, data_dir).invoice
    dim_date = build_dim_date(inv).select("full_date", "date_id")
    # One row per calendar day with an invoice: bounded by the span of the data.
    return (inv.select("invoice_id", "invoice_date")
            .join(F.broadcast(dim_date), _ts().cast("date") == F.col("full_date"))
            .select("invoice_id", "date_id"))


def join_on_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invoice with its time key, looked up on the timestamp's clock text."""
    inv = Store(spark, data_dir).invoice
    dim_time = build_dim_time(inv).select("time_of_day", "time_id")
    # At most one row per second of the day (86,400 rows).
    return (inv.select("invoice_id", time_of_day(_ts()).alias("time_of_day"))
            .join(F.broadcast(dim_time), "time_of_day")
            .select("invoice_id", "time_id"))


def join_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with its billing country and its track's genre class."""
    star = build_star(Store(spark, data_dir))
    return (star.fact_invoice_line.select("invoice_line_id", "address_id", "track_id",
                                          "quantity")
            .join(star.dim_address.select("address_id", "country"), "address_id")
            .join(star.dim_track.select("track_id", "genre_class"), "track_id")
            .select("invoice_line_id", "country", "genre_class", "quantity"))


# Sorts and top-k.

def sort_desc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines per track genre, most lines first."""
    store = Store(spark, data_dir)
    counts = (store.invoice_line.select("track_id")
              .join(store.track.select("track_id", "genre_id"), "track_id")
              .groupBy("genre_id").agg(F.count(F.lit(1)).alias("lines")))
    return counts.orderBy(F.desc("lines"), F.asc_nulls_last("genre_id"))


def sort_multi_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoices per year and billing country, in year then country order."""
    inv = Store(spark, data_dir).invoice
    counts = (inv.groupBy(F.year(_ts()).cast("bigint").alias("year"), "billing_country")
              .agg(F.count(F.lit(1)).alias("invoices")))
    return counts.orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("billing_country"))


def top_k_job(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` invoices with the largest totals, ties broken by invoice id."""
    inv = Store(spark, data_dir).invoice.select("invoice_id", "total")
    return top_k(inv, k, [F.desc_nulls_last("total"), F.asc_nulls_last("invoice_id")])


# Gap-free surrogate keys.

def surrogate_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys 1..N over the invoice dates in date order."""
    inv = Store(spark, data_dir).invoice.where(_ts().isNotNull())
    dates = inv.select(_ts().cast("date").alias("full_date")).distinct()
    return gap_free_key(dates, [F.col("full_date")], F.year("full_date"), "date_id") \
        .select("date_id", "full_date")


def surrogate_key_bucketed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys 1..N over distinct invoice timestamps ordered by their hour.

    Timestamps in the same hour tie on the hour; the timestamp itself breaks
    the tie so the numbering is the same on every run.
    """
    inv = Store(spark, data_dir).invoice.where(_ts().isNotNull())
    stamps = inv.select("invoice_date").distinct().withColumn(
        "invoice_hour", _hour(_ts()))
    keyed = gap_free_key(stamps, [F.col("invoice_hour"), _ts()], _ts().cast("date"), "time_id")
    return keyed.select("time_id", "invoice_date", "invoice_hour")


CAST_DATE_SQL = """
SELECT invoice_id, invoice_date, CAST(invoice_date AS DATE) AS invoice_day FROM invoice
"""

TRUNC_HOUR_SQL = """
SELECT invoice_id, invoice_date, date_trunc('hour', invoice_date) AS invoice_hour FROM invoice
"""

TIME_OF_DAY_SQL = """
SELECT invoice_id, strftime(invoice_date, '%H:%M:%S') AS time_of_day FROM invoice
"""

CLOCK_PARTS_SQL = """
SELECT invoice_id, CAST(hour(invoice_date) AS BIGINT) AS hour,
  CAST(minute(invoice_date) AS BIGINT) AS minute, CAST(second(invoice_date) AS BIGINT) AS second
FROM invoice
"""

CALENDAR_PARTS_SQL = """
SELECT invoice_id, CAST(day(invoice_date) AS BIGINT) AS day,
  CAST(month(invoice_date) AS BIGINT) AS month, CAST(year(invoice_date) AS BIGINT) AS year,
  CAST(quarter(invoice_date) AS BIGINT) AS quarter
FROM invoice
"""

DAY_OF_WEEK_SQL = """
SELECT invoice_id, CAST(dayofweek(invoice_date) AS BIGINT) AS day_of_week FROM invoice
"""

WEEK_OF_YEAR_SQL = """
SELECT invoice_id, CAST(week(invoice_date) AS BIGINT) AS week FROM invoice
"""

HOUR_12_SQL = """
SELECT invoice_id,
  CAST(CASE WHEN hour(invoice_date) = 0 THEN 12
            WHEN hour(invoice_date) BETWEEN 1 AND 12 THEN hour(invoice_date)
            ELSE hour(invoice_date) - 12 END AS BIGINT) AS hour_12
FROM invoice
"""

AM_PM_SQL = """
SELECT invoice_id,
  CASE WHEN hour(invoice_date) < 12 THEN 'AM' WHEN hour(invoice_date) >= 12 THEN 'PM' END AS am_pm
FROM invoice
"""

WEEKDAY_NAME_SQL = """
SELECT invoice_id, dayname(CAST(invoice_date AS DATE)) AS weekday,
  dayname(CAST(invoice_date AS DATE) + INTERVAL 1 DAY) AS weekday_as_written
FROM invoice
"""

MONTH_NAME_SQL = """
SELECT invoice_id, monthname(invoice_date) AS month_name FROM invoice
"""

LABEL_CODES_SQL = """
SELECT invoice_id, CAST(month(invoice_date) AS BIGINT) AS month_code,
  monthname(invoice_date) AS month_label,
  CAST(dayofweek(invoice_date) + 1 AS BIGINT) AS weekday_code,
  CASE dayofweek(invoice_date) + 1
    WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
    WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday'
    WHEN 7 THEN 'Sunday' END AS weekday_label
FROM invoice
"""

LINE_AMOUNT_SQL = """
SELECT invoice_line_id, unit_price * quantity AS amount FROM invoice_line
"""

PRICE_BAND_SQL = """
SELECT track_id, unit_price,
  CASE WHEN unit_price < 0.99 THEN 'Low-cost'
       WHEN unit_price BETWEEN 0.99 AND 1.99 THEN 'Standard'
       ELSE 'Premium' END AS price_band
FROM track
"""

GENRE_CLASS_SQL = """
SELECT genre_id, name,
  CASE WHEN name IN ('TV Shows', 'Science Fiction', 'Drama', 'Comedy', 'Sci Fi & Fantasy',
                     'Soundtrack') THEN 'TV' ELSE 'MUSIC' END AS genre_class
FROM genre
"""

PROJECT_RENAME_SQL = """
SELECT invoice_id AS address_id, billing_country AS country, billing_state AS state,
  billing_city AS city, billing_address AS street, billing_postal_code AS postal_code
FROM invoice
"""

GROUP_BY_EXPRESSION_SQL = """
SELECT CAST(year(invoice_date) AS BIGINT) AS year, CAST(month(invoice_date) AS BIGINT) AS month
FROM invoice WHERE invoice_date IS NOT NULL
GROUP BY 1, 2
"""

GROUP_AVG_SQL = """
SELECT customer_id, CAST(sum(total) AS DOUBLE) / count(total) AS avg_total
FROM invoice GROUP BY customer_id
"""

GROUP_COUNT_SQL = """
SELECT genre_id, count(composer) AS composers FROM track GROUP BY genre_id
"""

GROUP_SUM_SQL = """
SELECT track_id, CAST(sum(quantity) AS BIGINT) AS units FROM invoice_line GROUP BY track_id
"""

GROUP_SUM_PRODUCT_SQL = """
SELECT i.billing_country, CAST(year(i.invoice_date) AS BIGINT) AS year,
  sum(l.unit_price * l.quantity) AS revenue
FROM invoice_line l JOIN invoice i ON l.invoice_id = i.invoice_id
GROUP BY 1, 2
"""

JOIN_INNER_SQL = """
SELECT l.invoice_line_id, l.track_id, t.name
FROM invoice_line l JOIN track t ON l.track_id = t.track_id
"""

JOIN_DENORMALIZE_SQL = """
SELECT t.track_id, t.name, a.title AS album_title, m.name AS media_type, g.name AS genre_name
FROM track t
JOIN album a ON t.album_id = a.album_id
JOIN media_type m ON t.media_type_id = m.media_type_id
JOIN genre g ON t.genre_id = g.genre_id
"""

JOIN_ON_DATE_SQL = """
WITH dates AS (
  SELECT DISTINCT CAST(invoice_date AS DATE) AS full_date
  FROM invoice WHERE invoice_date IS NOT NULL
), dim_date AS (
  SELECT row_number() OVER (ORDER BY full_date) AS date_id, full_date FROM dates
)
SELECT i.invoice_id, CAST(d.date_id AS BIGINT) AS date_id
FROM invoice i JOIN dim_date d ON CAST(i.invoice_date AS DATE) = d.full_date
"""

JOIN_ON_TIME_SQL = """
WITH times AS (
  SELECT DISTINCT strftime(invoice_date, '%H:%M:%S') AS time_of_day
  FROM invoice WHERE invoice_date IS NOT NULL
), dim_time AS (
  SELECT row_number() OVER (ORDER BY time_of_day) AS time_id, time_of_day FROM times
)
SELECT i.invoice_id, CAST(t.time_id AS BIGINT) AS time_id
FROM invoice i JOIN dim_time t ON strftime(i.invoice_date, '%H:%M:%S') = t.time_of_day
"""

JOIN_STAR_SQL = star_sql("""
SELECT f.invoice_line_id, a.country, k.genre_class, f.quantity
FROM fact_invoice_line f
JOIN dim_address a ON f.address_id = a.address_id
JOIN dim_track k ON f.track_id = k.track_id
""")

SORT_DESC_SQL = """
SELECT t.genre_id, count(*) AS lines
FROM invoice_line l JOIN track t ON l.track_id = t.track_id
GROUP BY t.genre_id
ORDER BY lines DESC, t.genre_id ASC NULLS LAST
"""

SORT_MULTI_KEY_SQL = """
SELECT CAST(year(invoice_date) AS BIGINT) AS year, billing_country, count(*) AS invoices
FROM invoice GROUP BY 1, 2
ORDER BY year ASC NULLS LAST, billing_country ASC NULLS LAST
"""

TOP_K_SQL = """
SELECT invoice_id, total FROM invoice
ORDER BY total DESC NULLS LAST, invoice_id ASC NULLS LAST
LIMIT 10
"""

SURROGATE_KEY_SQL = """
WITH dates AS (
  SELECT DISTINCT CAST(invoice_date AS DATE) AS full_date
  FROM invoice WHERE invoice_date IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY full_date) AS BIGINT) AS date_id, full_date FROM dates
"""

SURROGATE_KEY_BUCKETED_SQL = """
WITH stamps AS (
  SELECT DISTINCT invoice_date FROM invoice WHERE invoice_date IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY date_trunc('hour', invoice_date), invoice_date)
            AS BIGINT) AS time_id,
  invoice_date, date_trunc('hour', invoice_date) AS invoice_hour
FROM stamps
"""
