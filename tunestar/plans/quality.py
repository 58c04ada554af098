"""Data-quality jobs over the store tables.

They report what breaks the store's declared constraints (required values,
text limits, keys, references), split raw invoice lines into accepted and
quarantined rows, reconcile invoice totals with their lines and measure the
sales that the star's inner joins lose.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.operators.quality import (
    any_null, any_too_long, duplicate_keys, flag_known, long_values, null_counts, orphans,
)
from tunestar.plans.star import build_dim_track, star_sql
from tunestar.session import work_dir
from tunestar.sources.specs import (
    FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED_COLUMNS, STORE_TABLES, TEXT_LIMITS,
)
from tunestar.sources.tables import Store

# Tables that stay small however much is sold.
LOOKUP_TABLES = {"genre", "media_type", "playlist", "employee"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(store: Store) -> DataFrame:
    return _union([null_counts(store.table(t), t, REQUIRED_COLUMNS[t]) for t in STORE_TABLES])


def check_text_lengths(store: Store) -> DataFrame:
    frames = []
    for t, limits in TEXT_LIMITS.items():
        df = store.table(t)
        frames.append(long_values(df, t, df.columns[0], limits))
    return _union(frames)


def check_primary_key(store: Store) -> DataFrame:
    return _union([duplicate_keys(store.table(t), t, PRIMARY_KEYS[t]) for t in STORE_TABLES])


def check_foreign_key(store: Store) -> DataFrame:
    return _union([orphans(store.table(c), c, fk, store.table(p), pk)
                   for c, fk, p, pk in FOREIGN_KEYS])


def _orphan_flag(store: Store, table: str) -> tuple[DataFrame, str]:
    """The table with a boolean column marking rows holding any orphan reference."""
    df = store.table(table)
    flags = []
    for i, (c, fk, p, pk) in enumerate(fk for fk in FOREIGN_KEYS if fk[0] == table):
        flag = f"__known_{i}"
        df = flag_known(df, fk, store.table(p), pk, flag, many=p not in LOOKUP_TABLES)
        flags.append((fk, flag))
    cond = F.lit(False)
    for fk, flag in flags:
        cond = cond | (F.col(fk).isNotNull() & ~F.col(flag))
    return df.withColumn("__orphan", cond), "__orphan"


def data_quality_summary(store: Store) -> DataFrame:
    """One health row per store table."""
    keys = check_primary_key(store).groupBy("table_name").agg(
        F.count(F.lit(1)).alias("repeated_keys"))
    frames = []
    for t in STORE_TABLES:
        base = store.table(t)
        flagged, orphan = _orphan_flag(store, t)
        limits = TEXT_LIMITS.get(t, {})
        stats = flagged.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(any_null(REQUIRED_COLUMNS[t])).alias("missing_rows"),
            F.count_if(any_too_long(limits)).alias("long_rows"),
            F.count_if(F.col(orphan)).alias("orphan_rows"),
            # Exact repeats: the one distinct aggregate shuffles on the whole row,
            # the same work as distinct(), inside the same pass over the table.
            F.count_distinct(F.struct(*[F.col(c) for c in base.columns]))
            .alias("distinct_rows"))
        frames.append(stats.withColumn("table_name", F.lit(t)))
    return (_union(frames).join(keys, "table_name", "left")
            .select("table_name", F.col("row_count").cast("bigint"),
                    (F.col("row_count") - F.col("distinct_rows")).cast("bigint")
                    .alias("repeated_rows"),
                    F.col("missing_rows").cast("bigint"), F.col("long_rows").cast("bigint"),
                    F.coalesce("repeated_keys", F.lit(0)).cast("bigint").alias("repeated_keys"),
                    F.col("orphan_rows").cast("bigint")))


def classify_invoice_lines(store: Store) -> DataFrame:
    """Every invoice line with a quarantine reason, null when accepted."""
    lines = flag_known(store.invoice_line, "invoice_id", store.invoice, "invoice_id",
                       "__inv")
    lines = flag_known(lines, "track_id", store.track, "track_id", "__trk")
    reason = (F.when(any_null(["invoice_id", "track_id", "unit_price", "quantity"]),
                     "missing_value")
              .when(~F.col("__inv"), "unknown_invoice")
              .when(~F.col("__trk"), "unknown_track"))
    return lines.select("invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity",
                        reason.alias("reason"))


def quarantine_invoice_lines(spark: SparkSession, data_dir: str,
                             out_dir: str | None = None) -> DataFrame:
    """Write accepted lines and quarantined lines (with reasons) as two tables.

    ``<out>/invoice_line`` is the clean table, with the store's columns, and
    ``<out>/invoice_line_quarantine`` the other one. Lines are classified once. A rerun
    replaces both tables.
    """
    out = out_dir or work_dir(spark) + "/quality"
    work_dir(spark)
    checked = classify_invoice_lines(Store(spark, data_dir)).checkpoint()
    accepted = F.col("reason").isNull()
    clean, quarantine = f"{out}/invoice_line", f"{out}/invoice_line_quarantine"
    checked.where(accepted).drop("reason").write.mode("overwrite").parquet(clean)
    checked.where(~accepted).write.mode("overwrite").parquet(quarantine)
    return (spark.read.parquet(clean).withColumn("reason", F.lit(None).cast("string"))
            .unionByName(spark.read.parquet(quarantine)))


def invoice_total_reconciliation(store: Store) -> DataFrame:
    """Invoices whose total disagrees with their lines, or that lack lines or a total."""
    inv = store.invoice.distinct()
    lines = (store.invoice_line.distinct().groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.when(F.col("unit_price").isNotNull() & F.col("quantity").isNotNull(),
                     F.col("unit_price") * F.col("quantity"))).alias("line_sum")))
    joined = inv.select("invoice_id", "total").join(lines, "invoice_id", "left")
    line_sum = F.coalesce(F.col("line_sum"), F.lit(0)).cast("decimal(38,2)")
    line_count = F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint")
    status = (F.when(F.col("total").isNull(), "null_total")
              .when(line_count == 0, "no_lines")
              .when(F.col("total") != line_sum, "mismatch"))
    return (joined.select("invoice_id", "total", line_sum.alias("line_sum"),
                          line_count.alias("line_count"), status.alias("status"))
            .where(F.col("status").isNotNull()))


def lost_sales_by_cause(store: Store) -> DataFrame:
    """Lines and revenue that reach no fact row, by the first cause that applies.

    Lines are first reduced to one row per (track, invoice known) so the hot
    track is a single row before the track lookups.
    """
    lines = flag_known(store.invoice_line, "invoice_id", store.invoice, "invoice_id",
                       "__inv")
    per_track = lines.groupBy("track_id", "__inv").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("unit_price") * F.col("quantity")).alias("amount"))
    dim_track = build_dim_track(store.track, store.album, store.media_type, store.genre)
    per_track = flag_known(per_track, "track_id", store.track, "track_id", "__trk")
    per_track = flag_known(per_track, "track_id", dim_track, "track_id", "__dim")
    cause = (F.when(~F.col("__inv"), "unknown_invoice")
             .when(~F.col("__trk"), "unknown_track")
             .when(~F.col("__dim"), "track_not_in_dimension"))
    return (per_track.withColumn("cause", cause).where(F.col("cause").isNotNull())
            .groupBy("cause").agg(
                F.sum("n").cast("bigint").alias("lines"),
                F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("amount")))


def dedupe_invoice_lines(store: Store) -> DataFrame:
    """Exact repeated invoice-line rows removed; differing rows sharing a key stay."""
    return store.invoice_line.select("invoice_line_id", "invoice_id", "track_id",
                                     "unit_price", "quantity").distinct()


def price_deviation_by_track(store: Store) -> DataFrame:
    """Tracks sold at a price other than their list price: how often and how far."""
    per_price = (store.invoice_line.distinct()
                 .groupBy("track_id", "unit_price")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("units")))
    joined = per_price.join(store.track.select("track_id",
                                               F.col("unit_price").alias("list_price")),
                            "track_id")
    deviating = joined.where(F.col("unit_price").isNotNull() & F.col("list_price").isNotNull()
                             & (F.col("unit_price") != F.col("list_price")))
    return deviating.groupBy("track_id", "list_price").agg(
        F.sum("n").cast("bigint").alias("deviating_lines"),
        F.min("unit_price").alias("min_paid"), F.max("unit_price").alias("max_paid"),
        F.sum("units").cast("bigint").alias("units"))


# Jobs over a data folder: (spark, data_dir) -> DataFrame.

def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_not_null(Store(spark, data_dir))


def check_text_lengths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_text_lengths(Store(spark, data_dir))


def check_primary_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_primary_key(Store(spark, data_dir))


def check_foreign_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_foreign_key(Store(spark, data_dir))


def data_quality_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return data_quality_summary(Store(spark, data_dir))


def invoice_total_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoice_total_reconciliation(Store(spark, data_dir))


def lost_sales_by_cause_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lost_sales_by_cause(Store(spark, data_dir))


def dedupe_invoice_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_invoice_lines(Store(spark, data_dir))


def price_deviation_by_track_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_deviation_by_track(Store(spark, data_dir))


# Reference SQL (DuckDB dialect) over views named like the store tables,
# generated from the same declarations the checks use.

def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(COUNT(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_rows FROM {t}"
    for t in STORE_TABLES for c in REQUIRED_COLUMNS[t]])

CHECK_TEXT_LENGTHS_SQL = _sql_union([
    f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST({PRIMARY_KEYS[t][0]} AS BIGINT) AS key_value, CAST(length({c}) AS INTEGER) AS length "
    f"FROM {t} WHERE length({c}) > {n}"
    for t, limits in TEXT_LIMITS.items() for c, n in limits.items()])

CHECK_PRIMARY_KEY_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, "
    f"concat_ws(',', {', '.join(f'coalesce(CAST({k} AS VARCHAR), {chr(39)}{chr(39)})' for k in ks)})"
    f" AS key_text, CAST(COUNT(*) AS BIGINT) AS occurrences FROM {t} GROUP BY {', '.join(ks)} "
    f"HAVING COUNT(*) > 1 OR {' OR '.join(f'{k} IS NULL' for k in ks)}"
    for t, ks in ((t, PRIMARY_KEYS[t]) for t in STORE_TABLES)])

CHECK_FOREIGN_KEY_SQL = _sql_union([
    f"SELECT '{c}' AS child_table, '{fk}' AS child_column, CAST(x.{fk} AS BIGINT) AS orphan_value,"
    f" CAST(COUNT(*) AS BIGINT) AS child_rows FROM {c} x WHERE x.{fk} IS NOT NULL AND NOT EXISTS"
    f" (SELECT 1 FROM {p} y WHERE y.{pk} = x.{fk}) GROUP BY x.{fk}"
    for c, fk, p, pk in FOREIGN_KEYS])


def _summary_sql(t: str) -> str:
    req = " OR ".join(f"{c} IS NULL" for c in REQUIRED_COLUMNS[t])
    limits = TEXT_LIMITS.get(t, {})
    long_ = " OR ".join(f"coalesce(length({c}), 0) > {n}" for c, n in limits.items()) or "FALSE"
    refs = [f"({fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{fk}))"
            for c, fk, p, pk in FOREIGN_KEYS if c == t]
    orphan = " OR ".join(refs) or "FALSE"
    ks = PRIMARY_KEYS[t]
    keys = (f"(SELECT COUNT(*) FROM (SELECT 1 FROM {t} GROUP BY {', '.join(ks)} HAVING COUNT(*) > 1"
            f" OR {' OR '.join(f'{k} IS NULL' for k in ks)}))")
    return (f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
            f"CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT)"
            f" AS repeated_rows, CAST(COUNT(*) FILTER (WHERE {req}) AS BIGINT) AS missing_rows, "
            f"CAST(COUNT(*) FILTER (WHERE {long_}) AS BIGINT) AS long_rows, "
            f"CAST({keys} AS BIGINT) AS repeated_keys, "
            f"CAST(COUNT(*) FILTER (WHERE {orphan}) AS BIGINT) AS orphan_rows FROM {t} x")


DATA_QUALITY_SUMMARY_SQL = _sql_union([_summary_sql(t) for t in STORE_TABLES])

QUARANTINE_INVOICE_LINES_SQL = """
SELECT invoice_line_id, invoice_id, track_id, unit_price, quantity,
  CASE WHEN invoice_id IS NULL OR track_id IS NULL OR unit_price IS NULL OR quantity IS NULL
         THEN 'missing_value'
       WHEN NOT EXISTS (SELECT 1 FROM invoice i WHERE i.invoice_id = l.invoice_id)
         THEN 'unknown_invoice'
       WHEN NOT EXISTS (SELECT 1 FROM track t WHERE t.track_id = l.track_id)
         THEN 'unknown_track' END AS reason
FROM invoice_line l"""

INVOICE_TOTAL_RECONCILIATION_SQL = """
WITH inv AS (SELECT DISTINCT * FROM invoice),
lines AS (
  SELECT invoice_id, COUNT(*) AS line_count,
    SUM(CASE WHEN unit_price IS NOT NULL AND quantity IS NOT NULL
             THEN unit_price * quantity END) AS line_sum
  FROM (SELECT DISTINCT * FROM invoice_line) GROUP BY invoice_id),
j AS (
  SELECT i.invoice_id, i.total, CAST(coalesce(l.line_sum, 0) AS DECIMAL(38,2)) AS line_sum,
    CAST(coalesce(l.line_count, 0) AS BIGINT) AS line_count
  FROM inv i LEFT JOIN lines l ON i.invoice_id = l.invoice_id)
SELECT *, CASE WHEN total IS NULL THEN 'null_total' WHEN line_count = 0 THEN 'no_lines'
               WHEN total <> line_sum THEN 'mismatch' END AS status
FROM j WHERE total IS NULL OR line_count = 0 OR total <> line_sum"""

LOST_SALES_BY_CAUSE_SQL = star_sql("""
SELECT cause, CAST(COUNT(*) AS BIGINT) AS lines,
  CAST(coalesce(SUM(unit_price * quantity), 0) AS DECIMAL(38,2)) AS amount
FROM (
  SELECT l.*, CASE
    WHEN NOT EXISTS (SELECT 1 FROM invoice i WHERE i.invoice_id = l.invoice_id)
      THEN 'unknown_invoice'
    WHEN NOT EXISTS (SELECT 1 FROM track t WHERE t.track_id = l.track_id) THEN 'unknown_track'
    WHEN NOT EXISTS (SELECT 1 FROM dim_track d WHERE d.track_id = l.track_id)
      THEN 'track_not_in_dimension' END AS cause
  FROM invoice_line l)
WHERE cause IS NOT NULL
GROUP BY cause""")

DEDUPE_INVOICE_LINES_SQL = """
SELECT DISTINCT invoice_line_id, invoice_id, track_id, unit_price, quantity FROM invoice_line"""

PRICE_DEVIATION_BY_TRACK_SQL = """
SELECT l.track_id, t.unit_price AS list_price, CAST(COUNT(*) AS BIGINT) AS deviating_lines,
  MIN(l.unit_price) AS min_paid, MAX(l.unit_price) AS max_paid,
  CAST(SUM(l.quantity) AS BIGINT) AS units
FROM (SELECT DISTINCT * FROM invoice_line) l JOIN track t ON l.track_id = t.track_id
WHERE l.unit_price IS NOT NULL AND t.unit_price IS NOT NULL AND l.unit_price <> t.unit_price
GROUP BY l.track_id, t.unit_price"""
