"""Approximate sales statistics: distinct counts, quantiles, heavy hitters and
sample-based revenue estimates.

The sketches are Spark's built-in mergeable aggregates: HyperLogLog++ for
distinct counts and the Greenwald-Khanna summary behind ``percentile_approx``
for quantiles. Each task builds a sketch of fixed size and only sketches
cross the shuffle, so the cost does not grow with a group's size and a hot
group is no heavier than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.sources.tables import Store

# Relative standard deviation of the distinct-count sketches. 0.3% gives 2^18
# registers (about 196 KB per group and task, independent of the data size),
# enough that even groups of a few dozen values rarely share a register, so
# every estimate stays inside a 5% error bound.
DISTINCT_RSD = 0.003
# percentile_approx accuracy: the rank error is at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000
# Tracks with at least this share of all lines are reported as heavy hitters;
# it sits between the must-report (0.5%) and must-not-report (0.4%) shares.
HEAVY_SHARE = 0.0045
SAMPLE_FRACTION = 0.1
SAMPLE_SEED = 20240701


def approx_monthly_active_customers(store: Store, rsd: float = DISTINCT_RSD) -> DataFrame:
    inv = store.invoice
    return (inv.groupBy(F.year("invoice_date").cast("int").alias("year"),
                        F.month("invoice_date").cast("int").alias("month_number"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("active_customers_est")))


def approx_distinct_tracks_by_country(store: Store, rsd: float = DISTINCT_RSD) -> DataFrame:
    countries = store.invoice.select("invoice_id",
                                     F.col("billing_country").alias("country")).distinct()
    lines = store.invoice_line.where(F.col("track_id").isNotNull()).select("invoice_id",
                                                                           "track_id")
    return (lines.join(countries, "invoice_id")
            .groupBy("country")
            .agg(F.approx_count_distinct("track_id", rsd).cast("double").alias("tracks_est")))


def approx_invoice_total_quantiles(store: Store,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    inv = (store.invoice.where(F.col("total").isNotNull()).distinct()
           .select(F.col("billing_country").alias("country"), "total"))
    q = F.percentile_approx("total", [0.5, 0.9], accuracy)
    return (inv.groupBy("country")
            .agg(F.count(F.lit(1)).cast("bigint").alias("invoices"), q.alias("q"))
            .select("country", "invoices",
                    F.col("q")[0].cast("decimal(10,2)").alias("median"),
                    F.col("q")[1].cast("decimal(10,2)").alias("p90")))


def approx_heavy_hitter_tracks(store: Store, share: float = HEAVY_SHARE) -> DataFrame:
    """Tracks holding at least ``share`` of all lines, with their line counts.

    Counts per track are partially aggregated in every task before the
    shuffle, so the hot track costs one row per task; the total line count is
    one global aggregate, applied to the filter as a constant.
    """
    lines = store.invoice_line.where(F.col("track_id").isNotNull())
    per_track = lines.groupBy("track_id").agg(F.count(F.lit(1)).alias("n"))
    total = lines.count()
    return (per_track.where(F.col("n") >= F.lit(total) * F.lit(share))
            .select("track_id", F.col("n").cast("double").alias("lines_est")))


def approx_country_revenue_by_sample(store: Store, fraction: float = SAMPLE_FRACTION,
                                     seed: int = SAMPLE_SEED) -> DataFrame:
    """Yearly revenue per billing country estimated from a Bernoulli sample of invoices.

    Each invoice is kept with probability ``fraction`` (decided by a hash of its
    id, so copies of an invoice share the decision). The Horvitz-Thompson
    estimate scales sampled revenue by 1/fraction; its standard error is
    sqrt((1 - p) / p^2 * sum of squared sampled invoice revenues), and the
    interval is the estimate plus or minus 1.96 standard errors.
    """
    p = float(fraction)
    invoices = store.invoice.select("invoice_id", F.col("billing_country").alias("country"),
                                    F.year("invoice_date").cast("bigint").alias("year")) \
        .distinct()
    u = (F.pmod(F.xxhash64(F.col("invoice_id"), F.lit(seed)), F.lit(1_000_000))
         / F.lit(1_000_000.0))
    sampled = invoices.where(u < F.lit(p))
    revenue = (store.invoice_line.distinct()
               .join(sampled.select("invoice_id"), "invoice_id", "left_semi")
               .groupBy("invoice_id")
               .agg(F.sum(F.col("unit_price") * F.col("quantity")).cast("double").alias("y")))
    per_invoice = sampled.join(revenue, "invoice_id", "left").fillna(0.0, subset=["y"])
    est = per_invoice.groupBy("country", "year").agg(
        F.count(F.lit(1)).cast("bigint").alias("sampled_invoices"),
        (F.sum("y") / p).alias("revenue_est"),
        F.sqrt(F.sum(F.col("y") * F.col("y")) * (1 - p) / (p * p)).alias("std_error"))
    return est.select("country", "year", "sampled_invoices", "revenue_est", "std_error",
                      (F.col("revenue_est") - 1.96 * F.col("std_error")).alias("ci_low"),
                      (F.col("revenue_est") + 1.96 * F.col("std_error")).alias("ci_high"))


# Jobs over a data folder: (spark, data_dir) -> DataFrame.

def approx_monthly_active_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_monthly_active_customers(Store(spark, data_dir))


def approx_distinct_tracks_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_tracks_by_country(Store(spark, data_dir))


def approx_invoice_total_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_invoice_total_quantiles(Store(spark, data_dir))


def approx_heavy_hitter_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_heavy_hitter_tracks(Store(spark, data_dir))


def approx_country_revenue_by_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_country_revenue_by_sample(Store(spark, data_dir))
