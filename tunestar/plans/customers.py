"""Customer analytics: lifetime value, support reps, repeat buyers, monthly
actives, cohorts and buying episodes.

Exact distinct counts are two-phase aggregates: group by (group key, member)
first, which Spark partially aggregates before the exchange, then count the
members per group. A hot customer (one buyer holding a large share of the
invoices) therefore never lands whole in one task. Episodes are numbered with
windows partitioned by (customer, day) plus per-day offsets, the same
bucketed technique the gap-free keys use, so no window holds a whole customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.plans.star import build_dim_customer
from tunestar.sources.tables import Store

MONEY = "decimal(38,2)"
EPISODE_GAP_DAYS = 30


def _invoices(store: Store) -> DataFrame:
    return store.invoice.select("invoice_id", "customer_id", "invoice_date", "total").distinct()


def _per_customer(invoices: DataFrame) -> DataFrame:
    """Invoices, billed amount and purchase span per customer, two-phase."""
    per_invoice = invoices.groupBy("customer_id", "invoice_id").agg(
        F.sum("total").alias("billed"), F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"))
    return per_invoice.groupBy("customer_id").agg(
        F.count("invoice_id").alias("invoices"), F.sum("billed").alias("billed"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"))


def customer_lifetime_value(store: Store) -> DataFrame:
    customers = store.store_customer.select("customer_id").distinct()
    stats = _per_customer(_invoices(store))
    return (customers.join(stats, "customer_id", "left")
            .select("customer_id",
                    F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
                    F.col("billed").cast(MONEY).alias("billed"),
                    "first_purchase", "last_purchase"))


def support_rep_performance(store: Store) -> DataFrame:
    customers = (store.store_customer.where(F.col("support_rep_id").isNotNull())
                 .select("customer_id", "support_rep_id").distinct())
    stats = _per_customer(_invoices(store))
    per_rep = (customers.join(stats, "customer_id", "left")
               .groupBy("support_rep_id").agg(
                   F.count("customer_id").alias("customers"),
                   F.sum("invoices").alias("invoices"),
                   F.sum("billed").alias("billed")))
    employees = store.employee.select("employee_id", "last_name", "first_name")
    return (employees.join(per_rep, employees.employee_id == per_rep.support_rep_id, "left")
            .select("employee_id", "last_name", "first_name",
                    F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
                    F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
                    F.col("billed").cast(MONEY).alias("billed")))


def repeat_customer_rate_by_country(store: Store) -> DataFrame:
    counts = (_invoices(store).select("customer_id", "invoice_id").distinct()
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    dim = build_dim_customer(store.store_customer).select("customer_id", "country")
    per_country = (dim.join(counts, "customer_id")
                   .groupBy("country").agg(
                       F.count(F.lit(1)).cast("bigint").alias("buyers"),
                       F.count_if(F.col("n") >= 2).cast("bigint").alias("repeat_buyers")))
    return per_country.withColumn(
        "repeat_rate", F.col("repeat_buyers").cast("double") / F.col("buyers"))


def _month_of(ts: F.Column) -> list[F.Column]:
    return [F.year(ts).alias("year"), F.month(ts).alias("month_number")]


def monthly_active_customers(store: Store) -> DataFrame:
    inv = store.invoice.select(*_month_of(F.col("invoice_date")), "customer_id",
                               "invoice_id")
    key = ["year", "month_number"]
    active = (inv.select(*key, "customer_id").distinct().groupBy(*key)
              .agg(F.count("customer_id").cast("bigint").alias("active_customers")))
    invoices = (inv.select(*key, "invoice_id").distinct().groupBy(*key)
                .agg(F.count("invoice_id").cast("bigint").alias("invoices")))
    return (active.join(invoices, key)
            .select(F.col("year").cast("int"), F.col("month_number").cast("int"),
                    "active_customers", "invoices"))


def customer_cohort_retention(store: Store) -> DataFrame:
    inv = store.invoice.where(F.col("invoice_date").isNotNull())
    month_index = F.year("invoice_date") * 12 + F.month("invoice_date") - 1
    active = inv.select("customer_id", month_index.alias("m")).distinct()
    cohorts = active.groupBy("customer_id").agg(F.min("m").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = (active.join(cohorts, "customer_id")
              .select("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
              .groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active")))
    return (counts.join(F.broadcast(sizes), "cohort")
            .select(F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
                    (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"),
                    F.col("months_since").cast("int"),
                    F.col("cohort_size").cast("bigint"), F.col("active").cast("bigint")))


def customer_purchase_episodes(store: Store, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Buying episodes: a new one starts when more than ``gap_days`` pass without a purchase.

    Rows are windowed per (customer, day) only. The last purchase before each
    day comes from a per-(customer, day) table, whose windows hold at most one
    row per calendar day of a customer, and episode numbers are per-day
    running sums plus offsets from the same small table.
    """
    gap = F.expr(f"INTERVAL {int(gap_days)} DAYS")
    inv = (_invoices(store).where(F.col("invoice_date").isNotNull())
           .withColumn("day", F.col("invoice_date").cast("date")))
    by_customer_day = Window.partitionBy("customer_id").orderBy("day")
    days = (inv.groupBy("customer_id", "day").agg(F.max("invoice_date").alias("day_last"))
            .withColumn("before_day", F.lag("day_last").over(by_customer_day)))
    in_day = Window.partitionBy("customer_id", "day").orderBy("invoice_date", "invoice_id")
    previous = F.coalesce(F.lag("invoice_date").over(in_day), F.col("before_day"))
    flagged = (inv.join(days.select("customer_id", "day", "before_day"),
                        ["customer_id", "day"])
               .withColumn("starts", (previous.isNull()
                                      | (F.col("invoice_date") > previous + gap)).cast("int")))
    offsets = (flagged.groupBy("customer_id", "day").agg(F.sum("starts").alias("n"))
               .withColumn("offset", F.coalesce(F.sum("n").over(
                   by_customer_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    numbered = (flagged.join(offsets.select("customer_id", "day", "offset"),
                             ["customer_id", "day"])
                .withColumn("episode", F.col("offset") + F.sum("starts").over(
                    in_day.rowsBetween(Window.unboundedPreceding, 0))))
    return numbered.groupBy("customer_id", "episode").agg(
        F.min("invoice_date").alias("started"), F.max("invoice_date").alias("ended"),
        F.count(F.lit(1)).cast("bigint").alias("invoices"),
        F.sum("total").cast(MONEY).alias("billed")).select(
        "customer_id", F.col("episode").cast("int"), "started", "ended", "invoices",
        "billed")


def customer_address_history(invoice: DataFrame) -> DataFrame:
    """Every billing address of each customer, with the time it was valid.

    A version begins wherever an invoice's address differs from the one before. A large
    customer's invoices are compared day by day, each day by itself; only the days' last
    addresses and counts, one row a day, meet in one window.
    """
    place = F.struct(F.col("billing_country").alias("country"), F.col("billing_state").alias("state"),
                     F.col("billing_city").alias("city"), F.col("billing_address").alias("street"),
                     F.col("billing_postal_code").alias("postal_code"))
    rows = invoice.select("customer_id", "invoice_id", "invoice_date", F.to_date("invoice_date").alias("day"),
                          place.alias("place")).distinct()
    day = ["customer_id", "day"]
    in_day = Window.partitionBy(*day).orderBy("invoice_date", "invoice_id")
    by_day = Window.partitionBy("customer_id").orderBy("day")

    def changes(before: F.Column) -> F.Column:
        # There is always an address, even one without a value, so null means no invoice before.
        return F.when(before.isNull() | (before != F.col("place")), 1).otherwise(0)

    compared = rows.withColumns({"number": F.row_number().over(in_day), "before": F.lag("place").over(in_day)})
    compared = compared.withColumn("starts", F.when(F.col("number") == 1, 0).otherwise(changes(F.col("before"))))
    days = (compared.groupBy(*day).agg(
        F.sum("starts").alias("starts"), F.min_by("place", "number").alias("place"), F.max_by("place", "number").alias("last"))
        .withColumn("first", changes(F.lag("last").over(by_day)))
        .withColumn("offset", F.sum(F.col("first") + F.col("starts")).over(by_day) - F.col("starts")))
    versioned = (compared.join(days.select(*day, "offset"), day)
                 .withColumn("version", (F.col("offset") + F.sum("starts").over(in_day)).cast("int")))
    versions = (versioned.groupBy("customer_id", "version").agg(
        F.min("invoice_date").alias("valid_from"), F.first("place").alias("place"), F.count(F.lit(1)).alias("invoices")))
    following = versions.select("customer_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return (versions.join(following, ["customer_id", "version"], "left")
            .select("customer_id", "version", "place.*", "valid_from", "valid_to", "invoices"))


# Jobs over a data folder: (spark, data_dir) -> DataFrame.

def customer_lifetime_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_lifetime_value(Store(spark, data_dir))


def support_rep_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return support_rep_performance(Store(spark, data_dir))


def repeat_customer_rate_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_customer_rate_by_country(Store(spark, data_dir))


def monthly_active_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_active_customers(Store(spark, data_dir))


def customer_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_cohort_retention(Store(spark, data_dir))


def customer_purchase_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_purchase_episodes(Store(spark, data_dir))


def customer_address_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_address_history(Store(spark, data_dir).invoice)


# Reference SQL (DuckDB dialect) over views named like the store tables.

CUSTOMER_LIFETIME_VALUE_SQL = """
WITH inv AS (SELECT DISTINCT invoice_id, customer_id, invoice_date, total FROM invoice)
SELECT c.customer_id, CAST(COUNT(DISTINCT i.invoice_id) AS BIGINT) AS invoices,
  CAST(SUM(i.total) AS DECIMAL(38,2)) AS billed,
  MIN(i.invoice_date) AS first_purchase, MAX(i.invoice_date) AS last_purchase
FROM (SELECT DISTINCT customer_id FROM store_customer) c
LEFT JOIN inv i ON c.customer_id = i.customer_id
GROUP BY c.customer_id"""

SUPPORT_REP_PERFORMANCE_SQL = """
WITH inv AS (SELECT DISTINCT invoice_id, customer_id, invoice_date, total FROM invoice),
cust AS (SELECT DISTINCT customer_id, support_rep_id FROM store_customer)
SELECT e.employee_id, e.last_name, e.first_name,
  CAST(COUNT(DISTINCT c.customer_id) AS BIGINT) AS customers,
  CAST(COUNT(DISTINCT i.invoice_id) AS BIGINT) AS invoices,
  CAST(SUM(i.total) AS DECIMAL(38,2)) AS billed
FROM employee e
LEFT JOIN cust c ON c.support_rep_id = e.employee_id
LEFT JOIN inv i ON i.customer_id = c.customer_id
GROUP BY e.employee_id, e.last_name, e.first_name"""

REPEAT_CUSTOMER_RATE_BY_COUNTRY_SQL = """
WITH dc AS (
  SELECT DISTINCT customer_id, CASE WHEN country = 'NULL' THEN NULL ELSE country END AS country
  FROM store_customer),
n AS (SELECT customer_id, COUNT(DISTINCT invoice_id) AS n FROM invoice GROUP BY customer_id)
SELECT dc.country, CAST(COUNT(*) AS BIGINT) AS buyers,
  CAST(COUNT(*) FILTER (WHERE n.n >= 2) AS BIGINT) AS repeat_buyers,
  CAST(COUNT(*) FILTER (WHERE n.n >= 2) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM dc JOIN n ON dc.customer_id = n.customer_id
GROUP BY dc.country"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT CAST(year(invoice_date) AS INTEGER) AS year,
  CAST(month(invoice_date) AS INTEGER) AS month_number,
  CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS active_customers,
  CAST(COUNT(DISTINCT invoice_id) AS BIGINT) AS invoices
FROM invoice GROUP BY 1, 2"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT customer_id, year(invoice_date) * 12 + month(invoice_date) - 1 AS m
  FROM invoice WHERE invoice_date IS NOT NULL),
c AS (SELECT customer_id, MIN(m) AS cohort FROM a GROUP BY customer_id),
s AS (SELECT cohort, COUNT(*) AS cohort_size FROM c GROUP BY cohort)
SELECT CAST(c.cohort // 12 AS INTEGER) AS cohort_year,
  CAST(c.cohort % 12 + 1 AS INTEGER) AS cohort_month,
  CAST(a.m - c.cohort AS INTEGER) AS months_since,
  CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(COUNT(*) AS BIGINT) AS active
FROM a JOIN c ON a.customer_id = c.customer_id JOIN s ON s.cohort = c.cohort
GROUP BY c.cohort, a.m - c.cohort, s.cohort_size"""

CUSTOMER_PURCHASE_EPISODES_SQL = """
WITH inv AS (
  SELECT DISTINCT invoice_id, customer_id, invoice_date, total FROM invoice
  WHERE invoice_date IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(invoice_date) OVER w IS NULL
                   OR invoice_date > lag(invoice_date) OVER w + INTERVAL 30 DAY
            THEN 1 ELSE 0 END AS starts
  FROM inv WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_id)),
e AS (
  SELECT *, SUM(starts) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode FROM f)
SELECT customer_id, CAST(episode AS INTEGER) AS episode, MIN(invoice_date) AS started,
  MAX(invoice_date) AS ended, CAST(COUNT(*) AS BIGINT) AS invoices,
  CAST(SUM(total) AS DECIMAL(38,2)) AS billed
FROM e GROUP BY customer_id, episode"""

CUSTOMER_ADDRESS_HISTORY_SQL = """
WITH placed AS (
  SELECT DISTINCT customer_id, invoice_id, invoice_date,
    {'country': billing_country, 'state': billing_state, 'city': billing_city,
     'street': billing_address, 'postal_code': billing_postal_code} AS place
  FROM invoice
),
started AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 OR lag(place) OVER w IS DISTINCT FROM place
    THEN 1 ELSE 0 END AS starts
  FROM placed WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_id)
),
versioned AS (
  SELECT *, CAST(SUM(starts) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) AS INTEGER) AS version
  FROM started
)
SELECT customer_id, version, any_value(place).country AS country, any_value(place).state AS state,
  any_value(place).city AS city, any_value(place).street AS street,
  any_value(place).postal_code AS postal_code, MIN(invoice_date) AS valid_from,
  lead(MIN(invoice_date)) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to, COUNT(*) AS invoices
FROM versioned GROUP BY customer_id, version"""
