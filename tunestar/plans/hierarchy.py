"""The employee hierarchy: reporting chains and spans of control.

Both walk ``reports_to`` with iterated joins. Chains use pointer jumping:
every round each unresolved employee jumps to the node its current target
has reached, so the distance covered doubles and a chain of length L resolves
in about log2(L) rounds. A chain still open after covering more steps than
there are employees must revisit someone: it is a cycle. Each round's state
is checkpointed to the shared work folder, which cuts the lineage of the
loop and lets a lost executor recompute from the last round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.session import work_dir
from tunestar.sources.tables import Store


def _employees(store: Store) -> DataFrame:
    return store.employee.select("employee_id", "reports_to").dropDuplicates(["employee_id"])


def reporting_chain(spark: SparkSession, employee: DataFrame) -> DataFrame:
    """Per employee: depth and top manager of an intact chain, else status only."""
    work_dir(spark)
    n = employee.count()
    state = employee.select(
        "employee_id",
        F.col("reports_to").alias("at"),
        F.lit(1).cast("bigint").alias("steps"),
        F.when(F.col("reports_to").isNull(), "ok").alias("status"),
        F.when(F.col("reports_to").isNull(), F.col("employee_id")).alias("top_id"),
        F.when(F.col("reports_to").isNull(), F.lit(0)).cast("bigint").alias("depth"))
    while True:
        look = state.select(F.col("employee_id").alias("l_id"), F.col("at").alias("l_at"),
                            F.col("steps").alias("l_steps"), F.col("status").alias("l_status"),
                            F.col("top_id").alias("l_top"), F.col("depth").alias("l_depth"))
        j = state.join(look, state.at == look.l_id, "left")
        open_ = F.col("status").isNull()
        status = (F.when(~open_, F.col("status"))
                  .when(F.col("l_id").isNull(), "dangling")
                  .when(F.col("l_status").isNotNull(), F.col("l_status"))
                  .when(F.col("steps") + F.col("l_steps") > n, "cycle"))
        resolved_ok = open_ & (F.col("l_status") == "ok")
        state = j.select(
            "employee_id",
            F.when(open_ & F.col("l_status").isNull(), F.col("l_at")).otherwise(F.col("at"))
            .alias("at"),
            F.when(open_ & F.col("l_status").isNull(), F.col("steps") + F.col("l_steps"))
            .otherwise(F.col("steps")).alias("steps"),
            status.alias("status"),
            F.when(resolved_ok, F.col("l_top")).otherwise(F.col("top_id")).alias("top_id"),
            F.when(resolved_ok, F.col("steps") + F.col("l_depth")).otherwise(F.col("depth"))
            .alias("depth"),
        ).checkpoint()
        if state.where(F.col("status").isNull()).limit(1).count() == 0:
            break
    ok = F.col("status") == "ok"
    return state.select("employee_id",
                        F.when(ok, F.col("depth")).cast("int").alias("depth"),
                        F.when(ok, F.col("top_id")).cast("bigint").alias("top_id"), "status")


def span_of_control(spark: SparkSession, employee: DataFrame) -> DataFrame:
    """Per employee: direct reports and all distinct employees below them.

    The reachability pairs (employee, manager reached) grow by squaring: each
    round joins the pairs with themselves, so a chain of length L closes in
    about log2(L) rounds. Pairs of an employee with itself (cycles) are dropped.
    """
    work_dir(spark)
    edges = (employee.where(F.col("reports_to").isNotNull())
             .select(F.col("employee_id").alias("below"), F.col("reports_to").alias("above"))
             .distinct())
    pairs = edges.checkpoint()
    size = pairs.count()
    while True:
        step = (pairs.alias("a").join(pairs.alias("b"), F.col("a.above") == F.col("b.below"))
                .select(F.col("a.below").alias("below"), F.col("b.above").alias("above")))
        grown = pairs.unionByName(step).distinct().checkpoint()
        grown_size = grown.count()
        pairs = grown
        if grown_size == size:
            break
        size = grown_size
    others = pairs.where(F.col("below") != F.col("above"))
    direct = edges.groupBy("above").agg(F.count(F.lit(1)).alias("direct_reports"))
    everyone = others.groupBy("above").agg(F.count(F.lit(1)).alias("all_reports"))
    return (employee.select("employee_id").distinct()
            .join(direct, F.col("employee_id") == direct.above, "left").drop("above")
            .join(everyone, F.col("employee_id") == everyone.above, "left").drop("above")
            .select("employee_id",
                    F.coalesce("direct_reports", F.lit(0)).cast("bigint").alias("direct_reports"),
                    F.coalesce("all_reports", F.lit(0)).cast("bigint").alias("all_reports")))


def employee_reporting_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_chain(spark, _employees(Store(spark, data_dir)))


def employee_span_of_control_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return span_of_control(spark, _employees(Store(spark, data_dir)))


# Reference SQL (DuckDB dialect): a recursive walk of every chain.

EMPLOYEE_REPORTING_CHAIN_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT ON (employee_id) employee_id, reports_to FROM employee),
walk(start, node, steps, path) AS (
  SELECT employee_id, employee_id, 0, [employee_id] FROM e
  UNION ALL
  SELECT w.start, x.employee_id, w.steps + 1, list_append(w.path, x.employee_id)
  FROM walk w JOIN e cur ON cur.employee_id = w.node
  JOIN e x ON x.employee_id = cur.reports_to
  WHERE NOT list_contains(w.path, cur.reports_to)),
last AS (
  SELECT start, arg_max(node, steps) AS node, MAX(steps) AS steps FROM walk GROUP BY start)
SELECT l.start AS employee_id,
  CASE WHEN cur.reports_to IS NULL THEN CAST(l.steps AS INTEGER) END AS depth,
  CASE WHEN cur.reports_to IS NULL THEN CAST(l.node AS BIGINT) END AS top_id,
  CASE WHEN cur.reports_to IS NULL THEN 'ok'
       WHEN NOT EXISTS (SELECT 1 FROM e y WHERE y.employee_id = cur.reports_to) THEN 'dangling'
       ELSE 'cycle' END AS status
FROM last l JOIN e cur ON cur.employee_id = l.node"""

EMPLOYEE_SPAN_OF_CONTROL_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT ON (employee_id) employee_id, reports_to FROM employee),
up(below, above) AS (
  SELECT employee_id, reports_to FROM e WHERE reports_to IS NOT NULL
  UNION
  SELECT u.below, x.reports_to FROM up u JOIN e x ON x.employee_id = u.above
  WHERE x.reports_to IS NOT NULL)
SELECT e.employee_id,
  CAST((SELECT COUNT(*) FROM e d WHERE d.reports_to = e.employee_id) AS BIGINT)
    AS direct_reports,
  CAST((SELECT COUNT(DISTINCT below) FROM up WHERE up.above = e.employee_id
        AND up.below <> e.employee_id) AS BIGINT) AS all_reports
FROM e"""
