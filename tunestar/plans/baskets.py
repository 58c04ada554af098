"""Tracks bought together: the most frequent pairs of tracks on one invoice.

Counting every pair inside every invoice is quadratic in the size of the
largest invoice. The job prunes first, exactly:

1. Pairs of invoices with at most ``small_invoice`` distinct tracks are
   counted; the ``k``-th largest of those counts is a lower bound ``theta``
   on the ``k``-th largest true count (a pair's true count is at least its
   count over small invoices).
2. A pair bought together on ``theta`` invoices has both tracks on at least
   ``theta`` invoices, so only tracks that reach ``theta`` can be in the
   answer. Pairs are then counted exactly over all invoices, among those
   tracks only.

Both steps are self-joins on the invoice id of distinct (invoice, track)
rows, planned by Spark as equi-joins; adaptive execution splits a skewed
invoice's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.functions.columns import genre_class
from tunestar.operators.keys import rank_within, top_k
from tunestar.sources.tables import Store

SMALL_INVOICE = 64


def _pair_counts(baskets: DataFrame) -> DataFrame:
    a, b = baskets.alias("a"), baskets.alias("b")
    return (a.join(b, (F.col("a.invoice_id") == F.col("b.invoice_id"))
                   & (F.col("a.track_id") < F.col("b.track_id")))
            .groupBy(F.col("a.track_id").alias("track_a"), F.col("b.track_id").alias("track_b"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("invoices")))


def _top(pairs: DataFrame, k: int) -> DataFrame:
    return top_k(pairs, k, [F.desc("invoices"), F.asc("track_a"), F.asc("track_b")])


def frequent_track_pairs(invoice_line: DataFrame, k: int = 100,
                         small_invoice: int = SMALL_INVOICE) -> DataFrame:
    baskets = (invoice_line.where(F.col("invoice_id").isNotNull() & F.col("track_id").isNotNull())
               .select("invoice_id", "track_id").distinct())
    sizes = baskets.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("size"))
    small = baskets.join(sizes.where(F.col("size") <= small_invoice), "invoice_id", "left_semi")
    bound = _top(_pair_counts(small), k).agg(F.count(F.lit(1)).alias("n"),
                                             F.min("invoices").alias("theta")).first()
    theta = int(bound["theta"]) if bound["n"] == k else 1
    per_track = baskets.groupBy("track_id").agg(F.count(F.lit(1)).alias("invoices"))
    candidates = per_track.where(F.col("invoices") >= theta).select("track_id")
    pruned = baskets.join(candidates, "track_id", "left_semi")
    return _top(_pair_counts(pruned), k)


def frequent_track_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_track_pairs(Store(spark, data_dir).invoice_line)


def _class_pair_counts(baskets: DataFrame) -> DataFrame:
    a, b = baskets.alias("a"), baskets.alias("b")
    return (a.join(b, (F.col("a.invoice_id") == F.col("b.invoice_id"))
                   & (F.col("a.genre_class") == F.col("b.genre_class"))
                   & (F.col("a.track_id") < F.col("b.track_id")))
            .groupBy(F.col("a.genre_class").alias("genre_class"),
                     F.col("a.track_id").alias("track_a"), F.col("b.track_id").alias("track_b"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("invoices")))


def _class_top(pairs: DataFrame, k: int) -> DataFrame:
    return rank_within(pairs, ["genre_class"],
                       [F.desc("invoices"), F.asc("track_a"), F.asc("track_b")], k)


def pairs_by_genre_class(invoice_line: DataFrame, track: DataFrame, genre: DataFrame,
                         k: int = 100, small_invoice: int = SMALL_INVOICE) -> DataFrame:
    """The ``k`` track pairs most often bought together inside each genre class.

    Both tracks of a pair share the class (television or music) and exist in
    the catalogue; a track without a known genre counts as music. The pruning
    of :func:`frequent_track_pairs` runs per class: small invoices give each
    class its own lower bound, and only tracks reaching their class's bound
    are paired over all invoices.
    """
    classes = (track.select("track_id", "genre_id")
               .join(F.broadcast(genre.select("genre_id", "name")), "genre_id", "left")
               .select("track_id", genre_class(F.col("name")).alias("genre_class")))
    baskets = (invoice_line.where(F.col("invoice_id").isNotNull() & F.col("track_id").isNotNull())
               .select("invoice_id", "track_id").distinct()
               .join(classes, "track_id"))
    sizes = baskets.groupBy("invoice_id", "genre_class").agg(F.count(F.lit(1)).alias("size"))
    small = baskets.join(sizes.where(F.col("size") <= small_invoice),
                         ["invoice_id", "genre_class"], "left_semi")
    bounds = (_class_top(_class_pair_counts(small), k).groupBy("genre_class")
              .agg(F.count(F.lit(1)).alias("n"), F.min("invoices").alias("theta"))
              .select("genre_class",
                      F.when(F.col("n") == k, F.col("theta")).otherwise(1).alias("theta")))
    per_track = baskets.groupBy("track_id", "genre_class").agg(
        F.count(F.lit(1)).alias("invoices"))
    # One bound per class: a two-row table.
    candidates = (per_track.join(F.broadcast(bounds), "genre_class", "left")
                  .where(F.col("invoices") >= F.coalesce("theta", F.lit(1)))
                  .select("track_id"))
    pruned = baskets.join(candidates, "track_id", "left_semi")
    return (_class_top(_class_pair_counts(pruned), k)
            .select("genre_class", F.col("rank").cast("bigint"), "track_a", "track_b",
                    "invoices")
            .orderBy("genre_class", "rank"))


def basket_pairs_by_genre_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = Store(spark, data_dir)
    return pairs_by_genre_class(store.invoice_line, store.track, store.genre)


# Reference SQL (DuckDB dialect) over views named like the store tables.

FREQUENT_TRACK_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT invoice_id, track_id FROM invoice_line
           WHERE invoice_id IS NOT NULL AND track_id IS NOT NULL)
SELECT x.track_id AS track_a, y.track_id AS track_b, CAST(COUNT(*) AS BIGINT) AS invoices
FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.track_id < y.track_id
GROUP BY x.track_id, y.track_id
ORDER BY invoices DESC, track_a, track_b
LIMIT 100"""

BASKET_PAIRS_BY_GENRE_CLASS_SQL = """
WITH c AS (
  SELECT t.track_id,
    CASE WHEN g.name IN ('TV Shows', 'Science Fiction', 'Drama', 'Comedy',
                         'Sci Fi & Fantasy', 'Soundtrack') THEN 'TV' ELSE 'MUSIC' END
      AS genre_class
  FROM track t LEFT JOIN genre g ON t.genre_id = g.genre_id
), b AS (
  SELECT DISTINCT l.invoice_id, l.track_id, c.genre_class
  FROM invoice_line l JOIN c ON l.track_id = c.track_id
  WHERE l.invoice_id IS NOT NULL AND l.track_id IS NOT NULL
), p AS (
  SELECT x.genre_class, x.track_id AS track_a, y.track_id AS track_b,
    CAST(COUNT(*) AS BIGINT) AS invoices
  FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.genre_class = y.genre_class
    AND x.track_id < y.track_id
  GROUP BY 1, 2, 3
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre_class
                                    ORDER BY invoices DESC, track_a, track_b) AS BIGINT) AS rank
  FROM p
)
SELECT genre_class, rank, track_a, track_b, invoices FROM r WHERE rank <= 100
ORDER BY genre_class, rank"""
