"""Gap-free surrogate keys and ranking helpers.

``row_number`` over an unpartitioned window pulls every row into one task. For
inputs that grow with the data, :func:`gap_free_key` numbers rows inside
buckets that are monotone in the ordering (for example the calendar date of a
timestamp), then adds each bucket's starting offset, a running sum over the
small table of bucket counts. The result equals the global numbering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gap_free_key(df: DataFrame, order_by: Sequence[Column | str], bucket: Column,
                 name: str) -> DataFrame:
    """Add ``name`` numbering the rows 1..N in ``order_by`` order, without gaps.

    ``bucket`` must be non-decreasing in the ordering: every row of a smaller
    bucket sorts before every row of a larger one. Rows must be unique in the
    ordering for the numbering to be deterministic. The bucket count table is
    bounded by the number of buckets, so its running sum is cheap and its
    broadcast is bounded.
    """
    bcol = "__key_bucket"
    local = Window.partitionBy(bcol).orderBy(*order_by)
    numbered = df.withColumn(bcol, bucket).withColumn("__local", F.row_number().over(local))
    # Bucket sizes come from the numbered rows themselves, so both branches
    # share one shuffle of the input (Spark reuses the identical exchange).
    counts = numbered.groupBy(bcol).agg(F.max("__local").alias("__n"))
    offsets = counts.select(
        bcol,
        (F.sum("__n").over(Window.orderBy(bcol).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    ).fillna(0, subset=["__offset"])
    # A left join infers no extra filter on the numbered side, which keeps its
    # plan identical to the counting branch so the exchange is reused; every
    # bucket has an offset row.
    return (numbered
            .join(F.broadcast(offsets), bcol, "left")
            .withColumn(name, (F.col("__offset") + F.col("__local")).cast("bigint"))
            .drop(bcol, "__local", "__offset"))


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order (planned as a top-k, no full sort)."""
    return df.orderBy(*order_by).limit(k)


def rank_within(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column],
                k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each partition, numbered 1..k in ``name``.

    Spark plans the filter on ``row_number`` as a per-partition group limit, so
    each task keeps at most ``k`` rows per group before the final window.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn(name, F.row_number().over(w))
            .where(F.col(name) <= k))
