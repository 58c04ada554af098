"""What the operators over embedding vectors share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components of this size or more leave no room for exact 64-bit sums of products.
LARGEST = 2.0 ** 14


def finite_vectors(embeddings: DataFrame, *columns: str, largest: float = float("inf")) -> DataFrame:
    """One row ``(vec_id, size, embedding, *columns)`` for each id with a usable vector.

    Rows with a null id, a null or empty vector, a null or non-finite component or a
    component of at least ``largest`` in size are left out. Of rows that share an id, the
    one with the smallest vector (then the smallest further columns) counts.
    """
    vector = F.col("embedding")
    usable = vector.isNotNull() & (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest))
    rows = embeddings.where(F.col("vec_id").isNotNull() & usable).select("vec_id", "embedding", *columns)
    return (rows.groupBy("vec_id").agg(F.min(F.struct("embedding", *columns)).alias("least"))
            .select("vec_id", F.size("least.embedding").alias("size"), "least.*"))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.stack(vectors.to_list()).astype(np.float64)


def first_of_each(group: np.ndarray, score: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores of each group, ties by smaller id."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(order) else np.zeros(0, int)
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[place < count]
