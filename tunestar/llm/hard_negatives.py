"""Hard negatives for contrastive training, from full exact scores.

Every anchor is scored against every row in blocks. A score is an integer inner product,
taken by the method of the Four Russians: for each eight dimensions of an anchor, a table
holds the sum of each of the 256 subsets of its components. A row's components are cut
into bit planes and eight of them packed into a byte, which names the entry to look up.
Shifting and adding the entries of all planes gives the exact score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunestar.llm.storage import Scratch
from tunestar.llm.vectors import LARGEST, finite_vectors, first_of_each, matrix

# A block of rows meets a block of anchors in one task.
ROWS, ANCHORS = 2048, 512
# So many rows at a time keep their sums in the processor's cache.
AT_ONCE = 256


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables ``[group, subset, anchor]`` of the sums over subsets of eight dimensions."""
    count, size = anchors.shape
    padded = np.zeros((count, -(-size // 8) * 8), anchors.dtype)
    padded[:, :size] = anchors
    groups = padded.reshape(count, -1, 8)
    tables = np.zeros((groups.shape[1], 256, count), anchors.dtype)
    for bit in range(8):
        tables[:, 1 << bit:2 << bit] = tables[:, :1 << bit] + groups[:, :, bit].T[:, None, :]
    return tables


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Bytes ``[plane, group, row]`` of the rows in two's complement, the sign's plane last."""
    planes = int(np.abs(rows).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((rows >> plane & 1).astype(np.uint8), axis=1, bitorder="little").T
                     for plane in range(planes)])


def inner_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products ``[row, anchor]`` of integer vectors."""
    planes = bit_planes(rows)
    largest = int(np.abs(anchors).max(initial=0)) << len(planes)
    kind = np.int32 if largest * anchors.shape[1] < 2 ** 31 else np.int64
    tables = subset_sums(anchors.astype(kind))
    scores = np.empty((len(rows), len(anchors)), kind)
    for start in range(0, len(rows), AT_ONCE):
        part = planes[:, :, start:start + AT_ONCE]
        sums = scores[start:start + AT_ONCE]
        sums[:] = 0
        for plane in reversed(range(len(planes))):
            sums <<= 1
            for group, table in enumerate(tables):
                if plane == len(planes) - 1:
                    sums -= table[part[plane, group]]
                else:
                    sums += table[part[plane, group]]
    return scores


def _blocks(ids: Column, count: int, size: int) -> tuple[Column, Column]:
    """The block an id falls in, and the numbers of all blocks."""
    blocks = max(1, -(-count // size))
    return F.pmod(F.xxhash64(ids), F.lit(blocks)).cast("int"), F.sequence(F.lit(0), F.lit(blocks - 1))


def _nearest_alike(count: int):
    """Scores anchors against the rows of their own label; the best ``count`` of a block."""
    def score(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        by_label = dict(list(rows.groupby("label")))
        for label, own in anchors.groupby("label"):
            if label not in by_label:
                continue
            alike = by_label[label]
            scores = inner_products(matrix(own["vector"]).astype(np.int64), matrix(alike["vector"]).astype(np.int64))
            row, anchor = np.indices(scores.shape).reshape(2, -1)
            ids, anchor_ids, scores = alike["vec_id"].to_numpy()[row], own["vec_id"].to_numpy()[anchor], scores.ravel()
            other = np.flatnonzero(ids != anchor_ids)
            best = other[first_of_each(anchor_ids[other], scores[other], ids[other], count)]
            found.append(pd.DataFrame({"anchor_id": anchor_ids[best], "positive_id": ids[best],
                                       "positive_score": scores[best].astype(np.int64)}))
        return pd.concat(found) if found else pd.DataFrame(
            {k: np.zeros(0, np.int64) for k in ("anchor_id", "positive_id", "positive_score")})

    return score


def _nearest_unlike(count: int, least: int):
    """The best ``count`` rows of a block below each positive, of other labels."""
    def score(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        columns = {k: [np.zeros(0, np.int64)] for k in (
            "anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")}
        if len(anchors) and len(rows):
            scores = inner_products(matrix(anchors["vector"]).astype(np.int64), matrix(rows["vector"]).astype(np.int64))
            unlike = rows["label"].to_numpy()[:, None] != anchors["label"].to_numpy()[None, :]
            ids, anchor_ids = rows["vec_id"].to_numpy(), anchors["vec_id"].to_numpy()
            most = max(map(len, anchors["positives"]))
            for place in range(most):
                held = np.array([len(x) > place for x in anchors["positives"]])
                positive = np.array([x[place]["positive_score"] if len(x) > place else 0
                                     for x in anchors["positives"]], np.int64)
                positive_ids = np.array([x[place]["positive_id"] if len(x) > place else 0
                                         for x in anchors["positives"]], np.int64)
                lowest = -(-least * positive // 100)
                row, anchor = np.nonzero(unlike & held & (scores <= positive) & (scores >= lowest))
                best = first_of_each(anchor, scores[row, anchor].astype(np.int64), ids[row], count)
                row, anchor = row[best], anchor[best]
                for name, values in (("anchor_id", anchor_ids[anchor]), ("positive_id", positive_ids[anchor]),
                                     ("positive_score", positive[anchor]), ("negative_id", ids[row]),
                                     ("negative_score", scores[row, anchor].astype(np.int64))):
                    columns[name].append(values)
        return pd.DataFrame({k: np.concatenate(v) for k, v in columns.items()})

    return score


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least: int = 80, scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the nearest rows of other labels.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` picks the
    anchors among them. Components are multiplied by ``scale`` and rounded down. An
    anchor's positives are the ``positives`` other rows of its label with the highest
    scores. A negative scores at most as high as the positive and at least ``least``
    percent of it; the ``negatives`` highest are returned, ranked from 1. Ties go to the
    smaller id.

    Rows with a null id, label, vector or component, or a component that is not finite or
    of 16,384 or more in size, take no part; of rows that share an id, one does. Vectors
    are compared with those of equal length. Further columns are left out. An empty table
    gives an empty result.

    Anchors and rows meet in blocks of bounded size, so neither side is held whole
    anywhere, and no group of copies can fill a task.
    """
    scratch = Scratch(embeddings.sparkSession, "hard-negatives")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    rows = scratch.stored(
        finite_vectors(embeddings.where("label IS NOT NULL"), "label", largest=LARGEST)
        .select("vec_id", "size", "label", whole.alias("vector"), is_anchor.alias("is_anchor")), "rows")
    count, anchor_count = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    row_block, row_blocks = _blocks(F.col("vec_id"), count, ROWS)
    anchor_block, anchor_blocks = _blocks(F.col("vec_id"), anchor_count, ANCHORS)
    meeting = ["size", "rows", "anchors"]

    def everywhere(anchors: DataFrame):
        return anchors.withColumns({"anchors": anchor_block, "rows": F.explode(row_blocks)}).groupBy(*meeting)

    dealt = (rows.select("vec_id", "size", "label", "vector", row_block.alias("rows"),
                         F.explode(anchor_blocks).alias("anchors"))).groupBy(*meeting)
    anchors = rows.where("is_anchor").select("vec_id", "size", "label", "vector")
    alike = everywhere(anchors).cogroup(dealt).applyInPandas(
        _nearest_alike(positives), "anchor_id long, positive_id long, positive_score long")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (alike.withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives)
              .groupBy(F.col("anchor_id").alias("vec_id"))
              .agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    matched = scratch.stored(anchors.join(chosen, "vec_id"), "positives")
    unlike = everywhere(matched).cogroup(dealt).applyInPandas(
        _nearest_unlike(negatives, least), "anchor_id long, positive_id long, positive_score long, "
        "negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = scratch.stored(unlike.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives)
                           .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score",
                                   "negative_score"), "found")
    scratch.remove("rows", "positives")
    return found
