"""Operators over embeddings, against plain comparisons of all pairs, on invented vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tunestar.llm.clustering import clustered
from tunestar.llm.hard_negatives import hard_negatives, inner_products
from tunestar.llm.nearest import nearest_neighbours

SCHEMA = "vec_id long, label int, embedding array<float>, size string, score string, rows string"
NAN = float("nan")
# Rows that no operator can use.
UNUSABLE = [(None, 1, [1.0] * 64), (9001, 1, None), (9002, 1, []), (9003, 1, [1.0] * 63 + [None]),
            (9004, 1, [NAN] + [0.0] * 63), (9005, 1, [float("inf")] * 64)]


def frame(spark, rows):
    """Vectors with further columns whose names the operators also use inside."""
    return spark.createDataFrame([(*row, "s", "c", "r") for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def vectors():
    """Clusters of unlike density, copies, near copies and vectors of unlike norms."""
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((8, 64))
    points = np.concatenate([centres[rng.integers(0, 8, 1500)] + rng.standard_normal((1500, 64)),
                             rng.standard_normal((700, 64)) * rng.choice([0.5, 1, 3], 700)[:, None]])
    points /= 8
    points[300:500] = points[300]
    points[500:560] = points[500] + rng.standard_normal((60, 64)) / 1000
    points = points.astype(np.float32)
    labels = rng.integers(0, 5, len(points))
    return [(i * 10, int(label), point.tolist()) for i, (label, point) in enumerate(zip(labels, points))]


def whole(rows):
    return np.floor(np.array([row[2] for row in rows]) * 256).astype(np.int64)


def test_subset_sums_give_exact_inner_products():
    rng = np.random.default_rng(1)
    for size, most in ((1, 3), (8, 200), (13, 5000), (64, 4_000_000)):
        anchors, rows = rng.integers(-most, most + 1, (7, size)), rng.integers(-most, most + 1, (300, size))
        assert (inner_products(anchors, rows) == rows @ anchors.T).all()
    assert (inner_products(np.array([[2, 3]]), np.array([[-1, -1], [0, 0]])) == [[-5], [0]]).all()


def test_hard_negatives_match_all_pairs(spark, vectors):
    rows = vectors + [(7, None, [1.0] * 64), (90001, 77, [0.1] * 64)]
    found = hard_negatives(frame(spark, rows + rows[:5] + UNUSABLE), F.col("vec_id") % 400 == 0)
    ids, labels = np.array([r[0] for r in vectors]), np.array([r[1] for r in vectors])
    ids, labels = np.append(ids, 90001), np.append(labels, 77)
    points = whole(vectors + rows[-1:])
    expected = set()
    for anchor in np.flatnonzero(ids % 400 == 0):
        scores = points @ points[anchor]
        order = np.lexsort((ids, -scores))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            fitting = [i for i in order if labels[i] != labels[anchor]
                       and 80 * scores[positive] <= 100 * scores[i] <= 100 * scores[positive]]
            expected |= {(ids[anchor], ids[positive], rank, ids[i], scores[positive], scores[i])
                         for rank, i in enumerate(fitting[:5], 1)}
    got = [tuple(row) for row in found.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_clusters_match_plain_rounds(spark, vectors):
    found = clustered(frame(spark, vectors + vectors[:3] + UNUSABLE + [(5, 1, [0.5] * 63)]), clusters=9, rounds=4)
    points, ids = whole(vectors), [row[0] for row in vectors]
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:9]
    centroids = points[first]
    for _ in range(4):
        nearest = np.square(points[:, None] - centroids[None]).sum(2).argmin(1)
        centroids = np.array([points[nearest == c].sum(0) // (nearest == c).sum() if (nearest == c).any()
                              else centroids[c] for c in range(9)])
    distances = np.square(points[:, None] - centroids[None]).sum(2)
    nearest, least = distances.argmin(1), distances.min(1)
    got = {row.vec_id: row for row in found.collect()}
    assert len(got) == len(ids) == found.count()
    for i, number in enumerate(ids):
        row = got[number]
        assert (row.cluster, row.distance) == (nearest[i], least[i])
        assert row.cluster_inertia == least[nearest == nearest[i]].sum() and row.inertia == least.sum()
        assert row.centroid_sha256 == hashlib.sha256(
            ",".join(map(str, centroids[nearest[i]])).encode()).hexdigest()


def test_few_vectors_start_their_own_clusters(spark):
    rows = clustered(frame(spark, [(1, 1, [0.5] * 64), (2, 1, [0.5] * 64), (3, None, [-0.5] * 64)])).collect()
    by_id = {row.vec_id: row for row in rows}
    assert len(rows) == 3 and by_id[1].cluster == by_id[2].cluster != by_id[3].cluster
    assert {row.inertia for row in rows} == {0}


def test_most_of_the_nearest_are_found(spark, vectors):
    rows = vectors + [(100_001, 1, [1.0, 2.0]), (100_002, 1, [3.0, 1.0]), (100_003, 1, [0.0] * 64)]
    found = nearest_neighbours(frame(spark, rows + vectors[:3] + UNUSABLE),
                               (F.col("vec_id") % 100 == 0) | (F.col("vec_id") == 100_001))
    points, ids = np.array([row[2] for row in vectors]), np.array([row[0] for row in vectors])
    got: dict[int, list] = {}
    for row in found.orderBy("query_id", "rank").collect():
        got.setdefault(row.query_id, []).append(row)
    assert [(x.vec_id, x.score) for x in got.pop(100_001)] == [(100_002, 5.0)]
    hits = 0
    for query in np.flatnonzero(ids % 100 == 0):
        scores = points @ points[query]
        rows = got.pop(ids[query])
        assert [x.rank for x in rows] == list(range(1, 21))
        assert [(-x.score, x.vec_id) for x in rows] == sorted((-x.score, x.vec_id) for x in rows)
        for x in rows:
            assert x.vec_id != ids[query] and x.score == pytest.approx(scores[x.vec_id // 10], abs=1e-12)
        order = np.lexsort((ids, -scores.round(12)))
        hits += len({x.vec_id for x in rows} & set(ids[order[order != query][:20]]))
    assert not got
    assert hits >= 0.9 * 20 * (ids % 100 == 0).sum()


def test_few_rows_are_all_found(spark):
    rows = [(i, 0, [float(i), 1.0]) for i in range(6)]
    found = nearest_neighbours(frame(spark, rows), F.col("vec_id") == 0)
    assert [row.vec_id for row in found.orderBy("rank").collect()] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("rows", [[], UNUSABLE])
def test_no_usable_vectors_give_no_rows(spark, rows):
    for found in (hard_negatives(frame(spark, rows), F.col("vec_id") % 100 == 0), clustered(frame(spark, rows)),
                  nearest_neighbours(frame(spark, rows), F.col("vec_id") % 20 == 0)):
        assert found.collect() == []
