"""K-means clusters whose vectors are compared again only when their bounds allow a change.

Each vector has an upper bound on the distance to its own centroid and a lower bound on
the distance to any other. While the gap between them is open, no other centroid can be
nearer. Each cluster keeps a heap of its vectors, ordered by gap. When centroids move, the
gaps of a whole cluster shrink by the same amount, so that amount is added up once for
the cluster (its drift) and no vector is touched. Only vectors at the top of a heap whose
gap the drift has used up are taken out and compared with all centroids.

Vectors lie in blocks, each with its own heaps and its own sums for each cluster. A round
is one pass over the blocks, written to the shared work folder, so that a lost executor
costs only the blocks it was working on. Only centroids and their sums meet on the driver.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.storage import Scratch
from tunestar.llm.vectors import LARGEST, finite_vectors, matrix
from tunestar.sources.tables import read_table

BLOCK = 8192
# Bounds are kept a little too tight, so that rounding cannot hide a change.
ROUNDING = 1e-12

STATE = ("block int, ids binary, vectors binary, clusters binary, heap_sizes binary, heap_keys binary, "
         "heap_vectors binary, sums array<bigint>, compared long")


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact for whole numbers: no sum here passes 2**53."""
    return (np.square(vectors).sum(1)[:, None] - 2 * (vectors @ centroids.T) + np.square(centroids).sum(1)[None, :])


class Block:
    """Some vectors, the cluster of each, and a heap of gaps for each cluster."""

    def __init__(self, number: int, ids: np.ndarray, vectors: np.ndarray, clusters: np.ndarray,
                 heaps: list[list[tuple[float, int]]], sums: np.ndarray):
        self.number, self.ids, self.vectors, self.clusters = number, ids, vectors, clusters
        self.heaps, self.sums, self.compared = heaps, sums, 0

    @classmethod
    def new(cls, number: int, ids: np.ndarray, vectors: np.ndarray, count: int) -> Block:
        """A block whose vectors belong to no cluster yet."""
        return cls(number, ids, vectors, np.full(len(ids), -1, np.int32), [[] for _ in range(count)],
                   np.zeros((count, vectors.shape[1] + 1), np.int64))

    @classmethod
    def read(cls, row, count: int) -> Block:
        ids = np.frombuffer(row.ids, np.int64)
        ends = np.cumsum(np.frombuffer(row.heap_sizes, np.int64))
        entries = list(zip(np.frombuffer(row.heap_keys, np.float64).tolist(),
                           np.frombuffer(row.heap_vectors, np.int32).tolist()))
        return cls(row.block, ids, np.frombuffer(row.vectors, np.int32).reshape(len(ids), -1),
                   np.frombuffer(row.clusters, np.int32).copy(),
                   [entries[start:end] for start, end in zip([0, *ends], ends)],
                   np.array(row.sums, np.int64).reshape(count, -1))

    def row(self) -> tuple:
        entries = [x for heap in self.heaps for x in heap]
        return (self.number, self.ids.tobytes(), self.vectors.tobytes(), self.clusters.tobytes(),
                np.array([len(heap) for heap in self.heaps], np.int64).tobytes(),
                np.array([key for key, _ in entries], np.float64).tobytes(),
                np.array([vector for _, vector in entries], np.int32).tobytes(),
                self.sums.ravel(), self.compared)

    def expired(self, drift: np.ndarray) -> np.ndarray:
        """Take out the vectors whose gap is used up; at first, all of them."""
        if self.clusters.min(initial=0) < 0:
            return np.arange(len(self.ids))
        out = []
        for heap, used in zip(self.heaps, drift):
            while heap and heap[0][0] <= used:
                out.append(heapq.heappop(heap)[1])
        return np.array(out, np.int64)

    def assign(self, centroids: np.ndarray, drift: np.ndarray) -> None:
        """Compare the expired vectors with all centroids; ties go to the smaller number."""
        taken = self.expired(drift)
        self.compared = len(taken)
        if not len(taken):
            return
        vectors = self.vectors[taken]
        distances = squared_distances(vectors.astype(np.float64), centroids)
        nearest = distances.argmin(1)
        upper = np.sqrt(distances[np.arange(len(taken)), nearest])
        distances[np.arange(len(taken)), nearest] = np.inf
        lower = np.sqrt(distances.min(1))
        keys = lower * (1 - ROUNDING) - upper * (1 + ROUNDING) + drift[nearest]
        for key, vector, cluster in zip(keys.tolist(), taken.tolist(), nearest.tolist()):
            heapq.heappush(self.heaps[cluster], (key, vector))
        before = self.clusters[taken]
        moved = np.flatnonzero(before != nearest)
        with_count = np.column_stack([vectors, np.ones(len(taken), np.int64)])
        np.add.at(self.sums, nearest[moved], with_count[moved])
        left = moved[before[moved] >= 0]
        np.subtract.at(self.sums, before[left], with_count[left])
        self.clusters[taken] = nearest


def _frame(blocks: list[Block]) -> pd.DataFrame:
    return pd.DataFrame([b.row() for b in blocks], columns=[x.split()[0] for x in STATE.split(", ")])


def _started(centroids: np.ndarray):
    def start(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        block = Block.new(key[0], rows["vec_id"].to_numpy(), matrix(rows["vector"]).astype(np.int32), len(centroids))
        block.assign(centroids, np.zeros(len(centroids)))
        return _frame([block])

    return start


def _assigned(centroids: np.ndarray, drift: np.ndarray):
    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = Block.read(row, len(centroids))
                block.assign(centroids, drift)
                yield _frame([block])

    return assign


def _members(centroids: np.ndarray):
    digests = np.array([hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids])

    def members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                block = Block.read(row, len(centroids))
                apart = block.vectors.astype(np.int64) - centroids[block.clusters].astype(np.int64)
                yield pd.DataFrame({"vec_id": block.ids, "cluster": block.clusters,
                                    "distance": np.square(apart).sum(1), "centroid_sha256": digests[block.clusters]})

    return members


def _moved(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean rounded down; empty clusters stay."""
    sums = np.zeros(centroids.shape[0] * (centroids.shape[1] + 1), np.int64)
    # One number for each component of each centroid reaches the driver, however many blocks there are.
    for place, total in state.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():
        sums[place] = total
    sums = sums.reshape(len(centroids), -1)
    counts = sums[:, -1:]
    return np.where(counts > 0, sums[:, :-1] // np.maximum(counts, 1), centroids).astype(np.float64)


def _drift(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """By how much one move of the centroids shrinks the gaps of each cluster at most."""
    way = np.sqrt(np.square(after - before).sum(1)) * (1 + ROUNDING)
    others = [np.delete(way, i).max(initial=0) for i in range(len(way))]
    return way + np.array(others)


def clustered(embeddings: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, scale: int = 256,
              seed: int = 2) -> DataFrame:
    """The cluster of each vector after some rounds of k-means over whole numbers.

    ``embeddings`` has ``vec_id`` and ``embedding``. Components are multiplied by ``scale``
    and rounded down. The vectors with the smallest SHA-256 of ``<seed>:<vec_id>`` are the
    first centroids. Returns ``vec_id``, ``cluster``, ``distance`` (squared, to the final
    centroid), its sum over the cluster (``cluster_inertia``) and over all (``inertia``),
    and a digest of the centroid.

    Vectors of another length than ``size``, and rows with a null id, a null vector or a
    component that is null, not finite or of 16,384 or more in size, are left out; of rows
    that share an id, one counts. With fewer vectors than clusters each starts its own.
    Equal vectors share a cluster. Further columns are left out; an empty table gives an
    empty result.
    """
    spark = embeddings.sparkSession
    scratch = Scratch(spark, "clusters")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    vectors = scratch.stored(finite_vectors(embeddings, largest=LARGEST).where(F.col("size") == size)
                             .select("vec_id", whole.alias("vector")), "vectors")
    first = (vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256))
             .limit(clusters).collect())
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centroids = np.array([row.vector for row in first], np.float64)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(-(-vectors.count() // BLOCK))).cast("int")
    state = scratch.stored(vectors.groupBy(block.alias("block")).applyInPandas(_started(centroids), STATE), "round-0")
    scratch.remove("vectors")
    drift = np.zeros(len(centroids))
    for number in range(1, rounds + 1):
        moved = _moved(state, centroids)
        drift = drift + _drift(centroids, moved)
        centroids = moved
        state = scratch.stored(state.mapInPandas(_assigned(centroids, drift), STATE), f"round-{number}")
        scratch.remove(f"round-{number - 1}")
    members = scratch.stored(state.mapInPandas(
        _members(centroids), "vec_id long, cluster int, distance long, centroid_sha256 string"), "members")
    scratch.remove(f"round-{rounds}")
    sums = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.sum("cluster_inertia")).first()[0]
    # One row for each cluster.
    return (members.join(F.broadcast(sums), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"),
                    "centroid_sha256"))


def clustered_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty clusters of the ``embeddings`` table."""
    return clustered(read_table(spark, data_dir, "embeddings"))
