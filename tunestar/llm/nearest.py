"""Approximate nearest neighbours by multiprobe hashing with p-stable projections.

Each table projects a vector's direction on a few random normal directions and cuts each
projection into cells; the cells together name a bucket. A query looks not only into its
own bucket but also into those around it. How likely a bucket holds a near neighbour
follows from the normal distribution of a neighbour's projections around the query's, so
buckets are visited in the order of that estimate, set against what a visit costs, until
enough of it is gathered. The vectors found in all tables are ranked by their exact inner
product. The most promising visits come first, and what they find bounds from below what
the others have to return.

Vectors are first parted by their norm, so that within a part the largest inner product
and the smallest angle agree. Short vectors are visited only by queries for which a small
angle could make up for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.llm.storage import Scratch
from tunestar.llm.vectors import finite_vectors, first_of_each, matrix
from tunestar.sources.tables import read_table

TABLES = 4
# Width of a cell, in standard deviations of a random vector's projection.
WIDTH = 2.0
# A table has about one bucket for so many rows; each projection has about four cells.
BUCKET_ROWS = 256
# The chance, as estimated, that a neighbour lies in a visited bucket of any table.
SUCCESS = 0.95
# The same for the visits that come first.
EARLY_SUCCESS = 0.5
# A visit costs as much as comparing so many vectors.
VISIT = 30
# Buckets less likely than this to hold a neighbour are not listed.
LEAST_LIKELY = 1e-5
# Rows of the sample that tells how near neighbours lie.
SAMPLE = 4096
# A task compares so many rows with as many visits at most.
CROWD = 2048
# Queries whose scores are held at once.
AT_ONCE = 128


def normal_cdf(x: np.ndarray) -> np.ndarray:
    """To about 1e-4, which is ample for an order of visits."""
    return 0.5 * (1 + np.tanh(math.sqrt(2 / math.pi) * (x + 0.044715 * x ** 3)))


@dataclass(frozen=True)
class Part:
    """Vectors of one size whose norms differ by less than a fifth."""
    number: int
    size: int
    norm: float
    rows: int

    def tables(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Directions and offsets of each table; a random unit vector's projections have deviation one."""
        hashes = min(self.size, max(0, math.ceil(math.log(self.rows / BUCKET_ROWS, 4))))
        for table in range(TABLES):
            random = np.random.default_rng([table, self.size])
            directions = np.linalg.qr(random.standard_normal((self.size, hashes)))[0] * math.sqrt(self.size)
            yield directions, random.random(hashes) * WIDTH


def _part_of(norm: Column) -> Column:
    """Edges lie off the powers of two, so that vectors scaled to norm one stay together."""
    return F.floor(F.log2(norm) * 4 + 0.5).cast("int")


def _bucket(part: int, table: int, cells: np.ndarray) -> np.ndarray:
    """One number for a bucket; of 64 bits, so that unlike buckets do not clash."""
    bucket = np.full(len(cells), (part * TABLES + table) & 0xFFFFFFFF, np.uint64)
    for column in cells.T:
        bucket = (bucket ^ column.astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        bucket ^= bucket >> np.uint64(29)
    return bucket.view(np.int64)


# The bucket that holds the sample's rows and that every query visits; parts are numbered from 1.
SAMPLED = 0


def _hashed(parts: dict[tuple[int, int], Part], sample: dict[int, tuple[np.ndarray, np.ndarray]]):
    """Rows of vectors, once for each table, with their bucket."""
    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, rows in batch.groupby(["size", "part"]):
                vectors = matrix(rows["embedding"])
                unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
                packed, ids = np.array([v.tobytes() for v in vectors], object), rows["vec_id"].to_numpy()
                size = key[0]
                held = np.isin(ids, sample[size][0]) if size in sample else np.zeros(len(ids), bool)
                yield pd.DataFrame({"size": size, "bucket": SAMPLED, "vec_id": ids[held], "vector": packed[held]})
                for table, (directions, offsets) in enumerate(parts[key].tables()):
                    cells = np.floor((unit @ directions + offsets) / WIDTH)
                    yield pd.DataFrame({"size": size, "bucket": _bucket(parts[key].number, table, cells),
                                        "vec_id": ids, "vector": packed})

    return hashed


def visits(projected: np.ndarray, offsets: np.ndarray, alike: np.ndarray, rows: int
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which queries visit which cells.

    ``projected`` holds each query's projections, ``alike`` the cosine at which its
    neighbours lie. Returns the query's place and the cells of each visit, and whether it
    is one of those that come first.
    """
    spread = np.sqrt(1 - alike ** 2)
    query = np.arange(len(projected))
    likely, share = np.ones(len(projected)), np.ones(len(projected))
    cells = np.zeros((len(projected), 0), np.int64)
    for column, offset in zip(projected.T, offsets):
        own = np.floor((column + offset) / WIDTH).astype(np.int64)
        near = own[:, None] + np.arange(-2, 3)
        low = near * WIDTH - offset
        middle = (alike * column)[:, None]
        chance = normal_cdf((low + WIDTH - middle) / spread[:, None]) - normal_cdf((low - middle) / spread[:, None])
        crowd = normal_cdf(low + WIDTH) - normal_cdf(low)
        longer = likely[:, None] * chance[query]
        held, step = np.nonzero(longer >= LEAST_LIKELY)
        likely, share = longer[held, step], share[held] * crowd[query[held], step]
        cells = np.column_stack([cells[held], near[query[held], step]])
        query = query[held]
    if not len(query):
        return query, cells, np.zeros(0, bool)
    order = np.lexsort((-likely / (share * rows + VISIT), query))
    query, likely, cells = query[order], likely[order], cells[order]
    gathered = np.cumsum(likely) - likely
    first = np.r_[True, query[1:] != query[:-1]]
    gathered -= np.repeat(gathered[first], np.diff(np.r_[np.flatnonzero(first), len(query)]))
    early, needed = (1 - (1 - success) ** (1 / TABLES) for success in (EARLY_SUCCESS, SUCCESS))
    visited = gathered < needed
    return query[visited], cells[visited], gathered[visited] < early


def _probed(parts: dict[tuple[int, int], Part], sample: dict[int, tuple[np.ndarray, np.ndarray]],
            count: int):
    """One row for each bucket that a query visits, with the least score that can still count."""
    def probed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, queries in batch.groupby("size"):
                vectors, ids = matrix(queries["embedding"]), queries["vec_id"].to_numpy()
                norms = np.linalg.norm(vectors, axis=1)
                own = [p for p in parts.values() if p.size == size]
                sample_ids, sampled = sample.get(size, (np.zeros(0, np.int64), np.zeros((0, size))))
                scores = vectors @ sampled.T
                scores[ids[:, None] == sample_ids[None, :]] = -np.inf
                scores = np.column_stack([-np.sort(-scores, axis=1), np.full(len(ids), -np.inf)])
                # No result scores below the sample's own, as the sample's rows are candidates too.
                least = scores[:, count - 1] if scores.shape[1] >= count else np.full(len(ids), -np.inf)
                least = least - 1e-9 * np.abs(least)
                # As many of the sample's rows lie nearer than this as the sample's share of the neighbours.
                near = scores[:, min(math.ceil(count * len(sampled) / sum(p.rows for p in own)), len(sampled))]
                packed = np.array([v.tobytes() for v in vectors], object)
                yield pd.DataFrame({"size": size, "bucket": SAMPLED, "query_id": ids, "vector": packed, "least": least,
                                    "early": True})
                for part in own:
                    reached = np.flatnonzero(norms * part.norm * (1 + 1e-9) >= least)
                    alike = np.clip(near[reached] / (norms[reached] * part.norm), -0.98, 0.98)
                    unit = vectors[reached] / norms[reached, None]
                    for table, (directions, offsets) in enumerate(part.tables()):
                        query, cells, early = visits(unit @ directions, offsets, alike, part.rows)
                        query = reached[query]
                        yield pd.DataFrame({"size": size, "bucket": _bucket(part.number, table, cells),
                                            "query_id": ids[query], "vector": packed[query], "least": least[query],
                                            "early": early})

    return probed


def exact_scores(queries: np.ndarray, query: np.ndarray, rows: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Inner products of pairs of rows, added up in the order of the components."""
    total = np.zeros(len(query))
    for left, right in zip(queries.T, rows.T):
        total += left[query] * right[row]
    return total


def _compared(count: int):
    """The nearest of a bucket's rows for each query that visits it."""
    def compared(visits: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(rows):
            vectors = np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(len(rows), -1)
            ids = rows["vec_id"].to_numpy()
            # A part at a time, so that memory holds the scores of few queries.
            for start in range(0, len(visits), AT_ONCE):
                part = visits.iloc[start:start + AT_ONCE]
                queries = np.frombuffer(b"".join(part["vector"]), np.float64).reshape(len(part), -1)
                query_ids = part["query_id"].to_numpy()
                query, row = np.nonzero((queries @ vectors.T >= part["least"].to_numpy()[:, None])
                                        & (query_ids[:, None] != ids[None, :]))
                scores = exact_scores(queries, query, vectors, row)
                best = first_of_each(query, scores, ids[row], count)
                found.append((query_ids[query[best]], ids[row[best]], scores[best]))
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return compared


def _in_blocks(probes: DataFrame, index: DataFrame):
    """Visits and rows that share a bucket; crowded buckets meet in blocks of bounded size."""
    key = ["size", "bucket"]
    crowded = (index.groupBy(*key).agg(F.count("*").alias("rows"))
               .join(probes.groupBy(*key).agg(F.count("*").alias("visits")), key)
               .where(f"rows > {CROWD} OR visits > {CROWD}")
               .select(*key, *(F.ceil(F.col(c) / CROWD).alias(c) for c in ("rows", "visits"))))

    def dealt(frame: DataFrame, own: str, other: str, by: str) -> GroupedData:
        blocks = {c: F.coalesce(c, F.lit(1).cast("long")) for c in (own, other)}
        return (frame.join(crowded, key, "left")
                .select(*frame.columns, F.pmod(F.xxhash64(by), blocks[own]).alias(own),
                        F.explode(F.sequence(F.lit(0).cast("long"), blocks[other] - 1)).alias(other))
                .groupBy(*key, "rows", "visits"))

    return dealt(probes, "visits", "rows", "query_id").cogroup(dealt(index, "rows", "visits", "vec_id"))


def nearest_neighbours(embeddings: DataFrame, is_query: Column, count: int = 20) -> DataFrame:
    """For each query, the ``count`` rows found with the largest inner product.

    ``embeddings`` has ``vec_id`` and ``embedding``; ``is_query`` picks the queries among
    them. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision. Ties go to the smaller id; a query is not its own
    neighbour. Every row is in the index; only the estimate of how near neighbours lie
    comes from a sample of ``SAMPLE`` rows, whose scores are results like any other.

    Rows with a null id, a null, empty or zero vector, or a component that is null or not
    finite take no part; of rows that share an id, one does. Vectors are compared with
    those of equal length. Further columns are left out. An empty table gives an empty
    result.
    """
    spark = embeddings.sparkSession
    scratch = Scratch(spark, "neighbours")
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    rows = scratch.stored(
        finite_vectors(embeddings).withColumn("norm", norm).where("norm > 0 AND norm < double('Infinity')")
        .select("vec_id", "size", "embedding", "norm", _part_of(F.col("norm")).alias("part"),
                is_query.alias("is_query")), "rows")
    # Norms are doubles, so there are a few thousand parts at most for each length of vector.
    found = rows.groupBy("size", "part").agg(F.max("norm").alias("norm"), F.count("*").alias("rows")).collect()
    parts = {(x["size"], x["part"]): Part(number, x["size"], x["norm"], x["rows"])
             for number, x in enumerate(sorted(found, key=lambda x: (x["size"], x["part"])), 1)}
    picked = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "size", "embedding").toPandas()
    sample = {size: (x["vec_id"].to_numpy(), matrix(x["embedding"])) for size, x in picked.groupby("size")}
    index = scratch.stored(rows.mapInPandas(
        _hashed(parts, sample), "size int, bucket long, vec_id long, vector binary"), "index")
    probes = scratch.stored(rows.where("is_query").mapInPandas(
        _probed(parts, sample, count), "size int, bucket long, query_id long, vector binary, least double, early boolean"),
        "probes")

    def best_of(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count))

    def compared(visits: DataFrame) -> DataFrame:
        return _in_blocks(visits.select("size", "bucket", "query_id", "vector", "least"), index).applyInPandas(
            _compared(count), "query_id long, vec_id long, score double")

    first = scratch.stored(best_of(compared(probes.where("early"))), "first")
    reached = first.where(F.col("rank") == count).select("query_id", F.col("score").alias("reached"))
    later = (probes.where("NOT early").join(reached, "query_id", "left")
             .withColumn("least", F.greatest("least", F.col("reached") - F.abs("reached") * 1e-9)))
    nearest = scratch.stored(best_of(compared(later).unionByName(first.drop("rank")))
                             .select("query_id", "rank", "vec_id", "score"), "nearest")
    scratch.remove("rows", "index", "probes", "first")
    return nearest


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest rows of ``embeddings`` for every twentieth id."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
