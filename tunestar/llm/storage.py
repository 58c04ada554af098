"""Intermediate tables in the shared work folder, and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.folders import remove_own_folder
from tunestar.session import shuffles_removed, stored, work_dir


class Scratch:
    """Tables that one run keeps in a folder of its own and removes once they have served."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"

    def stored(self, frame: DataFrame, name: str) -> DataFrame:
        """Write a frame under a name that is new in this run, and read it back.

        The shuffle files that the frame took are removed once it is written.
        """
        path = f"{self.folder}/{name}"
        with shuffles_removed(self.spark):
            frame.write.parquet(path)
        return self.spark.read.schema(frame.schema).parquet(path)

    def remove(self, *names: str) -> None:
        for name in names:
            remove_own_folder(self.spark, f"{self.folder}/{name}")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it can reach.

    ``edges`` has two long columns, ``a`` and ``b``. Returns one row
    ``(node, root)`` for each node that is not itself a root; an edge from a node
    to itself adds nothing. Null ends are left out.

    Alternates two rewrites of the edge list. The first links every larger
    neighbour of a node to the node's smallest neighbour, the second does the
    same for its smaller neighbours. Both keep the components and shrink their
    depth, so the edges become one star per component after a number of rounds
    that grows with the logarithm of its size. All joins are merge joins, as both sides grow
    with the graph: a broadcast would gather them on the driver.
    """
    links = (edges.where("a != b")
             .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
             .distinct())
    links = stored(links, "links")
    seen = _state(links)
    while seen[0]:
        links = stored(_link_smaller(_link_larger(links)), "links")
        now = _state(links)
        if now == seen:
            break
        seen = now
    return links


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
    return (both.join(least.hint("merge"), "node").where("root > node")
            .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())


def _link_smaller(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = (links.join(least.hint("merge"), "node").where("root != least")
             .select(F.col("root").alias("node"), F.col("least").alias("root")))
    return moved.unionByName(least.withColumnRenamed("least", "root")).distinct()


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free digest, to see when a round changes nothing."""
    digest = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())
