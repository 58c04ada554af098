"""Shards of bounded size by extendible hashing.

A directory maps leading bits of a document's hash to its shard. All documents start in
one shard; only shards above the byte limit split, on one more bit each time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.storage import stored
from tunestar.sources.tables import read_table

SHARD_BYTES = 64 << 20
# Leading bits of a document's hash that follow from the document alone: enough for a petabyte.
CONTENT_BITS = 24


def _prefix(depth: int) -> Column:
    return F.shiftrightunsigned("hash", 64 - depth) if depth else F.lit(0).cast("long")


def build_directory(rows: DataFrame, limit: int) -> DataFrame:
    """``(depth, prefix, shard_bytes)`` of every shard, for rows of ``hash`` and ``bytes``."""
    active, shards = rows.select("hash", "bytes"), []
    for depth in range(65):
        sizes = stored(active.groupBy(_prefix(depth).alias("prefix"))
                       .agg(F.sum("bytes").alias("shard_bytes"), F.count("*").alias("documents")), "shard-sizes")
        full = (F.col("shard_bytes") > limit) & (F.col("documents") > 1) & F.lit(depth < 64)
        shards.append(sizes.where(~full).select(F.lit(depth).alias("depth"), "prefix", "shard_bytes"))
        split = sizes.where(full).select("prefix")
        if split.isEmpty():
            break
        active = stored(active.withColumn("prefix", _prefix(depth)).join(split, "prefix", "left_semi").drop("prefix"),
                        "rows-to-split")
    return stored(reduce(DataFrame.unionByName, shards), "shard-directory")


def assign_shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """``doc_id, shard, bytes, shard_bytes`` of every document.

    ``shard`` has the leading hash bits that the shard's documents share. They follow from
    a document's id and text, so that new documents only ever split shards. No shard has
    more than ``limit`` bytes of text, unless one document alone does. Null texts have no
    bytes; rows that repeat both id and text are told apart by later bits, so that they
    can be dealt out too; further columns are ignored.
    """
    content, row = F.xxhash64("doc_id", "text"), F.xxhash64(F.monotonically_increasing_id())
    hashed = F.shiftleft(F.shiftrightunsigned(content, 64 - CONTENT_BITS), 64 - CONTENT_BITS).bitwiseOR(
        F.shiftrightunsigned(row, CONTENT_BITS))
    rows = stored(documents.select(
        "doc_id", hashed.alias("hash"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")), "rows-to-shard")
    directory = build_directory(rows, limit)
    depths = sorted(r["depth"] for r in directory.select("depth").distinct().collect()) or [0]
    # A document has one prefix of each depth, and just one of them is in the directory.
    places = F.explode(F.array(*(F.struct(F.lit(d).alias("depth"), _prefix(d).alias("prefix")) for d in depths)))
    return (rows.select("doc_id", "bytes", places.alias("place")).select("doc_id", "bytes", "place.*")
            .join(directory, ["depth", "prefix"])
            .select("doc_id", F.expr("lpad(if(depth = 0, '', bin(prefix)), depth, '0')").alias("shard"),
                    "bytes", "shard_bytes"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document in the data folder."""
    return assign_shards(read_table(spark, data_dir, "documents"))
