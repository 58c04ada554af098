"""Exact duplicates of whole texts, found by a stateful stream.

A stream over a folder of Parquet documents keeps one entry per text digest on
disk, for good: which row stays, where it lies and how many rows share the
digest. Only rows whose digest was met before are compared byte by byte.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.storage import stored
from tunestar.session import work_dir
from tunestar.sources.tables import table_path

# State lies on disk. Each partition of it would reserve some megabytes there ahead of use.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Rows of one digest are compared in this many parts, so that a text copied very
# often does not land in one task.
PARTS = 32


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def _located(documents: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Each row's text, its digest, and its id with the file and row where it lies."""
    text = F.coalesce("text", F.lit(""))
    place = F.struct(F.col("doc_id"), F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row"))
    return documents.select(text.alias("text"), digest(text).alias("digest"), place.alias("place"))


def digest_groups(spark: SparkSession, path: str, state_dir: str,
                  digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Bring the stream's state up to date with the files under ``path``.

    Returns one row ``(digest, stays, copies)`` per digest met so far; ``stays``
    locates the row with the largest ``doc_id``. Called again with the same
    ``state_dir``, it reads only files that are new since.
    """
    schema = spark.read.parquet(path).select("doc_id", "text").schema
    # A stream reads a single file only through a pattern; this one matches just the path.
    pattern = f"{path[:-1]}[{path[-1]}]"
    rows = _located(spark.readStream.schema(schema).parquet(pattern), digest)
    changed = rows.groupBy("digest").agg(F.max("place").alias("stays"), F.count("*").alias("copies"))

    def save(batch: DataFrame, number: int) -> None:
        # A batch that is run again after a failure replaces what it wrote.
        batch.write.mode("overwrite").parquet(f"{state_dir}/groups/batch={number}")

    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        query = (changed.writeStream.outputMode("update").foreachBatch(save)
                 .option("checkpointLocation", f"{state_dir}/progress").trigger(availableNow=True).start())
        query.awaitTermination()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    # Copies only ever grow, so a digest's latest entry is its largest.
    return (spark.read.schema(changed.schema).parquet(f"{state_dir}/groups/batch=*")
            .groupBy("digest").agg(F.max(F.struct("copies", "stays")).alias("latest"))
            .select("digest", "latest.stays", "latest.copies"))


def _texts_of_hits(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """The different texts behind each digest that several rows share."""
    hits = groups.where("copies > 1").select("digest", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    parted = rows.withColumn("part", F.pmod(F.xxhash64("place"), F.lit(PARTS)).cast("int"))
    alike = (parted.join(hits, ["digest", "part"])
             .groupBy("digest", "part", "text").agg(F.max("place").alias("stays"), F.count("*").alias("copies")))
    return alike.groupBy("digest", "text").agg(F.max("stays").alias("stays"), F.sum("copies").alias("copies"))


def exact_duplicates(spark: SparkSession, path: str, state_dir: str | None = None,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group of every document under ``path``: ``doc_id, keep_id, group_size, kept, digest``.

    Texts are equal when all their bytes are; null counts as empty. Of equal texts
    the row with the largest ``doc_id`` stays, a null id being smallest; among rows
    that tie, the one that lies last does, so exactly one row of a group has
    ``kept``. Further columns are ignored; an empty table gives an empty result.
    ``state_dir`` keeps the stream's state for later calls; by default a new folder
    in the shared work folder.
    """
    state_dir = state_dir or f"{work_dir(spark)}/exact-{uuid.uuid4().hex}"
    groups = stored(digest_groups(spark, path, state_dir, digest), "groups")
    rows = _located(spark.read.parquet(path).select("doc_id", "text", "_metadata"), digest)
    texts = _texts_of_hits(rows, groups)
    clashes = stored(texts.groupBy("digest").agg(F.count("*").alias("texts")).where("texts > 1"), "clashes")
    plain = rows.select("digest", "place")
    if clashes.isEmpty():
        return _marked(plain.join(groups, "digest"))
    # Different texts share a digest: there, the texts themselves make the groups.
    apart = rows.join(clashes, "digest").select("digest", "text", "place")
    by_text = apart.groupBy("digest", "text").agg(F.max("place").alias("stays"), F.count("*").alias("copies"))
    return (_marked(plain.join(clashes, "digest", "left_anti").join(groups, "digest"))
            .unionByName(_marked(apart.join(by_text, ["digest", "text"]))))


def _marked(rows: DataFrame) -> DataFrame:
    return rows.select("place.doc_id", F.col("stays.doc_id").alias("keep_id"),
                       F.col("copies").alias("group_size"), (F.col("place") == F.col("stays")).alias("kept"), "digest")


def exactly_repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate group of every document in the data folder."""
    groups = exact_duplicates(spark, table_path(data_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", "kept",
                         F.lower(F.hex("digest")).alias("text_sha256"))
