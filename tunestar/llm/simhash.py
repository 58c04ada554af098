"""Near-duplicate documents by SimHash fingerprints and pivot distances.

A fingerprint sums up the word shingles of a text in 64 bits; similar texts
differ in few bits. Two documents are linked when their fingerprints differ in
at most ``max_bits`` bits, and groups are the connected components of the links.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.storage import connected_components, stored
from tunestar.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3

# Reference fingerprints with one set bit each. A changed bit moves the distance to
# exactly one of them relative to the distance to zero.
NARROW_PIVOTS = [1 << shift for shift in range(64)]
# Reference fingerprints with half of their bits set, in runs of 1 to 32 bits and
# their shifted forms; distances to them rule out most chance meetings.
WIDE_PIVOTS = [
    0x5555555555555555, 0x3333333333333333, 0x0F0F0F0F0F0F0F0F, 0x00FF00FF00FF00FF,
    0x0000FFFF0000FFFF, 0x00000000FFFFFFFF, 0x6666666666666666, 0x3C3C3C3C3C3C3C3C,
]
_BLOCK = 1 << 16


def fingerprint_text(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of one text; 0 for a null or wordless one.

    Letters A-Z are lower-cased, words are runs of characters other than ASCII
    white space, and every shingle of ``words`` words counts as often as it occurs.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    count = max(1, len(found) - words + 1)
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:count].tolist()
    ends = ends[-count:].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42)
                           for s, e in zip(starts[at:at + _BLOCK], ends[at:at + _BLOCK])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed long with the same 64 bits."""

    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_text(t, words) for t in texts], np.uint64).view(np.int64))

    return signed(text)


def _signed(bits: int) -> Column:
    return F.lit(bits - (1 << 64) if bits >> 63 else bits)


def _distance(fp: str, pivot: int) -> Column:
    return F.bit_count(F.col(fp).bitwiseXOR(_signed(pivot)))


def pivot_table(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Distances of each fingerprint ``fp`` to the reference fingerprints.

    ``narrow`` holds one number per group of narrow pivots, which tells those that are
    nearer than zero is; ``wide`` packs the distances to the
    wide pivots, one per byte. There are ``2 * max_bits`` groups: as each changed
    bit alters one group, two linked fingerprints agree in ``max_bits`` of them.
    """
    groups = []
    for g in range(2 * max_bits):
        number = F.lit(0).cast("long")
        for pivot in NARROW_PIVOTS[g::2 * max_bits]:
            nearer = _distance("fp", pivot) < F.bit_count("fp")
            number = number * 2 + nearer.cast("long")
        groups.append(number)
    wide = F.lit(0).cast("long")
    for pivot in WIDE_PIVOTS:
        wide = F.shiftleft(wide, 8).bitwiseOR(_distance("fp", pivot).cast("long"))
    return prints.select("fp", F.array(*groups).alias("narrow"), wide.alias("wide"))


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs ``(a, b)``, a < b, of distinct fingerprints within ``max_bits`` bits.

    Candidates agree in all distances of ``max_bits`` groups of narrow pivots. A
    pair whose distances to any wide pivot differ by more than ``max_bits`` is
    discarded by the triangle inequality; the rest are compared bit by bit.
    """
    if max_bits == 0:
        return prints.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    table = pivot_table(prints, max_bits)
    keys = F.array(*(
        F.xxhash64(F.lit(n), *(F.col("narrow")[g] for g in chosen))
        for n, chosen in enumerate(combinations(range(2 * max_bits), max_bits))))
    keyed = table.select(F.explode(keys).alias("key"), "fp", "wide")
    left, right = keyed.alias("l"), keyed.alias("r")
    apart = F.greatest(*(
        F.abs(F.shiftright("l.wide", 8 * i).bitwiseAND(F.lit(255))
              - F.shiftright("r.wide", 8 * i).bitwiseAND(F.lit(255)))
        for i in range(len(WIDE_PIVOTS))))
    return (left.join(right.hint("merge"), F.expr("l.key = r.key AND l.fp < r.fp"))
            .where(apart <= max_bits)
            .where(F.bit_count(F.col("l.fp").bitwiseXOR(F.col("r.fp"))) <= max_bits)
            .select(F.col("l.fp").alias("a"), F.col("r.fp").alias("b")).distinct())


def group_fingerprints(rows: DataFrame, id_column: str, max_bits: int = MAX_BITS) -> DataFrame:
    """One row ``(fp, first_id)`` per distinct fingerprint of ``rows``.

    ``first_id`` is the smallest non-null id of any row whose fingerprint can be
    reached over links. Copies are collapsed before anything is paired. Every side of a
    join grows with the documents, so none is broadcast from the driver.
    """
    prints = stored(rows.groupBy("fp").agg(F.min(id_column).alias("own_id")), "prints")
    roots = connected_components(linked_fingerprints(prints, max_bits))
    rooted = (prints.join(roots.hint("merge"), prints.fp == roots.node, "left")
              .select("fp", "own_id", F.coalesce("root", "fp").alias("root")))
    firsts = rooted.groupBy("root").agg(F.min("own_id").alias("first_id"))
    return rooted.join(firsts.hint("merge"), "root").select("fp", "first_id")


def near_duplicate_groups(documents: DataFrame, words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest ``doc_id`` of the group, null only if no member
    has one. Null and wordless texts have fingerprint zero and are linked like any
    other. Repeated rows stay repeated; an empty table gives an empty result;
    further columns are ignored.
    """
    rows = stored(documents.select("doc_id", fingerprint(F.col("text"), words).alias("fp")), "rows")
    groups = group_fingerprints(rows, "doc_id", max_bits)
    return rows.join(groups.hint("merge"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("first_id").alias("component_id"))


def drop_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    The document with the smallest ``doc_id`` stays (nulls last); among rows that
    tie, exactly one does.
    """
    columns = documents.columns
    numbered = stored(documents.select(
        F.struct(*(F.col(f"`{c}`") for c in columns)).alias("document"),
        fingerprint(F.col("text"), words).alias("fp"),
        F.monotonically_increasing_id().alias("row")), "numbered")
    # Rows are ranked by (doc_id is null, doc_id, row); the first of a group stays.
    rank = F.struct(F.col("document.doc_id").isNull().alias("missing"),
                    F.col("document.doc_id").alias("doc_id"), "row")
    groups = group_fingerprints(numbered.select("fp", rank.alias("rank")), "rank", max_bits)
    stay = groups.select(F.col("first_id.row").alias("row")).distinct()
    return numbered.join(stay.hint("merge"), "row", "left_semi").select("document.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document in the data folder."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
