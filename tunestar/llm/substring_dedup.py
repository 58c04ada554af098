"""Passages that repeat across documents.

Two kinds of paragraphs are compared. A text's own lines are compared as wholes: those
whose MinHash values agree in a band meet, and pairs with four fifths of their word
shingles in common are alike. Running text is also cut into paragraphs of a fixed number
of words, at words chosen by a hash of what follows, so that a passage that stands in two
texts is cut alike in both; these have to be equal. Alike lines form clusters, by connected
components. All but the first document of a cluster repeat the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.storage import Scratch, connected_components
from tunestar.llm.text_hashes import Words, mixed
from tunestar.sources.tables import read_table

SHINGLE_WORDS = 5
PARAGRAPH_WORDS = 25
# At least one of so many neighbouring words starts a paragraph. Any repeated run of
# PARAGRAPH_WORDS + START_WITHIN - 1 = 50 words therefore holds a common paragraph.
START_WITHIN = 26
SIMILARITY = 0.8
# Of 5000 pairs of lines that are just similar enough, all but one agree in all values of some band.
BANDS, BAND_VALUES = 12, 3
# A task compares so many lines of one band with as many others at most.
CROWD = 1024
# So many pairs of equal shingles are counted at once.
AT_ONCE = 1_000_000
_SEEDS = mixed(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64)) | np.uint64(1)

PASSAGES = "key long, row long, from int, to int, bands array<long>, shingles binary"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each window of ``width`` neighbours."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def paragraph_starts(shingles: np.ndarray) -> np.ndarray:
    """First word of each paragraph of a text, by the hashes of its shingles."""
    starts = len(shingles) - PARAGRAPH_WORDS + SHINGLE_WORDS
    if starts < 1:
        return np.zeros(0, np.int64)
    # The lowest 20 bits of each value tell its place within a window.
    place = np.arange(starts, dtype=np.uint64) & np.uint64(0xFFFFF)
    least = _least((shingles[:starts] & ~np.uint64(0xFFFFF)) | place, min(START_WITHIN, starts))
    window = np.arange(len(least), dtype=np.int64)
    return np.unique(window + (((least & np.uint64(0xFFFFF)).astype(np.int64) - window) & 0xFFFFF))


def band_keys(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Keys of lines, one row for each, from bands of their MinHash values.

    ``shingles`` holds the lines' shingles one after another, ``firsts`` where each begins.
    """
    keys = np.empty((len(firsts), BANDS), np.uint64)
    for band, seeds in enumerate(_SEEDS.reshape(BANDS, BAND_VALUES)):
        key = np.full(len(firsts), band, np.uint64)
        for seed in seeds:
            key = mixed(key ^ np.minimum.reduceat(shingles * seed, firsts))
        keys[:, band] = key
    return keys.view(np.int64)


def _long_lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and number of words of each line with enough of them."""
    firsts = np.flatnonzero(np.r_[True, words.lines[1:] != words.lines[:-1]])
    sizes = np.diff(np.r_[firsts, len(words)])
    return firsts[sizes >= PARAGRAPH_WORDS], sizes[sizes >= PARAGRAPH_WORDS]


def _passages_of(rows: np.ndarray, texts: pd.Series) -> Iterator[pd.DataFrame]:
    """Paragraphs, then lines with their bands and shingles."""
    cut, lines, shingled = [], [], []
    for row, text in zip(rows, texts):
        words = Words(text or "")
        if len(words) < PARAGRAPH_WORDS:
            continue
        shingles = words.runs(np.arange(len(words) - SHINGLE_WORDS + 1), SHINGLE_WORDS)
        first = paragraph_starts(shingles)
        cut.append((words.runs(first, PARAGRAPH_WORDS), np.full(len(first), row), words.starts[first],
                    words.ends[first + PARAGRAPH_WORDS - 1]))
        first, size = _long_lines(words)
        if len(first):
            lines.append((words.runs(first, size) + np.uint64(1), np.full(len(first), row), words.starts[first],
                          words.ends[first + size - 1]))
            shingled += [shingles[a:a + n - SHINGLE_WORDS + 1] for a, n in zip(first, size)]
    columns = "key", "row", "from", "to"
    if cut:
        frame = pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*cut)))))
        yield frame.assign(key=frame["key"].to_numpy().view(np.int64), bands=None, shingles=None)
    if lines:
        frame = pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*lines)))))
        begins = np.cumsum([0, *map(len, shingled[:-1])])
        # Half of each hash is kept; of a million pairs of shingles one may seem equal.
        sets = [np.unique(x >> np.uint64(32)).astype(np.uint32).tobytes() for x in shingled]
        yield frame.assign(key=frame["key"].to_numpy().view(np.int64),
                           bands=list(band_keys(np.concatenate(shingled), begins)), shingles=sets)


def passages(documents: DataFrame) -> DataFrame:
    """``(key, row, from, to, bands, shingles)`` of each paragraph and each long line.

    ``key`` stands for the passage's words, ``row`` for the document. Only lines have
    ``bands`` and ``shingles``.
    """
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Passages leave in small parts, so that memory doesn't grow with the batch.
            for first in range(0, len(batch), 200):
                part = batch.iloc[first:first + 200]
                yield from _passages_of(part["row"].to_numpy(), part["text"])

    return documents.select(_row().alias("row"), "text").mapInPandas(found, PASSAGES)


def _row() -> Column:
    return F.xxhash64("doc_id", "text")


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """How many shingles the ``left`` sets share with each of the ``right`` ones, a few rows at a time."""
    owners = np.repeat(np.arange(len(right)), [len(x) for x in right])
    every = np.concatenate(right)
    order = np.argsort(every, kind="stable")
    every, owners = every[order], owners[order]
    start = 0
    while start < len(left):
        stop, pairs, spans = start, 0, []
        while stop < len(left) and (not spans or pairs < AT_ONCE):
            low, high = np.searchsorted(every, left[stop], "left"), np.searchsorted(every, left[stop], "right")
            spans.append((low, high - low))
            pairs += int((high - low).sum())
            stop += 1
        low, many = map(np.concatenate, zip(*spans))
        line = np.repeat(np.arange(stop - start), [len(x) for x, _ in spans])
        place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(low, many)
        cells = np.repeat(line, many) * len(right) + owners[place]
        yield start, np.bincount(cells, minlength=(stop - start) * len(right)).reshape(-1, len(right))
        start = stop


def _alike(common: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return common >= SIMILARITY * (left + right - common)


def _alike_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        left, right = ([np.frombuffer(x, np.uint32) for x in batch[c]] for c in ("shingles_a", "shingles_b"))
        common = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(left, right)], np.int64)
        sizes = [np.array([len(x) for x in side], np.int64) for side in (left, right)]
        yield batch.loc[_alike(common, *sizes), ["a", "b"]]


def _forest(pairs: np.ndarray) -> np.ndarray:
    """The pairs without those whose ends earlier ones join already."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while (above := root.get(node, node)) != node:
            root[node] = node = root.get(above, above)
        return node

    kept = []
    for a, b in pairs.tolist():
        one, other = find(a), find(b)
        if one != other:
            root[max(one, other)] = min(one, other)
            kept.append((a, b))
    return np.array(kept, np.int64).reshape(-1, 2)


def _bridges(cells: pd.DataFrame) -> pd.DataFrame:
    """Pairs of clusters with alike lines in the same band, as few as join all that belong together."""
    found = [np.zeros((0, 2), np.int64)]
    for _, lines in cells.groupby(["band", "few", "many"]):
        left, right = lines[lines["of_few"]], lines[~lines["of_few"]]
        if not len(left) or not len(right):
            continue
        sets = [[np.frombuffer(x, np.uint32) for x in side["shingles"]] for side in (left, right)]
        sizes = [np.array([len(x) for x in side], np.int64) for side in sets]
        roots = [side["root"].to_numpy() for side in (left, right)]
        for start, common in common_shingles(*sets):
            rows = slice(start, start + len(common))
            a, b = np.nonzero(_alike(common, sizes[0][rows, None], sizes[1][None, :])
                              & (roots[0][rows, None] != roots[1][None, :]))
            found.append(np.unique(np.column_stack([roots[0][rows][a], roots[1][b]]), axis=0))
    return pd.DataFrame(_forest(np.unique(np.concatenate(found), axis=0)), columns=["a", "b"])


def _unsettled(labelled: DataFrame, sets: DataFrame) -> GroupedData:
    """The lines of bands that still hold several clusters, in cells of bounded size.

    Lines outside a band's largest cluster meet all lines of the band. So a band of very
    many copies and a few other lines takes few comparisons for each copy.
    """
    clusters = labelled.groupBy("band", "root").agg(F.count("*").alias("lines"))
    blocks = (clusters.groupBy("band").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("clusters"), F.max("lines").alias("most"),
        F.max_by("root", F.struct("lines", "root")).alias("largest"))
        # A band of two lines is settled by its one comparison.
        .where("lines > 2 AND clusters > 1")
        .select("band", "largest", F.ceil(F.col("lines") / CROWD).alias("many_blocks"),
                F.ceil((F.col("lines") - F.col("most")) / CROWD).alias("few_blocks")))

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        return rows.select("band", "key", "root", F.lit(own == "few").alias("of_few"),
                           F.pmod(F.xxhash64("key"), f"{own}_blocks").alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(other))

    rows = labelled.join(blocks, "band")
    cells = dealt(rows.where("root != largest"), "few", "many").unionByName(dealt(rows, "many", "few")).join(sets, "key")
    # Most cells are small, so each group takes many.
    groups = (blocks.agg(F.sum(F.col("many_blocks") * F.col("few_blocks"))).first()[0] or 0) // 64 + 1
    return cells.groupBy(F.pmod(F.xxhash64("band", "few", "many"), F.lit(groups)))


def _labelled(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """``nodes`` with the ``root`` of the cluster of each ``key``."""
    return (nodes.join(roots.withColumnRenamed("node", "key"), "key", "left")
            .withColumn("root", F.coalesce("root", "key")))


def line_clusters(lines: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, root)`` of the lines that are alike with another one, directly or through others.

    First each line of a band is compared with one line of the band, which settles bands
    of copies of one line. In bands that still hold several clusters, all lines of
    different clusters are compared.
    """
    banded = lines.select("key", "bands").dropDuplicates(["key"]).select(F.explode("bands").alias("band"), "key")
    firsts = (banded.groupBy("band").agg(F.min("key").alias("first"), F.max("key").alias("last"))
              .where("first != last").drop("last"))
    members = scratch.stored(banded.join(firsts, "band"), "members")
    sets = scratch.stored(lines.join(members.select("key").distinct(), "key", "left_semi")
                          .groupBy("key").agg(F.first("shingles").alias("shingles")), "sets")
    pairs = members.where("key != first").select(F.col("key").alias("a"), F.col("first").alias("b")).distinct()
    links = (pairs.join(sets.select(F.col("key").alias("a"), F.col("shingles").alias("shingles_a")), "a")
             .join(sets.select(F.col("key").alias("b"), F.col("shingles").alias("shingles_b")), "b")
             .mapInPandas(_alike_pairs, "a long, b long"))
    links = scratch.stored(links, "links")
    labelled = scratch.stored(_labelled(members.drop("first"), connected_components(links)), "labelled")
    bridges = _unsettled(labelled, sets).applyInPandas(_bridges, "a long, b long")
    return connected_components(links.unionByName(scratch.stored(bridges, "bridges")))


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Spans that repeat a passage of an earlier document: ``doc_id, start, end, first_doc_id``.

    Spans are in code points, the end exclusive; overlapping ones are merged.
    ``first_doc_id`` has the earliest document of the cluster, the one that keeps the
    passage; a missing id counts as smallest. Every repeat of 50 words or more is found,
    however often a document has it. Lines of 25 words or more are found whole when four
    fifths of their shingles repeat. Null and short texts have no passages. Rows that
    repeat both id and text count as one document. Further columns are left out.
    """
    scratch = Scratch(documents.sparkSession, "passages")
    every = scratch.stored(passages(documents), "all")
    clusters = line_clusters(every.where("bands IS NOT NULL").select("key", "bands", "shingles"), scratch)
    place = ["key", "row", "from", "to"]
    places = (_labelled(every.where("bands IS NOT NULL").select(place), clusters)
              .unionByName(every.where("bands IS NULL").select(*place, F.col("key").alias("root"))).drop("key"))
    several = (places.groupBy("root").agg(F.min("row").alias("a"), F.max("row").alias("b")).where("a != b").select("root"))
    ids = documents.select("doc_id", _row().alias("row")).distinct()
    shared = scratch.stored(places.join(several, "root", "left_semi").join(ids, "row")
                            .select("root", "from", "to", F.struct("doc_id", "row").alias("document")), "shared")
    scratch.remove("all", "members", "sets", "links", "labelled", "bridges")
    firsts = shared.groupBy("root").agg(F.min("document").alias("first"))
    repeats = shared.join(firsts, "root").where("document != first")
    # The spans of one pair of documents, merged where they touch.
    merged = repeats.groupBy("document", "first").agg(F.array_sort(F.collect_set(F.struct("from", "to"))).alias("spans"))
    found = scratch.stored(
        merged.select("document.doc_id", F.explode(_merge(F.col("spans"))).alias("span"),
                      F.col("first.doc_id").alias("first_doc_id"))
        .select("doc_id", F.col("span.from").alias("start"), F.col("span.to").alias("end"), "first_doc_id"), "found")
    scratch.remove("shared")
    return found


def _merge(spans: Column) -> Column:
    """Sorted spans with overlapping ones joined."""

    @F.pandas_udf("array<struct<from: int, to: int>>")
    def merge(lists: pd.Series) -> pd.Series:
        found = []
        for spans in lists:
            joined: list[dict] = []
            for span in spans:
                if joined and span["from"] <= joined[-1]["to"]:
                    joined[-1]["to"] = max(joined[-1]["to"], span["to"])
                else:
                    joined.append({"from": span["from"], "to": span["to"]})
            found.append(joined)
        return pd.Series(found)

    return merge(spans)


def documents_with_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of the data folder's documents that repeat an earlier document."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
