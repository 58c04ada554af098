"""Benchmark items that leaked into documents, edited copies included.

Pairs of neighbouring words of the items are the seeds. A copy that scores high enough
always shares a certain number of them with its item, so the pairs that occur in most
items can be left out: of the others, each copy still has a few. Where a document has that
many close together, the words around them are a passage that may hold the item. A
Smith-Waterman alignment then scores how much of the item the passage has in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.storage import stored
from tunestar.sources.tables import read_table

SEED_WORDS = 2
LEAST_SCORE = 0.5
# Each copy of an item has at least so many of its seeds, where it has so many pairs at all.
SEED_HITS = 3
# Two words in common are no copy, however short the item.
LEAST_WORDS = 3
# Items are searched in blocks of about this many words, so that the seeds sent to
# the executors stay below about 100 MB however many items there are.
BLOCK_WORDS = 1_000_000
_WORD = re.compile(r"\w+")
_CELLS = 1 << 20


def words_of(text: str | None) -> list[str]:
    """Words in lower case, one for each word of the text as it is."""
    text = text or ""
    if "İ" in text:  # its lower case is two characters, which would part a word
        return [word.lower() for word in _WORD.findall(text)]
    return _WORD.findall(text.lower())


def least_score(lengths: np.ndarray) -> np.ndarray:
    """Alignment score from which on a passage copies an item of so many words."""
    return np.maximum(np.ceil(lengths * LEAST_SCORE).astype(np.int64), LEAST_WORDS)


def seed_hits(lengths: np.ndarray) -> np.ndarray:
    """How many seeds of an item of so many words each of its copies has at least."""
    return np.minimum(SEED_HITS, least_score(lengths) - 1)


@dataclass(frozen=True)
class Seeds:
    """Rare word pairs of some benchmark items, each with an item it stands in and that item's length."""

    vocabulary: dict[str, int]
    keys: np.ndarray
    items: np.ndarray
    lengths: np.ndarray

    def text_keys(self, words: list[str]) -> np.ndarray:
        """Key of the pair at each word; pairs with a word that no item has get -1."""
        find, unknown = self.vocabulary.get, len(self.vocabulary)
        numbers = np.fromiter((find(word, unknown) for word in words), np.int64, len(words))
        return _pair_keys(numbers, unknown)


def _pair_keys(numbers: np.ndarray, unknown: int) -> np.ndarray:
    count = max(0, len(numbers) - SEED_WORDS + 1)
    keys, known = np.zeros(count, np.int64), np.ones(count, bool)
    for k in range(SEED_WORDS):
        part = numbers[k:k + count]
        keys = keys * unknown + part
        known &= part < unknown
    return np.where(known, keys, -1)


def index_items(items: list[tuple[int, str]]) -> Seeds:
    """The rarest word pairs of each numbered item, sorted by key.

    A copy that scores ``n`` has at least ``n - 1`` of the item's pairs. Whichever pairs it
    lacks, it has :func:`seed_hits` of the ones kept here.
    """
    listed = [(number, words_of(text)) for number, text in items]
    vocabulary: dict[str, int] = {}
    for _, words in listed:
        for word in words:
            vocabulary.setdefault(word, len(vocabulary))
    keys = [_pair_keys(np.array([vocabulary[w] for w in words], np.int64), len(vocabulary)) for _, words in listed]
    sizes = np.array([len(k) for k in keys], np.int64)
    key = np.concatenate([*keys, np.zeros(0, np.int64)])
    length = np.repeat(np.array([len(w) for _, w in listed], np.int64), sizes)
    item = np.repeat(np.array([n for n, _ in listed], np.int64), sizes)
    _, of_key, uses = np.unique(key, return_inverse=True, return_counts=True)
    order = np.lexsort((key, uses[of_key], item))
    begins = np.flatnonzero(np.r_[True, item[order][1:] != item[order][:-1]]) if len(order) else np.zeros(0, np.int64)
    place = np.arange(len(order)) - np.repeat(begins, np.diff(np.r_[begins, len(order)]))
    kept = order[place < (length - least_score(length) + seed_hits(length))[order]]
    # A pair that an item has twice is one seed.
    _, once = np.unique(np.column_stack([key[kept], item[kept]]), axis=0, return_index=True)
    kept = kept[once]
    return Seeds(vocabulary, key[kept], item[kept], length[kept])


def find_passages(text: str | None, seeds: Seeds) -> list[tuple[int, int, int]]:
    """``(item, first word, end)`` of each run of words that may copy an item.

    Each error costs an alignment one point and parts at most one pair of its words in
    common, so an alignment that scores ``n`` has at least ``n - 1`` whole pairs, and with
    them :func:`seed_hits` seeds. It spans at most one and a half times the item's words.
    Wherever so many seeds stand that close, the passage takes in every alignment they can
    belong to.
    """
    words = words_of(text)
    keys = seeds.text_keys(words)
    where = np.flatnonzero(keys >= 0)
    first = np.searchsorted(seeds.keys, keys[where], "left")
    hits = np.searchsorted(seeds.keys, keys[where], "right") - first
    total = int(hits.sum())
    if not total:
        return []
    at = np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(total)
    item, length, place = seeds.items[at], seeds.lengths[at], np.repeat(where, hits)
    order = np.lexsort((place, item))
    item, length, place = item[order], length[order], place[order]
    span = length + length // 2
    last = np.arange(total) + seed_hits(length) - 1
    inside, last = last < total, np.minimum(last, total - 1)
    enough = np.flatnonzero(inside & (item[last] == item) & (place[last] - place <= span - SEED_WORDS))
    if not len(enough):
        return []
    item, start, end = item[enough], (place[last] + SEED_WORDS - span)[enough], (place + span)[enough]
    new = np.flatnonzero(np.r_[True, (item[1:] != item[:-1]) | (start[1:] > end[:-1])])
    return list(zip(item[new].tolist(), np.maximum(start[new], 0).tolist(),
                    np.minimum(end[np.r_[new[1:], len(end)] - 1], len(words)).tolist()))


def align(passages: list[list[str]], items: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best Smith-Waterman alignment of each passage with its item: score, first word and end.

    A word in common counts 1; a different, added or missing one counts -1.
    """
    score, first, end = (np.zeros(len(passages), np.int64) for _ in range(3))
    order = sorted(range(len(passages)), key=lambda n: len(passages[n]))
    while order:
        # Pairs of like length are aligned together, with a bounded number of cells a row.
        some = [order.pop()]
        while order and (len(some) + 1) * max(len(items[n]) for n in (*some, order[-1])) <= _CELLS // 8:
            some.append(order.pop())
        score[some], first[some], end[some] = _align_together([passages[n] for n in some], [items[n] for n in some])
    return score, first, end


def _align_together(passages: list[list[str]], items: list[list[str]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    numbers: dict[str, int] = {}

    def table(lists: list[list[str]], blank: int) -> np.ndarray:
        cells = np.full((len(lists), max(1, *map(len, lists)) if len(lists) > 1 else max(1, len(lists[0]))), blank, np.int32)
        for row, words in zip(cells, lists):
            row[:len(words)] = [numbers.setdefault(word, len(numbers)) for word in words]
        return cells

    passage, item = table(passages, -1), table(items, -2)
    # A cell has the score in its upper half and the alignment's first word in its lower one.
    one = np.int64(1 << 32)
    steps = np.arange(item.shape[1], dtype=np.int64) * one
    before = np.zeros((len(item), item.shape[1] + 1), np.int64)
    best, end = np.zeros(len(item), np.int64), np.zeros(len(item), np.int64)
    for n in range(passage.shape[1]):
        cells = before[:, :-1] + np.where(item == passage[:, n:n + 1], one, -one)
        np.maximum(cells, before[:, 1:] - one, out=cells)
        np.maximum(cells, n + 1, out=cells)
        cells = np.maximum.accumulate(cells + steps, axis=1) - steps
        np.maximum(cells, n + 1, out=cells)
        top = cells.max(axis=1)
        better = top >> 32 > best >> 32
        best[better], end[better] = top[better], n + 1
        before[:, 0], before[:, 1:] = n + 1, cells
    return best >> 32, best & 0xFFFFFFFF, end


def _passages(text: Column, seeds: Seeds) -> Column:

    @F.pandas_udf("array<struct<item: long, from: int, to: int, passage: string>>")
    def cut(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            places = find_passages(text, seeds)
            # Lower-casing may change a text's length, so spans come from the text as it is.
            spans = [m.span() for m in _WORD.finditer(text)] if places else []
            found.append([{"item": item, "from": spans[a][0], "to": spans[b - 1][1], "passage": text[spans[a][0]:spans[b - 1][1]]}
                          for item, a, b in places if a < b <= len(spans)])
        return pd.Series(found)

    return cut(text)


def _copies(passages: pd.Series, items: pd.Series) -> pd.Series:
    """All copies of its item that a passage holds: the best one, then those beside it."""
    words, item_words = [words_of(text) for text in passages], [words_of(text) for text in items]
    least = least_score(np.array([len(w) for w in item_words], np.int64))
    spans = [[m.span() for m in _WORD.finditer(text)] for text in passages]
    found: list[list[dict]] = [[] for _ in words]
    parts = [(n, 0, len(w)) for n, w in enumerate(words)]
    while parts:
        score, first, end = align([words[n][a:b] for n, a, b in parts], [item_words[n] for n, _, _ in parts])
        copied = [(n, a, b, int(s), a + int(f), a + int(e)) for (n, a, b), s, f, e in zip(parts, score, first, end)
                  if s >= least[n]]
        parts = []
        for n, a, b, s, f, e in copied:
            found[n].append({"score": s / len(item_words[n]), "start": spans[n][f][0], "end": spans[n][e - 1][1]})
            parts += [(n, c, d) for c, d in ((a, f), (e, b)) if d - c >= least[n]]
    return pd.Series(found)


def _in_block(items: DataFrame, block: int, blocks: int) -> DataFrame:
    return items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)


def leaked_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages that copy a benchmark item: ``doc_id, item_id, score, start, end``.

    ``score`` is the best alignment's score divided by the item's words: 1 for a
    copy, less for each word changed. Every passage is found whose alignment scores at
    least half of the item's words and no less than three, with the span it aligns
    in, in code points. Each copy gives a row, also where several lie close together.
    Words are runs of letters and digits, case doesn't count. Items of fewer than three words and null texts are never
    found. Repeated rows, of documents or items, give repeated rows; ids may be null.
    """
    items = stored(benchmark.select("item_id", "text", F.monotonically_increasing_id().alias("item")), "items")
    words = items.agg(F.sum(F.size(F.split("text", r"\W+")))).first()[0] or 0
    blocks = -(-words // BLOCK_WORDS)
    found = []
    for block in range(blocks):
        listed = [(row["item"], row["text"]) for row in _in_block(items, block, blocks).toLocalIterator()]
        seeds = index_items(listed)
        if len(seeds.keys):
            found.append(documents.select(
                "doc_id", F.explode(_passages(F.col("text"), seeds)).alias("found"))
                .select("doc_id", "found.*"))
    passages = found[0] if found else documents.select(
        "doc_id", *(F.lit(0).cast(kind).alias(name) for name, kind in
                    (("item", "long"), ("from", "int"), ("to", "int"), ("passage", "string")))).limit(0)
    for more in found[1:]:
        passages = passages.unionByName(more)
    copies = F.pandas_udf(_copies, "array<struct<score: double, start: int, end: int>>")
    scored = (passages.join(items, "item")
              .select("doc_id", "item_id", "from", F.explode(copies("passage", "text")).alias("aligned")))
    return scored.select(
        "doc_id", "item_id", "aligned.score", (F.col("from") + F.col("aligned.start")).alias("start"),
        (F.col("from") + F.col("aligned.end")).alias("end"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no copy of a benchmark item, with all their columns.

    Rows without an id, or with the same one, are told apart by their texts.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("body"))
    leaked = stored(leaked_items(documents.select(row.alias("doc_id"), "text"), benchmark)
                    .select(F.col("doc_id").alias("leaked")).distinct(), "leaked")
    return documents.join(leaked, F.col("leaked.doc_id").eqNullSafe(documents["doc_id"])
                          & (F.col("leaked.body") == F.xxhash64(documents["text"])), "left_anti")


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in the data folder's documents."""
    return leaked_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
