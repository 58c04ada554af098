"""Log-probability of texts under a hashed maximum-entropy language model.

The softmax is factored by classes. All words form one class, which splits into up to
sixteen smaller ones, and so on down to single words; the model chooses one part after the
other. Its features are the word before (an n-gram), both words before (a longer one) and
the word before the last (a skip). Each is hashed, together with the class to be split, to a
row of weights, one for each part. Without any feature, a part is as likely as its words are
frequent.

The frequent words stand in classes of their own. All others share one class, in which they
are as likely as they are frequent. It also holds one unknown word, which stands for all
words that training has not seen, so that the chances of all words add up to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.storage import stored
from tunestar.sources.tables import read_table

# A class splits into at most this many parts.
PARTS_OF_CLASS = 16
# The weights grow with the training texts up to this many rows, 64 MB.
MOST_WEIGHT_ROWS = 1 << 20
LEARNING_RATE = 0.15
# Up to this many of the most frequent words have their counts sent to the executors.
FREQUENT_WORDS = 1 << 18
PARTS, HELD_OUT_PART = 7, 2

_PIECE = 1 << 20
_TOGETHER = 1 << 12  # so many words are scored at a time: their tables fit the processor's cache
_STEP = 1 << 14  # words in each gradient step
_END = np.uint64(1)  # stands for the end of a text, which counts as a word
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


@dataclass(frozen=True)
class Words:
    """Words of some texts, one after the other, each text closed by its end.

    ``key`` is a 64-bit hash, ``text`` the number of the text.
    """

    key: np.ndarray
    text: np.ndarray


def _powers(base: int, count: int) -> np.ndarray:
    found = np.ones(1, np.uint64)
    while len(found) < count:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), 1 << 64))])
    return found[:count]


class WordReader:
    """Cuts texts into words and hashes them, whole arrays at a time.

    A word's hash is a polynomial over its bytes modulo 2^64, taken from running sums
    over the texts.
    """

    def __init__(self):
        self.bytes = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)
        self._grow(_PIECE)

    def _grow(self, size: int) -> None:
        self.up = _powers(_BASE, size)
        self.down = _powers(pow(_BASE, -1, 1 << 64), size)

    def read(self, texts: list[bytes]) -> Words:
        joined = b" ".join([*texts, b""])
        if len(joined) > len(self.up):
            self._grow(2 * len(joined))
        codes = _LOWER[np.frombuffer(joined, np.uint8)]
        inside = np.concatenate([[False], ~_SPACE[codes], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        start, end = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.bytes[codes] * self.up[:len(codes)])])
        key = (sums[end] - sums[start]) * self.down[start]
        key = (key ^ (key >> np.uint64(32))) * np.uint64(_BASE)
        # The end of each text stands behind its last word.
        closed = np.cumsum([len(text) + 1 for text in texts])
        behind = np.searchsorted(start, closed)
        text = np.repeat(np.arange(len(texts)), np.diff(behind, prepend=0) + 1)
        return Words(np.insert(key, behind, _END), text)


def _pieces(texts: pd.Series) -> Iterator[tuple[int, list[bytes]]]:
    """Number of the first text and the texts of each piece of about a megabyte."""
    piece: list[bytes] = []
    first = size = 0
    for number, text in enumerate(texts):
        piece.append((text or "").encode())
        size += len(piece[-1])
        if size >= _PIECE // 2:
            yield first, piece
            piece, first, size = [], number + 1, 0
    if piece:
        yield first, piece


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; one without an id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % PARTS == HELD_OUT_PART, F.lit(False))


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    reader = WordReader()
    for batch in batches:
        read = [reader.read(piece) for _, piece in _pieces(batch["text"])]
        if read:
            key, count = np.unique(np.concatenate([w.key for w in read]), return_counts=True)
            yield pd.DataFrame({"word": key.view(np.int64), "count": count})


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, count)`` for every word of the texts; words stand as 64-bit hashes."""
    return (texts.select("text").mapInPandas(_count_words, "word long, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


@dataclass(frozen=True)
class Classes:
    """Nested classes of words, numbered from the one that holds all.

    ``split[d][w]`` is the class from which word ``w`` is chosen in step ``d``, -1 once it
    stands alone, and ``part[d][w]`` the part of that class to choose. ``share`` has the
    logarithm of each part's share in its class, minus infinity for parts that don't exist.
    """

    split: np.ndarray
    part: np.ndarray
    share: np.ndarray


def nest_classes(counts: np.ndarray) -> Classes:
    """Split words, most frequent first, into parts of about equal counts until each stands alone."""
    words = np.argsort(-counts, kind="stable")
    begins = np.arange(len(words)) == 0
    splits, parts, shares, known = [], [], [], 0
    while len(words):
        first = np.flatnonzero(begins)
        of = np.cumsum(begins) - 1
        size, count = np.bincount(of)[of], counts[words].astype(np.float64)
        total = np.add.reduceat(count, first)
        before = np.cumsum(count) - count
        rank = np.arange(len(words)) - first[of]
        even = (before - before[first][of]) * PARTS_OF_CLASS // total[of]
        part = np.where(size <= PARTS_OF_CLASS, rank, even)
        # Number the parts of a class without gaps.
        begins = begins | (np.diff(part, prepend=-1) != 0)
        run = np.cumsum(begins) - 1
        part = run - run[first][of]
        split, chosen = np.full(len(counts), -1, np.int32), np.zeros(len(counts), np.int8)
        split[words], chosen[words] = known + of, part
        share = np.bincount(of * PARTS_OF_CLASS + part, count, len(first) * PARTS_OF_CLASS).reshape(len(first), -1)
        with np.errstate(divide="ignore"):
            shares.append(np.log(share / total[:, None]).astype(np.float32))
        splits.append(split)
        parts.append(chosen)
        known += len(first)
        more = np.bincount(run)[run] > 1
        words, begins = words[more], begins[more]
    return Classes(np.stack(splits), np.stack(parts), np.concatenate(shares))


@dataclass(frozen=True)
class Vocabulary:
    """Counts of the frequent words, the classes, and how likely the unknown word is among the rare ones."""

    tokens: int
    words: int
    frequent: np.ndarray
    counts: np.ndarray
    classes: Classes
    rare: float
    unknown: float
    set_aside: float

    def find(self, words: Words) -> np.ndarray:
        """Number of each word; all words that aren't frequent have the last one."""
        at = np.searchsorted(self.frequent, words.key)
        return np.where(np.append(self.frequent, np.uint64(0))[at] == words.key, at, len(self.frequent))


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Choose the frequent words and nest the classes, from the counts of all words."""
    # Eight steps for each doubling of the count: few rows however large the counts.
    step = F.floor(F.log2("count") * 8)
    steps = (counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.sum("count").alias("count"))
             .orderBy(F.desc("step")).toPandas())
    once, twice = (int(steps["words"][steps["step"] == at].sum()) for at in (0, 8))
    tokens, words = int(steps["count"].sum()), int(steps["words"].sum())
    # A word seen once says little about what it follows: it always counts as rare.
    fits = steps["step"][(steps["words"].cumsum() <= FREQUENT_WORDS) & (steps["step"] > 0)]
    frequent = (counts.where(step >= int(fits.min())) if len(fits) else counts.limit(0)).toPandas()
    frequent["word"] = frequent["word"].to_numpy(np.int64).view(np.uint64)
    frequent = frequent.sort_values("word")
    known = frequent["count"].to_numpy(np.int64)
    # Each rare word gives a part of its count to the unknown one, which has one more of its own.
    set_aside = float(np.clip(once / max(once + 2 * twice, 1), 0.1, 0.9))
    rare = tokens - int(known.sum()) + 1
    return Vocabulary(tokens, words, frequent["word"].to_numpy(np.uint64), known, nest_classes(np.append(known, rare)),
                      rare, 1 + set_aside * (words - len(known)), set_aside)


def features(words: Words) -> np.ndarray:
    """Hashes of the word before, the one before that, and both, one row for each kind."""
    one = np.concatenate([[_END], words.key[:-1]])  # before a text stands the end of another
    two = np.where(np.diff(words.text, prepend=-1) > 0, _END, np.concatenate([[_END], one[:-1]]))
    hashed = np.stack([one, two * np.uint64(3) + np.uint64(1), (one ^ (two >> np.uint64(7))) * np.uint64(5) + two])
    hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(_BASE)
    return hashed ^ (hashed >> np.uint64(32))


def choices(hashed: np.ndarray, number: np.ndarray, classes: Classes, weights: np.ndarray) -> Iterator[tuple]:
    """The choices that lead to each word, one step after the other for a few thousand words at a time.

    Each step gives the words that have one, the rows of weights of their features, the
    part that is right, and the logarithm of every part's probability.
    """
    shift = np.uint64(64 - len(weights).bit_length() + 1)
    for start, split, part in ((start, *step) for start in range(0, len(number), _TOGETHER)
                               for step in zip(classes.split, classes.part)):
        of = split[number[start:start + _TOGETHER]]
        at = np.flatnonzero(of >= 0)
        of, at = of[at], at + start
        rows = ((hashed[:, at] + of.astype(np.uint64) * np.uint64(_BASE)) * np.uint64(_BASE) >> shift).astype(np.int64)
        sums = classes.share.take(of, axis=0)
        for row in rows:
            sums += weights.take(row, axis=0)
        sums -= np.log(np.exp(sums) @ np.ones((PARTS_OF_CLASS, 1), np.float32))
        yield at, rows, part[number[at]], sums


def log_chances(words: Words, number: np.ndarray, classes: Classes, weights: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each word, or of its class if it is rare."""
    total = np.zeros(len(number))
    for at, _, part, chances in choices(features(words), number, classes, weights):
        total[at] += chances[np.arange(len(at)), part]
    return total


class Learner:
    """Weights on their way through one part of the texts."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.copy()
        self.squares = np.ones_like(weights)
        self.slopes = np.zeros_like(weights)
        self.uses = np.zeros(len(weights), np.int64)

    def learn(self, words: Words, number: np.ndarray, classes: Classes) -> None:
        """Gradient steps over some words. Weights that have moved much move less."""
        hashed = features(words)
        for start in range(0, len(number), _STEP):
            self._step(hashed[:, start:start + _STEP], number[start:start + _STEP], classes)

    def _step(self, hashed: np.ndarray, number: np.ndarray, classes: Classes) -> None:
        touched, pair = [], np.arange(PARTS_OF_CLASS // 2)
        for at, rows, part, chances in choices(hashed, number, classes, self.weights):
            slope = -np.exp(chances)
            slope[np.arange(len(at)), part] += 1
            # Complex numbers add up two slopes at a time.
            pairs = slope.view(np.complex64).ravel()
            for row in rows:
                cells = (row[:, None] * len(pair) + pair).ravel()
                np.add.at(self.slopes.view(np.complex64).reshape(-1), cells, pairs)
            touched.append(rows.ravel())
        uses = np.bincount(np.concatenate(touched), minlength=len(self.uses))
        every = np.flatnonzero(uses)
        for start in range(0, len(every), _TOGETHER // 2):
            used = every[start:start + _TOGETHER // 2]
            slope, squares = self.slopes.take(used, axis=0), self.squares.take(used, axis=0)
            squares += slope * slope
            self.slopes[used] = 0
            self.squares[used] = squares
            self.weights[used] += LEARNING_RATE * slope / np.sqrt(squares)
        self.uses += uses


_BLOCK = 1 << 10


def train(texts: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Weights of the features, by gradient steps over all texts.

    Every task takes steps through its own texts. Each row of weights then moves by the mean
    of its moves in all tasks, weighted by how often they used it. The executors add up these
    moves block by block; what reaches the driver is as large as the weights.
    """
    rows = min(MOST_WEIGHT_ROWS, max(_BLOCK, 1 << (vocabulary.tokens.bit_length() + 7) // 2))
    weights = np.zeros((rows, PARTS_OF_CLASS), np.float32)

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, learner = WordReader(), Learner(weights)
        for batch in batches:
            for _, piece in _pieces(batch["text"]):
                words = reader.read(piece)
                learner.learn(words, vocabulary.find(words), vocabulary.classes)
        for block in range(0, rows, _BLOCK):
            uses = learner.uses[block:block + _BLOCK]
            if uses.any():
                moves = learner.weights[block:block + _BLOCK].astype(np.float16)
                yield pd.DataFrame({"block": [block], "moves": [moves.tobytes()], "uses": [uses.tobytes()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for block, moves, uses in batch.itertuples(index=False):
                moved, used = sums.setdefault(block, [np.zeros((_BLOCK, PARTS_OF_CLASS)), np.zeros((_BLOCK, 1))])
                times = np.frombuffer(uses, np.int64)[:, None]
                moved += np.frombuffer(moves, np.float16).reshape(moved.shape) * times
                used += times
        for block, (moved, used) in sums.items():
            mean = (moved / np.maximum(used, 1)).astype(np.float32)
            yield pd.DataFrame({"block": [block], "weights": [mean.tobytes()]})

    learnt = texts.select("text").mapInPandas(learn, "block int, moves binary, uses binary")
    for block, values in learnt.repartition("block").mapInPandas(add, "block int, weights binary").toPandas().itertuples(
            index=False):
        weights[block:block + _BLOCK] = np.frombuffer(values, np.float32).reshape(_BLOCK, -1)
    return weights


@dataclass(frozen=True)
class LanguageModel:
    """Vocabulary, and the weights of the features."""

    vocabulary: Vocabulary
    weights: np.ndarray


def fit(texts: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """Fit the model to all ``texts``; returns it with the counts of all words."""
    counts = stored(word_counts(texts), "word-counts")
    vocabulary = learn_vocabulary(counts)
    return LanguageModel(vocabulary, train(texts, vocabulary)), counts


def _score_frequent(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Sums over the words of each text, and its words whose counts have yet to be looked up."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader, vocabulary = WordReader(), model.vocabulary
        plus_one = np.log10(np.append(vocabulary.counts, 0) + 1.0)
        # Words that are not frequent count as unknown for now.
        unknown = np.log10(vocabulary.unknown / vocabulary.rare)
        for batch in batches:
            scored = []
            for _, piece in _pieces(batch):
                words = reader.read(piece)
                number = vocabulary.find(words)
                frequent = number < len(vocabulary.frequent)
                chance = log_chances(words, number, vocabulary.classes, model.weights) / np.log(10)
                total = lambda values: np.bincount(words.text, values, len(piece))
                rest, of_text = words.key[~frequent].view(np.int64), words.text[~frequent]
                scored.append(pd.DataFrame({
                    "tokens": total(None), "known": total(frequent).astype(np.int64),
                    "base": total(plus_one[number]), "score": total(np.where(frequent, chance, chance + unknown)),
                    "rest": np.split(rest, np.searchsorted(of_text, np.arange(1, len(piece))))}))
            yield pd.concat(scored) if scored else pd.DataFrame(columns=["tokens", "known", "base", "score", "rest"])

    run = F.pandas_udf(score, "tokens long, known long, base double, score double, rest array<long>")
    return documents.select("doc_id", F.monotonically_increasing_id().alias("row"), run("text").alias("s")).select(
        "doc_id", "row", "s.*")


def score_documents(documents: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Log10 probability of every text: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    Words are runs of characters other than ASCII white space, with A-Z in lower case;
    the end of a text is one more. ``n_known`` of them occur in training.
    ``score`` is the model's; every word that training has not seen counts as the unknown one.
    ``base_score`` takes the words as independent, with one added to each count. Null
    texts count as empty; repeated rows stay repeated; further columns are ignored.
    """
    rows = stored(_score_frequent(documents, model), "scored")
    vocabulary = model.vocabulary
    # A word without a count adds nothing: it was scored as unknown.
    more = F.log10((F.col("count") - vocabulary.set_aside) / vocabulary.unknown)
    rest = (rows.select("row", F.explode("rest").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
            .join(counts, "word").groupBy("row").agg(
                F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("count") + 1)).alias("base"),
                F.sum(F.col("times") * more).alias("score")))
    size = float(vocabulary.tokens + vocabulary.words + 1)
    both = lambda column: F.col(f"rows.{column}") + F.coalesce(f"rest.{column}", F.lit(0))
    return rows.alias("rows").join(rest.alias("rest"), "row", "left").select(
        "doc_id", F.col("tokens").alias("n_tokens"), both("known").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (both("base") - F.col("tokens") * F.log10(F.lit(size))).alias("base_score"), both("score").alias("score"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document in the data folder, learnt from six sevenths of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model, counts = fit(documents.where(~held_out(F.col("doc_id"))))
    scored = score_documents(documents, model, counts)
    return scored.withColumn("held_out", held_out(F.col("doc_id")))
