"""Repeated lines across documents, one changed word allowed.

Two lines are alike when one word replaced, added or left out turns one into the
other. The search goes by deletion neighbourhoods: each line emits a hashed key
for itself and for every variant with one word left out, and alike lines meet in
an equal key. Everything runs in built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.llm.storage import stored
from tunestar.sources.tables import read_table

# With fewer words, one edit would leave less than four fifths of a line in common.
LEAST_WORDS = 5
_LOW = (1 << 32) - 1


def _key(*parts: Column | str) -> Column:
    """128 bits that stand for some values, as two hashes with different seeds."""
    return F.struct(F.xxhash64(*parts).alias("a"), F.xxhash64(F.lit(1), *parts).alias("b"))


def _words(line: Column) -> Column:
    """The line's words with single spaces between them."""
    # Most lines are written so already; looking for other white space is cheaper than replacing it.
    other = line.contains("  ")
    for space in "\t\x0B\f\r":
        other |= line.contains(space)
    return F.trim(F.when(other, F.regexp_replace(line, r"\s+", " ")).otherwise(line))


def lines_of(documents: DataFrame) -> DataFrame:
    """Every line that has a word: its ``place`` and its ``line`` with single spaces.

    A place is the document's id, a hash of its text and the line's number, in the
    order in which lines count as earlier.
    """
    split = documents.select("doc_id", F.xxhash64("text").alias("body"),
                             F.posexplode(F.split("text", "\n")).alias("number", "line"))
    return (split.select(F.struct("doc_id", "body", "number").alias("place"), _words(F.col("line")).alias("line"))
            .where("line != ''"))


def _halves(line: str, words: str) -> Column:
    """Keys of which two alike lines share at least one.

    Of two lines with ``n`` words or ``n`` and ``n + 1``, one edit leaves the first
    or the last ``n / 2`` words as they are.
    """
    keys = []
    for fewer in (0, 1):
        least = F.col(words) - fewer
        half = (least / 2).cast("int")
        for side in (1, -1):
            words_there = F.call_function("substring_index", F.col(line), F.lit(" "), half * side)
            keys.append(F.xxhash64(least, F.lit(side), words_there))
    return F.array(*keys)


def variants(lines: DataFrame) -> DataFrame:
    """One row ``(key, gap, place)`` for each line and for each of its words left out.

    ``gap`` is the number of the missing word, -1 for the whole line. A key is made
    from sums of word hashes, so that all keys of a line take one pass over it. It
    doesn't depend on the order of the words.
    """
    hashes = F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    # Each half of a hash is below 2^32, so the sums fit a long for any line.
    halves = F.transform(hashes, lambda h: F.struct(
        h.bitwiseAND(F.lit(_LOW)).alias("low"), F.shiftrightunsigned(h, 32).alias("high")))
    summed = lines.select("place", halves.alias("halves")).select(
        "place", "halves", F.size("halves").alias("words"),
        F.aggregate("halves", F.lit(0).cast("long"), lambda total, h: total + h.low).alias("low"),
        F.aggregate("halves", F.lit(0).cast("long"), lambda total, h: total + h.high).alias("high"))
    nothing = F.struct(F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high"))
    return (summed.select("place", "words", "low", "high",
                          F.posexplode(F.concat(F.array(nothing), "halves")).alias("gap", "left_out"))
            .select(F.xxhash64(F.col("words") - (F.col("gap") > 0).cast("int"),
                               F.col("low") - F.col("left_out.low"), F.col("high") - F.col("left_out.high")).alias("key"),
                    (F.col("gap") - 1).alias("gap"), "place"))


def one_word_apart(a: Column, b: Column) -> Column:
    """Whether one word replaced, added or left out turns one list of words into the other."""
    first = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False).cast("int")
    rest = F.greatest(F.size(a), F.size(b))
    tail_a, tail_b = F.slice(a, first + 1, rest), F.slice(b, first + 1, rest)
    return F.when(first == 0, True).otherwise(
        F.when(F.size(a) == F.size(b), tail_a == tail_b)
        .when(F.size(a) == F.size(b) + 1, tail_a == F.slice(b, first, rest))
        .when(F.size(b) == F.size(a) + 1, F.slice(a, first, rest) == tail_b)
        .otherwise(False))


def _meeting(texts: DataFrame) -> DataFrame:
    """``(key, gap, place)`` of the variants that different lines have in common.

    Here the key stands for the words that are left, in their order.
    """
    loose = stored(variants(texts), "line-variants")
    met = loose.groupBy("key").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a != b")
    words = F.split("line", " ")
    rest = F.when(F.col("gap") < 0, words).otherwise(
        F.concat(F.slice(words, 1, F.greatest("gap", F.lit(0))), F.slice(words, F.col("gap") + 2, F.size(words))))
    return (loose.join(met, "key", "left_semi").drop("key").join(texts, "place")
            .select(_key(F.array_join(rest, " ")).alias("key"), "gap", "place"))


def _earlier_alike(keyed: DataFrame) -> DataFrame:
    """Pairs ``(place, earlier)``: each line with the earliest line that it meets in each way.

    Lines that lack the same word of the same rest are all alike, so the earliest
    stands for the others, and no group is expanded into pairs. A whole line meets
    the lines that have one word more.
    """
    firsts = keyed.groupBy("key", "gap").agg(F.min("place").alias("earlier"))
    per_key = firsts.groupBy("key").agg(
        F.min(F.when(F.col("gap") < 0, F.col("earlier"))).alias("whole"),
        F.min(F.when(F.col("gap") >= 0, F.col("earlier"))).alias("longer"))
    same_gap = (keyed.where("gap >= 0").join(firsts, ["key", "gap"]).select("place", "earlier"))
    longer = keyed.where("gap >= 0").join(per_key, "key").select("place", F.col("whole").alias("earlier"))
    whole = keyed.where("gap < 0").join(per_key, "key").select("place", F.col("longer").alias("earlier"))
    return same_gap.unionByName(longer).unionByName(whole).where("earlier < place").distinct()


def near_repeats(firsts: DataFrame, lines: DataFrame) -> DataFrame:
    """``digest`` of each distinct line for which an earlier one is alike.

    ``firsts`` has the first ``place`` of each distinct line with its ``digest`` and
    ``halves``; ``lines`` has all lines with their text.
    """
    halves = firsts.select("place", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("lines")).where("lines > 1")
    # Only lines that share a half with another one can be alike.
    chosen = halves.join(shared, "half", "left_semi").select("place").distinct()
    texts = stored(lines.join(chosen, "place", "left_semi"), "lines-to-compare")
    pairs = _earlier_alike(stored(_meeting(texts), "meeting-variants"))
    early = texts.select(F.col("place").alias("earlier"), F.col("line").alias("earlier_line"))
    alike = (pairs.join(texts, "place").join(early, "earlier")
             .where(one_word_apart(F.split("line", " "), F.split("earlier_line", " "))))
    return firsts.join(alike, "place", "left_semi").select("digest")


def repeated_lines(documents: DataFrame) -> DataFrame:
    """``place`` of each line that repeats an earlier one, exactly or but for one word."""
    lines = lines_of(documents)
    words = F.length("line") - F.length(F.replace(F.col("line"), F.lit(" "))) + 1
    keyed = lines.select("place", _key("line").alias("digest"), words.alias("words"), "line")
    halves = F.when(F.col("words") >= LEAST_WORDS, _halves("line", "words"))
    seen = stored(keyed.select("place", "digest", halves.alias("halves")), "lines")
    firsts = stored(seen.groupBy("digest").agg(F.min("place").alias("place"), F.first("halves").alias("halves")),
                    "first-lines")
    near = near_repeats(firsts, lines)
    stay = firsts.join(near, "digest", "left_anti").select("place")
    return seen.select("place").join(stay, "place", "left_anti")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without the lines that repeat an earlier one, with all their columns.

    A line is dropped when an earlier one has the same words, or, from five words on,
    when one word replaced, added or left out makes them the same. Earlier means a
    smaller ``doc_id`` (a missing one is smallest), then a smaller line number; ids
    that occur with several texts are ordered by a hash of the text. White space
    between words doesn't count, and lines without words always stay. All rows stay,
    with an empty text if nothing is left; null texts stay null. Rows that repeat
    both id and text count as one document and get the same text.
    """
    dropped = (repeated_lines(documents).groupBy("place.doc_id", "place.body")
               .agg(F.collect_set("place.number").alias("numbers")))
    found = documents.alias("d").join(
        dropped.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.xxhash64("d.text") == F.col("r.body")),
        "left")
    # The lines are a column of their own, so that a text is split once and not for each of its lines.
    split = found.select(F.struct("d.*").alias("d"), F.col("r.numbers").alias("numbers"), F.when(
        F.col("r.numbers").isNotNull(), F.split("d.text", "\n")).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "numbers")
    text = F.when(F.col("numbers").isNull(), F.col("d.text")).otherwise(
        F.array_join(F.transform(kept, lambda n: F.col("lines")[n]), "\n"))
    return split.select(*(text.alias(c) if c == "text" else F.col(f"d.`{c}`") for c in documents.columns))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the data folder with the text that is left once repeated lines are dropped."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents")).select("doc_id", "text")
