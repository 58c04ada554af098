"""Credentials in texts, found by regular expressions behind a trigram index.

A trigram index lists the documents that hold each three-character piece. What a
match of a rule must contain gives a Boolean query over such pieces, and only
documents that satisfy it are scanned with the rule. A rule without such pieces
is scanned over every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestar.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of credential. Matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# Public formats of credentials.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")
_MOST_STRINGS = 64

# Clauses that must all hold; each lists alternatives; each alternative is a set of
# trigrams that occur together.
TrigramQuery = list[list[frozenset[str]]]


def trigram_query(pattern: str) -> TrigramQuery:
    """Trigrams, in lower case, that every text with a match of ``pattern`` contains."""
    clauses: TrigramQuery = []
    for strings in [*_walk(sre_parser.parse(pattern), clauses)]:
        _require(strings, clauses)
    return clauses


def _require(strings: set[str], clauses: TrigramQuery) -> None:
    if strings and all(len(s) >= 3 for s in strings):
        found = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
        # An alternative that asks for more than another adds nothing.
        clauses.append(sorted((a for a in found if not any(b < a for b in found)), key=sorted))


def _walk(nodes, clauses: TrigramQuery) -> list[set[str]]:
    """Sets of strings of which each match has one in a row, between parts that vary freely."""
    runs: list[set[str]] = [{""}]
    for node in nodes:
        strings = _strings(node)
        if strings is not None and len(runs[-1]) * len(strings) <= _MOST_STRINGS:
            runs[-1] = {a + b for a in runs[-1] for b in strings}
        else:
            runs.append(strings if strings is not None else {""})
    return runs


def _strings(node) -> set[str] | None:
    """All strings that a part of a pattern matches, in lower case; None if they are many."""
    kind, value = node
    if kind is sre.LITERAL:
        return {chr(value).lower()}
    if kind is sre.IN:
        if all(k is sre.LITERAL for k, _ in value) and len(value) <= 8:
            return {chr(v).lower() for _, v in value}
        return None
    if kind is sre.BRANCH:
        return _either(value[1])
    if kind is sre.SUBPATTERN:
        return _either([value[3]])
    if kind is sre.MAX_REPEAT and value[1] == 1:
        once = _either([value[2]])
        return once if once is None or value[0] else once | {""}
    return None


def _either(branches) -> set[str] | None:
    found: set[str] = set()
    for branch in branches:
        strings = {""}
        for node in branch:
            more = _strings(node)
            if more is None or len(strings) * len(more) > _MOST_STRINGS:
                return None
            strings = {a + b for a in strings for b in more}
        found |= strings
    return found


def trigram_postings(rows: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index of the given trigrams: ``(trigram, row)`` where lower-cased ``text`` has it."""
    lowered = rows.select("row", F.lower("text").alias("lowered"))
    held = F.array_compact(F.array(*(F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams)))
    return lowered.select("row", F.explode(held).alias("trigram"))


def candidate_rows(rows: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(row, kinds)``: the indexed rules whose trigram query each row satisfies."""
    terms, sizes = [], []
    for rule in rules:
        query = trigram_query(rule.pattern)
        if query:
            sizes.append((rule.kind, len(query)))
        for clause, alternatives in enumerate(query):
            for number, trigrams in enumerate(alternatives):
                terms += [(rule.kind, clause, number, len(trigrams), t) for t in sorted(trigrams)]
    spark = rows.sparkSession
    # Both tables are as small as the list of rules.
    terms_table = F.broadcast(spark.createDataFrame(
        terms, "kind string, clause int, alternative int, needed int, trigram string"))
    sizes_table = F.broadcast(spark.createDataFrame(sizes, "kind string, clauses int"))
    postings = trigram_postings(rows, sorted({t[-1] for t in terms}))
    # Rows are found by a hash, so rows that share one may be scanned for nothing, never missed.
    met = (postings.distinct().join(terms_table, "trigram")
           .groupBy("row", "kind", "clause", "alternative", "needed").count().where("count = needed")
           .groupBy("row", "kind").agg(F.count_distinct("clause").alias("held"))
           .join(sizes_table, "kind").where("held = clauses"))
    return met.groupBy("row").agg(F.collect_set("kind").alias("kinds"))


def _spans(rule: Rule, order: int, matches: Column, values: Column, pieces: Column) -> Column:
    """Spans of the matches, from the lengths of the pieces before and between them."""
    steps = F.zip_with(
        F.slice(pieces, 1, F.size(matches)), F.zip_with(matches, values, lambda m, v: F.struct(
            F.length(m).alias("length"), (F.length(v) >= rule.least).alias("counts"))),
        lambda piece, match: F.struct(F.length(piece).alias("gap"), match.length.alias("length"),
                                      match.counts.alias("counts")))
    none = F.expr("CAST(array() AS array<struct<start: int, order: int, end: int, kind: string>>)")
    return F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda state, step: F.struct(
            (state.at + step.gap + step.length).alias("at"),
            F.when(step.counts, F.concat(state.spans, F.array(F.struct(
                (state.at + step.gap).alias("start"), F.lit(order).alias("order"),
                (state.at + step.gap + step.length).alias("end"), F.lit(rule.kind).alias("kind")))))
            .otherwise(state.spans).alias("spans")),
        lambda state: state.spans)


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets`` of every document.

    ``secrets`` is an array of ``(start, order, end, kind)``, sorted: spans in code
    points, the end exclusive, with the rule's place in ``rules`` as ``order``. For
    each rule they are the leftmost matches that do not overlap. Null texts count as
    empty; repeated rows stay repeated; further columns are ignored.
    """
    rows = (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("row", F.xxhash64("doc_id", "text")))
    rows = rows.join(candidate_rows(rows, rules), "row", "left")
    scanned, spans = [], []
    for order, rule in enumerate(rules):
        wanted = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        for part, found in (("matches", F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))),
                            ("values", F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group))),
                            ("pieces", F.split("text", rule.pattern))):
            if part != "values" or rule.group:
                scanned.append(F.when(wanted, found).alias(f"{part}_{order}"))
        values = f"values_{order}" if rule.group else f"matches_{order}"
        spans.append(F.coalesce(
            _spans(rule, order, F.col(f"matches_{order}"), F.col(values), F.col(f"pieces_{order}")),
            F.expr("CAST(array() AS array<struct<start: int, order: int, end: int, kind: string>>)")))
    return rows.select("doc_id", *scanned).select("doc_id", F.array_sort(F.concat(*spans)).alias("secrets"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("secrets", lambda s: s.kind.isin(*kinds))


def documents_with_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document of the data folder: counts, spans and a digest of the base kinds."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    counts = [F.size(_of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(_of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
                        _written(F.col("secrets")).alias("spans"))
