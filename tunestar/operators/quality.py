"""Data-quality operators: required values, text limits, keys and references.

Each operator is one pass of built-in expressions over a table; none drops or
changes rows of its input. Hot keys are pre-aggregated before any join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: (table_name, column_name, null_rows), in one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.select(
        F.lit(table).alias("table_name"),
        F.expr(f"stack({len(columns)}, {stacked}) AS (column_name, null_rows)"),
    ).select("table_name", "column_name", F.col("null_rows").cast("bigint"))


def any_null(columns: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return cond


def any_too_long(limits: dict[str, int]) -> Column:
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | (F.coalesce(F.char_length(F.col(c)), F.lit(0)) > n)
    return cond


def long_values(df: DataFrame, table: str, key: str, limits: dict[str, int]) -> DataFrame:
    """Distinct (table_name, column_name, key_value, length) over the text limits.

    The cheap any-column filter runs first, so only offending rows are unpivoted.
    """
    offending = df.where(any_too_long(limits))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.char_length(F.col(c)).alias("length"),
                               F.lit(n).alias("limit")) for c, n in limits.items()])
    return (offending.select(F.col(key).cast("bigint").alias("key_value"),
                             F.explode(pairs).alias("v"))
            .where(F.col("v.length") > F.col("v.limit"))
            .select(F.lit(table).alias("table_name"), F.col("v.column_name"),
                    "key_value", F.col("v.length").cast("int").alias("length"))
            .distinct())


def duplicate_keys(df: DataFrame, table: str, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row or containing a null.

    key_text joins the key's decimal digits with commas, a null part as ''.
    """
    counted = df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
    text = F.concat_ws(",", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    return (counted.where((F.col("occurrences") > 1) | any_null(key))
            .select(F.lit(table).alias("table_name"), text.alias("key_text"),
                    F.col("occurrences").cast("bigint")))


def orphans(child: DataFrame, child_table: str, fk: str, parent: DataFrame,
            pk: str) -> DataFrame:
    """Non-null references with no parent row, with the child rows holding each.

    The child is counted per reference value first, so a hot value is one row
    before the anti-join against the parent keys.
    """
    refs = (child.where(F.col(fk).isNotNull()).groupBy(fk)
            .agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(pk).alias(fk))
    return (refs.join(parents, fk, "left_anti")
            .select(F.lit(child_table).alias("child_table"), F.lit(fk).alias("child_column"),
                    F.col(fk).cast("bigint").alias("orphan_value"),
                    F.col("child_rows").cast("bigint")))


def flag_known(df: DataFrame, column: str, keys: DataFrame, key: str, flag: str, many: bool = True) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` matches some ``key`` of ``keys``.

    ``many`` says that ``keys`` grows with the data. Tasks then hold their keys in a hash
    table, so the rows need no sorting. Otherwise Spark chooses, and can broadcast the keys.
    """
    marks = keys.select(F.col(key).alias("__k")).distinct().withColumn(flag, F.lit(True))
    if many:
        marks = marks.hint("shuffle_hash")
    return (df.join(marks, df[column] == F.col("__k"), "left")
            .drop("__k").fillna(False, subset=[flag]))
