"""Exact duplicates by most-significant-byte-first radix partitioning.

Rows are split by length and leading bytes, then the groups that still hold
several rows by more bytes, until a group has one row or its texts have ended.
Texts are equal because all their bytes are; no digest takes part.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.tables import written

FIRST_BYTES = 64
WIDENING = 16


def single_spaced(text: str) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_groups(rows: DataFrame, key: str, text: str) -> DataFrame:
    """``rows`` without ``text``, with ``keep_id``, ``group_size`` and ``kept``.

    Rows with equal ``text`` form a group; the one with the smallest key is
    kept, and only one row if that key is repeated. Nulls equal nulls. Null keys
    come after all others. Counts are summed before they are shuffled, so a
    text that fills a third of the table is no hot spot. The texts are shuffled
    once at any size, by a merge join whose large partitions Spark can split.
    """
    others = [c for c in rows.columns if c != text]
    left = rows.select(F.struct(*others).alias("row"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    width, parts = FIRST_BYTES, []
    while True:
        split = left.withColumn("size", F.octet_length("text")).withColumn("head", F.substring("text", 1, width))
        groups = split.groupBy("size", "head").agg(F.count("*").alias("rows"), F.min(f"row.{key}").alias("least"))
        shared = written(groups.filter("rows > 1"), "exact-groups")
        ended = F.col("rows").isNull() | (F.col("size") <= width)
        joined = split.hint("merge").join(shared, ["size", "head"], "left").withColumn("ended", ended)
        step = written(joined.select("row", "rows", "least", "ended", F.when(~F.col("ended"), F.col("text")).alias("text"),
                                     F.when(F.col("rows") > 1, F.struct("size", "head")).alias("group")), "exact-rows")
        parts.append(step.filter("ended"))
        left = step.filter("not ended").select("row", "text")
        if left.isEmpty():
            break
        width *= WIDENING
    done = reduce(DataFrame.unionAll, parts).withColumn("first", F.col(f"row.{key}").eqNullSafe(F.col("least")))
    repeats = Window.partitionBy("group", f"row.{key}").orderBy(F.xxhash64("row"))
    firsts = done.filter("rows > 1 and first").withColumn("kept", F.row_number().over(repeats) == 1)
    rest = done.filter("rows is null or not first").withColumn("kept", F.col("rows").isNull())
    return firsts.unionAll(rest).select(
        "row.*", F.when(F.col("rows").isNull(), F.col(f"row.{key}")).otherwise(F.col("least")).alias("keep_id"),
        F.coalesce("rows", F.lit(1)).cast("long").alias("group_size"), "kept")
