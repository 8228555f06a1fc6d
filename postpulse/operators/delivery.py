"""Delivery monitoring: redelivered posts, arrival lag, gate verdicts over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ORDER = ["arrival_time", "topic", "record_partition", "record_offset"]


def first_delivery_order():
    """Ordering of deliveries: earliest arrival, then topic, partition, offset."""
    return F.struct(*_ORDER)


def deliveries(posts: DataFrame) -> DataFrame:
    """One row per delivered post with an id, its document as a 64-bit hash.

    Hashes are compared within one post id only (a handful of copies), so a
    collision is not a concern, and 8 bytes a copy are kept instead of the document.
    """
    return posts.filter(F.col("post_id").isNotNull()).select("post_id", *_ORDER, F.xxhash64("value").alias("value_hash"))


def redelivery_dedup(delivered: DataFrame) -> DataFrame:
    """One row per post id: first delivery, number of deliveries, distinct documents."""
    agg = delivered.groupBy("post_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.min(first_delivery_order()).alias("first"),
        F.count_distinct("value_hash").cast("bigint").alias("value_variants"))
    return agg.select("post_id", "deliveries", "first.topic", "first.record_partition", "first.record_offset",
                      F.col("first.arrival_time").alias("first_arrival"), "value_variants")


def first_deliveries(scored: DataFrame) -> DataFrame:
    """Analysed posts counted once: the first delivery of each post id; NULL ids all kept.

    A grouped minimum over (arrival, key) keeps one candidate per post in the
    partial aggregate, so redelivery never gathers in one task. A row without
    an id gets a key of its own (a row id unique within the run), so one pass
    over the posts serves both kinds of rows.
    """
    cols = ["event_time", "negative", "neutral", "positive"]
    keyed = scored.select("post_id", *_ORDER, *cols,
                          F.when(F.col("post_id").isNull(), F.monotonically_increasing_id()).alias("_row"))
    return (keyed.groupBy("post_id", "_row")
            .agg(F.min(F.struct(*_ORDER, *cols)).alias("f"))
            .select("post_id", *[F.col(f"f.{c}").alias(c) for c in cols]))


def late_arrival_report(scored: DataFrame) -> DataFrame:
    """Per topic: posts, how many arrive over 6 s and 900 s late or early, and the largest lag."""
    s = scored.filter(F.col("event_time").isNotNull())
    lag = (F.unix_micros("arrival_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    s = s.withColumn("lag", lag)
    return s.groupBy("topic").agg(
        F.count(F.lit(1)).cast("bigint").alias("posts"),
        F.sum(F.when(F.col("lag") > 6, 1).otherwise(0)).cast("bigint").alias("late_6s"),
        F.sum(F.when(F.col("lag") > 900, 1).otherwise(0)).cast("bigint").alias("late_900s"),
        F.sum(F.when(F.col("lag") < 0, 1).otherwise(0)).cast("bigint").alias("early"),
        F.max("lag").cast("double").alias("max_lag_s"))


def language_counts(records: DataFrame) -> DataFrame:
    """Parsed posts per raw lang value; '<missing>', '<null>', '<other>' for the rest."""
    p = records.filter(F.col("is_object") & ~F.col("is_notice"))
    kind = F.col("lang_kind")
    lang = (F.when(kind.isNull(), F.lit("<missing>"))
            .when(kind == "VOID", F.lit("<null>"))
            .when(kind == "STRING", F.col("lang"))
            .otherwise(F.lit("<other>")))
    return p.groupBy(lang.alias("lang")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_distinct("post_id").cast("bigint").alias("posts"))


def verdict_minute_counts(records: DataFrame) -> DataFrame:
    """Non-notice records per arrival minute and gate verdict."""
    r = records.filter(~F.col("is_notice"))
    return (r.groupBy(F.date_trunc("minute", "arrival_time").alias("minute_start"), "verdict")
            .agg(F.count(F.lit(1)).cast("bigint").alias("records")))
