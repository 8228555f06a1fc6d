"""Delivery jobs: redelivery, lateness, language mix and gate verdicts over time."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import delivery as D
from postpulse.operators import tallies as T
from postpulse.operators.records import RECORD_KEY
from postpulse.plans import base
from postpulse.session import run_dir, written
from postpulse.sources.parts import RECORDS_PER_PART, merge_rows, record_part


def redelivery_dedup(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                     records_per_part: int = RECORDS_PER_PART) -> DataFrame:
    """One row per post id with its first delivery and delivery count, in a table that later runs merge into.

    Deliveries are stored by record, so reading a record again doesn't count it twice.
    Only posts that are delivered in this run are counted anew. Both tables are divided
    by record offset, so a run writes the newest parts and those of posts that came again.
    """
    table_dir = table_dir or run_dir(spark, "redelivery_dedup")
    part = record_part(records_per_part)
    new = written(D.deliveries(base.full_posts(spark, data_dir)), "deliveries")
    delivered = merge_rows(new, os.path.join(table_dir, "deliveries"), RECORD_KEY, part)
    counted = D.redelivery_dedup(delivered.join(new.select("post_id").distinct(), "post_id", "left_semi"))
    return merge_rows(written(counted, "delivered-posts"), os.path.join(table_dir, "posts"), ["post_id"], part, moving=True)


def deduplicated_sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window sentiment counts with each post counted once."""
    firsts = D.first_deliveries(base.scored(spark, data_dir))
    entries = firsts.select(F.lit(T.TOTALS).alias("board"), F.lit(None).cast("string").alias("label"),
                            F.col("event_time").alias("t"), "negative", "neutral", "positive")
    return T.sliding_tallies(entries).select("window_start", "window_end", *T.TALLY_COLUMNS)


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, how late analysed posts reach the queue."""
    return D.late_arrival_report(base.scored(spark, data_dir))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed posts per raw language tag, as delivered."""
    return D.language_counts(base.records(spark, data_dir))


def verdict_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate verdicts per arrival minute."""
    return D.verdict_minute_counts(base.records(spark, data_dir))
