"""Shared inputs of the jobs, derived from the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators.records import inspect_records, parse_posts, with_event_time
from postpulse.operators.sentiment import lexicon_entries, scored_posts
from postpulse.sources.tables import read_feed, read_table


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed record, parsed once, with its verdict and typed fields."""
    return inspect_records(read_feed(spark, data_dir))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed posts (the parse_posts columns) with event time."""
    return with_event_time(parse_posts(records(spark, data_dir)))


def full_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed posts keeping every record column (arrival time, raw value)."""
    recs = records(spark, data_dir)
    return with_event_time(recs.filter(F.col("is_object") & ~F.col("is_notice")))


def post_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, language and text of all parsed posts, for jobs that need nothing else of them."""
    recs = inspect_records(read_feed(spark, data_dir), only=("post_id", "lang", "text"))
    return recs.filter(F.col("is_object") & ~F.col("is_notice")).drop("value")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return lexicon_entries(read_table(spark, data_dir, "lexicon"))


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysed posts with sentiment and mood vector (other record columns kept)."""
    return scored_posts(full_posts(spark, data_dir), lexicon(spark, data_dir))
