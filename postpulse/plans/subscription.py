"""Subscription jobs: keywords, followed accounts, location boxes, sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import filters as FL
from postpulse.operators.records import RECORD_KEY
from postpulse.operators.tallies import TALLY_COLUMNS, mood_tally
from postpulse.plans import base
from postpulse.sources.tables import read_table


def _phrases(spark, data_dir) -> DataFrame:
    return FL.normalized_keywords(read_table(spark, data_dir, "keywords"))


def normalized_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned keyword phrases and their words."""
    return _phrases(spark, data_dir)


def keyword_match_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts matching any tracked phrase, with the sorted matching phrases."""
    m = FL.keyword_matches(base.posts(spark, data_dir), _phrases(spark, data_dir))
    return m.select(*RECORD_KEY, "post_id", "matched")


def followed_author_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts written by followed accounts (by 64-bit id)."""
    f = FL.followed_posts(base.posts(spark, data_dir), read_table(spark, data_dir, "follows"))
    return f.select(*RECORD_KEY, "post_id", "user_id")


def valid_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every location box with its validity and the first failed check."""
    return FL.valid_boxes(read_table(spark, data_dir, "boxes")).select("box_id", "box_name", "valid", "reason")


def posts_in_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post, box) pairs for the valid boxes containing the post, edges included."""
    p = FL.posts_in_boxes(base.posts(spark, data_dir), read_table(spark, data_dir, "boxes"))
    return p.select(*RECORD_KEY, "post_id", "box_id")


def subscription_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts matching any keyword, followed author or box, with the rule kinds."""
    return FL.subscription_match(base.posts(spark, data_dir), _phrases(spark, data_dir),
                                 read_table(spark, data_dir, "follows"), read_table(spark, data_dir, "boxes"))


def sample_posts(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """A repeatable sample of posts; all deliveries of a post share its fate."""
    return FL.sample_posts(base.posts(spark, data_dir), fraction, seed).select(*RECORD_KEY, "post_id")


def box_sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment counts of analysed posts per valid box; empty boxes get zeros."""
    boxes = read_table(spark, data_dir, "boxes")
    inside = FL.posts_in_boxes(base.scored(spark, data_dir), boxes)
    tallies = mood_tally(inside, ["box_id"])
    good = FL.valid_boxes(boxes).filter("valid").select("box_id", "box_name")
    out = good.join(tallies, "box_id", "left")
    return out.select("box_id", "box_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                              for c in TALLY_COLUMNS])


def keyword_sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment counts of analysed posts per keyword phrase; a post counts for each phrase."""
    phrases = _phrases(spark, data_dir)
    matched = FL.keyword_matches(base.scored(spark, data_dir), phrases)
    per_phrase = matched.select(F.explode("matched").alias("phrase"), "negative", "neutral", "positive")
    tallies = mood_tally(per_phrase, ["phrase"])
    out = phrases.select("phrase").join(tallies, "phrase", "left")
    return out.select("phrase", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in TALLY_COLUMNS])
