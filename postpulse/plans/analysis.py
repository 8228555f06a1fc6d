"""Record-level jobs: gate, parsing, event time, sentences, sentiment, entities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import entities as E
from postpulse.operators import records as R
from postpulse.operators import sentiment as S
from postpulse.operators.tallies import mood_tally
from postpulse.plans import base
from postpulse.session import run_dir, written
from postpulse.sources.tables import read_table
from postpulse.sources.parts import merge_rows


def record_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate verdict of every non-notice record: accepted, wrong_language or malformed."""
    return R.record_verdicts(base.records(spark, data_dir))


def english_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the language gate passes, unchanged; unreadable records pass."""
    return R.english_gate(base.records(spark, data_dir))


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed post fields of each non-notice JSON object record."""
    return R.parse_posts(base.records(spark, data_dir))


def post_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation time of each parsed post as a timestamp and epoch milliseconds."""
    return base.posts(spark, data_dir).select(*R.RECORD_KEY, "post_id", "event_time", "event_ms")


def text_quarantine(spark: SparkSession, data_dir: str, table_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Gate-passing records that cannot be analysed, with the first reason, merged into a side table.

    With ``strict`` the first such record fails the job instead.
    """
    records = base.records(spark, data_dir)
    if strict:
        R.require_analysable(records).write.format("noop").mode("overwrite").save()
    return merge_rows(written(R.text_quarantine(records), "quarantined"), table_dir or run_dir(spark, "text_quarantine"), R.RECORD_KEY)


def lexicon_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned lexicon: one weight per trimmed, lower-cased word."""
    return S.lexicon_entries(read_table(spark, data_dir, "lexicon"))


def post_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered sentences of every post with text."""
    return S.post_sentences(base.posts(spark, data_dir))


def sentence_sentiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence scored with the lexicon: score, class 0..4, label."""
    return S.sentence_sentiments(base.posts(spark, data_dir), base.lexicon(spark, data_dir))


def post_main_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post labelled by its longest sentence (code points; first wins ties)."""
    return S.post_main_sentiment(base.posts(spark, data_dir), base.lexicon(spark, data_dir))


def post_main_sentiment_utf16(spark: SparkSession, data_dir: str) -> DataFrame:
    """As post_main_sentiment, measuring sentences in UTF-16 code units."""
    return S.post_main_sentiment(base.posts(spark, data_dir), base.lexicon(spark, data_dir), utf16=True)


def scored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysed posts with main sentiment and one-hot mood vector."""
    return base.scored(spark, data_dir).select(*S.SCORED_COLUMNS)


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space tokens of analysed posts with the post's author, time and sentiment."""
    return E.post_tokens(base.scored(spark, data_dir))


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hashtag occurrence in analysed posts, exactly as written."""
    return E.hashtag_occurrences(base.scored(spark, data_dir))


def mention_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mention occurrence in analysed posts, exactly as written."""
    return E.mention_occurrences(base.scored(spark, data_dir))


def _with_moods(occ: DataFrame) -> DataFrame:
    from postpulse.functions.scoring import mood_columns
    return occ.select("*", *mood_columns(F.col("sentiment")))


def hashtag_mood_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uses of each hashtag over the whole input, split by sentiment."""
    occ = _with_moods(E.hashtag_occurrences(base.scored(spark, data_dir)))
    return mood_tally(occ, ["label"])


def mention_mood_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions of each user over the whole input, split by sentiment."""
    occ = _with_moods(E.mention_occurrences(base.scored(spark, data_dir)))
    return mood_tally(occ, ["label"])


def author_mood_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysed posts of each author over the whole input, split by sentiment."""
    s = base.scored(spark, data_dir).filter(F.col("screen_name").isNotNull())
    return mood_tally(s.withColumnRenamed("screen_name", "label"), ["label"])


def overall_sentiment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: all analysed posts and how many are negative, neutral, positive."""
    s = base.scored(spark, data_dir)
    return s.agg(F.count(F.lit(1)).cast("bigint").alias("total"),
                 *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                   for c in ("negative", "neutral", "positive")])
