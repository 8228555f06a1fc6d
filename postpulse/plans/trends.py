"""Windowed trend jobs: pane and window tallies, ranked boards, payloads, snapshots."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import results as RS
from postpulse.operators import tallies as T
from postpulse.operators.entities import hashtag_occurrences
from postpulse.operators.filters import in_box, valid_boxes
from postpulse.functions.scoring import mood_columns
from postpulse.plans import base
from postpulse.session import run_dir, written
from postpulse.sources.parts import PART, folder_values, replace_parts
from postpulse.sources.queue import http_form_post, push_results
from postpulse.sources.tables import read_table

UTC = dt.timezone.utc
FLAGSHIP_WINDOW_END = dt.datetime(2026, 3, 14, 12, 45, 0, tzinfo=UTC)
SNAPSHOT_AS_OF = dt.datetime(2026, 3, 14, 12, 0, 0, tzinfo=UTC)
SHIPPED_BOX_ID = 1

BACKFILL_BLOCK = 86_400  # seconds of one label's history that a task sums up

WINDOW_COLUMNS = ["window_start", "window_end", "label", *T.TALLY_COLUMNS]


def _window_counts(spark, data_dir, board, length, slide) -> DataFrame:
    entries = T.board_entries(base.scored(spark, data_dir), boards=(board,))
    return T.sliding_tallies(entries, length, slide)


def hashtag_window_counts(spark: SparkSession, data_dir: str, length: int = T.WINDOW_LENGTH,
                          slide: int = T.SLIDE) -> DataFrame:
    """Per sliding window, each hashtag's uses split by sentiment."""
    return _window_counts(spark, data_dir, T.HASHTAGS, length, slide).select(*WINDOW_COLUMNS)


def mention_window_counts(spark: SparkSession, data_dir: str, length: int = T.WINDOW_LENGTH,
                          slide: int = T.SLIDE) -> DataFrame:
    """Per sliding window, each mentioned user's mentions split by sentiment."""
    return _window_counts(spark, data_dir, T.MENTIONS, length, slide).select(*WINDOW_COLUMNS)


def author_window_counts(spark: SparkSession, data_dir: str, length: int = T.WINDOW_LENGTH,
                         slide: int = T.SLIDE) -> DataFrame:
    """Per sliding window, each author's analysed posts split by sentiment."""
    return _window_counts(spark, data_dir, T.AUTHORS, length, slide).select(*WINDOW_COLUMNS)


def rising_hashtags(spark: SparkSession, data_dir: str, k: int = T.TOP_K) -> DataFrame:
    """Per sliding window, the k hashtags whose count grew most against the window 15 minutes earlier."""
    tallies = _window_counts(spark, data_dir, T.HASHTAGS, T.WINDOW_LENGTH, T.SLIDE)
    return T.top_rising(tallies, k, T.WINDOW_LENGTH).select(
        "window_start", "window_end", "rank", "label", "total", "previous_total", "growth")


def author_mention_pairs(spark: SparkSession, data_dir: str, k: int = T.TOP_K) -> DataFrame:
    """Per sliding window, the k (author, mentioned user) pairs seen most, with their sentiment split.

    Ties go to the pair label (author, a space, the mention) by code point.
    """
    entries = T.author_mention_entries(base.scored(spark, data_dir))
    top = T.top_k_of_entries(entries, k)
    return top.select("window_start", "window_end", "rank", T.pair_author(F.col("label")).alias("author"),
                      T.pair_mention(F.col("label")).alias("mention"), *T.TALLY_COLUMNS)


def sentiment_window_totals(spark: SparkSession, data_dir: str, length: int = T.WINDOW_LENGTH,
                            slide: int = T.SLIDE) -> DataFrame:
    """Per sliding window, analysed posts counted by sentiment."""
    return _window_counts(spark, data_dir, T.TOTALS, length, slide).select(
        "window_start", "window_end", *T.TALLY_COLUMNS)


def posts_per_minute(spark: SparkSession, data_dir: str, length: int = T.WINDOW_LENGTH,
                     slide: int = T.SLIDE) -> DataFrame:
    """Per sliding window, analysed posts per minute (window total over its minutes)."""
    return RS.posts_per_minute(sentiment_window_totals(spark, data_dir, length, slide), length)


def sentiment_window_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sliding window, truncated sentiment percentages."""
    return RS.sentiment_shares(sentiment_window_totals(spark, data_dir))


def six_second_panes(spark: SparkSession, data_dir: str, slide: int = T.SLIDE) -> DataFrame:
    """Tallies of all four boards per tumbling pane, the unit windows are built from."""
    panes = T.pane_tallies(T.board_entries(base.scored(spark, data_dir)), slide)
    return panes.select("board", "pane_start",
                        (F.col("pane_start") + F.make_dt_interval(secs=F.lit(slide))).alias("pane_end"),
                        "label", *T.TALLY_COLUMNS)


def board_ranks(spark: SparkSession, data_dir: str, rows_per_task: int = T.ROWS_PER_TASK) -> DataFrame:
    """Every tally of the three boards ranked within its window.

    A window is ranked by one task unless it may hold more than ``rows_per_task``
    labels; then its ranking is spread over several.
    """
    panes = written(T.pane_tallies(T.board_entries(base.scored(spark, data_dir), boards=T.BOARDS)), "panes")
    return T.rank_panes(panes, rows_per_task).select(*T.BOARD_COLUMNS)


def _top(spark, data_dir, board, k) -> DataFrame:
    entries = T.board_entries(base.scored(spark, data_dir), boards=(board,))
    top = T.top_k_of_entries(entries, k)
    return top.select("window_start", "window_end", "rank", "label", *T.TALLY_COLUMNS)


def top_hashtags(spark: SparkSession, data_dir: str, k: int = T.TOP_K) -> DataFrame:
    """The k most used hashtags of every sliding window."""
    return _top(spark, data_dir, T.HASHTAGS, k)


def top_mentions(spark: SparkSession, data_dir: str, k: int = T.TOP_K) -> DataFrame:
    """The k most mentioned users of every sliding window."""
    return _top(spark, data_dir, T.MENTIONS, k)


def top_authors(spark: SparkSession, data_dir: str, k: int = T.TOP_K) -> DataFrame:
    """The k most active authors of every sliding window."""
    return _top(spark, data_dir, T.AUTHORS, k)


def _top_boards(spark, data_dir, k=T.TOP_K) -> DataFrame:
    return T.top_k_of_entries(T.board_entries(base.scored(spark, data_dir), boards=T.BOARDS), k)


def leaderboard_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board and window, the top-10 message with JSON arrays."""
    return RS.leaderboard_payloads(_top_boards(spark, data_dir))


def leaderboard_payloads_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board and window, the top-10 message as comma-joined strings."""
    return RS.leaderboard_payloads(_top_boards(spark, data_dir), joined=True)


def counter_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per window, the counter message with the four counts as strings."""
    return RS.counter_payloads(sentiment_window_totals(spark, data_dir))


def trend_boards_of(scored: DataFrame, k: int = T.TOP_K, time_col: str = "event_time") -> DataFrame:
    """The four windowed results of a set of analysed posts."""
    return T.trend_boards(T.board_entries(scored, time_col=time_col), k)


def trend_tally_backfill(spark: SparkSession, data_dir: str, table_dir: str | None = None,
                         hours: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """All windowed tallies of the four boards, without the top-k cut, written to a result table.

    The table is divided by the hour in which windows start. A run replaces the hours
    from the first of ``hours`` to the second, both rounded outwards to full hours, or
    the whole table; hours that have lost all their posts become empty.
    """
    table_dir = table_dir or run_dir(spark, "trend_tally_backfill")
    scored = base.scored(spark, data_dir)
    if hours:
        first, end = int(hours[0].timestamp() // 3600), int(-(-hours[1].timestamp() // 3600))
        seconds = F.unix_micros("event_time") / 1_000_000
        scored = scored.filter((seconds >= first * 3600) & (seconds < end * 3600 + T.WINDOW_LENGTH))
    spans = T.pane_spans(T.pane_tallies(T.board_entries(scored)))
    stretches = T.cut_stretches(T.stretches_from_spans(spans, block=BACKFILL_BLOCK), T.SLIDE, 3600).withColumnRenamed("_block", PART)
    if hours:
        stretches, rebuilt = stretches.filter(F.col(PART).between(first, end - 1)), range(first, end)
    else:
        rebuilt = folder_values(spark, table_dir, PART)
    windows = lambda rows: T.windows_of_stretches(rows, keep=(PART,))
    return replace_parts(stretches, table_dir, rebuilt, windows).select("board", *WINDOW_COLUMNS)


def dashboard_push_messages(spark: SparkSession, data_dir: str, base_url: str | None = None,
                            transport: Callable[[str, str], None] = http_form_post) -> DataFrame:
    """Per window, the four messages the dashboard's routes receive; they are sent in order to ``base_url``, if given."""
    messages = RS.push_messages(trend_boards_of(base.scored(spark, data_dir)))
    if base_url:
        push_results(messages, base_url, transport)
    return messages


def keyword_trend_boards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four windowed results over posts matching the tracked keywords."""
    from postpulse.operators.filters import keyword_matches, normalized_keywords
    sc = base.scored(spark, data_dir)
    phrases = normalized_keywords(read_table(spark, data_dir, "keywords"))
    matched = keyword_matches(sc, phrases)
    return trend_boards_of(matched)


def arrival_time_boards(spark: SparkSession, data_dir: str, k: int = T.TOP_K) -> DataFrame:
    """Top-k boards with posts placed in windows by queue arrival time."""
    entries = T.board_entries(base.scored(spark, data_dir), boards=T.BOARDS, time_col="arrival_time")
    return T.top_k_of_entries(entries, k).select(*T.BOARD_COLUMNS)


def _box(spark, data_dir, box_id):
    row = (valid_boxes(read_table(spark, data_dir, "boxes"))
           .filter((F.col("box_id") == box_id) & F.col("valid"))
           .select("west", "south", "east", "north").limit(1).collect())
    if not row:
        raise ValueError(f"box {box_id} is missing or invalid")
    return row[0]


def flagship_california_hashtags(spark: SparkSession, data_dir: str,
                                 window_end: dt.datetime = FLAGSHIP_WINDOW_END,
                                 box_id: int = SHIPPED_BOX_ID, k: int = T.TOP_K) -> DataFrame:
    """The ten most used hashtags in English posts from California in one 15-minute window."""
    b = _box(spark, data_dir, box_id)
    start = window_end - dt.timedelta(seconds=T.WINDOW_LENGTH)
    sc = in_box(base.scored(spark, data_dir), b["west"], b["south"], b["east"], b["north"])
    sc = sc.filter((F.col("event_time") >= F.lit(start)) & (F.col("event_time") < F.lit(window_end)))
    occ = hashtag_occurrences(sc).select("label", *mood_columns(F.col("sentiment")))
    tallies = T.mood_tally(occ, ["label"]).withColumn("board", F.lit(T.HASHTAGS))
    return T.top_k(tallies, k, partition=["board"]).select("rank", "label", *T.TALLY_COLUMNS)


def window_snapshot_as_of(spark: SparkSession, data_dir: str,
                          as_of: dt.datetime = SNAPSHOT_AS_OF, k: int = T.TOP_K) -> DataFrame:
    """All four results of the newest window ending at or before ``as_of``."""
    epoch = int(as_of.timestamp())
    end_s = epoch - epoch % T.SLIDE
    window_end = dt.datetime.fromtimestamp(end_s, UTC)
    window_start = window_end - dt.timedelta(seconds=T.WINDOW_LENGTH)
    sc = base.scored(spark, data_dir)
    sc = sc.filter((F.col("event_time") >= F.lit(window_start)) & (F.col("event_time") < F.lit(window_end)))
    entries = T.board_entries(sc)
    tallies = (T.mood_tally(entries.select("board", "label", "negative", "neutral", "positive"),
                            ["board", "label"])
               .withColumn("window_start", F.lit(window_start).cast("timestamp"))
               .withColumn("window_end", F.lit(window_end).cast("timestamp")))
    both = T.top_k_with_totals(tallies, k)
    return RS.snapshot_window(both, window_start, window_end).select(*T.BOARD_COLUMNS)
