"""Delivery reports and snapshots on a few made-up records with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postpulse.operators import delivery as D
from postpulse.operators import results as RS
from postpulse.operators.records import inspect_records, with_event_time
from postpulse.plans import delivery, subscription, trends
from tests.helpers import T0, feed, post


def seconds(n):
    return dt.timedelta(seconds=n)


@pytest.fixture(scope="module")
def records(spark):
    """Record i arrives i seconds after T0; the second topic starts 50 s later."""
    first = feed(spark, [
        post(1, "good", at=T0),
        post(1, "good", at=T0),
        post(1, "good, edited", at=T0),
        post(2, "hola", lang="es", at=T0 + seconds(10)),
        post(3, "null tag", lang=None, at=T0 - seconds(2)),
        post(4, "number", lang=7, at=T0 - seconds(895)),
        '{"id": 5, "text": "no tag"}',
        '{"delete": {"status": {"id": 1}}}',
        '{"id": 6, "te',
        None,
    ])
    second = feed(spark, [post(1, "good", at=T0), post(7, "caps", lang="EN", at=T0 - seconds(850))],
                  arrival=T0 + seconds(50), topic="posts_backfill")
    return inspect_records(first.unionByName(second)).cache()


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def test_redelivered_posts(records):
    posts = records.filter("is_object AND NOT is_notice")
    found = D.redelivery_dedup(D.deliveries(posts))
    assert rows(found.filter("post_id IN (1, 7)"), "post_id", "deliveries", "topic", "record_offset", "first_arrival",
                "value_variants") == {(1, 4, "posts_stream", 0, T0, 2), (7, 1, "posts_backfill", 1, T0 + seconds(51), 1)}
    assert found.count() == 6


def test_languages_as_delivered(records):
    assert rows(D.language_counts(records), "lang", "records", "posts") == {
        ("en", 4, 1), ("es", 1, 1), ("EN", 1, 1), ("<null>", 1, 1), ("<other>", 1, 1), ("<missing>", 1, 1)}


def test_verdicts_by_minute(records):
    later = records.withColumn("arrival_time", F.col("arrival_time") + F.expr("INTERVAL 9 SECONDS"))
    assert rows(D.verdict_minute_counts(later), "minute_start", "verdict", "records") == {
        (T0, "accepted", 4), (T0, "wrong_language", 1), (T0, "malformed", 5), (T0 + seconds(60), "wrong_language", 1)}


def test_lateness(records):
    timed = with_event_time(records.filter("is_object AND NOT is_notice"))
    assert rows(D.late_arrival_report(timed), "topic", "posts", "late_6s", "late_900s", "early", "max_lag_s") == {
        ("posts_stream", 6, 1, 0, 1, 900.0), ("posts_backfill", 2, 2, 1, 0, 901.0)}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("stored"))
    feed(spark, [post(1, "a good day", at=T0), post(1, "a good day", at=T0), post(2, "a bad day", at=T0 + seconds(6))]
         ).write.parquet(f"{folder}/feed.parquet")
    spark.createDataFrame([("good", 2), ("bad", -2)], "word string, weight int").write.parquet(f"{folder}/lexicon.parquet")
    return folder


def test_redelivered_posts_count_once_in_windows(spark, stored):
    totals = delivery.deduplicated_sentiment_totals(spark, stored)
    by_start = {r["window_start"]: (r["total"], r["negative"], r["positive"]) for r in totals.collect()}
    assert len(by_start) == 151
    assert by_start[T0 - seconds(894)] == (1, 0, 1) and by_start[T0] == (2, 1, 1) and by_start[T0 + seconds(6)] == (1, 1, 0)


def test_snapshot_holds_one_window_even_if_empty(spark, stored):
    def snapshot(at):
        found = trends.window_snapshot_as_of(spark, stored, at.replace(tzinfo=dt.timezone.utc))
        return rows(found, "board", "window_end", "rank", "label", "total", "negative", "positive")

    end = T0 + seconds(6)  # holds the posts of the first pane alone
    assert snapshot(end + seconds(5)) == {("authors", end, 1, "u1", 2, 0, 2), ("totals", end, None, None, 2, 0, 2)}
    assert snapshot(T0) == {("totals", T0, None, None, 0, 0, 0)}


def test_posting_rate_is_cut_to_whole_posts(spark):
    totals = spark.createDataFrame([(T0, T0 + seconds(900), n) for n in (14, 15, 44)],
                                   "window_start timestamp, window_end timestamp, total long")
    assert rows(RS.posts_per_minute(totals, 900), "total", "posts_per_minute") == {(14, 0), (15, 1), (44, 2)}


def test_sentiment_of_boxes_and_keywords(spark, tmp_path):
    feed(spark, [post(1, "a good day", lon=1.0, lat=1.0), post(2, "a bad Day", lon=0.0, lat=2.0), post(3, "good", lon=9.0, lat=9.0)]
         ).write.parquet(f"{tmp_path}/feed.parquet")
    spark.createDataFrame([("good", 2), ("bad", -2)], "word string, weight int").write.parquet(f"{tmp_path}/lexicon.parquet")
    spark.createDataFrame([("DAY",), ("good day",), ("night",)], "keyword string").write.parquet(f"{tmp_path}/keywords.parquet")
    spark.createDataFrame([(1, "near", 0.0, 0.0, 2.0, 2.0), (2, "empty", 20.0, 20.0, 21.0, 21.0), (3, "turned", 2.0, 0.0, 0.0, 2.0)],
                          "box_id int, box_name string, west double, south double, east double, north double"
                          ).write.parquet(f"{tmp_path}/boxes.parquet")
    counts = ["total", "negative", "neutral", "positive"]
    assert rows(subscription.box_sentiment_totals(spark, str(tmp_path)), "box_id", *counts) == {(1, 2, 1, 0, 1), (2, 0, 0, 0, 0)}
    assert rows(subscription.keyword_sentiment_totals(spark, str(tmp_path)), "phrase", *counts) == {
        ("day", 2, 1, 0, 1), ("good day", 1, 0, 0, 1), ("night", 0, 0, 0, 0)}
