"""Keyword, author and box rules (inline and join paths), sampling, payloads, received messages."""

import json
import urllib.parse

import pytest
from pyspark.sql import functions as F

from postpulse.operators import filters as FL
from postpulse.operators import records as R
from postpulse.operators import results as RS
from postpulse.functions.shares import truncated_percent
from tests.helpers import feed, post


@pytest.fixture
def posts(spark):
    values = [post(0, "Crash at the #DealWatch, launch!", user_id=1, lon=-124.48, lat=32.53),
              post(1, "great coffee and a great shop", user_id=12, lon=-114.13, lat=42.01),
              post(2, "coffee is great", user_id=99, lon=-114.2, lat=42.0),
              post(3, "café time", user_id=4400000000000000000, lon=0.0, lat=0.0),
              post(4, None, user_id=None), post(5, "nothing here", user_id=5, lon=-120.0, lat=None)]
    return R.parse_posts(R.inspect_records(feed(spark, values)))


@pytest.fixture
def rules(spark):
    kw = spark.createDataFrame([("Crash",), ("  great   COFFEE ",), ("crash",), ("",), (None,), ("#dealwatch",),
                                ("cafe",)], "keyword string")
    follows = spark.createDataFrame([(12,), (12,), (4400000000000000000,), (777,)], "user_id bigint")
    boxes = spark.createDataFrame(
        [(1, "california", -124.48, 32.53, -114.13, 42.01), (5, "wrap", 170.0, -50.0, -170.0, -30.0),
         (7, "missing", -75.0, 38.0, None, 41.0), (8, "pole", 0.0, 80.0, 20.0, 95.0),
         (9, "california", -124.48, 32.53, -114.13, 42.01), (10, "point", 0.0, 0.0, 0.0, 0.0)],
        "box_id int, box_name string, west double, south double, east double, north double")
    return FL.normalized_keywords(kw), follows, boxes


def test_keywords(posts, rules):
    phrases, _, _ = rules
    assert sorted(r["phrase"] for r in phrases.collect()) == ["#dealwatch", "cafe", "crash", "great coffee"]
    matched = {r["record_offset"]: r["matched"] for r in FL.keyword_matches(posts, phrases).collect()}
    assert matched == {0: ["#dealwatch", "crash"], 1: ["great coffee"], 2: ["great coffee"]}


def test_boxes(posts, rules):
    _, _, boxes = rules
    v = {r["box_id"]: r["reason"] for r in FL.valid_boxes(boxes).collect()}
    assert v == {1: None, 5: "west_not_below_east", 7: "null_corner", 8: "latitude_range", 9: None,
                 10: "west_not_below_east"}
    pairs = sorted((r["record_offset"], r["box_id"]) for r in FL.posts_in_boxes(posts, boxes).collect())
    assert pairs == [(0, 1), (0, 9), (1, 1), (1, 9), (2, 1), (2, 9)]


def test_authors_and_subscription(posts, rules):
    phrases, follows, boxes = rules
    assert sorted(r["record_offset"] for r in FL.followed_posts(posts, follows).collect()) == [1, 3]
    matched = {r["record_offset"]: r["matched_by"] for r in FL.subscription_match(posts, *rules).collect()}
    assert matched == {0: ["keyword", "location"], 1: ["keyword", "author", "location"],
                       2: ["keyword", "location"], 3: ["author"]}
    none = FL.subscription_match(posts, phrases.limit(0), follows.limit(0), boxes.limit(0)).collect()
    assert len(none) == 6 and all(r["matched_by"] == [] for r in none)


def test_long_rule_lists_with_a_common_word_and_a_crowded_cell(spark):
    values = [post(i, f"the word{i} is common", lon=10.0 + i / 1000, lat=5.0) for i in range(50)]
    posts = R.parse_posts(R.inspect_records(feed(spark, values)))
    phrases = FL.normalized_keywords(spark.range(10_000).selectExpr("concat('the word', id) keyword").union(
        spark.createDataFrame([("the",), ("common is",)], "keyword string")))
    matched = {r["record_offset"]: r["matched"] for r in FL.keyword_matches(posts, phrases).collect()}
    assert matched == {i: ["common is", "the", f"the word{i}"] for i in range(50)}
    long = FL.keyword_matches(posts, phrases, most_sent=100)
    assert {r["record_offset"]: r["matched"] for r in long.collect()} == matched
    assert sorted(long.columns) == sorted([*posts.columns, "matched"])
    boxes = spark.range(2_000).selectExpr("int(id) box_id", "'b' box_name", "10.0D + id / 1000 west", "4.0D south",
                                          "10.0D + id / 1000 + 0.0005 east", "5.0D north").union(
        spark.createDataFrame([(-1, "world", -180.0, -90.0, 180.0, 90.0)], "a int, b string, c double, d double, e double, f double"))
    pairs = {(r["record_offset"], r["box_id"]) for r in FL.posts_in_boxes(posts, boxes).collect()}
    assert pairs == {(i, b) for i in range(50) for b in (i, -1)}


def test_sample_is_a_function_of_id(spark):
    df = spark.range(20000).select(F.col("id").alias("post_id"))
    a = FL.sample_posts(df, 0.1, seed=3)
    b = FL.sample_posts(df.union(df), 0.1, seed=3).distinct()
    n = a.count()
    assert abs(n - 2000) <= 4 * (20000 * 0.1 * 0.9) ** 0.5 + 5
    assert sorted(a.collect()) == sorted(b.collect())
    assert FL.sample_posts(df, 1.0).count() == 20000 and FL.sample_posts(df, 0.0).count() == 0


def test_percentages(spark):
    df = spark.createDataFrame([(0, 0), (3, 1), (100, 29), (100, 57)], "t bigint, n bigint")
    assert [r[0] for r in df.select(truncated_percent(F.col("n"), F.col("t"))).collect()] == [0, 33, 28, 56]


def _board(spark, rows):
    return spark.createDataFrame(rows, "board string, window_start timestamp, window_end timestamp, rank bigint, "
                                       "label string, total bigint, negative bigint, neutral bigint, "
                                       "positive bigint")


def test_payloads_round_trip(spark):
    import datetime as dt
    ws, we = dt.datetime(2026, 3, 14, 9), dt.datetime(2026, 3, 14, 9, 15)
    top = _board(spark, [("hashtags", ws, we, 2, "#b,", 1, 0, 1, 0), ("hashtags", ws, we, 1, "#a", 3, 1, 0, 2)])
    p = json.loads(RS.leaderboard_payloads(top).first()["payload"])
    assert p == {"label": ["#a", "#b,"], "negative": [1, 0], "neutral": [0, 1], "positive": [2, 0]}
    j = json.loads(RS.leaderboard_payloads(top, joined=True).first()["payload"])
    assert j == {"label": "#a,#b,", "negative": "1,0", "neutral": "0,1", "positive": "2,0"}
    boards = top.unionByName(_board(spark, [("totals", ws, we, None, None, 4, 1, 1, 2)]))
    msgs = {r["route"]: json.loads(r["payload"]) for r in RS.push_messages(boards).collect()}
    assert msgs["update_tweet_counters"] == {"total": "4", "negative": "1", "neutral": "1", "positive": "2"}
    assert msgs["update_most_active_users"] == {"label": "", "negative": "", "neutral": "", "positive": ""}
    assert msgs["update_most_used_hashtags"] == j


def _body(obj):
    return "JSON=" + urllib.parse.quote_plus(json.dumps(obj) if not isinstance(obj, str) else obj)


def test_received_messages(spark):
    import datetime as dt
    t = dt.datetime(2026, 3, 14, 9)
    rows = [(1, t, "update_most_used_hashtags", _body({"label": "#a,#b", "negative": "1,0", "neutral": "0,1",
                                                       "positive": "2,0"})),
            (1, t, "update_most_used_hashtags", _body({"label": "#a,,#b", "negative": "1,0", "neutral": "0,1",
                                                       "positive": "2,0"})),
            (1, t, "update_most_mentioned_users", _body({"label": "", "negative": "", "neutral": "",
                                                         "positive": ""})),
            (1, t, "update_tweet_counters", _body({"total": "4", "negative": "1", "neutral": "x",
                                                   "positive": "2"})),
            (1, t, "update_tweet_counters", "DATA=" + urllib.parse.quote_plus("{}")),
            (1, t, "update_tweet_counters", None),
            (1, t, "update_tweet_counters", _body('{"total": "4"')),
            (1, t, "update_most_active_users", _body({"label": "a", "negative": 1, "neutral": "0",
                                                      "positive": "0"}))]
    upd = spark.createDataFrame(rows, "dashboard_id bigint, received_at timestamp, route string, form_body string")
    dec = RS.decode_updates(upd)
    reasons = [r["reason"] for r in dec.orderBy(F.monotonically_increasing_id()).collect()]
    assert reasons == [None, "length_mismatch", None, "bad_number", "no_json_field", "no_body", "bad_json",
                       "missing_field"]
    series = RS.chart_series(dec).collect()
    assert len(series) == 4
    empty = [r for r in series if r["route"] == "update_most_mentioned_users"][0]
    assert empty["s_label"] == [] and empty["s_total"] is None
