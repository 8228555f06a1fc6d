"""Streams equal the batch answer across restarts, small batches and replays."""

import datetime as dt
import glob
import json
import os
import shutil
import tempfile
import urllib.parse

import pytest
from pyspark.sql import functions as F

from postpulse.operators import tallies as T
from postpulse.operators.records import RECORD_KEY
from postpulse.operators.results import push_messages
from postpulse.operators.sentiment import SCORED_COLUMNS, lexicon_entries
from postpulse.plans import base
from postpulse.plans.trends import trend_boards_of
from postpulse.sources.queue import CLOCK, read_feed_stream, select_topics, with_clock, write_folder
from postpulse.sources.tables import FEED_SCHEMA, read_feed
from postpulse.streaming import enrich
from postpulse.streaming.trends import TrendBoardWriter, run_trend_boards
from tests.helpers import T0, feed, post

PARTS = 4


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def split(spark, data_root):
    """The small feed cut by arrival time into PARTS files, in a fresh folder."""
    data = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = read_feed(spark, data)
    cuts = feed.select(F.percentile_approx("arrival_time", [i / PARTS for i in range(1, PARTS)]).alias("c")).first()["c"]
    bounds = [None, *cuts, None]
    files = []
    for i in range(PARTS):
        part = feed
        if bounds[i] is not None:
            part = part.filter(F.col("arrival_time") > F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            part = part.filter(F.col("arrival_time") <= F.lit(bounds[i + 1]))
        out = os.path.join(work, f"stage-{i}")
        part.coalesce(1).write.parquet(out)
        files.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    return data, work, files


def _land(src, files):
    os.makedirs(src, exist_ok=True)
    for i, f in enumerate(files):
        shutil.copy(f, os.path.join(src, f"feed-{i}.parquet"))


def test_live_boards_equal_batch_across_restart(spark, split):
    data, work, files = split
    run = tempfile.mkdtemp(prefix="run-", dir=work)
    src = os.path.join(run, "src")
    lex = base.lexicon(spark, data)
    _land(src, files[:2])
    q, writer = run_trend_boards(read_feed_stream(spark, src, max_files_per_trigger=1), os.path.join(run, "out"),
                                 os.path.join(run, "ck"), lex)
    q.awaitTermination()
    _land(src, files)
    q, writer = run_trend_boards(read_feed_stream(spark, src, max_files_per_trigger=1), os.path.join(run, "out"),
                                 os.path.join(run, "ck"), lex)
    q.awaitTermination()
    got = writer.read_results(spark)
    want = trend_boards_of(base.scored(spark, data))
    assert got.count() > 0
    assert _rows(got) == _rows(want.select(*T.BOARD_COLUMNS))

    # A replayed batch leaves the table as it is.
    before = _rows(got)
    batch = spark.read.parquet(files[3])
    writer(batch, 3)
    assert _rows(writer.read_results(spark)) == before


def test_scored_stream_equals_batch(spark, split):
    data, work, files = split
    run = tempfile.mkdtemp(prefix="run-", dir=work)
    src = os.path.join(run, "src")
    lex = base.lexicon(spark, data)
    _land(src, files[:1])
    q, w = enrich.run_scored_posts(read_feed_stream(spark, src, max_files_per_trigger=2),
                                   os.path.join(run, "out"), os.path.join(run, "ck"), lex)
    q.awaitTermination()
    _land(src, files)
    q, w = enrich.run_scored_posts(read_feed_stream(spark, src, max_files_per_trigger=2),
                                   os.path.join(run, "out"), os.path.join(run, "ck"), lex)
    q.awaitTermination()
    got = spark.read.parquet(w.scored_path).select(*enrich.STREAM_SCORED_COLUMNS)
    want = base.scored(spark, data).select(*[c for c in SCORED_COLUMNS if c != "text"])
    assert _rows(got) == _rows(want)
    w(spark.read.parquet(files[0]), 0)
    assert spark.read.parquet(w.scored_path).count() == want.count()


def test_queue_reader_resumes_exactly_once(spark, split):
    data, work, files = split
    run = tempfile.mkdtemp(prefix="run-", dir=work)
    src = os.path.join(run, "src")
    _land(src, files[:3])
    for _ in range(2):
        s = select_topics(read_feed_stream(spark, src, max_files_per_trigger=1), ["posts_stream", "posts_backfill"])
        write_folder(s, os.path.join(run, "out"), os.path.join(run, "ck")).awaitTermination()
        _land(src, files)
    s = select_topics(read_feed_stream(spark, src), ["posts_stream", "posts_backfill"])
    write_folder(s, os.path.join(run, "out"), os.path.join(run, "ck")).awaitTermination()
    got = spark.read.parquet(os.path.join(run, "out"))
    assert got.count() == read_feed(spark, data).count()
    assert got.select(*RECORD_KEY).distinct().count() == got.count()


class Sent:
    """Keeps what would be posted to the dashboard."""

    def __init__(self):
        self.messages = []

    def __call__(self, url, body):
        self.messages.append((url, body))


def _sent_rows(sent):
    return [(u.rsplit("/", 1)[1], urllib.parse.parse_qs(b)["JSON"][0]) for u, b in sent.messages]


def test_windows_empty_while_no_posts_come(spark, tmp_path):
    """Clock ticks alone close windows; a tick is neither counted nor quarantined."""
    sent = []
    entries = spark.createDataFrame([("good", 1)], "word string, weight int")
    writer = TrendBoardWriter(str(tmp_path), lexicon_entries(entries), time_col="arrival_time",
                              publish=lambda messages: sent.append(messages.orderBy("window_end", "route").collect()))
    posts = feed(spark, [post(1, "good #day"), post(2, "good")])
    tick = lambda minutes: feed(spark, [None], T0 + dt.timedelta(minutes=minutes), topic=CLOCK)
    for batch_id, batch in enumerate([posts, tick(5), tick(5), tick(30), tick(60)]):
        writer(batch, batch_id)
    ends = [[r["window_end"] for r in rows if r["route"] == "update_tweet_counters"] for rows in sent]
    slide = dt.timedelta(seconds=6)
    assert [len(e) for e in ends] == [50, 101, 0]
    flat = [end for part in ends for end in part]
    assert flat == [T0 + slide * n for n in range(1, 152)]
    totals = [json.loads(r["payload"])["total"] for rows in sent for r in rows if r["route"] == "update_tweet_counters"]
    assert totals == ["2"] * 150 + ["0"]
    assert spark.read.parquet(writer.quarantine_path).count() == 0


def test_clock_ticks_have_the_layout_of_records(spark, split):
    stream = with_clock(read_feed_stream(spark, os.path.dirname(split[2][0])))
    assert stream.isStreaming and stream.schema.simpleString() == FEED_SCHEMA.simpleString()
