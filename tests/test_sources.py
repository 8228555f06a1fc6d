"""Landed JSON lines and the dashboard push."""

import json
import os
from types import SimpleNamespace
from urllib.parse import parse_qs
from postpulse.sources.queue import push_results, read_kafka, read_posts, write_kafka
from postpulse.sources.tables import FEED_SCHEMA
from tests.helpers import T0

# Made-up landed lines: posts, a notice, a cut document and a blank line.
LINES = ['{"id":1,"lang":"en","text":"hello #a"}', '{"delete":{"status":{"id":1}}}', '{"id":2,"text":"cut',
         '{"id":3,"lang":"es","text":"hola"}']


def test_read_posts_batch_and_stream(spark, tmp_path):
    src = tmp_path / "landed"
    src.mkdir()
    (src / "part-0.json").write_text("\n".join(LINES[:2]) + "\n")
    (src / "part-1.json").write_text("\n".join(LINES[2:]) + "\n")
    batch = sorted(r["value"] for r in read_posts(spark, str(src)).collect())
    assert batch == sorted([LINES[0], LINES[2], LINES[3]])
    stream = read_posts(spark, str(src), streaming=True, max_files_per_trigger=1)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    stream.select("value").writeStream.format("parquet").option("checkpointLocation", ck) \
        .trigger(availableNow=True).start(out).awaitTermination()
    assert sorted(r["value"] for r in spark.read.parquet(out).collect()) == batch


def test_push_results_sends_all_messages_older_windows_first(spark):
    sent = []
    msgs = spark.createDataFrame([("update_tweet_counters", 6, '{"total":"1","negative":"0","neutral":"1",'
                                   '"positive":"0"}'),
                                  ("update_most_used_hashtags", 12, '{"label":"#a,#b","negative":"1,0",'
                                   '"neutral":"0,1","positive":"0,0"}'),
                                  ("update_most_used_hashtags", 6, '{"label":"#old"}')],
                                 "route string, window_end int, payload string")
    push_results(msgs.repartition(2), "http://dashboard.invalid:5001",
                 transport=lambda url, body: sent.append({"url": url, "body": body}))
    assert [s["url"].rsplit("/", 1)[1] for s in sent] == ["update_most_used_hashtags", "update_tweet_counters", "update_most_used_hashtags"]
    assert sent[0]["url"] == "http://dashboard.invalid:5001/update_most_used_hashtags"
    labels = [json.loads(parse_qs(s["body"])["JSON"][0]).get("label") for s in sent]
    assert labels == ["#old", None, "#a,#b"]


class Options:
    """Stands in for Spark's stream reader and writer: notes the options and ends in ``result``."""

    def __init__(self, result):
        self.result, self.noted = result, {}

    def format(self, name):
        return self.option("format", name)

    def option(self, name, value):
        self.noted[name] = value
        return self

    def trigger(self, **kinds):
        return self.option("trigger", kinds)

    def load(self):
        return self.result

    start = load


def test_kafka_reader_options_and_columns(spark):
    rows = [("posts_stream", 3, 17, T0, bytearray("é".encode()), bytearray(b"k"), 0)]
    reader = Options(spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary, "
                                                 "key binary, timestampType int"))
    found = read_kafka(SimpleNamespace(readStream=reader), "a:9092,b:9092", ["posts_stream", "posts_backfill"], min_partitions=12)
    assert reader.noted == {"format": "kafka", "kafka.bootstrap.servers": "a:9092,b:9092", "subscribe": "posts_stream,posts_backfill",
                            "startingOffsets": "earliest", "minPartitions": "12"}
    assert found.schema.simpleString() == FEED_SCHEMA.simpleString()
    assert [tuple(r) for r in found.collect()] == [("posts_stream", 3, 17, T0, "é")]


def test_kafka_writer_options():
    writer = Options("query")
    columns = []
    records = SimpleNamespace(select=lambda *names: columns.extend(names) or SimpleNamespace(writeStream=writer))
    assert write_kafka(records, "a:9092", "accepted", "/shared/checkpoint", available_now=True) == "query"
    assert columns == ["value"]
    assert writer.noted == {"format": "kafka", "kafka.bootstrap.servers": "a:9092", "topic": "accepted",
                            "checkpointLocation": "/shared/checkpoint", "trigger": {"availableNow": True}}
