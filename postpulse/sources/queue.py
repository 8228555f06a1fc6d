"""Queue sources and sinks: landed feed folders, Kafka topics, consoles, dashboards.

A landed queue is a folder of Parquet files with the feed record layout
(topic, record_partition, record_offset, arrival_time, value). Read as a
stream it is a file source: its checkpoint records which files were read, so
a restarted reader continues where it stopped, reading every record once.
"""

from __future__ import annotations

import urllib.request
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import json_fields as J
from postpulse.functions.forms import encode_form
from postpulse.sources.tables import FEED_SCHEMA

CLOCK = "clock"

def read_feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed feed in ``folder`` as a stream with the fixed record layout."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path in any store that Spark reads is a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def stream_feed_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed table at ``path`` as a stream, be it one file or a folder of part files.

    A file stream watches a folder, so a single file is picked by name out of its own.
    """
    if is_folder(spark, path):
        return read_feed_stream(spark, path, max_files_per_trigger=max_files_per_trigger)
    folder, name = path.rsplit("/", 1)
    return read_feed_stream(spark, folder, name, max_files_per_trigger)


def select_topics(records: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Records of the listed topics (exact names); a list, not one name."""
    return records.filter(F.col("topic").isin(list(topics)))


def drop_notices(records: DataFrame) -> DataFrame:
    """Records with a non-NULL value that is not a provider notice; invalid JSON kept."""
    with_doc = records.filter(F.col("value").isNotNull()).withColumn("_doc", J.parse_document(F.col("value")))
    is_object = F.coalesce(F.col("_doc").isNotNull() & J.is_object_text(F.col("value")), F.lit(False))
    return with_doc.filter(~J.is_notice("_doc", is_object)).drop("_doc")


def read_posts(spark: SparkSession, folder: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed JSON-lines post files, one raw record per line, notices dropped.

    Lines are kept byte for byte (invalid JSON too, for the gate to judge);
    ``arrival_time`` is the file's modification time. As a stream, each new
    file is read once, tracked by the query's checkpoint.
    """
    if streaming:
        reader = spark.readStream.option("lineSep", "\n")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        lines = reader.format("text").load(folder)
    else:
        lines = spark.read.option("lineSep", "\n").text(folder)
    lines = lines.select("value", F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_modification_time").alias("arrival_time"))
    return drop_notices(lines)


def read_kafka(spark: SparkSession, brokers: str, topics: Iterable[str],
               starting_offsets: str = "earliest", min_partitions: int | None = None) -> DataFrame:
    """Kafka topics as a stream of feed records (value as a UTF-8 string).

    Needs the Spark Kafka connector on the classpath. Offsets are kept in the
    query's checkpoint, so a restart resumes without loss or repeats.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load().select(
        "topic", F.col("partition").alias("record_partition"), F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("arrival_time"), F.col("value").cast("string").alias("value"))


def with_clock(records: DataFrame, ticks_per_second: int = 1) -> DataFrame:
    """A stream of feed records and of clock ticks (topic ``CLOCK``, no value), so that batches also run while no posts come."""
    ticks = records.sparkSession.readStream.format("rate").option("rowsPerSecond", str(ticks_per_second)).load()
    return records.unionByName(ticks.select(F.lit(CLOCK).alias("topic"), F.lit(None).cast("int").alias("record_partition"),
                                            F.lit(None).cast("bigint").alias("record_offset"),
                                            F.col("timestamp").alias("arrival_time"), F.lit(None).cast("string").alias("value")))


def write_kafka(records: DataFrame, brokers: str, topic: str, checkpoint: str, available_now: bool = False):
    """Publish the ``value`` column of a stream to a Kafka topic."""
    w = (records.select("value").writeStream.format("kafka")
         .option("kafka.bootstrap.servers", brokers).option("topic", topic).option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w).start()


def write_folder(records: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None, partition_by: tuple[str, ...] = ()):
    """Publish a stream to a queue folder with the file sink (exactly once).

    The sink's own log lists committed files, so a restarted or replayed
    batch never adds a file twice, and readers of the folder see only
    committed files.
    """
    w = records.writeStream.format("parquet").option("checkpointLocation", checkpoint).partitionBy(*partition_by)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w.start(folder)


def log_lines(lines: DataFrame, folder: str) -> None:
    """Write the column ``line`` to text files in ``folder`` for people watching the job.

    The tasks write them, so lines never pass through the driver, however many there are.
    """
    lines.select("line").write.mode("overwrite").text(folder)


def http_form_post(url: str, body: str, timeout: float = 10.0) -> None:
    """POST a form body; the response is read and ignored."""
    req = urllib.request.Request(url, data=body.encode("utf-8"), method="POST",
                                 headers={"Content-Type": "application/x-www-form-urlencoded"})
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        resp.read()


def push_results(messages: DataFrame, base_url: str | None,
                 transport: Callable[[str, str], None] = http_form_post) -> None:
    """Print each message and send it as form field JSON to ``base_url`` + route, older windows first.

    ``messages`` has ``route``, ``window_end`` and ``payload``. A dashboard shows the
    last message it received, so it ends with the newest window; sending a window
    again after a restart is harmless. With no ``base_url`` messages are only printed.
    Messages are few: one per route and window, however many posts there are.
    """
    encoded = messages.select("route", "window_end", "payload", encode_form("JSON", F.col("payload")).alias("body"))
    for m in encoded.orderBy("window_end", "route").toLocalIterator():
        print(m["route"], m["payload"], flush=True)
        if base_url:
            transport(f"{base_url.rstrip('/')}/{m['route']}", m["body"])
