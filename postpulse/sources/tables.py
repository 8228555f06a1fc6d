"""Stored input tables.

Every table is one Parquet dataset named ``<name>.parquet`` in a data folder.
``feed`` is the queue as landed: (topic, record_partition, record_offset,
arrival_time, value), one raw JSON document per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("record_partition", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

RECORD_KEY = ["topic", "record_partition", "record_offset"]

SPLIT_BYTES = 128 << 20  # Spark's default for a file split


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread records smaller than one file split over the cluster's cores.

    A small feed or micro-batch often lies in a single row group, which one task
    would parse and score while all other cores idle. Anything larger is never
    shuffled, however many cores there are.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if size <= SPLIT_BYTES and df.rdd.getNumPartitions() < cores else df


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feed with its fixed record layout."""
    return spread(spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, "feed")))
