"""Tables written in the shared folder to cut lineage between steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from postpulse.session import run_dir

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = 1_000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Send whole texts to Python in batches of at most ``BATCH_ROWS`` rows, which both sides hold in memory several times."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(min(BATCH_ROWS, int(before)) if int(before) > 0 else BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps don't compute it again.

    The files lie in a new folder under the checkpoint folder, which all
    executors share, and outlive the loss of any of them. Like Spark's own
    checkpoints they stay there until the folder is cleaned.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
