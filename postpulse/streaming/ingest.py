"""The ingest job: drop notices, log verdicts, apply the language gate and the
subscription, and publish the kept records to the queue folder unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.records import RECORD_KEY, WRONG_LANGUAGE, inspect_records, non_notice
from postpulse.sources.queue import write_folder


def gate(records: DataFrame) -> DataFrame:
    """Inspected records the language gate passes (notices and other languages dropped)."""
    return records.filter(~F.col("is_notice") & (F.col("verdict") != F.lit(WRONG_LANGUAGE)))


def accepted_values(stream: DataFrame) -> DataFrame:
    """Gate-passing records, unchanged, in the feed layout."""
    r = inspect_records(stream)
    return gate(r).select(*RECORD_KEY, "arrival_time", "value")


def judged_values(stream: DataFrame, box: tuple[float, float, float, float]) -> DataFrame:
    """Every non-notice record with its verdict and whether it is ``published``.

    Published are posts that pass the gate and lie inside one location box; only
    they keep their ``value``, unchanged. The shipped subscription has no keywords
    or accounts, so records that are not posts or have no coordinates stay out.
    """
    west, south, east, north = box
    inside = F.col("lon").between(west, east) & F.col("lat").between(south, north)
    published = F.coalesce(F.col("is_object") & (F.col("verdict") != F.lit(WRONG_LANGUAGE)) & inside, F.lit(False))
    return (non_notice(inspect_records(stream)).withColumn("published", published)
            .select(*RECORD_KEY, "arrival_time", "verdict", F.when(F.col("published"), F.col("value")).alias("value"),
                    "published"))


def run_publish(values: DataFrame, queue_dir: str, checkpoint: str, available_now: bool = True):
    return write_folder(values, queue_dir, checkpoint, available_now=available_now)
