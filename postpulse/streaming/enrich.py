"""Streaming enrichment: score posts as records arrive, quarantine the rest.

Every micro-batch writes its analysed posts and its quarantined records into
folders named by the batch id, replacing them if the batch is replayed, so
the tables hold every record exactly once whatever the restarts.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from postpulse.operators.model import model_labels
from postpulse.operators.sentiment import SCORED_COLUMNS
from postpulse.streaming.trends import analyse_batch, parsed_batch

STREAM_SCORED_COLUMNS = [c for c in SCORED_COLUMNS if c != "text"]


class ScoredPostWriter:
    """``foreachBatch`` handler; a stored ``model``, if given, labels the posts."""

    def __init__(self, out_dir: str, entries: DataFrame, model: PipelineModel | None = None):
        self.out_dir = out_dir
        self.entries = entries
        self.model = model

    @property
    def scored_path(self) -> str:
        return os.path.join(self.out_dir, "scored")

    @property
    def quarantine_path(self) -> str:
        return os.path.join(self.out_dir, "quarantine")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records = parsed_batch(batch, only=("post_id",) if self.model else ("post_id", "screen_name")).persist()
        try:
            scored, quarantine = analyse_batch(records, self.entries)
            rows = model_labels(self.model, scored) if self.model else scored.select(*STREAM_SCORED_COLUMNS)
            rows.write.mode("overwrite").parquet(f"{self.scored_path}/batch_id={batch_id}")
            quarantine.write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")
        finally:
            records.unpersist()


def run_scored_posts(stream: DataFrame, out_dir: str, checkpoint: str, entries: DataFrame,
                     available_now: bool = True, processing_time: str | None = None,
                     model: PipelineModel | None = None):
    """Start the enrichment job; returns (query, writer)."""
    writer = ScoredPostWriter(out_dir, entries, model)
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w.start(), writer
