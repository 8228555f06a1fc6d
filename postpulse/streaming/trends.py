"""Live trend boards over a stream of feed records.

Each micro-batch is gated, scored once and cut into 6-second pane tallies for all
four results. Time is divided into slots of one window length. The pane tallies are
kept in a pane table, one folder per (slot, batch); a replayed batch overwrites its
own folders, so it never counts twice. The few slots with windows that the batch
touched are then rebuilt from the stored panes and replace their part of the result
table. Windows therefore stay exact for rows of any lateness, and the table after any
sequence of batches, restarts and replays equals the batch answer. A batch reads only
the folders of its slots, so its cost doesn't grow with the age of the job.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import tallies as T
from postpulse.operators.records import RECORD_KEY, inspect_records, non_notice, quarantine_reason, with_event_time
from postpulse.operators.results import push_messages, with_emptied_windows
from postpulse.operators.sentiment import scored_posts
from postpulse.sources.parts import folder_values
from postpulse.sources.queue import CLOCK
from postpulse.sources.tables import spread

PANE_SCHEMA = ("board string, pane_start timestamp, label string, total bigint, negative bigint, neutral bigint, "
               "positive bigint, slot bigint, batch_id bigint")
BOARD_SCHEMA = ("board string, window_start timestamp, window_end timestamp, rank bigint, label string, total bigint, "
                "negative bigint, neutral bigint, positive bigint, slot bigint")


def _overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def _stored_slots(spark: SparkSession, path: str) -> set[int]:
    """The slots that a table has folders for."""
    return folder_values(spark, path, "slot")


def _read_slots(spark: SparkSession, path: str, schema: str, slots: set[int]) -> DataFrame:
    """The given slots of a table; only their folders are listed."""
    folders = [f"{path}/slot={s}" for s in sorted(slots & _stored_slots(spark, path))]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*folders)


def parsed_batch(batch: DataFrame, only: tuple[str, ...] | None = None) -> DataFrame:
    """The records of one batch that are no notices, parsed, for use by scoring and quarantine.

    With ``only``, they have no other post fields than these and those that every use needs.
    """
    if only is not None:
        only = ("lang", "created_at", "text", "verdict", *only)
    return with_event_time(non_notice(inspect_records(spread(batch), only))).drop("value")


def analyse_batch(records: DataFrame, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(analysed posts, quarantined records) of a parsed batch."""
    quarantine = (quarantine_reason(records).filter(F.col("reason").isNotNull())
                  .select(*RECORD_KEY, "reason"))
    return scored_posts(records.filter("is_object"), entries), quarantine


class TrendBoardWriter:
    """``foreachBatch`` handler that keeps the pane table and the result table.

    ``results`` holds per window the top-k rows of the three boards and one totals row.
    After each batch ``publish``, if given, gets the messages of the windows that have
    ended since the last one, and of the first that is empty again. Time is the latest arrival, so a
    feed with clock ticks (``with_clock``) moves on while no posts come. How far messages
    were sent is kept beside the results, so a restarted job goes on from there, at worst
    repeating those of its last batch. ``echo``, if given, gets the analysed posts of
    each batch and the batch's id, which a replayed batch has again.
    """

    def __init__(self, out_dir: str, entries: DataFrame, k: int = T.TOP_K,
                 length: int = T.WINDOW_LENGTH, slide: int = T.SLIDE, time_col: str = "event_time",
                 publish: Callable[[DataFrame], None] | None = None,
                 echo: Callable[[DataFrame, int], None] | None = None):
        self.out_dir = out_dir
        self.entries = entries
        self.k, self.length, self.slide, self.time_col = k, length, slide, time_col
        self.publish, self.echo = publish, echo

    @property
    def panes_path(self) -> str:
        return os.path.join(self.out_dir, "panes")

    @property
    def results_path(self) -> str:
        return os.path.join(self.out_dir, "results")

    @property
    def sent_path(self) -> str:
        return os.path.join(self.out_dir, "sent")

    @property
    def quarantine_path(self) -> str:
        return os.path.join(self.out_dir, "quarantine")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        posts = batch.filter(~F.col("topic").eqNullSafe(CLOCK))
        if not posts.isEmpty():
            self._count(posts, batch_id)
        if self.publish and (now := batch.agg(F.unix_seconds(F.max("arrival_time"))).first()[0]):
            self._send(batch.sparkSession, now - now % self.slide, batch_id)

    def _count(self, batch: DataFrame, batch_id: int) -> None:
        """Add the batch to the pane table and rebuild the windows that it touches."""
        spark = batch.sparkSession
        records = parsed_batch(batch).persist()
        scored, quarantine = analyse_batch(records, self.entries)
        panes = T.pane_tallies(T.board_entries(scored, time_col=self.time_col), self.slide).persist()
        try:
            if self.echo:
                self.echo(scored, batch_id)
            quarantine.write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")
            seconds = F.unix_seconds("pane_start")
            _overwrite_partitions(panes.withColumn("slot", F.floor(seconds / self.length))
                                  .withColumn("batch_id", F.lit(batch_id)), self.panes_path, ["slot", "batch_id"])
            # Slots holding a window start that one of this batch's panes falls into.
            first = F.floor((seconds - F.lit(self.length - self.slide)) / self.length)
            slots = {r["slot"] for r in panes.select(
                F.explode(F.sequence(first, F.floor(seconds / self.length))).alias("slot")).distinct().collect()}
        finally:
            panes.unpersist()
            records.unpersist()
        if slots:
            self._rebuild(spark, slots)

    def _rebuild(self, spark: SparkSession, slots: set[int]) -> None:
        """Replace the windows that start in the given slots, from all their panes."""
        stored = _read_slots(spark, self.panes_path, PANE_SCHEMA, slots | {s + 1 for s in slots})
        merged = stored.groupBy("board", "pane_start", "label").agg(*T.tally_sums())
        slot = F.floor(F.unix_seconds("window_start") / self.length)
        top = T.top_k_of_panes(merged, self.k, self.length, self.slide).filter(slot.isin(sorted(slots)))
        boards = T.unranked_totals(top).withColumn("slot", slot)
        _overwrite_partitions(boards.repartition("slot"), self.results_path, ["slot"])

    def _sent_until(self, spark: SparkSession) -> int | None:
        """The end of the last window sent; before the first, that of the window before the first with posts."""
        if folder_values(spark, self.sent_path, "turn"):
            return spark.read.parquet(self.sent_path).agg(F.max("until")).first()[0]
        if stored := _stored_slots(spark, self.results_path):
            first = _read_slots(spark, self.results_path, BOARD_SCHEMA, {min(stored)})
            return first.agg(F.min(F.unix_seconds("window_end"))).first()[0] - self.slide
        return None

    def _send(self, spark: SparkSession, until: int, batch_id: int) -> None:
        """Publish the windows that end up to ``until`` and weren't sent yet."""
        after = self._sent_until(spark)
        if after is None or after >= until:
            return
        starts = (end - self.length for end in (after, until))
        first, last = (start // self.length for start in starts)
        end = F.unix_seconds("window_end")
        boards = _read_slots(spark, self.results_path, BOARD_SCHEMA, set(range(first, last + 1)))
        boards = with_emptied_windows(boards.filter(end.between(after, until)), self.slide)
        self.publish(push_messages(boards.filter((end > after) & (end <= until))))
        # Two folders in turn: if one is lost while it is written, the other tells how far the batch before came.
        (spark.createDataFrame([(until,)], "until long").coalesce(1).write.mode("overwrite")
         .parquet(f"{self.sent_path}/turn={batch_id % 2}"))

    def finish(self, spark: SparkSession) -> None:
        """Publish the windows that are still open, once no more posts will come."""
        if stored := _stored_slots(spark, self.results_path):
            last = _read_slots(spark, self.results_path, BOARD_SCHEMA, {max(stored)})
            self._send(spark, last.agg(F.max(F.unix_seconds("window_end"))).first()[0] + self.slide, 0)

    def read_results(self, spark: SparkSession) -> DataFrame:
        return _read_slots(spark, self.results_path, BOARD_SCHEMA,
                           _stored_slots(spark, self.results_path)).select(*T.BOARD_COLUMNS)


def run_trend_boards(stream: DataFrame, out_dir: str, checkpoint: str, entries: DataFrame,
                     k: int = T.TOP_K, available_now: bool = True, processing_time: str | None = None,
                     time_col: str = "event_time", publish: Callable[[DataFrame], None] | None = None,
                     echo: Callable[[DataFrame, int], None] | None = None):
    """Start the live trend job; returns (query, writer)."""
    writer = TrendBoardWriter(out_dir, entries, k, time_col=time_col, publish=publish, echo=echo)
    w = stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if processing_time:
        w = w.trigger(processingTime=processing_time)
    elif available_now:
        w = w.trigger(availableNow=True)
    return w.start(), writer
