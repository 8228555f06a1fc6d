"""Dividing documents into contiguous shards of nearly equal size.

The rows are put into a global order over many partitions. Each partition's
total, added up over those before it, tells where its rows begin in one long
line of bytes, which is cut at equal distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.tables import written


def balanced_shards(rows: DataFrame, shards: int, size: str, order: list[str]) -> DataFrame:
    """``rows`` with ``shard`` (from 0 to ``shards`` - 1) and ``slot``, the row's place in it from 0.

    Shards follow each other in the order of the columns ``order``, nulls first,
    whatever files or partitions the rows come from. A row belongs where the
    middle of its bytes lies, so a shard misses its target by at most half a row
    at either end; a row larger than a target may leave shards beside it empty.
    Rows that are equal in all of ``order`` may change places with each other.
    A null size counts as 0. Existing columns named ``shard`` or ``slot`` are
    replaced. The rows are shuffled, so pass keys and sizes rather than texts.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    line = written(rows.select(F.struct(*kept).alias("row"), F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                               F.monotonically_increasing_id().alias("read")), "shard-rows")
    # Ends in the place where a row was read, so that rows with one key don't fill one partition.
    by = [*(F.col(f"row.{c}").asc_nulls_first() for c in order), F.col("read").asc()]
    parts = written(line.repartitionByRange(*by).withColumn("part", F.spark_partition_id()), "shard-parts")

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per partition
    totals = parts.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    begins = totals.select("part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")),
                           F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"))
    within = Window.partitionBy("part").orderBy(*by)
    middle = 2 * (F.col("bytes_before") + F.sum("size").over(within)) - F.col("size")
    placed = (parts.join(begins, "part")
              .withColumn("middle", middle)
              .withColumn("number", F.col("rows_before") + F.row_number().over(within))
              .withColumn("shard", F.expr(f"least(middle * {shards} div greatest(2 * all_bytes, 1), {shards - 1})").cast("int")))
    placed = written(placed.select("row", "shard", "number"), "shard-places")
    firsts = placed.groupBy("shard").agg(F.min("number").alias("first"))  # one row per shard
    return placed.join(F.broadcast(firsts), "shard").select("row.*", "shard", (F.col("number") - F.col("first")).alias("slot"))
