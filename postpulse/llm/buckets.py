"""Comparing the members of each bucket with one another, however large a bucket is.

A bucket with more than ``BLOCK`` members is cut into blocks, and each pair of
blocks becomes a cell of its own, so that no task holds a large bucket. Cells
are compared with numpy inside the tasks; callers return what they found per
member, never a list of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import written

BLOCK = 2048


def cells(members: DataFrame, name: str, block: int = BLOCK) -> DataFrame:
    """Rows of ``members`` (with columns ``bucket`` and ``member``) by cell, sorted.

    Adds ``part`` (the member's block), ``low`` and ``high`` (the cell's blocks).
    """
    large = members.groupBy("bucket").agg(F.count("*").alias("size")).filter(F.col("size") > block)
    blocks = F.ceil(F.coalesce("size", F.lit(1)) / block).cast("int")
    return (members.join(written(large, name), "bucket", "left")
            .withColumn("blocks", blocks)
            .withColumn("part", F.pmod(F.xxhash64("member"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("part", "other"))
            .withColumn("high", F.greatest("part", "other"))
            .drop("size", "blocks", "other")
            .repartition("bucket", "low", "high")
            .sortWithinPartitions("bucket", "low", "high"))


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole cells with the number of each row's cell, from sorted batches."""
    rest: list[pa.RecordBatch] = []

    def numbered(table: pa.Table) -> np.ndarray:
        keys = [table[c].to_numpy() for c in ("bucket", "low", "high")]
        return np.cumsum(np.r_[False, np.any([k[1:] != k[:-1] for k in keys], axis=0)])

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*rest, batch])
        cell = numbered(table)
        last = int(np.searchsorted(cell, cell[-1]))
        if last:
            yield table.slice(0, last), cell[:last]
        rest = table.slice(last).to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, numbered(table)


def close_pairs(table: pa.Table, cell: np.ndarray,
                near: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of row numbers that share a cell and for which ``near`` holds.

    Each row is compared with the next one of its cell, then with the second
    next and so on, for all cells at once. In a cell of two blocks only rows of
    different blocks meet; those of one block meet in the block's own cell.
    """
    part, crossing = table["part"].to_numpy(), (table["low"].to_numpy() != table["high"].to_numpy())
    left = np.arange(len(cell))
    step = 1
    while True:
        left = left[left < len(cell) - step]
        left = left[cell[left] == cell[left + step]]
        if not len(left):
            return
        right = left + step
        apart = ~crossing[left] | (part[left] != part[right])
        a, b = left[apart], right[apart]
        found = near(a, b)
        if found.any():
            yield a[found], b[found]
        step += 1


def forest(pairs: Iterator[tuple[np.ndarray, np.ndarray]], ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(id, smallest id linked with it, directly or not) for the ids that have links among ``pairs`` of positions."""
    names, at = np.unique(ids, return_inverse=True)
    root = np.arange(len(names))
    for left, right in pairs:
        a, b = at[left], at[right]
        while True:
            x, y = root[a], root[b]
            differ = x != y
            if not differ.any():
                break
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root != root[root]).any():
                root = root[root]
    linked = root != np.arange(len(names))
    return names[linked], names[root[linked]]
