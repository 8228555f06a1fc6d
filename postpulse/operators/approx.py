"""Approximate top labels per sliding window with bounded memory.

Each pane keeps a frequency sketch (``approx_top_k_accumulate``), which Spark builds
where the posts are read, so sketches of bounded size are shuffled instead of a count
for every label. With ``capacity`` labels tracked, a pane's estimates are off by at
most 3.5 / capacity of its occurrences, and labels it doesn't report are no more
frequent than that. A window's sums add up its panes' estimates, so the same share of
the window's occurrences bounds their error. Up to ``capacity`` different labels in a
pane are counted exactly. Where hardly any label stands out, a sketch may report none, so
a few more labels of each pane stand by, to fill a board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators import tallies as T

# Errors below 0.5 % of a window.
CAPACITY = 768
STANDING_BY = 16


def pane_summaries(entries: DataFrame, capacity: int = CAPACITY, slide: int = T.SLIDE) -> DataFrame:
    """Per (board, pane) the most frequent labels with their estimated counts."""
    share = F.pmod(F.xxhash64("label"), F.lit(STANDING_BY))
    others = F.array_compact(F.array(*[F.min(F.when(share == i, F.col("label"))) for i in range(STANDING_BY)]))
    sketches = (entries.filter(F.col("t").isNotNull()).groupBy("board", T.pane_start(F.col("t"), slide).alias("pane_start"))
                .agg(F.expr(f"approx_top_k_accumulate(label, {capacity})").alias("sketch"), others.alias("others")))
    found = sketches.select("board", "pane_start", "others", F.expr(f"approx_top_k_estimate(sketch, {capacity})").alias("found"))
    once = F.transform(F.array_except("others", F.col("found.item")), lambda label: F.struct(label.alias("item"), F.lit(1).cast("bigint").alias("count")))
    none = F.lit(0).cast("bigint")
    return (found.select("board", "pane_start", F.inline(F.concat("found", once)))
            .select("board", "pane_start", F.col("item").alias("label"), F.col("count").alias("total"),
                    none.alias("negative"), none.alias("neutral"), none.alias("positive")))


def approx_top_labels(entries: DataFrame, k: int = T.TOP_K, capacity: int = CAPACITY,
                      length: int = T.WINDOW_LENGTH, slide: int = T.SLIDE) -> DataFrame:
    """Top-k labels per window by the sums of their estimates in its panes."""
    summed = T.windows_from_panes(pane_summaries(entries, capacity, slide), length, slide)
    return T.top_k(summed, k).select("board", "window_start", "window_end", "rank", "label", "total")
